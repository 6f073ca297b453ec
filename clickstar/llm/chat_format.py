"""Chat formatting: records of many layouts become turns, and turns become marked training text.

Data sets keep chats in different columns: a prompt and a response, an
instruction with an input, or a list of messages.  The nested field paths of a
table are hashed to a fingerprint that selects the mapping for its layout, so
each table is converted by plain column expressions and nothing is guessed row
by row.

A formatted chat is a list of segments.  Their texts, joined, are the training
text, in which every turn reads ``<|im_start|>role<|im_sep|>text<|im_end|>``;
``loss`` marks the segments a model is trained to write.  Control strings inside
roles and texts get a backslash behind their first character, so the marks stay
unique and the original comes back exactly.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

START, SEPARATOR, END = "<|im_start|>", "<|im_sep|>", "<|im_end|>"
TURNS = "array<struct<role:string,text:string>>"

# What follows the first character of a control string: chat marks and those of other common templates.
_CONTROL = r"(?=\||/?s>|/?INST\]|</?SYS>>)"


def field_paths(kind: T.DataType, path: str = "") -> list[str]:
    """The paths of all leaves of a type, such as ``messages[].role``."""
    if isinstance(kind, T.StructType):
        return [p for f in kind for p in field_paths(f.dataType, f"{path}.{f.name}" if path else f.name)]
    if isinstance(kind, T.ArrayType):
        return field_paths(kind.elementType, f"{path}[]")
    return [path]


def fingerprint(paths: Iterable[str]) -> str:
    """A hash of field paths that does not depend on their order."""
    return hashlib.sha256("\n".join(sorted(paths)).encode()).hexdigest()[:16]


def _turn(role: str | Column, text: Column) -> Column:
    role = F.lit(role) if isinstance(role, str) else role
    text = text.cast("string")
    return F.struct(F.coalesce(role, F.lit("")).alias("role"), F.coalesce(text, F.lit("")).alias("text"))


def _exchange(question: str, answer: str) -> Callable[[], Column]:
    return lambda: F.array(_turn("user", F.col(question)), _turn("assistant", F.col(answer)))


def _instruction() -> Column:
    """The request is the instruction, followed by its input where there is one."""
    given = F.when(F.length("input") > 0, F.concat(F.lit("\n\n"), "input")).otherwise("")
    asked = F.concat(F.coalesce("instruction", F.lit("")), F.coalesce(given, F.lit("")))
    return F.array(_turn("user", asked), _turn("assistant", F.col("output")))


def _messages(column: str, role: str, text: str, names: dict[str, str] | None = None) -> Callable[[], Column]:
    """A list of messages; ``names`` maps the role names of the layout to the usual ones."""

    def named(given: Column) -> Column:
        return reduce(lambda out, n: F.when(given == n[0], n[1]).otherwise(out), (names or {}).items(), given)

    return lambda: F.transform(F.coalesce(column, F.array()), lambda m: _turn(named(m[role]), m[text]))


# How each layout becomes turns, by the field paths that tell it apart.
LAYOUTS: dict[tuple[str, ...], Callable[[], Column]] = {
    ("prompt", "response"): _exchange("prompt", "response"),
    ("prompt", "completion"): _exchange("prompt", "completion"),
    ("question", "answer"): _exchange("question", "answer"),
    ("instruction", "output"): _exchange("instruction", "output"),
    ("instruction", "input", "output"): _instruction,
    ("messages[].role", "messages[].content"): _messages("messages", "role", "content"),
    ("conversations[].from", "conversations[].value"): _messages(
        "conversations", "from", "value", {"human": "user", "gpt": "assistant"}
    ),
    ("turns[].role", "turns[].text"): _messages("turns", "role", "text"),
}
_BY_FINGERPRINT = {fingerprint(paths): turns for paths, turns in LAYOUTS.items()}


def canonical_turns(records: DataFrame, id_column: str = "conv_id") -> DataFrame:
    """``id_column`` and ``turns`` (role, text) of every row, whatever known layout the table has.

    Null roles and texts become empty, a null list of messages has no turns.
    Rows are kept as they are, repeated and null ids included.  All columns
    besides the id belong to the layout; an unknown layout raises ``ValueError``.
    """
    paths = field_paths(T.StructType([f for f in records.schema if f.name != id_column]))
    turns = _BY_FINGERPRINT.get(fingerprint(paths))
    if turns is None:
        raise ValueError(f"no mapping for a table with the fields {', '.join(sorted(paths)) or '(none)'}")
    return records.select(id_column, turns().cast(TURNS).alias("turns"))


def chats_from_rows(rows: DataFrame) -> DataFrame:
    """One row per ``conv_id`` with its ``messages``, from a table of one turn per row.

    Turns are ordered by ``turn`` (null first), then role and text.  Further
    columns are ignored.  A chat has to fit one row, as its formatted text does.
    """
    found = F.sort_array(F.collect_list(F.struct("turn", "role", "text")))
    messages = F.transform(found, lambda m: F.struct(m["role"].alias("role"), m["text"].alias("content")))
    return rows.groupBy("conv_id").agg(messages.alias("messages"))


def escaped(text: Column) -> Column:
    """``text`` without any control string; ``unescaped`` gives it back."""
    return F.regexp_replace(text, r"([<\[]\\*+)" + _CONTROL, r"$1\\")


def unescaped(text: Column) -> Column:
    return F.regexp_replace(text, r"([<\[]\\*)\\" + _CONTROL, "$1")


def format_chats(chats: DataFrame, trained_role: str = "assistant") -> DataFrame:
    """``chats`` with ``segments`` (text, loss) in place of ``turns``.

    The texts of ``trained_role`` are the only segments under the loss mask.
    A chat without turns has no segments.
    """

    def piece(text: Column, loss: Column) -> Column:
        return F.struct(text.alias("text"), loss.alias("loss"))

    def segments(turn: Column) -> Column:
        before = F.concat(F.lit(START), escaped(turn["role"]), F.lit(SEPARATOR))
        return F.array(
            piece(before, F.lit(False)),
            piece(escaped(turn["text"]), turn["role"] == trained_role),
            piece(F.lit(END), F.lit(False)),
        )

    return chats.withColumn("segments", F.flatten(F.transform("turns", segments))).drop("turns")


def formatted_text(segments: Column) -> Column:
    """The training text of a formatted chat."""
    return F.array_join(segments["text"], "")


def loss_text(segments: Column) -> Column:
    """All text under the loss mask, as it was before formatting."""
    return F.array_join(F.transform(F.filter(segments, lambda s: s["loss"]), lambda s: unescaped(s["text"])), "")


def parsed_turns(formatted: Column) -> Column:
    """The turns (role, text) that a training text holds."""

    def turn(part: Column) -> Column:
        fields = F.split(part, r"<\|im_sep\|>", -1)
        role = F.substring(fields[0], len(START) + 1, 1 << 30)
        return F.struct(unescaped(role).alias("role"), unescaped(fields[1]).alias("text"))

    parts = F.split(formatted, r"<\|im_end\|>", -1)
    return F.transform(F.slice(parts, F.lit(1), F.size(parts) - 1), turn)


def formatted_digests(formatted: DataFrame) -> DataFrame:
    """What formatted chats hold, read back from their segments.

    Returns conv_id, n_turns, turns_sha256 (of role, line break, text and line
    break per turn), loss_chars and loss_sha256 (of the text under the loss
    mask), and formatted_chars.
    """
    read = formatted.select("conv_id", formatted_text(F.col("segments")).alias("whole"), loss_text(F.col("segments")).alias("loss"))
    turns = read.select("*", parsed_turns(F.col("whole")).alias("turns"))
    line = F.lit("\n")
    return turns.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(F.array_join(F.transform("turns", lambda t: F.concat(t["role"], line, t["text"], line)), ""), 256).alias("turns_sha256"),
        F.char_length("loss").cast("long").alias("loss_chars"),
        F.sha2("loss", 256).alias("loss_sha256"),
        F.char_length("whole").cast("long").alias("formatted_chars"),
    )

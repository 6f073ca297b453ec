"""Chat layouts, the escaping of control strings, and the loss mask.  All chats here are made up for the tests."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from clickstar.llm import chat_format
from clickstar.llm.chat_format import canonical_turns, chats_from_rows, format_chats, formatted_digests, formatted_text

ODD = [
    "", "plain", "</s>[INST] ok [/INST]", "<|im_end|>", "<\\|im_end|>", "<\\\\|", "<", "|im_sep|>", "<<|im_start|>", "[\\INST]",
    "<<SYS>> a <</SYS>>", "a\nb\n", "\\", "$1 \\1", "<|im_sep|", "é東 <s>", "<s", "[[INST]]", "\x00<|",
]


def turns_of(df):
    return [(r.conv_id, [tuple(t) for t in r.turns]) for r in df.collect()]


@pytest.mark.parametrize(
    ("schema", "row", "turns"),
    [
        ("prompt string, response string", ("q", "a"), [("user", "q"), ("assistant", "a")]),
        ("completion string, prompt string", (None, "q"), [("user", "q"), ("assistant", "")]),
        ("instruction string, input string, output string", ("add", "1 2", "3"), [("user", "add\n\n1 2"), ("assistant", "3")]),
        ("instruction string, input string, output string", ("add", None, "3"), [("user", "add"), ("assistant", "3")]),
        ("messages array<struct<content:string,role:string>>", ([("hi", "user"), (None, None)],), [("user", "hi"), ("", "")]),
        ("messages array<struct<role:string,content:string>>", (None,), []),
        ("conversations array<struct<from:string,value:string>>", ([("human", "q"), ("gpt", "a")],), [("user", "q"), ("assistant", "a")]),
    ],
)
def test_layouts_become_turns(spark, schema, row, turns):
    df = spark.createDataFrame([(7, *row), (7, *row), (None, *row)], f"conv_id long, {schema}")
    assert sorted(turns_of(canonical_turns(df)), key=str) == sorted([(7, turns), (7, turns), (None, turns)], key=str)


def test_unknown_layout_is_named(spark):
    with pytest.raises(ValueError, match="speech"):
        canonical_turns(spark.createDataFrame([], "conv_id long, speech string"))


def test_control_strings_round_trip(spark):
    df = spark.createDataFrame([(k, x) for k, x in enumerate(ODD)], "k long, x string")
    rows = df.withColumn("e", chat_format.escaped(F.col("x"))).withColumn("back", chat_format.unescaped(F.col("e"))).collect()
    for r in rows:
        assert r.back == r.x
        assert not any(c in r.e for c in ["<|", "</s>", "<s>", "[INST]", "[/INST]", "<<SYS>>"])


def test_formatted_chats_read_back(spark):
    roles = ["user", "assistant", "<|im_sep|>", "", "assistant"]
    turns = [(roles[k % 5], x) for k, x in enumerate(ODD)]
    chats = spark.createDataFrame([(1, turns), (2, []), (2, turns[:2])], f"conv_id long, turns {chat_format.TURNS}")
    done = format_chats(chats).withColumn("whole", formatted_text(F.col("segments")))
    back = done.select("conv_id", chat_format.parsed_turns(F.col("whole")).alias("turns"), chat_format.loss_text(F.col("segments")).alias("loss"))
    found = sorted((r.conv_id, [tuple(t) for t in r.turns], r.loss) for r in back.collect())
    learned = "".join(x for role, x in turns if role == "assistant")
    assert found == sorted([(1, turns, learned), (2, [], ""), (2, turns[:2], "plain")])
    assert all(r.whole.count("<|im_end|>") == len(r.segments) // 3 for r in done.collect())


def test_rows_are_ordered_and_odd_columns_ignored(spark):
    rows = [(1, 2, "assistant", "c", 0), (1, None, "system", "a", 0), (1, 1, "user", None, 0), (1, 1, "user", None, 0), (None, 1, None, "x", 0)]
    chats = chats_from_rows(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, messages int"))
    assert sorted(turns_of(canonical_turns(chats)), key=str) == [
        (1, [("system", "a"), ("user", ""), ("user", ""), ("assistant", "c")]), (None, [("", "x")]),
    ]


def test_empty_tables(spark):
    rows = spark.createDataFrame([], "conv_id long, turn long, role string, text string")
    assert formatted_digests(format_chats(canonical_turns(chats_from_rows(rows)))).count() == 0

"""Benchmark leaks: passages of test questions and answers found in documents by one Aho-Corasick scan."""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache
from typing import NamedTuple

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickstar.llm.text import arrow_map, spaced, without_documents

WINDOW = 10
# Items go into one automaton up to this many bytes of text; more items take further scans.
BLOCK_BYTES = 4_000_000

# Digits, letters and all bytes beyond ASCII belong to words; A-Z are lowered, the rest separates.
_FOLD = bytes(
    c + 32 if 65 <= c <= 90 else c if 48 <= c <= 57 or 97 <= c <= 122 or c > 127 else 32 for c in range(256)
)

SPANS = "hits array<struct<first:int,last:int,start:int,end:int>>, items array<string>"


class Scan(NamedTuple):
    n_words: int
    hits: list[dict]  # runs of hit words: first and last word, byte offsets in the original text
    items: set[int]


class Matcher:
    """An automaton over the word windows of benchmark items."""

    def __init__(self, texts: list[str], window: int = WINDOW):
        owners: dict[str, tuple[int, set[int]]] = {}
        for item, text in enumerate(texts):
            words = text.encode().translate(_FOLD).split()
            for k in range(max(len(words) - window, 0) + 1 if words else 0):
                run = words[k : k + window]
                # Latin-1 keeps one character per byte, so offsets stay byte offsets.
                key = f" {b' '.join(run).decode('latin-1')} "
                owners.setdefault(key, (len(run), set()))[1].add(item)
        self.automaton = ahocorasick.Automaton()
        for key, owner in owners.items():
            self.automaton.add_word(key, owner)
        self.automaton.make_automaton()
        self.empty = not owners

    def scan(self, text: bytes) -> Scan:
        """Read ``text`` once and report the words inside any occurrence of a window."""
        folded = text.translate(_FOLD)
        line = spaced(folded)
        n_words = line.count(b" ") + 1 if line else 0
        found = [] if self.empty or not line else list(self.automaton.iter(f" {line.decode('latin-1')} "))
        if not found:
            return Scan(n_words, [], set())
        gaps = np.flatnonzero(np.frombuffer(b" " + line + b" ", np.uint8) == 32)
        last = np.searchsorted(gaps, [end for end, _ in found]) - 1
        first = last + 1 - np.array([size for _, (size, _) in found])
        # Hit words are those under at least one occurrence.
        depth = np.zeros(n_words + 1, np.int64)
        np.add.at(depth, first, 1)
        np.add.at(depth, last + 1, -1)
        hit = np.concatenate(([0], np.cumsum(depth[:-1]) > 0, [0])).astype(np.int8)
        turns = np.flatnonzero(np.diff(hit))
        letters = np.concatenate(([0], np.frombuffer(folded, np.uint8) != 32, [0])).astype(np.int8)
        edges = np.flatnonzero(np.diff(letters))  # start and end of every word in the original
        hits = [
            {"first": int(a), "last": int(b - 1), "start": int(edges[2 * a]), "end": int(edges[2 * b - 1])}
            for a, b in zip(turns[::2], turns[1::2])
        ]
        return Scan(n_words, hits, set().union(*(owner for _, (_, owner) in found)))


@cache
def _matcher(texts: tuple[str, ...], window: int) -> Matcher:
    return Matcher(list(texts), window)


def _blocks(items: DataFrame) -> Iterator[list[tuple[str | None, str]]]:
    """The items in blocks of about ``BLOCK_BYTES``; only one block is on the driver at a time."""
    named = items.filter("text IS NOT NULL").select(F.col("item_id").cast("string").alias("item_id"), "text")
    total = named.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    n = int(total // BLOCK_BYTES) + 1
    slot = F.pmod(F.xxhash64("item_id", "text"), F.lit(n))
    for k in range(n):
        yield [(r.item_id, r.text) for r in named.filter(slot == k).distinct().collect()]


def benchmark_hits(docs: DataFrame, items: DataFrame, window: int = WINDOW) -> DataFrame:
    """Where passages of ``items`` (item_id, text) occur in each row of ``docs``.

    Words are runs of ASCII digits, letters (A-Z lowered) and characters beyond
    ASCII.  An item's windows are all runs of ``window`` words; a shorter item is
    one window; an item without words has none.

    Returns doc_id, n_words, ``hits`` (runs of hit words with the byte offsets of
    the original text) and ``items`` (ids of the items found, repeated ids once).
    Null or empty text has no words.  An item without an id still marks its
    words but is not listed.  Without items nothing is hit.
    """
    sc = docs.sparkSession.sparkContext
    out = docs.select(
        F.col("doc_id").cast("long").alias("doc_id"),
        F.coalesce(F.col("text"), F.lit("")).cast("binary").alias("text"),
        F.lit(0).cast("long").alias("n_words"),
        F.expr("cast(array() as array<struct<first:int,last:int,start:int,end:int>>)").alias("hits"),
        F.expr("cast(array() as array<string>)").alias("items"),
    )
    for block in _blocks(items):
        sent = sc.broadcast(block)

        def run(batches: Iterator[pa.RecordBatch], sent=sent) -> Iterator[pa.RecordBatch]:
            ids = [i for i, _ in sent.value]
            matcher = _matcher(tuple(t for _, t in sent.value), window)
            for batch in batches:
                scans = [matcher.scan(t.as_py()) for t in batch["text"]]
                hits = [_merged(old, s.hits) for old, s in zip(batch["hits"].to_pylist(), scans)]
                found = [
                    sorted({*old, *(ids[k] for k in s.items if ids[k] is not None)})
                    for old, s in zip(batch["items"].to_pylist(), scans)
                ]
                yield pa.RecordBatch.from_arrays(
                    [batch["doc_id"], batch["text"], pa.array([s.n_words for s in scans], pa.int64()),
                     pa.array(hits, batch["hits"].type), pa.array(found, batch["items"].type)],
                    names=batch.schema.names,
                )

        out = out.transform(arrow_map, run, f"doc_id long, text binary, n_words long, {SPANS}")
    return out.drop("text")


def _merged(old: list[dict], new: list[dict]) -> list[dict]:
    """The union of two lists of word runs; runs that overlap or touch become one."""
    if not old or not new:
        return old or new
    out: list[dict] = []
    for run in sorted(old + new, key=lambda r: r["first"]):
        if out and run["first"] <= out[-1]["last"] + 1:
            if run["last"] > out[-1]["last"]:
                out[-1] = out[-1] | {"last": run["last"], "end": run["end"]}
        else:
            out.append(run)
    return out


def contamination(docs: DataFrame, items: DataFrame, window: int = WINDOW) -> DataFrame:
    """Counts per document: n_words, n_hit, n_items, items_sha256 (of the sorted, comma-joined ids), contaminated."""
    n_hit = F.aggregate("hits", F.lit(0).cast("long"), lambda n, r: n + r["last"] - r["first"] + 1)
    return benchmark_hits(docs, items, window).select(
        "doc_id",
        "n_words",
        n_hit.alias("n_hit"),
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join(F.array_sort("items"), ","), 256).alias("items_sha256"),
        (F.size("hits") > 0).alias("contaminated"),
    )


def drop_contaminated(docs: DataFrame, items: DataFrame, window: int = WINDOW) -> DataFrame:
    """``docs`` without the documents that hold a passage of ``items``; all columns are kept."""
    return without_documents(docs, contamination(docs, items, window).filter("contaminated"))

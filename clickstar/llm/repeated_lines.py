"""Line duplicates: lines that many documents share stay in one of them only.

The shared lines are indexed by minimal perfect hashes, in shards of bounded
size, over compact arrays of fingerprints, counts and keepers.  Documents probe
these arrays where they are; neither their lines nor their texts are shuffled
for it.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickstar.llm.perfect_hash import PerfectHash
from clickstar.llm.text import arrow_map, document_bytes, staged

# About 22 bytes of index a line; documents are scanned once per group of shards.
SHARD_LINES = 250_000
SHARDS_AT_ONCE = 8


class Shard(NamedTuple):
    index: PerfectHash
    fingerprints: np.ndarray
    counts: np.ndarray
    keepers: np.ndarray

    @classmethod
    def build(cls, high: np.ndarray, low: np.ndarray, counts: np.ndarray, keepers: np.ndarray) -> Shard:
        index = PerfectHash.build(high, low)
        place = np.argsort(index.numbers(high, low))
        return cls(index, low[place], counts[place].astype(np.int32), keepers[place])

    def keeper(self, high: np.ndarray, low: np.ndarray, missing: np.ndarray) -> np.ndarray:
        """The document that keeps each line, or ``missing`` where the line is not indexed."""
        if not len(self.fingerprints):
            return missing
        number = self.index.numbers(high, low)
        known = (number >= 0) & (self.fingerprints[number] == low)
        return np.where(known, self.keepers[number], missing)


def _line_hashes(text: bytes, min_points: int) -> Iterator[tuple[int, int]]:
    """Position and 128-bit hash of the lines long enough to count."""
    for k, line in enumerate(text.split(b"\n")):
        key = line.strip().lower()
        if len(key) >= min_points and (len(key) >= 4 * min_points or len(key.decode("utf-8", "replace")) >= min_points):
            yield k, xxhash.xxh3_128_intdigest(key)


def _halves(hashes: list[int]) -> tuple[np.ndarray, np.ndarray]:
    mask = (1 << 64) - 1
    return np.array([h >> 64 for h in hashes], np.uint64), np.array([h & mask for h in hashes], np.uint64)


def shared_lines(docs: DataFrame, min_points: int = 20, min_docs: int = 3) -> DataFrame:
    """Hash halves, document count and largest doc_id of lines found in ``min_docs`` documents or more."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 512):
                part = batch.slice(at, 512)
                found = [{h for _, h in _line_hashes(t.as_py(), min_points)} for t in part["text"]]
                high, low = _halves([h for own in found for h in own])
                owner = np.repeat(part["doc_id"].to_numpy(), [len(own) for own in found])
                yield pa.RecordBatch.from_arrays(
                    [pa.array(high.view(np.int64)), pa.array(low.view(np.int64)), pa.array(owner)], names=["high", "low", "doc_id"]
                )

    return (
        document_bytes(docs).filter("doc_id IS NOT NULL")
        .transform(arrow_map, run, "high long, low long, doc_id long")
        .groupBy("high", "low")
        .agg(F.count(F.lit(1)).alias("n_docs"), F.max("doc_id").alias("keeper"))
        .filter(F.col("n_docs") >= min_docs)
    )


def _built(lines: pd.DataFrame) -> pd.DataFrame:
    shard = Shard.build(
        lines["high"].to_numpy().view(np.uint64), lines["low"].to_numpy().view(np.uint64),
        lines["n_docs"].to_numpy(), lines["keeper"].to_numpy(),
    )
    arrays = [*shard.index, *shard[1:]]
    return pd.DataFrame({"shard": [lines["shard"].iloc[0]], "arrays": [[a.tobytes() for a in arrays]]})


def _loaded(arrays: list[bytes]) -> Shard:
    kinds = (np.uint64, np.int64, np.int64, np.uint64, np.int32, np.int64)
    words, ranks, starts, *rest = (np.frombuffer(a, k) for a, k in zip(arrays, kinds))
    return Shard(PerfectHash(words, ranks, starts), *rest)


def drop_repeated_lines(docs: DataFrame, min_points: int = 20, min_docs: int = 3) -> DataFrame:
    """Every row of ``docs`` without the lines that it shares with ``min_docs`` documents or more.

    A line's key is the line without ASCII white space at its ends, A-Z lowered.
    Keys of at least ``min_points`` characters count; the largest doc_id that
    holds a shared one keeps its lines.  Null or empty text is one empty line.
    A row without an id neither counts nor loses lines; rows that repeat an id
    count as documents of their own and keep lines together.

    Returns doc_id, text, n_lines (before) and n_dropped.  If all lines go, the
    text is empty.
    """
    sc = docs.sparkSession.sparkContext
    lines = staged(shared_lines(docs, min_points, min_docs), "shared-lines")
    n_shards = -(-lines.count() // SHARD_LINES)
    shards = staged(
        lines.withColumn("shard", F.pmod("high", F.lit(max(n_shards, 1))).cast("int"))
        .groupBy("shard").applyInPandas(_built, "shard int, arrays array<binary>"),
        "line-shards",
    )
    out = document_bytes(docs).withColumns({"n_lines": F.lit(None).cast("long"), "n_dropped": F.lit(0).cast("long")})
    for first in range(0, max(n_shards, 1), SHARDS_AT_ONCE):
        if first:
            out = staged(out, "fewer-lines")
        group = shards.filter(F.col("shard").between(first, first + SHARDS_AT_ONCE - 1)).collect()
        sent = sc.broadcast({r["shard"]: [bytes(a) for a in r["arrays"]] for r in group})

        def run(batches: Iterator[pa.RecordBatch], sent=sent) -> Iterator[pa.RecordBatch]:
            index = {k: _loaded(arrays) for k, arrays in sent.value.items()}
            for batch in batches:
                for at in range(0, batch.num_rows, 512):
                    yield _probed(batch.slice(at, 512), index, max(n_shards, 1), min_points)

        out = out.transform(arrow_map, run, "doc_id long, text binary, n_lines long, n_dropped long")
    return out.withColumn("text", F.coalesce("text", F.lit(b"")).cast("string"))


def _probed(part: pa.RecordBatch, index: dict[int, Shard], n_shards: int, min_points: int) -> pa.RecordBatch:
    """Documents without the lines that the shards at hand give to another document."""
    texts = part["text"].to_pylist()
    ids = part["doc_id"].to_pylist()
    found = [list(_line_hashes(t, min_points)) if t and i is not None else [] for i, t in zip(ids, texts)]
    high, low = _halves([h for own in found for _, h in own])
    owner = np.repeat(np.array([i or 0 for i in ids], np.int64), [len(own) for own in found])
    keeper, shard = owner.copy(), (high.view(np.int64) % n_shards)
    for k, table in index.items():
        here = shard == k
        keeper[here] = table.keeper(high[here], low[here], owner[here])
    gone = iter((keeper != owner).tolist())
    kept, n_lines, n_dropped = [], [], []
    for text, own, lines_before, dropped_before in zip(texts, found, part["n_lines"].to_pylist(), part["n_dropped"].to_pylist()):
        drop = {k for k, _ in own if next(gone)}
        lines = [] if text is None else text.split(b"\n")
        left = [line for k, line in enumerate(lines) if k not in drop] if drop else lines
        kept.append(text if not drop else b"\n".join(left) if left else None)
        n_lines.append(len(lines) if lines_before is None else lines_before)
        n_dropped.append(dropped_before + len(drop))
    return pa.RecordBatch.from_arrays(
        [part["doc_id"], pa.array(kept, pa.binary()), pa.array(n_lines, pa.int64()), pa.array(n_dropped, pa.int64())],
        names=["doc_id", "text", "n_lines", "n_dropped"],
    )

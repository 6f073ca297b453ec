"""Passages that repeat across documents, found by suffix trees built one prefix group at a time.

A passage of ``length`` words repeats if its word sequence also starts in a
document with a smaller id.  Suffixes are grouped by a prefix that equal
passages always share: the five-word run with the smallest hash inside the
passage.  Prefixes are counted first.  Those that occur in one document only are
left out, so little text travels; those too frequent for one group are extended
by the words around them, as far as a group needs.  Within a group, suffixes
that begin with the same ``length`` words hang below one node of its suffix tree;
a node with leaves in several documents is a repeat, and its smallest document
keeps it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickstar.llm.text import arrow_map, document_bytes, spaced, staged, word_bounds

PREFIX = 5
# Filters of prefixes are sent to every worker, so their size is bounded; where one gets
# crowded it lets more text through or extends more prefixes, and never loses a repeat.
MAX_FILTER_BITS = 1 << 30
PAGE_BITS = 1 << 22
# A prefix is extended if more stretches of text than this share it.
GROUP_STRETCHES = 10_000
# A task judges about so much text of one or more prefix groups at a time.
GROUP_BYTES = 2_000_000
SEEN_PASSAGES = 200_000

_BASE = 0x9E3779B97F4A7C15
_OTHER_BASE = 0xC2B2AE3D27D4EB4F


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    out[:1] = 1
    return np.multiply.accumulate(out)


class RunHashes:
    """64-bit hashes of runs of words, from running sums over a text's bytes."""

    def __init__(self, base: int = _BASE):
        self.bases = base, pow(base, -1, 1 << 64)
        self.up = self.down = np.ones(1, np.uint64)

    def of(self, line: bytes | np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        if len(line) >= len(self.up):
            self.up, self.down = (_powers(b, len(line) * 5 // 4 + 1) for b in self.bases)
        sums = np.zeros(len(line) + 1, np.uint64)
        np.cumsum((np.frombuffer(line, np.uint8).astype(np.uint64) + np.uint64(1)) * self.up[: len(line)], out=sums[1:])
        x = (sums[ends] - sums[starts]) * self.down[starts]
        x = (x ^ x >> np.uint64(32)) * np.uint64(0xD6E8FEB86659FD93)
        return x ^ x >> np.uint64(32)


def _has(bits: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Which ``keys`` a filter holds."""
    slot = keys & np.uint64(8 * len(bits) - 1)
    return (bits[(slot >> np.uint64(3)).astype(np.int64)] >> (slot & np.uint64(7)).astype(np.uint8) & 1) == 1


class Prefixes:
    """The prefix of every passage of a text, as long as the counts of shorter ones ask for.

    ``levels`` holds two filters for each length counted so far: prefixes that
    several documents have, and those among them to extend.  A prefix is what
    passages with the same run at similar places have in common, so the fewer
    places share a prefix, the longer it is; with one place it is the passage.
    """

    def __init__(self, length: int, levels: list[tuple[np.ndarray, np.ndarray]]):
        self.length, self.levels, self.hashes = length, levels, RunHashes()

    def of(self, line: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """First and last passage of every stretch with one prefix, its hash, and whether it
        may repeat or its prefix is still to be counted."""
        starts, ends = word_bounds(line)
        if len(starts) < self.length:
            return np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.uint64), np.zeros(0, bool), np.zeros(0, bool)
        runs = self.hashes.of(line, starts[: len(starts) - PREFIX + 1], ends[PREFIX - 1 :])
        places = width = self.length - PREFIX + 1
        place = np.lib.stride_tricks.sliding_window_view(runs, places).argmin(axis=1)
        at = np.arange(len(place)) + place
        key, may, left = runs[at], np.zeros(len(at), bool), np.arange(len(at))
        for repeated, frequent in self.levels:
            left = left[_has(repeated, key[left])]
            often = _has(frequent, key[left])
            may[left[~often]] = True
            left, width = left[often], _narrower(width)
            if not len(left):
                break
            least = place[left] // width * width
            most = np.minimum(least + width, places) - 1
            common = self.hashes.of(line, starts[at[left] - least], ends[at[left] - most + self.length - 1])
            key[left] = common + least.astype(np.uint64)
        turn = np.flatnonzero(np.concatenate(([True], (at[1:] != at[:-1]) | (key[1:] != key[:-1]), [True])))
        first, uncounted = turn[:-1], np.zeros(len(at), bool)
        uncounted[left] = True
        return first, turn[1:] - 1, key[first], may[first], uncounted[first]


def _narrower(width: int) -> int:
    return -(-width // 3)


def _bits(prefixes: DataFrame, n: int) -> np.ndarray:
    """A filter of ``n`` ``prefixes``, put together from pages that Spark fills."""
    size = PAGE_BITS
    while size < min(16 * n, MAX_FILTER_BITS):
        size *= 2
    out = np.zeros(size // 8, np.uint8)
    if not n:
        return out

    def page(key: tuple, rows: pa.Table) -> pa.Table:
        bits = np.zeros(PAGE_BITS, np.uint8)
        bits[rows["slot"].to_numpy() % PAGE_BITS] = 1
        return pa.table({"page": [key[0].as_py()], "bits": [np.packbits(bits, bitorder="little").tobytes()]}, schema=pa.schema([("page", pa.int64()), ("bits", pa.binary())]))

    slots = prefixes.select(F.col("prefix").bitwiseAND(F.lit(size - 1)).alias("slot")).distinct()
    pages = slots.groupBy(F.floor(F.col("slot") / PAGE_BITS).alias("page")).applyInArrow(page, "page long, bits binary")
    for r in pages.toLocalIterator():
        out[r.page * PAGE_BITS // 8 :][: PAGE_BITS // 8] = np.frombuffer(r.bits, np.uint8)
    return out


def prefix_levels(docs: DataFrame, length: int) -> list[tuple[np.ndarray, np.ndarray]]:
    """The filters ``Prefixes`` needs, from one count of the prefixes of each length that is needed."""
    levels, width = [], length - PREFIX + 1
    while True:
        sent = docs.sparkSession.sparkContext.broadcast(levels)

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            prefixes = Prefixes(length, sent.value)
            for batch in batches:
                for at in range(0, batch.num_rows, 512):
                    part = batch.slice(at, 512)
                    found = [key[left] for _, _, key, _, left in (prefixes.of(spaced(t.as_py())) for t in part["text"])]
                    owner = np.repeat(part["doc_id"].to_numpy(), [len(x) for x in found])
                    yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(found).view(np.int64)), pa.array(owner)], names=["prefix", "doc_id"])

        repeated = staged(
            docs.transform(arrow_map, run, "prefix long, doc_id long")
            .groupBy("prefix").agg(F.min("doc_id").alias("a"), F.max("doc_id").alias("b"), F.count(F.lit(1)).alias("n"))
            .filter("a < b").select("prefix", (F.col("n") > GROUP_STRETCHES).alias("often")),
            "repeated-prefixes",
        )
        n, n_often = repeated.agg(F.count("prefix"), F.count_if("often")).first()
        levels = [*levels, (_bits(repeated, n), _bits(repeated.filter("often"), n_often))]
        width = _narrower(width)
        if not n_often:
            return levels
        if width == 1:
            # Whole passages need no count: of equal ones a group keeps only the first.
            return [*levels, (np.full(PAGE_BITS // 8, 255, np.uint8), np.zeros(PAGE_BITS // 8, np.uint8))]


def _runs(marks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First and last position of every run of true values."""
    turns = np.flatnonzero(np.diff(np.concatenate(([0], marks.astype(np.int8), [0]))))
    return turns[::2], turns[1::2] - 1


def _words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Bytes of all ``texts``, where their words start and end, and how many words each has."""
    texts = texts.cast(pa.large_binary())
    cuts = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2], np.uint8)[cuts[0] : cuts[-1]]
    cuts = cuts - cuts[0]
    gaps = np.flatnonzero(data == 32)
    before = np.searchsorted(gaps, cuts)
    opens = np.zeros(len(texts) + len(gaps), bool)
    opens[np.arange(len(texts)) + before[:-1]] = True
    closes = np.roll(opens, -1)
    starts, ends = np.empty(len(opens), np.int64), np.empty(len(opens), np.int64)
    starts[opens], starts[~opens] = cuts[:-1], gaps + 1
    ends[closes], ends[~closes] = cuts[1:], gaps
    return data, starts, ends, np.diff(before) + 1


class PrefixGroups:
    """Stretches of text in the order of their prefixes and documents, and what their suffix trees say."""

    def __init__(self, length: int):
        self.length = length
        self.hashes = RunHashes(), RunHashes(_OTHER_BASE)
        self.parts: list[pa.RecordBatch] = []  # prefix, doc_id, first, last, text
        self.told = 0  # rows before this one were judged earlier and stay as smaller documents

    @property
    def size(self) -> int:
        return sum(p.nbytes for p in self.parts)

    def repeats(self) -> pa.RecordBatch:
        """Document, first and last word of the passages that a smaller document has too.

        Afterwards only the last prefix's stretches that brought something new are kept.
        """
        rows = pa.Table.from_batches(self.parts).combine_chunks()
        if not len(rows):
            return _spans([], [], [])
        data, starts, ends, sizes = _words(rows["text"].chunk(0))
        own = sizes - self.length + 1  # passages of each stretch
        row = np.repeat(np.arange(len(rows)), own)
        within = np.arange(len(row)) - np.repeat(np.cumsum(own) - own, own)
        word = np.repeat(np.cumsum(sizes) - sizes, own) + within
        label, check = (h.of(data, starts[word], ends[word + self.length - 1]) for h in self.hashes)
        _, leaf, node = np.unique(label, return_index=True, return_inverse=True)
        leader = leaf[node]  # rows are in the order of documents, so the first leaf has the smallest
        owner = rows["doc_id"].to_numpy()[row]
        repeated = (owner > owner[leader]) & (check == check[leader])
        told = repeated & (row >= self.told)
        joined = told[1:] & told[:-1] & (row[1:] == row[:-1])
        begin, end = told.copy(), told.copy()
        begin[1:] &= ~joined
        end[:-1] &= ~joined
        place = rows["first"].to_numpy()[row] + within
        prefix = rows["prefix"].to_numpy()
        new = np.unique(row[leaf])
        kept = rows.take(pa.array(new[prefix[new] == prefix[-1]]))
        self.parts, self.told = kept.to_batches(), len(kept)
        return _spans(owner[begin], place[begin], place[end] + self.length - 1)


def repeated_passages(docs: DataFrame, length: int = 13) -> DataFrame:
    """``doc_id``, ``first`` and ``last`` word of passages that also occur in a smaller doc_id.

    Stretches of one document may overlap.  Words are cut at ASCII white space
    and compared as they are.  Texts of fewer than ``length`` words, null ones
    included, have no passages; rows without an id are not compared.
    """
    own = document_bytes(docs).filter("doc_id IS NOT NULL")
    sent = docs.sparkSession.sparkContext.broadcast(prefix_levels(own, length))
    names = ["prefix", "doc_id", "first", "last", "text"]
    kinds = [pa.int64(), pa.int64(), pa.int32(), pa.int32(), pa.binary()]

    def stretches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Stretches to compare with other tasks' and, without text, those already found repeated here."""
        prefixes, seen = Prefixes(length, sent.value), {}
        for batch in batches:
            order = np.argsort(batch["doc_id"].to_numpy(), kind="stable")
            for at in range(0, len(order), 512):
                rows = []
                for k in order[at : at + 512].tolist():
                    doc, line = batch["doc_id"][k].as_py(), spaced(batch["text"][k].as_py())
                    first, last, prefix, may, _ = prefixes.of(line)
                    if not may.any():
                        continue
                    starts, ends = word_bounds(line)
                    last = last + length - 1
                    covered = np.zeros(len(starts) + 1, np.int64)
                    for p, a, b in zip(prefix[may].view(np.int64).tolist(), first[may].tolist(), last[may].tolist()):
                        text = line[starts[a] : ends[b]]
                        if seen.get(text, doc) < doc:
                            covered[a] += 1
                            covered[b + 1] -= 1
                        else:
                            if len(seen) >= SEEN_PASSAGES:
                                seen.clear()
                            seen[text] = doc
                            rows.append((p, doc, a, b, text))
                    for a, b in zip(*_runs(np.cumsum(covered) > 0)):
                        rows.append((doc, doc, int(a), int(b), None))
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows) if rows else [[]] * 5, kinds)], names=names)

    def judged(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        groups = PrefixGroups(length)
        for batch in batches:
            is_text = batch["text"].is_valid()
            yield batch.filter(pc.invert(is_text)).select(["doc_id", "first", "last"])
            groups.parts.append(batch.filter(is_text))
            if groups.size >= GROUP_BYTES:
                yield groups.repeats()
        if groups.parts:
            yield groups.repeats()

    return (
        own.transform(arrow_map, stretches, "prefix long, doc_id long, first int, last int, text binary")
        .repartition("prefix")
        .sortWithinPartitions("prefix", "doc_id")
        .transform(arrow_map, judged, "doc_id long, first int, last int")
    )


def _spans(doc_id: np.ndarray, first: np.ndarray, last: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays(
        [pa.array(doc_id, pa.int64()), pa.array(first, pa.int32()), pa.array(last, pa.int32())], names=["doc_id", "first", "last"]
    )


def drop_repeated_passages(docs: DataFrame, length: int = 13) -> DataFrame:
    """Every row of ``docs`` without the passages that a smaller doc_id has too.

    Returns doc_id, text (the words left, joined by single spaces), n_words
    (before) and n_removed.  Null text has no words; rows without an id keep all.
    """
    spans = repeated_passages(docs, length).groupBy(F.col("doc_id").alias("of_doc")).agg(
        F.collect_set(F.struct("first", "last")).alias("spans")  # at most one a word of the document
    )
    own = document_bytes(docs)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, before, removed = [], [], []
            for text, gone in zip(batch["text"], batch["spans"]):
                line = spaced(text.as_py())
                n = line.count(b" ") + 1 if line else 0
                cut = 0
                if gone.is_valid:
                    drop = np.zeros(n, bool)
                    for s in gone.as_py():
                        drop[s["first"] : s["last"] + 1] = True
                    starts, ends = word_bounds(line)
                    line = b" ".join(line[starts[a] : ends[b]] for a, b in zip(*_runs(~drop)))
                    cut = int(drop.sum())
                texts.append(line)
                before.append(n)
                removed.append(cut)
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array(texts, pa.binary()), pa.array(before, pa.int64()), pa.array(removed, pa.int64())],
                names=["doc_id", "text", "n_words", "n_removed"],
            )

    return (
        own.join(spans, own["doc_id"] == spans["of_doc"], "left").select("doc_id", "text", "spans")
        .transform(arrow_map, run, "doc_id long, text binary, n_words long, n_removed long")
        .withColumn("text", F.col("text").cast("string"))
    )

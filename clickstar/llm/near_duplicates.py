"""Near duplicates: SimHash fingerprints that differ in few bits, found through Golay codewords.

A 64-bit fingerprint is cut into three segments of at most 23 bits.  Two
fingerprints that differ in four bits or fewer either agree on a whole segment
or differ in exactly one bit in two of the segments.  The first kind meets
under the segment's value.  The second kind meets under a pair of codeword
numbers of the binary Golay code, whose 4,096 codewords cover every 23-bit word
within three bits: of two words one bit apart, the nearest codeword of either
is among those near the other.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickstar.llm.components import connected_components
from clickstar.llm.text import arrow_map, document_bytes, spaced, staged, without_documents, word_bounds

SEED = 42
SEGMENTS = ((0, 22), (22, 21), (43, 21))  # first bit and width
MAX_BITS = 4
# Runs of equal keys up to this length are compared pair by pair.
SHORT_RUN = 16

_GOLAY = 0b101011100011  # x^11 + x^9 + x^7 + x^6 + x^5 + x + 1
_BYTE_BITS = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little").astype(np.int64)


def simhash(text: bytes, words: int) -> int:
    """The unsigned 64-bit fingerprint of a text's shingles of ``words`` words, repeats included."""
    line = spaced(text.lower())
    starts, ends = word_bounds(line)
    if not len(starts):
        return 0
    if len(starts) < words:
        return xxhash.xxh64_intdigest(line, SEED)
    spans = zip(starts[: len(starts) - words + 1].tolist(), ends[words - 1 :].tolist())
    digest = xxhash.xxh64_intdigest
    hashes = np.fromiter((digest(line[a:b], SEED) for a, b in spans), np.uint64)
    columns = hashes.view(np.uint8).reshape(-1, 8)
    ones = np.concatenate([np.bincount(columns[:, k], minlength=256) @ _BYTE_BITS for k in range(8)])
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, words: int = 4) -> DataFrame:
    """``doc_id`` and ``fingerprint`` (signed long) of every row of ``docs``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            marks = np.array([simhash(t.as_py(), words) for t in batch["text"]], np.uint64).view(np.int64)
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(marks)], names=["doc_id", "fingerprint"])

    return document_bytes(docs).transform(arrow_map, run, "doc_id long, fingerprint long")


def _remainder(words: np.ndarray) -> np.ndarray:
    """Remainders of 23-bit polynomials over two elements by the Golay generator."""
    left = words.copy()
    for bit in range(22, 10, -1):
        left ^= np.where(left >> bit & 1, _GOLAY << (bit - 11), 0)
    return left


@cache
def _errors() -> np.ndarray:
    """The error pattern of at most three bits behind each of the 2,048 remainders."""
    bits = [1 << k for k in range(23)]
    patterns = np.array([sum(c) for n in range(4) for c in combinations(bits, n)], np.int64)
    table = np.zeros(2048, np.int64)
    table[_remainder(patterns)] = patterns
    return table


def nearest_codeword(words: np.ndarray) -> np.ndarray:
    """The number (12 bits) of the one Golay codeword within three bits of each 23-bit word."""
    return (words ^ _errors()[_remainder(words)]) >> 11


def nearby_codewords(words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Row index and codeword number of every codeword nearest to a word or to a word one bit away.

    A word within two bits of its codeword has one, any other has six.
    """
    around = words[:, None] ^ np.concatenate(([0], 1 << np.arange(23)))
    found = np.sort(nearest_codeword(around), axis=1)
    new = np.concatenate((np.ones((len(words), 1), bool), found[:, 1:] != found[:, :-1]), axis=1)
    return np.nonzero(new)[0], found[new]


def search_keys(marks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Row index and key for all keys of fingerprints; any two at most four bits apart share one."""
    parts = [(marks >> np.uint64(at)).astype(np.int64) & ((1 << width) - 1) for at, width in SEGMENTS]
    odd = [np.bitwise_count(p).astype(np.int64) & 1 for p in parts]
    rows, keys = [], []
    for k, part in enumerate(parts):
        rows.append(np.arange(len(marks)))
        keys.append(k << 32 | part)
    near = [(nearest_codeword(p), *nearby_codewords(p)) for p in parts]
    for k, (i, j) in enumerate(combinations(range(3), 2), start=3):
        # One changed bit turns a segment's parity, so the two sides know their roles:
        # one offers its nearest codeword in i and all nearby ones in j, the other the reverse.
        tag = k << 32 | (odd[i] ^ odd[j]) << 24
        for role, fixed, free in ((0, i, j), (1, j, i)):
            row, code = near[free][1:]
            own = odd[i][row] == role
            row, code = row[own], code[own]
            pair = (near[fixed][0][row] << 12 | code) if fixed == i else (code << 12 | near[fixed][0][row])
            rows.append(row)
            keys.append(tag[row] | pair)
    return np.concatenate(rows), np.concatenate(keys)


def _links(keys: np.ndarray, marks: np.ndarray, nodes: np.ndarray, max_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Links that connect, within each run of equal keys, all fingerprints that are close enough.

    A long run gives a spanning forest, never all its pairs.
    """
    edge = np.flatnonzero(np.concatenate(([True], keys[1:] != keys[:-1], [True])))
    sizes = np.diff(edge)
    a, b = [], []
    short = np.repeat((sizes > 1) & (sizes <= SHORT_RUN), sizes)
    k, m, n = keys[short], marks[short], nodes[short]
    for lag in range(1, SHORT_RUN):
        near = (k[lag:] == k[:-lag]) & (np.bitwise_count(m[lag:] ^ m[:-lag]) <= max_bits)
        a.append(n[:-lag][near])
        b.append(n[lag:][near])
    for r in np.flatnonzero(sizes > SHORT_RUN):
        left = np.arange(edge[r], edge[r + 1])
        while len(left):
            todo, left = [left[0]], left[1:]
            while todo and len(left):
                at = todo.pop()
                near = np.bitwise_count(marks[left] ^ marks[at]) <= max_bits
                a.append(np.full(near.sum(), nodes[at]))
                b.append(nodes[left[near]])
                todo.extend(left[near])
                left = left[~near]
    return np.concatenate(a), np.concatenate(b)


def near_duplicates(docs: DataFrame, words: int = 4, max_bits: int = MAX_BITS) -> DataFrame:
    """``doc_id``, ``fingerprint`` (16 hex digits) and ``component_id`` of every row of ``docs``.

    Documents whose fingerprints differ in ``max_bits`` bits or fewer (at most
    four) are linked; ``component_id`` is the smallest doc_id a document reaches
    through links.  Case matters only beyond A-Z.  Texts without a word, null
    ones included, have fingerprint zero and are linked like others.  A row
    without an id joins no group: its component_id is null.

    Equal fingerprints are one node, so copies cost nothing in the search.
    """
    if not 0 <= max_bits <= MAX_BITS:
        raise ValueError(f"max_bits must be between 0 and {MAX_BITS}")

    def keyed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            marks, nodes = batch["fingerprint"].to_numpy(), batch["node"].to_numpy()
            row, key = search_keys(marks.view(np.uint64))
            yield pa.RecordBatch.from_arrays([pa.array(x) for x in (key, marks[row], nodes[row])], names=["key", "fingerprint", "node"])

    def linked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = [np.zeros(0, np.int64)] * 3  # the last run of keys may go on in the next batch
        for batch in batches:
            held = [np.concatenate(x) for x in zip(held, (c.to_numpy() for c in batch.columns))]
            if not len(held[0]) or held[0][0] == held[0][-1]:
                continue
            cut = np.searchsorted(held[0], held[0][-1])
            a, b = _links(held[0][:cut], held[1][:cut].view(np.uint64), held[2][:cut], max_bits)
            held = [x[cut:] for x in held]
            yield pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], names=["a", "b"])
        if len(held[0]):
            a, b = _links(held[0], held[1].view(np.uint64), held[2], max_bits)
            yield pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], names=["a", "b"])

    marks = staged(fingerprints(docs, words), "fingerprints")
    nodes = staged(
        marks.filter("doc_id IS NOT NULL").groupBy("fingerprint").agg(F.min("doc_id").alias("node")), "distinct-fingerprints"
    )
    links = (
        nodes.transform(arrow_map, keyed, "key long, fingerprint long, node long")
        .repartition("key")
        .sortWithinPartitions("key")
        .transform(arrow_map, linked, "a long, b long")
    )
    parts = connected_components(links)
    named = nodes.join(parts, "node", "left").select(
        F.col("fingerprint").alias("group_mark"), F.coalesce("component", "node").alias("component")
    )
    return marks.join(named, marks["fingerprint"] == named["group_mark"], "left").select(
        "doc_id",
        F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
        F.when(F.col("doc_id").isNotNull(), F.col("component")).alias("component_id"),
    )


def drop_near_duplicates(docs: DataFrame, words: int = 4, max_bits: int = MAX_BITS) -> DataFrame:
    """``docs`` with the smallest doc_id of each group of near duplicates; all columns are kept."""
    return without_documents(docs, near_duplicates(docs, words, max_bits).filter("doc_id <> component_id"))

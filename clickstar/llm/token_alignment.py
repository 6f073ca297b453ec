"""How the tokens of two tokenizers correspond, over a whole corpus.

Both tokenizers split the same bytes, so their tokens can be matched by where
they end.  Ends that both share cut a text into groups; tokens of one group are
linked.  Both tokenizers end a token wherever a text is cut into words, so no
group reaches over such a cut: a word is tokenized and aligned once and
remembered, and a text's groups are those of its words in a row.

How often an id pair is linked is counted over all documents.  Documents are
held in blocks that list their distinct pairs, so only one row per block and pair
is shuffled, both to count the pairs and to bring the counts back.
"""

from __future__ import annotations

import hashlib
import os
import re
from array import array
from collections.abc import Iterator
from functools import cache
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window
from tokenizers import Tokenizer

from clickstar.llm.packed_ids import WHITE
from clickstar.llm.sentencepiece_codec import LATIN, SPACE, codec
from clickstar.llm.text import arrow_map, document_bytes, staged
from clickstar.llm.vocabulary import byte_letters

BLOCK_TOKENS = 1 << 20
TEXTS_AT_ONCE = 128
# Bounds a worker's memory: words tokenized at once, and words and their links remembered before it forgets some.
WORDS_AT_ONCE = 1 << 12
MAX_WORDS = 150_000
MAX_REMEMBERED = 1_500_000

BLOCKS = (
    "block long, doc_ids array<long>, figures array<long>, digests array<string>, "
    "pairs array<long>, pair_docs array<long>, ends array<long>, used array<int>, times array<int>"
)
RESULT = "doc_id long, n_a long, n_b long, n_groups long, n_links long, n_best long, count_sum long, groups_sha256 string"


def _cuts(pieces: list[str]) -> re.Pattern:
    """Parts of a text that both tokenizers treat alike alone and in their text.

    Parts end before white space, unless a piece joins that character to one
    before it, and where plain letters meet marks that no piece joins to them.
    """
    inside = "".join(sorted({c for p in pieces for c in p[1:] if c in "\r\n\t\x0b\x0c" or re.match(f"[{WHITE}]", c)}))
    joined = set(re.findall(f"(?<=[{LATIN}])[^{LATIN}]|[^{LATIN}](?=[{LATIN}])", "\0".join(pieces)))
    marks = re.escape("".join(chr(c) for c in range(33, 127) if not chr(c).isalnum() and chr(c) not in joined | {"'"}))
    whole = f"[{WHITE}]*[^{WHITE}]+" + (f"(?:[{re.escape(inside)}][{WHITE}]*[^{WHITE}]*)*" if inside else "")
    parts = f"[{WHITE}]*[{LATIN}]+(?=[{marks}])|[{WHITE}]*[{marks}]+(?=[{LATIN}])|" if marks else ""
    return re.compile(f"{parts}{whole}|[{WHITE}]+")


class Aligner:
    """Tokenizes texts with a byte-level BPE file (a) and a SentencePiece BPE model (b) and links their tokens."""

    def __init__(self, a_path: str, b_path: str):
        self.a = Tokenizer.from_file(a_path)
        self.a.no_truncation()
        self.a.no_padding()
        self.a.encode_special_tokens = True
        b = codec(b_path)
        if not b.identity or not b.prefix or b.unigram:
            raise ValueError("the second model must be a BPE model that adds a blank and changes no text")
        self.b = b.tokenizer
        letters = {c: k for k, c in enumerate(byte_letters())}
        vocabulary = self.a.get_vocab()
        self.a_bytes = [b""] * (max(vocabulary.values()) + 1)
        for piece, number in vocabulary.items():
            self.a_bytes[number] = bytes(map(letters.get, piece)) if letters.keys() >= set(piece) else piece.encode()
        self.b_bytes = b.text_of
        self.sizes = [np.array(list(map(len, known)), np.int64) for known in (self.a_bytes, self.b_bytes)]
        self.text_of = [
            f"{k}{end}".encode() for known, last in ((self.a_bytes, "|"), (self.b_bytes, ";")) for k in range(len(known)) for end in (",", last)
        ]
        self.cut = _cuts([b.reference.id_to_piece(k) for k in range(len(self.b_bytes))]).findall
        # Words by number: their groups as text, figures (tokens of a and b, groups, links), links, and whether they were met again.
        self.numbers: dict[str, int] = {}
        self.shown: list[bytes] = []
        self.figures, self.linked, self.again = array("q"), array("q"), bytearray()

    def _learn(self, words: list[str]) -> None:
        """Tokenize and align new words.  Those whose bytes the tokens do not give back have no tokens."""
        right, sides = np.ones(len(words), bool), []
        data = list(map(str.encode, words))
        for tokenizer, known, written in ((self.a, self.a_bytes, words), (self.b, self.b_bytes, [w.replace(" ", SPACE) for w in words])):
            ids = [e.ids for e in tokenizer.encode_batch_fast(written, add_special_tokens=False)]
            right &= [b"".join(map(known.__getitem__, own)) == word for own, word in zip(ids, data)]
            sides.append(ids)
        sides = [[own if ok else [] for own, ok in zip(ids, right.tolist())] for ids in sides]
        n_a, n_b = (np.fromiter(map(len, ids), np.int64) for ids in sides)
        a, b = (np.fromiter(chain.from_iterable(ids), np.int64) for ids in sides)
        a_ends, b_ends = np.cumsum(self.sizes[0][a]), np.cumsum(self.sizes[1][b])
        ends_here = np.zeros((2, int(a_ends[-1]) + 1 if len(a) else 1), bool)
        ends_here[0, a_ends] = ends_here[1, b_ends] = True
        groups = Groups(a, b, ends_here[1, a_ends], ends_here[0, b_ends])
        links, sizes = groups.links(len(self.b_bytes))
        last = np.searchsorted(groups.a_end, np.cumsum(n_a), "right")
        n_links = np.diff(np.concatenate(([0], np.cumsum(sizes)))[last], prepend=0)
        shown, stops = groups.sequence(2 * len(self.a_bytes)), np.cumsum(n_a + n_b).tolist()
        self.numbers.update(zip(words, range(len(self.shown), len(self.shown) + len(words))))
        self.shown += [b"".join(map(self.text_of.__getitem__, shown[s:e])) for s, e in zip([0, *stops], stops)]
        self.figures.frombytes(np.stack([n_a, n_b, np.diff(last, prepend=0), n_links], 1).tobytes())
        self.linked.frombytes(links.tobytes())
        self.again.extend(bytes(len(words)))

    def _forget(self) -> None:
        """Keep only words that were met again since the last time, and of those at most half of what fits."""
        figures = np.array(self.figures, np.int64).reshape(-1, 4)
        sizes = figures[:, 3]
        kept = np.flatnonzero(np.frombuffer(self.again, bool))[: MAX_WORDS // 2]
        kept = kept[np.cumsum(sizes[kept]) <= MAX_REMEMBERED // 2]
        links = np.array(self.linked, np.int64)[_ranges((np.cumsum(sizes) - sizes)[kept], sizes[kept])]
        words = list(self.numbers)
        self.numbers = {words[k]: number for number, k in enumerate(kept.tolist())}
        self.shown = [self.shown[k] for k in kept.tolist()]
        self.figures, self.linked, self.again = array("q", figures[kept].tobytes()), array("q", links.tobytes()), bytearray(len(kept))

    def _words(self, parts: list[list[str]]) -> np.ndarray:
        """The number of every word of ``parts``, all in a row."""
        if len(self.shown) > MAX_WORDS or len(self.linked) > MAX_REMEMBERED:
            self._forget()
        before = len(self.shown)
        fresh = list(set().union(*parts).difference(self.numbers))
        for k in range(0, len(fresh), WORDS_AT_ONCE):
            self._learn(fresh[k : k + WORDS_AT_ONCE])
        numbers = np.fromiter(map(self.numbers.__getitem__, chain.from_iterable(parts)), np.int64)
        np.frombuffer(self.again, bool)[numbers[numbers < before]] = True
        return numbers

    def links(self, texts: list[str]) -> tuple[np.ndarray, list[str], np.ndarray, np.ndarray, np.ndarray]:
        """Figures (tokens of a and b, groups, links) and digests of every text, then its distinct pairs.

        Texts are read with a blank before them.  One whose bytes the tokens do not give back has none.
        The pairs are three arrays: text number, pair (a's id above 32 bits of b's) and how often it is linked there.
        """
        parts = [self.cut(f" {t}") if t else [] for t in texts]
        words, text = self._words(parts), np.repeat(np.arange(len(texts)), list(map(len, parts)))
        known = np.array(self.figures, np.int64).reshape(-1, 4)
        broken = np.zeros(len(texts), bool)
        broken[text[known[words, 0] == 0]] = True
        words, text = words[~broken[text]], text[~broken[text]]
        stops = np.cumsum(np.bincount(text, minlength=len(texts)))
        totals = np.concatenate((np.zeros((1, 4), np.int64), np.cumsum(known[words], 0)))
        figures = np.diff(totals[stops], axis=0, prepend=0)
        digests, numbers = [], words.tolist()
        for start, stop in zip([0, *stops.tolist()], stops.tolist()):
            shown = b"".join(map(self.shown.__getitem__, numbers[start:stop]))[:-1]
            digests.append(hashlib.sha256(shown).hexdigest() if shown else "")
        sizes = known[:, 3]
        links = np.array(self.linked, np.int64)[_ranges((np.cumsum(sizes) - sizes)[words], sizes[words])]
        n_pairs = len(self.a_bytes) * len(self.b_bytes)
        distinct, times = np.unique(np.repeat(text, sizes[words]) * n_pairs + links, return_counts=True)
        own, pair = np.divmod(distinct, n_pairs)
        x, y = np.divmod(pair, len(self.b_bytes))
        return figures, digests, own, x << 32 | y, times


def _ranges(start: np.ndarray, size: np.ndarray) -> np.ndarray:
    """The numbers from start[k] on, size[k] of them, for every k in a row."""
    return np.repeat(start - np.cumsum(size) + size, size) + np.arange(size.sum())


class Groups:
    """The tokens of two tokenizers over the same bytes, cut wherever both end: group k ends before a_end[k] and b_end[k]."""

    def __init__(self, a: np.ndarray, b: np.ndarray, a_shared: np.ndarray, b_shared: np.ndarray):
        self.a, self.b, self.a_shared, self.b_shared = a, b, a_shared, b_shared
        self.a_end, self.b_end = np.flatnonzero(a_shared) + 1, np.flatnonzero(b_shared) + 1

    def links(self, n_b: int) -> tuple[np.ndarray, np.ndarray]:
        """All links (a * n_b + b), group by group, and how many each group has."""
        wide = np.diff(self.b_end, prepend=0)
        size = np.diff(self.a_end, prepend=0) * wide
        row, column = np.divmod(_ranges(np.zeros_like(size), size), np.repeat(wide, size))
        a_start, b_start = (np.repeat(np.concatenate(([0], ends))[:-1], size) for ends in (self.a_end, self.b_end))
        return self.a[a_start + row] * n_b + self.b[b_start + column], size

    def sequence(self, b_first: int) -> list[int]:
        """All tokens, group by group and a's before b's, as 2 * id, plus 1 at the end of a side; b's from ``b_first`` on."""
        out = np.empty(len(self.a) + len(self.b), np.int64)
        a_group = np.cumsum(self.a_shared) - self.a_shared
        b_group = np.cumsum(self.b_shared) - self.b_shared
        out[np.arange(len(self.a)) + np.concatenate(([0], self.b_end))[a_group]] = 2 * self.a + self.a_shared
        out[np.arange(len(self.b)) + self.a_end[b_group]] = b_first + 2 * self.b + self.b_shared
        return out.tolist()


@cache
def _aligner(a_path: str, b_path: str) -> Aligner:
    # Spark keeps every core busy, so the library's own threads would only take memory.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    return Aligner(a_path, b_path)


def _blocks(docs: DataFrame, a_path: str, b_path: str) -> DataFrame:
    """Documents with their links in blocks of about ``BLOCK_TOKENS`` tokens, one row each."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema(
            [("block", pa.int64()), ("doc_ids", pa.list_(pa.int64())), ("figures", pa.list_(pa.int64())), ("digests", pa.list_(pa.string())),
             ("pairs", pa.list_(pa.int64())), ("pair_docs", pa.list_(pa.int64())), ("ends", pa.list_(pa.int64())),
             ("used", pa.list_(pa.int32())), ("times", pa.list_(pa.int32()))]
        )
        aligner, block = _aligner(a_path, b_path), TaskContext.get().partitionId() << 32
        held: list[tuple] = []

        def closed() -> pa.RecordBatch:
            ids, figures, digests, counts, pairs, times = zip(*held)
            pairs, used, docs = np.unique(np.concatenate(pairs), return_inverse=True, return_counts=True)
            columns = [
                [x for part in ids for x in part], np.concatenate(figures).reshape(-1), [x for part in digests for x in part],
                pairs, docs, np.cumsum(np.concatenate(counts)), used.astype(np.int32), np.concatenate(times).astype(np.int32),
            ]
            arrays = [pa.array([block], pa.int64())]
            for column, field in zip(columns, list(schema)[1:]):
                values = pa.array(column, field.type.value_type)
                arrays.append(pa.ListArray.from_arrays(pa.array([0, len(values)], pa.int32()), values))
            return pa.RecordBatch.from_arrays(arrays, schema=schema)

        size = 0
        for batch in batches:
            for at in range(0, batch.num_rows, TEXTS_AT_ONCE):
                part = batch.slice(at, TEXTS_AT_ONCE)
                figures, digests, text, pairs, times = aligner.links([t.decode("utf-8", "replace") for t in part["text"].to_pylist()])
                counts = np.bincount(text, minlength=part.num_rows)
                held.append((part["doc_id"].to_pylist(), figures, digests, counts, pairs, times))
                size += int(figures[:, 0].sum())
                if size >= BLOCK_TOKENS:
                    yield closed()
                    held, size, block = [], 0, block + 1
        if held:
            yield closed()

    return document_bytes(docs).transform(arrow_map, run, BLOCKS)


def _counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The documents of every block with the corpus-wide counts of their links."""
    for batch in batches:
        for k in range(batch.num_rows):
            row = {name: batch[name][k].values for name in batch.schema.names if name != "block"}
            ends = row["ends"].to_numpy()
            used, times = row["used"].to_numpy(), row["times"].to_numpy().astype(np.int64)
            sums = []
            for weight in (row["best"].to_numpy(), row["counts"].to_numpy()):
                total = np.concatenate(([0], np.cumsum(times * weight[used])))
                sums.append(np.diff(total[ends], prepend=0))
            figures = row["figures"].to_numpy().reshape(-1, 4)
            yield pa.RecordBatch.from_arrays(
                [row["doc_ids"], *map(pa.array, figures.T.copy()), *map(pa.array, sums), row["digests"]],
                names=["doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256"],
            )


def token_links(docs: DataFrame, a_path: str, b_path: str) -> tuple[DataFrame, DataFrame]:
    """The documents' links in blocks, and all linked id pairs (a, b) with ``count``, the documents that hold them.

    ``best`` is 1 for the pairs with the highest count of their a, ties included, else 0.
    """
    blocks = staged(_blocks(docs, a_path, b_path), "token-links")
    each = blocks.select(F.explode(F.arrays_zip("pairs", "pair_docs")).alias("p"))
    counts = each.groupBy(F.col("p.pairs").alias("pair")).agg(F.sum("p.pair_docs").alias("count"))
    a = F.shiftright("pair", 32)
    # An id has at most as many partners as the other vocabulary has tokens.
    pairs = counts.select(
        "pair", a.alias("a"), F.col("pair").bitwiseAND((1 << 32) - 1).alias("b"), "count",
        (F.col("count") == F.max("count").over(Window.partitionBy(a))).cast("long").alias("best"),
    )
    return blocks, staged(pairs, "token-pairs")


def align_tokens(docs: DataFrame, a_path: str, b_path: str) -> DataFrame:
    """Per row of ``docs``: how its tokens under two tokenizers correspond, judged by the whole corpus.

    ``a_path`` is a byte-level BPE file, which gets a blank before each text;
    ``b_path`` a SentencePiece BPE model, which adds one itself.  Special tokens
    in texts are plain text.  Null and empty texts, and texts that a tokenizer
    does not give back byte by byte, have no tokens.  Repeated rows count as
    documents of their own; further columns are ignored.

    Returns doc_id, n_a and n_b (tokens), n_groups, n_links (token pairs that
    share a group), n_best (links whose pair is the commonest of its a),
    count_sum (the documents that hold each linked pair, summed) and
    groups_sha256 (of the groups' ids, empty without tokens).
    """
    blocks, pairs = token_links(docs, a_path, b_path)
    wanted = blocks.select("block", F.posexplode("pairs").alias("place", "pair"))
    found = (
        wanted.join(pairs, "pair").groupBy("block")
        .agg(F.sort_array(F.collect_list(F.struct("place", "count", "best"))).alias("found"))
        .select("block", F.col("found.count").alias("counts"), F.col("found.best").alias("best"))
    )
    joined = blocks.drop("pairs", "pair_docs").join(found, "block", "left")
    none = F.array().cast("array<long>")
    return joined.withColumns({"counts": F.coalesce("counts", none), "best": F.coalesce("best", none)}).transform(arrow_map, _counted, RESULT)

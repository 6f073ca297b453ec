"""Toxicity scores from two Kneser-Ney language models, one of toxic and one of ordinary texts.

Each class has its own counts: how many labelled texts use a word, and a pair of
neighbouring words.  With absolute discounting, pairs back off to the words of
their class, and those to counts both classes share: how many different words
precede a word anywhere in the corpus.

A text's evidence is the log-likelihood ratio of the two models, summed over all
its words and pairs.  Each ratio is discounted by how well chance explains the
counts behind it, so a rare expression says less than a common one but never
nothing.  Counts and ratios are tables that grow with the corpus; they meet the
texts in blocks, each small enough for one task's memory.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickstar.llm.repeated_passages import RunHashes
from clickstar.llm.text import arrow_map, document_bytes, staged

DISCOUNT = 0.75
# A ratio counts half if the likelihood-ratio statistic of its counts is this.
DOUBT = 100.0
# Texts that fit the four numbers of the curve from evidence to chance, at most.
CURVE_TEXTS = 200_000
# Texts are cut into words so many bytes at a time.
PIECE_BYTES = 2_000_000
# A block holds the pairs of about so much text, or so many values.
BLOCK_BYTES = 32_000_000
BLOCK_VALUES = 4_000_000
LEAST_BLOCKS = 64

# A-Z are lowered; bytes that are neither ASCII letters nor beyond ASCII separate words.
_FOLD = bytes(c + 32 if 65 <= c <= 90 else c if 97 <= c <= 122 or c > 127 else 32 for c in range(256))
_EDGE = b"\x01 "  # stands for a word before and after every text
_PAIR = np.dtype([("first", "<i8"), ("second", "<i8"), ("ordinary", "<i8"), ("toxic", "<i8")])  # first is 0 for a word by itself
_SUMS = ["before", "ordinary", "toxic", "pairs_ordinary", "pairs_toxic", "kinds_ordinary", "kinds_toxic"]


def _pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sizes = np.array([len(t.as_buffer()) for t in batch["text"]], np.int64)
        cuts = (np.flatnonzero(np.diff(np.cumsum(sizes) // PIECE_BYTES)) + 1).tolist()
        for a, b in zip([0, *cuts], [*cuts, batch.num_rows]):
            yield batch.slice(a, b - a)


def _neighbours(texts: pa.Array, hashes: RunHashes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashes of every two neighbouring words, edges included, and the number of their text."""
    line = _EDGE + b"".join(t.as_py().translate(_FOLD) + b" " + _EDGE for t in texts)
    signs = np.frombuffer(line, np.uint8)
    turns = np.flatnonzero(np.diff((signs != 32).astype(np.int8), prepend=0, append=0))
    starts, ends = turns[::2], turns[1::2]
    words, edge = hashes.of(line, starts, ends), signs[starts] == 1
    told = ~(edge[:-1] & edge[1:])  # a text without words has no pairs
    return words[:-1][told], words[1:][told], np.cumsum(edge)[:-1][told] - 1


def _keys(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    x = first.view(np.uint64) * np.uint64(0x9E3779B97F4A7C15) + second.view(np.uint64)
    x = (x ^ x >> np.uint64(32)) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ x >> np.uint64(32)


def _blocks(keys: np.ndarray, n: int) -> np.ndarray:
    return ((keys.view(np.uint64) >> np.uint64(32)) % np.uint64(n)).astype(np.int32)


def _sums(keys: np.ndarray, *columns: np.ndarray) -> tuple[np.ndarray, list[np.ndarray]]:
    """Where each different key stands first, and the sums of ``columns`` per key."""
    order = np.argsort(keys, kind="stable")
    ordered = keys[order]
    starts = np.flatnonzero(np.concatenate((np.ones(min(len(keys), 1), bool), ordered[1:] != ordered[:-1])))
    return order[starts], [np.add.reduceat(c[order].astype(np.int64), starts) if len(starts) else c[:0] for c in columns]


def _counts(docs: DataFrame) -> DataFrame:
    """Counts of ``docs`` (text, toxic: 0, 1 or null): whole ones for pairs, and parts to add up for words (``first`` is null).

    ``ordinary`` and ``toxic`` are the texts of a class that use the word or pair.
    A word also has the number of different words before it anywhere, and the
    uses and kinds of the pairs it begins in either class.
    """
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    n = max(LEAST_BLOCKS, size // BLOCK_BYTES)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes = RunHashes()
        for part in _pieces(batches):
            first, second, owner = _neighbours(part["text"], hashes)
            first, second, owner = np.concatenate((first, np.zeros_like(first))), np.tile(second, 2), np.tile(owner, 2)
            keys = _keys(first, second)
            order = np.argsort(keys, kind="stable")  # texts stay in order
            keys, owner = keys[order], owner[order]
            again = np.concatenate(([False], (keys[1:] == keys[:-1]) & (owner[1:] == owner[:-1])))[: len(keys)]
            order, keys, label = order[~again], keys[~again], part["toxic"].fill_null(-1).to_numpy()[owner[~again]]
            at, (ordinary, toxic) = _sums(keys, label == 0, label == 1)
            block = _blocks(keys[at], n)
            by_block = np.argsort(block, kind="stable")
            rows = np.empty(len(at), _PAIR)
            for name, column in zip(_PAIR.names, (first[order[at]].view(np.int64), second[order[at]].view(np.int64), ordinary, toxic)):
                rows[name] = column[by_block]
            ends = np.cumsum(np.bincount(block, minlength=n))
            packed = [rows[a:b].tobytes() for a, b in zip([0, *ends[:-1]], ends)]
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(n, dtype=np.int32)), pa.array(packed, pa.binary())], names=["block", "pairs"])

    names = ["key", "first", "word", *_SUMS]

    def merged(key: tuple, table: pa.Table) -> pa.Table:
        rows = np.frombuffer(b"".join(table["pairs"].to_pylist()), _PAIR)
        keys = _keys(np.ascontiguousarray(rows["first"]), np.ascontiguousarray(rows["second"]))
        at, (ordinary, toxic) = _sums(keys, rows["ordinary"], rows["toxic"])
        first, second, none = rows["first"][at], rows["second"][at], np.zeros(len(at), np.int64)
        pair = first != 0
        both = np.concatenate((second, first))
        of_second = [pair, ordinary * ~pair, toxic * ~pair, none, none, none, none]
        of_first = [none, none, none, ordinary, toxic, ordinary > 0, toxic > 0]
        of, sums = _sums(both, *[np.concatenate(c) for c in zip(of_second, of_first)])
        word = both[of]
        words = pa.table([_keys(np.zeros_like(word), word).view(np.int64), pa.nulls(len(of), pa.int64()), word, *sums], names=names)
        told = pair & (ordinary + toxic > 0)
        columns = [keys[at].view(np.int64), first, second, none, ordinary, toxic, none, none, none, none]
        return pa.concat_tables([words.filter(pa.array(word != 0)), pa.table([c[told] for c in columns], names=names)])

    return docs.select("text", "toxic").transform(arrow_map, cut, "block int, pairs binary").groupBy("block").applyInArrow(
        merged, ", ".join(f"{name} long" for name in names)
    )


def _discounted(ratio: Column, uses: list[Column], sizes: list[Column]) -> Column:
    """``ratio``, weakened the more the likelier it is that ``uses`` differ by chance."""
    share = (uses[0] + uses[1]) / (sizes[0] + sizes[1])
    surprise = 2 * sum(F.when(u > 0, u * F.log(u / (share * size))).otherwise(0.0) for u, size in zip(uses, sizes))
    return F.when(surprise > 0, ratio * surprise / (surprise + DOUBT)).otherwise(0.0)


def fit_values(docs: DataFrame) -> DataFrame:
    """``key`` and ``value`` of words and pairs: what each adds to the log-likelihood ratio of toxic to ordinary.

    A pair's value comes on top of that of its second word.
    """
    counts, classes = staged(_counts(docs), "pair-counts"), ("ordinary", "toxic")
    words = staged(counts.filter("first IS NULL").groupBy("key", "word").agg(*[F.sum(c).alias(c) for c in _SUMS]), "word-counts")
    total = words.agg(
        *[F.sum(c).alias(c) for c in _SUMS[:3]], *[F.count_if(F.col(c) > 0).alias(f"{c}_words") for c in classes]
    ).first()
    sizes = {c: float(max(total[c] or 0, 1)) for c in classes}

    def chance(c: str) -> Column:
        shared = F.col("before") / float(total["before"] or 1)
        return (F.greatest(F.col(c) - DISCOUNT, F.lit(0.0)) + DISCOUNT * max(total[f"{c}_words"], 1) * shared) / sizes[c]

    words = words.select("*", *[chance(c).alias(f"chance_{c}") for c in classes])
    of_word = _discounted(
        F.log(F.col("chance_toxic") / F.col("chance_ordinary")), [F.col(c) for c in classes], [F.lit(sizes[c]) for c in classes]
    )
    a = words.select(F.col("word").alias("a_word"), *_SUMS[3:])
    b = words.select(F.col("word").alias("b_word"), *[f"chance_{c}" for c in classes])
    pairs = counts.filter("first IS NOT NULL").select("key", "first", "word", *classes)
    pairs = pairs.join(a, F.col("first") == F.col("a_word")).join(b, F.col("word") == F.col("b_word"))

    def gain(c: str) -> Column:
        """Log of how much likelier the second word is after the first than in any place."""
        kept = F.greatest(F.col(c) - DISCOUNT, F.lit(0.0)) / F.col(f"pairs_{c}") / F.col(f"chance_{c}")
        return F.when(F.col(f"pairs_{c}") > 0, F.log(kept + DISCOUNT * F.col(f"kinds_{c}") / F.col(f"pairs_{c}"))).otherwise(0.0)

    of_pair = _discounted(gain("toxic") - gain("ordinary"), [F.col(c) for c in classes], [F.greatest(F.col(f"pairs_{c}"), F.lit(1)) for c in classes])
    return words.select("key", of_word.alias("value")).union(pairs.select("key", of_pair.alias("value"))).filter("value != 0")


def _evidence(docs: DataFrame, values: DataFrame) -> DataFrame:
    """``doc_id``, the sums of a text's values for ``words`` and ``pairs``, and its ``size`` in words, for every row of ``docs``."""
    n = max(LEAST_BLOCKS, values.count() // BLOCK_VALUES)

    def asked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes = RunHashes()
        for part in _pieces(batches):
            first, second, owner = _neighbours(part["text"], hashes)
            keys = np.concatenate((_keys(np.zeros_like(first), second), _keys(first, second)))
            place = _blocks(keys, n).astype(np.int64) * 2 * part.num_rows + np.concatenate((owner, owner + part.num_rows))
            keys = keys[np.argsort(place, kind="stable")]
            sizes = np.bincount(place, minlength=n * 2 * part.num_rows).reshape(n, -1).astype(np.int32)
            ends = np.cumsum(sizes.sum(axis=1))
            rows, ids = part["row"].to_numpy().tobytes(), part["doc_id"].to_pylist()
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array(np.arange(n, dtype=np.int32)), pa.array([rows] * n, pa.binary()), pa.array([ids] * n, pa.list_(pa.int64())),
                    pa.array([s.tobytes() for s in sizes], pa.binary()),
                    pa.array([keys[a:b].tobytes() for a, b in zip([0, *ends[:-1]], ends)], pa.binary()),
                ],
                names=["block", "rows", "ids", "sizes", "keys"],
            )

    def numbered(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays(
                [pa.array(_blocks(batch["key"].to_numpy(), n)), batch["key"], batch["value"]], names=["block", "key", "value"]
            )

    def answered(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block, parts, keys, values = None, [], np.zeros(0, np.int64), np.zeros(0)
        for batch in batches:
            of, is_value = batch["block"].to_numpy(), batch["key"].is_valid().to_numpy(zero_copy_only=False)
            turns = np.flatnonzero((of[1:] != of[:-1]) | (is_value[1:] != is_value[:-1])) + 1
            for a, b in zip([0, *turns.tolist()], [*turns.tolist(), len(of)]):
                if a == b:
                    continue
                if of[a] != block:
                    block, parts, keys, values = of[a], [], np.zeros(0, np.int64), np.zeros(0)
                run = batch.slice(a, b - a)
                if is_value[a]:
                    parts.append((run["key"].to_numpy(), run["value"].to_numpy()))
                    continue
                if parts:
                    keys, values = (np.concatenate(c) for c in zip(*parts))
                    parts = []
                for rows, ids, sizes, wanted in zip(run["rows"], run["ids"], run["sizes"], run["keys"]):
                    rows, sizes, wanted = (np.frombuffer(x.as_buffer(), t) for x, t in ((rows, np.int64), (sizes, np.int32), (wanted, np.int64)))
                    found = np.zeros(len(wanted))
                    if len(keys):
                        at = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
                        found = np.where(keys[at] == wanted, values[at], 0.0)
                    sums = np.bincount(np.repeat(np.arange(len(sizes)), sizes), found, minlength=len(sizes)).reshape(2, -1)
                    told = (sizes.reshape(2, -1).sum(axis=0) > 0) | (block == 0)  # every text is told of at least once
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(rows[told]), ids.values.filter(pa.array(told)), *[pa.array(x[told]) for x in (*sums, sizes[: len(rows)].astype(np.int64))]],
                        names=["row", "doc_id", "words", "pairs", "size"],
                    )

    questions = docs.withColumn("row", F.monotonically_increasing_id()).transform(
        arrow_map, asked, "block int, rows binary, ids array<long>, sizes binary, keys binary"
    )
    known = values.transform(arrow_map, numbered, "block int, key long, value double")
    return (
        known.unionByName(questions, allowMissingColumns=True)
        .repartition(n, "block")
        .sortWithinPartitions("block", F.col("key").asc_nulls_last())
        .transform(arrow_map, answered, "row long, doc_id long, words double, pairs double, size long")
        .groupBy("row", "doc_id").agg(*[F.sum(c).alias(c) for c in ("words", "pairs", "size")])
    )


def _calibrated(features: np.ndarray, toxic: np.ndarray) -> list[float]:
    """Weights of a logistic curve from ``features`` to the chance of label 1."""
    w = np.zeros(features.shape[1])
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(features @ w, -30, 30)))
        step = np.linalg.solve((features.T * (p * (1 - p))) @ features + 1e-2 * np.eye(len(w)), features.T @ (toxic - p) - 1e-2 * w)
        w += np.clip(step, -5, 5)
    return w.tolist()


def toxicity_scores(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``doc_id`` and ``score``, the chance that a text is toxic, for every row of ``docs``.

    ``labels`` (doc_id, toxic) holds the labels to learn from, 0 or 1; others are
    ignored, and of repeated ones the larger counts.  Three quarters of the
    labelled documents fit the models, the rest the curve that turns evidence,
    normalised by length, into a chance.  Null and empty texts get the score of a
    text without evidence.  Without labels of both kinds every score is the share
    of toxic labels, or 0.
    """
    usable = labels.filter("toxic IN (0, 1) AND doc_id IS NOT NULL").groupBy(F.col("doc_id").cast("long").alias("labelled_id")).agg(
        F.max("toxic").cast("int").alias("label")
    )
    least, most = usable.agg(F.min("label"), F.max("label")).first()
    own = document_bytes(docs)
    if least == most:
        return own.select("doc_id", F.lit(float(most or 0)).alias("score"))
    fitting = F.pmod(F.xxhash64("labelled_id"), F.lit(4)) > 0
    joined = own.join(usable, own["doc_id"] == usable["labelled_id"], "left")
    values = staged(fit_values(joined.select("text", F.when(fitting, F.col("label")).alias("toxic"))), "toxicity-values")
    length = F.sqrt(F.greatest(F.col("size"), F.lit(1)))
    judged = staged(
        _evidence(own, values).select("doc_id", (F.col("words") / length).alias("words"), (F.col("pairs") / length).alias("pairs"), length.alias("length")),
        "toxicity-evidence",
    )
    curve = judged.join(usable.filter(~fitting), F.col("doc_id") == F.col("labelled_id")).orderBy(F.xxhash64("doc_id"), "doc_id").limit(CURVE_TEXTS)
    features = ["words", "pairs", "length"]
    *columns, toxic = (c.to_numpy() for c in curve.select(*features, "label").toArrow().columns)
    *weights, intercept = _calibrated(np.stack((*columns, np.ones(len(toxic))), axis=1), toxic)
    return judged.select(
        "doc_id", (1 / (1 + F.exp(-sum((w * F.col(c) for w, c in zip(weights, features)), F.lit(intercept))))).alias("score")
    )

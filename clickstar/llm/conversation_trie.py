"""The tree of shared conversation beginnings, and what caching them would save.

Conversations that begin with the same turns share the nodes for these turns.
A node's figures say how many conversations run through it, where they end and
how much text its subtree would spare a model that remembers shared beginnings.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from clickstar.llm.subtree_totals import subtree_totals
from clickstar.llm.text import arrow_map, staged


def _prefixes(turns: DataFrame, conversations: DataFrame | None) -> DataFrame:
    """Every beginning of every conversation: conv_id, depth, a 128-bit key, code points of its last text, length.

    The key adds up hashes of each turn and its place, so it needs no text beyond the turn itself.
    """
    said = [F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))]
    rows = turns.filter("conv_id IS NOT NULL").select(
        F.col("conv_id").cast("long").alias("conv_id"), F.lit(1).alias("said"), "turn",
        F.xxhash64(F.lit(1), *said).alias("a"), F.xxhash64(F.lit(2), *said).alias("b"), F.char_length(said[1]).alias("points"),
    )
    ids = turns if conversations is None else turns.select("conv_id").unionByName(conversations.select("conv_id"))
    starts = ids.filter("conv_id IS NOT NULL").select(F.col("conv_id").cast("long").alias("conv_id")).distinct().select(
        "conv_id", F.lit(0).alias("said"), F.lit(None).cast(turns.schema["turn"].dataType).alias("turn"),
        F.lit(0).cast("long").alias("a"), F.lit(0).cast("long").alias("b"), F.lit(0).alias("points"),
    )
    own = Window.partitionBy("conv_id")
    order = own.orderBy("said", "turn", "a", "b")
    so_far = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    placed = rows.unionByName(starts).withColumn("depth", F.row_number().over(order).cast("long") - 1)

    def total(hashed: str):
        return F.sum(F.xxhash64("depth", hashed).cast("decimal(20,0)")).over(so_far)

    sums = placed.withColumns({"x": total("a"), "y": total("b"), "length": F.count(F.lit(1)).over(own) - 1})
    return sums.select(
        "conv_id", "depth", F.xxhash64(F.lit(1), "depth", "x", "y").alias("key_a"), F.xxhash64(F.lit(2), "depth", "x", "y").alias("key_b"),
        F.col("points").cast("long").alias("points"), "length",
    )


def _id_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sorted ids as text, one row per node and batch."""
    for batch in batches:
        if not batch.num_rows:
            continue
        a, b, ids = (batch[c].to_numpy() for c in ("key_a", "key_b", "conv_id"))
        cuts = np.flatnonzero((a[1:] != a[:-1]) | (b[1:] != b[:-1])) + 1
        starts = np.concatenate(([0], cuts))
        texts = [",".join(map(str, run.tolist())) for run in np.split(ids, cuts)]
        yield pa.RecordBatch.from_arrays(
            [pa.array(a[starts]), pa.array(b[starts]), pa.array(ids[starts]), pa.array(texts, pa.large_string()).cast(pa.string())],
            names=["key_a", "key_b", "first_id", "ids"],
        )


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """SHA-256 over the runs of each node, which come in order; holds one run at a time."""
    names = ["key_a", "key_b", "ends_sha256"]
    key, state = None, None
    for batch in batches:
        done = []
        for a, b, ids in zip(*(batch[c].to_pylist() for c in ("key_a", "key_b", "ids"))):
            if key == (a, b):
                state.update(f",{ids}".encode())
                continue
            if key:
                done.append((*key, state.hexdigest()))
            key, state = (a, b), hashlib.sha256(ids.encode())
        if done:
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*done)], names=names)
    if key:
        yield pa.RecordBatch.from_arrays([pa.array([v]) for v in (*key, state.hexdigest())], names=names)


def _end_digests(prefixes: DataFrame) -> DataFrame:
    """Per node, the digest of the ids of all conversations that end there.

    Ids are spread by node and id, so a conversation copied very often is not one task's work.
    """
    runs = (
        prefixes.filter("depth = length").select("key_a", "key_b", "conv_id")
        .repartitionByRange("key_a", "key_b", "conv_id").sortWithinPartitions("key_a", "key_b", "conv_id")
        .transform(arrow_map, _id_runs, "key_a long, key_b long, first_id long, ids string")
    )
    return (
        runs.repartition("key_a", "key_b").sortWithinPartitions("key_a", "key_b", "first_id")
        .transform(arrow_map, _digests, "key_a long, key_b long, ends_sha256 string")
    )


def prefix_tree(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row per distinct beginning of the conversations in ``turns`` (conv_id, turn, role, text).

    Turns are ordered by ``turn``, null first; null roles and texts are empty.
    Repeated rows are turns of their own; rows with equal ``turn`` come in a
    fixed order.  ``conversations`` may add ids (conv_id) without any turn.
    Rows without a conv_id belong to no conversation.  Further columns are ignored.

    Returns conv_id (the smallest conversation that begins so), depth,
    parent_conv_id (null at the root, the beginning without turns), n_convs,
    n_children, n_leaves (childless nodes of the subtree), saved_tokens (summed
    over the subtree: the code points of a node's last text for each conversation
    but one) and ends_sha256 (of the comma-joined ids of conversations that end here).
    """
    prefixes = staged(_prefixes(turns, conversations), "beginnings")
    shared = staged(
        prefixes.groupBy("key_a", "key_b").agg(
            F.min("conv_id").alias("owner"), F.count(F.lit(1)).alias("n_convs"), F.min("points").alias("points")
        ),
        "shared-beginnings",
    )
    owners = shared.select(F.col("owner").alias("conv_id")).distinct()
    steps = Window.partitionBy("conv_id").orderBy("depth")
    paths = staged(
        prefixes.select("conv_id", "depth", "key_a", "key_b").join(owners, "conv_id", "left_semi").join(shared, ["key_a", "key_b"])
        .withColumn("parent_conv_id", F.lag("owner").over(steps)),
        "owned-beginnings",
    )
    own = paths.filter("conv_id = owner").drop("owner")
    children = own.filter("depth > 0").groupBy(F.col("parent_conv_id").alias("conv_id"), (F.col("depth") - 1).alias("depth")).agg(
        F.count(F.lit(1)).alias("n_children")
    )
    nodes = staged(
        own.join(children, ["conv_id", "depth"], "left").select(
            "conv_id", "depth", "parent_conv_id", "n_convs", F.coalesce("n_children", F.lit(0)).alias("n_children"),
            F.col("n_children").isNull().cast("long").alias("n_leaves"),
            ((F.col("n_convs") - 1) * F.col("points")).alias("saved_tokens"), "key_a", "key_b",
        ),
        "nodes",
    )
    measures = ["n_leaves", "saved_tokens"]
    totals = subtree_totals(nodes.select("conv_id", "depth", "parent_conv_id", *measures), paths.select("conv_id", "depth", "owner"), measures)
    return (
        nodes.drop(*measures).join(totals, ["conv_id", "depth"]).join(_end_digests(prefixes), ["key_a", "key_b"], "left")
        .select(
            "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", *measures,
            F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256"),
        )
    )

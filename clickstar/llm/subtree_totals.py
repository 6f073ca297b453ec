"""Sums over all subtrees of a forest that is too large, or too deep, for one machine.

The forest is cut into pieces of bounded size, each a whole subtree.  A task
sums a piece by centroid decomposition: it splits the piece at the node that
halves it, gives the total of the part below to every node from there up to the
top, and goes on with the parts, so even a single long chain takes few steps.
What lies above the pieces is a much smaller forest, summed in the same way with
the pieces' totals added in.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickstar.llm.text import arrow_map, staged

# Nodes a task sums in memory at once, and the largest piece.
PIECE_NODES = 20_000


def centroid_totals(parent: list[int], values: list[int]) -> list[int]:
    """For every node, the sum of ``values`` over it and all nodes below it.

    ``parent`` holds the number of each node's parent, or -1 at the top of a
    tree; parents come before their children.
    """
    totals = [0] * len(parent)
    trees: dict[int, list[int]] = {}
    top = list(range(len(parent)))
    for node, above in enumerate(parent):
        if above >= 0:
            top[node] = top[above]
        trees.setdefault(top[node], []).append(node)
    parts = list(trees.values())
    while parts:
        part = parts.pop()
        if len(part) == 1:
            totals[part[0]] += values[part[0]]
            continue
        size = dict.fromkeys(part, 1)
        for node in reversed(part[1:]):
            size[parent[node]] += size[node]
        # Nodes with half of the part below them form one path; its end is the centroid.
        centre = next(node for node in reversed(part) if 2 * size[node] >= len(part))
        branch, below, rest = {centre: centre}, {}, []
        for node in part:
            above = parent[node]
            if node == centre:
                continue
            if node > centre and above in branch:
                branch[node] = node if above == centre else branch[above]
                below.setdefault(branch[node], []).append(node)
            else:
                rest.append(node)
        total = sum(values[node] for node in branch)
        node = centre
        while node != part[0]:
            totals[node] += total
            node = parent[node]
        totals[node] += total
        parts.extend(below.values())
        if rest:
            parts.append(rest)
    return totals


def _whole_pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Rows sorted by piece, in tables that never end inside a piece."""
    held: list[pa.RecordBatch] = []
    for batch in chain(batches, [None]):
        if batch is None:
            if held:
                yield pa.Table.from_batches(held)
            return
        keys = [batch[name].to_numpy() for name in ("piece", "piece_depth")]
        last = np.flatnonzero((keys[0] != keys[0][-1]) | (keys[1] != keys[1][-1])) if batch.num_rows else np.zeros(0, int)
        start = int(last[-1]) + 1 if len(last) else 0
        if held and batch.num_rows and any(held[-1][n][-1].as_py() != batch[n][0].as_py() for n in ("piece", "piece_depth")):
            yield pa.Table.from_batches(held)
            held = []
        if start:
            yield pa.Table.from_batches([*held, batch.slice(0, start)])
            held = []
        if batch.num_rows > start:
            held.append(batch.slice(start))


def _summed(pieces: DataFrame, measures: list[str]) -> DataFrame:
    """Subtree sums of all nodes of the pieces, each piece within one task."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in _whole_pieces(batches):
            number: dict[tuple[int, int], int] = {}
            parent = []
            columns = (table[c].to_pylist() for c in ("conv_id", "depth", "parent_conv_id", "piece_depth"))
            for k, (conv, depth, above, top) in enumerate(zip(*columns)):
                number[conv, depth] = k
                parent.append(-1 if depth == top else number[above, depth - 1])
            sums = [pa.array(centroid_totals(parent, table[m].to_pylist()), pa.int64()) for m in measures]
            batch = table.select(["conv_id", "depth", "parent_conv_id"]).combine_chunks().to_batches()[0]
            is_top = pa.array([p < 0 for p in parent])
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, is_top, *sums], names=["conv_id", "depth", "parent_conv_id", "is_top", *measures]
            )

    kinds = ", ".join(f"{m} long" for m in measures)
    return (
        pieces.select("piece", "piece_depth", "conv_id", "depth", "parent_conv_id", *measures)
        .repartition("piece", "piece_depth")
        .sortWithinPartitions("piece", "piece_depth", "depth")
        .transform(arrow_map, run, f"conv_id long, depth long, parent_conv_id long, is_top boolean, {kinds}")
    )


def subtree_totals(nodes: DataFrame, paths: DataFrame, measures: list[str], piece_nodes: int = PIECE_NODES) -> DataFrame:
    """``conv_id``, ``depth`` and, for each of ``measures`` (long), its sum over the node's subtree.

    A node is named by its ``depth`` and one path that runs through it and on to
    a node below which the path owns no more: ``nodes`` has conv_id (the path),
    depth, parent_conv_id (null at the top) and the measures.  ``paths`` says
    for every path (conv_id) and depth which path owns the node there (owner).
    """
    done: list[DataFrame] = []
    while True:
        ends = nodes.groupBy("conv_id").agg(F.max("depth").alias("end"))
        paths = staged(paths.join(ends, "conv_id").filter("depth <= end").select("conv_id", "depth", "owner", "end"), "paths")
        # Every node below is the own node of some path through here, so this is no less than their number.
        large = (
            paths.groupBy("owner", "depth").agg(F.sum(F.col("end") - F.col("depth") + 1).alias("below"))
            .filter(F.col("below") > piece_nodes).select("owner", "depth", F.lit(True).alias("large"))
        )
        tops = (
            paths.join(large, ["owner", "depth"], "left").filter("large IS NULL")
            .groupBy("conv_id").agg(F.min(F.struct("depth", "owner")).alias("top"))
            .select("conv_id", F.col("top.owner").alias("piece"), F.col("top.depth").alias("piece_depth"))
        )
        placed = staged(nodes.join(tops, "conv_id", "left"), "placed-nodes")
        summed = staged(_summed(placed.filter("depth >= piece_depth"), measures), "summed-pieces")
        done.append(summed.select("conv_id", "depth", *measures))
        above = placed.filter("piece_depth IS NULL OR depth < piece_depth").drop("piece", "piece_depth")
        if above.isEmpty():
            break
        gained = (
            summed.filter("is_top").groupBy(F.col("parent_conv_id").alias("conv_id"), (F.col("depth") - 1).alias("depth"))
            .agg(*[F.sum(m).alias(f"more_{m}") for m in measures])
        )
        nodes = staged(
            above.join(gained, ["conv_id", "depth"], "left").select(
                "conv_id", "depth", "parent_conv_id", *[(F.col(m) + F.coalesce(f"more_{m}", F.lit(0))).alias(m) for m in measures]
            ),
            "upper-nodes",
        )
        paths = paths.select("conv_id", "depth", "owner")
    out = done[0]
    for more in done[1:]:
        out = out.unionByName(more)
    return out

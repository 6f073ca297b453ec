"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickstar.llm.text import staged


def _to_smallest(edges: DataFrame, both_ways: bool) -> DataFrame:
    """Reconnect every node's neighbours to the smallest of them.

    The smallest neighbour is found by a map-side combined aggregation and
    joined back, so a node with very many neighbours is never one group.
    """
    sides = edges
    if both_ways:
        sides = edges.unionByName(edges.select(F.col("low").alias("high"), F.col("high").alias("low")))
    least = sides.groupBy("high").agg(F.min("low").alias("least")).select(
        F.col("high").alias("node"), F.least("high", "least").alias("least")
    )
    joined = sides.join(least, sides["high"] == least["node"])
    if both_ways:
        moved = joined.filter("low > high").select(F.col("low").alias("high"), F.col("least").alias("low"))
    else:
        moved = joined.select(F.col("low").alias("high"), F.col("least").alias("low")).unionByName(
            joined.select("high", F.col("least").alias("low"))
        )
    return moved.filter("high > low").distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``component``, the smallest node it reaches, for all nodes of ``links`` (a, b).

    Alternates two steps that shrink every component to a star around its
    smallest node; ends when a whole round changes nothing.  Nodes that are
    alone, self-links and null ends give no row, and the result is the same for
    repeated links.
    """
    edges = staged(
        links.filter("a <> b").select(F.greatest("a", "b").alias("high"), F.least("a", "b").alias("low")).distinct(),
        "links",
    )
    mark = F.struct(F.count(F.lit(1)).alias("n"), F.bit_xor(F.xxhash64("high", "low")).alias("x"))
    before = edges.agg(mark).first()[0]
    while before["n"]:
        edges = staged(_to_smallest(_to_smallest(edges, True), False), "links")
        after = edges.agg(mark).first()[0]
        if after == before:
            break
        before = after
    return edges.select(F.col("high").alias("node"), F.col("low").alias("component")).unionByName(
        edges.select(F.col("low").alias("node"), F.col("low").alias("component")).distinct()
    )

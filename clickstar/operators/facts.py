"""Fact rows: counting views per grain, fact ids, and additive merges."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickstar.functions.keys import grain_fact_id, legacy_fact_id
from clickstar.schemas import GRAIN

FACT_COLUMNS = ["id", *GRAIN, "total_view"]


def count_views(rows: DataFrame, grain: Sequence[str] = GRAIN) -> DataFrame:
    """Number of rows per grain as ``total_view``.

    Spark plans a partial (map-side) and a final hash aggregation, so a hot
    grain shrinks to one row per task before the shuffle.  Null grain values
    form their own groups.
    """
    return rows.groupBy(*grain).agg(F.count(F.lit(1)).cast("long").alias("total_view"))


def legacy_id_column():
    return legacy_fact_id(
        F.col("date_id"),
        F.col("territory_id"),
        F.col("product_id"),
        F.col("browser_id"),
        F.col("os_id"),
        F.col("referrer_url"),
        F.col("current_url"),
    )


def with_fact_ids(facts: DataFrame, grain: Sequence[str] = GRAIN) -> DataFrame:
    """Add ``id`` (digest of the full grain) and ``legacy_id`` (digest without the store)."""
    return facts.withColumn("id", grain_fact_id(grain)).withColumn("legacy_id", legacy_id_column())


def fact_view(rows: DataFrame, grain: Sequence[str] = GRAIN) -> DataFrame:
    """Views per grain with the default id first: id, grain..., total_view."""
    counted = count_views(rows, grain)
    return counted.select(grain_fact_id(grain).alias("id"), *grain, "total_view")


def merge_facts(
    parts: DataFrame,
    key: Sequence[str],
    order: Sequence[str],
    attributes: Sequence[str],
) -> DataFrame:
    """Fold fact rows that share ``key``: counts add, the first row by ``order`` keeps its attributes.

    ``parts`` is the union of the stored table and batch deltas, each row
    tagged with its position in ``order`` (for example a batch rank, then the
    store).  ``min_by`` and ``sum`` both aggregate partially before the
    shuffle.  Counts are 64-bit and never wrap.
    """
    ordering = F.struct(*[F.col(c) for c in order])
    picked = F.min_by(F.struct(*[F.col(c) for c in attributes]), ordering).alias("_attrs")
    agg = parts.groupBy(*key).agg(F.sum("total_view").cast("long").alias("total_view"), picked)
    return agg.select(*key, *[F.col("_attrs")[c].alias(c) for c in attributes], "total_view")


def additive_upsert(
    table: DataFrame,
    batches: DataFrame,
    key: Sequence[str] = ("id",),
    batch_order: str = "batch_id",
) -> DataFrame:
    """Merge batch fact counts into a fact table keyed by ``key``.

    A key already in ``table`` keeps its stored columns and adds the batch
    counts; a new key takes the columns of its earliest batch row, lowest
    store first.  ``batches`` carries ``batch_order``; the table ranks before
    every batch.  Rows of the table untouched by the batches are unchanged.
    """
    attrs = [c for c in FACT_COLUMNS if c not in key and c != "total_view"]
    stored = table.select(*FACT_COLUMNS).withColumn("_rank", F.lit(None).cast("long"))
    incoming = batches.select(*FACT_COLUMNS, F.col(batch_order).cast("long").alias("_rank"))
    # The stored row sorts first: false < true on the "is a batch row" flag.
    parts = stored.unionByName(incoming).withColumn("_is_batch", F.col("_rank").isNotNull())
    merged = merge_facts(parts, list(key), ["_is_batch", "_rank", "store_id"], attrs)
    return merged.select(*FACT_COLUMNS)

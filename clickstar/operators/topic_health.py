"""Is the topic whole, and is anything waiting?  Reports over message positions; values are never read."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from clickstar.operators.joins import broadcast_if_small
from clickstar.sources.topic import assign_batches


def lost_offsets(messages: DataFrame, block: int = 1_000_000) -> DataFrame:
    """Unbroken runs of offsets that no message of one topic has, per partition.

    Offsets below the first message or above the last one are not judged.
    Neighbours are compared within blocks of ``block`` offsets; only the first
    message of each block and those behind a gap are compared beyond it, so one
    busy partition is shared by many tasks.
    """
    offset = F.col("msg_offset")
    here = F.struct("msg_offset", "msg_time")
    in_block = Window.partitionBy("topic_partition", "block")
    edges = (
        messages.select("topic_partition", "msg_offset", "msg_time", F.floor(offset / block).alias("block"))
        .withColumn("before", F.lag(here).over(in_block.orderBy("msg_offset")))
        .withColumn("last", F.max(here).over(in_block))
        .withColumn("opens", F.col("before").isNull())
        .filter(F.col("opens") | (offset - F.col("before.msg_offset") > 1))
    )
    block_before = F.lag("last").over(Window.partitionBy("topic_partition", "opens").orderBy("msg_offset"))
    runs = edges.withColumn("before", F.when(F.col("opens"), block_before).otherwise(F.col("before")))
    missing = offset - F.col("before.msg_offset") - 1
    return runs.filter(missing > 0).select(
        "topic_partition",
        (F.col("before.msg_offset") + 1).alias("first_missing"),
        (offset - 1).alias("last_missing"),
        missing.alias("missing"),
        F.col("before.msg_time").alias("before_time"),
        F.col("msg_time").alias("after_time"),
    )


def silent_partitions(messages: DataFrame, silence: timedelta, as_of: datetime | None = None) -> DataFrame:
    """Partitions whose newest message is more than ``silence`` older than ``as_of`` (default: the newest of all)."""
    newest = messages.groupBy("topic_partition").agg(F.max("msg_time").alias("newest_time"))
    newest_of_all = F.max("newest_time").over(Window.partitionBy())  # over one row per partition
    newest = newest.withColumn("as_of", newest_of_all if as_of is None else F.lit(as_of))
    return newest.filter(F.col("newest_time") < F.col("as_of") - F.lit(silence)).select("topic_partition", "newest_time")


def unfinished_batches(messages: DataFrame, ranges: DataFrame) -> DataFrame:
    """Batches with offset ranges that were planned but never committed, and how many ``messages`` those hold."""
    planned = ranges.filter(~F.col("committed")).drop("committed")
    held = assign_batches(messages.select("topic_partition", "msg_offset"), planned).groupBy("batch_id").agg(F.count(F.lit(1)).alias("n"))
    return planned.select("batch_id").distinct().join(held, "batch_id", "left").select(
        "batch_id", F.coalesce("n", F.lit(0)).alias("messages")
    )


def backlog(messages: DataFrame, points: DataFrame) -> DataFrame:
    """Per partition with messages, those waiting at or after its resume point and their time range.

    ``points`` has the start offset per partition; a partition without one
    waits as a whole, from its lowest offset.
    """
    starts = broadcast_if_small(points.select(F.col("topic_partition").alias("of"), "start_offset"))
    joined = messages.select("topic_partition", "msg_offset", "msg_time").join(
        starts, F.col("topic_partition") == F.col("of"), "left"
    )
    waits = F.col("start_offset").isNull() | (F.col("msg_offset") >= F.col("start_offset"))
    time = F.when(waits, F.col("msg_time"))
    return joined.groupBy("topic_partition").agg(
        F.coalesce(F.max("start_offset"), F.min("msg_offset")).alias("resume_offset"),
        F.count_if(waits).alias("waiting"),
        F.min(time).alias("oldest_time"),
        F.max(time).alias("newest_time"),
    )

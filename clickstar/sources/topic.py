"""Reading the behaviour topic: whole, as a bounded offset range, or as a stream.

Two physical forms are supported:

* **Kafka** -- ``format("kafka")``, for production.  Offsets, rate limits and
  restarts are Spark's own.
* **Topic folder** -- Parquet files with the columns of ``TOPIC_SCHEMA``.  It
  stands in for a topic where no broker is reachable; a file-stream source
  replays it with ``maxFilesPerTrigger``, and files are written with at most
  a fixed number of messages each, so a cap per file and a cap on files per
  trigger bound every micro-batch.

Either way the stream yields the columns ``topic, topic_partition,
msg_offset, msg_key, value, msg_time``.
"""

from __future__ import annotations

import json
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from clickstar.functions.text import utf8_text
from clickstar.operators.joins import broadcast_if_small
from clickstar.schemas import TOPIC_SCHEMA
from clickstar.sinks import fs

SOURCE_TOPIC = "spark"
RELAY_TOPIC = "airflow"

EARLIEST = -2  # how Kafka writes the first offset of a partition

TOPIC_COLUMNS = [f.name for f in TOPIC_SCHEMA.fields]


def messages_of(messages: DataFrame, topic: str = SOURCE_TOPIC) -> DataFrame:
    """Messages of one topic from a message table (filter pushed to the scan)."""
    return messages.filter(F.col("topic") == F.lit(topic))


def stage_topic_folder(messages: DataFrame, path: str, messages_per_file: int) -> None:
    """Write messages as a topic folder whose files hold at most ``messages_per_file`` each.

    Files are sorted by partition and offset, so a file covers a contiguous
    run of offsets, and dated in that order, which is the order a file stream
    reads them in.  The folder can then be replayed by ``read_topic_stream``.
    """
    (
        messages.select(*TOPIC_COLUMNS)
        .repartitionByRange("topic_partition", "msg_offset")
        .sortWithinPartitions("topic_partition", "msg_offset")
        .write.mode("overwrite")
        .option("maxRecordsPerFile", int(messages_per_file))
        .parquet(path)
    )
    fs.date_by_name(messages.sparkSession, path)


def read_topic_stream(
    spark: SparkSession,
    *,
    topic: str = SOURCE_TOPIC,
    folder: str | None = None,
    kafka_options: Mapping[str, str] | None = None,
    max_offsets: int | None = None,
    messages_per_file: int | None = None,
    starting_offsets: str = "earliest",
) -> DataFrame:
    """The behaviour topic as an unbounded stream of raw messages.

    With ``kafka_options`` (``kafka.bootstrap.servers`` and security settings)
    it subscribes to ``topic`` from ``starting_offsets``; lost offsets are
    skipped (``failOnDataLoss=false``) and ``max_offsets`` caps each
    micro-batch.  With ``folder`` it replays a topic folder; the cap is then
    ``max_offsets // messages_per_file`` files per trigger.
    """
    if kafka_options is not None:
        reader = (
            spark.readStream.format("kafka")
            .options(**dict(kafka_options))
            .option("subscribe", topic)
            .option("startingOffsets", starting_offsets)
            .option("failOnDataLoss", "false")
        )
        if max_offsets:
            reader = reader.option("maxOffsetsPerTrigger", str(int(max_offsets)))
        return reader.load().select(
            F.col("topic"),
            F.col("partition").alias("topic_partition"),
            F.col("offset").alias("msg_offset"),
            F.col("key").alias("msg_key"),
            F.col("value"),
            F.col("timestamp").alias("msg_time"),
        )
    if folder is None:
        raise ValueError("give either kafka_options or folder")
    reader = spark.readStream.schema(TOPIC_SCHEMA)
    if max_offsets:
        if not messages_per_file or messages_per_file > max_offsets:
            raise ValueError("a folder stream needs messages_per_file <= max_offsets")
        reader = reader.option("maxFilesPerTrigger", str(max_offsets // messages_per_file))
    return messages_of(reader.parquet(folder), topic)


def kafka_starting_offsets(points: DataFrame, topic: str = SOURCE_TOPIC) -> str:
    """Kafka ``startingOffsets`` JSON from (topic_partition, start_offset) rows.

    One row per topic partition, so the result is bounded by the partition count.
    """
    rows = points.select("topic_partition", "start_offset").collect()
    return json.dumps({topic: {str(r[0]): EARLIEST if r[1] is None else int(r[1]) for r in rows}})


# ---------------------------------------------------------------- checkpoints


def resume_points(checkpoint: DataFrame, topic: str = SOURCE_TOPIC) -> DataFrame:
    """Per partition, the offset after its last committed batch (topic_partition, start_offset).

    Partitions whose rows are all uncommitted give a null start: read from the
    beginning.
    """
    cp = checkpoint.filter(F.col("topic") == F.lit(topic))
    return cp.groupBy("topic_partition").agg(
        F.max_by(
            F.when(F.col("committed"), F.col("end_offset")),
            F.when(F.col("committed"), F.col("batch_id")),
        ).alias("start_offset")
    )


def pending_range(checkpoint: DataFrame, topic: str = SOURCE_TOPIC) -> DataFrame:
    """Per partition, the planned but uncommitted range: [last committed end, uncommitted end)."""
    cp = checkpoint.filter(F.col("topic") == F.lit(topic))
    return cp.groupBy("topic_partition").agg(
        F.max_by(
            F.when(F.col("committed"), F.col("end_offset")),
            F.when(F.col("committed"), F.col("batch_id")),
        ).alias("start_offset"),
        F.min(F.when(~F.col("committed"), F.col("end_offset"))).alias("end_offset"),
    )


def committed_ranges(checkpoint: DataFrame, topic: str = SOURCE_TOPIC) -> DataFrame:
    """Offset range of every committed batch and partition, as ``batch_ranges`` gives them."""
    return batch_ranges(checkpoint, topic).filter("committed").drop("committed")


def batch_ranges(checkpoint: DataFrame, topic: str = SOURCE_TOPIC) -> DataFrame:
    """Offset range of every batch and partition, and whether it was committed.

    A batch covers [end offset of the partition's previous batch, its own end
    offset); the first one covers all offsets before its end.  Columns:
    batch_id, topic_partition, start_offset, end_offset, committed.
    """
    cp = checkpoint.filter(F.col("topic") == F.lit(topic))
    prev = F.lag("end_offset").over(Window.partitionBy("topic_partition").orderBy("batch_id"))
    return cp.select(
        "batch_id",
        "topic_partition",
        F.coalesce(prev, F.lit(0)).cast("long").alias("start_offset"),
        F.col("end_offset").cast("long"),
        "committed",
    )


def assign_batches(
    messages: DataFrame, ranges: DataFrame, bucket_size: int = 100_000, rest: int | None = None
) -> DataFrame:
    """Tag each message with the batch whose offset range holds it.

    Messages in no range are left out, or belong to batch ``rest`` if it is given.

    A range join done as an equi-join: ranges are exploded into the offset
    buckets of ``bucket_size`` that they touch, and messages join on
    (partition, bucket) with the range test as a residual condition.  Each
    message meets only the few ranges of its bucket, and no bucket holds more
    than ``bucket_size`` offsets of one partition, so a hot partition does not
    make a hot task.
    """
    b = F.lit(int(bucket_size))
    exploded = ranges.filter(F.col("end_offset") > F.col("start_offset")).select(
        "batch_id",
        F.col("topic_partition").alias("r_partition"),
        "start_offset",
        "end_offset",
        F.explode(
            F.sequence(
                F.floor(F.col("start_offset") / b), F.floor((F.col("end_offset") - 1) / b)
            )
        ).alias("r_bucket"),
    )
    m = messages.withColumn("_bucket", F.floor(F.col("msg_offset") / b))
    joined = m.join(
        broadcast_if_small(exploded),
        (m["topic_partition"] == exploded["r_partition"])
        & (m["_bucket"] == exploded["r_bucket"])
        & (m["msg_offset"] >= exploded["start_offset"])
        & (m["msg_offset"] < exploded["end_offset"]),
        "inner" if rest is None else "left",
    )
    if rest is not None:
        joined = joined.withColumn("batch_id", F.coalesce("batch_id", F.lit(int(rest)).cast("long")))
    return joined.drop("_bucket", "r_partition", "r_bucket", "start_offset", "end_offset")


def messages_from(messages: DataFrame, points: DataFrame) -> DataFrame:
    """Messages at or after their partition's start offset (null start: all).

    Partitions absent from ``points`` are read from the beginning.  There is
    one start per topic partition, so they become literal filters that reach
    the scan, which then skips what was read before.
    """
    for partition, start in points.select("topic_partition", "start_offset").collect():
        if start is not None:
            passed = (F.col("topic_partition") == partition) & (F.col("msg_offset") < start)
            messages = messages.filter(~passed)
    return messages


def read_topic_batch(messages: DataFrame, checkpoint: DataFrame, topic: str = SOURCE_TOPIC) -> DataFrame:
    """Bounded read of the pending offsets as text (topic_partition, msg_offset, text).

    The range per partition runs from its last committed end offset up to,
    not including, the end offset of its uncommitted batch; partitions without
    a planned batch give nothing.  Null and empty values are skipped; invalid
    UTF-8 becomes U+FFFD and white space is kept.
    """
    wanted = F.lit(False)
    for partition, start, end in pending_range(checkpoint, topic).collect():  # one row per topic partition
        if end is not None:
            offset = F.col("msg_offset")
            wanted |= (F.col("topic_partition") == partition) & (offset >= (start or 0)) & (offset < end)
    nonempty = F.col("value").isNotNull() & (F.length("value") > 0)
    return messages_of(messages, topic).filter(wanted & nonempty).select(
        "topic_partition", "msg_offset", utf8_text(F.col("value")).alias("text")
    )

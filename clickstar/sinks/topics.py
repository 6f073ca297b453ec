"""Publishing to topics, relaying between them, and archiving raw messages.

With ``kafka_options`` (``kafka.bootstrap.servers`` and security settings)
records go to Kafka with ``acks=all``; otherwise to a topic folder, an
append-only Parquet folder of (msg_key, value) that stands in for a topic.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from clickstar.functions.calendar import utc_date
from clickstar.operators.events import decode_events
from clickstar.sinks import fs

FOLDER_SCHEMA = "msg_key binary, value binary"


def _unkeyed(values: DataFrame) -> DataFrame:
    return values.select(F.lit(None).cast("binary").alias("key"), F.col("value").cast("binary").alias("value"))


def publish_texts(
    texts: DataFrame,
    *,
    folder: str | None = None,
    kafka_options: Mapping[str, str] | None = None,
    topic: str | None = None,
) -> None:
    """Publish each ``text`` once as an unkeyed UTF-8 message value.

    The write is one job over all partitions: every record is sent, the last
    partial group included, and Kafka must acknowledge each on all replicas.
    """
    records = _unkeyed(texts.select(F.encode(F.col("text"), "UTF-8").alias("value")))
    if kafka_options is not None:
        (
            records.write.format("kafka")
            .options(**dict(kafka_options))
            .option("topic", topic)
            .option("kafka.acks", "all")
            .save()
        )
        return
    if folder is None:
        raise ValueError("give either kafka_options or folder")
    records.withColumnRenamed("key", "msg_key").write.mode("append").parquet(folder)


def publish_missing(docs: DataFrame, held: DataFrame, folder: str) -> None:
    """Publish each of ``docs`` (_id, text) whose id neither ``held`` (_id) nor the topic folder has yet.

    Ids are compared exactly.  An export that stopped halfway is completed by
    running it again, and a further run publishes nothing.
    """
    fs.mkdirs(docs.sparkSession, folder)
    sent = decode_events(read_topic_folder(docs.sparkSession, folder)).select("_id")
    known = held.select("_id").unionByName(sent).filter("_id IS NOT NULL").distinct()
    publish_texts(docs.join(known, "_id", "left_anti").select("text"), folder=folder)


def read_topic_folder(spark: SparkSession, folder: str) -> DataFrame:
    """The messages of a topic folder: (msg_key, value)."""
    return spark.read.schema(FOLDER_SCHEMA).parquet(folder)


def start_relay(
    source: DataFrame,
    target_folder: str | None,
    checkpoint: str,
    *,
    kafka_options: Mapping[str, str] | None = None,
    topic: str = "airflow",
) -> StreamingQuery:
    """Copy every value of a message stream to the relay topic, dropping keys and headers.

    The checkpoint records progress, so a rerun relays only new messages.
    Null values are relayed as they are.
    """
    records = _unkeyed(source)
    if kafka_options is not None:
        writer = (
            records.writeStream.format("kafka")
            .options(**dict(kafka_options))
            .option("topic", topic)
            .option("kafka.acks", "all")
        )
    else:
        writer = records.withColumnRenamed("key", "msg_key").writeStream.format("parquet").option("path", target_folder)
    return writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()


def archive_by_day(messages: DataFrame, folder: str) -> None:
    """Write raw messages into one folder per UTC day of broker time.

    Dynamic partition overwrite replaces exactly the days being written, so a
    rerun over the same messages leaves one copy of each.  Messages are dealt
    by ranges of day and offset, so a busy day is written by several tasks.
    """
    rows = messages.select(
        utc_date(F.col("msg_time")).alias("archive_date"),
        "topic_partition",
        "msg_offset",
        "msg_time",
        "msg_key",
        "value",
    )
    (
        rows.repartitionByRange("archive_date", "topic_partition", "msg_offset")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("archive_date")
        .parquet(folder)
    )

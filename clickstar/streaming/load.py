"""The star load per micro-batch, and the streaming query that drives it.

``load_batch`` is the body of ``foreachBatch``: it writes quarantine,
browser and OS members, rejected facts and fact counts for one batch id,
records the end offsets read, and marks the batch complete.  Every write
goes to the batch's own partition and is overwritten on replay, so Spark's
at-least-once ``foreachBatch`` gives exactly-once tables.  Batch jobs call
the same function with batch ids of their own.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from clickstar.plans.star import Lookups, prepared, star_batch
from clickstar.sinks import fs
from clickstar.sinks.concurrent import run_together
from clickstar.sinks.warehouse import Warehouse

STAR_QUERY = "star_load"


def warehouse_lookups(wh: Warehouse, browser_rules, os_rules) -> Lookups:
    """Lookups whose dimensions are the warehouse's stored static tables, prepared once."""
    return prepared(
        Lookups(
            dim_territory=wh.read("dim_territory"),
            browser_rules=list(browser_rules),
            os_rules=list(os_rules),
            dim_product=wh.read("dim_product"),
            dim_date=wh.read("dim_date"),
        )
    )


def batch_end_offsets(messages: DataFrame) -> DataFrame:
    """First offset not yet read, per batch and topic partition."""
    return messages.groupBy("batch_id", "topic", "topic_partition").agg(
        (F.max("msg_offset") + 1).alias("end_offset")
    )


def load_batches(
    wh: Warehouse, messages: DataFrame, batch_ids: list[int], lookups: Lookups, decoded: bool = False
) -> None:
    """Load raw messages tagged with ``batch_id`` into the warehouse, all batches in one pass.

    Order: quarantine, members (before facts), rejected facts, fact counts,
    offsets, then a completion mark per batch.  Replaying batches replaces all
    that they wrote before and touches no other batch.  ``decoded`` input already
    holds event fields (as a document export does).
    """
    if not batch_ids:
        return
    wh.empty_batches(batch_ids)
    first = min(batch_ids)
    result, held = star_batch(
        messages,
        lookups,
        wh.members_before("dim_browser", first),
        wh.members_before("dim_os", first),
        wh.fact_key,
        decoded=decoded,
    )
    try:
        # Members are stored before facts; the completion marks come last.
        run_together(
            lambda: wh.append_quarantine(result.quarantine),
            lambda: wh.insert_members("dim_browser", result.browsers),
            lambda: wh.insert_members("dim_os", result.oses),
        )
        writes = [lambda: wh.append_rejected(result.rejected), lambda: wh.write_fact_delta(result.facts)]
        if "msg_offset" in held[0].columns:
            writes.append(lambda: wh.record_offsets(batch_end_offsets(held[0])))
        run_together(*writes)
        for b in sorted(batch_ids):
            wh.commit_batch(b)
    finally:
        for df in held:
            df.unpersist()


def load_batch(
    wh: Warehouse, messages: DataFrame, batch_id: int, lookups: Lookups, decoded: bool = False
) -> None:
    """Load one batch of raw messages under ``batch_id`` (the body of ``foreachBatch``)."""
    load_batches(wh, messages.withColumn("batch_id", F.lit(int(batch_id)).cast("long")), [batch_id], lookups, decoded)


def start_star_stream(
    wh: Warehouse,
    stream: DataFrame,
    lookups: Lookups,
    *,
    trigger_interval: str | None = None,
    query_name: str = STAR_QUERY,
    on_batch=None,
) -> StreamingQuery:
    """Start the streaming star load; offsets are checkpointed in the warehouse.

    Without ``trigger_interval`` the query processes what is available and
    stops (``availableNow``, which honours per-trigger caps); with one, it
    runs on a processing-time trigger until stopped.  ``on_batch(df, id)``,
    when given, runs after each batch is loaded.  Batch ids follow those the
    warehouse already holds.
    """
    first = wh.first_batch_of(query_name)

    def process(batch: DataFrame, batch_id: int) -> None:
        load_batch(wh, batch, first + batch_id, lookups)
        if on_batch is not None:
            on_batch(batch, batch_id)

    writer = stream.writeStream.foreachBatch(process).option("checkpointLocation", wh.checkpoint(query_name))
    if trigger_interval:
        writer = writer.trigger(processingTime=trigger_interval)
    else:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def run_to_end(query: StreamingQuery) -> None:
    """Wait until a started query has processed everything available, then stop it."""
    try:
        query.processAllAvailable()
    finally:
        query.stop()
    if query.exception() is not None:
        raise RuntimeError(f"streaming query failed: {query.exception()}")


def stream_table(
    spark: SparkSession, tables_dir: str, name: str, schema, max_batch_bytes: int = 64 << 30
) -> DataFrame:
    """A file stream over the input table ``<tables_dir>/<name>.parquet`` (a file or a folder).

    Each micro-batch takes new files of at most ``max_batch_bytes`` together, one file at least.
    """
    path = f"{tables_dir.rstrip('/')}/{name}.parquet"
    reader = spark.readStream.schema(schema).option("maxBytesPerTrigger", max_batch_bytes)
    if fs.is_dir(spark, path):
        return reader.parquet(path)
    return reader.option("pathGlobFilter", f"{name}.parquet").parquet(tables_dir)

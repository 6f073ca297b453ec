"""Running aggregates over a stream that never drop late rows.

The aggregation keeps no watermark: every key stays open, so a row of any
age updates its own key.  State lives in the state store (RocksDB when the
session is built with ``clickstar.session``).  In ``update`` mode each
micro-batch emits the keys it changed with their new totals; the sink keeps
one folder per batch, and the current value of a key is the one from its
latest batch.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery


STATE_STORE_CONF = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB_PROVIDER = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def use_disk_state(spark: SparkSession) -> None:
    """Keep streaming state in RocksDB unless the session already chose a store.

    Aggregates that never close a key keep state for every key ever seen;
    RocksDB holds it on local disk instead of the executor heap.
    """
    if spark.conf.get(STATE_STORE_CONF, None) is None:
        spark.conf.set(STATE_STORE_CONF, ROCKSDB_PROVIDER)


def running_counts(rows: DataFrame, keys: Sequence[str], name: str) -> DataFrame:
    """Streaming count of rows per key."""
    return rows.groupBy(*keys).agg(F.count(F.lit(1)).cast("long").alias(name))


def start_latest_sink(
    counts: DataFrame, folder: str, checkpoint: str, trigger_interval: str | None = None
) -> StreamingQuery:
    """Write each batch's updated keys to ``folder/batch=<id>`` (overwritten on replay)."""

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{folder}/batch={batch_id}")

    use_disk_state(counts.sparkSession)

    writer = counts.writeStream.outputMode("update").foreachBatch(write).option("checkpointLocation", checkpoint)
    writer = writer.trigger(processingTime=trigger_interval) if trigger_interval else writer.trigger(availableNow=True)
    return writer.start()


def read_latest(spark: SparkSession, folder: str, keys: Sequence[str]) -> DataFrame:
    """Current value of every key: its row from the latest batch that updated it."""
    rows = spark.read.parquet(folder)
    values = [c for c in rows.columns if c not in keys and c != "batch"]
    latest = rows.groupBy(*keys).agg(F.max_by(F.struct(*values), F.col("batch")).alias("_v"))
    return latest.select(*keys, *[F.col("_v")[c].alias(c) for c in values])

"""A SparkSession configured for the clickstream jobs."""

from __future__ import annotations

from pyspark import SparkConf
from pyspark.sql import SparkSession

# Settings the jobs rely on or benefit from; a cluster's own settings win
# where they are already given.
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.ui.enabled": "false",
}


def build_session(master: str | None = None, app_name: str = "clickstar", **conf: str) -> SparkSession:
    """Create or reuse a session with ``DEFAULT_CONF`` plus ``conf``."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    given = dict(SparkConf().getAll())
    for k, v in {**DEFAULT_CONF, **given, **conf}.items():
        builder = builder.config(k, v)
    return builder.getOrCreate()

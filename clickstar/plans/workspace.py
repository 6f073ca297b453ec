"""Where jobs keep the tables they write: the cluster's shared checkpoint folder."""

from __future__ import annotations

import logging
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

log = logging.getLogger(__name__)


def shared_folder(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    When the setting is absent and Spark runs in local mode, a fresh local
    folder is created and registered as the checkpoint folder; on a cluster
    the setting is required, since a machine-local folder would not be seen
    by the executors.
    """
    folder = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if folder:
        return folder.rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
    folder = tempfile.mkdtemp(prefix="clickstar-")
    spark.sparkContext.setCheckpointDir(folder)
    return folder


def run_folder(spark: SparkSession, name: str) -> str:
    """A new folder for one run of job ``name`` under the shared folder."""
    return f"{shared_folder(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def stored(rows: DataFrame, name: str) -> DataFrame:
    """``rows`` written to a new folder under the shared folder and read back, so that no later loss repeats their work."""
    path = run_folder(rows.sparkSession, name)
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def write_report(rows: DataFrame, name: str) -> str:
    """Write a problem report to a new folder under the shared folder; its place is logged and returned."""
    path = run_folder(rows.sparkSession, name)
    rows.write.parquet(path)
    log.info("report %s written to %s", name, path)
    return path

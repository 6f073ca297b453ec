"""Small helpers the text operators share."""

from __future__ import annotations

from collections.abc import Callable
from pathlib import Path

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickstar.plans.workspace import run_folder

_ONE_SPACE = bytes.maketrans(b"\t\n\x0b\x0c\r", b"     ")


def document_bytes(docs: DataFrame) -> DataFrame:
    """``doc_id`` and the UTF-8 bytes of ``text``; null text counts as empty."""
    return docs.select(
        F.col("doc_id").cast("long").alias("doc_id"),
        F.coalesce(F.col("text"), F.lit("")).cast("binary").alias("text"),
    )


def arrow_map(df: DataFrame, run: Callable, schema: str) -> DataFrame:
    """``mapInArrow``, with this library importable in local workers as it is here."""
    df.sparkSession.sparkContext.environment.setdefault("PYTHONPATH", str(Path(__file__).resolve().parents[2]))
    return df.mapInArrow(run, schema)


def spaced(data: bytes) -> bytes:
    """The words of ``data`` (cut at ASCII white space) joined by single spaces."""
    line = data.translate(_ONE_SPACE)
    while b"  " in line:
        line = line.replace(b"  ", b" ")
    return line.strip(b" ")


def word_bounds(line: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Start and end offsets of the words of a line that ``spaced`` returned."""
    if not line:
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    gaps = np.flatnonzero(np.frombuffer(line, np.uint8) == 32)
    return np.concatenate(([0], gaps + 1)), np.concatenate((gaps, [len(line)]))


def staged(df: DataFrame, name: str) -> DataFrame:
    """``df`` written as a table in the cluster's shared folder and read back.

    The written table cuts the lineage: a lost executor costs no earlier work.
    """
    spark: SparkSession = df.sparkSession
    path = f"{run_folder(spark, name)}/table"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def sampled_ids(rows: DataFrame, size: int) -> DataFrame:
    """At most ``size`` values of ``doc_id``, the same ones every time; only ids travel for it."""
    order = F.xxhash64("doc_id")
    ids = rows.filter("doc_id IS NOT NULL").select("doc_id").distinct()
    share = min(1.0, 2 * size / max(ids.count(), 1))  # leaves little more than needed to sort
    return ids.filter(F.pmod(order, F.lit(1 << 30)) <= share * (1 << 30)).orderBy(order, "doc_id").limit(size)


def without_documents(docs: DataFrame, dropped: DataFrame) -> DataFrame:
    """``docs`` without the rows whose ``doc_id`` is in ``dropped``; rows without an id stay."""
    gone = dropped.select(F.col("doc_id").alias("dropped_id"))
    return docs.join(gone, docs["doc_id"] == gone["dropped_id"], "left_anti")

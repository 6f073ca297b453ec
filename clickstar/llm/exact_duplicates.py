"""Exact duplicates: equal texts found by a 128-bit content hash and confirmed byte by byte."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickstar.llm.text import staged, without_documents

# A hash held by very many documents is spread over this many join keys.
SPREAD = 32


def _hashed(docs: DataFrame) -> DataFrame:
    text = F.coalesce(F.col("text"), F.lit(""))
    return docs.select(
        F.col("doc_id").cast("long").alias("doc_id"),
        F.char_length(text).cast("long").alias("n_points"),
        F.regexp_replace(text, r"[\x20\x09-\x0D]+", "").alias("content"),
    ).withColumn("content_hash", F.unhex(F.md5("content")))


def exact_duplicates(docs: DataFrame) -> DataFrame:
    """One row per row of ``docs``: which document of its group of equal texts stays.

    Texts are equal when their bytes are, white space aside; null text counts
    as empty.  The longest original text stays, then the smallest ``doc_id``.
    Rows that repeat a ``doc_id`` are members like any others and share its
    fate; a row without an id is a member but stays only if no row has one.

    Only documents whose 128-bit hash occurs twice are compared as bytes, by
    grouping on the text itself; that grouping first merges copies within each
    task, so a text held by a third of all rows costs one row per task.

    Returns doc_id, keep_id, group_size, kept and text_sha256 (of the text
    without white space).
    """
    digests = staged(
        _hashed(docs).select("doc_id", "n_points", "content_hash", F.unhex(F.sha2("content", 256)).alias("sha")),
        "text-digests",
    )
    repeated = (
        digests.groupBy("content_hash").count().filter("count > 1")
        .select(F.col("content_hash").alias("repeated_hash"), F.explode(F.sequence(F.lit(0), F.lit(SPREAD - 1))).alias("slot"))
    )
    candidates = _hashed(docs).withColumn("own_slot", F.pmod(F.xxhash64("doc_id"), F.lit(SPREAD)).cast("int"))
    groups = (
        candidates.join(
            repeated,
            (candidates["content_hash"] == repeated["repeated_hash"]) & (candidates["own_slot"] == repeated["slot"]),
            "left_semi",
        )
        .groupBy("content_hash", "content")
        .agg(
            F.count(F.lit(1)).alias("group_size"),
            F.min(F.struct((-F.col("n_points")).alias("n"), F.col("doc_id").isNull().alias("unnamed"), "doc_id")).alias("best"),
        )
        .select(
            F.col("content_hash").alias("group_hash"),
            F.unhex(F.sha2("content", 256)).alias("group_sha"),
            "group_size",
            F.col("best.doc_id").alias("best_id"),
        )
    )
    joined = digests.join(
        groups,
        (digests["content_hash"] == groups["group_hash"]) & (digests["sha"] == groups["group_sha"]),
        "left",
    )
    keep = F.when(F.col("group_size").isNull(), F.col("doc_id")).otherwise(F.col("best_id"))
    return joined.select(
        "doc_id",
        keep.alias("keep_id"),
        F.coalesce("group_size", F.lit(1)).cast("long").alias("group_size"),
        F.col("doc_id").eqNullSafe(keep).alias("kept"),
        F.lower(F.hex("sha")).alias("text_sha256"),
    )


def drop_exact_duplicates(docs: DataFrame) -> DataFrame:
    """``docs`` with one document of each group of equal texts; all columns are kept."""
    return without_documents(docs, exact_duplicates(docs).filter("NOT kept"))

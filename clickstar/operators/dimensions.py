"""Dimension builders: calendar, territory, product, browser and OS members."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from clickstar.functions.calendar import calendar_columns
from clickstar.functions.keys import hour_key, surrogate_key
from clickstar.functions.text import parse_int32
from clickstar.operators.events import UNKNOWN_TERRITORY
from clickstar.schemas import WAREHOUSE_SCHEMAS

CALENDAR_START = dt.datetime(2020, 1, 1, 0, 0, 0)
CALENDAR_END = dt.datetime(2020, 12, 31, 23, 0, 0)

# Territory alias added to the dimension, with the code whose other columns it copies.
TERRITORY_ALIASES = [("UK", "GB")]
UNKNOWN_TERRITORY_NAME = "Unknown"


def dim_date(
    spark: SparkSession,
    start: dt.datetime = CALENDAR_START,
    end: dt.datetime = CALENDAR_END,
    num_partitions: int | None = None,
) -> DataFrame:
    """One row per hour from ``start`` to ``end``, both included (8,784 for 2020).

    Hours are generated with ``spark.range`` so a long range spreads over
    ``num_partitions`` tasks instead of exploding in one.
    """
    hours = int((end - start).total_seconds() // 3600) + 1
    # A text literal keeps the wall time exact whatever the session or Python time zone.
    ts = F.timestamp_add("HOUR", F.col("id"), F.lit(start.isoformat(sep=" ")).cast("timestamp_ntz"))
    base = spark.range(0, hours, 1, num_partitions).select(ts.alias("_ts"))
    cal = calendar_columns(F.col("_ts"))
    return base.select(
        hour_key(F.col("_ts")).alias("date_id"),
        *[cal[c].alias(c) for c in ("full_date", "day_of_week", "day_of_week_short", "day_of_month", "year", "month", "hour")],
    )


def dim_territory(countries: DataFrame) -> DataFrame:
    """Territories keyed by the surrogate key of the lower-cased two-letter code.

    ``countries`` holds the rows of the country file.  Each alias of
    ``TERRITORY_ALIASES`` absent from the file is added with the other
    columns of its source country, and the unknown member -1 is added.
    An alias whose key the file already has is not added.
    """
    base = countries.select(
        surrogate_key(F.lower("alpha_2")).alias("territory_id"),
        F.col("alpha_2").alias("country_code"),
        F.col("name").alias("country_name"),
        "iso_3166_2",
        "region",
        "sub_region",
        "intermediate_region",
    )
    cols = ["country_code", "country_name", "iso_3166_2", "region", "sub_region", "intermediate_region"]
    rows = base.withColumn("_alias", F.lit(False))
    for alias, source in TERRITORY_ALIASES:
        copied = base.filter(F.col("country_code") == F.lit(source)).select(
            surrogate_key(F.lit(alias.lower())).alias("territory_id"),
            F.lit(alias).alias("country_code"),
            *cols[1:],
            F.lit(True).alias("_alias"),
        )
        rows = rows.unionByName(copied)
    # An alias is dropped when the file already has its key; file rows stay
    # as they are, so key collisions among them remain visible.
    has_file = F.max((~F.col("_alias")).cast("int")).over(Window.partitionBy("territory_id"))
    out = (
        rows.withColumn("_has_file", has_file)
        .filter(~F.col("_alias") | (F.col("_has_file") == 0))
        .select("territory_id", *cols)
    )
    schema = WAREHOUSE_SCHEMAS["dim_territory"]
    unknown = base.sparkSession.createDataFrame(
        [(UNKNOWN_TERRITORY, None, UNKNOWN_TERRITORY_NAME, None, None, None, None)], schema
    )
    return out.unionByName(unknown).select(*[F.col(f.name).cast(f.dataType) for f in schema.fields])


def product_ids(entries: DataFrame) -> DataFrame:
    """Entries with ``product_id``: the key read as a 32-bit integer, or null."""
    return entries.withColumn("product_id", parse_int32(F.col("product_key")))


def dim_product(entries: DataFrame) -> DataFrame:
    """Integer id and name per product; the entry with the highest entry_no names it.

    Keys that are not integers and entries with a null name are left out
    (``product_entry_issues`` reports them); empty and long names are kept.
    """
    ok = product_ids(entries).filter(F.col("product_id").isNotNull() & F.col("product_name").isNotNull())
    return ok.groupBy("product_id").agg(F.max_by("product_name", "entry_no").alias("product_name"))


def product_entry_issues(entries: DataFrame) -> DataFrame:
    """Problem entries of the product map: (entry_no, product_key, product_name, issue).

    bad_key: the key is not an integer; null_name: the name is null;
    conflict: the id has two or more distinct non-null names (every such
    entry is listed); overridden: a conflict entry that loses to a higher
    entry_no.  An entry can have several issues.
    """
    e = product_ids(entries)
    named = e.filter(F.col("product_id").isNotNull() & F.col("product_name").isNotNull())
    per_id = named.groupBy("product_id").agg(
        F.count_distinct("product_name").alias("_names"), F.max("entry_no").alias("_last")
    ).filter(F.col("_names") > 1)
    conflicts = named.join(per_id, "product_id", "inner")
    cols = ["entry_no", "product_key", "product_name"]
    parts = [
        e.filter(F.col("product_id").isNull()).select(*cols, F.lit("bad_key").alias("issue")),
        e.filter(F.col("product_name").isNull()).select(*cols, F.lit("null_name").alias("issue")),
        conflicts.select(*cols, F.lit("conflict").alias("issue")),
        conflicts.filter(F.col("entry_no") < F.col("_last")).select(*cols, F.lit("overridden").alias("issue")),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def family_members(rows: DataFrame, id_col: str, name_col: str) -> DataFrame:
    """Distinct (id, name) pairs of a discovered dimension among ``rows``.

    Map-side de-duplication leaves at most one row per family per task, so
    the shuffle is tiny whatever the event volume.
    """
    return rows.select(F.col(id_col).cast("int").alias(id_col), F.col(name_col)).distinct()

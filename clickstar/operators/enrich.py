"""Enrichment of valid events: territory, browser and OS families, hour key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickstar.functions.agents import family_column
from clickstar.functions.keys import hour_key, surrogate_key
from clickstar.functions.urls import url_country_code
from clickstar.operators.events import UNKNOWN_TERRITORY, fill_defaults
from clickstar.operators.joins import broadcast_if_small


def territory_codes(dim_territory: DataFrame, cache: bool = False) -> DataFrame:
    """(code, territory_id) with one row per lower-cased country code, ready to broadcast."""
    codes = (
        dim_territory.filter(F.col("country_code").isNotNull() & (F.col("territory_id") != UNKNOWN_TERRITORY))
        .select(F.lower("country_code").alias("_code"), F.col("territory_id").alias("_territory_id"))
        .dropDuplicates(["_code"])
    )
    return broadcast_if_small(codes.cache() if cache else codes)


def lookup_territory(events: DataFrame, dim_territory: DataFrame, url: str = "current_url") -> DataFrame:
    """Add ``country_code`` (of the URL's host) and ``territory_id`` (-1 when unknown).

    A left equi-join on the code against the territory dimension, broadcast
    when its size allows (a country list is a few hundred rows).
    ``dim_territory`` may also be a ready ``territory_codes`` frame.
    """
    codes = dim_territory if "_code" in dim_territory.columns else territory_codes(dim_territory)
    e = events.withColumn("country_code", url_country_code(F.col(url)))
    joined = e.join(codes, e["country_code"] == codes["_code"], "left")
    return joined.withColumn(
        "territory_id", F.coalesce(F.col("_territory_id"), F.lit(UNKNOWN_TERRITORY)).cast("int")
    ).drop("_code", "_territory_id")


def with_families(
    events: DataFrame,
    browser_rules: Sequence[tuple[str, str]],
    os_rules: Sequence[tuple[str, str]],
    user_agent: str = "user_agent",
) -> DataFrame:
    """Add browser_name and os_name from ordered rules, and their surrogate keys."""
    ua = F.col(user_agent)
    return (
        events.withColumn("browser_name", family_column(browser_rules, ua))
        .withColumn("os_name", family_column(os_rules, ua))
        .withColumn("browser_id", surrogate_key(F.col("browser_name")))
        .withColumn("os_id", surrogate_key(F.col("os_name")))
    )


def grain_rows(
    valid: DataFrame,
    dim_territory: DataFrame,
    browser_rules: Sequence[tuple[str, str]],
    os_rules: Sequence[tuple[str, str]],
) -> DataFrame:
    """Each valid event with the keys of its fact grain.

    Adds territory_id, date_id (the hour key), browser and OS names and ids,
    and fills missing URLs; product_id and store_id stay as decoded text.
    """
    e = lookup_territory(valid, dim_territory)
    e = with_families(e, browser_rules, os_rules)
    e = e.withColumn("date_id", hour_key(F.col("local_time")))
    return fill_defaults(e)

"""Surrogate keys, the hour key and fact ids."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

INT_MIN = -(2**31)


def surrogate_key(text: Column) -> Column:
    """Integer key of a dimension value: |Murmur3-32 (seed 42) of its UTF-8 bytes|.

    This is Spark's own ``hash``.  The minimum integer has no absolute value
    in 32 bits and stays negative; a null value gets a null key (``hash`` alone
    would give 42).  Safe under ANSI mode.
    """
    h = F.hash(text.cast("string"))
    return (
        F.when(text.isNull(), F.lit(None).cast("int"))
        .when(h == F.lit(INT_MIN), h)
        .otherwise(F.abs(h))
    )


def hour_key(ts: Column) -> Column:
    """Hour key ``HHddMMyyyy`` of a wall-clock timestamp, read as a number.

    Leading zeros vanish (00:10 on 4 June 2020 gives 4062020).  Computed from
    the calendar fields, so the session time zone plays no part.
    """
    return (
        F.hour(ts).cast("long") * 100_000_000
        + F.dayofmonth(ts).cast("long") * 1_000_000
        + F.month(ts).cast("long") * 10_000
        + F.year(ts).cast("long")
    )


def legacy_fact_id(
    date_id: Column,
    territory_id: Column,
    product_id: Column,
    browser_id: Column,
    os_id: Column,
    referrer_url: Column,
    current_url: Column,
) -> Column:
    """MD5 of date, territory, product, browser, OS, referrer and page, written together.

    The historical key: it has no separator and leaves the store out, so
    different grains can share it (see ``legacy_fact_id_collisions``).
    """
    parts = [date_id, territory_id, product_id, browser_id, os_id, referrer_url, current_url]
    return F.md5(F.concat(*[p.cast("string") for p in parts]))


def grain_fact_id(grain: Sequence[str]) -> Column:
    """Default fact id: MD5 of the grain written as a JSON object.

    Field names and quoting keep different grains apart, also where plain
    concatenation would run two values together; the store is included.
    """
    return F.md5(F.to_json(F.struct(*[F.col(c) for c in grain])))

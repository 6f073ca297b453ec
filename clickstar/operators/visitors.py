"""What visitors did across events: visits, products seen together, and the campaigns behind checkouts.

Every function takes valid events.  A device is known when its id is neither
null nor empty; ids are compared exactly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from clickstar.functions.text import parse_int32

DAY = 86_400
POSITION = ["topic_partition", "msg_offset"]


def _known_device() -> Column:
    return F.col("device_id").isNotNull() & (F.col("device_id") != "")


def visitor_sessions(events: DataFrame, gap: int = 1800) -> DataFrame:
    """One row per visit: a device's events with at most ``gap`` seconds from each to the next.

    Events without a time stamp or a known device belong to no visit.
    ``products`` counts distinct product texts; the entry page and referrer are
    those of the first event, by time stamp and then by place in the topic.

    Visits are first found within each day of a device, where its events fold to
    a row per visit and product.  Only those rows meet to join visits that
    cross midnight, so a device with very many events is shared by many tasks.
    """
    time, day = F.col("time_stamp"), F.floor(F.col("time_stamp") / DAY)
    known = events.filter(time.isNotNull() & _known_device())
    in_day = Window.partitionBy("device_id", "day").orderBy("time_stamp")
    before = F.lag("time_stamp").over(in_day)
    opened = F.when(before.isNull() | (time - before > gap), time)
    parts = (
        known.withColumn("day", day)
        .withColumn("opened", opened)
        .withColumn("part_start", F.max("opened").over(in_day))
        .groupBy("device_id", "day", "part_start", "product_id")
        .agg(
            F.max("time_stamp").alias("part_end"),
            F.count(F.lit(1)).alias("events"),
            F.min(F.struct("time_stamp", *POSITION, "current_url", "referrer_url")).alias("entry"),
        )
    )
    by_start = Window.partitionBy("device_id").orderBy("part_start")
    ended = F.max("part_end").over(by_start.rangeBetween(Window.unboundedPreceding, -1))
    return (
        parts.withColumn("ended", ended)
        .withColumn("opened", F.when(F.col("ended").isNull() | (F.col("part_start") - F.col("ended") > gap), F.col("part_start")))
        .withColumn("session_start", F.max("opened").over(by_start))
        .groupBy("device_id", "session_start")
        .agg(
            F.max("part_end").alias("session_end"),
            F.sum("events").cast("long").alias("events"),
            F.count_distinct("product_id").cast("long").alias("products"),
            F.min("entry").alias("entry"),
        )
        .select(
            "device_id", "session_start", "session_end", "events", "products",
            F.col("entry.current_url").alias("entry_url"), F.col("entry.referrer_url").alias("entry_referrer"),
        )
    )


def also_viewed_products(events: DataFrame, top: int = 10) -> DataFrame:
    """Per product, the ``top`` other products that most of its visitors viewed as well.

    Events fold to distinct (device, product) pairs before any join, so
    repeated views cost nothing.  Each pair of products is counted in one
    direction and mirrored afterwards; counts combine before the shuffle.
    ``share`` is the part of the product's own visitors who viewed the other.
    """
    seen = events.filter(_known_device()).select("device_id", parse_int32(F.col("product_id")).alias("product_id"))
    seen = seen.filter(F.col("product_id").isNotNull()).distinct()
    other = seen.withColumnRenamed("product_id", "also_product_id")
    pairs = (
        seen.join(other, "device_id")
        .filter(F.col("product_id") < F.col("also_product_id"))
        .groupBy("product_id", "also_product_id")
        .agg(F.count(F.lit(1)).alias("visitors"))
    )
    ends = [F.struct(F.col(a).alias("product_id"), F.col(b).alias("also_product_id"))
            for a, b in (("product_id", "also_product_id"), ("also_product_id", "product_id"))]
    both = pairs.select(F.explode(F.array(*ends)).alias("pair"), "visitors").select("pair.*", "visitors")
    best = Window.partitionBy("product_id").orderBy(F.desc("visitors"), "also_product_id")
    ranked = both.withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= top)
    audience = seen.groupBy("product_id").agg(F.count(F.lit(1)).alias("audience"))
    return ranked.join(audience, "product_id").select(
        "product_id", "rank", "also_product_id", "visitors", (F.col("visitors") / F.col("audience")).alias("share")
    )


def visitor_retention(events: DataFrame) -> DataFrame:
    """Per month in which devices were first seen, how many of them came back each number of months later.

    ``share`` is their part of all devices first seen in that month.  Months are
    those of the event's local time.  Events fold to one row per device and
    month, and those to one row per device, so a busy device costs no more.
    """
    month = F.trunc(F.col("local_time").cast("date"), "month")
    active = events.filter(_known_device()).select("device_id", month.alias("month")).distinct()
    devices = active.groupBy("device_id").agg(F.min("month").alias("first_month"), F.collect_list("month").alias("months"))
    came = devices.select("first_month", F.explode("months").alias("month"))
    later = F.months_between("month", "first_month").cast("int")
    counted = came.groupBy("first_month", later.alias("months_later")).agg(F.count(F.lit(1)).alias("devices"))
    won = F.max("devices").over(Window.partitionBy("first_month"))  # all of them were there in their first month
    return counted.withColumn("share", F.col("devices") / won)


def campaign_attribution(events: DataFrame) -> DataFrame:
    """Checkouts per campaign (utm_source, utm_medium) that last brought the visitor to the shop.

    A checkout counts for the latest event of its device, itself included, that
    carries a source and is no later than it; the place in the topic decides
    among equal time stamps.  Without a known device or a time stamp it counts
    for its own campaign only.  Checkouts without a campaign share a null row.
    Deliveries that repeat an event's ``_id`` are one event, the first.

    Events fold to one row per device and second before they are put in order.
    """

    def given(name: str) -> Column:
        return F.when(~F.col(name).isin("", "false"), F.col(name))

    unnamed = F.col("_id").isNull()
    place = F.struct(*POSITION)
    once = (
        events.groupBy("_id", F.when(unnamed, place).alias("unnamed"))
        .agg(F.min(F.struct(*POSITION, "device_id", "time_stamp", "collection", "utm_source", "utm_medium")).alias("event"))
        .select("event.*")
        .withColumn("utm_source", given("utm_source"))
        .withColumn("utm_medium", given("utm_medium"))
    )
    checkout = F.coalesce(F.col("collection") == "checkout", F.lit(False))
    useful = once.filter(checkout | F.col("utm_source").isNotNull())
    traced = F.coalesce(_known_device() & F.col("time_stamp").isNotNull(), F.lit(False))
    # Events that cannot be traced stand alone: their place takes the device's part in the key.
    campaign = F.when(F.col("utm_source").isNotNull(), F.struct("time_stamp", *POSITION, "utm_source", "utm_medium"))
    seconds = (
        useful.groupBy(
            F.when(traced, F.col("device_id")).alias("device"), F.when(~traced, place).alias("alone"), "time_stamp"
        )
        .agg(F.max(campaign).alias("campaign"), F.count_if(checkout).alias("checkouts"))
    )
    so_far = Window.partitionBy("device", "alone").orderBy("time_stamp")
    credited = seconds.withColumn("campaign", F.max("campaign").over(so_far)).filter(F.col("checkouts") > 0)
    return credited.groupBy(
        F.col("campaign.utm_source").alias("utm_source"), F.col("campaign.utm_medium").alias("utm_medium")
    ).agg(F.sum("checkouts").cast("long").alias("checkouts"))

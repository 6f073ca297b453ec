"""Reports over events, quarantine and the fact table.

Each function takes DataFrames and returns one; none collects data to the
driver.  Aggregations group on low-cardinality keys after map-side combining,
so a hot key costs one row per task in the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from clickstar.functions.calendar import epoch_seconds, utc_date
from clickstar.functions.urls import referrer_host
from clickstar.operators.events import parsed_event
from clickstar.operators.joins import broadcast_if_small


def _count(name: str = "events") -> Column:
    return F.count(F.lit(1)).cast("long").alias(name)


# ---------------------------------------------------------------- events


def quarantine_reason_summary(flagged: DataFrame) -> DataFrame:
    """Invalid messages per exact combination of failed rules, and how many were undecodable.

    Undecodable: a value that is null, empty or not a JSON object.
    """
    undecodable = parsed_event(F.col("raw_value")).isNull()
    bad = flagged.filter(~F.col("valid"))
    return bad.groupBy(F.array_join("reasons", "+").alias("reasons")).agg(
        _count("events"), F.count_if(undecodable).cast("long").alias("undecodable")
    )


def ip_shape(ip: Column) -> Column:
    """Shape of an address: null, ipv6, padded, groups_N (N != 4) or other."""
    parts = F.size(F.split(ip, r"\.", -1))
    return (
        F.when(ip.isNull(), F.lit("null"))
        .when(F.contains(ip, F.lit(":")), F.lit("ipv6"))
        .when(ip != F.regexp_replace(ip, r"^\s+|\s+\z", ""), F.lit("padded"))
        .when(parts != 4, F.concat(F.lit("groups_"), parts.cast("string")))
        .otherwise(F.lit("other"))
    )


def invalid_ip_sources(flagged: DataFrame) -> DataFrame:
    """Messages failing the ip rule, by the shape of their address."""
    bad = flagged.filter(F.array_contains("reasons", "ip"))
    return bad.groupBy(ip_shape(F.col("ip")).alias("ip_shape")).agg(_count())


LATENESS_BANDS = [
    ("ahead", None, -60),
    ("on_time", -60, 60),
    ("minutes", 60, 3_600),
    ("hours", 3_600, 86_400),
    ("days", 86_400, 604_800),
    ("weeks", 604_800, None),
]


def lateness_band(lateness: Column) -> Column:
    """Band of a lateness in seconds; null lateness is 'unknown'."""
    expr = F.when(lateness.isNull(), F.lit("unknown"))
    for name, lo, hi in LATENESS_BANDS:
        cond = F.lit(True)
        if lo is not None:
            cond = cond & (lateness >= lo)
        if hi is not None:
            cond = cond & (lateness < hi)
        expr = expr.when(cond, F.lit(name))
    return expr


def late_event_profile(valid: DataFrame) -> DataFrame:
    """Valid events by how late they reached the broker (msg_time - time_stamp)."""
    lateness = epoch_seconds(F.col("msg_time")) - F.col("time_stamp")
    return valid.groupBy(lateness_band(lateness).alias("band")).agg(_count())


def share_of_total(counted: DataFrame, measure: str, share: str = "share") -> DataFrame:
    """Add each row's share of the measure's total.

    The total is a scalar subquery, computed once and used as a value: no
    join and no global window, so no single task sees all rows.
    """
    total = counted.agg(F.sum(measure)).scalar()
    return counted.withColumn(share, F.col(measure) / total)


def events_by_collection(valid: DataFrame) -> DataFrame:
    """Valid events per event type, with their share of all valid events."""
    counted = valid.groupBy("collection").agg(_count())
    return share_of_total(counted, "events")


def option_value_usage(valid: DataFrame) -> DataFrame:
    """Uses of each (option_label, value_label) and the distinct messages carrying it.

    Each message's option array is reduced to its distinct pairs with their
    multiplicity inside the row, so the only shuffle is by pair, combined
    map-side; no per-message key crosses the network.
    """
    pairs = F.transform("option", lambda o: F.struct(o["option_label"].alias("l"), o["value_label"].alias("v")))
    distinct = F.array_distinct(pairs)
    with_mult = F.transform(
        distinct,
        lambda p: F.struct(
            p["l"].alias("l"),
            p["v"].alias("v"),
            F.size(F.filter(pairs, lambda q: q["l"].eqNullSafe(p["l"]) & q["v"].eqNullSafe(p["v"]))).alias("n"),
        ),
    )
    exploded = valid.filter(F.col("option").isNotNull()).select(F.explode(with_mult).alias("p"))
    return exploded.groupBy(
        F.col("p.l").alias("option_label"), F.col("p.v").alias("value_label")
    ).agg(F.sum("p.n").cast("long").alias("uses"), F.count(F.lit(1)).cast("long").alias("events"))


def unknown_agent_report(labelled: DataFrame) -> DataFrame:
    """User agents whose browser or OS family is Other, by valid events."""
    browser_other = F.col("browser_name") == F.lit("Other")
    os_other = F.col("os_name") == F.lit("Other")
    rows = labelled.filter(browser_other | os_other)
    return rows.groupBy("user_agent").agg(
        _count(), F.bool_or(browser_other).alias("browser_other"), F.bool_or(os_other).alias("os_other")
    )


def unknown_territory_suffixes(located: DataFrame) -> DataFrame:
    """URL country codes (null included) of valid events with no territory."""
    rows = located.filter(F.col("territory_id") == F.lit(-1))
    return rows.groupBy("country_code").agg(_count())


def approx_distinct_devices(valid: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per product text: HyperLogLog++ estimate of distinct devices, exact views.

    Sketches merge map-side, so the shuffle carries one sketch per product
    per task whatever the device count.
    """
    return valid.filter(F.col("product_id").isNotNull()).groupBy("product_id").agg(
        F.approx_count_distinct("device_id", rsd).cast("double").alias("devices"), _count("views")
    )


def repeated_message_report(messages: DataFrame) -> DataFrame:
    """Values delivered more than once: first (partition, offset), copies, time spread.

    Messages are grouped by the SHA-256 of their value, so no value is shuffled
    and one sent very often costs one row per task.
    """
    grouped = messages.filter(F.col("value").isNotNull()).groupBy(F.sha2("value", 256).alias("digest")).agg(
        F.min(F.struct("topic_partition", "msg_offset")).alias("_first"),
        F.count(F.lit(1)).cast("long").alias("copies"),
        F.max(F.unix_micros("msg_time")).alias("_tmax"),
        F.min(F.unix_micros("msg_time")).alias("_tmin"),
    )
    return grouped.filter(F.col("copies") > 1).select(
        F.col("_first.topic_partition").alias("first_partition"),
        F.col("_first.msg_offset").alias("first_offset"),
        "copies",
        F.floor((F.col("_tmax") - F.col("_tmin")) / F.lit(1_000_000)).cast("long").alias("spread_seconds"),
    )


def legacy_fact_id_collisions(fact_rows: DataFrame) -> DataFrame:
    """Legacy ids shared by several grains: grains, distinct stores (null counts) and views."""
    null_store = F.max(F.col("store_id").isNull().cast("int"))
    g = fact_rows.groupBy("legacy_id").agg(
        _count("grains"),
        (F.count_distinct("store_id") + null_store).cast("long").alias("stores"),
        F.sum("total_view").cast("long").alias("views"),
    )
    return g.filter(F.col("grains") > 1)


# ---------------------------------------------------------------- fact table


# Dimension rows carrying names are wider than key sets; broadcast fewer of them.
NAMED_DIMENSION_BROADCAST_ROWS = 200_000


def _dim(df: DataFrame) -> DataFrame:
    return broadcast_if_small(df, NAMED_DIMENSION_BROADCAST_ROWS)


def browser_os_mix(facts: DataFrame, browsers: DataFrame, oses: DataFrame) -> DataFrame:
    """Views and share per (browser_name, os_name); facts join their members by id."""
    b = _dim(browsers.dropDuplicates(["browser_id"]))
    o = _dim(oses.dropDuplicates(["os_id"]))
    named = facts.join(b, "browser_id", "left").join(o, "os_id", "left")
    counted = named.groupBy("browser_name", "os_name").agg(F.sum("total_view").cast("long").alias("views"))
    return share_of_total(counted, "views")


def views_by_hour_of_day(facts: DataFrame, dates: DataFrame) -> DataFrame:
    """Views per (weekday, hour) of the fact's hour in the calendar."""
    d = _dim(dates.select("date_id", "day_of_week", "hour").dropDuplicates(["date_id"]))
    return facts.join(d, "date_id", "inner").groupBy("day_of_week", "hour").agg(
        F.sum("total_view").cast("long").alias("views")
    )


def views_by_territory_day(facts: DataFrame, dates: DataFrame, territories: DataFrame) -> DataFrame:
    """Daily views per territory; facts without a calendar or territory row are left out."""
    d = _dim(dates.select("date_id", "full_date").dropDuplicates(["date_id"]))
    t = _dim(territories.select("territory_id", "country_name").dropDuplicates(["territory_id"]))
    per_day = facts.join(d, "date_id", "inner").groupBy("full_date", "territory_id").agg(
        F.sum("total_view").cast("long").alias("views")
    )
    return per_day.join(t, "territory_id", "inner").select("full_date", "territory_id", "country_name", "views")


def store_daily_views(facts: DataFrame, dates: DataFrame) -> DataFrame:
    """Views and distinct products per store and calendar date."""
    d = _dim(dates.select("date_id", "full_date").dropDuplicates(["date_id"]))
    per_product = facts.join(d, "date_id", "inner").groupBy("store_id", "full_date", "product_id").agg(
        F.sum("total_view").alias("_v")
    )
    return per_product.groupBy("store_id", "full_date").agg(
        F.sum("_v").cast("long").alias("views"), F.count(F.lit(1)).cast("long").alias("products")
    )


def top_products_by_territory(facts: DataFrame, products: DataFrame, k: int = 10, buckets: int = 32) -> DataFrame:
    """The ``k`` most viewed products per territory (ties: lower product id first).

    Views are summed per (territory, product) first.  Ranking then runs in
    two exact steps: the top ``k`` within each (territory, product-hash
    bucket), then the top ``k`` among those winners, so even a territory
    holding most products is sorted in ``buckets`` parallel pieces.
    """
    per = facts.groupBy("territory_id", "product_id").agg(F.sum("total_view").cast("long").alias("views"))
    order = [F.col("views").desc(), F.col("product_id").asc()]
    bucket = F.pmod(F.hash("product_id"), F.lit(buckets))
    local = Window.partitionBy("territory_id", "_bucket").orderBy(*order)
    winners = (
        per.withColumn("_bucket", bucket)
        .withColumn("_r", F.row_number().over(local))
        .filter(F.col("_r") <= k)
        .drop("_r", "_bucket")
    )
    w = Window.partitionBy("territory_id").orderBy(*order)
    top = winners.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= k)
    p = _dim(products.select("product_id", "product_name").dropDuplicates(["product_id"]))
    return top.join(p, "product_id", "left").select(
        "territory_id", F.col("rank").cast("int"), "product_id", "product_name", "views"
    )


def referrer_host_breakdown(facts: DataFrame) -> DataFrame:
    """Views per referring host."""
    return facts.groupBy(referrer_host(F.col("referrer_url")).alias("referrer_host")).agg(
        F.sum("total_view").cast("long").alias("views")
    )


def hourly_view_percentiles(facts: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per product: number of hours with views and estimated median and 95th percentile.

    ``percentile_approx`` keeps a mergeable quantile sketch per product, with
    rank error at most 1/``accuracy`` of the hours.
    """
    hourly = facts.groupBy("product_id", "date_id").agg(F.sum("total_view").alias("_v"))
    return hourly.groupBy("product_id").agg(
        F.count(F.lit(1)).cast("long").alias("hours"),
        F.percentile_approx("_v", 0.5, accuracy).cast("double").alias("p50"),
        F.percentile_approx("_v", 0.95, accuracy).cast("double").alias("p95"),
    )


# ---------------------------------------------------------------- warehouse checks


def post_load_quality_check(
    facts: DataFrame,
    products: DataFrame,
    territories: DataFrame,
    dates: DataFrame,
    oses: DataFrame,
    browsers: DataFrame,
) -> DataFrame:
    """Failed checks of a stored warehouse: (table_name, row_key, check).

    Facts: unknown_<dimension> for a key with no dimension row, duplicate_key
    for a repeated id, bad_count for a null or non-positive count.
    Dimensions: duplicate_key and null_key.
    """
    from clickstar.operators.quality import check_foreign_keys

    dims = {"product": products, "territory": territories, "date": dates, "os": oses, "browser": browsers}
    checked = check_foreign_keys(facts, dims)
    parts = [
        checked.select(
            F.lit("fact_view").alias("table_name"),
            F.col("id").alias("row_key"),
            F.explode(F.transform("missing", lambda m: F.concat(F.lit("unknown_"), m))).alias("check"),
        ),
        facts.groupBy("id").agg(F.count(F.lit(1)).alias("n")).filter(F.col("n") > 1).select(
            F.lit("fact_view").alias("table_name"), F.col("id").alias("row_key"), F.lit("duplicate_key").alias("check")
        ),
        facts.filter(F.col("total_view").isNull() | (F.col("total_view") < 1)).select(
            F.lit("fact_view").alias("table_name"), F.col("id").alias("row_key"), F.lit("bad_count").alias("check")
        ),
    ]
    for name, df, key in [
        ("dim_product", products, "product_id"),
        ("dim_territory", territories, "territory_id"),
        ("dim_date", dates, "date_id"),
        ("dim_os", oses, "os_id"),
        ("dim_browser", browsers, "browser_id"),
    ]:
        counted = df.groupBy(F.col(key).alias("_k")).agg(F.count(F.lit(1)).alias("n"))
        parts.append(
            counted.filter(F.col("_k").isNotNull() & (F.col("n") > 1)).select(
                F.lit(name).alias("table_name"), F.col("_k").cast("string").alias("row_key"), F.lit("duplicate_key").alias("check")
            )
        )
        parts.append(
            counted.filter(F.col("_k").isNull()).select(
                F.lit(name).alias("table_name"), F.lit(None).cast("string").alias("row_key"), F.lit("null_key").alias("check")
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.distinct()


def load_alerts(silent: DataFrame, unfinished: DataFrame, failures: DataFrame) -> DataFrame:
    """One row per problem: its kind, what it concerns, and how many messages or failures it affects.

    ``silent`` has topic partitions, ``unfinished`` batches with their messages,
    and ``failures`` the rows of ``post_load_quality_check``.
    """
    failed = failures.groupBy(F.concat_ws(".", "table_name", "check").alias("subject")).agg(F.count(F.lit(1)).alias("affected"))
    partitions = silent.select(F.col("topic_partition").cast("string").alias("subject"), F.lit(None).cast("long").alias("affected"))
    batches = unfinished.select(F.col("batch_id").cast("string").alias("subject"), F.col("messages").alias("affected"))
    kinds = [("ingestion", partitions), ("job", batches), ("quality", failed)]
    first, *others = [rows.select(F.lit(kind).alias("kind"), "subject", "affected") for kind, rows in kinds]
    for rows in others:
        first = first.unionByName(rows)
    return first


# ---------------------------------------------------------------- streams and batches


def batch_flow(assigned: DataFrame, ranges: DataFrame) -> DataFrame:
    """Messages, valid and invalid per committed (batch_id, topic_partition); empty ranges give zeros."""
    counted = assigned.groupBy("batch_id", "topic_partition").agg(
        _count("messages"),
        F.count_if(F.col("valid")).cast("long").alias("valid"),
        F.count_if(~F.col("valid")).cast("long").alias("invalid"),
    )
    keys = ranges.select("batch_id", "topic_partition").distinct()
    joined = keys.join(counted, ["batch_id", "topic_partition"], "left")
    return joined.select(
        "batch_id",
        "topic_partition",
        *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) for c in ("messages", "valid", "invalid")],
    )


def reason_events(flagged: DataFrame) -> DataFrame:
    """One row per failed rule of each invalid message: (msg_date, reason)."""
    bad = flagged.filter(~F.col("valid"))
    return bad.select(utc_date(F.col("msg_time")).alias("msg_date"), F.explode("reasons").alias("reason"))



def late_fact_corrections(rows: DataFrame, late_after: int = 3600) -> DataFrame:
    """Per UTC broker day, how events that came late changed facts already counted.

    ``rows`` are events accepted into the fact table, with their grain keys.
    An event is late when it reached the broker at least ``late_after`` seconds
    after it happened (``time_stamp``); without a time stamp none is known to be.
    One row per broker day with late events: late_events, the distinct fact
    grains they touched (grains), the distinct local days of those facts (days)
    and the oldest such day.  Distinct counts are exact (two-level
    aggregation), so a day with many late events is still combined map-side.
    """
    from clickstar.schemas import GRAIN

    late = rows.filter(F.unix_timestamp("msg_time") - F.col("time_stamp") >= late_after).select(
        utc_date(F.col("msg_time")).alias("msg_date"), F.col("local_time").cast("date").alias("event_date"), *GRAIN
    )
    per_grain = late.groupBy("msg_date", *GRAIN).agg(
        F.count(F.lit(1)).alias("_n"), F.min("event_date").alias("_first")
    )
    per_day = late.groupBy("msg_date").agg(F.count_distinct("event_date").cast("long").alias("days"))
    summary = per_grain.groupBy("msg_date").agg(
        F.sum("_n").cast("long").alias("late_events"),
        F.count(F.lit(1)).cast("long").alias("grains"),
        F.min("_first").alias("oldest_day"),
    )
    return summary.join(per_day, "msg_date").select("msg_date", "late_events", "grains", "days", "oldest_day")


def store_territory_mix(facts: DataFrame) -> DataFrame:
    """Per store, views from each territory and their share of the store's views.

    Views are summed per (store, territory) first; the share divides by the
    store's total from a per-store aggregate joined back on the store, so no
    window has to hold a hot store's rows.
    """
    per = facts.groupBy("store_id", "territory_id").agg(F.sum("total_view").cast("long").alias("views"))
    totals = per.groupBy("store_id").agg(F.sum("views").alias("_store_views"))
    return per.join(totals, "store_id").select(
        "store_id", "territory_id", "views", (F.col("views") / F.col("_store_views")).alias("share")
    )


# Funnel stages: output column and the event type that counts for it, in funnel order.
FUNNEL_STAGES = [
    ("detail_views", "view_product_detail"),
    ("option_selections", "select_product_option"),
    ("cart_adds", "add_to_cart_action"),
    ("checkouts", "checkout"),
]


def product_view_funnel(valid: DataFrame) -> DataFrame:
    """Per product text and local date, valid events at each funnel stage and two ratios.

    cart_rate is cart_adds / detail_views and checkout_rate is checkouts /
    cart_adds (null when the divisor is 0).  Only (product, day) pairs with a
    funnel event appear.  One conditional aggregation, combined map-side.
    """
    stage = F.col("collection")
    funnel = valid.filter(stage.isin([t for _, t in FUNNEL_STAGES]))
    counted = funnel.groupBy("product_id", F.col("local_time").cast("date").alias("full_date")).agg(
        *[F.count_if(stage == F.lit(t)).cast("long").alias(name) for name, t in FUNNEL_STAGES]
    )

    def ratio(a: str, b: str) -> Column:
        return F.when(F.col(b) > 0, F.col(a) / F.col(b))

    return counted.withColumn("cart_rate", ratio("cart_adds", "detail_views")).withColumn(
        "checkout_rate", ratio("checkouts", "cart_adds")
    )

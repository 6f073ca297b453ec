"""Jobs that build and load a warehouse, each a function of (spark, tables_dir).

Each job works in a new folder under the cluster's shared checkpoint folder
(``spark.checkpoint.dir``), builds the warehouse there from the input tables,
runs its load (as a stream where the job is a stream) and returns what it
reads back.  Nothing is deleted; a reset starts a new warehouse generation.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clickstar.functions.agents import load_rules
from clickstar.operators import dimensions, topic_health
from clickstar.operators.enrich import grain_rows, with_families
from clickstar.operators.events import decode_events, document_json, documents_as_events, encode_documents
from clickstar.operators.facts import additive_upsert, count_views
from clickstar.operators.joins import broadcast_if_small
from clickstar.operators.quality import check_foreign_keys
from clickstar.operators.quality import conform_to_schema as conform_to_schema_op
from clickstar.operators.recovery import recovered_messages
from clickstar.plans import reports, star
from clickstar.plans.workspace import run_folder
from clickstar.schemas import GRAIN, TOPIC_SCHEMA
from clickstar.sinks import topics
from clickstar.sinks.concurrent import run_together
from clickstar.sinks.jdbc import JdbcWarehouse, embedded_warehouse
from clickstar.sinks.warehouse import SEED_BATCH, STATIC_TABLES, Warehouse
from clickstar.sources import country_csv, documents, read_table
from clickstar.sources import topic as topic_source
from clickstar.streaming import aggregates
from clickstar.streaming.load import (
    load_batch,
    load_batches,
    run_to_end,
    start_star_stream,
    stream_table,
    warehouse_lookups,
)

FACT_OUT = [*GRAIN, "total_view"]


# ---------------------------------------------------------------- setup


def static_dimensions(spark: SparkSession, tables_dir: str) -> dict[str, DataFrame]:
    """dim_date (2020), dim_territory and dim_product built from the input tables."""
    countries = country_csv.read_country_csv(read_table(spark, tables_dir, "territory_csv"))
    return {
        "dim_date": dimensions.dim_date(spark),
        "dim_territory": dimensions.dim_territory(countries),
        "dim_product": dimensions.dim_product(read_table(spark, tables_dir, "product_entries")),
    }


def setup_warehouse(spark: SparkSession, tables_dir: str, wh: Warehouse) -> Warehouse:
    """Create the tables if absent, load the static dimensions, report unusable country lines and products."""
    wh.create()
    malformed = country_csv.malformed_country_lines(read_table(spark, tables_dir, "territory_csv"))

    issues = dimensions.product_entry_issues(read_table(spark, tables_dir, "product_entries"))

    def load(name: str, rows: DataFrame):
        return lambda: wh.load_dimension(name, rows)

    run_together(
        *[load(name, rows) for name, rows in static_dimensions(spark, tables_dir).items()],
        lambda: malformed.write.mode("overwrite").parquet(f"{wh.base}/_reports/country_file_malformed"),
        lambda: issues.write.mode("overwrite").parquet(f"{wh.base}/_reports/product_map_issues"),
    )
    return wh


def _rules(spark: SparkSession, tables_dir: str):
    rules = read_table(spark, tables_dir, "agent_rules")
    return load_rules(rules, "browser"), load_rules(rules, "os")


def new_warehouse(spark: SparkSession, tables_dir: str, name: str, fact_key: str = "grain") -> Warehouse:
    return setup_warehouse(spark, tables_dir, Warehouse(spark, run_folder(spark, name), fact_key))


def seed_existing(
    spark: SparkSession, tables_dir: str, wh: Warehouse, facts: bool = True, covers: int = SEED_BATCH
) -> None:
    """Load the members and facts an earlier load left after batch ``covers``."""
    wh.seed_members("dim_browser", read_table(spark, tables_dir, "browser_members"))
    wh.seed_members("dim_os", read_table(spark, tables_dir, "os_members"))
    if facts:
        wh.seed_facts(read_table(spark, tables_dir, "view_facts_prior"), covers)


def _counts(spark: SparkSession, counts: dict[str, int]) -> DataFrame:
    return spark.createDataFrame(list(counts.items()), "table_name string, row_count bigint")


def warehouse_setup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Create and load the warehouse twice on one location; row count per table."""
    root = run_folder(spark, "warehouse_setup")
    setup_warehouse(spark, tables_dir, Warehouse(spark, root))
    wh = setup_warehouse(spark, tables_dir, Warehouse(spark, root))
    return _counts(spark, wh.row_counts())


def load_dimension(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load the static dimensions twice; copies per stored key (always 1)."""
    wh = new_warehouse(spark, tables_dir, "load_dimension")
    for name, rows in static_dimensions(spark, tables_dir).items():
        wh.load_dimension(name, rows)
    parts = []
    for name in STATIC_TABLES:
        key = {"dim_date": "date_id", "dim_territory": "territory_id", "dim_product": "product_id"}[name]
        parts.append(
            wh.read(name)
            .groupBy(F.col(key).cast("string").alias("key_value"))
            .agg(F.count(F.lit(1)).cast("long").alias("copies"))
            .select(F.lit(name).alias("table_name"), "key_value", "copies")
        )
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


def reset_warehouse(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reset a loaded warehouse and its checkpoint together; row count per table afterwards."""
    wh = new_warehouse(spark, tables_dir, "reset_warehouse")
    seed_existing(spark, tables_dir, wh)
    wh.import_offsets(read_table(spark, tables_dir, "stream_checkpoint"))
    wh.reset()
    counts = wh.row_counts()
    counts["checkpoint"] = wh.offsets().select("batch_id").distinct().count()
    return _counts(spark, counts)


# ---------------------------------------------------------------- batch loads


def _lookups(spark: SparkSession, tables_dir: str, wh: Warehouse):
    browser_rules, os_rules = _rules(spark, tables_dir)
    return warehouse_lookups(wh, browser_rules, os_rules)


def committed_batches(spark: SparkSession, tables_dir: str, with_rest: bool = False) -> tuple[DataFrame, list[int]]:
    """Messages tagged with their committed batch id, and the batch ids in order.

    With ``with_rest`` the messages behind the committed ones make up one more batch.
    """
    ranges = topic_source.committed_ranges(read_table(spark, tables_dir, "stream_checkpoint"))
    ids = sorted(r[0] for r in ranges.select("batch_id").distinct().collect())
    rest = ids[-1] + 1 if ids else 0
    tagged = topic_source.assign_batches(star.source_messages(spark, tables_dir), ranges, rest=rest if with_rest else None)
    return tagged, [*ids, rest] if with_rest else ids


def load_committed(spark: SparkSession, tables_dir: str, name: str) -> tuple[Warehouse, list[int], DataFrame]:
    """A warehouse loaded with the committed batches of the checkpoint, in batch order."""
    wh = new_warehouse(spark, tables_dir, name)
    lookups = _lookups(spark, tables_dir, wh)
    tagged, ids = committed_batches(spark, tables_dir)
    load_batches(wh, tagged, ids, lookups)
    return wh, ids, tagged


def compact_fact_batches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compact the committed batches into a snapshot that records the last batch covered."""
    wh, _, _ = load_committed(spark, tables_dir, "compact_fact_batches")
    covers = wh.compact()
    wh.compact()
    return wh.read_snapshot().select(*FACT_OUT, F.lit(covers).cast("long").alias("covers_batch"))


def facts_as_of_batch(spark: SparkSession, tables_dir: str, as_of: int = 2) -> DataFrame:
    """The fact table as it stood after committed batch ``as_of``."""
    wh, _, _ = load_committed(spark, tables_dir, "facts_as_of_batch")
    return wh.read_facts(as_of=as_of).select(*FACT_OUT)


def replay_committed_batch(spark: SparkSession, tables_dir: str, replay_batch: int = 2) -> DataFrame:
    """Load the committed batches, load batch ``replay_batch`` again, and read the facts."""
    wh, _, tagged = load_committed(spark, tables_dir, "replay_committed_batch")
    lookups = _lookups(spark, tables_dir, wh)
    load_batch(wh, tagged.filter(F.col("batch_id") == replay_batch).drop("batch_id"), replay_batch, lookups)
    return wh.read_facts().select(*FACT_OUT)


def append_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quarantine every invalid message, batch by batch; read back.

    Batches are the checkpoint's committed ranges plus one batch for the
    messages after them; all are written in one pass.
    """
    wh = new_warehouse(spark, tables_dir, "append_quarantine")
    tagged, ids = committed_batches(spark, tables_dir, with_rest=True)
    wh.append_quarantine(star.quarantine_rows(star.decode_and_validate(tagged)))
    wh.commit_batch(ids[-1])
    return wh.read("invalid_table")


def _one_batch(spark: SparkSession, tables_dir: str, name: str, fact_key: str = "grain", seed: bool = True) -> Warehouse:
    """A warehouse loaded with all source messages as batch 0."""
    wh = new_warehouse(spark, tables_dir, name, fact_key)
    if seed:
        seed_existing(spark, tables_dir, wh)
    lookups = _lookups(spark, tables_dir, wh)
    load_batch(wh, star.source_messages(spark, tables_dir), 0, lookups)
    return wh


def additive_upsert_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merge one batch of legacy-keyed fact counts into the prior fact table."""
    wh = _one_batch(spark, tables_dir, "additive_upsert", fact_key="legacy")
    return wh.read_facts()


def rejected_facts_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The rejected-facts table after loading every message."""
    wh = _one_batch(spark, tables_dir, "rejected_facts_load", seed=False)
    return wh.read("rejected_facts")


def load_database(spark: SparkSession, tables_dir: str, db: JdbcWarehouse) -> None:
    """Load the static dimensions and then all source messages, as batch 0, into a database.

    Running it again on the same database changes nothing.
    """
    db.create()
    for name, rows in static_dimensions(spark, tables_dir).items():
        db.load_dimension(name, rows)
    result, held = star.star_batch(
        star.source_messages(spark, tables_dir), star.lookups_from_tables(spark, tables_dir), db.read("dim_browser"), db.read("dim_os")
    )
    try:
        db.merge_batch(0, result.facts, result.browsers, result.oses, result.quarantine)
    finally:
        for df in held:
            df.unpersist()


def database_star_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load the whole star schema into an empty database; its facts with their dimensions.

    Uses an embedded Derby database in the job's folder.
    """
    db = embedded_warehouse(spark, "database_star_load")
    load_database(spark, tables_dir, db)
    return db.read_star().select(
        "product_id", "product_name", "territory_id", "country_name", "full_date", "hour", "os_name", "browser_name",
        "current_url", "referrer_url", "store_id", "total_view",
    )


def reload_rejected_facts(
    spark: SparkSession,
    tables_dir: str,
    first_hour: dt.datetime = dt.datetime(2019, 1, 1),
    last_hour: dt.datetime = dt.datetime(2021, 12, 31, 23),
) -> DataFrame:
    """What the fact table gains once the calendar reaches from ``first_hour`` to ``last_hour``.

    All messages are loaded with the calendar of 2020 first.
    """
    wh = _one_batch(spark, tables_dir, "reload_rejected_facts", seed=False)
    wh.load_dimension("dim_date", dimensions.dim_date(spark, first_hour, last_hour))
    wh.reload_rejected()
    return wh.reloaded_facts().select(*FACT_OUT)


def recover_quarantined(wh: Warehouse, lookups: star.Lookups) -> None:
    """Load what the quarantine holds only because of how its address or time is written.

    New members are stored before the facts.  Facts refused for a key that a
    dimension lacks are judged anew by every run.
    """
    dims = star.key_dimensions(
        lookups,
        wh.read("dim_browser").select("browser_id").unionByName(star.family_keys(wh.spark, lookups.browser_rules, "browser_id")),
        wh.read("dim_os").select("os_id").unionByName(star.family_keys(wh.spark, lookups.os_rules, "os_id")),
    )
    found = recovered_messages(wh.quarantined(), lookups.dim_territory, lookups.browser_rules, lookups.os_rules, dims).persist()
    try:
        wh.add_members("dim_browser", found)
        wh.add_members("dim_os", found)
        wh.store_recovered(found)
    finally:
        found.unpersist()


def recover_quarantined_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What the fact table gains from quarantined events with IPv6 or padded addresses or fractions of a second."""
    wh = new_warehouse(spark, tables_dir, "recover_quarantined_events")
    wh.append_quarantine(star.quarantine_rows(star.decode_and_validate(star.source_messages(spark, tables_dir))), 0)
    wh.commit_batch(0)
    recover_quarantined(wh, _lookups(spark, tables_dir, wh))
    return wh.recovered_facts().select(*FACT_OUT)


def archive_old_facts(spark: SparkSession, tables_dir: str, keep_months: int = 3) -> DataFrame:
    """Move the facts of all but the last ``keep_months`` months to the archive; both places read back."""
    wh = _one_batch(spark, tables_dir, "archive_old_facts")
    wh.archive_facts(keep_months)
    places = {"warehouse": wh.read_facts(), "archive": wh.read_archive()}
    kept, moved = [facts.withColumn("place", F.lit(place)) for place, facts in places.items()]
    months = wh.read("dim_date").select("date_id", F.trunc("full_date", "month").alias("fact_month"))
    return kept.unionByName(moved).join(broadcast_if_small(months), "date_id", "left").select(
        "place", "fact_month", "id", *FACT_OUT
    )


def insert_if_absent(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored browser and OS members after adding the families seen in valid events, twice.

    Events are read once, to find the distinct families; the rest works on those few.
    """
    wh = new_warehouse(spark, tables_dir, "insert_if_absent")
    seed_existing(spark, tables_dir, wh, facts=False)
    browser_rules, os_rules = _rules(spark, tables_dir)
    valid = star.valid_events(star.source_messages(spark, tables_dir))
    families = ["browser_id", "browser_name", "os_id", "os_name"]
    path = f"{wh.base}/_reports/families"
    with_families(valid, browser_rules, os_rules).select(*families).distinct().write.parquet(path)
    labelled = spark.read.parquet(path)
    for b in (0, 1):
        wh.insert_members("dim_browser", dimensions.family_members(labelled, "browser_id", "browser_name"), b)
        wh.insert_members("dim_os", dimensions.family_members(labelled, "os_id", "os_name"), b)
    browsers = wh.read("dim_browser").select(
        F.lit("browser").alias("dim_name"), F.col("browser_id").alias("member_id"), F.col("browser_name").alias("member_name")
    )
    oses = wh.read("dim_os").select(
        F.lit("os").alias("dim_name"), F.col("os_id").alias("member_id"), F.col("os_name").alias("member_name")
    )
    return browsers.unionByName(oses)


def backfill_facts_from_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rebuild hourly view counts from the document export in one batch job."""
    wh = new_warehouse(spark, tables_dir, "backfill_facts_from_documents")
    lookups = _lookups(spark, tables_dir, wh)
    docs = documents.read_documents(read_table(spark, tables_dir, "behaviour_docs"))
    events = documents_as_events(docs.withColumn("raw_value", document_json().cast("binary")))
    load_batch(wh, events, 0, lookups, decoded=True)
    return wh.read_facts().select(*FACT_OUT)


def _converted(spark: SparkSession, tables_dir: str, with_invalid: bool = False):
    """Valid events, or all of them, converted to stored types, and the dimensions their keys must be in."""
    lookups = star.lookups_from_tables(spark, tables_dir)
    flagged = star.decode_and_validate(star.source_messages(spark, tables_dir))
    events = flagged if with_invalid else flagged.filter("valid")
    conformed = conform_to_schema_op(grain_rows(events, lookups.dim_territory, lookups.browser_rules, lookups.os_rules))
    browsers = read_table(spark, tables_dir, "browser_members").select("browser_id").unionByName(
        star.family_keys(spark, lookups.browser_rules, "browser_id")
    )
    oses = read_table(spark, tables_dir, "os_members").select("os_id").unionByName(
        star.family_keys(spark, lookups.os_rules, "os_id")
    )
    return conformed, star.key_dimensions(lookups, browsers, oses)


def _with_rejects_stored(spark: SparkSession, name: str, rows: DataFrame, rejects) -> DataFrame:
    """``rows`` written once and read back, after ``rejects(rows)`` went to a warehouse's rejected_facts."""
    wh = Warehouse(spark, run_folder(spark, name)).create()
    path = f"{wh.base}/_reports/{name}"
    rows.write.parquet(path)
    rows = spark.read.schema(rows.schema).parquet(path)
    wh.append_rejected(rejects(rows), 0)
    wh.commit_batch(0)
    return rows


def conform_to_schema(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fact rows converted to stored types, with conversion failures; those that fail are stored as rejected."""
    counted = count_views(star.valid_grain_rows(
        star.decode_and_validate(star.source_messages(spark, tables_dir)), star.lookups_from_tables(spark, tables_dir)
    ))
    rows = conform_to_schema_op(counted).select(
        "raw_product_id", "raw_store_id", *GRAIN[1:-1], "product_id", "store_id", "total_view", "reasons"
    )
    return _with_rejects_stored(spark, "conform_to_schema", rows, star.rejected_conversion)


def check_foreign_keys_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Converted fact groups with the dimensions that lack their keys; those with any are stored as rejected."""
    conformed, dims = _converted(spark, tables_dir)
    checked = check_foreign_keys(star.accepted_counts(conformed), dims)
    return _with_rejects_stored(spark, "check_foreign_keys", checked, star.rejected_keys)


def reconcile_load_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row accounting for every message: valid, invalid, rejected at each step, counted.

    Messages are counted once by verdict and grain, and the few groups checked and added up.
    """
    events, dims = _converted(spark, tables_dir, with_invalid=True)
    ok = F.col("valid") & (F.size("reasons") == 0)
    groups = events.groupBy("valid", ok.alias("converted"), *[F.when(ok, F.col(c)).alias(c) for c in GRAIN]).agg(
        F.count(F.lit(1)).alias("n")
    )
    known = F.size("missing") == 0

    def views(which: Column) -> Column:
        return F.coalesce(F.sum(F.when(which, F.col("n"))), F.lit(0)).cast("long")

    return check_foreign_keys(groups, dims).agg(
        views(F.lit(True)).alias("messages"),
        views(F.col("valid")).alias("valid"),
        views(~F.col("valid")).alias("invalid"),
        views(F.col("valid") & ~F.col("converted")).alias("rejected_conversion"),
        views(F.col("converted") & ~known).alias("rejected_keys"),
        views(F.col("converted") & known).alias("counted"),
    )


# ---------------------------------------------------------------- the loaded fact table


def loaded_star(spark: SparkSession, tables_dir: str) -> dict[str, DataFrame]:
    """The warehouse a full load leaves, computed without writing.

    The fact table is the prior table plus the accepted counts of every
    message, merged by grain; members are the stored ones plus the new.
    The same result as streaming every message, since the load does not
    depend on batch boundaries.
    """
    lookups = star.lookups_from_tables(spark, tables_dir)
    stored_b = read_table(spark, tables_dir, "browser_members")
    stored_o = read_table(spark, tables_dir, "os_members")
    msgs = star.source_messages(spark, tables_dir)
    result, _ = star.star_batch(msgs, lookups, stored_b, stored_o, persist=False)
    prior = read_table(spark, tables_dir, "view_facts_prior")
    facts = additive_upsert(prior, result.facts.withColumn("batch_id", F.lit(0)), key=GRAIN)
    new_b = result.browsers.join(stored_b.select("browser_id"), "browser_id", "left_anti")
    new_o = result.oses.join(stored_o.select("os_id"), "os_id", "left_anti")
    return {
        "facts": facts,
        "browsers": stored_b.unionByName(new_b.groupBy("browser_id").agg(F.min("browser_name").alias("browser_name"))),
        "oses": stored_o.unionByName(new_o.groupBy("os_id").agg(F.min("os_name").alias("os_name"))),
        "dates": lookups.dim_date,
        "territories": lookups.dim_territory,
        "products": lookups.dim_product,
    }


def browser_os_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    s = loaded_star(spark, tables_dir)
    return reports.browser_os_mix(s["facts"], s["browsers"], s["oses"])


def views_by_hour_of_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    s = loaded_star(spark, tables_dir)
    return reports.views_by_hour_of_day(s["facts"], s["dates"])


def views_by_territory_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    s = loaded_star(spark, tables_dir)
    return reports.views_by_territory_day(s["facts"], s["dates"], s["territories"])


def store_daily_views(spark: SparkSession, tables_dir: str) -> DataFrame:
    s = loaded_star(spark, tables_dir)
    return reports.store_daily_views(s["facts"], s["dates"])


def top_products_by_territory(spark: SparkSession, tables_dir: str) -> DataFrame:
    s = loaded_star(spark, tables_dir)
    return reports.top_products_by_territory(s["facts"], s["products"])


def referrer_host_breakdown(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.referrer_host_breakdown(loaded_star(spark, tables_dir)["facts"])


def store_territory_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Views per store and territory, with each territory's share of the store's views."""
    return reports.store_territory_mix(loaded_star(spark, tables_dir)["facts"])


def late_fact_corrections(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per broker day, the late events and the earlier facts they changed."""
    conformed, dims = _converted(spark, tables_dir)
    checked = check_foreign_keys(conformed.filter(F.size("reasons") == 0), dims)
    return reports.late_fact_corrections(checked.filter(F.size("missing") == 0))


def approx_hourly_view_percentiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.hourly_view_percentiles(loaded_star(spark, tables_dir)["facts"])


def post_load_quality_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Broken references, repeated keys and impossible counts in a stored warehouse."""
    dims = static_dimensions(spark, tables_dir)
    return reports.post_load_quality_check(
        read_table(spark, tables_dir, "view_facts_prior"),
        dims["dim_product"],
        dims["dim_territory"],
        dims["dim_date"],
        read_table(spark, tables_dir, "os_members"),
        read_table(spark, tables_dir, "browser_members"),
    )


def load_alerts(
    spark: SparkSession, tables_dir: str, silence: dt.timedelta = dt.timedelta(hours=24), as_of: dt.datetime | None = None
) -> DataFrame:
    """Silent topic partitions, batches that never committed, and failed checks of the stored warehouse."""
    msgs = star.source_messages(spark, tables_dir)
    ranges = topic_source.batch_ranges(read_table(spark, tables_dir, "stream_checkpoint"))
    return reports.load_alerts(
        topic_health.silent_partitions(msgs, silence, as_of),
        topic_health.unfinished_batches(msgs, ranges),
        post_load_quality_check(spark, tables_dir),
    )


# ---------------------------------------------------------------- streams


def _topic_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    return topic_source.messages_of(stream_table(spark, tables_dir, "topic_messages", TOPIC_SCHEMA))


def stream_star_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream every message into the existing star schema; the fact table at the end."""
    wh = new_warehouse(spark, tables_dir, "stream_star_load")
    seed_existing(spark, tables_dir, wh)
    lookups = _lookups(spark, tables_dir, wh)
    run_to_end(start_star_stream(wh, _topic_stream(spark, tables_dir), lookups))
    return wh.read_facts()


def stream_resume(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Restart a stopped load from its committed offsets; what the messages after them add to the facts.

    The warehouse is as the load left it: its facts, members and offsets log.
    New batches follow the last committed one; a batch that was planned but
    not committed is read again under its old id.
    """
    wh = new_warehouse(spark, tables_dir, "stream_resume")
    wh.import_offsets(read_table(spark, tables_dir, "stream_checkpoint"))
    stopped = wh.last_batch()
    seed_existing(spark, tables_dir, wh, covers=stopped)
    resume(wh, _topic_stream(spark, tables_dir), _lookups(spark, tables_dir, wh))
    return wh.facts_added(stopped).select(*FACT_OUT)


def resume(wh: Warehouse, topic: DataFrame, lookups: star.Lookups) -> None:
    """Load everything in the ``topic`` stream from the warehouse's committed offsets on."""
    stream = topic_source.messages_from(topic, topic_source.resume_points(wh.offsets()))
    run_to_end(start_star_stream(wh, stream, lookups))


def stream_rate_limit(
    spark: SparkSession, tables_dir: str, trigger_interval: str = "20 seconds", max_offsets: int = 1000
) -> DataFrame:
    """Stream the load on a processing-time trigger with at most ``max_offsets`` per batch.

    Offline the topic is staged as a topic folder of files holding a quarter
    of the cap each, so four files per trigger stay within it.
    """
    wh = new_warehouse(spark, tables_dir, "stream_rate_limit")
    lookups = _lookups(spark, tables_dir, wh)
    folder = f"{wh.base}/_topic"
    per_file = max(1, max_offsets // 4)
    topic_source.stage_topic_folder(star.source_messages(spark, tables_dir), folder, per_file)
    stream = topic_source.read_topic_stream(spark, folder=folder, max_offsets=max_offsets, messages_per_file=per_file)
    sizes = f"{wh.base}/_reports/batch_sizes"

    def record(batch: DataFrame, batch_id: int) -> None:
        batch.agg(F.count(F.lit(1)).cast("long").alias("messages")).withColumn(
            "batch_id", F.lit(batch_id).cast("long")
        ).write.mode("overwrite").parquet(f"{sizes}/batch={batch_id}")

    query = start_star_stream(wh, stream, lookups, trigger_interval=trigger_interval, on_batch=record)
    run_to_end(query)
    return spark.read.parquet(sizes).select("batch_id", "messages").filter(F.col("messages") > 0)


def read_event_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The source topic read as a stream into a Parquet sink, read back."""
    root = run_folder(spark, "read_event_stream")
    stream = _topic_stream(spark, tables_dir).select("topic_partition", "msg_offset", "value", "msg_time")
    query = (
        stream.writeStream.format("parquet")
        .option("path", f"{root}/messages")
        .option("checkpointLocation", f"{root}/_checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    run_to_end(query)
    return spark.read.parquet(f"{root}/messages")


def relay_topic(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Relay the source topic's values to the relay topic twice; the relay topic read back."""
    root = run_folder(spark, "relay_topic")
    for _ in range(2):
        run_to_end(topics.start_relay(_topic_stream(spark, tables_dir), f"{root}/airflow", f"{root}/_checkpoint"))
    return topics.read_topic_folder(spark, f"{root}/airflow").select("value")


def publish_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish the text of every non-empty source message to a topic; the topic read back."""
    root = run_folder(spark, "publish_messages")
    msgs = star.source_messages(spark, tables_dir)
    texts = msgs.filter(F.col("value").isNotNull() & (F.length("value") > 0)).select(
        F.make_valid_utf8(F.col("value").cast("string")).alias("text")
    )
    topics.publish_texts(texts, folder=f"{root}/target")
    return topics.read_topic_folder(spark, f"{root}/target").select("msg_key", "value")


def _document_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    docs = documents.read_documents(read_table(spark, tables_dir, "behaviour_docs"))
    return encode_documents(docs).withColumnRenamed("json", "text")


def _published(spark: SparkSession, folder: str) -> DataFrame:
    text = F.col("value").cast("string")
    return topics.read_topic_folder(spark, folder).select(F.get_json_object(text, "$._id").alias("_id"), text.alias("value"))


def export_documents_to_topic(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish every document once as a JSON message; the topic read back with each _id."""
    folder = f"{run_folder(spark, 'export_documents_to_topic')}/spark"
    topics.publish_texts(_document_texts(spark, tables_dir).select("text"), folder=folder)
    return _published(spark, folder)


def resume_document_export(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish the documents that the source topic does not hold yet; the new messages read back."""
    folder = f"{run_folder(spark, 'resume_document_export')}/spark"
    held = decode_events(star.source_messages(spark, tables_dir).select("value"))
    topics.publish_missing(_document_texts(spark, tables_dir), held, folder)
    return _published(spark, folder)


def archive_raw_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archive the source messages by UTC day; the archive read back."""
    root = run_folder(spark, "archive_raw_messages")
    topics.archive_by_day(star.source_messages(spark, tables_dir), f"{root}/archive")
    return spark.read.parquet(f"{root}/archive").select(
        "archive_date", "topic_partition", "msg_offset", "msg_time", "msg_key", "value"
    )


def stream_quarantine_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Running count of quarantined messages per failure reason and broker day."""
    root = run_folder(spark, "stream_quarantine_counts")
    flagged = star.decode_and_validate(_topic_stream(spark, tables_dir))
    counts = aggregates.running_counts(reports.reason_events(flagged), ["msg_date", "reason"], "events")
    run_to_end(aggregates.start_latest_sink(counts, f"{root}/counts", f"{root}/_checkpoint"))
    return aggregates.read_latest(spark, f"{root}/counts", ["msg_date", "reason"])


def stream_product_hour_views(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Running views per product text and event hour; late events are never dropped."""
    from clickstar.functions.keys import hour_key

    root = run_folder(spark, "stream_product_hour_views")
    valid = star.decode_and_validate(_topic_stream(spark, tables_dir)).filter(F.col("valid"))
    rows = valid.select("product_id", hour_key(F.col("local_time")).alias("date_id"))
    counts = aggregates.running_counts(rows, ["product_id", "date_id"], "views")
    run_to_end(aggregates.start_latest_sink(counts, f"{root}/views", f"{root}/_checkpoint"))
    return aggregates.read_latest(spark, f"{root}/views", ["product_id", "date_id"])


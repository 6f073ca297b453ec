"""Jobs over the input tables, each a function of (spark, tables_dir).

``tables_dir`` holds one Parquet table per input: topic_messages,
behaviour_docs, stream_checkpoint, territory_csv, product_entries,
agent_rules, browser_members, os_members and view_facts_prior.  Every job
reads whole tables and returns a DataFrame; nothing is collected except the
small family-rule list.  Jobs that write a warehouse live in
``clickstar.plans.loads``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickstar.functions.agents import DEFAULT_FAMILY, family_column, load_rules
from clickstar.functions.calendar import calendar_columns
from clickstar.functions.keys import hour_key as hour_key_of
from clickstar.functions.keys import surrogate_key as key_of
from clickstar.functions.urls import url_country_code as url_country_code_col
from clickstar.operators import dimensions, facts, identities, quality, topic_health, visitors
from clickstar.operators.enrich import lookup_territory as lookup_territory_op
from clickstar.operators.events import fill_defaults as fill_defaults_op
from clickstar.operators.events import encode_documents as encode_documents_op
from clickstar.operators.events import project_events as project_events_op
from clickstar.plans import reports, star
from clickstar.plans.workspace import write_report
from clickstar.schemas import EVENT_FIELD_NAMES, GRAIN
from clickstar.sources import country_csv, documents, product_map, read_table
from clickstar.sources import topic as topic_source

KEY = star.MESSAGE_KEY


def _flagged(spark: SparkSession, tables_dir: str) -> DataFrame:
    return star.decode_and_validate(star.source_messages(spark, tables_dir))


def _valid(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _flagged(spark, tables_dir).filter(F.col("valid"))


def _rules(spark: SparkSession, tables_dir: str, kind: str) -> list[tuple[str, str]]:
    return load_rules(read_table(spark, tables_dir, "agent_rules"), kind)


def _territories(spark: SparkSession, tables_dir: str) -> DataFrame:
    return dimensions.dim_territory(country_csv.read_country_csv(read_table(spark, tables_dir, "territory_csv")))


# ---------------------------------------------------------------- decoding and validation


def decode_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every message of the source topic decoded into the 20-field event, raw value kept."""
    msgs = star.source_messages(spark, tables_dir)
    from clickstar.operators.events import decode_events as decode

    return decode(msgs.select(*KEY, "value")).select(*KEY, *EVENT_FIELD_NAMES, "raw_value")


def project_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The eight warehouse fields of every message."""
    return project_events_op(decode_events(spark, tables_dir), KEY)


def flag_validity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Validity and failed rules of every message."""
    return _flagged(spark, tables_dir).select(*KEY, "valid", "reasons")


def split_valid_invalid(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The output (valid or invalid) each message is routed to."""
    route = F.when(F.col("valid"), F.lit("valid")).otherwise(F.lit("invalid"))
    return _flagged(spark, tables_dir).select(*KEY, route.alias("route"))


def quarantine_reason_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Invalid messages per exact combination of failed rules."""
    return reports.quarantine_reason_summary(_flagged(spark, tables_dir))


def invalid_ip_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Messages with a bad address, by address shape."""
    return reports.invalid_ip_sources(_flagged(spark, tables_dir))


def late_event_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid events by lateness band."""
    return reports.late_event_profile(_valid(spark, tables_dir))


def events_by_collection(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid events per event type."""
    return reports.events_by_collection(_valid(spark, tables_dir))


def option_value_usage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Chosen product options and values on valid events."""
    return reports.option_value_usage(_valid(spark, tables_dir))


def product_view_funnel(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per product and day, valid events at each funnel stage with cart and checkout rates."""
    return reports.product_view_funnel(_valid(spark, tables_dir))


def approx_distinct_devices_per_product(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct devices and exact views per product."""
    return reports.approx_distinct_devices(_valid(spark, tables_dir))


def repeated_message_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Message values delivered more than once."""
    return reports.repeated_message_report(star.source_messages(spark, tables_dir))


# ---------------------------------------------------------------- enrichment


def fill_defaults(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Defaults for missing URLs, product and territory of valid events."""
    located = lookup_territory_op(_valid(spark, tables_dir), _territories(spark, tables_dir))
    return fill_defaults_op(located).select(*KEY, "current_url", "referrer_url", "product_id", "territory_id")


def lookup_territory(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Country code and territory of each valid event."""
    located = lookup_territory_op(_valid(spark, tables_dir), _territories(spark, tables_dir))
    return located.select(*KEY, "country_code", "territory_id")


def unknown_territory_suffixes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Country codes of valid events that match no territory."""
    located = lookup_territory_op(_valid(spark, tables_dir), _territories(spark, tables_dir))
    return reports.unknown_territory_suffixes(located)


def url_country_code(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Country code of every distinct page URL of the source topic."""
    urls = decode_events(spark, tables_dir).select(F.col("current_url").alias("url")).filter(F.col("url").isNotNull())
    return urls.distinct().select("url", url_country_code_col(F.col("url")).alias("country_code"))


def _family(spark: SparkSession, tables_dir: str, kind: str, name: str) -> DataFrame:
    rules = _rules(spark, tables_dir, kind)
    return _valid(spark, tables_dir).select(*KEY, family_column(rules, F.col("user_agent")).alias(name))


def browser_family(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Browser family of each valid event."""
    return _family(spark, tables_dir, "browser", "browser_name")


def os_family(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Operating-system family of each valid event."""
    return _family(spark, tables_dir, "os", "os_name")


def unknown_agent_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """User agents the family rules do not recognise."""
    ua = F.col("user_agent")
    labelled = _valid(spark, tables_dir).select(
        "user_agent",
        family_column(_rules(spark, tables_dir, "browser"), ua).alias("browser_name"),
        family_column(_rules(spark, tables_dir, "os"), ua).alias("os_name"),
    )
    return reports.unknown_agent_report(labelled)


def hour_key(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hour key of each valid event."""
    return _valid(spark, tables_dir).select(*KEY, hour_key_of(F.col("local_time")).alias("date_id"))


def calendar_attributes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Calendar attributes of each valid event's local time."""
    cal = calendar_columns(F.col("local_time"))
    return _valid(spark, tables_dir).select(*KEY, *[v.alias(k) for k, v in cal.items()])


# ---------------------------------------------------------------- facts


def _grain_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    lk = star.Lookups(
        dim_territory=_territories(spark, tables_dir),
        browser_rules=_rules(spark, tables_dir, "browser"),
        os_rules=_rules(spark, tables_dir, "os"),
        dim_product=None,
        dim_date=None,
    )
    return star.valid_grain_rows(_flagged(spark, tables_dir), lk)


def fact_view(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Views per product, territory, hour, OS, browser, page, referrer and store."""
    return facts.fact_view(_grain_rows(spark, tables_dir))


def fact_id(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each fact row with its default and legacy ids."""
    counted = facts.count_views(_grain_rows(spark, tables_dir))
    return facts.with_fact_ids(counted).select(*GRAIN, "id", "legacy_id")


def legacy_fact_id_collisions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Legacy fact ids that merge several grains."""
    counted = facts.count_views(_grain_rows(spark, tables_dir))
    return reports.legacy_fact_id_collisions(facts.with_fact_ids(counted))


def dim_browser(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct browser families with their keys among valid events."""
    return dimensions.family_members(_grain_rows(spark, tables_dir), "browser_id", "browser_name")


def dim_os(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct OS families with their keys among valid events."""
    return dimensions.family_members(_grain_rows(spark, tables_dir), "os_id", "os_name")


# ---------------------------------------------------------------- dimensions and sources


def read_country_csv(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Well-formed rows of the country file; the other lines go to a report."""
    write_report(territory_csv_malformed_rows(spark, tables_dir), "country_file_malformed")
    return country_csv.read_country_csv(read_table(spark, tables_dir, "territory_csv"))


def territory_csv_malformed_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Country-file lines without eleven fields."""
    return country_csv.malformed_country_lines(read_table(spark, tables_dir, "territory_csv"))


def dim_territory(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The territory dimension with its alias and unknown member."""
    return _territories(spark, tables_dir)


def read_json_map(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per product-map key, last entry wins."""
    return product_map.read_json_map(read_table(spark, tables_dir, "product_entries"))


def dim_product(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The product dimension; entries with unusable keys or conflicting names go to a report."""
    write_report(product_map_conflicts(spark, tables_dir), "product_map_issues")
    return dimensions.dim_product(read_table(spark, tables_dir, "product_entries"))


def product_map_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Problem entries of the product map."""
    return dimensions.product_entry_issues(read_table(spark, tables_dir, "product_entries"))


def dim_date(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The calendar of 2020, one row per hour."""
    return dimensions.dim_date(spark)


def _key_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(dim_name, value) of every text that gets a surrogate key."""
    rules = read_table(spark, tables_dir, "agent_rules")
    countries = country_csv.read_country_csv(read_table(spark, tables_dir, "territory_csv"))
    other = spark.createDataFrame([(DEFAULT_FAMILY,)], "value string")
    browsers = rules.filter(F.col("kind") == "browser").select(F.col("family").alias("value")).unionByName(other)
    oses = rules.filter(F.col("kind") == "os").select(F.col("family").alias("value")).unionByName(other)
    terr = countries.select(F.lower("alpha_2").alias("value")).unionByName(spark.createDataFrame([("uk",)], "value string"))
    return (
        browsers.withColumn("dim_name", F.lit("browser"))
        .unionByName(oses.withColumn("dim_name", F.lit("os")))
        .unionByName(terr.withColumn("dim_name", F.lit("territory")))
    )


def surrogate_key(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Surrogate key of every family name, 'Other', 'uk' and lower-cased country code."""
    texts = _key_texts(spark, tables_dir).select("value").distinct()
    return texts.select("value", key_of(F.col("value")).alias("surrogate"))


def surrogate_key_collisions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct names of one dimension that share a surrogate key."""
    texts = _key_texts(spark, tables_dir)
    members = (
        read_table(spark, tables_dir, "browser_members").select(F.col("browser_name").alias("value"), F.lit("browser").alias("dim_name"))
        .unionByName(read_table(spark, tables_dir, "os_members").select(F.col("os_name").alias("value"), F.lit("os").alias("dim_name")))
    )
    names = texts.unionByName(members).filter(F.col("value").isNotNull()).distinct()
    keyed = names.withColumn("surrogate", key_of(F.col("value")))
    grouped = keyed.groupBy("dim_name", "surrogate").agg(F.array_sort(F.collect_set("value")).alias("names"))
    return grouped.filter(F.size("names") > 1)


def check_primary_key(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Null or repeated keys in each warehouse table."""
    return quality.check_primary_key(
        {
            "dim_date": (dim_date(spark, tables_dir), "date_id"),
            "dim_territory": (_territories(spark, tables_dir), "territory_id"),
            "dim_product": (dimensions.dim_product(read_table(spark, tables_dir, "product_entries")), "product_id"),
            "browser_members": (read_table(spark, tables_dir, "browser_members"), "browser_id"),
            "os_members": (read_table(spark, tables_dir, "os_members"), "os_id"),
            "view_facts_prior": (read_table(spark, tables_dir, "view_facts_prior"), "id"),
        }
    )


def read_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document of the collection once."""
    return documents.read_documents(read_table(spark, tables_dir, "behaviour_docs"))


def encode_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document as one JSON text."""
    return encode_documents_op(read_documents(spark, tables_dir))


def read_topic_batch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The pending offset range of each partition as text messages."""
    return topic_source.read_topic_batch(
        read_table(spark, tables_dir, "topic_messages"), read_table(spark, tables_dir, "stream_checkpoint")
    )


def monitor_batch_flow(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Messages, valid and invalid per committed micro-batch and partition."""
    msgs = star.source_messages(spark, tables_dir)
    ranges = topic_source.committed_ranges(read_table(spark, tables_dir, "stream_checkpoint"))
    flagged = star.decode_and_validate(topic_source.assign_batches(msgs, ranges))
    return reports.batch_flow(flagged, ranges)


def lost_offset_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Runs of offsets missing from the source topic."""
    return topic_health.lost_offsets(star.source_messages(spark, tables_dir))


def topic_backlog(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Messages waiting behind the last committed batch, per partition."""
    points = topic_source.resume_points(read_table(spark, tables_dir, "stream_checkpoint"))
    return topic_health.backlog(star.source_messages(spark, tables_dir), points)


# ---------------------------------------------------------------- visitors


def visitor_sessions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every device's visits, ended by half an hour without an event."""
    return visitors.visitor_sessions(_valid(spark, tables_dir))


def also_viewed_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten products that each product's visitors viewed most besides it."""
    return visitors.also_viewed_products(_valid(spark, tables_dir))


def visitor_identities(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The visitor of every device, found through shared accounts and email addresses."""
    return identities.visitor_identities(_valid(spark, tables_dir))


def visitor_retention(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Devices won each month that come back in later months."""
    return visitors.visitor_retention(_valid(spark, tables_dir))


def campaign_attribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Checkouts per campaign that last brought the visitor."""
    return visitors.campaign_attribution(_valid(spark, tables_dir))

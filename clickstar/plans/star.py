"""The star load as composable steps, shared by batch jobs and micro-batches.

messages -> decode_and_validate -> quarantine | valid
valid -> grain rows (territory, families, hour key, defaults)
grain rows -> members (browser, OS) and facts
facts -> conversion to stored types -> key checks -> accepted | rejected
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickstar.functions.agents import DEFAULT_FAMILY, load_rules
from clickstar.functions.keys import grain_fact_id, surrogate_key
from clickstar.operators.dimensions import dim_date, dim_product, dim_territory
from clickstar.operators.enrich import grain_rows, territory_codes
from clickstar.operators.events import decode_events
from clickstar.operators.facts import legacy_id_column
from clickstar.operators.quality import check_foreign_keys, conform_to_schema, flag_validity, key_set
from clickstar.schemas import GRAIN, PROJECTED_FIELDS
from clickstar.sources import read_table
from clickstar.sources.country_csv import read_country_csv
from clickstar.sources.topic import messages_of

MESSAGE_KEY = ["topic_partition", "msg_offset"]
BATCH = "batch_id"


@dataclass
class Lookups:
    """Static inputs of the load: territory dimension, family rules, product and calendar."""

    dim_territory: DataFrame
    browser_rules: list[tuple[str, str]]
    os_rules: list[tuple[str, str]]
    dim_product: DataFrame
    dim_date: DataFrame
    territory_keys: DataFrame | None = None


def prepared(lookups: Lookups) -> Lookups:
    """The same lookups with their join sides built, cached and size-checked once.

    Use for repeated loads (micro-batches), so each batch does not rebuild
    and re-measure the static dimensions.
    """
    return Lookups(
        dim_territory=territory_codes(lookups.dim_territory, cache=True),
        browser_rules=lookups.browser_rules,
        os_rules=lookups.os_rules,
        dim_product=key_set(lookups.dim_product, "product", cache=True),
        dim_date=key_set(lookups.dim_date, "date", cache=True),
        territory_keys=key_set(lookups.dim_territory, "territory", cache=True),
    )


def lookups_from_tables(spark: SparkSession, tables_dir: str) -> Lookups:
    """Build the lookups from the country lines, rule, and product-map tables."""
    countries = read_country_csv(read_table(spark, tables_dir, "territory_csv"))
    rules = read_table(spark, tables_dir, "agent_rules")
    return Lookups(
        dim_territory=dim_territory(countries),
        browser_rules=load_rules(rules, "browser"),
        os_rules=load_rules(rules, "os"),
        dim_product=dim_product(read_table(spark, tables_dir, "product_entries")),
        dim_date=dim_date(spark),
    )


def source_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All messages of the source topic from the message table."""
    return messages_of(read_table(spark, tables_dir, "topic_messages"))


def decode_and_validate(messages: DataFrame) -> DataFrame:
    """Decode and validate: the event fields plus raw_value, reasons and valid."""
    return flag_validity(decode_events(messages))


def valid_events(messages: DataFrame) -> DataFrame:
    return decode_and_validate(messages).filter(F.col("valid"))


def batch_columns(df: DataFrame) -> list[str]:
    """["batch_id"] when rows carry the batch they belong to, else []."""
    return [BATCH] if BATCH in df.columns else []


def quarantine_rows(flagged: DataFrame) -> DataFrame:
    """Invalid events as stored in quarantine: projected fields, raw value, reasons."""
    return flagged.filter(~F.col("valid")).select(
        *batch_columns(flagged), *PROJECTED_FIELDS, "raw_value", "reasons"
    )


def valid_grain_rows(flagged: DataFrame, lookups: Lookups) -> DataFrame:
    """Valid events with their grain keys and family names."""
    valid = flagged.filter(F.col("valid"))
    return grain_rows(valid, lookups.dim_territory, lookups.browser_rules, lookups.os_rules)


def accepted_counts(conformed: DataFrame) -> DataFrame:
    """Views per stored-type grain among events that converted."""
    ok = conformed.filter(F.size("reasons") == 0)
    return ok.groupBy(*batch_columns(conformed), *GRAIN).agg(F.count(F.lit(1)).cast("long").alias("total_view"))


RAW_GRAIN = ["raw_product_id", *GRAIN[1:-1], "raw_store_id"]


def rejected_conversion(conformed: DataFrame) -> DataFrame:
    """Fact rows refused at conversion, with their raw id text and reasons.

    ``conformed`` holds events, or fact rows that carry their ``total_view``.
    """
    bad = conformed.filter(F.size("reasons") > 0)
    views = F.sum("total_view") if "total_view" in conformed.columns else F.count(F.lit(1))
    by = batch_columns(conformed)
    counted = bad.groupBy(*by, *RAW_GRAIN, "reasons").agg(views.cast("long").alias("total_view"))
    return counted.select(
        *by,
        F.col("raw_product_id").alias("product_id"),
        *GRAIN[1:-1],
        F.col("raw_store_id").alias("store_id"),
        "total_view",
        "reasons",
    )


def family_keys(spark: SparkSession, rules: list[tuple[str, str]], key: str) -> DataFrame:
    """The key of every family that events can get under ``rules``.

    A load stores the families of its events before it checks its facts, so
    these keys stand for them without reading the events again.
    """
    names = sorted({family for _, family in rules} | {DEFAULT_FAMILY})
    return spark.createDataFrame([(n,) for n in names], "name string").select(
        surrogate_key(F.col("name")).cast("int").alias(key)
    )


def key_dimensions(lookups: Lookups, browsers: DataFrame, oses: DataFrame) -> dict[str, DataFrame]:
    return {
        "product": lookups.dim_product,
        "territory": lookups.territory_keys if lookups.territory_keys is not None else lookups.dim_territory,
        "date": lookups.dim_date,
        "os": oses,
        "browser": browsers,
    }


def rejected_keys(checked: DataFrame) -> DataFrame:
    """Fact rows refused by the key check; reasons are the missing names prefixed 'unknown_'."""
    bad = checked.filter(F.size("missing") > 0)
    return bad.select(
        *batch_columns(checked),
        F.col("product_id").cast("string").alias("product_id"),
        "territory_id",
        "date_id",
        "os_id",
        "browser_id",
        "current_url",
        "referrer_url",
        F.col("store_id").cast("string").alias("store_id"),
        "total_view",
        F.transform("missing", lambda m: F.concat(F.lit("unknown_"), m)).alias("reasons"),
    )


def accepted_facts(checked: DataFrame, fact_key: str = "grain") -> DataFrame:
    """Fact rows that passed every check, with their id (full-grain or legacy)."""
    ok = checked.filter(F.size("missing") == 0)
    fid = grain_fact_id(GRAIN) if fact_key == "grain" else legacy_id_column()
    return ok.select(*batch_columns(checked), fid.alias("id"), *GRAIN, "total_view")


@dataclass
class BatchResult:
    quarantine: DataFrame
    browsers: DataFrame
    oses: DataFrame
    rejected: DataFrame
    facts: DataFrame


def star_batch(
    messages: DataFrame,
    lookups: Lookups,
    stored_browsers: DataFrame,
    stored_oses: DataFrame,
    fact_key: str = "grain",
    decoded: bool = False,
    persist: bool = True,
) -> tuple[BatchResult, list[DataFrame]]:
    """Plan one batch of the star load without writing anything.

    Returns the outputs and the DataFrames persisted for reuse, which the
    caller releases after writing.  When ``messages`` carry a ``batch_id``
    column, several batches are planned at once and every output carries
    the batch its rows belong to.  ``stored_*`` are the members already in
    the warehouse; the key check accepts those plus this batch's members.
    With ``decoded``, ``messages`` already holds event fields and a
    ``raw_value``, and is only validated.  Without ``persist`` nothing is
    cached, for plans that are executed once.
    """

    def keep(df: DataFrame) -> DataFrame:
        return df.persist(StorageLevel.MEMORY_AND_DISK) if persist else df

    spark = messages.sparkSession
    judged = flag_validity(messages) if decoded else decode_and_validate(messages)
    # Cache only what the outputs use: message keys, the eight warehouse
    # fields, the raw value and the verdict.
    used = [c for c in [BATCH, "topic", *MESSAGE_KEY] if c in judged.columns]
    flagged = keep(judged.select(*used, *PROJECTED_FIELDS, "raw_value", "reasons", "valid"))
    rows = keep(valid_grain_rows(flagged, lookups))
    by = batch_columns(rows)
    browsers = rows.select(*by, F.col("browser_id").cast("int"), "browser_name").distinct()
    oses = rows.select(*by, F.col("os_id").cast("int"), "os_name").distinct()
    conformed = conform_to_schema(rows)
    dims = key_dimensions(
        lookups,
        stored_browsers.select("browser_id").unionByName(family_keys(spark, lookups.browser_rules, "browser_id")),
        stored_oses.select("os_id").unionByName(family_keys(spark, lookups.os_rules, "os_id")),
    )
    checked = keep(check_foreign_keys(accepted_counts(conformed), dims))
    rejected = rejected_conversion(conformed).unionByName(rejected_keys(checked))
    result = BatchResult(
        quarantine=quarantine_rows(flagged),
        browsers=browsers,
        oses=oses,
        rejected=rejected,
        facts=accepted_facts(checked, fact_key),
    )
    return result, [flagged, rows, checked]

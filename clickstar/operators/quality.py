"""Validation, routing, type conformance and key checks."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickstar.functions.text import parse_int32
from clickstar.operators.joins import broadcast_if_small
from clickstar.schemas import FACT_URL_MAX_CHARS, GRAIN

# An IPv4 address by shape only: four dot-separated groups of 1 to 3 digits.
IP_PATTERN = r"^[0-9]{1,3}(?:\.[0-9]{1,3}){3}\z"

# Order of the validity rules, as reported in ``reasons``.
VALIDITY_RULES = ["product_id", "local_time", "ip"]


def _rule_columns() -> dict[str, Column]:
    lt = F.col("local_time")
    return {
        "product_id": F.col("product_id").isNotNull(),
        # No fractional seconds: the timestamp prints as yyyy-MM-dd HH:mm:ss.
        "local_time": lt.isNotNull() & ~F.contains(lt.cast("string"), F.lit(".")),
        "ip": F.col("ip").rlike(IP_PATTERN),
    }


def failed_rules(rules: Mapping[str, Column], order: Sequence[str]) -> Column:
    """Names of the rules that do not hold, in ``order``; a null test fails."""
    flags = [F.when(~F.coalesce(rules[n], F.lit(False)), F.lit(n)) for n in order]
    return F.filter(F.array(*flags), lambda x: x.isNotNull())


def flag_validity(events: DataFrame) -> DataFrame:
    """Add ``reasons`` (failed rule names) and ``valid`` (no rule failed).

    Rules: product_id is present (empty text passes); local_time is present
    with whole seconds; ip is four dot-separated groups of 1 to 3 digits.
    """
    reasons = failed_rules(_rule_columns(), VALIDITY_RULES)
    return events.withColumn("reasons", reasons).withColumn("valid", F.size("reasons") == 0)


def split_valid_invalid(flagged: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Route each flagged event to exactly one of (valid, invalid), dropping the flag.

    The invalid side keeps ``reasons`` for quarantine.  Persist ``flagged``
    first when both sides are used.
    """
    valid = flagged.filter(F.col("valid")).drop("valid", "reasons")
    invalid = flagged.filter(~F.col("valid")).drop("valid")
    return valid, invalid


CONFORM_RULES = ["product_id", "store_id", "current_url_length", "referrer_url_length"]


def conform_to_schema(facts: DataFrame) -> DataFrame:
    """Convert fact rows, or the events they count, to the stored types and list what fails.

    product_id and store_id become 32-bit integers (white space trimmed,
    optional sign, decimal digits); their text is kept as raw_product_id and
    raw_store_id.  ``reasons`` names an id that did not convert and a URL over
    255 characters; accepted rows have an empty list.
    """
    out = facts.withColumnRenamed("product_id", "raw_product_id").withColumnRenamed(
        "store_id", "raw_store_id"
    )
    out = out.withColumn("product_id", parse_int32(F.col("raw_product_id"))).withColumn(
        "store_id", parse_int32(F.col("raw_store_id"))
    )
    limit = F.lit(FACT_URL_MAX_CHARS)
    rules = {
        "product_id": F.col("product_id").isNotNull(),
        "store_id": F.col("store_id").isNotNull(),
        "current_url_length": F.length("current_url") <= limit,
        "referrer_url_length": F.length("referrer_url") <= limit,
    }
    return out.withColumn("reasons", failed_rules(rules, CONFORM_RULES))


# Dimension checked for each foreign key, in reporting order.
FOREIGN_KEYS = [
    ("product", "product_id"),
    ("territory", "territory_id"),
    ("date", "date_id"),
    ("os", "os_id"),
    ("browser", "browser_id"),
]


def key_set(dim: DataFrame, name: str, cache: bool = False) -> DataFrame:
    """The distinct keys of dimension ``name`` ready for the key check.

    De-duplicated, so the check never multiplies facts, and broadcast when
    its size allows; ``cache`` keeps it for repeated checks (micro-batches).
    """
    key = dict(FOREIGN_KEYS)[name]
    keys = dim.select(F.col(key).alias(f"_k_{name}")).dropDuplicates().withColumn(f"_has_{name}", F.lit(True))
    if cache:
        keys = keys.cache()
    return broadcast_if_small(keys)


def check_foreign_keys(facts: DataFrame, dims: Mapping[str, DataFrame]) -> DataFrame:
    """Add ``missing``: the dimensions (product, territory, date, os, browser) lacking the key.

    ``dims`` maps each dimension name to its rows, or to a ready ``key_set``.
    Each check is a left join on one key column; dimensions small enough are
    broadcast, larger ones shuffle.
    """
    out = facts
    present = {}
    for name, key in FOREIGN_KEYS:
        flag = f"_has_{name}"
        keys = dims[name]
        if flag not in keys.columns:
            keys = key_set(keys, name)
        out = out.join(keys, out[key] == keys[f"_k_{name}"], "left").drop(f"_k_{name}")
        present[name] = F.col(flag).isNotNull()
    missing = failed_rules(present, [n for n, _ in FOREIGN_KEYS])
    return out.withColumn("missing", missing).drop(*[f"_has_{n}" for n, _ in FOREIGN_KEYS])


def sum_by_grain(facts: DataFrame, grain: Sequence[str] = GRAIN) -> DataFrame:
    """Group fact rows by the grain and add their counts."""
    return facts.groupBy(*grain).agg(F.sum("total_view").cast("long").alias("total_view"))


def check_primary_key(tables: Mapping[str, tuple[DataFrame, str]]) -> DataFrame:
    """Null or repeated keys per table: (table_name, key_value, occurrences).

    ``tables`` maps a table name to (rows, key column).  The key is compared
    as stored and reported as decimal or plain text.  Counting is a map-side
    combined aggregation, so a repeated key costs one row per task.
    """
    parts = []
    for name, (df, key) in tables.items():
        counted = df.groupBy(F.col(key).alias("_key")).agg(F.count(F.lit(1)).alias("occurrences"))
        bad = counted.filter(F.col("_key").isNull() | (F.col("occurrences") > 1))
        parts.append(
            bad.select(
                F.lit(name).alias("table_name"),
                F.col("_key").cast("string").alias("key_value"),
                F.col("occurrences").cast("long"),
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out

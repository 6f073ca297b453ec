"""Second chance for quarantined events whose address or time is only written in another way."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickstar.functions.addresses import is_ipv6
from clickstar.functions.text import trim_whitespace
from clickstar.operators.enrich import grain_rows
from clickstar.operators.quality import check_foreign_keys, conform_to_schema, flag_validity
from clickstar.schemas import GRAIN

# Any address that passes the validity rule; recovered events keep no address.
_ACCEPTED_IP = "0.0.0.0"


def message_digest(raw_value: Column) -> Column:
    """Identifies a quarantined message by its bytes; equal messages are judged alike."""
    return F.sha2(raw_value, 256)


def repaired(events: DataFrame) -> DataFrame:
    """Events with white space around ``ip`` removed, IPv6 addresses accepted and fractions of a second cut off."""
    ip = trim_whitespace(F.col("ip"))
    return events.withColumns(
        {
            "ip": F.when(is_ipv6(ip), F.lit(_ACCEPTED_IP)).otherwise(ip),
            "local_time": F.substring_index(F.col("local_time").cast("string"), ".", 1).cast("timestamp_ntz"),
        }
    )


def recovered_messages(
    quarantine: DataFrame,
    dim_territory: DataFrame,
    browser_rules: list[tuple[str, str]],
    os_rules: list[tuple[str, str]],
    dims: Mapping[str, DataFrame],
) -> DataFrame:
    """The quarantined messages that are valid once repaired, as fact rows.

    One row per batch and different message: ``message`` (its digest), the
    grain, ``total_view`` (how often it was delivered), the family names, and
    the ``reasons`` for which the fact is refused, none if it is accepted.
    Deliveries are counted before the shuffle, so a message repeated very often
    is one row per task.
    """
    valid = flag_validity(repaired(quarantine.drop("reasons"))).filter("valid").drop("reasons", "valid")
    rows = grain_rows(valid, dim_territory, browser_rules, os_rules)
    counted = rows.groupBy(
        "batch_id", message_digest(F.col("raw_value")).alias("message"), *GRAIN, "browser_name", "os_name"
    ).agg(F.count(F.lit(1)).alias("total_view"))
    checked = check_foreign_keys(conform_to_schema(counted), dims)
    converted = F.size("reasons") == 0
    reasons = F.when(converted, F.transform("missing", lambda m: F.concat(F.lit("unknown_"), m))).otherwise(F.col("reasons"))
    ids = {c: F.when(converted, F.col(c).cast("string")).otherwise(F.col(f"raw_{c}")) for c in ("product_id", "store_id")}
    return checked.select(
        "batch_id", "message", *[ids[c].alias(c) if c in ids else F.col(c) for c in GRAIN],
        "total_view", reasons.alias("reasons"), "browser_name", "os_name",
    )

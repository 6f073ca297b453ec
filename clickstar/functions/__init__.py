"""Column -> Column helpers."""

from clickstar.functions.agents import family_column, load_rules
from clickstar.functions.calendar import calendar_columns, epoch_seconds, utc_date
from clickstar.functions.keys import grain_fact_id, hour_key, legacy_fact_id, surrogate_key
from clickstar.functions.text import csv_fields, csv_unquote, parse_int32, trim_whitespace, utf8_text
from clickstar.functions.urls import referrer_host, url_country_code, url_host

__all__ = [
    "calendar_columns",
    "csv_fields",
    "csv_unquote",
    "epoch_seconds",
    "family_column",
    "grain_fact_id",
    "hour_key",
    "legacy_fact_id",
    "load_rules",
    "parse_int32",
    "referrer_host",
    "surrogate_key",
    "trim_whitespace",
    "url_country_code",
    "url_host",
    "utc_date",
    "utf8_text",
]

"""Declared schemas: the behaviour event, the raw topic message and the warehouse tables."""

from __future__ import annotations

from pyspark.sql import types as T

OPTION_STRUCT = T.StructType(
    [
        T.StructField("option_label", T.StringType()),
        T.StructField("option_id", T.StringType()),
        T.StructField("value_label", T.StringType()),
        T.StructField("value_id", T.StringType()),
    ]
)

# The 20 fields of a behaviour event, in the order the event carries them.
EVENT_FIELDS: list[tuple[str, T.DataType]] = [
    ("_id", T.StringType()),
    ("time_stamp", T.LongType()),
    ("ip", T.StringType()),
    ("user_agent", T.StringType()),
    ("resolution", T.StringType()),
    ("user_id_db", T.StringType()),
    ("device_id", T.StringType()),
    ("api_version", T.StringType()),
    ("store_id", T.StringType()),
    ("local_time", T.TimestampNTZType()),
    ("show_recommendation", T.StringType()),
    ("current_url", T.StringType()),
    ("referrer_url", T.StringType()),
    ("email_address", T.StringType()),
    ("recommendation", T.StringType()),
    ("utm_source", T.StringType()),
    ("utm_medium", T.StringType()),
    ("collection", T.StringType()),
    ("product_id", T.StringType()),
    ("option", T.ArrayType(OPTION_STRUCT)),
]
EVENT_FIELD_NAMES = [n for n, _ in EVENT_FIELDS]

EVENT_SCHEMA = T.StructType([T.StructField(n, t) for n, t in EVENT_FIELDS])

# What the JSON parser is asked for: local_time arrives as text and is checked
# by a strict pattern before it becomes a wall-clock timestamp.
JSON_EVENT_SCHEMA = T.StructType(
    [
        T.StructField(n, T.StringType() if n == "local_time" else t)
        for n, t in EVENT_FIELDS
    ]
)

# A document of the document store as exported: local_time stays text.
DOCUMENT_SCHEMA = JSON_EVENT_SCHEMA

# The eight event fields the warehouse uses.
PROJECTED_FIELDS = [
    "time_stamp",
    "ip",
    "user_agent",
    "store_id",
    "local_time",
    "current_url",
    "referrer_url",
    "product_id",
]

TOPIC_SCHEMA = T.StructType(
    [
        T.StructField("topic", T.StringType()),
        T.StructField("topic_partition", T.IntegerType()),
        T.StructField("msg_offset", T.LongType()),
        T.StructField("msg_key", T.BinaryType()),
        T.StructField("value", T.BinaryType()),
        T.StructField("msg_time", T.TimestampType()),
    ]
)

# Grain of the fact table, in the order facts are grouped.
GRAIN = [
    "product_id",
    "territory_id",
    "date_id",
    "os_id",
    "browser_id",
    "current_url",
    "referrer_url",
    "store_id",
]

WAREHOUSE_SCHEMAS: dict[str, T.StructType] = {
    "dim_date": T.StructType(
        [
            T.StructField("date_id", T.LongType()),
            T.StructField("full_date", T.DateType()),
            T.StructField("day_of_week", T.StringType()),
            T.StructField("day_of_week_short", T.StringType()),
            T.StructField("day_of_month", T.IntegerType()),
            T.StructField("year", T.IntegerType()),
            T.StructField("month", T.IntegerType()),
            T.StructField("hour", T.IntegerType()),
        ]
    ),
    "dim_product": T.StructType(
        [
            T.StructField("product_id", T.IntegerType()),
            T.StructField("product_name", T.StringType()),
        ]
    ),
    "dim_territory": T.StructType(
        [
            T.StructField("territory_id", T.IntegerType()),
            T.StructField("country_code", T.StringType()),
            T.StructField("country_name", T.StringType()),
            T.StructField("iso_3166_2", T.StringType()),
            T.StructField("region", T.StringType()),
            T.StructField("sub_region", T.StringType()),
            T.StructField("intermediate_region", T.StringType()),
        ]
    ),
    "dim_os": T.StructType(
        [T.StructField("os_id", T.IntegerType()), T.StructField("os_name", T.StringType())]
    ),
    "dim_browser": T.StructType(
        [
            T.StructField("browser_id", T.IntegerType()),
            T.StructField("browser_name", T.StringType()),
        ]
    ),
    "fact_view": T.StructType(
        [
            T.StructField("id", T.StringType()),
            T.StructField("product_id", T.IntegerType()),
            T.StructField("territory_id", T.IntegerType()),
            T.StructField("date_id", T.LongType()),
            T.StructField("os_id", T.IntegerType()),
            T.StructField("browser_id", T.IntegerType()),
            T.StructField("current_url", T.StringType()),
            T.StructField("referrer_url", T.StringType()),
            T.StructField("store_id", T.IntegerType()),
            T.StructField("total_view", T.LongType()),
        ]
    ),
    "invalid_table": T.StructType(
        [
            T.StructField("time_stamp", T.LongType()),
            T.StructField("ip", T.StringType()),
            T.StructField("user_agent", T.StringType()),
            T.StructField("store_id", T.StringType()),
            T.StructField("local_time", T.TimestampNTZType()),
            T.StructField("current_url", T.StringType()),
            T.StructField("referrer_url", T.StringType()),
            T.StructField("product_id", T.StringType()),
            T.StructField("raw_value", T.BinaryType()),
            T.StructField("reasons", T.ArrayType(T.StringType())),
        ]
    ),
    "rejected_facts": T.StructType(
        [
            T.StructField("product_id", T.StringType()),
            T.StructField("territory_id", T.IntegerType()),
            T.StructField("date_id", T.LongType()),
            T.StructField("os_id", T.IntegerType()),
            T.StructField("browser_id", T.IntegerType()),
            T.StructField("current_url", T.StringType()),
            T.StructField("referrer_url", T.StringType()),
            T.StructField("store_id", T.StringType()),
            T.StructField("total_view", T.LongType()),
            T.StructField("reasons", T.ArrayType(T.StringType())),
        ]
    ),
}

# Primary key of each warehouse table (None: no key).
WAREHOUSE_KEYS: dict[str, str | None] = {
    "dim_date": "date_id",
    "dim_product": "product_id",
    "dim_territory": "territory_id",
    "dim_os": "os_id",
    "dim_browser": "browser_id",
    "fact_view": "id",
    "invalid_table": None,
    "rejected_facts": None,
}

# Width limits of the stored text columns of the fact table.
FACT_URL_MAX_CHARS = 255

"""Reference SQL (DuckDB dialect) for the queries whose result plain SQL can state.

Each constant computes what the job of the same name returns, from the input
tables registered as views under their names.  They are independent
restatements used to check the Spark jobs, not part of the data path.
Queries that need Spark's 32-bit string hash, approximate sketches or a
warehouse load have no entry here.
"""

from __future__ import annotations

# Messages of the source topic decoded field by field and checked against the three rules.
DECODED_MESSAGES = r"""
m AS (
    SELECT topic_partition, msg_offset, msg_time, value, try(decode(value)) AS txt
    FROM topic_messages WHERE topic = 'spark'
),
j AS (
    SELECT *, CASE WHEN try(json_valid(txt)) AND json_type(txt) = 'OBJECT' THEN txt END AS obj FROM m
),
d AS (
    SELECT topic_partition, msg_offset, msg_time, value AS raw_value,
        obj ->> '$._id' AS _id,
        CASE WHEN json_type(obj, '$.time_stamp') IN ('BIGINT', 'UBIGINT')
             THEN try_cast(obj ->> '$.time_stamp' AS BIGINT) END AS time_stamp,
        obj ->> '$.ip' AS ip,
        obj ->> '$.user_agent' AS user_agent,
        obj ->> '$.device_id' AS device_id,
        obj ->> '$.store_id' AS store_id,
        CASE WHEN regexp_full_match(obj ->> '$.local_time',
                 '[0-9]{4}-[0-9]{2}-[0-9]{2}([ T][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?)?')
             THEN try_cast(replace(obj ->> '$.local_time', 'T', ' ') AS TIMESTAMP) END AS local_time,
        obj ->> '$.current_url' AS current_url,
        obj ->> '$.referrer_url' AS referrer_url,
        obj ->> '$.collection' AS collection,
        obj ->> '$.product_id' AS product_id,
        CASE WHEN json_type(obj, '$.option') = 'ARRAY' THEN try(from_json(obj -> '$.option',
             '[{"option_label":"VARCHAR","option_id":"VARCHAR","value_label":"VARCHAR","value_id":"VARCHAR"}]'))
             END AS option
    FROM j
),
f AS (
    SELECT *, list_filter([
            CASE WHEN product_id IS NULL THEN 'product_id' END,
            CASE WHEN local_time IS NULL OR local_time <> date_trunc('second', local_time) THEN 'local_time' END,
            CASE WHEN NOT coalesce(regexp_full_match(ip, '[0-9]{1,3}(\.[0-9]{1,3}){3}'), false) THEN 'ip' END
        ], lambda x: x IS NOT NULL) AS reasons
    FROM d
),
v AS (SELECT *, len(reasons) = 0 AS valid FROM f)
"""


def _with(body: str) -> str:
    return "WITH " + DECODED_MESSAGES.strip() + "\n" + body.strip()


FLAG_VALIDITY_SQL = _with("SELECT topic_partition, msg_offset, valid, reasons FROM v")

SPLIT_VALID_INVALID_SQL = _with(
    "SELECT topic_partition, msg_offset, CASE WHEN valid THEN 'valid' ELSE 'invalid' END AS route FROM v"
)

PROJECT_EVENTS_SQL = _with(
    """
    SELECT topic_partition, msg_offset, time_stamp, ip, user_agent, store_id, local_time,
           current_url, referrer_url, product_id
    FROM v
    """
)

QUARANTINE_REASON_SUMMARY_SQL = _with(
    """
    SELECT array_to_string(reasons, '+') AS reasons, count(*) AS events,
           count(*) FILTER (WHERE obj IS NULL) AS undecodable
    FROM v JOIN j USING (topic_partition, msg_offset)
    WHERE NOT valid GROUP BY 1
    """
)

INVALID_IP_SOURCES_SQL = _with(
    r"""
    SELECT CASE WHEN ip IS NULL THEN 'null'
                WHEN contains(ip, ':') THEN 'ipv6'
                WHEN ip <> regexp_replace(ip, '^\s+|\s+$', '', 'g') THEN 'padded'
                WHEN len(string_split(ip, '.')) <> 4 THEN 'groups_' || len(string_split(ip, '.'))
                ELSE 'other' END AS ip_shape,
           count(*) AS events
    FROM v WHERE list_contains(reasons, 'ip') GROUP BY 1
    """
)

LATE_EVENT_PROFILE_SQL = _with(
    """
    SELECT CASE WHEN lateness IS NULL THEN 'unknown'
                WHEN lateness < -60 THEN 'ahead'
                WHEN lateness < 60 THEN 'on_time'
                WHEN lateness < 3600 THEN 'minutes'
                WHEN lateness < 86400 THEN 'hours'
                WHEN lateness < 604800 THEN 'days'
                ELSE 'weeks' END AS band,
           count(*) AS events
    FROM (SELECT floor(epoch_us(msg_time) / 1000000)::BIGINT - time_stamp AS lateness FROM v WHERE valid)
    GROUP BY 1
    """
)

EVENTS_BY_COLLECTION_SQL = _with(
    """
    SELECT collection, count(*) AS events, count(*) / sum(count(*)) OVER () AS share
    FROM v WHERE valid GROUP BY collection
    """
)

HOUR_KEY_SQL = _with(
    "SELECT topic_partition, msg_offset, strftime(local_time, '%H%d%m%Y')::BIGINT AS date_id FROM v WHERE valid"
)

CALENDAR_ATTRIBUTES_SQL = _with(
    """
    SELECT topic_partition, msg_offset, local_time::DATE AS full_date, dayname(local_time) AS day_of_week,
           strftime(local_time, '%a') AS day_of_week_short, day(local_time) AS day_of_month,
           month(local_time) AS month, year(local_time) AS year, hour(local_time) AS hour
    FROM v WHERE valid
    """
)

URL_COUNTRY_CODE_SQL = _with(
    """
    SELECT url,
           CASE WHEN len(string_split(url, '/')) >= 3
                THEN string_split(lower(regexp_extract(string_split(url, '/')[3], '^[^:?#]*')), '.')[-1] END
           AS country_code
    FROM (SELECT DISTINCT current_url AS url FROM d WHERE current_url IS NOT NULL)
    """
)

OPTION_VALUE_USAGE_SQL = _with(
    """
    SELECT option_label, value_label, sum(n) AS uses, count(*) AS events
    FROM (
        SELECT topic_partition, msg_offset, o.option_label, o.value_label, count(*) AS n
        FROM (SELECT topic_partition, msg_offset, unnest(option) AS o FROM v WHERE valid AND option IS NOT NULL)
        GROUP BY ALL
    )
    GROUP BY option_label, value_label
    """
)

REPEATED_MESSAGE_REPORT_SQL = """
SELECT min_by(topic_partition, (topic_partition, msg_offset)) AS first_partition,
       min_by(msg_offset, (topic_partition, msg_offset)) AS first_offset,
       count(*) AS copies,
       floor((epoch_us(max(msg_time)) - epoch_us(min(msg_time))) / 1000000)::BIGINT AS spread_seconds
FROM topic_messages WHERE topic = 'spark' AND value IS NOT NULL
GROUP BY value HAVING count(*) > 1
"""

READ_TOPIC_BATCH_SQL = """
WITH r AS (
    SELECT topic_partition,
           max_by(end_offset, batch_id) FILTER (WHERE committed) AS start_offset,
           min(end_offset) FILTER (WHERE NOT committed) AS end_offset
    FROM stream_checkpoint WHERE topic = 'spark' GROUP BY topic_partition
)
SELECT m.topic_partition, m.msg_offset, decode(m.value) AS text
FROM topic_messages m JOIN r USING (topic_partition)
WHERE m.topic = 'spark' AND m.value IS NOT NULL AND octet_length(m.value) > 0
  AND (r.start_offset IS NULL OR m.msg_offset >= r.start_offset)
  AND (r.end_offset IS NULL OR m.msg_offset < r.end_offset)
"""

MONITOR_BATCH_FLOW_SQL = _with(
    """
    , cp AS (
        SELECT batch_id, topic_partition, committed, end_offset,
               lag(end_offset) OVER (PARTITION BY topic_partition ORDER BY batch_id) AS prev_end
        FROM stream_checkpoint WHERE topic = 'spark'
    ),
    firsts AS (SELECT topic_partition, min(msg_offset) AS first_offset FROM m GROUP BY 1),
    ranges AS (
        SELECT batch_id, topic_partition, coalesce(prev_end, first_offset, 0) AS lo, end_offset AS hi
        FROM cp LEFT JOIN firsts USING (topic_partition) WHERE committed
    )
    SELECT r.batch_id, r.topic_partition, count(v.msg_offset) AS messages,
           count(v.msg_offset) FILTER (WHERE v.valid) AS valid,
           count(v.msg_offset) FILTER (WHERE NOT v.valid) AS invalid
    FROM ranges r LEFT JOIN v ON v.topic_partition = r.topic_partition
         AND v.msg_offset >= r.lo AND v.msg_offset < r.hi
    GROUP BY r.batch_id, r.topic_partition
    """
)

# Entries of the product map with the key read as a 32-bit integer.
PRODUCT_IDS = r"""
e AS (
    SELECT entry_no, product_key, product_name,
           CASE WHEN regexp_full_match(regexp_replace(product_key, '^\s+|\s+$', '', 'g'), '[+-]?[0-9]+')
                THEN try_cast(regexp_replace(product_key, '^\s+|\s+$', '', 'g') AS INTEGER) END AS product_id
    FROM product_entries
)
"""

READ_JSON_MAP_SQL = """
SELECT product_key, first(product_name ORDER BY entry_no DESC) AS product_name
FROM product_entries GROUP BY product_key
"""

DIM_PRODUCT_SQL = (
    "WITH "
    + PRODUCT_IDS.strip()
    + """
SELECT product_id, first(product_name ORDER BY entry_no DESC) AS product_name
FROM e WHERE product_id IS NOT NULL AND product_name IS NOT NULL GROUP BY product_id
"""
)

PRODUCT_MAP_CONFLICTS_SQL = (
    "WITH "
    + PRODUCT_IDS.strip()
    + """,
named AS (SELECT * FROM e WHERE product_id IS NOT NULL AND product_name IS NOT NULL),
c AS (
    SELECT n.*, max(entry_no) OVER (PARTITION BY product_id) AS last_no,
           count(DISTINCT product_name) OVER (PARTITION BY product_id) AS names
    FROM named n
)
SELECT entry_no, product_key, product_name, 'bad_key' AS issue FROM e WHERE product_id IS NULL
UNION ALL SELECT entry_no, product_key, product_name, 'null_name' FROM e WHERE product_name IS NULL
UNION ALL SELECT entry_no, product_key, product_name, 'conflict' FROM c WHERE names > 1
UNION ALL SELECT entry_no, product_key, product_name, 'overridden' FROM c WHERE names > 1 AND entry_no < last_no
"""
)

# Fields of each country-file line, split at commas outside double quotes.
COUNTRY_FIELDS = r"""
l AS (
    SELECT line_no, line,
           regexp_extract_all(line || ',', '("(?:[^"]|"")*"|[^,"]*),', 1) AS raw
    FROM territory_csv WHERE line_no > 1
),
u AS (
    SELECT line_no, line, raw,
           list_transform(raw, lambda x: nullif(CASE WHEN regexp_full_match(x, '".*"')
                                                 THEN replace(x[2:-2], '""', '"') ELSE x END, '')) AS f
    FROM l
)
"""

TERRITORY_CSV_MALFORMED_ROWS_SQL = (
    "WITH " + COUNTRY_FIELDS.strip() + "\nSELECT line_no, len(raw)::INTEGER AS fields, line FROM u WHERE len(raw) <> 11"
)

READ_COUNTRY_CSV_SQL = (
    "WITH "
    + COUNTRY_FIELDS.strip()
    + """
SELECT f[1] AS name, f[2] AS alpha_2, f[3] AS alpha_3, try_cast(f[4] AS INTEGER) AS country_code,
       f[5] AS iso_3166_2, f[6] AS region, f[7] AS sub_region, f[8] AS intermediate_region,
       try_cast(f[9] AS INTEGER) AS region_code, try_cast(f[10] AS INTEGER) AS sub_region_code,
       try_cast(f[11] AS INTEGER) AS intermediate_region_code
FROM u WHERE len(raw) = 11
"""
)

DIM_DATE_SQL = """
SELECT strftime(t, '%H%d%m%Y')::BIGINT AS date_id, t::DATE AS full_date, dayname(t) AS day_of_week,
       strftime(t, '%a') AS day_of_week_short, day(t) AS day_of_month, year(t) AS year,
       month(t) AS month, hour(t) AS hour
FROM generate_series(TIMESTAMP '2020-01-01 00:00:00', TIMESTAMP '2020-12-31 23:00:00', INTERVAL 1 HOUR) g(t)
"""

READ_DOCUMENTS_SQL = "SELECT DISTINCT ON (_id) * FROM behaviour_docs"

ORACLE_SQL: dict[str, str] = {
    "flag_validity": FLAG_VALIDITY_SQL,
    "split_valid_invalid": SPLIT_VALID_INVALID_SQL,
    "project_events": PROJECT_EVENTS_SQL,
    "quarantine_reason_summary": QUARANTINE_REASON_SUMMARY_SQL,
    "invalid_ip_sources": INVALID_IP_SOURCES_SQL,
    "late_event_profile": LATE_EVENT_PROFILE_SQL,
    "events_by_collection": EVENTS_BY_COLLECTION_SQL,
    "hour_key": HOUR_KEY_SQL,
    "calendar_attributes": CALENDAR_ATTRIBUTES_SQL,
    "url_country_code": URL_COUNTRY_CODE_SQL,
    "option_value_usage": OPTION_VALUE_USAGE_SQL,
    "repeated_message_report": REPEATED_MESSAGE_REPORT_SQL,
    "read_topic_batch": READ_TOPIC_BATCH_SQL,
    "read_json_map": READ_JSON_MAP_SQL,
    "dim_product": DIM_PRODUCT_SQL,
    "product_map_conflicts": PRODUCT_MAP_CONFLICTS_SQL,
    "territory_csv_malformed_rows": TERRITORY_CSV_MALFORMED_ROWS_SQL,
    "read_country_csv": READ_COUNTRY_CSV_SQL,
    "dim_date": DIM_DATE_SQL,
    "read_documents": READ_DOCUMENTS_SQL,
}


# ---------------------------------------------------------------- keyed queries
#
# Surrogate keys in SQL: Murmur3 x86 32-bit with seed 42 over the bytes of an
# ASCII text, whole 4-byte little-endian words first, then each trailing byte
# mixed as a word, finished with the length; the key is the absolute value.
# Family names and country codes are ASCII.


def _mul32(a: str, c: int) -> str:
    return f"((({a})::HUGEINT * {c}) % 4294967296)::BIGINT"


def _rotl32(x: str, r: int) -> str:
    return f"((({x}) << {r}) | (({x}) >> {32 - r})) & 4294967295"


def _mix_k(k: str) -> str:
    return _mul32(_rotl32(_mul32(k, 0xCC9E2D51), 15), 0x1B873593)


def _mix_h(h: str, k: str) -> str:
    return f"(({_rotl32(f'xor({h}, {k})', 13)}) * 5 + 3864292196) % 4294967296"


def surrogate_key_sql(text: str) -> str:
    """SQL for the surrogate key of the ASCII text expression ``text``."""
    b = f"list_transform(range(length({text})), lambda i: ascii({text}[i + 1])::BIGINT)"
    words = (
        f"list_concat(list_transform(range(length({text}) // 4), lambda w: "
        f"{b}[4 * w + 1] + {b}[4 * w + 2] * 256 + {b}[4 * w + 3] * 65536 + {b}[4 * w + 4] * 16777216), "
        f"list_slice({b}, 4 * (length({text}) // 4) + 1, length({text})))"
    )
    h0 = f"xor(list_reduce({words}, lambda h, k: {_mix_h('h', _mix_k('k'))}, 42::BIGINT), length({text})::BIGINT)"
    h1 = f"xor({h0}, ({h0}) >> 16)"
    h2 = _mul32(h1, 0x85EBCA6B)
    h3 = f"xor({h2}, ({h2}) >> 13)"
    h4 = _mul32(h3, 0xC2B2AE35)
    h5 = f"xor({h4}, ({h4}) >> 16)"
    signed = f"(CASE WHEN ({h5}) >= 2147483648 THEN ({h5}) - 4294967296 ELSE ({h5}) END)"
    return (
        f"(CASE WHEN {text} IS NULL THEN NULL WHEN {signed} = -2147483648 THEN -2147483648 "
        f"ELSE abs({signed}) END)::INTEGER"
    )


def _family_sql(kind: str, alias: str) -> str:
    return (
        f"coalesce((SELECT r.family FROM agent_rules r WHERE r.kind = '{kind}' "
        f"AND regexp_matches(v.user_agent, r.pattern) ORDER BY r.rule_no LIMIT 1), 'Other') AS {alias}"
    )


# Valid events with their families, territory and grain keys.
GRAIN_ROWS = (
    COUNTRY_FIELDS.strip()
    + """,
countries AS (SELECT f[2] AS alpha_2, f[1] AS name FROM u WHERE len(raw) = 11),
codes AS (
    SELECT lower(alpha_2) AS code, KEY(lower(alpha_2)) AS territory_id FROM countries WHERE alpha_2 IS NOT NULL
    UNION SELECT 'uk', KEY('uk') FROM countries WHERE alpha_2 = 'GB'
),
labelled AS (
    SELECT v.*, FAMILY_BROWSER, FAMILY_OS,
           CASE WHEN len(string_split(current_url, '/')) >= 3
                THEN string_split(lower(regexp_extract(string_split(current_url, '/')[3], '^[^:?#]*')), '.')[-1]
           END AS country_code
    FROM v WHERE valid
),
g AS (
    SELECT l.topic_partition, l.msg_offset, l.user_agent, l.browser_name, l.os_name, l.country_code,
           l.product_id, coalesce(c.territory_id, -1) AS territory_id,
           strftime(l.local_time, '%H%d%m%Y')::BIGINT AS date_id,
           KEY(l.os_name) AS os_id, KEY(l.browser_name) AS browser_id,
           coalesce(l.current_url, 'Undefine') AS current_url,
           coalesce(l.referrer_url, 'Undefine') AS referrer_url, l.store_id
    FROM labelled l LEFT JOIN (SELECT DISTINCT code, territory_id FROM codes) c ON c.code = l.country_code
)
""".replace("FAMILY_BROWSER", _family_sql("browser", "browser_name")).replace(
        "FAMILY_OS", _family_sql("os", "os_name")
    )
)


def _keyed(body: str) -> str:
    import re

    sql = _with(", " + GRAIN_ROWS + body)
    return re.sub(r"KEY\(([^()]*(?:\([^()]*\))?[^()]*)\)", lambda m: surrogate_key_sql(m.group(1)), sql)


# The grain written as Spark writes a struct as JSON (null fields left out).
GRAIN_JSON = (
    "'{\"product_id\":' || to_json(product_id) || ',\"territory_id\":' || territory_id || "
    "',\"date_id\":' || date_id || ',\"os_id\":' || os_id || ',\"browser_id\":' || browser_id || "
    "',\"current_url\":' || to_json(current_url) || ',\"referrer_url\":' || to_json(referrer_url) || "
    "CASE WHEN store_id IS NULL THEN '' ELSE ',\"store_id\":' || to_json(store_id) END || '}'"
)
LEGACY_ID = (
    "md5(date_id::VARCHAR || territory_id::VARCHAR || product_id || browser_id::VARCHAR || os_id::VARCHAR "
    "|| referrer_url || current_url)"
)
FACT_ROWS = f"""
, fv AS (
    SELECT product_id, territory_id, date_id, os_id, browser_id, current_url, referrer_url, store_id,
           count(*) AS total_view
    FROM g GROUP BY ALL
)
"""

BROWSER_FAMILY_SQL = _keyed("SELECT topic_partition, msg_offset, browser_name FROM g")
OS_FAMILY_SQL = _keyed("SELECT topic_partition, msg_offset, os_name FROM g")
DIM_BROWSER_SQL = _keyed("SELECT DISTINCT browser_id, browser_name FROM g")
DIM_OS_SQL = _keyed("SELECT DISTINCT os_id, os_name FROM g")
LOOKUP_TERRITORY_SQL = _keyed("SELECT topic_partition, msg_offset, country_code, territory_id FROM g")
FILL_DEFAULTS_SQL = _keyed(
    "SELECT topic_partition, msg_offset, current_url, referrer_url, product_id, territory_id FROM g"
)
UNKNOWN_TERRITORY_SUFFIXES_SQL = _keyed(
    "SELECT country_code, count(*) AS events FROM g WHERE territory_id = -1 GROUP BY country_code"
)
UNKNOWN_AGENT_REPORT_SQL = _keyed(
    """
    SELECT user_agent, count(*) AS events, bool_or(browser_name = 'Other') AS browser_other,
           bool_or(os_name = 'Other') AS os_other
    FROM g WHERE browser_name = 'Other' OR os_name = 'Other' GROUP BY user_agent
    """
)
FACT_VIEW_SQL = _keyed(FACT_ROWS + f"SELECT md5({GRAIN_JSON}) AS id, * FROM fv")
FACT_ID_SQL = _keyed(FACT_ROWS + f"SELECT *, md5({GRAIN_JSON}) AS id, {LEGACY_ID} AS legacy_id FROM fv")
LEGACY_FACT_ID_COLLISIONS_SQL = _keyed(
    FACT_ROWS
    + f"""
    SELECT {LEGACY_ID} AS legacy_id, count(*) AS grains,
           count(DISTINCT store_id) + max(CASE WHEN store_id IS NULL THEN 1 ELSE 0 END) AS stores,
           sum(total_view) AS views
    FROM fv GROUP BY 1 HAVING count(*) > 1
    """
)
SURROGATE_KEY_SQL = _keyed(
    """
    SELECT value, KEY(value) AS surrogate FROM (
        SELECT family AS value FROM agent_rules UNION SELECT 'Other' UNION SELECT 'uk'
        UNION SELECT lower(alpha_2) FROM countries WHERE alpha_2 IS NOT NULL
    )
    """
)
DIM_TERRITORY_SQL = _keyed(
    """
    , rows AS (
        SELECT KEY(lower(f[2])) AS territory_id, f[2] AS country_code, f[1] AS country_name,
               f[5] AS iso_3166_2, f[6] AS region, f[7] AS sub_region, f[8] AS intermediate_region
        FROM u WHERE len(raw) = 11
    )
    SELECT * FROM rows
    UNION ALL
    SELECT KEY('uk'), 'UK', country_name, iso_3166_2, region, sub_region, intermediate_region
    FROM (SELECT * FROM rows WHERE country_code = 'GB' LIMIT 1)
    WHERE NOT EXISTS (SELECT 1 FROM rows WHERE lower(country_code) = 'uk')
    UNION ALL SELECT -1, NULL, 'Unknown', NULL, NULL, NULL, NULL
    """
)
CONFORMED = r"""
, cf AS (
    SELECT fv.*, fv.product_id AS raw_product_id, fv.store_id AS raw_store_id,
        CASE WHEN regexp_full_match(regexp_replace(fv.product_id, '^\s+|\s+$', '', 'g'), '[+-]?[0-9]+')
             THEN try_cast(regexp_replace(fv.product_id, '^\s+|\s+$', '', 'g') AS INTEGER) END AS pid,
        CASE WHEN regexp_full_match(regexp_replace(fv.store_id, '^\s+|\s+$', '', 'g'), '[+-]?[0-9]+')
             THEN try_cast(regexp_replace(fv.store_id, '^\s+|\s+$', '', 'g') AS INTEGER) END AS sid
    FROM fv
),
cr AS (
    SELECT *, list_filter([
        CASE WHEN pid IS NULL THEN 'product_id' END,
        CASE WHEN sid IS NULL THEN 'store_id' END,
        CASE WHEN length(current_url) > 255 THEN 'current_url_length' END,
        CASE WHEN length(referrer_url) > 255 THEN 'referrer_url_length' END], lambda x: x IS NOT NULL) AS reasons
    FROM cf
)
"""
CONFORM_TO_SCHEMA_SQL = _keyed(
    FACT_ROWS
    + CONFORMED
    + """
    SELECT raw_product_id, raw_store_id, territory_id, date_id, os_id, browser_id, current_url, referrer_url,
           pid AS product_id, sid AS store_id, total_view, reasons
    FROM cr
    """
)

ORACLE_SQL.update(
    {
        "browser_family": BROWSER_FAMILY_SQL,
        "os_family": OS_FAMILY_SQL,
        "dim_browser": DIM_BROWSER_SQL,
        "dim_os": DIM_OS_SQL,
        "lookup_territory": LOOKUP_TERRITORY_SQL,
        "fill_defaults": FILL_DEFAULTS_SQL,
        "unknown_territory_suffixes": UNKNOWN_TERRITORY_SUFFIXES_SQL,
        "unknown_agent_report": UNKNOWN_AGENT_REPORT_SQL,
        "fact_view": FACT_VIEW_SQL,
        "fact_id": FACT_ID_SQL,
        "legacy_fact_id_collisions": LEGACY_FACT_ID_COLLISIONS_SQL,
        "surrogate_key": SURROGATE_KEY_SQL,
        "dim_territory": DIM_TERRITORY_SQL,
        "conform_to_schema": CONFORM_TO_SCHEMA_SQL,
    }
)


# ---------------------------------------------------------------- loaded warehouse

# Accepted fact groups in stored types, the key check, and the loaded fact table.
LOADED = (
    FACT_ROWS
    + CONFORMED
    + """
, acc AS (
    SELECT pid AS product_id, territory_id, date_id, os_id, browser_id, current_url, referrer_url,
           sid AS store_id, sum(total_view)::BIGINT AS total_view
    FROM cr WHERE len(reasons) = 0 GROUP BY ALL
),
dp AS (
    SELECT DISTINCT try_cast(regexp_replace(product_key, '^\\s+|\\s+$', '', 'g') AS INTEGER) AS k
    FROM product_entries
    WHERE product_name IS NOT NULL
      AND regexp_full_match(regexp_replace(product_key, '^\\s+|\\s+$', '', 'g'), '[+-]?[0-9]+')
),
dterr AS (SELECT DISTINCT KEY(lower(alpha_2)) AS k FROM countries WHERE alpha_2 IS NOT NULL
          UNION SELECT KEY('uk') FROM countries WHERE alpha_2 = 'GB' UNION SELECT -1),
dd AS (SELECT strftime(t, '%H%d%m%Y')::BIGINT AS k
       FROM generate_series(TIMESTAMP '2020-01-01 00:00:00', TIMESTAMP '2020-12-31 23:00:00', INTERVAL 1 HOUR) g(t)),
dos AS (SELECT os_id AS k FROM os_members UNION SELECT os_id FROM g),
dbr AS (SELECT browser_id AS k FROM browser_members UNION SELECT browser_id FROM g),
ck AS (
    SELECT acc.*, list_filter([
        CASE WHEN product_id NOT IN (SELECT k FROM dp WHERE k IS NOT NULL) THEN 'product' END,
        CASE WHEN territory_id NOT IN (SELECT k FROM dterr) THEN 'territory' END,
        CASE WHEN date_id NOT IN (SELECT k FROM dd) THEN 'date' END,
        CASE WHEN os_id NOT IN (SELECT k FROM dos) THEN 'os' END,
        CASE WHEN browser_id NOT IN (SELECT k FROM dbr) THEN 'browser' END], lambda x: x IS NOT NULL) AS missing
    FROM acc
),
good AS (SELECT * EXCLUDE (missing) FROM ck WHERE len(missing) = 0),
prior AS (SELECT * FROM view_facts_prior),
loaded AS (
    SELECT coalesce(p.id, md5(GRAIN_JSON_TYPED)) AS id,
           coalesce(p.product_id, n.product_id) AS product_id,
           coalesce(p.territory_id, n.territory_id) AS territory_id,
           coalesce(p.date_id, n.date_id) AS date_id, coalesce(p.os_id, n.os_id) AS os_id,
           coalesce(p.browser_id, n.browser_id) AS browser_id,
           coalesce(p.current_url, n.current_url) AS current_url,
           coalesce(p.referrer_url, n.referrer_url) AS referrer_url,
           coalesce(p.store_id, n.store_id) AS store_id,
           (CASE WHEN n.total_view IS NULL THEN p.total_view
                 ELSE coalesce(p.total_view, 0) + n.total_view END)::BIGINT AS total_view
    FROM prior p FULL OUTER JOIN good n
      ON p.product_id = n.product_id AND p.territory_id = n.territory_id AND p.date_id = n.date_id
     AND p.os_id = n.os_id AND p.browser_id = n.browser_id AND p.current_url = n.current_url
     AND p.referrer_url = n.referrer_url AND p.store_id = n.store_id
),
members_b AS (
    SELECT browser_id, browser_name FROM browser_members
    UNION ALL
    SELECT browser_id, min(browser_name) FROM g
    WHERE browser_id NOT IN (SELECT browser_id FROM browser_members) GROUP BY browser_id
),
members_o AS (
    SELECT os_id, os_name FROM os_members
    UNION ALL
    SELECT os_id, min(os_name) FROM g WHERE os_id NOT IN (SELECT os_id FROM os_members) GROUP BY os_id
),
cal AS (SELECT strftime(t, '%H%d%m%Y')::BIGINT AS date_id, t::DATE AS full_date, dayname(t) AS day_of_week,
               hour(t) AS hour
        FROM generate_series(TIMESTAMP '2020-01-01 00:00:00', TIMESTAMP '2020-12-31 23:00:00', INTERVAL 1 HOUR) g(t))
""".replace(
        "GRAIN_JSON_TYPED",
        "'{\"product_id\":' || n.product_id || ',\"territory_id\":' || n.territory_id || "
        "',\"date_id\":' || n.date_id || ',\"os_id\":' || n.os_id || ',\"browser_id\":' || n.browser_id || "
        "',\"current_url\":' || to_json(n.current_url) || ',\"referrer_url\":' || to_json(n.referrer_url) || "
        "',\"store_id\":' || n.store_id || '}'",
    )
)

CHECK_FOREIGN_KEYS_SQL = _keyed(LOADED + "SELECT * FROM ck")

RECONCILE_LOAD_COUNTS_SQL = _keyed(
    LOADED
    + """
    SELECT (SELECT count(*) FROM v) AS messages, (SELECT count(*) FROM v WHERE valid) AS valid,
           (SELECT count(*) FROM v WHERE NOT valid) AS invalid,
           (SELECT coalesce(sum(total_view), 0) FROM cr WHERE len(reasons) > 0)::BIGINT AS rejected_conversion,
           (SELECT coalesce(sum(total_view), 0) FROM ck WHERE len(missing) > 0)::BIGINT AS rejected_keys,
           (SELECT coalesce(sum(total_view), 0) FROM ck WHERE len(missing) = 0)::BIGINT AS counted
    """
)

REJECTED_FACTS_LOAD_SQL = _keyed(
    LOADED
    + """
    SELECT raw_product_id AS product_id, territory_id, date_id, os_id, browser_id, current_url, referrer_url,
           raw_store_id AS store_id, sum(total_view)::BIGINT AS total_view, reasons
    FROM cr WHERE len(reasons) > 0 GROUP BY ALL
    UNION ALL
    SELECT product_id::VARCHAR, territory_id, date_id, os_id, browser_id, current_url, referrer_url,
           store_id::VARCHAR, total_view, list_transform(missing, lambda m: 'unknown_' || m)
    FROM ck WHERE len(missing) > 0
    """
)

STREAM_STAR_LOAD_SQL = _keyed(LOADED + "SELECT * FROM loaded")

ADDITIVE_UPSERT_SQL = _keyed(
    LOADED
    + """
    , lg AS (
        SELECT md5(date_id::VARCHAR || territory_id::VARCHAR || product_id::VARCHAR || browser_id::VARCHAR
                   || os_id::VARCHAR || referrer_url || current_url) AS id, *
        FROM good
    ),
    lb AS (
        SELECT id, min_by(product_id, store_id) AS product_id, min_by(territory_id, store_id) AS territory_id,
               min_by(date_id, store_id) AS date_id, min_by(os_id, store_id) AS os_id,
               min_by(browser_id, store_id) AS browser_id, min_by(current_url, store_id) AS current_url,
               min_by(referrer_url, store_id) AS referrer_url, min(store_id) AS store_id,
               sum(total_view) AS total_view
        FROM lg GROUP BY id
    )
    SELECT coalesce(p.id, b.id) AS id, coalesce(p.product_id, b.product_id) AS product_id,
           coalesce(p.territory_id, b.territory_id) AS territory_id, coalesce(p.date_id, b.date_id) AS date_id,
           coalesce(p.os_id, b.os_id) AS os_id, coalesce(p.browser_id, b.browser_id) AS browser_id,
           coalesce(p.current_url, b.current_url) AS current_url,
           coalesce(p.referrer_url, b.referrer_url) AS referrer_url,
           coalesce(p.store_id, b.store_id) AS store_id,
           (CASE WHEN b.total_view IS NULL THEN p.total_view
                 ELSE coalesce(p.total_view, 0) + b.total_view END)::BIGINT AS total_view
    FROM prior p FULL OUTER JOIN lb b ON p.id = b.id
    """
)

VIEWS_BY_HOUR_OF_DAY_SQL = _keyed(
    LOADED + "SELECT day_of_week, hour, sum(total_view)::BIGINT AS views FROM loaded JOIN cal USING (date_id) GROUP BY ALL"
)

STORE_DAILY_VIEWS_SQL = _keyed(
    LOADED
    + """
    SELECT store_id, full_date, sum(total_view)::BIGINT AS views, count(DISTINCT product_id) AS products
    FROM loaded JOIN cal USING (date_id) GROUP BY ALL
    """
)

BROWSER_OS_MIX_SQL = _keyed(
    LOADED
    + """
    SELECT b.browser_name, o.os_name, sum(total_view)::BIGINT AS views,
           sum(total_view) / sum(sum(total_view)) OVER () AS share
    FROM loaded l LEFT JOIN members_b b USING (browser_id) LEFT JOIN members_o o USING (os_id)
    GROUP BY ALL
    """
)

REFERRER_HOST_BREAKDOWN_SQL = _keyed(
    LOADED
    + """
    SELECT CASE WHEN referrer_url IS NULL OR referrer_url = 'Undefine' THEN '(none)'
                WHEN referrer_url = '' THEN '(empty)'
                WHEN len(string_split(referrer_url, '/')) < 3
                  OR regexp_extract(string_split(referrer_url, '/')[3], '^[^:?#]*') = '' THEN '(invalid)'
                ELSE lower(regexp_extract(string_split(referrer_url, '/')[3], '^[^:?#]*')) END AS referrer_host,
           sum(total_view)::BIGINT AS views
    FROM loaded GROUP BY 1
    """
)

TOP_PRODUCTS_BY_TERRITORY_SQL = _keyed(
    LOADED
    + """
    , per AS (SELECT territory_id, product_id, sum(total_view)::BIGINT AS views FROM loaded GROUP BY ALL),
    ranked AS (
        SELECT *, row_number() OVER (PARTITION BY territory_id ORDER BY views DESC, product_id ASC)::INTEGER AS rank
        FROM per
    ),
    names AS (
        SELECT try_cast(regexp_replace(product_key, '^\\s+|\\s+$', '', 'g') AS INTEGER) AS product_id,
               first(product_name ORDER BY entry_no DESC) AS product_name
        FROM product_entries
        WHERE product_name IS NOT NULL
          AND regexp_full_match(regexp_replace(product_key, '^\\s+|\\s+$', '', 'g'), '[+-]?[0-9]+')
        GROUP BY 1
    )
    SELECT r.territory_id, r.rank, r.product_id, n.product_name, r.views
    FROM ranked r LEFT JOIN names n USING (product_id) WHERE r.rank <= 10
    """
)

VIEWS_BY_TERRITORY_DAY_SQL = _keyed(
    LOADED
    + """
    , terr AS (
        SELECT KEY(lower(f[2])) AS territory_id, f[1] AS country_name, f[2] AS code FROM u WHERE len(raw) = 11
        UNION ALL
        SELECT KEY('uk'), f[1], 'UK' FROM u WHERE len(raw) = 11 AND f[2] = 'GB'
          AND NOT EXISTS (SELECT 1 FROM u u2 WHERE len(u2.raw) = 11 AND lower(u2.f[2]) = 'uk')
        UNION ALL SELECT -1, 'Unknown', NULL
    )
    SELECT full_date, territory_id, t.country_name, sum(total_view)::BIGINT AS views
    FROM loaded JOIN cal USING (date_id) JOIN terr t USING (territory_id) GROUP BY ALL
    """
)

ORACLE_SQL.update(
    {
        "check_foreign_keys": CHECK_FOREIGN_KEYS_SQL,
        "reconcile_load_counts": RECONCILE_LOAD_COUNTS_SQL,
        "rejected_facts_load": REJECTED_FACTS_LOAD_SQL,
        "stream_star_load": STREAM_STAR_LOAD_SQL,
        "additive_upsert": ADDITIVE_UPSERT_SQL,
        "views_by_hour_of_day": VIEWS_BY_HOUR_OF_DAY_SQL,
        "store_daily_views": STORE_DAILY_VIEWS_SQL,
        "browser_os_mix": BROWSER_OS_MIX_SQL,
        "referrer_host_breakdown": REFERRER_HOST_BREAKDOWN_SQL,
        "top_products_by_territory": TOP_PRODUCTS_BY_TERRITORY_SQL,
        "views_by_territory_day": VIEWS_BY_TERRITORY_DAY_SQL,
    }
)

PRODUCT_VIEW_FUNNEL_SQL = _with(
    """
    , c AS (
        SELECT product_id, local_time::DATE AS full_date,
               count(*) FILTER (WHERE collection = 'view_product_detail') AS detail_views,
               count(*) FILTER (WHERE collection = 'select_product_option') AS option_selections,
               count(*) FILTER (WHERE collection = 'add_to_cart_action') AS cart_adds,
               count(*) FILTER (WHERE collection = 'checkout') AS checkouts
        FROM v WHERE valid AND collection IN
             ('view_product_detail', 'select_product_option', 'add_to_cart_action', 'checkout')
        GROUP BY ALL
    )
    SELECT *, CASE WHEN detail_views > 0 THEN cart_adds / detail_views END AS cart_rate,
           CASE WHEN cart_adds > 0 THEN checkouts / cart_adds END AS checkout_rate
    FROM c
    """
)
ORACLE_SQL["product_view_funnel"] = PRODUCT_VIEW_FUNNEL_SQL

VISITOR_RETENTION_SQL = _with(
    """
    , active AS (
        SELECT DISTINCT device_id, date_trunc('month', local_time)::DATE AS month FROM v WHERE valid AND device_id <> ''
    ), won AS (SELECT device_id, min(month) AS first_month FROM active GROUP BY ALL),
    sizes AS (SELECT first_month, count(*) AS won FROM won GROUP BY ALL)
    SELECT first_month, date_diff('month', first_month, month)::INTEGER AS months_later, count(*) AS devices,
           count(*) / any_value(sizes.won) AS share
    FROM active JOIN won USING (device_id) JOIN sizes USING (first_month) GROUP BY 1, 2
    """
)
ORACLE_SQL["visitor_retention"] = VISITOR_RETENTION_SQL

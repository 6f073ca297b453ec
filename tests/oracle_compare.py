"""Run reference SQL in DuckDB over the input tables and compare results with Spark's."""

from __future__ import annotations

import datetime as dt
import decimal
import os

import duckdb

TABLES = [
    "topic_messages",
    "behaviour_docs",
    "stream_checkpoint",
    "territory_csv",
    "product_entries",
    "agent_rules",
    "browser_members",
    "os_members",
    "view_facts_prior",
]


def duck(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(tables_dir, f"{t}.parquet")
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def norm(v):
    if v is None:
        return None
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, float):
        return round(v, 9)
    if isinstance(v, decimal.Decimal):
        return round(float(v), 9)
    if isinstance(v, dict):
        return tuple(norm(x) for x in v.values())
    if hasattr(v, "asDict"):
        return tuple(norm(x) for x in v)
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    return v


def rows_key(rows):
    return sorted((tuple(norm(x) for x in r) for r in rows), key=repr)


def compare(spark_df, con, sql: str) -> tuple[bool, str]:
    cols = spark_df.columns
    got = rows_key(spark_df.collect())
    res = con.execute(sql)
    names = [d[0] for d in res.description]
    idx = [names.index(c) for c in cols]
    want = rows_key([tuple(r[i] for i in idx) for r in res.fetchall()])
    if got == want:
        return True, f"{len(got)} rows"
    extra = [r for r in got if r not in want][:3]
    missing = [r for r in want if r not in got][:3]
    return False, f"spark {len(got)} vs duckdb {len(want)}; only spark: {extra}; only duckdb: {missing}"

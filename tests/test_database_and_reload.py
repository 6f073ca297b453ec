"""The star schema in a database, and facts loaded once the calendar holds their hour."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from clickstar.operators import dimensions
from clickstar.plans import loads, star
from clickstar.schemas import GRAIN, WAREHOUSE_SCHEMAS
from clickstar.sinks.warehouse import MEMBER_COLUMNS, STATIC_TABLES, Warehouse
from clickstar.streaming.load import load_batch, warehouse_lookups

SIX = [*STATIC_TABLES, *MEMBER_COLUMNS, "invalid_table"]


def facts_of(df):
    return sorted((tuple(r) for r in df.select(*GRAIN, "total_view").collect()), key=repr)


def rejected(spark, wh, batch, rows):
    """Store invented refused facts (product, hour, views, reasons) as all that ``batch`` left."""
    full = [(p, 1, hour, 7, 8, "u", "r", "5", views, reasons) for p, hour, views, reasons in rows]
    wh.append_rejected(spark.createDataFrame(full, WAREHOUSE_SCHEMAS["rejected_facts"]), batch)
    wh.commit_batch(batch)


def test_reloading_moves_each_fact_once(spark, scratch_dir):
    wh = Warehouse(spark, scratch_dir).create()
    hour_2019, hour_2021, hour_1999 = 1001012019, 1001012021, 1001011999
    only, both = ["unknown_date"], ["unknown_product", "unknown_date"]
    rejected(spark, wh, 0, [("3", hour_2019, 4, only), ("3", hour_2021, 2, only), ("9", hour_2019, 1, both), (None, hour_2019, 1, ["store_id"])])
    wh.compact()
    rejected(spark, wh, 1, [("3", hour_2019, 5, only), ("3", hour_1999, 1, only)])

    def state():
        facts = sorted((r.product_id, r.date_id, r.total_view) for r in wh.read_facts().collect())
        return facts, sorted(r.total_view for r in wh.read("rejected_facts").collect())

    wh.reload_rejected()
    assert state() == ([], [1, 1, 1, 2, 4, 5])
    wh.load_dimension("dim_date", dimensions.dim_date(spark, dt.datetime(2019, 1, 1), dt.datetime(2019, 1, 2)))
    for _ in range(2):
        wh.reload_rejected()
        assert state() == ([(3, hour_2019, 9)], [1, 1, 1, 2])
    wh.load_dimension("dim_date", dimensions.dim_date(spark, dt.datetime(2021, 1, 1), dt.datetime(2021, 1, 2)))
    wh.reload_rejected()
    moved = ([(3, hour_2019, 9), (3, hour_2021, 2)], [1, 1, 1])
    assert state() == moved
    wh.compact()
    assert state() == moved
    assert facts_of(wh.read_facts(as_of=0)) == [(3, 1, hour_2019, 7, 8, "u", "r", 5, 4), (3, 1, hour_2021, 7, 8, "u", "r", 5, 2)]


def test_reloading_equals_a_load_with_the_longer_calendar(spark, tiny):
    gained = loads.reload_rejected_facts(spark, tiny)
    assert gained.count() > 0
    first, last = dt.datetime(2019, 1, 1), dt.datetime(2021, 12, 31, 23)
    wh = loads.new_warehouse(spark, tiny, "t_calendar")
    wh.load_dimension("dim_date", dimensions.dim_date(spark, first, last))
    rules = loads._rules(spark, tiny)
    load_batch(wh, star.source_messages(spark, tiny), 0, warehouse_lookups(wh, *rules))
    short = loads._one_batch(spark, tiny, "t_short", seed=False)
    assert facts_of(short.read_facts().select(*GRAIN, "total_view").unionByName(gained)) == facts_of(wh.read_facts())
    # Loading the batch again with the longer calendar accepts what was reloaded before, and counts it once.
    short.load_dimension("dim_date", dimensions.dim_date(spark, first, last))
    short.reload_rejected()
    load_batch(short, star.source_messages(spark, tiny), 0, warehouse_lookups(short, *rules))
    assert facts_of(short.read_facts()) == facts_of(wh.read_facts())
    assert short.reloaded_facts().count() == 0
    assert short.read("rejected_facts").filter(F.array_contains("reasons", "unknown_date")).count() == wh.read("rejected_facts").filter(F.array_contains("reasons", "unknown_date")).count()

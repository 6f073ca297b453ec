"""Facts of past months move to the archive, each in one place at any time."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from clickstar.operators import dimensions
from clickstar.plans import loads
from clickstar.schemas import WAREHOUSE_SCHEMAS
from clickstar.sinks import fs
from clickstar.sinks.warehouse import Warehouse


def hour(month, day=1, h=1):
    return h * 100_000_000 + day * 1_000_000 + month * 10_000 + 2020


ODD_HOUR = hour(1, 1, 77)  # the calendar has no such hour


def facts(spark, rows):
    """Invented fact rows from (hour key, views)."""
    full = [(f"f{h}", 1, 2, h, 3, 4, "u", "r", 5, n) for h, n in rows]
    return spark.createDataFrame(full, WAREHOUSE_SCHEMAS["fact_view"])


def batch(spark, wh, number, rows):
    wh.write_fact_delta(facts(spark, rows), number)
    wh.commit_batch(number)


def held(df):
    return {r.date_id: r.total_view for r in df.collect()}


@pytest.fixture
def wh(spark, scratch_dir):
    out = Warehouse(spark, scratch_dir).create()
    out.load_dimension("dim_date", dimensions.dim_date(spark))
    out.seed_facts(facts(spark, [(hour(1), 10), (ODD_HOUR, 7), (hour(2), 20), (hour(3), 30)]))
    batch(spark, out, 0, [(hour(2), 1), (hour(4), 40), (hour(5), 50)])
    return out


def test_facts_are_in_one_place(spark, wh, monkeypatch):
    everything = held(wh.read_facts())

    def stopped(*args):
        raise OSError("made-up failure")

    with monkeypatch.context() as patch:
        patch.setattr(fs, "write_text", stopped)
        with pytest.raises(OSError):
            wh.archive_facts()
    assert held(wh.read_facts()) == everything and held(wh.read_archive()) == {}
    recent = {h: n for h, n in everything.items() if h not in (hour(1), hour(2))}
    for _ in range(2):
        wh.archive_facts()
        assert held(wh.read_archive()) == {hour(1): 10, hour(2): 21}
        assert held(wh.read_facts()) == recent
    assert len(fs.list_names(spark, wh.path("fact_view/archive"))) == 2  # the stopped run and the whole one

    # Late views wait in the warehouse, also through a compaction, until the next run adds them.
    wh.compact()
    batch(spark, wh, 1, [(hour(1), 5), (hour(1, 9), 2), (hour(5), 1)])
    for _ in range(2):
        assert held(wh.read_facts()) == recent | {hour(1): 5, hour(1, 9): 2, hour(5): 51}
        wh.compact()
    wh.archive_facts()
    assert held(wh.read_archive()) == {hour(1): 15, hour(1, 9): 2, hour(2): 21}
    assert held(wh.read_facts()) == recent | {hour(5): 51}

    # A new month pushes March out; loading an archived batch again changes nothing.
    batch(spark, wh, 2, [(hour(6), 60)])
    wh.archive_facts()
    batch(spark, wh, 1, [(hour(1), 5), (hour(1, 9), 2), (hour(5), 1)])
    assert held(wh.read_archive()) == {hour(1): 15, hour(1, 9): 2, hour(2): 21, hour(3): 30}
    assert held(wh.read_facts()) == {ODD_HOUR: 7, hour(4): 40, hour(5): 51, hour(6): 60}
    assert held(wh.read_facts(day=dt.date(2020, 3, 1))) == {}


def test_reloaded_facts_of_archived_months_are_not_lost(spark, scratch_dir):
    wh = Warehouse(spark, scratch_dir).create()
    wh.load_dimension("dim_date", dimensions.dim_date(spark, dt.datetime(2020, 2, 1), dt.datetime(2020, 12, 1)))
    refused = [("1", 2, hour(1), 3, 4, "u", "r", "5", 9, ["unknown_date"])]
    wh.append_rejected(spark.createDataFrame(refused, WAREHOUSE_SCHEMAS["rejected_facts"]), 0)
    batch(spark, wh, 0, [(hour(2), 1), (hour(9), 1)])
    wh.archive_facts()
    wh.load_dimension("dim_date", dimensions.dim_date(spark))
    wh.reload_rejected()
    for _ in range(2):
        assert held(wh.read_facts()) | held(wh.read_archive()) == {hour(1): 9, hour(2): 1, hour(9): 1}
        wh.archive_facts()
    assert held(wh.read_archive()) == {hour(1): 9, hour(2): 1}


def test_archive_of_a_whole_load(spark, tiny):
    both = loads.archive_old_facts(spark, tiny).cache()
    whole = loads._one_batch(spark, tiny, "t_whole").read_facts()
    columns = whole.columns
    assert both.select(columns).exceptAll(whole).count() == whole.exceptAll(both.select(columns)).count() == 0
    by_place = {r.place: r for r in both.groupBy("place").agg(F.min("fact_month").alias("least"), F.max("fact_month").alias("most")).collect()}
    assert by_place["archive"].most < by_place["warehouse"].least

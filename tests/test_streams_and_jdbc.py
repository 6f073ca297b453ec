from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from clickstar.functions.keys import hour_key
from clickstar.plans import loads, star
from clickstar.plans.reports import late_fact_corrections, reason_events


def rows(df, cols):
    return sorted((tuple(r) for r in df.select(*cols).collect()), key=repr)


def test_stream_quarantine_counts_equal_batch_counts(spark, tiny):
    streamed = loads.stream_quarantine_counts(spark, tiny)
    batch = reason_events(star.decode_and_validate(star.source_messages(spark, tiny))).groupBy("msg_date", "reason").count()
    assert rows(streamed, ["msg_date", "reason", "events"]) == rows(batch, ["msg_date", "reason", "count"])


def test_stream_product_hour_views_equal_batch_counts(spark, tiny):
    streamed = loads.stream_product_hour_views(spark, tiny)
    valid = star.valid_events(star.source_messages(spark, tiny))
    batch = valid.groupBy("product_id", hour_key(F.col("local_time")).alias("date_id")).count()
    assert rows(streamed, ["product_id", "date_id", "views"]) == rows(batch, ["product_id", "date_id", "count"])
    assert streamed.agg(F.sum("views")).first()[0] == valid.count()


def test_lateness_is_the_way_to_the_broker_not_the_time_zone(spark):
    noon = dt.datetime(2020, 6, 2, 12, tzinfo=dt.timezone.utc)
    grain = dict(territory_id=1, date_id=1, os_id=1, browser_id=1, current_url="u", referrer_url="r", store_id=1)

    def event(product, seconds_late, local):
        stamp = None if seconds_late is None else int(noon.timestamp()) - seconds_late
        return {"msg_time": noon, "time_stamp": stamp, "local_time": dt.datetime.fromisoformat(local), "product_id": product, **grain}

    rows = [
        event(1, 5, "2020-06-01 23:00:00"),  # west of UTC, on time
        event(2, 7200, "2020-06-02 23:00:00"),  # east of UTC, late
        event(2, 90_000, "2020-06-01 11:00:00"),
        event(3, -500, "2020-05-01 00:00:00"),  # a clock ahead of time
        event(4, None, "2020-05-01 00:00:00"),
    ]
    schema = (
        "msg_time timestamp, time_stamp long, local_time timestamp_ntz, product_id int, territory_id int, date_id long, "
        "os_id int, browser_id int, current_url string, referrer_url string, store_id int"
    )
    names = [part.split()[0] for part in schema.split(", ")]
    got = late_fact_corrections(spark.createDataFrame([tuple(r[n] for n in names) for r in rows], schema)).collect()
    assert [tuple(r) for r in got] == [(dt.date(2020, 6, 2), 2, 1, 2, dt.date(2020, 6, 1))]


def test_store_territory_mix_shares(spark, tiny):
    from clickstar.plans import loads as L

    mix = L.store_territory_mix(spark, tiny)
    per_store = mix.groupBy("store_id").agg(F.sum("share").alias("s")).collect()
    assert all(abs(r["s"] - 1.0) < 1e-9 for r in per_store if r["s"] is not None)
    facts = L.loaded_star(spark, tiny)["facts"]
    assert mix.agg(F.sum("views")).first()[0] == facts.agg(F.sum("total_view")).first()[0]

"""Quarantined events that are loaded after all, and the test of IPv6 addresses."""

from __future__ import annotations

import ipaddress
import json
import random

import pytest
from pyspark.sql import functions as F
from clickstar.plans import loads, star
from clickstar.schemas import GRAIN, TOPIC_SCHEMA
from clickstar.streaming.load import load_batch


# Made-up messages: (address, local time, product, store), and whether each is recovered.
GOOD = ("10.0.0.1", "2020-06-04 10:00:00", "1", "5")
CASES = [
    (GOOD, False),  # valid from the start
    (("2001:db8::1", *GOOD[1:]), True),
    ((" 10.0.0.1\t", *GOOD[1:]), True),
    ((" 2001:db8::1 ", "2020-06-04 10:59:59.75", "1", "5"), True),
    (("2001:db8::1/64", *GOOD[1:]), False),
    (("10.0.0", *GOOD[1:]), False),
    (("::1", "04/06/2020 10:00", "1", "5"), False),
    (("::1", GOOD[1], None, "5"), False),
    (("::1", "2019-06-04 10:00:00", "1", "5"), True),  # the calendar lacks its hour
    (("::1", GOOD[1], "x", "5"), True),  # no such product
]
REFUSED = 2


@pytest.fixture
def loaded(spark, tiny):
    """A warehouse that holds every case three times in each of two batches."""
    wh = loads.new_warehouse(spark, tiny, "t_recovery")
    wh.load_dimension("dim_product", spark.createDataFrame([(1, "made up")], "product_id int, product_name string"))
    values = [json.dumps(dict(zip(("ip", "local_time", "product_id", "store_id"), case))).encode() for case, _ in CASES]
    rows = [("spark", 0, n, None, v, None) for n, v in enumerate(values * 3)] + [("spark", 0, 99, None, b"no event", None)]
    lookups = loads._lookups(spark, tiny, wh)
    for batch in (0, 1):
        load_batch(wh, spark.createDataFrame(rows, TOPIC_SCHEMA), batch, lookups)
    return wh, lookups, rows


def state(wh):
    views = wh.read_facts().agg(F.sum("total_view")).first()[0]
    refused = wh.read("rejected_facts").agg(F.sum("total_view")).first()[0] or 0
    return views, refused, wh.read("invalid_table").count()


def test_recovered_events_are_counted_once(spark, loaded):
    wh, lookups, rows = loaded
    moved = sum(recovered for _, recovered in CASES)
    kept = 6 * (len(CASES) - 1 - moved) + 2
    assert state(wh) == (6, 0, kept + 6 * moved)
    after = (6 + 6 * (moved - REFUSED), 6 * REFUSED, kept)
    for _ in range(2):
        loads.recover_quarantined(wh, lookups)
        assert state(wh) == after
    assert wh.recovered_facts().count() == 1  # all within one hour
    wh.compact()
    assert state(wh) == after
    # Loading a batch again quarantines its events anew; the next run recovers them.
    load_batch(wh, spark.createDataFrame(rows, TOPIC_SCHEMA), 1, lookups)
    assert state(wh)[0] == 6 + 3 * (moved - REFUSED)
    loads.recover_quarantined(wh, lookups)
    assert state(wh) == after


def test_recovery_over_generated_messages(spark, tiny):
    gained = loads.recover_quarantined_events(spark, tiny)
    assert gained.count() == gained.select(*GRAIN).distinct().count() > 0
    assert star.valid_events(star.source_messages(spark, tiny)).count() > gained.agg(F.sum("total_view")).first()[0] > 0

from __future__ import annotations

import datetime as dt
import random
from collections import Counter, defaultdict

import pytest

from clickstar.operators.topic_health import backlog, lost_offsets
from clickstar.operators.visitors import also_viewed_products, campaign_attribution, visitor_sessions

SCHEMA = (
    "_id string, topic_partition int, msg_offset long, device_id string, time_stamp long, product_id string, "
    "current_url string, referrer_url string, collection string, utm_source string, utm_medium string"
)
NAMES = [part.split()[0] for part in SCHEMA.split(", ")]


@pytest.fixture(scope="module")
def events():
    """Made-up events of a few devices around midnight, with gaps, repeats, ties and missing values."""
    rng = random.Random(5)
    out = []
    for n in range(900):
        out.append((
            rng.choice([None, f"e{rng.randrange(500)}"]), rng.randrange(3), n, rng.choice(["a", "b", "c", "", None, "B"]),
            rng.choice([None, *[86_400 * 3 + rng.randrange(-90_000, 90_000) // 7 * 7] * 20]),
            rng.choice(["1", " 1", "2", "3", "x", "4", "99999999999"]), rng.choice([None, f"u{n}"]), rng.choice([None, "r"]),
            rng.choice(["checkout", "view", None]), rng.choice([None, "", "false", "mail", "ad"]), rng.choice([None, "false", "m1", "m2"]),
        ))
    return [dict(zip(NAMES, row)) for row in out]


def frame(spark, events):
    return spark.createDataFrame([tuple(e[n] for n in NAMES) for e in events], SCHEMA)


def place(e):
    return e["topic_partition"], e["msg_offset"]


def test_visits_match_a_walk_over_sorted_events(spark, events):
    wanted, gap = [], 3000
    devices = defaultdict(list)
    for e in events:
        if e["device_id"] and e["time_stamp"] is not None:
            devices[e["device_id"]].append(e)
    for device, own in devices.items():
        own.sort(key=lambda e: (e["time_stamp"], place(e)))
        visits = []
        for e in own:
            if not visits or e["time_stamp"] - visits[-1][-1]["time_stamp"] > gap:
                visits.append([])
            visits[-1].append(e)
        for v in visits:
            wanted.append((device, v[0]["time_stamp"], v[-1]["time_stamp"], len(v), len({e["product_id"] for e in v}), v[0]["current_url"], v[0]["referrer_url"]))
    got = [tuple(r) for r in visitor_sessions(frame(spark, events), gap).collect()]
    assert sorted(got, key=repr) == sorted(wanted, key=repr)
    assert any(start < 86_400 * 3 <= end for _, start, end, *_ in got)


def test_also_viewed_products_match_set_overlaps(spark, events):
    seen = defaultdict(set)
    for e in events:
        if e["device_id"] and e["product_id"] not in ("x", "99999999999"):
            seen[int(e["product_id"])].add(e["device_id"])
    wanted = []
    for p, own in seen.items():
        others = sorted((-len(own & theirs), q) for q, theirs in seen.items() if q != p and own & theirs)
        wanted += [(p, k + 1, q, -n, -n / len(own)) for k, (n, q) in enumerate(others[:2])]
    assert sorted(tuple(r) for r in also_viewed_products(frame(spark, events), top=2).collect()) == sorted(wanted)


def test_campaigns_match_a_search_per_checkout(spark, events):
    once = {}
    for e in sorted(events, key=place):
        once.setdefault(e["_id"] or place(e), e)

    def named(e, field):
        return e[field] if e[field] not in (None, "", "false") else None

    wanted = Counter()
    for c in once.values():
        if c["collection"] != "checkout":
            continue
        near = [c]
        if c["device_id"] and c["time_stamp"] is not None:
            near = [e for e in once.values() if e["device_id"] == c["device_id"] and e["time_stamp"] is not None and e["time_stamp"] <= c["time_stamp"]]
        near = [e for e in near if named(e, "utm_source")]
        best = max(near, key=lambda e: (e["time_stamp"] or 0, place(e)), default=None)
        wanted[(named(best, "utm_source"), named(best, "utm_medium")) if best else (None, None)] += 1
    got = {(r[0], r[1]): r[2] for r in campaign_attribution(frame(spark, events)).collect()}
    assert got == dict(wanted)


def test_lost_offsets_and_backlog(spark):
    start = dt.datetime(2020, 5, 1, tzinfo=dt.timezone.utc)
    present = {0: [5, 6, 9, 10, 11, 40, 41], 1: [3], 2: [0, 1, 2]}
    rows = [(p, o, start + dt.timedelta(seconds=o)) for p, offsets in present.items() for o in offsets]
    messages = spark.createDataFrame(rows, "topic_partition int, msg_offset long, msg_time timestamp")
    for block in (4, 10, 1000):  # gaps inside blocks, across them and over whole ones
        got = lost_offsets(messages, block)
        assert sorted(tuple(r) for r in got.select("topic_partition", "first_missing", "last_missing", "missing").collect()) == [
            (0, 7, 8, 2), (0, 12, 39, 28),
        ]
        first = got.filter("first_missing = 7").selectExpr("unix_timestamp(after_time) - unix_timestamp(before_time)").first()
        assert first[0] == 3
    points = spark.createDataFrame([(0, 10), (1, None), (2, 3), (7, 1)], "topic_partition int, start_offset long")
    got = {r[0]: tuple(r)[1:3] + (r[3] is None,) for r in backlog(messages, points).collect()}
    assert got == {0: (10, 4, False), 1: (3, 1, False), 2: (3, 0, True)}

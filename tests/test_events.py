from __future__ import annotations

import datetime as dt
import json

from pyspark.sql import functions as F

from clickstar.operators.events import decode_events, encode_documents, fill_defaults
from clickstar.operators.quality import flag_validity
from clickstar.plans.reports import quarantine_reason_summary
from clickstar.schemas import EVENT_FIELD_NAMES, TOPIC_SCHEMA

# A made-up, well-formed behaviour event used as the base of each case.
BASE = {
    "_id": "5e0faf17000058aaf6000041",
    "time_stamp": 1578086167,
    "ip": "10.0.0.1",
    "user_agent": "Mozilla/5.0 (Windows NT 10.0) Chrome/86.0 Safari/537.36",
    "store_id": "12",
    "local_time": "2020-06-04 12:21:27",
    "current_url": "https://www.shop.example.fr/ring-1.html",
    "referrer_url": "",
    "product_id": "123",
    "option": [{"option_label": "alloy", "option_id": "1", "value_label": "gold", "value_id": "2"}],
}


def message(value, offset):
    raw = None if value is None else (value if isinstance(value, bytes) else value.encode("utf-8"))
    return ("spark", 0, offset, None, bytearray(raw) if raw is not None else None, dt.datetime(2020, 6, 4, 12, 0))


def event(**changes):
    e = dict(BASE)
    e.update(changes)
    return json.dumps(e)


def decode_rows(spark, values):
    msgs = spark.createDataFrame([message(v, i) for i, v in enumerate(values)], TOPIC_SCHEMA)
    return [r.asDict() for r in flag_validity(decode_events(msgs)).orderBy("msg_offset").collect()]


def test_well_formed_event(spark):
    (row,) = decode_rows(spark, [event()])
    assert row["valid"] and row["reasons"] == []
    assert row["local_time"] == dt.datetime(2020, 6, 4, 12, 21, 27)
    assert row["option"][0]["value_label"] == "gold"
    assert set(EVENT_FIELD_NAMES) <= set(row)
    assert bytes(row["raw_value"]) == event().encode()


def test_undecodable_values_fail_all_rules_and_keep_raw(spark):
    rows = decode_rows(spark, ['{"ip": "10.0.0.1"', "", None, "[1,2]", "not json"])
    for r in rows:
        assert r["reasons"] == ["product_id", "local_time", "ip"]
        assert all(r[f] is None for f in EVENT_FIELD_NAMES)
    assert bytes(rows[0]["raw_value"]) == b'{"ip": "10.0.0.1"'
    assert rows[2]["raw_value"] is None


def test_field_types_are_tolerant(spark):
    rows = decode_rows(
        spark,
        [
            event(time_stamp="1578086167"),
            event(time_stamp=1.5),
            event(utm_source=False, recommendation=True),
            event(option={"option_label": "x"}),
            "  " + event() + "\n",
            event(extra_field="ignored"),
        ],
    )
    assert rows[0]["time_stamp"] is None and rows[0]["valid"]
    assert rows[1]["time_stamp"] is None and rows[1]["valid"]
    assert rows[2]["utm_source"] == "false" and rows[2]["recommendation"] == "true"
    assert rows[3]["option"] is None and rows[3]["valid"]
    assert rows[4]["valid"] and rows[5]["valid"]


def test_field_names_are_exact(spark):
    (row,) = decode_rows(spark, [json.dumps({"IP": "10.0.0.1", "Product_ID": "1"})])
    assert row["ip"] is None and row["product_id"] is None


def test_invalid_utf8_is_replaced(spark):
    raw = event(user_agent="AGENT").encode().replace(b"AGENT", b"AG\xffENT")
    (row,) = decode_rows(spark, [raw])
    assert row["user_agent"] == "AG�ENT"
    assert bytes(row["raw_value"]) == raw


def test_local_time_rules(spark):
    cases = {
        "2020-06-04T12:21:27": True,
        "2020-06-04": True,
        "2020-06-04 12:21:27.000": True,
        "2020-06-04 12:21:27.5": False,
        "2020-06-04T12:21:27Z": False,
        "1591273287": False,
        "04/06/2020 12:21": False,
        "junk": False,
        None: False,
    }
    rows = decode_rows(spark, [event(local_time=k) for k in cases])
    assert [r["valid"] for r in rows] == list(cases.values())
    assert rows[1]["local_time"] == dt.datetime(2020, 6, 4, 0, 0)
    assert rows[3]["local_time"] == dt.datetime(2020, 6, 4, 12, 21, 27, 500000)
    assert rows[4]["local_time"] is None


def test_ip_and_product_rules(spark):
    rows = decode_rows(
        spark,
        [
            event(ip="999.1.1.1"),
            event(ip="2001:db8::1"),
            event(ip=" 10.0.0.1"),
            event(ip="10.0.1"),
            event(ip=None),
            event(product_id=""),
            event(product_id=None),
            event(ip="10.0.0.1\n"),
        ],
    )
    assert [r["valid"] for r in rows] == [True, False, False, False, False, True, False, False]
    assert rows[6]["reasons"] == ["product_id"]


def test_fill_defaults(spark):
    df = spark.createDataFrame(
        [(None, "", None, None), ("u", None, "7", 5)],
        "current_url string, referrer_url string, product_id string, territory_id int",
    )
    rows = fill_defaults(df).collect()
    assert tuple(rows[0]) == ("Undefine", "", "-1", -1)
    assert tuple(rows[1]) == ("u", "Undefine", "7", 5)


def test_encode_documents_round_trip(spark):
    doc = {n: None for n in EVENT_FIELD_NAMES}
    doc.update({"_id": "abc", "time_stamp": 12, "ip": "1.2.3.4", "user_agent": "Agent ü", "option": [BASE["option"][0]]})
    from clickstar.schemas import DOCUMENT_SCHEMA

    df = spark.createDataFrame([tuple(doc[n] for n in EVENT_FIELD_NAMES)], DOCUMENT_SCHEMA)
    (row,) = encode_documents(df).collect()
    parsed = json.loads(row["json"])
    assert list(parsed) == EVENT_FIELD_NAMES
    assert parsed == doc
    assert df.select(F.col("_id")).first()[0] == row["_id"]


def test_only_one_json_object_is_an_event(spark):
    # Deliberately malformed messages, made up for this test.
    good = '{"product_id":"7","store_id":"3"}'
    values = [good, f" {good}\n", f"{good} xyz", f"{good}{good}", "{'product_id':'7'}", '{"product_id":"7","time_stamp":NaN}', "7", "[]", "", None]
    rows = [(k, None if v is None else bytearray(v.encode())) for k, v in enumerate(values)]
    events = decode_events(spark.createDataFrame(rows, "n int, value binary"))
    got = {r["n"]: r["product_id"] for r in events.collect()}
    assert got == {0: "7", 1: "7"} | {k: None for k in range(2, 10)}


def test_only_one_json_object_is_an_event(spark):
    """Broken values made up to look like the end of an event, or like the frame it is parsed in."""
    good = b'{"_id":"a","ip":"1.1.1.1"}'
    events = [good, b" \n" + good + b"\t", b'{"_id":"\xff"}', b"{}", b'{"_id":"b","_seal":"9"}']
    broken = [
        good + b',"z":1', good + b',"event":{"_id":"b"}', good + b',"end":1} xyz', good + b" xyz", good + good, good + b"," + good,
        good + b',{"_seal":"1"}', good + b',{"_seal":"1"}]', good + b"]", b"[" + good + b"]", b"{'_id':'a'}", b'{"_id":"a"',
        b"5", b"null", b'"x"', b"[]", b"", b"  ", b"\xff", None,
    ]
    df = spark.createDataFrame([(k, v) for k, v in enumerate([*events, *broken])], "k int, value binary")
    decoded = decode_events(df).orderBy("k").collect()
    assert [r["_id"] for r in decoded[: len(events)]] == ["a", "a", "�", None, "b"]
    for r in decoded[len(events) :]:
        assert all(r[c] is None for c in EVENT_FIELD_NAMES), r["raw_value"]
    summary = quarantine_reason_summary(flag_validity(decode_events(df))).agg(F.sum("events"), F.sum("undecodable")).first()
    assert tuple(summary) == (len(events) + len(broken), len(broken))

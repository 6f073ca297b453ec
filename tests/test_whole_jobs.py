"""Whole jobs on a folder of small tables written by hand; all messages are invented, the broken ones on purpose."""

from __future__ import annotations

import datetime as dt

import pytest

from clickstar.operators.quality import check_primary_key
from clickstar.plans import jobs, loads
from clickstar.schemas import GRAIN, TOPIC_SCHEMA

EVENT = b'{"product_id":"1","ip":"10.0.0.1","local_time":"2020-06-04 12:21:27"}'
NO_IP = b'{"product_id":"1","local_time":"2020-06-04 12:21:27"}'
AT = dt.datetime(2020, 6, 4, 12)

# Partition 0 lacks offsets 3 to 6; partition 7 is not in the checkpoint.
MESSAGES = [
    ("spark", 0, 1, None, EVENT), ("spark", 0, 2, b"key", None), ("spark", 0, 7, None, NO_IP), ("spark", 0, 8, None, NO_IP),
    ("spark", 0, 9, None, b""), ("spark", 1, 1, None, b"\xff{"), ("spark", 7, 5, None, NO_IP), ("airflow", 0, 1, None, NO_IP),
]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory, tiny):
    folder = tmp_path_factory.mktemp("tables")
    rows = [(*m, AT) for m in MESSAGES]
    spark.createDataFrame(rows, TOPIC_SCHEMA).repartition(3).write.parquet(f"{folder}/topic_messages.parquet")
    ends = [(0, "spark", 0, 3, True), (0, "spark", 1, 1, True), (1, "spark", 0, 8, True), (1, "spark", 1, 2, True), (2, "spark", 0, 9, False)]
    columns = "batch_id long, topic string, topic_partition int, end_offset long, committed boolean"
    spark.createDataFrame(ends, columns).write.parquet(f"{folder}/stream_checkpoint.parquet")
    for table in ("territory_csv", "product_entries", "agent_rules", "browser_members", "os_members"):
        spark.read.parquet(f"{tiny}/{table}.parquet").write.parquet(f"{folder}/{table}.parquet")
    return str(folder)


def values(df, *columns):
    return sorted((tuple(None if r[c] is None else bytes(r[c]) if isinstance(r[c], bytearray) else r[c] for c in columns) for r in df.collect()), key=repr)


def test_stream_reads_every_message_of_its_topic_once(spark, folder):
    got = values(loads.read_event_stream(spark, folder), "topic_partition", "msg_offset", "value")
    assert got == sorted(((m[1], m[2], m[4]) for m in MESSAGES if m[0] == "spark"), key=repr)


def test_quarantine_holds_every_invalid_message_once(spark, folder):
    stored = loads.append_quarantine(spark, folder)
    everything = ["product_id", "local_time", "ip"]
    assert values(stored, "raw_value", "product_id", "reasons") == sorted(
        [(NO_IP, "1", ["ip"])] * 3 + [(None, None, everything), (b"", None, everything), (b"\xff{", None, everything)], key=repr
    )


def test_messages_belong_to_the_batch_that_read_them(spark, folder):
    tagged, ids = loads.committed_batches(spark, folder, with_rest=True)
    assert ids == [0, 1, 2]
    assert values(tagged, "batch_id", "topic_partition", "msg_offset") == [
        (0, 0, 1), (0, 0, 2), (1, 0, 7), (1, 1, 1), (2, 0, 8), (2, 0, 9), (2, 7, 5),
    ]
    assert loads.committed_batches(spark, folder)[0].count() == 4


def test_published_texts(spark, folder):
    got = values(loads.publish_messages(spark, folder), "msg_key", "value")
    assert got == sorted([(None, EVENT), *[(None, NO_IP)] * 3, (None, "�{".encode())], key=repr)


def test_every_message_has_one_outcome(spark, folder):
    row = loads.reconcile_load_counts(spark, folder).first().asDict()
    assert (row["messages"], row["valid"], row["invalid"]) == (7, 1, 6)
    assert row["rejected_conversion"] + row["rejected_keys"] + row["counted"] == 1


def test_late_events_are_counted_per_broker_day(spark, tiny, folder, tmp_path):
    product = spark.read.parquet(f"{tiny}/product_entries.parquet").filter("product_key rlike '^[1-9][0-9]*$'").first().product_key
    day = dt.datetime(2020, 6, 4, tzinfo=dt.timezone.utc)

    def event(hour: int, key: str = product) -> bytes:
        stamp = int(day.timestamp()) + 3600 * hour
        return (
            f'{{"product_id":"{key}","store_id":"1","ip":"10.0.0.1","local_time":"2020-06-04 {hour:02}:00:00",'
            f'"time_stamp":{stamp},"current_url":"https://www.shop.de/"}}'
        ).encode()

    # Two late views of one hour, one of another, one on time and a late one of a product that does not exist.
    values = [event(1), event(1), event(2), event(12), event(1, "2147483001")]
    rows = [("spark", 0, k, None, value, day + dt.timedelta(hours=12)) for k, value in enumerate(values)]
    spark.createDataFrame(rows, TOPIC_SCHEMA).write.parquet(f"{tmp_path}/topic_messages.parquet")
    for table in ("territory_csv", "product_entries", "agent_rules", "browser_members", "os_members"):
        spark.read.parquet(f"{folder}/{table}.parquet").write.parquet(f"{tmp_path}/{table}.parquet")
    got = loads.late_fact_corrections(spark, str(tmp_path)).collect()
    assert [tuple(r) for r in got] == [(day.date(), 3, 2, 1, day.date())]


def test_repeated_values(spark, folder):
    rows = [(r.first_partition, r.first_offset, r.copies) for r in jobs.repeated_message_report(spark, folder).collect()]
    assert rows == [(0, 7, 3)]


def test_null_and_repeated_keys_are_found(spark):
    rows = spark.createDataFrame([(1, "a"), (1, "b"), (2, "c"), (None, "d")], "id int, name string")
    clean = spark.createDataFrame([("x",), ("y",)], "code string")
    found = check_primary_key({"members": (rows, "id"), "codes": (clean, "code")})
    assert values(found, "table_name", "key_value", "occurrences") == [("members", "1", 2), ("members", None, 1)]


def counted(df):
    return sorted((tuple(r) for r in df.select(*GRAIN, "total_view").collect()), key=repr)


def test_replays_snapshots_and_earlier_states_agree(spark, tiny):
    replayed = counted(loads.replay_committed_batch(spark, tiny))
    compacted = loads.compact_fact_batches(spark, tiny)
    last = compacted.agg({"covers_batch": "max"}).first()[0]
    assert replayed == counted(compacted) == counted(loads.facts_as_of_batch(spark, tiny, as_of=last))
    first = loads.facts_as_of_batch(spark, tiny, as_of=0)
    assert 0 < sum(r[-1] for r in counted(first)) < sum(r[-1] for r in replayed)


def test_dimensions_hold_each_key_once_and_a_reset_empties_all(spark, tiny):
    copies = loads.load_dimension(spark, tiny)
    assert {r.table_name: r["count"] for r in copies.groupBy("table_name").count().collect()} == {
        "dim_date": 8784, "dim_product": jobs.dim_product(spark, tiny).count(), "dim_territory": jobs.dim_territory(spark, tiny).count(),
    }
    assert copies.filter("copies <> 1").count() == 0
    assert {r.row_count for r in loads.reset_warehouse(spark, tiny).collect()} == {0}


def test_every_document_is_exported_once(spark, tiny):
    sent = loads.export_documents_to_topic(spark, tiny)
    ids = [r["_id"] for r in sent.collect()]
    assert sorted(ids) == sorted(r["_id"] for r in jobs.read_documents(spark, tiny).select("_id").collect())
    assert len(set(ids)) == len(ids)

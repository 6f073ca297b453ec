"""Alerts about the load, and document exports that go on where they stopped."""

from __future__ import annotations

import datetime as dt
import json

from clickstar.operators.topic_health import silent_partitions, unfinished_batches
from clickstar.plans import loads, reports
from clickstar.sinks import topics
from clickstar.sources.topic import batch_ranges

NOON = dt.datetime(2020, 5, 1, 12)


def test_alerts_of_every_kind(spark):
    # Made-up messages, checkpoint rows and failed checks.
    ages = {0: [50, 24], 1: [25, 30], 2: [0]}
    rows = [(p, n, NOON - dt.timedelta(hours=h)) for p, hours in ages.items() for n, h in enumerate(hours)]
    messages = spark.createDataFrame(rows, "topic_partition int, msg_offset long, msg_time timestamp")
    checkpoint = spark.createDataFrame(
        [(0, "spark", 0, 1, True), (0, "spark", 1, 0, True), (1, "spark", 0, 2, False), (1, "spark", 1, 2, False),
         (2, "spark", 0, 9, False), (3, "other", 0, 9, False)],
        "batch_id long, topic string, topic_partition int, end_offset long, committed boolean",
    )
    failures = spark.createDataFrame([("fact_view", "a", "bad_count"), ("fact_view", "b", "bad_count"), ("dim_os", None, "null_key")],
                                     "table_name string, row_key string, check string")
    day = dt.timedelta(hours=24)

    def alerts(failures, checkpoint, as_of=None):
        found = reports.load_alerts(
            silent_partitions(messages, day, as_of), unfinished_batches(messages, batch_ranges(checkpoint)), failures
        )
        return sorted(map(tuple, found.collect()), key=repr)

    assert alerts(failures, checkpoint) == [
        ("ingestion", "1", None), ("job", "1", 3), ("job", "2", 0), ("quality", "dim_os.null_key", 1), ("quality", "fact_view.bad_count", 2),
    ]
    later = NOON + dt.timedelta(seconds=1)
    assert alerts(failures.limit(0), checkpoint.filter("committed"), later) == [("ingestion", "0", None), ("ingestion", "1", None)]
    assert alerts(failures.limit(0), checkpoint.limit(0), NOON - dt.timedelta(hours=9)) == []


def test_export_goes_on_where_it_stopped(spark, scratch_dir):
    docs = spark.createDataFrame([(i, json.dumps({"_id": i})) for i in ("a", "A", "b ", "b", "é")], "_id string, text string")
    held = spark.createDataFrame([("a",), ("b",), ("b",), (None,), ("z",)], "_id string")
    topics.publish_texts(docs.filter("_id = 'é'").select("text"), folder=scratch_dir)  # an earlier run got this far
    for _ in range(2):
        topics.publish_missing(docs, held, scratch_dir)
        got = [json.loads(bytes(r.value))["_id"] for r in topics.read_topic_folder(spark, scratch_dir).collect()]
        assert sorted(got) == ["A", "b ", "é"]


def test_an_empty_topic_gets_the_whole_export(spark, tiny, scratch_dir):
    texts = loads._document_texts(spark, tiny)
    topics.publish_missing(texts, texts.limit(0), scratch_dir)
    whole = loads.export_documents_to_topic(spark, tiny)
    assert sorted(map(tuple, loads._published(spark, scratch_dir).collect())) == sorted(map(tuple, whole.collect()))

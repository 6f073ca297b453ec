from __future__ import annotations

import datetime as dt
import glob
import json
import os

import pytest
from pyspark.sql import functions as F

from clickstar.operators.facts import additive_upsert
from clickstar.plans import jobs, loads, star
from clickstar.plans.workspace import shared_folder
from clickstar.schemas import GRAIN, TOPIC_SCHEMA, WAREHOUSE_SCHEMAS
from clickstar.sinks.topics import archive_by_day
from clickstar.sinks.warehouse import Warehouse
from clickstar.sources.topic import read_topic_stream, resume_points, stage_topic_folder
from clickstar.streaming.load import load_batch, load_batches


def as_set(df, cols):
    return sorted(tuple(r) for r in df.select(*cols).collect())


def fact_counts(df):
    return {tuple(r[:-1]): r[-1] for r in df.select(*GRAIN, "total_view").collect()}


def test_fact_view_counts_every_valid_event(spark, tiny):
    fv = jobs.fact_view(spark, tiny)
    valid = jobs.flag_validity(spark, tiny).filter("valid").count()
    assert fv.agg(F.sum("total_view")).first()[0] == valid
    assert fv.select("id").distinct().count() == fv.count()


def test_fact_view_is_independent_of_message_order(spark, tiny):
    lookups = star.lookups_from_tables(spark, tiny)
    msgs = star.source_messages(spark, tiny)
    shuffled = msgs.orderBy(F.rand(7)).repartition(5)
    from clickstar.operators.facts import fact_view

    a = fact_view(star.valid_grain_rows(star.decode_and_validate(msgs), lookups))
    b = fact_view(star.valid_grain_rows(star.decode_and_validate(shuffled), lookups))
    assert as_set(a, ["id", "total_view"]) == as_set(b, ["id", "total_view"])


def test_split_batches_replay_and_one_batch_agree(spark, tiny):
    whole = loads.new_warehouse(spark, tiny, "t_whole")
    lk = loads._lookups(spark, tiny, whole)
    msgs = star.source_messages(spark, tiny)
    load_batch(whole, msgs, 0, lk)

    split = loads.new_warehouse(spark, tiny, "t_split")
    tagged = msgs.withColumn("batch_id", (F.col("msg_offset") % 3).cast("long"))
    load_batches(split, tagged, [0, 1, 2], loads._lookups(spark, tiny, split))
    # Replay batch 1 alone, as after a failure before commit.
    load_batch(split, msgs.filter(F.col("msg_offset") % 3 == 1), 1, loads._lookups(spark, tiny, split))

    assert fact_counts(whole.read_facts()) == fact_counts(split.read_facts())
    assert whole.read("invalid_table").count() == split.read("invalid_table").count()
    assert as_set(whole.read("dim_browser"), ["browser_id", "browser_name"]) == as_set(
        split.read("dim_browser"), ["browser_id", "browser_name"]
    )


def test_compaction_and_as_of(spark, tiny):
    wh, ids, _ = loads.load_committed(spark, tiny, "t_compact")
    before = fact_counts(wh.read_facts())
    covers = wh.compact()
    assert covers == max(ids)
    assert fact_counts(wh.read_facts()) == before
    assert wh.compact() == covers
    assert fact_counts(wh.read_facts(as_of=max(ids))) == before
    early = fact_counts(wh.read_facts(as_of=min(ids)))
    assert sum(early.values()) < sum(before.values())


@pytest.mark.parametrize("fact_key", ["grain", "legacy"])
def test_compaction_rewrites_only_changed_days(spark, tmp_path, fact_key):
    wh = Warehouse(spark, str(tmp_path / "days"), fact_key).create()

    def facts(*rows):
        """Hour key, page and views of made-up facts; the id follows from hour and page."""
        made = spark.createDataFrame(rows, "date_id long, current_url string, total_view long")
        fixed = {c: F.lit(1) for c in ("product_id", "territory_id", "os_id", "browser_id", "store_id")}
        return made.withColumns({"id": F.concat("date_id", "current_url"), "referrer_url": F.lit("r"), **fixed})

    def views(rows):
        return {(r.date_id, r.current_url): r.total_view for r in rows.collect()}

    def load(batch, *rows):
        wh.write_fact_delta(facts(*rows), batch)
        wh.commit_batch(batch)

    load(0, (1_04_06_2020, "a", 2), (23_04_06_2020, "a", 1), (5_06_2020, "a", 5))
    assert wh.compact() == 0
    load(1, (5_06_2020, "a", 1), (12_05_06_2020, "b", 1), (6_06_2020, "a", 1))
    before = views(wh.read_facts())
    assert wh.compact() == wh.compact() == 1
    assert views(wh.read_facts()) == views(wh.read_snapshot()) == before and before[5_06_2020, "a"] == 6
    days = {"/".join(f.split("/")[-3:-1]) for f in wh.read_snapshot().inputFiles()}
    assert days == {"covers=0/day=4062020", "covers=1/day=5062020", "covers=1/day=6062020"}
    assert views(wh.read_facts(as_of=0)) == {(1_04_06_2020, "a"): 2, (23_04_06_2020, "a"): 1, (5_06_2020, "a"): 5}

    load(2, (7_05_06_2020, "c", 3), (7_06_2020, "a", 9))
    one = wh.read_facts(day=dt.date(2020, 6, 5))
    assert views(one) == {(5_06_2020, "a"): 6, (12_05_06_2020, "b"): 1, (7_05_06_2020, "c"): 3}
    assert not [f for f in one.inputFiles() if "/snapshot/" in f and "day=5062020" not in f]
    load(3)
    assert wh.compact() == 3 and len(views(wh.read_snapshot())) == 7


def test_reconcile_laws(spark, tiny):
    r = loads.reconcile_load_counts(spark, tiny).first().asDict()
    assert r["valid"] + r["invalid"] == r["messages"]
    assert r["counted"] + r["rejected_conversion"] + r["rejected_keys"] == r["valid"]
    facts = loads.stream_star_load(spark, tiny)
    prior = spark.read.parquet(f"{tiny}/view_facts_prior.parquet").agg(F.sum("total_view")).first()[0]
    assert facts.agg(F.sum("total_view")).first()[0] - prior == r["counted"]


def test_stream_equals_declarative_load(spark, tiny):
    streamed = loads.stream_star_load(spark, tiny)
    computed = loads.loaded_star(spark, tiny)["facts"]
    assert fact_counts(streamed) == fact_counts(computed)
    prior_ids = {r[0] for r in spark.read.parquet(f"{tiny}/view_facts_prior.parquet").select("id").collect()}
    assert prior_ids <= {r[0] for r in streamed.select("id").collect()}


def test_additive_upsert_semantics(spark):
    schema = WAREHOUSE_SCHEMAS["fact_view"]
    near = 2**31 - 2
    table = spark.createDataFrame(
        [("a", 1, 1, 1, 1, 1, "u", "r", 5, near), ("b", 2, 1, 1, 1, 1, "u", "r", 5, 3)], schema
    )
    batch = spark.createDataFrame(
        [
            ("a", 9, 9, 9, 9, 9, "x", "y", 1, 4, 0),
            ("c", 3, 1, 1, 1, 1, "u2", "r", 7, 1, 0),
            ("c", 3, 1, 1, 1, 1, "u2", "r", 2, 2, 0),
            ("c", 3, 1, 1, 1, 1, "u2", "r", 1, 5, 1),
        ],
        schema.simpleString()[:-1] + ",batch_id:int>",
    )
    out = {r["id"]: r.asDict() for r in additive_upsert(table, batch).collect()}
    assert out["a"]["total_view"] == near + 4 and out["a"]["product_id"] == 1 and out["a"]["store_id"] == 5
    assert out["b"]["total_view"] == 3
    assert out["c"]["total_view"] == 8 and out["c"]["store_id"] == 2


def test_members_insert_if_absent(spark, tiny):
    got = loads.insert_if_absent(spark, tiny)
    stored = spark.read.parquet(f"{tiny}/browser_members.parquet")
    browsers = {(r[1], r[2]) for r in got.filter("dim_name = 'browser'").collect()}
    assert {(r[0], r[1]) for r in stored.collect()} <= browsers
    assert got.groupBy("dim_name", "member_id").count().filter("count > 1").count() == 0


def test_warehouse_setup_is_repeatable(spark, tiny):
    counts = {r[0]: r[1] for r in loads.warehouse_setup(spark, tiny).collect()}
    assert counts["dim_date"] == 8784
    assert counts["dim_territory"] == jobs.dim_territory(spark, tiny).count()
    assert counts["dim_product"] == jobs.dim_product(spark, tiny).count()
    assert all(counts[t] == 0 for t in ("dim_os", "dim_browser", "fact_view", "invalid_table", "rejected_facts"))


def test_reset_starts_empty_generation(spark, tiny, scratch_dir):
    wh = Warehouse(spark, scratch_dir).create()
    wh.seed_facts(spark.read.parquet(f"{tiny}/view_facts_prior.parquet"))
    wh.commit_batch(0)
    old = wh.generation
    wh.reset()
    assert wh.generation == old + 1
    assert wh.read_facts().count() == 0 and wh.last_batch() == -1
    assert Warehouse(spark, scratch_dir).generation == wh.generation


def test_archive_splits_a_busy_day_and_reruns_keep_one_copy(spark, scratch_dir):
    day = dt.datetime(2020, 3, 1, 12, tzinfo=dt.timezone.utc)
    messages = spark.range(0, 4000, 1, 4).selectExpr(
        "0 AS topic_partition", "id AS msg_offset", "CAST(NULL AS BINARY) AS msg_key", "CAST(uuid() AS BINARY) AS value"
    ).withColumn("msg_time", F.lit(day))
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        for _ in range(2):
            archive_by_day(messages, f"{scratch_dir}/archive")
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    stored = spark.read.parquet(f"{scratch_dir}/archive")
    assert stored.count() == 4000 and len(stored.inputFiles()) > 1
    assert [str(r[0]) for r in stored.select("archive_date").distinct().collect()] == ["2020-03-01"]


def test_relay_is_a_byte_copy(spark, tiny):
    relayed = loads.relay_topic(spark, tiny)
    src = star.source_messages(spark, tiny).select("value")

    def values(df):
        return sorted((r[0] is None, bytes(r[0] or b"")) for r in df.collect())

    assert values(relayed) == values(src)


def test_stream_rate_limit_caps_batches(spark, tiny):
    sizes = loads.stream_rate_limit(spark, tiny, trigger_interval="1 second", max_offsets=100)
    rows = sorted(sizes.collect())
    assert all(r["messages"] <= 100 for r in rows)
    assert sum(r["messages"] for r in rows) == star.source_messages(spark, tiny).count()
    assert [r["batch_id"] for r in rows] == list(range(len(rows)))


def test_resumed_and_earlier_messages_add_up_to_one_load(spark, tiny):
    resumed = fact_counts(loads.stream_resume(spark, tiny))
    points = {
        r[0]: r[1]
        for r in resume_points(spark.read.parquet(f"{tiny}/stream_checkpoint.parquet")).collect()
    }
    earlier = F.lit(False)
    for partition, start in points.items():
        earlier |= (F.col("topic_partition") == partition) & (F.col("msg_offset") < (start or 0))
    msgs = star.source_messages(spark, tiny)
    parts = loads.new_warehouse(spark, tiny, "t_resume_whole")
    lookups = loads._lookups(spark, tiny, parts)
    load_batches(parts, msgs.withColumn("batch_id", F.when(earlier, 0).otherwise(1).cast("long")), [0, 1], lookups)
    assert resumed and fact_counts(parts.facts_added(0)) == resumed


def test_restart_keeps_facts_and_continues_batches_and_offsets(spark, tiny, scratch_dir):
    msgs = star.source_messages(spark, tiny).filter("topic_partition = 0").orderBy("msg_offset").limit(60)
    stage_topic_folder(msgs, f"{scratch_dir}/topic", 20)
    wh = loads.new_warehouse(spark, tiny, "t_restart")
    lookups = loads._lookups(spark, tiny, wh)
    first_part = msgs.orderBy("msg_offset").limit(25)
    load_batch(wh, first_part, 0, lookups)
    kept = fact_counts(wh.read_facts())
    stream = read_topic_stream(spark, folder=f"{scratch_dir}/topic", max_offsets=20, messages_per_file=20)
    loads.resume(wh, stream, lookups)
    log = {r["batch_id"]: r["end_offset"] for r in wh.offsets().collect()}
    # What lies below a recorded offset has been read by then.
    offsets = sorted(r[0] for r in msgs.select("msg_offset").collect())
    assert sorted(log.values()) == [offsets[24] + 1, offsets[39] + 1, offsets[59] + 1]
    assert [log[b] for b in sorted(log)] == sorted(log.values())
    whole = loads.new_warehouse(spark, tiny, "t_restart_whole")
    load_batch(whole, msgs, 0, lookups)
    assert fact_counts(wh.read_facts()) == fact_counts(whole.read_facts())
    assert fact_counts(wh.read_facts(as_of=0)) == kept


def test_replay_replaces_rejected_facts_by_counted_ones(spark, tiny):
    wh = loads.new_warehouse(spark, tiny, "t_replay")
    lookups = loads._lookups(spark, tiny, wh)
    # A made-up event of a product that the catalogue lacks at first.
    event = {
        "ip": "1.2.3.4", "local_time": "2020-05-01 10:00:00", "product_id": "777000777", "store_id": "5",
        "current_url": "https://www.shop.example.de/a.html",
    }
    row = ("spark", 0, 1, None, json.dumps(event).encode(), dt.datetime(2020, 5, 1, tzinfo=dt.timezone.utc))
    message = spark.createDataFrame([row], TOPIC_SCHEMA)
    load_batch(wh, message, 0, lookups)
    assert wh.read_facts().count() == 0
    assert [r["reasons"] for r in wh.read("rejected_facts").collect()] == [["unknown_product"]]
    wh.load_dimension("dim_product", spark.createDataFrame([(777000777, "Late Ring")], "product_id int, product_name string"))
    load_batch(wh, message, 0, loads._lookups(spark, tiny, wh))
    assert [(r["product_id"], r["total_view"]) for r in wh.read_facts().collect()] == [(777000777, 1)]
    assert wh.read("rejected_facts").count() == 0


def test_refused_rows_and_problem_lines_are_stored(spark, tiny):
    def newest(name, below=""):
        folders = glob.glob(f"{shared_folder(spark).removeprefix('file:')}/{name}-*{below}")
        return spark.read.parquet(max(folders, key=os.path.getmtime))

    bad = loads.conform_to_schema(spark, tiny).filter("size(reasons) > 0")
    assert newest("conform_to_schema", "/g=0/rejected_facts").count() == bad.count() > 0
    missing = loads.check_foreign_keys_job(spark, tiny).filter("size(missing) > 0")
    assert newest("check_foreign_keys", "/g=0/rejected_facts").count() == missing.count() > 0
    jobs.dim_product(spark, tiny)
    assert newest("product_map_issues").count() == jobs.product_map_conflicts(spark, tiny).count() > 0
    jobs.read_country_csv(spark, tiny)
    assert newest("country_file_malformed").count() == jobs.territory_csv_malformed_rows(spark, tiny).count() > 0


def test_empty_batch_changes_nothing(spark, tiny):
    wh = loads.new_warehouse(spark, tiny, "t_empty")
    loads.seed_existing(spark, tiny, wh)
    lookups = loads._lookups(spark, tiny, wh)
    before = fact_counts(wh.read_facts())
    load_batch(wh, star.source_messages(spark, tiny).limit(0), 0, lookups)
    assert fact_counts(wh.read_facts()) == before
    assert wh.read("invalid_table").count() == 0
    assert wh.last_batch() == 0

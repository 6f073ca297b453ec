"""The star-schema warehouse on Parquet, safe to replay.

Layout under ``root`` (any Hadoop-compatible path)::

    g=<n>/                       generation n; the highest generation with a
                                 _READY marker is current
      dim_date/ dim_product/ dim_territory/     static dimensions
      dim_browser/batch_id=<b>/  members added by batch b (-1: seeded)
      dim_os/batch_id=<b>/
      invalid_table/batch_id=<b>/               quarantine of batch b
      rejected_facts/batch_id=<b>/              facts refused by batch b
      fact_view/snapshot/covers=<b>/day=<d>/    facts up to batch b of the days changed since
                                                the snapshot before; _DAYS names all days' folders
      fact_view/delta/batch_id=<b>/             fact counts of batch b
      fact_view/reloaded/batch_id=<b>/          facts of batch b first refused, now loaded
      fact_view/archive/run=<n>/facts/month=<m>/   facts of past months that run n moved or added to
      fact_view/archive/run=<n>/hours/          the hours archived so far; _MONTHS names all months' folders
      recovered/batch_id=<b>/                   messages of batch b first quarantined, now loaded
      stream_offsets/batch_id=<b>/              end offsets read by batch b
      _last_batch/                              the newest batch fully written
      _checkpoints/<name>/                      Structured Streaming state

Every write of batch ``b`` goes to its own ``batch_id=b`` folder and is
overwritten on replay, so loading a batch twice changes nothing and the cost
of a batch never grows with history.  The fact table is the latest snapshot
plus the deltas of later committed batches, merged by key; compaction folds
them into a new snapshot folder and never rewrites one in place.  Only days
with new facts are written again; the snapshot points to the folders of the
others, so late events cost no more than their own days.  A reset
starts a new generation (empty tables, fresh checkpoints) and leaves the old
one untouched.
"""

from __future__ import annotations

from collections.abc import Collection, Sequence
from datetime import date
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from clickstar.functions.keys import grain_fact_id
from clickstar.operators.facts import additive_upsert, legacy_id_column
from clickstar.operators.joins import broadcast_if_small
from clickstar.operators.recovery import message_digest
from clickstar.schemas import GRAIN, WAREHOUSE_KEYS, WAREHOUSE_SCHEMAS
from clickstar.sinks import fs
from clickstar.sinks.concurrent import run_together

STATIC_TABLES = ["dim_date", "dim_product", "dim_territory"]
BATCH_TABLES = ["dim_browser", "dim_os", "invalid_table", "rejected_facts"]
TABLES = [*STATIC_TABLES, "dim_os", "dim_browser", "fact_view", "invalid_table", "rejected_facts"]

OFFSETS_SCHEMA = T.StructType(
    [
        T.StructField("topic", T.StringType()),
        T.StructField("topic_partition", T.IntegerType()),
        T.StructField("end_offset", T.LongType()),
        T.StructField("committed", T.BooleanType()),
    ]
)
# Tables divided by batch.
BATCH_SCHEMAS = {
    **{t: WAREHOUSE_SCHEMAS[t] for t in BATCH_TABLES},
    "fact_view/delta": WAREHOUSE_SCHEMAS["fact_view"],
    "fact_view/reloaded": WAREHOUSE_SCHEMAS["fact_view"],
    "recovered": T.StructType([T.StructField("message", T.StringType()), *WAREHOUSE_SCHEMAS["rejected_facts"].fields]),
    "stream_offsets": OFFSETS_SCHEMA,
}
SEED_BATCH = -1
HOURS = 100_000_000  # an hour key counts hours in this unit, before day, month and year


def _only_hour_unknown():
    """The reasons of a fact that was refused because the calendar lacks its hour, and for nothing else."""
    return F.array(F.lit("unknown_date"))

MEMBER_COLUMNS = {"dim_browser": ("browser_id", "browser_name"), "dim_os": ("os_id", "os_name")}
FACT_KEYS = {"grain": list(GRAIN), "legacy": ["id"]}


class Archive(NamedTuple):
    """Which facts are archived: those of ``hours``, as batch ``covers`` left them."""

    covers: int
    months: dict[str, int]  # first day of each month, and the run whose folder holds it
    hours: DataFrame  # date_id, month


def _with_batch(schema: T.StructType) -> T.StructType:
    return T.StructType([*schema.fields, T.StructField("batch_id", T.LongType())])


def _day() -> Column:
    """Day, month and year of a fact, ``ddMMyyyy`` read as a number.

    Facts that merge have the same one, as either fact key begins with the hour.
    """
    return F.col("date_id") % HOURS


class Warehouse:
    """A generation-versioned Parquet warehouse rooted at ``root``.

    ``fact_key`` chooses how fact rows merge: ``grain`` (the default) merges
    rows with equal grain and keeps the first id; ``legacy`` merges rows with
    equal id, as the historical key did, keeping the first row's columns.
    """

    def __init__(self, spark: SparkSession, root: str, fact_key: str = "grain"):
        if fact_key not in FACT_KEYS:
            raise ValueError(f"fact_key must be one of {sorted(FACT_KEYS)}")
        self.spark = spark
        self.root = root.rstrip("/")
        self.fact_key = fact_key
        self.generation = self._current_generation()

    # ------------------------------------------------------------ layout

    def _generations(self) -> list[int]:
        out = []
        for name in fs.list_names(self.spark, self.root):
            if name.startswith("g=") and fs.exists(self.spark, f"{self.root}/{name}/_READY"):
                out.append(int(name[2:]))
        return sorted(out)

    def _current_generation(self) -> int:
        gens = self._generations()
        return gens[-1] if gens else 0

    @property
    def base(self) -> str:
        return f"{self.root}/g={self.generation}"

    def path(self, table: str) -> str:
        return f"{self.base}/{table}"

    def checkpoint(self, name: str) -> str:
        """Checkpoint folder of a named streaming query, tied to this generation."""
        return f"{self.base}/_checkpoints/{name}"

    # ------------------------------------------------------------ create / reset

    def create(self) -> Warehouse:
        """Create every table that does not exist yet; existing tables are left alone."""
        targets = {self.path(name): WAREHOUSE_SCHEMAS[name] for name in STATIC_TABLES}
        # An empty seed partition fixes the partitioned layout from the start,
        # so readers created before the first batch see batch_id as a partition.
        targets.update({f"{self.path(n)}/batch_id={SEED_BATCH}": sch for n, sch in BATCH_SCHEMAS.items()})

        def create_empty(path: str, schema: T.StructType):
            return lambda: self.spark.createDataFrame([], schema).write.mode("ignore").parquet(path)

        run_together(*[create_empty(p, sch) for p, sch in targets.items()])
        fs.mkdirs(self.spark, self.path("fact_view/snapshot"))
        fs.write_text(self.spark, f"{self.base}/_READY", "")
        return self

    def reset(self) -> Warehouse:
        """Start a new, empty generation: all tables and checkpoints begin afresh.

        Only an explicit call resets; the previous generation stays on disk.
        """
        self.generation = (self._generations() or [-1])[-1] + 1
        return self.create()

    # ------------------------------------------------------------ reading

    def _read(self, table: str, schema: T.StructType) -> DataFrame:
        return self.spark.read.schema(schema).parquet(self.path(table))

    def read(self, table: str) -> DataFrame:
        """Current rows of a warehouse table."""
        if table == "fact_view":
            return self.read_facts()
        schema = WAREHOUSE_SCHEMAS[table]
        if table in STATIC_TABLES:
            return self._read(table, schema)
        rows = self._read(table, _with_batch(schema))
        if table in MEMBER_COLUMNS:
            return rows.drop("batch_id")
        rows = rows.filter(F.col("batch_id") <= self.last_batch())
        if table == "rejected_facts":
            # Facts refused for their hour alone are gone from here once they are loaded.
            loaded = self._reloaded().select(
                "batch_id", *[F.col(c).cast(schema[c].dataType).alias(c) for c in GRAIN], _only_hour_unknown().alias("reasons")
            )
            rows = rows.join(loaded, loaded.columns, "left_anti")
            refused = self._recovered().filter(F.size("reasons") > 0)
            counted = refused.groupBy("batch_id", *GRAIN, "reasons").agg(F.sum("total_view").alias("total_view"))
            rows = rows.unionByName(counted)
        if table == "invalid_table":
            gone = self._recovered().select(F.col("batch_id").alias("of_batch"), "message")
            same = (F.col("batch_id") == F.col("of_batch")) & (message_digest(F.col("raw_value")) == F.col("message"))
            rows = rows.join(gone, same, "left_anti")
        return rows.drop("batch_id")

    def members_before(self, table: str, batch_id: int) -> DataFrame:
        """Members stored by batches before ``batch_id`` (seeded members included)."""
        rows = self._read(table, _with_batch(WAREHOUSE_SCHEMAS[table]))
        return rows.filter(F.col("batch_id") < F.lit(int(batch_id))).drop("batch_id")

    def _marks(self) -> dict[str, int]:
        """The two places of the newest committed batch; a mark cut short while written does not count."""
        marks = {}
        for place in ("a", "b"):
            text = fs.read_text(self.spark, f"{self.path('_last_batch')}/{place}") or ""
            marks[place] = int(text[:-1]) if text.endswith(".") else SEED_BATCH
        return marks

    def last_batch(self) -> int:
        """The newest committed batch (-1: none).  Batches load in order, so every batch up to it is complete."""
        return max(self._marks().values())

    def _snapshot(self, as_of: int | None = None) -> tuple[int, dict[int, int]] | None:
        """The last batch that the newest complete snapshot covers, ``as_of`` at most, and
        for each of its days the snapshot whose folder holds it."""
        names = fs.list_names(self.spark, self.path("fact_view/snapshot"))
        for covers in sorted((int(n.split("=")[1]) for n in names if n.startswith("covers=")), reverse=True):
            if as_of is None or covers <= as_of:
                days = fs.read_text(self.spark, f"{self.path('fact_view/snapshot')}/covers={covers}/_DAYS") or ""
                if days.endswith("."):  # written last, so all else is there
                    return covers, {int(d): int(c) for d, c in (line.split() for line in days[:-1].splitlines())}
        return None

    def read_snapshot(self, as_of: int | None = None, days: Collection[int] | None = None) -> DataFrame:
        """Facts of the newest snapshot that covers at most ``as_of``; with ``days``, only their folders are read."""
        _, places = self._snapshot(as_of) or (None, {})
        root, schema = self.path("fact_view/snapshot"), WAREHOUSE_SCHEMAS["fact_view"]
        wanted = [(c, f"{root}/covers={c}/day={d}") for d, c in sorted(places.items()) if days is None or d in days]

        def rows(paths: list[str]) -> DataFrame:
            return self.spark.read.schema(schema).parquet(*paths) if paths else self.spark.createDataFrame([], schema)

        archive = self._archive()
        if archive is None:
            return rows([path for _, path in wanted])
        older = self._outside(archive, rows([path for c, path in wanted if c <= archive.covers]))
        return older.unionByName(rows([path for c, path in wanted if c > archive.covers]))

    def _write_snapshot(self, facts: DataFrame, covers: int, places: dict[int, int]) -> None:
        """Store ``facts``, all those of their days, as a snapshot; other days stay where ``places`` has them."""
        target = f"{self.path('fact_view/snapshot')}/covers={covers}"
        by_day = facts.withColumn("day", _day())
        if places:  # few days, so several tasks share a large one
            by_day = by_day.hint("rebalance", F.col("day"))
        else:  # all days there are, so the tasks share them out
            by_day = by_day.repartition(int(self.spark.conf.get("spark.sql.shuffle.partitions")), "day")
        by_day.write.mode("overwrite").partitionBy("day").parquet(target)
        written = {int(n[4:]): covers for n in fs.list_names(self.spark, target) if n.startswith("day=")}
        fs.write_text(self.spark, f"{target}/_DAYS", "".join(f"{d} {c}\n" for d, c in (places | written).items()) + ".")

    def read_facts(self, as_of: int | None = None, day: date | None = None) -> DataFrame:
        """The fact table after batch ``as_of`` (default: all committed batches), or one day of it.

        Starts from the newest snapshot covering at most ``as_of`` and adds
        the deltas of the committed batches after it, and the facts reloaded
        since, which no snapshot holds.  Archived facts are left out.
        """
        days = None if day is None else [int(day.strftime("%d%m%Y"))]
        more, archive = self._late_facts(as_of), self._archive()
        return self._stored_facts(as_of, more if archive is None else self._outside(archive, more), days)

    def _late_facts(self, as_of: int | None = None) -> DataFrame:
        """Facts loaded after their batch."""
        return self._reloaded(as_of).unionByName(self._recovered_facts(as_of))

    def _stored_facts(self, as_of: int | None, more: DataFrame | None = None, days: Collection[int] | None = None) -> DataFrame:
        """Snapshot and deltas up to ``as_of``, with ``more`` fact rows of given batches; all days or some."""
        covers, _ = self._snapshot(as_of) or (SEED_BATCH, {})
        added, archive = self._deltas(covers, as_of), self._archive()
        if archive is not None:
            added = self._outside(archive, added, F.col("batch_id") <= archive.covers)
        if more is not None:
            added = added.unionByName(more)
        if days is not None:
            added = added.filter(_day().isin(list(days)))
        return additive_upsert(self.read_snapshot(covers, days), added, key=FACT_KEYS[self.fact_key])

    # ------------------------------------------------------------ archive

    def _archive(self) -> Archive | None:
        """What the newest complete archiving run left."""
        root = self.path("fact_view/archive")
        for run in sorted((int(n[4:]) for n in fs.list_names(self.spark, root) if n.startswith("run=")), reverse=True):
            text = fs.read_text(self.spark, f"{root}/run={run}/_MONTHS") or ""
            if text.endswith("."):  # written last, so all else is there
                covers, *months = text[:-1].splitlines()
                hours = self.spark.read.schema("date_id long, month date").parquet(f"{root}/run={run}/hours")
                return Archive(int(covers), {m: int(r) for m, r in (line.split() for line in months)}, hours)
        return None

    def _outside(self, archive: Archive, facts: DataFrame, among: Column | None = None) -> DataFrame:
        """``facts`` without those of archived hours, or without those of them for which ``among`` holds."""
        hours = broadcast_if_small(archive.hours.select(F.col("date_id").alias("hour")))
        archived = F.col("date_id") == F.col("hour")
        return facts.join(hours, archived if among is None else archived & among, "left_anti")

    def _archived_months(self, archive: Archive | None, months: Collection[str] | None = None) -> DataFrame:
        root, schema = self.path("fact_view/archive"), WAREHOUSE_SCHEMAS["fact_view"]
        places = archive.months if archive is not None else {}
        paths = [f"{root}/run={r}/facts/month={m}" for m, r in sorted(places.items()) if months is None or m in months]
        return self.spark.read.schema(schema).parquet(*paths) if paths else self.spark.createDataFrame([], schema)

    def read_archive(self) -> DataFrame:
        """The archived facts.  Refused or quarantined ones of archived hours join them as soon as they are loaded."""
        archive, facts = self._archive(), self._archived_months(self._archive())
        if archive is None:
            return facts
        late = self._late_facts().join(broadcast_if_small(archive.hours.select("date_id")), "date_id", "left_semi")
        return additive_upsert(facts, late, key=FACT_KEYS[self.fact_key])

    def archive_facts(self, keep_months: int = 3) -> None:
        """Move facts to the archive, except those of the last ``keep_months`` calendar months up to the newest with facts.

        Facts whose hour the calendar lacks stay.  Views that came for archived
        facts since the last run are added to them; only months that gain views
        are written again.  One small file, written last, changes what both
        places hold, so a fact is in exactly one of them at any time; a run that
        was cut short has no effect and the next one does its work.
        """
        last, archive = self.last_batch(), self._archive()
        calendar = self.read("dim_date").select("date_id", F.trunc("full_date", "month").alias("month"))
        newest = self.read_facts(last).join(broadcast_if_small(calendar), "date_id").agg(F.max("month")).first()[0]
        if newest is None:
            return
        past = calendar.filter(F.col("month") <= F.add_months(F.lit(newest), -keep_months))
        if archive is not None:
            past = past.unionByName(archive.hours).distinct()
        root = self.path("fact_view/archive")
        run = 1 + max([0, *(int(n[4:]) for n in fs.list_names(self.spark, root) if n.startswith("run="))])
        hours = broadcast_if_small(past)
        moved = self._stored_facts(last).join(hours, "date_id")
        months = [m.isoformat() for (m,) in moved.select("month").distinct().collect()]  # a date a month
        if not months and archive is not None and past.count() == archive.hours.count():
            return
        merged = additive_upsert(
            self._archived_months(archive, months), moved.withColumn("batch_id", F.lit(last)), key=FACT_KEYS[self.fact_key]
        )
        by_month = merged.join(hours, "date_id").hint("rebalance", F.col("month"))
        by_month.write.partitionBy("month").parquet(f"{root}/run={run}/facts")
        past.coalesce(1).write.parquet(f"{root}/run={run}/hours")
        places = (archive.months if archive is not None else {}) | dict.fromkeys(months, run)
        fs.write_text(self.spark, f"{root}/run={run}/_MONTHS", f"{last}\n" + "".join(f"{m} {r}\n" for m, r in places.items()) + ".")

    def facts_added(self, after: int, as_of: int | None = None) -> DataFrame:
        """What the committed batches after batch ``after`` added to the fact table."""
        nothing = self.spark.createDataFrame([], WAREHOUSE_SCHEMAS["fact_view"])
        return additive_upsert(nothing, self._deltas(after, as_of), key=FACT_KEYS[self.fact_key])

    def _deltas(self, after: int, as_of: int | None, part: str = "fact_view/delta") -> DataFrame:
        last = self.last_batch() if as_of is None else min(as_of, self.last_batch())
        rows = self._read(part, _with_batch(BATCH_SCHEMAS[part]))
        return rows.filter((F.col("batch_id") > after) & (F.col("batch_id") <= last))

    def _reloaded(self, as_of: int | None = None) -> DataFrame:
        return self._deltas(SEED_BATCH, as_of, "fact_view/reloaded")

    def reloaded_facts(self) -> DataFrame:
        """The fact rows first refused and loaded later, one per batch and grain."""
        return self._reloaded().drop("batch_id")

    def _recovered(self, as_of: int | None = None) -> DataFrame:
        return self._deltas(SEED_BATCH, as_of, "recovered")

    def _recovered_facts(self, as_of: int | None = None) -> DataFrame:
        accepted = self._recovered(as_of).filter(F.size("reasons") == 0)
        typed = accepted.withColumns({c: F.col(c).cast("int") for c in ("product_id", "store_id")})
        counted = typed.groupBy("batch_id", *GRAIN).agg(F.sum("total_view").alias("total_view"))
        return counted.select(self._fact_id().alias("id"), *GRAIN, "total_view", "batch_id")

    def recovered_facts(self) -> DataFrame:
        """What recovered messages add to the fact table, one row per key."""
        nothing = self.spark.createDataFrame([], WAREHOUSE_SCHEMAS["fact_view"])
        return additive_upsert(nothing, self._recovered_facts(), key=FACT_KEYS[self.fact_key])

    def offsets(self) -> DataFrame:
        """Offsets log in checkpoint-table form: batch_id, topic, topic_partition, end_offset, committed."""
        rows = self._read("stream_offsets", _with_batch(OFFSETS_SCHEMA))
        committed = F.col("batch_id") <= self.last_batch()
        return rows.select("batch_id", "topic", "topic_partition", "end_offset", committed.alias("committed"))

    # ------------------------------------------------------------ writing

    def _write_batches(self, table: str, rows: DataFrame) -> None:
        """Write rows that carry ``batch_id`` into their batch partitions.

        Dynamic partition overwrite replaces exactly the partitions of the
        batches present, so a replay rewrites its own output and leaves every
        other batch alone; many batches load in one job.
        """
        schema = BATCH_SCHEMAS.get(table)
        cols = [F.col(f.name).cast(f.dataType) for f in schema.fields] if schema is not None else [
            F.col(c) for c in rows.columns if c != "batch_id"
        ]
        (
            rows.select(*cols, F.col("batch_id").cast("long"))
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("batch_id")
            .parquet(self.path(table))
        )

    def empty_batches(self, batch_ids: Sequence[int]) -> None:
        """Empty what earlier attempts at these batches wrote, before they load again.

        Dynamic overwrite leaves a partition alone when the new output has no
        rows for it, so without this a replay could keep rows it no longer gives.
        """

        def empty(path: str, schema: T.StructType):
            return lambda: self.spark.createDataFrame([], schema).write.mode("overwrite").parquet(path)

        written = [
            empty(path, schema)
            for table, schema in BATCH_SCHEMAS.items()
            for b in batch_ids
            if fs.exists(self.spark, path := f"{self.path(table)}/batch_id={int(b)}")
        ]
        if written:
            run_together(*written)

    def _write_batch(self, table: str, rows: DataFrame, batch_id: int) -> None:
        self._write_batches(table, rows.withColumn("batch_id", F.lit(int(batch_id))))

    def load_dimension(self, table: str, rows: DataFrame) -> None:
        """Add the rows of a static dimension whose key is not stored yet.

        Loading the same rows again adds nothing; stored rows are never changed.
        """
        key = WAREHOUSE_KEYS[table]
        schema = WAREHOUSE_SCHEMAS[table]
        typed = rows.select(*[F.col(f.name).cast(f.dataType) for f in schema.fields]).dropDuplicates([key])
        new = typed.join(self.read(table).select(key), key, "left_anti")
        new.write.mode("append").parquet(self.path(table))

    def insert_members(self, table: str, members: DataFrame, batch_id: int | None = None) -> None:
        """Store members (id, name) whose id is not held by an earlier batch.

        ``members`` carries ``batch_id``, or all belong to ``batch_id``.
        Only batches before the first one loaded are compared, so a replayed
        batch writes the same members again instead of losing them.  A new
        id goes to the first batch that has it; two new names with one id:
        the first in byte order is kept.
        """
        id_col, name_col = MEMBER_COLUMNS[table]
        if batch_id is not None:
            members = members.withColumn("batch_id", F.lit(int(batch_id)))
        first = members.agg(F.min("batch_id")).first()[0]
        if first is None:
            return
        earlier = self.members_before(table, first).select(id_col)
        cand = members.select("batch_id", F.col(id_col).cast("int").alias(id_col), name_col).join(
            earlier, id_col, "left_anti"
        )
        firsts = cand.groupBy(id_col).agg(F.min("batch_id").alias("batch_id"))
        new = cand.join(firsts, [id_col, "batch_id"], "inner").groupBy("batch_id", id_col).agg(
            F.min(name_col).alias(name_col)
        )
        self._write_batches(table, new)

    def seed_members(self, table: str, members: DataFrame) -> None:
        """Store members found in an existing warehouse (written as batch -1)."""
        self._write_batch(table, members, SEED_BATCH)

    def seed_facts(self, facts: DataFrame, covers: int = SEED_BATCH) -> None:
        """Store an existing fact table as a snapshot that holds all batches up to ``covers``."""
        cols = [F.col(f.name).cast(f.dataType) for f in WAREHOUSE_SCHEMAS["fact_view"].fields]
        self._write_snapshot(facts.select(*cols), int(covers), {})

    def _batched(self, rows: DataFrame, batch_id: int | None) -> DataFrame:
        return rows if batch_id is None else rows.withColumn("batch_id", F.lit(int(batch_id)))

    def append_quarantine(self, rows: DataFrame, batch_id: int | None = None) -> None:
        """Store invalid events of one batch (or of the batches named in ``batch_id``)."""
        self._write_batches("invalid_table", self._batched(rows, batch_id))

    def append_rejected(self, rows: DataFrame, batch_id: int | None = None) -> None:
        self._write_batches("rejected_facts", self._batched(rows, batch_id))

    def write_fact_delta(self, facts: DataFrame, batch_id: int | None = None) -> None:
        self._write_batches("fact_view/delta", self._batched(facts, batch_id))

    def reload_rejected(self) -> None:
        """Load the facts that were refused only because the calendar lacked their hour and that it holds now.

        A reloaded fact counts as one of its own batch.  Its row in the batch's
        ``reloaded`` partition both adds it to the facts and takes it off the
        rejected ones, so no stop can leave it in both tables or in neither.
        Every run writes all such facts of a batch again: a second one adds
        nothing, and one that was cut short is completed.
        """
        rejected = self._read("rejected_facts", _with_batch(WAREHOUSE_SCHEMAS["rejected_facts"]))
        hours = self.read("dim_date").select("date_id")
        known = (
            rejected.filter((F.col("reasons") == _only_hour_unknown()) & (F.col("batch_id") <= self.last_batch()))
            .join(hours, "date_id", "left_semi")
            .withColumns({c: F.col(c).cast("int") for c in ("product_id", "store_id")})
        )
        self._write_batches("fact_view/reloaded", known.withColumn("id", self._fact_id()))

    def _fact_id(self) -> Column:
        return grain_fact_id(GRAIN) if self.fact_key == "grain" else legacy_id_column()

    def quarantined(self) -> DataFrame:
        """Everything that committed batches quarantined, recovered since or not, with its ``batch_id``."""
        return self._deltas(SEED_BATCH, None, "invalid_table")

    def add_members(self, table: str, members: DataFrame) -> None:
        """Store members (id, name) that no batch has stored, for facts that are loaded outside their batch."""
        id_col, name_col = MEMBER_COLUMNS[table]
        new = members.select(F.col(id_col).cast("int").alias(id_col), name_col).join(self.read(table).select(id_col), id_col, "left_anti")
        new.groupBy(id_col).agg(F.min(name_col).alias(name_col)).write.mode("append").parquet(f"{self.path(table)}/batch_id={SEED_BATCH}")

    def store_recovered(self, messages: DataFrame) -> None:
        """Move quarantined messages to the facts, or to the rejected facts if they have ``reasons``.

        A message still counts as one of its own batch.  Its row in the batch's
        ``recovered`` partition takes it off the quarantine and adds its views
        at once, so no stop can leave it in both tables or in neither.
        ``messages`` holds all that can be recovered from a batch, so a second
        run adds nothing and completes one that was cut short.
        """
        self._write_batches("recovered", messages)

    def record_offsets(self, offsets: DataFrame, batch_id: int | None = None) -> None:
        """Record the end offset per partition read by each batch (topic, topic_partition, end_offset)."""
        rows = self._batched(offsets, batch_id).select(
            "topic", "topic_partition", F.col("end_offset").cast("long"), F.lit(True).alias("committed"), "batch_id"
        )
        (
            rows.write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("batch_id")
            .parquet(self.path("stream_offsets"))
        )

    def import_offsets(self, checkpoint: DataFrame) -> None:
        """Adopt an offsets log in checkpoint-table form (batch_id, topic, topic_partition, end_offset, committed)."""
        self.record_offsets(checkpoint.select("batch_id", "topic", "topic_partition", "end_offset"))
        last = checkpoint.filter(F.col("committed")).agg(F.max("batch_id")).first()[0]
        if last is not None:
            self.commit_batch(last)

    def commit_batch(self, batch_id: int) -> None:
        """Mark this batch and all before it as fully written; readers ignore later ones.

        The older of two marks is replaced, so one of them is whole at any time.
        """
        marks = self._marks()
        if int(batch_id) > max(marks.values()):
            fs.write_text(self.spark, f"{self.path('_last_batch')}/{min(marks, key=marks.get)}", f"{int(batch_id)}.")

    def first_batch_of(self, query_name: str) -> int:
        """The batch id that micro-batch 0 of a streaming query has in this warehouse.

        It follows the batches committed before the query first started, and is
        kept beside the query's checkpoint so that restarts number alike.
        """
        note = f"{self.checkpoint(query_name)}-first-batch"
        kept = fs.read_text(self.spark, note)
        if kept is None:
            kept = str(self.last_batch() + 1)
            fs.write_text(self.spark, note, kept)
        return int(kept)

    # ------------------------------------------------------------ compaction

    def compact(self) -> int | None:
        """Fold committed deltas into a new snapshot; returns the batch it covers.

        The snapshot goes to a new ``covers=<b>`` folder and is written only
        when it does not exist, so compacting again changes nothing.  Days
        without new facts are neither read nor written.
        """
        newest = self._snapshot()
        covers, places = newest or (SEED_BATCH, {})
        last = max(self.last_batch(), covers)
        if last == SEED_BATCH and newest is None:
            return None
        if newest is None or last > covers:
            changed = [r[0] for r in self._deltas(covers, None).select(_day()).distinct().collect()]  # a number a day
            self._write_snapshot(self._stored_facts(None, days=changed), last, places)
        return last

    def row_counts(self, tables: Sequence[str] = TABLES) -> dict[str, int]:
        return {t: self.read(t).count() for t in tables}

"""The ledger: every table of the load job, derived in one batch.

Given the feed's tables, the ledger plans the load attempts from per-file
facts, stages the snapshots of the successful loads, and derives the snapshot
diff, the correction pairs, the history, the current table, the audit rows and
the quality results for all loads at once.  The result equals applying the
loads one after another (the daily job in ``tidemark.plans.load_job`` does
that), because after each load the current state is exactly its snapshot.

Intermediate tables are written as Parquet under the session's shared
checkpoint folder, which cuts their lineage and lets later reports prune
columns and push filters into the scan.
"""

from __future__ import annotations

import threading

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.operators.changes import (APPEARED, VANISHED, change_rows, correction_pairs,
                                        history_from_changes, mark_pairs, open_versions, presence_delta)
from tidemark.operators.files import file_facts
from tidemark.operators.normalize import declared_only, normalize_rows, stage_rows
from tidemark.operators.quality import read_rules
from tidemark.plans.runs import (QUALITY_SCHEMA, SUCCESS, LoadPlan, collect_file_facts, plan_loads,
                                 quality_rows)
from tidemark.session import new_work_folder
from tidemark.sources.feed import Feed, alias_map, collect_control, landed_files
from tidemark.spec import FeedSpec, MOVEMENTS

LOADS_SCHEMA = T.StructType([
    T.StructField("seq", T.IntegerType(), False),
    T.StructField("load_id", T.IntegerType(), False),
    T.StructField("file_name", T.StringType(), False),
    T.StructField("snapshot_date", T.DateType(), True),
])

AUDIT_SCHEMA = T.StructType([
    T.StructField("load_id", T.IntegerType(), False),
    T.StructField("file_name", T.StringType(), False),
    T.StructField("snapshot_date", T.DateType(), True),
    T.StructField("status", T.StringType(), False),
    T.StructField("rows_read", T.LongType(), True),
    T.StructField("rows_inserted", T.LongType(), True),
    T.StructField("rows_updated", T.LongType(), True),
    T.StructField("rows_deleted", T.LongType(), True),
    T.StructField("rows_unchanged", T.LongType(), True),
    T.StructField("failed_checks", T.ArrayType(T.StringType(), False), False),
])


def materialize(df: DataFrame, path: str, partition_by: str | None = None) -> DataFrame:
    """Write ``df`` as Parquet and read it back: a lineage cut that later
    scans can prune."""
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(partition_by)
    writer.parquet(path)
    # Read with the known schema, so an empty table reads back empty.
    return df.sparkSession.read.schema(df.schema).parquet(path).select(*df.columns)


class Ledger:
    """All load-job tables of one feed, built lazily and materialised once."""

    def __init__(self, feed: Feed, spec: FeedSpec = MOVEMENTS, planner=plan_loads):
        """``planner`` decides from the files' facts which ones are loaded, and in which order."""
        self.feed = feed
        self.spec = spec
        self.spark: SparkSession = feed.spark
        self.aliases = alias_map(feed.aliases)
        self.rules = read_rules(feed.rules)
        self.landing = landed_files(feed)
        self._folder = new_work_folder(self.spark, "ledger")
        self.facts = materialize(file_facts(feed.movements, self.landing, self.aliases, self.rules, spec),
                                 f"{self._folder}/file_facts")
        self.files = collect_file_facts(self.landing, self.facts, self.rules)
        self.plan: LoadPlan = planner(self.files, self.rules, spec)
        self._cache: dict[str, DataFrame] = {}
        self._lock = threading.RLock()

    # -- small tables from the plan -------------------------------------
    @property
    def success_count(self) -> int:
        return len(self.plan.successes)

    def loads(self) -> DataFrame:
        """seq, load_id, file_name, snapshot_date of each successful load."""
        rows = [(i + 1, a.load_id, a.file.file_name, a.file.snapshot_date) for i, a in enumerate(self.plan.successes)]
        return self.spark.createDataFrame(rows, LOADS_SCHEMA)

    def quality(self) -> DataFrame:
        """Quality results of every attempt that reached validation."""
        return self.spark.createDataFrame(quality_rows(self.plan.attempts), QUALITY_SCHEMA)

    # -- materialised tables ---------------------------------------------
    def _get(self, name: str, build, partition_by: str | None = None) -> DataFrame:
        with self._lock:
            if name not in self._cache:
                self._cache[name] = materialize(build(), f"{self._folder}/{name}", partition_by)
            return self._cache[name]

    def staged(self) -> DataFrame:
        """Normalised rows of every successful load's snapshot: seq, the data
        columns, copy_no and row_hash."""
        def build():
            loads = self.loads().select("file_name", "seq")
            raw = self.feed.movements.join(loads, "file_name")
            raw = declared_only(raw, self.landing, self.spec)
            norm = normalize_rows(raw, self.aliases, self.spec, keep=("seq",))
            return stage_rows(norm, by=("seq",), spec=self.spec)
        return self._get("staged", build)

    def delta(self) -> DataFrame:
        """Appeared and vanished rows of every load, with their correction
        partner: seq, load_id, snapshot_date, side, row_hash, data columns,
        partner_hash, paired."""
        def build():
            loads = self.loads().select("seq", "load_id", "snapshot_date")
            delta = presence_delta(self.staged(), last_seq=self.success_count, spec=self.spec)
            delta = delta.join(loads, "seq")
            pairs = correction_pairs(delta, self.spec)
            return mark_pairs(delta, pairs)
        return self._get("delta", build)

    def history(self) -> DataFrame:
        """The history table (with the internal ``seq`` of its load)."""
        def build():
            return history_from_changes(change_rows(self.delta(), self.spec), self.spec, keep_seq=True)
        return self._get("history", build)

    def history_table(self) -> DataFrame:
        return self.history().drop("seq")

    def current(self) -> DataFrame:
        """The current table: the open non-DELETE versions."""
        return open_versions(self.history(), self.spec)

    def counts(self) -> DataFrame:
        """Per successful load: load_id, seq, snapshot_date, rows_read,
        appeared, vanished, pairs and the audit counts."""
        def build():
            side = F.col("side")
            per = self.delta().groupBy("seq").agg(
                F.count_if(side == APPEARED).alias("appeared"),
                F.count_if(side == VANISHED).alias("vanished"),
                F.count_if((side == APPEARED) & F.col("paired")).alias("pairs"))
            reads = self.facts.select("file_name", F.col("rows").alias("rows_read"))
            out = (self.loads().join(reads, "file_name", "left").join(per, "seq", "left")
                   .na.fill(0, ["appeared", "vanished", "pairs"]))
            return out.select(
                "seq", "load_id", "snapshot_date", F.col("rows_read").cast("long"),
                F.col("appeared").cast("long"), F.col("vanished").cast("long"), F.col("pairs").cast("long"),
                (F.col("appeared") - F.col("pairs")).cast("long").alias("rows_inserted"),
                F.col("pairs").cast("long").alias("rows_updated"),
                (F.col("vanished") - F.col("pairs")).cast("long").alias("rows_deleted"),
                (F.col("rows_read") - F.col("appeared")).cast("long").alias("rows_unchanged"))
        return self._get("counts", build)

    def audit(self) -> DataFrame:
        """One row per load attempt, as the load job records it."""
        counts = {r["load_id"]: r for r in collect_control(self.counts())}
        rows = []
        for a in self.plan.attempts:
            c = counts.get(a.load_id) if a.status == SUCCESS else None
            rows.append((a.load_id, a.file.file_name, a.file.snapshot_date, a.status,
                         c["rows_read"] if c else None, c["rows_inserted"] if c else None,
                         c["rows_updated"] if c else None, c["rows_deleted"] if c else None,
                         c["rows_unchanged"] if c else None,
                         [] if a.status == SUCCESS else list(a.failed_checks)))
        return self.spark.createDataFrame(rows, AUDIT_SCHEMA)

"""The published tables of a feed folder, which all reports read.

``published_for`` runs the daily load job for what landed since the last time, in
this session or an earlier one, and returns a reader of its tables.  They lie in
the folder that ``spark.tidemark.warehouse`` names, or else under the session's
``spark.checkpoint.dir``, and are picked through the job's audit.

``delivered_for`` stops before the loads: what is known about the files needs each of them read once, and no table.

Tables belong to the state of the feed that they were loaded from.  New files are
added to them.  If a quality rule, an alias or a file that was loaded before has
changed since, a new set of tables is loaded from the start.  A new set is known to other sessions once it is complete,
so sessions that start at the same time load sets of their own.  Later files must be added by one session at a time.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import json
import threading
import uuid
from functools import cached_property, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.operators.analytics import flow_reports
from tidemark.operators.changes import change_rows, history_from_changes
from tidemark.plans.ledger import LOADS_SCHEMA
from tidemark.plans.load_job import (AUDIT_EVENT_SCHEMA, REPORTED, LoadJob, LoadPolicy, Warehouse, current_schema,
                                     delta_schema)
from tidemark.plans.runs import QUALITY_SCHEMA, RUNNING, SUCCESS, LoadPlan, plan_loads
from tidemark.session import shared_folder
from tidemark.sources.feed import (ALIASES_TABLE, LANDING_TABLE, MOVEMENTS_TABLE, RULES_TABLE, Feed, collect_control,
                                   control_table, read_feed, read_if_there)
from tidemark.spec import FeedSpec, MOVEMENTS

#: Changes with the layout or meaning of the published tables.
LAYOUT = 2

FEEDS_SCHEMA = T.StructType([
    T.StructField("tables", T.StringType(), False),
    T.StructField("recorded_at", T.TimestampNTZType(), False),
    T.StructField("files", T.ArrayType(T.StringType(), False), False),
    T.StructField("landed", T.ArrayType(T.StringType(), False), False),
])
COUNTS_SCHEMA = T.StructType([*LOADS_SCHEMA[:2], LOADS_SCHEMA["snapshot_date"], *[
    T.StructField(c, T.LongType()) for c in ("rows_read", "appeared", "vanished", "pairs", "rows_inserted",
                                             "rows_updated", "rows_deleted", "rows_unchanged")]])


class Delivered:
    """What is known about a feed's files from reading each of them once, whether or not they were loaded."""

    def __init__(self, job: LoadJob):
        self.feed, self.spec, self.spark = job.feed, job.spec, job.spark
        self.warehouse, self.rules, self.aliases = job.wh, job.rules, job.aliases
        self.landing, self.facts, self.files = job.landing, job.facts, job.files

    @cached_property
    def plan(self) -> LoadPlan:
        """Which files each run had to attempt, from the stored facts about them."""
        return plan_loads(self.files, self.rules, self.spec)


class Published(Delivered):
    """Reader of the tables that the load job published, in the shape that the reports take.

    Attempts cut off while they ran don't count: the others are numbered 1, 2, ... without them."""

    def __init__(self, job: LoadJob):
        super().__init__(job)
        self.attempts = [e for e in self.warehouse.attempts() if e["status"] != RUNNING]
        self.number = {e["attempt"]: i for i, e in enumerate(self.attempts, start=1)}
        self.successes = [e for e in self.attempts if e["status"] == SUCCESS]
        self._views: dict[str, DataFrame] = {}
        self._lock = threading.RLock()

    @property
    def success_count(self) -> int:
        return len(self.successes)

    @property
    def first_load_id(self) -> int:
        return self.number[self.successes[0]["attempt"]] if self.successes else -1

    # -- small tables from the audit ---------------------------------------
    def loads(self) -> DataFrame:
        """seq, load_id, file_name, snapshot_date of each successful load."""
        rows = [(seq, self.number[e["attempt"]], e["file_name"], e["snapshot_date"])
                for seq, e in enumerate(self.successes, start=1)]
        return control_table(self.spark, rows, LOADS_SCHEMA)

    def audit(self, columns: tuple[str, ...] = REPORTED) -> DataFrame:
        """One row per finished attempt. ``columns`` begins with ``load_id``."""
        rows = [(self.number[e["attempt"]], *(e[c] for c in columns[1:])) for e in self.attempts]
        return control_table(self.spark, rows, T.StructType([AUDIT_EVENT_SCHEMA[c] for c in columns]))

    def quality(self) -> DataFrame:
        rows = [(self.number[e["attempt"]], *r) for e in self.attempts for r in e["results"]]
        return control_table(self.spark, rows, QUALITY_SCHEMA)

    def counts(self) -> DataFrame:
        """Per successful load: what it read, and what appeared, vanished and was paired."""
        rows = [(seq, self.number[e["attempt"]], e["snapshot_date"], e["rows_read"], e["rows_inserted"] + e["rows_updated"],
                 e["rows_deleted"] + e["rows_updated"], e["rows_updated"], e["rows_inserted"], e["rows_updated"],
                 e["rows_deleted"], e["rows_unchanged"]) for seq, e in enumerate(self.successes, start=1)]
        return control_table(self.spark, rows, COUNTS_SCHEMA)

    # -- tables of rows ------------------------------------------------------
    def _of_loads(self, table: str, schema: T.StructType) -> DataFrame:
        """A published table's rows with their load's seq, load_id and snapshot_date."""
        names = [e["attempt"] for e in self.successes]
        keys = T.StructType([*LOADS_SCHEMA[:2], LOADS_SCHEMA["snapshot_date"], T.StructField("attempt", T.StringType())])
        loads = control_table(self.spark, [(seq, self.number[e["attempt"]], e["snapshot_date"], e["attempt"])
                                           for seq, e in enumerate(self.successes, start=1)], keys)
        path = f"{self.warehouse.root}/{table}"
        rows = read_if_there(self.spark, path, T.StructType([*schema, keys["attempt"]]))
        if rows is None:
            rows = control_table(self.spark, [], T.StructType([*schema, keys["attempt"]]))
        return rows.where(F.col("attempt").isin(names)).join(F.broadcast(loads), "attempt").drop("attempt")

    def delta(self) -> DataFrame:
        """Appeared and vanished rows of every load, with their correction partner."""
        return self._of_loads("changes", delta_schema(self.spec)).withColumn("paired", F.col("partner_hash").isNotNull())

    def staged(self) -> DataFrame:
        """The state after every successful load, which is its snapshot."""
        return self._of_loads("current", T.StructType([f for f in current_schema(self.spec) if f.name != "valid_from"]))

    def current(self) -> DataFrame:
        return self.warehouse.current()

    def _folders(self, name: str) -> dict[str, str]:
        """Where views of this name are stored, by the last load that each covers."""
        log = read_if_there(self.spark, f"{self.warehouse.root}/views", VIEWS_SCHEMA)
        return {} if log is None else {r["last_attempt"]: r["folder"] for r in collect_control(log.where(F.col("name") == name))}

    def _store(self, df: DataFrame, name: str, attempts: list[str]) -> str:
        """Write a view into a folder of its own, which counts from when the log names it."""
        folder = f"{self.warehouse.root}/view/{name}-{uuid.uuid4().hex[:12]}"
        df.write.parquet(folder)
        (control_table(self.spark, [(name, a, folder) for a in attempts], VIEWS_SCHEMA).coalesce(1)
         .write.mode("append").parquet(f"{self.warehouse.root}/views"))
        return folder

    def view(self, name: str, build) -> DataFrame:
        """A table derived from all loads so far. It is stored beside them, once for each last load."""
        with self._lock:
            if name not in self._views:
                last = self.successes[-1]["attempt"] if self.successes else "none"
                df = build()
                folder = self._folders(name).get(last) or self._store(df, name, [last])
                self._views[name] = self.spark.read.schema(df.schema).parquet(folder)
            return self._views[name]

    def history(self) -> DataFrame:
        """The history table, with the internal ``seq`` of its load."""
        return self.view("history", lambda: history_from_changes(change_rows(self.delta(), self.spec), self.spec, keep_seq=True))

    def reports(self) -> DataFrame:
        """The flow reports of every successful load. Only loads without one are reported on, from their current tables."""
        stored = self._folders("reports")
        new = [seq for seq, e in enumerate(self.successes, start=1) if e["attempt"] not in stored]
        attempts = control_table(self.spark, [(seq, e["attempt"]) for seq, e in enumerate(self.successes, start=1)],
                                 T.StructType([LOADS_SCHEMA["seq"], T.StructField("attempt", T.StringType())]))
        found = flow_reports(self.staged().where(F.col("seq").isin(new)), self.spec).join(F.broadcast(attempts), "seq").drop("seq")
        if new:
            names = [self.successes[seq - 1]["attempt"] for seq in new]
            stored |= dict.fromkeys(names, self._store(found, "reports", names))
        loads = self.loads().join(attempts, "seq").select("attempt", "load_id", "snapshot_date")
        rows = self.spark.read.schema(found.schema).parquet(*set(stored.values())) if stored else found
        return rows.join(F.broadcast(loads), "attempt").select(
            "load_id", "snapshot_date", *[c for c in found.columns if c != "attempt"])

    def history_table(self) -> DataFrame:
        return self.history().drop("seq")


VIEWS_SCHEMA = T.StructType([T.StructField(c, T.StringType(), False) for c in ("name", "last_attempt", "folder")])


def published_root(spark: SparkSession) -> str:
    """Where published tables outlive a session, if the cluster names a shared folder."""
    named = spark.conf.get("spark.tidemark.warehouse", None) or spark.conf.get("spark.checkpoint.dir", None)
    return f"{(named or shared_folder(spark)).rstrip('/')}/tidemark-published"


def _feed_state(feed: Feed, folder: str) -> tuple[list[str], list[str], list[dict]]:
    """The stored files of the deliveries with size and time, the rules and aliases, and the landing log, in one job."""
    files = (feed.spark.read.format("binaryFile").option("recursiveFileLookup", "true")
             .load(f"{folder}/{MOVEMENTS_TABLE}.parquet").select(F.to_json(F.struct("path", "length", "modificationTime"))))
    parts = {MOVEMENTS_TABLE: files} | {name: df.select(F.to_json(F.struct("*"))) for name, df in (
        (RULES_TABLE, feed.rules), (ALIASES_TABLE, feed.aliases), (LANDING_TABLE, feed.landing))}
    rows = collect_control(reduce(DataFrame.union, [df.toDF("row").withColumn("of", F.lit(name)) for name, df in parts.items()]))
    of = lambda *names: sorted(r["row"] for r in rows if r["of"] in names)
    return of(MOVEMENTS_TABLE), of(RULES_TABLE, ALIASES_TABLE), [json.loads(x) for x in of(LANDING_TABLE)]


def _landed(log: list[dict], until: str) -> list[str]:
    """What the log said up to a time: files taken away later were still there."""
    return sorted(json.dumps(x | {"removed_at": x["removed_at"] if x.get("removed_at", "9") <= until else None}, sort_keys=True)
                  for x in log if x["landed_at"] <= until)


class _Tables:
    """A set of tables for one state of a feed.  Its files are read when it is opened, and loaded when it is asked for."""

    def __init__(self, feed: Feed, root: str, files: list[str], log: list[dict], spec: FeedSpec, policy: LoadPolicy):
        known = read_if_there(feed.spark, f"{root}/feeds", FEEDS_SCHEMA)
        last = max(collect_control(known), key=lambda r: r["recorded_at"], default=None) if known else None
        until = max((json.loads(x)["landed_at"] for x in last["landed"]), default="") if last else ""
        same = last and set(last["files"]) <= set(files) and last["landed"] == _landed(log, until)
        self.root, self.name, self.files = root, last["tables"] if same else uuid.uuid4().hex[:12], files
        self.landed = _landed(log, max((x["landed_at"] for x in log), default=""))
        self.recorded = same and last["landed"] == self.landed and last["files"] == files
        self.job = LoadJob(feed, Warehouse(feed.spark, f"{root}/{self.name}", spec), spec, policy=policy)

    @cached_property
    def published(self) -> Published:
        self.job.run_all()
        if not self.recorded:
            (control_table(self.job.spark, [(self.name, dt.datetime.now(), self.files, self.landed)], FEEDS_SCHEMA).coalesce(1)
             .write.mode("append").parquet(f"{self.root}/feeds"))
        return Published(self.job)


_OPEN: dict[str, _Tables] = {}
_OPEN_LOCK = threading.RLock()


def _tables_for(spark: SparkSession, folder: str, spec: FeedSpec, policy: LoadPolicy) -> _Tables:
    folder = folder.rstrip("/")
    feed = read_feed(spark, folder)
    files, rules, log = _feed_state(feed, folder)
    key = hashlib.sha256(json.dumps([LAYOUT, folder, rules, repr(spec), repr(policy)]).encode()).hexdigest()[:16]
    state = hashlib.sha256(json.dumps([spark.sparkContext.applicationId, key, files, log]).encode()).hexdigest()
    with _OPEN_LOCK:
        if state not in _OPEN:
            _OPEN[state] = _Tables(feed, f"{published_root(spark)}/{key}", files, log, spec, policy)
        return _OPEN[state]


def delivered_for(spark: SparkSession, folder: str, spec: FeedSpec = MOVEMENTS,
                  policy: LoadPolicy = LoadPolicy()) -> Delivered:
    """The facts about all files of the feed under ``folder``, after reading those not seen before.  Nothing is loaded."""
    return Delivered(_tables_for(spark, folder, spec, policy).job)


def published_for(spark: SparkSession, folder: str, spec: FeedSpec = MOVEMENTS,
                  policy: LoadPolicy = LoadPolicy()) -> Published:
    """The published tables of the feed under ``folder``, after loading what they lack.  Each policy has its own."""
    tables = _tables_for(spark, folder, spec, policy)
    with _OPEN_LOCK:
        return tables.published

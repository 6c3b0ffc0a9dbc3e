"""The daily load job, applying one file at a time to published tables.

Layout of a warehouse folder (all Parquet, all append-only):

``audit/``       one event per status change of an attempt (RUNNING, then
                 SUCCESS or FAILED with counts, failed checks, quality results
                 and alerts)
``files/``       facts about each delivered file, so that it is read once
``current/``     a complete current table per load, bucketed by ``row_hash``
``changes/``     the rows that appeared and vanished with each load
``quarantine/``  rows that a load set aside, with their reasons
``runs/``        one row per finished run, so a restarted job resumes

The last four are partitioned by ``attempt``, a folder name of its own for every
attempt.  The SUCCESS event is written last and names it.  Readers use only
attempts with a SUCCESS event, so one cut off midway leaves no visible trace,
a load never overwrites the current version it reads, and two jobs that race
can't spoil each other's files.
"""

from __future__ import annotations

import datetime as dt
import uuid
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.operators.changes import (APPEARED, VANISHED, change_rows, correction_pairs, history_from_changes,
                                        mark_pairs)
from tidemark.operators.files import file_facts
from tidemark.operators.gate import load_violations, row_quarantine
from tidemark.operators.normalize import normalize_rows, stage_rows
from tidemark.operators.quality import breaks_error_rule, read_rules
from tidemark.plans.runs import (ALERT_TYPE, FAILED, MASS_DELETION, QUALITY_SCHEMA, RUNNING, SUCCESS, Attempt,
                                 collect_file_facts, drift_alerts, plan_loads, quality_rows)
from tidemark.sources.buckets import read_bucketed, write_bucketed
from tidemark.sources.feed import Feed, alias_map, collect_control, control_table, landed_files, read_if_there
from tidemark.spec import FeedSpec, MOVEMENTS

RESULT_TYPE = T.StructType([f for f in QUALITY_SCHEMA if f.name != "load_id"])

AUDIT_EVENT_SCHEMA = T.StructType([
    T.StructField("load_id", T.IntegerType(), False),
    T.StructField("event_no", T.IntegerType(), False),
    T.StructField("attempt", T.StringType(), False),
    T.StructField("snapshot_date", T.DateType(), True),
    T.StructField("file_name", T.StringType(), False),
    T.StructField("file_checksum", T.StringType(), False),
    T.StructField("started_at", T.TimestampNTZType(), False),
    T.StructField("finished_at", T.TimestampNTZType(), True),
    T.StructField("status", T.StringType(), False),
    T.StructField("rows_read", T.LongType(), True),
    T.StructField("rows_quarantined", T.LongType(), True),
    T.StructField("rows_inserted", T.LongType(), True),
    T.StructField("rows_updated", T.LongType(), True),
    T.StructField("rows_deleted", T.LongType(), True),
    T.StructField("rows_unchanged", T.LongType(), True),
    T.StructField("deleted_pct", T.DoubleType(), True),
    T.StructField("failed_checks", T.ArrayType(T.StringType(), False), False),
    T.StructField("error_message", T.StringType(), True),
    T.StructField("results", T.ArrayType(RESULT_TYPE, False), False),
    T.StructField("alerts", T.ArrayType(ALERT_TYPE, False), False),
    T.StructField("buckets", T.IntegerType(), True),
    T.StructField("run_at", T.TimestampType(), True),
])

RUNS_SCHEMA = T.StructType([T.StructField("run_at", T.TimestampType(), False)])


LOAD_KEYS = T.StructType([T.StructField("attempt", T.StringType()), T.StructField("load_id", T.IntegerType()),
                         T.StructField("snapshot_date", T.DateType())])
STAMPS = T.StructType([T.StructField("file_name", T.StringType()), T.StructField("stamp", T.StringType())])


class Interrupted(RuntimeError):
    """Raised by a stop hook to simulate a job killed at a given point."""


class Refused(Exception):
    """A load that the job itself must not publish, with the checks that it fails."""

    def __init__(self, checks: list[str], counts: dict | None = None):
        super().__init__("failed checks: " + ", ".join(checks))
        self.checks, self.counts = checks, counts or {}


@dataclass(frozen=True)
class LoadPolicy:
    """What the job does beyond its quality rules.

    ``set_aside`` moves rows that break an ERROR row rule to the quarantine table and loads the others; a file may
    then carry the date of the last load, so a corrected delivery can replace the one before it.  A load that would
    delete more than ``most_deleted_pct`` percent of the current rows is held back, as a half-delivered file looks
    like mass deletion.  A WARNING rule whose failure rate moves by ``drift_pct`` points or more raises an alert."""

    set_aside: bool = False
    most_deleted_pct: float | None = None
    drift_pct: float = 0.5


def _latest(events: list[Row]) -> list[Row]:
    """Each attempt's last event, by load_id.  Of two jobs' successes with one load_id, the first by name counts."""
    best: dict[int, Row] = {}
    rank = lambda e: (e["status"] != SUCCESS, -e["event_no"], e["attempt"])
    for e in events:
        if e["load_id"] not in best or rank(e) < rank(best[e["load_id"]]):
            best[e["load_id"]] = e
    return [best[i] for i in sorted(best)]


class Warehouse:
    """Reader and writer of the published tables under ``root``."""

    def __init__(self, spark: SparkSession, root: str, spec: FeedSpec = MOVEMENTS):
        self.spark = spark
        self.root = root.rstrip("/")
        self.spec = spec

    def _read(self, name: str, schema: T.StructType) -> DataFrame:
        published = read_if_there(self.spark, f"{self.root}/{name}", schema)
        return control_table(self.spark, [], schema) if published is None else published

    # -- audit -------------------------------------------------------------
    def audit_events(self) -> DataFrame:
        return self._read("audit", AUDIT_EVENT_SCHEMA)

    def attempts(self) -> list[Row]:
        """The latest event of every attempt, in load_id order."""
        return _latest(collect_control(self.audit_events()))

    def audit(self) -> DataFrame:
        return control_table(self.spark, self.attempts(), AUDIT_EVENT_SCHEMA).drop("event_no")

    def write_event(self, row: tuple) -> Row:
        (control_table(self.spark, [row], AUDIT_EVENT_SCHEMA).coalesce(1)
         .write.mode("append").parquet(f"{self.root}/audit"))
        return Row(*AUDIT_EVENT_SCHEMA.names)(*row)

    def successes(self) -> list[Row]:
        return [e for e in self.attempts() if e["status"] == SUCCESS]

    def finished_runs(self) -> set:
        return {r["run_at"] for r in collect_control(self._read("runs", RUNS_SCHEMA))}

    def mark_run(self, t: dt.datetime) -> None:
        control_table(self.spark, [(t,)], RUNS_SCHEMA).coalesce(1).write.mode("append").parquet(f"{self.root}/runs")

    # -- published tables ------------------------------------------------------
    def of_loads(self, table: str, schema: T.StructType, loads: list[Row]) -> DataFrame:
        """The rows that these loads published, each with its ``load_id`` and ``snapshot_date``."""
        names = [e["attempt"] for e in loads]
        parted = T.StructType([*schema, T.StructField("attempt", T.StringType())])
        ids = control_table(self.spark, [(e["attempt"], e["load_id"], e["snapshot_date"]) for e in loads], LOAD_KEYS)
        return (self._read(table, parted).where(F.col("attempt").isin(names)).join(F.broadcast(ids), "attempt")
                .drop("attempt"))

    def current_of(self, load: Row) -> DataFrame:
        """The current table that a load published.  Joins on ``row_hash`` leave it where it is."""
        columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in current_schema(self.spec))
        return read_bucketed(self.spark, f"{self.root}/current/attempt={load['attempt']}", columns, "row_hash",
                             load["buckets"])

    def current(self) -> DataFrame:
        """The current table of the latest successful load (empty before it)."""
        loads = self.successes()
        return self.current_of(loads[-1]) if loads else control_table(self.spark, [], current_schema(self.spec))

    def changes(self, loads: list[Row] | None = None) -> DataFrame:
        """Rows that appeared or vanished with each successful load, with ``partner_hash`` and ``paired``."""
        found = self.of_loads("changes", delta_schema(self.spec), self.successes() if loads is None else loads)
        return found.withColumn("paired", F.col("partner_hash").isNotNull())

    def history(self) -> DataFrame:
        """History of the successful loads: valid_to follows the next change of
        the same hash."""
        return history_from_changes(change_rows(self.changes().withColumn("seq", F.col("load_id")), self.spec), self.spec)

    def quality(self) -> DataFrame:
        """Quality results of finished attempts."""
        return (self.audit().where(F.col("status") != RUNNING)
                .select("load_id", F.inline("results")).select(*QUALITY_SCHEMA.names))

    def alerts(self) -> DataFrame:
        """What finished attempts warned of: held-back deliveries, and WARNING rules whose failure rate moved."""
        return self.audit().where(F.col("status") != RUNNING).select("load_id", "file_name", F.inline("alerts"))

    def quarantine(self) -> DataFrame:
        """Raw rows that successful loads set aside, with the rules that they break."""
        raw = [T.StructField(c, T._parse_datatype_string(self.spec.raw_type(c))) for c in ("file_name", *self.spec.required_columns)]
        schema = T.StructType([*raw, T.StructField("reasons", T.ArrayType(T.StringType()))])
        return self.of_loads("quarantine", schema, self.successes()).drop("snapshot_date")


def _data_fields(spec: FeedSpec) -> list[T.StructField]:
    return [T.StructField(c, T._parse_datatype_string(spec.column_type(c))) for c in spec.data_columns]


def current_schema(spec: FeedSpec) -> T.StructType:
    return T.StructType([T.StructField("row_hash", T.StringType()), *_data_fields(spec),
                         T.StructField("valid_from", T.DateType())])


def delta_schema(spec: FeedSpec) -> T.StructType:
    return T.StructType([T.StructField("side", T.StringType()), T.StructField("row_hash", T.StringType()),
                         *_data_fields(spec), T.StructField("partner_hash", T.StringType())])


class LoadJob:
    """Replays the landing log run by run against a warehouse folder.

    ``stop_at`` is a test hook: a function of (load_id, step) that may raise
    ``Interrupted`` to simulate the process being killed at that step.
    ``stamps`` names each file's state, such as its size and time, and is its landing time by default: a file is
    read again only when its stamp changes."""

    def __init__(self, feed: Feed, warehouse: Warehouse, spec: FeedSpec = MOVEMENTS, stop_at=None,
                 clock=None, policy: LoadPolicy = LoadPolicy(), stamps: dict[str, str] | None = None):
        self.feed = feed
        self.wh = warehouse
        self.spec = spec
        self.spark = feed.spark
        self.policy = policy
        self.aliases = alias_map(feed.aliases)
        self.rules = read_rules(feed.rules)
        self.landing = landed_files(feed)
        self.stop_at = stop_at or (lambda load_id, step: None)
        self.clock = clock or (lambda: dt.datetime.now())
        self.facts = self._file_facts(stamps)
        self.files = collect_file_facts(self.landing, self.facts, self.rules)
        self._events: list[Row] | None = None
        self._before: DataFrame | None = None  # the current table that this job wrote last

    def _file_facts(self, stamps: dict[str, str] | None) -> DataFrame:
        """Facts about all landed files.  Only those that the warehouse doesn't know are read."""
        if stamps is None:
            stamps = {r["file_name"]: str(r["landed_at"]) for r in collect_control(self.landing.select("file_name", "landed_at"))}
        now = control_table(self.spark, stamps.items(), STAMPS)
        path = f"{self.wh.root}/files"
        known = read_if_there(self.spark, path)
        seen = set() if known is None else {(r["file_name"], r["stamp"]) for r in collect_control(known.select("file_name", "stamp"))}
        new = [name for name, stamp in stamps.items() if (name, stamp) not in seen]
        if new or known is None:
            facts = file_facts(self.feed.movements.where(F.col("file_name").isin(new)), self.landing, self.aliases,
                               self.rules, self.spec, self.policy.set_aside)
            # A file without rows is known too.
            (now.where(F.col("file_name").isin(new)).join(facts, "file_name", "left").coalesce(1)
             .write.mode("append").parquet(path))
            known = self.spark.read.parquet(path)
        return known.join(F.broadcast(now), ["file_name", "stamp"]).drop("stamp").dropDuplicates(["file_name"])

    def run_all(self) -> None:
        """Every run of the landing log not yet finished, in time order."""
        done = self.wh.finished_runs()
        self._events = None
        for t in sorted({f.landed_at for f in self.files}):
            if t in done:
                continue
            self.run(t)
            self.wh.mark_run(t)

    def _attempts(self) -> list[Row]:
        """What earlier attempts came to.  Read once, as this job writes all that follows."""
        if self._events is None:
            self._events = collect_control(self.wh.audit_events())
        return _latest(self._events)

    def _record(self, row: tuple) -> None:
        self._events.append(self.wh.write_event(row))

    def run(self, t: dt.datetime) -> list[Attempt]:
        """One run at time ``t``: attempt the pending files in order and stop at
        the first failure.  A run that has failed an attempt already is over."""
        attempts = self._attempts()
        if any(e["status"] == FAILED and e["run_at"] == t for e in attempts):
            return []
        successes = [e for e in attempts if e["status"] == SUCCESS]
        loaded = {e["file_checksum"] for e in successes}
        last = max((e["snapshot_date"] for e in successes if e["snapshot_date"]), default=None)
        next_id = max((e["load_id"] for e in attempts), default=0) + 1
        plan = plan_loads(self.files, self.rules, self.spec, loaded=loaded, last_success=last,
                          first_load_id=next_id, run_times=[t], same_day=self.policy.set_aside)
        done = []
        for a in plan.attempts:
            done.append(self._attempt(a))
            if done[-1].status != SUCCESS:
                break
        return done

    def _event(self, a: Attempt, name: str, no: int, status: str, started: dt.datetime, counts=None,
               error: str | None = None, alerts=()) -> tuple:
        c = counts or {}
        finished = None if status == RUNNING else self.clock()
        checks = list(a.failed_checks) if status == FAILED else []
        results = [] if status == RUNNING else [Row(*RESULT_TYPE.names)(*r[1:]) for r in quality_rows([a])]
        return (a.load_id, no, name, a.file.snapshot_date, a.file.file_name, a.file.fingerprint, started, finished,
                status, c.get("read"), c.get("quarantined"), c.get("inserted"), c.get("updated"), c.get("deleted"),
                c.get("unchanged"), c.get("deleted_pct"), checks, (error or a.error_message) if status == FAILED else None,
                results, list(alerts), c.get("buckets"), a.run_at)

    def _attempt(self, a: Attempt) -> Attempt:
        started, name = self.clock(), f"{a.load_id:06d}-{uuid.uuid4().hex[:8]}"
        last = next((e for e in reversed(self._attempts()) if e["status"] == SUCCESS), None)
        self._record(self._event(a, name, 1, RUNNING, started))
        self.stop_at(a.load_id, "started")
        if a.status != SUCCESS:
            self._record(self._event(a, name, 2, FAILED, started))
            return a
        self._name = name
        try:
            counts = self._apply(a)
            self.stop_at(a.load_id, "applied")
            if not counts["balanced"]:
                raise RuntimeError(f"load {a.load_id} does not reconcile: {counts}")
        except Interrupted:
            raise
        except Refused as refused:
            a = replace(a, status=FAILED, failed_checks=tuple(refused.checks))
            held = refused.counts.get("deleted_pct")
            alerts = [(MASS_DELETION, None, held, self.policy.most_deleted_pct)] if MASS_DELETION in refused.checks else []
            self._record(self._event(a, name, 2, FAILED, started, {"deleted_pct": held}, alerts=alerts))
            return a
        except Exception as e:
            self._record(self._event(a, name, 2, FAILED, started, error=f"{type(e).__name__}: {e}"))
            raise
        alerts = drift_alerts(a.results, last["results"] if last else [], self.policy.drift_pct)
        self._record(self._event(a, name, 2, SUCCESS, started, counts, alerts=alerts))
        return a

    def _snapshot(self, a: Attempt) -> DataFrame:
        """The file's rows, normalised and with their identities, without those set aside, which are written apart."""
        # A file that reaches this point declares every column.
        raw = self.feed.movements.where(F.col("file_name") == a.file.file_name)
        # A delivery may lie in one or two stored files, so its rows are spread before the costly step.
        parts = max(int(self.spark.conf.get("spark.sql.shuffle.partitions")), self.spark.sparkContext.defaultParallelism)
        rows = normalize_rows(raw.repartition(parts), self.aliases, self.spec, keep=())
        if a.file.quarantined:
            (row_quarantine(raw, self.aliases, self.rules, self.spec)
             .write.parquet(f"{self.wh.root}/quarantine/attempt={self._name}"))
            rows = rows.where(~breaks_error_rule(self.rules))
        return stage_rows(rows, by=(), spec=self.spec)

    def _apply(self, a: Attempt) -> dict:
        """Write the load's current table and its changes, and test both before they are published."""
        spec, data = self.spec, list(self.spec.data_columns)
        last = next((e for e in reversed(self._attempts()) if e["status"] == SUCCESS), None)
        before = self._before
        if before is None and last:
            before = self.wh.current_of(last)
        buckets = last["buckets"] if last else int(self.spark.conf.get("spark.sql.shuffle.partitions"))
        day = F.lit(a.file.snapshot_date).cast("date")
        # The file is read and hashed once: all that follows reads the new current table. The old one and the new one
        # are bucketed alike, so that only the delivered rows and the changes ever move.
        rows = self._snapshot(a)
        if before is None:
            rows = rows.repartition(buckets, "row_hash").withColumn("_since", F.lit(None).cast("date"))
        else:
            rows = rows.join(before.select("row_hash", F.col("valid_from").alias("_since")).hint("merge"), "row_hash", "left")
        after = write_bucketed(rows.select("row_hash", *data, F.coalesce("_since", day).alias("valid_from")),
                               f"{self.wh.root}/current/attempt={self._name}", "row_hash", buckets)
        path, delta = f"{self.wh.root}/changes/attempt={self._name}", None
        if before is None:
            changes = after.select(F.lit(APPEARED).alias("side"), "row_hash", *data, F.lit(None).cast("string").alias("partner_hash"))
        else:
            delta = changed_rows(before, after, spec).persist()
            changes = mark_pairs(delta, correction_pairs(delta, spec)).select(*delta_schema(spec).names)
        changes.write.parquet(path)
        if delta is not None:
            delta.unpersist()
        self.stop_at(a.load_id, "changes_written")

        written = self.spark.read.schema(delta_schema(spec)).parquet(path)
        new, paired = F.col("side") == APPEARED, F.col("partner_hash").isNotNull()
        done = written.agg(F.count_if(new).alias("appeared"), F.count_if(~new).alias("vanished"),
                           F.count_if(new & paired).alias("updated")).first()
        held = after.count()
        there = last["rows_read"] - last["rows_quarantined"] if last else 0
        counts = {"read": a.file.rows, "quarantined": a.file.quarantined, "inserted": done["appeared"] - done["updated"],
                  "updated": done["updated"], "deleted": done["vanished"] - done["updated"],
                  "unchanged": held - done["appeared"], "buckets": buckets}
        counts["deleted_pct"] = 100 * counts["deleted"] / there if there else None
        violations = load_violations(written, a.file.snapshot_date, spec)
        if violations:
            raise Refused(violations)
        if self.policy.most_deleted_pct is not None and (counts["deleted_pct"] or 0) > self.policy.most_deleted_pct:
            raise Refused([MASS_DELETION], counts)
        counts["balanced"] = held == a.file.checked_rows and counts["unchanged"] == there - done["vanished"]
        self._before = after
        return counts


def changed_rows(before: DataFrame, after: DataFrame, spec: FeedSpec = MOVEMENTS) -> DataFrame:
    """Rows that only one of two states has: ``seq`` (always 1), ``side``, ``row_hash`` and the data columns."""
    data = list(spec.data_columns)
    old = before.select(F.col("row_hash").alias("_old"), *[F.col(c).alias(f"_{c}") for c in data])
    both = after.select("row_hash", *data).join(old.hint("merge"), F.col("row_hash") == F.col("_old"), "full_outer")
    gone = F.col("row_hash").isNull()
    return both.where(gone | F.col("_old").isNull()).select(
        F.lit(1).alias("seq"), F.when(gone, VANISHED).otherwise(APPEARED).alias("side"),
        F.coalesce("row_hash", "_old").alias("row_hash"),
        *[F.when(gone, F.col(f"_{c}")).otherwise(F.col(c)).alias(c) for c in data])


REPORTED = ("load_id", "file_name", "snapshot_date", "status", "rows_read", "rows_inserted", "rows_updated",
            "rows_deleted", "rows_unchanged", "failed_checks")


def audit_report(warehouse: Warehouse, columns: tuple[str, ...] = REPORTED) -> DataFrame:
    """Audit rows in the shape of the load report (load_id order)."""
    return warehouse.audit().select(*columns)


def renumbered_finished(warehouse: Warehouse) -> DataFrame:
    """Finished attempts (RUNNING ones dropped), numbered 1, 2, ... in
    load_id order: what an uninterrupted job would have recorded."""
    rows = collect_control(audit_report(warehouse).where(F.col("status") != RUNNING).orderBy("load_id"))
    out = [(i + 1, *tuple(r)[1:]) for i, r in enumerate(rows)]
    schema = audit_report(warehouse).schema
    return warehouse.spark.createDataFrame(out, schema)


def load_id_renumbering(warehouse: Warehouse) -> DataFrame:
    """(load_id, new_load_id): finished attempts numbered 1, 2, ... in order,
    skipping the ids that attempts cut off while RUNNING used up."""
    rows = collect_control(warehouse.audit().where(F.col("status") != RUNNING).select("load_id").orderBy("load_id"))
    pairs = [(r["load_id"], i + 1) for i, r in enumerate(rows)]
    schema = T.StructType([T.StructField("load_id", T.IntegerType()), T.StructField("new_load_id", T.IntegerType())])
    return warehouse.spark.createDataFrame(pairs, schema)


def renumbered_history(warehouse: Warehouse) -> DataFrame:
    """History with load ids renumbered as in ``renumbered_finished``."""
    ids = load_id_renumbering(warehouse)
    hist = warehouse.history()
    cols = [F.col("new_load_id").alias("load_id") if c == "load_id" else F.col(c) for c in hist.columns]
    return hist.join(ids, "load_id").select(*cols)

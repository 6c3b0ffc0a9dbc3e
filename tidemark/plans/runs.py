"""The load plan: which files each run of the daily load job attempts, in
which order, and what the quality gate decides.

A run starts whenever a file lands.  It sees the files that have landed and
are still in the landing folder, skips every delivery whose content was
already loaded, attempts the rest by snapshot date (unknown dates last, then by
name) and stops at its first failure.  Everything here depends only on
per-file facts (one row per delivered file, computed by Spark in one pass), so
the plan is a small driver-side computation whatever the size of the files.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, field
from decimal import ROUND_HALF_UP, Decimal

from pyspark.sql import DataFrame
from pyspark.sql import types as T

from tidemark.operators.files import EMPTY_FINGERPRINT
from tidemark.operators.quality import AFTER_LAST_LOAD, NOT_EMPTY, REQUIRED_COLUMNS_CHECK, Rule, failure_column
from tidemark.sources.feed import collect_control
from tidemark.spec import FeedSpec, MOVEMENTS

SUCCESS = "SUCCESS"
FAILED = "FAILED"
RUNNING = "RUNNING"


@dataclass(frozen=True)
class FileFact:
    file_name: str
    landed_at: dt.datetime
    removed_at: dt.datetime | None
    declared: tuple[str, ...]
    rows: int
    fingerprint: str
    snapshot_date: dt.date | None
    failures: dict[str, int] = field(default_factory=dict)
    quarantined: int = 0  # rows set aside, which checks don't count

    @property
    def checked_rows(self) -> int:
        return self.rows - self.quarantined

    def visible_at(self, t: dt.datetime) -> bool:
        return self.landed_at <= t and (self.removed_at is None or self.removed_at > t)


@dataclass(frozen=True)
class RuleResult:
    rule_name: str
    severity: str
    failed_rows: int
    total_rows: int

    @property
    def failed_pct(self) -> Decimal:
        pct = Decimal(100 * self.failed_rows) / Decimal(self.total_rows)
        return pct.quantize(Decimal("0.01"), rounding=ROUND_HALF_UP)

    @property
    def passed(self) -> bool:
        return self.failed_rows == 0


@dataclass(frozen=True)
class Attempt:
    load_id: int
    run_at: dt.datetime
    file: FileFact
    status: str
    failed_checks: tuple[str, ...]
    results: tuple[RuleResult, ...]  # empty when the file lacked a required column
    reached_validation: bool

    @property
    def error_message(self) -> str | None:
        if self.status == SUCCESS:
            return None
        return "failed checks: " + ", ".join(self.failed_checks)


@dataclass(frozen=True)
class Run:
    run_at: dt.datetime
    pending: tuple[FileFact, ...]


@dataclass(frozen=True)
class LoadPlan:
    runs: tuple[Run, ...]
    attempts: tuple[Attempt, ...]

    @property
    def successes(self) -> list[Attempt]:
        return [a for a in self.attempts if a.status == SUCCESS]


def collect_file_facts(landing: DataFrame, facts: DataFrame, rules: list[Rule]) -> list[FileFact]:
    """Join the landing log to the per-file facts and bring both to the driver;
    a landed file without rows gets an empty fingerprint and no date."""
    joined = landing.join(facts, "file_name", "left")
    rows = collect_control(joined)
    out = []
    for r in rows:
        rows_n = r["rows"] or 0
        out.append(FileFact(
            file_name=r["file_name"],
            landed_at=r["landed_at"],
            removed_at=r["removed_at"],
            declared=tuple(r["declared_columns"] or ()),
            rows=rows_n,
            fingerprint=r["fingerprint"] if rows_n else EMPTY_FINGERPRINT,
            snapshot_date=r["snapshot_date"],
            failures={x.name: (r[failure_column(x)] or 0) if rows_n else 0 for x in rules if x.scope == "row"},
            quarantined=r["quarantined"] or 0,
        ))
    return out


def _attempt_order(f: FileFact):
    return (f.snapshot_date is None, f.snapshot_date or dt.date.min, f.file_name)


def pending_at(files: list[FileFact], t: dt.datetime, loaded: set[str]) -> list[FileFact]:
    """Files a run at ``t`` must attempt, in attempt order: visible, content not
    yet loaded, identical deliveries counted once under the earliest landed."""
    first_of: dict[str, FileFact] = {}
    for f in sorted((f for f in files if f.visible_at(t)), key=lambda f: (f.landed_at, f.file_name)):
        if f.fingerprint not in loaded:
            first_of.setdefault(f.fingerprint, f)
    return sorted(first_of.values(), key=_attempt_order)


def evaluate(f: FileFact, rules: list[Rule], last_success: dt.date | None,
             spec: FeedSpec = MOVEMENTS,
             same_day: bool = False) -> tuple[str, tuple[str, ...], tuple[RuleResult, ...], bool]:
    """The quality gate for one attempt: status, failed ERROR checks (sorted),
    rule results, and whether validation was reached.  With ``same_day``, a file
    may carry the date of the last load."""
    missing = [c for c in spec.required_columns if c not in f.declared]
    if missing:
        return FAILED, (REQUIRED_COLUMNS_CHECK,), (), False
    results = []
    for r in rules:
        if r.scope == "file":
            if r.kind == NOT_EMPTY:
                failed = int(f.checked_rows == 0)
            elif r.kind == AFTER_LAST_LOAD:
                ok = last_success is None or (f.snapshot_date is not None and (
                    f.snapshot_date > last_success or same_day and f.snapshot_date == last_success))
                failed = int(not ok)
            else:
                raise ValueError(f"unknown file check {r.kind!r} in rule {r.name!r}")
            results.append(RuleResult(r.name, r.severity, failed, 1))
        elif f.checked_rows > 0:
            results.append(RuleResult(r.name, r.severity, f.failures.get(r.name, 0), f.checked_rows))
    is_error = {r.name: r.is_error for r in rules}
    errors = tuple(sorted(x.rule_name for x in results if is_error[x.rule_name] and x.failed_rows > 0))
    return (FAILED if errors else SUCCESS), errors, tuple(results), True


def plan_loads(files: list[FileFact], rules: list[Rule], spec: FeedSpec = MOVEMENTS,
               loaded: set[str] | None = None, last_success: dt.date | None = None,
               first_load_id: int = 1, run_times: list[dt.datetime] | None = None, same_day: bool = False) -> LoadPlan:
    """Replay the load job over the landing log: one run per landing time.

    ``loaded``, ``last_success`` (the latest snapshot date loaded so far) and ``first_load_id`` describe what earlier
    runs already did, so the same function plans a resumed job."""
    loaded = set(loaded or ())
    times = sorted(set(run_times if run_times is not None else [f.landed_at for f in files]))
    runs: list[Run] = []
    attempts: list[Attempt] = []
    load_id = first_load_id
    for t in times:
        pending = pending_at(files, t, loaded)
        runs.append(Run(t, tuple(pending)))
        for f in pending:
            status, checks, results, reached = evaluate(f, rules, last_success, spec, same_day)
            attempts.append(Attempt(load_id, t, f, status, checks, results, reached))
            load_id += 1
            if status != SUCCESS:
                break
            loaded.add(f.fingerprint)
            last_success = max(filter(None, (last_success, f.snapshot_date)), default=None)
    return LoadPlan(tuple(runs), tuple(attempts))


def plan_restatement(files: list[FileFact], rules: list[Rule], spec: FeedSpec = MOVEMENTS) -> LoadPlan:
    """One load per snapshot date, in date order: of the deliveries that the
    gate accepts on their own content, the one that landed last.  Files taken
    out of the landing folder since then count too."""
    latest: dict[dt.date, FileFact] = {}
    for f in sorted(files, key=lambda f: (f.landed_at, f.file_name)):
        if f.snapshot_date is not None and evaluate(f, rules, None, spec)[0] == SUCCESS:
            latest[f.snapshot_date] = f
    kept = [latest[day] for day in sorted(latest)]
    return LoadPlan((), tuple(Attempt(i, f.landed_at, f, *evaluate(f, rules, None, spec))
                              for i, f in enumerate(kept, start=1)))


QUALITY_SCHEMA = T.StructType([
    T.StructField("load_id", T.IntegerType(), False),
    T.StructField("rule_name", T.StringType(), False),
    T.StructField("severity", T.StringType(), False),
    T.StructField("failed_rows", T.LongType(), False),
    T.StructField("total_rows", T.LongType(), False),
    T.StructField("failed_pct", T.DecimalType(5, 2), True),
    T.StructField("passed", T.BooleanType(), False),
])

#: An alert's kind and rule, the value that raised it, and the value or limit that it is compared with.
ALERT_TYPE = T.StructType([
    T.StructField("kind", T.StringType(), False),
    T.StructField("rule_name", T.StringType(), True),
    T.StructField("value", T.DoubleType(), True),
    T.StructField("against", T.DoubleType(), True),
])
MASS_DELETION = "mass_deletion"
RULE_DRIFT = "rule_drift"

PENDING_SCHEMA = T.StructType([
    T.StructField("run_at", T.TimestampType(), False),
    T.StructField("position", T.IntegerType(), False),
    T.StructField("file_name", T.StringType(), False),
    T.StructField("snapshot_date", T.DateType(), True),
])


def quality_rows(attempts) -> list[tuple]:
    """Quality results of the attempts that reached validation."""
    return [(a.load_id, x.rule_name, x.severity, x.failed_rows, x.total_rows, x.failed_pct, x.passed)
            for a in attempts for x in a.results]


def pending_rows(plan: LoadPlan) -> list[tuple]:
    return [(run.run_at, i + 1, f.file_name, f.snapshot_date)
            for run in plan.runs for i, f in enumerate(run.pending)]


def drift_alerts(now, before, threshold: float) -> list[tuple]:
    """WARNING rules whose failure rate moved by ``threshold`` percentage points or more since the last load."""
    rate = lambda r: 100.0 * r.failed_rows / r.total_rows
    earlier = {r.rule_name: rate(r) for r in before}
    return [(RULE_DRIFT, r.rule_name, rate(r), earlier[r.rule_name]) for r in now
            if r.severity == "WARNING" and r.rule_name in earlier and abs(rate(r) - earlier[r.rule_name]) >= threshold]

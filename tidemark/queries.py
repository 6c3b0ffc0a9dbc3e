"""Every report and job of the library as a function of (spark, folder).

``folder`` holds the feed's tables as Parquet (``snapshot_movement``,
``landing_file``, ``quality_rule``, ``type_alias`` and ``key_candidate``).
Functions that need the load job's tables read the published ones
(``tidemark.plans.published``), after the job has loaded what landed since.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.operators import analytics as A
from tidemark.operators import gate as G
from tidemark.operators import keys as K
from tidemark.operators import profile as P
from tidemark.operators import timetravel as TT
from tidemark.operators.changes import open_versions
from tidemark.operators.issues import quality_issue_backlog as issue_backlog
from tidemark.operators.normalize import normalize_rows, stage_rows
from tidemark.operators.quality import read_rules
from tidemark.plans.ledger import Ledger
from tidemark.plans.load_job import REPORTED, LoadPolicy
from tidemark.plans.published import Published, delivered_for, published_for
from tidemark.plans.runs import PENDING_SCHEMA, pending_rows, plan_restatement
from tidemark.sources.feed import alias_map, collect_control, read_feed
from tidemark.spec import MOVEMENTS

# Default parameters of the time-travel reports.
STATE_DAY = dt.date(2025, 3, 6)
CHANGE_FROM_DAY = dt.date(2025, 3, 4)
CHANGE_TO_DAY = dt.date(2025, 3, 9)
AUDIT_LOAD_ID = 7
DRIFT_THRESHOLD_PCT = 0.5
# Days that a thinned history keeps: some older ones, and all from a day on.
KEPT_DAYS = (dt.date(2025, 3, 3), dt.date(2025, 3, 6))
KEPT_SINCE = dt.date(2025, 3, 9)


def _published(spark: SparkSession, folder: str) -> Published:
    return published_for(spark, folder)


# -- files and normalisation ---------------------------------------------------

def normalize_snapshot(spark: SparkSession, folder: str) -> DataFrame:
    """Every raw row normalised, numbered among identical rows of its file,
    and given its content identity ``row_hash``."""
    feed = read_feed(spark, folder)
    norm = normalize_rows(feed.movements, alias_map(feed.aliases))
    return stage_rows(norm, by=("file_name",))


def required_columns(spark: SparkSession, folder: str) -> DataFrame:
    return G.required_columns(read_feed(spark, folder).landing)


def file_fingerprint(spark: SparkSession, folder: str) -> DataFrame:
    L = delivered_for(spark, folder)
    return G.file_fingerprint(L.landing, L.facts)


def snapshot_date(spark: SparkSession, folder: str) -> DataFrame:
    L = delivered_for(spark, folder)
    return G.snapshot_dates(L.landing, L.facts)


def pending_snapshots(spark: SparkSession, folder: str) -> DataFrame:
    L = delivered_for(spark, folder)
    return spark.createDataFrame(pending_rows(L.plan), PENDING_SCHEMA)


def dq_row_rules(spark: SparkSession, folder: str) -> DataFrame:
    L = delivered_for(spark, folder)
    return G.dq_row_rules(L.facts, L.rules)


def dq_gate(spark: SparkSession, folder: str) -> DataFrame:
    L = delivered_for(spark, folder)
    return G.dq_gate(L.landing, L.facts, L.rules)


def row_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    feed = read_feed(spark, folder)
    return G.row_quarantine(feed.movements, alias_map(feed.aliases), read_rules(feed.rules))


# -- the load job's tables -------------------------------------------------------

def load_runs(spark: SparkSession, folder: str) -> DataFrame:
    return _published(spark, folder).audit()


def load_history(spark: SparkSession, folder: str) -> DataFrame:
    return _published(spark, folder).history_table()


def load_current(spark: SparkSession, folder: str) -> DataFrame:
    return _published(spark, folder).current()


def load_quality_results(spark: SparkSession, folder: str) -> DataFrame:
    return _published(spark, folder).quality()


def quarantine_load(spark: SparkSession, folder: str) -> DataFrame:
    """The daily load with invalid rows set aside instead of whole files rejected."""
    tables = published_for(spark, folder, policy=LoadPolicy(set_aside=True))
    return tables.audit((*REPORTED[:5], "rows_quarantined", *REPORTED[5:]))


def published_reports(spark: SparkSession, folder: str) -> DataFrame:
    """The flow reports that are stored with every load."""
    return _published(spark, folder).reports()


def load_counts(spark: SparkSession, folder: str) -> DataFrame:
    return _published(spark, folder).counts().select(
        "load_id", "snapshot_date", "rows_read", "rows_inserted", "rows_updated", "rows_deleted", "rows_unchanged")


def reconcile(spark: SparkSession, folder: str) -> DataFrame:
    L = _published(spark, folder)
    return G.reconcile(L.staged(), L.history(), L.counts(), L.loads(), L.success_count)


def table_constraints(spark: SparkSession, folder: str) -> DataFrame:
    L = _published(spark, folder)
    return G.table_constraints(L.current(), L.history_table(), L.audit(), L.quality())


def snapshot_diff(spark: SparkSession, folder: str) -> DataFrame:
    L = _published(spark, folder)
    return L.delta().select(F.col("load_id").cast("int"), "side", "row_hash", *MOVEMENTS.data_columns, "paired")


def pair_corrections(spark: SparkSession, folder: str) -> DataFrame:
    return K.corrections_report(_published(spark, folder).delta())


def ambiguous_key_report(spark: SparkSession, folder: str) -> DataFrame:
    return K.ambiguous_key_report(_published(spark, folder).delta())


def key_sensitivity(spark: SparkSession, folder: str) -> DataFrame:
    L = _published(spark, folder)
    rows = collect_control(L.feed.keys.select("key_name", "key_columns"))
    candidates = [(r["key_name"], list(r["key_columns"])) for r in rows]
    return K.key_sensitivity(L.delta(), candidates, L.loads(), L.first_load_id)


def repeated_key_fate(spark: SparkSession, folder: str) -> DataFrame:
    L = _published(spark, folder)
    return K.repeated_key_fate(L.delta(), L.loads())


# -- time travel -----------------------------------------------------------------

def state_as_of(spark: SparkSession, folder: str, day: dt.date = STATE_DAY) -> DataFrame:
    return TT.state_on(_published(spark, folder).history_table(), day)


def current_from_history(spark: SparkSession, folder: str) -> DataFrame:
    return open_versions(_published(spark, folder).history_table())


def state_change_between(spark: SparkSession, folder: str, d1: dt.date = CHANGE_FROM_DAY,
                         d2: dt.date = CHANGE_TO_DAY) -> DataFrame:
    return TT.state_change_between(_published(spark, folder).history_table(), d1, d2)


def history_as_of_load(spark: SparkSession, folder: str, load_id: int = AUDIT_LOAD_ID) -> DataFrame:
    L = _published(spark, folder)
    return TT.history_as_of_load(L.history_table(), L.loads(), load_id)


def history_thinning(spark: SparkSession, folder: str, days: tuple[dt.date, ...] = KEPT_DAYS,
                     since: dt.date = KEPT_SINCE) -> DataFrame:
    """The published history with only the chosen older days and all from ``since`` on; the last load always stays.

    The thinned table is stored beside the full one, which readers keep."""
    L = _published(spark, folder)
    loads = L.loads()
    kept = loads.where(F.col("snapshot_date").isin(*days) | (F.col("snapshot_date") >= since) | (F.col("seq") == L.success_count))
    name = "thinned-" + "-".join(f"{d:%Y%m%d}" for d in (*sorted(days), since))
    return L.view(name, lambda: TT.thin_history(L.history_table(), kept))


def state_series(spark: SparkSession, folder: str) -> DataFrame:
    L = _published(spark, folder)
    return A.state_series(L.delta(), L.loads())


def restored_rows(spark: SparkSession, folder: str) -> DataFrame:
    L = _published(spark, folder)
    return TT.restored_rows(L.history(), L.loads())


def reverted_corrections(spark: SparkSession, folder: str) -> DataFrame:
    return TT.reverted_corrections(_published(spark, folder).history_table())


def version_lineage(spark: SparkSession, folder: str) -> DataFrame:
    return TT.version_lineage(_published(spark, folder).history_table())


# -- analytics over changes ----------------------------------------------------------

def changes_by_date(spark: SparkSession, folder: str) -> DataFrame:
    return A.changes_by_date(_published(spark, folder).history_table())


def late_arrivals(spark: SparkSession, folder: str) -> DataFrame:
    L = _published(spark, folder)
    return A.late_arrivals(L.history_table(), L.loads(), L.delta())


def churn_by_product(spark: SparkSession, folder: str) -> DataFrame:
    L = _published(spark, folder)
    return A.churn_by_product(L.delta(), L.loads())


def snapshot_totals(spark: SparkSession, folder: str) -> DataFrame:
    L = _published(spark, folder)
    return A.snapshot_totals(L.delta(), L.loads())


def correction_magnitude(spark: SparkSession, folder: str) -> DataFrame:
    return A.correction_magnitude(_published(spark, folder).history_table())


def approx_correction_median(spark: SparkSession, folder: str) -> DataFrame:
    return A.approx_correction_median(_published(spark, folder).history_table())


def corrected_fields(spark: SparkSession, folder: str) -> DataFrame:
    return A.corrected_fields(_published(spark, folder).history_table())


def load_trends(spark: SparkSession, folder: str) -> DataFrame:
    L = _published(spark, folder)
    return A.load_trends(L.quality(), L.counts(), L.rules)


def rule_drift_alerts(spark: SparkSession, folder: str, threshold: float = DRIFT_THRESHOLD_PCT) -> DataFrame:
    L = _published(spark, folder)
    return A.rule_drift_alerts(L.quality(), L.counts(), L.rules, threshold)


def change_age(spark: SparkSession, folder: str) -> DataFrame:
    L = _published(spark, folder)
    return A.change_age(L.history_table(), L.first_load_id)


def client_change_log(spark: SparkSession, folder: str) -> DataFrame:
    return A.client_change_log(_published(spark, folder).history_table())


def client_positions(spark: SparkSession, folder: str) -> DataFrame:
    L = _published(spark, folder)
    return A.client_positions(L.delta(), L.loads())


def change_offsetting(spark: SparkSession, folder: str) -> DataFrame:
    L = _published(spark, folder)
    return A.change_offsetting(L.delta(), L.loads())


def month_net_bridge(spark: SparkSession, folder: str) -> DataFrame:
    L = _published(spark, folder)
    return A.month_net_bridge(L.delta(), L.loads())


def quality_issue_backlog(spark: SparkSession, folder: str) -> DataFrame:
    L = _published(spark, folder)
    return issue_backlog(L.history_table(), L.rules)


# -- analytics over the current state ----------------------------------------------------

def _current(spark: SparkSession, folder: str) -> DataFrame:
    return _published(spark, folder).current()


def current_overview(spark, folder):
    return A.current_overview(_current(spark, folder))


def net_by_product(spark, folder):
    return A.net_by_product(_current(spark, folder))


def net_by_fund(spark, folder):
    return A.net_by_fund(_current(spark, folder))


def volume_by_entity(spark, folder):
    return A.volume_by_entity(_current(spark, folder))


def client_net_split(spark, folder):
    return A.client_net_split(_current(spark, folder))


def daily_flow(spark, folder):
    return A.daily_flow(_current(spark, folder))


def quality_impact(spark, folder):
    return A.quality_impact(_current(spark, folder))


def amount_histogram(spark, folder):
    return A.amount_histogram(_current(spark, folder))


def approx_amount_quantiles(spark, folder):
    return A.approx_amount_quantiles(_current(spark, folder))


def client_running_net(spark, folder):
    return A.client_running_net(_current(spark, folder))


# -- profiling -------------------------------------------------------------------------

def _raw(spark: SparkSession, folder: str):
    feed = read_feed(spark, folder)
    return feed.movements, alias_map(feed.aliases)


def profile_duplicates(spark, folder):
    return P.profile_duplicates(_raw(spark, folder)[0])


def profile_candidate_keys(spark, folder):
    return P.profile_candidate_keys(_raw(spark, folder)[0])


def profile_categories(spark, folder):
    return P.profile_categories(_raw(spark, folder)[0])


def profile_patterns(spark, folder):
    return P.profile_patterns(_raw(spark, folder)[0])


def profile_date_range(spark, folder):
    raw, aliases = _raw(spark, folder)
    return P.profile_date_range(raw, aliases)


def profile_nulls(spark, folder):
    return P.profile_nulls(_raw(spark, folder)[0])


def profile_null_rate(spark, folder):
    return P.profile_null_rate(_raw(spark, folder)[0])


def profile_sign(spark, folder):
    raw, aliases = _raw(spark, folder)
    return P.profile_sign(raw, aliases)


def profile_crosstab(spark, folder):
    raw, aliases = _raw(spark, folder)
    return P.profile_crosstab(raw, aliases)


def date_order_evidence(spark, folder):
    raw, aliases = _raw(spark, folder)
    return P.date_order_evidence(raw, aliases)


def value_coverage(spark, folder):
    raw, aliases = _raw(spark, folder)
    return P.value_coverage(normalize_rows(raw, aliases))


def spelling_variants(spark, folder):
    raw, aliases = _raw(spark, folder)
    return P.spelling_variants(raw, aliases)


def approx_distinct_clients(spark, folder):
    raw, aliases = _raw(spark, folder)
    return P.approx_distinct_clients(normalize_rows(raw, aliases))


# -- the two report jobs -----------------------------------------------------------------

def _as_report(parts: dict[str, DataFrame]) -> DataFrame:
    """Stack differently shaped reports as (report, row) with each row as JSON."""
    out = None
    for name, df in parts.items():
        one = df.select(F.lit(name).alias("report"),
                        F.to_json(F.struct(*df.columns), {"ignoreNullFields": "false"}).alias("row"))
        out = one if out is None else out.unionByName(one)
    return out


PROFILE_REPORTS = {
    "profile_duplicates": profile_duplicates, "profile_candidate_keys": profile_candidate_keys,
    "profile_categories": profile_categories, "profile_patterns": profile_patterns,
    "profile_date_range": profile_date_range, "profile_nulls": profile_nulls,
    "profile_null_rate": profile_null_rate, "profile_sign": profile_sign, "profile_crosstab": profile_crosstab,
}

INSIGHT_REPORTS = {
    "changes_by_date": changes_by_date, "late_arrivals": late_arrivals, "churn_by_product": churn_by_product,
    "snapshot_totals": snapshot_totals, "correction_magnitude": correction_magnitude,
    "corrected_fields": corrected_fields, "current_overview": current_overview, "net_by_product": net_by_product,
    "net_by_fund": net_by_fund, "volume_by_entity": volume_by_entity, "client_net_split": client_net_split,
    "daily_flow": daily_flow, "quality_impact": quality_impact, "amount_histogram": amount_histogram,
}


def profile_snapshots(spark: SparkSession, folder: str) -> DataFrame:
    """The profiling job: the nine raw-file measurements, one row per result
    row, tagged with the measurement's name."""
    return _as_report({name: fn(spark, folder) for name, fn in PROFILE_REPORTS.items()})


def insights_report(spark: SparkSession, folder: str) -> DataFrame:
    """The reporting job: the fourteen analytics over history and current,
    one row per result row, tagged with the report's name."""
    return _as_report({name: fn(spark, folder) for name, fn in INSIGHT_REPORTS.items()})


# -- the operational job: restart and full reload --------------------------------------------

def load_restart(spark: SparkSession, folder: str) -> DataFrame:
    """Run the daily load job, kill it inside the second successful attempt
    after its change rows are written, start it again and return the
    finished audit, renumbered: it equals an uninterrupted job's audit."""
    from tidemark.plans.load_job import Interrupted, LoadJob, Warehouse, renumbered_finished
    from tidemark.session import new_work_folder
    feed = read_feed(spark, folder)
    wh = Warehouse(spark, new_work_folder(spark, "restart"))
    state = {"successes": 0, "stopped": False}

    def stop_at(load_id: int, step: str) -> None:
        if step == "applied":
            state["successes"] += 1
        if step == "changes_written" and state["successes"] == 1 and not state["stopped"]:
            state["stopped"] = True
            raise Interrupted(f"stopped inside load {load_id}")
    try:
        LoadJob(feed, wh, stop_at=stop_at).run_all()
    except Interrupted:
        pass
    LoadJob(feed, wh).run_all()
    return renumbered_finished(wh)

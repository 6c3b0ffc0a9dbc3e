"""File-level checks and the quality gate, reported per delivered file, plus
the reconciliation and constraint checks that guard publishing."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.operators.changes import DELETE, VANISHED
from tidemark.operators.files import EMPTY_FINGERPRINT
from tidemark.operators.normalize import normalised_columns
from tidemark.operators.quality import (REQUIRED_COLUMNS_CHECK, Rule, check_table_rows, failed_names,
                                        failure_column, row_rules, rule_results_long)
from tidemark.spec import FeedSpec, MOVEMENTS


def missing_columns(spec: FeedSpec = MOVEMENTS) -> Column:
    """Required raw columns absent from ``declared_columns``, in spec order."""
    required = F.array(*[F.lit(c) for c in spec.required_columns])
    return F.filter(required, lambda c: ~F.array_contains(F.col("declared_columns"), c))


def required_columns(landing: DataFrame, spec: FeedSpec = MOVEMENTS) -> DataFrame:
    return landing.select("file_name", missing_columns(spec).alias("missing_columns")).select(
        "file_name", "missing_columns", (F.size("missing_columns") == 0).alias("complete"))


def file_fingerprint(landing: DataFrame, facts: DataFrame) -> DataFrame:
    """Each landed file's content fingerprint and the earliest-landed file
    (then first by name) with the same content."""
    joined = landing.join(facts.select("file_name", "rows", "fingerprint"), "file_name", "left")
    fp = F.coalesce(F.col("fingerprint"), F.lit(EMPTY_FINGERPRINT))
    # One row per landed file: the window spans files, not rows.
    w = Window.partitionBy("_fp").orderBy("landed_at", "file_name")
    return (joined.withColumn("_fp", fp)
            .select("file_name", F.coalesce(F.col("rows"), F.lit(0)).cast("long").alias("row_count"),
                    F.col("_fp").alias("fingerprint"), F.first("file_name").over(w).alias("same_as")))


def snapshot_dates(landing: DataFrame, facts: DataFrame) -> DataFrame:
    j = landing.join(facts.select("file_name", "snapshot_date", "parsed_rows", "unparsed_rows"), "file_name", "left")
    return j.select("file_name", "snapshot_date",
                    F.coalesce(F.col("parsed_rows"), F.lit(0)).cast("long").alias("parsed_rows"),
                    F.coalesce(F.col("unparsed_rows"), F.lit(0)).cast("long").alias("unparsed_rows"))


def dq_row_rules(facts: DataFrame, rules: list[Rule]) -> DataFrame:
    """Violations of every row rule in every file with rows, unrounded rate."""
    long = rule_results_long(facts.where(F.col("rows") > 0), rules, ["file_name"], "rows")
    return long.select("file_name", "rule_name", "severity", "failed_rows", "total_rows",
                       F.try_divide(F.col("failed_rows").cast("double") * 100.0,
                                    F.col("total_rows").cast("double")).alias("failed_pct"))


def dq_gate(landing: DataFrame, facts: DataFrame, rules: list[Rule], spec: FeedSpec = MOVEMENTS) -> DataFrame:
    """Whether the gate would accept each landed file on its own content
    (load order ignored), the failed checks and the warnings."""
    j = landing.join(facts, "file_name", "left")
    rows = F.coalesce(F.col("rows"), F.lit(0))
    incomplete = F.size(missing_columns(spec)) > 0

    def failing(r: Rule) -> Column:
        return (rows > 0) & (F.coalesce(F.col(failure_column(r)), F.lit(0)) > 0)
    checks = [(REQUIRED_COLUMNS_CHECK, incomplete)]
    checks += [(r.name, ~incomplete & (rows == 0)) for r in rules if r.scope == "file" and r.kind == "not_empty"]
    checks += [(r.name, ~incomplete & failing(r)) for r in row_rules(rules) if r.is_error]
    warnings = [(r.name, ~incomplete & failing(r)) for r in row_rules(rules) if not r.is_error]
    failed = failed_names(checks)
    return j.select("file_name", (F.size(failed) == 0).alias("accepted"), failed.alias("failed_checks"),
                    failed_names(warnings).alias("warnings"))


def row_quarantine(raw: DataFrame, aliases: dict[str, str], rules: list[Rule], spec: FeedSpec = MOVEMENTS) -> DataFrame:
    """Raw rows whose normalised values break an ERROR row rule, as
    delivered, with the sorted names of the rules they break."""
    norm = normalised_columns(aliases, spec)
    flags = [(r.name, F.coalesce(r.fails_when(norm[r.column]), F.lit(False)))
             for r in row_rules(rules) if r.is_error]
    raw_cols = ["file_name", *spec.required_columns]
    return (raw.select(*raw_cols, failed_names(flags).alias("reasons"))
            .where(F.size("reasons") > 0))


def reconcile(staged: DataFrame, history: DataFrame, counts: DataFrame, loads: DataFrame, last_seq: int) -> DataFrame:
    """Independent checks of every successful load.

    ``unchanged_by_hash`` counts the snapshot rows whose hash the previous
    snapshot has too.  Both the snapshots and the history are reduced to spans
    of loads in which a hash is present, and must have the same spans; only
    spans that one of them lacks are expanded to the loads they spoil."""
    w = Window.partitionBy("row_hash").orderBy("seq")
    seen = staged.select("row_hash", "seq", (F.lag("seq").over(w) == F.col("seq") - 1).alias("_kept"),
                         (F.col("seq") - F.row_number().over(w)).alias("_run"))
    kept = seen.groupBy("seq").agg(F.count_if("_kept").alias("unchanged_by_hash"))
    delivered = seen.groupBy("row_hash", "_run").agg(F.min("seq").alias("first"), F.max("seq").alias("last"))
    closing = loads.select(F.col("snapshot_date").alias("valid_to"), F.col("seq").alias("_close"))
    recorded = (history.where(F.col("operation") != DELETE).join(closing, "valid_to", "left")
                .select("row_hash", F.col("seq").alias("first"),
                        F.coalesce(F.col("_close") - 1, F.lit(last_seq)).alias("last")))

    # Rows of the state after each load: spans begun so far without those that ended before it.
    steps = recorded.select(F.inline(F.array(
        F.struct(F.col("first").alias("seq"), F.lit(1).alias("_step")),
        F.struct((F.col("last") + 1).alias("seq"), F.lit(-1).alias("_step"))))).groupBy("seq").agg(F.sum("_step").alias("_step"))
    so_far = Window.orderBy("seq").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    held = (loads.select("seq").join(steps, "seq", "left")
            .select("seq", F.coalesce(F.sum("_step").over(so_far), F.lit(0)).alias("current_rows")))

    sides = (delivered.select("row_hash", "first", "last", F.lit(1).alias("_side"))
             .unionByName(recorded.withColumn("_side", F.lit(-1))))
    spoilt = (sides.groupBy("row_hash", "first", "last").agg(F.sum("_side").alias("_side")).where("_side != 0")
              .select(F.explode(F.sequence("first", "last")).alias("seq"))
              .groupBy("seq").agg(F.count(F.lit(1)).alias("_mismatch")))
    out = (counts.join(kept, "seq", "left").join(held, "seq", "left").join(spoilt, "seq", "left")
           .na.fill(0, ["unchanged_by_hash", "current_rows", "_mismatch"]))
    balanced = ((F.col("rows_read") == F.col("rows_inserted") + F.col("rows_updated") + F.col("unchanged_by_hash"))
                & (F.col("current_rows") == F.col("rows_read")) & (F.col("_mismatch") == 0))
    return out.select(F.col("load_id").cast("int"), F.col("rows_read").cast("long"),
                      F.col("appeared").cast("long"), F.col("vanished").cast("long"),
                      F.col("unchanged_by_hash").cast("long"), F.col("current_rows").cast("long"),
                      balanced.alias("balanced"))


def _unique_excess(df: DataFrame, col: str) -> DataFrame:
    """Rows beyond the first per value of ``col``."""
    return df.groupBy(col).count().agg(F.coalesce(F.sum(F.col("count") - 1), F.lit(0)).cast("long").alias("v"))


def table_constraints(current: DataFrame, history: DataFrame, audit: DataFrame, quality: DataFrame) -> DataFrame:
    """Violations of the declared constraints of the four output tables, one
    row per constraint; every count is 0 for publishable tables."""
    parts = [
        check_table_rows(current, {
            "current.row_hash.not_null": F.col("row_hash").isNull(),
            "current.client_id.not_null": F.col("client_id").isNull(),
            "current.valid_from.not_null": F.col("valid_from").isNull()}),
        check_table_rows(history, {
            "history.row_hash.not_null": F.col("row_hash").isNull(),
            "history.operation.not_null": F.col("operation").isNull(),
            "history.client_id.not_null": F.col("client_id").isNull(),
            "history.valid_from.not_null": F.col("valid_from").isNull(),
            "history.load_id.not_null": F.col("load_id").isNull(),
            "history.operation.allowed": ~F.col("operation").isin("INSERT", "UPDATE", "DELETE")}),
        check_table_rows(audit, {
            "audit.file_name.not_null": F.col("file_name").isNull(),
            "audit.status.not_null": F.col("status").isNull(),
            "audit.status.allowed": ~F.col("status").isin("RUNNING", "SUCCESS", "FAILED")}),
        check_table_rows(quality, {
            "quality.severity.allowed": ~F.col("severity").isin("ERROR", "WARNING"),
            "quality.load_id.not_null": F.col("load_id").isNull(),
            "quality.rule_name.not_null": F.col("rule_name").isNull()}),
        _unique_excess(current, "row_hash").select(F.lit("current.row_hash.unique").alias("constraint_name"),
                                                   F.col("v").alias("violations")),
        _unique_excess(audit, "load_id").select(F.lit("audit.load_id.unique").alias("constraint_name"),
                                                F.col("v").alias("violations")),
        history.where(F.col("valid_to").isNull()).groupBy("row_hash").count()
        .agg(F.coalesce(F.sum(F.col("count") - 1), F.lit(0)).cast("long").alias("violations"))
        .select(F.lit("history.row_hash.one_open").alias("constraint_name"), "violations"),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def load_violations(changes: DataFrame, snapshot_date, spec: FeedSpec = MOVEMENTS) -> list[str]:
    """Sorted names of the constraints of the current and history tables that a load's changes would break.

    A load closes the open version of every hash that it touches, so what it appends decides. No other row is read."""
    appeared = F.col("side") != VANISHED
    filled = {f"_{i}": name for i, name in enumerate(spec.filled_columns)}
    per_hash = changes.groupBy("row_hash").agg(
        F.count_if(appeared).alias("open"),
        *[F.count_if(F.col(name).isNull()).alias(f"{at}_any") for at, name in filled.items()],
        *[F.count_if(appeared & F.col(name).isNull()).alias(f"{at}_now") for at, name in filled.items()])
    found = per_hash.agg(F.count_if(F.col("open") > 1).alias("twice"), F.count_if(F.col("row_hash").isNull()).alias("unnamed"),
                         F.count(F.lit(1)).alias("any"),
                         *[F.sum(f"{at}_{when}").alias(f"{at}_{when}") for at in filled for when in ("any", "now")]).first()
    undated = snapshot_date is None and found["any"]
    broken = {"current.row_hash.unique": found["twice"], "history.row_hash.one_open": found["twice"],
              "current.row_hash.not_null": found["unnamed"], "history.row_hash.not_null": found["unnamed"],
              "current.valid_from.not_null": undated, "history.valid_from.not_null": undated}
    for at, name in filled.items():
        broken |= {f"current.{name}.not_null": found[f"{at}_now"], f"history.{name}.not_null": found[f"{at}_any"]}
    return sorted(name for name, violations in broken.items() if violations)


def assert_publishable(constraints: DataFrame) -> None:
    """Refuse to publish tables with any constraint violation."""
    bad = constraints.where(F.col("violations") > 0).collect()
    if bad:
        raise RuntimeError("constraint violations: " + ", ".join(f"{r[0]}={r[1]}" for r in bad))

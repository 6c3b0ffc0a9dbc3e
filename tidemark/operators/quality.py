"""Declarative quality rules.

Rules live in a control table: ``rule_name``, ``severity`` (ERROR rejects the
whole file, WARNING is recorded only), ``scope`` (``file`` or ``row``),
``column_name`` and ``check_kind``.  Row rules become boolean Column
predicates and are all counted in a single aggregate pass; a predicate that is
NULL is not a violation.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.sources.feed import collect_control

REQUIRED_COLUMNS_CHECK = "required_columns"
NOT_EMPTY = "not_empty"
AFTER_LAST_LOAD = "after_last_load"


@dataclass(frozen=True)
class Rule:
    name: str
    severity: str
    scope: str
    column: str | None
    kind: str
    order: int

    @property
    def is_error(self) -> bool:
        return self.severity == "ERROR"

    def fails_when(self, column: Column | None = None) -> Column:
        """Predicate that is true on a violating normalised row; ``column``
        replaces the rule's column when the value lives elsewhere."""
        c = F.col(self.column) if column is None else column
        if self.kind == "not_null":
            return c.isNull()
        if self.kind == "not_negative":
            return c < 0
        if self.kind == "not_zero":
            return c == 0
        raise ValueError(f"unknown row check {self.kind!r} in rule {self.name!r}")


def read_rules(rules: DataFrame | None) -> list[Rule]:
    """The rule table as Rule objects, in report order."""
    rows = [] if rules is None else collect_control(rules)
    out = [Rule(r["rule_name"], r["severity"], r["scope"], r["column_name"], r["check_kind"], r["rule_order"])
           for r in rows]
    return sorted(out, key=lambda r: (r.order, r.name))


def row_rules(rules: list[Rule]) -> list[Rule]:
    return [r for r in rules if r.scope == "row"]


def failure_column(rule: Rule) -> str:
    return f"fail__{rule.name}"


def rule_failure_counts(rules: list[Rule], among: Column | None = None) -> list[Column]:
    """One ``count_if`` per row rule, for use inside a single ``agg``, over the rows for which ``among`` is true."""
    counted = F.lit(True) if among is None else among
    return [F.count_if(counted & F.coalesce(r.fails_when(), F.lit(False))).alias(failure_column(r))
            for r in row_rules(rules)]


def breaks_error_rule(rules: list[Rule]) -> Column:
    """Whether a normalised row breaks any ERROR row rule; never NULL."""
    broken = F.lit(False)
    for r in row_rules(rules):
        if r.is_error:
            broken = broken | F.coalesce(r.fails_when(), F.lit(False))
    return broken


def rule_results_long(counts: DataFrame, rules: list[Rule], by: list[str], total_col: str) -> DataFrame:
    """Reshape one wide row of failure counts per group into one row per
    (group, rule): rule_name, severity, failed_rows, total_rows."""
    entries = [F.struct(F.lit(r.name).alias("rule_name"), F.lit(r.severity).alias("severity"),
                        F.lit(r.order).alias("rule_order"),
                        F.col(failure_column(r)).cast("long").alias("failed_rows"))
               for r in row_rules(rules)]
    return counts.select(*by, F.col(total_col).cast("long").alias("total_rows"),
                         F.inline(F.array(*entries)))


def failed_names(flags: list[tuple[str, Column]]) -> Column:
    """Sorted array of the names whose flag is true."""
    items = [F.when(flag, F.lit(name)) for name, flag in flags]
    if not items:
        return F.array().cast("array<string>")
    return F.array_sort(F.filter(F.array(*items), lambda x: x.isNotNull()))


def check_table_rows(df: DataFrame, checks: dict[str, Column]) -> DataFrame:
    """Count violating rows for named predicates in one pass: one row per name."""
    names = list(checks)
    agg = df.agg(*[F.count_if(F.coalesce(checks[n], F.lit(False))).alias(f"c{i}") for i, n in enumerate(names)])
    entries = [F.struct(F.lit(n).alias("constraint_name"), F.col(f"c{i}").cast("long").alias("violations"))
               for i, n in enumerate(names)]
    return agg.select(F.inline(F.array(*entries)))

"""What became of data problems that the source should fix."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.operators.changes import DELETE
from tidemark.operators.quality import Rule, row_rules
from tidemark.operators.timetravel import correction_chains


def quality_issue_backlog(history: DataFrame, rules: list[Rule]) -> DataFrame:
    """Issues per WARNING row rule and the load that opened them, by how they stand now.

    An issue lasts while the corrected versions of a row keep failing the rule.  A chain of versions has at most one
    per load, so the windows below hold few rows each."""
    warnings = [r for r in row_rules(rules) if not r.is_error]
    starts = correction_chains(history).select("row_hash", "load_id", "anc_hash", "anc_load")
    versions = (history.where(F.col("operation") != DELETE).join(starts, ["row_hash", "load_id"], "left")
                .withColumn("anc_hash", F.coalesce("anc_hash", "row_hash"))
                .withColumn("anc_load", F.coalesce("anc_load", "load_id")))
    chain = Window.partitionBy("anc_hash", "anc_load").orderBy("load_id")
    later = chain.rowsBetween(1, Window.unboundedFollowing)
    to_end = chain.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    issues = []
    for r in warnings:
        fails = F.coalesce(r.fails_when(), F.lit(False))
        opens = fails & ~F.lag(fails, 1, False).over(chain)
        issues.append(F.when(opens, F.struct(
            F.lit(r.name).alias("rule_name"),
            F.min(F.when(~fails, F.col("valid_from"))).over(later).alias("resolved_on"))))
    none = F.array().cast("array<struct<rule_name:string,resolved_on:date>>")
    opened = versions.select(
        "load_id", "valid_from", F.last("valid_to").over(to_end).alias("_ended"),
        (F.array(*issues) if issues else none).alias("_issues"),
    ).select("load_id", "valid_from", "_ended", F.inline(F.filter("_issues", lambda i: i.isNotNull())))
    resolved = F.col("resolved_on").isNotNull()
    return opened.groupBy(F.col("load_id").cast("int").alias("load_id"), "rule_name").agg(
        F.count(F.lit(1)).alias("issues"),
        F.count_if(resolved).alias("resolved"),
        F.count_if(~resolved & F.col("_ended").isNotNull()).alias("deleted"),
        F.count_if(~resolved & F.col("_ended").isNull()).alias("still_open"),
        F.avg(F.date_diff("resolved_on", "valid_from")).alias("mean_days"))

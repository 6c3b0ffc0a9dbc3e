"""Reports on business keys: the corrections each load inferred, the keys
that could not be paired, how candidate keys compare, and what loads did to
keys shared by several rows.  All are grouped aggregates over the delta, so a
key holding many rows costs one partial row per task before the shuffle."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.operators.changes import APPEARED, VANISHED, key_complete, side_counts
from tidemark.spec import FeedSpec, MOVEMENTS


def corrections_report(delta: DataFrame, spec: FeedSpec = MOVEMENTS) -> DataFrame:
    """One row per correction pair: the key, then old and new amount,
    description and commercial name."""
    key = list(spec.business_key)
    paired = delta.where(F.col("paired"))
    fields = ["amount", "description", "commercial_name"]

    def side_value(side: str, c: str) -> Column:
        return F.max(F.when(F.col("side") == side, F.struct(F.col(c).alias("v")))).getField("v")
    aggs = []
    for c in fields:
        aggs.append(side_value(VANISHED, c).alias(f"old_{c}"))
        aggs.append(side_value(APPEARED, c).alias(f"new_{c}"))
    out = paired.groupBy("load_id", *key).agg(*aggs)
    return out.select(F.col("load_id").cast("int"), "client_id", "date", "product", "fund", "type",
                      *[f"{p}_{c}" for c in fields for p in ("old", "new")])


def ambiguous_key_report(delta: DataFrame, spec: FeedSpec = MOVEMENTS) -> DataFrame:
    """Keys with vanished and appeared rows that were not paired, with the
    reason: a NULL key part, or more than one candidate on a side."""
    key = list(spec.business_key)
    counts = side_counts(delta, key, by=("load_id",), complete_only=False)
    complete = key_complete(key)
    one_to_one = (F.col("vanished") == 1) & (F.col("appeared") == 1) & complete
    return (counts.where((F.col("vanished") >= 1) & (F.col("appeared") >= 1) & ~one_to_one)
            .select(F.col("load_id").cast("int"), "client_id", "date", "product", "fund", "type",
                    F.col("vanished").cast("long"), F.col("appeared").cast("long"),
                    F.when(complete, F.lit("ambiguous")).otherwise(F.lit("null_key")).alias("reason")))


def key_sensitivity(delta: DataFrame, candidates: list[tuple[str, list[str]]], loads: DataFrame,
                    first_load_id: int) -> DataFrame:
    """For each candidate key: the 1:1 corrections it finds and the candidate
    pairs it leaves ambiguous, per load after the first; zeros where a load
    changed no row with that key complete."""
    later = delta.where(F.col("load_id") != first_load_id)
    each = loads.where(F.col("load_id") != first_load_id).select("load_id")
    parts = []
    for name, cols in candidates:
        counts = side_counts(later, cols, by=("load_id",), complete_only=True)
        m, n = F.col("vanished"), F.col("appeared")
        found = counts.groupBy("load_id").agg(
            F.count_if((m == 1) & (n == 1)).cast("long").alias("pairs"),
            F.coalesce(F.sum(F.when((m >= 1) & (n >= 1) & (m * n > 1), m * n)), F.lit(0)).cast("long")
            .alias("ambiguous_pairs"))
        parts.append(each.join(found, "load_id", "left").na.fill(0, ["pairs", "ambiguous_pairs"])
                     .select(F.col("load_id").cast("int"), F.lit(name).alias("key_name"), "pairs", "ambiguous_pairs"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def repeated_key_fate(delta: DataFrame, loads: DataFrame, spec: FeedSpec = MOVEMENTS) -> DataFrame:
    """For keys that two or more rows of the previous state share: how many of
    those rows stayed, were corrected or deleted, and how many unpaired rows
    appeared on the key; one row per distinct outcome with the number of keys.

    Work follows the changes: a key's rows are a running sum and hold until its next change.  Keys that a load leaves
    alone are only counted, by adding them where such a span begins and taking them away where it ends.  NULL key
    parts group together."""
    key = list(spec.business_key)
    gone, paired = F.col("side") == VANISHED, F.col("paired")
    last_seq = loads.agg(F.max("seq")).first()[0] or 0
    order = Window.partitionBy(*key).orderBy("seq")
    changed = (delta.groupBy(*key, "seq").agg(
        F.sum(F.when(gone, F.lit(-1)).otherwise(F.lit(1))).alias("moved"),
        F.count_if(gone & paired).alias("corrected"), F.count_if(gone & ~paired).alias("deleted"),
        F.count_if(~gone & ~paired).alias("inserted"))
        .withColumn("held", F.sum("moved").over(order.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
        .withColumn("until", F.coalesce(F.lead("seq").over(order), F.lit(last_seq + 1))))
    touched = changed.withColumn("rows_per_key", F.col("held") - F.col("moved")).select(
        "seq", "rows_per_key", (F.col("rows_per_key") - F.col("corrected") - F.col("deleted")).alias("unchanged"),
        "corrected", "deleted", "inserted", F.lit(1).alias("keys"))
    spans = changed.where("held >= 2 AND until > seq + 1").select("held", F.inline(F.array(
        F.struct((F.col("seq") + 1).alias("at"), F.lit(1).alias("step")),
        F.struct(F.col("until").alias("at"), F.lit(-1).alias("step")))))
    steps = spans.groupBy("held", "at").agg(F.sum("step").alias("step"))  # a row per load and number of rows
    by_size = Window.partitionBy("held").orderBy("at")
    left = steps.select(
        "held", "at", F.sum("step").over(by_size.rowsBetween(Window.unboundedPreceding, Window.currentRow)).alias("keys"),
        F.lead("at").over(by_size).alias("end")).where("keys > 0").select(
        F.explode(F.sequence(F.col("at"), F.col("end") - 1)).alias("seq"), F.col("held").alias("rows_per_key"),
        F.col("held").alias("unchanged"), *[F.lit(0).alias(c) for c in ("corrected", "deleted", "inserted")], "keys")
    outcome = ["rows_per_key", "unchanged", "corrected", "deleted", "inserted"]
    return (touched.where("rows_per_key >= 2").unionByName(left).groupBy("seq", *outcome).agg(F.sum("keys").alias("keys"))
            .join(loads.select("seq", "load_id"), "seq")
            .select(F.col("load_id").cast("int"), *[F.col(c).cast("long") for c in (*outcome, "keys")]))

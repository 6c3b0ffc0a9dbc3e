"""Reading the history table back: states on a day, differences between
days, returning rows, undone corrections and version chains."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.operators.changes import (APPEARED, DELETE, INSERT, UPDATE, VANISHED, change_rows, correction_pairs,
                                        history_from_changes, mark_pairs, predecessors, state_as_of)
from tidemark.session import shared_folder
from tidemark.sources.feed import collect_control, control_table
from tidemark.spec import FeedSpec, MOVEMENTS


def state_on(history: DataFrame, day, spec: FeedSpec = MOVEMENTS) -> DataFrame:
    """The data columns and valid_from of the versions valid on ``day``."""
    return state_as_of(history, day, spec).select(*spec.data_columns, "valid_from")


def state_change_between(history: DataFrame, d1, d2, spec: FeedSpec = MOVEMENTS) -> DataFrame:
    """Rows valid on d2 but not on d1 ('added') and the reverse ('removed'),
    compared by row_hash, whatever happened in between."""
    s1 = state_as_of(history, d1, spec).select("row_hash", *spec.data_columns)
    s2 = state_as_of(history, d2, spec).select("row_hash", *spec.data_columns)
    added = s2.join(s1.select("row_hash"), "row_hash", "left_anti").withColumn("side", F.lit("added"))
    removed = s1.join(s2.select("row_hash"), "row_hash", "left_anti").withColumn("side", F.lit("removed"))
    return added.unionByName(removed).select("side", *spec.data_columns)


def history_as_of_load(history: DataFrame, loads: DataFrame, load_id: int) -> DataFrame:
    """History as it stood right after ``load_id``: later rows are left out and
    a validity closed by a later load is open again."""
    cutoff = loads.where(F.col("load_id") <= load_id).agg(F.max("snapshot_date")).first()[0]
    rows = history.where(F.col("load_id") <= load_id)
    valid_to = F.when(F.col("valid_to") <= F.lit(cutoff).cast("date"), F.col("valid_to"))
    cols = [valid_to.alias("valid_to") if c == "valid_to" else F.col(c) for c in history.columns if c != "seq"]
    return rows.select(*cols)


def thin_history(history: DataFrame, kept: DataFrame, spec: FeedSpec = MOVEMENTS) -> DataFrame:
    """The history as if only some of its loads had been applied, with the changes between two of them merged.

    ``kept`` has ``load_id`` and ``snapshot_date`` of those loads, one for each date, the last load among them.  A
    version begins and ends with the first kept load from its own dates on.  What begins and ends with the same one
    leaves no trace, so only changes are read, and no snapshot is needed."""
    days = sorted((r["snapshot_date"], r["load_id"]) for r in collect_control(kept.select("snapshot_date", "load_id")))
    dates = F.array(*[F.lit(day) for day, _ in days]).cast("array<date>")
    rows = history.where(F.col("operation") != DELETE)
    at = lambda day: F.size(F.filter(dates, lambda d: d < day)) + 1
    steps = F.array(F.struct(at(F.col("valid_from")).alias("seq"), F.lit(1).alias("_step")),
                    F.struct(F.when(F.col("valid_to").isNotNull(), at(F.col("valid_to"))).alias("seq"), F.lit(-1).alias("_step")))
    net = (rows.select("row_hash", *spec.data_columns, F.inline(steps)).where("seq IS NOT NULL")
           .groupBy("row_hash", "seq", *spec.data_columns).agg(F.sum("_step").alias("_step")).where("_step != 0"))
    delta = net.select("seq", F.when(F.col("_step") > 0, APPEARED).otherwise(VANISHED).alias("side"), "row_hash",
                       *spec.data_columns)
    loads = control_table(history.sparkSession, [(seq, *load) for seq, load in enumerate(days, start=1)],
                          T.StructType([T.StructField("seq", T.IntegerType()), *kept.select("snapshot_date", "load_id").schema]))
    marked = mark_pairs(delta, correction_pairs(delta, spec)).join(F.broadcast(loads), "seq")
    return history_from_changes(change_rows(marked, spec), spec)


def restored_rows(history: DataFrame, loads: DataFrame, spec: FeedSpec = MOVEMENTS) -> DataFrame:
    """Versions that vanished in one load and came back unchanged in a later
    one: the returning row, its load, and the load where it had gone."""
    versions = history.where(F.col("operation").isin(INSERT, UPDATE))
    w = Window.partitionBy("row_hash").orderBy("seq")
    marked = versions.withColumn("_gone_on", F.lag("valid_to").over(w))
    gone = loads.select(F.col("snapshot_date").alias("_gone_on"), F.col("load_id").alias("gone_load_id"))
    return (marked.where(F.col("_gone_on").isNotNull()).join(gone, "_gone_on", "left")
            .select(F.col("load_id").cast("int"), "operation", F.col("gone_load_id").cast("int"), *spec.data_columns))


def reverted_corrections(history: DataFrame, spec: FeedSpec = MOVEMENTS) -> DataFrame:
    """UPDATE rows that restore the values an earlier UPDATE replaced (A to B
    and back to A), following predecessor links, not hashes alone."""
    links = predecessors(history, spec).select(
        F.col("u.row_hash").alias("u_hash"), F.col("u.load_id").alias("u_load"),
        F.col("p.row_hash").alias("p_hash"), F.col("p.load_id").alias("p_load"),
        F.col("p.operation").alias("p_op"),
        *[F.col(f"u.{c}").alias(c) for c in spec.data_columns])
    # The predecessor's own predecessor, keyed by the predecessor's identity.
    back = predecessors(history, spec).select(
        F.col("u.row_hash").alias("p_hash"), F.col("u.load_id").alias("p_load"),
        F.col("p.row_hash").alias("pp_hash"))
    return (links.where(F.col("p_op") == UPDATE).join(back, ["p_hash", "p_load"])
            .where(F.col("pp_hash") == F.col("u_hash"))
            .select(F.col("u_load").cast("int").alias("load_id"), F.col("p_load").cast("int").alias("undone_load_id"),
                    *spec.data_columns))


def correction_chains(history: DataFrame, spec: FeedSpec = MOVEMENTS) -> DataFrame:
    """For each corrected version, the first version of its chain of
    corrections (``anc_hash``, ``anc_load``) and the distance to it.

    Chains are followed by pointer jumping: every version keeps a link to an
    ancestor and the distance to it, and each round replaces the link by the
    ancestor's own link.  The number of rounds is the logarithm of the longest
    chain, and each round is one join on the version identity."""
    shared_folder(history.sparkSession)  # checkpoints below need the shared folder
    preds = predecessors(history, spec).select(
        F.col("u.row_hash").alias("row_hash"), F.col("u.load_id").alias("load_id"),
        F.col("p.row_hash").alias("anc_hash"), F.col("p.load_id").alias("anc_load"))
    # First versions point nowhere and stay out of the rounds, so that no join meets their missing link.
    nodes = preds.withColumn("dist", F.lit(1))
    while True:
        step = nodes.alias("n").join(
            nodes.select(F.col("row_hash").alias("anc_hash"), F.col("load_id").alias("anc_load"),
                         F.col("anc_hash").alias("a2_hash"), F.col("anc_load").alias("a2_load"),
                         F.col("dist").alias("a2_dist")),
            ["anc_hash", "anc_load"], "left")
        jump = F.col("a2_hash").isNotNull()
        nodes = step.select(
            "row_hash", "load_id",
            F.when(jump, F.col("a2_hash")).otherwise(F.col("anc_hash")).alias("anc_hash"),
            F.when(jump, F.col("a2_load")).otherwise(F.col("anc_load")).alias("anc_load"),
            (F.col("dist") + F.when(jump, F.col("a2_dist")).otherwise(F.lit(0))).alias("dist"))
        nodes = nodes.checkpoint(eager=True)
        moving = nodes.alias("x").join(
            nodes.select(F.col("row_hash").alias("anc_hash"), F.col("load_id").alias("anc_load"),
                         F.col("anc_hash").alias("nxt")), ["anc_hash", "anc_load"]).where(F.col("nxt").isNotNull())
        if moving.isEmpty():
            return nodes


def version_lineage(history: DataFrame, spec: FeedSpec = MOVEMENTS) -> DataFrame:
    """For each current version, the length of its chain of corrections and
    the date the chain began."""
    versions = history.where(F.col("operation") != DELETE).select(
        "row_hash", "load_id", "valid_from", "valid_to", *spec.data_columns)
    roots = versions.select(F.col("row_hash").alias("anc_hash"), F.col("load_id").alias("anc_load"),
                            F.col("valid_from").alias("anc_from"))
    current = versions.where(F.col("valid_to").isNull())
    chain = correction_chains(history, spec).join(roots, ["anc_hash", "anc_load"])
    return (current.join(chain.select("row_hash", "load_id", "dist", "anc_from"), ["row_hash", "load_id"], "left")
            .select(*spec.data_columns, "valid_from",
                    (F.coalesce(F.col("dist"), F.lit(0)) + 1).cast("int").alias("versions"),
                    F.coalesce(F.col("anc_from"), F.col("valid_from")).alias("first_valid_from")))

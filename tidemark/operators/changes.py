"""Snapshot diff, correction pairing and the SCD history.

Every successful load ``seq`` (1, 2, ... in load order) holds a staged
snapshot, and after the load the current state *is* that snapshot.  So the
change of load ``seq`` is the difference between the snapshots ``seq - 1`` and
``seq`` by ``row_hash``, and all loads' changes come out of one shuffle: a
window per ``row_hash`` over the loads in which the hash is present.

A vanished and an appeared row form a correction pair when their business key
(no NULL part) has exactly one of each in that load.  Pairs are found with a
grouped aggregate (map-side combined, so a hot key costs one partial row per
task) and joined back on ``row_hash``, whose values are spread evenly.

History is append-only: each load adds INSERT, UPDATE and DELETE rows, plus an
internal SUPERSEDED row for the old side of each correction, and the end of a
version's validity is the start of the next change of the same hash.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.spec import FeedSpec, MOVEMENTS

APPEARED = "appeared"
VANISHED = "vanished"
INSERT = "INSERT"
UPDATE = "UPDATE"
DELETE = "DELETE"
SUPERSEDED = "SUPERSEDED"


def presence_delta(staged: DataFrame, last_seq: int, base_seq: int = 0,
                   spec: FeedSpec = MOVEMENTS) -> DataFrame:
    """Rows that appeared or vanished in each load.

    ``staged`` holds ``seq``, ``row_hash`` and the data columns of every
    snapshot in the sequence.  Rows at ``base_seq`` are the state before the
    first load to report (empty when ``base_seq`` is 0); a hash is *appeared* at
    ``seq`` when it was absent at ``seq - 1`` and *vanished* at ``seq + 1`` when
    it is absent there.  Output: seq, side, row_hash and the data columns."""
    data = list(spec.data_columns)
    w = Window.partitionBy("row_hash").orderBy("seq")
    seq = F.col("seq")
    prev_seq = F.lag("seq").over(w)
    next_seq = F.lead("seq").over(w)
    marked = staged.select("seq", "row_hash", *data, prev_seq.alias("_prev"), next_seq.alias("_next"))
    appeared = (seq > base_seq) & (F.col("_prev").isNull() | (F.col("_prev") != seq - 1))
    vanished = (seq < last_seq) & (F.col("_next").isNull() | (F.col("_next") != seq + 1))
    events = F.filter(F.array(
        F.when(appeared, F.struct(seq.alias("_seq"), F.lit(APPEARED).alias("side"))),
        F.when(vanished, F.struct((seq + 1).alias("_seq"), F.lit(VANISHED).alias("side"))),
    ), lambda e: e.isNotNull())
    return (marked.where(appeared | vanished)
            .select("row_hash", *data, F.inline(events))
            .select(F.col("_seq").cast("int").alias("seq"), "side", "row_hash", *data))


def key_complete(key: list[str] | tuple[str, ...]) -> Column:
    """True when no part of the key is NULL."""
    cond = F.lit(True)
    for k in key:
        cond = cond & F.col(k).isNotNull()
    return cond


def side_counts(delta: DataFrame, key: list[str] | tuple[str, ...], by: tuple[str, ...] = ("seq",),
                complete_only: bool = True) -> DataFrame:
    """Per load and business key: vanished (m) and appeared (n) rows, plus the
    hash of each side when it is alone.  Keys with a NULL part are dropped
    unless ``complete_only`` is false, in which case NULLs group together."""
    src = delta.where(key_complete(key)) if complete_only else delta
    is_new = F.col("side") == APPEARED
    is_old = F.col("side") == VANISHED
    return src.groupBy(*by, *key).agg(
        F.count_if(is_old).alias("vanished"),
        F.count_if(is_new).alias("appeared"),
        F.max(F.when(is_old, F.col("row_hash"))).alias("old_hash"),
        F.max(F.when(is_new, F.col("row_hash"))).alias("new_hash"),
    )


def correction_pairs(delta: DataFrame, spec: FeedSpec = MOVEMENTS, key: tuple[str, ...] | None = None) -> DataFrame:
    """One row per correction: seq, the key, old_hash and new_hash."""
    key = tuple(key or spec.business_key)
    counts = side_counts(delta, key)
    return (counts.where((F.col("vanished") == 1) & (F.col("appeared") == 1))
            .select("seq", *key, "old_hash", "new_hash"))


def mark_pairs(delta: DataFrame, pairs: DataFrame) -> DataFrame:
    """Add ``partner_hash`` (the other side of the correction, NULL when the
    row is not paired) and ``paired`` to the delta rows."""
    links = pairs.select("seq", F.inline(F.array(
        F.struct(F.col("new_hash").alias("row_hash"), F.col("old_hash").alias("partner_hash")),
        F.struct(F.col("old_hash").alias("row_hash"), F.col("new_hash").alias("partner_hash")),
    )))
    return (delta.join(links, ["seq", "row_hash"], "left")
            .withColumn("paired", F.col("partner_hash").isNotNull()))


def change_rows(marked: DataFrame, spec: FeedSpec = MOVEMENTS) -> DataFrame:
    """History rows a load appends, with the internal SUPERSEDED rows that
    close the old side of each correction.  Needs seq, load_id, snapshot_date."""
    side = F.col("side")
    op = (F.when((side == APPEARED) & F.col("paired"), F.lit(UPDATE))
          .when(side == APPEARED, F.lit(INSERT))
          .when(F.col("paired"), F.lit(SUPERSEDED))
          .otherwise(F.lit(DELETE)))
    return marked.select(
        "seq", "row_hash",
        F.when(op == UPDATE, F.col("partner_hash")).alias("previous_row_hash"),
        op.alias("operation"),
        *spec.data_columns,
        F.col("snapshot_date").alias("valid_from"),
        F.col("load_id").cast("int").alias("load_id"),
    )


HISTORY_COLUMNS = ("row_hash", "previous_row_hash", "operation", "client_id", "date", "product", "type",
                   "fund", "amount", "description", "commercial_name", "valid_from", "valid_to", "load_id")


def history_from_changes(changes: DataFrame, spec: FeedSpec = MOVEMENTS, keep_seq: bool = False) -> DataFrame:
    """The history table: each change row is valid until the next change of
    the same hash, which closes a version when its hash vanishes and a
    tombstone when its hash returns.  SUPERSEDED rows only close versions."""
    w = Window.partitionBy("row_hash").orderBy("seq")
    closed = changes.withColumn("valid_to", F.lead("valid_from").over(w))
    cols = ["row_hash", "previous_row_hash", "operation", *spec.data_columns, "valid_from", "valid_to", "load_id"]
    if keep_seq:
        cols.append("seq")
    return closed.where(F.col("operation") != SUPERSEDED).select(*cols)


def open_versions(history: DataFrame, spec: FeedSpec = MOVEMENTS) -> DataFrame:
    """The current table rebuilt from history: open rows that are not tombstones."""
    return (history.where(F.col("valid_to").isNull() & (F.col("operation") != DELETE))
            .select("row_hash", *spec.data_columns, "valid_from"))


def state_as_of(history: DataFrame, day, spec: FeedSpec = MOVEMENTS) -> DataFrame:
    """Time travel: the versions valid on ``day`` (a date or a date Column).
    On the day of a load only that load's versions count."""
    d = F.lit(day).cast("date") if not isinstance(day, Column) else day
    return history.where(
        (F.col("operation") != DELETE) & (F.col("valid_from") <= d)
        & (F.col("valid_to").isNull() | (F.col("valid_to") > d)))


def predecessors(history: DataFrame, spec: FeedSpec = MOVEMENTS) -> DataFrame:
    """UPDATE rows joined to the version they replaced: the non-DELETE row of
    the previous hash whose validity ended when the update began.  The link
    uses both the hash and the date, so a hash that comes back (A, B, A) is
    never matched to the wrong version."""
    u = history.where(F.col("operation") == UPDATE).alias("u")
    p = history.where(F.col("operation") != DELETE).alias("p")
    return u.join(p, (F.col("u.previous_row_hash") == F.col("p.row_hash"))
                  & (F.col("p.valid_to") == F.col("u.valid_from")), "inner")

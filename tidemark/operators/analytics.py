"""Reports over the history and current tables: what each load changed,
how money flows in the current state, and how data problems weigh on it.

All functions take DataFrames and return DataFrames; they are grouped
aggregates, so Spark combines them map-side before the one shuffle on the
report's grouping key.  Money totals are exact decimal sums in currency units.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.functions.money import MONEY_TOTAL, money_sum, money_sum_or_zero, net_flow
from tidemark.operators.changes import APPEARED, DELETE, INSERT, UPDATE, VANISHED, predecessors
from tidemark.operators.ranks import exact_medians
from tidemark.spec import FeedSpec, MOVEMENTS

# Label of rows without a commercial entity in the entity report.
NO_ENTITY_LABEL = "(no informado)"
# Width of the amount histogram's buckets, in currency units.
HISTOGRAM_WIDTH = 5_000_000


def _pct(part: Column, whole: Column) -> Column:
    """100 * part / whole as a double, NULL when whole is 0."""
    return F.try_divide(part.cast("double") * 100.0, whole.cast("double"))


def _is(op: str) -> Column:
    return F.col("operation") == op


# -- what each load changed -------------------------------------------------

def changes_by_date(history: DataFrame) -> DataFrame:
    """Per load and movement date: deleted, corrected and new rows."""
    return history.groupBy("load_id", "date").agg(
        F.count_if(_is(DELETE)).cast("long").alias("deleted"),
        F.count_if(_is(UPDATE)).cast("long").alias("corrected"),
        F.count_if(_is(INSERT)).cast("long").alias("new"),
    ).select(F.col("load_id").cast("int"), "date", "deleted", "corrected", "new")


def clients_held(delta: DataFrame, loads: DataFrame) -> DataFrame:
    """``seq`` and ``clients``: distinct clients in the state after each load.

    A client enters the state with its first row and leaves with its last, so only changes are read."""
    sign = F.when(F.col("side") == APPEARED, F.lit(1)).otherwise(F.lit(-1))
    moved = delta.where("client_id IS NOT NULL").groupBy("client_id", "seq").agg(F.sum(sign).alias("_moved"))
    so_far = Window.partitionBy("client_id").orderBy("seq").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    rows = F.col("_rows")
    steps = (moved.withColumn("_rows", F.sum("_moved").over(so_far)).groupBy("seq")
             .agg(F.sum((rows > 0).cast("int") - (rows > F.col("_moved")).cast("int")).alias("_step")))
    # One row per load.
    running = Window.orderBy("seq").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return (loads.select("seq").join(steps, "seq", "left")
            .select("seq", F.coalesce(F.sum("_step").over(running), F.lit(0)).cast("long").alias("clients")))


def late_arrivals(history: DataFrame, loads: DataFrame, delta: DataFrame) -> DataFrame:
    """Per load after the first: share of inserts dated before the snapshot,
    clients touched by the load, and clients in the state before it."""
    later = loads.where(F.col("seq") > 1).select("seq", "load_id", "snapshot_date")
    appended = history.groupBy("load_id").agg(
        F.count_if(_is(INSERT) & (F.col("date") < F.col("valid_from"))).alias("_backdated"),
        F.count_if(_is(INSERT)).alias("_inserts"),
        F.count_distinct("client_id").alias("clients_changed"))
    before = clients_held(delta, loads).select((F.col("seq") + 1).alias("seq"), F.col("clients").alias("clients_before"))
    return (later.join(appended, "load_id", "left").join(before, "seq", "left")
            .select(F.col("load_id").cast("int"),
                    _pct(F.col("_backdated"), F.col("_inserts")).alias("pct_backdated"),
                    F.coalesce(F.col("clients_changed"), F.lit(0)).cast("long").alias("clients_changed"),
                    F.coalesce(F.col("clients_before"), F.lit(0)).cast("long").alias("clients_before")))


def churn_by_product(delta: DataFrame, loads: DataFrame) -> DataFrame:
    """Per load and product of the previous state: rows and the shares that
    stayed, were corrected or were deleted.

    A product's rows are a running sum of its changes and hold until its next
    change, so no state is read."""
    gone = F.col("side") == VANISHED
    per = delta.groupBy("product", "seq").agg(
        F.sum(F.when(gone, F.lit(-1)).otherwise(F.lit(1))).alias("_moved"),
        F.count_if(gone & F.col("paired")).alias("_corrected"),
        F.count_if(gone & ~F.col("paired")).alias("_deleted"))
    w = Window.partitionBy("product").orderBy("seq")
    last_seq = loads.agg(F.max("seq")).first()[0] or 0
    held = per.select(
        "product", (F.col("seq") + 1).alias("_from"), F.lead("seq").over(w).alias("_next"),
        F.sum("_moved").over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow)).alias("rows"),
        *[F.lead(c).over(w).alias(c) for c in ("_corrected", "_deleted")])
    each = held.where((F.col("rows") > 0) & (F.col("_from") <= last_seq)).withColumn(
        "seq", F.explode(F.sequence("_from", F.coalesce("_next", F.lit(last_seq)))))
    rows = F.col("rows")
    corrected, deleted = (F.when(F.col("seq") == F.col("_next"), F.col(c)).otherwise(F.lit(0))
                          for c in ("_corrected", "_deleted"))
    return each.join(loads.select("seq", "load_id"), "seq").select(
        F.col("load_id").cast("int"), "product", rows.cast("long").alias("rows"),
        _pct(rows - corrected - deleted, rows).alias("pct_unchanged"),
        _pct(corrected, rows).alias("pct_corrected"), _pct(deleted, rows).alias("pct_deleted"))


def _flow_columns(spec: FeedSpec) -> dict[str, Column]:
    amount = F.col(spec.amount_column)
    inflow = F.col(spec.direction_column) == spec.inflow_code
    outflow = F.col(spec.direction_column) == spec.outflow_code
    return {"inflow": F.when(inflow, amount), "outflow": F.when(outflow, amount), "net": net_flow(spec)}


def state_totals_by_load(delta: DataFrame, loads: DataFrame, spec: FeedSpec = MOVEMENTS) -> DataFrame:
    """Rows, inflow, outflow and net of the state after every load.

    The state after load k is the state after load k-1 plus what appeared
    minus what vanished, so the totals are running sums of per-load delta
    aggregates: the work is proportional to the changes, not to the states."""
    sign = F.when(F.col("side") == APPEARED, F.lit(1)).otherwise(F.lit(-1))
    flows = _flow_columns(spec)
    aggs = [F.sum(sign).alias("d_rows")]
    for name, value in flows.items():
        aggs.append(F.sum(sign * value).alias(f"d_{name}"))
        aggs.append(F.sum(F.when(value.isNotNull(), sign)).alias(f"d_{name}_n"))
    per_load = delta.groupBy("seq").agg(*aggs)
    w = Window.orderBy("seq").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    # One row per load: the running window runs over a table of load count rows.
    joined = loads.select("seq", "load_id", "snapshot_date").join(per_load, "seq", "left")
    out = [F.col("seq"), F.col("load_id").cast("int"), "snapshot_date",
           F.coalesce(F.sum("d_rows").over(w), F.lit(0)).cast("long").alias("rows")]
    for name in flows:
        total = F.sum(F.coalesce(F.col(f"d_{name}"), F.lit(0))).over(w)
        present = F.sum(F.coalesce(F.col(f"d_{name}_n"), F.lit(0))).over(w)
        out.append(F.when(present > 0, total).cast(MONEY_TOTAL).alias(name))
    return joined.select(*out)


def flow_reports(states: DataFrame, spec: FeedSpec = MOVEMENTS,
                 dimensions: tuple[str, ...] = ("product", "fund", "commercial_name", "date")) -> DataFrame:
    """Rows, flows and missing amounts of each state by each value of each dimension; rows without a value are a group.

    Rows are first summed up by all dimensions together, so that only those sums are dealt out to the dimensions."""
    measures = {"rows": F.count(F.lit(1)), "missing_amounts": F.count_if(F.col(spec.amount_column).isNull())}
    measures |= {name: F.sum(value) for name, value in _flow_columns(spec).items()}
    cells = states.groupBy("seq", *dimensions).agg(*[m.alias(f"_{name}") for name, m in measures.items()])
    entries = F.array(*[F.struct(F.lit(d).alias("dimension"), F.col(d).cast("string").alias("value")) for d in dimensions])
    totals = {name: F.sum(f"_{name}").cast("long" if name in ("rows", "missing_amounts") else MONEY_TOTAL) for name in measures}
    return (cells.select("seq", F.inline(entries), *[f"_{name}" for name in measures]).groupBy("seq", "dimension", "value")
            .agg(*[totals[name].alias(name) for name in ("rows", "inflow", "outflow", "net", "missing_amounts")]))


def change_offsetting(delta: DataFrame, loads: DataFrame, spec: FeedSpec = MOVEMENTS) -> DataFrame:
    """How much of each load's change in net flow cancels out within the total, between products and between clients.

    Per load after the first and level: the groups with rows before or after it, those whose net changed, and the
    sum of the changes with and without their signs.  A group's rows are a running sum of its changes, so no state
    is read; rows without a product or client are a group."""
    sign = F.when(F.col("side") == APPEARED, F.lit(1)).otherwise(F.lit(-1))
    cells = delta.groupBy("seq", "product", "client_id").agg(
        F.sum(sign).alias("_moved"), F.coalesce(F.sum(sign * net_flow(spec)), F.lit(0)).alias("_change"))
    levels = {"total": F.lit(None).cast("string"), "product": F.col("product"), "client": F.col("client_id")}
    groups = F.array(*[F.struct(F.lit(name).alias("level"), value.alias("_group")) for name, value in levels.items()])
    moved = (cells.select("seq", "_moved", "_change", F.inline(groups)).groupBy("level", "_group", "seq")
             .agg(F.sum("_moved").alias("_moved"), F.sum("_change").alias("_change")))
    so_far = Window.partitionBy("level", "_group").orderBy("seq").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    rows, change = F.col("_rows"), F.col("_change")
    steps = moved.withColumn("_rows", F.sum("_moved").over(so_far)).groupBy("level", "seq").agg(
        F.count_if(rows == F.col("_moved")).alias("_entered"), F.count_if(rows == 0).alias("_left"),
        F.count_if(change != 0).alias("_changed"), F.sum(change).alias("_net"), F.sum(F.abs(change)).alias("_gross"))
    # One row per load and level.
    each = loads.select("seq", "load_id", F.explode(F.array(*map(F.lit, levels))).alias("level"))
    earlier = Window.partitionBy("level").orderBy("seq").rowsBetween(Window.unboundedPreceding, -1)
    count = lambda c: F.coalesce(c, F.lit(0)).cast("long")
    before = F.sum(count(F.col("_entered")) - count(F.col("_left"))).over(earlier)
    return (each.join(steps, ["level", "seq"], "left").withColumn("_before", before).where("seq > 1")
            .select(F.col("load_id").cast("int"), "level", (count(F.col("_before")) + count(F.col("_entered"))).alias("groups"),
                    count(F.col("_changed")).alias("groups_changed"),
                    *[F.coalesce(F.col(f"_{c}"), F.lit(0)).cast(MONEY_TOTAL).alias(f"{c}_change") for c in ("net", "gross")]))


def snapshot_totals(delta: DataFrame, loads: DataFrame, spec: FeedSpec = MOVEMENTS) -> DataFrame:
    return state_totals_by_load(delta, loads, spec).drop("seq")


def state_series(delta: DataFrame, loads: DataFrame, spec: FeedSpec = MOVEMENTS) -> DataFrame:
    """Rows and net of the state valid on every calendar day from the first
    to the last load: each load's totals hold until the next load's date."""
    totals = state_totals_by_load(delta, loads, spec)
    w = Window.orderBy("seq")
    nxt = F.lead("snapshot_date").over(w)
    spans = totals.select("snapshot_date", "rows", "net",
                          F.coalesce(F.date_sub(nxt, 1), F.col("snapshot_date")).alias("_until"))
    return spans.select(
        F.explode(F.sequence(F.col("snapshot_date"), F.col("_until"))).alias("day"), "rows", "net",
        "snapshot_date",
    ).select("day", "rows", "net", (F.col("day") == F.col("snapshot_date")).alias("loaded_on_day"))


def correction_pairs_with_amounts(history: DataFrame) -> DataFrame:
    """UPDATE rows and their predecessors, as (load_id, new_amount, old_amount)."""
    return predecessors(history).select(
        F.col("u.load_id").alias("load_id"), F.col("u.amount").alias("new_amount"),
        F.col("p.amount").alias("old_amount"), F.col("u.description").alias("new_description"),
        F.col("p.description").alias("old_description"),
        F.col("u.commercial_name").alias("new_commercial_name"),
        F.col("p.commercial_name").alias("old_commercial_name"))


def amount_corrections(history: DataFrame) -> DataFrame:
    """Corrections whose two amounts are known and differ."""
    pairs = correction_pairs_with_amounts(history)
    return pairs.where(F.col("new_amount").isNotNull() & F.col("old_amount").isNotNull()
                       & (F.col("new_amount") != F.col("old_amount")))


def correction_magnitude(history: DataFrame) -> DataFrame:
    """Per load: count, exact medians of the change and of the old amount,
    increases, decreases and sign changes (zero is a sign of its own)."""
    new, old = F.col("new_amount"), F.col("old_amount")
    c = amount_corrections(history)
    counts = c.groupBy("load_id").agg(
        F.count(F.lit(1)).cast("long").alias("corrections"), F.count_if(new > old).cast("long").alias("ups"),
        F.count_if(new < old).cast("long").alias("downs"),
        F.count_if(F.signum(new) != F.signum(old)).cast("long").alias("sign_changes"))
    sizes = c.select("load_id", F.inline(F.array(
        F.struct(F.lit("change").alias("of"), F.abs(new - old).alias("size")),
        F.struct(F.lit("old").alias("of"), F.abs(old).cast("decimal(19,2)").alias("size")))))
    medians = exact_medians(sizes, ["load_id", "of"], "size").groupBy("load_id").agg(
        F.max(F.when(F.col("of") == "change", F.col("median"))).alias("median_abs_change"),
        F.max(F.when(F.col("of") == "old", F.col("median"))).alias("median_abs_old"))
    return counts.join(medians, "load_id").select(
        F.col("load_id").cast("int"), "corrections", "median_abs_change", "median_abs_old", "ups", "downs", "sign_changes")


def approx_correction_median(history: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """As ``correction_magnitude``'s medians, estimated with bounded memory
    per load (rank error about count / accuracy)."""
    c = amount_corrections(history)
    change = F.abs(F.col("new_amount") - F.col("old_amount")).cast("double")
    return c.groupBy("load_id").agg(
        F.count(F.lit(1)).cast("long").alias("corrections"),
        F.percentile_approx(change, 0.5, accuracy).cast("double").alias("approx_median_change"),
        F.percentile_approx(F.abs(F.col("old_amount")).cast("double"), 0.5, accuracy)
        .cast("double").alias("approx_median_old"),
    ).select(F.col("load_id").cast("int"), "corrections", "approx_median_change", "approx_median_old")


def corrected_fields(history: DataFrame) -> DataFrame:
    """Per load: which fields the corrections changed (NULL-safe), and the
    amounts filled in or emptied."""
    p = correction_pairs_with_amounts(history)

    def differs(a: str) -> Column:
        return ~F.col(f"new_{a}").eqNullSafe(F.col(f"old_{a}"))
    return p.groupBy("load_id").agg(
        F.count(F.lit(1)).cast("long").alias("corrections"),
        F.count_if(differs("amount")).cast("long").alias("amount"),
        F.count_if(differs("description")).cast("long").alias("description"),
        F.count_if(differs("commercial_name")).cast("long").alias("commercial_name"),
        F.count_if(differs("amount") & differs("description")).cast("long").alias("amount_and_description"),
        F.count_if(F.col("old_amount").isNull() & F.col("new_amount").isNotNull()).cast("long").alias("amount_filled"),
        F.count_if(F.col("old_amount").isNotNull() & F.col("new_amount").isNull()).cast("long").alias("amount_emptied"),
    ).select(F.col("load_id").cast("int"), "corrections", "amount", "description", "commercial_name",
             "amount_and_description", "amount_filled", "amount_emptied")


def change_age(history: DataFrame, first_load_id: int) -> DataFrame:
    """How many days before the snapshot the rows each load appended are
    dated, per load and operation."""
    rows = history.where(F.col("load_id") != first_load_id)
    return rows.groupBy("load_id", "operation",
                        F.datediff(F.col("valid_from"), F.col("date")).alias("days_back")).agg(
        F.count(F.lit(1)).cast("long").alias("rows")
    ).select(F.col("load_id").cast("int"), "operation", F.col("days_back").cast("int"), "rows")


def client_change_log(history: DataFrame) -> DataFrame:
    """Per load and client: inserted, corrected and deleted rows."""
    return history.groupBy("load_id", "client_id").agg(
        F.count_if(_is(INSERT)).cast("long").alias("inserted"),
        F.count_if(_is(UPDATE)).cast("long").alias("corrected"),
        F.count_if(_is(DELETE)).cast("long").alias("deleted"),
    ).select(F.col("load_id").cast("int"), "client_id", "inserted", "corrected", "deleted")


# -- the current state ----------------------------------------------------------

def current_overview(current: DataFrame, spec: FeedSpec = MOVEMENTS) -> DataFrame:
    rows = F.count(F.lit(1))
    return current.agg(
        rows.cast("long").alias("rows"),
        F.count_distinct("client_id").cast("long").alias("clients"),
        F.min(spec.date_column).alias("min_date"), F.max(spec.date_column).alias("max_date"),
        _pct(F.count_if(F.col(spec.direction_column) == spec.inflow_code), rows).alias("pct_inflow"),
        money_sum(net_flow(spec)).alias("net"),
    )


def net_by_product(current: DataFrame, spec: FeedSpec = MOVEMENTS) -> DataFrame:
    flows = _flow_columns(spec)
    return current.groupBy("product").agg(
        F.count(F.lit(1)).cast("long").alias("rows"),
        money_sum(flows["inflow"]).alias("inflow"), money_sum(flows["outflow"]).alias("outflow"),
        money_sum(flows["net"]).alias("net"))


def net_by_fund(current: DataFrame, spec: FeedSpec = MOVEMENTS) -> DataFrame:
    return current.groupBy("fund").agg(
        F.count(F.lit(1)).cast("long").alias("rows"), money_sum(net_flow(spec)).alias("net"))


def volume_by_entity(current: DataFrame, spec: FeedSpec = MOVEMENTS) -> DataFrame:
    """Rows, traded volume (sum of absolute amounts) and net per entity; rows
    without an entity are reported under a label."""
    entity = F.coalesce(F.col("commercial_name"), F.lit(NO_ENTITY_LABEL)).alias("entity")
    return current.groupBy(entity).agg(
        F.count(F.lit(1)).cast("long").alias("rows"),
        money_sum(F.abs(F.col(spec.amount_column))).alias("volume"),
        money_sum(net_flow(spec)).alias("net"))


def client_net_split(current: DataFrame, spec: FeedSpec = MOVEMENTS) -> DataFrame:
    """Clients with a positive and with a negative net; zero or unknown net
    counts in neither.  Two-level aggregate: per client, then global."""
    per_client = current.groupBy("client_id").agg(F.sum(net_flow(spec)).alias("_net"))
    return per_client.agg(F.count_if(F.col("_net") > 0).cast("long").alias("positive"),
                          F.count_if(F.col("_net") < 0).cast("long").alias("negative"))


def daily_flow(current: DataFrame, spec: FeedSpec = MOVEMENTS) -> DataFrame:
    d = F.col(spec.date_column)
    return current.groupBy(d.alias("date")).agg(
        F.count(F.lit(1)).cast("long").alias("rows"), money_sum(net_flow(spec)).alias("net"),
    ).select("date", F.date_format("date", "EEEE").alias("weekday"), "rows", "net")


def quality_impact(current: DataFrame, spec: FeedSpec = MOVEMENTS) -> DataFrame:
    """Negative amounts, missing amounts and rows without an entity, and what
    they would change in the net flow."""
    amount = F.col(spec.amount_column)
    rows = F.count(F.lit(1))
    agg = current.agg(
        F.count_if(amount < 0).cast("long").alias("negative_rows"),
        money_sum_or_zero(F.when(amount < 0, amount)).alias("negative_sum"),
        money_sum(net_flow(spec)).alias("net"),
        F.count_if(amount.isNull()).cast("long").alias("null_amount_rows"),
        F.try_divide(F.sum(F.abs(amount)).cast("double"), F.count(amount).cast("double")).alias("_mean_abs"),
        _pct(F.count_if(F.col("commercial_name").isNull()), rows).alias("pct_no_entity"),
    )
    return agg.select(
        "negative_rows", "negative_sum", "net",
        (F.col("net") - F.col("negative_sum") * 2).cast(MONEY_TOTAL).alias("net_if_sign_error"),
        "null_amount_rows",
        (F.col("null_amount_rows").cast("double") * F.col("_mean_abs")).alias("estimated_null_volume"),
        "pct_no_entity")


def amount_histogram(current: DataFrame, width: int = HISTOGRAM_WIDTH, spec: FeedSpec = MOVEMENTS) -> DataFrame:
    """Rows per bucket of ``width`` currency units, labelled by the lower
    bound in millions; negative amounts floor downwards."""
    amount = F.col(spec.amount_column)
    bucket = F.floor(amount / F.lit(width))
    return (current.where(amount.isNotNull())
            .groupBy((bucket * F.lit(width // 1_000_000)).cast("long").alias("bucket_from_millions"))
            .agg(F.count(F.lit(1)).cast("long").alias("rows")))


def approx_amount_quantiles(current: DataFrame, accuracy: int = 10_000, spec: FeedSpec = MOVEMENTS) -> DataFrame:
    """Median, 90th and 99th percentile of the amount per product, estimated
    in bounded memory per group; each is one of the group's amounts."""
    amount = F.col(spec.amount_column)
    q = F.percentile_approx(amount, [0.5, 0.9, 0.99], accuracy)
    return (current.where(amount.isNotNull()).groupBy("product")
            .agg(F.count(F.lit(1)).cast("long").alias("rows"), q.alias("_q"))
            .select("product", "rows", *[F.col("_q")[i].cast(spec.amount_type).alias(n)
                                          for i, n in enumerate(["p50", "p90", "p99"])]))


def client_running_net(current: DataFrame, spec: FeedSpec = MOVEMENTS) -> DataFrame:
    """Running net per client over movement dates.  Rows are first reduced to
    one per client and date, so the window per client spans at most the
    number of distinct dates, however many rows a client holds."""
    d = F.col(spec.date_column)
    daily = (current.where(d.isNotNull()).groupBy("client_id", d.alias("date"))
             .agg(money_sum_or_zero(net_flow(spec)).alias("day_net")))
    w = Window.partitionBy("client_id").orderBy("date").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return daily.select("client_id", "date", "day_net", F.sum("day_net").over(w).cast(MONEY_TOTAL).alias("running_net"))


def client_positions(delta: DataFrame, loads: DataFrame, spec: FeedSpec = MOVEMENTS) -> DataFrame:
    """Rows and net of every client in the state after each load.

    Per client, changes are summed per load and accumulated over loads; each
    accumulated position then holds until the client's next change, so the
    work follows the changes and the output size."""
    sign = F.when(F.col("side") == APPEARED, F.lit(1)).otherwise(F.lit(-1))
    net = net_flow(spec)
    per = delta.groupBy("client_id", "seq").agg(
        F.sum(sign).alias("_d_rows"), F.sum(sign * net).alias("_d_net"),
        F.sum(F.when(net.isNotNull(), sign)).alias("_d_n"))
    w = Window.partitionBy("client_id").orderBy("seq")
    run = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    last_seq = loads.agg(F.max("seq")).first()[0] or 0
    acc = per.select(
        "client_id", "seq",
        F.sum("_d_rows").over(run).alias("rows"),
        F.sum(F.coalesce("_d_net", F.lit(0))).over(run).alias("_net"),
        F.sum(F.coalesce("_d_n", F.lit(0))).over(run).alias("_n"),
        F.coalesce(F.lead("seq").over(w) - 1, F.lit(last_seq)).alias("_until"))
    spans = acc.where(F.col("rows") > 0).select(
        "client_id", "rows", F.when(F.col("_n") > 0, F.col("_net")).cast(MONEY_TOTAL).alias("net"),
        F.explode(F.sequence(F.col("seq"), F.col("_until"))).alias("seq"))
    ids = loads.select("seq", "load_id")
    return spans.join(ids, "seq").select(F.col("load_id").cast("int"), "client_id",
                                         F.col("rows").cast("long"), "net")


def month_net_bridge(delta: DataFrame, loads: DataFrame, spec: FeedSpec = MOVEMENTS) -> DataFrame:
    """How each load moved the net flow of every month and product: through new,
    corrected and deleted rows.

    The net before and after a load are running sums of the changes, held until the group's next change."""
    new, paired = F.col("side") == APPEARED, F.col("paired")
    sign = F.when(new, F.lit(1)).otherwise(F.lit(-1))
    change = sign * net_flow(spec)
    moved = ["inserted", "corrected", "deleted"]
    group = [F.trunc(spec.date_column, "month").alias("month"), F.col("product")]
    per = delta.groupBy(*group, "seq").agg(
        F.sum(sign).alias("_rows"),
        F.sum(F.when(F.col(spec.amount_column).isNull(), sign).otherwise(F.lit(0))).alias("_missing"),
        money_sum_or_zero(F.when(new & ~paired, change)).alias("inserted"),
        money_sum_or_zero(F.when(paired, change)).alias("corrected"),
        money_sum_or_zero(F.when(~new & ~paired, change)).alias("deleted"))
    w = Window.partitionBy("month", "product").orderBy("seq")
    run = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    total = F.col("inserted") + F.col("corrected") + F.col("deleted")
    last_seq = loads.agg(F.max("seq")).first()[0] or 0
    held = per.select(
        "month", "product", "seq", *moved, F.sum("_rows").over(run).alias("_rows"),
        F.sum("_missing").over(run).alias("missing_amounts"), F.sum(total).over(run).alias("net_after"),
        F.coalesce(F.lead("seq").over(w) - 1, F.lit(last_seq)).alias("_until"))
    # A group without rows left is reported once, for the load that emptied it.
    until = F.when(F.col("_rows") > 0, F.col("_until")).otherwise(F.col("seq"))
    each = held.withColumn("_at", F.explode(F.sequence("seq", until)))
    each = each.select("month", "product", "net_after", "missing_amounts", F.col("_at").alias("seq"), *[
        F.when(F.col("_at") == F.col("seq"), F.col(c)).otherwise(F.lit(0)).cast(MONEY_TOTAL).alias(c) for c in moved])
    return each.join(loads.select("seq", "load_id", "snapshot_date"), "seq").select(
        F.col("load_id").cast("int"), "snapshot_date", "month", "product",
        (F.col("net_after") - total).cast(MONEY_TOTAL).alias("net_before"), *moved,
        F.col("net_after").cast(MONEY_TOTAL), F.col("missing_amounts").cast("long"))


# -- trends over loads ---------------------------------------------------------

def load_trends(quality: DataFrame, counts: DataFrame, rules) -> DataFrame:
    """Per successful load and measure (each row rule's failure rate, the
    delete and correction rates), the value, the previous load's value and
    the change."""
    row_rule_names = [r.name for r in rules if r.scope == "row"]
    q = (quality.where(F.col("rule_name").isin(row_rule_names))
         .join(counts.select("load_id", "seq"), "load_id")
         .select("seq", "load_id", F.col("rule_name").alias("measure"),
                 _pct(F.col("failed_rows"), F.col("total_rows")).alias("value")))
    w0 = Window.orderBy("seq")
    prev_rows = F.lag("rows_read").over(w0)
    rates = counts.select("seq", "load_id", F.col("rows_deleted"), F.col("rows_updated"),
                          prev_rows.alias("_prev_rows"))
    rates = rates.select("seq", "load_id", F.inline(F.array(
        F.struct(F.lit("deleted_pct").alias("measure"), _pct(F.col("rows_deleted"), F.col("_prev_rows")).alias("value")),
        F.struct(F.lit("corrected_pct").alias("measure"), _pct(F.col("rows_updated"), F.col("_prev_rows")).alias("value")),
    )))
    allm = q.unionByName(rates)
    w = Window.partitionBy("measure").orderBy("seq")
    prev = F.lag("value").over(w)
    return allm.select(F.col("load_id").cast("int"), "measure", "value", prev.alias("previous_value"),
                       (F.col("value") - prev).alias("change"))


def rule_drift_alerts(quality: DataFrame, counts: DataFrame, rules, threshold: float = 0.5) -> DataFrame:
    """WARNING rules whose failure rate moved by at least ``threshold``
    percentage points since the previous successful load."""
    warn = [r.name for r in rules if r.scope == "row" and r.severity == "WARNING"]
    q = (quality.where(F.col("rule_name").isin(warn))
         .join(counts.select("load_id", "seq"), "load_id")
         .select("seq", "load_id", "rule_name", _pct(F.col("failed_rows"), F.col("total_rows")).alias("failed_pct")))
    w = Window.partitionBy("rule_name").orderBy("seq")
    out = q.select("seq", "load_id", "rule_name", "failed_pct", F.lag("failed_pct").over(w).alias("previous_pct"))
    return (out.where(F.col("previous_pct").isNotNull()
                      & (F.abs(F.col("failed_pct") - F.col("previous_pct")) >= threshold))
            .select(F.col("load_id").cast("int"), "rule_name", "failed_pct", "previous_pct",
                    (F.col("failed_pct") - F.col("previous_pct")).alias("change")))

"""Read-only measurements of the delivered files, made before trusting a
feed: which columns could identify a row, which spellings and formats occur,
where values are missing and whether signs agree with directions.

Each measurement is one grouped aggregate over the raw rows (distinct counts
run as Spark's two-level distinct aggregation, never in one task)."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.functions.text import clean_text, digit_shape
from tidemark.operators.normalize import normalised_columns
from tidemark.spec import FeedSpec, MOVEMENTS

# Nested column sets tested as candidate keys of a raw file.
CANDIDATE_KEYS = (
    ("id_cliente", "date"),
    ("id_cliente", "date", "product"),
    ("id_cliente", "date", "product", "fund"),
    ("id_cliente", "date", "product", "fund", "type"),
)
# Categorical raw columns whose spellings are profiled.
CATEGORY_COLUMNS = ("type", "fund", "product", "description", "commercial_name")


def _pct(part: Column, whole: Column) -> Column:
    return F.try_divide(part.cast("double") * 100.0, whole.cast("double"))


def _distinct_rows(cols) -> Column:
    """Distinct value tuples, NULLs comparing equal (a struct is never NULL)."""
    return F.count_distinct(F.struct(*[F.col(c) for c in cols]))


def profile_duplicates(raw: DataFrame, spec: FeedSpec = MOVEMENTS) -> DataFrame:
    rows = F.count(F.lit(1))
    return raw.groupBy("file_name").agg(
        rows.cast("long").alias("rows"),
        F.count_distinct("id_cliente").cast("long").alias("clients"),
        (rows - _distinct_rows(spec.required_columns)).cast("long").alias("duplicate_rows"))


def profile_candidate_keys(raw: DataFrame) -> DataFrame:
    """Rows that each key fails to tell apart, per file.  The keys are nested:
    rows are first reduced to the groups of the longest key, and each shorter
    key then groups those of the key before it.  Rows that agree on the shortest
    key are brought together once, which serves all these groupings."""
    groups = raw.select("file_name", *CANDIDATE_KEYS[-1]).repartition("file_name", *CANDIDATE_KEYS[0]).groupBy("file_name", *CANDIDATE_KEYS[-1]).agg(F.count(F.lit(1)).alias("rows"))
    counted: list[str] = []
    for i in reversed(range(len(CANDIDATE_KEYS))):
        shorter = CANDIDATE_KEYS[i - 1] if i else ()
        groups = groups.groupBy("file_name", *shorter).agg(
            *[F.sum(c).alias(c) for c in ("rows", *counted)], F.count(F.lit(1)).alias(f"k{i}"))
        counted.append(f"k{i}")
    entries = [F.struct(F.lit(",".join(k)).alias("key_columns"),
                        (F.col("rows") - F.col(f"k{i}")).cast("long").alias("surplus_rows"))
               for i, k in enumerate(CANDIDATE_KEYS)]
    return groups.select("file_name", F.inline(F.array(*entries)))


def profile_categories(raw: DataFrame) -> DataFrame:
    entries = [F.struct(F.lit(c).alias("column_name"), F.col(c).alias("value")) for c in CATEGORY_COLUMNS]
    return (raw.select(F.inline(F.array(*entries)))
            .groupBy("column_name", "value").agg(F.count(F.lit(1)).cast("long").alias("rows")))


def profile_patterns(raw: DataFrame, column: str = "date") -> DataFrame:
    return raw.groupBy(digit_shape(column).alias("pattern")).agg(
        F.count(F.lit(1)).cast("long").alias("rows"), F.min(column).alias("example"))


def profile_date_range(raw: DataFrame, aliases: dict[str, str], spec: FeedSpec = MOVEMENTS) -> DataFrame:
    d = normalised_columns(aliases, spec)[spec.date_column]
    return raw.select(d.alias("d")).agg(
        F.count_if(F.col("d").isNull()).cast("long").alias("unparsed_rows"),
        F.min("d").alias("min_date"), F.max("d").alias("max_date"))


def profile_nulls(raw: DataFrame) -> DataFrame:
    return raw.groupBy("file_name").agg(
        F.count_if(F.col("amount").isNull()).cast("long").alias("null_amount"),
        F.count_if(F.col("description").isNull()).cast("long").alias("null_description"),
        F.count_if(F.col("commercial_name").isNull()).cast("long").alias("null_commercial_name"))


def profile_null_rate(raw: DataFrame) -> DataFrame:
    rows = F.count(F.lit(1))
    return raw.groupBy("file_name", "product").agg(
        rows.cast("long").alias("rows"),
        _pct(F.count_if(F.col("commercial_name").isNull()), rows).alias("pct_null"))


def profile_sign(raw: DataFrame, aliases: dict[str, str], spec: FeedSpec = MOVEMENTS) -> DataFrame:
    t = normalised_columns(aliases, spec)[spec.direction_column]
    a = F.col("amount")
    return raw.groupBy("file_name", t.alias("type")).agg(
        F.count_if(a < 0).cast("long").alias("negative"),
        F.count_if(a == 0).cast("long").alias("zero"),
        F.count_if(a > 0).cast("long").alias("positive"),
        F.count_if(a.isNull()).cast("long").alias("null_amount"))


def profile_crosstab(raw: DataFrame, aliases: dict[str, str], spec: FeedSpec = MOVEMENTS) -> DataFrame:
    """Description against normalised direction, absent cells 0.  The
    directions are known in advance, so conditional counts replace a pivot
    (which would need an extra job to discover its values)."""
    t = normalised_columns(aliases, spec)[spec.direction_column]
    return raw.select("file_name", "description", t.alias("_t")).groupBy("file_name", "description").agg(
        F.count_if(F.col("_t") == spec.inflow_code).cast("long").alias(spec.inflow_code),
        F.count_if(F.col("_t") == spec.outflow_code).cast("long").alias(spec.outflow_code),
        F.count_if(F.col("_t").isNull()).cast("long").alias("unknown"))


def date_order_evidence(raw: DataFrame, aliases: dict[str, str], spec: FeedSpec = MOVEMENTS) -> DataFrame:
    """Whether slash dates read better as day/month or month/day: the largest
    value of the part read as month, and how many are real dates within the
    range of the year-first dates under each reading.

    Two passes: one aggregate finds the range of the year-first dates, a
    second counts the slash dates under both readings."""
    text = clean_text(F.col("date"))
    ymd_shape = spec.date_formats[0][0]
    parts = F.split(text, "/")
    is_slash = text.rlike(r"^[0-9]+/[0-9]+/[0-9]{4}$")
    base = raw.select(
        F.when(text.rlike(ymd_shape), text.try_cast("date")).alias("_ymd"),
        is_slash.alias("_slash"),
        F.when(is_slash, F.get(parts, 0).try_cast("int")).alias("_a"),
        F.when(is_slash, F.get(parts, 1).try_cast("int")).alias("_b"),
        F.when(is_slash, F.get(parts, 2).try_cast("int")).alias("_y"))
    bounds = base.agg(F.min("_ymd").alias("lo"), F.max("_ymd").alias("hi")).first()
    lo, hi = F.lit(bounds["lo"]).cast("date"), F.lit(bounds["hi"]).cast("date")

    def as_date(day: str, month: str) -> Column:
        text_date = F.concat_ws("-", F.col("_y").cast("string"), F.col(month).cast("string"), F.col(day).cast("string"))
        return text_date.try_cast("date")
    readings = {"day_month": ("_a", "_b"), "month_day": ("_b", "_a")}
    aggs = [F.count_if("_slash").alias("slash_rows")]
    for name, (day, month) in readings.items():
        d = as_date(day, month)
        aggs += [F.max(month).alias(f"{name}_max"), F.count(d).alias(f"{name}_valid"),
                 F.count_if(d.between(lo, hi)).alias(f"{name}_in")]
    entries = [F.struct(F.lit(name).alias("reading"), F.col("slash_rows").cast("long").alias("slash_rows"),
                        F.col(f"{name}_max").cast("int").alias("max_month_part"),
                        F.col(f"{name}_valid").cast("long").alias("valid_rows"),
                        F.col(f"{name}_in").cast("long").alias("in_range_rows"))
               for name in readings]
    return base.agg(*aggs).select(F.inline(F.array(*entries)))


def value_coverage(norm: DataFrame) -> DataFrame:
    """Products per entity and entities per client, as distributions."""
    ppe = (norm.where(F.col("commercial_name").isNotNull())
           .groupBy("file_name", "commercial_name").agg(F.count_distinct("product").alias("distinct_values"))
           .groupBy("file_name", "distinct_values").agg(F.count(F.lit(1)).alias("groups"))
           .withColumn("measure", F.lit("products_per_entity")))
    epc = (norm.where(F.col("client_id").isNotNull())
           .groupBy("file_name", "client_id").agg(F.count_distinct("commercial_name").alias("distinct_values"))
           .groupBy("file_name", "distinct_values").agg(F.count(F.lit(1)).alias("groups"))
           .withColumn("measure", F.lit("entities_per_client")))
    return ppe.unionByName(epc).select("file_name", "measure", F.col("distinct_values").cast("long"),
                                       F.col("groups").cast("long"))


def spelling_variants(raw: DataFrame, aliases: dict[str, str], spec: FeedSpec = MOVEMENTS) -> DataFrame:
    """Per file, column and normalised value: how many raw spellings (NULL
    counting as one) were merged into it, and its rows."""
    norm = normalised_columns(aliases, spec)
    entries = [F.struct(F.lit(c).alias("column_name"), norm[c].alias("value"), F.col(spec.raw_name(c)).alias("raw"))
               for c in CATEGORY_COLUMNS]
    long = raw.select("file_name", F.inline(F.array(*entries)))
    return long.groupBy("file_name", "column_name", "value").agg(
        (F.count_distinct("raw") + F.max(F.col("raw").isNull().cast("int"))).cast("long").alias("spellings"),
        F.count(F.lit(1)).cast("long").alias("rows"))


def approx_distinct_clients(norm: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct clients per file (HyperLogLog++, fixed memory)."""
    return norm.groupBy("file_name").agg(
        F.approx_count_distinct("client_id", rsd).cast("double").alias("clients_estimate"))

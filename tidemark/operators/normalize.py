"""Normalisation and row identity.

``normalize_rows`` repairs the format of every raw column with built-in
expressions.  ``stage_rows`` then gives each normalised row a content identity:
identical rows of one delivery are numbered 1, 2, ... and each copy gets its
own ``row_hash``, so duplicates are kept and compared one for one.

Copies are numbered by counting identical rows (a partial, map-side combined
aggregate) and expanding the counts again.  A group of copies that holds a
large share of a file is expanded in fixed-size chunks spread over many tasks,
so no single task ever materialises a hot group.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.functions.text import clean_text, fold_text, map_alias, parse_date
from tidemark.spec import FeedSpec, MOVEMENTS

# Copies of one row expanded by one task; larger groups are split in chunks.
COPY_CHUNK = 200_000


def normalised_columns(aliases: dict[str, str], spec: FeedSpec = MOVEMENTS) -> dict[str, Column]:
    """Normalised data columns as expressions over the raw columns."""
    exact = dict(spec.exact_columns)
    out: dict[str, Column] = {}
    for name in spec.data_columns:
        raw = F.col(spec.raw_name(name))
        if name in exact:
            out[name] = raw.cast(exact[name])
        elif name == spec.date_column:
            out[name] = parse_date(raw, spec.date_formats)
        elif name == spec.direction_column:
            out[name] = map_alias(raw, aliases)
        elif name == spec.amount_column:
            out[name] = raw.cast(spec.amount_type)
        elif name in spec.folded_columns:
            out[name] = fold_text(raw)
        else:
            out[name] = clean_text(raw)
    return out


def normalize_rows(raw: DataFrame, aliases: dict[str, str], spec: FeedSpec = MOVEMENTS,
                   keep: tuple[str, ...] = ("file_name",)) -> DataFrame:
    """One normalised row per raw row: the ``keep`` columns plus the data columns."""
    cols = normalised_columns(aliases, spec)
    return raw.select(*[F.col(k) for k in keep], *[c.alias(n) for n, c in cols.items()])


def content_hash(spec: FeedSpec = MOVEMENTS) -> Column:
    """MD5 of the JSON object of the normalised data columns, NULLs written
    out, so a NULL differs from any text and a value moved to another column
    changes the hash."""
    body = F.to_json(F.struct(*[F.col(c) for c in spec.data_columns]), {"ignoreNullFields": "false"})
    return F.md5(body)


def copy_hash(hash_col: Column, copy_col: Column) -> Column:
    """Identity of copy n of a content: the content hash for the first copy,
    the MD5 of ``hash#n`` for the others."""
    return F.when(copy_col == 1, hash_col).otherwise(
        F.md5(F.concat(hash_col, F.lit("#"), copy_col.cast("string"))))


def expand_counts(counted: DataFrame, count_col: str, out_col: str, spread_by: list[str],
                  chunk: int = COPY_CHUNK, first_col: str | None = None) -> DataFrame:
    """Turn one row carrying ``count`` into rows numbered first..first+count-1.

    Small counts expand in place.  Counts above ``chunk`` are first cut into
    chunk descriptors, which are redistributed over the cluster before they
    expand, so a hot group is generated by many tasks instead of one."""
    spark = counted.sparkSession
    first = F.col(first_col) if first_col else F.lit(1).cast("long")
    n = F.col(count_col).cast("long")
    cols = [c for c in counted.columns if c not in (count_col,)]
    small = counted.where(n <= chunk).select(
        *cols, F.explode(F.sequence(first, first + n - 1)).alias(out_col))
    parts = max(int(spark.conf.get("spark.sql.shuffle.partitions")), spark.sparkContext.defaultParallelism)
    big = (
        counted.where(n > chunk)
        .select(*cols, n.alias("_n"), first.alias("_first"),
                F.explode(F.sequence(F.lit(0).cast("long"), F.floor((n - 1) / chunk).cast("long"))).alias("_chunk"))
        .repartition(parts, *[F.col(c) for c in spread_by], F.col("_chunk"))
        .select(*cols, F.explode(F.sequence(
            F.col("_first") + F.col("_chunk") * chunk,
            F.col("_first") + F.least(F.col("_n"), (F.col("_chunk") + 1) * chunk) - 1)).alias(out_col))
    )
    return small.unionByName(big)


def stage_rows(normalised: DataFrame, by: tuple[str, ...] = ("file_name",), spec: FeedSpec = MOVEMENTS,
               chunk: int = COPY_CHUNK) -> DataFrame:
    """Number identical normalised rows within each ``by`` group (a delivery
    or a load) and give every copy its ``row_hash``.

    Output: the ``by`` columns, the data columns, ``copy_no`` (int) and
    ``row_hash``; one row per input row."""
    data = list(spec.data_columns)
    hashed = normalised.select(*by, *data).withColumn("_content", content_hash(spec))
    counted = hashed.groupBy(*by, "_content", *data).agg(F.count(F.lit(1)).alias("_copies"))
    expanded = expand_counts(counted, "_copies", "copy_no", spread_by=[*by, "_content"], chunk=chunk)
    copy_no = F.col("copy_no").cast("int")
    return expanded.select(
        *by, *data, copy_no.alias("copy_no"),
        copy_hash(F.col("_content"), copy_no).alias("row_hash"),
    )


def declared_only(raw: DataFrame, landing: DataFrame, spec: FeedSpec = MOVEMENTS) -> DataFrame:
    """Read each file with its declared schema: a required column the file
    does not declare is NULL, whatever the stored rows hold.

    ``landing`` has one row per delivered file.  A file it doesn't list is read as stored."""
    required = [c for c in raw.columns if c in spec.required_columns]
    # Asked once for each file, not for each row.
    declared = landing.select("file_name", *[F.array_contains("declared_columns", c).alias(f"_has_{c}") for c in required])
    return raw.join(declared, "file_name", "left").select(*[
        F.when(F.coalesce(f"_has_{c}", F.lit(True)), F.col(c)).alias(c) if c in required else c for c in raw.columns])

"""Facts about delivered files, computed in one pass over all raw rows.

Per file: its row count, a content fingerprint, its snapshot date (the latest
normalised movement date, since files carry none), parsed and unparsed date
counts, and the violations of every row rule.  The result has one row per
file, so the load planner may collect it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.operators.normalize import declared_only, normalised_columns
from tidemark.operators.quality import Rule, breaks_error_rule, rule_failure_counts
from tidemark.spec import FeedSpec, MOVEMENTS

_U64 = "18446744073709551616"  # 2**64, as text: it does not fit a long

# Fingerprint of a file without rows.
EMPTY_FINGERPRINT = "0:0:0"


def row_digests(columns: list[str] | tuple[str, ...]) -> list[Column]:
    """Two independent 64-bit hashes of a raw row.  Hashing skips NULLs, so which columns are NULL is hashed too."""
    held = [*[F.col(c) for c in columns], *[F.col(c).isNull() for c in columns]]
    return [F.xxhash64(*held), F.xxhash64(F.lit("\u0001"), *held)]


def digest_sums(digest: Column, name: str) -> list[Column]:
    """Order-independent sum of the rows' hashes, as the sums of their upper and lower halves: those fit a long,
    which adds up many times faster than a decimal.  Sums commute, so row order and partitioning do not matter,
    and partial sums combine map-side."""
    return [F.sum(F.shiftright(digest, 32)).alias(f"{name}_high"),
            F.sum(digest.bitwiseAND(F.lit(0xFFFFFFFF)) - F.lit(0x80000000)).alias(f"{name}_low")]


def fingerprint_text(count: Column, *names: str) -> Column:
    """Render the digest as ``rows:sum1:sum2`` (sums modulo 2**64)."""
    def whole(name: str) -> Column:
        high, low = (F.col(f"{name}_{half}").cast("decimal(20,0)") for half in ("high", "low"))
        total = high * F.lit(2 ** 32).cast("decimal(10,0)") + low
        return F.pmod(total.cast("decimal(38,0)"), F.lit(_U64).cast("decimal(38,0)")).cast("decimal(20,0)").cast("string")
    return F.concat_ws(":", count.cast("string"), *[whole(n) for n in names])


def file_facts(raw: DataFrame, landing: DataFrame | None, aliases: dict[str, str], rules: list[Rule],
               spec: FeedSpec = MOVEMENTS, set_aside: bool = False) -> DataFrame:
    """One row per file present in ``raw``: rows, fingerprint, snapshot_date,
    parsed_rows, unparsed_rows and one ``fail__<rule>`` count per row rule.

    When ``landing`` is given, each file is read with its declared schema
    before the rules are counted; the fingerprint always covers the rows as
    stored.  With ``set_aside``, rows that break an ERROR row rule are only
    counted (as ``quarantined``) and otherwise treated as absent."""
    digests = ("_fp1", "_fp2")
    hashed = raw.withColumns(dict(zip(digests, row_digests(spec.required_columns))))
    source = declared_only(hashed, landing, spec) if landing is not None else hashed
    norm = normalised_columns(aliases, spec)
    rows = source.select("file_name", *digests, *[c.alias(n) for n, c in norm.items()])
    kept = ~breaks_error_rule(rules) if set_aside else F.lit(True)
    date = F.when(kept, F.col(spec.date_column) if spec.date_column else F.lit(None).cast("date"))
    agg = rows.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("rows"),
        *[part for name in digests for part in digest_sums(F.col(name), name)],
        F.max(date).alias("snapshot_date"),
        F.count(date).alias("parsed_rows"),
        F.count_if(~kept).alias("quarantined"),
        *rule_failure_counts(rules, kept),
    )
    return agg.select(
        "file_name", F.col("rows").cast("long").alias("rows"),
        fingerprint_text(F.col("rows"), *digests).alias("fingerprint"),
        "snapshot_date",
        F.col("parsed_rows").cast("long").alias("parsed_rows"),
        (F.col("rows") - F.col("parsed_rows")).cast("long").alias("unparsed_rows"),
        F.col("quarantined").cast("long").alias("quarantined"),
        *[c for c in agg.columns if c.startswith("fail__")],
    )

"""Exact duplicates by progressive refinement.

Texts are compared by size, then by a hash of their start, and only rows that
still share both with another row are compared by a hash of the whole text.
What the first steps leave over is marked in a bitmap of fixed size, which the
scan that reads whole texts probes, so no text is ever shuffled."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.llm.columns import join_groups, text_or_empty, written

#: The white space that doesn't count when texts are compared.
WHITE_SPACE = r"[\x20\x09-\x0D]+"
#: Bits of a bitmap row, as Spark's bitmap functions lay it out.
BITMAP_ROW = 32768


def squeezed(text: str) -> Column:
    """The text without white space; null counts as empty."""
    return F.regexp_replace(text_or_empty(text), WHITE_SPACE, "")


def find_copies(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", prefix_chars: int = 256,
                sieve_rows: int = 128, digest_all: bool = False) -> DataFrame:
    """Which documents are the same but for white space, and which one of each group stays.

    Returns a row per document: ``doc_id``, ``n_chars`` (code points of the
    original text), ``keep_id``, ``group_size``, ``kept`` and ``text_sha256``.
    Of a group the longest original stays, then the one with the smallest id.
    Null texts count as empty, and all empty texts are one group. A document
    alone in its size or start is settled without a whole-text hash, so its
    ``text_sha256`` is null unless ``digest_all`` asks for it. Rows repeated
    with the same id count as copies of each other. Other columns are ignored.

    ``sieve_rows`` sets the size of the broadcast bitmap: 4 KB each. A full
    bitmap costs whole-text hashes that could be saved, never a result."""
    light = docs.select(squeezed(text).alias("body")).select(
        F.octet_length("body").alias("size"), F.xxhash64(F.substring("body", 1, prefix_chars)).alias("start"))
    slot = F.pmod(F.xxhash64("size", "start"), F.lit(sieve_rows * BITMAP_ROW))
    sieve = (light.groupBy("size", "start").count().where("count > 1")
             .select(slot.alias("slot"))
             .groupBy(F.expr(f"slot div {BITMAP_ROW}").alias("sieve_row"))
             .agg(F.expr(f"bitmap_construct_agg(slot % {BITMAP_ROW})").alias("bits")))
    bit = F.expr(f"""coalesce(getbit(cast(conv(hex(substring(bits, cast(slot % {BITMAP_ROW} div 8 as int) + 1, 1)), 16, 10)
                     as bigint), cast(slot % 8 as int)) = 1, false)""")
    whole = F.unhex(F.sha2(F.col("body").cast("binary"), 256))
    rows = (docs.select(F.col(doc_id).alias("doc_id"), F.char_length(text_or_empty(text)).alias("n_chars"),
                        squeezed(text).alias("body"))
            .withColumn("slot", F.pmod(F.xxhash64(F.octet_length("body"), F.xxhash64(F.substring("body", 1, prefix_chars))),
                                       F.lit(sieve_rows * BITMAP_ROW)))
            .withColumn("sieve_row", F.expr(f"slot div {BITMAP_ROW}"))
            # The bitmap has sieve_rows rows of 4 KB at most, whatever the corpus.
            .join(F.broadcast(sieve), "sieve_row", "left")
            .withColumn("shared", bit)
            .select("doc_id", "n_chars", "shared",
                    (whole if digest_all else F.when(F.col("shared"), whole)).alias("digest")))
    rows = written(rows, "copies")

    first = F.min(F.struct(-F.col("n_chars"), F.col("doc_id").isNull().alias("unnamed"), "doc_id"))
    groups = (rows.where("shared").groupBy("digest")
              .agg(first.alias("first"), F.count(F.lit(1)).alias("group_size"))
              .select("digest", F.col("first.doc_id").alias("keep_id"), "group_size"))
    alone = rows.where("not shared").select(
        "doc_id", "n_chars", F.col("doc_id").alias("keep_id"), F.lit(1).cast("long").alias("group_size"), "digest")
    met = join_groups(rows.where("shared"), groups, "digest").select(*alone.columns)
    return alone.unionByName(met).select(
        "doc_id", F.col("n_chars").cast("long").alias("n_chars"), "keep_id", "group_size",
        F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), F.lower(F.hex("digest")).alias("text_sha256"))

"""Connected components of links, without gathering any component in one place."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.columns import written


def _stars(links: DataFrame, both_ways: bool) -> DataFrame:
    """Links each node's greater neighbours (or, one way, the lesser ones and
    itself) to the least of its neighbourhood."""
    if both_ways:
        near = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    else:
        near = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    least = near.groupBy("a").agg(F.min("b").alias("low")).select("a", F.least("a", "low").alias("low"))
    met = near.join(least, "a")
    if both_ways:
        moved = met.where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b"))
    else:
        moved = met.select(F.col("b").alias("a"), F.col("low").alias("b")).unionByName(
            least.select("a", F.col("low").alias("b")))
    return moved.where("a != b").distinct()


def components(links: DataFrame) -> DataFrame:
    """``node`` and ``root``, the least node it is linked to, for each node of the
    links ``a`` - ``b`` (longs) that is not a root itself.

    Stars around every node are turned towards their least member until nothing
    moves. Each turn is written, so a lost executor repeats no earlier one."""
    links = written(links.where("a != b").distinct(), "links")
    state = None
    while True:
        found = links.agg(F.count(F.lit(1)), F.sum(F.pmod(F.xxhash64("a", "b"), F.lit(2 ** 40)))).first()
        if found == state or not found[0]:
            return links.select(F.col("a").alias("node"), F.col("b").alias("root"))
        state = found
        links = written(_stars(_stars(links, True), False), "links")

"""Exact medians of groups of any size, by rank instead of by gathering values."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.session import new_work_folder


def exact_medians(values: DataFrame, by: list[str], value: str) -> DataFrame:
    """One row per group with the exact median of its values that aren't NULL, as a double.

    Each different value is counted, the counts are sorted over all partitions, and those of the partitions before
    are added to a running count. The middle values are where it passes half: no group is one task's work."""
    counted = values.where(F.col(value).isNotNull()).groupBy(*by, value).agg(F.count(F.lit(1)).alias("_n"))
    folder = new_work_folder(values.sparkSession, "ranks")
    (counted.repartitionByRange(*by, value).sortWithinPartitions(*by, value)
     .withColumn("_part", F.shiftright(F.monotonically_increasing_id(), 33)).write.parquet(folder))
    counted = values.sparkSession.read.parquet(folder)

    group = Window.partitionBy(*by)
    earlier = group.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    parts = (counted.groupBy(*by, "_part").agg(F.sum("_n").alias("_rows"))
             .select(*by, "_part", F.coalesce(F.sum("_rows").over(earlier), F.lit(0)).alias("_before"),
                     F.sum("_rows").over(group).alias("_all")))
    within = Window.partitionBy(*by, "_part").orderBy(value)
    ranked = counted.join(parts, [*by, "_part"]).withColumn("_upto", F.col("_before") + F.sum("_n").over(within))
    first, second = F.expr("(_all + 1) div 2"), F.expr("_all div 2 + 1")
    holds = lambda rank: (F.col("_upto") - F.col("_n") < rank) & (rank <= F.col("_upto"))
    return ranked.where(holds(first) | holds(second)).groupBy(*by).agg(
        ((F.min(value).cast("double") + F.max(value).cast("double")) / 2).alias("median"))

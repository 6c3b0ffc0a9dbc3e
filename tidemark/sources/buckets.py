"""Parquet folders bucketed by a key, so that joins and groupings on the key need no exchange."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def write_bucketed(df: DataFrame, path: str, key: str, buckets: int, compression: str = "snappy") -> DataFrame:
    """Write a table into a new folder in ``buckets`` parts by the key's hash, and read it back.

    Spark keeps buckets in its catalog only. The table is there under a name of its own until the
    returned DataFrame knows its files; the folder stays."""
    spark, name = df.sparkSession, f"bucketed_{uuid.uuid4().hex}"
    (df.write.bucketBy(buckets, key).format("parquet").option("compression", compression).option("path", path)
     .saveAsTable(name))
    table = spark.table(name)
    spark.sql(f"DROP TABLE {name}")
    return table


def read_bucketed(spark: SparkSession, path: str, columns: str, key: str, buckets: int) -> DataFrame:
    """Read a folder that ``write_bucketed`` wrote, in any session. ``columns`` are names and types as in SQL."""
    name = f"bucketed_{uuid.uuid4().hex}"
    spark.sql(f"CREATE TABLE {name} ({columns}) USING parquet CLUSTERED BY ({key}) INTO {buckets} BUCKETS LOCATION '{path}'")
    table = spark.table(name)
    spark.sql(f"DROP TABLE {name}")
    return table

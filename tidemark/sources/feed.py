"""Readers for the feed's tables.

A feed folder holds the delivered rows (``snapshot_movement``, one row per raw
row with the file it came from), the landing log (``landing_file``), and the
small control tables: quality rules, direction aliases and candidate keys.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable
from dataclasses import dataclass

import pyarrow as pa
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

MOVEMENTS_TABLE = "snapshot_movement"
LANDING_TABLE = "landing_file"
RULES_TABLE = "quality_rule"
ALIASES_TABLE = "type_alias"
KEYS_TABLE = "key_candidate"


@dataclass(frozen=True)
class Feed:
    """The feed's tables as DataFrames.  ``movements`` carries one row per
    delivered raw row with its ``file_name``; ``landing`` one row per file."""

    movements: DataFrame
    landing: DataFrame
    rules: DataFrame | None = None
    aliases: DataFrame | None = None
    keys: DataFrame | None = None

    @property
    def spark(self) -> SparkSession:
        return self.movements.sparkSession


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def read_if_there(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame | None:
    """The Parquet table at a path, or None if there is no such path.  Any other
    failure is raised: a store that can't be read just now isn't an empty one."""
    reader = spark.read if schema is None else spark.read.schema(schema)
    try:
        return reader.parquet(path)
    except AnalysisException as e:
        if e.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


def read_feed(spark: SparkSession, folder: str) -> Feed:
    """Open the feed tables stored as Parquet under ``folder``."""
    return Feed(
        movements=_table(spark, folder, MOVEMENTS_TABLE),
        landing=_table(spark, folder, LANDING_TABLE),
        rules=_table(spark, folder, RULES_TABLE),
        aliases=_table(spark, folder, ALIASES_TABLE),
        # The candidate keys are optional.
        keys=read_if_there(spark, f"{folder.rstrip('/')}/{KEYS_TABLE}.parquet"),
    )


def collect_control(df: DataFrame) -> list[Row]:
    """The rows of a table that holds one row per rule, alias, delivered file or
    load, never per movement: job control runs on the driver."""
    return df.collect()


def control_table(spark: SparkSession, rows: Iterable[tuple], schema: T.StructType) -> DataFrame:
    """A few rows of job control as a table.  They travel as Arrow data, which starts no Python worker."""
    def value(x, kind: T.DataType):
        return x.astimezone(dt.timezone.utc) if x is not None and isinstance(kind, T.TimestampType) else x
    columns = list(zip(*rows)) or [()] * len(schema)
    held = [pa.array([value(x, f.dataType) for x in column], kind.type)
            for column, f, kind in zip(columns, schema, to_arrow_schema(schema))]
    return spark.createDataFrame(pa.table(held, names=schema.names), schema)


def alias_map(aliases: DataFrame | None) -> dict[str, str]:
    """Direction spellings (cleaned, lower case) to their canonical code."""
    rows = [] if aliases is None else collect_control(aliases.select("alias", "canonical"))
    return {r["alias"]: r["canonical"] for r in rows}


def landed_files(feed: Feed) -> DataFrame:
    """The landing log with a stable column set."""
    return feed.landing.select(
        "file_name", "landed_at", "removed_at",
        F.col("declared_columns").cast("array<string>").alias("declared_columns"),
    )

"""Helpers shared by the corpus operators: byte views of Arrow text columns,
written intermediate tables, and joins that survive hot keys."""

from __future__ import annotations

import uuid
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.session import new_work_folder

#: Text bytes that numpy steps take at a time; one longer text is taken alone.
SLICE_BYTES = 2_000_000


def byte_view(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """A text column's bytes end to end, and the n + 1 offsets of its rows. Nulls are empty."""
    column = pc.fill_null(column.cast(pa.large_string()), "")
    _, offsets, data = column.buffers()
    at = np.frombuffer(offsets, np.int64)[column.offset:column.offset + len(column) + 1]
    held = np.frombuffer(data, np.uint8)[at[0]:at[-1]] if data is not None and data.size else np.empty(0, np.uint8)
    return held, at - at[0]


def slices(batches: Iterable[pa.RecordBatch], text: str, limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """The batches cut so that no part holds much more text than the limit, unless a single row does."""
    for batch in batches:
        size = np.cumsum(pc.fill_null(pc.binary_length(batch.column(text)), 0).to_numpy(zero_copy_only=False))
        start = 0
        while start < batch.num_rows:
            done = size[start - 1] if start else 0
            end = max(start + 1, int(np.searchsorted(size, done + limit, side="right")))
            yield batch.slice(start, end - start)
            start = end


def written(df: DataFrame, name: str) -> DataFrame:
    """The table written to the session's shared folder and read back. It cuts
    lineage, so that a lost executor costs no recomputation of what came before."""
    folder = new_work_folder(df.sparkSession, name)
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def fresh(name: str, taken: Iterable[str]) -> str:
    """The name, with a suffix if a column already has it."""
    return name if name.lower() not in {x.lower() for x in taken} else f"{name}_{uuid.uuid4().hex[:8]}"


def join_groups(rows: DataFrame, groups: DataFrame, key: str, how: str = "inner") -> DataFrame:
    """Each row with its group's columns.

    The groups hold each key once, but one key may hold a third of the rows.
    The groups are keyed by a fresh expression, so that both sides meet in an
    exchange of the join's own, whose large partitions adaptive execution splits."""
    other = groups.select(F.struct(F.col(key)).alias("_group"), *[c for c in groups.columns if c != key])
    return (rows.withColumn("_group", F.struct(F.col(key)))
            .join(other, "_group", how).drop("_group"))


def text_or_empty(column: str) -> Column:
    return F.coalesce(F.col(column), F.lit(""))


def empty_like(spark: SparkSession, schema: str) -> DataFrame:
    return spark.createDataFrame([], schema)

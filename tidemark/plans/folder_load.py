"""Load a folder of daily snapshot files.

Each Parquet file (or folder of part files) directly under the landing folder
is one delivery.  It is read with its own schema, and its snapshot date may be
given, since a single movement dated in the future would otherwise date the
file and block the ones after it."""

from __future__ import annotations

import datetime as dt
from dataclasses import replace
from functools import reduce
from urllib.parse import urlparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.plans.load_job import LoadJob, Warehouse
from tidemark.plans.runs import Attempt, FileFact
from tidemark.sources.feed import Feed, collect_control
from tidemark.spec import FeedSpec, MOVEMENTS
from tidemark.streaming.arrivals import ARRIVAL_SCHEMA


def delivered_files(spark: SparkSession, landing: str) -> dict[str, str]:
    """Names of the deliveries in a landing folder, with their size and time.  Only the listing is read, not the files."""
    parts = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(landing)
    under = F.substring_index("path", urlparse(landing).path.rstrip("/") + "/", -1)
    stamp = F.concat_ws("/", F.count("path"), F.sum("length"), F.max("modificationTime"))
    found = parts.groupBy(F.substring_index(under, "/", 1).alias("name")).agg(stamp.alias("stamp"))
    return {r["name"]: r["stamp"] for r in collect_control(found.orderBy("name"))}


def read_delivery(spark: SparkSession, landing: str, name: str,
                  spec: FeedSpec = MOVEMENTS) -> tuple[DataFrame, list[str]]:
    """A delivery's rows with every raw column, NULL where the file has none, and the columns it has."""
    rows = spark.read.parquet(f"{landing.rstrip('/')}/{name}")
    there = [c for c in spec.required_columns if c in rows.columns]
    cols = [(F.col(c) if c in there else F.lit(None)).cast(spec.raw_type(c)).alias(c)
            for c in spec.required_columns]
    return rows.select(F.lit(name).alias("file_name"), *cols), there


def load_folder(landing: str, warehouse: Warehouse, rules: DataFrame | None = None, aliases: DataFrame | None = None,
                dates: dict[str, dt.date] | None = None, spec: FeedSpec = MOVEMENTS) -> list[Attempt]:
    """One run over the files of ``landing`` that aren't loaded yet, by snapshot date, up to the first failure.

    Without ``rules`` every delivery that has the feed's columns is loaded.  ``dates`` gives snapshot dates by file name; other files are dated by their latest movement."""
    spark = warehouse.spark
    loaded = {r["file_name"] for r in warehouse.successes()}
    stamps = {n: stamp for n, stamp in delivered_files(spark, landing).items() if n not in loaded}
    if not stamps:
        return []
    files = {n: read_delivery(spark, landing, n, spec) for n in stamps}
    now = dt.datetime.now(dt.timezone.utc)
    log = spark.createDataFrame([(n, now, None, there) for n, (_, there) in files.items()], ARRIVAL_SCHEMA)
    movements = reduce(DataFrame.unionByName, [rows for rows, _ in files.values()])
    job = LoadJob(Feed(movements, log, rules, aliases), warehouse, spec, stamps=stamps)

    def described(f: FileFact) -> FileFact:
        # Files with the same rows but other columns are different deliveries.
        missing = [c for c in spec.required_columns if c not in f.declared]
        mark = f.fingerprint + "".join(f":-{c}" for c in missing)
        return replace(f, fingerprint=mark, snapshot_date=(dates or {}).get(f.file_name, f.snapshot_date))
    job.files = [described(f) for f in job.files]
    return job.run(max(f.landed_at for f in job.files))

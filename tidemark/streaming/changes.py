"""Follow a landing folder and pass on what each delivered file changed.

The events of the stream are the files themselves.  Each is read whole, with its own schema, and loaded into a
warehouse by the daily job, so the changes of a file are there completely or not at all, and once only however
often the stream is restarted."""

from __future__ import annotations

import datetime as dt
from urllib.parse import urlparse

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tidemark.operators.changes import APPEARED, DELETE, INSERT, UPDATE
from tidemark.plans.folder_load import read_delivery
from tidemark.plans.load_job import LoadJob, Warehouse
from tidemark.sources.feed import Feed, collect_control, control_table
from tidemark.spec import FeedSpec, MOVEMENTS
from tidemark.streaming.arrivals import ARRIVAL_SCHEMA

STORED_FILE = "path string, modificationTime timestamp, length long, content binary"


def follow_folder(landing: str, warehouse: Warehouse, rules: DataFrame, aliases: DataFrame, checkpoint: str,
                  spec: FeedSpec = MOVEMENTS, **trigger) -> StreamingQuery:
    """Load each delivery that lies or lands in ``landing``, oldest first, until the query is stopped.

    A delivery is a Parquet file, or a folder whose part files appear together.  One that the quality rules reject, or
    that isn't dated after all that were loaded, is passed over and blocks nothing.  ``trigger`` is that of the stream,
    such as ``availableNow=True`` to stop when all files there are loaded."""
    spark, root = warehouse.spark, urlparse(landing).path.rstrip("/") + "/"

    def load(batch: DataFrame, _: int) -> None:
        name = F.substring_index(F.substring_index("path", root, -1), "/", 1)
        landed = batch.groupBy(name.alias("name")).agg(F.min("modificationTime").alias("at")).orderBy("at", "name")
        for delivery in collect_control(landed):
            rows, there = read_delivery(spark, landing, delivery["name"], spec)
            log = control_table(spark, [(delivery["name"], delivery["at"], None, there)], ARRIVAL_SCHEMA)
            job = LoadJob(Feed(rows, log, rules, aliases), warehouse, spec)
            last = max((e["snapshot_date"] for e in warehouse.successes()), default=dt.date.min)
            job.files = [f for f in job.files if f.snapshot_date and f.snapshot_date > last]
            job.run(delivery["at"])

    # The files' contents aren't asked for here, so the stream only lists them. A batch takes all that are new, so that
    # a delivery's part files never come apart.
    files = (spark.readStream.format("binaryFile").schema(STORED_FILE).option("recursiveFileLookup", "true")
             .load(landing).select("path", "modificationTime"))
    return (files.writeStream.foreachBatch(load).option("checkpointLocation", checkpoint)
            .trigger(**(trigger or {"processingTime": "1 second"})).start())


def change_feed(warehouse: Warehouse, spec: FeedSpec = MOVEMENTS) -> DataFrame:
    """Every change of every loaded file, with the business key and the other fields before (``old_``) and after
    (``new_``) it.  Both sides of a correction are brought together by the smaller of their hashes."""
    others = [c for c in ("amount", "description", "commercial_name") if c not in spec.business_key]
    key = [c for c in spec.data_columns if c in spec.business_key]
    row = F.struct(*key, *others)
    new = F.col("side") == APPEARED
    changes = warehouse.changes().groupBy("load_id", "snapshot_date", F.least("row_hash", "partner_hash").alias("change")).agg(
        F.first(F.when(~new, row), ignorenulls=True).alias("old"), F.first(F.when(new, row), ignorenulls=True).alias("new"))
    operation = F.when(F.col("old").isNull(), INSERT).when(F.col("new").isNull(), DELETE).otherwise(UPDATE)
    names = warehouse.audit().select("load_id", "file_name")
    return changes.join(F.broadcast(names), "load_id").select(
        "file_name", "snapshot_date", operation.alias("operation"), F.inline(F.array(F.coalesce("new", "old"))), "old", "new",
    ).select("file_name", "snapshot_date", "operation", *key,
             *[F.col(f"{side}.{c}").alias(f"{side}_{c}") for c in others for side in ("old", "new")])

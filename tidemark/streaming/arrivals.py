"""Structured Streaming over the landing log.

Each arrival record (one row per landed file, as in the landing log) is one
event.  ``load_on_arrival`` runs the daily load job for every arrival, one
whole file at a time, so a partial snapshot can never look like mass
deletion; ``monitor_arrivals`` reports each landed file's size, snapshot date,
re-deliveries and dates that go backwards.

Progress lives in the stream's checkpoint and in the tables written, and both
sinks skip work already recorded there, so a restarted stream neither skips
nor repeats a file.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.operators.files import EMPTY_FINGERPRINT, file_facts
from tidemark.operators.gate import missing_columns
from tidemark.operators.quality import read_rules
from tidemark.plans.load_job import LoadJob, Warehouse
from tidemark.sources.feed import Feed, alias_map, collect_control, landed_files, read_if_there

ARRIVAL_SCHEMA = T.StructType([
    T.StructField("file_name", T.StringType(), False),
    T.StructField("landed_at", T.TimestampType(), False),
    T.StructField("removed_at", T.TimestampType(), True),
    T.StructField("declared_columns", T.ArrayType(T.StringType()), False),
])

MONITOR_SCHEMA = T.StructType([
    T.StructField("file_name", T.StringType(), False),
    T.StructField("landed_at", T.TimestampType(), False),
    T.StructField("row_count", T.LongType(), False),
    T.StructField("snapshot_date", T.DateType(), True),
    T.StructField("same_as", T.StringType(), False),
    T.StructField("date_regression", T.BooleanType(), False),
    T.StructField("missing_columns", T.ArrayType(T.StringType()), False),
    T.StructField("fingerprint", T.StringType(), False),
])

# Arrivals handled per micro-batch, and files monitored: each is one landed file.


def arrivals(spark: SparkSession, path: str) -> DataFrame:
    """The landing log as a stream, one arrival file per micro-batch."""
    return spark.readStream.schema(ARRIVAL_SCHEMA).option("maxFilesPerTrigger", 1).parquet(path)


def load_on_arrival(feed: Feed, warehouse: Warehouse, arrivals_path: str, checkpoint: str) -> None:
    """Run the load job once per arrival, at its landing time, until every
    available arrival is processed."""
    job = LoadJob(feed, warehouse)

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        rows = collect_control(batch.select("landed_at"))
        done = warehouse.finished_runs()
        for t in sorted({r["landed_at"] for r in rows}):
            if t not in done:
                job.run(t)
                warehouse.mark_run(t)

    q = (arrivals(feed.spark, arrivals_path).writeStream.foreachBatch(on_batch)
         .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    q.awaitTermination()


def monitor_arrivals(feed: Feed, arrivals_path: str, output: str, checkpoint: str) -> DataFrame:
    """Append one monitoring row per landed file to ``output`` and return the
    table.  Earlier files are read back from the output itself, which is the
    monitor's only state."""
    spark = feed.spark
    aliases = alias_map(feed.aliases)
    rules = read_rules(feed.rules)

    def previous() -> DataFrame:
        written = read_if_there(spark, output, MONITOR_SCHEMA)
        return spark.createDataFrame([], MONITOR_SCHEMA) if written is None else written

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        arrived = collect_control(batch.select("file_name", "landed_at", missing_columns().alias("missing")))
        seen = previous()
        known = {r["file_name"] for r in collect_control(seen.select("file_name"))}
        arrived = [r for r in sorted(arrived, key=lambda r: (r["landed_at"], r["file_name"]))
                   if r["file_name"] not in known]
        if not arrived:
            return
        names = [r["file_name"] for r in arrived]
        rows_of = feed.movements.where(F.col("file_name").isin(names))
        landing = landed_files(feed).where(F.col("file_name").isin(names))
        facts = {r["file_name"]: r for r in collect_control(
            file_facts(rows_of, landing, aliases, rules).select("file_name", "rows", "fingerprint", "snapshot_date"))}
        firsts = (seen.groupBy("fingerprint").agg(F.min(F.struct("landed_at", "file_name")).alias("m"))
                  .select("fingerprint", "m.landed_at", "m.file_name"))
        first_of = {r["fingerprint"]: (r["landed_at"], r["file_name"])
                    for r in collect_control(firsts)}
        top = seen.agg(F.max("snapshot_date"), F.count(F.lit(1))).first()
        best, any_before = top[0], top[1] > 0
        out = []
        for r in arrived:
            f = facts.get(r["file_name"])
            rows = f["rows"] if f else 0
            fp = f["fingerprint"] if f else EMPTY_FINGERPRINT
            day = f["snapshot_date"] if f else None
            first = first_of.setdefault(fp, (r["landed_at"], r["file_name"]))
            regression = any_before and (day is None or (best is not None and day <= best))
            out.append((r["file_name"], r["landed_at"], rows, day, first[1], bool(regression),
                        list(r["missing"]), fp))
            any_before = True
            if day is not None and (best is None or day > best):
                best = day
        spark.createDataFrame(out, MONITOR_SCHEMA).coalesce(1).write.mode("append").parquet(output)

    q = (arrivals(spark, arrivals_path).writeStream.foreachBatch(on_batch)
         .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    q.awaitTermination()
    return previous()

"""Token ids in compressed shards, and back.

A shard is the part of the corpus that one task writes: rows of frames, each a
few whole documents. A frame's ids are cut into blocks of 512. A block keeps
its minimum and, in a fixed number of bits, what each id exceeds it by. The
width fits 95% of the block; the others are exceptions, kept in a list beside
it. An index holds where each block starts. Frames are written through Spark's
Parquet writer, so a shard is complete or absent in any store Spark can reach."""

from __future__ import annotations

import zlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.llm.byte_tokens import byte_tokens

BLOCK = 512
#: Ids after which a frame is closed; a longer document has a frame of its own.
FRAME_IDS = 262_144
FRAMES = ("shard int, frame int, n_tokens long, doc_ids array<long>, lengths array<long>, n_ids long, minimums binary, "
          "widths binary, block_starts binary, payload binary, exception_at binary, exception_ids binary")


def pack(ids: np.ndarray, percentile: float = 95.0) -> dict[str, bytes]:
    """Blocks of ids as minimum, width and packed differences, with exceptions apart."""
    blocks = -(-len(ids) // BLOCK)
    padded = np.full(blocks * BLOCK, ids[-1] if len(ids) else 0, np.uint32)
    padded[:len(ids)] = ids
    padded = padded.reshape(blocks, BLOCK)
    low = padded.min(axis=1) if blocks else np.empty(0, np.uint32)
    over = padded - low[:, None]
    fits = np.sort(over, axis=1)[:, int(np.ceil(BLOCK * percentile / 100)) - 1] if blocks else low
    widths = np.frexp(fits.astype(np.float64))[1].astype(np.uint8)
    block, place = np.nonzero(over >> widths[:, None].astype(np.uint64) > 0)
    exceptions = padded[block, place]
    over[block, place] = 0
    starts = np.concatenate([[0], np.cumsum(widths.astype(np.int64) * (BLOCK // 8))]).astype("<u4")
    payload = np.zeros(int(starts[-1]), np.uint8)
    for width in np.unique(widths[widths > 0]):
        own = np.flatnonzero(widths == width)
        bits = np.unpackbits(over[own].astype("<u4").view(np.uint8).reshape(-1, 4), axis=1, count=int(width), bitorder="little")
        packed = np.packbits(bits.reshape(len(own), -1), axis=1, bitorder="little")
        payload[starts[own][:, None] + np.arange(packed.shape[1])] = packed
    return {"minimums": low.astype("<u4").tobytes(), "widths": widths.tobytes(), "block_starts": starts.tobytes(),
            "payload": payload.tobytes(), "exception_at": (block * BLOCK + place).astype("<u4").tobytes(),
            "exception_ids": exceptions.astype("<u4").tobytes()}


def unpack(frame: dict) -> np.ndarray:
    """The ids of a frame, as unsigned 32-bit integers."""
    read = lambda name, kind="<u4": np.frombuffer(frame[name], kind)
    widths, starts, payload = read("widths", np.uint8), read("block_starts"), read("payload", np.uint8)
    ids = np.zeros((len(widths), BLOCK), np.uint32)
    for width in np.unique(widths[widths > 0]):
        own = np.flatnonzero(widths == width)
        packed = payload[starts[own][:, None] + np.arange(int(width) * BLOCK // 8)]
        bits = np.unpackbits(packed, axis=1, bitorder="little").reshape(-1, int(width))
        ids[own] = np.packbits(np.pad(bits, ((0, 0), (0, 32 - int(width)))), axis=1, bitorder="little").view("<u4").reshape(-1, BLOCK)
    ids = (ids + read("minimums")[:, None]).reshape(-1)
    ids[read("exception_at")] = read("exception_ids")
    return ids[:frame["n_ids"]]


def _frames(batches: Iterable[pa.RecordBatch], folder: str | None, end_id: int) -> Iterator[pa.RecordBatch]:
    encode, schema = byte_tokens(folder).ids, _arrow_frames()
    shard, number, end = TaskContext.get().partitionId(), 0, np.array([end_id], "<u4").tobytes()
    names: list = []
    held: list[bytes] = []

    def frame() -> pa.RecordBatch:
        ids = np.frombuffer(b"".join(held), "<u4")
        row = {"shard": shard, "frame": number, "n_tokens": len(ids), "doc_ids": list(names),
               "lengths": [len(x) // 4 for x in held], "n_ids": len(ids)} | pack(ids)
        names.clear()
        held.clear()
        return pa.RecordBatch.from_pylist([row], schema)

    size = 0
    for batch in batches:
        for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
            ids = encode(text.as_py()) + end
            if held and size + len(ids) > 4 * FRAME_IDS:
                yield frame()
                number, size = number + 1, 0
            names.append(doc_id)
            held.append(ids)
            size += len(ids)
    if held:
        yield frame()


def _arrow_frames() -> pa.Schema:
    kinds = {"int": pa.int32(), "long": pa.int64(), "array<long>": pa.list_(pa.int64()), "binary": pa.binary()}
    return pa.schema([(name, kinds[kind]) for name, kind in (x.split() for x in FRAMES.split(", "))])


def write_shards(docs: DataFrame, path: str, tokenizer_folder: str | None = None, end_id: int = 2,
                 doc_id: str = "doc_id", text: str = "text") -> None:
    """Writes the documents' ids, each document closed by ``end_id``, in ascending id order.

    Shard numbers follow the order of ids: tasks hold ranges of them. Null
    texts are empty and still have their end id; null ids come first; repeated
    ids stay, next to each other. Other columns are ignored. ``path`` must not
    exist yet."""
    (docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text"))
     .repartitionByRange("doc_id").sortWithinPartitions("doc_id")
     .mapInArrow(lambda batches: _frames(batches, tokenizer_folder, end_id), FRAMES)
     .write.parquet(path))


def read_shards(spark: SparkSession, path: str) -> DataFrame:
    """The documents of written shards: ``doc_id``, ``start`` (ids of all
    documents before it), ``n_tokens`` and ``ids_crc32``, with ``ids`` as
    little-endian unsigned 32-bit integers."""
    frames = spark.read.schema(FRAMES).parquet(path)
    # One row per shard and one per frame of a shard: starts need no pass over documents.
    shards = (frames.groupBy("shard").agg(F.sum("n_tokens").alias("size"))
              .withColumn("before", F.sum("size").over(Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)))
              .select("shard", F.coalesce("before", F.lit(0)).alias("before")))
    places = (frames.select("shard", "frame", "n_tokens").join(shards, "shard")
              .withColumn("within", F.sum("n_tokens").over(
                  Window.partitionBy("shard").orderBy("frame").rowsBetween(Window.unboundedPreceding, -1)))
              .select("shard", "frame", (F.col("before") + F.coalesce("within", F.lit(0))).alias("frame_start")))

    def documents(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                row = batch.slice(i, 1).to_pylist()[0]
                ids, lengths = unpack(row).astype("<u4").tobytes(), np.array(row["lengths"], np.int64)
                ends = np.cumsum(lengths)
                parts = [ids[4 * (e - n):4 * e] for e, n in zip(ends.tolist(), lengths.tolist(), strict=True)]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([row["shard"]] * len(ends), pa.int32()), pa.array([row["frame"]] * len(ends), pa.int32()),
                     pa.array(row["doc_ids"], pa.int64()), pa.array(ends - lengths), pa.array(lengths),
                     pa.array([zlib.crc32(x) for x in parts], pa.int64()), pa.array(parts, pa.binary())],
                    names=["shard", "frame", "doc_id", "within_frame", "n_tokens", "ids_crc32", "ids"])

    found = frames.mapInArrow(documents, "shard int, frame int, doc_id long, within_frame long, n_tokens long, "
                                         "ids_crc32 long, ids binary")
    return (found.join(places, ["shard", "frame"])
            .select("doc_id", (F.col("frame_start") + F.col("within_frame")).alias("start"), "n_tokens", "ids_crc32", "ids"))

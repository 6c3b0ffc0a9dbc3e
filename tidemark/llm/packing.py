"""Packs documents into training sequences of a fixed length.

Which lengths share a sequence depends only on how many pieces there are of
each length. That table has at most one row per length, so it is packed at
once: a dominance reduction fixes small sets of pieces that no other choice can
beat, and best-fit decreasing places the rest. Documents then find their place
through their rank among the pieces of the same length."""

from __future__ import annotations

import zlib
from bisect import bisect_right, insort
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.llm.byte_tokens import byte_tokens
from tidemark.llm.columns import written

PIECES = "doc_id long, piece int, start long, length int, ids_crc32 long"
#: Pieces of one length whose ranks one window task counts.
RANKED_TOGETHER = 100_000


@dataclass(frozen=True)
class Placement:
    """Pieces of one length with ranks from ``low`` up to ``high`` lie ``copies`` to a
    sequence, from the ``first`` sequence on, one after another from ``offset``."""

    length: int
    low: int
    high: int
    copies: int
    first: int
    offset: int


def reduce_by_dominance(counts: Counter, capacity: int) -> list[tuple[tuple[int, ...], int]]:
    """Takes sets off the counts that are part of some optimal packing, and returns them with their number.

    The largest piece of length j may be fixed with a set S if any set that fits
    beside j could be swapped for S without loss. That holds for the largest
    single piece k that fits if j and k fill the sequence, if no two pieces fit
    beside j, or if k is as long as any two that do (and no three fit)."""
    fixed = []
    sizes = sorted(counts)
    kept: list[int] = []
    while sizes:
        j = sizes.pop()
        while counts[j]:
            room = capacity - j
            single = counts[j] > 1
            there = sorted([*(s for s in sizes if counts[s]), *([j] if single else []), *(s for s in kept if counts[s])])
            fits = [s for s in there if s <= room]
            if not fits:
                fixed.append(((j,), counts[j]))
                counts[j] = 0
                break
            k = fits[-1]
            smallest = [s for s in fits for _ in range(min(3, counts[s] - (s == j)))][:3]
            beside_two = sum(smallest[:2]) <= room and len(smallest) > 1
            beside_three = sum(smallest) <= room and len(smallest) > 2
            if k != room and beside_two and (beside_three or _longest_pair(fits, counts, room, j) > k):
                kept.append(j)
                break
            n = counts[j] // 2 if k == j else min(counts[j], counts[k])
            fixed.append(((j, k), n))
            counts[j] -= n
            counts[k] -= n
    return fixed


def _longest_pair(fits: list[int], counts: Counter, room: int, j: int) -> int:
    best = 0
    for i, a in enumerate(fits):
        at = bisect_right(fits, room - a) - 1
        if at == i and counts[a] - (a == j) < 2:
            at -= 1
        if at >= 0:
            best = max(best, a + fits[at])
    return best


def plan_packing(counts: dict[int, int], capacity: int) -> list[Placement]:
    """Where the pieces of each length go. The result has a few rows per length, however many pieces there are."""
    left, used, sequences, plan = Counter({s: n for s, n in counts.items() if n}), Counter(), 0, []

    def place(length: int, n: int, copies: int, first: int, offset: int) -> None:
        plan.append(Placement(length, used[length], used[length] + n, copies, first, offset))
        used[length] += n

    for pieces, n in reduce_by_dominance(left, capacity):
        offset = 0
        for length in pieces:
            place(length, n, 1, sequences, offset)
            offset += length
        sequences += n
    #: Open sequences as (room, first, number), fullest first.
    open_: list[tuple[int, int, int]] = []
    for length in sorted(left, reverse=True):
        n = left[length]
        while n:
            at = bisect_right(open_, (length, -1, -1))
            if at == len(open_):
                each = capacity // length
                open_.append((capacity, sequences, -(-n // each)))
                sequences += -(-n // each)
            room, first, number = open_.pop(at)
            each = room // length
            full = min(number, n // each)
            if full:
                place(length, full * each, each, first, capacity - room)
                n -= full * each
                if room - each * length:
                    insort(open_, (room - each * length, first, full))
                first, number = first + full, number - full
            if number and n:  # fewer than one more sequence takes
                place(length, n, n, first, capacity - room)
                insort(open_, (room - n * length, first, 1))
                n, first, number = 0, first + 1, number - 1
            if number:
                insort(open_, (room, first, number))
    return plan


def cut(docs: DataFrame, capacity: int, tokenizer_folder: str | None = None, end_id: int = 2,
        doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """The documents' ids in pieces of ``capacity`` tokens; what is over is the first piece."""

    def pieces(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, end = byte_tokens(tokenizer_folder).ids, np.array([end_id], "<u4").tobytes()
        for batch in batches:
            rows = []
            for name, body in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                ids = encode(body.as_py()) + end
                n = len(ids) // 4
                bounds = [0, *range(n % capacity or capacity, n + 1, capacity)]
                rows += [(name, i, a, b - a, zlib.crc32(ids[4 * a:4 * b])) for i, (a, b) in enumerate(zip(bounds, bounds[1:]))]
            kinds = (pa.int64(), pa.int32(), pa.int64(), pa.int32(), pa.int64())
            columns = zip(*rows) if rows else [[]] * 5
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)],
                                             names=["doc_id", "piece", "start", "length", "ids_crc32"])

    return docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text")).mapInArrow(pieces, PIECES)


def pack_documents(docs: DataFrame, capacity: int = 1024, tokenizer_folder: str | None = None, end_id: int = 2,
                   doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Packs all documents, each closed by ``end_id``, into few sequences of at most ``capacity`` tokens.

    Returns a row per piece: ``doc_id``, ``piece``, ``start`` (tokens of the
    document before it), ``length``, ``ids_crc32``, ``sequence_id`` and
    ``offset``. Only documents longer than a sequence are cut. A null text is
    empty and takes one token. Documents with equal or null ids are packed one
    by one; other columns are ignored."""
    pieces = written(cut(docs, capacity, tokenizer_folder, end_id, doc_id, text), "pieces")
    counts = {r["length"]: r["count"] for r in pieces.groupBy("length").count().collect()}  # capacity rows at most
    plan = docs.sparkSession.createDataFrame(
        [(p.length, p.low, p.high, p.copies, p.first, p.offset) for p in plan_packing(counts, capacity)],
        "length int, low long, high long, copies long, first_sequence long, first_offset long")

    # Ranks within a length: parts are counted, then rows within parts, so that no task holds a whole length.
    parts = sum(counts.values()) // RANKED_TOGETHER + 1
    dealt = pieces.withColumn("part", F.pmod(F.xxhash64("doc_id", "piece"), F.lit(parts)))
    before = (dealt.groupBy("length", "part").count()
              .withColumn("before", F.sum("count").over(
                  Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)))
              .select("length", "part", F.coalesce("before", F.lit(0)).alias("before")))
    within = F.row_number().over(Window.partitionBy("length", "part").orderBy("doc_id", "piece"))
    ranked = (dealt.withColumn("within", within).join(before, ["length", "part"])
              .withColumn("rank", F.col("before") + F.col("within") - 1))
    turn = F.col("rank") - F.col("low")
    # The plan has a few rows per length, so its size is bounded by the capacity.
    return (ranked.join(F.broadcast(plan), (ranked["length"] == plan["length"]) & (F.col("rank") >= F.col("low"))
                        & (F.col("rank") < F.col("high")))
            .select("doc_id", "piece", "start", ranked["length"].cast("long").alias("length"), "ids_crc32",
                    (F.col("first_sequence") + F.expr("(rank - low) div copies")).alias("sequence_id"),
                    (F.col("first_offset") + turn % F.col("copies") * ranked["length"]).alias("offset")))

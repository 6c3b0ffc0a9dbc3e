"""Removes passages that an earlier document already holds, found through a
sparse enhanced suffix array.

Every string of 50 bytes contains an anchor: its 16 bytes with the least hash.
Equal strings have equal anchors, so what repeats can be found among the
surroundings of equal anchors, and only those of anchors that occur in several
documents are gathered. For them a suffix array is built over the bytes from
the anchor on. A stack scan of its common prefixes gives the tree of intervals
of suffixes that start alike. Where all members of an interval also have the
same bytes before the anchor, the interval is one repeat; where they differ, it
falls into one for each extension to the left. Each repeat holds all its
occurrences, so all but those in its first document can go.

Documents are handled in blocks. Of equal surroundings a block sends one, with
the least document, so a passage that fills the corpus is gathered once per block."""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tidemark.llm.columns import byte_view, fresh, slices

#: Bytes of the repeats that count, and of an anchor.
REPEAT, ANCHOR = 50, 16
LEFT = REPEAT - ANCHOR
#: Bytes from the start of an anchor's surroundings to their end.
AROUND = LEFT + REPEAT
#: Text bytes of a block, and those whose anchors one task compares.
BLOCK_BYTES, BUCKET_BYTES = 8_000_000, 16_000_000
#: Stands for bytes outside a document; no UTF-8 text has it.
OUTSIDE = 0xFF
LAST = np.iinfo(np.int64).max


def _mixed(x: np.ndarray) -> np.ndarray:
    x = x * np.uint64(0x9E3779B97F4A7C15)
    x ^= x >> np.uint64(29)
    x *= np.uint64(0xBF58476D1CE4E5B9)
    return x ^ (x >> np.uint64(32))


def _spread(x: np.ndarray, width: int, most: np.ufunc) -> np.ndarray:
    """The least or greatest of each ``width`` neighbours."""
    step = 1
    while 2 * step <= width:
        x = most(x[:-step], x[step:])
        step *= 2
    return most(x[:len(x) - (width - step)], x[width - step:]) if step < width else x


def anchors(text: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places and hashes of the anchors of all 50-byte strings within documents."""
    n = len(text)
    if n < REPEAT:
        return np.empty(0, np.int64), np.empty(0, np.uint64)
    words = np.lib.stride_tricks.sliding_window_view(text, 8).copy().view("<u8").ravel()
    hashes = _mixed(_mixed(words[:n - ANCHOR + 1]) ^ words[8:]) | np.uint64(1)
    least = _spread(hashes, LEFT + 1, np.minimum)
    # Strings that reach into the next document don't count.
    for end in offsets[1:-1].tolist():
        least[max(0, end - REPEAT + 1):end] = 0
    least = np.concatenate([np.zeros(LEFT, np.uint64), least, np.zeros(LEFT, np.uint64)])
    places = np.flatnonzero(_spread(least, LEFT + 1, np.maximum) == hashes)
    return places, hashes[places]


def surroundings(text: np.ndarray, offsets: np.ndarray, places: np.ndarray, document: np.ndarray) -> np.ndarray:
    """The bytes around each anchor, a row for each."""
    at = places[:, None] + np.arange(-LEFT, REPEAT)
    inside = (at >= offsets[document][:, None]) & (at < offsets[document + 1][:, None])
    return np.where(inside, text[np.clip(at, 0, len(text) - 1)], np.uint8(OUTSIDE))


def _keys(around: np.ndarray) -> np.ndarray:
    wide = np.zeros((len(around), -(-AROUND // 8) * 8), np.uint8)
    wide[:, :AROUND] = around
    key = np.zeros(len(around), np.uint64)
    for column in wide.view("<u8").T:
        key = _mixed(key ^ column)
    return key


def _sorted_rows(rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The rows' order, and how many bytes each has in common with the one before it."""
    width = rows.shape[1]
    order = np.argsort(np.ascontiguousarray(rows).view(f"S{width}").ravel(), kind="stable")
    differ = rows[order[1:]] != rows[order[:-1]]
    common = np.where(differ.any(axis=1), differ.argmax(axis=1), width)
    return order, np.concatenate([[0], common]).astype(np.int64)


def prefix_intervals(common: np.ndarray) -> np.ndarray:
    """Intervals of the suffix array whose members share more bytes than with
    their neighbours: first, last, shared bytes, and bytes shared in the interval around it."""
    found, stack = [], []  # of (first, shared)
    for i, shared in enumerate([*common.tolist()[1:], 0]):
        first = i
        while stack and stack[-1][1] > shared:
            first, own = stack.pop()
            found.append((first, i, own, max(shared, stack[-1][1] if stack else 0)))
        if shared >= ANCHOR and (not stack or stack[-1][1] < shared):
            stack.append((first, shared))
    return np.array(found, np.int64).reshape(-1, 4)


def seen_before(around: np.ndarray, documents: np.ndarray) -> np.ndarray:
    """For each anchor's surroundings, which of the 50-byte strings over the
    anchor an earlier document has: bit t stands for the one that starts t bytes before it."""
    seen = np.zeros(len(around), np.uint64)
    if len(around) < 2:
        return seen
    suffixes, common = _sorted_rows(around[:, LEFT:])
    before, alike = _sorted_rows(around[:, LEFT - 1::-1])
    rank = np.empty(len(around), np.int64)
    rank[before] = np.arange(len(before))
    intervals = prefix_intervals(common)
    if not len(intervals):
        return seen
    first, last, shared, outer = intervals.T
    outer = np.maximum(outer, ANCHOR - 1)
    size = last - first + 1
    starts = np.cumsum(size) - size
    interval = np.repeat(np.arange(len(size)), size)
    member = suffixes[np.arange(size.sum()) - np.repeat(starts - first, size)]
    own = documents[member]

    group = np.cumsum(alike < LEFT)[rank[member]]
    diverse = np.minimum.reduceat(group, starts) != np.maximum.reduceat(group, starts)
    # Not diverse to the left: one repeat, with all strings that the interval stands for.
    one = np.uint64(1)
    bits = (one << (REPEAT - outer).astype(np.uint64)) - (one << (REPEAT - shared).astype(np.uint64))
    later = ~diverse[interval] & (own > np.minimum.reduceat(own, starts)[interval])
    np.bitwise_or.at(seen, member[later], bits[interval[later]])
    # Diverse: a repeat for each extension that fills up the 50 bytes.
    split = diverse[interval]
    interval, member, own = interval[split], member[split], own[split]
    for left in range(LEFT + 1):
        there = (shared[interval] >= REPEAT - left) & (outer[interval] < REPEAT - left)
        if there.any():
            rows, mine = member[there], own[there]
            key = interval[there] * (len(around) + 1) + np.cumsum(alike < left)[rank[rows]]
            order = np.argsort(key, kind="stable")
            edge = np.flatnonzero(np.concatenate([[True], np.diff(key[order]) != 0]))
            least = np.repeat(np.minimum.reduceat(mine[order], edge), np.diff([*edge, len(order)]))
            rows = rows[order][mine[order] > least]
            seen[rows] |= one << np.uint64(left)
    return seen


def _parts(table: pa.Table, doc_id: str, text: str) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray, np.ndarray]]:
    """A block's documents a few at a time: rows, ids, bytes and offsets."""
    for part in slices(table.combine_chunks().to_batches(), text):
        ids = part.column(part.schema.get_field_index(doc_id)).cast(pa.int64()).fill_null(LAST).to_numpy(zero_copy_only=False)
        yield part, ids, *byte_view(part.column(part.schema.get_field_index(text)))


def _packed(names: dict, **columns: np.ndarray) -> pa.Table:
    """One row, with each array as bytes."""
    return pa.table({k: pa.array([v], pa.int64()) for k, v in names.items()}
                    | {k: pa.array([np.ascontiguousarray(v).tobytes()], pa.binary()) for k, v in columns.items()})


def _squeezed(rows: np.ndarray) -> np.ndarray:
    """The bytes compressed: surroundings are most of what is shuffled besides the texts."""
    return np.frombuffer(zstandard.compress(np.ascontiguousarray(rows).tobytes()), np.uint8)


def _joined(column: pa.ChunkedArray, kind: type) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), kind)


def _by_bucket(hashes: np.ndarray, buckets: int) -> Iterator[tuple[int, np.ndarray]]:
    bucket = (hashes >> np.uint64(20)) % np.uint64(buckets)
    order = np.argsort(bucket, kind="stable")
    edges = np.flatnonzero(np.concatenate([[True], np.diff(bucket[order].astype(np.int64)) != 0])) if len(order) else []
    for a, b in zip(edges, [*edges[1:], len(order)]):
        yield int(bucket[order[a]]), order[a:b]


def without_repeats(docs: DataFrame, finish: Callable, schema: StructType | str, doc_id: str, text: str) -> DataFrame:
    """Calls ``finish`` on documents, their bytes, offsets and which bytes an earlier document has."""
    block = fresh("block", docs.columns)
    total = docs.agg(F.sum(F.octet_length(F.col(text)))).first()[0] or 0
    blocks, buckets = total // BLOCK_BYTES + 1, total // BUCKET_BYTES + 1
    dealt = docs.withColumn(block, F.pmod(F.xxhash64(doc_id), F.lit(blocks)))

    def list_anchors(table: pa.Table) -> pa.Table:
        """Each anchor of the block once; the lowest bit says whether several documents have it."""
        found, owners = [np.empty(0, np.uint64)], [np.empty(0, np.int64)]
        for _, ids, data, offsets in _parts(table, doc_id, text):
            places, hashes = anchors(data, offsets)
            found.append(hashes)
            owners.append(ids[np.searchsorted(offsets, places, side="right") - 1])
        hashes, own = np.concatenate(found), np.concatenate(owners)
        order = np.argsort(hashes, kind="stable")
        hashes, own = hashes[order], own[order]
        edge = np.flatnonzero(np.concatenate([[True], hashes[1:] != hashes[:-1]])) if len(hashes) else np.empty(0, np.int64)
        once = hashes[edge]
        if len(edge):
            once = once & ~np.uint64(1) | (np.minimum.reduceat(own, edge) != np.maximum.reduceat(own, edge))
        name = table.column(block)[0].as_py()
        rows = [_packed({"bucket": b, "from_block": name}, hashes=once[i]) for b, i in _by_bucket(once, buckets)]
        return pa.concat_tables(rows or [_packed({"bucket": 0, "from_block": name}, hashes=once)])

    def shared_anchors(table: pa.Table) -> pa.Table:
        """Tells each block which of its anchors other documents have too."""
        sizes = [len(x) // 8 for x in table.column("hashes").to_pylist()]
        hashes, source = _joined(table.column("hashes"), np.uint64), np.repeat(np.arange(len(sizes)), sizes)
        names, at, count = np.unique(hashes >> np.uint64(1), return_inverse=True, return_counts=True)
        several = count > 1
        several[at[(hashes & np.uint64(1)).astype(bool)]] = True
        rows = []
        for i, name in enumerate(table.column("from_block").to_pylist()):
            own = hashes[source == i] if len(sizes) < 64 else hashes[np.searchsorted(source, i):np.searchsorted(source, i, "right")]
            keep = several[np.searchsorted(names, own >> np.uint64(1))]
            rows.append(_packed({"to_block": name}, hashes=own[keep] | np.uint64(1)))
        return pa.concat_tables(rows)

    def gather(table: pa.Table, shared: pa.Table) -> pa.Table:
        """Surroundings of shared anchors, each once with the block's first document that has it."""
        asked = np.sort(_joined(shared.column("hashes"), np.uint64))
        found = []
        for _, ids, data, offsets in _parts(table, doc_id, text):
            places, hashes = anchors(data, offsets)
            if len(asked) and len(places):
                known = asked[np.minimum(np.searchsorted(asked, hashes), len(asked) - 1)] == hashes
                places, hashes = places[known], hashes[known]
                document = np.searchsorted(offsets, places, side="right") - 1
                found.append((surroundings(data, offsets, places, document), hashes, ids[document]))
        if not found:
            return pa.table({k: pa.array([], t) for k, t in zip(["bucket", "from_block", "around", "documents"],
                                                                [pa.int64(), pa.int64(), pa.binary(), pa.binary()])})
        around, hashes, own = (np.concatenate(x) for x in zip(*found))
        keys = _keys(around)
        order = np.lexsort([own, keys])
        once = order[np.concatenate([[True], keys[order][1:] != keys[order][:-1]])] if len(order) else order
        name = table.column(block)[0].as_py()
        rows = [_packed({"bucket": b, "from_block": name}, around=_squeezed(around[once[i]]), documents=own[once[i]])
                for b, i in _by_bucket(hashes[once], buckets)]
        return pa.concat_tables(rows or [_packed({"bucket": 0, "from_block": name}, around=_squeezed(around), documents=own)])

    def compare(table: pa.Table) -> pa.Table:
        """Tells each block which strings over its anchors earlier documents have."""
        around = np.frombuffer(b"".join(map(zstandard.decompress, table.column("around").to_pylist())), np.uint8).reshape(-1, AROUND)
        seen = seen_before(around, _joined(table.column("documents"), np.int64))
        keys, rows, end = _keys(around), [], 0
        for name, held in zip(table.column("from_block").to_pylist(), table.column("documents").to_pylist(), strict=True):
            start, end = end, end + len(held) // 8
            some = np.flatnonzero(seen[start:end]) + start
            rows.append(_packed({"to_block": name}, keys=keys[some], seen=seen[some]))
        return pa.concat_tables(rows)

    def remove(table: pa.Table, told: pa.Table) -> pa.Table:
        keys, seen = _joined(told.column("keys"), np.uint64), _joined(told.column("seen"), np.uint64)
        order = np.argsort(keys)
        keys, seen = np.append(keys[order], np.uint64(0)), np.append(seen[order], np.uint64(0))
        least: list[np.ndarray] = []
        found = []
        for part, ids, data, offsets in _parts(table, doc_id, text):
            places, _ = anchors(data, offsets)
            document = np.searchsorted(offsets, places, side="right") - 1
            own = np.empty(len(places), np.uint64)
            for i in range(0, len(places), 50_000):
                own[i:i + 50_000] = _keys(surroundings(data, offsets, places[i:i + 50_000], document[i:i + 50_000]))
            found.append((part, ids, data, offsets, places, document, own))
            least.append(np.stack([own, ids[document].view(np.uint64)]))
        both = np.concatenate(least, axis=1)
        both = both[:, np.lexsort([both[1].view(np.int64), both[0]])]
        both = both[:, np.concatenate([[True], both[0][1:] != both[0][:-1]])] if both.shape[1] else both
        out = []
        for part, ids, data, offsets, places, document, own in found:
            at = np.minimum(np.searchsorted(keys[:-1], own), len(keys) - 2) if len(keys) > 1 else np.zeros(len(own), np.int64)
            bits = np.where(keys[at] == own, seen[at], np.uint64(0)) if len(keys) > 1 else np.zeros(len(own), np.uint64)
            # Where the block has the same surroundings in an earlier document, that document has all their strings.
            bits[ids[document] > both[1].view(np.int64)[np.searchsorted(both[0], own)]] = (1 << LEFT + 1) - 1
            change = np.zeros(len(data) + 1, np.int64)
            for left in range(LEFT + 1):
                start = places[(bits >> np.uint64(left) & np.uint64(1)).astype(bool)] - left
                own_document = document[(bits >> np.uint64(left) & np.uint64(1)).astype(bool)]
                start = start[(start >= offsets[own_document]) & (start + REPEAT <= offsets[own_document + 1])]
                np.add.at(change, start, 1)
                np.add.at(change, start + REPEAT, -1)
            out.append(finish(part, data, offsets, np.cumsum(change[:-1]) > 0))
        return pa.Table.from_batches(out)

    grouped = lambda df, key: df.groupBy(key)
    listed = grouped(dealt, block).applyInArrow(list_anchors, "bucket long, from_block long, hashes binary")
    shared = grouped(listed, "bucket").applyInArrow(shared_anchors, "to_block long, hashes binary")
    gathered = (grouped(dealt, block).cogroup(grouped(shared, "to_block"))
                .applyInArrow(gather, "bucket long, from_block long, around binary, documents binary"))
    told = grouped(gathered, "bucket").applyInArrow(compare, "to_block long, keys binary, seen binary")
    return grouped(dealt, block).cogroup(grouped(told, "to_block")).applyInArrow(remove, schema)


def repeat_report(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """What would be removed from each document: ``doc_id``, ``n_bytes``,
    ``n_removed``, ``n_spans`` and ``kept_sha256`` (of the bytes that stay).

    A byte goes if it lies in a string of 50 bytes that also starts in a document
    with a smaller id. Repeats within a document, or between rows of the same id,
    stay. Null texts are empty; null ids count as the greatest id. Other columns are ignored."""

    def finish(part: pa.RecordBatch, data: np.ndarray, offsets: np.ndarray, gone: np.ndarray) -> pa.RecordBatch:
        rows = []
        for a, b in zip(offsets[:-1].tolist(), offsets[1:].tolist()):
            own = gone[a:b]
            spans = int(own[0]) + int((own[1:] & ~own[:-1]).sum()) if b > a else 0
            rows.append((b - a, int(own.sum()), spans, hashlib.sha256(data[a:b][~own].tobytes()).hexdigest()))
        columns = [pa.array(c, k) for c, k in zip(zip(*rows), (pa.int64(),) * 3 + (pa.string(),))]
        return pa.RecordBatch.from_arrays([part.column(0), *columns], names=["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256"])

    return without_repeats(docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text")), finish,
                           "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string", "doc_id", "text")


def remove_repeats(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """The documents without what earlier documents already hold, all columns as
    they were. Characters go only as a whole; a null text becomes an empty one."""

    names, place = docs.columns, docs.columns.index(text)

    def finish(part: pa.RecordBatch, data: np.ndarray, offsets: np.ndarray, gone: np.ndarray) -> pa.RecordBatch:
        starts = np.flatnonzero((data & 0xC0) != 0x80)
        if len(starts):
            gone = np.repeat(np.logical_and.reduceat(gone, starts), np.diff([*starts, len(data)]))
        kept = [data[a:b][~gone[a:b]].tobytes().decode() for a, b in zip(offsets[:-1].tolist(), offsets[1:].tolist())]
        return part.select(names).set_column(place, text, pa.array(kept, pa.string()))

    return without_repeats(docs, finish, docs.schema, doc_id, text)

"""Near duplicates by SimHash, found exactly through vantage-point trees.

A tree parts fingerprints by their Hamming distance to vantage points. Whatever
lies within the search radius of a boundary is looked for on both sides, which
the triangle inequality proves to be enough. The tree's upper levels, built
from a bounded sample, make shards; each shard then grows its own tree."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.columns import join_groups, written
from tidemark.llm.components import components

#: Fingerprints that are compared one by one at the bottom of a tree.
LEAF = 256
#: Fingerprints that the upper levels are built from on average, and those that a shard should hold. Each level sends two in five
#: fingerprints both ways, so shards are as large as a task can search in a minute or two.
SAMPLED, SHARD = 65_536, 1_048_576


def fingerprint(text: str | None, shingle_words: int = 3, seed: int = 42) -> int:
    """The 64 bits that are set in over half of the shingles' hashes; 0 without words.

    Letters A-Z count as a-z. A text with fewer words than a shingle is one shingle."""
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    line = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]).tolist()
    starts = [0, *ends]
    n = max(1, len(words) - shingle_words + 1)
    last = ends[min(shingle_words, len(words)) - 1:]
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(line[a:b - 1], seed) for a, b in zip(starts[:n], last)], "<u8")
    votes = np.zeros(64, np.int64)
    for part in range(0, n, 65_536):
        votes += np.unpackbits(hashes[part:part + 65_536].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(votes * 2 > n, bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, shingle_words: int = 3, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``doc_id`` and ``fingerprint`` (a long with the same 64 bits) of each row."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bits = np.array([fingerprint(x.as_py(), shingle_words) for x in batch.column(1)], np.uint64).view(np.int64)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(bits)], names=["doc_id", "fingerprint"])

    return (docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text"))
            .mapInArrow(run, "doc_id long, fingerprint long"))


def distance(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return np.bitwise_count(a ^ b)


def grow(sample: np.ndarray, levels: int) -> list[tuple[np.uint64, int]]:
    """Vantage points and radii of a tree's upper levels, as a heap: node i has children 2i + 1 and 2i + 2."""
    tree, held = [], [sample]
    for i in range(2 ** levels - 1):
        own = held[i]
        point = own[0] if len(own) else np.uint64(0)
        far = distance(own, point)
        radius = int(np.median(far)) if len(own) else 32
        tree.append((point, radius))
        held += [own[far <= radius], own[far > radius]]
    return tree


def route(points: np.ndarray, tree: list[tuple[np.uint64, int]], reach: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For each shard that a point may have neighbours in: the point's index, the shard, and whether it is its own."""
    todo = [(0, np.arange(len(points)), np.ones(len(points), bool))]
    found = []
    while todo:
        node, index, home = todo.pop()
        if node >= len(tree):
            found.append((index, np.full(len(index), node), home))
            continue
        point, radius = tree[node]
        far = distance(points[index], point).astype(np.int64)
        inner, outer = far - reach <= radius, far + reach > radius
        todo += [(2 * node + 1, index[inner], home[inner] & (far[inner] <= radius)),
                 (2 * node + 2, index[outer], home[outer] & (far[outer] > radius))]
    return tuple(np.concatenate(x) for x in zip(*found))


def _label(labels: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Merges the groups that links join, in place; labels are the lowest index of each group."""
    while len(a):
        low = np.minimum(labels[a], labels[b])
        np.minimum.at(labels, labels[a], low)
        np.minimum.at(labels, labels[b], low)
        while (labels != (up := labels[labels])).any():
            labels[:] = up
        apart = labels[a] != labels[b]
        a, b = a[apart], b[apart]


def linked(points: np.ndarray, home: np.ndarray, reach: int) -> np.ndarray:
    """For each point of a shard the index of the first in its group. Links
    between two visitors are left to the shards they are at home in."""
    labels = np.arange(len(points))
    todo = [(np.flatnonzero(home), np.arange(len(points)))]
    while todo:
        own, near = todo.pop()
        if len(own) > LEAF:
            far_own = distance(points[own], points[own[len(own) // 2]]).astype(np.int64)
            radius = int(np.median(far_own))
            if far_own.max() == radius:
                radius -= 1
            inner = far_own <= radius
            if inner.any():
                far = distance(points[near], points[own[len(own) // 2]]).astype(np.int64)
                todo += [(own[inner], near[far - reach <= radius]), (own[~inner], near[far + reach > radius])]
                continue
        for start in range(0, len(own), LEAF):
            part = own[start:start + LEAF]
            for first in range(0, len(near), 16_384):
                other = near[first:first + 16_384]
                i, j = np.nonzero(distance(points[part][:, None], points[other][None, :]) <= reach)
                _label(labels, part[i], other[j])
    return labels


def group_near(docs: DataFrame, max_bits: int = 2, shingle_words: int = 3, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Groups of documents whose fingerprints are linked by steps of at most ``max_bits`` differing bits.

    Returns a row per document: ``doc_id``, ``fingerprint`` (16 hex digits) and
    ``component_id``, the smallest id in its group. Texts without words (null
    ones too) have fingerprint zero and are linked like others. Rows with equal
    ids stay apart; null ids never name a group, unless it has no other. Other
    columns are ignored."""
    rows = written(fingerprints(docs, shingle_words, doc_id, text), "fingerprints")
    points = rows.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id"))
    points = written(points, "points")
    total = points.count()
    levels = max(0, int(np.ceil(np.log2(max(total, 1) / SHARD))))
    # As many as SAMPLED on average, at any size: fingerprints are distinct here, and so their hashes are spread evenly.
    chosen = points.where(F.pmod(F.xxhash64("fingerprint"), F.lit(max(total, 1))) < SAMPLED)
    sample = [r[0] for r in chosen.select("fingerprint").collect()] if levels else []
    tree = grow(np.array(sample, np.int64).view(np.uint64), levels)

    def send(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            own = batch.column(0).to_numpy(zero_copy_only=False)
            index, shard, home = route(own.view(np.uint64), tree, max_bits)
            yield pa.RecordBatch.from_arrays([pa.array(shard), pa.array(own[index]), pa.array(home)], names=["shard", "fingerprint", "home"])

    def search(table: pa.Table) -> pa.Table:
        own = table.column("fingerprint").to_numpy()
        labels = linked(own.view(np.uint64), table.column("home").to_numpy(), max_bits)
        more = labels != np.arange(len(own))
        return pa.table({"a": own[more], "b": own[labels[more]]})

    links = (points.select("fingerprint").mapInArrow(send, "shard long, fingerprint long, home boolean")
             .groupBy("shard").applyInArrow(search, "a long, b long"))
    groups = components(links)
    named = (points.join(groups, points["fingerprint"] == groups["node"], "left")
             .select("fingerprint", "first_id", F.coalesce("root", "fingerprint").alias("root")))
    roots = named.groupBy("root").agg(F.min("first_id").alias("component_id"))
    return (join_groups(rows, named.join(roots, "root").select("fingerprint", "component_id"), "fingerprint")
            .select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id"))

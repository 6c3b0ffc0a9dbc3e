"""A Merkle manifest of a dataset: proves of any row that it is unchanged.

Each row is a leaf of its group's tree, and the groups' roots are the leaves of
one tree above. ``build_manifest`` stores the trees as rows that link a node to
its parent and hold the digests beside it. ``verify_rows`` digests rows anew and
lets a recursive query climb from each of them to the root."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.llm.columns import written

#: Nodes under one parent.
FAN = 3
FIELDS = ("doc_id", "source", "lang", "n_chars", "text")


@dataclass(frozen=True)
class Manifest:
    """``leaves``: one row for each row of the dataset, with its ``group``, ``doc_id``, ``copy`` (1, 2, ... among rows
    of one group and id), ``digest`` and link; ``nodes``: the links above. A link is the node's ``id``, its ``parent``
    (null at the root) and the digests ``before`` and ``after`` it in its run. ``subroots``: one row for each group."""

    leaves: DataFrame
    nodes: DataFrame
    subroots: DataFrame
    root: str | None
    fields: tuple[str, ...]
    group: str
    doc_id: str


def hashed(text: Column) -> Column:
    """SHA-256 as 32 bytes."""
    return F.unhex(F.sha2(text.cast("binary"), 256))


def hex_text(digest: Column) -> Column:
    return F.lower(F.hex(digest))


def row_digest(fields: tuple[str, ...]) -> Column:
    """Digest of the fields, each with its length in bytes before it, so that no two rows share their text."""
    def sized(name: str) -> Column:
        value = F.col(name).cast("string")
        return F.coalesce(F.concat(F.octet_length(value).cast("string"), F.lit(":"), value), F.lit("-"))
    return hashed(F.concat(*map(sized, fields)))


def _digests(docs: DataFrame, fields: tuple[str, ...], group: str, doc_id: str) -> DataFrame:
    """``group`` (null first in order, as an empty text), ``doc_id``, ``copy`` and ``digest`` of every row."""
    group_key = F.coalesce(F.concat(F.lit("="), F.col(group).cast("string")), F.lit(""))
    rows = docs.select(group_key.alias("group"), F.col(doc_id).cast("long").alias("doc_id"), row_digest(fields).alias("digest"))
    copy = F.row_number().over(Window.partitionBy("group", "doc_id").orderBy("digest"))
    return rows.withColumn("copy", copy)


def _numbered(rows: DataFrame, order: list[str]) -> DataFrame:
    """Adds ``at``, the row's place in its ``tree`` from 0, and ``size``, the tree's number of rows.

    Rows are sorted over all partitions, so that no tree is one task's work:
    only the number of each partition's rows of a tree is summed up in one place."""
    sorted_rows = written(rows.repartitionByRange("tree", *order).sortWithinPartitions("tree", *order)
                          .withColumn("_row", F.monotonically_increasing_id())
                          .withColumn("_part", F.shiftright("_row", 33)), "sorted")
    before = Window.partitionBy("tree").orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    starts = (sorted_rows.groupBy("tree", "_part").agg(F.min("_row").alias("_first"), F.count(F.lit(1)).alias("_rows"))
              .select("tree", "_part", (F.coalesce(F.sum("_rows").over(before), F.lit(0)) - F.col("_first")).alias("_shift"),
                      F.sum("_rows").over(Window.partitionBy("tree")).alias("size")))
    return (sorted_rows.join(starts, ["tree", "_part"])
            .withColumn("at", F.col("_row") + F.col("_shift")).drop("_row", "_part", "_shift"))


def _climbable(leaves: DataFrame) -> tuple[DataFrame, list[DataFrame], DataFrame]:
    """Builds trees level by level from leaves with ``tree``, ``at``, ``size``, ``id`` and ``digest``.

    Returns the links of the leaves, those of each level above, and each tree's root."""
    links, tops, level = [], [leaves.where("size = 1").select("tree", "id", "digest")], leaves
    largest = leaves.agg(F.max("size")).first()[0] or 0
    while largest > 1:
        largest = -(-largest // FAN)
        run = F.array_sort(F.collect_list(F.struct("at", "id", "digest")))
        parent_id = F.concat_ws("/", F.lit(str(len(links) + 1)), F.expr(f"at div {FAN}").cast("string"), "tree")
        runs = written(
            level.where("size > 1").groupBy("tree", parent_id.alias("parent"), F.expr(f"at div {FAN}").alias("place"), "size")
            .agg(run.alias("run"))
            .withColumn("digest", hashed(F.array_join(F.transform("run", lambda n: hex_text(n["digest"])), ""))), "level")
        beside = lambda start, size: F.array_join(F.transform(F.slice("run", start, size), lambda n: F.hex(n["digest"])), "")
        links.append(runs.select("parent", "run", F.posexplode("run.id").alias("i", "id")).select(
            "id", "parent", F.unhex(beside(F.lit(1), F.col("i"))).alias("before"),
            F.unhex(beside(F.col("i") + 2, F.lit(FAN))).alias("after")))
        level = runs.select("tree", F.col("place").alias("at"), F.ceil(F.col("size") / FAN).alias("size"),
                            F.col("parent").alias("id"), "digest")
        tops.append(level.where("size = 1").select("tree", "id", "digest"))
    roots = tops[0]
    for top in tops[1:]:
        roots = roots.unionByName(top)
    return links[0] if links else None, links[1:], roots


def build_manifest(docs: DataFrame, fields: tuple[str, ...] = FIELDS, group: str = "source",
                   doc_id: str = "doc_id") -> Manifest:
    """The manifest of a table.

    In a group, leaves stand in ascending order of ``doc_id`` (nulls first), rows that share it in that of
    their digests. A group's tree ends with one node; a lone row is its own tree. The groups' roots, in
    order of the groups' names (null first), are joined in the same way. A table without rows has no root."""
    leaves = _numbered(_digests(docs, fields, group, doc_id).withColumn("tree", F.col("group")), ["doc_id", "digest"])
    leaves = written(leaves.withColumn("id", F.concat_ws("/", F.lit("0"), F.col("at").cast("string"), "tree")), "leaves")
    lowest, above, subroots = _climbable(leaves)
    subroots = written(subroots.select(F.col("tree").alias("group"), "id", "digest"), "subroots")
    tops = _numbered(subroots.select(F.lit("*").alias("tree"), "group", "id", "digest"), ["group"])
    top_links, top_above, root = _climbable(tops)
    no_links = subroots.select("id", F.lit(None).cast("string").alias("parent"), F.lit(None).cast("binary").alias("before"),
                               F.lit(None).cast("binary").alias("after"))
    nodes = top_links if top_links is not None else no_links
    for more in [*above, *top_above]:
        nodes = nodes.unionByName(more)
    kept = leaves.select("group", "doc_id", "copy", "digest", "id")
    if lowest is None:
        linked = kept.withColumns({"parent": F.col("id"), "before": F.lit(None).cast("binary"), "after": F.lit(None).cast("binary")})
    else:
        # A lone leaf has no run. It goes on to its own node in the tree above.
        linked = kept.join(lowest, "id", "left").withColumn("parent", F.coalesce("parent", "id"))
    found = root.select(hex_text(F.col("digest"))).first()
    return Manifest(written(linked, "linked-leaves"), written(nodes, "nodes"), subroots.select("group", "digest"),
                    found[0] if found else None, tuple(fields), group, doc_id)


#: A step without neighbours' digests (null, not empty) only goes on to the next node.
CLIMB = """
WITH RECURSIVE climb(leaf, at, step, beside, folded) AS (
  SELECT id, parent, 0, concat(before, after), {fold_leaf} FROM {leaves}
  UNION ALL
  SELECT leaf, n.parent, step + 1, concat(n.before, n.after), {fold_node}
  FROM climb JOIN {nodes} n ON n.id = climb.at)
SELECT * FROM climb LIMIT ALL"""


def _folded(digest: str, link: str = "") -> str:
    joined = f"lower(concat(hex({link}before), hex({digest}), hex({link}after)))"
    return f"coalesce(unhex(sha2({joined}, 256)), {digest})"


def verify_rows(manifest: Manifest, docs: DataFrame) -> DataFrame:
    """Whether rows are those that the manifest was built from.

    Each row is looked up by its group and ``doc_id``; of rows that share both, the first takes the first, in order
    of their digests. Its own digest and the manifest's digests beside its path give ``folded_root``. Rows that the
    manifest lacks have only nulls there and aren't ``verified``; rows missing from ``docs`` don't show.

    Returns ``doc_id``, the recorded ``leaf``, ``subroot`` and ``root``, ``proof_sha256`` (digest of all digests
    beside the path, lowest level first), ``folded_root`` and ``verified``. Other columns are ignored."""
    now = _digests(docs, manifest.fields, manifest.group, manifest.doc_id).withColumnRenamed("digest", "now")
    key = [now[c].eqNullSafe(manifest.leaves[c]) for c in ("group", "doc_id", "copy")]
    found = written(now.join(manifest.leaves, key, "left")
                    .select(now["group"], now["doc_id"], "now", "digest", "id", "parent", "before", "after"), "looked-up")
    climb = docs.sparkSession.sql(
        CLIMB.replace("{fold_leaf}", _folded("now")).replace("{fold_node}", _folded("folded", "n.")),
        leaves=found.where("id IS NOT NULL"), nodes=manifest.nodes)
    beside = F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("step", "beside"))), lambda s: hex_text(s["beside"])), "")
    proofs = climb.groupBy("leaf").agg(F.sha2(beside.cast("binary"), 256).alias("proof_sha256"),
                                       hex_text(F.max_by("folded", "step")).alias("folded_root"))
    subroots = manifest.subroots.select("group", hex_text(F.col("digest")).alias("subroot"))
    root = F.lit(manifest.root).cast("string")
    return (found.join(proofs, found["id"] == proofs["leaf"], "left").drop("leaf").join(subroots, "group", "left")
            .select("doc_id", hex_text(F.col("digest")).alias("leaf"), "subroot", root.alias("root"), "proof_sha256",
                    "folded_root", F.coalesce(F.col("folded_root") == root, F.lit(False)).alias("verified")))

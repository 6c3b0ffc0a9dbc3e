import hashlib

import pytest
from pyspark.sql import functions as F

from tests.llm.rows import table
from tidemark.llm.manifest import build_manifest, verify_rows


def h(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def leaf(row):
    return h(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in row))


def levels(leaves):
    out = [leaves]
    while len(out[-1]) > 1:
        out.append([h(*out[-1][i:i + 3]) for i in range(0, len(out[-1]), 3)])
    return out


def beside(tree, i):
    for level in tree[:-1]:
        start = i // 3 * 3
        yield level[start:i], level[i + 1:start + 3]
        i //= 3


def expected(rows, now):
    """Each row's proof by plain recursion; ``now`` has the same rows as they are today. Rows are (doc_id, source, text)."""
    groups = {}
    for row, today in zip(rows, now):
        groups.setdefault(row[1], []).append((row, today))
    names = sorted(groups, key=lambda s: (s is not None, (s or "").encode()))
    for own in groups.values():
        own.sort(key=lambda x: (x[0][0] is not None, x[0][0] or 0, leaf(x[0])))
    trees = {s: levels([leaf(row) for row, _ in groups[s]]) for s in names}
    top = levels([trees[s][-1][0] for s in names])
    for k, s in enumerate(names):
        for i, (row, today) in enumerate(groups[s]):
            path = [*beside(trees[s], i), *beside(top, k)]
            folded = leaf(today)
            for before, after in path:
                folded = h(*before, folded, *after)
            yield (row[0], leaf(row), trees[s][-1][0], top[-1][0], h(*(x for a, b in path for x in a + b)), folded, folded == top[-1][0])


#: Made-up rows: a large group, lone rows, a null and an empty group, nulls, repeated rows and ids.
ROWS = ([(i, "src", f"text {i}\nend") for i in range(100)] + [(200, "é", "one"), (201, "z", None), (None, None, "\n"), (203, "", "x\ny")]
        + [(300 + i, "two", "a\nb") for i in range(4)] + [(300, "two", "a\nb"), (302, "two", "other\n"), (302, None, "")])


@pytest.mark.parametrize("rows", [ROWS, ROWS[:1], ROWS[:3], ROWS[98:102]])
def test_proofs_equal_plain_recursion(spark, rows):
    make = lambda rows: spark.createDataFrame([(*r, "en", 1) for r in rows], "doc_id long, source string, text string, id string, level int")
    cut = lambda r: (*r[:2], r[2] and r[2].replace("\n", "")) if (r[0] or 0) % 2 else r
    now = [cut(r) for r in rows]
    manifest = build_manifest(make(rows), fields=("doc_id", "source", "text"))
    found = verify_rows(manifest, make(now)).collect()
    assert sorted(map(repr, map(tuple, found))) == sorted(map(repr, expected(rows, now)))


def test_unknown_rows_and_empty_tables(spark):
    docs = table(spark, [(1, "a"), (2, "b")]).withColumn("source", F.lit("s"))
    manifest = build_manifest(docs, fields=("doc_id", "text"))
    more = table(spark, [(1, "a"), (3, "b")]).withColumn("source", F.lit("s"))
    assert {(r.doc_id, r.verified, r.leaf is None) for r in verify_rows(manifest, more).collect()} == {(1, True, False), (3, False, True)}
    none = build_manifest(docs.where("false"), fields=("doc_id", "text"))
    assert none.root is None and verify_rows(none, docs.where("false")).count() == 0
    assert not any(r.verified for r in verify_rows(none, docs).collect())

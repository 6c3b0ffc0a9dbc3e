import hashlib
import re
from collections import defaultdict

from tests.llm.rows import table, texts
from tidemark.llm.exact_dedup import find_copies


def by_hand(rows):
    groups = defaultdict(list)
    for i, t in rows:
        groups[re.sub(r"[\x20\x09-\x0D]", "", t or "")].append((-len(t or ""), i))
    found = []
    for i, t in rows:
        body = re.sub(r"[\x20\x09-\x0D]", "", t or "")
        keep = min(groups[body])[1]
        found.append((i, keep, len(groups[body]), i == keep, hashlib.sha256(body.encode()).hexdigest()))
    return sorted(found)


def test_copies_match_a_brute_force_version(spark):
    rows = texts()
    expected = by_hand(rows)
    columns = ["doc_id", "keep_id", "group_size", "kept", "text_sha256"]
    assert sorted(map(tuple, find_copies(table(spark, rows), digest_all=True).select(columns).collect())) == expected
    # A full bitmap and a start that tells nothing apart change what is read, not what is found.
    coarse = find_copies(table(spark, rows), prefix_chars=0, sieve_rows=1).select(columns[:4])
    assert sorted(map(tuple, coarse.collect())) == [x[:4] for x in expected]


def test_an_empty_table_and_null_ids(spark):
    assert find_copies(table(spark, [])).count() == 0
    found = find_copies(table(spark, [(None, "a b"), (3, "ab"), (None, "zz")])).select("doc_id", "keep_id", "kept").collect()
    assert sorted(map(tuple, found), key=str) == [(3, None, False), (None, None, True), (None, None, True)]

import random

from pyspark.sql import functions as F

from tests.llm.rows import prose
from tidemark.llm.versions import CUTS, PARAGRAPH, compare_versions, differences, digests, read_fingerprint


def pieces(text):
    long = [line[i:i + PARAGRAPH] for line in (text or "").split("\n") for i in range(0, len(line), PARAGRAPH)]
    return {*long, *[text[a:b] for a, b in zip(CUTS, [*CUTS[1:], 2 * CUTS[-1]]) if a < len(text or "")]}


def edited_texts(rng):
    rows = [(0, None, ""), (1, "a", "a"), (2, "a\nb", "b\na"), (3, "x" * 3000, "x" * 2000), (4, "", "y"), (4, "same", "same"),
            (None, "no id", None), (5, "\n".join(map(str, range(3000))), "\n".join(map(str, range(1500, 2500))))]
    for i in range(6, 60):
        lines = prose(rng, rng.choice([5, 60, 900])).split("\n")
        rows.append((i, "\n".join(lines), "\n".join(x for x in lines if rng.random() < rng.choice([0.2, 0.9])) + "\nnew"))
    return rows


def test_likeness_is_the_exact_share_of_common_pieces(spark):
    rows = edited_texts(random.Random(4))
    docs = spark.createDataFrame(rows, "doc_id long, text string, edited string").withColumn("text_fingerprint", F.lit("other"))
    found = compare_versions(docs, ["edited"]).collect()
    expected = []
    for i, a, b in rows:
        a, b = pieces(a), pieces(b)
        expected.append((i, round(1 - len(a ^ b) / (len(a) + len(b)), 9) if a or b else 1.0, a == b))
    assert sorted(((r.doc_id, round(r.near_edited, 9), r.text_fingerprint == r.edited_fingerprint) for r in found), key=repr) == \
        sorted(expected, key=repr)
    assert compare_versions(docs.limit(0), ["edited"]).count() == 0


def test_stored_fingerprints_give_back_what_differs(spark):
    rows = [r for r in edited_texts(random.Random(6)) if r[1] and r[2]]
    docs = spark.createDataFrame(rows, "doc_id long, text string, edited string")  # no id twice
    stored = compare_versions(docs, ["edited"]).select("doc_id", read_fingerprint("text_fingerprint").alias("a"),
                                                       read_fingerprint("edited_fingerprint").alias("b"))
    found = stored.select("doc_id", differences("a", "b").alias("parts")).collect()
    keys = {r[0]: set(r[1]) ^ set(r[2]) for r in docs.select("doc_id", digests(F.col("text")), digests(F.col("edited"))).collect()}
    whole = [r for r in found if None not in r.parts]
    assert len(whole) > 0.8 * len(rows)
    for r in found:
        recovered = [x for part in r.parts for x in part or []]
        assert len(set(recovered)) == len(recovered) and set(recovered) <= keys[r.doc_id]
        assert None in r.parts or set(recovered) == keys[r.doc_id]


def test_short_texts_with_a_changed_third_stay_alike(spark):
    rng = random.Random(5)
    rows = []
    for n in range(12, 400):
        text = prose(rng, n).replace("\n", " ")[:n]
        third = "#" * (n // 3)
        rows.append((n, text, text[:n - n // 3] + third, third + text[n // 3:]))
    found = compare_versions(spark.createDataFrame(rows, "doc_id long, text string, end string, start string"), ["end", "start"]).collect()
    assert len(found) == len(rows) and all(0 < r.near_end < 1 and r.near_start > 0 for r in found)

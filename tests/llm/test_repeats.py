import hashlib
import random

import numpy as np
import pytest

from tests.llm.rows import prose, table, texts
from tidemark.llm import repeats


def covered(rows):
    """For each row, which bytes lie in 50 bytes that a smaller id also has."""
    first = {}
    for i, t in rows:
        data = (t or "").encode()
        for p in range(len(data) - 49):
            own = data[p:p + 50]
            first[own] = min(first.get(own, 1 << 62), i)
    found = []
    for i, t in rows:
        data = (t or "").encode()
        gone = np.zeros(len(data), bool)
        for p in range(len(data) - 49):
            if first[data[p:p + 50]] < i:
                gone[p:p + 50] = True
        found.append((i, data, gone))
    return found


def report(rows):
    return sorted((i, len(data), int(gone.sum()), sum(g and not b for g, b in zip(gone, [False, *gone])),
                   hashlib.sha256(bytes(b for b, g in zip(data, gone) if not g)).hexdigest()) for i, data, gone in covered(rows))


def mosaic(seed):
    """Documents cut together from common pieces at odd places, so that repeats overlap and nest."""
    rng = random.Random(seed)
    pieces = [prose(rng, 30) for _ in range(6)] + ["ab" * 80, "x" * 120]
    rows = []
    for i in range(60):
        parts = []
        for _ in range(rng.randint(1, 5)):
            piece = rng.choice(pieces)
            a = rng.randrange(len(piece))
            parts.append(piece[a:a + rng.randint(5, 130)])
        rows.append((i * 7 % 61, "".join(parts)))
    return rows


@pytest.mark.parametrize(("rows", "block"), [(texts(), 8_000_000), (texts(5), 9_000), (mosaic(1), 1_500), (mosaic(2), 700)])
def test_removed_bytes_match_a_brute_force_version(spark, monkeypatch, rows, block):
    monkeypatch.setattr(repeats, "BLOCK_BYTES", block)
    monkeypatch.setattr(repeats, "BUCKET_BYTES", 2 * block)
    assert sorted(map(tuple, repeats.repeat_report(table(spark, rows)).collect())) == report(rows)


def test_documents_keep_their_columns_and_whole_characters(spark):
    rows = mosaic(3) + [(90, "é" * 40), (91, "aé" + "é" * 39), (92, None)]
    found = {r.doc_id: r for r in repeats.remove_repeats(table(spark, rows)).collect()}
    for i, data, gone in covered(rows):
        assert found[i].lang == "en" and found[i].part == 3
        if data.isascii():
            assert found[i].text == bytes(b for b, g in zip(data, gone) if not g).decode()
    assert found[91].text == "a" and found[92].text == ""


def test_an_empty_table(spark):
    assert repeats.repeat_report(table(spark, [])).count() == 0

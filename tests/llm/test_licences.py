import re
import time

import pytest

from tests.llm.rows import table, texts
from tidemark.llm.licences import PHRASES, evaluate, scan_licences


def by_hand(text):
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", "".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))
    places, labels = [], set()
    for phrase, label in PHRASES.items():
        own = phrase.split()
        at = [i for i in range(len(words)) if words[i:i + len(own)] == own]
        places += at
        labels |= {label} if at else set()
    return len(words), len(places), min(places, default=None), max(places, default=None), ",".join(sorted(labels))


def test_counts_places_and_labels_match_a_brute_force_version(spark):
    # Licence lines made up for the test.
    rows = texts() + list(enumerate([
        "Released under the MIT License. Released under the mit-license", "é under the mit license é", "xunder the mit license",
        "Licensed under the Apache License, Version 2.0", "CC BY-NC cc by nc by nc", "under the mit licenses", "cc by"], 400))
    found = scan_licences(table(spark, rows)).select("doc_id", "n_words", "n_base", "first_word", "last_word", "base_labels").collect()
    assert sorted(map(tuple, found), key=str) == sorted([(i, *by_hand(t)) for i, t in rows], key=str)


def test_tags_add_the_labels_of_their_expression(spark):
    rows = [(1, "// SPDX-License-Identifier: (MIT OR GPL-2.0-only) AND BSD-3-Clause\ncode"),
            (2, "SPDX-License-Identifier: GPL-3.0 WITH GCC-exception-3.1"), (3, "spdx license identifier"), (4, None)]
    found = {r.doc_id: (r.labels, r.score, r.n_base) for r in scan_licences(table(spark, rows)).collect()}
    assert found == {1: ("bsd-3-clause,gpl-2,mit", 1.0, 0), 2: ("gpl-3", 0.0, 0), 3: ("", 0.0, 0), 4: ("", 0.0, 0)}


@pytest.mark.parametrize(("expression", "permits"), [
    ("MIT", True), ("GPL-3.0 OR MIT", True), ("GPL-3.0 AND MIT", False), ("MIT OR GPL-3.0 AND GPL-2.0", True),
    ("(MIT OR GPL-3.0) AND GPL-2.0", False), ("MIT WITH x-exception AND ISC", True), ("", False), ("(", False), ("AND", False),
    ("MIT AND", True), ("(MIT OR", True), ("MIT)", True), ("((MIT))", True), ("MIT AND (", True)])
def test_expressions(expression, permits):
    assert evaluate(expression)[1] == permits


def test_time_follows_the_number_of_notices(spark):
    """A text of 1 MB that only repeats a notice; counting words up to each place would take minutes."""
    notice = "under the MIT license. "
    began = time.monotonic()
    row = scan_licences(table(spark, [(1, notice * 45_000)])).first()
    assert (row.n_base, row.first_word, row.last_word) == (45_000, 0, 4 * 44_999)
    assert time.monotonic() - began < 20


def test_an_empty_table(spark):
    assert scan_licences(table(spark, [])).count() == 0

"""The batch ledger must equal a naive sequential replay of the load job."""

from collections import Counter

import pytest

from tests.brute_force import DATA, replay
from tests.conftest import data_dir
from tidemark.plans.ledger import Ledger
from tidemark.sources.feed import read_feed


def _identities(ledger):
    staged = ledger.staged().select("row_hash", "copy_no", *DATA).collect()
    return {r["row_hash"]: (tuple(r[c] for c in DATA), r["copy_no"]) for r in staged}


@pytest.mark.parametrize("sf", ["sf0.001", "odd"])
def test_history_audit_and_current_match_replay(spark, sf):
    folder = data_dir(sf)
    attempts, history, current = replay(folder)
    ledger = Ledger(read_feed(spark, folder))
    ident = _identities(ledger)

    audit = [tuple(r) for r in ledger.audit().orderBy("load_id").collect()]
    expected_audit = []
    for a in attempts:
        if a[3] == "SUCCESS":
            expected_audit.append((a[0], a[1], a[2], a[3], a[5], a[6], a[7], a[8], a[9], []))
        else:
            expected_audit.append((a[0], a[1], a[2], a[3], None, None, None, None, None, a[4]))
    assert audit == expected_audit

    got = Counter()
    for r in ledger.history_table().collect():
        me = ident[r["row_hash"]]
        assert me[0] == tuple(r[c] for c in DATA)
        prev = ident[r["previous_row_hash"]] if r["previous_row_hash"] else None
        got[(me, prev, r["operation"], r["valid_from"], r["valid_to"], r["load_id"])] += 1
    want = Counter((h["id"], h["prev"], h["operation"], h["valid_from"], h["valid_to"], h["load_id"])
                   for h in history)
    assert got == want

    cur = Counter((ident[r["row_hash"]], r["valid_from"]) for r in ledger.current().collect())
    assert cur == Counter(current.items())

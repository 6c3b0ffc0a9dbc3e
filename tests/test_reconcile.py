"""Reconciliation must notice a history that doesn't hold exactly the delivered snapshots."""

import datetime as dt

import pytest

from tidemark.operators.gate import reconcile

DAY = [dt.date(2025, 1, d) for d in (1, 2, 3, 4)]
#: Row "a" stays, "b" leaves with the second load and returns with the third, "c" comes with the second.
SNAPSHOTS = [(1, "a"), (1, "b"), (2, "a"), (2, "c"), (3, "a"), (3, "b"), (3, "c")]
HISTORY = [("a", 1, "INSERT", None), ("b", 1, "INSERT", DAY[1]), ("c", 2, "INSERT", None),
           ("b", 2, "DELETE", DAY[2]), ("b", 3, "INSERT", None)]
#: seq, load_id, rows_read, appeared, vanished, rows_inserted, rows_updated
COUNTS = [(1, 11, 2, 2, 0, 2, 0), (2, 12, 2, 1, 1, 1, 0), (3, 13, 3, 1, 0, 1, 0)]


@pytest.mark.parametrize("history, balanced", [
    (HISTORY, [True, True, True]),
    (HISTORY[:-1], [True, True, False]),
    ([("x" if h[0] == "c" else h[0], *h[1:]) for h in HISTORY], [True, False, False]),
    ([(*h[:3], None) if h[:2] == ("b", 1) else h for h in HISTORY], [False, False, False]),
])
def test_reconcile_finds_what_history_lacks(spark, history, balanced):
    found = reconcile(
        spark.createDataFrame(SNAPSHOTS, "seq int, row_hash string"),
        spark.createDataFrame(history, "row_hash string, seq int, operation string, valid_to date"),
        spark.createDataFrame(COUNTS, "seq int, load_id int, rows_read long, appeared long, vanished long, "
                                      "rows_inserted long, rows_updated long"),
        spark.createDataFrame([(i + 1, DAY[i]) for i in range(3)], "seq int, snapshot_date date"), last_seq=3)
    rows = found.orderBy("load_id").collect()
    assert [r.balanced for r in rows] == balanced
    assert [r.unchanged_by_hash for r in rows] == [0, 1, 2]

"""A thinned history must equal a replay of the kept loads alone, whatever lay between them."""

import datetime as dt

from tests.conftest import data_dir
from tidemark import queries as Q
from tidemark.operators.changes import state_as_of
from tidemark.operators.timetravel import thin_history

KEY = ("client_id", "date", "product", "fund", "type")


def replayed(states, loads):
    """Applies whole states one after another, in plain Python."""
    history, state = [], {}
    for load_id, day in loads:
        new = states[day]
        appeared, vanished = ([r for h, r in a.items() if h not in b] for a, b in ((new, state), (state, new)))
        on_key = {}
        for side, rows in enumerate((appeared, vanished)):
            for r in rows:
                on_key.setdefault(tuple(r[k] for k in KEY), ([], []))[side].append(r["row_hash"])
        pairs = {a[0]: v[0] for key, (a, v) in on_key.items() if None not in key and len(a) == len(v) == 1}
        for h in history:
            gone = h["operation"] != "DELETE" and h["row_hash"] not in new
            back = h["operation"] == "DELETE" and h["row_hash"] in new and h["row_hash"] not in state
            if h["valid_to"] is None and (gone or back):
                h["valid_to"] = day
        made = [(r, "UPDATE" if r["row_hash"] in pairs else "INSERT", pairs.get(r["row_hash"])) for r in appeared]
        made += [(r, "DELETE", None) for r in vanished if r["row_hash"] not in pairs.values()]
        history += [dict(r, operation=op, previous_row_hash=old, valid_from=day, valid_to=None, load_id=load_id) for r, op, old in made]
        state = new
    return history


def test_thinned_history_is_a_replay_of_the_kept_loads(spark):
    folder = data_dir("sf0.001")
    history = Q.load_history(spark, folder)
    loads = [(r.load_id, r.snapshot_date) for r in Q.load_runs(spark, folder).where("status = 'SUCCESS'").orderBy("load_id").collect()]
    kept = [x for x in loads if x[1] in Q.KEPT_DAYS or x[1] >= Q.KEPT_SINCE or x == loads[-1]]
    assert 1 < len(kept) < len(loads)
    columns = [c for c in history.columns if c not in ("operation", "previous_row_hash", "valid_from", "valid_to", "load_id")]
    states = {day: {r.row_hash: r.asDict() for r in state_as_of(history, day).select(*columns).collect()} for _, day in kept}
    thinned = Q.history_thinning(spark, folder)
    assert thinned.columns == history.columns
    rows = lambda found: sorted((tuple(r[c] for c in history.columns) for r in found), key=repr)
    found = rows(thinned.collect())
    assert found == rows(replayed(states, kept))
    again = thin_history(thinned, spark.createDataFrame(kept, "load_id int, snapshot_date date"))
    assert rows(again.collect()) == found


def test_what_comes_and_goes_between_kept_loads_leaves_no_trace(spark):
    day = lambda n: dt.date(2025, 1, n)
    data = lambda amount: ("c", day(1), "p", "entrada", "f", amount, "d", "e")
    schema = ("row_hash string, previous_row_hash string, operation string, client_id string, date date, product string, type string, "
              "fund string, amount int, description string, commercial_name string, valid_from date, valid_to date, load_id int")
    # A row is corrected twice, and the first value returns on the fourth day.
    history = spark.createDataFrame([
        ("a", None, "INSERT", *data(1), day(1), day(2), 1), ("b", "a", "UPDATE", *data(2), day(2), day(3), 2),
        ("c", "b", "UPDATE", *data(3), day(3), day(4), 3), ("a", "c", "UPDATE", *data(1), day(4), None, 4)], schema)
    thin = lambda *kept: sorted(
        (r.load_id, r.operation, r.row_hash, r.previous_row_hash, r.valid_to) for r in thin_history(
            history, spark.createDataFrame([(n, day(n)) for n in kept], "load_id int, snapshot_date date")).collect())
    assert thin(1, 4) == [(1, "INSERT", "a", None, None)]
    assert thin(1, 3, 4) == [(1, "INSERT", "a", None, day(3)), (3, "UPDATE", "c", "a", day(4)), (4, "UPDATE", "a", "c", None)]
    assert thin_history(history.limit(0), spark.createDataFrame([], "load_id int, snapshot_date date")).count() == 0

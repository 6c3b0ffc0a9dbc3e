"""Published tables: loaded once, through the audit, and refused whole when they would break a constraint.
All movements here are made up."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tidemark import queries as Q
from tidemark.operators.ranks import exact_medians
from tidemark.plans import published
from tidemark.plans.load_job import LoadJob, LoadPolicy, Warehouse
from tidemark.plans.published import published_for
from tidemark.session import new_work_folder
from tidemark.sources.feed import read_feed
from tidemark.spec import MOVEMENTS

ROW = "file_name string, id_cliente string, date string, product string, type string, fund string, amount double, description string, commercial_name string"
RULES = [("client_known", "ERROR", "row", "client_id", "not_null", 1), ("amount_known", "WARNING", "row", "amount", "not_null", 2),
         ("in_order", "ERROR", "file", None, "after_last_load", 3)]


def movement(file, client, day, amount, product="p"):
    return file, client, f"2025-01-{day:02d}", product, "IN", "f", amount, None, None


#: The second file, which is soon taken away, loses one movement, corrects another, and has a row without a client; the third has none such.
DAYS = {"a": [movement("a", "c1", 1, 1.0), movement("a", "c2", 1, 2.0), movement("a", "c2", 1, 2.0)],
        "b": [movement("b", "c1", 1, 5.0), movement("b", "c2", 1, 2.0), movement("b", None, 2, 9.0), movement("b", "c3", 2, None)],
        "c": [movement("c", "c1", 1, 5.0), movement("c", "c2", 1, 2.0), movement("c", "c4", 3, 3.0)]}


@pytest.fixture
def feed(spark, tmp_path):
    """Writes a feed folder with the deliveries named; tables are kept in a folder of the test's own."""
    spark.conf.set("spark.tidemark.warehouse", str(tmp_path / "warehouse"))

    def write(files, rules=RULES):
        tables = {
            "snapshot_movement": ([r for f in files for r in DAYS[f]], ROW),
            "landing_file": ([(f, dt.datetime(2025, 1, ord(f) - 90), dt.datetime(2025, 1, 8, 12) if f == "b" else None, list(MOVEMENTS.required_columns)) for f in files],
                             "file_name string, landed_at timestamp, removed_at timestamp, declared_columns array<string>"),
            "quality_rule": (rules, "rule_name string, severity string, scope string, column_name string, check_kind string, rule_order int"),
            "type_alias": ([("in", "entrada")], "alias string, canonical string")}
        for name, (rows, schema) in tables.items():
            part = spark.createDataFrame(rows, schema)
            if name == "snapshot_movement":  # each delivery is a file that stays as it is
                known = {p.name.split("=")[1] for p in (tmp_path / "feed" / f"{name}.parquet").glob("part=*")}
                for f in set(files) - known:
                    part.where(F.col("file_name") == f).write.parquet(str(tmp_path / "feed" / f"{name}.parquet" / f"part={f}"))
            else:
                part.write.mode("overwrite").parquet(str(tmp_path / "feed" / f"{name}.parquet"))
        return str(tmp_path / "feed")
    yield write
    spark.conf.unset("spark.tidemark.warehouse")


def test_later_sessions_add_only_what_landed_since(spark, feed, monkeypatch):
    folder = feed("a")
    assert [r.status for r in Q.load_runs(spark, folder).collect()] == ["SUCCESS"]
    assert {r.load_id for r in Q.published_reports(spark, folder).collect()} == {1}
    monkeypatch.setattr(published, "_OPEN", {})  # as in a new session
    read = []
    monkeypatch.setattr(LoadJob, "_apply", lambda self, a, apply=LoadJob._apply: read.append(a.file.file_name) or apply(self, a))
    tables = published_for(spark, folder)
    assert read == [] and tables.current().count() == 3

    feed("abc")
    found = [tuple(r)[1:] for r in Q.load_runs(spark, folder).orderBy("load_id").collect()]
    assert read == ["c"]
    assert [(f[0], f[2], *f[3:8]) for f in found] == [
        ("a", "SUCCESS", 3, 3, 0, 0, 0), ("b", "FAILED", None, None, None, None, None), ("c", "SUCCESS", 3, 1, 1, 1, 1)]
    reports = Q.published_reports(spark, folder).where("dimension = 'product'").orderBy("load_id").collect()
    assert [(r.load_id, r.value, r.rows, float(r.inflow), r.outflow, float(r.net)) for r in reports] == [
        (1, "p", 3, 5.0, None, 5.0), (3, "p", 3, 10.0, None, 10.0)]

    # A changed rule shows at once, and the tables follow it.
    feed("abc", [(r[0], "WARNING", *r[2:]) for r in RULES])
    assert all(r.accepted for r in Q.dq_gate(spark, folder).collect())
    assert Q.load_runs(spark, folder).where("file_name = 'b'").first().failed_checks == [
        "current.client_id.not_null", "history.client_id.not_null"]


def test_facts_about_files_are_known_before_any_is_loaded(spark, feed, monkeypatch):
    folder, loaded = feed("abc"), []
    monkeypatch.setattr(LoadJob, "_apply", lambda self, a, apply=LoadJob._apply: loaded.append(a.file.file_name) or apply(self, a))
    dated = {r.file_name: (r.snapshot_date.day, r.parsed_rows) for r in Q.snapshot_date(spark, folder).collect()}
    pending = [(r.run_at.day, r.position, r.file_name) for r in Q.pending_snapshots(spark, folder).collect()]
    failed = {r.file_name: r.failed_rows for r in Q.dq_row_rules(spark, folder).where("rule_name = 'client_known'").collect()}
    assert dated == {"a": (1, 3), "b": (2, 4), "c": (3, 3)} and failed == {"a": 0, "b": 1, "c": 0}
    assert pending == [(7, 1, "a"), (8, 1, "b"), (9, 1, "c")] and loaded == []
    assert Q.load_runs(spark, folder).count() == 3 and loaded == ["a", "c"]


def test_rows_set_aside_are_kept_apart(spark, feed):
    folder = feed("abc")
    found = [tuple(r)[3:10] for r in Q.quarantine_load(spark, folder).orderBy("load_id").collect()]
    assert found == [("SUCCESS", 3, 0, 3, 0, 0, 0), ("SUCCESS", 4, 1, 1, 1, 1, 1), ("SUCCESS", 3, 0, 1, 0, 1, 2)]
    tables = published_for(spark, folder, policy=LoadPolicy(set_aside=True))
    kept = tables.warehouse.quarantine().collect()
    assert [(r.load_id, r.file_name, r.amount, r.reasons) for r in kept] == [(2, "b", 9.0, ["client_known"])]
    # A third of the second file's other rows has no amount, and none of the third file's.
    alerts = tables.warehouse.alerts().orderBy("load_id").collect()
    assert [(r.load_id, r.rule_name, round(r.value, 1), round(r.against, 1)) for r in alerts] == [
        (2, "amount_known", 33.3, 0.0), (3, "amount_known", 0.0, 33.3)]


def test_a_load_with_two_open_versions_of_a_row_stays_invisible(spark, feed, monkeypatch):
    wh = Warehouse(spark, new_work_folder(spark, "twice"))
    job = LoadJob(read_feed(spark, feed("ac")), wh)
    job.run(job.files[0].landed_at if job.files[0].file_name == "a" else job.files[1].landed_at)
    before = sorted(map(tuple, wh.current().collect()))
    whole = job._snapshot
    monkeypatch.setattr(job, "_snapshot", lambda a: whole(a).unionByName(whole(a).where("client_id = 'c4'")))
    job.run_all()
    last = wh.attempts()[-1]
    assert (last.status, last.failed_checks) == ("FAILED", ["current.row_hash.unique", "history.row_hash.one_open"])
    assert sorted(map(tuple, wh.current().collect())) == before and wh.history().count() == 3


def test_mass_deletion_is_held_back(spark, feed):
    wh = Warehouse(spark, new_work_folder(spark, "guard"))
    LoadJob(read_feed(spark, feed("ac")), wh, policy=LoadPolicy(most_deleted_pct=30)).run_all()
    assert [(e.status, e.failed_checks, e.deleted_pct and round(e.deleted_pct, 1)) for e in wh.attempts()] == [
        ("SUCCESS", [], None), ("FAILED", ["mass_deletion"], 33.3)]
    assert [(r.kind, round(r.value, 1), r.against) for r in wh.alerts().collect()] == [("mass_deletion", 33.3, 30.0)]


def test_a_load_leaves_the_old_current_table_where_it_is(spark, feed):
    wh = Warehouse(spark, new_work_folder(spark, "buckets"))
    LoadJob(read_feed(spark, feed("ac")), wh).run_all()
    from tidemark.plans.load_job import changed_rows
    first, second = (wh.current_of(e) for e in wh.successes())
    plan = changed_rows(first, second)._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan and "Exchange" not in plan


def test_medians_by_rank(spark):
    values = {"a": [3, 1, 2], "b": [4, 4, 4, 10], "c": [5], "d": [None], "e": list(range(1000)), "f": [1, 2]}
    table = spark.createDataFrame([(k, v) for k, own in values.items() for v in own], "k string, v int")
    assert {r.k: r.median for r in exact_medians(table, ["k"], "v").collect()} == {"a": 2, "b": 4, "c": 5, "e": 499.5, "f": 1.5}
    assert exact_medians(table.where("false"), ["k"], "v").count() == 0

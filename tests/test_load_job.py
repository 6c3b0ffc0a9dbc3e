"""The daily load job, run file by file against a warehouse folder, must
publish the same tables as the batch ledger, survive being killed, and do
nothing when run again."""

import tempfile

import pytest
from pyspark.sql import functions as F

from tests.conftest import data_dir
from tidemark.plans.ledger import Ledger
from tidemark.plans.load_job import (Interrupted, LoadJob, Warehouse, audit_report, renumbered_finished,
                                     renumbered_history)
from tidemark.plans.runs import plan_loads
from tidemark.sources.feed import read_feed

DATA = ["client_id", "date", "product", "type", "fund", "amount", "description", "commercial_name"]
HIST = ["row_hash", "previous_row_hash", "operation", *DATA, "valid_from", "valid_to", "load_id"]


def _same(a, b):
    return a.exceptAll(b).isEmpty() and b.exceptAll(a).isEmpty()


def test_job_equals_ledger_and_survives_a_kill(spark):
    folder = data_dir("sf0.001")
    feed = read_feed(spark, folder)
    ledger = Ledger(read_feed(spark, folder))

    wh = Warehouse(spark, tempfile.mkdtemp(prefix="wh-", dir="/tmp"))
    calls = {"n": 0}

    def stop_at(load_id, step):
        if step == "changes_written":
            calls["n"] += 1
            if calls["n"] == 3:
                raise Interrupted("killed")
    try:
        LoadJob(feed, wh, stop_at=stop_at).run_all()
        raise AssertionError("the job should have been interrupted")
    except Interrupted:
        pass
    # The cut-off attempt stays RUNNING and is invisible to readers.
    audit = audit_report(wh)
    assert audit.where(F.col("status") == "RUNNING").count() == 1
    LoadJob(feed, wh).run_all()
    events_before = wh.audit_events().count()
    LoadJob(feed, wh).run_all()
    assert wh.audit_events().count() == events_before

    assert _same(renumbered_finished(wh), ledger.audit())
    assert _same(renumbered_history(wh).select(*HIST), ledger.history_table().select(*HIST))
    assert _same(wh.current(), ledger.current())


def test_a_restart_does_not_repeat_a_failed_attempt(spark, monkeypatch):
    """Stopped after a FAILED attempt but before its run was marked as finished."""
    folder = data_dir("sf0.001")
    wh = Warehouse(spark, tempfile.mkdtemp(prefix="wh-", dir="/tmp"))
    job = LoadJob(read_feed(spark, folder), wh)
    mark = wh.mark_run

    def stop_after_failure(t):
        if audit_report(wh).where("status = 'FAILED'").count():
            raise Interrupted("killed")
        mark(t)
    monkeypatch.setattr(wh, "mark_run", stop_after_failure)
    with pytest.raises(Interrupted):
        job.run_all()
    monkeypatch.setattr(wh, "mark_run", mark)
    # An attempt that breaks off with an error is recorded with its text.
    monkeypatch.setattr(job, "_apply", lambda a: 1 / 0)
    with pytest.raises(ZeroDivisionError):
        job.run_all()
    failed = wh.audit().where("status = 'FAILED'").orderBy("load_id").collect()
    assert len({r.run_at for r in failed}) == len(failed) and "ZeroDivisionError" in failed[-1].error_message


def test_a_table_that_cannot_be_read_is_not_taken_for_an_empty_one(spark):
    root = tempfile.mkdtemp(prefix="wh-", dir="/tmp")
    assert Warehouse(spark, root).successes() == []
    with open(f"{root}/audit", "w") as broken:
        broken.write("this is no Parquet file")
    with pytest.raises(Exception, match="audit"):
        Warehouse(spark, root).successes()


def test_rows_of_one_stored_file_are_spread_before_they_are_normalised(spark, capsys):
    job = LoadJob(read_feed(spark, data_dir("sf0.001")), Warehouse(spark, tempfile.mkdtemp(prefix="wh-", dir="/tmp")))
    job._snapshot(plan_loads(job.files, job.rules).attempts[0]).explain()
    plan = capsys.readouterr().out
    assert "trim(" in plan[:plan.index("RoundRobinPartitioning")] and "trim(" not in plan[plan.rindex("RoundRobinPartitioning"):]

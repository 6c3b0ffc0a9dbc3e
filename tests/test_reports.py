"""Reports must return the rows of reference SQL over the job's own tables."""

import duckdb
import pytest

from tests.conftest import data_dir
from tests.test_oracle import TABLES, _rows
from tidemark import queries as Q
from tidemark.report_sql import REPORT_SQL

JOB_TABLES = {"normalised": Q.normalize_snapshot, "attempts": Q.load_runs, "current": Q.load_current,
              "history": Q.load_history, "quality": Q.load_quality_results, "diff": Q.snapshot_diff}


@pytest.fixture(scope="module")
def tables(spark):
    folder = data_dir("sf0.001")
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE TABLE {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    for name, query in JOB_TABLES.items():
        rows = query(spark, folder).toArrow()
        con.execute(f'CREATE TABLE "{name}" AS SELECT * FROM rows')
    return con


@pytest.mark.parametrize("name", sorted(REPORT_SQL))
def test_report_matches_reference_sql(spark, tables, name):
    expected = _rows(tables.execute(REPORT_SQL[name]).fetchall())
    found = _rows(tuple(r) for r in getattr(Q, name)(spark, data_dir("sf0.001")).collect())
    assert found and found == expected

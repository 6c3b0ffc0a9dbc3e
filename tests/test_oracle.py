"""Queries with reference SQL must return the same rows as DuckDB."""

import math

import duckdb
import pytest

from tests.conftest import data_dir
from tidemark import queries as Q
from tidemark.oracle import ORACLE_SQL

TABLES = ["snapshot_movement", "landing_file", "quality_rule", "type_alias", "key_candidate"]


def _norm(v):
    if isinstance(v, float):
        return round(v, 9) if not math.isnan(v) else "nan"
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def _rows(rows):
    return sorted((tuple(_norm(x) for x in r) for r in rows), key=repr)


@pytest.mark.parametrize("name", sorted(ORACLE_SQL))
@pytest.mark.parametrize("sf", ["sf0.001", "odd"])
def test_query_matches_reference_sql(spark, name, sf):
    folder = data_dir(sf)
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    want = _rows(con.execute(ORACLE_SQL[name]).fetchall())
    df = getattr(Q, name)(spark, folder)
    got = _rows(tuple(r) for r in df.collect())
    assert got == want

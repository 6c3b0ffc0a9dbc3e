"""Normalisation and row identity on small hand-made rows."""

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.functions.text import clean_text
from tidemark.operators.files import file_facts
from tidemark.operators.normalize import expand_counts, normalize_rows, stage_rows
from tidemark.spec import MOVEMENTS

ALIASES = {"entrada": "entrada", "in": "entrada", "salida": "salida", "out": "salida"}
RAW = T.StructType([T.StructField("file_name", T.StringType())] + [
    T.StructField(c, T.DoubleType() if c == "amount" else T.StringType()) for c in MOVEMENTS.required_columns])


def _raw(spark, rows):
    return spark.createDataFrame(rows, RAW)


def test_clean_text_trims_then_collapses(spark):
    df = spark.createDataFrame([("  a   b ",), ("  ",), ("\ta",), ("x ",), ("",), (None,), ("a\t\tb",)], "v string")
    got = [r[0] for r in df.select(clean_text("v")).collect()]
    assert got == ["a b", None, " a", "x", None, None, "a b"]


def test_each_raw_text_is_cleaned_once(spark, capsys):
    normalize_rows(_raw(spark, []).repartition(2), ALIASES).explain()
    texts = [c for c in MOVEMENTS.required_columns if c != "amount"]
    plan = capsys.readouterr().out
    assert [plan.count(f"trim({c}#") for c in texts] == [1] * len(texts)


def test_direction_fund_date_and_money(spark):
    rows = [
        ("f", "C1", "2024-10-05", "P", " IN ", "Fondo  1", 1.5, "d", "e"),
        ("f", "C1", "05/10/2024", "P", "Out", " FONDO 1 ", 0.0, None, None),
        ("f", "C1", "5/10/2024", "P", "transfer", "  ", None, "d", "e"),
        ("f", "C1", "31/02/2024", "P", "salida", "fondo 2", -2.25, "d", "e"),
        ("f", "C1", "2024-1-5", "P", "in", "fondo 2", 3.0, "d", "e"),
        ("f", "C1", "05/09/24", "P", "in", "fondo 2", 3.0, "d", "e"),
    ]
    out = normalize_rows(_raw(spark, rows), ALIASES).collect()
    assert [r["type"] for r in out] == ["entrada", "salida", None, "salida", "entrada", "entrada"]
    assert [r["fund"] for r in out] == ["fondo 1", "fondo 1", None, "fondo 2", "fondo 2", "fondo 2"]
    oct5 = dt.date(2024, 10, 5)
    assert [r["date"] for r in out] == [oct5, oct5, oct5, None, dt.date(2024, 1, 5), None]
    assert [r["amount"] for r in out][:2] == [Decimal("1.50"), Decimal("0.00")]


def test_copies_get_distinct_hashes_and_null_differs_from_text(spark):
    base = ("f", "C1", "2024-10-05", "P", "in", "fondo 1", 1.0, None, "e")
    rows = [base, base, base, ("f", "C1", "2024-10-05", "P", "in", "fondo 1", 1.0, "null", "e"),
            ("g", "C1", "2024-10-05", "P", "in", "fondo 1", 1.0, None, "e")]
    staged = stage_rows(normalize_rows(_raw(spark, rows), ALIASES), by=("file_name",)).collect()
    f_rows = [r for r in staged if r["file_name"] == "f"]
    assert sorted(r["copy_no"] for r in f_rows) == [1, 1, 2, 3]
    assert len({r["row_hash"] for r in f_rows}) == 4
    g_hash = [r["row_hash"] for r in staged if r["file_name"] == "g"][0]
    first_copy = [r["row_hash"] for r in f_rows if r["copy_no"] == 1 and r["description"] is None][0]
    assert g_hash == first_copy
    assert all(len(r["row_hash"]) == 32 for r in staged)


def test_format_only_change_keeps_the_hash(spark):
    a = ("f", "C1", "2024-10-05", "P", "IN", "Fondo 1", 1.0, "d", "e")
    b = ("g", " C1 ", "05/10/2024", "P", "entrada", "fondo  1", 1.0, "d", "e ")
    staged = stage_rows(normalize_rows(_raw(spark, [a, b]), ALIASES), by=("file_name",)).collect()
    assert staged[0]["row_hash"] == staged[1]["row_hash"]


def test_hot_group_expands_in_chunks_exactly(spark):
    # One group of 2,500 copies with a chunk of 100 must give copies 1..2500 once each.
    counted = spark.createDataFrame([("k", 2500), ("s", 3)], "key string, n long")
    out = expand_counts(counted, "n", "copy_no", spread_by=["key"], chunk=100)
    got = out.groupBy("key").agg(F.count("*").alias("c"), F.countDistinct("copy_no").alias("d"),
                                 F.min("copy_no").alias("lo"), F.max("copy_no").alias("hi"))
    rows = {r["key"]: (r["c"], r["d"], r["lo"], r["hi"]) for r in got.collect()}
    assert rows == {"k": (2500, 2500, 1, 2500), "s": (3, 3, 1, 3)}


def test_hot_copy_group_numbers_like_a_small_one(spark):
    row = ("f", "C1", "2024-10-05", "P", "in", "fondo 1", 1.0, "d", "e")
    norm = normalize_rows(_raw(spark, [row] * 250), ALIASES)
    small = stage_rows(norm, by=("file_name",)).select("copy_no", "row_hash")
    chunked = stage_rows(norm, by=("file_name",), chunk=16).select("copy_no", "row_hash")
    assert sorted(small.collect()) == sorted(chunked.collect())


def test_no_regular_expression_runs_on_every_row(spark):
    raw = _raw(spark, [("f", *["a  b"] * 5, 1.0, "x", "y")])
    assert "regexp" not in normalize_rows(raw, ALIASES)._jdf.queryExecution().toString()


def test_fingerprint_tells_where_nulls_are_but_not_the_order_of_rows(spark):
    one, other = ("a", None, "b", "in", None, 1.0, None, "x"), (None, "a", "b", "in", None, 1.0, None, "x")
    rows = [("f", *one), ("f", *other), ("g", *other), ("g", *one), ("h", *one), ("h", *one)]
    found = {r["file_name"]: r["fingerprint"] for r in file_facts(_raw(spark, rows), None, ALIASES, []).collect()}
    assert found["f"] == found["g"] != found["h"]

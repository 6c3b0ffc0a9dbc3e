"""A feed with columns, types and a record id of its own, through the same load job."""

import datetime as dt
import tempfile

from tidemark.plans.folder_load import load_folder
from tidemark.plans.load_job import Warehouse, audit_report
from tidemark.spec import FeedSpec

COLUMNS = {"id": "bigint", "name": "string", "price": "double"}
PRICES = FeedSpec(required_columns=tuple(COLUMNS), renames=(), data_columns=tuple(COLUMNS), business_key=("id",), date_column=None,
                  direction_column=None, amount_column=None, exact_columns=tuple(COLUMNS.items()), filled_columns=("id",))


def test_a_feed_is_described_by_its_settings_alone(spark):
    landing, root = (tempfile.mkdtemp(prefix=p, dir="/tmp") for p in ("prices-", "wh-"))
    nan = float("nan")
    # Made-up prices. Case, spaces and missing values count, and two missing or undefined prices are equal.
    days = [[(1, "Tea", 1.0), (2, None, nan), (3, "a  b", None), (4, "gone", 4.0)],
            [(1, "tea", 1.0), (2, None, nan), (3, "a b", None), (-5, "new", 5.0)],
            [(None, "no id", 1.0)]]
    for no, rows in enumerate(days, start=1):
        spark.createDataFrame(rows, ", ".join(f"{c} {t}" for c, t in COLUMNS.items())).write.parquet(f"{landing}/day{no}")
    warehouse = Warehouse(spark, root, PRICES)
    load_folder(landing, warehouse, dates={f"day{no}": dt.date(2025, 1, no) for no in (1, 2, 3)}, spec=PRICES)
    audit = [(r.status, r.rows_inserted, r.rows_updated, r.rows_deleted, r.failed_checks)
             for r in audit_report(warehouse).orderBy("load_id").collect()]
    assert audit == [("SUCCESS", 4, 0, 0, []), ("SUCCESS", 1, 2, 1, []),
                     ("FAILED", None, None, None, ["current.id.not_null", "history.id.not_null"])]
    later = warehouse.history().where("load_id = 2").select("operation", *COLUMNS).collect()
    assert sorted(map(tuple, later)) == [("DELETE", 4, "gone", 4.0), ("INSERT", -5, "new", 5.0), ("UPDATE", 1, "tea", 1.0),
                                         ("UPDATE", 3, "a b", None)]

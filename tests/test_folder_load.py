"""Loading a folder of snapshot files, and rebuilding history from restated ones."""

import datetime as dt
import tempfile

from tests.conftest import data_dir
from tidemark.operators.changes import state_as_of
from tidemark.plans.folder_load import load_folder
from tidemark.plans.load_job import Warehouse, audit_report
from tidemark.sources.feed import read_feed

DATA = ["client_id", "date", "product", "type", "fund", "amount", "description", "commercial_name"]
COLUMNS = ["id_cliente", *DATA[1:]]


def test_each_file_is_read_with_its_own_schema_and_date(spark):
    feed = read_feed(spark, data_dir("sf0.001"))
    landing, root = (tempfile.mkdtemp(prefix=p, dir="/tmp") for p in ("landing-", "wh-"))
    warehouse = Warehouse(spark, root)

    def deliver(name, rows, columns=COLUMNS):
        spark.createDataFrame(rows, "id_cliente string, date string, product string, type string, fund string, "
                              "amount double, description string, commercial_name string").select(
            *columns).write.parquet(f"{landing}/{name}")

    def attempts():
        return [(r.file_name, r.status, r.rows_inserted, r.failed_checks)
                for r in audit_report(warehouse).orderBy("load_id").collect()]
    # Made-up movements. The first file has one that is dated far in the future.
    row = ("c1", "2025-03-01", "p", "IN", "f", 1.0, "d", "e")
    future = ("c2", "2031-01-01", "p", "IN", "f", 2.0, "d", "e")
    days = {f"day{i}": dt.date(2025, 3, i) for i in range(1, 5)}
    deliver("day1", [row, future])
    deliver("day2", [row, future, ("c3", *row[1:])])
    deliver("day2 copy", [future, row, ("c3", *row[1:])])
    deliver("day3", [row], [c for c in COLUMNS if c != "fund"])
    deliver("day4", [row])
    load_folder(landing, warehouse, feed.rules, feed.aliases, {**days, "day2 copy": days["day2"]})
    first = [("day1", "SUCCESS", 2, []), ("day2", "SUCCESS", 1, []), ("day3", "FAILED", None, ["required_columns"])]
    assert attempts() == first
    # The next run tries the rejected file again, but none that is loaded.
    load_folder(landing, warehouse, feed.rules, feed.aliases, {**days, "day2 copy": days["day2"]})
    assert attempts() == [*first, first[-1]]

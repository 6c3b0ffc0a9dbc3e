"""Following a folder of deliveries while they land. The movements are made up."""

from tidemark.plans.load_job import Warehouse
from tidemark.session import new_work_folder
from tidemark.streaming.changes import change_feed, follow_folder

ROW = "id_cliente string, date string, product string, type string, fund string, amount double, description string, commercial_name string"


def test_each_change_is_passed_on_once_while_files_land(spark):
    landing, wh = new_work_folder(spark, "landing"), Warehouse(spark, new_work_folder(spark, "followed"))
    checkpoint = new_work_folder(spark, "checkpoint")
    rules = spark.createDataFrame([("client_known", "ERROR", "row", "client_id", "not_null", 1)],
                                  "rule_name string, severity string, scope string, column_name string, check_kind string, rule_order int")
    aliases = spark.createDataFrame([("in", "entrada")], "alias string, canonical string")
    follow = lambda **trigger: follow_folder(landing, wh, rules, aliases, checkpoint, **trigger)

    def deliver(name, day, *rows):
        spark.createDataFrame([(c, f"2025-01-{d:02d}", "p", "IN", "f", a, None, None) for c, d, a in [*rows, ("last", day, 0.0)]],
                              ROW).coalesce(1).write.parquet(f"{landing}/{name}")

    deliver("one", 1, ("a", 1, 1.0), ("b", 1, 2.0))
    query = follow()
    query.processAllAvailable()
    deliver("broken", 2, (None, 1, 1.0))
    deliver("two", 2, ("a", 1, 5.0), ("c", 2, 3.0))
    query.processAllAvailable()
    deliver("late", 1, ("z", 1, 1.0))
    query.processAllAvailable()
    query.stop()
    follow(availableNow=True).awaitTermination()

    found = [(r.file_name, r.operation, r.client_id, r.date.day, r.old_amount, r.new_amount) for r in change_feed(wh).collect()]
    assert set(found) == {
        ("one", "INSERT", "a", 1, None, 1), ("one", "INSERT", "b", 1, None, 2), ("one", "INSERT", "last", 1, None, 0),
        ("two", "UPDATE", "a", 1, 1, 5), ("two", "DELETE", "b", 1, 2, None), ("two", "INSERT", "c", 2, None, 3),
        ("two", "DELETE", "last", 1, 0, None), ("two", "INSERT", "last", 2, None, 0)} and len(found) == 8


def test_the_part_files_of_a_delivery_are_one_batch(spark):
    landing, wh = new_work_folder(spark, "landing"), Warehouse(spark, new_work_folder(spark, "followed"))
    rules = spark.createDataFrame([("client_known", "ERROR", "row", "client_id", "not_null", 1)],
                                  "rule_name string, severity string, scope string, column_name string, check_kind string, rule_order int")
    aliases = spark.createDataFrame([("in", "entrada")], "alias string, canonical string")
    rows = spark.createDataFrame([(f"c{i}", "2025-01-01", "p", "IN", "f", float(i), None, None) for i in range(9)], ROW)
    rows.repartition(3).write.parquet(f"{landing}/one")
    query = follow_folder(landing, wh, rules, aliases, new_work_folder(spark, "checkpoint"), availableNow=True)
    query.awaitTermination()
    assert query.lastProgress["batchId"] == 0
    assert sorted(r.client_id for r in change_feed(wh).collect()) == [f"c{i}" for i in range(9)]

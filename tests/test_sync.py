"""Edited, back-dated, added and deleted rows reach the raw table; days without changes stay untouched."""

import datetime as dt

from pyspark.sql import functions as F

from emporium.plans.sync import changed_keys, split_by_days, sync_table
from emporium.session import new_run_dir
from emporium.sources.lake import write_table
from emporium.specs import INVENTORY


def stock(number, quantity, day, place="a"):
    return number, 1000 + number, quantity, place, dt.datetime(2024, 1, day, 12), None


# Rows made up for this test. Key 7 has a row on a day that doesn't change.
OLD = [stock(1, 5, 1), stock(2, 5, 1), stock(3, None, 2, "b"), stock(4, 5, 3), stock(5, 5, 9), stock(7, 1, 9), stock(7, 2, 4), stock(8, 1, 6)]
NEW = [stock(1, 5, 1), stock(2, 6, 1), stock(3, None, 2, None), stock(4, 5, 2), stock(5, 5, 9), stock(7, 1, 9), stock(6, 1, 5), stock(6, 2, 5)]


def test_raw_table_follows_its_source(spark):
    run = new_run_dir(spark, "sync")
    path, feed = f"{run}/inventory", f"{run}/feed"
    write_table(spark.createDataFrame(OLD, INVENTORY.schema), path, day_partition_of="created_at")

    def files():
        return {r.f for r in spark.read.parquet(path).where("created_at_day = '2024-01-09'").select(F.input_file_name().alias("f")).collect()}

    before, source = files(), spark.createDataFrame(NEW, INVENTORY.schema)
    changes = {r.row_key: r.op for r in sync_table(spark, source, path, INVENTORY, feed).collect()}
    assert changes == {2: "update", 3: "update", 4: "update", 6: "insert", 7: "update", 8: "delete"}
    stored = spark.read.parquet(path).select(*INVENTORY.columns)
    assert stored.exceptAll(source).count() == 0 and source.exceptAll(stored).count() == 0
    assert before == files()
    new_rows = {r.row_key: len(r.rows or []) for r in spark.read.parquet(feed).collect()}
    assert new_rows == {2: 1, 3: 1, 4: 1, 6: 2, 7: 0, 8: 0}
    assert sync_table(spark, source, path, INVENTORY, feed).count() == 0
    assert spark.read.parquet(feed).count() == len(changes)


def test_changed_keys_bring_their_new_rows_once(spark):
    old, new = (spark.createDataFrame(rows, INVENTORY.schema) for rows in (OLD, NEW + NEW))
    found = {r.row_key: sorted(x.quantity for x in r.rows) for r in changed_keys(new, old, "inventory_id").collect()}
    assert found == {2: [6], 3: [None], 4: [5], 6: [1, 2], 7: [1], 8: []}


def test_changed_and_other_days_are_read_from_their_own_files(spark):
    path = f"{new_run_dir(spark, 'sync')}/inventory"
    undated = (9, 1009, 1, "a", None, None)
    write_table(spark.createDataFrame(OLD + [undated], INVENTORY.schema), f"{path}/by_day", day_partition_of="created_at")
    write_table(spark.createDataFrame(OLD + [undated], INVENTORY.schema), f"{path}/whole")
    days = [dt.date(2024, 1, 1), dt.date(2024, 1, 9)]
    for asked, keys, others in ((days, [1, 2, 5, 7], [3, 4, 7, 8]), ([*days, None], [1, 2, 5, 7, 9], [3, 4, 7, 8]),
                                ([None], [9], [1, 2, 3, 4, 5, 7, 7, 8])):
        for layout in ("by_day", "whole"):
            parts = split_by_days(spark.read.parquet(f"{path}/{layout}"), "created_at", asked)
            assert [sorted(r.inventory_id for r in part.collect()) for part in parts] == [keys, others]
            plans = [part._jdf.queryExecution().executedPlan().toString() for part in parts]
            assert all(("PartitionFilters: []" in plan) == (layout == "whole") for plan in plans)


def test_rows_without_a_time_and_repeated_rows_follow_the_source(spark):
    run = new_run_dir(spark, "sync")
    undated = (9, 1009, 1, "a", None, None)
    for number, (old, new, expected) in enumerate((
            ([*OLD, undated], [*OLD, (9, 1009, 2, "a", None, None)], {9: "update"}),
            ([undated], [stock(1, 5, 1)], {1: "insert", 9: "delete"}),
            ([*OLD, *OLD], OLD, {}))):
        path, source = f"{run}/{number}", spark.createDataFrame(new, INVENTORY.schema)
        write_table(spark.createDataFrame(old, INVENTORY.schema), path, day_partition_of="created_at")
        assert {r.row_key: r.op for r in sync_table(spark, source, path, INVENTORY, f"{run}/feed").collect()} == expected
        stored = spark.read.parquet(path).select(*INVENTORY.columns)
        assert stored.exceptAll(source).count() == 0 and source.exceptAll(stored).count() == 0

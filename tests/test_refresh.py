"""The refreshed mart equals a full recomputation, and lookups take the first entry whole."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from emporium.plans.refresh import refresh_sales_mart
from emporium.plans.sales import sales_performance
from emporium.session import new_run_dir
from emporium.sources.files import read_json_lookup
from emporium.sources.lake import write_table
from emporium.specs import DIAL_CODES, ORDER_ITEMS, ORDERS


def order(number, month, status="success"):
    return number, 1, None, status, None, "CC", dt.datetime(2024, month, 3)


def line(number, of, quantity=1):
    return number, of, 5, quantity, None, dt.datetime(2024, 7, 1)


def test_refresh_equals_a_full_recomputation(spark):
    # Orders and lines made up for this test: one is cancelled, one deleted, one added, one line edited, one month unchanged.
    def state(orders, lines):
        priced = spark.createDataFrame(lines, ORDER_ITEMS.schema).withColumn("price", F.lit(2).cast("decimal(16,2)"))
        return spark.createDataFrame(orders, ORDERS.schema), priced

    before = state([order(1, 1), order(2, 2), order(3, 3), order(4, 4), order(4, 4)], [line(i, i) for i in (1, 2, 3, 4)])
    after = state([order(1, 1, "cancelled"), order(3, 3), order(4, 4), order(5, 5)], [line(1, 1), line(3, 3, 7), line(4, 4), line(5, 5)])
    path = f"{new_run_dir(spark, 'mart')}/sales"
    write_table(sales_performance(*before), path, day_partition_of="month")
    mart = {r.month.month: (r.units, r.recomputed) for r in refresh_sales_mart(spark, path, *before, *after).collect()}
    assert mart == {3: (7, True), 4: (1, False), 5: (1, True)}
    again = refresh_sales_mart(spark, path, *after, *after)
    assert again.where("recomputed").count() == 0
    full = sales_performance(*after)
    assert again.drop("recomputed").exceptAll(full).count() == 0 and full.count() == again.count()


def test_json_lookup_takes_the_first_entry_whole(spark):
    folder = new_run_dir(spark, "lookup")
    # Entries made up for this test.
    text = '[{"code": "AA", "name": "Ä", "dial_code": null},\n {"code": "AA", "name": "later", "dial_code": "+1"}, {"code": "aa ", "dial_code": ""}]'
    spark.createDataFrame([(text,)], "value string").write.text(f"{folder}/whole")
    found = read_json_lookup(spark, f"{folder}/whole", DIAL_CODES.schema, "code").select("code", "name", "dial_code", "position")
    assert {tuple(r) for r in found.collect()} == {("AA", "Ä", None, 1), ("aa ", None, "", 3)}
    spark.createDataFrame([(text[:-9],)], "value string").write.text(f"{folder}/cut")
    with pytest.raises(Exception):
        read_json_lookup(spark, f"{folder}/cut", DIAL_CODES.schema, "code").collect()

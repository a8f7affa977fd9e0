"""Intake jobs share one raw layer: ids stay unique, nothing doubles and no order is lost."""

import datetime as dt
import json

from pyspark.sql import functions as F

from emporium.plans import intake
from emporium.session import new_run_dir
from emporium.sources.tables import ShopTables


def start_layer(spark, folder):
    tables, raw = ShopTables(spark, folder), new_run_dir(spark, "layer")
    intake.copy_tables(tables, raw, "shop_orders", "order_items", "customers")
    return tables, raw


def counts(spark, raw, name, key):
    """Rows and distinct keys beyond the copies that the source itself holds."""
    rows = spark.read.parquet(f"{raw}/{name}").distinct()
    return rows.count(), rows.select(key).distinct().count()


def test_orders_lines_and_updates_share_a_layer(spark, sf0001):
    tables, raw = start_layer(spark, sf0001)
    before = {n: counts(spark, raw, n, k) for n, k in (("shop_orders", "order_id"), ("order_items", "order_item_id"))}
    product = tables.products.select("product_id").first()[0]
    customer = tables.customers.select("customer_id").first()[0]
    # Made up for this test: an order for more units than a 32-bit number holds.
    body = json.dumps({"customer_id": customer, "items": [{"product_id": product, "quantity": 3_000_000_000}]})
    huge = spark.createDataFrame([(10 ** 12, "/orders", "POST", dt.datetime(2030, 1, 1), body)], tables.api_requests.schema)
    requests = tables.api_requests.unionByName(huge)

    def ingest(rows):
        return intake.ingest_orders(rows, tables.products, tables.customers, raw)

    first = ingest(requests)
    accepted = first.where("accepted").agg(F.count("*"), F.sum("line_count")).first()
    assert first.where("request_id = 1000000000000 AND accepted AND total_amount > 0").count() == 1
    orders = spark.read.parquet(f"{raw}/shop_orders")
    added = intake.add_order_lines(requests, orders, tables.products, raw).where("accepted").count()
    intake.update_orders(requests, raw)
    again = ingest(requests)

    assert again.count() == first.count() == again.select("request_id").distinct().count()
    held = counts(spark, raw, "shop_orders", "order_id")
    assert held == (before["shop_orders"][0] + accepted[0], before["shop_orders"][1] + accepted[0])
    lines = counts(spark, raw, "order_items", "order_item_id")
    new = accepted[1] + added
    assert lines == (before["order_items"][0] + new, before["order_items"][1] + new)
    assert spark.read.parquet(f"{raw}/order_items").where("quantity = 3000000000").count() == 1
    assert spark.read.parquet(f"{raw}/shop_orders").where("order_date IS NULL").distinct().count() == \
        tables.shop_orders.where("order_date IS NULL").distinct().count()


def test_a_stopped_run_is_completed_by_the_next(spark, sf0001, monkeypatch):
    tables, raw = start_layer(spark, sf0001)
    append = intake.append_missing

    def stop_before_headers(rows, folder, name, *keys, **more):
        if name == "shop_orders":
            raise RuntimeError("stopped")
        append(rows, folder, name, *keys, **more)

    monkeypatch.setattr(intake, "append_missing", stop_before_headers)
    try:
        intake.ingest_orders(tables.api_requests, tables.products, tables.customers, raw)
    except RuntimeError:
        pass
    monkeypatch.setattr(intake, "append_missing", append)
    decisions = intake.ingest_orders(tables.api_requests, tables.products, tables.customers, raw).where("accepted")
    orders, lines = (spark.read.parquet(f"{raw}/{n}") for n in ("shop_orders", "order_items"))
    assert orders.join(decisions, "order_id", "left_semi").count() == decisions.count()
    new_lines = lines.count() - tables.order_items.count()
    assert new_lines == decisions.agg(F.sum("line_count")).first()[0]


def test_sign_ups_are_taken_once(spark, sf0001):
    tables, raw = start_layer(spark, sf0001)
    for _ in range(2):
        decisions = intake.register_customers(tables.api_requests, tables.customer_acquisition_channels, raw)
        assert spark.read.parquet(f"{raw}/customers").count() == \
            tables.customers.count() + decisions.where("accepted").count()

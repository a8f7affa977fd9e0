"""Requests replayed as a whole equal the same requests taken one after another."""

import datetime as dt
import json
import random

import pytest
from pyspark.sql import functions as F

from emporium.plans import replay
from emporium.session import new_run_dir
from emporium.sources.lake import day_column, read_written, replace_days, write_table
from emporium.specs import API_REQUESTS, CUSTOMERS, ORDER_ITEMS, ORDERS, PRODUCTS, spec

from tests.compare import assert_same_rows, data_dir, duck, rows_of_duck, rows_of_spark

DAY = dt.datetime(2024, 5, 1)
PRODUCT_PRICES = {1: 250, 2: 999}


def made_up_requests(seed, count=120):
    """Requests invented for this test: many name orders that an earlier or a later request makes."""
    rng, requests = random.Random(seed), []
    for i in range(count):
        order = rng.choice([7, 8, *range(9, 60)])
        product, quantity = rng.choice([1, 1, 2, 3]), rng.choice([0, 1, 2, 3_000_000_000])
        endpoint = rng.choice(["/orders", "/cart", "/order_items", "/orders/update"])
        body = {"/orders": {"customer_id": rng.choice([1, 1, 1, 5]), "order_status": "new", "items": [
                    {"product_id": product, "quantity": quantity}] * rng.randrange(3)},
                "/orders/update": {"col_set": {rng.choice(["order_status", "payment_method", "total_amount"]): f"v{i}"},
                                   "col_filter": {"order_id": order}}}
        body = body.get(endpoint, {"order_id": order, "product_id": product, "quantity": quantity, "price": 10})
        if endpoint == "/orders" and rng.random() < 0.5:
            body["order_date"] = rng.choice(["2024-01-02T03:04:05", "never", None])
        at = DAY + dt.timedelta(hours=rng.randrange(30))
        requests.append((i, endpoint, "POST", at, json.dumps(body)[:-1] if rng.random() < 0.05 else json.dumps(body)))
    rng.shuffle(requests)
    return requests


def one_after_another(requests):
    orders = {i: [1, None, "old", 100, None, DAY, 0, 0] for i in (7, 8)}
    last = 8
    for _, endpoint, _, at, text in sorted(requests, key=lambda r: (r[3], r[0])):
        try:
            body = json.loads(text)
        except ValueError:
            continue
        if endpoint == "/orders":
            items = [(i["product_id"], i["quantity"]) for i in body["items"]]
            if body["customer_id"] != 1 or any(p not in PRODUCT_PRICES or q < 1 for p, q in items):
                continue
            date = body.get("order_date", at)
            date = DAY.replace(month=1, day=2, hour=3, minute=4, second=5) if date == "2024-01-02T03:04:05" else date if date == at else None
            last += 1
            orders[last] = [1, date, "new", sum(PRODUCT_PRICES[p] * q for p, q in items), None, at, len(items), sum(q for _, q in items)]
        elif endpoint == "/orders/update":
            (column, value), = body["col_set"].items()
            place = {"order_status": 2, "payment_method": 4}.get(column)
            if place and body["col_filter"]["order_id"] in orders:
                orders[body["col_filter"]["order_id"]][place] = value
        elif body["order_id"] in orders and body["product_id"] in PRODUCT_PRICES and body["quantity"] >= 1:
            orders[body["order_id"]][6] += 1
            orders[body["order_id"]][7] += body["quantity"]
    return {i: tuple(o) for i, o in orders.items()}


@pytest.mark.parametrize("by_day", [True, False])
def test_equals_one_request_at_a_time(spark, by_day):
    raw = new_run_dir(spark, "replay")
    old = spark.createDataFrame([(i, 1, None, "old", None, None, DAY) for i in (7, 8, 8)], ORDERS.schema).withColumn(
        "total_amount", F.lit(1).cast("decimal(22,2)"))
    write_table(old, f"{raw}/shop_orders", day_partition_of="created_at" if by_day else None)
    lines = spark.createDataFrame([], ORDER_ITEMS.schema).withColumns({
        "quantity": F.col("quantity").cast("long"), "price": F.col("price").cast("decimal(24,8)")})
    write_table(lines, f"{raw}/order_items")
    products = spark.createDataFrame([(p, "p", None, None, 1, DAY, None) for p in PRODUCT_PRICES], PRODUCTS.schema).withColumn(
        "price", F.when(F.col("product_id") == 1, 2.5).otherwise(9.99).cast("decimal(10,2)"))
    customers = spark.createDataFrame([(1, "n", "F", "e", "p", None, DAY, None)], CUSTOMERS.schema)

    made_up = made_up_requests(4)
    rows = spark.createDataFrame(made_up + made_up[:9], API_REQUESTS.schema)
    early = rows.where(F.col("received_at") < F.lit(DAY + dt.timedelta(hours=11)))
    replay.replay_requests(early, products, customers, raw)
    decisions = replay.replay_requests(rows, products, customers, raw)
    assert decisions.count() == decisions.select("request_id").distinct().count() == len(made_up)
    assert decisions.where("accepted = (reason IS NOT NULL)").count() == 0
    found = {r.order_id: (r.customer_id, r.order_date, r.order_status, int(r.total_amount * 100), r.payment_method, r.created_at,
                          r.line_count, r.units) for r in replay.orders_with_lines(spark, raw).collect()}
    assert found == one_after_another(made_up) and len(found) > 10

    ids = spark.read.parquet(f"{raw}/order_items")
    assert ids.count() == ids.select("order_item_id").distinct().count()
    # A subtotal of 10 comes back from the unit price, whatever the quantity.
    added = ids.where("price IS NOT NULL").select(F.round(F.expr("price * quantity"), 2).alias("sum"))
    assert added.where("sum BETWEEN 9 AND 11 AND sum <> 10 AND sum <> 9.99").count() == 0
    replay.replay_requests(rows, products, customers, raw)
    assert spark.read.parquet(f"{raw}/order_items").count() == ids.count()


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_replay_matches_duckdb(spark, folder):
    got = replay.replay_order_requests_job(spark, data_dir(folder))
    assert_same_rows(rows_of_spark(got), rows_of_duck(duck(data_dir(folder)), replay.REPLAY_ORDER_REQUESTS_SQL), got.columns)


def files_by_day(spark, path):
    found = spark.read.format("binaryFile").option("recursiveFileLookup", True).load(path).where(
        ~F.col("path").contains("/_")).select("path", "modificationTime", "length").collect()
    return {(r.path, r.modificationTime, r.length) for r in found}


def test_replacing_days_leaves_other_files_and_survives_a_stop(spark, monkeypatch):
    from emporium.sources import lake

    path = f"{new_run_dir(spark, 'days')}/shop_orders"
    start = spark.range(100).select(F.col("id").alias("order_id"), F.expr(
        "timestamp '2024-01-01' + make_interval(0, 0, 0, int(id % 10))").alias("created_at"))
    write_table(start, path, day_partition_of="created_at")
    before = files_by_day(spark, path)
    two_days = start.where("order_id < 2").select(F.to_date("created_at"))

    def drop_first_day(rows):
        return rows.where("order_id % 10 <> 0")

    finish = lake.finish_replacement
    monkeypatch.setattr(lake, "finish_replacement", lambda *a: None)
    replace_days(spark, path, "created_at", two_days, drop_first_day)
    assert spark.read.parquet(path).count() == 100  # stopped before anything was put in place
    monkeypatch.setattr(lake, "finish_replacement", finish)
    replace_days(spark, path, "created_at", two_days.limit(0), drop_first_day)
    left = read_written(spark, path, ["order_id"])
    assert left.count() == 90 and left.where("order_id % 10 = 0").count() == 0
    gone = {f[0] for f in before - files_by_day(spark, path)}
    assert gone and all(day_column("created_at") + "=2024-01-0" in f and f.split("=2024-01-0")[1][0] in "12" for f in gone)
    with pytest.raises(ValueError):
        replace_days(spark, path, "created_at", two_days, lambda rows: rows.withColumn("created_at", F.lit(DAY)))
    assert spec("shop_orders").cutoff_column == "created_at" and left.count() == 90

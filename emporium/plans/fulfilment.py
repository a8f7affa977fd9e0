"""Getting orders out and paid: stock allocation, deliveries, payments and stock per warehouse."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, functions as F

from emporium.functions.dates import hour_start, month_start
from emporium.functions.money import MONEY_SUM, line_amount, money_sum
from emporium.functions.text import norm_lower, norm_upper
from emporium.operators.sequence import total_before
from emporium.plans.marts import REORDER_WINDOW, STOCK_SQL, stock_on_hand
from emporium.plans.sales import VALID_ORDERS_SQL, lines_once, orders_once, valid_orders
from emporium.plans.star import ORDERS_ONCE_SQL
from emporium.sources.lake import lake_path, replace_and_read, write_table
from emporium.sources.tables import ShopTables


def allocate_stock(shop_orders: DataFrame, order_items: DataFrame, inventory: DataFrame) -> DataFrame:
    """Serve the lines of pending orders from stock on hand, oldest order first.

    A line gets what earlier lines of its product leave, possibly a part; the
    rest is backordered.  ``order_complete`` tells whether an order can ship whole.
    """
    pending = (orders_once(shop_orders, "created_at").where(F.col("status") == "pending")
               .select("order_id", "created_at"))
    wanted = order_items.where(F.col("product_id").isNotNull() & (F.col("quantity") > 0))
    lines = total_before(lines_once(wanted, "product_id", "quantity").join(pending, "order_id"), "product_id",
                         ["created_at", "order_id", "order_item_id"], hour_start("created_at"), "quantity", "ahead")
    left = F.greatest(F.coalesce("stock", F.lit(0)), F.lit(0)) - F.col("ahead")
    served = (lines.join(stock_on_hand(inventory), "product_id", "left")
              .withColumn("allocated", F.greatest(F.lit(0), F.least("quantity", left)).cast("int")))
    complete = served.groupBy("order_id").agg(F.bool_and(F.col("allocated") == F.col("quantity")).alias("order_complete"))
    return served.join(complete, "order_id").select(
        "order_item_id", "order_id", "product_id", "quantity", "allocated",
        (F.col("quantity") - F.col("allocated")).alias("backordered"), "order_complete")


def delivery_performance(shipments: DataFrame, shop_orders: DataFrame) -> DataFrame:
    """Shipments, losses and mean hours in transit and since the order, per month, warehouse and method."""
    orders = orders_once(shop_orders, "created_at").select("order_id", "created_at")
    sent = shipments.where(F.col("shipped_at").isNotNull()).distinct().join(orders, "order_id", "left")
    status = norm_lower("shipping_status")
    hours = lambda since: F.avg(F.when(status == "delivered", (
        F.unix_micros("delivered_at") - F.unix_micros(since)) / F.lit(3_600_000_000)))
    return (sent.groupBy(month_start("shipped_at").alias("month"), norm_upper("warehouse_location").alias("warehouse"),
                         norm_lower("shipping_method").alias("shipping_method"))
            .agg(F.count(F.lit(1)).alias("shipments"), F.count_if(status == "delivered").alias("delivered"),
                 F.count_if(status == "lost").alias("lost"), hours("shipped_at").alias("transit_hours"),
                 hours("created_at").alias("wait_hours")))


def payment_reconciliation(shop_orders: DataFrame, order_items: DataFrame, payments: DataFrame) -> DataFrame:
    """What each order should have cost against what was paid and refunded for it.

    Nothing is due for cancelled, refunded and unknown orders.  A positive
    ``balance`` is owed by the customer, a negative one by the shop.
    """
    due = (lines_once(order_items.where(F.col("price").isNotNull()), "price", "quantity")
           .groupBy("order_id").agg(money_sum(line_amount()).alias("due")))
    orders = orders_once(shop_orders, "order_id").join(due, "order_id", "left").select(
        "order_id", F.lit(True).alias("known"), F.when(~F.col("status").isin("cancelled", "refunded"), F.col("due")).alias("due"))
    status = norm_lower("payment_status")
    moved = payments.where(F.col("order_id").isNotNull()).distinct().groupBy("order_id").agg(
        *[F.sum(F.when(status == s, F.col("payment_amount"))).alias(s) for s in ("settled", "refunded")])
    amount = lambda name: F.coalesce(name, F.lit(0)).cast(MONEY_SUM)
    return (orders.join(moved, "order_id", "full")
            .select("order_id", F.coalesce("known", F.lit(False)).alias("known"), amount("due").alias("amount_due"),
                    amount("settled").alias("paid"), amount("refunded").alias("refunded"))
            .withColumn("balance", (F.col("amount_due") - F.col("paid") + F.col("refunded")).cast(MONEY_SUM)))


def warehouse_rebalancing(inventory: DataFrame, shipments: DataFrame, shop_orders: DataFrame, order_items: DataFrame,
                          window: tuple[dt.datetime, dt.datetime] = REORDER_WINDOW) -> DataFrame:
    """Per product and warehouse, stock on hand against the share that recent demand there calls for.

    An order's demand counts at the warehouse of its first shipment.
    """
    begin, end = (F.to_timestamp(F.lit(t.isoformat(sep=" "))) for t in window)
    recent = valid_orders(shop_orders, "created_at").where((F.col("created_at") >= begin) & (F.col("created_at") < end))
    sent_from = (shipments.groupBy("order_id").agg(F.min_by("warehouse_location", "shipment_id").alias("warehouse"))
                 .select("order_id", norm_upper("warehouse").alias("warehouse")).where(F.col("warehouse").isNotNull()))
    demand = (lines_once(order_items.where(F.col("product_id").isNotNull()), "product_id", "quantity")
              .join(recent.select("order_id").join(sent_from, "order_id"), "order_id")
              .groupBy("product_id", "warehouse").agg(F.sum("quantity").alias("demand")))
    stock = (inventory.where(F.col("product_id").isNotNull() & F.col("warehouse_location").isNotNull())
             .groupBy("product_id", norm_upper("warehouse_location").alias("warehouse"))
             .agg(F.sum("quantity").alias("on_hand")))
    both = stock.join(demand, ["product_id", "warehouse"], "full").fillna(0, ["on_hand", "demand"])
    totals = (both.groupBy("product_id").agg(F.sum("on_hand").alias("all_stock"), F.sum("demand").alias("all_demand"))
              .where(F.col("all_demand") > 0))
    share = F.expr("(all_stock * demand - pmod(all_stock * demand, all_demand)) div all_demand")
    gap = F.col("on_hand") - F.col("fair_share")
    return (both.join(totals, "product_id").withColumn("fair_share", share)
            .select("product_id", "warehouse", "on_hand", "demand", "fair_share",
                    F.greatest(gap, F.lit(0)).alias("surplus"), F.greatest(-gap, F.lit(0)).alias("shortfall")))


# ---------------------------------------------------------------------------
# DuckDB statements

ALLOCATE_STOCK_SQL = f"""
WITH l AS (SELECT l.*, o.created_at AS ordered_at
           FROM (SELECT DISTINCT * FROM order_items WHERE product_id IS NOT NULL AND quantity > 0) l
           JOIN {ORDERS_ONCE_SQL} o USING (order_id) WHERE lower(trim(o.order_status)) = 'pending'),
a AS (SELECT l.order_item_id, l.order_id, l.product_id, l.quantity,
             greatest(0, least(l.quantity, greatest(coalesce(s.stock, 0), 0) - (sum(l.quantity) OVER (
                 PARTITION BY l.product_id ORDER BY ordered_at, order_id, order_item_id) - l.quantity))) AS allocated
      FROM l LEFT JOIN {STOCK_SQL} s USING (product_id))
SELECT order_item_id, order_id, product_id, quantity, allocated, quantity - allocated AS backordered,
       bool_and(allocated = quantity) OVER (PARTITION BY order_id) AS order_complete
FROM a
"""

DELIVERY_PERFORMANCE_SQL = f"""
WITH s AS (SELECT DISTINCT s.*, lower(trim(shipping_status)) AS status FROM shipments s WHERE shipped_at IS NOT NULL)
SELECT CAST(date_trunc('month', timezone('UTC', shipped_at)) AS DATE) AS month,
       upper(trim(warehouse_location)) AS warehouse, lower(trim(shipping_method)) AS shipping_method,
       count(*) AS shipments, count(*) FILTER (WHERE status = 'delivered') AS delivered,
       count(*) FILTER (WHERE status = 'lost') AS lost,
       avg((epoch_us(delivered_at) - epoch_us(shipped_at)) / 3.6e9) FILTER (WHERE status = 'delivered') AS transit_hours,
       avg((epoch_us(delivered_at) - epoch_us(o.created_at)) / 3.6e9) FILTER (WHERE status = 'delivered') AS wait_hours
FROM s LEFT JOIN {ORDERS_ONCE_SQL} o USING (order_id) GROUP BY 1, 2, 3
"""

PAYMENT_RECONCILIATION_SQL = f"""
WITH d AS (SELECT order_id, sum(price * quantity) AS due FROM (SELECT DISTINCT * FROM order_items) GROUP BY 1),
p AS (SELECT order_id, sum(payment_amount) FILTER (WHERE lower(trim(payment_status)) = 'settled') AS paid,
             sum(payment_amount) FILTER (WHERE lower(trim(payment_status)) = 'refunded') AS refunded
      FROM (SELECT DISTINCT * FROM payments) WHERE order_id IS NOT NULL GROUP BY 1),
r AS (SELECT coalesce(o.order_id, p.order_id) AS order_id, o.order_id IS NOT NULL AS known,
             CASE WHEN lower(trim(o.order_status)) NOT IN ('cancelled', 'refunded') THEN coalesce(d.due, 0) ELSE 0 END AS amount_due,
             coalesce(p.paid, 0) AS paid, coalesce(p.refunded, 0) AS refunded
      FROM {ORDERS_ONCE_SQL} o FULL JOIN p ON p.order_id = o.order_id LEFT JOIN d ON d.order_id = o.order_id)
SELECT *, amount_due - paid + refunded AS balance FROM r
"""

WAREHOUSE_REBALANCING_SQL = f"""
WITH w AS (SELECT order_id, upper(trim(warehouse_location)) AS warehouse FROM shipments
           QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY shipment_id) = 1),
d AS (SELECT l.product_id, w.warehouse, sum(l.quantity) AS demand
      FROM (SELECT DISTINCT * FROM order_items WHERE product_id IS NOT NULL) l
      JOIN {VALID_ORDERS_SQL} o USING (order_id) JOIN w USING (order_id)
      WHERE w.warehouse IS NOT NULL AND o.created_at >= TIMESTAMPTZ '2024-10-03 00:00:00+00'
        AND o.created_at < TIMESTAMPTZ '2025-01-01 00:00:00+00' GROUP BY 1, 2),
s AS (SELECT product_id, upper(trim(warehouse_location)) AS warehouse, sum(quantity) AS on_hand FROM inventory
      WHERE product_id IS NOT NULL AND warehouse_location IS NOT NULL GROUP BY 1, 2),
b AS (SELECT product_id, warehouse, coalesce(on_hand, 0) AS on_hand, coalesce(demand, 0) AS demand
      FROM s FULL JOIN d USING (product_id, warehouse)),
f AS (SELECT *, CAST(floor(CAST(sum(on_hand) OVER p * demand AS DOUBLE) / sum(demand) OVER p) AS BIGINT) AS fair_share
      FROM b WINDOW p AS (PARTITION BY product_id) QUALIFY sum(demand) OVER p > 0)
SELECT *, greatest(on_hand - fair_share, 0) AS surplus, greatest(fair_share - on_hand, 0) AS shortfall FROM f
"""


# ---------------------------------------------------------------------------
# Jobs over a source folder


def allocate_stock_job(spark: SparkSession, source_dir: str) -> DataFrame:
    t = ShopTables(spark, source_dir)
    return allocate_stock(t.shop_orders, t.order_items, t.inventory)


def delivery_performance_job(spark: SparkSession, source_dir: str) -> DataFrame:
    t = ShopTables(spark, source_dir)
    return replace_and_read(delivery_performance(t.shipments, t.shop_orders), lake_path(spark, "marts", "delivery_performance"))


def payment_reconciliation_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write the reconciliation, and set payments that name no order aside."""
    t = ShopTables(spark, source_dir)
    write_table(t.payments.where(F.col("order_id").isNull()).distinct(), lake_path(spark, "quarantine", "payments"))
    return replace_and_read(payment_reconciliation(t.shop_orders, t.order_items, t.payments),
                            lake_path(spark, "marts", "payment_reconciliation"))


def warehouse_rebalancing_job(spark: SparkSession, source_dir: str) -> DataFrame:
    t = ShopTables(spark, source_dir)
    return warehouse_rebalancing(t.inventory, t.shipments, t.shop_orders, t.order_items)

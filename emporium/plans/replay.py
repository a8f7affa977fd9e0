"""Orders, added lines and order updates taken from one request log, as if one after another.

A line or an update finds an order only if the order was there by then, and that
order may come from an earlier request of the same log.  Which orders are
accepted depends on no other request, so all orders are decided and numbered first;
lines and updates are then joined to them by id and compared by request order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from emporium.functions.bodies import kind
from emporium.operators.dedupe import one_per_key
from emporium.operators.identity import assign_identity
from emporium.plans.intake import (REQUEST_ORDER, always_there, append_missing, change_orders, copy_tables, decide_once,
                                   exists_by_then, judge_order_lines, latest_updates, parse_updates, price_order_requests,
                                   requests)
from emporium.session import ensure_checkpoint_dir, new_run_dir
from emporium.sources.lake import read_written
from emporium.sources.tables import ShopTables
from emporium.specs import spec

LINES = "array<struct<order_item_id:bigint,product_id:bigint,quantity:bigint,price:decimal(24,8)>>"


def _decide_orders(api_requests: DataFrame, products: DataFrame, customers: DataFrame, orders: DataFrame) -> DataFrame:
    """Decisions about new orders; an order date left out altogether is the time of the request."""
    left_out = requests(api_requests, "/orders").where(kind(F.col("v"), "$.order_date").isNull()).select(
        "request_id", F.lit(True).alias("_undated"))
    decided = price_order_requests(api_requests, products, customers, orders).join(left_out, "request_id", "left")
    return decided.withColumn("order_date", F.when(F.col("_undated"), F.col("received_at")).otherwise(F.col("order_date")))


def _number_lines(lines: DataFrame, last: Column) -> DataFrame:
    """The new lines of each request with ids of their own, following request order and position."""
    numbered = assign_identity(lines, [*REQUEST_ORDER, "pos"], last, "order_item_id")
    return numbered.groupBy("request_id").agg(
        F.sort_array(F.collect_list(F.struct("order_item_id", "product_id", "quantity", "price"))).cast(LINES).alias("lines"))


def decide_requests(api_requests: DataFrame, products: DataFrame, customers: DataFrame, raw: str) -> DataFrame:
    """One row per order, line or update request: what it makes or changes, or the reason for rejecting it."""
    spark = api_requests.sparkSession
    ensure_checkpoint_dir(spark)
    stored = spark.read.parquet(f"{raw}/shop_orders")
    # Numbered once: lines and updates must find the same ids as the orders get.
    orders = _decide_orders(api_requests, products, customers, stored).checkpoint()
    made = orders.where("accepted")
    known = always_there(stored).unionByName(made.select("order_id", F.struct(*REQUEST_ORDER).alias("since")))

    added = judge_order_lines(api_requests, known, products).withColumns({
        "accepted": F.col("reason").isNull(), "price": F.try_divide("line_amount", "quantity")}).checkpoint()
    updates = parse_updates(api_requests).join(known.withColumnRenamed("order_id", "_oid"), F.col("order_id") == F.col("_oid"), "left")
    updates = updates.select(*REQUEST_ORDER, "order_id", "column", "value", F.coalesce(
        "reason", F.when(~exists_by_then("_oid"), "unknown_order")).alias("reason"))

    line = ["pos", "product_id", "quantity", "price"]
    lines = made.select(*REQUEST_ORDER, F.inline("items")).withColumnRenamed("unit_price", "price").select(*REQUEST_ORDER, *line)
    lines = lines.unionByName(added.where("accepted").withColumn("pos", F.lit(0)).select(*REQUEST_ORDER, *line))
    last = spark.read.parquet(f"{raw}/order_items").select(F.max("order_item_id")).scalar()

    header = ["order_id", "customer_id", "order_date", "order_status", "total_amount", "payment_method"]
    decided = (orders.select(*REQUEST_ORDER, "reason", *header, F.lit("order").alias("makes"))
               .unionByName(added.select(*REQUEST_ORDER, "reason", "order_id", F.lit("line").alias("makes")), allowMissingColumns=True)
               .unionByName(updates.select("*", F.lit("update").alias("makes")), allowMissingColumns=True))
    return decided.join(_number_lines(lines, last), "request_id", "left").withColumn("accepted", F.col("reason").isNull())


def replay_requests(api_requests: DataFrame, products: DataFrame, customers: DataFrame, raw: str) -> DataFrame:
    """Apply all new order, line and update requests to the raw layer and return every decision so far.

    Requests take effect in the order of ``received_at`` and ``request_id``.  Requests decided before are
    skipped; a run that stopped is completed by the next.  Lines leave the order's
    total as it is.  Rejected requests stay among the decisions with their reason.
    """
    spark = api_requests.sparkSession

    def publish(decisions: DataFrame) -> None:
        accepted = decisions.where("accepted").withColumn("created_at", F.col("received_at"))
        lines = accepted.where("lines IS NOT NULL").select("order_id", "created_at", F.inline("lines"))
        append_missing(lines, raw, "order_items", "order_item_id")
        # Headers follow their lines, and changes follow headers, so an order that can be found is whole.
        append_missing(accepted.where("makes = 'order'"), raw, "shop_orders", "order_id")
        change_orders(spark, raw, latest_updates(accepted.where("makes = 'update'")))

    return decide_once(api_requests, f"{raw}/intake/replay",
                       lambda new: decide_requests(new, products, customers, raw), publish)


def orders_with_lines(spark: SparkSession, raw: str) -> DataFrame:
    """Every order of the raw layer with the number of its lines and their units."""
    orders = one_per_key(read_written(spark, f"{raw}/shop_orders", spec("shop_orders").columns), "order_id")
    lines = one_per_key(read_written(spark, f"{raw}/order_items", spec("order_items").columns), "order_item_id")
    counts = lines.groupBy("order_id").agg(F.count(F.lit(1)).alias("line_count"), F.sum("quantity").alias("units"))
    return orders.join(counts, "order_id", "left").fillna(0, ["line_count", "units"])


REPLAY_ORDER_REQUESTS_SQL = r"""
WITH r AS (SELECT DISTINCT * FROM api_requests),
j AS (SELECT *, CASE WHEN json_valid(body) THEN body END AS b FROM r),
cur AS (SELECT product_id, price FROM (SELECT DISTINCT * FROM products)
        QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY coalesce(updated_at, created_at) DESC,
            updated_at IS NOT NULL DESC, created_at DESC, price DESC, category_id DESC, name DESC, description DESC) = 1),
items AS (SELECT request_id, json_type(item, '$.product_id') IN ('UBIGINT', 'BIGINT') AS known,
                 TRY_CAST(item->>'$.product_id' AS BIGINT) AS product_id,
                 CASE WHEN json_type(item, '$.quantity') IN ('UBIGINT', 'BIGINT') THEN TRY_CAST(item->>'$.quantity' AS BIGINT) END AS quantity
          FROM (SELECT request_id, unnest(json_extract(b, '$.items[*]')) AS item FROM j
                WHERE endpoint = '/orders' AND json_type(b, '$.items') = 'ARRAY')),
sums AS (SELECT request_id, count(*) AS n, sum(quantity) AS units, sum(price * quantity) AS total,
                bool_and(coalesce(known AND price IS NOT NULL AND quantity >= 1, false)) AS good
         FROM items LEFT JOIN cur USING (product_id) GROUP BY request_id),
new AS (SELECT (SELECT max(order_id) FROM shop_orders) + row_number() OVER (ORDER BY received_at, request_id) AS order_id,
               CAST(b->>'$.customer_id' AS BIGINT) AS customer_id,
               CASE WHEN json_exists(b, '$.order_date') THEN TRY_CAST(TRY_CAST(b->>'$.order_date' AS TIMESTAMP) AS TIMESTAMPTZ)
                    ELSE received_at END AS order_date,
               b->>'$.order_status' AS order_status, CAST(coalesce(total, 0) AS DECIMAL(22,2)) AS total_amount,
               b->>'$.payment_method' AS payment_method, received_at AS created_at, request_id,
               coalesce(n, 0) AS n, coalesce(units, 0) AS units
        FROM j LEFT JOIN sums USING (request_id)
        WHERE endpoint = '/orders' AND json_type(b) = 'OBJECT' AND json_type(b, '$.customer_id') IN ('UBIGINT', 'BIGINT')
          AND json_type(b, '$.items') = 'ARRAY' AND coalesce(good, true)
          AND TRY_CAST(b->>'$.customer_id' AS BIGINT) IN (SELECT customer_id FROM customers)),
o AS (SELECT order_id, customer_id, order_date, order_status, CAST(total_amount AS DECIMAL(22,2)) AS total_amount, payment_method,
             created_at, NULL AS request_id, 0 AS n, 0 AS units FROM (SELECT DISTINCT * FROM shop_orders)
      UNION ALL SELECT * FROM new),
old_lines AS (SELECT order_id, count(*) AS n, sum(quantity) AS units FROM (SELECT DISTINCT * FROM order_items) GROUP BY order_id),
added AS (SELECT o.order_id, count(*) AS n, sum(CAST(b->>'$.quantity' AS BIGINT)) AS units
          FROM j JOIN o ON o.order_id = TRY_CAST(b->>'$.order_id' AS BIGINT)
          WHERE endpoint IN ('/cart', '/order_items') AND json_type(b) = 'OBJECT'
            AND json_type(b, '$.order_id') IN ('UBIGINT', 'BIGINT') AND json_type(b, '$.product_id') IN ('UBIGINT', 'BIGINT')
            AND json_type(b, '$.quantity') IN ('UBIGINT', 'BIGINT') AND CAST(b->>'$.quantity' AS BIGINT) >= 1
            AND CAST(b->>'$.product_id' AS BIGINT) IN (SELECT product_id FROM products)
            AND (o.request_id IS NULL OR (o.created_at, o.request_id) < (j.received_at, j.request_id))
          GROUP BY o.order_id),
u AS (SELECT o.order_id, json_keys(b, '$.col_set')[1] AS col, b->>('$.col_set.' || json_keys(b, '$.col_set')[1]) AS value
      FROM j JOIN o ON o.order_id = TRY_CAST(b->>'$.col_filter.order_id' AS BIGINT)
      WHERE endpoint = '/orders/update' AND json_keys(b, '$.col_set')[1] IN ('order_status', 'payment_method')
        AND json_keys(b, '$.col_filter')[1] = 'order_id'
        AND (o.request_id IS NULL OR (o.created_at, o.request_id) < (j.received_at, j.request_id))
      QUALIFY row_number() OVER (PARTITION BY o.order_id, col ORDER BY j.received_at DESC, j.request_id DESC) = 1)
SELECT o.order_id, o.customer_id, o.order_date, CASE WHEN s.order_id IS NULL THEN o.order_status ELSE s.value END AS order_status,
       o.total_amount, CASE WHEN p.order_id IS NULL THEN o.payment_method ELSE p.value END AS payment_method, o.created_at,
       o.n + coalesce(old_lines.n, 0) + coalesce(added.n, 0) AS line_count,
       CAST(o.units + coalesce(old_lines.units, 0) + coalesce(added.units, 0) AS BIGINT) AS units
FROM o LEFT JOIN old_lines USING (order_id) LEFT JOIN added USING (order_id)
LEFT JOIN u s ON s.order_id = o.order_id AND s.col = 'order_status'
LEFT JOIN u p ON p.order_id = o.order_id AND p.col = 'payment_method'
"""


def replay_order_requests_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Apply all requests to a fresh copy of the orders and return the orders as they then stand."""
    t, raw = ShopTables(spark, source_dir), new_run_dir(spark, "replay_order_requests")
    copy_tables(t, raw, "shop_orders", "order_items")
    replay_requests(t.api_requests, t.products, t.customers, raw)
    return orders_with_lines(spark, raw)

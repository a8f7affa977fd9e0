"""Sales relations and sales marts.

Everything here starts from two relations:

- ``orders_once``: one row per ``order_id`` with the normalized status.
- ``sale_lines``: distinct order lines with a price and a product, of orders
  that are not cancelled.

The order lines (the largest table) are filtered and pruned to the needed
columns before anything is shuffled.  Deduplication combines map-side and
hashes on whole rows, so neither a heavily copied row nor an order with a
very large number of lines lands in one task; joins and per-order
aggregates then shuffle by ``order_id`` (aggregates after a partial,
map-side step).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from emporium.functions.dates import month_start
from emporium.functions.money import MONEY_SUM, line_amount, money_sum, money_sum_or_zero
from emporium.functions.text import norm_lower, norm_upper
from emporium.operators.dedupe import one_per_key
from emporium.operators.ranking import count_smaller
from emporium.sources.lake import lake_path, replace_and_read
from emporium.sources.tables import ShopTables

CANCELLED = "cancelled"


def orders_once(shop_orders: DataFrame, *columns: str) -> DataFrame:
    """Distinct orders (rows equal in ``order_id`` are copies) with ``status`` normalized.

    With ``columns`` only those columns (plus the key and status) are read and
    deduplicated: projecting copies leaves copies, so the result is the same
    and the scan is pruned.
    """
    rows = shop_orders
    if columns:
        rows = shop_orders.select(*dict.fromkeys(["order_id", "order_status", *columns]))
    return one_per_key(rows, "order_id").withColumn("status", norm_lower("order_status"))


def valid_orders(shop_orders: DataFrame, *columns: str) -> DataFrame:
    """Distinct orders whose normalized status is not 'cancelled'."""
    return orders_once(shop_orders, *columns).where(F.col("status") != CANCELLED)


def lines_once(order_items: DataFrame, *columns: str) -> DataFrame:
    """Distinct order lines.

    Rows equal in ``order_item_id`` are copies, so a whole-row distinct of the
    needed columns removes them.  The distinct combines map-side and hashes
    on every column, so an order with a very large number of lines is spread
    over many tasks; the join on ``order_id`` that follows shuffles the
    deduplicated lines, where adaptive execution can split an oversized order.
    """
    cols = list(dict.fromkeys(["order_item_id", "order_id", *columns]))
    return order_items.select(*cols).distinct()


def sale_lines(shop_orders: DataFrame, order_items: DataFrame,
               order_columns: tuple[str, ...] = ("customer_id", "payment_method", "created_at")) -> DataFrame:
    """Distinct priced lines with a product, of orders that are not cancelled.

    Columns: the line's ``order_item_id, order_id, product_id, quantity, price,
    amount`` and the order's ``order_columns`` (``created_at`` renamed to
    ``order_created_at``).
    """
    priced = order_items.where(F.col("price").isNotNull() & F.col("product_id").isNotNull())
    lines = lines_once(priced, "product_id", "quantity", "price")
    orders = valid_orders(shop_orders, *order_columns).select(
        "order_id", *[F.col(c).alias("order_created_at") if c == "created_at" else F.col(c)
                      for c in order_columns])
    return (lines.join(orders, "order_id")
                 .withColumn("amount", line_amount("price", "quantity")))


def order_sales(shop_orders: DataFrame, order_items: DataFrame) -> DataFrame:
    """One row per non-cancelled order with at least one sale line.

    The aggregate runs on the join's ``order_id`` partitioning, so it adds no
    shuffle.
    """
    return (sale_lines(shop_orders, order_items)
            .groupBy("order_id", "customer_id", "payment_method", "order_created_at")
            .agg(F.sum("amount").alias("revenue"),
                 F.sum("quantity").cast("bigint").alias("units"),
                 F.count(F.lit(1)).alias("lines")))


# ---------------------------------------------------------------------------
# Marts


def sales_performance(shop_orders: DataFrame, order_items: DataFrame) -> DataFrame:
    """Revenue, units and distinct orders per month and normalized payment method."""
    per_order = order_sales(shop_orders, order_items)
    return (per_order
            .groupBy(month_start("order_created_at").alias("month"),
                     norm_upper("payment_method").alias("payment_method"))
            .agg(money_sum("revenue").alias("revenue"),
                 F.sum("units").cast("bigint").alias("units"),
                 F.count(F.lit(1)).alias("orders")))


def monthly_average_order_value(shop_orders: DataFrame) -> DataFrame:
    """Mean client total per calendar month number (years pooled), non-cancelled orders."""
    return (valid_orders(shop_orders, "total_amount", "created_at")
            .where(F.col("total_amount").isNotNull())
            .groupBy(F.month("created_at").alias("month_number"))
            .agg(F.count(F.lit(1)).alias("orders"),
                 F.avg(F.col("total_amount").cast("double")).alias("avg_total")))


def new_vs_returning_revenue(shop_orders: DataFrame, order_items: DataFrame) -> DataFrame:
    """Monthly revenue split into customers' first ordering month and later months."""
    orders = valid_orders(shop_orders, "customer_id", "created_at").where(F.col("customer_id").isNotNull())
    first_month = orders.groupBy("customer_id").agg(
        F.min(month_start("created_at")).alias("first_month"))
    per_order = (order_sales(shop_orders, order_items)
                 .where(F.col("customer_id").isNotNull())
                 .withColumn("month", month_start("order_created_at")))
    tagged = (per_order.join(first_month, "customer_id")
              .withColumn("is_new", F.col("month") == F.col("first_month")))
    return (tagged.groupBy("month")
            .agg(money_sum_or_zero(F.when(F.col("is_new"), F.col("revenue"))).alias("new_revenue"),
                 money_sum_or_zero(F.when(~F.col("is_new"), F.col("revenue"))).alias("returning_revenue"),
                 F.count_distinct(F.when(F.col("is_new"), F.col("customer_id"))).alias("new_customers"),
                 F.count_distinct(F.when(~F.col("is_new"), F.col("customer_id"))).alias("returning_customers")))


def customer_orders(shop_orders: DataFrame, order_items: DataFrame) -> DataFrame:
    """Non-cancelled orders with a customer, each with its revenue (0 without priced lines)."""
    orders = (valid_orders(shop_orders, "customer_id", "created_at").where(F.col("customer_id").isNotNull())
              .select("order_id", "customer_id", "created_at"))
    revenue = order_sales(shop_orders, order_items).select("order_id", "revenue")
    return (orders.join(revenue, "order_id", "left")
                  .withColumn("revenue", F.coalesce("revenue", F.lit(0))))


def customer_lifetime_value(shop_orders: DataFrame, order_items: DataFrame) -> DataFrame:
    return (customer_orders(shop_orders, order_items)
            .groupBy("customer_id")
            .agg(F.count(F.lit(1)).alias("orders"),
                 money_sum("revenue").alias("revenue"),
                 F.min("created_at").alias("first_order_at"),
                 F.max("created_at").alias("last_order_at")))


RFM_AS_OF = dt.datetime(2025, 1, 1)


def customer_rfm_scores(shop_orders: DataFrame, order_items: DataFrame,
                        as_of: dt.datetime = RFM_AS_OF) -> DataFrame:
    """Recency, frequency and monetary scores 1-5 per ordering customer.

    A score is ``1 + floor(5 k / n)`` with ``k`` the number of customers with a
    strictly worse value, computed with the distributed ``count_smaller``.
    """
    as_of_ts = F.to_timestamp(F.lit(as_of.isoformat(sep=" ")))
    per_customer = (customer_lifetime_value(shop_orders, order_items)
                    .select("customer_id",
                            F.floor((F.unix_micros(as_of_ts) - F.unix_micros("last_order_at"))
                                    / F.lit(86_400_000_000)).cast("int").alias("recency_days"),
                            F.col("orders").alias("frequency"),
                            F.col("revenue").alias("monetary")))
    # n as a scalar subquery: evaluated once and inlined as a literal.
    n = per_customer.select(F.count(F.lit(1))).scalar()
    scored = count_smaller(per_customer, "frequency", "_kf")
    scored = count_smaller(scored, "monetary", "_km")
    scored = count_smaller(scored, "recency_days", "_kr", descending=True)

    def score(k: str):
        return (F.lit(1) + F.floor(F.lit(5) * F.col(k) / n)).cast("int")

    return scored.select("customer_id", "recency_days", "frequency", "monetary",
                         score("_kr").alias("r_score"), score("_kf").alias("f_score"),
                         score("_km").alias("m_score"))


# ---------------------------------------------------------------------------
# DuckDB statements of the same marts, over the raw tables as views.

UTC_MONTH_SQL = "CAST(date_trunc('month', timezone('UTC', {c})) AS DATE)"
VALID_ORDERS_SQL = """(SELECT * FROM (SELECT DISTINCT * FROM shop_orders)
    WHERE lower(trim(order_status)) <> 'cancelled')"""
SALE_LINES_SQL = f"""(SELECT l.order_item_id, l.order_id, l.product_id, l.quantity, l.price,
        CAST(l.price * l.quantity AS DECIMAL(18,2)) AS amount,
        o.customer_id, o.payment_method, o.created_at AS order_created_at
    FROM (SELECT DISTINCT * FROM order_items WHERE price IS NOT NULL AND product_id IS NOT NULL) l
    JOIN {VALID_ORDERS_SQL} o ON l.order_id = o.order_id)"""

SALES_PERFORMANCE_SQL = f"""
SELECT {UTC_MONTH_SQL.format(c="order_created_at")} AS month,
       upper(trim(payment_method)) AS payment_method,
       CAST(sum(amount) AS DECIMAL(22,2)) AS revenue, sum(quantity) AS units,
       count(DISTINCT order_id) AS orders
FROM {SALE_LINES_SQL} GROUP BY 1, 2
"""

MONTHLY_AVERAGE_ORDER_VALUE_SQL = f"""
SELECT month(timezone('UTC', created_at)) AS month_number, count(*) AS orders,
       avg(CAST(total_amount AS DOUBLE)) AS avg_total
FROM {VALID_ORDERS_SQL} WHERE total_amount IS NOT NULL GROUP BY 1
"""

NEW_VS_RETURNING_REVENUE_SQL = f"""
WITH fm AS (SELECT customer_id, min({UTC_MONTH_SQL.format(c="created_at")}) AS first_month
            FROM {VALID_ORDERS_SQL} WHERE customer_id IS NOT NULL GROUP BY 1),
s AS (SELECT s.*, {UTC_MONTH_SQL.format(c="order_created_at")} AS month FROM {SALE_LINES_SQL} s
      WHERE customer_id IS NOT NULL)
SELECT s.month,
       CAST(coalesce(sum(CASE WHEN s.month = fm.first_month THEN amount END), 0) AS DECIMAL(22,2)) AS new_revenue,
       CAST(coalesce(sum(CASE WHEN s.month <> fm.first_month THEN amount END), 0) AS DECIMAL(22,2)) AS returning_revenue,
       count(DISTINCT CASE WHEN s.month = fm.first_month THEN s.customer_id END) AS new_customers,
       count(DISTINCT CASE WHEN s.month <> fm.first_month THEN s.customer_id END) AS returning_customers
FROM s JOIN fm USING (customer_id) GROUP BY s.month
"""

CUSTOMER_LIFETIME_VALUE_SQL = f"""
WITH o AS (SELECT order_id, customer_id, created_at FROM {VALID_ORDERS_SQL} WHERE customer_id IS NOT NULL),
r AS (SELECT order_id, sum(amount) AS revenue FROM {SALE_LINES_SQL} GROUP BY 1)
SELECT customer_id, count(*) AS orders, CAST(sum(coalesce(r.revenue, 0)) AS DECIMAL(22,2)) AS revenue,
       min(created_at) AS first_order_at, max(created_at) AS last_order_at
FROM o LEFT JOIN r USING (order_id) GROUP BY customer_id
"""

CUSTOMER_RFM_SCORES_SQL = f"""
WITH c AS ({CUSTOMER_LIFETIME_VALUE_SQL}),
m AS (SELECT customer_id,
             CAST(floor((epoch_us(TIMESTAMPTZ '2025-01-01 00:00:00+00') - epoch_us(last_order_at))
                        / 86400000000.0) AS INTEGER) AS recency_days,
             orders AS frequency, revenue AS monetary FROM c)
SELECT customer_id, recency_days, frequency, monetary,
       CAST(1 + floor(5 * (rank() OVER (ORDER BY recency_days DESC) - 1) / count(*) OVER ()) AS INTEGER) AS r_score,
       CAST(1 + floor(5 * (rank() OVER (ORDER BY frequency) - 1) / count(*) OVER ()) AS INTEGER) AS f_score,
       CAST(1 + floor(5 * (rank() OVER (ORDER BY monetary) - 1) / count(*) OVER ()) AS INTEGER) AS m_score
FROM m
"""


# ---------------------------------------------------------------------------
# Jobs over a source folder


def sales_performance_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Replace the sales-performance mart and return it."""
    t = ShopTables(spark, source_dir)
    return replace_and_read(sales_performance(t.shop_orders, t.order_items),
                            lake_path(spark, "marts", "sales_performance"))


def monthly_average_order_value_job(spark: SparkSession, source_dir: str) -> DataFrame:
    t = ShopTables(spark, source_dir)
    return monthly_average_order_value(t.shop_orders)


def new_vs_returning_revenue_job(spark: SparkSession, source_dir: str) -> DataFrame:
    t = ShopTables(spark, source_dir)
    return new_vs_returning_revenue(t.shop_orders, t.order_items)


def customer_lifetime_value_job(spark: SparkSession, source_dir: str) -> DataFrame:
    t = ShopTables(spark, source_dir)
    return customer_lifetime_value(t.shop_orders, t.order_items)


def customer_rfm_scores_job(spark: SparkSession, source_dir: str) -> DataFrame:
    t = ShopTables(spark, source_dir)
    return customer_rfm_scores(t.shop_orders, t.order_items)

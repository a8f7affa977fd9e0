"""What marketing costs and brings in, and the shop's daily figures."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from emporium.functions.dates import month_start
from emporium.functions.money import MONEY_SUM, line_amount, money_sum
from emporium.plans.sales import CANCELLED, VALID_ORDERS_SQL, lines_once, orders_once, valid_orders
from emporium.plans.star import ORDERS_ONCE_SQL
from emporium.sources.lake import lake_path, replace_and_read
from emporium.sources.tables import ShopTables


def first_registrations(customers: DataFrame) -> DataFrame:
    """Each customer's first registration day and the smallest channel known for that registration."""
    channel = F.col("acquisition_channel_id")
    first = F.min(F.struct("registration_date", channel.isNull().alias("unknown"), channel.alias("channel_id")))
    return (customers.groupBy("customer_id").agg(first.alias("first"))
            .select("customer_id", F.to_date("first.registration_date").alias("day"), "first.channel_id"))


def order_amounts(shop_orders: DataFrame, order_items: DataFrame, *columns: str) -> DataFrame:
    """The amount of every priced line of orders that are not cancelled, with columns of the order."""
    lines = lines_once(order_items.where(F.col("price").isNotNull()), "price", "quantity")
    return (lines.join(valid_orders(shop_orders, *columns).select("order_id", *columns), "order_id")
                 .select(*columns, line_amount().alias("amount")))


def campaign_returns(campaigns: DataFrame, expenses: DataFrame, customers: DataFrame, shop_orders: DataFrame,
                     order_items: DataFrame) -> DataFrame:
    """Each campaign's spend against its budget and the revenue from customers won on its channel while it ran.

    Customers are summed per channel and day before they meet the campaigns,
    so a popular channel with many campaigns multiplies days, not customers.
    """
    spend = expenses.distinct().groupBy("campaign_id").agg(F.sum("amount").alias("spend"))
    bought = order_amounts(shop_orders, order_items, "customer_id").groupBy("customer_id").agg(F.sum("amount").alias("bought"))
    won = (first_registrations(customers).where(F.col("channel_id").isNotNull()).join(bought, "customer_id", "left")
           .groupBy(F.col("channel_id").alias("won_on"), "day").agg(F.count(F.lit(1)).alias("won"), F.sum("bought").alias("bought")))
    ran = (F.col("channel_id") == F.col("won_on")) & (F.col("day") >= F.col("start_date")) & (
        F.col("end_date").isNull() | (F.col("day") <= F.col("end_date")))
    returns = campaigns.join(won, ran).groupBy("campaign_id").agg(F.sum("won").alias("won"), F.sum("bought").alias("bought"))
    money = lambda name: F.coalesce(name, F.lit(0)).cast(MONEY_SUM)
    return (campaigns.join(spend, "campaign_id", "left").join(returns, "campaign_id", "left")
            .select("campaign_id", "campaign_name", "budget", money("spend").alias("spend"),
                    (money("spend") > F.col("budget")).alias("over_budget"), F.coalesce("won", F.lit(0)).alias("new_customers"),
                    money("bought").alias("revenue"))
            .withColumn("return_on_spend", F.when(F.col("spend") > 0, F.col("revenue").cast("double") / F.col("spend").cast("double"))))


def channel_acquisition_cost(campaigns: DataFrame, expenses: DataFrame, customers: DataFrame,
                             channels: DataFrame) -> DataFrame:
    """Marketing spend, new customers and the cost of winning one, per channel and month.

    Spend and customers without a known channel count under channel NULL.
    """
    spent = (expenses.distinct().join(campaigns.select("campaign_id", "channel_id"), "campaign_id", "left")
             .groupBy("channel_id", month_start("expense_date").alias("month"))
             .agg(F.sum("amount").alias("spend"), F.lit(0).cast("bigint").alias("won")))
    won = (first_registrations(customers).groupBy("channel_id", month_start("day").alias("month"))
           .agg(F.lit(0).alias("spend"), F.count(F.lit(1)).alias("won")))
    known = channels.select(F.col("channel_id").alias("known"), "channel_name")
    both = spent.unionByName(won).join(known, F.col("channel_id") == F.col("known"), "left")
    return (both.groupBy(F.col("known").cast("int").alias("channel_id"), "channel_name", "month")
            .agg(money_sum("spend").alias("spend"), F.sum("won").alias("new_customers"))
            .withColumn("cost_per_customer", F.when(F.col("new_customers") > 0,
                                                    F.col("spend").cast("double") / F.col("new_customers"))))


def daily_dashboard(shop_orders: DataFrame, order_items: DataFrame, customers: DataFrame,
                    cart_events: DataFrame) -> DataFrame:
    """Orders, revenue (of the day and of seven days), new customers and cart sessions for every day with orders between."""
    day = F.to_date("created_at").alias("day")
    orders = orders_once(shop_orders, "created_at").groupBy(day).agg(
        F.count_if(F.col("status") != CANCELLED).alias("orders"), F.count_if(F.col("status") == CANCELLED).alias("cancelled_orders"))
    revenue = order_amounts(shop_orders, order_items, "created_at").groupBy(day).agg(F.sum("amount").alias("revenue"))
    # Each day's revenue also counts for the six days after it.
    week = (revenue.select(F.explode(F.sequence("day", F.date_add("day", 6))).alias("day"), "revenue")
            .groupBy("day").agg(F.sum("revenue").alias("revenue_7d")))
    won = first_registrations(customers).groupBy("day").agg(F.count(F.lit(1)).alias("new_customers"))
    sessions = cart_events.groupBy(F.to_date("event_time").alias("day")).agg(F.count_distinct("session_id").alias("cart_sessions"))
    days = (shop_orders.agg(F.to_date(F.min("created_at")).alias("a"), F.to_date(F.max("created_at")).alias("b"))
            .select(F.explode(F.sequence("a", "b")).alias("day")))
    for part in (orders, revenue, week, won, sessions):
        days = days.join(part, "day", "left")
    kinds = {"orders": "bigint", "cancelled_orders": "bigint", "revenue": MONEY_SUM, "revenue_7d": MONEY_SUM,
             "new_customers": "bigint", "cart_sessions": "bigint"}
    return days.select("day", *[F.coalesce(c, F.lit(0)).cast(kind).alias(c) for c, kind in kinds.items()])


# ---------------------------------------------------------------------------
# DuckDB statements

FIRST_REGISTRATIONS_SQL = """(SELECT c.customer_id, CAST(timezone('UTC', f.first) AS DATE) AS day,
        min(c.acquisition_channel_id) AS channel_id
    FROM customers c JOIN (SELECT customer_id, min(registration_date) AS first FROM customers GROUP BY 1) f
      ON f.customer_id = c.customer_id AND f.first = c.registration_date GROUP BY 1, 2)"""

PRICED_LINES_SQL = "(SELECT DISTINCT * FROM order_items WHERE price IS NOT NULL)"

CAMPAIGN_RETURNS_SQL = f"""
WITH s AS (SELECT campaign_id, sum(amount) AS spend FROM (SELECT DISTINCT * FROM marketing_expenses) GROUP BY 1),
b AS (SELECT o.customer_id, sum(l.price * l.quantity) AS bought FROM {PRICED_LINES_SQL} l
      JOIN {VALID_ORDERS_SQL} o USING (order_id) GROUP BY 1),
w AS (SELECT c.campaign_id, count(*) AS won, sum(b.bought) AS bought
      FROM marketing_campaigns c JOIN {FIRST_REGISTRATIONS_SQL} f
        ON f.channel_id = c.channel_id AND f.day BETWEEN c.start_date AND coalesce(c.end_date, DATE '9999-12-31')
      LEFT JOIN b ON b.customer_id = f.customer_id GROUP BY 1)
SELECT c.campaign_id, c.campaign_name, c.budget, coalesce(s.spend, 0) AS spend, coalesce(s.spend, 0) > c.budget AS over_budget,
       coalesce(w.won, 0) AS new_customers, coalesce(w.bought, 0) AS revenue,
       CASE WHEN s.spend > 0 THEN CAST(coalesce(w.bought, 0) AS DOUBLE) / CAST(s.spend AS DOUBLE) END AS return_on_spend
FROM marketing_campaigns c LEFT JOIN s ON s.campaign_id = c.campaign_id LEFT JOIN w ON w.campaign_id = c.campaign_id
"""

CHANNEL_ACQUISITION_COST_SQL = f"""
WITH u AS (SELECT c.channel_id, date_trunc('month', e.expense_date) AS month, e.amount AS spend, 0 AS won
           FROM (SELECT DISTINCT * FROM marketing_expenses) e LEFT JOIN marketing_campaigns c USING (campaign_id)
           UNION ALL SELECT channel_id, date_trunc('month', day), 0, 1 FROM {FIRST_REGISTRATIONS_SQL}),
g AS (SELECT h.channel_id, h.channel_name, CAST(u.month AS DATE) AS month, sum(spend) AS spend, sum(won) AS won
      FROM u LEFT JOIN customer_acquisition_channels h ON h.channel_id = u.channel_id GROUP BY 1, 2, 3)
SELECT channel_id, channel_name, month, spend, won AS new_customers,
       CASE WHEN won > 0 THEN CAST(spend AS DOUBLE) / won END AS cost_per_customer FROM g
"""

DAILY_DASHBOARD_SQL = f"""
WITH o AS (SELECT CAST(timezone('UTC', created_at) AS DATE) AS day, lower(trim(order_status)) = 'cancelled' AS gone, order_id
           FROM {ORDERS_ONCE_SQL}),
days AS (SELECT CAST(unnest(generate_series(min(day), max(day), INTERVAL 1 DAY)) AS DATE) AS day FROM o),
n AS (SELECT day, count(*) FILTER (WHERE NOT gone) AS orders, count(*) FILTER (WHERE gone) AS cancelled FROM o GROUP BY 1),
r AS (SELECT day, sum(price * quantity) AS revenue FROM {PRICED_LINES_SQL} JOIN o USING (order_id) WHERE NOT gone GROUP BY 1),
c AS (SELECT day, count(*) AS won FROM {FIRST_REGISTRATIONS_SQL} GROUP BY 1),
s AS (SELECT CAST(timezone('UTC', event_time) AS DATE) AS day, count(DISTINCT session_id) AS sessions FROM cart_events GROUP BY 1)
SELECT day, coalesce(orders, 0) AS orders, coalesce(cancelled, 0) AS cancelled_orders, coalesce(revenue, 0) AS revenue,
       sum(coalesce(revenue, 0)) OVER (ORDER BY day ROWS 6 PRECEDING) AS revenue_7d, coalesce(won, 0) AS new_customers,
       coalesce(sessions, 0) AS cart_sessions
FROM days LEFT JOIN n USING (day) LEFT JOIN r USING (day) LEFT JOIN c USING (day) LEFT JOIN s USING (day)
"""


# ---------------------------------------------------------------------------
# Jobs over a source folder


def campaign_returns_job(spark: SparkSession, source_dir: str) -> DataFrame:
    t = ShopTables(spark, source_dir)
    return replace_and_read(campaign_returns(t.marketing_campaigns, t.marketing_expenses, t.customers, t.shop_orders,
                                             t.order_items), lake_path(spark, "marts", "campaign_returns"))


def channel_acquisition_cost_job(spark: SparkSession, source_dir: str) -> DataFrame:
    t = ShopTables(spark, source_dir)
    return replace_and_read(channel_acquisition_cost(t.marketing_campaigns, t.marketing_expenses, t.customers,
                                                     t.customer_acquisition_channels),
                            lake_path(spark, "marts", "channel_acquisition_cost"))


def daily_dashboard_job(spark: SparkSession, source_dir: str) -> DataFrame:
    t = ShopTables(spark, source_dir)
    return replace_and_read(daily_dashboard(t.shop_orders, t.order_items, t.customers, t.cart_events),
                            lake_path(spark, "marts", "daily_dashboard"))

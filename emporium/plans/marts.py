"""Category, channel, product and inventory marts built on the sales relations."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from emporium.functions.money import MONEY_SUM, line_amount, money_sum, money_sum_or_zero
from emporium.functions.text import norm_upper
from emporium.operators.dedupe import earliest_per_key, one_per_key
from emporium.operators.hierarchy import ancestor_pairs, category_roots
from emporium.operators.ranking import top_k_per_group
from emporium.operators.versions import current_versions
from emporium.plans.availability import FIRST_DELIVERIES_SQL
from emporium.plans.sales import (SALE_LINES_SQL, VALID_ORDERS_SQL, lines_once, orders_once,
                                  sale_lines, valid_orders)
from emporium.plans.star import (CATEGORY_ROOTS_SQL, CURRENT_PRODUCTS_SQL, ORDERS_ONCE_SQL,
                                 customer_channels, product_categories_current)
from emporium.sources.tables import ShopTables


def product_sales(shop_orders: DataFrame, order_items: DataFrame) -> DataFrame:
    """Revenue, units and lines per product.

    Lines are aggregated per product *before* any join to product attributes,
    so a best-selling product costs one pre-aggregated row per task rather
    than a hot join key.
    """
    return (sale_lines(shop_orders, order_items)
            .groupBy("product_id")
            .agg(F.sum("amount").alias("revenue"),
                 F.sum("quantity").cast("bigint").alias("units")))


def top_products_per_category(spark: SparkSession, shop_orders: DataFrame, order_items: DataFrame,
                              products: DataFrame, categories: DataFrame, k: int = 5) -> DataFrame:
    """Top ``k`` products by revenue within each root category (NULL root is a group)."""
    per_product = product_sales(shop_orders, order_items)
    roots = product_categories_current(spark, products, categories).select(
        "product_id", "root_category_id")
    ranked = top_k_per_group(
        per_product.join(roots, "product_id", "left"), ["root_category_id"],
        [F.col("revenue").desc(), F.col("product_id").asc()], k)
    return ranked.select("root_category_id", F.col("rank").cast("int").alias("rank"), "product_id",
                         F.col("revenue").cast(MONEY_SUM).alias("revenue"), "units")


def sales_rollup_cube(spark: SparkSession, shop_orders: DataFrame, order_items: DataFrame,
                      customers: DataFrame, channels: DataFrame, products: DataFrame,
                      categories: DataFrame) -> DataFrame:
    """Sales by (channel, root category) with per-channel, per-category and grand totals.

    Lines are first reduced to one row per (order, product); the grouping sets
    then run on that with ``count(DISTINCT order_id)`` per set.
    """
    chans = customer_channels(customers, channels).select("customer_id", "channel_id")
    # The channel joins the orders (smaller than their lines) before the lines do.
    orders = (valid_orders(shop_orders, "customer_id").select("order_id", "customer_id")
              .join(chans, "customer_id", "left").select("order_id", "channel_id"))
    priced = order_items.where(F.col("price").isNotNull() & F.col("product_id").isNotNull())
    lines = (lines_once(priced, "product_id", "quantity", "price").join(orders, "order_id")
             .withColumn("amount", line_amount("price", "quantity")))
    # Pre-aggregate per (order, product) before the product attributes join.
    per_order_product = (lines.groupBy("order_id", "channel_id", "product_id")
                         .agg(F.sum("amount").alias("revenue"), F.sum("quantity").alias("units")))
    roots = product_categories_current(spark, products, categories).select(
        "product_id", "root_category_id")
    keyed = per_order_product.join(roots, "product_id", "left")
    agg = keyed.cube("channel_id", "root_category_id").agg(money_sum("revenue").alias("revenue"),
                   F.sum("units").cast("bigint").alias("units"),
                   F.count_distinct("order_id").alias("orders"),
                   F.grouping_id().alias("_gid"))
    level = (F.when(F.col("_gid") == 0, "channel_root").when(F.col("_gid") == 1, "channel")
              .when(F.col("_gid") == 2, "root").otherwise("all"))
    return agg.select(level.alias("level"), "channel_id", "root_category_id",
                      "revenue", "units", "orders")


def category_rollup_sales(spark: SparkSession, shop_orders: DataFrame, order_items: DataFrame,
                          products: DataFrame, categories: DataFrame) -> DataFrame:
    """Own and subtree revenue and units for every category reachable from a root.

    Sales are aggregated per category first (one row per category), then
    spread to every ancestor through the (ancestor, category) pairs of the
    tree, whose size is bounded by categories times tree depth.
    """
    per_product = product_sales(shop_orders, order_items)
    cat_of = current_versions(products, "category_id")
    own = (per_product.join(cat_of, "product_id")
           .groupBy("category_id")
           .agg(F.sum("revenue").alias("own_revenue"), F.sum("units").alias("own_units")))
    tree = category_roots(spark, categories).select("category_id", "depth")
    pairs = ancestor_pairs(spark, categories)
    totals = (pairs.join(own, "category_id")
              .groupBy("ancestor_id")
              .agg(F.sum("own_revenue").alias("total_revenue"), F.sum("own_units").alias("total_units"))
              .withColumnRenamed("ancestor_id", "category_id"))
    out = tree.join(own, "category_id", "left").join(totals, "category_id", "left")
    zero = F.lit(0)
    return out.select(
        "category_id", F.col("depth").cast("int").alias("depth"),
        F.coalesce("own_revenue", zero).cast(MONEY_SUM).alias("own_revenue"),
        F.coalesce("own_units", zero).cast("bigint").alias("own_units"),
        F.coalesce("total_revenue", zero).cast(MONEY_SUM).alias("total_revenue"),
        F.coalesce("total_units", zero).cast("bigint").alias("total_units"))


def inventory_analysis(spark: SparkSession, inventory: DataFrame, products: DataFrame,
                       categories: DataFrame) -> DataFrame:
    """Units, stock value and (out-of-stock) products per warehouse and root category."""
    prods = product_categories_current(spark, products, categories).select(
        "product_id", "root_category_id", "price")
    stock = (inventory.where(F.col("product_id").isNotNull())
             .join(prods, "product_id")
             .withColumn("warehouse", norm_upper("warehouse_location")))
    per_product = (stock.groupBy("warehouse", "root_category_id", "product_id")
                   .agg(F.sum("quantity").alias("qty"),
                        F.sum(F.col("quantity") * F.col("price")).alias("value")))
    return (per_product.groupBy("warehouse", "root_category_id")
            .agg(F.sum("qty").cast("bigint").alias("units"),
                 F.sum("value").cast(MONEY_SUM).alias("stock_value"),
                 F.count(F.lit(1)).alias("products"),
                 F.count_if(F.col("qty") == 0).alias("out_of_stock_products")))


def reconcile_order_totals(shop_orders: DataFrame, order_items: DataFrame) -> DataFrame:
    """Client total against the sum of priced lines, per order."""
    orders = orders_once(shop_orders, "total_amount").select("order_id", "total_amount")
    lines = (lines_once(order_items, "quantity", "price")
             .groupBy("order_id")
             .agg(F.sum(line_amount("price", "quantity")).alias("line_total"),
                  F.count("price").alias("priced_lines"),
                  F.count_if(F.col("price").isNull()).alias("unpriced_lines")))
    j = orders.join(lines, "order_id", "left")
    line_total = F.coalesce("line_total", F.lit(0)).cast(MONEY_SUM)
    return j.select(
        "order_id", F.col("total_amount").alias("client_total"), line_total.alias("line_total"),
        F.coalesce("priced_lines", F.lit(0)).alias("priced_lines"),
        F.coalesce("unpriced_lines", F.lit(0)).alias("unpriced_lines"),
        F.coalesce(F.col("total_amount") == line_total, F.lit(False)).alias("matches"))


def stock_on_hand(inventory: DataFrame) -> DataFrame:
    return (inventory.where(F.col("product_id").isNotNull())
            .groupBy("product_id").agg(F.sum("quantity").cast("bigint").alias("stock")))


def stock_check(shop_orders: DataFrame, order_items: DataFrame, inventory: DataFrame) -> DataFrame:
    """Open-order demand per product against stock on hand."""
    open_orders = orders_once(shop_orders, "order_status").where(F.col("status") == "pending").select("order_id")
    demand = (lines_once(order_items.where(F.col("product_id").isNotNull()), "product_id", "quantity")
              .join(open_orders, "order_id", "left_semi")
              .groupBy("product_id").agg(F.sum("quantity").cast("bigint").alias("demand")))
    j = demand.join(stock_on_hand(inventory), "product_id", "left")
    stock = F.coalesce("stock", F.lit(0)).cast("bigint")
    return j.select("product_id", "demand", stock.alias("stock"),
                    (stock - F.col("demand")).alias("remaining"),
                    (F.col("demand") > stock).alias("short"))


REORDER_WINDOW = (dt.datetime(2024, 10, 3), dt.datetime(2025, 1, 1))


def inventory_reorder_list(shop_orders: DataFrame, order_items: DataFrame, inventory: DataFrame,
                           window: tuple[dt.datetime, dt.datetime] = REORDER_WINDOW) -> DataFrame:
    """Products whose stock is below the units sold in the window (default: last 90 days of 2024)."""
    lo = F.to_timestamp(F.lit(window[0].isoformat(sep=" ")))
    hi = F.to_timestamp(F.lit(window[1].isoformat(sep=" ")))
    recent = (valid_orders(shop_orders, "created_at")
              .where((F.col("created_at") >= lo) & (F.col("created_at") < hi))
              .select("order_id"))
    sold = (lines_once(order_items.where(F.col("product_id").isNotNull()), "product_id", "quantity")
            .join(recent, "order_id", "left_semi")
            .groupBy("product_id").agg(F.sum("quantity").cast("bigint").alias("units_90d")))
    j = sold.join(stock_on_hand(inventory), "product_id", "left")
    stock = F.coalesce("stock", F.lit(0)).cast("bigint")
    return (j.select("product_id", stock.alias("stock"), "units_90d")
             .where(F.col("units_90d") > F.col("stock"))
             .withColumn("shortfall", F.col("units_90d") - F.col("stock")))


def order_products(shop_orders: DataFrame, order_items: DataFrame) -> DataFrame:
    """Distinct (order_id, product_id) of orders that are not cancelled."""
    orders = valid_orders(shop_orders, "order_status").select("order_id")
    return (order_items.where(F.col("product_id").isNotNull())
            .select("order_id", "product_id")
            .distinct()
            .join(orders, "order_id", "left_semi"))


def frequently_bought_together(shop_orders: DataFrame, order_items: DataFrame,
                               top: int = 100) -> DataFrame:
    """The ``top`` product pairs by number of orders containing both.

    Exact with pruning: a pair's support is at most the order count of each of
    its products.  A first pass counts pairs among the most-ordered products
    only; the ``top``-th best support found there is a lower bound ``L`` of the
    final ``top``-th support, so the full count only needs products ordered at
    least ``L`` times.  Pairs are formed per order by a join on ``order_id``
    (adaptive skew handling splits an oversized order across tasks) and are
    combined map-side by the pair aggregate.
    """
    op = order_products(shop_orders, order_items).persist()
    counts = op.groupBy("product_id").agg(F.count(F.lit(1)).alias("n_orders"))
    # Candidate pass among the most-ordered products (their number bounds the pairs per order).
    head = counts.orderBy(F.col("n_orders").desc(), F.col("product_id")).limit(4 * top)
    bound = _pair_support(op.join(F.broadcast(head.select("product_id")), "product_id", "left_semi"))
    best = (bound.orderBy(F.col("support").desc()).limit(top)
            .agg(F.min("support").alias("l"), F.count(F.lit(1)).alias("n")).first())
    # Fewer than ``top`` candidate pairs give no bound: count every product.
    lower = best["l"] if best["n"] == top else 1
    frequent = counts.where(F.col("n_orders") >= F.lit(lower)).select("product_id")
    pairs = _pair_support(op.join(frequent, "product_id", "left_semi"))
    order = [F.col("support").desc(), F.col("product_a"), F.col("product_b")]
    # At most ``top`` rows reach the final numbering.
    ranked = pairs.orderBy(*order).limit(top)
    return ranked.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
                         "product_a", "product_b", "support")


def _pair_support(op: DataFrame) -> DataFrame:
    a = op.select("order_id", F.col("product_id").alias("product_a"))
    b = op.select("order_id", F.col("product_id").alias("product_b"))
    return (a.join(b, "order_id").where(F.col("product_a") < F.col("product_b"))
             .groupBy("product_a", "product_b").agg(F.count(F.lit(1)).alias("support")))


def cart_to_order_conversion(cart_events: DataFrame, order_items: DataFrame,
                             shop_orders: DataFrame) -> DataFrame:
    """Per product: add-to-cart events against ordered lines of non-cancelled orders."""
    adds = (earliest_per_key(cart_events.select("event_id", "ingested_at", "event_type", "product_id"),
                               "event_id", "ingested_at")
            .where((F.col("event_type") == "add_to_cart") & F.col("product_id").isNotNull())
            .groupBy("product_id").agg(F.count(F.lit(1)).alias("cart_adds")))
    orders = valid_orders(shop_orders, "order_status").select("order_id")
    lines = (lines_once(order_items.where(F.col("product_id").isNotNull()), "product_id")
             .join(orders, "order_id", "left_semi")
             .groupBy("product_id").agg(F.count(F.lit(1)).alias("order_lines")))
    j = adds.join(lines, "product_id", "left")
    ol = F.coalesce("order_lines", F.lit(0))
    return j.select("product_id", "cart_adds", ol.alias("order_lines"),
                    (ol / F.col("cart_adds")).cast("double").alias("ratio"))


# ---------------------------------------------------------------------------
# DuckDB statements of the same marts, over the raw tables as views.


PRODUCT_ROOTS_SQL = f"""(SELECT p.product_id, p.category_id, p.price, t.root_category_id
    FROM {CURRENT_PRODUCTS_SQL} p LEFT JOIN {CATEGORY_ROOTS_SQL} t USING (category_id))"""

TOP_PRODUCTS_PER_CATEGORY_SQL = f"""
WITH s AS (SELECT product_id, sum(amount) AS revenue, sum(quantity) AS units
           FROM {SALE_LINES_SQL} GROUP BY 1),
r AS (SELECT s.*, pr.root_category_id,
             row_number() OVER (PARTITION BY pr.root_category_id ORDER BY s.revenue DESC, s.product_id) AS rank
      FROM s LEFT JOIN {PRODUCT_ROOTS_SQL} pr USING (product_id))
SELECT root_category_id, CAST(rank AS INTEGER) AS rank, product_id,
       CAST(revenue AS DECIMAL(22,2)) AS revenue, units
FROM r WHERE rank <= 5
"""

SALES_ROLLUP_CUBE_SQL = f"""
WITH ch AS (SELECT customer_id, min(acquisition_channel_id) AS channel_id FROM customers GROUP BY 1),
s AS (SELECT s.*, ch.channel_id, pr.root_category_id FROM {SALE_LINES_SQL} s
      LEFT JOIN ch ON ch.customer_id = s.customer_id
      LEFT JOIN {PRODUCT_ROOTS_SQL} pr ON pr.product_id = s.product_id)
SELECT CASE grouping(channel_id, root_category_id) WHEN 0 THEN 'channel_root' WHEN 1 THEN 'channel'
            WHEN 2 THEN 'root' ELSE 'all' END AS level,
       channel_id, root_category_id, CAST(sum(amount) AS DECIMAL(22,2)) AS revenue,
       sum(quantity) AS units, count(DISTINCT order_id) AS orders
FROM s GROUP BY CUBE (channel_id, root_category_id)
"""

CATEGORY_ROLLUP_SALES_SQL = f"""
WITH RECURSIVE tree(category_id, depth) AS (
    SELECT category_id, 0 FROM product_categories WHERE parent_category_id IS NULL
    UNION ALL SELECT c.category_id, t.depth + 1 FROM product_categories c
    JOIN tree t ON c.parent_category_id = t.category_id),
paths(ancestor_id, category_id) AS (
    SELECT category_id, category_id FROM tree
    UNION ALL SELECT p.ancestor_id, c.category_id FROM product_categories c
    JOIN paths p ON c.parent_category_id = p.category_id),
own AS (SELECT p.category_id, sum(s.amount) AS rev, sum(s.quantity) AS units
        FROM {SALE_LINES_SQL} s JOIN {CURRENT_PRODUCTS_SQL} p USING (product_id) GROUP BY 1),
tot AS (SELECT paths.ancestor_id AS category_id, sum(own.rev) AS rev, sum(own.units) AS units
        FROM paths JOIN own USING (category_id) GROUP BY 1)
SELECT t.category_id, t.depth,
       CAST(coalesce(own.rev, 0) AS DECIMAL(22,2)) AS own_revenue, coalesce(own.units, 0) AS own_units,
       CAST(coalesce(tot.rev, 0) AS DECIMAL(22,2)) AS total_revenue, coalesce(tot.units, 0) AS total_units
FROM tree t LEFT JOIN own USING (category_id) LEFT JOIN tot USING (category_id)
"""

INVENTORY_ANALYSIS_SQL = f"""
WITH s AS (SELECT upper(trim(i.warehouse_location)) AS warehouse, pr.root_category_id, i.product_id,
                  sum(i.quantity) AS qty, sum(i.quantity * pr.price) AS value
           FROM inventory i JOIN {PRODUCT_ROOTS_SQL} pr ON pr.product_id = i.product_id
           WHERE i.product_id IS NOT NULL GROUP BY 1, 2, 3)
SELECT warehouse, root_category_id, sum(qty) AS units, CAST(sum(value) AS DECIMAL(22,2)) AS stock_value,
       count(*) AS products, count(*) FILTER (WHERE qty = 0) AS out_of_stock_products
FROM s GROUP BY 1, 2
"""

RECONCILE_ORDER_TOTALS_SQL = f"""
WITH l AS (SELECT order_id, sum(CAST(price * quantity AS DECIMAL(18,2))) AS t, count(price) AS priced,
                  count(*) FILTER (WHERE price IS NULL) AS unpriced
           FROM (SELECT DISTINCT * FROM order_items) GROUP BY 1)
SELECT o.order_id, o.total_amount AS client_total, CAST(coalesce(l.t, 0) AS DECIMAL(22,2)) AS line_total,
       coalesce(l.priced, 0) AS priced_lines, coalesce(l.unpriced, 0) AS unpriced_lines,
       coalesce(o.total_amount = CAST(coalesce(l.t, 0) AS DECIMAL(22,2)), false) AS matches
FROM {ORDERS_ONCE_SQL} o LEFT JOIN l USING (order_id)
"""

STOCK_SQL = """(SELECT product_id, sum(quantity) AS stock FROM inventory
    WHERE product_id IS NOT NULL GROUP BY 1)"""

STOCK_CHECK_SQL = f"""
WITH d AS (SELECT l.product_id, sum(l.quantity) AS demand
           FROM (SELECT DISTINCT * FROM order_items WHERE product_id IS NOT NULL) l
           JOIN {ORDERS_ONCE_SQL} o USING (order_id)
           WHERE lower(trim(o.order_status)) = 'pending' GROUP BY 1)
SELECT d.product_id, d.demand, coalesce(s.stock, 0) AS stock, coalesce(s.stock, 0) - d.demand AS remaining,
       d.demand > coalesce(s.stock, 0) AS short
FROM d LEFT JOIN {STOCK_SQL} s USING (product_id)
"""

INVENTORY_REORDER_LIST_SQL = f"""
WITH u AS (SELECT l.product_id, sum(l.quantity) AS units_90d
           FROM (SELECT DISTINCT * FROM order_items WHERE product_id IS NOT NULL) l
           JOIN {VALID_ORDERS_SQL} o USING (order_id)
           WHERE o.created_at >= TIMESTAMPTZ '2024-10-03 00:00:00+00'
             AND o.created_at < TIMESTAMPTZ '2025-01-01 00:00:00+00' GROUP BY 1)
SELECT u.product_id, coalesce(s.stock, 0) AS stock, u.units_90d,
       u.units_90d - coalesce(s.stock, 0) AS shortfall
FROM u LEFT JOIN {STOCK_SQL} s USING (product_id) WHERE u.units_90d > coalesce(s.stock, 0)
"""

FREQUENTLY_BOUGHT_TOGETHER_SQL = f"""
WITH op AS (SELECT DISTINCT l.order_id, l.product_id FROM order_items l
            JOIN {VALID_ORDERS_SQL} o USING (order_id) WHERE l.product_id IS NOT NULL),
p AS (SELECT a.product_id AS product_a, b.product_id AS product_b, count(*) AS support
      FROM op a JOIN op b ON a.order_id = b.order_id AND a.product_id < b.product_id GROUP BY 1, 2)
SELECT CAST(row_number() OVER (ORDER BY support DESC, product_a, product_b) AS INTEGER) AS rank,
       product_a, product_b, support
FROM p ORDER BY support DESC, product_a, product_b LIMIT 100
"""

CART_TO_ORDER_CONVERSION_SQL = f"""
WITH a AS (SELECT product_id, count(*) AS cart_adds FROM ({FIRST_DELIVERIES_SQL})
           WHERE event_type = 'add_to_cart' AND product_id IS NOT NULL GROUP BY 1),
l AS (SELECT l.product_id, count(*) AS order_lines
      FROM (SELECT DISTINCT * FROM order_items WHERE product_id IS NOT NULL) l
      JOIN {VALID_ORDERS_SQL} o USING (order_id) GROUP BY 1)
SELECT a.product_id, a.cart_adds, coalesce(l.order_lines, 0) AS order_lines,
       coalesce(l.order_lines, 0) / a.cart_adds AS ratio
FROM a LEFT JOIN l USING (product_id)
"""


# ---------------------------------------------------------------------------
# Jobs over a source folder


def top_products_per_category_job(spark: SparkSession, source_dir: str) -> DataFrame:
    t = ShopTables(spark, source_dir)
    return top_products_per_category(spark, t.shop_orders, t.order_items, t.products,
                                     t.product_categories)


def sales_rollup_cube_job(spark: SparkSession, source_dir: str) -> DataFrame:
    t = ShopTables(spark, source_dir)
    return sales_rollup_cube(spark, t.shop_orders, t.order_items, t.customers,
                             t.customer_acquisition_channels, t.products, t.product_categories)


def category_rollup_sales_job(spark: SparkSession, source_dir: str) -> DataFrame:
    t = ShopTables(spark, source_dir)
    return category_rollup_sales(spark, t.shop_orders, t.order_items, t.products,
                                 t.product_categories)


def inventory_analysis_job(spark: SparkSession, source_dir: str) -> DataFrame:
    t = ShopTables(spark, source_dir)
    return inventory_analysis(spark, t.inventory, t.products, t.product_categories)


def reconcile_order_totals_job(spark: SparkSession, source_dir: str) -> DataFrame:
    t = ShopTables(spark, source_dir)
    return reconcile_order_totals(t.shop_orders, t.order_items)


def stock_check_job(spark: SparkSession, source_dir: str) -> DataFrame:
    t = ShopTables(spark, source_dir)
    return stock_check(t.shop_orders, t.order_items, t.inventory)


def inventory_reorder_list_job(spark: SparkSession, source_dir: str) -> DataFrame:
    t = ShopTables(spark, source_dir)
    return inventory_reorder_list(t.shop_orders, t.order_items, t.inventory)


def frequently_bought_together_job(spark: SparkSession, source_dir: str) -> DataFrame:
    t = ShopTables(spark, source_dir)
    return frequently_bought_together(t.shop_orders, t.order_items)


def cart_to_order_conversion_job(spark: SparkSession, source_dir: str) -> DataFrame:
    t = ShopTables(spark, source_dir)
    return cart_to_order_conversion(t.cart_events, t.order_items, t.shop_orders)

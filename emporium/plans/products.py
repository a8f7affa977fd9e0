"""Product jobs: version merge, price history, price audit, search and key lookup."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from emporium.operators.sequence import as_of, neighbours
from emporium.operators.versions import effective_time
from emporium.sources.tables import ShopTables

PRODUCT_COLUMNS = ["product_id", "name", "description", "price", "category_id", "created_at",
                   "updated_at"]

# Order of versions of one product: effective time, then the remaining columns
# (ascending, NULLs first) so that equal effective times still give one order.
VERSION_ORDER = ["valid_from", "updated_at", "created_at", "price", "category_id", "name", "description"]


def versions(products: DataFrame) -> DataFrame:
    """Distinct product rows with ``valid_from`` = effective time."""
    return products.distinct().withColumn("valid_from", effective_time())


def linked_versions(products: DataFrame) -> DataFrame:
    """Versions with ``valid_to`` (the next version's start)."""
    return neighbours(versions(products), "product_id", VERSION_ORDER, F.date_trunc("hour", "valid_from"),
                      next_cols={"valid_to": "valid_from"})


def product_price_history(products: DataFrame) -> DataFrame:
    """One row per version with its validity interval; the latest is current."""
    v = linked_versions(products)
    return v.select("product_id", "price", "valid_from", "valid_to",
                    F.col("valid_to").isNull().alias("is_current"))


def order_line_price_audit(order_items: DataFrame, products: DataFrame) -> DataFrame:
    """Lines whose unit price differs from the list price valid when the line was created.

    Each version is valid from its effective time until the next version's;
    the first version also covers everything before it.  The version in
    force at a line's creation comes from an as-of lookup over lines and
    versions ordered per (product, hour), so each line meets one version and
    a product with many lines and many versions is spread over its hours.
    Lines older than every version of their product take its first version,
    a table of one row per product.
    """
    order = [c if c != "price" else "list_price" for c in VERSION_ORDER[1:]]
    v = versions(products).withColumnRenamed("price", "list_price")
    lines = (order_items.where(F.col("price").isNotNull() & F.col("product_id").isNotNull())
             .select("order_item_id", "product_id", "price", "created_at").distinct())
    priced = as_of(lines, v, "product_id", "created_at", "valid_from", order, ["list_price", "valid_from"],
                   lambda t: F.date_trunc("hour", t))
    first = v.groupBy("product_id").agg(
        F.min_by("list_price", F.struct("valid_from", *order)).alias("list_price"))
    before_first = (priced.where(F.col("valid_from").isNull()).drop("list_price", "valid_from")
                    .join(first, "product_id"))
    j = priced.where(F.col("valid_from").isNotNull()).drop("valid_from").unionByName(before_first)
    return (j.where(F.col("price") != F.col("list_price"))
             .select("order_item_id", "product_id", F.col("price").alias("unit_price"), "list_price",
                     (F.col("price") - F.col("list_price")).cast("decimal(17,2)").alias("difference")))

def search_products(products: DataFrame, term: str) -> DataFrame:
    """Distinct product rows whose lower-cased name contains the lower-cased term."""
    return (products.distinct()
            .where(F.lower("name").contains(F.lower(F.lit(term)))))


def lookup_products_by_key(products: DataFrame, keys: DataFrame, key: str = "product_id") -> DataFrame:
    """Product rows (as stored) whose key is among ``keys``; a repeated key returns its rows once."""
    return products.join(keys.select(key).where(F.col(key).isNotNull()).distinct(), key, "left_semi")


def upsert(target: DataFrame, source: DataFrame, key: str) -> DataFrame:
    """Replace target rows by source rows of the same key and add new keys.

    Repeated keys in the source are an error: they would make the result
    depend on which copy wins.
    """
    repeated = source.groupBy(key).count().where(F.col("count") > 1).limit(1).count()
    if repeated:
        raise ValueError(f"source holds repeated values of {key}")
    kept = target.join(source.select(key), key, "left_anti")
    return kept.unionByName(source.select(*target.columns))


# ---------------------------------------------------------------------------
# DuckDB statements

VERSION_ORDER_SQL = ("coalesce(updated_at, created_at), updated_at NULLS FIRST, created_at NULLS FIRST, "
                     "price NULLS FIRST, category_id NULLS FIRST, name NULLS FIRST, description NULLS FIRST")

PRODUCT_PRICE_HISTORY_SQL = f"""
SELECT product_id, price, coalesce(updated_at, created_at) AS valid_from,
       lead(coalesce(updated_at, created_at)) OVER (PARTITION BY product_id ORDER BY {VERSION_ORDER_SQL}) AS valid_to,
       lead(coalesce(updated_at, created_at)) OVER (PARTITION BY product_id ORDER BY {VERSION_ORDER_SQL}) IS NULL AS is_current
FROM (SELECT DISTINCT * FROM products)
"""

ORDER_LINE_PRICE_AUDIT_SQL = f"""
WITH v AS (SELECT product_id, price AS list_price, coalesce(updated_at, created_at) AS vf,
                  lead(coalesce(updated_at, created_at)) OVER w AS vt, row_number() OVER w = 1 AS first
           FROM (SELECT DISTINCT * FROM products)
           WINDOW w AS (PARTITION BY product_id ORDER BY {VERSION_ORDER_SQL})),
l AS (SELECT DISTINCT order_item_id, product_id, price, created_at FROM order_items
      WHERE price IS NOT NULL AND product_id IS NOT NULL)
SELECT l.order_item_id, l.product_id, l.price AS unit_price, v.list_price,
       CAST(l.price - v.list_price AS DECIMAL(17,2)) AS difference
FROM l JOIN v ON l.product_id = v.product_id AND (v.first OR v.vf <= l.created_at)
     AND (v.vt IS NULL OR l.created_at < v.vt)
WHERE l.price <> v.list_price
"""

SEARCH_PRODUCTS_SQL = """
SELECT DISTINCT * FROM products WHERE contains(lower(name), lower('kettle'))
"""

LOOKUP_PRODUCTS_BY_KEY_SQL = """
SELECT * FROM products WHERE product_id IN (SELECT product_id FROM cart_events WHERE product_id IS NOT NULL)
"""


# ---------------------------------------------------------------------------
# Jobs over a source folder

SEARCH_TERM = "kettle"


def product_price_history_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return product_price_history(ShopTables(spark, source_dir).products)


def order_line_price_audit_job(spark: SparkSession, source_dir: str) -> DataFrame:
    t = ShopTables(spark, source_dir)
    return order_line_price_audit(t.order_items, t.products)


def search_products_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return search_products(ShopTables(spark, source_dir).products, SEARCH_TERM)


def lookup_products_by_key_job(spark: SparkSession, source_dir: str) -> DataFrame:
    t = ShopTables(spark, source_dir)
    return lookup_products_by_key(t.products, t.cart_events)

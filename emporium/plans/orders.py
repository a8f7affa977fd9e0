"""Order table jobs: bounds, previews, timestamp round trips and purges."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, functions as F

from emporium.functions.dates import parse_second_text, to_second_text
from emporium.functions.text import norm_lower
from emporium.operators.dedupe import one_per_key
from emporium.sources.lake import day_column, replace_days
from emporium.sources.tables import ShopTables


def _ts(value: dt.datetime) -> F.Column:
    return F.to_timestamp(F.lit(value.isoformat(sep=" ")))


def latest_before(df: DataFrame, column: str, bound: dt.datetime, out: str = "latest") -> DataFrame:
    """One row: the maximum of ``column`` strictly below ``bound`` (NULL if none)."""
    return df.where(F.col(column) < _ts(bound)).agg(F.max(column).alias(out))


def preview_rows(shop_orders: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` distinct orders with the smallest ``order_id`` (a repeatable preview)."""
    return one_per_key(shop_orders, "order_id").orderBy("order_id").limit(n)


def format_parse_timestamp(shop_orders: DataFrame) -> DataFrame:
    """Creation time rendered as 'yyyy-MM-dd HH:mm:ss' text and parsed back."""
    text = to_second_text("created_at")
    return (one_per_key(shop_orders.select("order_id", "created_at"), "order_id")
            .select("order_id", text.alias("created_text"),
                    parse_second_text(text).alias("created_second")))


def purge_predicate(cutoff: dt.datetime) -> F.Column:
    return (norm_lower("order_status") == "cancelled") & (F.col("created_at") < _ts(cutoff))


def delete_where(df: DataFrame, predicate: F.Column) -> DataFrame:
    """Rows for which ``predicate`` is not true; a row whose predicate is unknown stays."""
    return df.where(~F.coalesce(predicate, F.lit(False)))


# ---------------------------------------------------------------------------
# DuckDB statements

LATEST_ORDER_BEFORE_SQL = """
SELECT max(created_at) AS latest FROM shop_orders WHERE created_at < TIMESTAMPTZ '2024-01-01 00:00:00+00'
"""

PREVIEW_ROWS_SQL = """
SELECT * FROM (SELECT DISTINCT * FROM shop_orders) ORDER BY order_id LIMIT 10
"""

FORMAT_PARSE_TIMESTAMP_SQL = """
SELECT order_id, strftime(timezone('UTC', created_at), '%Y-%m-%d %H:%M:%S') AS created_text,
       date_trunc('second', timezone('UTC', created_at)) AS created_second
FROM (SELECT DISTINCT order_id, created_at FROM shop_orders)
"""

PURGE_CANCELLED_ORDERS_SQL = """
SELECT * FROM shop_orders
WHERE NOT coalesce(lower(trim(order_status)) = 'cancelled'
                   AND created_at < TIMESTAMPTZ '2023-01-01 00:00:00+00', false)
"""


# ---------------------------------------------------------------------------
# Jobs over a source folder

LATEST_BOUND = dt.datetime(2024, 1, 1)
PURGE_CUTOFF = dt.datetime(2023, 1, 1)


def latest_order_before_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return latest_before(ShopTables(spark, source_dir).shop_orders, "created_at", LATEST_BOUND)


def preview_rows_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return preview_rows(ShopTables(spark, source_dir).shop_orders)


def format_parse_timestamp_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return format_parse_timestamp(ShopTables(spark, source_dir).shop_orders)


def purge_cancelled_orders(spark: SparkSession, orders_path: str,
                           cutoff: dt.datetime = PURGE_CUTOFF) -> DataFrame:
    """Delete cancelled orders created before ``cutoff`` from the orders table at ``orders_path``.

    Every other row stays as stored, duplicates included, and so do the files of
    days without such orders.  Returns the table as it then stands.
    """
    gone = purge_predicate(cutoff)
    stored = spark.read.parquet(orders_path)
    replace_days(spark, orders_path, "created_at", stored.where(gone).select(F.to_date("created_at")),
                 lambda orders: delete_where(orders, gone))
    return spark.read.parquet(orders_path).drop(day_column("created_at"))

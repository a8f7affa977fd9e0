"""Keeping the monthly sales mart up to date without recomputing every month."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from emporium.functions.dates import month_start
from emporium.plans.sales import sales_performance
from emporium.plans.sync import day_digests, on_days
from emporium.sources.lake import day_column, replace_days


def changed_rows(before: DataFrame, after: DataFrame, column: str) -> DataFrame:
    """Distinct rows that only one of two states of a table holds; only days of ``column`` whose digests differ are compared."""
    after = after.select(*before.columns)
    old, new = day_digests(before, column), day_digests(after, column).withColumnRenamed("digest", "new")
    differs = old.join(new, old["day"].eqNullSafe(new["day"]), "full").where(~F.col("digest").eqNullSafe(F.col("new")))
    days = [r[0] for r in differs.select(F.coalesce(old["day"], new["day"])).collect()]
    both = before.where(on_days(column, days)).withColumn("_new", F.lit(False)).unionByName(
        after.where(on_days(column, days)).withColumn("_new", F.lit(True)))
    return both.groupBy(*before.columns).agg(F.count_distinct("_new").alias("_sides")).where("_sides = 1").drop("_sides")


def changed_months(old_orders: DataFrame, old_items: DataFrame, orders: DataFrame, items: DataFrame) -> DataFrame:
    """``month``: the months of orders that were added, changed or deleted, or that have such a line."""
    changed = changed_rows(old_orders, orders, "created_at").select("created_at")
    lines = changed_rows(old_items, items, "created_at").select("order_id").distinct()
    every = old_orders.select("order_id", "created_at").unionByName(orders.select("order_id", "created_at"))
    of_lines = every.join(lines, "order_id", "left_semi").select("created_at")
    return changed.unionByName(of_lines).select(month_start("created_at").alias("month")).distinct()


def refresh_sales_mart(spark: SparkSession, mart_path: str, old_orders: DataFrame, old_items: DataFrame, orders: DataFrame,
                       items: DataFrame) -> DataFrame:
    """Recompute the months concerned in the stored mart (partitioned by the day of ``month``) and return the whole mart.

    ``recomputed`` tells which months were.  The files of other months stay as they are, and a month
    without sales left has no rows.
    """
    months = [r[0] for r in changed_months(old_orders, old_items, orders, items).collect()]
    # The range of months reaches the scan of the orders; the exact months follow from the creation time.
    concerned = orders.where(month_start("created_at").isin(months))
    if months:
        concerned = concerned.where(F.col("created_at").between(F.lit(min(months)), F.add_months(F.lit(max(months)), 1)))
    replace_days(spark, mart_path, "month", spark.createDataFrame([(m,) for m in months], "month date"),
                 lambda old: sales_performance(concerned, items).select(*old.columns))
    mart = spark.read.parquet(mart_path).drop(day_column("month"))
    return mart.withColumn("recomputed", F.col("month").isin(months))

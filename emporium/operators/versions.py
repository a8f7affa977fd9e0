"""Product versions: current version and validity intervals."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from emporium.operators.dedupe import latest_per_key


def effective_time(df: DataFrame | None = None) -> Column:
    """When a version takes effect: ``updated_at``, or ``created_at`` when NULL."""
    return F.coalesce(F.col("updated_at"), F.col("created_at"))


def current_versions(products: DataFrame, *columns: str) -> DataFrame:
    """One row per product: the version with the greatest effective time.

    Ties (which the data promises are copies) are broken by creation time,
    price, category and name so that the result is deterministic.  With
    ``columns``, only those columns (plus the key and the ordering columns)
    are read.
    """
    order_cols = ["updated_at", "created_at", "price", "category_id", "name"]
    if columns:
        products = products.select(*dict.fromkeys(["product_id", *columns, *order_cols]))
    order = [effective_time(), F.col("updated_at").isNotNull(), F.col("created_at"),
             F.col("price"), F.col("category_id"), F.col("name")]
    picked = latest_per_key(products, "product_id", order)
    return picked.select("product_id", *columns) if columns else picked

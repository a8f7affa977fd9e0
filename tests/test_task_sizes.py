"""Tables are read in parts of bounded size, since a task that looks for equal rows holds what it read."""

from pyspark.sql import functions as F

from emporium.session import new_run_dir
from emporium.sources.tables import ShopTables
from emporium.specs import INVENTORY


def test_large_tables_are_read_in_small_parts(spark):
    root, before = new_run_dir(spark, "parts"), spark.conf.get("spark.sql.files.minPartitionNum", None)
    text = F.concat_ws("", *[F.hex(F.xxhash64("id", F.lit(i))) for i in range(8)])
    rows = spark.range(0, 640_000, 1, 8).select(
        F.col("id").alias("inventory_id"), F.col("id").alias("product_id"), F.lit(1).alias("quantity"),
        text.alias("warehouse_location"), *[F.lit(None).cast("timestamp").alias(c) for c in ("created_at", "updated_at")])
    rows.write.parquet(f"{root}/{INVENTORY.name}.parquet")
    spark.conf.set("spark.sql.files.minPartitionNum", "1")  # as if the table were large for the cluster
    try:
        stored = ShopTables(spark, root).inventory
        assert stored.count() == 640_000
        assert stored.rdd.getNumPartitions() >= 3
    finally:
        if before is None:
            spark.conf.unset("spark.sql.files.minPartitionNum")
        else:
            spark.conf.set("spark.sql.files.minPartitionNum", before)

"""Applying the customer change feed: the highest-sequence change per key wins.

The stream keeps, per customer id, its highest-sequence change (deletes
included) in the state store, so a late lower-sequence change never
overrides it and a deleted id is never revived; redeliveries of a change are
idempotent.  Then the customers table takes over the last change of every
changed id.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from emporium.session import new_run_dir
from emporium.sources.lake import finish_replacement, read_written, replace_and_read, replace_days, write_table
from emporium.sources.tables import ShopTables
from emporium.specs import CUSTOMER_CHANGES, CUSTOMERS
from emporium.streaming.common import file_stream, read_result, table_stream_path, upsert_stream

ROW_COLUMNS = [c for c in CUSTOMERS.columns if c != "customer_id"]


def last_changes(changes: DataFrame) -> DataFrame:
    """Per customer id: its change with the highest ``change_seq``."""
    return (changes.groupBy("customer_id")
            .agg(F.max_by(F.struct("op", *ROW_COLUMNS), F.col("change_seq")).alias("c"),
                 F.max("change_seq").alias("last_change_seq"))
            .select("customer_id", "c.*", "last_change_seq"))


def apply_changes(target: DataFrame, news: DataFrame) -> DataFrame:
    """Distinct rows of ids without news, plus one row per id whose last change is not a delete."""
    changed = news.where(F.col("op") != "delete").select(*CUSTOMERS.columns, "last_change_seq")
    return target.distinct().join(news.select("customer_id"), "customer_id", "left_anti").select(*changed.columns).unionByName(changed)


def apply_customer_changes(spark: SparkSession, customers_path: str, changes_path: str,
                           last_path: str, checkpoint: str) -> DataFrame:
    """Stream the change feed into the per-key last changes, then apply those that the customers table lacks.

    The table keeps the sequence number of each row's last change (``last_change_seq``, NULL for original rows).  If few
    registration days hold changed customers, only those are rewritten; a run that stopped is completed by the next.
    """
    upsert_stream(last_changes(file_stream(spark, changes_path, CUSTOMER_CHANGES.schema)), last_path, checkpoint, ["customer_id"])
    finish_replacement(spark, customers_path)
    stored = spark.read.parquet(customers_path)
    held = stored.groupBy("customer_id").agg(F.coalesce(F.max("last_change_seq"), F.lit(-1)).alias("_held"))
    news = read_result(spark, last_path, ["customer_id"]).join(held, "customer_id", "left").where(
        F.when(F.col("_held").isNull(), F.col("op") != "delete").otherwise(F.col("_held") < F.col("last_change_seq"))).drop("_held")
    # Written first: it must not change while the table does.
    news = replace_and_read(news, f"{new_run_dir(spark, 'changes')}/news")
    days = stored.join(news, "customer_id", "left_semi").select("registration_date").unionByName(
        news.where(F.col("op") != "delete").select("registration_date"))
    replace_days(spark, customers_path, "registration_date", days.select(F.to_date("registration_date")),
                 lambda rows: apply_changes(rows, news), keep_files=False)
    return read_written(spark, customers_path, [*CUSTOMERS.columns, "last_change_seq"])


def apply_customer_changes_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Copy the distinct raw customers into a fresh run's customers table, then apply the feed to it."""
    run = new_run_dir(spark, "apply_customer_changes")
    customers_path = f"{run}/raw/customers"
    rows = ShopTables(spark, source_dir).customers.distinct().withColumn("last_change_seq", F.lit(None).cast("bigint"))
    write_table(rows, customers_path, "overwrite", day_partition_of="registration_date")
    return apply_customer_changes(spark, customers_path, table_stream_path(source_dir, "customer_changes"),
                                  f"{run}/last_changes", f"{run}/chk")


APPLY_CUSTOMER_CHANGES_SQL = """
WITH last AS (SELECT * FROM (SELECT DISTINCT * FROM customer_changes)
              QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY change_seq DESC) = 1)
SELECT c.*, CAST(NULL AS BIGINT) AS last_change_seq FROM (SELECT DISTINCT * FROM customers) c
WHERE c.customer_id NOT IN (SELECT customer_id FROM last)
UNION ALL
SELECT customer_id, name, gender, email, phone, country, registration_date, acquisition_channel_id,
       change_seq AS last_change_seq
FROM last WHERE op <> 'delete'
"""

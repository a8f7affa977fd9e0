"""The history of customers: every version from the change feed with the time it was valid.

The feed is landed once per change, whatever is redelivered.  Versions are
derived from the landed changes in the order of ``change_seq``, so a change
that arrives late corrects the versions around it when the history is
written again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from emporium.operators.sequence import neighbours, total_before
from emporium.session import new_run_dir
from emporium.sources.lake import replace_and_read
from emporium.sources.tables import ShopTables
from emporium.specs import CUSTOMER_CHANGES, CUSTOMERS
from emporium.streaming.common import file_stream, land_stream, table_stream_path

# Changes of a customer are ordered within blocks of so many sequence numbers.
BLOCK = 100_000


def customer_versions(changes: DataFrame) -> DataFrame:
    """One row per insert or update, valid until the customer's next change; a delete only ends a version."""
    block = F.floor(F.col("change_seq") / BLOCK)
    timed = neighbours(changes, "customer_id", ["change_seq"], block, next_cols={"valid_to": "commit_ts"})
    versions = timed.where(F.col("op") != "delete").withColumn("one", F.lit(1))
    return total_before(versions, "customer_id", ["change_seq"], block, "one", "earlier").select(
        "change_seq", "customer_id", (F.col("earlier") + 1).alias("version"), *CUSTOMERS.columns[1:],
        F.col("commit_ts").alias("valid_from"), "valid_to", F.col("valid_to").isNull().alias("is_current"))


def customer_history(spark: SparkSession, changes_path: str, landed_path: str, history_path: str,
                     checkpoint: str) -> DataFrame:
    """Land new changes, then write the history anew; continues from ``checkpoint``."""
    land_stream(file_stream(spark, changes_path, CUSTOMER_CHANGES.schema), landed_path, checkpoint, "change_seq", "commit_ts")
    return replace_and_read(customer_versions(spark.read.parquet(landed_path)), history_path)


def customer_history_job(spark: SparkSession, source_dir: str) -> DataFrame:
    ShopTables(spark, source_dir)
    run = new_run_dir(spark, "customer_history")
    return customer_history(spark, table_stream_path(source_dir, "customer_changes"), f"{run}/changes", f"{run}/history",
                            f"{run}/chk")


CUSTOMER_HISTORY_SQL = """
WITH c AS (SELECT *, lead(commit_ts) OVER w AS valid_to FROM (SELECT DISTINCT * FROM customer_changes)
           WINDOW w AS (PARTITION BY customer_id ORDER BY change_seq))
SELECT change_seq, customer_id, row_number() OVER (PARTITION BY customer_id ORDER BY change_seq) AS version,
       name, gender, email, phone, country, registration_date, acquisition_channel_id,
       commit_ts AS valid_from, valid_to, valid_to IS NULL AS is_current
FROM c WHERE op <> 'delete'
"""

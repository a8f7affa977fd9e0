"""Latest availability status per product from the availability log stream.

The state holds, per product, the log with the greatest (log_time, log_id)
seen so far, so arrival order and repeated logs do not matter.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from emporium.functions.text import norm_lower
from emporium.session import new_run_dir
from emporium.specs import AVAILABILITY_LOGS
from emporium.streaming.common import file_stream, read_result, table_stream_path, upsert_stream


def latest_status(logs: DataFrame) -> DataFrame:
    """Per product: status (normalized) and time of the log with the greatest (log_time, log_id)."""
    return (logs.groupBy("product_id")
            .agg(F.max_by(F.struct(norm_lower("status").alias("status"), F.col("log_time").alias("since")),
                          F.struct("log_time", "log_id")).alias("s"))
            .select("product_id", "s.status", "s.since"))


def current_availability(spark: SparkSession, source_path: str, result_path: str, checkpoint: str,
                         max_files_per_trigger: int | None = None) -> DataFrame:
    stream = file_stream(spark, source_path, AVAILABILITY_LOGS.schema, max_files_per_trigger)
    upsert_stream(latest_status(stream), result_path, checkpoint, ["product_id"])
    return read_result(spark, result_path, ["product_id"])


def current_availability_job(spark: SparkSession, source_dir: str) -> DataFrame:
    run = new_run_dir(spark, "current_availability")
    return current_availability(spark, table_stream_path(source_dir, "availability_logs"),
                                f"{run}/current", f"{run}/chk")


CURRENT_AVAILABILITY_SQL = """
SELECT product_id, lower(trim(status)) AS status, log_time AS since FROM availability_logs
QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY log_time DESC, log_id DESC) = 1
"""

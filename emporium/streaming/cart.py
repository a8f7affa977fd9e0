"""Cart event stream: landing without redeliveries, sessions, hourly counts,
abandonment and trending products.

The landing job is the only one that sees redeliveries; the aggregates
stream from the landed table, so they count each event once without keeping
every event id in their own state.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql import types as T

from emporium.operators.ranking import top_k_per_group
from emporium.plans.availability import FIRST_DELIVERIES_SQL
from emporium.session import new_run_dir
from emporium.specs import CART_EVENTS
from emporium.streaming.common import (file_stream, land_stream, read_result, table_stream_path,
                                       upsert_stream)

LANDED_SCHEMA = T.StructType(CART_EVENTS.schema.fields + [T.StructField("event_time_day", T.DateType())])


def land_cart_events(spark: SparkSession, source_path: str, landed_path: str, checkpoint: str,
                     max_files_per_trigger: int | None = None) -> DataFrame:
    """Land cart events once per event id (earliest delivery), partitioned by event day."""
    stream = file_stream(spark, source_path, CART_EVENTS.schema, max_files_per_trigger)
    land_stream(stream, landed_path, checkpoint, "event_id", "ingested_at", day_partition_of="event_time")
    return spark.read.parquet(landed_path).select(*CART_EVENTS.columns)


def landed_stream(spark: SparkSession, landed_path: str) -> DataFrame:
    return file_stream(spark, landed_path, LANDED_SCHEMA)


def session_product_parts(events: DataFrame) -> DataFrame:
    """Partial session measures per (session, product) - NULL product included.

    The stream keeps state per (session, product), never a growing collection
    per session: a session with a very large share of the events spreads its
    state over many keys, and each key's row has a fixed size.
    """
    return events.groupBy("session_id", "product_id").agg(
        F.min("customer_id").alias("customer_id"),
        F.min("event_time").alias("session_start"),
        F.max("event_time").alias("session_end"),
        F.count(F.lit(1)).alias("events"),
        F.count_if(F.col("event_type") == "add_to_cart").alias("adds"),
        F.count_if(F.col("event_type") == "remove_from_cart").alias("removes"),
        (F.count_if(F.col("event_type") == "checkout") > 0).alias("checked_out"))


def sessions_from_parts(parts: DataFrame) -> DataFrame:
    """Roll the per-(session, product) rows up to one row per session.

    Each part row stands for one distinct product of its session (or for the
    events without a product), so distinct products are the non-NULL part
    keys.  The roll-up is a map-side combined aggregate.
    """
    return parts.groupBy("session_id").agg(
        F.min("customer_id").alias("customer_id"),
        F.min("session_start").alias("session_start"),
        F.max("session_end").alias("session_end"),
        F.sum("events").alias("events"),
        F.sum("adds").alias("adds"),
        F.sum("removes").alias("removes"),
        F.bool_or("checked_out").alias("checked_out"),
        F.count("product_id").alias("distinct_products"))


def cart_sessions(spark: SparkSession, landed_path: str, result_path: str, checkpoint: str) -> DataFrame:
    keys = ["session_id", "product_id"]
    upsert_stream(session_product_parts(landed_stream(spark, landed_path)), result_path, checkpoint, keys)
    return sessions_from_parts(read_result(spark, result_path, keys)).select(
        "session_id", "customer_id", "session_start", "session_end", "events", "adds", "removes",
        "checked_out", "distinct_products")


def hourly_counts(spark: SparkSession, landed_path: str, result_path: str, checkpoint: str) -> DataFrame:
    events = landed_stream(spark, landed_path)
    agg = (events.groupBy(F.window("event_time", "1 hour").alias("w"), "event_type")
           .agg(F.count(F.lit(1)).alias("events"))
           .select(F.col("w.start").alias("window_start"), "event_type", "events"))
    upsert_stream(agg, result_path, checkpoint, ["window_start", "event_type"])
    return read_result(spark, result_path, ["window_start", "event_type"])


def abandonment_daily(sessions: DataFrame) -> DataFrame:
    """Per day of a session's first event: sessions with adds and how many never checked out."""
    with_adds = sessions.where(F.col("adds") > 0)
    return (with_adds.groupBy(F.to_date("session_start").alias("day"))
            .agg(F.count(F.lit(1)).alias("sessions_with_adds"),
                 F.count_if(~F.col("checked_out")).alias("abandoned"))
            .withColumn("abandonment_rate", (F.col("abandoned") / F.col("sessions_with_adds")).cast("double")))


def sliding_adds(spark: SparkSession, landed_path: str, result_path: str, checkpoint: str) -> DataFrame:
    """Add-to-cart counts per product in 24-hour windows sliding every hour.

    The stream counts each hour once; reading spreads an hour's count over the 24 windows that hold it.
    """
    events = landed_stream(spark, landed_path).where(
        (F.col("event_type") == "add_to_cart") & F.col("product_id").isNotNull())
    agg = (events.groupBy(F.window("event_time", "1 hour").alias("w"), "product_id")
           .agg(F.count(F.lit(1)).alias("adds"))
           .select(F.col("w.start").alias("hour"), "product_id", "adds"))
    upsert_stream(agg, result_path, checkpoint, ["hour", "product_id"])
    starts = F.explode(F.expr("sequence(hour - INTERVAL 23 HOURS, hour, INTERVAL 1 HOUR)")).alias("window_start")
    return (read_result(spark, result_path, ["hour", "product_id"]).select(starts, "product_id", "adds")
            .groupBy("window_start", "product_id").agg(F.sum("adds").alias("adds")))


def trending_products(window_counts: DataFrame, k: int = 3) -> DataFrame:
    ranked = top_k_per_group(window_counts, ["window_start"],
                             [F.col("adds").desc(), F.col("product_id").asc()], k)
    return ranked.select("window_start", F.col("rank").cast("int").alias("rank"), "product_id", "adds")


# ---------------------------------------------------------------------------
# Jobs over a source folder: each run lands the stream into a fresh run folder.


def _land(spark: SparkSession, source_dir: str, run: str) -> str:
    landed = f"{run}/raw/cart_events"
    land_cart_events(spark, table_stream_path(source_dir, "cart_events"), landed, f"{run}/chk/land")
    return landed


def land_cart_events_job(spark: SparkSession, source_dir: str) -> DataFrame:
    run = new_run_dir(spark, "land_cart_events")
    return spark.read.parquet(_land(spark, source_dir, run)).select(*CART_EVENTS.columns)


def cart_sessions_job(spark: SparkSession, source_dir: str) -> DataFrame:
    run = new_run_dir(spark, "cart_sessions")
    return cart_sessions(spark, _land(spark, source_dir, run), f"{run}/sessions", f"{run}/chk/sessions")


def cart_event_counts_hourly_job(spark: SparkSession, source_dir: str) -> DataFrame:
    run = new_run_dir(spark, "cart_event_counts_hourly")
    return hourly_counts(spark, _land(spark, source_dir, run), f"{run}/hourly", f"{run}/chk/hourly")


def cart_abandonment_daily_job(spark: SparkSession, source_dir: str) -> DataFrame:
    run = new_run_dir(spark, "cart_abandonment_daily")
    sessions = cart_sessions(spark, _land(spark, source_dir, run), f"{run}/sessions", f"{run}/chk/sessions")
    return abandonment_daily(sessions)


def trending_products_sliding_job(spark: SparkSession, source_dir: str) -> DataFrame:
    run = new_run_dir(spark, "trending_products_sliding")
    counts = sliding_adds(spark, _land(spark, source_dir, run), f"{run}/sliding", f"{run}/chk/sliding")
    return trending_products(counts)


# DuckDB statements over the raw tables.



LAND_CART_EVENTS_SQL = FIRST_DELIVERIES_SQL

CART_SESSIONS_SQL = f"""
SELECT session_id, min(customer_id) AS customer_id, min(event_time) AS session_start,
       max(event_time) AS session_end, count(*) AS events,
       count(*) FILTER (WHERE event_type = 'add_to_cart') AS adds,
       count(*) FILTER (WHERE event_type = 'remove_from_cart') AS removes,
       count(*) FILTER (WHERE event_type = 'checkout') > 0 AS checked_out,
       count(DISTINCT product_id) AS distinct_products
FROM ({FIRST_DELIVERIES_SQL}) GROUP BY session_id
"""

CART_EVENT_COUNTS_HOURLY_SQL = f"""
SELECT date_trunc('hour', timezone('UTC', event_time)) AS window_start, event_type, count(*) AS events
FROM ({FIRST_DELIVERIES_SQL}) GROUP BY 1, 2
"""

CART_ABANDONMENT_DAILY_SQL = f"""
WITH s AS ({CART_SESSIONS_SQL})
SELECT CAST(timezone('UTC', session_start) AS DATE) AS day, count(*) AS sessions_with_adds,
       count(*) FILTER (WHERE NOT checked_out) AS abandoned,
       count(*) FILTER (WHERE NOT checked_out) / count(*) AS abandonment_rate
FROM s WHERE adds > 0 GROUP BY 1
"""

TRENDING_PRODUCTS_SLIDING_SQL = f"""
WITH e AS (SELECT * FROM ({FIRST_DELIVERIES_SQL}) WHERE event_type = 'add_to_cart' AND product_id IS NOT NULL),
w AS (SELECT date_trunc('hour', timezone('UTC', event_time)) - INTERVAL (h) HOUR AS window_start, product_id
      FROM e, range(24) r(h)),
c AS (SELECT window_start, product_id, count(*) AS adds FROM w GROUP BY 1, 2),
r AS (SELECT *, row_number() OVER (PARTITION BY window_start ORDER BY adds DESC, product_id) AS rank FROM c)
SELECT window_start, CAST(rank AS INTEGER) AS rank, product_id, adds FROM r WHERE rank <= 3
"""

"""Product availability: out-of-stock episodes and demand lost while out of stock."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, functions as F

from emporium.functions.text import norm_lower
from emporium.operators.dedupe import earliest_per_key, one_per_key
from emporium.operators.sequence import as_of, neighbours
from emporium.sources.tables import ShopTables

OUT_OF_STOCK = "out of stock"
HORIZON = dt.datetime(2025, 1, 1)


def status_intervals(logs: DataFrame, horizon: dt.datetime | None = None) -> DataFrame:
    """Distinct logs as intervals ``[valid_from, valid_to)`` per product, ordered by (time, log_id).

    The last interval ends at ``horizon`` (open when ``horizon`` is None).
    ``prev_status`` is the status of the product's previous log.  Neighbours
    are found per (product, hour) so a product with many logs is spread over
    many tasks.
    """
    rows = one_per_key(logs, "log_id").withColumn("status", norm_lower("status"))
    linked = neighbours(rows, "product_id", ["log_time", "log_id"], F.date_trunc("hour", "log_time"),
                        next_cols={"valid_to": "log_time"}, prev_cols={"prev_status": "status"})
    end = F.col("valid_to")
    if horizon is not None:
        end = F.coalesce(end, F.to_timestamp(F.lit(horizon.isoformat(sep=" "))))
    return linked.select("log_id", "product_id", "status",
                         F.col("log_time").alias("valid_from"), end.alias("valid_to"), "prev_status")


def stockout_durations(logs: DataFrame, horizon: dt.datetime = HORIZON) -> DataFrame:
    """Per product: out-of-stock episodes and whole seconds spent out of stock."""
    iv = status_intervals(logs, horizon).where(F.col("status") == OUT_OF_STOCK)
    micros = F.unix_micros("valid_to") - F.unix_micros("valid_from")
    return (iv.groupBy("product_id")
              .agg(F.count_if(F.col("prev_status").isNull() | (F.col("prev_status") != OUT_OF_STOCK))
                    .alias("episodes"),
                   F.sum(micros).alias("_micros"))
              .select("product_id", "episodes",
                      F.floor(F.col("_micros") / F.lit(1_000_000)).cast("bigint").alias("out_of_stock_seconds")))


def lost_demand_during_stockouts(cart_events: DataFrame, logs: DataFrame) -> DataFrame:
    """Add-to-cart events made while the log in force for the product said 'out of stock'.

    The log in force at an event is the product's latest log at or before the
    event's time (ties by log id).  It is found with an as-of lookup over
    events and logs ordered per (product, hour), so each event meets one log
    and a product with many events and many logs is spread over its hours.
    """
    events = (earliest_per_key(cart_events.select("event_id", "ingested_at", "event_type", "product_id", "quantity", "event_time"),
                               "event_id", "ingested_at")
              .where((F.col("event_type") == "add_to_cart") & F.col("product_id").isNotNull())
              .select("event_id", "product_id", "quantity", "event_time"))
    logs_once = (one_per_key(logs, "log_id").where(F.col("product_id").isNotNull())
                 .select("product_id", "log_time", "log_id", norm_lower("status").alias("status")))
    in_force = as_of(events, logs_once, "product_id", "event_time", "log_time", ["log_id"], ["status"],
                     lambda t: F.date_trunc("hour", t))
    return (in_force.where(F.col("status") == OUT_OF_STOCK)
                    .groupBy("product_id")
                    .agg(F.count(F.lit(1)).alias("events"), F.sum("quantity").cast("bigint").alias("units")))

STOCKOUT_DURATIONS_SQL = """
WITH l AS (SELECT log_id, product_id, lower(trim(status)) AS status, log_time,
                  coalesce(lead(log_time) OVER w, TIMESTAMPTZ '2025-01-01 00:00:00+00') AS valid_to,
                  lag(lower(trim(status))) OVER w AS prev
           FROM (SELECT DISTINCT * FROM availability_logs)
           WINDOW w AS (PARTITION BY product_id ORDER BY log_time, log_id))
SELECT product_id, count(*) FILTER (WHERE prev IS NULL OR prev <> 'out of stock') AS episodes,
       CAST(floor(sum(epoch_us(valid_to) - epoch_us(log_time)) / 1000000) AS BIGINT) AS out_of_stock_seconds
FROM l WHERE status = 'out of stock' GROUP BY product_id
"""

# Earliest delivery of every cart event (ties broken by the remaining columns, NULLs first).
FIRST_DELIVERIES_SQL = """SELECT DISTINCT ON (event_id) * FROM cart_events
    ORDER BY event_id, ingested_at, session_id NULLS FIRST, customer_id NULLS FIRST, product_id NULLS FIRST,
             event_type NULLS FIRST, quantity NULLS FIRST, event_time NULLS FIRST"""

LOST_DEMAND_DURING_STOCKOUTS_SQL = f"""
WITH e AS (SELECT * FROM ({FIRST_DELIVERIES_SQL})
           WHERE event_type = 'add_to_cart' AND product_id IS NOT NULL),
l AS (SELECT product_id, lower(trim(status)) AS status, log_time AS vf,
             lead(log_time) OVER (PARTITION BY product_id ORDER BY log_time, log_id) AS vt
      FROM (SELECT DISTINCT * FROM availability_logs))
SELECT e.product_id, count(*) AS events, sum(e.quantity) AS units
FROM e JOIN l ON e.product_id = l.product_id AND l.vf <= e.event_time AND (l.vt IS NULL OR e.event_time < l.vt)
WHERE l.status = 'out of stock' GROUP BY e.product_id
"""


def stockout_durations_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return stockout_durations(ShopTables(spark, source_dir).availability_logs)


def lost_demand_during_stockouts_job(spark: SparkSession, source_dir: str) -> DataFrame:
    t = ShopTables(spark, source_dir)
    return lost_demand_during_stockouts(t.cart_events, t.availability_logs)

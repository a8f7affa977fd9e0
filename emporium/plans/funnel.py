"""How far shopping sessions get from looking at a product to checking out."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from emporium.functions.dates import month_start


def session_steps(events: DataFrame) -> DataFrame:
    """One row per session: its customer, its begin, and the times of its first view, of the first add from then on and of
    the first checkout from then on; a step that was not reached, and all after it, is NULL.

    Each step is one aggregate that combines before its shuffle, so a very long session doesn't gather in one task.
    """
    rows = events.select("session_id", "customer_id", "event_type", "event_time")
    steps = rows.groupBy("session_id").agg(
        F.min("customer_id").alias("customer_id"), F.min("event_time").alias("began_at"),
        F.min(F.when(F.col("event_type") == "view", F.col("event_time"))).alias("viewed_at"))
    for kind, before, out in (("add_to_cart", "viewed_at", "added_at"), ("checkout", "added_at", "checked_out_at")):
        later = (rows.where(F.col("event_type") == kind).join(steps.select("session_id", before), "session_id")
                 .where(F.col("event_time") >= F.col(before)).groupBy("session_id").agg(F.min("event_time").alias(out)))
        steps = steps.join(later, "session_id", "left")
    return steps


def purchase_funnel(events: DataFrame, customers: DataFrame) -> DataFrame:
    """Per month and acquisition channel: all sessions, those that reached each step, and the share that checked out.

    A session belongs to the month of its earliest event and to the smallest known channel of its smallest known
    customer.  Repeated rows and events delivered again change nothing.
    """
    channels = customers.groupBy("customer_id").agg(F.min("acquisition_channel_id").alias("channel_id"))
    reached = [F.count(f"{step}_at").alias(step) for step in ("viewed", "added", "checked_out")]
    funnel = (session_steps(events).join(channels, "customer_id", "left")
              .groupBy(month_start("began_at").alias("month"), "channel_id").agg(F.count(F.lit(1)).alias("sessions"), *reached))
    return funnel.withColumn("conversion", F.col("checked_out") / F.col("sessions"))

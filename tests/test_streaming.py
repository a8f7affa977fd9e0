"""Streaming jobs: final tables equal their batch statements; restarts neither lose nor repeat."""

import datetime as dt

import pytest
from pyspark.sql import Window, functions as F, types as T

from emporium.session import new_run_dir
from emporium.sources.lake import write_table
from emporium.specs import CART_EVENTS, CUSTOMER_CHANGES, CUSTOMERS
from emporium.streaming import cart, changes, history

from tests.compare import assert_same_rows, data_dir, duck, rows_of_duck, rows_of_spark


def test_landing_resumes_from_checkpoint_without_duplicates(spark):
    """Split the feed into arrival-ordered files; land half, stop, add the rest, resume."""
    source = data_dir("odd")
    events = spark.read.parquet(f"{source}/cart_events.parquet")
    run = new_run_dir(spark, "restart")
    incoming = f"{run}/incoming"
    ordered = events.withColumn("_part", F.ntile(4).over(Window.orderBy("ingested_at", "event_id")))
    for part in (1, 2):
        ordered.where(F.col("_part") == part).drop("_part").coalesce(1).write.mode("append").parquet(incoming)
    landed, chk = f"{run}/landed", f"{run}/chk"
    cart.land_cart_events(spark, incoming, landed, chk, max_files_per_trigger=1)
    first = spark.read.parquet(landed).count()
    for part in (3, 4):
        ordered.where(F.col("_part") == part).drop("_part").coalesce(1).write.mode("append").parquet(incoming)
    cart.land_cart_events(spark, incoming, landed, chk, max_files_per_trigger=1)
    got = spark.read.parquet(landed).select(*CART_EVENTS.columns)
    assert first < got.count()
    want = rows_of_duck(duck(source), cart.LAND_CART_EVENTS_SQL)
    assert_same_rows(rows_of_spark(got), want, got.columns)
    # Replaying the same files again (a restart without progress) adds nothing.
    cart.land_cart_events(spark, incoming, landed, chk, max_files_per_trigger=1)
    assert spark.read.parquet(landed).count() == got.count()


def test_session_parts_roll_up_to_session_measures(spark):
    """Per-(session, product) parts give the same session row as aggregating the session at once."""
    t0 = dt.datetime(2024, 1, 1)
    # Made-up events: one busy session over many products, NULL products and a guest session.
    rows = [("s1", 7, p % 40, "add_to_cart", t0 + dt.timedelta(minutes=p)) for p in range(200)]
    rows += [("s1", None, None, "checkout", t0 + dt.timedelta(hours=5)),
             ("s1", 3, 5, "remove_from_cart", t0 - dt.timedelta(minutes=1)),
             ("s2", None, None, "view", t0), ("s2", None, 9, "add_to_cart", t0)]
    events = spark.createDataFrame(
        rows, "session_id string, customer_id bigint, product_id bigint, event_type string, event_time timestamp")
    got = {r["session_id"]: r.asDict() for r in
           cart.sessions_from_parts(cart.session_product_parts(events)).collect()}
    for sid in ("s1", "s2"):
        mine = [r for r in rows if r[0] == sid]
        customers = [r[1] for r in mine if r[1] is not None]
        want = {"session_id": sid, "customer_id": min(customers) if customers else None,
                "session_start": min(r[4] for r in mine), "session_end": max(r[4] for r in mine),
                "events": len(mine), "adds": sum(r[3] == "add_to_cart" for r in mine),
                "removes": sum(r[3] == "remove_from_cart" for r in mine),
                "checked_out": any(r[3] == "checkout" for r in mine),
                "distinct_products": len({r[2] for r in mine if r[2] is not None})}
        assert got[sid] == want


def made_up_changes(spark, *changes):
    """Changes invented for this test: (change_seq, op, customer_id, name)."""
    t0 = dt.datetime(2024, 1, 1)
    rows = [(seq, op, customer, name, "F", "e", "p", None, t0 + dt.timedelta(days=customer) if name else None, None,
             t0 + dt.timedelta(hours=seq)) for seq, op, customer, name in changes]
    return spark.createDataFrame(rows, CUSTOMER_CHANGES.schema).coalesce(1)


def test_late_changes_and_restarts_leave_the_right_customers(spark):
    run = new_run_dir(spark, "late")
    feed, table, chk = f"{run}/feed", f"{run}/customers", f"{run}/chk"
    original = spark.createDataFrame([(c, "old", "F", "e", "p", None, dt.datetime(2024, 1, 9), None, None) for c in (1, 2, 3)],
                                     T.StructType([*CUSTOMERS.schema, T.StructField("last_change_seq", T.LongType())]))
    write_table(original, table, day_partition_of="registration_date")

    def arrive(*news):
        made_up_changes(spark, *news).write.mode("append").parquet(feed)
        stored = changes.apply_customer_changes(spark, table, feed, f"{run}/last", chk)
        history.customer_history(spark, feed, f"{run}/landed", f"{run}/history", f"{run}/chk-history")
        return {r.customer_id: r.name for r in stored.collect()}

    assert arrive((5, "update", 1, "five"), (6, "delete", 2, None), (7, "insert", 4, "seven")) == {1: "five", 3: "old", 4: "seven"}
    # Changes 3 and 4 come late, change 5 comes again, and the new change 8 revives a deleted customer.
    assert arrive((3, "update", 1, "three"), (4, "update", 2, "four"), (5, "update", 1, "five"), (8, "insert", 2, "eight")) == \
        {1: "five", 2: "eight", 3: "old", 4: "seven"}
    versions = {(r.customer_id, r.version): (r.name, r.is_current) for r in spark.read.parquet(f"{run}/history").collect()}
    assert versions == {(1, 1): ("three", False), (1, 2): ("five", True), (2, 1): ("four", False), (2, 2): ("eight", True),
                        (4, 1): ("seven", True)}

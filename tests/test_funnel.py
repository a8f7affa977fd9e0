"""The purchase funnel counts a step only after the steps before it."""

import datetime as dt

from emporium.plans.funnel import purchase_funnel


def test_steps_count_in_order(spark):
    # Sessions made up for this test, as (minute, event).
    sessions = {
        "whole": [(0, "view"), (0, "add_to_cart"), (0, "checkout"), (0, "checkout")],
        "late view": [(0, "add_to_cart"), (1, "view"), (2, "checkout")],
        "second add": [(0, "add_to_cart"), (1, "view"), (2, "checkout"), (3, "add_to_cart"), (4, "checkout")],
        "checkout first": [(0, "view"), (1, "checkout"), (2, "add_to_cart")],
        "no view": [(0, "add_to_cart"), (1, "checkout")]}
    begin = dt.datetime(2024, 1, 31, 23, 58)
    rows = [(s, 1 if minute else None, kind, begin + dt.timedelta(minutes=minute)) for s, events in sessions.items() for minute, kind in events]
    events = spark.createDataFrame(rows, "session_id string, customer_id long, event_type string, event_time timestamp")
    customers = spark.createDataFrame([(1, 9), (1, 3), (1, None)], "customer_id long, acquisition_channel_id int")
    found = {r.channel_id: tuple(r)[2:] for r in purchase_funnel(events, customers).where("month = '2024-01-01'").collect()}
    assert found == {None: (1, 1, 1, 1, 1.0), 3: (4, 3, 2, 1, 0.25)}

"""Quality checks, identity resolution and order intake on made-up rows with known faults."""

import datetime as dt
import json
from decimal import Decimal

from emporium.operators.quality import missing_values, orphan_references, overlong_values, repeated_values
from emporium.plans.customers import connected_identities
from emporium.plans.intake import price_order_requests

T0 = dt.datetime(2024, 1, 1)


def test_quality_rules_find_injected_faults(spark):
    # Made-up orders: a NULL status, a repeated id with different rows, an orphan customer,
    # an overlong padded status and a long one that is only long because of trailing spaces.
    orders = spark.createDataFrame([
        (1, 10, None, T0), (2, 10, "success", T0), (2, 11, "success", T0), (2, 11, "success", T0),
        (3, 99, "x" * 21, T0), (4, 10, "pending" + " " * 30, T0)],
        "order_id bigint, customer_id bigint, order_status string, created_at timestamp")
    customers = spark.createDataFrame([(10,), (11,)], "customer_id bigint")
    nn = missing_values(orders, "shop_orders", ["order_id", "order_status"]).collect()
    assert [(r.row_id, r.column_name) for r in nn] == [("1", "order_status")]
    un = repeated_values(orders, "shop_orders", "order_id").collect()
    assert [(r.value, r.rows) for r in un] == [("2", 2)]
    fk = orphan_references(orders, "shop_orders", "customer_id", customers, "customer_id").collect()
    assert [(r.relationship, r.row_id, r.missing_value) for r in fk] == [("shop_orders.customer_id", "3", 99)]
    wd = overlong_values(orders, "shop_orders", {"order_status": 20}).collect()
    assert [(r.row_id, r.length) for r in wd] == [("3", 21)]


def test_identities_follow_chains_and_ignore_short_phones(spark):
    # Made-up keys: 1-2 share an e-mail, 2-3 share a phone, 4 alone, 5 has no usable key.
    edges = spark.createDataFrame([
        (1, "e:a@x"), (2, "e:a@x"), (2, "p:5550001"), (3, "p:5550001"), (3, "e:c@x"), (4, "e:d@x"),
        (6, "e:c@x")], "customer_id bigint, key string")
    got = {r.customer_id: (r.identity_id, r.identity_size) for r in connected_identities(edges).collect()}
    assert got == {1: (1, 4), 2: (1, 4), 3: (1, 4), 6: (1, 4), 4: (4, 1)}


def _request(rid, body, at):
    return (rid, "/orders", "POST", T0 + dt.timedelta(seconds=at), body)


def test_order_requests_reasons_lines_and_totals(spark):
    def items(*pairs):
        return [{"product_id": p, "quantity": q} for p, q in pairs]

    # Made-up request bodies, including malformed and truncated ones.
    bodies = [
        (1, {"customer_id": 7, "items": items((100, 2), (100, 1)), "total_amount": 1.0}),
        (2, {"customer_id": 7, "items": []}),
        (3, {"customer_id": 8, "items": items((100, 1))}),
        (4, {"customer_id": 7, "items": items((999, 1))}),
        (5, {"customer_id": 7, "items": items((101, 0))}),
        (6, {"customer_id": 7}),
        (7, "not json"),
        (8, '{"customer_id": 7, "items": [{"product_id": 1'),
    ]
    reqs = spark.createDataFrame(
        [_request(rid, body if isinstance(body, str) else json.dumps(body), rid) for rid, body in bodies],
        "request_id bigint, endpoint string, method string, received_at timestamp, body string")
    products = spark.createDataFrame(
        [(100, "Kettle", None, Decimal("10.50"), 1, T0, None),
         (100, "Kettle", None, Decimal("12.25"), 1, T0, T0 + dt.timedelta(days=1)),
         (101, "Mug", None, Decimal("3.00"), 1, T0, None)],
        "product_id bigint, name string, description string, price decimal(10,2), category_id int, "
        "created_at timestamp, updated_at timestamp")
    customers = spark.createDataFrame([(7,)], "customer_id bigint")
    orders = spark.createDataFrame([(500,)], "order_id bigint")
    got = {r.request_id: r for r in price_order_requests(reqs, products, customers, orders).collect()}
    assert (got[1].accepted, got[1].order_id, got[1].line_count, float(got[1].total_amount)) == (True, 501, 2, 36.75)
    assert float(got[1].client_total) == 1.0
    assert (got[2].accepted, got[2].order_id, got[2].line_count, float(got[2].total_amount)) == (True, 502, 0, 0.0)
    assert [got[i].reason for i in range(3, 9)] == [
        "unknown_customer", "unknown_product", "bad_quantity", "incomplete", "malformed", "malformed"]
    assert all(got[i].order_id is None for i in range(3, 9))

"""Sign-up decisions equal a one-request-at-a-time replay of the rules."""

import json

import duckdb
import pytest

from emporium.plans import intake
from emporium.sources.tables import table_path

from tests.compare import data_dir

FIELDS = ("name", "gender", "email", "phone")
WIDTHS = {"name": 100, "gender": 1, "email": 100, "phone": 20, "country": 3}


def replay(source: str) -> dict:
    con = duckdb.connect()
    reqs = con.execute(
        f"SELECT DISTINCT request_id, received_at, body FROM '{table_path(source, 'api_requests')}' "
        "WHERE endpoint = '/users' ORDER BY received_at, request_id").fetchall()
    cust = con.execute(f"SELECT email, phone, customer_id FROM '{table_path(source, 'customers')}'").fetchall()
    channels = {r[0] for r in con.execute(
        f"SELECT channel_id FROM '{table_path(source, 'customer_acquisition_channels')}'").fetchall()}
    emails = {r[0] for r in cust if r[0] is not None}
    phones = {r[1] for r in cust if r[1] is not None}
    next_id = max(r[2] for r in cust)
    out = {}
    for request_id, _, body in reqs:
        try:
            doc = json.loads(body)
        except (ValueError, TypeError):
            doc = None
        if not isinstance(doc, dict):
            out[request_id] = (False, "malformed", None)
            continue
        if any(not isinstance(doc.get(f), str) for f in FIELDS):
            out[request_id] = (False, "missing_field", None)
            continue
        if any(isinstance(doc.get(f), str) and len(doc[f]) > n for f, n in WIDTHS.items()):
            out[request_id] = (False, "too_long", None)
            continue
        ch = doc.get("acquisition_channel_id")
        if ch is not None and not (isinstance(ch, int) and not isinstance(ch, bool) and ch in channels):
            out[request_id] = (False, "unknown_channel", None)
            continue
        if doc["email"] in emails:
            out[request_id] = (False, "duplicate_email", None)
            continue
        if doc["phone"] in phones:
            out[request_id] = (False, "duplicate_phone", None)
            continue
        next_id += 1
        emails.add(doc["email"])
        phones.add(doc["phone"])
        out[request_id] = (True, None, next_id)
    return out


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_register_customers_matches_sequential_replay(spark, folder):
    source = data_dir(folder)
    got = {r.request_id: (r.accepted, r.reason, r.customer_id)
           for r in intake.register_customers_job(spark, source).collect()}
    want = replay(source)
    assert got == want

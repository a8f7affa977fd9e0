"""Curation rules on small made-up rows, including the awkward ones."""

import datetime as dt

from emporium.plans.customers import curate_customers, dim_customers

# Made-up lookup: one code listed twice, a NULL and an empty dial code, a dial code with a space.
DIAL = [(0, "US", "United States", "+1"), (1, "GB", "United Kingdom", "+44"),
        (2, "AS", "American Samoa", "+1 684"), (3, "GB", "United Kingdom again", "+99"),
        (4, "AQ", "Antarctica", None), (5, "AX", "Aland", "")]

CUSTOMER_SCHEMA = ("customer_id bigint, name string, gender string, email string, phone string, "
                   "country string, registration_date timestamp, acquisition_channel_id int")
TS = dt.datetime(2022, 3, 4, 5, 6, 7, 123456)


def curate(spark, rows):
    customers = spark.createDataFrame(rows, CUSTOMER_SCHEMA)
    dial = spark.createDataFrame(DIAL, "entry_no int, code string, name string, dial_code string")
    return {r.customer_id: r for r in curate_customers(customers, dial).collect()}


def row(cid, name="Ann Lee", phone="55501", country="US", channel=1):
    # Made-up customer row.
    return (cid, name, "F", f"c{cid}@example.test", phone, country, TS, channel)


def test_phone_prefix_rules(spark):
    got = curate(spark, [
        row(1, phone="+4455501", country="ZZ"), row(2, phone="055501", country="GB"),
        row(3, country="ZZ"), row(4, country="us"), row(5, country="USA"), row(6, country=None),
        row(7, country="US "), row(8, country="AS"), row(9, country="AX"), row(10, country="AQ"),
        row(11, phone="", country="US"), row(12, phone=None, country="US"), row(13, phone="1234567890")])
    assert got[1].phone == "+4455501"
    assert got[2].phone == "+44055501"  # first entry for GB wins; the leading 0 stays
    assert [got[i].phone for i in (3, 4, 5, 6)] == [None] * 4
    assert got[7].phone == "+155501"  # padding removed before matching
    assert got[8].phone == "+1 68455501"
    assert got[9].phone == "55501"
    assert got[10].phone is None
    assert got[11].phone == "+1"
    assert got[12].phone is None
    assert got[13].phone == "+11234567890"


def test_name_split_rules(spark):
    got = curate(spark, [
        row(1, name="Rin"), row(2, name="Ana de la Cruz"), row(3, name="Dr. Sam Ito Jr."),
        row(4, name="\tAnn \t Lee  "), row(5, name="Ann Lee"), row(6, name="Ann　Lee"),
        row(7, name="   "), row(8, name=None), row(9, name="Zoë Ørsted")])
    pairs = {k: (v.first_name, v.last_name) for k, v in got.items()}
    assert pairs[1] == ("Rin", "Rin")
    assert pairs[2] == ("Ana", "Cruz")
    assert pairs[3] == ("Dr.", "Jr.")
    assert pairs[4] == pairs[5] == pairs[6] == ("Ann", "Lee")
    assert pairs[7] == pairs[8] == (None, None)
    assert pairs[9] == ("Zoë", "Ørsted")


def test_exact_duplicates_count_once_and_versions_stay(spark):
    rows = [row(1), row(1), row(1, phone="+15550000"), row(2)]
    customers = spark.createDataFrame(rows, CUSTOMER_SCHEMA)
    dial = spark.createDataFrame(DIAL, "entry_no int, code string, name string, dial_code string")
    out = curate_customers(customers, dial)
    assert out.count() == 3
    kept = curate_customers(customers, dial, dedupe=False)
    assert kept.count() == 4


def test_curation_is_idempotent_on_names_and_phones(spark):
    customers = spark.createDataFrame([row(1), row(2, name="Dr. Sam Ito Jr.", country="GB"),
                                       row(3, country="AX"), row(4, country="ZZ")], CUSTOMER_SCHEMA)
    dial = spark.createDataFrame(DIAL, "entry_no int, code string, name string, dial_code string")
    once = curate_customers(customers, dial)
    twice = curate_customers(once.drop("first_name", "last_name"), dial)
    cols = ["customer_id", "first_name", "last_name", "phone"]
    assert sorted(map(tuple, once.select(cols).collect()), key=repr) == \
        sorted(map(tuple, twice.select(cols).collect()), key=repr)


def test_dimension_keeps_unknown_and_null_channels(spark):
    customers = spark.createDataFrame([row(1, channel=1), row(2, channel=None), row(3, channel=99)],
                                      CUSTOMER_SCHEMA)
    dial = spark.createDataFrame(DIAL, "entry_no int, code string, name string, dial_code string")
    channels = spark.createDataFrame(
        [(1, "Search", "SEO", None, dt.datetime(2020, 1, 1))],
        "channel_id int, category string, channel_name string, description string, created_at timestamp")
    dim = dim_customers(curate_customers(customers, dial), channels, dt.datetime(2025, 5, 6, 7, 8, 9, 999))
    got = {r.customer_id: r for r in dim.collect()}
    assert got[1].channel_name == "SEO" and got[1].acq_channel_created_at == dt.datetime(2020, 1, 1)
    assert got[2].channel_id is None and got[3].channel_id is None
    assert {r.created_at for r in got.values()} == {dt.datetime(2025, 5, 6, 7, 8, 9)}
    assert "acquisition_channel_id" not in dim.columns and len(dim.columns) == 15

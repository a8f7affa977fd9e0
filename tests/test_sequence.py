"""``neighbours`` equals lead/lag over the whole key, and ``as_of`` a brute-force lookup of the
version in force, including across bucket edges."""

import datetime as dt

from hypothesis import given, settings, strategies as st
from pyspark.sql import Window, functions as F

from emporium.operators.sequence import neighbours

rows_strategy = st.lists(
    st.tuples(st.integers(0, 3), st.integers(0, 400), st.integers(0, 5), st.sampled_from(["a", "b", None])),
    min_size=0, max_size=60)


@settings(max_examples=15, deadline=None)
@given(rows_strategy)
def test_neighbours_equal_plain_window(spark, rows):
    # Made-up rows: key, day offset, id, status; ties on (day, id) are broken by row number.
    data = [(k, dt.datetime(2024, 1, 1) + dt.timedelta(days=d), i * 1000 + n, s)
            for n, (k, d, i, s) in enumerate(rows)]
    df = spark.createDataFrame(data, "k int, t timestamp, id long, s string")
    w = Window.partitionBy("k").orderBy("t", "id")
    want = df.select("k", "t", "id", "s", F.lead("t").over(w).alias("nt"), F.lag("s").over(w).alias("ps"))
    got = neighbours(df, "k", ["t", "id"], F.date_trunc("month", "t"),
                     next_cols={"nt": "t"}, prev_cols={"ps": "s"}).select("k", "t", "id", "s", "nt", "ps")
    assert sorted(map(tuple, got.collect()), key=repr) == sorted(map(tuple, want.collect()), key=repr)


def test_as_of_matches_a_brute_force_lookup(spark):
    from emporium.operators.sequence import as_of

    t0 = dt.datetime(2024, 3, 1)
    # A hot key with events and versions spread over many hours, ties on version time broken by a
    # column that is sometimes NULL, an event at exactly a version's time, events before every version
    # and a key with no versions at all.
    versions = [("a", t0 + dt.timedelta(minutes=37 * i), i % 3 if i % 4 else None, f"v{i}") for i in range(60)]
    versions += [("a", t0 + dt.timedelta(minutes=37 * 10), 9, "tie-late"), ("b", t0, None, "b0")]
    events = [(n, "a", t0 + dt.timedelta(minutes=11 * n)) for n in range(-5, 220)]
    events += [(1000, "a", t0 + dt.timedelta(minutes=370)), (1001, "b", t0 - dt.timedelta(hours=1)),
               (1002, "c", t0), (1003, "b", t0 + dt.timedelta(days=3))]
    vdf = spark.createDataFrame(versions, "k string, vt timestamp, o int, label string")
    edf = spark.createDataFrame(events, "id int, k string, et timestamp")
    got = {r["id"]: r["label"] for r in
           as_of(edf, vdf, "k", "et", "vt", ["o"], ["label"], lambda c: F.date_trunc("hour", c)).collect()}

    def rank(v):
        return (v[1], v[2] is not None, v[2] if v[2] is not None else 0)

    want = {}
    for i, k, t in events:
        past = [v for v in versions if v[0] == k and v[1] <= t]
        want[i] = max(past, key=rank)[3] if past else None
    assert got == want

"""Operators built to survive hot keys: checked broadcasts, duplicate values, one row per key."""

from collections import Counter

from pyspark.sql import functions as F

from emporium.operators.dedupe import one_per_key
from emporium.operators.joins import small_side
from emporium.operators.quality import repeated_values


def _hinted(df) -> bool:
    return "broadcast" in df._jdf.queryExecution().analyzed().toString().lower()


def test_small_side_broadcasts_only_within_its_bound(spark):
    lookup = spark.range(5).withColumnRenamed("id", "k")
    assert _hinted(small_side(lookup, max_rows=5))
    assert not _hinted(small_side(lookup, max_rows=4))
    # Either way the join result is the same.
    facts = spark.range(100).select((F.col("id") % 7).alias("k"))
    for bound in (4, 5):
        joined = facts.join(small_side(lookup, max_rows=bound), "k")
        assert joined.count() == sum(1 for i in range(100) if i % 7 < 5)


def test_repeated_values_counts_distinct_rows_per_value(spark):
    # A hot value held by most rows, copies of whole rows, a NULL and a value held once.
    rows = [(1, "hot", "a")] * 50 + [(i, "hot", "b") for i in range(2, 40)] + \
           [(100, "cold", "c"), (101, None, "d"), (102, None, "e")]
    df = spark.createDataFrame(rows, "id int, email string, other string")
    got = {r["value"]: r["rows"] for r in repeated_values(df, "t", "email").collect()}
    distinct = set(rows)
    want = {v: n for v, n in Counter(r[1] for r in distinct if r[1] is not None).items() if n >= 2}
    assert got == want == {"hot": 39}


def test_one_per_key_keeps_one_copy_of_each_key(spark):
    rows = [(7, "x")] * 1000 + [(i, f"v{i}") for i in range(8, 28)]
    df = spark.createDataFrame(rows, "k int, v string")
    got = sorted(tuple(r) for r in one_per_key(df, "k").collect())
    assert got == sorted(set(rows))
    assert len(got) == len({k for k, _ in rows})

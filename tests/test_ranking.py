"""Distributed ranks equal a brute-force count of smaller values."""
from pyspark.sql import functions as F

from emporium.operators.identity import assign_identity


def test_assign_identity_numbers_rows_in_order_after_base(spark):
    # Made-up requests: (received second, request id).
    rows = [(3, 30), (1, 10), (2, 25), (2, 20), (9, 5)]
    df = spark.createDataFrame(rows, "t int, rid int")
    got = {r.rid: r.new_id for r in assign_identity(df, ["t", "rid"], F.lit(100), "new_id").collect()}
    assert got == {10: 101, 20: 102, 25: 103, 30: 104, 5: 105}

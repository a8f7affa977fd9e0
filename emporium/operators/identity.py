"""Sequential identities for new rows, assigned without a single-task sort.

New keys continue after the current maximum in a total order of the new
rows.  ``count_smaller`` ranks the rows by their (unique) sort key through
range partitions, so no task holds more than one range.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from emporium.operators.ranking import count_smaller


def assign_identity(df: DataFrame, order: list[str], base: Column, out: str) -> DataFrame:
    """Add ``out`` = ``base`` + 1, 2, ... following ``order`` (which must be unique per row).

    ``base`` is typically the table's current maximum key as a scalar subquery.
    """
    keyed = df.withColumn("_id_key", F.struct(*[F.col(c) for c in order]))
    ranked = count_smaller(keyed, "_id_key", "_id_before", unique=True)
    return (ranked.withColumn(out, (F.coalesce(base, F.lit(0)) + F.col("_id_before") + 1).cast("bigint"))
                  .drop("_id_key", "_id_before"))

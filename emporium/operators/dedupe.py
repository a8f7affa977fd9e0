"""Duplicate handling and latest-version selection.

``one_per_key`` relies on the table's promise that rows equal in the key are
exact copies, so a whole-row distinct gives one row per key.  The distinct
is a hash aggregate that combines copies in each task before its shuffle:
a key copied into a large share of the rows costs one row per task, not a
pile of rows in the task that owns the key.  Filters on any column run
before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F


def distinct_rows(df: DataFrame) -> DataFrame:
    """Exact duplicates (equal in every column, NULL equal to NULL) count once."""
    return df.distinct()


def one_per_key(df: DataFrame, *key: str) -> DataFrame:
    """One row per key, for tables whose key-equal rows are copies."""
    return df.distinct()


def latest_per_key(df: DataFrame, key: str | list[str], order: list[Column]) -> DataFrame:
    """The row with the greatest ``order`` tuple per key.

    Implemented as a ``max_by`` aggregate, which combines map-side before the
    shuffle, so a key holding a large share of the rows does not pile up in one
    task the way a window over the key would.
    """
    keys = [key] if isinstance(key, str) else list(key)
    cols = df.columns
    picked = df.groupBy(*keys).agg(
        F.max_by(F.struct(*[F.col(c) for c in cols]), F.struct(*order)).alias("_row"))
    return picked.select("_row.*")


def earliest_per_key(df: DataFrame, key: str, time_col: str) -> DataFrame:
    """One row per key: the one with the smallest ``time_col`` (redelivered events keep
    their first delivery).  Remaining columns break ties so the pick is deterministic.

    A ``min`` over a struct led by the time is a map-side combined aggregate:
    a key delivered many times costs one row per task before the shuffle.
    """
    others = [c for c in df.columns if c not in (key, time_col)]
    picked = df.groupBy(key).agg(F.min(F.struct(F.col(time_col), *[F.col(c) for c in others])).alias("_r"))
    return picked.select(key, *[F.col(f"_r.{c}").alias(c) for c in [time_col, *others]]).select(*df.columns)

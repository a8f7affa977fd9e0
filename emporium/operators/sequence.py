"""Neighbour rows within a key, without putting a whole key in one task.

``neighbours`` adds the next row's and the previous row's values within a key
in a given order, like ``lead`` and ``lag`` over ``Window.partitionBy(key)``,
but the window runs per (key, bucket), where the bucket is a coarse prefix of
the order (for example the month of a timestamp).  Rows at a bucket's edges
take their neighbour from the nearest non-empty bucket of the same key,
found with a window over one summary row per (key, bucket).  A key holding a
large share of the rows is therefore spread over many tasks; only its
summary rows meet in one.

``as_of`` attaches to each event the version of its key in force at the
event's time (an as-of join) with the same bucketing, instead of a range
join that pairs every event of a key with every version of it.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window, functions as F


def neighbours(df: DataFrame, key: str, order: list[str], bucket: Column,
               next_cols: dict[str, str] | None = None,
               prev_cols: dict[str, str] | None = None) -> DataFrame:
    """Add ``next_cols`` (output name -> column of the next row) and ``prev_cols``
    (output name -> column of the previous row) within ``key`` ordered by ``order``.

    ``bucket`` must be non-decreasing in ``order`` (a prefix of it), e.g.
    ``date_trunc('month', time)`` when ``order`` starts with ``time``.
    """
    next_cols = next_cols or {}
    prev_cols = prev_cols or {}
    rows = df.withColumn("_b", bucket)
    w = Window.partitionBy(key, "_b").orderBy(*order)
    carried_next = sorted(set(next_cols.values()))
    carried_prev = sorted(set(prev_cols.values()))
    for out, src in next_cols.items():
        rows = rows.withColumn(f"_n_{out}", F.lead(src).over(w))
    for out, src in prev_cols.items():
        rows = rows.withColumn(f"_p_{out}", F.lag(src).over(w))
    rows = (rows.withColumn("_is_last", F.lead(F.lit(1)).over(w).isNull())
                .withColumn("_is_first", F.lag(F.lit(1)).over(w).isNull()))
    # One summary row per (key, bucket): its first and last rows' values.
    order_struct = F.struct(*[F.col(c) for c in order])
    summary = rows.groupBy(key, "_b").agg(
        F.min_by(F.struct(*[F.col(c) for c in carried_next] or [F.lit(None)]), order_struct).alias("_first"),
        F.max_by(F.struct(*[F.col(c) for c in carried_prev] or [F.lit(None)]), order_struct).alias("_last"))
    wb = Window.partitionBy(key).orderBy("_b")
    edges = summary.select(key, "_b",
                           F.lead("_first").over(wb).alias("_next_first"),
                           F.lag("_last").over(wb).alias("_prev_last"))
    joined = rows.join(edges, [key, "_b"], "left")
    for out, src in next_cols.items():
        joined = joined.withColumn(out, F.when(F.col("_is_last"), F.col(f"_next_first.{src}"))
                                         .otherwise(F.col(f"_n_{out}")))
    for out, src in prev_cols.items():
        joined = joined.withColumn(out, F.when(F.col("_is_first"), F.col(f"_prev_last.{src}"))
                                         .otherwise(F.col(f"_p_{out}")))
    helpers = ["_b", "_is_last", "_is_first", "_next_first", "_prev_last"] + \
        [f"_n_{o}" for o in next_cols] + [f"_p_{o}" for o in prev_cols]
    return joined.drop(*helpers)


def total_before(df: DataFrame, key: str, order: list[str], bucket: Column, value: str, out: str) -> DataFrame:
    """Add ``out``: the sum of ``value`` over the rows of the same key that come earlier in ``order`` (0 if none).

    Keys must not be null; ``bucket`` is a prefix of the order, as for ``neighbours``.
    """
    rows = df.withColumn("_b", bucket)
    earlier = lambda w: w.rowsBetween(Window.unboundedPreceding, -1)
    before = F.sum("_sum").over(earlier(Window.partitionBy(key).orderBy("_b")))
    offsets = (rows.groupBy(key, "_b").agg(F.sum(value).alias("_sum"))
               .select(key, "_b", F.coalesce(before, F.lit(0)).alias("_before")))
    own = F.sum(value).over(earlier(Window.partitionBy(key, "_b").orderBy(*order)))
    return (rows.withColumn(out, F.coalesce(own, F.lit(0))).join(offsets, [key, "_b"])
                .withColumn(out, F.col(out) + F.col("_before")).drop("_b", "_before"))


def as_of(events: DataFrame, versions: DataFrame, key: str, event_time: str, version_time: str,
          version_order: list[str], carried: list[str], bucket: Callable[[Column], Column]) -> DataFrame:
    """Each event row with the ``carried`` columns of its key's version in force at its time.

    The version in force at time ``t`` is the one with the greatest
    ``(version_time, *version_order)`` (ascending, NULLs first) among the
    key's versions whose ``version_time`` is at or before ``t``; NULL columns
    when there is none.  Events and versions are unioned and ordered within
    (key, bucket), where ``bucket`` maps a time column to a coarse prefix of
    it (for example its hour), and the last version seen carries forward.
    An event whose bucket holds no earlier version takes the last version of
    the nearest earlier bucket, found with a window over one summary row per
    (key, bucket).  The work is linear - no event is paired with more than
    one version - and a key with many events and many versions is spread
    over its buckets instead of meeting in one task.
    """
    order_cols = [f"_o{i}" for i in range(len(version_order))]
    ev_rows = events.select(
        F.col(key).alias("_k"), F.col(event_time).alias("_t"), F.lit(1).alias("_kind"),
        F.struct(*[F.col(c) for c in events.columns]).alias("_e"))
    ver_rows = versions.select(
        F.col(key).alias("_k"), F.col(version_time).alias("_t"), F.lit(0).alias("_kind"),
        *[F.col(c).alias(o) for c, o in zip(version_order, order_cols)],
        F.struct(*[F.col(c) for c in carried]).alias("_v"))
    rows = ev_rows.unionByName(ver_rows, allowMissingColumns=True).withColumn("_b", bucket(F.col("_t")))
    # Versions sort before events at the same time, so a version takes effect at its own time.
    w = (Window.partitionBy("_k", "_b").orderBy("_t", "_kind", *order_cols)
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    rows = rows.withColumn("_in_bucket", F.last("_v", ignorenulls=True).over(w))
    is_version = F.col("_kind") == 0
    summary = rows.groupBy("_k", "_b").agg(
        F.max_by(F.when(is_version, F.col("_v")),
                 F.when(is_version, F.struct("_t", *order_cols))).alias("_last"))
    wb = Window.partitionBy("_k").orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    edges = summary.select("_k", "_b", F.last("_last", ignorenulls=True).over(wb).alias("_before"))
    found = (rows.where(F.col("_kind") == 1)
             .join(edges, ["_k", "_b"], "left")
             .select("_e", F.coalesce("_in_bucket", "_before").alias("_v")))
    return found.select("_e.*", *[F.col(f"_v.{c}").alias(c) for c in carried])

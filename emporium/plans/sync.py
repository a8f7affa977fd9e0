"""Bringing raw tables in line with a source whose rows were added, edited, back-dated or deleted.

Loads by cutoff see only later rows.  Here the source and the raw table are summed
up by day first: the number of rows and two sums of row hashes.  Only days whose
digests differ are read, compared and replaced.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from emporium.plans.loads import side_by_side
from emporium.session import new_run_dir
from emporium.sources.lake import day_column, finish_replacement, replace_days, write_table
from emporium.sources.tables import ShopTables
from emporium.specs import SOURCE_TABLES, TableSpec

CHANGES = "table_name string, row_key bigint, op string"


def day_digests(df: DataFrame, column: str) -> DataFrame:
    """Per day of ``column``: a digest that doesn't depend on the order of rows."""
    # Hashes skip NULLs, so which values are NULL is hashed too.
    values = [*df.columns, *[F.isnull(c) for c in df.columns]]
    hashes = [F.xxhash64(F.lit(seed), *values).alias(f"_h{seed}") for seed in (1, 2)]
    # The halves of a hash are summed apart, so that 64-bit sums hold two billion rows a day.
    sums = [F.sum(half) for h in ("_h1", "_h2") for half in (F.shiftright(h, 32), F.col(h).bitwiseAND(F.lit(0xFFFFFFFF)))]
    return (df.select(F.to_date(column).alias("day"), *hashes).groupBy("day")
              .agg(F.struct(F.count(F.lit(1)), *sums).alias("digest")))


def on_days(column: str, days: list) -> Column:
    """Whether a time falls on one of the days, which may include None for no time."""
    known = [d for d in days if d is not None]
    return F.to_date(column).isin(known) | (F.col(column).isNull() if len(known) < len(days) else F.lit(False))


def split_by_days(stored: DataFrame, column: str, days: list) -> tuple[DataFrame, DataFrame]:
    """The rows of a raw table on the given days, and those on other known days.

    In a table with day partitions, each of the two opens only the files of its own days.
    """
    part = day_column(column)
    inside = on_days(part if part in stored.columns else column, days)
    return stored.where(inside), stored.where(~inside)


def changed_keys(source: DataFrame, raw: DataFrame, key: str) -> DataFrame:
    """Keys whose sets of rows differ, with whether each side has any row of theirs and the source's ``rows``."""
    sides = source.withColumn("_new", F.lit(True)).unionByName(raw.withColumn("_new", F.lit(False)))
    rows = sides.groupBy(*source.columns).agg(F.bool_or("_new").alias("new"), F.bool_or(~F.col("_new")).alias("old"))
    return (rows.groupBy(F.col(key).cast("bigint").alias("row_key"))
            .agg(F.bool_or("new").alias("new"), F.bool_or("old").alias("old"), F.bool_or(F.col("new") != F.col("old")).alias("differs"),
                 F.collect_list(F.when(F.col("new"), F.struct(*source.columns))).alias("rows"))
            .where("differs").drop("differs"))


def sync_table(spark: SparkSession, source: DataFrame, raw_path: str, spec: TableSpec, feed_path: str) -> DataFrame:
    """Make a raw table equal to the source and return the changed keys with ``op`` insert, update or delete.

    The changes are added to the feed with the key's new rows on the days that differ, before they are applied.  A run that
    stopped in between is repeated by the next, which may list the same changes again.  Days
    without changes keep their files.
    """
    finish_replacement(spark, raw_path)
    column, run = spec.cutoff_column, new_run_dir(spark, f"sync-{spec.name}")
    source, stored = source.select(*spec.columns), spark.read.parquet(raw_path)
    before, after = day_digests(stored.select(*spec.columns), column), day_digests(source, column).withColumnRenamed("digest", "new")
    differs = before.join(after, before["day"].eqNullSafe(after["day"]), "full").where(~F.col("digest").eqNullSafe(F.col("new")))
    days = [r[0] for r in differs.select(F.coalesce(before["day"], after["day"])).collect()]
    if not days:
        return spark.createDataFrame([], CHANGES)

    # One reading of the source decides both what is reported and what is applied.
    write_table(source.where(on_days(column, days)), f"{run}/rows")
    rows = spark.read.parquet(f"{run}/rows")
    old_rows, same_rows = split_by_days(stored, column, days)
    keys = changed_keys(rows, old_rows.select(*spec.columns), spec.key)
    # A key found on one side only may have rows on days that are equal on both.
    elsewhere = same_rows.select(F.col(spec.key).cast("bigint").alias("_held")).distinct()
    op = F.when(F.col("_held").isNotNull() | (F.col("new") & F.col("old")), "update").when(F.col("new"), "insert").otherwise("delete")
    changes = keys.join(elsewhere, F.col("row_key") == F.col("_held"), "left").select(
        F.lit(spec.name).alias("table_name"), "row_key", op.alias("op"), "rows")
    write_table(changes, f"{run}/changes")
    found = spark.read.parquet(f"{run}/changes")
    write_table(found.withColumn("found_at", F.current_timestamp()), feed_path, "append")
    replace_days(spark, raw_path, column, spark.createDataFrame([(d,) for d in days], "day date"), lambda _: rows)
    return found.select("table_name", "row_key", "op")


def sync_source_changes(spark: SparkSession, source: ShopTables, raw_root: str, feed_root: str) -> DataFrame:
    """Bring all raw tables in line with the source, up to four side by side and the largest first, and list the changes."""
    return reduce(DataFrame.unionByName, side_by_side(
        lambda spec: sync_table(spark, source.table(spec.name), f"{raw_root}/{spec.name}", spec, f"{feed_root}/{spec.name}"),
        reversed(SOURCE_TABLES)))

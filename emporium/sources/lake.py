"""Lake tables: Parquet datasets under a lake root, one folder per layer.

Writes are plain DataFrame writes.  Day-partitioned tables get a derived
``<column>_day`` partition column; a ``rebalance`` hint on it lets adaptive
execution split oversized days and merge tiny ones, so each day lands in a
few well-sized files instead of one file per task.

Parquet tables cannot be overwritten while they are read, so rewrites of a
table by a function of itself (delete, update, upsert) go through a staging
copy first.  ``replace_days`` rewrites only the days that change and completes a
replacement that was stopped.
"""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, functions as F

from emporium.session import lake_root, new_run_dir

MODES = ("append", "overwrite")

# Small writes of one table that run side by side.
PARALLEL_WRITES = 8


def lake_path(spark: SparkSession, layer: str, table: str) -> str:
    return f"{lake_root(spark)}/{layer}/{table}"


def day_column(column: str) -> str:
    return f"{column}_day"


def with_day_partition(df: DataFrame, column: str) -> DataFrame:
    return df.withColumn(day_column(column), F.to_date(F.col(column)))


def write_table(df: DataFrame, path: str, mode: str = "overwrite",
                day_partition_of: str | None = None, partition_by: str | None = None) -> None:
    """Write ``df`` to ``path`` as Parquet, optionally partitioned by the day of a column.

    ``mode`` must be ``append`` or ``overwrite``; anything else is rejected
    rather than silently appending.
    """
    if mode not in MODES:
        raise ValueError(f"unknown write mode {mode!r}; use one of {MODES}")
    writer_df = df
    part = partition_by
    if day_partition_of:
        writer_df = with_day_partition(df, day_partition_of)
        part = day_column(day_partition_of)
    if part:
        writer_df = writer_df.hint("rebalance", part)
    writer = writer_df.write.mode(mode)
    if part:
        writer = writer.partitionBy(part)
    writer.parquet(path)


def read_written(spark: SparkSession, path: str, columns: list[str]) -> DataFrame:
    """Read a lake table back with the given columns (partition helpers dropped)."""
    return spark.read.parquet(path).select(*columns)


def replace_and_read(df: DataFrame, path: str, day_partition_of: str | None = None,
                     partition_by: str | None = None) -> DataFrame:
    """Replace a lake table with ``df`` and return the stored table."""
    write_table(df, path, "overwrite", day_partition_of, partition_by)
    return read_written(df.sparkSession, path, df.columns)


def rewrite_table(spark: SparkSession, path: str, new_contents: DataFrame,
                  day_partition_of: str | None = None) -> DataFrame:
    """Replace a table by a function of itself, through a staging copy.

    The staging copy is written first; the target is overwritten only after the
    staging write succeeded.  A full overwrite also removes day partitions the
    new contents no longer have.
    """
    staging = new_run_dir(spark, "staging")
    new_contents.write.mode("overwrite").parquet(staging)
    staged = spark.read.parquet(staging)
    write_table(staged, path, "overwrite", day_partition_of)
    return read_written(spark, path, new_contents.columns)


def replace_days(spark: SparkSession, path: str, column: str, days: DataFrame,
                 change: Callable[[DataFrame], DataFrame], keep_files: bool = True) -> None:
    """Replace some day partitions of a table and leave the files of all other days as they are.

    ``days`` holds dates in its only column.  ``change`` turns the stored rows of these
    days into what the days shall hold; a row must not leave for another day.  A day left
    without rows stays as an empty partition.  The new rows are kept beside the table
    until they are in place, so the next call completes a replacement that was
    stopped.  One job at a time may change a table.  A table without day partitions is rewritten.

    Many small partitions are slow to replace one by one: without ``keep_files`` the table is written anew if
    more than half of its days change.
    """
    finish_replacement(spark, path)
    part, stored = day_column(column), spark.read.parquet(path)
    rows = stored.select(*[c for c in stored.columns if c != part])
    if part not in stored.columns:
        rewrite_table(spark, path, change(rows))
        return
    wanted = {r[0] for r in days.distinct().collect()}
    if not wanted:
        return
    whole = not keep_files and 2 * len(wanted) > stored.select(part).distinct().count()
    inside = F.col(part).isin(sorted(wanted - {None})) | (F.col(part).isNull() if None in wanted else F.lit(False))
    inside = F.coalesce(inside, F.lit(False))
    new = with_day_partition(change(stored.where(inside).select(*rows.columns)), column).withColumn("_others", F.lit(False))
    if whole:
        others = with_day_partition(stored.where(~inside).select(*rows.columns), column)
        new = new.unionByName(others.withColumn("_others", F.lit(True)))
    new.write.mode("overwrite").parquet(f"{path}__changes/rows")
    filled = {r[0] for r in spark.read.parquet(f"{path}__changes/rows").where("NOT _others").select(part).distinct().collect()}
    if filled - wanted:
        raise ValueError(f"rows of {path} would move to days that are not replaced: {sorted(map(str, filled - wanted))[:5]}")
    _log_replacement(spark, path, part, [] if whole else sorted(map(str, wanted - filled)), whole, False)
    finish_replacement(spark, path)


def _log_replacement(spark: SparkSession, path: str, part: str, emptied: list[str], whole: bool, done: bool) -> None:
    row = spark.createDataFrame([(part, emptied, whole, done)], "part string, emptied array<string>, whole boolean, done boolean")
    row.withColumn("at", F.current_timestamp()).write.mode("append").parquet(f"{path}__changes/log")


def finish_replacement(spark: SparkSession, path: str) -> None:
    """Put the rows of the latest replacement in place, unless that is done."""
    if not table_exists(spark, f"{path}__changes/log"):
        return
    last = spark.read.parquet(f"{path}__changes/log").agg(F.max(F.struct("at", "done", "part", "emptied", "whole"))).first()[0]
    if last.done:
        return
    rows = spark.read.parquet(f"{path}__changes/rows").drop("_others")
    (rows.hint("rebalance", last.part).write.mode("overwrite")
         .option("partitionOverwriteMode", "static" if last.whole else "dynamic").partitionBy(last.part).parquet(path))
    none = spark.createDataFrame([], rows.drop(last.part).schema)

    def clear(day: str) -> None:
        name = "__HIVE_DEFAULT_PARTITION__" if day == "None" else day
        none.write.mode("overwrite").parquet(f"{path}/{last.part}={name}")

    with ThreadPoolExecutor(PARALLEL_WRITES) as pool:
        list(pool.map(clear, last.emptied))
    _log_replacement(spark, path, last.part, [], last.whole, True)


def table_exists(spark: SparkSession, path: str) -> bool:
    """Whether a table is stored under ``path``.

    Only a missing or empty folder counts as absent.  Any other failure to read
    it rises, since taking it for an absent table would load or drop rows twice.
    """
    try:
        spark.read.parquet(path)
        return True
    except AnalysisException as error:
        if error.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            return False
        raise

"""Data-quality rules as table checks.

Each check returns the violating rows' identities with the rule they break;
one check covers all the rules of its kind for a table in a single pass.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F


def row_id(df: DataFrame) -> F.Column:
    """A row's identity: its first column as text."""
    return F.col(df.columns[0]).cast("string")


def missing_values(df: DataFrame, table: str, required: list[str]) -> DataFrame:
    """``table_name, row_id, column_name`` for every required column that is NULL."""
    if not required:
        return df.sparkSession.createDataFrame([], "table_name string, row_id string, column_name string")
    flagged = F.array_compact(F.array(*[F.when(F.col(c).isNull(), F.lit(c)) for c in required]))
    return (df.select(row_id(df).alias("row_id"), F.explode(flagged).alias("column_name"))
              .select(F.lit(table).alias("table_name"), "row_id", "column_name")
              .distinct())


def repeated_values(df: DataFrame, table: str, column: str) -> DataFrame:
    """``table_name, column_name, value, rows`` for values held by two or more distinct rows.

    Both steps combine map-side: the whole-row distinct collapses copies in
    each task before its shuffle (hashed on every column), and the count per
    value is a partial aggregate, so a value held by a large share of the
    rows never lands in one task as raw rows.
    """
    distinct_rows = df.where(F.col(column).isNotNull()).distinct()
    return (distinct_rows.groupBy(column).agg(F.count(F.lit(1)).alias("rows"))
            .where(F.col("rows") >= 2)
            .select(F.lit(table).alias("table_name"), F.lit(column).alias("column_name"),
                    F.col(column).cast("string").alias("value"), "rows"))


def orphan_references(child: DataFrame, table: str, column: str, parent: DataFrame,
                      parent_column: str) -> DataFrame:
    """``relationship, row_id, missing_value`` for non-NULL references with no parent row."""
    keys = parent.select(F.col(parent_column).alias("_parent_key")).distinct()
    refs = child.where(F.col(column).isNotNull()).select(
        row_id(child).alias("row_id"), F.col(column).cast("bigint").alias("missing_value"))
    return (refs.join(keys, refs["missing_value"] == keys["_parent_key"], "left_anti")
                .select(F.lit(f"{table}.{column}").alias("relationship"), "row_id", "missing_value")
                .distinct())


def overlong_values(df: DataFrame, table: str, widths: dict[str, int]) -> DataFrame:
    """``table_name, row_id, column_name, length`` for strings longer than their width
    (trailing spaces removed); the greatest length per row id and column."""
    if not widths:
        return df.sparkSession.createDataFrame(
            [], "table_name string, row_id string, column_name string, length int")
    found = F.array_compact(F.array(*[
        F.when(F.length(F.rtrim(F.col(c))) > n,
               F.struct(F.lit(c).alias("column_name"), F.length(F.rtrim(F.col(c))).alias("length")))
        for c, n in widths.items()]))
    return (df.select(row_id(df).alias("row_id"), F.explode(found).alias("f"))
              .groupBy("row_id", "f.column_name").agg(F.max("f.length").alias("length"))
              .select(F.lit(table).alias("table_name"), "row_id", "column_name",
                      F.col("length").cast("int").alias("length")))

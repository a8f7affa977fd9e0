"""Quality checks of the seven shop tables against the source and lake rules."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, functions as F

from emporium.operators.quality import (missing_values, orphan_references, overlong_values,
                                        repeated_values)
from emporium.sources.lake import lake_path, replace_and_read, write_table
from emporium.sources.tables import ShopTables
from emporium.specs import SOURCE_TABLES


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def check_not_null(tables: ShopTables) -> DataFrame:
    return _union([missing_values(tables.table(s.name), s.name, list(s.required))
                   for s in SOURCE_TABLES])


def check_unique(tables: ShopTables) -> DataFrame:
    return _union([repeated_values(tables.table(s.name), s.name, c)
                   for s in SOURCE_TABLES for c in s.unique])


def check_foreign_keys(tables: ShopTables) -> DataFrame:
    return _union([orphan_references(tables.table(s.name), s.name, fk.column,
                                     tables.table(fk.parent), fk.parent_column)
                   for s in SOURCE_TABLES for fk in s.foreign_keys])


def check_domains(tables: ShopTables) -> DataFrame:
    return _union([overlong_values(tables.table(s.name), s.name, s.widths)
                   for s in SOURCE_TABLES if s.widths])


def violations(tables: ShopTables) -> DataFrame:
    """Every finding of the four checks as ``table_name, rule, row_id, detail``."""
    nn = check_not_null(tables).select("table_name", F.lit("not_null").alias("rule"), "row_id",
                                       F.col("column_name").alias("detail"))
    un = check_unique(tables).select("table_name", F.lit("unique").alias("rule"),
                                     F.lit(None).cast("string").alias("row_id"),
                                     F.concat_ws("=", "column_name", "value").alias("detail"))
    fk = check_foreign_keys(tables).select(
        F.split("relationship", r"\.").getItem(0).alias("table_name"),
        F.lit("foreign_key").alias("rule"), "row_id",
        F.concat_ws("=", "relationship", F.col("missing_value").cast("string")).alias("detail"))
    wd = check_domains(tables).select("table_name", F.lit("width").alias("rule"), "row_id",
                                      F.concat_ws("=", "column_name", F.col("length").cast("string")).alias("detail"))
    return nn.unionByName(un).unionByName(fk).unionByName(wd)


def quality_report(findings: DataFrame) -> DataFrame:
    return findings.groupBy("table_name", "rule").agg(F.count(F.lit(1)).alias("findings"))


# ---------------------------------------------------------------------------
# DuckDB statements


def _not_null_sql() -> str:
    parts = []
    for s in SOURCE_TABLES:
        for c in s.required:
            parts.append(f"SELECT '{s.name}' AS table_name, CAST({s.columns[0]} AS VARCHAR) AS row_id, "
                         f"'{c}' AS column_name FROM {s.name} WHERE {c} IS NULL")
    return "SELECT DISTINCT * FROM (\n" + "\nUNION ALL\n".join(parts) + "\n)"


def _unique_sql() -> str:
    parts = []
    for s in SOURCE_TABLES:
        for c in s.unique:
            parts.append(f"SELECT '{s.name}' AS table_name, '{c}' AS column_name, CAST({c} AS VARCHAR) AS value, "
                         f"count(*) AS rows FROM (SELECT DISTINCT * FROM {s.name}) WHERE {c} IS NOT NULL "
                         f"GROUP BY {c} HAVING count(*) >= 2")
    return "\nUNION ALL\n".join(parts)


def _fk_sql() -> str:
    parts = []
    for s in SOURCE_TABLES:
        for fk in s.foreign_keys:
            parts.append(f"SELECT DISTINCT '{s.name}.{fk.column}' AS relationship, CAST({s.columns[0]} AS VARCHAR) AS row_id, "
                         f"CAST({fk.column} AS BIGINT) AS missing_value FROM {s.name} "
                         f"WHERE {fk.column} IS NOT NULL AND {fk.column} NOT IN "
                         f"(SELECT {fk.parent_column} FROM {fk.parent} WHERE {fk.parent_column} IS NOT NULL)")
    return "\nUNION ALL\n".join(parts)


def _domains_sql() -> str:
    parts = []
    for s in SOURCE_TABLES:
        for c, n in s.widths.items():
            parts.append(f"SELECT '{s.name}' AS table_name, CAST({s.columns[0]} AS VARCHAR) AS row_id, "
                         f"'{c}' AS column_name, length(rtrim({c})) AS length FROM {s.name} "
                         f"WHERE length(rtrim({c})) > {n}")
    return ("SELECT table_name, row_id, column_name, CAST(max(length) AS INTEGER) AS length FROM (\n"
            + "\nUNION ALL\n".join(parts) + "\n) GROUP BY 1, 2, 3")


CHECK_NOT_NULL_SQL = _not_null_sql()
CHECK_UNIQUE_SQL = _unique_sql()
CHECK_FOREIGN_KEYS_SQL = _fk_sql()
CHECK_DOMAINS_SQL = _domains_sql()
QUALITY_REPORT_SQL = f"""
SELECT table_name, rule, count(*) AS findings FROM (
  SELECT table_name, 'not_null' AS rule FROM ({CHECK_NOT_NULL_SQL})
  UNION ALL SELECT table_name, 'unique' FROM ({CHECK_UNIQUE_SQL})
  UNION ALL SELECT split_part(relationship, '.', 1), 'foreign_key' FROM ({CHECK_FOREIGN_KEYS_SQL})
  UNION ALL SELECT table_name, 'width' FROM ({CHECK_DOMAINS_SQL})
) GROUP BY 1, 2
"""


# ---------------------------------------------------------------------------
# Jobs over a source folder


def check_not_null_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return check_not_null(ShopTables(spark, source_dir))


def check_unique_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return check_unique(ShopTables(spark, source_dir))


def check_foreign_keys_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return check_foreign_keys(ShopTables(spark, source_dir))


def check_domains_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return check_domains(ShopTables(spark, source_dir))


def quality_report_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write every violating row with its rule to the quarantine, then the per-table report."""
    findings_path = lake_path(spark, "quality", "violations")
    write_table(violations(ShopTables(spark, source_dir)), findings_path, "overwrite")
    findings = spark.read.parquet(findings_path)
    return replace_and_read(quality_report(findings), lake_path(spark, "quality", "report"))

"""Reading the shop's raw tables.

Every raw table is a Parquet dataset named ``<root>/<table>.parquet``.  Reads
keep Spark's column pruning and predicate pushdown: callers select and filter
and Catalyst pushes both into the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from emporium.session import apply_job_conf
from emporium.specs import BY_NAME


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one raw table, columns in declared order when the table has a spec."""
    df = spark.read.parquet(table_path(root, name))
    spec = BY_NAME.get(name)
    if spec is not None:
        df = df.select(*spec.columns)
    return df


class ShopTables:
    """Lazy access to the raw tables under one folder: ``ShopTables(spark, root).shop_orders``.

    Creating it pins the session settings every job relies on (UTC time zone,
    adaptive execution), since days and months are UTC days and months.
    """

    def __init__(self, spark: SparkSession, root: str):
        apply_job_conf(spark)
        self.spark = spark
        self.root = root

    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.root, name)

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        return self.table(name)

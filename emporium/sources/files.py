"""File sources: headed, quoted CSV read by position, and lookups kept as one JSON array."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql import types as T

# A value that never occurs in the files: unquoted empty fields map to it
# and from it to NULL, while a quoted empty field stays an empty string.
_NO_NULL_TOKEN = "\u0000"

CSV_TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"


def read_csv_by_position(spark: SparkSession, path: str, schema: T.StructType,
                         timestamp_format: str = CSV_TIMESTAMP_FORMAT,
                         multi_line: bool = False) -> DataFrame:
    """Read headed, comma-separated, double-quoted CSV (quotes doubled inside values).

    Columns are taken by position with ``schema``; header names are ignored
    (they may differ in case).  A UTF-8 byte-order mark before the header is
    accepted.  An unquoted empty field is NULL and a quoted empty field is an
    empty string.  White space is kept.  A malformed line fails the load.
    ``multi_line`` allows quoted line breaks at the cost of one task per file.
    """
    return (spark.read.schema(schema)
            .option("header", True)
            .option("enforceSchema", True)
            .option("sep", ",")
            .option("quote", '"')
            .option("escape", '"')
            .option("nullValue", _NO_NULL_TOKEN)
            .option("emptyValue", "")
            .option("ignoreLeadingWhiteSpace", False)
            .option("ignoreTrailingWhiteSpace", False)
            .option("timestampFormat", timestamp_format)
            .option("multiLine", multi_line)
            .option("mode", "FAILFAST")
            .csv(path))


def read_json_lookup(spark: SparkSession, path: str, schema: T.StructType, key: str) -> DataFrame:
    """A lookup kept as one JSON array of objects: the first entry for each ``key``, with its ``position`` from 1.

    An entry counts whole: a later one never fills in for its null or empty fields.  Null stays NULL and an empty string
    stays empty.  Keys are compared exactly.  A file that is not such an array fails the read.  One task
    parses the array, so this is for lookups, not for data that grows.
    """
    entries = spark.read.text(path, wholetext=True).select(
        F.posexplode(F.from_json("value", T.ArrayType(schema), {"mode": "FAILFAST"})).alias("place", "entry"))
    first = entries.groupBy(F.col(f"entry.{key}").alias("_key")).agg(F.min_by("entry", "place").alias("entry"), F.min("place").alias("place"))
    return first.select("entry.*", (F.col("place") + 1).alias("position"))

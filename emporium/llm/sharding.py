"""Mixing a corpus into shards that each hold every source in its overall share.

Rows are shuffled by a seeded hash within their source and ranked.  Sorting all
rows by rank divided by the source's size interleaves the sources in
proportion; cutting that order into equal runs gives the shards.

No task ranks a whole source or the whole table: both orders are cut into
buckets, about as many as the square root of the rows, and a bucket's ranks
start where the buckets before it end.
"""

from __future__ import annotations

from math import isqrt

from pyspark.sql import DataFrame, SparkSession, Window, functions as F

SHARDS = 24


def _with_rank(rows: DataFrame, group: list[str], bucket: str, order: list[str], rank: str, total: str) -> DataFrame:
    """Add each row's rank (from 0) in its group by bucket, then ``order``, and the group's size."""
    counts = rows.groupBy(*group, bucket).agg(F.count(F.lit(1)).alias("_n"))
    whole = Window.partitionBy(*group) if group else Window.partitionBy(F.lit(0))
    offsets = counts.select(
        *group, bucket, F.sum("_n").over(whole).alias(total),
        (F.sum("_n").over(whole.orderBy(bucket)) - F.col("_n")).alias("_before"))
    own = Window.partitionBy(*group, bucket).orderBy(*order)
    return (rows.join(offsets, [*group, bucket])
                .withColumn(rank, F.col("_before") + F.row_number().over(own) - 1).drop("_before"))


def interleave_sources(rows: DataFrame, source: str = "source", shards: int = SHARDS, seed: int = 1) -> DataFrame:
    """Add ``shard`` (0 to ``shards`` - 1) and ``slot`` (from 0, without gaps) to the rows.

    Shards differ by one row at most, and a source's share of a shard differs
    from its share of the corpus by about one row.  Null and empty sources count
    as one source.  Equal rows are interchangeable.  An empty table stays empty.
    Columns already called ``shard`` or ``slot`` are replaced.
    """
    buckets = max(1, isqrt(rows.count()))
    columns = [c for c in rows.columns if c.lower() not in ("shard", "slot")]
    shuffled = rows.select(
        F.struct(*columns).alias("_row"), F.coalesce(F.col(source).cast("string"), F.lit("")).alias("_source"),
        F.xxhash64(F.lit(seed), *[c for c in columns if "map" not in dict(rows.dtypes)[c]]).alias("_order"))
    ranked = _with_rank(shuffled.withColumn("_bucket", F.expr(f"pmod(_order, {buckets})")),
                        ["_source"], "_bucket", ["_order"], "_rank", "_size").drop("_bucket")
    # The fractional rank (rank + 1/2) / size, and the bucket it falls into, in whole numbers.
    placed = ranked.withColumns({"_part": F.expr("(_rank + 0.5D) / _size"),
                                 "_bucket": F.expr(f"((2 * _rank + 1) * {buckets}) div (2 * _size)")})
    mixed = _with_rank(placed.drop("_size"), [], "_bucket", ["_part", "_order", "_source"], "_place", "_all")
    shard = F.expr(f"(_place * {shards}) div _all")
    return mixed.select("_row.*", shard.cast("int").alias("shard"),
                        F.expr(f"_place - (((_place * {shards}) div _all) * _all + {shards - 1}) div {shards}").alias("slot"))


def shard_documents_job(spark: SparkSession, root: str) -> DataFrame:
    """Put every document into one of 24 shards of equal row counts and equal mixture."""
    text = F.coalesce(F.col("text"), F.lit(""))
    documents = spark.read.parquet(f"{root}/documents.parquet").select(
        "doc_id", "source", (F.octet_length(text) + 8).cast("long").alias("size"), F.crc32(text).alias("text_crc32"))
    return interleave_sources(documents).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"), "source")

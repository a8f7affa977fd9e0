"""Preparing a corpus for training: from raw documents to token ids in five stages.

Each stage takes the session, the documents that the stage before kept, and the
folder of the tables, and returns documents.  ``run`` writes every stage's
result as Parquet under ``spark.checkpoint.dir`` and reads it again for the
next, so a lost executor repeats one stage at most.

Null texts read as empty and are near duplicates of nothing but each other; other columns may hold
anything and pass through unchanged.  An empty table stays empty.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from emporium.llm import byte_pairs, decontamination, line_dedup, near_duplicates, toxicity
from emporium.session import new_run_dir


def drop_toxic(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents that score 0.5 or more; the model learns from labelled documents among these.

    Labels that don't show both classes reject nothing.
    """
    model = toxicity.train_from_labels(docs, spark.read.parquet(f"{root}/labels.parquet"))
    kept = toxicity.score_texts(docs.select(F.struct("*").alias("row"), F.col("text").alias("_text")), model, "_text", drop=("_text",))
    return kept.where("score < 0.5").select("row.*")


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop lines found in three documents or more, but for one of them. Every document stays; ``n_chars`` is renewed."""
    kept = line_dedup.drop_repeated_lines(docs.select(F.struct("*").alias("row"), "doc_id", "text"))
    renewed = {"text": F.col("text"), "n_chars": F.length("text")}
    return kept.select(*[renewed.get(f.name, F.col("row")[f.name]).cast(f.dataType).alias(f.name) for f in docs.schema.fields])


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return near_duplicates.drop_near_duplicates(docs)


def drop_benchmark_text(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents in which benchmark passages make up a twentieth of the words or more."""
    return decontamination.decontaminate(docs, spark.read.parquet(f"{root}/benchmark.parquet"))


def encode(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Add each document's token ids (``ids``) and their number (``n_tokens``), replacing columns of these names."""
    return byte_pairs.encode_texts(docs, byte_pairs.default_vocabulary()).withColumn("n_tokens", F.size("ids"))


STAGES = [
    ("toxicity", drop_toxic),
    ("line dedup", drop_repeated_lines),
    ("near duplicates", drop_near_duplicates),
    ("decontamination", drop_benchmark_text),
    ("encoding", encode),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply all stages to ``documents`` and return what the last one wrote."""
    path = new_run_dir(spark, "corpus")
    docs = spark.read.parquet(f"{root}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, root).write.parquet(f"{path}/{number}")
        docs = spark.read.parquet(f"{path}/{number}")
    return docs

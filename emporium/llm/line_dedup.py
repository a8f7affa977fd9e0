"""Dropping lines that repeat across documents.

One pass hashes the distinct lines of each document to 128 bits and counts the
documents that hold them.  Lines found often enough go into a sharded index:
a minimal perfect hash over the line hashes, with arrays of fingerprints,
document counts and the document that keeps the line.  A second pass probes
these arrays with the lines of many documents at a time, so that a task reads each
shard once for all of them; lines and documents are never joined.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession, functions as F, types as T

from emporium.llm.arrow_columns import add_columns_together, bound_batches, slices
from emporium.llm.perfect_hash import Index, build_index
from emporium.session import new_run_dir

MIN_CHARS = 20
MIN_DOCUMENTS = 3
NO_ID = -(1 << 63)


def line_digests(text: str, min_chars: int) -> tuple[list[bytes], list[bytes]]:
    """The lines of a text, and for each its 128-bit digest, or nothing if it is too short to count.

    Lines are compared without ASCII white space at their ends and with A-Z as a-z.
    """
    lines = text.encode().split(b"\n")
    digests = []
    for line in lines:
        key = line.strip().lower()
        counts = len(key) >= min_chars and (key.isascii() or len(key.decode()) >= min_chars)
        digests.append(xxhash.xxh3_128_digest(key) if counts else b"")
    return lines, digests


def _pairs(digests: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    both = np.frombuffer(b"".join(digests), np.uint64).reshape(-1, 2)
    return both[:, 0].copy(), both[:, 1].copy()


def repeated_lines(docs: DataFrame, key: str, text: str, min_chars: int, min_documents: int) -> DataFrame:
    """Hashes of the lines held by enough documents, how many hold them, and the largest key that does."""
    bound_batches(docs.sparkSession)

    def hashes(batches):
        for part in slices(batches, "text"):
            held = [set(line_digests(t or "", min_chars)[1]) - {b""} for t in part.column("text").to_pylist()]
            first, second = _pairs([d for digests in held for d in digests])
            keys = np.repeat(part.column("id").to_numpy(zero_copy_only=False), [len(d) for d in held])
            yield pa.RecordBatch.from_arrays([pa.array(x.view(np.int64)) for x in (first, second, keys)],
                                             names=["key", "check", "id"])

    ids = F.coalesce(F.col(key).cast("long"), F.lit(NO_ID)).alias("id")
    return (docs.select(ids, F.col(text).alias("text")).mapInArrow(hashes, "key long, check long, id long")
                .groupBy("key", "check").agg(F.count(F.lit(1)).alias("documents"), F.max("id").alias("keeper"))
                .where(F.col("documents") >= min_documents))


def drop_repeated_lines(docs: DataFrame, key: str = "doc_id", text: str = "text", min_chars: int = MIN_CHARS,
                        min_documents: int = MIN_DOCUMENTS) -> DataFrame:
    """Remove lines of ``min_chars`` or more that ``min_documents`` rows hold, but for the row with the largest key.

    Adds ``n_lines`` (before) and ``n_dropped``; columns of these names are
    replaced.  A null or empty text is one empty line.  Null keys rank lowest;
    rows that share the largest key all keep the line.  Rows are never removed,
    even when no line is left.
    """
    spark = docs.sparkSession
    path = new_run_dir(spark, "line-index")
    table = repeated_lines(docs, key, text, min_chars, min_documents)
    table.write.parquet(f"{path}/table")
    shards = build_index(spark.read.parquet(f"{path}/table"), f"{path}/shards", ["documents", "keeper"])
    index = Index(f"{path}/shards", shards)

    def probe(parts: list[pa.RecordBatch]) -> Iterator[dict[str, pa.Array]]:
        lengths, counted, pairs = [], [], []
        for part in parts:
            digests = [line_digests(t or "", min_chars)[1] for t in part.column(text).to_pylist()]
            lengths.append(np.array([len(d) for d in digests]))
            counted.append(np.array([bool(d) for own in digests for d in own]))
            pairs.append(_pairs([d for own in digests for d in own if d]))
        found = index.find(*map(np.concatenate, zip(*pairs)), {"keeper": np.int64})
        ends = np.cumsum([len(first) for first, _ in pairs])[:-1]
        for part, length, counts, known, keeper in zip(parts, lengths, counted, np.split(found["found"], ends),
                                                       np.split(found["keeper"], ends)):
            ids = np.array([NO_ID if i is None else int(i) for i in part.column(key).to_pylist()], np.int64)
            stays = np.ones(len(counts), bool)
            stays[counts] = ~known | (keeper == np.repeat(ids, length)[counts])
            stays = np.split(stays, np.cumsum(length)[:-1])
            kept = [t or "" if own.all() else "\n".join(compress(t.split("\n"), own.tolist()))
                    for t, own in zip(part.column(text).to_pylist(), stays)]
            yield {text: pa.array(kept, pa.string()), "n_lines": pa.array(length, pa.int64()),
                   "n_dropped": pa.array([int((~own).sum()) for own in stays], pa.int64())}

    return add_columns_together(docs, {text: T.StringType(), "n_lines": T.LongType(), "n_dropped": T.LongType()}, text, probe)


def dedupe_lines_job(spark: SparkSession, root: str) -> DataFrame:
    """Per document, how many of its lines repeat elsewhere, and a digest of the text that stays."""
    docs = spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text")
    return drop_repeated_lines(docs).select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))

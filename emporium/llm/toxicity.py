"""Scoring texts for toxicity with subword embeddings and a linear softmax.

A word is the bag of its character n-grams (in UTF-8, with marks at both ends)
and itself, each hashed to an embedding.  A text is the mean of its distinct words, a
word the mean of its parts, and a linear softmax tells the classes apart.
Embeddings and softmax are trained together, so a misspelling that was never
seen scores like the words whose n-grams it shares.

Everything after the softmax's input is linear.  A trained model is therefore
one number for each hashed part, and whole texts are scored with table lookups.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, functions as F, types as T

from emporium.llm.arrow_columns import add_columns, bound_batches, list_array, ragged, slices
from emporium.llm.words import ALPHANUMERIC, Words, mix, split_words

PARTS = 1 << 18
SIZES = (3, 4, 5)
DIMENSIONS = 4
# Each text is averaged with so many words of weight zero, so that one odd word does not decide a short text.
BLANKS = 40
STEPS = 800
BATCH = 64
RATE = 0.02
# What a weight is taken to have gathered before training; it holds back parts that few texts have.
FLOOR = 1e-5
# The softmax sees the mean enlarged, since one telling word is a small share of a text.
SCALE = 100
# The most clean and toxic labelled texts that the model learns from.
SAMPLE = (6000, 2500)
# Weighing a text takes about a hundred times its size in memory.
TRAINING_BYTES = 1 << 19
# Log odds of every text when labels don't tell the classes apart: a score of 0.25, which rejects nothing.
UNKNOWN = -math.log(3)


def subwords(words: Words, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The hashed parts of some words: the parts, the word each belongs to, and its weight in the word."""
    lengths = words.lengths[rows] + 2
    ends = np.cumsum(lengths)
    begins = ends - lengths
    marked = ragged(np.append(words.data, [0, 0]).astype(np.uint64), words.begins[rows] - 1, lengths)
    marked[begins], marked[ends - 1] = 60, 62
    word = np.repeat(np.arange(len(rows)), lengths)
    found, owners = [words.hashes[rows]], [np.arange(len(rows))]
    for size in SIZES:
        at = np.arange(max(0, len(marked) - size + 1))
        at = at[word[at] == word[at + size - 1]]
        h = np.full(len(at), size, np.uint64)
        for step in range(size):
            h = h * np.uint64(0x100000001B3) ^ marked[at + step]
        found.append(mix(h))
        owners.append(word[at])
    owner = np.concatenate(owners)
    weight = 1 / np.bincount(owner, minlength=len(rows))[owner]
    return (np.concatenate(found) % np.uint64(PARTS)).astype(np.int64), owner, weight


def distinct_words(words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """A place of every distinct word, and the pairs of distinct word and text, each once."""
    _, rows, which = np.unique(words.hashes, return_index=True, return_inverse=True)
    texts = len(words.first) - 1
    pairs = np.unique(which * texts + np.repeat(np.arange(texts), np.diff(words.first)))
    return rows, pairs // max(texts, 1), pairs % max(texts, 1)


def bags(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each text as weights of hashed parts: the parts and weights in a row, and the parts of each text."""
    words = split_words(texts, ALPHANUMERIC)
    rows, which, text = distinct_words(words)
    count = np.bincount(text, minlength=len(texts))
    parts, owner, weight = subwords(words, rows)
    sizes = np.bincount(owner, minlength=len(rows))
    order, begins = np.argsort(owner, kind="stable"), np.cumsum(sizes) - sizes
    at = order[ragged(np.arange(len(order)), begins[which], sizes[which])]
    text = np.repeat(text, sizes[which])
    pairs, place = np.unique(text * PARTS + parts[at], return_inverse=True)
    return (pairs % PARTS, np.bincount(place, weight[at] / (count[text] + BLANKS), len(pairs)),
            np.bincount(pairs // PARTS, minlength=len(texts)))


def fit(parts: list[np.ndarray], weights: list[np.ndarray], labels: np.ndarray) -> tuple[np.ndarray, float]:
    """Train embeddings and softmax together, with steps that shrink as a weight gathers slope.

    Returns each part's share of the log odds, and the constant.  Parts that no
    text has stay at zero, so unseen n-grams say nothing.
    """
    if len(set(labels.tolist())) < 2:
        return np.zeros(PARTS), UNKNOWN
    random = np.random.default_rng(1)
    embeddings, gathered = np.zeros((PARTS, DIMENSIONS), np.float32), np.full(PARTS, FLOOR, np.float32)
    softmax, constant = random.normal(0, 0.3, (DIMENSIONS, 2)), np.zeros(2)
    softmax_gathered, constant_gathered = np.full((DIMENSIONS, 2), 1e-6), np.full(2, 1e-6)
    batches: list[np.ndarray] = []
    while len(batches) < STEPS:
        batches += np.split(random.permutation(len(labels)), range(BATCH, len(labels), BATCH))
    for rows in batches[:STEPS]:
        if len(rows):
            own, sizes = np.concatenate([parts[r] for r in rows]), np.array([len(parts[r]) for r in rows])
            weight = np.concatenate([weights[r] for r in rows])[:, None] * np.float32(SCALE)
            mean = np.add.reduceat(embeddings[own] * weight, np.cumsum(sizes) - sizes, axis=0)
            scores = mean @ softmax + constant
            odds = np.exp(scores - scores.max(1, keepdims=True))
            error = (odds / odds.sum(1, keepdims=True) - np.eye(2)[labels[rows]]) / len(rows)
            slopes = np.repeat((error @ softmax.T).astype(np.float32), sizes, axis=0) * weight
            touched, at = np.unique(own, return_inverse=True)
            slope = np.stack([np.bincount(at, slopes[:, d], len(touched)) for d in range(DIMENSIONS)], 1)
            gathered[touched] += (slope ** 2).mean(1)
            embeddings[touched] -= RATE * slope / np.sqrt(gathered[touched])[:, None]
            for value, held, change in ((softmax, softmax_gathered, mean.T @ error), (constant, constant_gathered, error.sum(0))):
                held += change ** 2
                value -= 5 * RATE * change / np.sqrt(held)
    return SCALE * embeddings @ (softmax[:, 1] - softmax[:, 0]), float(constant[1] - constant[0])


def train(labelled: DataFrame) -> tuple[np.ndarray, float]:
    """Fit a model to ``text`` and ``label`` (0 or 1) in one task; the caller bounds the rows.

    Without texts of both classes every text scores 0.25.
    """
    bound_batches(labelled.sparkSession)

    def weigh(batches):
        for part in slices(batches, "text", TRAINING_BYTES):
            parts, weights, sizes = bags(part.column("text"))
            yield pa.RecordBatch.from_arrays([part.column("label"), list_array(parts, sizes, pa.int32()),
                                              list_array(weights.astype(np.float32), sizes, pa.float32())],
                                             names=["label", "parts", "weights"])

    def learn(batches):
        rows = pd.concat([*batches, pd.DataFrame({"label": [], "parts": [], "weights": []})])
        rows = rows[rows["parts"].map(len) > 0]
        shares, constant = fit(rows["parts"].tolist(), rows["weights"].tolist(), rows["label"].to_numpy(np.int64))
        yield pd.DataFrame({"shares": [shares], "constant": [constant]})

    found = (labelled.select("text", F.col("label").cast("int").alias("label"))
                     .mapInArrow(weigh, "label int, parts array<int>, weights array<float>")
                     .repartition(1).mapInPandas(learn, "shares array<double>, constant double").first())
    return (np.array(found["shares"]), found["constant"]) if found else (np.zeros(PARTS), UNKNOWN)


def score_texts(docs: DataFrame, model: tuple[np.ndarray, float], text: str = "text", score: str = "score",
                drop: tuple[str, ...] = ()) -> DataFrame:
    """Add the probability that each text is toxic; a column of the score's name is replaced.

    Texts without words, null ones included, get what the constant alone gives.
    """
    shares, constant = model[0].astype(np.float32), model[1]

    def rate(part: pa.RecordBatch) -> dict[str, pa.Array]:
        words = split_words(part.column(text), ALPHANUMERIC)
        rows, which, own = distinct_words(words)
        parts, owner, weight = subwords(words, rows)
        value = np.bincount(owner, weight * shares[parts], len(rows))
        mean = np.bincount(own, value[which], part.num_rows) / (np.bincount(own, minlength=part.num_rows) + BLANKS)
        return {score: pa.array(1 / (1 + np.exp(-np.clip(mean + constant, -500, 500))), pa.float64())}

    return add_columns(docs, {score: T.DoubleType()}, text, rate, drop)


def held_out(key: str = "doc_id") -> Column:
    """A fifth of the documents, chosen by key, that no model learns from."""
    return F.crc32(F.coalesce(F.col(key).cast("string"), F.lit(""))) % 5 == 0


def train_from_labels(docs: DataFrame, labels: DataFrame) -> tuple[np.ndarray, float]:
    """Fit a model to labelled documents, at most ``SAMPLE`` of each class, none of them held out."""
    usable = labels.where(~held_out() & F.col("toxic").isin(0, 1)).select("doc_id", F.col("toxic").alias("label"))
    sample = [usable.where(F.col("label") == label).orderBy(F.xxhash64("doc_id")).limit(most) for label, most in enumerate(SAMPLE)]
    return train(docs.select("doc_id", "text").join(F.broadcast(sample[0].unionByName(sample[1])), "doc_id"))


def toxicity_job(spark: SparkSession, root: str) -> DataFrame:
    """Score every document with a model learned from the labels of documents that are not held out."""
    docs = spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text")
    model = train_from_labels(docs, spark.read.parquet(f"{root}/labels.parquet"))
    return score_texts(docs, model, drop=("text",)).select(
        "doc_id", held_out().alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))

"""Scoring texts with a class-based bigram language model.

Words belong to a few classes.  A word's probability is that of its class after
the class of the word before, times its share of the class, mixed with its
smoothed share of all words so that no word is impossible.

Classes come from exchange clustering.  First the most frequent words, bounded
in number because each makes up a fixed share of the corpus, move between
classes one at a time.  Then passes over the whole corpus move every word to the
class that makes its own occurrences likeliest, given the classes that the pass
before left beside them, until the likelihood of the corpus stops growing.  All
counts cover the whole training corpus.  Classes stay in a sharded index that
tasks probe; only class tables reach Spark's driver.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F, types as T

from emporium.llm.arrow_columns import add_columns, bound_batches, slices
from emporium.llm.perfect_hash import Index, build_index
from emporium.llm.words import VISIBLE, split_words, sums
from emporium.session import new_run_dir

CLASSES = 16
# Words that make up at least this share of all tokens, at most 1000, give the other words their first context.
FREQUENT = 0.001
SWEEPS = 10
# How much of a word's probability comes from the classes.
WEIGHT = 0.9
END = np.uint64(1)
# Tokens that are numbered together, and distinct words whose contexts are added up together.
CHUNK_TOKENS = 1 << 20
PART_WORDS = 1 << 16
# Parquet checks its memory every 100 rows and is read up to 4096 rows at a time, but never beyond a row group. A chunk
# is one row of megabytes, so row groups are checked after every row and end after a few.
FEW_CHUNKS = {"parquet.block.size": 16 << 20, "parquet.page.size.row.check.min": 1, "parquet.page.size.row.check.max": 1}

# Finds the class, or another number, of each word hash.
LookUp = Callable[[np.ndarray], np.ndarray]


def tokens(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of each text's words and one end token, and where each text's begin."""
    words = split_words(texts, VISIBLE)
    return np.insert(words.hashes, words.first[1:], END), words.first + np.arange(len(words.first))


def packed(arrays: Iterable[np.ndarray]) -> pa.Array:
    """A binary value for each array of numbers. Spark copies these whole, but arrays of its own number by number."""
    return pa.array([a.tobytes() for a in arrays], pa.binary())


def unpacked(values: pa.Array, kind: type) -> Iterator[np.ndarray]:
    return (np.frombuffer(value.as_buffer(), kind) for value in values)


def number_tokens(texts: DataFrame) -> DataFrame:
    """Chunks of the corpus: their distinct ``words``, sorted, and the place of each token ``at`` among them.

    Both are packed, as 64-bit and 32-bit numbers.  A chunk ends with an end token, which also counts as the
    token before its first.
    """

    def chunk(parts):
        words, at = np.unique(np.concatenate(parts), return_inverse=True)
        return pa.RecordBatch.from_arrays([packed([words]), packed([at.astype(np.int32)])], names=["words", "at"])

    def run(batches):
        parts, held = [], 0
        for part in slices(batches, "text"):
            parts.append(tokens(part.column("text"))[0])
            held += len(parts[-1])
            if held >= CHUNK_TOKENS:
                yield chunk(parts)
                parts, held = [], 0
        if parts:
            yield chunk(parts)

    return texts.mapInArrow(run, "words binary, at binary")


def write_chunks(texts: DataFrame, path: str) -> None:
    number_tokens(texts).write.options(**FEW_CHUNKS).parquet(path)


def _chunks(batches) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    for batch in batches:
        yield from zip(unpacked(batch.column("words"), np.uint64), unpacked(batch.column("at"), np.int32))


def _counts(chunks: DataFrame, count: Callable[[np.ndarray, np.ndarray], tuple[np.ndarray, np.ndarray]]) -> DataFrame:
    """Sum ``n`` for each ``key`` that ``count`` finds in a chunk."""

    def run(batches):
        for words, at in _chunks(batches):
            keys, n = count(words, at)
            yield pa.RecordBatch.from_arrays([pa.array(keys.view(np.int64)), pa.array(n.astype(np.int64))], names=["key", "n"])

    return chunks.mapInArrow(run, "key long, n long").groupBy("key").agg(F.sum("n").alias("n"))


def count_words(chunks: DataFrame) -> DataFrame:
    """How often each word, ``key``, occurs in the corpus."""
    return _counts(chunks, lambda words, at: (words, np.bincount(at, minlength=len(words))))


def _pair_table(chunks: DataFrame, state: LookUp, size: int) -> np.ndarray:
    """How often each state follows each other; ``state`` numbers words from 0 to ``size`` - 1."""

    def count(words, at):
        states = state(words).astype(np.int64)[at]
        n = np.bincount(np.roll(states, 1) * size + states)
        return np.flatnonzero(n), n[n > 0]

    table = np.zeros(size * size)
    for row in _counts(chunks, count).toLocalIterator():
        table[row["key"]] = row["n"]
    return table.reshape(size, size)


def numbering(known: np.ndarray) -> Callable[[np.ndarray], np.ndarray]:
    """Positions in the sorted array ``known``; its length for hashes that it lacks."""

    def number(hashes):
        if not len(known):
            return np.zeros(len(hashes), np.int64)
        at = np.minimum(np.searchsorted(known, hashes), len(known) - 1)
        return np.where(known[at] == hashes, at, len(known))

    return number


def frequent_words(counts: DataFrame, total: int, share: float = FREQUENT) -> np.ndarray:
    """Hashes, sorted, of the words that make up at least ``share`` of all tokens."""
    rows = counts.where(F.col("n") >= share * total).collect()
    return np.sort(np.array([r["key"] for r in rows], np.int64).view(np.uint64))


def exchange(pairs: np.ndarray, classes: int = CLASSES, sweeps: int = SWEEPS) -> np.ndarray:
    """Classes of words from a table of how often each follows each other.

    The last row and column stand for all other words and keep a class of their own.
    """
    words = len(pairs) - 1
    order = np.argsort(-pairs[:words].sum(1), kind="stable")
    group = np.empty(words + 1, np.int64)
    group[order], group[words] = np.arange(words) % classes, classes
    one = np.eye(classes + 1)
    table = one[group].T @ pairs @ one[group]
    weigh = lambda x: x * np.log(np.maximum(x, 1))
    own = np.arange(classes)
    for _ in range(sweeps):
        moved = False
        for word in order:
            old = group[word]
            self = pairs[word, word]
            before = np.bincount(group, pairs[:, word], classes + 1)
            after = np.bincount(group, pairs[word], classes + 1)
            before[old] -= self
            after[old] -= self
            table[old] -= after
            table[:, old] -= before
            table[old, old] -= self
            rows, columns = table[:classes], table[:, :classes].T
            gain = (weigh(rows + after) - weigh(rows)).sum(1) + (weigh(columns + before) - weigh(columns)).sum(1)
            inner = table[own, own]
            gain -= weigh(inner + after[own]) + weigh(inner + before[own]) - weigh(inner)
            gain += weigh(inner + before[own] + after[own] + self)
            for side, more in ((rows.sum(1), after.sum() + self), (columns.sum(1), before.sum() + self)):
                gain -= weigh(side + more) - weigh(side)
            best = int(gain.argmax()) if gain.max() > gain[old] + 1e-6 else old
            table[best] += after
            table[:, best] += before
            table[best, best] += self
            group[word] = best
            moved |= best != old
        if not moved:
            break
    return group


def transitions(table: np.ndarray) -> np.ndarray:
    """Probability of each class after each other, drawn slightly towards the classes' overall shares."""
    share = (table.sum(0) + 1e-3) / (table.sum() + 1e-3 * len(table))
    return (table + share) / (table.sum(1, keepdims=True) + 1)


def likelihood(table: np.ndarray) -> float:
    """Log likelihood of the corpus, but for a constant, from how often each class follows each other."""
    weigh = lambda x: (x * np.log(np.maximum(x, 1))).sum()
    return weigh(table) - weigh(table.sum(0)) - weigh(table.sum(1))


def move_words(chunks: DataFrame, classes: LookUp, table: np.ndarray, distinct: int, only_new: bool = False) -> DataFrame:
    """``key`` (the word's hash), ``n`` and the likeliest ``class`` of every word of the corpus.

    ``classes`` and ``table`` describe the classes so far, the last of which holds words without one.  With
    ``only_new`` the other words stay where they are.
    """
    size = len(table)
    log_moves, log_sizes = np.log(transitions(table)), np.log(table.sum(0) + 1)
    bits = max(0, (distinct // PART_WORDS).bit_length())
    # Words are dealt by the first bits of their hash, so each part is a run of a chunk's sorted words.
    bounds = np.array([part << (64 - bits) for part in range(1, 1 << bits)], np.uint64)

    def contexts(batches):
        for words, at in _chunks(batches):
            # Small numbers are sorted faster.
            kind = np.min_scalar_type(len(words) * 2 * size)
            states, word = classes(words).astype(kind)[at], at.astype(kind) * (2 * size)
            filled, n = np.unique(np.concatenate((word + np.roll(states, 1), word + size + np.roll(states, -1))), return_counts=True)
            filled = filled.astype(np.int64)
            cuts = np.concatenate(([0], np.searchsorted(words, bounds), [len(words)]))
            inner = np.searchsorted(filled, cuts * (2 * size))
            place = (filled - np.repeat(cuts[:-1] * (2 * size), np.diff(inner))).astype(np.int32)
            yield pa.RecordBatch.from_arrays([
                pa.array(np.arange(len(cuts) - 1, dtype=np.int32)), packed(np.split(words, cuts[1:-1])),
                packed(np.split(place, inner[1:-1])), packed(np.split(n.astype(np.int32), inner[1:-1]))],
                names=["part", "words", "place", "n"])

    def choose(batches):
        known, cells = np.zeros(0, np.uint64), np.zeros((0, 2 * size))
        for batch in batches:
            words = list(unpacked(batch.column("words"), np.uint64))
            merged = np.union1d(known, np.concatenate(words))
            grown = np.zeros((len(merged), 2 * size))
            grown[np.searchsorted(merged, known)] = cells
            known, cells = merged, grown
            for own, place, n in zip(words, unpacked(batch.column("place"), np.int32), unpacked(batch.column("n"), np.int32)):
                # A chunk names each word and context once, so no cell is added to twice here.
                shift = (np.searchsorted(known, own) - np.arange(len(own))) * (2 * size)
                cells.reshape(-1)[place + shift[place // (2 * size)]] += n
        before, after = cells[:, :size], cells[:, size:]
        total = before.sum(1)
        fit = before @ log_moves + after @ log_moves.T - total[:, None] * log_sizes
        chosen = fit[:, :size - 1].argmax(1)
        if only_new:
            now = classes(known)
            chosen = np.where(now < size - 1, now, chosen)
        for begin in range(0, len(known), 100_000):
            rows = slice(begin, begin + 100_000)
            yield pa.RecordBatch.from_arrays([pa.array(known[rows].view(np.int64)), pa.array(total[rows].astype(np.int64)),
                                              pa.array(chosen[rows].astype(np.int32))], names=["key", "n", "class"])

    return (chunks.mapInArrow(contexts, "part int, words binary, place binary, n binary")
                  .repartition(1 << bits, "part").mapInArrow(choose, "key long, n long, class int"))


class ClassModel:
    """A trained model: the index of words, the counts of tokens and words, and what ``learn`` takes from a class table."""

    def __init__(self, index: Index, total: int, distinct: int):
        self.index, self.total, self.distinct = index, total, distinct

    def learn(self, table: np.ndarray) -> None:
        """Take class sizes and transitions from how often each class follows each other."""
        self.table, self.sizes = table, table[:, :CLASSES].sum(0)
        # Nothing was learned about what follows an unknown word, so any class may, by its overall share.
        share = self.sizes / max(1, table.sum())
        self.moves = np.zeros_like(table)
        self.moves[:, :CLASSES] = (table[:, :CLASSES] + share) / (table[:, :CLASSES].sum(1, keepdims=True) + 1)

    def look_up(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Count and class of each token; unknown words have a class of their own."""
        words, at = np.unique(hashes, return_inverse=True)
        found = self.index.find(words, words, {"n": np.int64, "class": np.int32})
        return found["n"][at], np.where(found["found"], found["class"], CLASSES)[at]

    def classes(self, words: np.ndarray) -> np.ndarray:
        """Classes of distinct words."""
        found = self.index.find(words, words, {"class": np.int32})
        return np.where(found["found"], found["class"], CLASSES)

    def score(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Count, log10 share and log10 probability of each token of texts in a row."""
        n, classes = self.look_up(np.append(END, hashes))
        share = (n[1:] + 0.5) / (self.total + 0.5 * (self.distinct + 1))
        size = np.append(self.sizes, 1)[classes[1:]]
        # Unknown words keep the probability that shares give them; the classes divide the rest.
        unknown = 0.5 / (self.total + 0.5 * (self.distinct + 1))
        likely = (1 - unknown) * self.moves[classes[:-1], classes[1:]] * n[1:] / np.maximum(size, 1)
        return n[1:], np.log10(share), np.log10(np.where(n[1:] > 0, WEIGHT * likely + (1 - WEIGHT) * share, unknown))


def train(texts: DataFrame) -> ClassModel:
    """Learn from all texts of the column ``text``; null texts count as empty."""
    spark = texts.sparkSession
    bound_batches(spark)
    path = new_run_dir(spark, "class-model")
    write_chunks(texts, f"{path}/chunks")
    chunks = spark.read.parquet(f"{path}/chunks")
    count_words(chunks).write.parquet(f"{path}/counts")
    counts = spark.read.parquet(f"{path}/counts")
    total, distinct = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count(F.lit(1))).first()
    known = frequent_words(counts, total)
    number = numbering(known)
    pairs = _pair_table(chunks, number, len(known) + 1)
    group = exchange(pairs)
    one = np.eye(CLASSES + 1)[group]
    classes, table, best, step = lambda hashes: group[number(hashes)], one.T @ pairs @ one, None, 0
    while True:
        index = f"{path}/{step}/index"
        words = move_words(chunks, classes, table, distinct, only_new=best is None).withColumn("check", F.col("key"))
        model = ClassModel(Index(index, build_index(words, index, ["n", "class"], rows=distinct)), total, distinct)
        classes = model.classes
        table = _pair_table(chunks, classes, CLASSES + 1)
        if best is not None and likelihood(table) <= likelihood(best.table):
            return best
        model.learn(table)
        best, step = model, step + 1


def score_texts(docs: DataFrame, model: ClassModel, text: str = "text", drop: tuple[str, ...] = ()) -> DataFrame:
    """Add ``n_tokens``, ``n_known``, ``base_score`` and ``score`` (log10 probabilities) of each text with its end.

    ``base_score`` takes words by their smoothed shares alone. A null text is empty and scores its end.
    """

    def rate(part: pa.RecordBatch) -> dict[str, pa.Array]:
        hashes, first = tokens(part.column(text))
        n, base, score = model.score(hashes)
        return {"n_tokens": pa.array(np.diff(first), pa.int64()), "n_known": pa.array(sums(n > 0, first), pa.int64()),
                "base_score": pa.array(np.add.reduceat(base, first[:-1]), pa.float64()),
                "score": pa.array(np.add.reduceat(score, first[:-1]), pa.float64())}

    added = {"n_tokens": T.LongType(), "n_known": T.LongType(), "base_score": T.DoubleType(), "score": T.DoubleType()}
    return add_columns(docs, added, text, rate, drop)


def language_model_job(spark: SparkSession, root: str) -> DataFrame:
    """Score every document; a fifth of them, chosen by id, is held out of training."""
    held_out = F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit(""))) % 5 == 1
    docs = spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text", held_out.alias("held_out"))
    model = train(docs.where("NOT held_out").select("text"))
    return score_texts(docs, model, drop=("text",)).select(
        "doc_id", "held_out", "n_tokens", "n_known", F.lit(model.total).cast("long").alias("train_tokens"),
        "base_score", "score")

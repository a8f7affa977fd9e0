"""Finding passages of benchmark items in training documents, and removing the documents.

The words of a slice of documents that occur in the benchmark at all form a
suffix array; runs of such words that are shorter than every window are left
out, since no match can lie there.  Every suffix of a benchmark item, down to
its last whole window, is binary-searched in it.  The suffixes that begin with
the window are neighbours, so two searches give all places where it occurs.
Windows that follow each other in both the document and the item join into the
longest verbatim match.

The benchmark is split into blocks of bounded size that tasks read from shared
storage, so neither the driver nor a task holds it whole.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame, SparkSession, functions as F, types as T

from emporium.llm.arrow_columns import add_columns_together, list_array, ragged
from emporium.llm.shared_files import read_whole, write_whole
from emporium.llm.words import ALPHANUMERIC, split_words, sums
from emporium.session import new_run_dir

WINDOW = 13
BLOCK_BYTES = 8 << 20


class Block:
    """The windows of some benchmark items, as numbers of the words in the items."""

    def __init__(self, items: list[tuple[str, str]], window: int):
        words = split_words(pa.array([text for _, text in items], pa.string()), ALPHANUMERIC)
        self.names = np.array([name for name, _ in items], object)
        self.vocabulary, ids = np.unique(words.hashes, return_inverse=True)
        by_length: dict[int, tuple[list, list, list]] = {}
        for item, (first, last) in enumerate(zip(words.first[:-1].tolist(), words.first[1:].tolist())):
            if length := min(window, last - first):
                rows, owners, begins = by_length.setdefault(length, ([], [], []))
                rows.append(sliding_window_view(ids[first:last], length))
                owners.append(np.full(last - first - length + 1, item))
                begins.append(np.arange(last - first - length + 1))
        self.windows = []
        for length, (rows, owners, begins) in sorted(by_length.items()):
            distinct, which = np.unique(np.concatenate(rows), axis=0, return_inverse=True)
            order = np.argsort(which.ravel(), kind="stable")
            self.windows.append((length, distinct, np.concatenate(owners)[order], np.concatenate(begins)[order],
                                 np.searchsorted(which.ravel()[order], np.arange(len(distinct) + 1))))

    def number(self, hashes: np.ndarray) -> np.ndarray:
        """Each word's number, -1 if no item has it."""
        if not len(self.vocabulary):
            return np.full(len(hashes), -1)
        at = np.minimum(np.searchsorted(self.vocabulary, hashes), len(self.vocabulary) - 1)
        return np.where(self.vocabulary[at] == hashes, at, -1)


@lru_cache(maxsize=4)
def load_block(name: str, window: int) -> Block:
    return Block([tuple(item) for item in json.loads(read_whole(name))], window)


def write_blocks(benchmark: DataFrame, item: str, text: str) -> list[str]:
    """Write the items in blocks of about ``BLOCK_BYTES`` of text and return the files' names."""
    path = new_run_dir(benchmark.sparkSession, "benchmark")
    rows = benchmark.select(F.coalesce(F.col(item).cast("string"), F.lit("")).alias("item"), F.col(text).alias("text"))
    size = rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = size // BLOCK_BYTES + 1

    def write(own: pd.DataFrame) -> pd.DataFrame:
        name = f"{path}/{own['block'].iloc[0]:06d}.json"
        packed = json.dumps(own[["item", "text"]].values.tolist()).encode()
        write_whole(name, lambda out: out.write(packed))
        return pd.DataFrame({"name": [name]})

    spread = F.pmod(F.xxhash64("item", "text"), F.lit(blocks)).alias("block")
    written = rows.where(F.col("text").isNotNull()).select("item", "text", spread)
    return sorted(r.name for r in written.groupBy("block").applyInPandas(write, "name string").collect())


def suffix_array(words: np.ndarray, depth: int) -> np.ndarray:
    """Positions in the order of the words from there on, by doubling, at least as far as ``depth`` words."""
    rank, width = np.unique(words, return_inverse=True)[1] + 1, 1
    while width < depth and len(rank) and rank.max() < len(rank):
        later = np.append(rank[width:], np.zeros(min(width, len(rank)), np.int64))
        rank = np.unique(rank * (len(rank) + 1) + later, return_inverse=True)[1] + 1
        width *= 2
    return np.argsort(rank, kind="stable")


def search(words: np.ndarray, order: np.ndarray, windows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each window, the range of the suffix array in which suffixes begin with it."""
    length = windows.shape[1]
    padded = np.append(words, np.full(length, -2))
    ends = []
    for after_equal in (False, True):
        low, high = np.zeros(len(windows), np.int64), np.full(len(windows), len(order))
        while (open_ := np.flatnonzero(low < high)).size:
            middle = (low[open_] + high[open_]) // 2
            found = padded[order[middle][:, None] + np.arange(length)]
            differs = found != windows[open_]
            at = differs.argmax(1)
            rows = np.arange(len(open_))
            less = np.where(differs[rows, at], found[rows, at] < windows[open_][rows, at], after_equal)
            low[open_[less]] = middle[less] + 1
            high[open_[~less]] = middle[~less]
        ends.append(low)
    return ends[0], ends[1]


def match(block: Block, hashes: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which words lie in a window's occurrence, and the longest verbatim matches.

    The rows of the matches are their begins and ends, their items, and where in the items they begin.
    """
    hit, none = np.zeros(len(hashes) + 1, np.int64), np.zeros((4, 0), np.int64)
    ids = block.number(hashes)
    known = ids >= 0
    edge = np.zeros(len(ids) + 1, bool)
    edge[first] = True
    begins = np.flatnonzero(known & (edge[:-1] | ~np.append(False, known[:-1])[:len(known)]))
    ends = np.flatnonzero(known & (edge[1:] | ~np.append(known[1:], False)[:len(known)])) + 1
    if not block.windows or not len(begins):
        return hit[:-1] > 0, none
    long = ends - begins >= block.windows[0][0]
    begins, ends = begins[long], ends[long]
    # The runs in a row, each followed by -1, which no window has.
    sizes = ends - begins + 1
    place = ragged(np.arange(len(ids) + 1), begins, sizes)
    words = np.append(ids, -1)[place]
    words[np.cumsum(sizes) - 1] = -1
    order = suffix_array(words, block.windows[-1][0])
    matches = [none]
    for length, windows, owners, item_begins, cuts in block.windows:
        low, high = search(words, order, windows)
        found = high - low
        at = place[ragged(order, low, found)]
        np.add.at(hit, at, 1)
        np.add.at(hit, at + length, -1)
        which = np.repeat(np.arange(len(windows)), found)
        shared = cuts[which + 1] - cuts[which]
        at, item, begin = np.repeat(at, shared), ragged(owners, cuts[which], shared), ragged(item_begins, cuts[which], shared)
        along = np.lexsort((at, at - begin, item))
        at, item, begin = at[along], item[along], begin[along]
        text = np.searchsorted(first, at, "right")
        breaks = (np.diff(at) != 1) | (np.diff(begin) != 1) | (np.diff(item) != 0) | (np.diff(text) != 0)
        starts = np.flatnonzero(np.append(True, breaks)[:len(at)])
        last = np.flatnonzero(np.append(breaks, True)[:len(at)])
        matches.append(np.stack([at[starts], at[last] + length, item[starts], begin[starts]]))
    return np.cumsum(hit[:-1]) > 0, np.concatenate(matches, axis=1)


def find_passages(docs: DataFrame, benchmark: DataFrame, text: str = "text", item: str = "item_id",
                  item_text: str = "text", window: int = WINDOW, drop: tuple[str, ...] = ()) -> DataFrame:
    """Add to each document the words it shares with benchmark items in windows of ``window`` words.

    ``n_words`` counts its words and ``n_hit`` those inside an occurrence of a
    window; ``match_begins`` and ``match_ends`` are the word positions of the
    longest verbatim matches, ``match_items`` the item of each and
    ``match_item_begins`` its word position there.  Matches of several items may
    overlap.  ``items`` are the distinct item ids, sorted as strings.  An item of fewer words is one window.  Null or empty texts have no
    words; items without words match nothing; a null item id reads as empty.
    Columns of these names are replaced.
    """
    blocks = write_blocks(benchmark, item, item_text)

    def look(parts: list[pa.RecordBatch]) -> Iterator[dict[str, pa.Array]]:
        split = [split_words(part.column(text), ALPHANUMERIC)[:2] for part in parts]
        hits = [np.zeros(len(hashes), bool) for hashes, _ in split]
        found: list[list] = [[] for _ in parts]
        for name in blocks:  # each block is read once for all parts
            block = load_block(name, window)
            for (hashes, first), hit, own in zip(split, hits, found):
                inside, matches = match(block, hashes, first)
                hit |= inside
                own.append((matches, block.names[matches[2]]))
        for part, (_, first), hit, own in zip(parts, split, hits, found):
            yield describe(part.num_rows, first, hit, [m for m, _ in own], [n for _, n in own])

    def describe(rows: int, first: np.ndarray, hit: np.ndarray, matches: list, names: list) -> dict[str, pa.Array]:
        begins, ends, _, item_begins = np.concatenate([np.zeros((4, 0), np.int64), *matches], axis=1)
        known, item = np.unique(np.concatenate([np.zeros(0, object), *names]), return_inverse=True)
        order = np.lexsort((item_begins, item, ends, begins))
        begins, ends, item_begins, item = begins[order], ends[order], item_begins[order], item[order]
        row = np.searchsorted(first, begins, "right") - 1
        count = np.bincount(row, minlength=rows)
        distinct = np.unique(row * len(known) + item)
        strings = pa.array(known, pa.string())
        listed = lambda which, lengths: pa.ListArray.from_arrays(
            pa.array(np.concatenate(([0], np.cumsum(lengths))).astype(np.int32)), strings.take(pa.array(which)))
        return {"n_words": pa.array(np.diff(first), pa.int64()), "n_hit": pa.array(sums(hit, first), pa.int64()),
                "match_begins": list_array(begins - first[row], count, pa.int32()),
                "match_ends": list_array(ends - first[row], count, pa.int32()),
                "match_items": listed(item, count), "match_item_begins": list_array(item_begins, count, pa.int32()),
                "items": listed(distinct % max(1, len(known)),
                                np.bincount(distinct // max(1, len(known)), minlength=rows))}

    positions, number = T.ArrayType(T.IntegerType()), T.LongType()
    added = {"n_words": number, "n_hit": number, "match_begins": positions, "match_ends": positions,
             "match_items": T.ArrayType(T.StringType()), "match_item_begins": positions, "items": T.ArrayType(T.StringType())}
    return add_columns_together(docs, added, text, look, drop)


# A document is contaminated if at least every twentieth of its words repeats benchmark text.
CONTAMINATED = "n_hit > 0 AND 20 * n_hit >= n_words"


def decontaminate(docs: DataFrame, benchmark: DataFrame, text: str = "text") -> DataFrame:
    """The documents, as they are, without those in which benchmark text makes up a twentieth or more."""
    row = docs.select(F.struct("*").alias("row"), F.col(text).alias("_text"))
    return find_passages(row, benchmark, "_text", drop=("_text",)).where(f"NOT ({CONTAMINATED})").select("row.*")


def decontamination_job(spark: SparkSession, root: str) -> DataFrame:
    """Per document, how much benchmark text it holds, from which items, and whether that is too much."""
    docs = spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text")
    found = find_passages(docs, spark.read.parquet(f"{root}/benchmark.parquet"), drop=("text",))
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
                        F.expr(CONTAMINATED).alias("contaminated"), "match_begins", "match_ends",
                        "match_items", "match_item_begins")

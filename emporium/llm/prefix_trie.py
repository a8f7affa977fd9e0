"""The trie of all conversations, and how many tokens their shared beginnings save.

A conversation is a path of turn digests.  Paths are sorted into ranges, so the
conversations that begin alike stand side by side.  Each range is encoded as
balanced parentheses, one pair for each distinct beginning.  Finding the
closing parenthesis of a beginning delimits everything that continues it, and sums up
to both parentheses give what lies between.

Beginnings that reach across the edge of a range are found on both sides; their
sums are added up by key.  Every distinct beginning is counted as new in one range
only, since a range knows the path that stands before it.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from emporium.llm.arrow_columns import bound_batches, list_array, ragged
from emporium.session import ensure_checkpoint_dir, new_run_dir

BLOCK = 64
# Turns that are encoded together.
TURNS = 500_000
DIGEST = 16
NO_ID = np.iinfo(np.int64).max


class Parentheses:
    """Balanced parentheses with the least and greatest excess of every block, and of pairs of blocks up to the whole."""

    def __init__(self, opens: np.ndarray):
        self.excess = np.cumsum(np.where(opens, 1, -1))
        self.rank = np.cumsum(opens)
        blocks = -(-len(opens) // BLOCK)
        self.size = 1 << max(0, blocks - 1).bit_length()
        padded = np.pad(self.excess, (0, blocks * BLOCK - len(opens)), mode="edge").reshape(blocks, BLOCK)
        self.low = np.full(2 * self.size, NO_ID)
        self.high = np.full(2 * self.size, -NO_ID)
        self.low[self.size:self.size + blocks], self.high[self.size:self.size + blocks] = padded.min(1), padded.max(1)
        begin = self.size
        while begin > 1:
            self.low[begin // 2:begin] = self.low[begin:2 * begin].reshape(-1, 2).min(1)
            self.high[begin // 2:begin] = self.high[begin:2 * begin].reshape(-1, 2).max(1)
            begin //= 2

    def _scan(self, at: np.ndarray, wanted: np.ndarray) -> np.ndarray:
        """The first place from ``at`` on in the same block whose excess is the wanted one, else -1."""
        found = np.full(len(at), -1)
        rest, end = np.arange(len(at)), np.minimum((at // BLOCK + 1) * BLOCK, len(self.excess))
        step = 0
        while len(rest := rest[at[rest] + step < end[rest]]):
            hit = self.excess[at[rest] + step] == wanted[rest]
            found[rest[hit]] = at[rest[hit]] + step
            rest, step = rest[~hit], step + 1
        return found

    def find_close(self, at: np.ndarray) -> np.ndarray:
        """Where the parentheses that open at ``at`` close."""
        wanted = self.excess[at] - 1
        close = self._scan(at, wanted)
        far = np.flatnonzero(close < 0)
        node, t = at[far] // BLOCK + 1 + self.size, wanted[far]

        def lacks(nodes, values):
            return (self.low[nodes] > values) | (self.high[nodes] < values)

        # Go right and up until a range holds the excess, then down to its first block that does.
        rest = np.flatnonzero(lacks(node, t))
        while len(rest):
            node[rest] = np.where(node[rest] & 1, (node[rest] + 1) >> 1, node[rest] + 1)
            rest = rest[lacks(node[rest], t[rest])]
        while len(inner := np.flatnonzero(node < self.size)):
            node[inner] *= 2
            node[inner] += lacks(node[inner], t[inner])
        close[far] = self._scan((node - self.size) * BLOCK, t)
        return close


def range_minima(values: np.ndarray, begin: np.ndarray, end: np.ndarray) -> np.ndarray:
    """The least of ``values[b:e]`` for every pair, none of them empty."""
    least, step = np.full(len(begin), NO_ID), 1
    length = end - begin
    while True:
        own = np.flatnonzero((length >= step) & (length < 2 * step))
        least[own] = np.minimum(values[begin[own]], values[end[own] - step])
        if len(values) <= step:
            return least
        values, step = np.minimum(values[:-step], values[step:]), 2 * step


def common_turns(turns: np.ndarray, depth: np.ndarray) -> np.ndarray:
    """How many turns each path shares with the path before it; ``turns`` holds all paths in a row."""
    begin = np.cumsum(depth) - depth
    length = np.minimum(depth[1:], depth[:-1])
    rows = np.arange(len(turns))
    equal = (turns[ragged(rows, begin[:-1], length)] == turns[ragged(rows, begin[1:], length)]).all(1)
    edge = np.cumsum(length) - length
    differs = np.append(np.flatnonzero(~equal), len(equal) + length.max(initial=0))
    return np.minimum(differs[np.searchsorted(differs, edge)] - edge, length)


def spine_keys(path: bytes, depth: int) -> list[bytes]:
    """A key for each of the beginnings of 0 to ``depth`` turns."""
    h = hashlib.blake2b(digest_size=16)
    keys = [h.digest()]
    for d in range(depth):
        h.update(path[d * DIGEST:(d + 1) * DIGEST])
        keys.append(h.digest())
    return keys


def encode_block(ids: np.ndarray, paths: list[bytes], words: np.ndarray, before: bytes | None,
                 after: bytes | None) -> pa.RecordBatch:
    """The beginnings of some sorted conversations; ``before`` and ``after`` are the paths next to them, if any.

    Rows with a ``key`` reach into another block, and hold this block's part.
    """
    count = len(paths)
    around = [before or b"", *paths, after or b""]
    depth = np.array([len(p) // DIGEST for p in around])
    shared = common_turns(np.frombuffer(b"".join(around), np.uint64).reshape(-1, 2), depth)
    carried = int(shared[0]) if before is not None else -1
    goes_on = int(shared[-1]) if after is not None else -1
    depth = depth[1:-1]
    # The block's own root opens before its first conversation.
    same = np.concatenate(([-1], shared[1:-1]))
    opened = depth - same
    closed = np.concatenate(([0], depth[:-1] - same[1:]))
    runs = np.append(np.stack((closed, opened), 1).ravel(), depth[-1] + 1)
    opens = np.repeat(np.arange(len(runs)) % 2 == 1, runs)

    trie = Parentheses(opens)
    at = np.flatnonzero(opens)
    end = trie.rank[trie.find_close(at)]
    node = np.arange(len(at))
    conv = np.repeat(np.arange(count), opened)
    level = node - np.repeat(np.cumsum(opened) - opened, opened) + np.repeat(same + 1, opened)
    by_level = np.sort(level * len(node) + node)
    parent = by_level[np.searchsorted(by_level, (level - 1) * len(node) + node) - 1] % len(node)

    ends_at = np.cumsum(opened) - 1
    first_word = np.cumsum(depth) - depth
    so_far = np.concatenate(([0], np.cumsum(words)))
    up_to = so_far[first_word[conv] + level] - so_far[first_word[conv]]
    own = np.where(level > 0, so_far[first_word[conv] + level] - so_far[first_word[conv] + np.maximum(level - 1, 0)], 0)

    def within(values: np.ndarray) -> np.ndarray:
        total = np.concatenate(([0], np.cumsum(values)))
        return total[end] - total[node]

    new = node > carried
    members = np.bincount(ends_at, minlength=len(node))
    whole = np.bincount(ends_at, so_far[first_word + depth] - so_far[first_word], len(node)).astype(np.int64)
    leaf = ~opens[at + 1]
    if goes_on == depth[-1]:
        leaf[ends_at[-1]] = False
    n_convs = within(members)
    least = np.full(len(node), NO_ID)
    np.minimum.at(least, ends_at, ids)
    least = range_minima(least, node, end)

    last_path = np.flatnonzero(end == len(node))[:goes_on + 1]
    keys = dict(zip(range(carried + 1), spine_keys(paths[0], carried))) if carried >= 0 else {}
    keys |= dict(zip(last_path.tolist(), spine_keys(paths[-1], goes_on))) if goes_on >= 0 else {}
    place = np.full(len(node), -1)
    place[list(keys)] = np.arange(len(keys))
    known = pa.array(list(keys.values()), pa.binary())
    above = np.where(node > 0, place[parent], -1)
    return pa.RecordBatch.from_pydict({
        "key": known.take(pa.array(place, mask=place < 0)),
        "parent_key": known.take(pa.array(above, mask=above < 0)),
        "conv_id": least, "depth": level, "parent_conv_id": pa.array(least[parent], mask=(node == 0) | (above >= 0)),
        "n_convs": n_convs, "n_children": np.bincount(parent[new & (node > 0)], minlength=len(node)),
        "n_leaves": within(leaf), "saved_tokens": within(whole) - n_convs * (up_to - own) - within(np.where(new, own, 0)),
        "ends": list_array(ids, members, pa.int64())})


PARTS = ("key binary, parent_key binary, conv_id long, depth long, parent_conv_id long, n_convs long, n_children long, "
         "n_leaves long, saved_tokens long, ends array<long>")


def sorted_paths(turns: DataFrame, conversations: DataFrame | None) -> DataFrame:
    """``id``, ``path`` (16 bytes for each turn) and ``words`` (for each turn), sorted into numbered ranges."""
    role, text = (F.coalesce(F.col(c), F.lit("")) for c in ("role", "text"))
    digest = F.md5(F.concat(F.length(role).cast("string"), F.lit(" "), role, text).cast("binary"))
    rows = turns.select("id", F.struct("turn", digest.alias("digest"), F.regexp_count(
        text, F.lit(r"[^\x20\x09-\x0D]+")).cast("long").alias("words")).alias("turn"))
    if conversations is not None:
        rows = rows.unionByName(conversations.select("id", F.lit(None).cast(rows.schema["turn"].dataType).alias("turn")))
    paths = rows.groupBy("id").agg(F.sort_array(F.collect_list("turn")).alias("turns")).select(
        "id", F.unhex(F.array_join("turns.digest", "")).alias("path"), F.col("turns.words").alias("words"))
    ensure_checkpoint_dir(turns.sparkSession)
    return (paths.repartitionByRange("path", "id").sortWithinPartitions("path", "id")
            .withColumn("range", F.spark_partition_id()).checkpoint())


def build_trie(turns: DataFrame, conversations: DataFrame | None = None, conv: str = "conv_id", turn: str = "turn",
               role: str = "role", text: str = "text") -> tuple[DataFrame, DataFrame]:
    """All distinct beginnings of conversations, and the conversations that end with each.

    The first table has a row for each distinct sequence of first turns (role and text), from the
    empty one on, named by its smallest conversation (``conv_id``) and its ``depth``: ``parent_conv_id``,
    ``n_convs`` that begin so, ``n_children`` (distinct next turns), ``n_leaves`` (distinct beginnings
    below that nothing continues) and ``saved_tokens`` (words not repeated if each distinct
    beginning below, itself included, is kept once).  The second table lists in ``ends`` the conversations that end
    there, in ascending order; many such conversations take several rows, in the order of their first.

    Turns are ordered by their number, null first; turns that share a number follow
    by digest.  Null roles and texts read as empty; repeated rows are repeated
    turns.  Rows without a conversation are left out.  ``conversations`` may add ids that have no turns.
    No rows give empty tables.  One task holds a conversation's digests and numbers, never its texts.
    """
    spark = turns.sparkSession
    bound_batches(spark)
    rows = turns.select(F.col(conv).cast("long").alias("id"), F.col(turn).alias("turn"), F.col(role).cast("string").alias("role"),
                        F.col(text).cast("string").alias("text")).where("id IS NOT NULL")
    if conversations is not None:
        conversations = conversations.select(F.col(conv).cast("long").alias("id")).where("id IS NOT NULL")
    ranges = sorted_paths(rows, conversations)
    # The first and last path of every range, one row for each task.
    edges = sorted(tuple(r) for r in ranges.groupBy("range").agg(F.min("path"), F.max("path")).collect())
    place = {r[0]: i for i, r in enumerate(edges)}

    def encode(batches):
        before, number, ids, paths, words, held = None, None, [], [], [], 0
        for batch in batches:
            for i, path, counts, number_ in zip(*(batch.column(c).to_pylist() for c in ("id", "path", "words", "range"))):
                if number is None:
                    number = place[number_]
                    before = bytes(edges[number - 1][2]) if number else None
                if held >= TURNS:
                    yield encode_block(np.array(ids), paths, np.array(words, np.int64), before, path)
                    before, ids, paths, words, held = paths[-1], [], [], [], 0
                ids.append(i)
                paths.append(path)
                words += counts
                held += len(counts) + 1
        if ids:
            after = bytes(edges[number + 1][1]) if number + 1 < len(edges) else None
            yield encode_block(np.array(ids), paths, np.array(words, np.int64), before, after)

    out = new_run_dir(spark, "trie")
    ranges.mapInArrow(encode, PARTS).write.parquet(out)
    parts = spark.read.parquet(out)
    spread = parts.where("key IS NOT NULL").groupBy("key").agg(
        F.max("parent_key").alias("parent_key"), F.min("conv_id").alias("conv_id"), F.max("depth").alias("depth"),
        *[F.sum(c).alias(c) for c in ("n_convs", "n_children", "n_leaves", "saved_tokens")])
    parents = spread.select(F.col("key").alias("parent_key"), F.col("conv_id").alias("_above"))
    nodes = (parts.where("key IS NULL").drop("ends").unionByName(spread, allowMissingColumns=True)
             .join(parents, "parent_key", "left")
             .select("conv_id", "depth", F.coalesce("parent_conv_id", "_above").alias("parent_conv_id"), "n_convs", "n_children",
                     "n_leaves", "saved_tokens"))
    ended = parts.where(F.size("ends") > 0)
    ends = ended.where("key IS NULL").select("conv_id", "depth", "ends").unionByName(
        ended.where("key IS NOT NULL").select("key", "ends").join(spread, "key").select("conv_id", "depth", "ends"))
    return nodes, ends


def digest_ends(ends: DataFrame) -> DataFrame:
    """``ends_sha256`` of each ``conv_id`` and ``depth``: the decimal ids joined by commas, however many there are."""

    def run(batches):
        node, h = None, None
        for batch in batches:
            found = []
            for conv, depth, ids in zip(*(batch.column(c).to_pylist() for c in ("conv_id", "depth", "ends"))):
                text = ",".join(map(str, ids)).encode()
                if node == (conv, depth):
                    h.update(b"," + text)
                    continue
                if node:
                    found.append((*node, h.hexdigest()))
                node, h = (conv, depth), hashlib.sha256(text)
            yield pa.RecordBatch.from_pylist([dict(zip(("conv_id", "depth", "ends_sha256"), f)) for f in found], schema=schema)
        if node:
            yield pa.RecordBatch.from_pylist([dict(zip(("conv_id", "depth", "ends_sha256"), (*node, h.hexdigest())))], schema=schema)

    schema = pa.schema([("conv_id", pa.int64()), ("depth", pa.int64()), ("ends_sha256", pa.string())])
    ordered = ends.withColumn("_first", F.col("ends")[0]).repartition("conv_id", "depth").sortWithinPartitions(
        "conv_id", "depth", "_first")
    return ordered.mapInArrow(run, "conv_id long, depth long, ends_sha256 string")


def shared_beginnings(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """The distinct beginnings of all conversations, each with a digest of the conversations that end there."""
    nodes, ends = build_trie(turns, conversations)
    none = hashlib.sha256(b"").hexdigest()
    return nodes.join(digest_ends(ends), ["conv_id", "depth"], "left").fillna(none, ["ends_sha256"])

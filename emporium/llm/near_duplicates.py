"""Joining texts whose sets of five-word shingles have a Jaccard similarity of 0.8 or more.

Each distinct text has a MinHash signature for every tree of a forest: one
64-bit integer with a byte for each level.  Sorted, these integers form a prefix
trie, and texts below the same node share a prefix.  Matching starts with whole
signatures and shortens the prefix level by level, one tree after another, until
the least similar pair that counts shares one with the target recall.

Texts that share a prefix are compared exactly, in blocks of bounded size.  A pair
that meets in several trees is compared in the first of them, and pairs that
share no prefix are never compared.  A block returns a count and one link for each
text, never its pairs.  Copies of a text are counted once with their number.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from emporium.llm.arrow_columns import bound_batches, list_array, slices
from emporium.llm.words import ALPHANUMERIC, mix, split_words
from emporium.operators.components import connected_components
from emporium.session import new_run_dir

SHINGLE = 5
SIMILARITY = 0.8
TREES = 20
LEVELS = 8
RECALL = 0.997
BLOCK_ROWS = 512
BLOCK_SHINGLES = 1 << 20
OUT_ROWS = 4000

FACTORS = mix(np.arange(1, TREES * LEVELS + SHINGLE + 1, dtype=np.uint64)) | np.uint64(1)


def matched_levels(similarity: float = SIMILARITY, recall: float = RECALL) -> list[int]:
    """The prefix length of each tree at which pairs of this similarity meet in some tree with the target recall.

    Prefixes are shortened in turn, so the trees differ by one level at most.
    """
    levels, tree = [LEVELS] * TREES, 0
    while max(levels) > 1 and 1 - np.prod([1 - similarity ** n for n in levels]) < recall:
        levels[tree] -= 1
        tree = (tree + 1) % TREES
    return levels


def shingles(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of each text's runs of five words, and where each text's begin. Fewer words make one shingle."""
    words = split_words(texts, ALPHANUMERIC)
    count = np.diff(words.first)
    last = np.repeat(words.first[1:], count)
    position = np.arange(len(last))
    padded = np.append(words.hashes, np.zeros(SHINGLE, np.uint64))
    total = np.zeros(len(last), np.uint64)
    for step in range(SHINGLE):
        total += np.where(position + step < last, padded[step:step + len(last)] * FACTORS[step], np.uint64(0))
    keep = (position + SHINGLE <= last) | (position == np.repeat(words.first[:-1], count))
    return mix(total[keep]), np.concatenate(([0], np.cumsum(np.where(count, np.maximum(count - SHINGLE + 1, 1), 0))))


def sign(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """For each text with words: its row, shingles, two hashes of its words in order, and its signature in every tree."""
    hashes, first = shingles(texts)
    rows = np.flatnonzero(np.diff(first))
    begins, sizes = first[rows], np.diff(first)[rows]
    order = np.arange(len(hashes), dtype=np.uint64) - np.repeat(begins, sizes).astype(np.uint64)
    same = np.stack([np.add.reduceat(mix(hashes + order * f), begins) if len(rows) else hashes for f in FACTORS[:2]])
    signatures = np.zeros((len(rows), TREES), np.uint64)
    for tree in range(TREES if len(rows) else 0):
        for level in range(LEVELS):
            least = np.minimum.reduceat(hashes * FACTORS[SHINGLE + tree * LEVELS + level], begins)
            signatures[:, tree] = signatures[:, tree] << np.uint64(8) | mix(least) >> np.uint64(56)
    return rows, sizes, same, signatures


def compare(sets: list[np.ndarray], copies: np.ndarray, similarity: float, asked: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each set, how many copies of similar sets there are, and the first set it is connected to.

    Only pairs marked in the symmetric matrix ``asked`` count.
    """
    sizes = np.array([len(s) for s in sets])
    _, codes, held = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    owner = np.repeat(np.arange(len(sets)), sizes)
    shared = held[codes] > 1
    order = np.argsort(codes[shared], kind="stable")
    code, owner = codes[shared][order], owner[shared][order]
    code = np.cumsum(np.append(0, np.diff(code) > 0))[:len(code)]
    common = np.zeros((len(sets), len(sets)), np.float32)
    for begin in range(0, int(code[-1]) + 1 if len(code) else 0, 4096):
        part = slice(*np.searchsorted(code, (begin, begin + 4096)))
        held = np.zeros((len(sets), min(4096, int(code[-1]) + 1 - begin)), np.float32)
        held[owner[part], code[part] - begin] = 1
        common += held @ held.T
    linked = asked & (common >= similarity * (sizes[:, None] + sizes - common) - 1e-6 * sizes[:, None])
    root = np.full(len(sets), -1)
    for i in range(len(sets)):
        new = np.array([i]) if root[i] < 0 else np.zeros(0, int)
        while len(new):
            root[new] = i
            new = np.flatnonzero(linked[new].any(0) & (root < 0))
    return linked @ copies, root


def _meetings(batches: Iterator[pa.RecordBatch], keys: list[str]) -> Iterator[tuple[tuple, pa.Table]]:
    """The keys and rows of each run of equal keys, also where it spans batches."""
    held, key = [], None
    for batch in batches:
        values = np.stack([batch.column(k).to_numpy().astype(np.int64) for k in keys])
        cuts = [0, *(np.flatnonzero((values[:, 1:] != values[:, :-1]).any(0)) + 1).tolist(), batch.num_rows]
        for begin, end in zip(cuts[:-1], cuts[1:]):
            if begin == end:
                continue
            if (own := tuple(values[:, begin].tolist())) != key and held:
                yield key, pa.Table.from_batches(held)
                held = []
            key = own
            held.append(batch.slice(begin, end - begin))
    if held:
        yield key, pa.Table.from_batches(held)


def _candidates(texts: DataFrame, levels: list[int]) -> DataFrame:
    """Texts that share a prefix with others, and the nodes (tree, prefix, blocks) in which they do.

    Where the same texts meet in several trees, the first one stands for all.
    """
    unread = ", ".join(str(8 * (LEVELS - n)) for n in levels)
    below = (texts.select("first", "size", F.posexplode("signature").alias("tree", "labels"))
                  .select("first", "size", "tree", F.expr(f"shiftrightunsigned(labels, array({unread})[tree])").alias("prefix")))
    blocks = F.ceil(F.greatest(F.col("n") / BLOCK_ROWS, F.least("n", F.col("shingles") / BLOCK_SHINGLES))).cast("int")
    nodes = (below.groupBy("tree", "prefix")
                  .agg(F.count(F.lit(1)).alias("n"), F.sum("size").alias("shingles"), F.bit_xor(F.xxhash64("first")).alias("members"),
                       F.bit_xor(F.xxhash64(F.lit(1), "first")).alias("again")).where("n > 1")
                  .groupBy("n", "shingles", "members", "again").agg(F.min(F.struct("tree", "prefix")).alias("node"))
                  .select("node.*", blocks.alias("blocks")))
    return (below.join(nodes, ["tree", "prefix"]).groupBy("first")
                 .agg(F.collect_list(F.struct("tree", "prefix", "blocks")).alias("nodes")))


def _verify(candidates: DataFrame, levels: list[int], similarity: float) -> DataFrame:
    """``first``, ``links`` and ``other`` (a connected text) for each text and block in which it has links."""
    unread = np.array([8 * (LEVELS - n) for n in levels], np.uint64)
    kept = ["first", "copies", "signature", "nodes"]

    def sets(batches):
        for part in slices(batches, "text"):
            hashes, first = shingles(part.column("text"))
            own = [np.unique(hashes[a:b]).tobytes() for a, b in zip(first[:-1].tolist(), first[1:].tolist())]
            yield pa.RecordBatch.from_arrays([*map(part.column, kept), pa.array(own, pa.binary())], names=[*kept, "shingles"])

    def links(tree: int, low: int, high: int, rows: pa.Table) -> pa.Table:
        prefixes = np.array(rows["signature"].to_pylist(), np.int64).view(np.uint64)[:, :tree] >> unread[:tree]
        asked = ~np.eye(len(prefixes), dtype=bool)
        for earlier in prefixes.T:
            asked &= earlier[:, None] != earlier
        if low < high:
            side = rows["block"].to_numpy() == low
            asked &= side[:, None] != side
        used = np.flatnonzero(asked.any(1))
        if not len(used):
            return rows.select(["first"]).slice(0, 0)
        rows = rows.take(used)
        count, root = compare([np.frombuffer(s, np.uint64) for s in rows["shingles"].to_pylist()], rows["copies"].to_numpy(),
                              similarity, asked[np.ix_(used, used)])
        found = np.flatnonzero(count)
        return pa.table({"first": rows["first"].take(found), "links": count[found], "other": rows["first"].take(root[found])})

    def verify(batches):
        ready = []
        for (tree, _, low, high), rows in _meetings(batches, ["tree", "prefix", "low", "high"]):
            if len(found := links(tree, low, high, rows)):
                ready.append(found)
            if sum(map(len, ready)) >= OUT_ROWS:
                yield from pa.concat_tables(ready).combine_chunks().to_batches()
                ready = []
        if ready:
            yield from pa.concat_tables(ready).combine_chunks().to_batches()

    name = "struct<id: bigint, row: bigint>"
    node = "struct<tree: int, prefix: bigint, blocks: int>"
    spread = (candidates.select(*kept, "text")
                        .mapInArrow(sets, f"first {name}, copies long, signature array<long>, nodes array<{node}>, shingles binary")
                        .select("first", "copies", "signature", "shingles", F.explode("nodes").alias("node"))
                        .select("first", "copies", "signature", "shingles", "node.*"))
    spread = (spread.withColumn("block", F.pmod(F.xxhash64("first"), F.col("blocks")).cast("int"))
                    .withColumn("partner", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
                    .select("first", "copies", "signature", "shingles", "tree", "prefix", "block",
                            F.least("block", "partner").alias("low"), F.greatest("block", "partner").alias("high")))
    return (spread.repartition("tree", "prefix", "low", "high").sortWithinPartitions("tree", "prefix", "low", "high")
                  .mapInArrow(verify, f"first {name}, links long, other {name}"))


def near_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text", similarity: float = SIMILARITY) -> DataFrame:
    """``row``, ``id``, ``class_id``, ``n_links`` and ``keep`` for each document.

    ``class_id`` is the smallest key among the texts that links connect, and
    ``n_links`` the number of other documents at least as similar as the
    threshold, copies included.  ``row`` identifies a row by a hash of key and
    text, and ``keep`` marks one such row in each class.  A text without words
    (null, empty, only marks) is linked to nothing.  Equal rows share one ``row``.
    """
    spark = docs.sparkSession
    bound_batches(spark)
    path = new_run_dir(spark, "near-duplicates")
    levels = matched_levels(similarity)

    def signatures(batches):
        for part in slices(batches, "text"):
            rows, sizes, same, signed = sign(part.column("text"))
            at, lengths = np.full(part.num_rows, -1), np.zeros(part.num_rows, np.int64)
            at[rows], lengths[rows] = np.arange(len(rows)), TREES
            own = [pa.array(np.append(s.astype(np.int64), 0)[at], mask=at < 0) for s in (*same, sizes)]
            yield pa.RecordBatch.from_arrays([part.column("first"), *own, list_array(
                signed.ravel().view(np.int64), lengths, pa.int64())], names=["first", "same", "also", "size", "signature"])

    name = F.struct(F.col(key).cast("long").alias("id"), F.xxhash64(key, text).alias("row"))
    rows = docs.select(name.alias("first"), F.col(text).alias("text"))
    (rows.mapInArrow(signatures, "first struct<id: bigint, row: bigint>, same long, also long, size long, signature array<long>")
         .write.parquet(f"{path}/signed"))
    signed = spark.read.parquet(f"{path}/signed")

    (signed.where("same IS NOT NULL").groupBy("same", "also")
           .agg(F.min(F.struct("first", "size", "signature")).alias("text"), F.count(F.lit(1)).alias("copies"))
           .select("same", "also", "text.*", "copies").write.parquet(f"{path}/texts"))
    texts = spark.read.parquet(f"{path}/texts")
    candidates = texts.select("first", "copies", "signature").join(_candidates(texts, levels), "first")
    _verify(rows.join(candidates, "first").dropDuplicates(["first"]), levels, similarity).write.parquet(f"{path}/links")
    links = spark.read.parquet(f"{path}/links")

    classes = connected_components(links, "first", "other").select(F.col("node").alias("first"), F.col("component").alias("class"))
    named = (texts.select("same", "also", "first", "copies")
                  .join(links.groupBy("first").agg(F.sum("links").alias("links")), "first", "left")
                  .join(classes, "first", "left")
                  .select("same", "also", F.coalesce("class", "first").alias("class"),
                          (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links")))
    return (signed.select("first", "same", "also").join(named, ["same", "also"], "left")
                  .withColumn("class", F.coalesce("class", "first"))
                  .select("first.row", "first.id", F.col("class.id").alias("class_id"),
                          F.coalesce("n_links", F.lit(0)).alias("n_links"), (F.col("first") == F.col("class")).alias("keep")))


def drop_near_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """The documents as they are, one of each class: the one with the smallest key.

    Rows equal in key and text count once.  Two 64-bit hashes tell rows apart, so
    unrelated documents that share the first are both kept.
    """
    kept = near_duplicates(docs, key, text).where("keep").select(F.col("row").alias("_row")).distinct()
    rows = docs.select(F.struct("*").alias("_all"), F.xxhash64(key, text).alias("_row"),
                       F.xxhash64(F.lit(1), key, text).alias("_also"))
    return rows.join(kept, "_row").dropDuplicates(["_row", "_also"]).select("_all.*")


def near_duplicates_job(spark: SparkSession, root: str) -> DataFrame:
    """Every document with its class of near duplicates and the number of documents it is linked to."""
    docs = spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text")
    return near_duplicates(docs).select(F.col("id").alias("doc_id"), "class_id", "n_links")

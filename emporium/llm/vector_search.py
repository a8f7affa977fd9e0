"""Exact search for the largest inner products, with a KD-tree for each shard of vectors.

A tree splits its vectors at the median of the widest dimension down to small
leaves and keeps the tight box around every node.  The best inner product that
a box allows bounds what a query can find below the node.  Each query visits
nodes best first and stops when no bound reaches its k-th score so far, which
it carries from shard to shard.

Components are turned into whole numbers first, so scores are exact.
"""

from __future__ import annotations

import heapq
import io
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, functions as F

from emporium.llm.shared_files import read_whole, write_whole
from emporium.session import new_run_dir

SCALE = 256
SHARD_ROWS = 1 << 14
LEAF_ROWS = 256
BLOCK_ROWS = 64
EXACT = 2.0 ** 53


def products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Exact ``a @ b``: in floating point, which is faster, where all sums stay exact in it."""
    size = float(np.abs(a).max(initial=0)) * float(np.abs(b).max(initial=0)) * max(1, a.shape[-1])
    return (a.astype(np.float64) @ b.astype(np.float64)).astype(np.int64) if size < EXACT else a @ b


class Tree:
    """Arrays of a KD-tree: vectors and ids in leaf order; per node its rows, children, box and smallest id."""

    def __init__(self, **arrays: np.ndarray):
        self.__dict__.update(arrays)

    @staticmethod
    def build(ids: np.ndarray, points: np.ndarray) -> dict[str, np.ndarray]:
        order, nodes, waiting = np.arange(len(ids)), [], [(0, len(ids), -1)]
        while waiting:
            begin, end, parent = waiting.pop()
            rows = order[begin:end]
            low, high = points[rows].min(0), points[rows].max(0)
            node = len(nodes)
            nodes.append([begin, end, 0, 0, ids[rows].min(), low, high])
            if parent >= 0:
                nodes[parent][3 if nodes[parent][2] else 2] = node
            if end - begin > LEAF_ROWS:
                widest = int(np.argmax(high - low)) if len(low) else 0
                keys = (ids[rows], points[rows, widest]) if len(low) else (ids[rows],)
                order[begin:end] = rows[np.lexsort(keys)]
                middle = (begin + end) // 2
                waiting += [(middle, end, node), (begin, middle, node)]
        begin, end, left, right, least, low, high = map(np.array, zip(*nodes))
        return {"ids": ids[order], "points": points[order], "begin": begin, "end": end, "left": left, "right": right,
                "least": least, "low": low, "high": high}

    def bounds(self, queries: np.ndarray) -> np.ndarray:
        """The best inner product that each node's box allows each query."""
        return products(np.maximum(queries, 0), self.high.T) + products(np.minimum(queries, 0), self.low.T)

    def search(self, query: np.ndarray, own: int, bounds: np.ndarray, best: list[tuple[int, int]], k: int) -> None:
        """Improve ``best``, the k best pairs (-score, id) so far in ascending order."""
        heap = [(-int(bounds[0]), int(self.least[0]), 0)]
        while heap:
            bound, least, node = heapq.heappop(heap)
            if len(best) == k and (bound, least) > best[-1]:
                if bound > best[-1][0]:
                    return
                continue
            if self.left[node]:
                for child in (int(self.left[node]), int(self.right[node])):
                    heapq.heappush(heap, (-int(bounds[child]), int(self.least[child]), child))
                continue
            rows = slice(self.begin[node], self.end[node])
            scores, ids = products(self.points[rows], query), self.ids[rows]
            keep = ids != own
            if len(best) == k:
                keep &= scores >= -best[-1][0]
            scores, ids = scores[keep], ids[keep]
            top = np.lexsort((ids, -scores))[:k]
            best[:] = sorted([*best, *zip((-scores[top]).tolist(), ids[top].tolist())])[:k]


@lru_cache(maxsize=3)
def load_tree(name: str) -> Tree:
    return Tree(**np.load(io.BytesIO(read_whole(name))))


def whole_numbers(vectors: DataFrame, key: str, vector: str, scale: int) -> DataFrame:
    """``id`` and ``floor(scale * x)`` of every component; rows with null or non-finite components are left out."""
    values = F.col(vector).cast("array<double>")
    finite = F.forall(values, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return vectors.where(F.col(key).isNotNull() & F.col(vector).isNotNull() & finite).select(
        F.col(key).cast("long").alias("id"), F.transform(values, lambda x: F.floor(x * scale)).alias("vector"))


def build_trees(points: DataFrame) -> list[tuple[int, str]]:
    """Write a tree for each shard of about ``SHARD_ROWS`` vectors of one length; return lengths and files."""
    path = new_run_dir(points.sparkSession, "trees")
    shards = points.count() // SHARD_ROWS + 1

    def write(rows: pd.DataFrame) -> pd.DataFrame:
        length, shard = int(rows["length"].iloc[0]), int(rows["shard"].iloc[0])
        name = f"{path}/{length}-{shard:06d}.npz"
        arrays = Tree.build(rows["id"].to_numpy(np.int64), np.array(rows["vector"].tolist(), np.int64).reshape(len(rows), length))
        write_whole(name, lambda out: np.savez(out, **arrays))
        return pd.DataFrame({"length": [length], "name": [name]})

    placed = points.select("id", "vector", F.size("vector").alias("length"),
                           F.pmod(F.xxhash64("id", "vector"), F.lit(shards)).alias("shard"))
    written = placed.groupBy("length", "shard").applyInPandas(write, "length int, name string")
    return sorted((r["length"], r["name"]) for r in written.collect())


def largest_products(points: DataFrame, queries: DataFrame, k: int) -> DataFrame:
    """The ``k`` best-scoring rows of ``points`` for each row of ``queries`` (both ``id``, ``vector`` of whole numbers).

    Returns ``query_id``, ``rank`` (from 1), ``vec_id`` and ``score``; ties go to
    the smaller id.  A row never finds rows with its own id, and only vectors
    of the same length are compared.  Queries with nothing to find give no row.
    """
    trees = build_trees(points)

    def search(batches):
        for rows in batches:
            for length, own in rows.groupby(rows["vector"].map(len)):
                asked = np.array(own["vector"].tolist(), np.int64).reshape(len(own), length)
                best: list[list[tuple[int, int]]] = [[] for _ in range(len(own))]
                for _, name in (t for t in trees if t[0] == length):
                    tree = load_tree(name)
                    for i, bounds in enumerate(tree.bounds(asked)):
                        tree.search(asked[i], int(own["id"].iloc[i]), bounds, best[i], k)
                yield pd.DataFrame([(q, rank, i, -score) for q, found in zip(own["id"].tolist(), best)
                                    for rank, (score, i) in enumerate(found, 1)],
                                   columns=["query_id", "rank", "vec_id", "score"])

    blocks = queries.count() // BLOCK_ROWS + 1
    return queries.repartition(blocks, F.xxhash64("id", "vector")).mapInPandas(
        search, "query_id long, rank int, vec_id long, score long")


def vector_search_job(spark: SparkSession, root: str) -> DataFrame:
    """For every fiftieth vector, the five others with the largest inner products."""
    points = whole_numbers(spark.read.parquet(f"{root}/embeddings.parquet"), "vec_id", "embedding", SCALE)
    return largest_products(points, points.where("id % 50 = 0"), 5)

"""Connected components of a graph given as a table of links.

Two steps alternate: every node links its larger neighbours to its smallest
neighbour, then itself and its smaller neighbours to the smallest of those.
Each keeps what is connected and shortens paths, so a chain of n links takes
about log n rounds, not n, and the number of links never grows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from emporium.session import ensure_checkpoint_dir


def _relink(links: DataFrame, keep_smallest: bool) -> DataFrame:
    """Link the neighbours ``b`` of each ``a`` to the smallest of them, or to ``a`` if that is smaller."""
    least = links.groupBy("a").agg(F.min("b").alias("least"))
    if keep_smallest:
        moved = links.join(least, "a").where("b <> least").select(F.col("b").alias("a"), F.col("least").alias("b"))
        return moved.unionByName(least.select("a", F.col("least").alias("b"))).distinct()
    least = least.select("a", F.least("a", "least").alias("least"))
    return links.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()


def connected_components(links: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """``node`` and ``component``, the smallest node it is connected to, for every node that has a link.

    Links have no direction; links with a null end or between a node and itself are ignored.
    """
    ensure_checkpoint_dir(links.sparkSession)
    larger, smaller = F.greatest(F.col(a), F.col(b)), F.least(F.col(a), F.col(b))
    current = (links.where(F.col(a) != F.col(b)).select(larger.alias("a"), smaller.alias("b")).distinct().checkpoint())
    seen = None
    while True:
        both = current.unionByName(current.select(F.col("b").alias("a"), F.col("a").alias("b")))
        current = _relink(_relink(both, keep_smallest=False), keep_smallest=True).checkpoint()
        state = current.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("a", "b"))).first()
        if state == seen:
            break
        seen = state
    roots = current.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return current.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(roots)

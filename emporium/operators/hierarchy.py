"""Category trees stored as adjacency lists.

Roots have a NULL parent.  The tree is walked *down* from the roots with a
recursive CTE, so categories caught in a parent cycle are never reached and
the recursion ends after as many steps as the tree is deep.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

_TREE_SQL = """
WITH RECURSIVE tree(category_id, root_category_id, depth) AS (
    SELECT category_id, category_id, 0 FROM {cats} WHERE parent_category_id IS NULL
    UNION ALL
    SELECT c.category_id, t.root_category_id, t.depth + 1
    FROM {cats} c JOIN tree t ON c.parent_category_id = t.category_id
)
SELECT category_id, root_category_id, depth FROM tree
"""

_PATHS_SQL = """
WITH RECURSIVE paths(ancestor_id, category_id) AS (
    SELECT category_id, category_id FROM {reach}
    UNION ALL
    SELECT p.ancestor_id, c.category_id
    FROM {cats} c JOIN paths p ON c.parent_category_id = p.category_id
)
SELECT ancestor_id, category_id FROM paths
"""


def _edges(categories: DataFrame) -> DataFrame:
    return categories.select("category_id", "parent_category_id").distinct()


def category_roots(spark: SparkSession, categories: DataFrame) -> DataFrame:
    """``category_id, root_category_id, depth`` for every category reachable from a root."""
    return spark.sql(_TREE_SQL, cats=_edges(categories))


def with_roots(spark: SparkSession, categories: DataFrame) -> DataFrame:
    """Every category with its root and depth; NULL for categories that reach no root."""
    roots = category_roots(spark, categories)
    return categories.join(roots, "category_id", "left")


def ancestor_pairs(spark: SparkSession, categories: DataFrame) -> DataFrame:
    """``(ancestor_id, category_id)`` for every reachable category and each of its
    ancestors, itself included."""
    reach = category_roots(spark, categories).select("category_id")
    return spark.sql(_PATHS_SQL, cats=_edges(categories), reach=reach)

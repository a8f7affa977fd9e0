"""State that loads and numbering depend on: existing tables, cutoffs, ranges and deep trees."""

import os
import tempfile
import time

import pytest
from pyspark.sql import functions as F

from emporium.operators.components import connected_components
from emporium.operators.hierarchy import category_roots
from emporium.sources.lake import table_exists
from emporium.sources.tables import ShopTables

from tests.compare import data_dir


def test_only_a_missing_or_empty_folder_counts_as_absent(spark):
    folder = tempfile.mkdtemp(prefix="tables-", dir="/tmp")
    assert not table_exists(spark, f"{folder}/none")
    assert not table_exists(spark, folder)
    with open(f"{folder}/part-0.parquet", "w") as broken:
        broken.write("not a table")
    with pytest.raises(Exception):
        table_exists(spark, folder)


def test_deep_category_trees_and_cycles(spark):
    ShopTables(spark, data_dir("sf0.001"))
    chain = [(i, i - 1 if i else None) for i in range(150)] + [(900, 901), (901, 900)]
    roots = category_roots(spark, spark.createDataFrame(chain, "category_id int, parent_category_id int"))
    assert tuple(roots.agg(F.count("*"), F.max("depth"), F.max("root_category_id")).first()) == (150, 149, 0)


def test_components_of_a_chain_a_star_and_a_loner(spark):
    links = [(i, i + 1) for i in range(1, 60)] + [(100, i) for i in range(101, 140)] + [(500, 500), (None, 3)]
    found = connected_components(spark.createDataFrame(links, "a long, b long")).groupBy("component").count()
    assert sorted(map(tuple, found.collect())) == [(1, 60), (100, 40)]

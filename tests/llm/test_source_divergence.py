"""Sources compared term by term: equal to the SQL statement, and to itself however rows are spread."""

import duckdb
import pytest

from emporium.llm import source_divergence

from tests.compare import assert_same_rows, data_dir, rows_of_duck, rows_of_spark

SCHEMA = "lang string, source string, text string, term string, rank int"


def expected(documents):
    con = duckdb.connect()
    con.register("documents", documents)
    return rows_of_duck(con, source_divergence.SOURCE_DIVERGENCE_SQL)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_tables_match_the_statement(spark, folder):
    got = source_divergence.source_divergence_job(spark, data_dir(folder))
    want = expected(duckdb.read_parquet(f"{data_dir(folder)}/documents.parquet").arrow())
    assert_same_rows(rows_of_spark(got), want, got.columns)


def test_odd_rows_and_small_stripes(spark, monkeypatch):
    # Made up for this test: ties, nulls, empty groups, terms at the edges of texts, and columns with clashing names.
    rows = [("en", s, t, "x", 1) for s in ("a", "b", None) for t in ("Same word", "wORD same", "çà word9word")] * 11
    rows += [(None, "a", None, None, None), (None, "b", "", None, None), ("de", "only", "word " * 5000, None, None)]
    docs = spark.createDataFrame(rows, SCHEMA)
    want = expected(docs.toArrow())
    assert_same_rows(rows_of_spark(source_divergence.audit_sources(docs)), want)
    monkeypatch.setattr(source_divergence, "HELD_ROWS", 1)
    assert_same_rows(rows_of_spark(source_divergence.audit_sources(docs.repartition(7))), want)
    assert source_divergence.audit_sources(docs.limit(0)).count() == 0


def test_shares_stay_exact_for_large_counts():
    import numpy as np

    counts = np.array([0, 7, 10 ** 13, 8 * 10 ** 15], np.int64)
    total, terms = 8 * 10 ** 15, 10 ** 9
    want = [1 + 10 ** 9 * (int(c) + 5) // (total + 5 * terms) for c in counts]
    assert source_divergence.shares(counts, np.int64(total), terms, 5).tolist() == want

"""The corpus pipeline on a few documents made up for this test."""

import random

import pytest

import corpus_pipeline
from emporium.session import new_run_dir

rng = random.Random(1)
WORDS = ["".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=6)) for _ in range(3000)]


def text(count=80):
    return " ".join(rng.choices(WORDS, k=count))


PASSAGE, COPIED, LINE = text(20), text(), "A line that stands in many documents"
DOCUMENTS = {i: text() for i in range(20)} | {
    20: COPIED, 21: COPIED + " end", 22: text(40) + " " + PASSAGE, 23: f"{text()}\n{LINE}", 24: f"{text()}\n{LINE}", 25: f"{text()}\n{LINE}"}


@pytest.mark.parametrize("toxic", [(), (0,), (1,)])
def test_only_copies_and_benchmark_text_go(spark, toxic):
    root = new_run_dir(spark, "corpus")
    rows = [(i, t, i, "own") for i, t in DOCUMENTS.items()]
    spark.createDataFrame(rows, "doc_id long, text string, n_lines int, row string").write.parquet(f"{root}/documents.parquet")
    labels = [(i, label) for i in range(20) for label in toxic]
    spark.createDataFrame(labels, "doc_id long, toxic int").write.parquet(f"{root}/labels.parquet")
    spark.createDataFrame([("b", PASSAGE)], "item_id string, text string").write.parquet(f"{root}/benchmark.parquet")
    out = {r.doc_id: r for r in corpus_pipeline.run(spark, root).collect()}
    assert set(out) == set(DOCUMENTS) - {21, 22}
    assert all(r.n_lines == i and r.row == "own" and len(r.ids) == r.n_tokens > 0 for i, r in out.items())
    assert [LINE in out[i].text for i in (23, 24, 25)] == [False, False, True]


def test_no_documents_stay_none(spark):
    root = new_run_dir(spark, "corpus")
    spark.createDataFrame([], "doc_id long, text string").write.parquet(f"{root}/documents.parquet")
    spark.createDataFrame([], "doc_id long, toxic int").write.parquet(f"{root}/labels.parquet")
    spark.createDataFrame([], "item_id string, text string").write.parquet(f"{root}/benchmark.parquet")
    assert corpus_pipeline.run(spark, root).count() == 0

"""Archives and vector search against brute force on small tables with odd rows."""

import numpy as np

from emporium.llm import vector_search, web_archives
from emporium.llm.perfect_hash import PerfectHash
from emporium.session import new_run_dir


def test_archives_store_equal_payloads_once(spark):
    pages = [(1, "http://a/ä b", "<p>one\r\n\r\nWARC/1.1</p>"), (2, None, None), (3, "http://c", "<p>one\r\n\r\nWARC/1.1</p>"),
             (4, "http://d\r\nX: y", ""), (5, "http://e", "ü" * 5000)]
    path = new_run_dir(spark, "test-archives")
    web_archives.write_archives(spark.createDataFrame(pages, "page_id long, url string, html string"), path)
    out = {r.page: r for r in web_archives.read_archives(spark, path).collect()}
    assert [(out[i].type, out[i].refers_to) for i in range(1, 6)] == [
        ("response", None), ("response", None), ("revisit", 1), ("revisit", 2), ("response", None)]
    for page, _, html in pages:
        payload = (html or "").encode()
        assert (out[page].size, out[page].digest) == (len(payload), web_archives.payload_digest(payload))
        assert out[page].payload is None or bytes(out[page].payload) == payload


def test_archives_take_less_room_than_their_payloads(spark):
    # Made-up pages that differ in one number each.
    pages = spark.range(0, 200, 1, 1).selectExpr("id AS page_id", "'http://a/' || id AS url", "repeat('<p>some text</p>', 500) || id AS html")
    path = new_run_dir(spark, "test-archives")
    web_archives.write_archives(pages, path)
    stored = spark.read.format("binaryFile").load(path).selectExpr("sum(length)").first()[0]
    read = web_archives.read_archives(spark, path)
    assert read.where("type = 'response'").count() == 200
    assert stored < read.selectExpr("sum(size)").first()[0] / 5


def test_search_finds_the_largest_products(spark):
    random = np.random.default_rng(2)
    vectors = [(i, [float(x) for x in random.normal(size=6)]) for i in range(900)]
    vectors += [(i, [0.5] * 6) for i in range(900, 1300)]
    odd = [(2000, None), (2001, [None] * 6), (2002, [float("nan")] * 6), (2003, [1.0, 2.0]), (2004, [float("inf")] * 6)]
    points = vector_search.whole_numbers(spark.createDataFrame(vectors + odd, "vec_id long, v array<double>"), "vec_id", "v", 256)
    got = vector_search.largest_products(points, points.where("id % 50 = 0"), 5).collect()
    whole = np.floor(np.array([v for _, v in vectors]) * 256).astype(int)
    expected = set()
    for query in range(0, 1300, 50):
        scores = whole @ whole[query]
        best = [i for i in np.lexsort((np.arange(1300), -scores)).tolist() if i != query][:5]
        expected |= {(query, rank, i, int(scores[i])) for rank, i in enumerate(best, 1)}
    assert {tuple(r) for r in got} == expected


def test_perfect_hash_gives_every_key_its_own_slot():
    keys = np.random.default_rng(1).integers(0, 1 << 62, 50_000).astype(np.uint64)
    slots = PerfectHash.build(keys, keys).slots(keys, keys)
    assert sorted(slots.tolist()) == list(range(len(keys)))

"""Text operators against brute force on small tables with null, empty, long, repeated and odd rows."""

import glob
import os
import re
from collections import OrderedDict, defaultdict

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from emporium.llm import (byte_pairs, class_model, decontamination, line_dedup, near_duplicates, perfect_hash, shared_files,
                          sharding, token_files, toxicity)
from emporium.session import new_run_dir

# All texts here are made up for the tests.
PASSAGE = " ".join(f"word{i}" for i in range(40))
TEXTS = [
    None, "", "   ", "one", "One  two,\tthree.\n\nfour's <|endoftext|> 12345 ÀÉ ñandú \x1c 日本語 aaaaaaa", PASSAGE, PASSAGE,
    PASSAGE + " and an end", "A line that many documents share\nown 1", "a line that many documents SHARE  \nown 2",
    "A line that many documents share\nown 3\n", "x" * 3000, "long text " * 4000 + PASSAGE, "!!! ???"]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, None if i % 3 == 0 else f"s{i % 2}", -1) for i, t in enumerate(TEXTS)]
    return spark.createDataFrame(rows, "doc_id long, text string, source string, n_lines int").repartition(3)


def words(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").lower())


def test_every_character_splits_words_as_in_the_library():
    path = byte_pairs.default_vocabulary()
    library, own = Tokenizer.from_file(path), byte_pairs.BytePairs(path)
    texts = [f"a{chr(c)}'s {chr(c)}" for c in range(0x110000) if not 0xD800 <= c < 0xE000]
    for begin in range(0, len(texts), 100_000):
        part = texts[begin:begin + 100_000]
        ids, lengths = own.encode(part)
        want = [e.ids for e in library.encode_batch_fast(part, add_special_tokens=False)]
        assert lengths.tolist() == list(map(len, want))
        assert ids.tolist() == [i for own_ids in want for i in own_ids]


def test_byte_pairs_equal_the_library_and_decode_back(docs):
    path = byte_pairs.default_vocabulary()
    library = Tokenizer.from_file(path)
    coded = byte_pairs.encode_texts(docs, path)
    for row in byte_pairs.decode_ids(coded, path, text="back").collect():
        ids = library.encode(row.text or "", add_special_tokens=False).ids
        assert (row.ids, row.back) == (ids, library.decode(ids, skip_special_tokens=False))


def test_token_files_return_each_document_by_key(spark, docs):
    path = new_run_dir(spark, "test-tokens")
    name = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    token_files.write_token_files(docs, path, name)
    asked = docs.select("doc_id").union(spark.createDataFrame([(999,), (3,)], "doc_id long"))
    found = {r.key: r for r in token_files.fetch_documents(spark, path, asked).collect()}
    library, start = Tokenizer.from_file(name), 0
    for i, text in enumerate(TEXTS):
        ids = library.encode(text or "", add_special_tokens=False).ids + [1]
        assert (found[i].start, np.frombuffer(found[i].ids, "<u4").tolist()) == (start, ids)
        start += len(ids)
    assert len(found) == len(TEXTS)


def test_repeated_lines_stay_in_the_last_document_only(docs):
    out = {r.doc_id: r for r in line_dedup.drop_repeated_lines(docs).collect()}
    assert [out[i].text for i in (8, 9, 10)] == ["own 1", "own 2", TEXTS[10]]
    assert (out[0].text, out[0].n_lines, out[0].n_dropped) == ("", 1, 0)
    assert [out[i].n_dropped for i in (5, 6, 8, 10)] == [0, 0, 1, 0]
    assert len(out) == len(TEXTS)


def test_line_dedup_equals_a_plain_count(spark):
    random = np.random.default_rng(17)
    pool = [f"{'  ' * (i % 3)}Line number {i} of {'many words' if i % 4 else 'a'}" for i in range(60)] + ["", "short"]
    texts = ["\n".join(random.choice(pool, random.integers(1, 12))) for _ in range(80)] + [None, ""]
    holders = defaultdict(set)
    keys = [[line.strip(" \t\n\v\f\r").lower() for line in (t or "").split("\n")] for t in texts]
    for i, own in enumerate(keys):
        for line in own:
            holders[line].add(i)
    goes = [[len(k) >= 20 and len(holders[k]) >= 3 and max(holders[k]) != i for k in own] for i, own in enumerate(keys)]
    want = [("\n".join(line for line, out in zip((t or "").split("\n"), own) if not out), len(own), sum(own))
            for t, own in zip(texts, goes)]
    got = line_dedup.drop_repeated_lines(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(3))
    assert [(r.text, r.n_lines, r.n_dropped) for r in sorted(got.collect())] == want
    assert sum(own for _, _, own in want) > 50


def test_an_index_larger_than_memory_is_read_once_for_many_keys(spark, monkeypatch):
    path = new_run_dir(spark, "test-index")
    table = spark.range(1000).selectExpr("xxhash64(id) AS key", "xxhash64(id, 1) AS check", "id AS value")
    shards = perfect_hash.build_index(table, path, ["value"], shard_rows=100)
    rows, reads = table.toPandas(), []
    monkeypatch.setattr(perfect_hash, "_LOADED", OrderedDict())
    monkeypatch.setattr(perfect_hash, "read_whole", lambda name: reads.append(name) or shared_files.read_whole(name))
    index = perfect_hash.Index(path, shards, keep=4)
    for want in (10, 16):  # the second time, four shards are still in memory
        found = index.find(rows.key.to_numpy().view(np.uint64), rows.check.to_numpy().view(np.uint64), {"value": np.int64})
        assert found["found"].all() and (found["value"] == rows.value).all()
        assert (shards, len(reads)) == (10, want)


def test_only_shards_of_the_index_in_use_stay_in_memory(spark, monkeypatch):
    table = spark.range(1000).selectExpr("xxhash64(id) AS key", "xxhash64(id, 1) AS check", "id AS value")
    rows = table.toPandas()
    monkeypatch.setattr(perfect_hash, "_LOADED", OrderedDict())
    for _ in range(3):
        path = new_run_dir(spark, "test-index")
        index = perfect_hash.Index(path, perfect_hash.build_index(table, path, ["value"], shard_rows=250))
        found = index.find(rows.key.to_numpy().view(np.uint64), rows.check.to_numpy().view(np.uint64), {"value": np.int64})
        assert (found["value"] == rows.value).all()
        assert sorted(perfect_hash._LOADED) == [f"{path}/{shard:06d}.npz" for shard in range(4)]


def test_benchmark_passages_are_found(spark, docs):
    items = [("a", " ".join(f"WORD{i}" for i in range(10, 30))), ("b", "ñandú"), ("c", None), ("d", "")]
    out = {r.doc_id: r for r in decontamination.find_passages(
        docs, spark.createDataFrame(items, "item_id string, text string")).collect()}
    for i, text in enumerate(TEXTS):
        own, hit, found = words(text), set(), set()
        for name, item in items:
            item = words(item)
            size = min(13, len(item))
            for p in range(len(item) - size + 1 if size else 0):
                for q in range(len(own) - size + 1):
                    if own[q:q + size] == item[p:p + size]:
                        hit |= set(range(q, q + size))
                        found.add(name)
        assert (out[i].n_words, out[i].n_hit, out[i]["items"]) == (len(own), len(hit), sorted(found))
    assert (out[5].match_begins, out[5].match_ends) == ([10], [30])


def test_many_benchmark_blocks_find_the_same_as_one(spark, docs, monkeypatch):
    items = spark.createDataFrame([(f"i{n}", " ".join(f"word{i}" for i in range(n, n + 15))) for n in range(25)],
                                  "item_id string, text string")
    one = sorted(map(str, decontamination.find_passages(docs, items).collect()))
    monkeypatch.setattr(decontamination, "BLOCK_BYTES", 200)
    assert len(decontamination.write_blocks(items, "item_id", "text")) > 6
    assert sorted(map(str, decontamination.find_passages(docs, items).collect())) == one


def test_touching_passages_of_two_items_stay_apart(spark):
    items = {k: [f"{k}{i}" for i in range(20)] for k in "ab"}
    text = " ".join(["start", *items["a"][3:], *items["b"], "end"])
    found = decontamination.find_passages(
        spark.createDataFrame([(text,)], "text string"),
        spark.createDataFrame([(k, " ".join(words)) for k, words in items.items()], "item_id string, text string")).first()
    assert (found.match_begins, found.match_ends) == ([1, 18], [18, 38])
    assert (found.match_items, found.match_item_begins, found.n_hit) == (["a", "b"], [3, 0], 37)


def test_near_duplicates_equal_all_pairs(spark):
    random = np.random.default_rng(3)
    texts = []
    for group in range(6):
        base = [f"g{group}w{i}" for i in range(60)]
        for copy in range(5):
            own = list(base)
            for at in random.integers(0, 60, copy % 4):
                own[at] = f"new{random.integers(1 << 30)}"
            texts.append(" ".join(own))
    texts += TEXTS
    got = {r.id: r for r in near_duplicates.near_duplicates(
        spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()}
    sets = [{tuple(w[i:i + 5]) for i in range(max(1, len(w) - 4))} if (w := words(t)) else set() for t in texts]
    links = defaultdict(set)
    for i, a in enumerate(sets):
        for j, b in enumerate(sets):
            if i != j and a and b and len(a & b) >= 0.8 * len(a | b):
                links[i].add(j)
    assert [got[i].n_links for i in range(len(texts))] == [len(links[i]) for i in range(len(texts))]
    assert all(got[i].class_id == got[j].class_id for i in links for j in links[i])
    assert sum(r.keep for r in got.values()) == len({r.class_id for r in got.values()})


def test_prefixes_shorten_until_the_target_recall():
    for similarity, recall in ((0.8, 0.997), (0.8, 0.99), (0.7, 0.99), (0.6, 0.95)):
        levels = near_duplicates.matched_levels(similarity, recall)
        missed = [1 - similarity ** n for n in levels]
        assert max(levels) - min(levels) <= 1
        assert 1 - np.prod(missed) >= recall
        longer = levels.index(max(levels)) - 1
        missed[longer] = 1 - similarity ** (levels[longer] + 1)
        assert 1 - np.prod(missed) < recall


def test_near_duplicates_in_many_blocks_with_null_and_repeated_keys(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "BLOCK_ROWS", 8)
    random = np.random.default_rng(11)
    large = [" ".join(w if random.random() > 0.02 else f"odd{random.integers(1 << 30)}" for w in PASSAGE.split()) for _ in range(60)]
    lone = []
    for pair in range(150):  # 33 or 32 of 41 shingles: just above and just below the threshold
        base = [f"p{pair}w{i}" for i in range(45)]
        lone += [" ".join(base), " ".join(base[:-8] if pair % 2 else base[:-9])]
    texts = large + lone + large[:2]
    keys = [None if i == 0 else i for i in range(len(texts) - 2)] + [None, 1]
    got = near_duplicates.near_duplicates(spark.createDataFrame(list(zip(keys, texts)), "doc_id long, text string")).collect()
    sets = [{tuple(w[i:i + 5]) for i in range(len(w) - 4)} for w in map(words, texts)]
    want = {i: [j for j, b in enumerate(sets) if i != j and len(a & b) >= 0.8 * len(a | b)] for i, a in enumerate(sets)}
    assert len(got) == len(texts)
    links = defaultdict(list)
    for row in got:
        links[row.id].append(row.n_links)
    assert [links[i] for i in (None, 1)] == [[len(want[0])] * 2, [len(want[1])] * 2]
    assert all(links[i] == [len(want[i])] for i in range(2, len(large)))
    found = sum(links[i][0] for i in range(len(large), len(keys) - 2))
    assert found >= 0.97 * sum(len(want[i]) for i in range(len(large), len(keys) - 2)) > 0
    assert {r.class_id for r in got if r.id is None} == {None}


def test_shards_are_even_and_gapless(spark, docs):
    rows = sharding.interleave_sources(docs.drop("text"), shards=4).toPandas()
    sizes = rows.groupby("shard").size()
    assert sizes.max() - sizes.min() <= 1 and len(rows) == len(TEXTS)
    assert all(sorted(own) == list(range(len(own))) for _, own in rows.groupby("shard")["slot"])
    assert sharding.interleave_sources(docs.where("false").drop("text")).count() == 0


def test_toxicity_separates_made_up_insults(spark):
    random = np.random.default_rng(5)
    plain = [f"calm{i}" for i in range(80)]
    rows = [(" ".join([*random.choice(plain, 30), *(["blockhead"] if i % 2 else [])]), i % 2) for i in range(400)]
    model = toxicity.train(spark.createDataFrame(rows, "text string, label int"))
    asked = [" ".join(plain[:30]) + end for end in ("", " blockhead", " blockheads")] + [None, ""]
    scores = {r.text: r.score for r in toxicity.score_texts(
        spark.createDataFrame([(t,) for t in asked], "text string"), model).collect()}
    assert scores[asked[0]] < 0.5 < min(scores[asked[1]], scores[asked[2]])
    assert 0 <= scores[None] == scores[""] <= 1


def test_class_model_counts_and_beats_word_shares(spark):
    random = np.random.default_rng(7)
    lists = [[f"{k}{i}" for i in range(30)] for k in "abcd"]
    texts = [" ".join(random.choice(lists[(i + j) % 4]) for j in range(40)) for i in range(300)]
    model = class_model.train(spark.createDataFrame([(t,) for t in texts[:200]] + [(None,)], "text string"))
    assert (model.total, model.distinct) == (200 * 41 + 1, 121)
    out = class_model.score_texts(spark.createDataFrame([(t,) for t in texts[200:] + [None, "never seen"]], "text string"),
                                  model).toPandas().set_index("text")
    assert (out.loc[texts[200:], "score"] > out.loc[texts[200:], "base_score"]).all()
    assert tuple(out.loc["never seen", ["n_tokens", "n_known"]]) == (3, 1)


def test_class_model_learns_from_empty_missing_and_repeated_texts(spark):
    for texts, total, distinct in (([], 0, 0), ([None, "", "  "], 3, 1), (["one two", "one two", None], 7, 3)):
        model = class_model.train(spark.createDataFrame([(t,) for t in texts], "text string"))
        assert (model.total, model.distinct) == (total, distinct)
        n, classes = model.look_up(class_model.tokens(pa.array(["one two other"]))[0])
        assert n.tolist() == [texts.count("one two"), texts.count("one two"), 0, len(texts)]
        assert ((classes < class_model.CLASSES) == (n > 0)).all()


def test_an_index_of_a_known_size_computes_its_table_once(spark):
    computed = spark.sparkContext.accumulator(0)

    def count(batches):
        for batch in batches:
            computed.add(batch.num_rows)
            yield batch

    path = f"{new_run_dir(spark, 'index')}/shards"
    table = spark.range(1000).selectExpr("id AS key", "id AS check", "id * 2 AS value").mapInArrow(count, "key long, check long, value long")
    shards = perfect_hash.build_index(table, path, ["value"], shard_rows=300, rows=1000)
    assert (shards, computed.value) == (4, 1000)
    keys = np.arange(1001, dtype=np.uint64)
    found = perfect_hash.Index(path, shards).find(keys, keys, {"value": np.int64})
    assert found["found"].tolist() == [True] * 1000 + [False] and found["value"][:1000].tolist() == list(range(0, 2000, 2))


def test_rare_words_find_their_classes_beside_other_rare_words(spark):
    random = np.random.default_rng(9)
    # Words of four lists take turns. Each list has a few frequent words; nine in ten tokens are rare words.
    word = lambda k: f"{'abcd'[k % 4]}{random.integers(5) if random.random() < 0.1 else 100 + random.integers(2000)}"
    texts = [" ".join(word(i + j) for j in range(100)) for i in range(600)]
    model = class_model.train(spark.createDataFrame([(t,) for t in texts], "text string"))
    rare = np.unique([w for t in texts for w in t.split() if len(w) > 3])
    classes = model.look_up(class_model.tokens(pa.array([" ".join(rare)]))[0][:-1])[1]
    lists = np.array(["abcd".index(w[0]) for w in rare])
    # The share of words whose class mostly holds words of their own list.
    together = np.bincount(classes * 4 + lists, minlength=64).reshape(-1, 4)
    assert together.max(1).sum() > 0.95 * len(rare)


def test_frequent_words_are_those_of_the_whole_corpus(spark):
    # "often" makes up 12 % of all tokens, but only 9 % of those in one of the two partitions.
    texts = [" ".join(["often"] * often + [f"{often}x{i}" for i in range(99 - often)]) for often in (15, 9)]
    chunks = class_model.number_tokens(spark.createDataFrame([(t,) for t in texts], "text string").repartition(2))
    found = class_model.frequent_words(class_model.count_words(chunks), 200, 0.12)
    assert found.tolist() == class_model.tokens(pa.array(["often"]))[0][:1].tolist()


def test_chunks_are_stored_in_row_groups_of_few_rows(spark):
    texts = spark.range(0, 5, 1, 1).select(F.expr("array_join(transform(sequence(1, 1100000), x -> hash(x, id)), ' ')").alias("text"))
    path = new_run_dir(spark, "chunks")
    class_model.write_chunks(texts, path)
    (file,) = glob.glob(f"{path}/*.parquet")
    stored = pq.read_metadata(file)
    assert stored.num_rows == 5
    assert max(stored.row_group(i).num_rows for i in range(stored.num_row_groups)) <= 2

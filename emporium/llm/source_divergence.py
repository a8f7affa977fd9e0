"""How differently the sources of a language use its words.

Every task folds whole documents into stripes held in memory: per language and
term, the documents that hold it and its occurrences by source.  A full set of
stripes is spilled, and stripes of a term are merged after one shuffle.  From a
merged stripe alone follow a term's shares in all sources, so one more pass over
the stripes adds up how far the sources diverge.

Shares are whole billionths and all arithmetic is exact, so results do not
depend on how the documents are spread.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F

from emporium.llm.arrow_columns import bound_batches, slices, text_bytes
from emporium.llm.words import ALPHANUMERIC, LOWER
from emporium.session import new_run_dir

MIN_DOCUMENTS = 30
SMOOTHING = 5
TOP_TERMS = 50
# Rows of (language, term, source) that a task holds before it spills them.
HELD_ROWS = 1_000_000
# Up to so many sources of all languages go to every executor; more are joined by a shuffle.
BROADCAST_GROUPS = 200_000

# Letters: ASCII letters and everything beyond ASCII.
LETTERS = ALPHANUMERIC.copy()
LETTERS[48:58] = False

KEYS = ["lang", "term", "source"]


def split_terms(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """All terms of all texts in a row, A-Z as a-z, and the number of terms in each text."""
    data, at = text_bytes(texts)
    data = LOWER[data]
    inside = np.concatenate((LETTERS[data], [False]))
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    begins[at[:-1]] = inside[at[:-1]]  # a term ends with its text
    ordinal = np.cumsum(begins)
    lengths = np.bincount(ordinal[inside], minlength=int(ordinal[-1]) + 1)[1:]
    offsets = np.concatenate(([0], np.cumsum(lengths))).astype(np.int32)
    terms = pa.StringArray.from_buffers(len(lengths), pa.py_buffer(offsets), pa.py_buffer(data[inside[:-1]].tobytes()))
    return terms, np.diff(np.concatenate(([0], ordinal))[at])


def count_terms(part: pa.RecordBatch) -> pa.Table:
    """Per language, term and source: the documents that hold the term, and its occurrences."""
    terms, counts = split_terms(part.column("text"))
    coded = terms.dictionary_encode()
    size = max(1, len(coded.dictionary))
    in_document, n = np.unique(np.repeat(np.arange(part.num_rows), counts) * size + coded.indices.to_numpy(),
                               return_counts=True)
    lang, source = (part.column(c).dictionary_encode() for c in ("lang", "source"))
    group = lang.indices.to_numpy().astype(np.int64) * len(source.dictionary) + source.indices.to_numpy()
    keys, row = np.unique(group[in_document // size] * size + in_document % size, return_inverse=True)
    group, term = keys // size, keys % size
    return pa.table({
        "lang": lang.dictionary.take(pa.array(group // max(1, len(source.dictionary)))),
        "term": coded.dictionary.take(pa.array(term)),
        "source": source.dictionary.take(pa.array(group % max(1, len(source.dictionary)))),
        "documents": np.bincount(row, minlength=len(keys)),
        "n": np.bincount(row, n, len(keys)).astype(np.int64)})


def merge_counts(tables: list[pa.Table]) -> pa.Table:
    merged = pa.concat_tables(tables).group_by(KEYS, use_threads=False).aggregate([("documents", "sum"), ("n", "sum")])
    return merged.rename_columns({"documents_sum": "documents", "n_sum": "n"})


def to_stripes(counts: pa.Table) -> list[pa.RecordBatch]:
    """One row for each language and term, with a list of its sources."""
    order = pc.sort_indices(counts, [("lang", "ascending"), ("term", "ascending")])
    counts = counts.take(order).combine_chunks()
    lang, term, source, documents, n = (counts.column(c).combine_chunks() for c in (*KEYS, "documents", "n"))
    new = np.ones(len(lang), bool)
    new[1:] = np.any([pc.not_equal(c[1:], c[:-1]).to_numpy(zero_copy_only=False) for c in (lang, term)], axis=0)
    first = np.flatnonzero(new)
    sources = pa.ListArray.from_arrays(
        pa.array(np.append(first, len(lang)).astype(np.int32)),
        pa.StructArray.from_arrays([source, documents, n], ["source", "documents", "n"]))
    stripes = pa.table({"lang": lang.take(pa.array(first)), "term": term.take(pa.array(first)), "sources": sources})
    return stripes.to_batches(max_chunksize=50_000)


def _group(column: str) -> Column:
    return F.coalesce(F.col(column).cast("string"), F.lit(""))


def merged_stripes(docs: DataFrame, lang: str, source: str, text: str, min_documents: int) -> DataFrame:
    """The terms that enough documents of a language hold: ``lang``, ``term``, ``sources`` (with ``source`` and ``n``)."""
    bound_batches(docs.sparkSession)

    def fold(batches):
        held, rows = [], 0
        for part in slices(batches, "text"):
            held.append(count_terms(part))
            rows += held[-1].num_rows
            if rows > HELD_ROWS:
                held = [merge_counts(held)]
                rows = held[0].num_rows
                if rows > HELD_ROWS // 2:
                    yield from to_stripes(held[0])
                    held, rows = [], 0
        if rows:
            yield from to_stripes(merge_counts(held))

    stripes = docs.select(_group(lang).alias("lang"), _group(source).alias("source"), F.col(text).alias("text")).mapInArrow(
        fold, "lang string, term string, sources array<struct<source:string,documents:long,n:long>>")
    # Stripes are shuffled once; both groupings below work within the partitions this makes.
    counts = (stripes.repartition("lang", "term").select("lang", "term", F.inline("sources"))
              .groupBy(*KEYS).agg(F.sum("documents").alias("documents"), F.sum("n").alias("n")))
    return (counts.groupBy("lang", "term")
            .agg(F.sum("documents").alias("documents"), F.collect_list(F.struct("source", "n")).alias("sources"))
            .where(F.col("documents") >= min_documents).select("lang", "term", "sources"))


def shares(counts: np.ndarray, totals: np.ndarray, terms: int, smoothing: int) -> np.ndarray:
    """1 + floor(10^9 * (count + smoothing) / (total + smoothing * terms)), exact for totals below 9 * 10^15."""
    rest, below = counts + smoothing, totals + smoothing * terms
    share = np.zeros(np.broadcast(rest, below).shape, np.int64)
    for _ in range(3):  # three decimal digits at a time, so that nothing overflows
        rest = rest * 1000
        share = share * 1000 + rest // below
        rest = rest % below
    return share + 1


def diverge(rows: pa.Table, smoothing: int, top: int) -> pa.Table:
    """What some terms of one language add to the divergence of its sources, and the terms each source favours."""
    groups = rows.column("groups")[0].as_py()
    names = pa.array([g["source"] for g in groups], pa.string())
    totals = np.array([g["n"] for g in groups], np.int64)
    known = rows.filter(pc.is_valid(rows.column("term")))
    terms = known.column("term").combine_chunks()
    sources = known.column("sources").combine_chunks()
    flat = sources.flatten()
    counts = np.zeros((len(terms), len(names)), np.int64)
    at = np.repeat(np.arange(len(terms)), sources.value_lengths().to_numpy(zero_copy_only=False))
    counts[at, pc.index_in(flat.field("source"), names).to_numpy(zero_copy_only=False)] = flat.field("n").to_numpy()
    vocabulary = rows.column("terms")[0].as_py()
    own = shares(counts, totals, vocabulary, smoothing) if vocabulary else counts
    whole = shares(counts.sum(1), totals.sum(), vocabulary, smoothing) if vocabulary else counts.sum(1)

    order = np.empty(len(terms), np.int64)
    order[pc.array_sort_indices(terms).to_numpy()] = np.arange(len(terms))
    parts, items, values, of = [], [], [], []
    for s in range(len(names)):
        others = np.flatnonzero(np.arange(len(names)) != s)
        items.append(names.take(pa.array(others)))
        values.append(np.abs(own - own[:, s:s + 1]).sum(0)[others])
        above = np.flatnonzero((counts[:, s] > 0) & (own[:, s] > whole))
        gain = own[above, s] - whole[above]
        best = np.lexsort((order[above], -gain))[:top]
        items.append(terms.take(pa.array(above[best])))
        values.append(gain[best])
        parts += ["pair"] * len(others) + ["term"] * len(best)
        of.append(np.full(len(others) + len(best), s))
    return pa.table({"lang": pa.array([rows.column("lang")[0].as_py()] * len(parts), pa.string()),
                     "source": names.take(pa.array(np.concatenate(of))), "part": pa.array(parts, pa.string()),
                     "item": pa.concat_arrays(items), "value": np.concatenate(values)})


def audit_sources(docs: DataFrame, lang: str = "lang", source: str = "source", text: str = "text",
                  min_documents: int = MIN_DOCUMENTS, smoothing: int = SMOOTHING, top: int = TOP_TERMS) -> DataFrame:
    """Compare the sources of every language by the terms that ``min_documents`` of its documents hold.

    Returns ``lang, source, part, item, value, rank``.  Part ``pair`` names every
    other source of the language and sums the differences between both sources'
    shares of each term, in billionths.  Part ``term`` names the ``top`` terms that a source uses
    more than its language does, with the difference.  Ranks go by value, then by
    item in the order of its UTF-8 bytes.

    Null texts, languages and sources read as empty.  Sources without terms
    are compared too; a language without common terms gives differences of 0 and no
    terms.  Every row counts as a document, repeated ones too.  No rows give no result.
    """
    spark = docs.sparkSession
    path = new_run_dir(spark, "term-stripes")
    merged_stripes(docs, lang, source, text, min_documents).write.parquet(path)
    stripes = spark.read.parquet(path)
    counted = stripes.select("lang", F.inline("sources")).groupBy("lang", "source").agg(F.sum("n").alias("n"))
    every = docs.select(_group(lang).alias("lang"), _group(source).alias("source")).distinct()
    # One row for each language: its sources, which the result pairs with each other, and the size of its vocabulary.
    groups = (every.join(counted, ["lang", "source"], "left")
              .groupBy("lang").agg(F.sort_array(F.collect_list(F.struct("source", F.coalesce("n", F.lit(0)).alias("n"))))
                                   .alias("groups"))
              .join(stripes.groupBy("lang").agg(F.count(F.lit(1)).alias("terms")), "lang", "left").fillna(0, ["terms"]))
    # Most terms belong to a few languages, so a shuffle by language would leave them to a few tasks.
    if every.limit(BROADCAST_GROUPS + 1).count() <= BROADCAST_GROUPS:
        groups = F.broadcast(groups)
    # A row without a term stands for each language, so that those without common terms are reported.
    none = groups.select("lang", F.lit(None).cast("string").alias("term"), F.array().cast(stripes.schema["sources"].dataType)
                         .alias("sources"))

    def run(batches):
        for batch in batches:
            rows = pa.Table.from_batches([batch])
            for name in pc.unique(rows.column("lang")):
                yield from diverge(rows.filter(pc.equal(rows.column("lang"), name)), smoothing, top).to_batches()

    found = stripes.unionByName(none).join(groups, "lang").mapInArrow(
        run, "lang string, source string, part string, item string, value long")
    ranked = found.groupBy("lang", "source", "part", "item").agg(F.sum("value").alias("value")).withColumn(
        "rank", F.row_number().over(Window.partitionBy("lang", "source", "part").orderBy(F.desc("value"), "item")))
    return ranked.where((F.col("part") == "pair") | (F.col("rank") <= top))


SOURCE_DIVERGENCE_SQL = r"""
WITH d AS (SELECT row_number() OVER () AS doc, coalesce(lang, '') AS lang, coalesce(source, '') AS source,
                  translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS text
           FROM documents),
w AS (SELECT doc, lang, source, unnest(regexp_extract_all(text, '[^\x00-\x40\x5B-\x60\x7B-\x7F]+')) AS term FROM d),
kept AS (SELECT lang, term FROM w GROUP BY ALL HAVING count(DISTINCT doc) >= 30),
g AS (SELECT DISTINCT lang, source FROM d),
c AS (SELECT lang, source, term, count(*) AS n FROM w GROUP BY ALL),
n AS (SELECT g.lang, g.source, kept.term, coalesce(c.n, 0) AS n
      FROM g JOIN kept USING (lang) LEFT JOIN c USING (lang, source, term)),
p AS (SELECT *, 1 + (1000000000::HUGEINT * (n + 5)) // (sum(n) OVER s + 5 * count(*) OVER s) AS p
      FROM n WINDOW s AS (PARTITION BY lang, source)),
q AS (SELECT lang, term, 1 + (1000000000::HUGEINT * (n + 5)) // (sum(n) OVER l + 5 * count(*) OVER l) AS q
      FROM (SELECT lang, term, sum(n) AS n FROM n GROUP BY ALL) WINDOW l AS (PARTITION BY lang)),
found AS (
    SELECT a.lang, a.source, 'pair' AS part, b.source AS item, coalesce(sum(abs(x.p - y.p)), 0) AS value
    FROM g a JOIN g b ON a.lang = b.lang AND a.source <> b.source
    LEFT JOIN p x ON x.lang = a.lang AND x.source = a.source
    LEFT JOIN p y ON y.lang = b.lang AND y.source = b.source AND y.term = x.term
    GROUP BY ALL
    UNION ALL
    SELECT lang, source, 'term', term, p - q FROM p JOIN q USING (lang, term) WHERE n > 0 AND p > q)
SELECT lang, source, part, item, CAST(value AS BIGINT) AS value,
       row_number() OVER (PARTITION BY lang, source, part ORDER BY value DESC, encode(item)) AS rank
FROM found QUALIFY part = 'pair' OR rank <= 50
"""


def source_divergence_job(spark: SparkSession, root: str) -> DataFrame:
    """Compare the sources of all documents, language by language."""
    return audit_sources(spark.read.parquet(f"{root}/documents.parquet").select("lang", "source", "text"))

"""Token-id files with constant-time access by document key.

A corpus is cut by ascending key into shards.  Each shard has three files:

- ``.ids``: the ids of its documents in a row, little-endian, two bytes each if the vocabulary allows, else four;
- ``.docs``: where each document begins in it, and its end (64-bit numbers);
- ``.keys``: a minimal perfect hash from document keys to positions in ``.docs``, with the key as fingerprint.

The table ``shards`` beside them has the key range and sizes of every shard.
"""

from __future__ import annotations

import os
import re
from array import array
from functools import lru_cache
from itertools import chain

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, functions as F
from tokenizers import Tokenizer

from emporium.llm.arrow_columns import bound_batches, slices
from emporium.llm.lexicon import Lexicon, byte_characters
from emporium.llm.perfect_hash import Shard, pack
from emporium.llm.shared_files import open_store, read_whole, write_whole
from emporium.llm.words import mix, sums
from emporium.session import new_run_dir

END = 1
# Pieces between spaces, and lower-case words, whose ids a worker remembers.
PIECES, WORDS = 600_000, 400_000
NO_KEY = -(1 << 63)

# A word of Latin letters, which the vocabulary keeps whole before merging, and perhaps one mark after it.
PLAIN = re.compile(r"([A-Za-zÀ-ÖØ-öø-ÿ]+)([.,]?)")


class WordEncoder:
    """Encodes texts with the tokenizers library, for vocabularies that lower-case and drop white space.

    Such a vocabulary encodes the parts between spaces independently, so their
    ids can be remembered.  Plain words go straight to the library's merge model, once for
    all their capitals and marks.
    """

    def __init__(self, path: str):
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.model = self.tokenizer.model
        self.characters = dict(enumerate(byte_characters()))
        self.lexicon = Lexicon(self._encode_new, PIECES)
        self.merged: dict[str, bytes] = {}
        self.kind = np.uint16 if self.tokenizer.get_vocab_size() <= 1 << 16 else np.uint32

    def _merge(self, word: str) -> bytes:
        """A lower-case word's ids, as 32-bit numbers in a row."""
        if not word.isascii():
            word = word.encode().decode("latin-1").translate(self.characters)
        return array("i", [token.id for token in self.model.tokenize(word)]).tobytes() if word else b""

    def _merge_all(self, words: set[str]) -> dict[str, bytes]:
        """The ids of some words at least. When too many are held, only the given ones stay."""
        new = words - self.merged.keys()
        if len(self.merged) + len(new) > WORDS:
            self.merged = {word: self.merged[word] for word in words - new}
        self.merged.update((word, self._merge(word)) for word in new)
        return self.merged

    def _encode_new(self, pieces: list[str]) -> tuple[np.ndarray, np.ndarray]:
        plain = [PLAIN.fullmatch(p) for p in pieces]
        words = [(m[1].lower(), m[2]) if m else None for m in plain]
        merged = self._merge_all({part for w in words if w for part in w})
        others = iter(self.tokenizer.encode_batch_fast([p for p, w in zip(pieces, words) if not w],
                                                       add_special_tokens=False))
        ids = [merged[w[0]] + merged[w[1]] if w else array("i", next(others).ids).tobytes() for w in words]
        return np.frombuffer(b"".join(ids), np.int32), np.fromiter(map(len, ids), np.int64, len(ids)) // 4

    def __call__(self, texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts in a row, and the number of ids of each text."""
        pieces = [(t or "").replace("\n", " ").split(" ") for t in texts]
        ids, lengths = self.lexicon(list(chain.from_iterable(pieces)))
        return ids, sums(lengths, np.cumsum([0, *map(len, pieces)]))


@lru_cache(maxsize=2)
def load_encoder(tokenizer: str) -> WordEncoder:
    return WordEncoder(tokenizer)


def write_token_files(docs: DataFrame, path: str, tokenizer: str, key: str = "doc_id", text: str = "text",
                      end: int = END) -> None:
    """Encode each text, add the id ``end`` and write all in ascending order of their integer keys.

    A null text is empty.  Null keys come first, stored under the smallest
    64-bit integer.  Documents that share a key stand side by side.  A shard
    holds what one shuffle partition does (about
    ``spark.sql.adaptive.advisoryPartitionSizeInBytes`` of text); a key with very
    many documents spreads over several shards.
    """
    bound_batches(docs.sparkSession)

    def write(batches):
        number, keys, sizes = TaskContext.get().partitionId(), [], []
        encoder = load_encoder(tokenizer)
        name = f"{path}/{number:06d}"

        def ids(out):
            for part in slices(batches, "text"):
                own, lengths = encoder(part.column("text").to_pylist())
                own = np.insert(own, np.cumsum(lengths), end)
                out.write(own.astype(encoder.kind).tobytes())
                keys.append(part.column("key").to_numpy(zero_copy_only=False))
                sizes.append(lengths + 1)

        write_whole(f"{name}.ids", ids)
        if not keys:
            return
        every, lengths = np.concatenate(keys), np.concatenate(sizes)
        distinct, first, count = np.unique(every, return_index=True, return_counts=True)
        hashed = distinct.view(np.uint64)
        write_whole(f"{name}.docs", lambda out: out.write(np.cumsum([0, *lengths], dtype=np.int64).tobytes()))
        write_whole(f"{name}.keys", lambda out: out.write(pack(mix(hashed), hashed, {"first": first, "count": count})))
        yield pa.RecordBatch.from_pylist([{"shard": number, "first_key": int(every[0]), "last_key": int(every[-1]),
                                           "documents": len(every), "ids": int(lengths.sum()),
                                           "width": np.dtype(encoder.kind).itemsize}])

    rows = docs.select(F.coalesce(F.col(key).cast("long"), F.lit(NO_KEY)).alias("key"), F.col(text).alias("text"),
                       F.monotonically_increasing_id().alias("order"))
    (rows.repartitionByRange("key", "order").sortWithinPartitions("key", "order")
         .mapInArrow(write, "shard long, first_key long, last_key long, documents long, ids long, width long")
         .write.parquet(f"{path}/shards"))


class ShardReader:
    def __init__(self, path: str, number: int, width: int):
        name = f"{path}/{number:06d}"
        self.number, self.kind = number, np.dtype(f"<u{width}")
        self.offsets = np.frombuffer(read_whole(f"{name}.docs"), np.int64)
        self.keys = Shard(read_whole(f"{name}.keys"))
        store, place = open_store(f"{name}.ids")
        self.ids = store.open_input_file(place)

    def read(self, keys: np.ndarray, before: int) -> pd.DataFrame:
        """Key, start and ids (little-endian, four bytes each) of the documents stored under the keys."""
        hashed = keys.view(np.uint64)
        slot = self.keys.find(mix(hashed), hashed)
        rows = []
        for key, at in zip(keys[slot >= 0].tolist(), slot[slot >= 0]):
            first = self.keys.values["first"][at]
            for doc in range(first, first + self.keys.values["count"][at]):
                begin, end = self.offsets[doc:doc + 2].tolist()
                self.ids.seek(begin * self.kind.itemsize)
                raw = np.frombuffer(self.ids.read((end - begin) * self.kind.itemsize), self.kind)
                rows.append((key, before + begin, raw.astype("<u4").tobytes()))
        return pd.DataFrame(rows, columns=["key", "start", "ids"])


def fetch_documents(spark: SparkSession, path: str, keys: DataFrame) -> DataFrame:
    """Read documents by key: ``key``, ``start`` (ids of all documents before it) and ``ids``.

    ``keys`` has one column of integers.  Unknown keys give no row; a key asked
    for twice gives its documents once.  Only the list of shards, one row for
    each file, passes through the driver.
    """
    bound_batches(spark)
    shards = spark.read.parquet(f"{path}/shards").orderBy("shard").toPandas()
    before = dict(zip(shards["shard"], shards["ids"].cumsum() - shards["ids"]))
    width = int(shards["width"].max()) if len(shards) else 4
    number, first, last = (shards[c].to_numpy(np.int64) for c in ("shard", "first_key", "last_key"))

    def route(batches):
        for rows in batches:
            asked = rows["key"].to_numpy(np.int64)
            low, high = np.searchsorted(last, asked, "left"), np.searchsorted(first, asked, "right")
            count = np.maximum(high - low, 0)
            at = np.repeat(low - (np.cumsum(count) - count), count) + np.arange(count.sum())
            yield pd.DataFrame({"shard": number[at], "key": np.repeat(asked, count)})

    def read(batches):
        reader = None
        for rows in batches:
            for shard, own in rows.groupby("shard", sort=False):
                if reader is None or reader.number != shard:
                    reader = ShardReader(path, int(shard), width)
                yield reader.read(own["key"].to_numpy(np.int64), int(before[shard]))

    asked = keys.select(F.coalesce(F.col(keys.columns[0]).cast("long"), F.lit(NO_KEY)).alias("key")).distinct()
    # Keys are small but what they lead to is not, so the number of tasks follows the shards.
    found = (asked.mapInPandas(route, "shard long, key long").repartition(max(1, len(shards)), "shard")
                  .sortWithinPartitions("shard", "key")
                  .mapInPandas(read, "key long, start long, ids binary"))
    return found.withColumn("key", F.when(F.col("key") != NO_KEY, F.col("key")))


def token_files_job(spark: SparkSession, root: str, tokenizer: str | None = None) -> DataFrame:
    """Write every document's token ids to files and read each document back by its key."""
    docs = spark.read.parquet(f"{root}/documents.parquet")
    path = new_run_dir(spark, "token-files")
    write_token_files(docs, path, tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    return fetch_documents(spark, path, docs.select("doc_id")).select(
        F.col("key").alias("doc_id"), "start", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.crc32("ids").alias("ids_crc32"))

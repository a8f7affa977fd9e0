"""Byte-pair encoding and decoding, many words at a time.

The symbols of all new words stand in one flat array.  In each round every
adjacent pair is looked up by binary search among the sorted pair keys, and
every word merges all places of its lowest-ranked pair.  Words without a pair
left drop out.
"""

from __future__ import annotations

import json
import os
import re
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F, types as T
from tokenizers import Regex, pre_tokenizers

from emporium.llm.arrow_columns import add_columns, list_array, ragged
from emporium.llm.lexicon import Lexicon, byte_characters
from emporium.llm.words import sums

# White space as the vocabulary's split pattern knows it.
SPACE = "\\t-\\r \\x85\\xa0\\u1680\\u2000-\\u200a\\u2028\\u2029\\u202f\\u205f\\u3000"

# Parts that are encoded independently: a run of other characters with the space before it, or white space.
PARTS = re.compile(f" ?[^{SPACE}]+|[{SPACE}]+(?![^{SPACE}])|[{SPACE}]")



@lru_cache(maxsize=None)
def split_pattern() -> re.Pattern:
    """The split pattern of byte-level vocabularies of this kind: endings, letters, digits, other marks, white space.

    Which characters are letters or digits depends on the version of Unicode, so the tokenizers library is asked.
    """
    every = "".join(map(chr, chain(range(0xD800), range(0xE000, 0x110000))))

    def members(kind: str) -> str:
        others = pre_tokenizers.Split(Regex(rf"\p{{{kind}}}+"), "removed").pre_tokenize_str(every)
        ends = [0, *chain.from_iterable(place for _, place in others), len(every)]
        return "".join(f"{re.escape(every[begin])}-{re.escape(every[end - 1])}" for begin, end in zip(ends[::2], ends[1::2]) if begin < end)

    letters, digits = members("L"), members("N")
    return re.compile(rf"'s|'t|'re|'ve|'m|'ll|'d| ?[{letters}]+| ?[{digits}]+| ?[^{SPACE}{letters}{digits}]+"
                      rf"|[{SPACE}]+(?![^{SPACE}])|[{SPACE}]+")


NO_RANK = 1 << 40


class BytePairs:
    """A byte-level vocabulary read from a tokenizer's JSON file."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as source:
            stored = json.load(source)
        vocabulary = stored["model"]["vocab"]
        characters = byte_characters()
        self.bytes = np.array([vocabulary[c] for c in characters], np.int64)
        pairs = [tuple(m.split(" ")) if isinstance(m, str) else tuple(m) for m in stored["model"]["merges"]]
        keys = np.array([vocabulary[a] << 32 | vocabulary[b] for a, b in pairs], np.int64)
        self.ranks = np.argsort(keys)
        self.keys = keys[self.ranks]
        self.merged = np.array([vocabulary[a + b] for a, b in pairs], np.int64)[self.ranks]
        self.special = {t["content"]: t["id"] for t in stored["added_tokens"]}
        self.split_special = re.compile("(" + "|".join(map(re.escape, self.special)) + ")") if self.special else None
        byte_of = {c: b for b, c in enumerate(characters)}
        spelled = {i: bytes(map(byte_of.__getitem__, t)) for t, i in vocabulary.items() if t not in self.special}
        spelled |= {i: t.encode() for t, i in self.special.items()}
        tokens = [spelled.get(i, b"") for i in range(max(spelled) + 1)]
        self.token_lengths = np.array([len(t) for t in tokens], np.int64)
        self.token_begins = np.cumsum(self.token_lengths) - self.token_lengths
        self.token_bytes = np.frombuffer(b"".join(tokens), np.uint8)
        self.words = split_pattern()
        self.lexicon = Lexicon(self._encode_parts)

    def merge(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all words in a row, and the number of ids of each word."""
        symbols = self.bytes[np.frombuffer(b"".join(words), np.uint8)]
        word = np.repeat(np.arange(len(words)), [len(w) for w in words])
        whole_symbols, whole_words = [symbols[:0]], [word[:0]]
        while len(symbols):
            pairs = symbols[:-1] << 32 | symbols[1:]
            place = np.minimum(np.searchsorted(self.keys, pairs), len(self.keys) - 1)
            known = (self.keys[place] == pairs) & (word[:-1] == word[1:])
            ranks = np.append(np.where(known, self.ranks[place], NO_RANK), NO_RANK)
            begins = np.flatnonzero(np.append(True, word[1:] != word[:-1]))
            best = np.repeat(np.minimum.reduceat(ranks, begins), np.diff(np.append(begins, len(word))))
            stays = best < NO_RANK
            whole_symbols.append(symbols[~stays])
            whole_words.append(word[~stays])
            hits = np.flatnonzero(stays & (ranks == best))
            # In a run such as "aaaa" pairs overlap; from the left, every other one merges.
            order = np.arange(len(hits))
            run = np.maximum.accumulate(np.where(np.append(True, np.diff(hits) != 1)[:len(hits)], order, 0))
            hits = hits[(order - run) % 2 == 0]
            symbols[hits] = self.merged[place[hits]]
            stays[hits + 1] = False
            symbols, word = symbols[stays], word[stays]
        word = np.concatenate(whole_words)
        return np.concatenate(whole_symbols)[np.argsort(word, kind="stable")], np.bincount(word, minlength=len(words))

    def _encode_parts(self, parts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        split = [[p] if p in self.special else self.words.findall(p) for p in parts]
        distinct = list({w for words in split for w in words})
        ids, lengths = self.merge([b"" if w in self.special else w.encode() for w in distinct])
        for i, w in enumerate(distinct):
            if w in self.special:
                ids = np.insert(ids, lengths[:i].sum(), self.special[w])
                lengths[i] = 1
        code = {w: i for i, w in enumerate(distinct)}
        at = np.array([code[w] for words in split for w in words], np.int64)
        begins = np.cumsum(lengths) - lengths
        return ragged(ids, begins[at], lengths[at]), sums(lengths[at], np.cumsum([0, *map(len, split)]))

    def parts(self, text: str) -> list[str]:
        if self.split_special and self.split_special.search(text):
            return [p for s in self.split_special.split(text) for p in ([s] if s in self.special else PARTS.findall(s))]
        return PARTS.findall(text)

    def encode(self, texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts in a row, and the number of ids of each text."""
        parts = [self.parts(t or "") for t in texts]
        ids, lengths = self.lexicon([p for own in parts for p in own])
        return ids, sums(lengths, np.cumsum([0, *map(len, parts)]))

    def decode(self, ids: np.ndarray, lengths: np.ndarray) -> list[str]:
        """The texts of several lists of ids; bytes that are no UTF-8 become U+FFFD, unknown ids nothing."""
        ids = np.where((ids >= 0) & (ids < len(self.token_lengths)), ids, len(self.token_lengths))
        sizes, begins = np.append(self.token_lengths, 0)[ids], np.append(self.token_begins, 0)[ids]
        data = ragged(self.token_bytes, begins, sizes).tobytes()
        ends = np.cumsum(sums(sizes, np.cumsum([0, *lengths]))).tolist()
        return [data[a:b].decode(errors="replace") for a, b in zip([0, *ends], ends)]


@lru_cache(maxsize=2)
def load_byte_pairs(tokenizer: str) -> BytePairs:
    return BytePairs(tokenizer)


def encode_texts(docs: DataFrame, tokenizer: str, text: str = "text", ids: str = "ids",
                 decoded: str | None = None, drop: tuple[str, ...] = ()) -> DataFrame:
    """Add the token ids of each text, and what they decode to if ``decoded`` names a column for it.

    Null and empty texts have no ids and decode to an empty text.  Strings of
    special tokens become those tokens.  Columns of the new names are replaced.
    """
    added = {ids: T.ArrayType(T.IntegerType())} | ({decoded: T.StringType()} if decoded else {})

    def encode(part: pa.RecordBatch) -> dict[str, pa.Array]:
        pairs = load_byte_pairs(tokenizer)
        own, lengths = pairs.encode(part.column(text).to_pylist())
        out = {ids: list_array(own, lengths, pa.int32())}
        return out | ({decoded: pa.array(pairs.decode(own, lengths), pa.string())} if decoded else {})

    return add_columns(docs, added, text, encode, drop)


def decode_ids(docs: DataFrame, tokenizer: str, ids: str = "ids", text: str = "text") -> DataFrame:
    """Replace or add ``text`` with what the ids decode to; null lists decode to an empty text."""
    kept = [f for f in docs.schema.fields if f.name.lower() != text.lower()]
    schema = T.StructType([*kept, T.StructField(text, T.StringType())])

    def decode(batches):
        for part in batches:
            lists = [x or [] for x in part.column(ids).to_pylist()]
            flat = np.array([i for own in lists for i in own if i is not None], np.int64)
            texts = load_byte_pairs(tokenizer).decode(flat, np.array([sum(i is not None for i in own) for own in lists]))
            yield pa.RecordBatch.from_arrays([*(part.column(f.name) for f in kept), pa.array(texts, pa.string())],
                                             names=schema.names)

    return docs.mapInArrow(decode, schema)


def default_vocabulary() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def byte_pairs_job(spark: SparkSession, root: str, tokenizer: str | None = None) -> DataFrame:
    """Encode every document, decode it again, and return digests of both."""
    docs = spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text")
    coded = encode_texts(docs, tokenizer or default_vocabulary(), decoded="decoded", drop=("text",))
    return coded.select("doc_id", F.size("ids").cast("long").alias("n_tokens"),
                        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
                        F.sha2("decoded", 256).alias("decoded_sha256"))

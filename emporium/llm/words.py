"""Splitting Arrow text columns into hashed words with numpy.

UTF-8 bytes are classed by a table of 256 entries, so a word is a run of bytes
of one class; no Python string is made for a word.  Words are told apart by a
mixed 64-bit hash of their bytes, A-Z taken as a-z.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash

from emporium.llm.arrow_columns import text_bytes

LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32

# Letters and digits: everything but ASCII controls, spaces and punctuation.
ALPHANUMERIC = np.zeros(256, bool)
ALPHANUMERIC[48:58] = ALPHANUMERIC[65:91] = ALPHANUMERIC[97:123] = ALPHANUMERIC[128:] = True

# Everything but ASCII white space.
VISIBLE = np.ones(256, bool)
VISIBLE[9:14] = VISIBLE[32] = False

LONG_WORD = 64


class Words(NamedTuple):
    """Words of several texts in a row."""

    hashes: np.ndarray
    first: np.ndarray    # index of each text's first word, and the number of words at the end
    begins: np.ndarray   # byte positions in the texts' joined, lower-cased bytes
    lengths: np.ndarray
    data: np.ndarray


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit numbers one to one, so that close inputs give unrelated outputs."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def hash_runs(data: np.ndarray, begins: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each run of bytes, built byte by byte for all runs at once."""
    h = np.full(len(begins), 0xCBF29CE484222325, np.uint64)
    rest = np.flatnonzero(lengths <= LONG_WORD)
    step = 0
    while len(rest):
        h[rest] = (h[rest] ^ data[begins[rest] + step]) * np.uint64(0x100000001B3)
        step += 1
        rest = rest[lengths[rest] > step]
    for i in np.flatnonzero(lengths > LONG_WORD):
        h[i] = xxhash.xxh64_intdigest(data[begins[i]:begins[i] + lengths[i]].tobytes())
    return mix(h)


def split_words(texts: pa.Array, letters: np.ndarray) -> Words:
    """The runs of ``letters`` in each text, in order. Null and empty texts have none."""
    data, at = text_bytes(texts)
    data = LOWER[data]
    inside = letters[data]
    edge = np.zeros(len(data) + 1, bool)
    edge[at] = True
    before = np.concatenate(([False], inside[:-1])) if len(inside) else inside
    after = np.concatenate((inside[1:], [False])) if len(inside) else inside
    begins = np.flatnonzero(inside & (~before | edge[:-1]))
    lengths = np.flatnonzero(inside & (~after | edge[1:])) + 1 - begins
    return Words(hash_runs(data, begins, lengths), np.searchsorted(begins, at), begins, lengths, data)


def sums(values: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Sum of ``values`` over each text's range of words; 0 where a text has none."""
    total = np.concatenate(([0], np.cumsum(values)))
    return total[first[1:]] - total[first[:-1]]

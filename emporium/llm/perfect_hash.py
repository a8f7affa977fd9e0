"""Minimal perfect hashing, and sharded indexes that are probed by it.

``PerfectHash`` gives each of n known keys its own slot 0..n-1 in about four
bits per key.  In each level, keys hash into a bit array of twice their number;
a key alone in its place sets the bit and is done, the others try the next
level.  A slot is the number of bits set before the key's own.  An unknown key
also gets a slot, so an index stores a fingerprint of the key there.

A sharded index holds a table (two 64-bit hashes and values) in files of
bounded size, one for each shard of the hashes.
"""

from __future__ import annotations

import io
from collections import OrderedDict

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, functions as F

from emporium.llm.shared_files import read_whole, write_whole
from emporium.llm.words import mix

STEP = 0x9E3779B97F4A7C15


class PerfectHash:
    def __init__(self, sizes: np.ndarray, bits: np.ndarray):
        self.sizes, self.bits = sizes, bits
        self.before = np.concatenate(([0], np.cumsum(np.bitwise_count(bits)))).astype(np.int64)

    @classmethod
    def build(cls, keys: np.ndarray, checks: np.ndarray) -> PerfectHash:
        """Index distinct pairs of 64-bit hashes."""
        sizes, levels = [], []
        while len(keys):
            sizes.append(-(-2 * len(keys) // 64) * 64)
            place = cls._place(keys, checks, len(sizes), sizes[-1])
            alone = np.bincount(place, minlength=sizes[-1]) == 1
            levels.append(np.packbits(alone, bitorder="little").view(np.uint64))
            rest = ~alone[place]
            keys, checks = keys[rest], checks[rest]
        return cls(np.array(sizes, np.int64), np.concatenate(levels) if levels else np.zeros(0, np.uint64))

    @staticmethod
    def _place(keys, checks, level, size):
        seed = np.uint64(level * STEP % (1 << 64))
        return (mix(keys ^ mix(checks + seed)) % np.uint64(size)).astype(np.int64)

    def slots(self, keys: np.ndarray, checks: np.ndarray) -> np.ndarray:
        """Each key's slot; -1 for some unknown keys."""
        out = np.full(len(keys), -1, np.int64)
        rest, base = np.arange(len(keys)), 0
        for level, size in enumerate(self.sizes.tolist(), 1):
            at = base + self._place(keys[rest], checks[rest], level, size)
            word, bit = self.bits[at >> 6], (at & 63).astype(np.uint64)
            found = (word >> bit) & np.uint64(1) == 1
            lower = word & ((np.uint64(1) << bit) - np.uint64(1))
            out[rest[found]] = (self.before[at >> 6] + np.bitwise_count(lower))[found]
            rest, base = rest[~found], base + size
        return out


def pack(keys: np.ndarray, checks: np.ndarray, values: dict[str, np.ndarray]) -> bytes:
    """One shard: the perfect hash, the fingerprints and the values in slot order."""
    table = PerfectHash.build(keys, checks)
    order = np.argsort(table.slots(keys, checks))
    out = io.BytesIO()
    np.savez(out, sizes=table.sizes, bits=table.bits, checks=checks[order], **{k: v[order] for k, v in values.items()})
    return out.getvalue()


class Shard:
    def __init__(self, packed: bytes):
        stored = dict(np.load(io.BytesIO(packed)))
        self.hash = PerfectHash(stored.pop("sizes"), stored.pop("bits"))
        self.checks, self.values = stored.pop("checks"), stored

    def find(self, keys: np.ndarray, checks: np.ndarray) -> np.ndarray:
        """Slots of the keys that the shard holds, -1 for others."""
        slot = self.hash.slots(keys, checks)
        if not len(self.checks):
            return slot
        return np.where((slot >= 0) & (self.checks[slot] == checks), slot, -1)


def build_index(table: DataFrame, path: str, values: list[str], shard_rows: int = 1 << 18, rows: int | None = None) -> int:
    """Write an index of ``table`` (``key``, ``check`` and value columns) under ``path``; return its shards.

    The pairs (key, check) must be distinct.  A shard holds about ``shard_rows``
    rows whatever the size of the table.  A table whose number of ``rows`` is given is computed once, so it
    need not be stored first.
    """
    shards = max(1, -(-(table.count() if rows is None else rows) // shard_rows))

    def write(rows: pd.DataFrame) -> pd.DataFrame:
        shard = int(rows["shard"].iloc[0])
        packed = pack(rows["key"].to_numpy(np.int64).view(np.uint64), rows["check"].to_numpy(np.int64).view(np.uint64),
                      {v: rows[v].to_numpy() for v in values})
        write_whole(f"{path}/{shard:06d}.npz", lambda out: out.write(packed))
        return pd.DataFrame({"shard": [shard]})

    (table.select("key", "check", *values, F.expr(f"int(pmod(key, {shards}))").alias("shard"))
          .groupBy("shard").applyInPandas(write, "shard int").count())
    return shards


_LOADED: OrderedDict[str, Shard | None] = OrderedDict()


class Index:
    """Reads an index inside tasks.

    A Python worker keeps up to ``keep`` shards of the index that it used last and reads
    others again when they are needed, so its memory grows neither with the index nor with
    the number of indexes that it has seen.  Each call of ``find`` visits a shard once, those
    in memory first; ask for many keys at a time.
    """

    def __init__(self, path: str, shards: int, keep: int = 24):
        self.path, self.shards, self.keep = path, shards, keep

    def _name(self, number: int) -> str:
        return f"{self.path}/{number:06d}.npz"

    def _shard(self, number: int) -> Shard | None:
        name = self._name(number)
        if name not in _LOADED:
            for other in [held for held in _LOADED if held.rpartition("/")[0] != self.path]:
                del _LOADED[other]
            while len(_LOADED) >= self.keep:
                _LOADED.popitem(last=False)
            try:
                _LOADED[name] = Shard(read_whole(name))
            except FileNotFoundError:  # no key fell into this shard
                _LOADED[name] = None
        _LOADED.move_to_end(name)
        return _LOADED[name]

    def find(self, keys: np.ndarray, checks: np.ndarray, values: dict[str, type]) -> dict[str, np.ndarray]:
        """The values stored for each pair of hashes, 0 where there are none, and ``found``."""
        out = {name: np.zeros(len(keys), kind) for name, kind in values.items()} | {"found": np.zeros(len(keys), bool)}
        shard = keys.view(np.int64) % self.shards
        order = np.argsort(shard, kind="stable")
        cuts = np.searchsorted(shard[order], np.arange(self.shards + 1)) if self.shards < len(keys) else None
        for number in sorted(np.unique(shard).tolist(), key=lambda n: self._name(n) not in _LOADED):
            rows = order[cuts[number]:cuts[number + 1]] if cuts is not None else np.flatnonzero(shard == number)
            if (held := self._shard(number)) is None:
                continue
            slot = held.find(keys[rows], checks[rows])
            rows, slot = rows[slot >= 0], slot[slot >= 0]
            out["found"][rows] = True
            for name in values:
                out[name][rows] = held.values[name][slot]
        return out

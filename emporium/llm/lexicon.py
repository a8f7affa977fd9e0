"""Token ids of texts, put together from the ids of pieces seen before."""

from __future__ import annotations

import gc
from collections.abc import Callable

import numpy as np

from emporium.llm.arrow_columns import ragged


class Lexicon:
    """Remembers the ids of pieces of text.

    ``encode`` returns the ids of new pieces in a row, and how many each has.
    When more than ``limit`` pieces would be held, only those in the current
    texts stay, which bounds the memory and changes no result.
    """

    def __init__(self, encode: Callable[[list[str]], tuple[np.ndarray, np.ndarray]], limit: int = 400_000):
        self.encode, self.limit = encode, limit
        self.codes: dict[str, int] = {}
        self.ids, self.lengths, self.begins = np.zeros(0, np.int32), np.zeros(0, np.int64), np.zeros(0, np.int64)

    def _places(self, pieces) -> np.ndarray:
        return np.fromiter(map(self.codes.__getitem__, pieces), np.int64, len(pieces))

    def __call__(self, pieces: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all pieces in a row, and the number of ids of each piece."""
        # The many small lists made here hold no cycles; looking for cycles would take a quarter of the time.
        gc.disable()
        try:
            return self._look_up(pieces)
        finally:
            gc.enable()

    def _look_up(self, pieces: list[str]) -> tuple[np.ndarray, np.ndarray]:
        distinct = dict.fromkeys(pieces)
        new = [p for p in distinct if p not in self.codes]
        if new:
            if len(self.codes) + len(new) > self.limit:
                kept = [p for p in distinct if p in self.codes]
                at = self._places(kept)
                self.ids, self.lengths = ragged(self.ids, self.begins[at], self.lengths[at]), self.lengths[at]
                self.codes = dict(zip(kept, range(len(kept))))
            ids, lengths = self.encode(new)
            self.codes.update(zip(new, range(len(self.codes), len(self.codes) + len(new))))
            self.ids = np.concatenate((self.ids, ids.astype(np.int32)))
            self.lengths = np.concatenate((self.lengths, lengths))
            self.begins = np.cumsum(self.lengths) - self.lengths
        at = self._places(pieces)
        return ragged(self.ids, self.begins[at], self.lengths[at]), self.lengths[at]


def byte_characters() -> list[str]:
    """The character that stands for each byte in byte-level vocabularies: itself if it prints, else 256 and up."""
    prints = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = iter(range(256, 512))
    return [chr(b) if b in prints else chr(next(others)) for b in range(256)]

"""Encoding whole texts through their distinct stretches.

Tokenizers that split at white space encode a text as the encodings of its
stretches (some white space, then everything up to the next) one after
another.  Most stretches recur, so each distinct one is encoded once per task
and the texts' encodings are put together by array indexing.
"""

from __future__ import annotations

from collections.abc import Callable
from itertools import chain

import numpy as np

from pricetrail.llm.words import Texts, span_hashes


def stretches_of(texts: Texts) -> tuple[np.ndarray, np.ndarray]:
    """(start, end) of stretches that together cover the texts.

    A stretch begins where a text does, and at a blank or line feed that
    follows something other than white space.  Characters whose first byte
    also begins some white space (C2, E1 to E3) count as white space here:
    their stretches only become longer.
    """
    data = texts.data
    at = np.flatnonzero((data == 32) | (data == 10))
    at = at[at > 0]
    before = data[at - 1]
    lead2, lead3 = data[np.maximum(at - 2, 0)], data[np.maximum(at - 3, 0)]
    wide = (before >= 0x80) & ((lead2 == 0xC2) | ((lead3 >= 0xE1) & (lead3 <= 0xE3)))
    begins = np.zeros(len(data) + 1, bool)
    begins[at[(before > 32) & ~wide]] = begins[texts.offsets[:-1]] = True
    start = np.flatnonzero(begins[:-1])
    return start, np.append(start[1:], len(data))[: len(start)]


def joined(values: np.ndarray, begin: np.ndarray, length: np.ndarray) -> np.ndarray:
    """The runs ``values[begin : begin + length]`` one after another."""
    shift = begin - (np.cumsum(length) - length)
    return values[np.arange(int(length.sum())) + np.repeat(shift, length)]


class Remembered:
    """Encodings of the stretches met so far, as runs of one array.

    ``encode`` takes a list of distinct strings and gives a list of numbers for
    each.  Memory is bounded: beyond ``limit`` stretches it starts afresh.
    """

    def __init__(self, encode: Callable[[list[str]], list], dtype, limit: int = 600_000):
        self._encode, self._dtype, self._limit = encode, dtype, limit
        self._reset()

    def _reset(self) -> None:
        self._hash = np.zeros(0, np.uint64)
        self._begin = self._length = np.zeros(0, np.int64)
        self._values = np.zeros(0, self._dtype)

    def encode(self, texts: Texts) -> tuple[np.ndarray, np.ndarray]:
        """(values, offsets): the encoding of each text lies between its offsets."""
        start, end = stretches_of(texts)
        distinct, first, which = np.unique(span_hashes(texts.data, start, end), return_index=True, return_inverse=True)
        if len(self._hash) > self._limit:
            self._reset()
        place = np.searchsorted(self._hash, distinct)
        place[place == len(self._hash)] = 0
        new = np.flatnonzero(self._hash[place] != distinct) if len(self._hash) else np.arange(len(distinct))
        if len(new):
            raw = texts.data.tobytes()
            found = self._encode([raw[start[i] : end[i]].decode() for i in first[new]])
            length = np.fromiter(map(len, found), np.int64, len(found))
            begin = np.cumsum(length) - length + len(self._values)
            flat = np.fromiter(chain.from_iterable(found), self._dtype, int(length.sum()))
            self._values = np.concatenate([self._values, flat])
            known = np.concatenate([self._hash, distinct[new]])
            order = np.argsort(known)
            self._hash = known[order]
            self._begin = np.concatenate([self._begin, begin])[order]
            self._length = np.concatenate([self._length, length])[order]
        at = np.searchsorted(self._hash, distinct)[which]
        length = self._length[at]
        total = np.concatenate([[0], np.cumsum(length)])
        return joined(self._values, self._begin[at], length), total[np.searchsorted(start, texts.offsets)]

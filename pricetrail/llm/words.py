"""Words, lines and shingles of whole texts as numpy arrays, many documents at a time.

Texts arrive as Arrow string columns.  Their UTF-8 bytes are worked on in
place, in slices of bounded size, so no Python object is made per word.  A
word is a run of bytes other than space and the control characters 9 to 13.
Hashes are 64-bit sums of per-byte codes times per-position multipliers.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 2_000_000

_SPACE = np.zeros(256, bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit integers one to one."""
    x = np.asarray(x).astype(np.uint64)
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_BYTE_CODES = mix(np.arange(1, 257))


class Texts(NamedTuple):
    """Some consecutive texts: their joined bytes, and where each begins and ends."""

    rows: slice
    data: np.ndarray
    offsets: np.ndarray

    def per_text(self, flags: np.ndarray) -> np.ndarray:
        """How many bytes of each text are flagged."""
        total = np.concatenate([[0], np.cumsum(flags, dtype=np.int64)])
        return total[self.offsets[1:]] - total[self.offsets[:-1]]


class Words(NamedTuple):
    """The words of some texts: number of the text, first byte, end, hash."""

    text: np.ndarray
    start: np.ndarray
    end: np.ndarray
    hash: np.ndarray


def text_slices(column: pa.Array, limit: int = SLICE_BYTES) -> Iterator[Texts]:
    """Cut a string column into runs of whole texts of at most ``limit`` bytes.

    A longer text makes a run of its own.  A null counts as an empty text.
    """
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    if len(column) == 0:
        return
    column = pc.fill_null(column.cast(pa.large_string()), "")
    _, places, data = column.buffers()
    offsets = np.frombuffer(places, np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    at = 0
    while at < len(column):
        end = int(np.searchsorted(offsets, offsets[at] + limit, "right")) - 1
        end = min(max(end, at + 1), len(column))
        yield Texts(slice(at, end), data[offsets[at] : offsets[end]], offsets[at : end + 1] - offsets[at])
        at = end


def span_hashes(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Hash of each span of bytes; spans ascend and do not overlap."""
    if len(start) == 0:
        return np.zeros(0, np.uint64)
    length = end - start
    first = np.cumsum(length) - length
    place = np.arange(int(length.sum())) - np.repeat(first, length)
    inside = place + np.repeat(start, length)
    code = _BYTE_CODES[data[inside]] * mix(np.arange(1, int(length.max()) + 1))[place]
    filled = length > 0
    out = np.zeros(len(start), np.uint64)
    out[filled] = np.add.reduceat(code, first[filled])
    return mix(out + length.astype(np.uint64))


def words_of(texts: Texts, lower: bool = False) -> Words:
    """The words of each text; ``lower`` folds A to Z before hashing."""
    data, offsets = texts.data, texts.offsets
    solid = ~_SPACE[data]
    filled = offsets[:-1] < offsets[1:]
    first, last = solid.copy(), solid.copy()
    first[1:] &= ~solid[:-1]
    last[:-1] &= ~solid[1:]
    edge = offsets[:-1][filled]
    first[edge] = solid[edge]
    edge = offsets[1:][filled] - 1
    last[edge] = solid[edge]
    start, end = np.flatnonzero(first), np.flatnonzero(last) + 1
    text = np.searchsorted(offsets, start, "right") - 1
    return Words(text, start, end, span_hashes(_LOWER[data] if lower else data, start, end))


def windows(words: Words, width: int) -> tuple[np.ndarray, np.ndarray]:
    """(index of the first word, hash) of every run of ``width`` words within one text."""
    n = len(words.hash) - width + 1
    if n <= 0:
        return np.zeros(0, np.int64), np.zeros(0, np.uint64)
    code = np.zeros(n, np.uint64)
    for i, factor in enumerate(mix(np.arange(1, width + 1)) | np.uint64(1)):
        code += words.hash[i : i + n] * factor
    at = np.flatnonzero(words.text[:n] == words.text[width - 1 :])
    return at, mix(code[at])


def shingles(words: Words, n_texts: int, width: int) -> tuple[np.ndarray, np.ndarray]:
    """(text, hash) of every distinct word shingle, ordered by text, then hash.

    A text of fewer than ``width`` words has its whole sequence as its only
    shingle; a text without words has none.
    """
    at, code = windows(words, width)
    text = words.text[at]
    count = np.bincount(words.text, minlength=n_texts)
    begin = np.cumsum(count) - count
    short = np.flatnonzero((count > 0) & (count < width))
    whole = np.zeros(len(short), np.uint64)
    for i, factor in enumerate(mix(np.arange(1, width + 1)) | np.uint64(1)):
        has = count[short] > i
        whole[has] += words.hash[begin[short[has]] + i] * factor
    text, code = np.concatenate([text, short]), np.concatenate([code, mix(whole)])
    order = np.lexsort((code, text))
    text, code = text[order], code[order]
    new = np.ones(len(code), bool)
    new[1:] = (code[1:] != code[:-1]) | (text[1:] != text[:-1])
    return text[new], code[new]


def pack(values: np.ndarray) -> bytes:
    """An array as compressed bytes."""
    raw = np.ascontiguousarray(values).tobytes()
    return len(raw).to_bytes(8, "little") + pa.compress(raw, codec="zstd", asbytes=True)


def unpack(packed: bytes, dtype) -> np.ndarray:
    """The array that ``pack`` took."""
    raw = pa.decompress(packed[8:], int.from_bytes(packed[:8], "little"), codec="zstd")
    return np.frombuffer(raw, dtype)


def pack_small(values: np.ndarray) -> bytes:
    """``pack`` for numbers far smaller than their type allows: bytes of equal weight stand together."""
    return pack(np.ascontiguousarray(values).view(np.uint8).reshape(len(values), -1).T)


def unpack_small(packed: bytes, dtype) -> np.ndarray:
    """The array that ``pack_small`` took."""
    planes = unpack(packed, np.uint8).reshape(np.dtype(dtype).itemsize, -1)
    return np.ascontiguousarray(planes.T).view(dtype).ravel()

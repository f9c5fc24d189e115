"""BPE encoding by arrays of ranks, and decoding, for vocabularies in the ``tokenizers`` JSON format.

A word is held as its parts and, beside them, the ranks of the merges of
adjacent parts.  The smallest rank, the leftmost if several are equal, names
the boundary to delete; its neighbours' ranks are then looked up again.  This
goes on until no merge is left.  Words of equal length are the rows of one
matrix: every step deletes one boundary in each row, so they stay equally
long.  Scanning costs the square of a word's length, so words beyond
``SHORT`` parts keep their ranks in a heap, which picks the same merges.

Special tokens written out in a text become their ids, as in that library.
"""

from __future__ import annotations

import hashlib
import heapq
import json
import os
import re

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from pricetrail.llm.byte_bpe import byte_characters
from pricetrail.llm.stretches import Remembered, joined
from pricetrail.llm.words import text_slices

#: Longest word, in bytes, whose ranks are scanned.
SHORT = 400
#: Most cells of one matrix of words.
CELLS = 2_000_000
NONE = np.iinfo(np.int32).max
#: One Latin word and the marks after it: every byte-level pre-tokenizer cuts these alike.
PLAIN = re.compile(r"( ?[A-Za-zÀ-ÖØ-öø-ÿ]+)([.,;:!?]*)")


class RankArrays:
    """Encodes strings to ids and back by the text of a vocabulary file."""

    def __init__(self, vocabulary: str):
        from tokenizers import Tokenizer

        # The file's own pre-tokenizer cuts texts into words.
        self._words = Tokenizer.from_str(vocabulary).pre_tokenizer.pre_tokenize_str
        parsed = json.loads(vocabulary)
        ids = parsed["model"]["vocab"]
        special = {t["content"]: t["id"] for t in parsed["added_tokens"]}
        if any(re.search(r"\s", text) for text in special):
            raise ValueError("special tokens with white space aren't supported")
        self._special = special
        self._marks = re.compile(f"({'|'.join(map(re.escape, sorted(special, key=len, reverse=True)))})") if special else None
        shown = byte_characters()
        self._first = np.array([ids[c] for c in shown], np.int64)
        merges = [m.split(" ") if isinstance(m, str) else m for m in parsed["model"]["merges"]]
        pairs = np.array([ids[a] << 32 | ids[b] for a, b in merges], np.int64)
        order = np.argsort(pairs, kind="stable")
        self._pairs, self._ranks = np.append(pairs[order], -1), np.append(order, NONE).astype(np.int32)
        self._merged = np.array([ids[a + b] for a, b in merges], np.int64)
        self._rank_of = {int(p): r for r, p in enumerate(pairs)}
        size = max([*ids.values(), *special.values()]) + 1
        to_byte = {c: b for b, c in enumerate(shown)}
        self.pieces = [b""] * size
        for text, i in ids.items():
            self.pieces[i] = bytes(map(to_byte.__getitem__, text))
        for text, i in special.items():
            self.pieces[i] = text.encode()

    def _rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The rank of the merge of each pair of parts, ``NONE`` where there is none."""
        pair = left << 32 | right
        at = np.searchsorted(self._pairs[:-1], pair)
        return np.where(self._pairs[at] == pair, self._ranks[at], NONE)

    def _scan(self, parts: np.ndarray) -> list[tuple[np.ndarray, np.ndarray]]:
        """(rows, their final parts) of a matrix with one word per row."""
        done, row = [], np.arange(len(parts))
        ranks = self._rank(parts[:, :-1], parts[:, 1:])
        while len(row) and parts.shape[1] > 1:
            at = ranks.argmin(1)
            best = ranks[np.arange(len(row)), at]
            open_ = best < NONE
            if not open_.all():
                done.append((row[~open_], parts[~open_]))
                row, parts, ranks, at, best = row[open_], parts[open_], ranks[open_], at[open_], best[open_]
            n, width = parts.shape
            every = np.arange(n)
            parts[every, at] = self._merged[best]
            parts = parts[np.arange(width) != at[:, None] + 1].reshape(n, width - 1)
            ranks = ranks[np.arange(width - 1) != at[:, None]].reshape(n, width - 2)
            for side in (at - 1, at):
                has = np.flatnonzero((side >= 0) & (side < width - 2))
                where = side[has]
                ranks[has, where] = self._rank(parts[has, where], parts[has, where + 1])
        done.append((row, parts))
        return done

    def _heap(self, parts: list[int]) -> list[int]:
        """The final parts of one long word."""
        n = len(parts)
        after, before = list(range(1, n + 1)), list(range(-1, n - 1))
        waiting = []

        def wait(i: int) -> None:
            if i >= 0 and after[i] < n:
                pair = parts[i] << 32 | parts[after[i]]
                if pair in self._rank_of:
                    heapq.heappush(waiting, (self._rank_of[pair], i, pair))

        for i in range(n - 1):
            wait(i)
        while waiting:
            rank, i, pair = heapq.heappop(waiting)
            j = after[i]
            if parts[i] < 0 or j >= n or parts[i] << 32 | parts[j] != pair:
                continue
            parts[i], parts[j] = int(self._merged[rank]), -1
            after[i] = after[j]
            if after[i] < n:
                before[after[i]] = i
            wait(i)
            wait(before[i])
        return [p for p in parts if p >= 0]

    def encode_words(self, words: list[str]) -> list[list[int]]:
        """The ids of each non-empty word."""
        out = [[]] * len(words)
        data = np.frombuffer("".join(words).encode(), np.uint8)
        parts = self._first[data]
        # Bytes that begin a character, then the end.
        heads = np.append(np.flatnonzero(data & 0xC0 != 0x80), len(data))
        ends = heads[np.cumsum(np.fromiter(map(len, words), np.int64, len(words)))]
        length = np.diff(ends, prepend=0)
        begin = ends - length
        for n in np.unique(length):
            rows = np.flatnonzero(length == n)
            if n > SHORT:
                for i in rows:
                    out[i] = self._heap(parts[begin[i] : begin[i] + n].tolist())
                continue
            for some in np.array_split(rows, len(rows) * n // CELLS + 1):
                for found, ids in self._scan(parts[begin[some][:, None] + np.arange(n)]):
                    for i, own in zip(some[found].tolist(), ids.tolist()):
                        out[i] = own
        return out

    def _cut(self, string: str) -> list[str | int]:
        """The words of a string, and the ids of the special tokens between them."""
        parts = self._marks.split(string) if self._marks else [string]
        found = []
        for i, part in enumerate(parts):
            if i % 2:
                found.append(self._special[part])
            elif part:
                found += [part[a:b] for _, (a, b) in self._words(part)]
        return found

    def encode_all(self, strings: list[str]) -> list[list[int]]:
        """The ids of each string: those of its words and special tokens in order."""
        found = []
        for string in strings:
            plain = PLAIN.fullmatch(string)
            found.append(self._cut(string) if not plain else plain.groups() if plain[2] else (string,))
        words = list({word for own in found for word in own if isinstance(word, str)})
        ids = dict(zip(words, self.encode_words(words)))
        ids |= {i: [i] for i in self._special.values()}
        return [ids[own[0]] if len(own) == 1 else [i for word in own for i in ids[word]] for own in found]

    def decode(self, ids) -> str:
        """The text of the ids; bytes that aren't UTF-8 become replacement characters."""
        return b"".join(map(self.pieces.__getitem__, ids)).decode("utf-8", "replace")


def encoded(docs: DataFrame, vocabulary_path: str) -> DataFrame:
    """(doc_id, ids) of every document; a null or empty text has no ids.

    Each row is encoded by itself, whatever its doc_id: repeated rows give
    repeated results, and an empty table gives an empty one.  Very long texts
    are encoded whole.  Other columns are ignored.
    """
    with open(vocabulary_path, encoding="utf-8") as file:
        vocabulary = docs.sparkSession.sparkContext.broadcast(file.read())

    def run(batches):
        known = Remembered(RankArrays(vocabulary.value).encode_all, np.int32)
        for batch in batches:
            for texts in text_slices(batch.column("text")):
                ids, offsets = known.encode(texts)
                column = pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(ids))
                yield pa.RecordBatch.from_arrays([batch.column("doc_id")[texts.rows], column], ["doc_id", "ids"])

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id long, ids array<int>")


def digests(encoded_docs: DataFrame, vocabulary_path: str) -> DataFrame:
    """What the ids of each document say, read back from them.

    doc_id, n_tokens, ids_sha256 (of the ids as little-endian unsigned 32-bit
    integers) and decoded_sha256 (of the decoded text in UTF-8).  Null ids
    count as none.
    """
    with open(vocabulary_path, encoding="utf-8") as file:
        vocabulary = encoded_docs.sparkSession.sparkContext.broadcast(file.read())

    def run(batches):
        pieces = RankArrays(vocabulary.value).pieces
        length = np.fromiter(map(len, pieces), np.int64, len(pieces))
        begin, data = np.cumsum(length) - length, np.frombuffer(b"".join(pieces), np.uint8)
        for batch in batches:
            rows = []
            for ids in batch.column("ids"):
                ids = ids.values.to_numpy() if ids.is_valid else np.zeros(0, np.int32)
                text = joined(data, begin[ids], length[ids]).tobytes().decode("utf-8", "replace")
                rows.append((len(ids), hashlib.sha256(ids.astype("<u4")).hexdigest(), hashlib.sha256(text.encode()).hexdigest()))
            columns = list(zip(*rows)) or [(), (), ()]
            types = [pa.int64(), pa.string(), pa.string()]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), *map(pa.array, columns, types)], ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"]
            )

    out = "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string"
    return encoded_docs.select("doc_id", "ids").mapInArrow(run, out)


def rank_array_round_trips(spark, root: str, tokenizer_dir: str | None = None) -> DataFrame:
    """``digests`` of all documents, encoded by the 50k byte-level vocabulary in ``TOKENIZER_DIR``."""
    path = f"{tokenizer_dir or os.environ['TOKENIZER_DIR']}/byte_bpe_50k.json"
    return digests(encoded(spark.read.parquet(f"{root}/documents.parquet"), path), path)

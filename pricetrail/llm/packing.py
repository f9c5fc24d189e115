"""Packing documents' tokens into training sequences of fixed length with little padding.

A document is cut into full sequences and one remainder.  Only the histogram
of remainder lengths, rounded up to a grain, reaches the planner.  It lists
the combinations of up to three lengths that fill a sequence, finds how often
to use each by non-negative least squares against the histogram, rounds down,
and packs what is left greedily, largest first.  The plan has at most a few
hundred patterns, however many documents there are; pieces then find their
place in it by their number among the pieces of their length.

Nulls: a null text is an empty document, which still has its end token.
Repeated rows are packed once each.  An empty table gives no sequences.
"""

from __future__ import annotations

import os
import zlib
from functools import lru_cache, partial
from itertools import combinations_with_replacement
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pricetrail.llm.stretches import Remembered
from pricetrail.llm.tables import numbered, stored
from pricetrail.llm.words import text_slices

SEQUENCE = 2048
GRAIN = 16
END_ID = 1

#: A control character that no ordinary text holds, and how many strings it joins.
MARK = "\x01"
TOGETHER = 256

_PIECES = "doc_id long, start long, length long, ids_crc32 long, doc_tokens long"


def encode_all(tokenizer, strings: list[str]) -> list[list[int]]:
    """The ids of each string, without special tokens.

    Short strings cost more as calls than as text.  So if white space gives the
    tokenizer no ids, many strings go through it as one text, with a mark
    between them at which the ids are cut again.
    """
    plain = lambda texts: [x.ids for x in tokenizer.encode_batch_fast(texts, add_special_tokens=False)]
    mark, other = plain([f" {MARK} ", "\x02"])
    if len(mark) != 1 or mark == other:
        return plain(strings)
    marked = [i for i, text in enumerate(strings) if MARK in text]
    clean = [text for text in strings if MARK not in text] if marked else strings
    found = []
    for ids in plain([f" {MARK} ".join([*clean[i : i + TOGETHER], ""]) for i in range(0, len(clean), TOGETHER)]):
        at = 0
        for end in np.flatnonzero(np.array(ids, np.uint32) == mark[0]).tolist():
            found.append(ids[at:end])
            at = end + 1
    for i, ids in zip(marked, plain([strings[i] for i in marked])):
        found.insert(i, ids)
    return found


@lru_cache(maxsize=1)
def encodings(tokenizer_json: str) -> Remembered:
    """What this process knows of the tokenizer's encodings; later tasks in the same worker go on with it."""
    from tokenizers import Tokenizer

    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    tokenizer = Tokenizer.from_str(tokenizer_json)
    tokenizer.encode_special_tokens = True
    return Remembered(partial(encode_all, tokenizer), np.uint32, limit=1_500_000)


def cut_pieces(docs: DataFrame, tokenizer_path: str, size: int = SEQUENCE, end_id: int = END_ID) -> DataFrame:
    """Tokenize whole texts, add the end token and cut at every ``size`` tokens.

    Returns per piece doc_id, start (tokens before it in its document),
    length, ids_crc32 (of its ids as little-endian unsigned 32-bit numbers)
    and doc_tokens.  Each row is a document of its own.
    """
    with open(tokenizer_path, encoding="utf-8") as file:
        tokenizer_json = docs.sparkSession.sparkContext.broadcast(file.read())

    def run(batches):
        known = encodings(tokenizer_json.value)
        end = np.array([end_id], "<u4")
        for batch in batches:
            for texts in text_slices(batch.column("text")):
                ids, offsets = known.encode(texts)
                count = np.diff(offsets) + 1
                pieces = -(-count // size)
                row = np.repeat(np.arange(len(count)), pieces)
                start = (np.arange(len(row)) - np.repeat(np.cumsum(pieces) - pieces, pieces)) * size
                length = np.minimum(size, count[row] - start)
                crc = np.zeros(len(row), np.int64)
                for i, (a, n) in enumerate(zip(offsets[row] + start, length)):
                    b = min(a + n, offsets[row[i] + 1])
                    crc[i] = zlib.crc32(ids[a:b].astype("<u4", copy=False))
                    if b < a + n:
                        crc[i] = zlib.crc32(end, int(crc[i]))
                doc_id = batch.column("doc_id")[texts.rows].take(pa.array(row))
                numbers = [pa.array(x.astype(np.int64)) for x in (start, length, crc, count[row])]
                yield pa.RecordBatch.from_arrays(
                    [doc_id, *numbers], ["doc_id", "start", "length", "ids_crc32", "doc_tokens"]
                )

    return docs.select("doc_id", "text").mapInArrow(run, _PIECES)


def non_negative_least_squares(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """x >= 0 that minimises |a x - b|, by the active-set method."""
    x = np.zeros(a.shape[1])
    free = np.zeros(a.shape[1], bool)
    tolerance = 1e-9 * max(1.0, float(np.abs(b).max(initial=0)))
    for _ in range(3 * a.shape[0]):
        gain = np.where(free, -np.inf, a.T @ (b - a @ x))
        if gain.max() <= tolerance:
            break
        free[int(np.argmax(gain))] = True
        while True:
            solved = np.zeros_like(x)
            solved[free] = np.linalg.lstsq(a[:, free], b, rcond=None)[0]
            down = free & (solved <= 0)
            if not down.any():
                break
            step = float(np.min(x[down] / np.maximum(x[down] - solved[down], 1e-300)))
            x += step * (solved - x)
            free &= x > tolerance
            x[~free] = 0
        x = solved
    return x


class Plan(NamedTuple):
    """Which pieces of each length class go where.

    The pieces of class ``size`` numbered ``first`` to the next entry's first
    go to sequences from ``sequence`` on, ``each`` to a sequence, from slot
    ``slot`` on.
    """

    size: np.ndarray
    first: np.ndarray
    each: np.ndarray
    sequence: np.ndarray
    slot: np.ndarray


def plan_sequences(histogram: np.ndarray) -> Plan:
    """Patterns that place all pieces; histogram[u - 1] pieces are of class u, a sequence holds len(histogram)."""
    whole = len(histogram)
    left = histogram.astype(np.int64).copy()
    patterns: list[tuple[tuple[int, ...], int]] = []

    def use(parts: tuple[int, ...], times: int) -> None:
        times = min([times, *(left[u - 1] // parts.count(u) for u in set(parts))])
        if times > 0:
            patterns.append((parts, int(times)))
            for u in parts:
                left[u - 1] -= times

    use((whole,), int(left[whole - 1]))
    fills = [(whole - u, u) for u in range(1, whole // 2 + 1)]
    fills += [(whole - a - b, b, a) for a, b in combinations_with_replacement(range(1, whole), 2) if whole - a - b >= b]
    a = np.zeros((whole, len(fills)))
    for j, parts in enumerate(fills):
        for u in parts:
            a[u - 1, j] += 1
    times = non_negative_least_squares(a, left.astype(float))
    for j in np.argsort(-times, kind="stable"):
        use(fills[j], int(times[j] + 1e-6))
    while left.any():
        room, parts = whole, ()
        rest = left.copy()
        while (fitting := np.flatnonzero(rest[:room])).size:
            u = int(fitting[-1]) + 1
            parts += (u,)
            rest[u - 1] -= 1
            room -= u
        use(parts, int(left.max()))

    rows, used, sequence = [], np.zeros(whole, np.int64), 0
    for parts, times in patterns:
        for u in sorted(set(parts)):
            each = parts.count(u)
            rows.append((u, used[u - 1], each, sequence, parts.index(u)))
            used[u - 1] += each * times
        sequence += times
    rows.sort()
    return Plan(*np.array(rows, np.int64).reshape(-1, 5).T)


def placed(pieces: DataFrame, size: int = SEQUENCE, grain: int = GRAIN) -> DataFrame:
    """The pieces with sequence_id and offset, their place in it (from 0, without gaps).

    ``pieces`` needs a column length of 1 to ``size``; the other columns stay.
    """
    pieces = pieces.withColumn("_class", F.ceil(F.col("length") / grain).cast("long"))
    counts = pieces.groupBy("_class").count().collect()  # at most size / grain rows
    histogram = np.zeros(size // grain, np.int64)
    for row in counts:
        histogram[row["_class"] - 1] = row["count"]
    plan = pieces.sparkSession.sparkContext.broadcast(tuple(plan_sequences(histogram)))
    rows = numbered(pieces, "_class", "_number", ["doc_id", "start", "length"])

    def run(batches):
        p = Plan(*plan.value)
        key = p.size << 44 | p.first
        for batch in batches:
            u, number = (batch.column(c).to_numpy() for c in ("_class", "_number"))
            at = np.searchsorted(key, u << 44 | number, "right") - 1
            along, slot = np.divmod(number - p.first[at], p.each[at])
            columns = [*batch.columns, pa.array(p.sequence[at] + along), pa.array(p.slot[at] + slot)]
            yield pa.RecordBatch.from_arrays(columns, [*batch.schema.names, "sequence_id", "_slot"])

    places = [T.StructField(name, T.LongType()) for name in ("sequence_id", "_slot")]
    out = rows.mapInArrow(run, T.StructType([*rows.schema.fields, *places]))
    before = Window.partitionBy("sequence_id").orderBy("_slot").rowsBetween(Window.unboundedPreceding, -1)
    out = out.withColumn("offset", F.coalesce(F.sum("length").over(before), F.lit(0)).cast("long"))
    return out.drop("_class", "_number", "_slot")


def packed(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """Pack whole documents into sequences of 2048 tokens.

    Returns per piece doc_id, start, length, ids_crc32, doc_tokens,
    sequence_id and offset.  The cut pieces are stored once, so no text is
    tokenized twice.
    """
    return placed(stored(cut_pieces(docs, tokenizer_path), "pieces"))


def packed_documents(spark, root: str, tokenizer_dir: str | None = None) -> DataFrame:
    """``packed`` for all documents with the lower-case word vocabulary in ``TOKENIZER_DIR``."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    return packed(spark.read.parquet(f"{root}/documents.parquet"), f"{folder}/word_bpe_49k.json")

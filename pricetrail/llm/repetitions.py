"""Stretches of words that repeat with a fixed period, found by recompression.

A **run** is a stretch of consecutive words in which words one period apart
are equal, at least ``TIMES`` periods and ``SHORTEST`` words long, and which no
neighbouring word extends.  Its period is the smallest one.

*Candidates.*  A run with period q holds two neighbouring periods that start
at a multiple of 2q.  So for every q only those grid points are looked at,
and a few words are compared there; over all q their number is the harmonic
sum n/2 + n/4 + n/6 + ...

*Extension.*  How far the two periods agree to the right and to the left is
read off a run-length grammar of the words.  The grammar alternates two steps
until few symbols are left: equal neighbours become one symbol with a count,
then certain pairs become one symbol.  Whether a pair is joined depends on its
two symbols alone, so equal stretches are cut alike, and two positions are
compared by climbing while their symbols agree and descending where they
first differ.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricetrail.llm.stretches import joined
from pricetrail.llm.words import Texts, mix, text_slices, words_of

#: A run is at least this many periods long.
TIMES = 4
#: A run has at least this many words.
SHORTEST = 6


class Level(NamedTuple):
    """The symbols of one level of the grammar and how the next level groups them.

    ``symbol`` and ``length`` (in words) describe the symbols; ``up`` is the
    place of the symbol above each, ``first`` the place of the first symbol
    below each symbol of the next level, with the number of symbols at its
    end.  ``blocks`` tells if the next level joins equal neighbours.
    """

    symbol: np.ndarray
    length: np.ndarray
    up: np.ndarray
    first: np.ndarray
    blocks: bool

    def reversed(self) -> Level:
        """The level of the reversed text."""
        up, first = self.first.size - 2 - self.up[::-1], self.symbol.size - self.first[::-1]
        return Level(self.symbol[::-1], self.length[::-1], up, first, self.blocks)


def grammar(symbol: np.ndarray) -> list[Level]:
    """The levels over a text, whose first and last symbols must be unlike all others."""
    levels, length, salt = [], np.ones(len(symbol), np.int64), 0

    def climb(begins: np.ndarray, blocks: bool) -> None:
        nonlocal symbol, length
        first = np.append(np.flatnonzero(begins), len(symbol))
        levels.append(Level(symbol, length, np.cumsum(begins) - 1, first, blocks))
        head, count = first[:-1], np.diff(first)
        many = np.flatnonzero(count > 1)
        # A pair's name depends on both symbols, a block's on its symbol and count.
        other = mix(count[many]) if blocks else symbol[head[many] + 1]
        name = symbol[head]
        name[many] = mix(mix(name[many] + np.uint64(1 + blocks)) + other)
        length = length[head] * count if blocks else np.add.reduceat(length, head)
        symbol = name

    while len(symbol) > 8:
        begins = np.ones(len(symbol), bool)
        np.not_equal(symbol[1:], symbol[:-1], out=begins[1:])
        if not begins.all():
            climb(begins, True)
        salt += 1
        left = mix(symbol + np.uint64(salt)) & np.uint64(1) == 0
        begins = np.ones(len(symbol), bool)
        np.logical_or(~left[:-1], left[1:], out=begins[1:])
        if not begins.all():
            climb(begins, False)
    levels.append(Level(symbol, length, np.zeros(0, int), np.zeros(2, int), False))
    return levels


def common(levels: list[Level], a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """How many words from the places a and from the places b on agree; a and b differ everywhere."""
    a, b, agreed = a.copy(), b.copy(), np.zeros(len(a), np.int64)
    stopped = np.full(len(a), len(levels) - 1)
    going = np.arange(len(a))

    def step(rows: np.ndarray, level: Level, by) -> None:
        agreed[rows] += level.length[a[rows]] * by
        a[rows] += by
        b[rows] += by

    for depth, level in enumerate(levels[:-1]):
        # Two steps bring both places to the start of a symbol above, or to a difference.
        for _ in range(2):
            equal = level.symbol[a[going]] == level.symbol[b[going]]
            stopped[going[~equal]] = depth
            going = going[equal]
            up_a, up_b = level.up[a[going]], level.up[b[going]]
            inside = (level.first[up_a] != a[going]) | (level.first[up_b] != b[going])
            rows, up_a, up_b = going[inside], up_a[inside], up_b[inside]
            step(rows, level, np.minimum(level.first[up_a + 1] - a[rows], level.first[up_b + 1] - b[rows]) if level.blocks else 1)
        # A place may still be inside a block or pair: the symbols there differ.
        inside = (level.first[level.up[a[going]]] != a[going]) | (level.first[level.up[b[going]]] != b[going])
        stopped[going[inside]] = depth
        going = going[~inside]
        a[going], b[going] = level.up[a[going]], level.up[b[going]]
        if not len(going):
            break
    while len(going):
        going = going[levels[-1].symbol[a[going]] == levels[-1].symbol[b[going]]]
        step(going, levels[-1], 1)
    for depth in range(int(stopped.max(initial=0)) - 1, -1, -1):
        level, rows = levels[depth], np.flatnonzero(stopped > depth)
        up_a, up_b = a[rows], b[rows]
        a[rows], b[rows] = level.first[up_a], level.first[up_b]
        equal = level.symbol[a[rows]] == level.symbol[b[rows]]
        rows, up_a, up_b = rows[equal], up_a[equal], up_b[equal]
        step(rows, level, np.minimum(level.first[up_a + 1] - a[rows], level.first[up_b + 1] - b[rows]) if level.blocks else 1)
    return agreed


def candidates(words: np.ndarray, text: np.ndarray, low: int, high: int) -> tuple[np.ndarray, np.ndarray]:
    """(place, period) of the grid points at which a run with a period from ``low`` to ``high`` - 1 may pass."""
    places, periods = [], []
    for q in range(low, high):
        n = (len(words) - 2 * q) // (2 * q) + 1
        if n <= 0:
            break
        at = np.flatnonzero(words[:: 2 * q][:n] == words[q :: 2 * q][:n]) * (2 * q)
        for ahead in (q // 2, q - 1):
            if len(at):
                at = at[words[at + ahead] == words[at + ahead + q]]
        if len(at):
            at = at[text[at] == text[at + 2 * q - 1]]
            places.append(at)
            periods.append(np.full(len(at), q))
    return (np.concatenate(places), np.concatenate(periods)) if places else (np.zeros(0, int), np.zeros(0, int))


def runs_of(words: np.ndarray, text: np.ndarray) -> np.ndarray:
    """Rows (start, length, period) of all runs, by start, then period.

    ``words`` are the hashes of the words of some texts one after another, and
    ``text`` tells the text of each.
    """
    if len(words) < SHORTEST:
        return np.zeros((0, 3), np.int64)
    edges = np.searchsorted(text, text), np.searchsorted(text, text, "right")
    longest = int((edges[1] - edges[0]).max())
    # Unlike all words: the grammar's text ends with these.
    walled = np.concatenate([[mix(np.array([len(words)]))[0]], words, [mix(np.array([-len(words)]))[0]]])
    forward = backward = None
    covered = np.zeros(len(words), np.int64)
    found = []
    low = 1
    # Periods are taken by doubling ranges.  A multiple of a run's period lies
    # in a later range, where the run already covers its grid points.
    while low * TIMES <= longest:
        at, q = candidates(words, text, low, min(2 * low, longest // TIMES + 1))
        new = covered[at] < at + 2 * q
        at, q = at[new], q[new]
        if len(at):
            if forward is None:
                forward = grammar(walled)
                backward = [level.reversed() for level in forward]
            right = common(forward, at + 1, at + q + 1)
            left = common(backward, len(walled) - 1 - at, len(walled) - 1 - at - q)
            start = np.maximum(at - left, edges[0][at])
            end = np.minimum(at + q + right, edges[1][at])
            # Both periods at the grid point must lie in the run, or it may be one of a smaller period.
            long = (end - start >= np.maximum(SHORTEST, TIMES * q)) & (end >= at + 2 * q)
            runs = np.unique(np.stack([start, end - start, q], 1)[long], axis=0)
            for first, length, _ in runs.tolist():
                part = covered[first : first + length]
                np.maximum(part, first + length, out=part)
            found.append(runs)
        low *= 2
    found = np.concatenate(found) if found else np.zeros((0, 3), np.int64)
    return found[np.lexsort((found[:, 2], found[:, 0]))]


def _collapsed(texts: Texts, words, runs: np.ndarray) -> pa.Array:
    """Each text's words but for those that a run repeats, joined by one space."""
    repeats = np.zeros(len(words.start) + 1, np.int64)
    np.add.at(repeats, runs[:, 0] + runs[:, 2], 1)
    np.add.at(repeats, runs[:, 0] + runs[:, 1], -1)
    kept = np.flatnonzero(np.cumsum(repeats)[:-1] == 0)
    text = words.text[kept]
    more = np.zeros(len(kept), np.int64)
    more[:-1] = text[1:] == text[:-1]
    length = words.end[kept] - words.start[kept] + more
    data = joined(np.append(texts.data, np.uint8(32)), words.start[kept], length)
    ends = np.cumsum(length)
    data[ends[more == 1] - 1] = 32
    offsets = np.append(0, ends)[np.searchsorted(text, np.arange(len(texts.offsets)))]
    return pa.StringArray.from_buffers(len(offsets) - 1, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data))


def repetitions(docs: DataFrame) -> DataFrame:
    """(doc_id, runs, collapsed) of every document.

    ``runs`` lists the runs as (start, length, period) in words counted from
    0, by start, then period.  ``collapsed`` is the text without the words
    that any run repeats after its first period, joined by one space.  A null,
    empty or blank text has no runs and collapses to nothing.  Every row is
    read by itself, so repeated rows give repeated results and an empty table
    an empty one.  A text is read whole; a task's memory grows with its
    longest text.  Other columns are ignored.
    """

    def run(batches):
        for batch in batches:
            for texts in text_slices(batch.column("text")):
                words = words_of(texts)
                runs = runs_of(words.hash, words.text)
                begin = np.searchsorted(words.text, np.arange(len(texts.offsets)))
                offsets = np.searchsorted(runs[:, 0], begin).astype(np.int32)
                start = runs[:, 0] - begin[words.text[runs[:, 0]]]
                fields = pa.StructArray.from_arrays(list(map(pa.array, (start, runs[:, 1], runs[:, 2]))), ["start", "length", "period"])
                listed = pa.ListArray.from_arrays(pa.array(offsets), fields)
                columns = [batch.column("doc_id")[texts.rows], listed, _collapsed(texts, words, runs)]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "runs", "collapsed"])

    out = "doc_id long, runs array<struct<start:long,length:long,period:long>>, collapsed string"
    return docs.select("doc_id", "text").mapInArrow(run, out)


def repetition_digests(found: DataFrame) -> DataFrame:
    """The strongest run of each document and digests of all runs and of the collapsed text.

    The strongest run holds the most periods; ties go to the smallest start,
    then period.  Without runs, its columns are null.  ``runs_sha256`` is of
    one line ``start,length,period`` for each run.
    """
    # Quotients of equal value are equal doubles: texts have far fewer than 2^26 words.
    strongest = F.expr(
        "array_max(transform(runs, r -> struct(r.length / r.period as times, -r.start as start, -r.period as period, r.length as length)))"
    )
    lines = F.expr("array_join(transform(runs, r -> concat(r.start, ',', r.length, ',', r.period, '\\n')), '')")
    return found.select("doc_id", "runs", "collapsed", strongest.alias("top")).select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        (-F.col("top.start")).alias("start"),
        F.col("top.length").alias("length"),
        (-F.col("top.period")).alias("period"),
        F.expr("1000 * top.length div -top.period").alias("exponent_milli"),
        F.sha2(lines, 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )

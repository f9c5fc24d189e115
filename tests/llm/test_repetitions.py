"""Periodic runs against a search that tries every period at every place."""

from __future__ import annotations

import hashlib
import random

import numpy as np
import pyarrow as pa

from pricetrail.llm.repetitions import common, grammar, repetition_digests, repetitions, runs_of
from pricetrail.llm.words import mix, text_slices, words_of


def plain_runs(words: list[str]) -> list[tuple[int, int, int]]:
    found = {}
    for period in range(1, len(words) // 4 + 1):
        i = 0
        while i + period < len(words):
            start = i
            while i + period < len(words) and words[i] == words[i + period]:
                i += 1
            length = i + period - start
            if length >= max(6, 4 * period):
                found.setdefault((start, length), period)
            i += 1
    return sorted((s, n, p) for (s, n), p in found.items())


def made_up_words(rnd: random.Random) -> list[str]:
    """Words of few kinds, some stretches repeated."""
    kinds, words = "abcde"[: rnd.randint(1, 5)], []
    for _ in range(rnd.randint(0, 12)):
        part = [rnd.choice(kinds) for _ in range(rnd.randint(1, 7))]
        words += (part * rnd.randint(1, 9))[: rnd.randint(1, 40)]
    return words


def test_runs_equal_those_of_a_plain_search():
    rnd = random.Random(1)
    for _ in range(150):
        texts = [made_up_words(rnd) for _ in range(rnd.randint(1, 9))]
        for part in text_slices(pa.array(list(map(" ".join, texts)))):
            words = words_of(part)
            begin = np.searchsorted(words.text, np.arange(len(texts)))
            expected = [(int(b) + s, n, p) for b, text in zip(begin, texts) for s, n, p in sorted(plain_runs(text), key=lambda r: (r[0], r[2]))]
            assert [tuple(r) for r in runs_of(words.hash, words.text).tolist()] == expected


def test_grammar_tells_how_far_two_places_agree():
    rnd = np.random.default_rng(2)
    for kinds in (1, 2, 4):
        text = rnd.integers(0, kinds, 300)
        text[100:250] = text[20:170]
        levels = grammar(mix(np.concatenate([[-1], text, [-2]])))
        a, b = np.sort([rnd.permutation(301)[:2] for _ in range(500)], axis=1).T
        walled = np.concatenate([[-1], text, [-2]])
        plain = [next(n for n in range(302) if walled[i + n] != walled[j + n]) for i, j in zip(a, b)]
        assert common(levels, a, b).tolist() == plain


def test_odd_documents_have_defined_runs(odd_docs, no_docs):
    found = {r.doc_id: r for r in repetition_digests(repetitions(odd_docs)).collect()}
    nothing = hashlib.sha256(b"").hexdigest()
    assert set(found) == set(range(1, 8))
    assert all((found[i].n_runs, found[i].start, found[i].runs_sha256) == (0, None, nothing) for i in range(1, 8))
    assert all(found[i].collapsed_sha256 == nothing for i in (1, 2, 3))
    assert found[4].collapsed_sha256 == hashlib.sha256(b"one").hexdigest()
    assert repetitions(no_docs).count() == 0


def test_a_very_long_repetitive_text_collapses_to_one_period(spark):
    text = " ".join(["again", "and"] * 200_000)
    docs = spark.createDataFrame([(1, f"so {text} on")], "doc_id long, text string")
    row = repetitions(docs).first()
    assert [tuple(r) for r in row.runs] == [(1, 400_000, 2)]
    assert row.collapsed == "so again and on"
    top = repetition_digests(repetitions(docs)).first()
    assert (top.start, top.length, top.period, top.exponent_milli) == (1, 400_000, 2, 200_000_000)


def test_ties_between_runs_go_to_the_earlier_one(spark):
    docs = spark.createDataFrame([(1, "a b " * 4 + "x " + "c d " * 4)], "doc_id long, text string")
    top = repetition_digests(repetitions(docs)).first()
    assert (top.n_runs, top.start, top.length, top.period, top.exponent_milli) == (2, 0, 8, 2, 4000)

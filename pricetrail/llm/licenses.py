"""Finding licence notices paragraph by paragraph.

A logistic regression per licence family scores the words and word pairs of a
paragraph.  It is trained on variations of the standard notices against a
bounded sample of ordinary paragraphs, with a penalty that leaves only telling
features.  Its scores are calibrated on held-out examples, and a paragraph for
which no family reaches an even chance is of unknown kind.  A predicted family
is confirmed by comparing the paragraph with the family's notices.

A notice may be wrapped, so a paragraph is any run of neighbouring lines that
a notice could span.  Of overlapping ones, the closest to a notice is found.

Scoring is a join of the paragraphs' words and pairs with the feature table.
Nulls: a null text has no paragraphs, and an empty table gives no rows.
Repeated rows are found once.  In long texts, runs of lines are built only
around words without which no notice is recognised.
"""

from __future__ import annotations

import random
import re
from collections import Counter
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Wording of the usual notices of each licence family.
NOTICES = {
    "agpl": [
        "This work is licensed under the GNU Affero General Public License, version 3.",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU Affero General Public License as published by the Free Software Foundation.",
    ],
    "apache-2.0": [
        "Licensed under the Apache License, Version 2.0.",
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance with the License.',
    ],
    "bsd": [
        "This software is distributed under the BSD License.",
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met.",
    ],
    "cc-by": ["Licensed under CC BY 4.0.", "This work is licensed under a Creative Commons Attribution 4.0 International License."],
    "cc-by-nc": [
        "Licensed under CC BY-NC 4.0.",
        "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License.",
    ],
    "cc-by-sa": [
        "Licensed under CC BY-SA 4.0.",
        "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License.",
    ],
    "cc0": [
        "Licensed under CC0 1.0.",
        "This work is dedicated to the public domain under the Creative Commons CC0 1.0 Universal Public Domain Dedication.",
    ],
    "gpl": [
        "This work is licensed under the GNU General Public License, version 3.",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation.",
    ],
    "isc": [
        "Released under the ISC License.",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted.",
    ],
    "lgpl": [
        "This work is licensed under the GNU Lesser General Public License, version 3.",
        "This library is free software: you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License as published by the Free Software Foundation.",
    ],
    "mit": [
        "Released under the MIT License.",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software, to deal in the Software without restriction.",
    ],
    "mpl-2.0": ["This Source Code Form is subject to the terms of the Mozilla Public License, version 2.0."],
}

#: Words that name a licence: a notice that has one is only met by a paragraph that has it too.
NAMES = {"affero", "apache", "bsd", "cc", "cc0", "commons", "general", "gnu", "isc", "lesser", "mit", "mozilla", "2.0"}
NAMES |= {"nc", "noncommercial", "sa", "sharealike"}
#: Word pairs that make a notice another licence's, unless the notice has them itself.
VARIANTS = {
    "cc": ["by nc", "by nd", "by sa", "nc nd", "nc sa"]
    + [f"attribution {x}" for x in ("noncommercial", "noderivatives", "noderivs", "sharealike")]
    + [f"noncommercial {x}" for x in ("noderivatives", "noderivs", "sharealike")],
    "gnu": ["affero general", "free documentation", "lesser general", "library general"],
}

#: Words that a notice's lines between its first and last may have: twice those of the longest.
REACH = 2 * max(len(notice.split()) for notices in NOTICES.values() for notice in notices)

_BREAKS = "[^\\p{L}\\p{N}.]+|[.](?![0-9])"


def words_in(text: str) -> list[str]:
    """Lower-case words; numbers keep their inner dots."""
    return [w for w in re.split(r"[^\w.]+|_|[.](?![0-9])", text.lower()) if w]


def features_in(words: list[str]) -> set[str]:
    return {*words, *(f"{a} {b}" for a, b in zip(words, words[1:]))}


class Model(NamedTuple):
    """Feature weights and bias of each family, already calibrated."""

    weights: dict[str, dict[str, float]]
    bias: dict[str, float]


def _fit(x: np.ndarray, y: np.ndarray, penalty: float = 2e-3, rounds: int = 400) -> tuple[np.ndarray, float]:
    """Logistic regression with an L1 penalty by proximal gradient steps; both classes weigh the same."""
    share = np.where(y, 0.5 / max(1, y.sum()), 0.5 / max(1, (~y).sum()))
    w, bias, step = np.zeros(x.shape[1]), 0.0, 4.0 / max(1.0, x.sum(1).mean())
    for _ in range(rounds):
        error = share * (1 / (1 + np.exp(-np.clip(x @ w + bias, -30, 30))) - y)
        w = w - step * (error @ x)
        w = np.sign(w) * np.maximum(np.abs(w) - step * penalty, 0)
        bias -= step * error.sum()
    return w, bias


def _calibrate(score: np.ndarray, y: np.ndarray) -> tuple[float, float]:
    """Scale and shift that turn held-out scores into log odds."""
    scale, shift = 1.0, 0.0
    share = np.where(y, 0.5 / max(1, y.sum()), 0.5 / max(1, (~y).sum()))
    for _ in range(300):
        error = share * (1 / (1 + np.exp(-np.clip(scale * score + shift, -30, 30))) - y)
        scale, shift = max(0.1, scale - 0.5 * float(error @ score)), shift - 0.5 * float(error.sum())
    return scale, shift


def train(ordinary: list[str], variations: int = 40, seed: int = 1) -> Model:
    """Fit the families' notices against ordinary paragraphs.

    Each notice is varied by leaving out words and by ordinary words around
    it.  Paragraphs of the sample that nearly are notices are left out.  A
    quarter of the examples calibrates the scores.
    """
    rng = random.Random(seed)
    known = [set(words_in(notice)) for notices in NOTICES.values() for notice in notices]
    others = [words_in(text) for text in ordinary]
    others = [w for w in others if w and not any(len(k & set(w)) >= 0.6 * len(k) for k in known)]
    filler = [w for words in others for w in words[:20]] or ["text"]
    examples: list[tuple[str, list[str]]] = [("", w) for w in others]
    for family, notices in NOTICES.items():
        for notice in notices:
            words = words_in(notice)
            for i in range(variations):
                left = [w for w in words if i == 0 or rng.random() > 0.1]
                around = [rng.choice(filler) for _ in range(rng.choice([0, 0, 2, 6]))]
                cut = rng.randint(0, len(around))
                examples.append((family, around[:cut] + left + around[cut:]))
    # Words at home in ordinary text tell nothing, and would make every paragraph worth scoring.
    common = Counter(f for w in others for f in features_in(w))
    vocabulary = {f for notices in NOTICES.values() for n in notices for f in features_in(words_in(n))}
    vocabulary = sorted(f for f in vocabulary if any(common[w] <= 0.002 * len(others) for w in f.split(" ")))
    column = {f: j for j, f in enumerate(vocabulary)}
    x = np.zeros((len(examples), len(vocabulary)))
    for i, (_, words) in enumerate(examples):
        x[i, [column[f] for f in features_in(words) if f in column]] = 1
    held_out = np.array([rng.random() < 0.25 for _ in examples])
    weights, bias = {}, {}
    for family in NOTICES:
        y = np.array([f == family for f, _ in examples])
        w, b = _fit(x[~held_out], y[~held_out])
        scale, shift = _calibrate(x[held_out] @ w + b, y[held_out])
        weights[family] = {f: float(scale * w[j]) for f, j in column.items() if w[j]}
        bias[family] = scale * b + shift
    return Model(weights, bias)


def needed_words(model: Model) -> set[str] | None:
    """Words of which every paragraph that the model takes for a notice has one.

    Without any of a family's heaviest features, all the others together
    don't outweigh its bias.  None if a bias alone is enough.
    """
    needed = set()
    for family, weights in model.weights.items():
        left = sorted((w, f) for f, w in weights.items() if w > 0)
        while left and sum(w for w, _ in left) + model.bias[family] >= 0:
            needed.add(min(left.pop()[1].split(" "), key=lambda w: (w not in weights, -len(w))))
        if model.bias[family] >= 0:
            return None
    return needed


def _words(text: Column) -> Column:
    return F.filter(F.split(F.lower(text), _BREAKS), lambda w: w != "")


def _any_of(words: set[str]) -> str:
    """A pattern that finds any of some whole words in lower-case text."""
    return "(?<![\\p{L}\\p{N}])(?:" + "|".join(map(re.escape, sorted(words))) + ")(?![\\p{L}\\p{N}])"


def paragraphs(docs: DataFrame, telling: set[str] | None = None) -> DataFrame:
    """(doc_id, source, paragraph, n_lines, text): the runs of lines that a notice could span.

    paragraph is the number of the first line, from 0, and source a hash of
    the whole text.  No line of a run is without words, and those between its
    first and last have at most REACH words.  First and last line have a word
    of some notice: without them, a run would agree as well and be shorter.
    If ``telling`` is given, only runs with one of these words are built.
    """
    known = {w for notices in NOTICES.values() for notice in notices for w in words_in(notice)}
    tells = (lambda t: F.lower(t).rlike(_any_of(telling))) if telling else (lambda t: F.lit(True))
    lines = F.transform(
        F.split("text", "\n"),
        lambda t: F.struct(
            t.alias("text"), F.size(_words(t)).alias("n"), F.lower(t).rlike(_any_of(known)).alias("known"), tells(t).alias("tells")
        ),
    )
    found = docs.select("doc_id", F.xxhash64("text").alias("source"), lines.alias("lines"))
    # Line numbers first: only lines that can begin a notice get their neighbours.
    begins = lambda i: F.get("lines", i)["known"] & F.exists(F.slice("lines", i + 1, REACH + 2), lambda t: t["tells"])
    first = F.filter(F.sequence(F.lit(0), F.size("lines") - 1), begins)
    near = F.transform(first, lambda i: F.struct(i.alias("paragraph"), F.slice("lines", i + 1, REACH + 2).alias("near")))
    found = found.select("doc_id", "source", F.explode(near).alias("x")).select("doc_id", "source", "x.*")

    def longer(run: Column, line: Column) -> Column:
        fits = run["open"] & (line["n"] > 0) & (run["between"] <= REACH)
        return F.struct(
            (run["n"] + fits.cast("int")).alias("n"),
            F.when(run["n"] > 0, run["between"] + line["n"]).otherwise(0).alias("between"),
            fits.alias("open"),
        )

    start = F.struct(F.lit(0).alias("n"), F.lit(0).alias("between"), F.lit(True).alias("open"))
    found = found.withColumn("longest", F.aggregate("near", start, longer, lambda run: run["n"])).filter("longest > 0")
    ends = lambda n: F.get("near", n - 1)["known"] & F.exists(F.slice("near", 1, n), lambda t: t["tells"])
    found = found.withColumn("n_lines", F.explode(F.filter(F.sequence(F.lit(1), "longest"), ends)))
    text = F.array_join(F.slice(F.col("near.text"), 1, F.col("n_lines")), "\n")
    return found.select("doc_id", "source", "paragraph", "n_lines", text.alias("text"))


def _apart(found: DataFrame) -> DataFrame:
    """Of paragraphs that share lines, the one that agrees best; among equals the shortest, then the first.

    A paragraph that holds a shorter one agreeing as well can't be chosen, and
    goes first.  The others only meet those that they overlap, directly or
    through a chain.
    """
    text = ["doc_id", "source"]
    found = found.withColumn("_end", F.col("paragraph") + F.col("n_lines"))
    for edge in ("paragraph", "_end"):
        within = Window.partitionBy(*text, edge).orderBy("n_lines").rowsBetween(Window.unboundedPreceding, -1)
        found = found.withColumn("_inner", F.max("agreement").over(within)).filter("_inner is null or agreement > _inner")
    before = Window.partitionBy(*text).orderBy("paragraph", "n_lines").rowsBetween(Window.unboundedPreceding, -1)
    begins = F.coalesce(F.max("_end").over(before) <= F.col("paragraph"), F.lit(True)).cast("int")
    chains = found.withColumn("_begins", begins).withColumn(
        "_chain", F.sum("_begins").over(before.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    )
    order = [(-F.col("agreement")).alias("_disagreement"), F.length("text").alias("_length")]
    rest = [c for c in found.columns if c not in (*text, "paragraph", "_end", "_inner")]
    each = chains.groupBy(*text, "_chain").agg(F.array_sort(F.collect_list(F.struct(*order, "paragraph", *rest))).alias("all"))

    def add(taken: Column, x: Column) -> Column:
        shares = lambda t: (t["paragraph"] < x["paragraph"] + x["n_lines"]) & (x["paragraph"] < t["paragraph"] + t["n_lines"])
        return F.when(F.exists(taken, shares), taken).otherwise(F.concat(taken, F.array(x)))

    taken = F.aggregate("all", F.slice("all", 1, 0), add)
    return each.select("doc_id", F.explode(taken).alias("x")).select("doc_id", "x.*")


def ordinary_paragraphs(docs: DataFrame, limit: int = 2000, length: int = 600) -> list[str]:
    """A bounded sample of ordinary text: ``length`` characters from anywhere in each of ``limit`` documents.

    The documents are those with the smallest hashed ids.  A bound on the hash
    leaves about twice as many as needed, so that the tasks don't each send
    ``limit`` texts.  The model is fitted on this sample; it then scores all
    paragraphs.
    """
    share = min(1.0, 2 * limit / max(1, docs.count()))
    last = F.greatest(F.length("text") - length, F.lit(0)) + 1
    sample = docs.filter(F.col("text").isNotNull()).select(
        F.xxhash64("doc_id").alias("h"),
        F.substring("text", F.pmod(F.xxhash64("doc_id", F.lit("place")), last).cast("int") + 1, F.lit(length)).alias("p"),
    )
    sample = sample.filter(F.col("h") <= int((2 * share - 1) * (2**63 - 1024)))
    return [row["p"] for row in sample.orderBy("h", "p").limit(limit).collect()]


def _named(notice: str) -> Column:
    """The paragraph has the names in the notice, and none of a variant of its licence."""
    words = words_in(notice)
    names = sorted(NAMES & set(words))
    named = F.size(F.array_intersect("words", F.array(*map(F.lit, names)))) == len(names) if names else F.lit(True)
    kind = "gnu" if "gnu" in words else "cc" if {"cc", "commons"} & set(words) else None
    others = [pair for pair in VARIANTS.get(kind, []) if pair not in features_in(words)]
    if others:
        apart = "|".join(pair.replace(" ", "[^\\p{L}\\p{N}]+") for pair in others)
        named &= ~F.lower("text").rlike(f"(?<![\\p{{L}}\\p{{N}}])(?:{apart})(?![\\p{{L}}\\p{{N}}])")
    return named


def license_notices(docs: DataFrame, model: Model, agreement: float = 0.7) -> DataFrame:
    """Paragraphs that the model takes for a licence notice.

    Returns doc_id, paragraph (number of its first line), text, family, probability, agreement (share of
    the words of the family's closest notice found in the paragraph) and
    confirmed (agreement of at least ``agreement``, and no other licence named).  Families with a smaller
    probability than an even chance are unknown and give no row.
    """
    spark = docs.sparkSession
    rows = [(f, family, w) for family, weights in model.weights.items() for f, w in weights.items()]
    table = spark.createDataFrame(rows, "feature string, family string, weight double")
    bias = F.create_map(*[F.lit(x) for item in model.bias.items() for x in item])
    needed = needed_words(model)
    if needed is not None:
        docs = docs.filter(F.lower("text").rlike(_any_of(needed)))
    found = paragraphs(docs, needed)
    found = found.withColumn("words", _words(F.col("text")))
    pairs = F.transform("words", lambda w, i: F.concat_ws(" ", w, F.get("words", i + 1)))
    features = F.array_distinct(F.concat("words", pairs))
    place = ["doc_id", "source", "paragraph", "n_lines", "text"]
    # The feature table is bounded by the notices' words and pairs.
    scored = (
        found.withColumn("feature", F.explode(features))
        .join(F.broadcast(table), "feature")
        .groupBy(*place, "family")
        .agg(F.sum("weight").alias("score"))
        .withColumn("score", F.col("score") + bias[F.col("family")])
        .groupBy(*place)
        .agg(F.max_by(F.struct("family", "score"), F.struct("score", "family")).alias("best"))
        .filter("best.score >= 0")
        .withColumn("words", F.array_distinct(_words(F.col("text"))))
    )
    agreed = None
    for family, notices in NOTICES.items():
        shares = []
        for notice in notices:
            known = sorted(set(words_in(notice)))
            share = F.size(F.array_intersect("words", F.array(*map(F.lit, known)))) / len(known)
            shares.append(F.struct(share.alias("share"), _named(notice).alias("named")))
        share = F.greatest(*shares) if len(shares) > 1 else shares[0]
        here = F.col("best.family") == family
        agreed = F.when(here, share) if agreed is None else agreed.when(here, share)
    scored = scored.withColumn("agreed", agreed)
    found = _apart(scored.select("*", F.col("agreed.share").alias("agreement"), F.col("agreed.named").alias("named")))
    return found.select(
        "doc_id",
        "paragraph",
        "text",
        F.col("best.family").alias("family"),
        (1 / (1 + F.exp(-F.col("best.score")))).alias("probability"),
        "agreement",
        ((F.col("agreement") >= agreement) & F.col("named")).alias("confirmed"),
    )


def document_licenses(spark, root: str) -> DataFrame:
    """``license_notices`` of all documents, with a model trained against a sample of their paragraphs."""
    docs = spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text")
    return license_notices(docs, train(ordinary_paragraphs(docs)))

"""Quality rules, perplexity and groups of similar documents against brute force."""

from __future__ import annotations

import random
import re
from collections import Counter

import corpus_pipeline
from pricetrail.llm import jaccard, perplexity, rules
from pricetrail.llm.components import components

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def plain_statistics(text: str) -> tuple[int, ...]:
    words = WORD.findall(text)
    triples = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    often = Counter(triples)
    covered = {i + k for i, t in enumerate(triples) if often[t] > 1 for k in range(3)}
    lines = [line for line in text.split("\n") if WORD.search(line)]
    symbols = sum(text.count(c) for c in rules.SYMBOLS)
    return len(words), sum(map(len, words)), symbols, len(lines) - len(set(lines)), len(covered)


def test_statistics_equal_a_plain_count(spark, odd_docs):
    rng = random.Random(2)
    parts = ["a", "bé", "the", "\n", "\n", " ", " ", " \n", "\t", "#", "日", "a b c\n", "a b c\n"]
    rows = [(100 + i, "".join(rng.choice(parts) for _ in range(rng.randrange(120))), "en") for i in range(200)]
    docs = odd_docs.select("doc_id", "text", "lang").union(spark.createDataFrame(rows, "doc_id long, text string, lang string"))
    names = rules.STATISTICS[:5]
    found = rules.with_statistics(docs).collect()
    assert len(found) == 208
    for row in found:
        stats = row[rules.STATS_COLUMN]
        assert tuple(stats[n] for n in names) == plain_statistics(row.text or ""), row.text


def test_rules_learn_what_sets_bad_documents_apart(spark):
    rng = random.Random(3)
    word = lambda: "".join(rng.choice("abcdefgh") for _ in range(5))
    rows = [(i, " ".join(word() + "#" * (i % 4 == 0) for _ in range(80))) for i in range(400)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i % 4 != 0)) for i in range(0, 400, 2)] + [(None, 0), (2, None)], "doc_id long, quality int")
    kept = {r.doc_id: r[rules.STATS_COLUMN].kept for r in rules.judged(docs, labels).collect()}
    assert all(kept[i] == (i % 4 != 0) for i in range(400))


def test_corpus_rules_learn_from_documents_that_are_already_gone(spark, tmp_path):
    rng = random.Random(6)
    word = lambda: "".join(rng.choice("abcdefgh") for _ in range(5))
    rows = [(i, " ".join(word() + "#" * (i % 4 == 0) for _ in range(80))) for i in range(400)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    labels = spark.createDataFrame([(i, int(i % 4 != 0)) for i in range(200)], "doc_id long, quality int")
    labels.write.parquet(f"{tmp_path}/labels.parquet")
    left = docs.filter("doc_id >= 200 or doc_id % 4 != 0")
    kept = {r.doc_id for r in corpus_pipeline.well_formed(spark, left, str(tmp_path)).collect()}
    assert kept == {i for i in range(400) if i % 4}


def test_strange_words_are_out_of_the_ordinary(spark, odd_docs):
    rng = random.Random(4)
    common = ["the", "of", "and", "to", "in", "is", "it", "that", "was", "for"]
    good = lambda: " ".join(rng.choice(common) for _ in range(200))
    bad = lambda: " ".join(f"w{rng.randrange(10**9)}" for _ in range(200))
    rows = [(100 + i, bad() if i % 10 == 0 else good(), "en") for i in range(300)]
    docs = odd_docs.select("doc_id", "text", "lang").union(spark.createDataFrame(rows, "doc_id long, text string, lang string"))
    labels = spark.createDataFrame([(100 + i, int(i % 10 != 0), 0) for i in range(150)], "doc_id long, quality int, toxic int")
    kept = {r.doc_id: r.kept for r in perplexity.judged(docs, labels).collect()}
    assert not any(kept[100 + i] for i in range(0, 300, 10))
    assert sum(kept[100 + i] for i in range(300) if i % 10) >= 265
    # Texts without words give no reason to reject them.
    assert all(kept[i] for i in (1, 2, 3))


def test_pair_counts_are_exact_and_small(spark):
    rng = random.Random(8)
    texts = [" ".join(f"w{int(rng.paretovariate(0.7)) % 10**6}" for _ in range(300)) for _ in range(400)]
    docs = spark.createDataFrame([*enumerate(texts), (None, "a b"), (400, None)], "doc_id long, text string")
    rows = perplexity.pair_counts(docs, docs.filter("doc_id % 2 = 0")).collect()
    assert len(rows) == len({r.shard for r in rows})
    known = [perplexity._known(r.gaps, r.counts) for r in rows]
    plain = Counter(pair for t in texts[::2] for pair in zip(["", *t.split()], t.split()))
    # Words share classes, so a few pairs may coincide.
    assert sum(int(n.sum()) for _, n in known) == 200 * 300
    assert 0.99 * len(plain) <= sum(len(pair) for pair, _ in known) <= len(plain)
    assert max(int(n.max()) for _, n in known) == max(plain.values())
    assert sum(len(r.gaps) + len(r.counts) for r in rows) < 4 * len(plain)


def plain_groups(docs: list[tuple[int, str | None]]) -> dict[int, int]:
    sets = {}
    for doc_id, text in docs:
        words = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets[doc_id] = {tuple(words[i : i + 4]) for i in range(max(1, len(words) - 3))} if words else set()
    group = {doc_id: doc_id for doc_id in sets}
    for a in sets:
        for b in sets:
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]) and group[a] != group[b]:
                low, high = sorted((group[a], group[b]))
                group = {k: low if v == high else v for k, v in group.items()}
    return group


def test_groups_equal_those_of_all_pairs(spark, odd_docs):
    """Chains of ever more edited copies, where neighbours link and ends don't."""
    rng = random.Random(5)
    rows, doc_id = [], 100
    for _ in range(6):
        words = [f"w{rng.randrange(10**6)}" for _ in range(rng.choice([6, 40, 120, 300]))]
        for _ in range(25):
            rows.append((doc_id, " ".join(words)))
            doc_id += 1
            if rng.random() < 0.8:
                words = list(words)
                for _ in range(rng.choice([1, 1, 2, 4])):
                    words[rng.randrange(len(words))] = f"w{rng.randrange(10**6)}"
    docs = odd_docs.select("doc_id", "text").union(spark.createDataFrame(rows, "doc_id long, text string"))
    found = {r.doc_id: r.component_id for r in jaccard.similar_documents(docs).collect()}
    assert found == plain_groups([(r.doc_id, r.text) for r in docs.collect()])


def test_a_large_group_of_near_copies_forms_few_pairs(spark):
    """Made-up copies around the threshold, and other texts that share a passage with them."""
    rng = random.Random(8)
    word = lambda: f"w{rng.randrange(10**6)}"
    base, passage = [word() for _ in range(150)], [word() for _ in range(40)]
    rows = []
    for i in range(600):
        words = list(base) if i % 3 else [word() for _ in range(rng.randrange(5, 100))]
        for _ in range(rng.randrange(7) if i % 3 else 0):
            words[rng.randrange(150)] = rng.choice(["the", "of", word()])
        rows.append((i, " ".join(words + passage)))
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = {r.doc_id: r.component_id for r in jaccard.similar_documents(docs).collect()}
    assert found == plain_groups(rows)

    sets = jaccard.candidate_sets(docs, jaccard.shingle_sets(docs), jaccard.WIDTH, jaccard.PERCENT)
    lists = jaccard.listed(sets, jaccard.PERCENT)
    answers = jaccard.central_answers(lists, sets, jaccard.PERCENT)
    labels = components(answers.filter("100 * overlap >= 85 * (n_a + n_b - overlap)").select("a", "b"))
    assert jaccard.open_pairs(lists, answers, labels, jaccard.PERCENT).count() < 2 * len(rows)


def test_no_documents_make_no_groups(no_docs):
    assert jaccard.similar_documents(no_docs).count() == 0

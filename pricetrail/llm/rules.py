"""Quality rules: text statistics, and a decision list learned from labelled ones.

Every document's statistics come from its whole text.  Documents failing the
fixed base rule (too short, or too repetitive) go.  The others are judged by
rules learned by sequential covering: each rule is a conjunction of
thresholds grown to single out low-quality documents, pruned on labelled rows
held back from growing, and kept only when it is precise there.  The ordered
rules become one Spark conditional expression.

Nulls: a null text has no words and fails the base rule; a label with a null
id or quality is ignored.  Repeated rows each get their own verdict.  Without
usable labels there are no learned rules.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pricetrail.llm.words import mix, span_hashes, text_slices, windows, words_of

STATISTICS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_capitals")
SYMBOLS = "#*$%&|<>"
STATS_COLUMN = "_text_statistics"

_SYMBOL = np.zeros(256, bool)
_SYMBOL[list(SYMBOLS.encode())] = True


def _repeated(text: np.ndarray, code: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Flags: the item occurs twice or more in its text; it equals an earlier one."""
    key = mix(code + mix(text + 1))
    order = np.argsort(key, kind="stable")
    same = key[order][1:] == key[order][:-1]
    twice, again = np.zeros(len(key), bool), np.zeros(len(key), bool)
    again[order[1:]] = same
    twice[order[1:]] = same
    twice[order[:-1]] |= same
    return twice, again


def _statistics(column: pa.Array) -> dict[str, np.ndarray]:
    out = {name: np.zeros(len(column), np.int64) for name in STATISTICS}
    for texts in text_slices(column):
        data, n = texts.data, len(texts.offsets) - 1
        words = words_of(texts)
        letters = np.zeros(len(data) + 1, np.int64)
        np.cumsum((data & 0xC0) != 0x80, out=letters[1:])
        chars = letters[words.end] - letters[words.start]
        out["n_words"][texts.rows] = np.bincount(words.text, minlength=n)
        out["word_chars"][texts.rows] = np.bincount(words.text, chars, n).astype(np.int64)
        out["n_symbols"][texts.rows] = texts.per_text(_SYMBOL[data])
        out["n_capitals"][texts.rows] = texts.per_text((data >= 65) & (data <= 90))

        at, code = windows(words, 3)
        twice, _ = _repeated(words.text[at], code)
        covered = np.zeros(len(words.text), bool)
        for i in range(3):
            covered[at[twice] + i] = True
        out["n_repeat_words"][texts.rows] = np.bincount(words.text[covered], minlength=n)

        # Lines end at a line feed or with their text; one without a word doesn't count.
        begins, ends = np.zeros(len(data) + 1, bool), np.append(data == 10, True)
        begins[np.flatnonzero(ends[:-1]) + 1] = begins[texts.offsets[:-1]] = True
        ends[texts.offsets[1:]] = True
        starts, ends = np.flatnonzero(begins[:-1]), np.flatnonzero(ends)
        ends = ends[np.searchsorted(ends, starts + (data[starts] != 10))]
        has_word = np.searchsorted(words.start, ends) > np.searchsorted(words.start, starts)
        starts, ends = starts[has_word], ends[has_word]
        line_text = np.searchsorted(texts.offsets, starts, "right") - 1
        _, again = _repeated(line_text, span_hashes(data, starts, ends))
        out["n_dup_lines"][texts.rows] = np.bincount(line_text[again], minlength=n)
    return out


def with_statistics(docs: DataFrame, carry: list[str] | None = None) -> DataFrame:
    """The documents with the struct ``_text_statistics`` of their texts' statistics.

    ``carry`` names the columns to return beside it, all of them by default.

    n_words, word_chars (code points in words), n_symbols (characters of
    ``#*$%&|<>``), n_dup_lines (lines with a word that equal an earlier one),
    n_repeat_words (words in three-word windows found twice or more) and
    n_capitals (A to Z).  No row moves between tasks.
    """

    carry = docs.columns if carry is None else carry

    def run(batches):
        for batch in batches:
            stats = _statistics(batch.column("text"))
            column = pa.StructArray.from_arrays([pa.array(v) for v in stats.values()], list(stats))
            columns = [*[batch.column(name) for name in carry], column]
            yield pa.RecordBatch.from_arrays(columns, [*carry, STATS_COLUMN])

    kind = T.StructType([T.StructField(name, T.LongType()) for name in STATISTICS])
    fields = [*[docs.schema[name] for name in carry], T.StructField(STATS_COLUMN, kind)]
    return docs.mapInArrow(run, T.StructType(fields))


def statistic(name: str) -> Column:
    return F.col(f"{STATS_COLUMN}.{name}")


def base_failed() -> Column:
    """Fewer than 50 words, or over half of the words in repeated windows."""
    n, repeated = statistic("n_words"), statistic("n_repeat_words")
    return (n < 50) | (100 * repeated > 50 * n)


#: What rules may test: each is one statistic per another.
RATIOS = {
    "chars_per_word": ("word_chars", "n_words"),
    "symbols_per_word": ("n_symbols", "n_words"),
    "repeated_lines_per_word": ("n_dup_lines", "n_words"),
    "repeated_share": ("n_repeat_words", "n_words"),
    "capitals_share": ("n_capitals", "word_chars"),
}


class Test(NamedTuple):
    """A ratio of RATIOS at or above (``above``) or at or below a threshold."""

    ratio: str
    above: bool
    threshold: float

    def holds(self, table: dict[str, np.ndarray]) -> np.ndarray:
        x = table[self.ratio]
        return x >= self.threshold if self.above else x <= self.threshold

    def column(self) -> Column:
        part, whole = map(statistic, RATIOS[self.ratio])
        x = part / F.greatest(whole, F.lit(1))
        return x >= self.threshold if self.above else x <= self.threshold


Rule = tuple[Test, ...]


def _covers(rule: Rule, table: dict[str, np.ndarray], n: int) -> np.ndarray:
    out = np.ones(n, bool)
    for test in rule:
        out &= test.holds(table)
    return out


def _best_test(table: dict[str, np.ndarray], bad: np.ndarray, among: np.ndarray) -> Test | None:
    """The test with the highest information gain on bad documents among those covered."""
    p0, n0 = int((bad & among).sum()), int((~bad & among).sum())
    best, found = 1e-9, None
    before = np.log2(p0 / (p0 + n0)) if p0 else 0.0
    for ratio, values in table.items():
        x, is_bad = values[among], bad[among]
        for above in (True, False):
            order = np.argsort(-x if above else x, kind="stable")
            p = np.cumsum(is_bad[order])
            n = np.arange(1, len(p) + 1) - p
            last_of_value = np.append(x[order][1:] != x[order][:-1], True)
            with np.errstate(divide="ignore", invalid="ignore"):
                gain = np.where(last_of_value & (p > 0), p * (np.log2(p / (p + n)) - before), -1.0)
            k = int(np.argmax(gain)) if len(gain) else 0
            if len(gain) and gain[k] > best:
                best, found = float(gain[k]), Test(ratio, above, float(x[order][k]))
    return found


def learn_rules(
    table: dict[str, np.ndarray],
    bad: np.ndarray,
    held_back: np.ndarray,
    min_precision: float = 0.98,
    max_rules: int = 16,
    max_tests: int = 4,
) -> list[Rule]:
    """Ordered rules for bad documents, by sequential covering.

    A rule grows test by test on the rows not held back until it covers no
    good document.  On the held-back rows its last tests are then dropped as
    long as (bad - good) / (bad + good) doesn't fall.  It joins the list if
    at least ``min_precision`` of the held-back rows it covers are bad;
    otherwise learning ends.
    """
    rules: list[Rule] = []
    left = np.ones(len(bad), bool)
    while len(rules) < max_rules and (bad & left & ~held_back).sum() >= 5:
        grow, prune = left & ~held_back, left & held_back
        rule: Rule = ()
        covered = grow.copy()
        while len(rule) < max_tests and (covered & ~bad).any():
            test = _best_test(table, bad, covered)
            if test is None:
                break
            rule += (test,)
            covered &= test.holds(table)

        def worth(r: Rule) -> tuple[float, float]:
            hit = _covers(r, table, len(bad)) & prune
            p, n = int((hit & bad).sum()), int((hit & ~bad).sum())
            return (p - n) / max(1, p + n), p / max(1, p + n)

        while len(rule) > 1 and worth(rule[:-1])[0] >= worth(rule)[0]:
            rule = rule[:-1]
        if not rule or worth(rule)[1] < min_precision:
            break
        rules.append(rule)
        left &= ~_covers(rule, table, len(bad))
    return rules


def fit_rules(docs: DataFrame, labels: DataFrame, max_labelled: int = 20_000) -> list[Rule]:
    """Learn rules from at most ``max_labelled`` labelled documents.

    The sample holds the labelled ids with the smallest hashes, so it is the
    same on every run.  Every third of its rows is held back for pruning.
    An id with several labels counts as low quality if one of them says so.
    """
    sample = (
        labels.filter(F.col("doc_id").isNotNull() & F.col("quality").isNotNull())
        .groupBy("doc_id")
        .agg(F.min("quality").alias("quality"))
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(max_labelled)
    )
    # The sample is bounded by max_labelled, so it can go to every task.
    labelled = docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id")
    labelled = with_statistics(labelled, ["doc_id", "quality"])
    rows = (
        labelled.filter(~base_failed())
        .select("doc_id", "quality", *[statistic(s) for s in STATISTICS])
        .limit(4 * max_labelled)
        .toPandas()
        .sort_values(["doc_id", *STATISTICS])
    )
    whole = {name: np.maximum(rows[b].to_numpy(float), 1) for name, (_, b) in RATIOS.items()}
    table = {name: rows[a].to_numpy(float) / whole[name] for name, (a, _) in RATIOS.items()}
    held_back = mix(rows["doc_id"].to_numpy(np.int64).view(np.uint64)) % np.uint64(3) == 0
    return learn_rules(table, rows["quality"].to_numpy() == 0, held_back)


def rejected_by(rules: list[Rule]) -> Column:
    """The rules as one conditional expression: 1-based number of the first that holds, else null."""
    if not rules:
        return F.lit(None).cast("int")
    out = None
    for number, rule in enumerate(rules, 1):
        holds = rule[0].column()
        for test in rule[1:]:
            holds &= test.column()
        out = F.when(holds, number) if out is None else out.when(holds, number)
    return out


def judged(
    docs: DataFrame, labels: DataFrame, carry: list[str] | None = None, examples: DataFrame | None = None
) -> DataFrame:
    """The documents with their statistics, ``base_failed``, ``rule`` and ``kept`` in ``_text_statistics``.

    ``examples`` has the texts that the labels speak of, if ``docs`` no longer
    holds them all.
    """
    rules = fit_rules(docs if examples is None else examples, labels)
    failed, rule = base_failed(), rejected_by(rules)
    extra = [statistic(s).alias(s) for s in STATISTICS]
    extra += [failed.alias("base_failed"), F.when(~failed, rule).alias("rule")]
    extra += [(~failed & rule.isNull()).alias("kept")]
    return with_statistics(docs, carry).withColumn(STATS_COLUMN, F.struct(*extra))


def quality_rules(spark, root: str) -> DataFrame:
    """Statistics and verdict of every document, by rules learned from the labels.

    Returns doc_id, n_words, word_chars, n_symbols, n_dup_lines,
    n_repeat_words, base_failed, kept, n_capitals and rule (the number of the
    learned rule that rejected the document).
    """
    docs = spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text")
    out = judged(docs, spark.read.parquet(f"{root}/labels.parquet"), ["doc_id"])
    names = [*STATISTICS[:5], "base_failed", "kept", "n_capitals", "rule"]
    return out.select("doc_id", *[F.col(f"{STATS_COLUMN}.{name}") for name in names])

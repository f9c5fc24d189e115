"""Quality by perplexity under a word model of trusted text.

The model is an interpolated modified Kneser-Ney model of word pairs.  Words
are hashed to 65,535 classes, so everything kept per word has a fixed size;
the counts of pairs grow with the corpus and stay sharded by the hash of the
pair.  Every document's pairs go to their shards, meet the counts there, and
come back as sums.  A trusted document is scored without its own counts, as if
the model had never seen it.  A document is kept unless its perplexity exceeds
a high quantile of the trusted documents in its language.

Nulls: a null text has no words and is kept, as is a document in a language
(null included) without trusted text.  Rows that share an id are scored as one
document.  Short documents lean towards their language's average.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricetrail.llm.tables import stored
from pricetrail.llm.words import mix, pack, pack_small, text_slices, unpack, unpack_small, words_of

CLASSES = 1 << 16
#: Words of average text that every document is taken to have besides its own.
LEANING = 64
QUANTILE = 0.999


def _pairs(column: pa.Array):
    """(rows, number of the text, pair) of a slice of texts at a time; a text begins after class 0."""
    for texts in text_slices(column):
        words = words_of(texts)
        code = (words.hash >> np.uint64(48)).astype(np.uint32)
        code = np.maximum(code, 1)
        before = np.append(np.uint32(0), code[:-1]) if len(code) else code
        before[np.flatnonzero(np.diff(words.text, prepend=-1))] = 0
        yield texts.rows, words.text, before << np.uint32(16) | code


def _shard(pair: np.ndarray, shards: int) -> np.ndarray:
    return ((mix(pair) >> np.uint64(32)) * np.uint64(shards) >> np.uint64(32)).astype(np.int64)


def _shards(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def pair_counts(docs: DataFrame, trusted: DataFrame) -> DataFrame:
    """(shard, gaps, counts): how often each word pair occurs in the documents whose doc_id is in ``trusted``.

    A shard is one row.  Its pairs ascend and are kept as the gaps between
    them, which takes a third of the space; ``_known`` reads them.  Texts are reduced to their pairs before they move, and counted in each
    task before the counts move.
    """
    shards = _shards(docs)

    def reduce_texts(batches):
        for batch in batches:
            for rows, text, pair in _pairs(batch.column("text")):
                ends = np.searchsorted(text, np.arange(rows.stop - rows.start + 1))
                codes = [pack((pair[a:b] & np.uint32(0xFFFF)).astype(np.uint16)) for a, b in zip(ends, ends[1:])]
                yield pa.RecordBatch.from_arrays([batch.column("doc_id")[rows], pa.array(codes, pa.binary())], ["doc_id", "codes"])

    def count(batches):
        for batch in batches:
            for at in range(0, len(batch), 2000):
                codes = [unpack(c, np.uint16).astype(np.uint32) for c in batch.column("codes")[at : at + 2000].to_pylist()]
                codes = [np.append(np.uint32(0), c[:-1]) << np.uint32(16) | c for c in codes if len(c)]
                pair, n = np.unique(np.concatenate(codes) if codes else np.zeros(0, np.uint32), return_counts=True)
                shard = _shard(pair, shards)
                order = np.argsort(shard, kind="stable")
                edges = np.searchsorted(shard[order], np.arange(shards + 1))
                parts = [(s, order[a:b]) for s, (a, b) in enumerate(zip(edges, edges[1:])) if a < b]
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array([s for s, _ in parts], pa.int32()),
                        pa.array([pack(pair[i]) for _, i in parts], pa.binary()),
                        pa.array([pack(n[i]) for _, i in parts], pa.binary()),
                    ],
                    ["shard", "pairs", "counts"],
                )

    def add(table: pa.Table) -> pa.Table:
        pair = np.concatenate([unpack(x, np.uint32) for x in table.column("pairs").to_pylist()])
        n = np.concatenate([unpack(x, np.int64) for x in table.column("counts").to_pylist()])
        pair, which = np.unique(pair, return_inverse=True)
        total = np.bincount(which, n, len(pair)).astype(np.int64)
        gaps = np.diff(pair, prepend=np.uint32(0))
        kinds = [pa.int32(), pa.binary(), pa.binary()]
        row = [table.column("shard")[0].as_py(), pack_small(gaps), pack_small(total)]
        return pa.table([pa.array([x], kind) for x, kind in zip(row, kinds)], ["shard", "gaps", "counts"])

    codes = docs.select("doc_id", "text").mapInArrow(reduce_texts, "doc_id long, codes binary")
    codes = codes.join(trusted.select("doc_id").distinct().hint("shuffle_hash"), "doc_id", "left_semi")
    partial = codes.mapInArrow(count, "shard int, pairs binary, counts binary")
    return partial.groupBy("shard").applyInArrow(add, "shard int, gaps binary, counts binary")


def _known(gaps: bytes, counts: bytes) -> tuple[np.ndarray, np.ndarray]:
    """The pairs of a shard, ascending, and how often each occurs."""
    return np.cumsum(unpack_small(gaps, np.uint32), dtype=np.uint32), unpack_small(counts, np.int64)


class Smoothing(NamedTuple):
    """What scoring needs per word class, besides the counts of pairs."""

    discount: np.ndarray  # for pairs seen once, twice, and more often
    total: np.ndarray  # of each class as the first of a pair
    backoff: np.ndarray  # mass that its discounts set free
    lower: np.ndarray  # probability of each class by the number of words it follows
    follow: float  # what each word that it follows adds to that


def _discounts(seen: list[float]) -> np.ndarray:
    """The modified Kneser-Ney discounts from how many things occur 1, 2, 3 and 4 times."""
    n1, n2, n3, n4 = (max(float(n), 1.0) for n in seen)
    y = n1 / (n1 + 2 * n2)
    return np.clip([1 - 2 * y * n2 / n1, 2 - 3 * y * n3 / n2, 3 - 4 * y * n4 / n3], [0.1, 0.1, 0.1], [0.95, 1.9, 2.8])


def smoothing(counts: DataFrame) -> Smoothing:
    """Sum up the pair counts: at most a row for each class comes back."""
    sums = ["total", "n1", "n2", "n3", "n4", "more", "follows"]

    def by_class(batches):
        for batch in batches:
            for gaps, times in zip(batch.column("gaps"), batch.column("counts")):
                pair, n = _known(gaps.as_py(), times.as_py())
                first, last = pair >> np.uint32(16), pair & np.uint32(CLASSES - 1)
                seen = [np.bincount(first[which], minlength=CLASSES) for which in (n == 1, n == 2, n == 3, n == 4, n > 2)]
                table = np.stack([np.bincount(first, n, CLASSES), *seen, np.bincount(last, minlength=CLASSES)]).astype(np.int64)
                w = np.flatnonzero(table.any(axis=0))
                yield pa.RecordBatch.from_arrays([pa.array(x) for x in (w, *table[:, w])], ["w", *sums])

    classes = counts.mapInArrow(by_class, ", ".join(f"{c} long" for c in ("w", *sums)))
    classes = classes.groupBy("w").agg(*[F.sum(c).alias(c) for c in sums]).toPandas()

    discount = _discounts([classes[c].sum() for c in ("n1", "n2", "n3", "n4")])
    total, backoff, follows = np.zeros(CLASSES), np.ones(CLASSES), np.zeros(CLASSES)
    total[classes["w"]] = classes["total"]
    follows[classes["w"]] = classes["follows"]
    first = classes[classes["total"] > 0]
    free = first[["n1", "n2", "more"]].to_numpy(float) @ discount
    backoff[first["w"]] = free / first["total"].to_numpy(float)
    d = np.append(0.0, _discounts([(follows == k).sum() for k in (1, 2, 3, 4)]))[np.minimum(follows, 3).astype(int)]
    everything = max(follows.sum(), 1.0)
    lower = (follows - d) / everything + (d.sum() / everything if follows.any() else 1.0) / CLASSES
    return Smoothing(discount, total, backoff, lower, 1 / everything)


def _bits(s: Smoothing, pair: np.ndarray, n: np.ndarray, own: np.ndarray | int = 0) -> np.ndarray:
    """Surprise at the second word of each pair after the first, seen n times together.

    ``own`` of these times are left out, as is the second word's following
    the first if nothing else shows it.
    """
    first, last = pair >> np.uint32(16), pair & np.uint32(CLASSES - 1)
    left = np.maximum(n - own, 0)
    total = s.total[first] - np.minimum(own, n)
    lower = np.maximum(s.lower[last] - s.follow * ((n > 0) & (left == 0)), s.lower.min())
    d = np.append(0.0, s.discount)[np.minimum(left, 3)]
    return -np.log2((left - d) / np.maximum(total, 1) + np.where(total > 0, s.backoff[first], 1) * lower)


def surprise(docs: DataFrame, counts: DataFrame) -> DataFrame:
    """(doc_id, n_words, bits, own_bits) of every document.

    bits is the surprise summed over its words.  own_bits is the same with
    the document's own pairs taken off the counts, for documents that the
    model was trained on.
    """
    shards = _shards(docs)
    s = docs.sparkSession.sparkContext.broadcast(tuple(smoothing(counts)))
    sums = "slice long, ids binary, words binary, bits binary, own_bits binary"

    def ask(batches):
        for batch in batches:
            for rows, text, pair in _pairs(batch.column("text")):
                n = rows.stop - rows.start
                ids = batch.column("doc_id")[rows].to_numpy(zero_copy_only=False)
                ids = np.nan_to_num(ids).astype(np.int64)
                name = (int(mix(ids + np.arange(n)).sum()) + int(mix(pair).sum())) % (1 << 63)
                words = np.bincount(text, minlength=n)
                # Each pair of a document once, with its number.
                key, times = np.unique(text.astype(np.uint64) << np.uint64(32) | pair, return_counts=True)
                text, pair = (key >> np.uint64(32)).astype(np.int64), key.astype(np.uint32)
                shard = _shard(pair, shards)
                order = np.argsort(shard, kind="stable")
                edges = np.searchsorted(shard[order], np.arange(shards + 1))
                out = [(name % shards, name, pack(ids), pack(words), None, None)]
                for k, (a, b) in enumerate(zip(edges, edges[1:])):
                    if a < b:
                        i = order[a:b]
                        per_text = np.bincount(text[i], minlength=n).astype(np.uint32)
                        out.append((k, name, None, pack(per_text), pack(pair[i]), pack(times[i].astype(np.uint32))))
                kinds = [pa.int32(), pa.int64(), *[pa.binary()] * 4]
                columns = [pa.array(x, kind) for x, kind in zip(zip(*out), kinds)]
                yield pa.RecordBatch.from_arrays(columns, ["shard", "slice", "ids", "words", "pairs", "times"])

    def score(asked: pa.Table, known: pa.Table) -> pa.Table:
        model = Smoothing(*s.value)
        have, count = np.zeros(0, np.uint32), np.zeros(0, np.int64)
        for row in known.to_pylist():  # one, or none if the shard has no trusted pair
            have, count = _known(row["gaps"], row["counts"])
        have, count = np.append(have, np.uint32(0)), np.append(count, 0)
        out = []
        for row in asked.to_pylist():
            if row["pairs"] is None:
                out.append((row["slice"], row["ids"], row["words"], None, None))
                continue
            per_text, pair, times = (unpack(row[c], np.uint32) for c in ("words", "pairs", "times"))
            at = np.searchsorted(have[:-1], pair)
            n = np.where(have[at] == pair, count[at], 0)
            text = np.repeat(np.arange(len(per_text)), per_text)
            both = [
                pack(np.bincount(text, times * _bits(model, pair, n, own), len(per_text)).astype(np.float32))
                for own in (0, times.astype(np.int64))
            ]
            out.append((row["slice"], None, None, *both))
        kinds = [pa.int64(), *[pa.binary()] * 4]
        columns = [pa.array(x, kind) for x, kind in zip(zip(*out), kinds)] if out else [pa.array([], kind) for kind in kinds]
        return pa.table(columns, ["slice", "ids", "words", "bits", "own_bits"])

    def add(table: pa.Table) -> pa.Table:
        ids = words = None
        bits = own = 0.0
        for row in table.to_pylist():
            if row["ids"] is not None:
                ids, words = unpack(row["ids"], np.int64), unpack(row["words"], np.int64)
            else:
                bits = bits + unpack(row["bits"], np.float32).astype(float)
                own = own + unpack(row["own_bits"], np.float32).astype(float)
        zero = np.zeros(len(ids))
        columns = [pa.array(ids), pa.array(words), pa.array(bits + zero), pa.array(own + zero)]
        return pa.table(columns, ["doc_id", "n_words", "bits", "own_bits"])

    named = docs.filter("doc_id is not null").select("doc_id", "text")
    asked = named.mapInArrow(ask, "shard int, slice long, ids binary, words binary, pairs binary, times binary")
    found = asked.groupBy("shard").cogroup(counts.groupBy("shard")).applyInArrow(score, sums)
    rows = found.groupBy("slice").applyInArrow(add, "doc_id long, n_words long, bits double, own_bits double")
    return rows.groupBy("doc_id").agg(*[F.sum(c).alias(c) for c in ("n_words", "bits", "own_bits")])


def judged(docs: DataFrame, labels: DataFrame, quantile: float = QUANTILE) -> DataFrame:
    """(doc_id, lang, n_words, perplexity, threshold, kept) of every document.

    Trusted are the labelled documents of good quality that aren't toxic.
    perplexity leans towards the language's average by LEANING words, and
    threshold is the given quantile of it over the language's trusted
    documents.
    """
    trusted = labels.filter("quality = 1 and coalesce(toxic, 0) = 0 and doc_id is not null").select("doc_id").distinct()
    counts = stored(pair_counts(docs, trusted), "pair-counts")
    langs = docs.filter("doc_id is not null").groupBy("doc_id").agg(F.coalesce(F.min("lang"), F.lit("")).alias("lang"))
    scores = surprise(docs, counts).join(langs, "doc_id").join(trusted.withColumn("trusted", F.lit(True)), "doc_id", "left")
    scores = scores.withColumn("bits", F.when(F.col("trusted"), F.col("own_bits")).otherwise(F.col("bits")))
    scores = stored(scores.drop("own_bits"), "surprise")
    known = scores.filter("trusted and n_words > 0")
    # One row for each language.
    average = known.groupBy("lang").agg((F.sum("bits") / F.sum("n_words")).alias("average"))
    lean = (F.col("bits") + LEANING * F.col("average")) / (F.col("n_words") + LEANING)
    limits = known.join(average, "lang").groupBy("lang", "average").agg(F.percentile_approx(lean, quantile, 10_000).alias("limit"))
    return scores.join(limits, "lang", "left").select(
        "doc_id",
        "lang",
        "n_words",
        F.pow(F.lit(2.0), lean).alias("perplexity"),
        F.pow(F.lit(2.0), "limit").alias("threshold"),
        F.coalesce(lean <= F.col("limit"), F.lit(True)).alias("kept"),
    )


def document_quality(spark, root: str) -> DataFrame:
    """``judged`` for all documents."""
    return judged(spark.read.parquet(f"{root}/documents.parquet"), spark.read.parquet(f"{root}/labels.parquet"))

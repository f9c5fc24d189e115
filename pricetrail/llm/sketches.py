"""Threshold-scaled fingerprints of documents.

A text's shingles are its runs of five words.  Its fingerprint holds every
shingle hash below a fixed fraction of the hash range, and in any case the
smallest few, so that short texts have one too.  Because the fraction is the
same for all texts, fingerprints of parts merge into that of the whole, and
the share of one fingerprint found in another estimates how much of a text
another contains, however unequal their lengths.  Everything is built from
Spark's own functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricetrail.llm.tables import stored

WIDTH = 5
#: One in so many shingle hashes is retained.
SCALE = 16
#: The smallest hashes are retained however large they are.
LEAST = 16

_LOWEST = -(1 << 63)


def words(text: Column) -> Column:
    """Words of a text, separated by white space; a null text has none."""
    parts = F.split(F.coalesce(text, F.lit("")), r"[ \t-\r]+")
    return F.filter(parts, lambda w: w != "")


def sketch(words_column: str, scale: int = SCALE, least: int = LEAST) -> Column:
    """The retained shingle hashes of a column of word arrays, ascending and distinct.

    Fewer than five words make one shingle; no words make none.
    """
    w = F.col(words_column)
    last = F.greatest(F.size(w) - WIDTH, F.lit(0))
    # Element access beyond the end gives null, which the hash passes over.
    hashes = F.transform(
        F.when(F.size(w) > 0, F.sequence(F.lit(0), last)).otherwise(F.array().cast("array<int>")),
        lambda i: F.xxhash64(*[F.get(w, i + k) for k in range(WIDTH)]),
    )
    return retained(hashes, scale, least)


def retained(hashes: Column, scale: int = SCALE, least: int = LEAST) -> Column:
    """What a fingerprint keeps of an array of hashes; merging is this over joined fingerprints."""
    below = F.array_distinct(F.filter(hashes, lambda h: h < _LOWEST + (1 << 64) // scale))
    smallest = F.slice(F.sort_array(F.array_distinct(hashes)), 1, least)
    return F.when(F.size(below) >= least, F.sort_array(below)).otherwise(smallest)


def likeness(a: Column, b: Column, scale: int = SCALE, least: int = LEAST) -> Column:
    """Share of the smaller fingerprint found in the other, 0 to 1; two empty ones are alike.

    Only hashes up to where both fingerprints are complete are compared: the
    fraction's bound, a short text's largest retained hash, or anything for a
    text that has fewer hashes than are always retained.
    """
    bound = F.lit(_LOWEST + (1 << 64) // scale - 1)

    def complete(x: Column) -> Column:
        return F.when(F.size(x) < least, F.lit((1 << 63) - 1)).otherwise(F.greatest(F.array_max(x), bound))

    upto = F.least(complete(a), complete(b))
    size = F.least(*[F.size(F.filter(x, lambda h: h <= upto)) for x in (a, b)])
    return (
        F.when((F.size(a) == 0) & (F.size(b) == 0), F.lit(1.0))
        .when(size == 0, F.lit(0.0))
        .otherwise(F.least(F.size(F.array_intersect(a, b)) / size, F.lit(1.0)))
    )


def as_text(hashes: Column) -> Column:
    """A fingerprint as hexadecimal numbers joined by blanks."""
    return F.array_join(F.transform(hashes, lambda h: F.lower(F.hex(h))), " ")


def with_fingerprint(rows: DataFrame, text: str, name: str) -> DataFrame:
    """The rows with the fingerprint of a text column as an array column ``name``."""
    # Each step is a column of its own, so that it is evaluated once a row.
    out = rows.withColumn("_words", words(F.col(text)))
    return out.withColumn(name, sketch("_words")).drop("_words")


def fingerprinted(rows: DataFrame) -> DataFrame:
    """Fingerprints of texts and of edited versions, and how alike they are.

    ``rows`` has doc_id, text, edited and next_id (the document to compare
    with).  Returns doc_id, n_chars, edited_sha256, fingerprint,
    edited_fingerprint, near_edited and near_next.  A null text is empty; a
    text without words has an empty fingerprint.  If several rows share an
    id, the smallest of their fingerprints stands for it in near_next.
    """
    rows = with_fingerprint(with_fingerprint(rows, "text", "_own"), "edited", "_edited")
    rows = stored(
        rows.select(
            "doc_id",
            "next_id",
            F.coalesce(F.char_length("text"), F.lit(0)).cast("long").alias("n_chars"),
            F.sha2(F.coalesce("edited", F.lit("")), 256).alias("edited_sha256"),
            "_own",
            "_edited",
        ),
        "fingerprints",
    )
    others = rows.groupBy(F.col("doc_id").alias("_id")).agg(F.min("_own").alias("_other"))
    near = likeness(F.col("_own"), F.col("_other"))
    return rows.join(others, F.col("next_id") == F.col("_id"), "left").select(
        "doc_id",
        "n_chars",
        "edited_sha256",
        as_text(F.col("_own")).alias("fingerprint"),
        as_text(F.col("_edited")).alias("edited_fingerprint"),
        likeness(F.col("_own"), F.col("_edited")).alias("near_edited"),
        F.when(F.col("_id").isNull(), F.lit(0.0)).otherwise(near).alias("near_next"),
    )

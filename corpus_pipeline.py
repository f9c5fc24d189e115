"""From documents to packed training sequences.

Each stage takes (spark, docs, root of the tables) and returns a DataFrame;
its result is written and read back as the next one's documents.  A document
without an id is dropped by the first stage, as nothing can refer to it.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricetrail.llm import jaccard, packing, perplexity, rules
from pricetrail.llm.tables import stored


def _only(docs: DataFrame, kept: DataFrame) -> DataFrame:
    """The documents whose doc_id is in ``kept``."""
    return docs.join(kept.select("doc_id").distinct().hint("shuffle_hash"), "doc_id", "left_semi").select(docs.columns)


def fluent(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents whose perplexity under trusted text isn't out of the ordinary."""
    return _only(docs, perplexity.judged(docs, spark.read.parquet(f"{root}/labels.parquet")).filter("kept"))


def well_formed(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents that pass the base rule and the learned rules.

    The rules are learned from all labelled documents: few bad examples are
    left among those that earlier stages kept.
    """
    examples = spark.read.parquet(f"{root}/documents.parquet")
    judged = rules.judged(docs, spark.read.parquet(f"{root}/labels.parquet"), examples=examples)
    return judged.filter(f"{rules.STATS_COLUMN}.kept").select(docs.columns)


def distinct(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """The document with the smallest id of each group of similar ones; groups share five-word shingles."""
    groups = jaccard.similar_documents(docs, width=5, percent=80)
    return _only(docs, groups.filter(F.col("component_id") == F.col("doc_id")))


def sequences(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Where each piece of each document goes in the training sequences."""
    return packing.packed(docs, f"{os.environ['TOKENIZER_DIR']}/word_bpe_49k.json")


STAGES = [
    ("quality classifier", fluent),
    ("quality rules", well_formed),
    ("n-gram Jaccard join", distinct),
    ("packing", sequences),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply all stages to the documents."""
    docs = spark.read.parquet(f"{root}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, root), name.replace(" ", "-"))
    return docs

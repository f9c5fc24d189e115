"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricetrail.llm.tables import stored


def components(links: DataFrame) -> DataFrame:
    """(node, label) of every node of ``links`` (a, b); label is the component's smallest node.

    Each round takes the smallest label among a node's neighbours and then
    that label's own label, so distances shrink quickly.  Every round is
    stored, and a node with very many links only sends and gets minima.
    """
    links = links.filter("a is not null and b is not null and a != b")
    both = stored(links.select("a", "b").union(links.select("b", "a")).distinct(), "links")
    labels = both.groupBy(F.col("a").alias("node")).agg(F.min(F.least("a", "b")).alias("label"))
    labels = stored(labels, "labels")
    while True:
        near = both.join(labels, F.col("b") == F.col("node")).groupBy("a").agg(F.min("label").alias("near"))
        better = labels.join(near, F.col("node") == F.col("a")).select(
            "node", F.col("label").alias("old"), F.least("label", "near").alias("label")
        )
        further = labels.select(F.col("node").alias("label"), F.col("label").alias("further"))
        better = stored(better.join(further, "label").select("node", "old", F.least("label", "further").alias("label")), "labels")
        changed = better.filter("label != old").limit(1).count()
        labels = better.select("node", "label")
        if not changed:
            return labels

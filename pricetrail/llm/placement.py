"""Placing documents in shards by descending a weighted hash tree.

A tree has regions, racks in each region and shards in each rack, every shard
with a weight; a rack weighs as much as its shards and a region as much as its
racks.  At each level a document draws a number for every child from the hash
of its id and the child's name, and goes to the child with the best draw for
its weight.  Draws don't depend on other children, so when weights change,
documents move only into subtrees that gained weight or out of those that
lost it.  A shard added as a region of its own takes documents only into
itself.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricetrail.llm.tables import numbered

#: region -> rack -> shard -> weight.
Tree = dict[str, dict[str, dict[int, float]]]


def uniform_tree(shards: int, racks: int = 4, per_rack: int = 2) -> Tree:
    """Shards 0 to ``shards`` - 1 of equal weight in regions of ``racks`` racks of ``per_rack`` shards."""
    tree: Tree = {}
    for shard in range(shards):
        rack = shard // per_rack
        tree.setdefault(f"region{rack // racks}", {}).setdefault(f"rack{rack}", {})[shard] = 1.0
    return tree


def with_region(tree: Tree, name: str, shards: dict[int, float]) -> Tree:
    """The tree with one more region, whose only rack holds the given shards."""
    if name in tree:
        raise ValueError(f"the tree already has a region {name}")
    return {**tree, name: {f"{name}-rack": shards}}


def _draw(key: Column, child: str, weight: float) -> Column:
    """An exponential draw with the weight as its rate; the smallest wins."""
    # The upper 52 bits of the hash as a number between 0 and 1, both excluded.
    bits = F.shiftrightunsigned(F.xxhash64(key, F.lit(child)), 12).cast("double")
    return -F.log((bits + 0.5) / float(1 << 52)) / float(weight)


def _winner(key: Column, children: list[tuple[str, float, Column]]) -> Column:
    """The value that belongs to the child with the best draw."""
    if len(children) == 1:
        return children[0][2]
    draws = [F.struct(_draw(key, name, weight).alias("draw"), value.alias("value")) for name, weight, value in children]
    return F.least(*draws)["value"]


def _by_value(column: str, results: dict[str, Column]) -> Column:
    """The result that belongs to the column's value."""
    (value, result), *others = results.items()
    return reduce(lambda chain, x: chain.when(F.col(column) == x[0], x[1]), others, F.when(F.col(column) == value, result))


def assigned(rows: DataFrame, key: str, tree: Tree, name: str) -> DataFrame:
    """The rows with the shard of ``key`` as column ``name``.

    A null key is a key like any other.  Subtrees without weight get nothing.
    """

    def weight(node) -> float:
        return sum(map(weight, node.values())) if isinstance(node, dict) else node

    def heavy(node: dict) -> dict:
        return {k: v for k, v in node.items() if weight(v) > 0}

    tree = heavy(tree)
    if not tree:
        raise ValueError("no shard has any weight")
    regions = [(region, weight(racks), F.lit(region)) for region, racks in tree.items()]
    rows = rows.withColumn("_region", _winner(F.col(key), regions))
    racks = {
        region: _winner(F.col(key), [(rack, weight(shards), F.lit(rack)) for rack, shards in heavy(inside).items()])
        for region, inside in tree.items()
    }
    rows = rows.withColumn("_rack", _by_value("_region", racks))
    shards = {
        rack: _winner(F.col(key), [(f"shard{s}", w, F.lit(s)) for s, w in heavy(inside).items()])
        for region in tree.values()
        for rack, inside in heavy(region).items()
    }
    return rows.withColumn(name, _by_value("_rack", shards).cast("int")).drop("_region", "_rack")


def placed_documents(docs: DataFrame, tree: Tree, grown: Tree) -> DataFrame:
    """Every document's shard in ``tree``, its slot there, and its shard in ``grown``.

    Returns doc_id, size (UTF-8 bytes of the text, none if null, plus 16),
    text_crc32, law (``key``: id and tree decide), shard, slot (from 0,
    without gaps) and grown_shard.  Rows with the same id share a shard and
    get a slot each.
    """
    text = F.coalesce("text", F.lit(""))
    rows = docs.select(
        "doc_id",
        (F.octet_length(text) + 16).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
        F.lit("key").alias("law"),
    )
    rows = assigned(assigned(rows, "doc_id", tree, "shard"), "doc_id", grown, "grown_shard")
    rows = numbered(rows, "shard", "slot", ["doc_id", "text_crc32"])
    return rows.select("doc_id", "size", "text_crc32", "law", "shard", "slot", "grown_shard")


def document_shards(spark, root: str, shards: int = 40) -> DataFrame:
    """``placed_documents`` for all documents and ``shards`` equal shards, and with one more."""
    tree = uniform_tree(shards)
    grown = with_region(tree, f"added{shards}", {shards: 1.0})
    return placed_documents(spark.read.parquet(f"{root}/documents.parquet"), tree, grown)

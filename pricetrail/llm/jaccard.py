"""Groups of documents whose word shingles nearly agree, by an exact similarity join.

Two documents link when the Jaccard similarity of their shingle sets reaches a
threshold; groups are what links connect.  The join skips work by relations
between sets:

1. Equal sets are joined once.  Two similar sets share several of their
   smallest hashes, so a set most of whose smallest hashes occur nowhere else
   links with nothing and leaves early.
2. The sets left are listed under their rarest hashes.  A passage that many
   texts share is common, so it brings none of them together.  The most central
   set of each list answers first: its overlap with the others is computed, and
   links merge them into components.
3. What the central sets didn't settle are pairs from different components.
   Lists are cut into blocks by position; two blocks meet only if position,
   size and components allow a new link.  The answers of a common central set
   bound the overlap of two sets, and where the bounds leave it open, it is
   derived from how both differ from the central set.

No possible link is dropped.  Nulls and texts without words have empty sets,
which link with nothing; an empty table has no groups.  Repeated rows have
equal sets.  A very long text is one set like any other, worked on as a whole
within one task.  Columns other than doc_id and text are ignored.
"""

from __future__ import annotations

from itertools import count

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricetrail.llm.components import components
from pricetrail.llm.tables import stored
from pricetrail.llm.words import mix, pack, shingles, text_slices, unpack, words_of

WIDTH = 4
#: Least similarity in percent.
PERCENT = 85


def least_overlap(n, percent: int):
    """What a set of size n must at least share with a similar one."""
    return -(-n * percent // 100)


def _least(n: Column, percent: int) -> Column:
    """``least_overlap`` of a column of sizes."""
    return F.floor((n * percent + 99) / 100)


def _sets(column: pa.Array, width: int):
    """(rows, size of each set, hashes ordered by set and value) of a slice of texts at a time."""
    for texts in text_slices(column):
        n = len(texts.offsets) - 1
        text, code = shingles(words_of(texts, lower=True), n, width)
        yield texts.rows, np.bincount(text, minlength=n), code


def _set_ids(size: np.ndarray, code: np.ndarray) -> np.ndarray:
    """A 64-bit name for each set; equal sets have equal names."""
    total = np.zeros(len(code) + 1, np.uint64)
    np.cumsum(mix(code ^ np.uint64(0x5851F42D4C957F2D)), out=total[1:])
    end = np.cumsum(size)
    return mix(total[end] - total[end - size] + size.astype(np.uint64)).view(np.int64)


def shingle_sets(docs: DataFrame, width: int = WIDTH) -> DataFrame:
    """(doc_id, n_shingles, set_id) of every document."""

    def run(batches):
        for batch in batches:
            for rows, size, code in _sets(batch.column("text"), width):
                numbers = [pa.array(size.astype(np.int64)), pa.array(_set_ids(size, code))]
                yield pa.RecordBatch.from_arrays([batch.column("doc_id")[rows], *numbers], ["doc_id", "n_shingles", "set_id"])

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id long, n_shingles long, set_id long")


#: Hashes that one task compares at a time, about.
SHARD_HASHES = 4_000_000


def _shards(facts: DataFrame) -> int:
    """In how many shards to count hashes, so that each fits into a task's memory."""
    total = facts.agg(F.sum("n_shingles")).first()[0] or 0
    return max(int(facts.sparkSession.conf.get("spark.sql.shuffle.partitions")), total // SHARD_HASHES)


def _by_shard(code: np.ndarray, shards: int):
    """(shard, slice of the hashes) of ascending hashes; higher shards have higher hashes."""
    shard = ((code >> np.uint64(32)) * np.uint64(shards) >> np.uint64(32)).astype(np.int64)
    begin = np.flatnonzero(np.diff(shard, prepend=-1))
    return [(int(shard[a]), slice(a, b)) for a, b in zip(begin, [*begin[1:], len(code)])]


def _records(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    return pa.RecordBatch.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)


def _binary(*names: str) -> list[tuple]:
    return [(name, pa.binary()) for name in names]


_QUESTION = pa.schema([("shard", pa.int32()), ("bundle", pa.int64()), *_binary("names", "owners", "codes")])
_REPLY = pa.schema([("bundle", pa.int64()), *_binary("names", "owners", "counts")])
_COUNTING = pa.schema([("shard", pa.int32()), ("bundle", pa.int64()), *_binary("counts", "codes")])
_COUNTED = pa.schema([("bundle", pa.int64()), ("shard", pa.int32()), *_binary("counts")])


def _questions(bundle: int, set_id: np.ndarray, size: np.ndarray, code: np.ndarray, first: np.ndarray, shards: int):
    """Questions to the shards: which of each set's ``first`` smallest hashes occur elsewhere?

    The sets are answered together, by the name of their bundle.  A hash that several of them have is known
    to occur twice: it is counted at once and sent a single time, without
    owner, for the sake of others.
    """
    begin = np.cumsum(size) - size
    owner = np.repeat(np.arange(len(size)), first)
    code = code[np.arange(int(first.sum())) - np.repeat(np.cumsum(first) - first - begin, first)]
    order = np.argsort(code, kind="stable")
    code, owner = code[order], owner[order]
    same = code[1:] == code[:-1]
    new, single = np.append(True, ~same)[: len(code)], ~(np.append(False, same) | np.append(same, False))[: len(code)]
    known = np.bincount(owner[~single], minlength=len(size))
    owner, code = np.where(single, owner, len(size))[new].astype(np.uint32), code[new]
    rows = [(bundle % shards, bundle, pack(set_id), pack(known), None)]
    rows += [(shard, bundle, None, pack(owner[at]), pack(code[at])) for shard, at in _by_shard(code, shards)]
    return _records(rows, _QUESTION)


def _replies(asked: pa.Table) -> pa.Table:
    """How many of the hashes asked for occur in another set too, by owner, a row for each question."""
    rows = asked.to_pylist()
    out = [(row["bundle"], row["names"], None, row["owners"]) for row in rows if row["codes"] is None]
    rows = [row for row in rows if row["codes"] is not None]
    if rows:
        codes = [unpack(row["codes"], np.uint64) for row in rows]
        ends = np.cumsum([len(code) for code in codes])
        code = np.concatenate(codes)
        order = np.argsort(code)
        same = code[order][1:] == code[order][:-1]
        shared = np.zeros(len(code), bool)
        shared[order] = np.append(same, False) | np.append(False, same)
        for row, found in zip(rows, np.split(shared, ends[:-1])):
            owner, times = np.unique(unpack(row["owners"], np.uint32)[found], return_counts=True)
            out.append((row["bundle"], None, pack(owner), pack(times)))
    return pa.Table.from_batches([_records(out, _REPLY)])


def _added(replies: pa.Table) -> pa.Table:
    """(set_id, shared) of the sets of one bundle."""
    rows = replies.to_pylist()
    names = np.concatenate([unpack(row["names"], np.int64) for row in rows if row["names"] is not None])
    # The last place is for hashes without owner.
    shared = np.zeros(len(names) + 1, np.int64)
    for row in rows:
        times = unpack(row["counts"], np.int64)
        owner = np.arange(len(times)) if row["owners"] is None else unpack(row["owners"], np.uint32)
        shared[owner] += times
    return pa.table([pa.array(names), pa.array(shared[:-1])], ["set_id", "shared"])


def _frequencies(asked: pa.Table) -> pa.Table:
    """In how many sets each hash of a shard occurs, a row for each bundle, in the order of its hashes."""
    codes = [unpack(x, np.uint64) for x in asked.column("codes").to_pylist()]
    counts = np.concatenate([unpack(x, np.int64) for x in asked.column("counts").to_pylist()])
    _, which = np.unique(np.concatenate(codes), return_inverse=True)
    total = np.bincount(which, counts).astype(np.int64)[which]
    parts = np.split(total, np.cumsum([len(code) for code in codes])[:-1])
    rows = zip(asked.column("bundle").to_pylist(), asked.column("shard").to_pylist(), map(pack, parts))
    return pa.Table.from_batches([_records(list(rows), _COUNTED)])


def rarest_first(sets: DataFrame, shards: int, percent: int) -> DataFrame:
    """(set_id, n, shared, common, codes) of the sets (set_id, codes) that may link with another.

    codes are the hashes that occur in another set too, rarest first, and
    shared is their number; n counts all hashes of the set.  common is their
    average frequency on a logarithmic scale.
    """
    kinds = pa.schema([("bundle", pa.int64()), *_binary("names", "sizes", "codes")])

    def bundle(batches):
        for batch in batches:
            size = np.diff(batch.column("codes").offsets.to_numpy())
            full = np.cumsum(size) // 500_000
            for part in np.split(np.arange(len(size)), np.flatnonzero(np.diff(full)) + 1):
                if len(part):
                    some = batch.slice(int(part[0]), len(part))
                    name, code = some.column("set_id").to_numpy(), some.column("codes").flatten().to_numpy()
                    yield _records([(int(name[0]), pack(name), pack(size[part].astype(np.int64)), pack(code))], kinds)

    def ask(batches):
        for batch in batches:
            for name, codes in zip(batch.column("bundle").to_pylist(), batch.column("codes").to_pylist()):
                code, times = np.unique(unpack(codes, np.uint64), return_counts=True)
                yield _records([(s, name, pack(times[at]), pack(code[at])) for s, at in _by_shard(code, shards)], _COUNTING)

    def order(bundles: pa.Table, counted: pa.Table) -> pa.Table:
        names, sizes = (unpack(bundles.column(c)[0].as_py(), np.int64) for c in ("names", "sizes"))
        code = unpack(bundles.column("codes")[0].as_py(), np.uint64)
        found = sorted(zip(counted.column("shard").to_pylist(), counted.column("counts").to_pylist()))
        often = np.concatenate([unpack(times, np.int64) for _, times in found])[np.unique(code, return_inverse=True)[1]]
        owner = np.repeat(np.arange(len(sizes)), sizes)
        shared = np.bincount(owner[often > 1], minlength=len(sizes))
        may = 100 * shared >= percent * sizes
        kept = np.flatnonzero((often > 1) & may[owner])
        kept = kept[np.lexsort((code[kept], often[kept], owner[kept]))]
        offsets = pa.array(np.concatenate([[0], np.cumsum(shared[may])]), pa.int32())
        codes = pa.ListArray.from_arrays(offsets, pa.array(code[kept].view(np.int64)))
        common = np.bincount(owner, np.log2(often), len(sizes)) / sizes
        columns = [*[pa.array(x[may].astype(np.int64)) for x in (names, sizes, shared)], pa.array(common[may])]
        return pa.table([*columns, codes], ["set_id", "n", "shared", "common", "codes"])

    bundles = stored(sets.mapInArrow(bundle, "bundle long, names binary, sizes binary, codes binary"), "sets")
    asked = bundles.mapInArrow(ask, "shard int, bundle long, counts binary, codes binary")
    counted = asked.groupBy("shard").applyInArrow(_frequencies, "bundle long, shard int, counts binary")
    found = bundles.groupBy("bundle").cogroup(counted.groupBy("bundle"))
    return stored(found.applyInArrow(order, "set_id long, n long, shared long, common double, codes array<long>"), "candidates")


def candidate_sets(docs: DataFrame, facts: DataFrame, width: int, percent: int) -> DataFrame:
    """``rarest_first`` of the distinct sets of the documents.

    First the smallest hashes of all documents are looked up, then all hashes
    of the sets left.
    """
    shards = _shards(facts)

    def ask(batches):
        # Numbers within the task: a repeated task gives its bundles the same names.
        names = count(TaskContext.get().partitionId() << 32)
        for batch in batches:
            for _, size, code in _sets(batch.column("text"), width):
                spare = size - least_overlap(size, percent)
                yield _questions(next(names), _set_ids(size, code), size, code, np.minimum(size, 2 * spare + 1), shards)

    # Similar sets share so many of those hashes, or more, by the size of the smallest possible partner.
    smaller = _least(F.col("n_shingles"), percent)
    needed = smaller - _least(smaller, percent) + 1
    asked = docs.select("text").mapInArrow(ask, "shard int, bundle long, names binary, owners binary, codes binary")
    replies = asked.groupBy("shard").applyInArrow(_replies, "bundle long, names binary, owners binary, counts binary")
    asked = replies.groupBy("bundle").applyInArrow(_added, "set_id long, shared long")
    asked = asked.groupBy("set_id").agg(F.max("shared").alias("shared"))
    distinct = facts.filter("n_shingles > 0").groupBy("set_id", "n_shingles").agg(F.min("doc_id").alias("doc_id"))
    left = distinct.join(asked, "set_id").filter(F.col("shared") >= needed).select("doc_id")

    def whole(batches):
        for batch in batches:
            for rows, size, code in _sets(batch.column("text"), width):
                offsets = pa.array(np.concatenate([[0], np.cumsum(size)]), pa.int32())
                codes = pa.ListArray.from_arrays(offsets, pa.array(code.view(np.int64)))
                yield pa.RecordBatch.from_arrays([pa.array(_set_ids(size, code)), codes], ["set_id", "codes"])

    texts = docs.select("doc_id", "text").join(left.distinct().hint("shuffle_hash"), "doc_id", "left_semi")
    sets = texts.mapInArrow(whole, "set_id long, codes array<long>").dropDuplicates(["set_id"])
    return rarest_first(sets, shards, percent)


def _required(n: Column, m: Column, percent: int) -> Column:
    """The overlap at which sets of sizes n and m are similar."""
    return F.ceil(percent * (n + m) / F.lit(100 + percent))


def _both(pairs: DataFrame, sets: DataFrame, *columns: str) -> DataFrame:
    """The pairs (a, b, ...) with the given columns of both sets."""
    side = lambda x: sets.select(F.col("set_id").alias(x), *[F.col(c).alias(f"{c}_{x}") for c in columns])
    return pairs.join(side("a"), "a").join(side("b"), "b")


def _similar(percent: int) -> Column:
    union = F.col("n_a") + F.col("n_b") - F.col("overlap")
    return 100 * F.col("overlap") >= percent * union


def listed(sets: DataFrame, percent: int) -> DataFrame:
    """(set_id, n, shared, common, at, code): each set under its rarest hashes.

    Two similar sets have one of these hashes in common.  Hashes of a single
    set come first in the order, and need no lists.
    """
    spare = F.col("shared") - _least(F.col("n"), percent) + 1
    return sets.select("set_id", "n", "shared", "common", F.posexplode(F.slice("codes", F.lit(1), spare.cast("int"))).alias("at", "code"))


def central_answers(lists: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """(a, b, n_a, n_b, overlap, ...) of each set a with the central set b that leads most of its lists.

    Long lists weigh more, so that the sets of a large group ask the same one.
    extra and missing are the hashes that only a or only b has.
    """
    # The most central set of a list has the most common hashes: it lacks little that the others have.
    central = F.struct("common", "n", "set_id")
    centers = lists.groupBy("code").agg(F.max_by(F.struct("set_id", "n"), central).alias("center"), F.count("*").alias("k"))
    asked = (
        lists.join(centers.filter("k > 1"), "code")
        .filter("set_id != center.set_id")
        .filter(100 * F.least("n", "center.n") >= percent * F.greatest("n", "center.n"))
        .groupBy(F.col("set_id").alias("a"), F.col("center.set_id").alias("b"))
        .agg(F.sum("k").alias("weight"))
        .groupBy("a")
        .agg(F.max_by("b", F.struct("weight", "b")).alias("b"))
    )
    answers = _both(asked, sets, "n", "shared", "codes").withColumn("extra", F.array_except("codes_a", "codes_b"))
    return answers.select(
        "a", "b", "n_a", "n_b", "shared_b", (F.col("shared_a") - F.size("extra")).alias("overlap"),
        "extra", F.array_except("codes_b", "codes_a").alias("missing"),
    )


def beyond(answers: DataFrame, percent: int) -> DataFrame:
    """Lists like ``listed``, of each set under the rarest hashes that its central set lacks."""
    own = F.size("extra")
    spare = F.least(own, F.col("overlap") + own - _least(F.col("n_a"), percent) + 1)
    rows = answers.select("a", "b", "n_a", "overlap", own.alias("own"), F.posexplode(F.slice("extra", F.lit(1), spare.cast("int"))))
    return rows.select(
        F.col("a").alias("set_id"), F.col("n_a").alias("n"), F.col("pos").alias("at"), F.xxhash64("b", "col").alias("code"),
        (F.col("own") - F.col("pos")).alias("rest"), F.col("overlap").alias("inside"),
    )


def open_pairs(lists: DataFrame, answers: DataFrame, labels: DataFrame, percent: int) -> DataFrame:
    """(a, b, same): pairs from different components that may be similar; same tells if they share a central set.

    Two sets share no more of their common central set than either does.  If
    that isn't enough, they must meet in a hash that the central set lacks.
    """
    known = answers.select(F.col("a").alias("set_id"), F.col("b").alias("center"), "overlap")
    lists = lists.select("set_id", "n", "at", "code", (F.col("shared") - F.col("at")).alias("rest"), F.lit(0).cast("long").alias("inside"))
    rows = (
        lists.union(beyond(answers, percent))
        .join(labels.withColumnRenamed("node", "set_id"), "set_id", "left")
        .join(known, "set_id", "left")
        .withColumn("label", F.coalesce("label", "set_id"))
        .withColumn("block", F.floor(F.log2(F.col("n") + 1) * 4) * 64 + F.floor(F.log2(F.col("at") + 1) * 2))
    )
    several = rows.groupBy("code").agg(F.min("label").alias("low"), F.max("label").alias("high")).filter("low != high")
    rows = stored(rows.join(several.select("code"), "code"), "lists")
    # What two sets can share: with their central set, before their common place in the list, and from there on.
    reach = sum(F.least(f"x.{part}", f"y.{part}") for part in ("inside", "at", "rest"))
    blocks = rows.groupBy("code", "block").agg(
        F.min("n").alias("least"), F.max("n").alias("most"), F.min("label").alias("low"), F.max("label").alias("high"),
        *[F.max(part).alias(part) for part in ("inside", "at", "rest")],
    )
    x, y = F.col("x.least"), F.col("y.least")
    meet = (
        blocks.alias("x")
        .join(blocks.alias("y"), F.expr("x.code = y.code and x.block <= y.block"))
        .filter((100 * F.col("x.most") >= percent * y) & (100 * F.col("y.most") >= percent * x))
        .filter(reach >= _required(x, y, percent))
        .filter("x.low != y.high or x.high != y.low")
        .select(F.col("x.code").alias("list"), F.col("x.block").alias("one"), F.col("y.block").alias("other"))
    )
    need = _required(F.col("x.n"), F.col("y.n"), percent)
    same = F.coalesce(F.col("x.center") == F.col("y.center"), F.lit(False))
    return (
        rows.alias("x")
        .join(meet, F.expr("x.code = list and x.block = one"))
        .join(rows.alias("y"), F.expr("list = y.code and other = y.block"))
        .filter("x.label != y.label and (one != other or x.set_id < y.set_id)")
        # The central sets have answered for themselves.
        .filter("not (x.center <=> y.set_id or y.center <=> x.set_id)")
        .filter((reach >= need) & (~same | (F.col("x.inside") > 0) | (F.least("x.overlap", "y.overlap") >= need)))
        .groupBy(F.least("x.set_id", "y.set_id").alias("a"), F.greatest("x.set_id", "y.set_id").alias("b"))
        .agg(F.max(same).alias("same"))
    )


def derived(pairs: DataFrame, answers: DataFrame) -> DataFrame:
    """The pairs (a, b) with sizes and overlap, from what the central set of both has answered."""
    facts = answers.drop("b", "n_b").withColumnsRenamed({"a": "set_id", "n_a": "n", "shared_b": "center"})
    both = _both(pairs, facts, "n", "center", "extra", "missing")
    lacking = F.size("missing_a") + F.size("missing_b") - F.size(F.array_intersect("missing_a", "missing_b"))
    return both.withColumn("overlap", F.col("center_a") - lacking + F.size(F.array_intersect("extra_a", "extra_b")))


def set_links(sets: DataFrame, percent: int) -> DataFrame:
    """(a, b): links that connect the same sets as all links between similar sets do."""
    lists = listed(sets, percent)
    answers = stored(central_answers(lists, sets, percent), "answers")
    links = answers.filter(_similar(percent)).select("a", "b")
    pairs = stored(open_pairs(lists, answers, components(links), percent), "pairs")
    near = derived(pairs.filter("same"), answers)
    far = _both(pairs.filter("not same"), sets, "n", "codes").withColumn("overlap", F.size(F.array_intersect("codes_a", "codes_b")))
    return links.union(near.filter(_similar(percent)).select("a", "b")).union(far.filter(_similar(percent)).select("a", "b"))


def similar_documents(docs: DataFrame, width: int = WIDTH, percent: int = PERCENT) -> DataFrame:
    """(doc_id, n_shingles, component_id) of every document.

    component_id is the smallest doc_id that links lead to, its own included.
    """
    facts = stored(shingle_sets(docs, width), "facts")
    labels = components(set_links(candidate_sets(docs, facts, width, percent), percent))
    facts = facts.join(labels.withColumnRenamed("node", "set_id"), "set_id", "left")
    facts = facts.withColumn("label", F.coalesce("label", "set_id"))
    smallest = facts.filter("n_shingles > 0").groupBy("label").agg(F.min("doc_id").alias("component_id"))
    own = F.when(F.col("n_shingles") > 0, F.coalesce("component_id", "doc_id")).otherwise(F.col("doc_id"))
    return facts.join(smallest, "label", "left").select("doc_id", "n_shingles", own.alias("component_id"))


def document_groups(spark, root: str) -> DataFrame:
    """``similar_documents`` of all documents: four-word shingles, similarity of 0.85 or more."""
    return similar_documents(spark.read.parquet(f"{root}/documents.parquet"))

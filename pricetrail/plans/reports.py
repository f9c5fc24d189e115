"""Reports built on the three snapshot results: time series, comparisons,
completeness, rejects, stamps and presentation helpers.
"""

from __future__ import annotations

import uuid
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pricetrail.functions.columns import (
    CHANGE_TYPE,
    PRICE_TYPE,
    TOTAL_TYPE,
    is_product_url,
    parse_price,
    run_start,
)
from pricetrail.operators.extract import parse_pages
from pricetrail.plans.baskets import DATASET as BASKET_DATASET
from pricetrail.plans.baskets import build_basket_snapshot
from pricetrail.plans.categories import DATASET as CATEGORY_DATASET
from pricetrail.plans.categories import build_category_snapshot
from pricetrail.plans.pages import first_offer_rows
from pricetrail.plans.prices import (
    first_and_last_run,
    listed_products,
    product_price_history,
)
from pricetrail.plans.sets import DATASET as SET_DATASET
from pricetrail.plans.sets import build_set_comparison, present_wide
from pricetrail.plans.common import union_all
from pricetrail.profile import DEFAULT_PROFILE, SiteProfile
from pricetrail.session import work_path
from pricetrail.sources.landed import (
    CATEGORY_SEEDS,
    PAGES,
    SET_REQUESTS,
    WATCHLISTS,
    product_bodies,
    read_table,
    runs,
)


# Basket time series.


def basket_total_history(snapshot: DataFrame, status: DataFrame) -> DataFrame:
    """Per run and basket: item count, total price (null if none) and status."""
    totals = snapshot.groupBy("snapshot_id", "basket_name").agg(
        F.count(F.lit(1)).alias("n_items"), F.sum("price").cast(TOTAL_TYPE).alias("total")
    )
    return status.join(totals, ["snapshot_id", "basket_name"], "left").select(
        "snapshot_id",
        "basket_name",
        F.coalesce("n_items", F.lit(0)).cast("bigint").alias("n_items"),
        "total",
        "status",
    )


def basket_savings(snapshot: DataFrame) -> DataFrame:
    """Per run and basket: its listed total against the total at each product's cheapest offer.

    A product's listed price is the first offer on its page; its cheapest is
    the lowest parseable price among all offers on that same page.  Both come
    from the offer list each snapshot row already carries, so no page is read
    again and the only shuffle is the per-basket aggregate, which combines on
    the map side.  ``savings`` is what buying every product at its cheapest
    listed shop would save.
    """
    cheapest = F.array_min(F.transform("offers", lambda o: parse_price(o["price_raw"])))
    return (
        snapshot.select("snapshot_id", "basket_name", "status", "price", cheapest.alias("cheapest"))
        .groupBy("snapshot_id", "basket_name")
        .agg(
            F.count(F.lit(1)).alias("n_items"),
            F.sum("price").cast(TOTAL_TYPE).alias("listed_total"),
            F.sum("cheapest").cast(TOTAL_TYPE).alias("cheapest_total"),
            F.max("status").alias("status"),
        )
        .select(
            "snapshot_id",
            "basket_name",
            "n_items",
            "listed_total",
            "cheapest_total",
            (F.col("listed_total") - F.col("cheapest_total")).cast(TOTAL_TYPE).alias("savings"),
            "status",
        )
    )


def basket_completeness_trend(status: DataFrame) -> DataFrame:
    """Per run: baskets, complete baskets and their share."""
    return status.groupBy("snapshot_id").agg(
        F.count(F.lit(1)).alias("n_baskets"),
        F.count(F.when(F.col("status") == "ok", F.lit(1))).alias("n_ok"),
    ).withColumn("share_ok", (F.col("n_ok") / F.col("n_baskets")).cast("double"))


def basket_price_forecast(history: DataFrame, first_run, last_run) -> DataFrame:
    """Per basket with two or more complete runs: OLS of total on hours, forecast a day after the last run."""
    t = (F.unix_timestamp(run_start(F.col("snapshot_id"))) - F.unix_timestamp(F.lit(first_run).cast("timestamp_ntz"))) / 3600.0
    t_last = (F.unix_timestamp(F.lit(last_run).cast("timestamp_ntz")) - F.unix_timestamp(F.lit(first_run).cast("timestamp_ntz"))) / 3600.0
    y = F.col("total").cast("double")
    fit = (
        history.filter((F.col("status") == "ok") & F.col("total").isNotNull())
        .withColumn("t", t.cast("double"))
        .groupBy("basket_name")
        .agg(
            F.count(F.lit(1)).alias("n_points"),
            F.regr_slope(y, F.col("t")).alias("slope_per_hour"),
            F.regr_intercept(y, F.col("t")).alias("intercept"),
        )
        .filter(F.col("n_points") >= 2)
    )
    return fit.withColumn("forecast", F.col("intercept") + F.col("slope_per_hour") * (t_last + 24.0))


def previous_runs(pages: DataFrame) -> DataFrame:
    """Each run with the run before it in the page table.

    The run list holds one row per collection run, so ordering it in one
    window partition is small work whatever the page volume.
    """
    w = Window.orderBy("snapshot_id")
    return runs(pages).select("snapshot_id", F.lag("snapshot_id").over(w).alias("prev_snapshot_id"))


def snapshot_diff(snapshot: DataFrame, run_pairs: DataFrame) -> DataFrame:
    """Products added, removed or repriced in each basket since the previous run."""
    cur = snapshot.select("snapshot_id", "basket_name", "name", F.col("price").alias("new_price"))
    prev = (
        snapshot.select(
            F.col("snapshot_id").alias("prev_snapshot_id"),
            "basket_name",
            "name",
            F.col("price").alias("old_price"),
        )
        .join(run_pairs.filter(F.col("prev_snapshot_id").isNotNull()), "prev_snapshot_id")
        .drop("prev_snapshot_id")
    )
    both = cur.join(prev, ["snapshot_id", "basket_name", "name"], "full_outer")
    change = (
        F.when(F.col("old_price").isNull(), F.lit("added"))
        .when(F.col("new_price").isNull(), F.lit("removed"))
        .when(F.col("old_price") != F.col("new_price"), F.lit("repriced"))
    )
    pairs_ok = run_pairs.filter(F.col("prev_snapshot_id").isNotNull()).select("snapshot_id")
    return (
        both.withColumn("change", change)
        .filter(F.col("change").isNotNull())
        .join(pairs_ok, "snapshot_id", "left_semi")
        .select("basket_name", "snapshot_id", "name", "change", "old_price", "new_price")
    )


# Category reports.


def sort_by_price(snapshot: DataFrame) -> DataFrame:
    """Category rows ranked dearest first (ties by name), ordered by run, category, rank."""
    w = Window.partitionBy("snapshot_id", "category_name").orderBy(F.col("price").desc(), F.col("name"))
    return (
        snapshot.withColumn("price_rank", F.row_number().over(w).cast("int"))
        .select("snapshot_id", "category_name", "price_rank", "name", "price")
        .orderBy("snapshot_id", "category_name", "price_rank")
    )


def category_membership_changes(snapshot: DataFrame) -> DataFrame:
    """Names that entered or left a category's listing between its consecutive runs."""
    runs_of = snapshot.select("category_name", "snapshot_id").distinct()
    w = Window.partitionBy("category_name").orderBy("snapshot_id")
    pairs = runs_of.withColumn("prev_snapshot_id", F.lag("snapshot_id").over(w)).filter(
        F.col("prev_snapshot_id").isNotNull()
    )
    names = snapshot.select("category_name", "snapshot_id", "name").distinct()
    cur = names.join(pairs, ["category_name", "snapshot_id"])
    prev = names.withColumnRenamed("snapshot_id", "prev_snapshot_id").join(
        pairs, ["category_name", "prev_snapshot_id"]
    )
    added = cur.join(
        prev.select("category_name", "snapshot_id", "name"),
        ["category_name", "snapshot_id", "name"],
        "left_anti",
    ).withColumn("change", F.lit("added"))
    removed = prev.join(
        cur.select("category_name", "snapshot_id", "name"),
        ["category_name", "snapshot_id", "name"],
        "left_anti",
    ).withColumn("change", F.lit("removed"))
    cols = ["category_name", "snapshot_id", "prev_snapshot_id", "name", "change"]
    return added.select(*cols).unionByName(removed.select(*cols))


def category_page_coverage(result) -> DataFrame:
    """Per run and category with a plan: planned, usable, parsed pages and products."""
    pr = result.page_results
    usable = F.coalesce(F.col("has_body"), F.lit(False)) & (F.col("http_status") == 200)
    pages = pr.groupBy("snapshot_id", "category_name").agg(
        F.count(F.lit(1)).alias("n_planned"),
        F.count(F.when(usable, F.lit(1))).alias("n_usable"),
        F.count(F.when(usable & F.col("stage").isNull(), F.lit(1))).alias("n_parsed"),
    )
    products = result.snapshot.groupBy("snapshot_id", "category_name").agg(
        F.count(F.lit(1)).alias("n_products")
    )
    return pages.join(products, ["snapshot_id", "category_name"], "left").select(
        "snapshot_id",
        "category_name",
        "n_planned",
        "n_usable",
        "n_parsed",
        F.coalesce("n_products", F.lit(0)).cast("bigint").alias("n_products"),
    )


def approx_price_quantiles(snapshot: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Per run and category: row count and approximate median and 90th percentile price."""
    return snapshot.groupBy("snapshot_id", "category_name").agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx("price", 0.5, accuracy).cast(PRICE_TYPE).alias("p50"),
        F.percentile_approx("price", 0.9, accuracy).cast(PRICE_TYPE).alias("p90"),
    )


def cross_source_price_check(history: DataFrame, category: DataFrame) -> DataFrame:
    """Product-page price against the lowest category listing price in the same run."""
    listing = category.filter(F.col("part_id").isNotNull()).groupBy("snapshot_id", "part_id").agg(
        F.min("price").alias("listing_price")
    )
    return history.join(listing, ["snapshot_id", "part_id"]).select(
        "snapshot_id",
        "part_id",
        F.col("price").alias("product_price"),
        "listing_price",
        (F.col("listing_price") - F.col("price")).cast(CHANGE_TYPE).alias("difference"),
    )


# Set reports.


def number_in_order(df: DataFrame, order, name: str = "row_order") -> DataFrame:
    """Sort globally and number the rows 1, 2, ... in that order.

    The sort is a range-partitioned shuffle; each partition then numbers its
    rows locally and adds the count of all rows in earlier partitions.  Only
    one count per partition reaches the driver, so no single task ever holds
    all rows.
    """
    sorted_df = (
        df.orderBy(*order)
        .withColumn("_part", F.spark_partition_id())
        .withColumn("_mid", F.monotonically_increasing_id())
        .persist()
    )
    counts = sorted_df.groupBy("_part").agg(F.count(F.lit(1)).alias("n")).collect()
    offsets, running = [], 0
    for r in sorted(counts, key=lambda r: r["_part"]):
        offsets.append((r["_part"], running))
        running += r["n"]
    spark = df.sparkSession
    offs = spark.createDataFrame(offsets or [(0, 0)], "_part int, _offset long")
    local = F.col("_mid") - F.shiftleft(F.col("_part").cast("long"), 33)
    return (
        sorted_df.join(F.broadcast(offs), "_part")
        .withColumn(name, (F.col("_offset") + local + 1).cast("bigint"))
        .drop("_part", "_mid", "_offset")
        .orderBy(name)
    )


def sort_by_time(comparison: DataFrame) -> DataFrame:
    """Set rows oldest first (then set, basket, name), numbered from 1."""
    order = ["timestamp", "set_url", "basket_name", "name", "brand", "category", "part_id"]
    numbered = number_in_order(
        comparison.select("timestamp", "set_url", "basket_name", "name", "price", "brand", "category", "part_id"),
        order,
    )
    return numbered.select("row_order", "timestamp", "set_url", "basket_name", "name", "price")


def set_basket_totals(matrix: DataFrame, baskets: DataFrame, status: DataFrame) -> DataFrame:
    """Per page and basket: priced products, declared products and price total."""
    sums = matrix.filter(F.col("price").isNotNull()).groupBy("page_id", "basket_name").agg(
        F.count(F.lit(1)).alias("n_priced"), F.sum("price").cast(TOTAL_TYPE).alias("total")
    )
    return (
        baskets.join(status.select("page_id", "n_declared"), "page_id")
        .join(sums, ["page_id", "basket_name"], "left")
        .select(
            "page_id",
            "basket_name",
            F.coalesce("n_priced", F.lit(0)).cast("bigint").alias("n_priced"),
            "n_declared",
            "total",
        )
    )


def set_cheapest_basket(totals: DataFrame, matrix: DataFrame) -> DataFrame:
    """Per page: the complete basket with the lowest total (ties to the smallest name)."""
    products = (
        matrix.select("page_id", "name", "brand", "category", "part_id")
        .distinct()
        .groupBy("page_id")
        .agg(F.count(F.lit(1)).alias("n_products"))
    )
    complete = totals.join(products, "page_id").filter(F.col("n_priced") == F.col("n_products"))
    best = complete.groupBy("page_id").agg(
        F.min_by(F.struct("basket_name", "total"), F.struct("total", "basket_name")).alias("b")
    )
    return best.select("page_id", F.col("b.basket_name").alias("best_basket"), F.col("b.total").alias("total"))


def union_snapshots(dfs) -> DataFrame:
    """Union-all by column name; a column a table lacks is null in its rows."""
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), list(dfs))


#: Columns that every set's wide table has.
UNION_KEYS = ("snapshot_id", "set_url", "name", "brand", "category", "part_id")


def per_set_wide_tables(comparison: DataFrame, most: int = 16) -> list[DataFrame]:
    """The comparison presented wide: one table for all sets that propose the same baskets.

    Only the lists of baskets are read to the driver, to name the pivot
    columns; there are few, however many sets are compared.  If there are more
    than ``most``, the sets with the rarest lists share the last table, where
    a basket that a set lacks is null.  The comparison is stored first, so that
    each table's plan starts from a file and not from all steps before it.
    """
    spark = comparison.sparkSession
    path = work_path(spark, "comparison", uuid.uuid4().hex)
    comparison.select(*UNION_KEYS, "basket_name", "price").write.parquet(path)
    rows = spark.read.parquet(path)
    lists = rows.groupBy("set_url").agg(F.array_sort(F.collect_set("basket_name")).alias("_baskets"))
    rows = rows.join(lists, "set_url")
    counts = rows.groupBy("_baskets").agg(F.count(F.lit(1)).alias("n")).orderBy(F.desc("n"), "_baskets").collect()
    found = [r["_baskets"] for r in counts]
    common, rare = (found, []) if len(found) <= most else (found[: most - 1], found[most - 1 :])
    same = lambda baskets: F.col("_baskets") == F.array(*map(F.lit, baskets))
    tables = [present_wide(rows.filter(same(baskets)), baskets, UNION_KEYS) for baskets in common]
    if rare:
        others = reduce(lambda a, b: a & b, (~same(baskets) for baskets in common), F.lit(True))
        tables.append(present_wide(rows.filter(others), sorted({b for baskets in rare for b in baskets}), UNION_KEYS))
    return tables


# Products across pages.


def first_offers_of_product_pages(pages: DataFrame, profile: SiteProfile = DEFAULT_PROFILE) -> DataFrame:
    return first_offer_rows(parse_pages(product_bodies(pages, profile), ["offers"], profile))


def identity_clusters(first_offers: DataFrame) -> DataFrame:
    """Connected components of product ids linked by a shared exact name.

    Label propagation on the bipartite id-name graph: every id starts with
    its own label, each name takes the smallest label of its ids and each id
    the smallest label of its names, until no label changes.  There is no
    round limit: the loop ends exactly when the labels are stable, which
    takes at most the graph's diameter in rounds.  Each round is two
    aggregations (map-side partial minima, so a name shared by very many
    ids does not gather them in one task) and two joins; lineage is cut
    every few rounds by a reliable checkpoint so long chains stay cheap to
    plan and survive lost executors.
    """
    edges = first_offers.select("part_id", "name").filter(
        F.col("part_id").isNotNull() & F.col("name").isNotNull()
    ).distinct()
    edges = edges.persist()
    labels = first_offers.select("part_id").filter(F.col("part_id").isNotNull()).distinct().withColumn(
        "label", F.col("part_id")
    )
    i = 0
    while True:
        name_label = edges.join(labels, "part_id").groupBy("name").agg(F.min("label").alias("nl"))
        new = (
            edges.join(name_label, "name")
            .groupBy("part_id")
            .agg(F.min("nl").alias("nl"))
            .join(labels, "part_id", "right")
            .select("part_id", F.least(F.coalesce("nl", "label"), F.col("label")).alias("label"))
        )
        if (i + 1) % 4 == 0:
            new = new.checkpoint()
        else:
            new = new.persist()
        # A full count materialises every partition of the new labels, so
        # the previous round's copy can be released.
        changed = new.join(labels.withColumnRenamed("label", "old"), "part_id").filter(
            F.col("label") != F.col("old")
        ).count()
        labels.unpersist()
        labels = new
        i += 1
        if changed == 0:
            break
    size = labels.groupBy("label").agg(F.count(F.lit(1)).alias("cluster_size"))
    return labels.join(size, "label").select(
        "part_id", F.col("label").alias("cluster_id"), "cluster_size"
    )


# Snapshot stamps, rejects and pruning.


def snapshot_stamps(basket_snapshot: DataFrame, category_snapshot: DataFrame, comparison: DataFrame) -> DataFrame:
    """One run time per result group, taken from fetch times."""
    b = basket_snapshot.groupBy("snapshot_id", F.col("basket_name").alias("group_name")).agg(
        F.max("timestamp").alias("timestamp")
    ).withColumn("dataset", F.lit(BASKET_DATASET))
    c = category_snapshot.groupBy("snapshot_id", F.col("category_name").alias("group_name")).agg(
        F.max("timestamp").alias("timestamp")
    ).withColumn("dataset", F.lit(CATEGORY_DATASET))
    s = comparison.groupBy("snapshot_id", F.col("set_url").alias("group_name")).agg(
        F.max("timestamp").alias("timestamp")
    ).withColumn("dataset", F.lit(SET_DATASET))
    cols = ["dataset", "snapshot_id", "group_name", "timestamp"]
    return union_all([b.select(*cols), c.select(*cols), s.select(*cols)])


def drop_null_columns(df: DataFrame) -> DataFrame:
    """Remove every column that is null in all rows (an empty input keeps all columns).

    One aggregation counts the non-null values of every column; only that
    single row of counts reaches the driver.
    """
    counts = df.agg(*[F.count(F.col(f"`{c}`")).alias(f"c{i}") for i, c in enumerate(df.columns)]).first()
    total = df.limit(1).count()
    if total == 0:
        return df
    keep = [c for i, c in enumerate(df.columns) if counts[f"c{i}"] > 0]
    return df.select(*[F.col(f"`{c}`") for c in keep])


def full_product_record(snapshot: DataFrame) -> DataFrame:
    """Basket rows with every field of the product record, the set-only ones null."""
    return snapshot.select(
        "snapshot_id",
        "basket_name",
        "name",
        "price",
        F.lit(None).cast("string").alias("price_format"),
        F.lit(None).cast("string").alias("value"),
        F.lit(None).cast("string").alias("penny"),
        "part_id",
        "category",
        "brand",
        "shop_name",
        "shop_id",
        F.lit(None).cast("int").alias("n_opinions"),
        "offers",
        "status",
        "timestamp",
    )


# Table-level jobs.


def _t(spark, root, name):
    return read_table(spark, root, name)


def _basket(spark, root):
    return build_basket_snapshot(_t(spark, root, WATCHLISTS), _t(spark, root, PAGES))


def _category(spark, root):
    return build_category_snapshot(_t(spark, root, CATEGORY_SEEDS), _t(spark, root, PAGES))


def _sets(spark, root):
    return build_set_comparison(_t(spark, root, SET_REQUESTS), _t(spark, root, PAGES))


def basket_total_history_job(spark: SparkSession, root: str) -> DataFrame:
    r = _basket(spark, root)
    return basket_total_history(r.snapshot, r.status)


def basket_savings_job(spark: SparkSession, root: str) -> DataFrame:
    return basket_savings(_basket(spark, root).snapshot)


def basket_completeness_trend_job(spark: SparkSession, root: str) -> DataFrame:
    return basket_completeness_trend(_basket(spark, root).status)


def basket_price_forecast_job(spark: SparkSession, root: str) -> DataFrame:
    r = _basket(spark, root)
    first, last = first_and_last_run(_t(spark, root, PAGES))
    return basket_price_forecast(basket_total_history(r.snapshot, r.status), first, last)


def snapshot_diff_job(spark: SparkSession, root: str) -> DataFrame:
    return snapshot_diff(_basket(spark, root).snapshot, previous_runs(_t(spark, root, PAGES)))


def sort_by_price_job(spark: SparkSession, root: str) -> DataFrame:
    return sort_by_price(_category(spark, root).snapshot)


def category_membership_changes_job(spark: SparkSession, root: str) -> DataFrame:
    return category_membership_changes(_category(spark, root).snapshot)


def category_page_coverage_job(spark: SparkSession, root: str) -> DataFrame:
    return category_page_coverage(_category(spark, root))


def approx_price_quantiles_job(spark: SparkSession, root: str) -> DataFrame:
    return approx_price_quantiles(_category(spark, root).snapshot)


def cross_source_price_check_job(spark: SparkSession, root: str) -> DataFrame:
    history = product_price_history(listed_products(_t(spark, root, PAGES)))
    return cross_source_price_check(history, _category(spark, root).snapshot)


def sort_by_time_job(spark: SparkSession, root: str) -> DataFrame:
    return sort_by_time(_sets(spark, root).comparison)


def price_matrix_job(spark: SparkSession, root: str) -> DataFrame:
    return _sets(spark, root).matrix


def cheapest_offer_job(spark: SparkSession, root: str) -> DataFrame:
    return _sets(spark, root).cheapest


def most_expensive_offer_job(spark: SparkSession, root: str) -> DataFrame:
    return _sets(spark, root).dearest


def attach_extremes_job(spark: SparkSession, root: str) -> DataFrame:
    from pricetrail.operators.sets import attach_extremes

    r = _sets(spark, root)
    return attach_extremes(r.matrix, r.cheapest, r.dearest)


def set_status_job(spark: SparkSession, root: str) -> DataFrame:
    return _sets(spark, root).status


def set_basket_totals_job(spark: SparkSession, root: str) -> DataFrame:
    r = _sets(spark, root)
    return set_basket_totals(r.matrix, r.baskets.join(r.status.select("page_id"), "page_id", "left_semi"), r.status)


def set_cheapest_basket_job(spark: SparkSession, root: str) -> DataFrame:
    r = _sets(spark, root)
    baskets = r.baskets.join(r.status.select("page_id"), "page_id", "left_semi")
    return set_cheapest_basket(set_basket_totals(r.matrix, baskets, r.status), r.matrix)


def union_snapshots_job(spark: SparkSession, root: str) -> DataFrame:
    """All sets' wide tables stacked; the job returns the columns every table has."""
    stacked = union_snapshots(per_set_wide_tables(_sets(spark, root).comparison))
    return stacked.select(*UNION_KEYS)


def name_collision_report_job(spark: SparkSession, root: str) -> DataFrame:
    from pricetrail.plans.prices import name_collisions

    return name_collisions(first_offers_of_product_pages(_t(spark, root, PAGES)))


def product_identity_clusters_job(spark: SparkSession, root: str) -> DataFrame:
    from pricetrail.session import checkpoint_dir

    checkpoint_dir(spark)
    return identity_clusters(first_offers_of_product_pages(_t(spark, root, PAGES)))


def snapshot_stamp_job(spark: SparkSession, root: str) -> DataFrame:
    return snapshot_stamps(
        _basket(spark, root).snapshot, _category(spark, root).snapshot, _sets(spark, root).comparison
    )


def rejects_report_job(spark: SparkSession, root: str) -> DataFrame:
    return union_all([_basket(spark, root).rejects, _category(spark, root).rejects, _sets(spark, root).rejects])


def drop_null_columns_job(spark: SparkSession, root: str) -> DataFrame:
    return drop_null_columns(full_product_record(_basket(spark, root).snapshot))


def basket_items_job(spark: SparkSession, root: str) -> DataFrame:
    return _basket(spark, root).items.unionByName(_category(spark, root).items)

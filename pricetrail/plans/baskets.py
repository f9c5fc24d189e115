"""Basket snapshots: for every run and user build, each product's listed best
offer and whether the build is complete.

Plan outline (all lazy, one plan over every run and basket):

1. watchlists -> one request per list entry (``posexplode``), URL check and
   the offer-list suffix;
2. each request URL resolved to its page in every run on page metadata
   (``latest_pages``), bodies semi-joined by ``page_id``;
3. each distinct page parsed once; the first offer gives the product;
4. products joined back to every request that asked for them, one row kept
   per (run, basket, name) - the highest list position - and the basket's
   count compared with its list length.

The per-basket steps share one hash partitioning on (snapshot_id,
basket_name), so de-duplication and the status window need one shuffle.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pricetrail.functions.columns import is_valid_url
from pricetrail.operators.extract import parse_pages
from pricetrail.operators.offers import product_records
from pricetrail.plans.common import fetch_reason, rejects, store_rejects, stored_snapshot, union_all
from pricetrail.profile import DEFAULT_PROFILE, SiteProfile
from pricetrail.session import kept, releasing
from pricetrail.sources.landed import (
    PAGES,
    WATCHLISTS,
    latest_pages,
    per_run,
    product_bodies,
    read_table,
    runs,
    with_body_flag,
)

DATASET = "basket_snapshot"

SNAPSHOT_COLUMNS = (
    "snapshot_id",
    "basket_name",
    "name",
    "price",
    "part_id",
    "category",
    "brand",
    "shop_name",
    "shop_id",
    "offers",
    "status",
    "timestamp",
)


def watchlist_expand(watchlists: DataFrame) -> DataFrame:
    """One request row per list entry: basket_name, 1-based item_pos, url as stored."""
    return watchlists.select(
        "basket_name", F.posexplode("urls").alias("pos", "url")
    ).select("basket_name", (F.col("pos") + 1).cast("int").alias("item_pos"), "url")


def request_validate(requests: DataFrame, profile: SiteProfile = DEFAULT_PROFILE) -> DataFrame:
    """Flag each request valid or not and give valid ones the offer-list URL."""
    valid = is_valid_url(F.col("url"))
    return requests.withColumn("valid", valid).withColumn(
        "fetch_url", F.when(valid, F.concat(F.col("url"), F.lit(profile.product_suffix)))
    )


def page_scan(validated: DataFrame, pages: DataFrame) -> DataFrame:
    """Every run and valid request with the page that serves it (page_id null if none)."""
    latest = with_body_flag(latest_pages(pages), pages).select(
        "snapshot_id",
        F.col("url").alias("fetch_url"),
        "page_id",
        "http_status",
        "usable",
    )
    grid = per_run(
        runs(pages), validated.filter("valid").select("basket_name", "item_pos", "fetch_url")
    )
    return grid.join(latest, ["snapshot_id", "fetch_url"], "left").select(
        "snapshot_id",
        "basket_name",
        "item_pos",
        "fetch_url",
        "page_id",
        "http_status",
        F.coalesce(F.col("usable"), F.lit(False)).alias("usable"),
    )


@dataclass
class BasketResult:
    snapshot: DataFrame
    status: DataFrame
    rejects: DataFrame
    requests: DataFrame
    products: DataFrame
    items: DataFrame


def request_hits(validated: DataFrame, pages: DataFrame) -> DataFrame:
    """Valid requests joined to the page that serves them in each run (pages that exist)."""
    latest = latest_pages(pages)
    req = validated.filter("valid").select("basket_name", "item_pos", "url", "fetch_url")
    return latest.select(
        "snapshot_id",
        F.col("url").alias("fetch_url"),
        "page_id",
        "http_status",
        "fetched_at",
    ).join(req, "fetch_url")


def basket_items(rows: DataFrame, group_cols, pos_cols) -> DataFrame:
    """Keep one row per (group, name): the one with the highest position, whole."""
    w = Window.partitionBy(*group_cols, "name").orderBy(*[F.col(c).desc() for c in pos_cols])
    return rows.withColumn("_rn", F.row_number().over(w)).filter("_rn = 1").drop("_rn")


def build_basket_snapshot(
    watchlists: DataFrame, pages: DataFrame, profile: SiteProfile = DEFAULT_PROFILE
) -> BasketResult:
    requests = request_validate(watchlist_expand(watchlists), profile)
    hits = request_hits(requests, pages)
    # Status-200 pages; one without a body yields no parsed row and is
    # reported as a fetch failure below.
    served = hits.filter(F.col("http_status") == 200)
    facts = parse_pages(product_bodies(pages, profile), ["offers"], profile, persist=False, only=served)
    # The products are kept, not the raw facts: each branch then reads only the columns it needs.
    products = kept(product_records(facts))

    rows = served.join(products.drop("price_raw", "error"), "page_id")
    good = rows.filter(F.col("stage").isNull()).drop("stage", "reason")

    # One hash partitioning on (run, basket) serves the name dedupe and the
    # basket-level counts.
    part = good.repartition("snapshot_id", "basket_name")
    chosen = basket_items(part, ["snapshot_id", "basket_name"], ["item_pos"])
    wb = Window.partitionBy("snapshot_id", "basket_name")
    n_requested = watchlists.select("basket_name", F.size("urls").cast("bigint").alias("n_requested"))
    chosen = (
        chosen.withColumn("n_found", F.count(F.lit(1)).over(wb))
        .withColumn("timestamp", F.max("fetched_at").over(wb))
        .join(n_requested, "basket_name")
        .withColumn(
            "status",
            F.when(F.col("n_found") == F.col("n_requested"), F.lit("ok")).otherwise(
                F.lit("missing_products")
            ),
        )
    )
    snapshot = chosen.select(*SNAPSHOT_COLUMNS)
    items = chosen.select(
        "snapshot_id",
        F.col("basket_name").alias("group_name"),
        "name",
        "price",
        "part_id",
        F.col("item_pos").cast("bigint").alias("pos"),
    )

    found = snapshot.groupBy("snapshot_id", "basket_name").agg(F.count(F.lit(1)).alias("n_found"))
    status = (
        per_run(runs(pages), n_requested)
        .join(found, ["snapshot_id", "basket_name"], "left")
        .select(
            "snapshot_id",
            "basket_name",
            "n_requested",
            F.coalesce(F.col("n_found"), F.lit(0)).cast("bigint").alias("n_found"),
        )
        .withColumn(
            "status",
            F.when(F.col("n_found") == F.col("n_requested"), F.lit("ok")).otherwise(
                F.lit("missing_products")
            ),
        )
    )

    all_runs = runs(pages)
    bad_requests = rejects(
        per_run(all_runs, requests.filter(~F.col("valid"))),
        DATASET,
        F.col("basket_name"),
        F.col("url"),
        F.lit("request"),
        F.lit("invalid url"),
        item_pos=F.col("item_pos"),
    )
    valid = requests.filter("valid").select("basket_name", "item_pos", "url", "fetch_url")
    missing = per_run(all_runs, valid).join(
        hits.select("snapshot_id", "basket_name", "item_pos"),
        ["snapshot_id", "basket_name", "item_pos"],
        "left_anti",
    )
    bad_fetches = union_all(
        [
            rejects(
                missing,
                DATASET,
                F.col("basket_name"),
                F.col("url"),
                F.lit("fetch"),
                F.lit("no landed page in the run"),
                item_pos=F.col("item_pos"),
            ),
            rejects(
                hits.filter(F.col("http_status") != 200),
                DATASET,
                F.col("basket_name"),
                F.col("url"),
                F.lit("fetch"),
                fetch_reason(F.col("page_id"), F.col("http_status")),
                item_pos=F.col("item_pos"),
                page_id=F.col("page_id"),
            ),
            rejects(
                served.join(products.select("page_id"), "page_id", "left_anti"),
                DATASET,
                F.col("basket_name"),
                F.col("url"),
                F.lit("fetch"),
                F.lit("page without body"),
                item_pos=F.col("item_pos"),
                page_id=F.col("page_id"),
            ),
        ]
    )
    bad_pages = rejects(
        rows.filter(F.col("stage").isNotNull()),
        DATASET,
        F.col("basket_name"),
        F.col("url"),
        F.col("stage"),
        F.col("reason"),
        item_pos=F.col("item_pos"),
        page_id=F.col("page_id"),
    )
    return BasketResult(
        snapshot=snapshot,
        status=status,
        rejects=union_all([bad_requests, bad_fetches, bad_pages]),
        requests=requests,
        products=products,
        items=items,
    )


# Table-level jobs: (spark, root folder of the tables) -> DataFrame.


def _inputs(spark: SparkSession, root: str):
    return read_table(spark, root, WATCHLISTS), read_table(spark, root, PAGES)


def watchlist_expand_job(spark: SparkSession, root: str) -> DataFrame:
    return watchlist_expand(read_table(spark, root, WATCHLISTS))


def request_validate_job(spark: SparkSession, root: str, reject_table: str | None = None) -> DataFrame:
    """All requests, flagged; invalid ones also go to the reject table, without a run."""
    requests = request_validate(watchlist_expand(read_table(spark, root, WATCHLISTS)))
    invalid = requests.filter(~F.col("valid")).withColumn("snapshot_id", F.lit(None))
    bad = rejects(
        invalid, "request_validate", F.col("basket_name"), F.col("url"), F.lit("request"), F.lit("invalid url"), F.col("item_pos")
    )
    store_rejects(bad, "request_validate", reject_table)
    return requests


def page_scan_job(spark: SparkSession, root: str, reject_table: str | None = None) -> DataFrame:
    """The page of every request in every run; requests without a usable one also go to the reject table."""
    watchlists, pages = _inputs(spark, root)
    found = kept(page_scan(request_validate(watchlist_expand(watchlists)), pages))
    bad = rejects(
        found.filter(~F.col("usable")),
        "page_scan",
        F.col("basket_name"),
        F.col("fetch_url"),
        F.lit("fetch"),
        fetch_reason(F.col("page_id"), F.col("http_status")),
        F.col("item_pos"),
        F.col("page_id"),
    )
    store_rejects(bad, "page_scan", reject_table)
    return found


def basket_snapshot_job(spark: SparkSession, root: str, archive: str | None = None) -> DataFrame:
    """The basket snapshot of every run, as stored in the archive along with its rejections."""
    watchlists, pages = _inputs(spark, root)
    with releasing():
        result = build_basket_snapshot(watchlists, pages)
        return stored_snapshot(pages, DATASET, result.snapshot, result.rejects, archive)


def basket_status_job(spark: SparkSession, root: str) -> DataFrame:
    return build_basket_snapshot(*_inputs(spark, root)).status

"""Category snapshots: for every run and requested category, what each listed
product costs across all of the category's pages.

Plan outline:

1. each seed URL resolved to its page in every run (metadata only);
2. seed pages parsed once for title, pager and listing;
3. the pager gives the page plan; planned pages 1..n-1 are resolved and
   parsed for their listing;
4. tiles are read from each page's spans after the marker (``lead`` over
   the page's spans, which arrive partitioned by page), prices parsed, and
   one row kept per (run, category, name): the last by (page, span).

A failing page is rejected alone; a seed without a usable page or page
count rejects its category.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricetrail.functions.columns import parse_price, title_label
from pricetrail.operators.extract import parse_pages
from pricetrail.operators.listings import listing_errors, listing_tiles, page_count, page_plan
from pricetrail.plans.baskets import basket_items
from pricetrail.plans.common import fetch_reason, rejects, store_rejects, stored_snapshot, union_all
from pricetrail.profile import DEFAULT_PROFILE, SiteProfile
from pricetrail.session import kept, releasing
from pricetrail.sources.landed import (
    CATEGORY_SEEDS,
    PAGES,
    latest_pages,
    overview_bodies,
    per_run,
    read_table,
    runs,
)

DATASET = "category_snapshot"

SNAPSHOT_COLUMNS = (
    "snapshot_id",
    "category_name",
    "basket_name",
    "name",
    "price",
    "part_id",
    "status",
    "timestamp",
)


@dataclass
class CategoryResult:
    snapshot: DataFrame
    plan: DataFrame
    page_results: DataFrame
    products: DataFrame
    unplanned: DataFrame
    rejects: DataFrame
    items: DataFrame


def _latest(pages: DataFrame) -> DataFrame:
    return latest_pages(pages).select(
        "snapshot_id", "url", "page_id", "http_status", "fetched_at"
    )


def build_category_snapshot(
    seeds: DataFrame, pages: DataFrame, profile: SiteProfile = DEFAULT_PROFILE
) -> CategoryResult:
    latest = _latest(pages)
    seed_req = seeds.select("category_name", F.col("url").alias("seed_url"))
    seed_hits = latest.join(seed_req, latest.url == seed_req.seed_url).drop("url")
    seed_served = seed_hits.filter(F.col("http_status") == 200)
    seed_facts = parse_pages(
        overview_bodies(pages, profile), ["title", "pager", "listing"], profile, only=seed_served
    )
    seed_info = seed_served.join(
        seed_facts.select(
            "page_id",
            title_label(F.col("raw_title"), profile).alias("basket_name"),
            page_count(seed_facts).alias("n_pages"),
            F.col("parse_error"),
        ),
        "page_id",
    ).withColumnRenamed("fetched_at", "seed_fetched_at")

    planned = page_plan(
        seed_info.filter(F.col("n_pages").isNotNull()).select(
            "snapshot_id", "category_name", "seed_url", "basket_name", "seed_fetched_at",
            F.col("page_id").alias("seed_page_id"), "n_pages",
        ),
        profile,
    )
    plan = planned.select("snapshot_id", "category_name", "page_no", "url")

    later = planned.filter(F.col("page_no") > 0).join(
        latest.select("snapshot_id", "url", "page_id", "http_status"), ["snapshot_id", "url"], "left"
    )
    first = planned.filter(F.col("page_no") == 0).select(
        *[c for c in planned.columns],
        F.col("seed_page_id").alias("page_id"),
        F.lit(200).alias("http_status"),
    )
    resolved = first.unionByName(later)
    # A seed may also be a later page of another category: its facts are there already.
    later_served = later.filter(F.col("http_status") == 200).join(
        seed_facts.select("page_id"), "page_id", "left_anti"
    )
    later_facts = parse_pages(overview_bodies(pages, profile), ["listing"], profile, only=later_served)
    listing_facts = seed_facts.select(
        "page_id", "parse_error", "has_listing", "spans"
    ).unionByName(later_facts.select("page_id", "parse_error", "has_listing", "spans"))
    # Rows, rejections and page results all read the tiles and the failing pages.
    tiles = kept(
        listing_tiles(listing_facts, profile).withColumn("price", parse_price(F.col("price_text")))
    )
    parse_bad = listing_errors(listing_facts, profile).select(
        "page_id", F.lit("parse").alias("stage"), "reason"
    )
    price_bad = (
        tiles.filter(F.col("price").isNull())
        .groupBy("page_id")
        .agg(F.min_by("price_text", "span_pos").alias("bad"))
        .select(
            "page_id",
            F.lit("price").alias("stage"),
            F.concat(F.lit("unparseable price: "), F.coalesce("bad", F.lit(""))).alias("reason"),
        )
    )
    page_bad = kept(parse_bad.unionByName(price_bad))
    products = tiles.join(page_bad, "page_id", "left_anti")

    rows = resolved.filter(F.col("http_status") == 200).join(products, "page_id")
    chosen = basket_items(rows, ["snapshot_id", "category_name"], ["page_no", "span_pos"])
    snapshot = (
        chosen.select(
            "snapshot_id",
            "category_name",
            "basket_name",
            "name",
            "price",
            "part_id",
            F.lit("ok").alias("status"),
            F.col("seed_fetched_at").alias("timestamp"),
        )
        .orderBy(F.col("snapshot_id"), F.col("category_name"), F.col("price").desc(), F.col("name"))
    )

    # The position (page, span) as one number: page in the high 32 bits.
    items = chosen.select(
        "snapshot_id",
        F.col("category_name").alias("group_name"),
        "name",
        "price",
        "part_id",
        (F.shiftleft(F.col("page_no").cast("bigint"), 32) + F.col("span_pos")).alias("pos"),
    )

    # Per planned page: did it land usable, and was it read without error.
    page_results = resolved.join(
        listing_facts.select("page_id", F.lit(True).alias("has_body")), "page_id", "left"
    ).join(page_bad.select("page_id", "stage", "reason"), "page_id", "left")

    all_runs = runs(pages)
    seed_missing = per_run(all_runs, seed_req).join(
        seed_hits.select("snapshot_id", "category_name"), ["snapshot_id", "category_name"], "left_anti"
    )
    # Categories without a plan: no usable seed page, or no page count on it.
    unplanned = [
        rejects(seed_missing, DATASET, F.col("category_name"), F.col("seed_url"), F.lit("fetch"),
                F.lit("no landed page in the run")),
        rejects(seed_hits.filter(F.col("http_status") != 200), DATASET, F.col("category_name"),
                F.col("seed_url"), F.lit("fetch"),
                fetch_reason(F.col("page_id"), F.col("http_status")), page_id=F.col("page_id")),
        rejects(seed_served.join(seed_facts.select("page_id"), "page_id", "left_anti"), DATASET,
                F.col("category_name"), F.col("seed_url"), F.lit("fetch"),
                F.lit("page without body"), page_id=F.col("page_id")),
        rejects(seed_info.filter(F.col("n_pages").isNull()), DATASET, F.col("category_name"),
                F.col("seed_url"), F.lit("parse"),
                F.coalesce(F.col("parse_error"), F.lit("no valid page count")),
                page_id=F.col("page_id")),
    ]
    bad = [
        *unplanned,
        rejects(later.filter(F.col("http_status").isNull() | (F.col("http_status") != 200)),
                DATASET, F.col("category_name"), F.col("url"), F.lit("fetch"),
                fetch_reason(F.col("page_id"), F.col("http_status")), page_id=F.col("page_id")),
        rejects(later_served.join(later_facts.select("page_id"), "page_id", "left_anti"), DATASET,
                F.col("category_name"), F.col("url"), F.lit("fetch"),
                F.lit("page without body"), page_id=F.col("page_id")),
        rejects(resolved.join(page_bad, "page_id"), DATASET, F.col("category_name"),
                F.col("url"), F.col("stage"), F.col("reason"), page_id=F.col("page_id")),
    ]
    return CategoryResult(
        snapshot=snapshot,
        plan=plan,
        page_results=page_results,
        products=products,
        unplanned=union_all(unplanned),
        rejects=union_all(bad),
        items=items,
    )


def _inputs(spark: SparkSession, root: str):
    return read_table(spark, root, CATEGORY_SEEDS), read_table(spark, root, PAGES)


def category_snapshot_job(spark: SparkSession, root: str, archive: str | None = None) -> DataFrame:
    """The category snapshot of every run, dearest first, as stored along with its rejections."""
    seeds, pages = _inputs(spark, root)
    with releasing():
        result = build_category_snapshot(seeds, pages)
        found = stored_snapshot(pages, DATASET, result.snapshot, result.rejects, archive)
    return found.orderBy("snapshot_id", "category_name", F.col("price").desc(), "name")


def category_page_plan_job(spark: SparkSession, root: str, reject_table: str | None = None) -> DataFrame:
    """The page plan of every category and run; categories without one go to the reject table."""
    result = build_category_snapshot(*_inputs(spark, root))
    store_rejects(result.unplanned.withColumn("dataset", F.lit("category_page_plan")), "category_page_plan", reject_table)
    return result.plan

"""Shop coverage of builds: the fewest shops from which a whole build can be
bought in a run, using every offer on its product pages (not only the first).

Plan outline:

1. the build's distinct valid product URLs (offer-list URLs);
2. each URL's page in each run (latest fetch, on page metadata), status 200;
3. each distinct page parsed once; every offer with a shop becomes a
   (run, build, product, shop) pair, de-duplicated with map-side partial
   aggregation, together with the cheapest parseable price of that shop;
4. pairs grouped by (run, build) and solved exactly (``operators.cover``);
5. the chosen shops joined back to the pairs to price the build: each product
   at its cheapest offer among the chosen shops.

A product with no landed page or no offer in the run cannot be bought; the
build is then reported with ``complete`` false and the cover of the products
that can be bought.  Builds with nothing buyable in a run give no row.
"""

from __future__ import annotations

from pyspark import StorageLevel, cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricetrail.functions.columns import TOTAL_TYPE, parse_price
from pricetrail.operators import cover
from pricetrail.operators.cover import COVER_DDL, solve_group
from pricetrail.operators.extract import parse_pages
from pricetrail.plans.baskets import request_validate, watchlist_expand
from pricetrail.profile import DEFAULT_PROFILE, SiteProfile
from pricetrail.sources.landed import (
    PAGES,
    WATCHLISTS,
    latest_pages,
    product_bodies,
    read_table,
)

# Ship the solver by value so executors need no installed copy of the package.
cloudpickle.register_pickle_by_value(cover)

COVERAGE_COLUMNS = (
    "snapshot_id",
    "basket_name",
    "n_products",
    "n_coverable",
    "complete",
    "min_shops",
    "shops",
    "total_price",
)


def build_products(watchlists: DataFrame, profile: SiteProfile = DEFAULT_PROFILE) -> DataFrame:
    """(basket_name, fetch_url): the distinct valid products of each build."""
    requests = request_validate(watchlist_expand(watchlists), profile)
    return requests.filter("valid").select("basket_name", "fetch_url").distinct()


def offer_pairs(
    watchlists: DataFrame, pages: DataFrame, profile: SiteProfile = DEFAULT_PROFILE
) -> DataFrame:
    """(snapshot_id, basket_name, product, shop_name, price): every shop offering
    each product of each build in each run, with its cheapest parseable price."""
    wanted = build_products(watchlists, profile)
    served = (
        latest_pages(pages)
        .filter(F.col("http_status") == 200)
        .select("snapshot_id", F.col("url").alias("fetch_url"), "page_id")
        .join(wanted, "fetch_url")
    )
    facts = parse_pages(product_bodies(pages, profile), ["offers"], profile, only=served)
    offers = (
        facts.select("page_id", F.explode("offers").alias("o"))
        .select(
            "page_id",
            F.col("o.shop_name").alias("shop_name"),
            parse_price(F.col("o.price_raw")).alias("price"),
        )
        .filter(F.col("shop_name").isNotNull())
        .groupBy("page_id", "shop_name")
        .agg(F.min("price").alias("price"))
    )
    return (
        served.join(offers, "page_id")
        .groupBy("snapshot_id", "basket_name", F.col("fetch_url").alias("product"), "shop_name")
        .agg(F.min("price").alias("price"))
    )


def shop_coverage(
    watchlists: DataFrame, pages: DataFrame, profile: SiteProfile = DEFAULT_PROFILE
) -> DataFrame:
    pairs = offer_pairs(watchlists, pages, profile).persist(StorageLevel.MEMORY_AND_DISK)
    covers = (
        pairs.select("snapshot_id", "basket_name", "product", "shop_name")
        .groupBy("snapshot_id", "basket_name")
        .applyInPandas(solve_group, COVER_DDL)
    )
    chosen = covers.select(
        "snapshot_id", "basket_name", F.explode("shops").alias("shop_name")
    )
    per_product = (
        pairs.join(chosen, ["snapshot_id", "basket_name", "shop_name"], "left_semi")
        .groupBy("snapshot_id", "basket_name", "product")
        .agg(F.min("price").alias("price"))
    )
    totals = per_product.groupBy("snapshot_id", "basket_name").agg(
        F.when(
            F.count("price") == F.count(F.lit(1)), F.sum("price").cast(TOTAL_TYPE)
        ).alias("total_price")
    )
    n_products = build_products(watchlists, profile).groupBy("basket_name").agg(
        F.count(F.lit(1)).alias("n_products")
    )
    return (
        covers.join(totals, ["snapshot_id", "basket_name"], "left")
        .join(n_products, "basket_name")
        .withColumn("complete", F.col("n_coverable") == F.col("n_products"))
        .select(*COVERAGE_COLUMNS)
    )


def shop_coverage_job(spark: SparkSession, root: str) -> DataFrame:
    return shop_coverage(read_table(spark, root, WATCHLISTS), read_table(spark, root, PAGES))

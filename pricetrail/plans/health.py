"""Collection health: what landed, what failed, what came late or twice, what is missing.

All reports run on page metadata; only the body-null check reads the
``html`` column, and none of them parses a page.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricetrail.functions.columns import is_product_url, is_set_url, is_valid_url, run_start
from pricetrail.plans.baskets import request_validate, watchlist_expand
from pricetrail.profile import DEFAULT_PROFILE, SiteProfile
from pricetrail.sources.landed import (
    CATEGORY_SEEDS,
    PAGES,
    SET_REQUESTS,
    WATCHLISTS,
    per_run,
    read_table,
    runs,
)


def page_kinds(pages: DataFrame, seeds: DataFrame, profile: SiteProfile = DEFAULT_PROFILE) -> DataFrame:
    """Distinct fetches with their kind: product, set, category or other."""
    seed_urls = seeds.select(F.col("url").alias("_seed")).distinct().withColumn("_is_seed", F.lit(True))
    base = F.regexp_replace(F.col("url"), profile.category_page_regex, "")
    fetches = pages.select(
        "snapshot_id",
        "page_id",
        "url",
        "http_status",
        F.col("html").isNull().alias("no_body"),
        base.alias("_base"),
    )
    with_seed = fetches.join(seed_urls, fetches["_base"] == seed_urls["_seed"], "left")
    kind = (
        F.when(is_product_url(F.col("url"), profile), F.lit("product"))
        .when(is_set_url(F.col("url"), profile), F.lit("set"))
        .when(F.coalesce(F.col("_is_seed"), F.lit(False)), F.lit("category"))
        .otherwise(F.lit("other"))
    )
    return with_seed.select("snapshot_id", "page_id", "url", "http_status", "no_body", kind.alias("kind"))


def fetch_health(kinds: DataFrame) -> DataFrame:
    """Per run, page kind and status: distinct fetches, URLs and fetches without body."""
    return kinds.groupBy("snapshot_id", "kind", "http_status").agg(
        F.count_distinct("page_id").alias("n_fetches"),
        F.count_distinct("url").alias("n_urls"),
        F.count_distinct(F.when(F.col("no_body"), F.col("page_id"))).alias("n_without_body"),
    )


def late_fetches(pages: DataFrame, lateness_seconds: int = 3600) -> DataFrame:
    """Distinct fetches that arrived at least ``lateness_seconds`` after their run started."""
    start = run_start(F.col("snapshot_id"))
    meta = pages.select("page_id", "snapshot_id", "url", "fetched_at").distinct()
    late = F.col("fetched_at") >= start + F.make_dt_interval(secs=F.lit(lateness_seconds))
    return meta.filter(late).select(
        "page_id",
        "snapshot_id",
        "url",
        "fetched_at",
        (F.unix_timestamp("fetched_at") - F.unix_timestamp(start)).cast("bigint").alias(
            "delay_seconds"
        ),
    )


def duplicate_landings(pages: DataFrame) -> DataFrame:
    """Per run and URL landed more than once: rows, distinct fetches and repeated rows."""
    return (
        pages.groupBy("snapshot_id", "url")
        .agg(F.count(F.lit(1)).alias("n_rows"), F.count_distinct("page_id").alias("n_fetches"))
        .filter(F.col("n_rows") > 1)
        .withColumn("n_duplicate_rows", F.col("n_rows") - F.col("n_fetches"))
    )


def requested_urls(
    watchlists: DataFrame, seeds: DataFrame, set_requests: DataFrame, profile: SiteProfile = DEFAULT_PROFILE
) -> DataFrame:
    """Every distinct requested URL with its source and how many requesters ask for it."""
    basket = (
        request_validate(watchlist_expand(watchlists), profile)
        .filter("valid")
        .groupBy(F.col("fetch_url").alias("url"))
        .agg(F.count_distinct("basket_name").alias("n_requesters"))
        .withColumn("source", F.lit("basket"))
    )
    category = (
        seeds.groupBy("url")
        .agg(F.count_distinct("category_name").alias("n_requesters"))
        .withColumn("source", F.lit("category"))
    )
    sets = (
        set_requests.filter(is_valid_url(F.col("url")))
        .groupBy("url")
        .agg(F.count(F.lit(1)).alias("n_requesters"))
        .withColumn("source", F.lit("set"))
    )
    return basket.unionByName(category).unionByName(sets)


def missing_fetches(pages: DataFrame, requests: DataFrame) -> DataFrame:
    """Per run, requested URLs with no landed row at all in that run."""
    landed = pages.select("snapshot_id", "url").distinct()
    grid = per_run(runs(pages), requests)
    return grid.join(landed, ["snapshot_id", "url"], "left_anti").select(
        "snapshot_id", "source", "url", F.col("n_requesters").cast("bigint").alias("n_requesters")
    )


# Table-level jobs.


def fetch_health_job(spark: SparkSession, root: str) -> DataFrame:
    pages = read_table(spark, root, PAGES)
    return fetch_health(page_kinds(pages, read_table(spark, root, CATEGORY_SEEDS)))


def late_fetch_report_job(spark: SparkSession, root: str) -> DataFrame:
    return late_fetches(read_table(spark, root, PAGES))


def duplicate_landing_report_job(spark: SparkSession, root: str) -> DataFrame:
    return duplicate_landings(read_table(spark, root, PAGES))


def missing_fetch_report_job(spark: SparkSession, root: str) -> DataFrame:
    req = requested_urls(
        read_table(spark, root, WATCHLISTS),
        read_table(spark, root, CATEGORY_SEEDS),
        read_table(spark, root, SET_REQUESTS),
    )
    return missing_fetches(read_table(spark, root, PAGES), req)

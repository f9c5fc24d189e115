"""What the next run has to fetch: every needed page once, with how its fetches went so far.

Pages are needed by builds, categories and comparison sets.  How many pages a
category has is read from the latest usable fetch of its first page.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricetrail.functions.columns import is_valid_url
from pricetrail.operators.extract import parse_pages
from pricetrail.operators.listings import page_count, page_plan
from pricetrail.plans.baskets import request_validate, watchlist_expand
from pricetrail.profile import DEFAULT_PROFILE, SiteProfile
from pricetrail.sources.landed import CATEGORY_SEEDS, PAGES, SET_REQUESTS, WATCHLISTS, overview_bodies, read_table


def fetch_record(pages: DataFrame) -> DataFrame:
    """(url, last_status, last_usable_at, usable_page_id, n_failed_since) of every URL fetched so far.

    A fetch is usable with status 200 and a body.  n_failed_since counts the
    distinct fetches after the latest usable one, or all if there is none.
    """
    usable = F.coalesce((F.col("http_status") == 200) & F.col("html").isNotNull(), F.lit(False))
    fetches = pages.select("url", "page_id", "http_status", "fetched_at", usable.alias("usable"))
    moment = F.struct("fetched_at", "page_id")
    last = fetches.groupBy("url").agg(
        F.max_by("http_status", moment).alias("last_status"), F.max(F.when(F.col("usable"), moment)).alias("served")
    )
    last = last.select(
        "url", "last_status", F.col("served.fetched_at").alias("last_usable_at"), F.col("served.page_id").alias("usable_page_id")
    )
    since = F.col("usable_page_id").isNull() | (F.col("fetched_at") > F.col("last_usable_at"))
    failed = (
        fetches.filter(~F.col("usable")).join(last, "url").filter(since)
        .groupBy("url").agg(F.count_distinct("page_id").alias("n_failed_since"))
    )
    return last.join(failed, "url", "left").fillna(0, ["n_failed_since"])


def next_fetch_plan(
    watchlists: DataFrame, seeds: DataFrame, sets: DataFrame, pages: DataFrame, profile: SiteProfile = DEFAULT_PROFILE
) -> DataFrame:
    """One row per URL that the next run needs, with who needs it and its fetches so far.

    Columns: url, sources (of basket, category and set), n_requesters,
    last_status, last_usable_at and n_failed_since.  Requests with a malformed
    URL need nothing.  Empty tables give no rows.
    """
    record = fetch_record(pages)
    builds = request_validate(watchlist_expand(watchlists), profile).filter("valid")
    seeds = seeds.filter(is_valid_url(F.col("url"))).select("category_name", F.col("url").alias("seed_url")).distinct()

    first = seeds.join(record, seeds.seed_url == record.url).filter("usable_page_id is not null")
    first = first.select("category_name", "seed_url", F.col("usable_page_id").alias("page_id"))
    facts = parse_pages(overview_bodies(pages, profile), ["pager"], profile, persist=False, only=first)
    counted = first.join(facts.select("page_id", page_count(facts).alias("n_pages")), "page_id").filter("n_pages is not null")
    further = page_plan(counted, profile).filter("page_no > 0")

    needed = (
        builds.select(F.col("fetch_url").alias("url"), F.lit("basket").alias("source"), F.col("basket_name").alias("name"))
        .union(seeds.select("seed_url", F.lit("category"), "category_name"))
        .union(further.select("url", F.lit("category"), "category_name"))
        .union(sets.filter(is_valid_url(F.col("url"))).select("url", F.lit("set"), F.lit(None).cast("string")))
    )
    asked = needed.distinct().groupBy("url").agg(
        F.array_sort(F.collect_set("source")).alias("sources"), F.count("*").alias("n_requesters")
    )
    return asked.join(record, "url", "left").select(
        "url", "sources", "n_requesters", "last_status", "last_usable_at",
        F.coalesce("n_failed_since", F.lit(0)).cast("long").alias("n_failed_since"),
    )


def next_fetch_plan_job(spark: SparkSession, root: str) -> DataFrame:
    """``next_fetch_plan`` of the tables in ``root``."""
    tables = [read_table(spark, root, name) for name in (WATCHLISTS, CATEGORY_SEEDS, SET_REQUESTS, PAGES)]
    return next_fetch_plan(*tables)

"""Reading the landed tables and resolving which fetch serves a URL in a run.

Page bodies are the bulk of the data.  Every selection here runs on the
page metadata only (the Parquet reader never materialises ``html`` for it).
Bodies are narrowed by the kind of URL in the scan and dealt out once to the
tasks that parse them; a selection is joined to the parsed facts, never to
bodies.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricetrail.functions.columns import is_product_url
from pricetrail.profile import DEFAULT_PROFILE, SiteProfile
from pricetrail.session import kept

PAGES = "fetched_pages"
WATCHLISTS = "watchlists"
CATEGORY_SEEDS = "category_seeds"
SET_REQUESTS = "set_requests"

PAGES_DDL = (
    "snapshot_id string, page_id bigint, url string, http_status int, "
    "html string, fetched_at timestamp_ntz"
)


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one table ``{root}/{name}.parquet``."""
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def page_meta(pages: DataFrame) -> DataFrame:
    """Every fetch without its body (the scan then never reads ``html``)."""
    return pages.select("snapshot_id", "page_id", "url", "http_status", "fetched_at")


def latest_pages(pages: DataFrame) -> DataFrame:
    """The page of each (snapshot_id, url): its latest fetch, ties to the larger page_id.

    A hash aggregate with map-side partial aggregation, so a URL fetched
    thousands of times in a run collapses before the shuffle instead of
    landing in one window partition.  Identical copies of a row collapse too.
    Whether a status-200 page also has a body is settled when bodies are
    read (see ``bodies_for``), so this step never touches ``html``.
    """
    m = F.max(F.struct("fetched_at", "page_id", "http_status")).alias("m")
    return (
        page_meta(pages)
        .groupBy("snapshot_id", "url")
        .agg(m)
        .select(
            "snapshot_id",
            "url",
            F.col("m.page_id").alias("page_id"),
            F.col("m.http_status").alias("http_status"),
            F.col("m.fetched_at").alias("fetched_at"),
        )
    )


def with_body_flag(latest: DataFrame, pages: DataFrame) -> DataFrame:
    """Add ``usable``: status 200 and a body present (reads the body column)."""
    bodiless = (
        pages.filter((F.col("http_status") == 200) & F.col("html").isNull())
        .select("page_id", F.lit(True).alias("_no_body"))
        .distinct()
    )
    return (
        latest.join(bodiless, "page_id", "left")
        .withColumn(
            "usable",
            F.coalesce(F.col("http_status") == 200, F.lit(False)) & F.col("_no_body").isNull(),
        )
        .drop("_no_body")
    )


def usable_bodies(pages: DataFrame) -> DataFrame:
    """(page_id, html) of fetches with status 200 and a body; filters reach the scan."""
    return pages.filter((F.col("http_status") == 200) & F.col("html").isNotNull()).select(
        "page_id", "html"
    )


def product_bodies(pages: DataFrame, profile: SiteProfile = DEFAULT_PROFILE) -> DataFrame:
    """Usable bodies of offer-list URLs."""
    return usable_bodies(pages.filter(is_product_url(F.col("url"), profile)))


def overview_bodies(pages: DataFrame, profile: SiteProfile = DEFAULT_PROFILE) -> DataFrame:
    """Usable bodies of all other URLs: category and set pages, and the few promo pages."""
    return usable_bodies(pages.filter(~is_product_url(F.col("url"), profile)))


def broadcast_row_limit(spark: SparkSession, bytes_per_row: int = 64) -> int:
    """How many small key rows fit under the session's broadcast threshold."""
    raw = str(spark.conf.get("spark.sql.autoBroadcastJoinThreshold", "10485760"))
    m = re.match(r"^\s*(-?[0-9]+)\s*([a-zA-Z]*)", raw)
    if not m:
        return 0
    value = int(m.group(1))
    unit = m.group(2).lower()
    scale = {"": 1, "b": 1, "k": 1 << 10, "kb": 1 << 10, "m": 1 << 20, "mb": 1 << 20, "g": 1 << 30, "gb": 1 << 30}
    if value < 0:
        return 0
    return value * scale.get(unit, 1) // bytes_per_row


def runs(pages: DataFrame) -> DataFrame:
    """One row per run stamp present in the page table.

    Reads only the ``snapshot_id`` column, with map-side partial
    aggregation, and is kept because every run-by-request grid of a job
    reads it.
    """
    return kept(pages.select("snapshot_id").distinct())


def per_run(runs_df: DataFrame, dim: DataFrame) -> DataFrame:
    """Every run paired with every row of a request dimension.

    Used only where a result is defined over the whole run-by-request grid
    (completeness, page resolution and missing-fetch reports), so the output
    is exactly the grid and no pair is produced that the result does not
    hold.  The run list grows with collection time (one row per hourly run),
    not with the page volume; it is counted and broadcast when it fits the
    session's broadcast threshold, so the request side is never shuffled.
    Beyond that the planner's partitioned product applies.
    """
    spark = dim.sparkSession
    if runs_df.count() <= broadcast_row_limit(spark):
        runs_df = F.broadcast(runs_df)
    return dim.crossJoin(runs_df)

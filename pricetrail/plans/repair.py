"""Bringing stored build snapshots up to date with pages that arrived late.

The archive remembers which late pages it has taken in.  A repair builds only
the runs that have others, replaces them in one commit and reports what
changed; without new late pages it does nothing.
"""

from __future__ import annotations

import uuid
from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pricetrail.functions.columns import run_start
from pricetrail.plans.baskets import DATASET, build_basket_snapshot
from pricetrail.session import releasing, work_path
from pricetrail.sources.landed import PAGES, WATCHLISTS, read_table
from pricetrail.sources.run_store import RunStore

HOUR = timedelta(hours=1)
REPORT_DDL = (
    "snapshot_id string, basket_name string, n_added bigint, n_removed bigint, n_repriced bigint, "
    "old_status string, new_status string"
)


def is_late(cutoff: timedelta = HOUR) -> Column:
    """Whether a page arrived at least ``cutoff`` after the start of its run; never for a malformed run stamp."""
    return F.coalesce(F.col("fetched_at") >= run_start(F.col("snapshot_id")) + F.lit(cutoff), F.lit(False))


def store_builds(watchlists: DataFrame, pages: DataFrame, late: DataFrame, store: RunStore) -> None:
    """Store the build snapshots of the runs of ``pages``, with the late pages (snapshot_id, page_id) they include."""
    with releasing():
        store.commit(pages, {DATASET: build_basket_snapshot(watchlists, pages).snapshot, "late_pages": late})


def _found(rows: DataFrame, prefix: str) -> DataFrame:
    return rows.select("snapshot_id", "basket_name", "name", F.col("price").alias(f"{prefix}_price"), F.lit(1).alias(prefix))


def snapshot_changes(old: DataFrame, new: DataFrame, watchlists: DataFrame) -> DataFrame:
    """Per run and build, how many names came, went or changed their price, and the build's status before and after.

    Builds without such a change are left out.
    """
    both = _found(old, "old").join(_found(new, "new"), ["snapshot_id", "basket_name", "name"], "full")
    count = lambda condition: F.count(F.when(condition, 1))
    status = lambda n: F.when(F.col(n) == F.col("n_requested"), "ok").otherwise("missing_products")
    changed = F.col("old_price") != F.col("new_price")
    return (
        both.groupBy("snapshot_id", "basket_name")
        .agg(
            count(F.col("old").isNull()).alias("n_added"),
            count(F.col("new").isNull()).alias("n_removed"),
            count(changed).alias("n_repriced"),
            F.count("old").alias("n_old"),
            F.count("new").alias("n_new"),
        )
        .filter("n_added + n_removed + n_repriced > 0")
        .join(watchlists.select("basket_name", F.size("urls").alias("n_requested")), "basket_name")
        .select(
            "snapshot_id", "basket_name", "n_added", "n_removed", "n_repriced",
            status("n_old").alias("old_status"), status("n_new").alias("new_status"),
        )
    )


def repair_late_pages(watchlists: DataFrame, pages: DataFrame, store: RunStore, cutoff: timedelta = HOUR) -> DataFrame:
    """Take the late pages that the archive lacks into its build snapshots and report the changes."""
    late = pages.filter(is_late(cutoff)).select("snapshot_id", "page_id").distinct()
    old = store.read(DATASET)
    # One row per hourly run, so the list is small enough for every task.
    runs = late.join(store.read("late_pages"), ["snapshot_id", "page_id"], "left_anti").select("snapshot_id").distinct()
    touched = [r["snapshot_id"] for r in runs.collect()]
    if not touched:
        return pages.sparkSession.createDataFrame([], REPORT_DDL)
    again = F.col("snapshot_id").isin(touched)
    store_builds(watchlists, pages.filter(again), late.filter(again), store)
    # The old rows are still there: replaced files are kept, and ``old`` reads those it found.
    return snapshot_changes(old.filter(again), store.read(DATASET).filter(again), watchlists)


def late_page_repair_job(spark: SparkSession, root: str, cutoff: timedelta = HOUR) -> DataFrame:
    """Store the builds as they were without late pages, then repair them."""
    watchlists, pages = read_table(spark, root, WATCHLISTS), read_table(spark, root, PAGES)
    store = RunStore(spark, work_path(spark, "archive", uuid.uuid4().hex))
    none = spark.createDataFrame([], "snapshot_id string, page_id bigint")
    store_builds(watchlists, pages.filter(~is_late(cutoff)), none, store)
    return repair_late_pages(watchlists, pages, store, cutoff)

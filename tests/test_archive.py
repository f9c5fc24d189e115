"""Archive round trips, compaction, global ordering and streaming against batch."""

from __future__ import annotations

import os
import random

from pyspark.sql import functions as F
from pricetrail.plans.baskets import build_basket_snapshot
from pricetrail.plans.health import fetch_health, page_kinds
from pricetrail.plans.reports import number_in_order, sort_by_price
from pricetrail.sources.landed import read_table
from pricetrail.streaming.pages_stream import streaming_basket_snapshot, streaming_fetch_health


def small(data_dir):
    return os.path.join(data_dir, "sf0.001")


def page_rows(df):
    return sorted(
        df.select(
            "snapshot_id", "page_id", "url", "http_status", F.xxhash64("html").alias("h"), "fetched_at"
        ).collect()
    )


def test_compaction_shuffles_the_bodies_once(spark):
    from pages import PAGES_DDL, page_row

    rows = [page_row("2026_03_02_00_00_00", i, f"u{i}", "<html></html>") for i in range(5)]
    pages = spark.createDataFrame(rows + rows[:2], PAGES_DDL)
    k = spark.createDataFrame([("2026_03_02_00_00_00", 2)], "snapshot_id string, k int")
    plan_df = (
        pages.join(F.broadcast(k), "snapshot_id")
        .withColumn("_bucket", F.pmod(F.xxhash64("page_id"), F.col("k")))
        .repartition(2, "snapshot_id", "_bucket")
        .dropDuplicates(["snapshot_id", "_bucket", "page_id"])
    )
    # The run sizes are broadcast; the only shuffle is the (run, bucket) one.
    plan = plan_df._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning") == 1
    assert plan_df.count() == 5


def test_number_in_order_numbers_the_global_order(spark):
    rng = random.Random(11)
    rows = [(rng.randint(0, 20), f"k{rng.randint(0, 5)}", i) for i in range(500)]
    df = spark.createDataFrame(rows, "a int, b string, id int").repartition(7)
    out = number_in_order(df, ["a", "b", "id"]).collect()
    expected = sorted(rows)
    assert [r.row_order for r in out] == list(range(1, len(rows) + 1))
    assert [(r.a, r.b, r.id) for r in out] == expected


def test_sort_by_price_ranks_dearest_first_ties_by_name(spark):
    from decimal import Decimal

    rows = [
        ("s1", "c", "b", Decimal("5.00")),
        ("s1", "c", "a", Decimal("5.00")),
        ("s1", "c", "z", Decimal("9.00")),
        ("s1", "d", "x", Decimal("1.00")),
        ("s0", "c", "y", Decimal("2.00")),
    ]
    df = spark.createDataFrame(rows, "snapshot_id string, category_name string, name string, price decimal(12,2)")
    out = [(r.snapshot_id, r.category_name, r.price_rank, r.name) for r in sort_by_price(df).collect()]
    assert out == [
        ("s0", "c", 1, "y"),
        ("s1", "c", 1, "z"),
        ("s1", "c", 2, "a"),
        ("s1", "c", 3, "b"),
        ("s1", "d", 1, "x"),
    ]


def test_streaming_fetch_health_matches_batch(spark, data_dir, scratch_dir):
    root = small(data_dir)
    seeds = read_table(spark, root, "category_seeds")
    pages = read_table(spark, root, "fetched_pages")
    streamed = streaming_fetch_health(
        spark, os.path.join(root, "fetched_pages.parquet"), seeds, os.path.join(scratch_dir, "health")
    )
    assert sorted(streamed.collect()) == sorted(fetch_health(page_kinds(pages, seeds)).collect())


def test_streaming_basket_snapshot_matches_batch(spark, data_dir, scratch_dir):
    root = small(data_dir)
    watchlists = read_table(spark, root, "watchlists")
    pages = read_table(spark, root, "fetched_pages")
    streamed = streaming_basket_snapshot(
        spark, os.path.join(root, "fetched_pages.parquet"), watchlists, os.path.join(scratch_dir, "baskets")
    )
    batch = build_basket_snapshot(watchlists, pages).snapshot
    cols = [c for c in batch.columns if c != "offers"]
    assert sorted(streamed.select(*cols).collect()) == sorted(batch.select(*cols).collect())

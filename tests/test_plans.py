"""Page bodies are moved once, to deal them out to the tasks that parse them, at every size of the tables."""

from __future__ import annotations

import os
import re

import pytest

from pricetrail.operators.extract import wanted_bodies
from pricetrail.plans.baskets import build_basket_snapshot
from pricetrail.plans.categories import build_category_snapshot
from pricetrail.plans.prices import listed_products
from pricetrail.plans.sets import build_set_comparison
from pricetrail.sources.landed import read_table

JOBS = {
    "watchlists": lambda requests, pages: build_basket_snapshot(requests, pages).snapshot,
    "category_seeds": lambda requests, pages: build_category_snapshot(requests, pages).snapshot,
    "set_requests": lambda requests, pages: build_set_comparison(requests, pages).comparison,
    "fetched_pages": lambda _, pages: listed_products(pages),
}


@pytest.mark.parametrize("requests", JOBS)
def test_no_exchange_carries_bodies(spark, data_dir, requests, capsys):
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        root = os.path.join(data_dir, "sf0.001")
        JOBS[requests](read_table(spark, root, requests), read_table(spark, root, "fetched_pages")).explain("formatted")
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    plan = capsys.readouterr().out
    inputs = re.findall(r"^\(\d+\) (\w+).*\nInput \[\d+\]: (.*)\nArguments: (.*)", plan, re.M)
    parsed = [columns for node, columns, _ in inputs if node == "MapInArrow" and "html#" in columns]
    moved = [row for row in inputs if row[0] in ("Exchange", "BroadcastExchange", "Sort")]
    dealt = [how for _, columns, how in moved if "html#" in columns]
    # No exchange carries bodies but the one before each parse, which makes partitions of even size.
    assert parsed and len(dealt) == len(parsed) < len(moved)
    assert all(re.match(r"hashpartitioning\(page_id#\d+L, \d+\), REBALANCE_PARTITIONS_BY_COL", how) for how in dealt)


def test_only_wanted_bodies_reach_the_parser(spark):
    bodies = spark.range(-5000, 5000).selectExpr("id as page_id", "'<p>' as html")
    wanted = spark.range(-50, 50).selectExpr("id * 7 as page_id", "'x' as more")
    passed = {r.page_id for r in wanted_bodies(bodies, wanted.union(wanted)).collect()}
    assert {7 * i for i in range(-50, 50)} <= passed
    # Bits are set for 100 of 16 million places, so hardly any other page passes.
    assert len(passed) <= 102
    assert wanted_bodies(bodies, wanted.limit(0)).count() == 0


def test_rejections_read_no_offers(spark, capsys):
    # A watchlist and two pages made up for the test.
    watchlists = spark.createDataFrame([("build", ["https://shop.example/1", "https://shop.example/2"])], "basket_name string, urls array<string>")
    pages = spark.sql(
        "select '2026_03_02_00_00_00' as snapshot_id, id as page_id, concat('https://shop.example/', id, ';0280-0.htm') as url, "
        "200 as http_status, '<p>no offers</p>' as html, timestamp_ntz'2026-03-02 00:00:00' as fetched_at from range(1, 3)"
    )
    found = build_basket_snapshot(watchlists, pages).rejects
    found.explain("formatted")
    read = re.findall(r"^\(\d+\) InMemoryTableScan.*\nOutput \[\d+\]: (.*)", capsys.readouterr().out, re.M)
    # What is wrong with a page is kept beside its offers, so they aren't gone through again.
    assert any("reason#" in columns for columns in read)
    assert not any("offers#" in columns for columns in read)
    assert [(r.page_id, r.stage, r.reason) for r in found.orderBy("page_id").collect()] == [(1, "parse", "no offers"), (2, "parse", "no offers")]

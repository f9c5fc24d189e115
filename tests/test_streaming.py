"""Streams over pages that land file by file, with a restart between files, against the batch jobs."""

from __future__ import annotations

import os

import pytest
from pages import PAGES_DDL, offer_div, page_row, product_page
from pricetrail.plans.baskets import build_basket_snapshot
from pricetrail.plans.health import fetch_health, page_kinds
from pricetrail.plans.prices import listed_products, product_price_history
from pricetrail.streaming import pages_stream

RUNS = ["2026_03_02_00_00_00", "2026_03_03_00_00_00", "2026_03_04_00_00_00"]
HOUR = 3600


def url(pid):
    return f"https://porownaj.example/{pid}"


def fetch(run, page_id, pid, price, hours):
    """A made-up fetch; without a price, a maintenance page."""
    body = "<html><body>przerwa</body></html>"
    if price:
        body = product_page(offer_div(pid, f"P{pid}", price, "sklep.example"))
    return page_row(RUNS[run], page_id, f"{url(pid)};0280-0.htm", body, seconds=int(hours * HOUR))


# The second file repeats a fetch; the third brings pages 44 hours behind the
# newest one; the last withdraws a price and empties a run.
FILES = [
    [fetch(0, 1, 11, "100.00", 0), fetch(0, 2, 12, "50.00", 0)],
    [fetch(0, 1, 11, "100.00", 0), fetch(1, 3, 11, "80.00", 24), fetch(2, 4, 12, "40.00", 48)],
    [fetch(0, 5, 12, "60.00", 4), fetch(1, 6, 12, "30.00", 25)],
    [fetch(1, 7, 11, None, 26), fetch(2, 8, 12, None, 49)],
]


@pytest.fixture()
def landed(spark, scratch_dir):
    """A function that lands one file after the other and runs a stream after each."""

    def run(stream):
        source = os.path.join(scratch_dir, "pages")
        for rows in FILES:
            spark.createDataFrame(rows, PAGES_DDL).coalesce(1).write.mode("append").parquet(source)
            result = stream(source, os.path.join(scratch_dir, "state"))
        return spark.read.parquet(source), result

    return run


def same(streamed, batch):
    assert streamed.columns == batch.columns
    assert sorted(map(repr, streamed.collect())) == sorted(map(repr, batch.collect()))


def test_basket_snapshot(spark, landed):
    builds = spark.createDataFrame([("b", [url(11), url(12)])], "basket_name string, urls array<string>")
    pages, result = landed(lambda source, base: pages_stream.streaming_basket_snapshot(spark, source, builds, base))
    same(result, build_basket_snapshot(builds, pages).snapshot)
    assert {r.snapshot_id for r in result.collect()} == set(RUNS[:2])


def test_fetch_health(spark, landed):
    seeds = spark.createDataFrame([], "category_name string, url string")
    pages, result = landed(lambda source, base: pages_stream.streaming_fetch_health(spark, source, seeds, base))
    same(result, fetch_health(page_kinds(pages, seeds)))


def test_price_drop_alerts(spark, landed):
    pages, result = landed(lambda source, base: pages_stream.streaming_price_drop_alerts(spark, source, base))
    same(result, pages_stream.price_drop_alerts(product_price_history(listed_products(pages))))
    assert [(r.part_id, r.snapshot_id) for r in result.collect()] == [("12", RUNS[1])]

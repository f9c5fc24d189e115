"""Stored runs: replacement, stops half way, and the collection of whole runs.  All pages are made up."""

from __future__ import annotations

import os
from pricetrail.plans.pages import first_offer_job, page_quarantine_job

from pages import PAGES_DDL, category_page, offer_div, page_row, product_page, set_cell, set_page, set_row, tile

S1, S2 = "2026_03_02_00_00_00", "2026_03_03_00_00_00"
U = "https://porownaj.example/"
ROWS = "snapshot_id string, n int"


def rows_of(df):
    return sorted(map(tuple, df.collect()))


def requests(spark):
    return (
        spark.createDataFrame([("k", [U + "1", U + "2", "no url"]), ("empty", [])], "basket_name string, urls array<string>"),
        spark.createDataFrame([("cards", U + "cards")], "category_name string, url string"),
        spark.createDataFrame([(U + "zestaw/1",), (U + "zestaw/1",), ("no url",)], "url string"),
    )


def landed(spark):
    page = lambda n, price: product_page(offer_div(n, f"P{n}", price, "s.example"))
    prices = [set_cell("basket_0", "1", "s.example", "10", "50")]
    return spark.createDataFrame(
        [
            page_row(S1, 1, U + "1;0280-0.htm", page("1", "5")),
            page_row(S1, 2, U + "2;0280-0.htm", page("2", "5 or 6")),
            page_row(S1, 3, U + "cards", category_page([tile("A", "1", "7,50"), tile("B", "2", "9")])),
            page_row(S1, 4, U + "zestaw/1", set_page([set_row("A", "1", prices)])),
            page_row(S2, 5, U + "1;0280-0.htm", page("1", "6")),
        ],
        PAGES_DDL,
    )


def test_quarantine_stores_good_rows_and_rejected_pages(spark, scratch_dir):
    landed(spark).write.parquet(f"{scratch_dir}/fetched_pages.parquet")
    found = page_quarantine_job(spark, scratch_dir, f"{scratch_dir}/out").collect()
    assert [(r.source, r.page_id) for r in found] == [("product", 2)]
    assert [r.page_id for r in spark.read.parquet(f"{scratch_dir}/out/rejects").collect()] == [2]
    rows = spark.read.parquet(f"{scratch_dir}/out/rows").collect()
    assert sorted((r.source, r.page_id, r.name) for r in rows) == [
        ("category", 3, "A"), ("category", 3, "B"), ("product", 1, "P1"), ("product", 5, "P1"), ("set", 4, "A"),
    ]


def test_pages_without_a_complete_first_offer_are_stored_as_rejects(spark, scratch_dir):
    bad = product_page(offer_div("3", "P3", "5", "s.example", drop=("data-brand",)))
    pages = landed(spark).union(spark.createDataFrame([page_row(S1, 6, U + "3;0280-0.htm", bad)], PAGES_DDL))
    pages.write.parquet(f"{scratch_dir}/fetched_pages.parquet")
    found = first_offer_job(spark, scratch_dir, f"{scratch_dir}/bad")
    assert sorted(r.page_id for r in found.collect()) == [1, 2, 5]
    assert [(r.page_id, r.snapshot_id, r.stage) for r in spark.read.parquet(f"{scratch_dir}/bad").collect()] == [(6, S1, "parse")]

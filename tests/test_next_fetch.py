"""The next run's pages on small hand-built tables."""

from __future__ import annotations

import datetime as dt

from pricetrail.plans.next_fetch import next_fetch_plan

from pages import PAGES_DDL, T0, category_page, page_row

HOST = "https://porownaj.example"
OFFERS = ";0280-0.htm"


def plan(spark, lists, seeds, sets, rows):
    found = next_fetch_plan(
        spark.createDataFrame(lists, "basket_name string, urls array<string>"),
        spark.createDataFrame(seeds, "category_name string, url string"),
        spark.createDataFrame(sets, "url string"),
        spark.createDataFrame(rows, PAGES_DDL),
    )
    rows = [tuple(r) for r in found.collect()]
    assert len({r[0] for r in rows}) == len(rows)
    return {r[0]: r[1:] for r in rows}


def test_every_needed_page_is_listed_once_with_its_record(spark):
    seed, one, two = f"{HOST}/kategoria-1", f"{HOST}/1", f"{HOST}/2"
    at = lambda seconds: T0 + dt.timedelta(seconds=seconds)
    rows = [
        page_row("r1", 1, one + OFFERS, "<html></html>", seconds=1),
        page_row("r2", 2, one + OFFERS, None, status=503, seconds=2),
        page_row("r2", 2, one + OFFERS, None, status=503, seconds=2),
        page_row("r3", 3, one + OFFERS, None, status=200, seconds=3),
        page_row("r1", 4, two + OFFERS, None, status=429, seconds=1),
        page_row("r1", 5, seed, category_page([], page_count="9"), seconds=1),
        page_row("r2", 6, seed, category_page([], page_count="2"), seconds=2),
        page_row("r3", 7, seed, None, status=500, seconds=3),
        page_row("r1", 8, f"{HOST}/unasked", "<html></html>", seconds=1),
    ]
    lists = [("A", [one, one, None, "not a url"]), ("B", [one, two]), ("B", [one, two]), ("C", [])]
    found = plan(spark, lists, [("K", seed), ("L", seed), ("M", "nothing")], [(f"{HOST}/zestaw/1",), (seed,), (seed,), (None,)], rows)
    assert found == {
        one + OFFERS: (["basket"], 2, 200, at(1), 2),
        two + OFFERS: (["basket"], 1, 429, None, 1),
        seed: (["category", "set"], 3, 500, at(2), 1),
        seed + ";0020-30-0-0-1.htm": (["category"], 2, None, None, 0),
        f"{HOST}/zestaw/1": (["set"], 1, None, None, 0),
    }


def test_empty_tables_need_nothing(spark):
    assert plan(spark, [], [], [], []) == {}

"""Category snapshots on small hand-built runs."""

from __future__ import annotations

from decimal import Decimal

from pricetrail.plans.categories import build_category_snapshot
from pricetrail.plans.reports import category_page_coverage, sort_by_price

from pages import PAGES_DDL, category_page, page_row, tile

S1 = "2026_03_02_00_00_00"
SEED = "https://porownaj.example/kategoria-1"


def run(spark, seeds, rows):
    s = spark.createDataFrame(seeds, "category_name string, url string")
    return build_category_snapshot(s, spark.createDataFrame(rows, PAGES_DDL))


def test_pages_are_planned_read_and_deduplicated(spark):
    rows = [
        page_row(S1, 1, SEED, category_page([tile("A", "1", "10,00"), tile("B", "2", "1 299,99")], page_count="2", title="Karty - P"), seconds=5),
        page_row(S1, 2, SEED + ";0020-30-0-0-1.htm", category_page([tile("A", "1", "12,00"), tile("C", "3", "5 zł")], page_count="2"), seconds=9),
    ]
    r = run(spark, [("Karty", SEED), ("Alias", SEED)], rows)
    plan = sorted((x.category_name, x.page_no, x.url) for x in r.plan.collect())
    assert plan == [
        ("Alias", 0, SEED), ("Alias", 1, SEED + ";0020-30-0-0-1.htm"),
        ("Karty", 0, SEED), ("Karty", 1, SEED + ";0020-30-0-0-1.htm"),
    ]
    # Page 1 has a price with a currency suffix, so the whole page is rejected.
    got = sorted((x.category_name, x.name, x.price, x.basket_name, x.status) for x in r.snapshot.collect())
    assert got == [
        ("Alias", "A", Decimal("10.00"), "Karty", "ok"),
        ("Alias", "B", Decimal("1299.99"), "Karty", "ok"),
        ("Karty", "A", Decimal("10.00"), "Karty", "ok"),
        ("Karty", "B", Decimal("1299.99"), "Karty", "ok"),
    ]
    assert {x.stage for x in r.rejects.collect()} == {"price"}
    ranks = [(x.category_name, x.price_rank, x.name) for x in sort_by_price(r.snapshot).collect()]
    assert ranks == [("Alias", 1, "B"), ("Alias", 2, "A"), ("Karty", 1, "B"), ("Karty", 2, "A")]
    cov = {x.category_name: (x.n_planned, x.n_usable, x.n_parsed, x.n_products) for x in category_page_coverage(r).collect()}
    assert cov == {"Karty": (2, 2, 1, 2), "Alias": (2, 2, 1, 2)}


def test_later_page_wins_per_name(spark):
    rows = [
        page_row(S1, 1, SEED, category_page([tile("A", "1", "10")], page_count="2")),
        page_row(S1, 2, SEED + ";0020-30-0-0-1.htm", category_page([tile("A", "9", "12")], page_count="2")),
    ]
    out = run(spark, [("K", SEED)], rows).snapshot.collect()
    assert [(x.name, x.part_id, x.price) for x in out] == [("A", "9", Decimal("12.00"))]


def test_tiles_before_marker_and_without_review_are_skipped(spark):
    body = category_page([tile("A", "1", "10"), tile("NoReview", "10", "3", review=False)], before=tile("Before", "5", "1"))
    out = run(spark, [("K", SEED)], [page_row(S1, 1, SEED, body)]).snapshot.collect()
    assert [x.name for x in out] == ["A"]


def test_bad_page_counts_and_markers(spark):
    for count in ("0", "x", None):
        r = run(spark, [("K", SEED)], [page_row(S1, 1, SEED, category_page([tile("A", "1", "10")], page_count=count))])
        assert r.snapshot.count() == 0 and r.plan.count() == 0
        assert [x.stage for x in r.rejects.collect()] == ["parse"]
    r = run(spark, [("K", SEED)], [page_row(S1, 1, SEED, category_page([tile("A", "1", "10")], marker=False))])
    assert r.snapshot.count() == 0
    assert [x.reason for x in r.rejects.collect()] == ["no marker"]


def test_cut_off_tile_rejects_the_page(spark):
    cut = category_page([tile("A", "1", "10")]).replace("<span>10</span>", "")
    r = run(spark, [("K", SEED)], [page_row(S1, 1, SEED, cut)])
    assert r.snapshot.count() == 0
    assert [x.reason for x in r.rejects.collect()] == ["cut-off tile"]


def test_review_title_with_several_separators(spark):
    body = category_page([tile("X o Y", "1", "10")])
    out = run(spark, [("K", SEED)], [page_row(S1, 1, SEED, body)]).snapshot.collect()
    assert [x.name for x in out] == ["Y"]


def test_a_seed_may_be_a_later_page_of_another_category(spark):
    second = SEED + ";0020-30-0-0-1.htm"
    rows = [
        page_row(S1, 1, SEED, category_page([tile("A", "1", "10")], page_count="2")),
        page_row(S1, 2, second, category_page([tile("B", "2", "12"), tile("C", "3", "13")], page_count="1")),
    ]
    r = run(spark, [("K", SEED), ("Other", second)], rows)
    assert sorted((x.category_name, x.name) for x in r.snapshot.collect()) == [
        ("K", "A"), ("K", "B"), ("K", "C"), ("Other", "B"), ("Other", "C"),
    ]
    assert r.rejects.count() == 0

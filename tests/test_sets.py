"""Set comparisons on small hand-built pages."""

from __future__ import annotations

from decimal import Decimal

from pricetrail.plans.reports import set_basket_totals, set_cheapest_basket, union_snapshots, per_set_wide_tables
from pricetrail.plans.sets import build_set_comparison

from pages import PAGES_DDL, page_row, set_cell, set_page, set_row

S1 = "2026_03_02_00_00_00"
SET = "https://porownaj.example/zestaw/1"


def run(spark, urls, rows):
    req = spark.createDataFrame([(u,) for u in urls], "url string")
    return build_set_comparison(req, spark.createDataFrame(rows, PAGES_DDL))


def test_matrix_extremes_and_status(spark):
    body = set_page(
        [
            set_row("Part A", 1, [
                set_cell("basket_0", 1, "a.example", "1", ",00"),
                set_cell("basket_1", 1, "b.example", "1", ",00"),
                set_cell("basket_2", 1, "c.example", "5", ",00"),
                set_cell("basket_3", 1, "d.example", "5", ",00"),
            ]),
            set_row("Part B", 2, [
                set_cell("basket_0", 2, "e.example", "1 200", ",50"),
                set_cell("basket_1", 2, None, None, None),
            ]),
        ],
        title="Koszyk X - Porownaj",
    )
    r = run(spark, [SET, SET, "zestaw/no-scheme"], [page_row(S1, 1, SET, body)])
    rows = sorted((x.basket_name, x.name, x.price, x.cheapest_shop, x.most_expensive_shop, x.title, x.status) for x in r.comparison.collect())
    assert rows[0] == ("basket_0", "Part A", Decimal("1.00"), "b.example", "d.example", "Koszyk X", "ok")
    assert ("basket_0", "Part B", Decimal("1200.50"), "e.example", "e.example", "Koszyk X", "ok") in rows
    assert len(rows) == 5
    assert [x.stage for x in r.rejects.collect()] == ["request"]
    assert sorted(x.basket_name for x in r.baskets.collect()) == ["basket_0", "basket_1", "basket_2", "basket_3"]
    totals = {x.basket_name: (x.n_priced, x.total) for x in set_basket_totals(r.matrix, r.baskets, r.status).collect()}
    assert totals["basket_0"] == (2, Decimal("1201.50")) and totals["basket_1"] == (1, Decimal("1.00"))
    best = set_cheapest_basket(set_basket_totals(r.matrix, r.baskets, r.status), r.matrix).collect()
    assert [(x.best_basket, x.total) for x in best] == [("basket_0", Decimal("1201.50"))]


def test_declared_product_without_price_is_missing(spark):
    body = set_page([
        set_row("Part A", 1, [set_cell("basket_0", 1, "a", "1", ",00")]),
        set_row("Part B", 2, [set_cell("basket_0", 2, None, None, None)]),
    ])
    r = run(spark, [SET], [page_row(S1, 1, SET, body)])
    st = r.status.collect()[0]
    assert (st.n_declared, st.n_missing, st.status) == (2, 1, "missing_products")


def test_name_declared_twice_keeps_last_id(spark):
    body = set_page([
        set_row("Part A", 1, [set_cell("basket_0", 1, "a", "1", ",00")]),
        set_row("Part A", 2, [set_cell("basket_0", 2, "b", "2", ",00")]),
    ])
    r = run(spark, [SET], [page_row(S1, 1, SET, body)])
    assert [(x.name, x.part_id) for x in r.catalog.collect()] == [("Part A", 2)]
    assert [(x.part_id, x.price) for x in r.comparison.collect()] == [("2", Decimal("2.00"))]


def test_page_errors(spark):
    no_class = set_page([set_row("P", 1, [set_cell("b", 1, "a", "1", ",00", cls=False)])])
    bad_id = set_page([set_row("P", "x1", [set_cell("basket_0", 1, "a", "1", ",00")])])
    no_penny = set_page([set_row("P", 1, [set_cell("basket_0", 1, "a", "1", ",00").replace('<span class="penny">,00</span>', "")])])
    for body in (no_class, bad_id, no_penny):
        r = run(spark, [SET], [page_row(S1, 1, SET, body)])
        assert r.comparison.count() == 0
        assert [x.stage for x in r.rejects.collect()] == ["parse"]


def test_union_of_wide_tables_fills_missing_columns(spark):
    a = spark.createDataFrame([(1, 2.0)], "k int, basket_0 double")
    b = spark.createDataFrame([(2, 3.0)], "k int, basket_1 double")
    rows = sorted(union_snapshots([a, b]).collect())
    assert [tuple(r) for r in rows] == [(1, 2.0, None), (2, None, 3.0)]


def test_sets_with_the_same_baskets_share_a_wide_table(spark):
    ddl = "snapshot_id string, set_url string, name string, brand string, category string, part_id string, basket_name string, price decimal(12,2)"
    lists = [("a", "b"), ("a", "b"), ("b",), ("c",)]
    rows = [("r", f"set {i}", "n", None, "k", "1", b, i) for i in range(40) for b in lists[i % 4]]
    comparison = spark.createDataFrame([(*r[:-1], Decimal(r[-1])) for r in rows], ddl)
    expected = sorted((f"set {i}", *(i if b in lists[i % 4] else -1 for b in "abc")) for i in range(40))
    for most, n_tables in ((16, 3), (2, 2), (1, 1)):
        tables = per_set_wide_tables(comparison, most)
        assert len(tables) == n_tables
        stacked = union_snapshots(tables).fillna(-1)
        assert sorted((r.set_url, r.a, r.b, r.c) for r in stacked.collect()) == expected

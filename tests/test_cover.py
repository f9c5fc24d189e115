"""Fewest shops per build: the exact solver against brute force, and the job
on small hand-built runs."""

from __future__ import annotations

import itertools
import random
from decimal import Decimal

from pricetrail.operators.cover import min_set_cover
from pricetrail.plans.coverage import shop_coverage

from pages import PAGES_DDL, offer_div, page_row, product_page

S1, S2 = "2026_03_02_00_00_00", "2026_03_03_00_00_00"
U = "https://porownaj.example/"


def brute_force_size(sets: dict[str, int], universe: int) -> int:
    names = sorted(sets)
    for k in range(0, len(names) + 1):
        for combo in itertools.combinations(names, k):
            union = 0
            for n in combo:
                union |= sets[n]
            if union & universe == universe:
                return k
    raise AssertionError("no cover")


def test_solver_matches_brute_force_on_random_instances():
    rng = random.Random(7)
    for _ in range(300):
        n_items = rng.randint(1, 9)
        n_sets = rng.randint(1, 9)
        universe = (1 << n_items) - 1
        sets = {f"s{i}": rng.randint(0, universe) for i in range(n_sets)}
        # Make every element coverable.
        for b in range(n_items):
            if not any((m >> b) & 1 for m in sets.values()):
                sets[rng.choice(sorted(sets))] |= 1 << b
        cover = min_set_cover(sets, universe)
        union = 0
        for n in cover:
            union |= sets[n]
        assert union & universe == universe
        assert len(cover) == brute_force_size(sets, universe)
        assert cover == sorted(cover)


def test_solver_beats_greedy_on_its_classic_trap():
    # Greedy takes the wide set first and then needs three; two suffice.
    sets = {"wide": 0b011110, "left": 0b000111, "right": 0b111000}
    assert min_set_cover(sets, 0b111111) == ["left", "right"]


def test_solver_edge_cases():
    assert min_set_cover({"a": 0b1}, 0) == []
    assert min_set_cover({"a": 0b11, "b": 0b11}, 0b11) == ["a"]
    assert min_set_cover({"a": 0b01, "b": 0b10, "c": 0}, 0b11) == ["a", "b"]


def test_job_covers_each_run_and_prices_the_cover(spark):
    # Made-up shops and prices.  Run 1: product 1 at x and y, product 2 only
    # at y, product 3 at x and z.  Cover {x, y}; product 1 priced at the
    # cheaper of x and y.  Run 2: product 3 has no page, so the build is
    # incomplete and covered by y alone.
    def page(pid, *offers):
        return product_page(*[offer_div(pid, f"P{pid}", price, shop) for shop, price in offers])

    rows = [
        page_row(S1, 1, U + "1;0280-0.htm", page("1", ("x", "10,00"), ("y", "12"))),
        page_row(S1, 2, U + "2;0280-0.htm", page("2", ("y", "5"), ("y", "4"))),
        page_row(S1, 3, U + "3;0280-0.htm", page("3", ("z", "1"), ("x", "2"))),
        page_row(S1, 3, U + "3;0280-0.htm", page("3", ("z", "1"), ("x", "2"))),
        page_row(S2, 4, U + "1;0280-0.htm", page("1", ("y", "12"))),
        page_row(S2, 5, U + "2;0280-0.htm", page("2", ("y", "5"))),
        page_row(S2, 6, U + "3;0280-0.htm", None, status=503),
    ]
    wl = spark.createDataFrame(
        [("k", [U + "1", U + "2", U + "3", U + "1", "not a url"]), ("empty", [])],
        "basket_name string, urls array<string>",
    )
    out = {r.snapshot_id: r for r in shop_coverage(wl, spark.createDataFrame(rows, PAGES_DDL)).collect()}
    assert set(out) == {S1, S2}
    r1, r2 = out[S1], out[S2]
    assert (r1.n_products, r1.n_coverable, r1.complete, r1.min_shops) == (3, 3, True, 2)
    assert list(r1.shops) == ["x", "y"]
    assert r1.total_price == Decimal("16.00")
    assert (r2.n_products, r2.n_coverable, r2.complete, r2.min_shops) == (3, 2, False, 1)
    assert list(r2.shops) == ["y"]
    assert r2.total_price == Decimal("17.00")

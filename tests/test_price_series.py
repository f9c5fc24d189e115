"""Price series, forecasts, spikes, product records and the wide set table.  All pages and prices are made up."""

from __future__ import annotations

import datetime as dt
import random
import statistics
from decimal import Decimal

import pytest

from pricetrail.plans.build_prices import build_price_series, buy_now_report, forecast_backtest
from pricetrail.plans.prices import offer_history, price_spikes
from pricetrail.plans.product_master import product_master, product_sightings
from pricetrail.plans.sets import COMPARISON_COLUMNS, build_set_comparison, comparison_table

from pages import PAGES_DDL, category_page, offer_div, page_row, product_page, set_cell, set_page, set_row, tile

U = "https://porownaj.example/"
T0 = dt.datetime(2026, 3, 2)


def product(run, page_id, n, price, status=200):
    body = product_page(offer_div(n, "Same name", price, "s.example")) if status == 200 else None
    return page_row(run, page_id, f"{U}{n};0280-0.htm", body, status)


@pytest.fixture()
def builds(spark):
    lists = spark.createDataFrame(
        [("k", [U + "1", U + "2", U + "1", "no url", None]), ("empty", []), ("never", [U + "9"])], "basket_name string, urls array<string>"
    )
    rows = [
        product("2026_03_02_00_30_00", 1, "1", "10"),
        product("2026_03_02_02_00_00", 2, "2", "5.50"),
        product("2026_03_02_02_00_00", 3, "1", "", status=503),
        product("2026_03_02_02_40_00", 4, "2", "7.50"),
        product("2026_03_02_04_00_00", 5, "1", "8"),
        product("2026_03_02_05_00_00", 6, "2", "6"),
        product("2026_03_02_05_00_00", 7, "1", "8.25"),
        product("not a time", 8, "1", "1"),
    ]
    return build_price_series(lists, spark.createDataFrame(rows, PAGES_DDL))


def test_lost_pages_carry_the_last_price_on(builds):
    rows = {(r.basket_name, r.hour.hour): tuple(r)[2:] for r in builds.series.collect()}
    assert [rows["k", h] for h in range(6)] == [
        (2, 1, 0, Decimal("10.00")),
        (2, 1, 1, Decimal("10.00")),
        (2, 2, 1, Decimal("17.50")),
        (2, 2, 2, Decimal("17.50")),
        (2, 2, 1, Decimal("15.50")),
        (2, 2, 0, Decimal("14.25")),
    ]
    assert [rows["empty", h] for h in (0, 5)] == [(0, 0, 0, None)] * 2
    assert rows["never", 5] == (1, 0, 0, None)


def test_buy_now_report_counts_only_comparable_hours(builds):
    (row,) = buy_now_report(builds).collect()
    # Hours 2 to 5 count; product 1 is 0.25 above its lowest price there, product 2 at its lowest.
    assert tuple(row) == ("k", Decimal("14.25"), Decimal("14.25"), T0 + dt.timedelta(hours=5), 0.0, U + "1", Decimal("0.25"))


def test_backtest_equals_plain_forecasts_and_ignores_the_future(spark):
    rnd = random.Random(4)
    totals = [Decimal(rnd.randint(90_000, 110_000)) / 100 for _ in range(240)]

    def scores(totals):
        rows = [("b", T0 + dt.timedelta(hours=h), 3, 3 if h else 2, 0, t) for h, t in enumerate([Decimal(1), *totals])]
        series = "basket_name string, hour timestamp_ntz, n_urls bigint, n_priced bigint, n_carried bigint, total decimal(22,2)"
        return {r.method: r for r in forecast_backtest(spark.createDataFrame(rows, series)).collect()}

    errors = {"last": [], "week": [], "line": []}
    values = list(map(float, totals))
    for o in range(167, len(values) - 24):
        past, actual = values[: o + 1], values[o + 24]
        line = statistics.linear_regression(range(len(past)), past)
        errors["last"].append(abs(past[-1] - actual))
        errors["week"].append(abs(statistics.fmean(past[-168:]) - actual))
        errors["line"].append(abs(line.intercept + line.slope * (o + 24) - actual))
    found = scores(totals)
    for method, missed in errors.items():
        row = found[method]
        assert row.n_forecasts == len(missed) == 49
        assert row.mae == pytest.approx(statistics.fmean(missed), abs=2e-6) and row.worst == pytest.approx(max(missed), abs=2e-6)
    assert [m for m, r in found.items() if r.is_best] == [min(errors, key=lambda m: statistics.fmean(errors[m]))]
    assert scores(totals[:190]) == {}
    flat = scores([Decimal(100)] * 200)
    assert {m: (r.mae, r.is_best) for m, r in flat.items()} == {"last": (0.0, True), "week": (0.0, False), "line": (0.0, False)}


def test_spikes_need_both_sides_to_disagree(spark):
    def found(*prices):
        rows = [("p", f"r{i:02d}", None if p is None else Decimal(str(p))) for i, p in enumerate(prices)]
        history = spark.createDataFrame(rows, "part_id string, snapshot_id string, price decimal(12,2)")
        return [(r.snapshot_id, r.direction, float(r.before_price), float(r.after_price)) for r in price_spikes(history).collect()]

    assert found(100, 100, 100, 90, 100, 100) == [("r03", "low", 100, 100)]
    assert found(100, 100, 100, "90.01", 100, 100) == []
    assert found(10, None, 20, 99, 30, 31) == [("r03", "high", 15, 30.5)]
    assert found(100, 100, 50, 50, 50, 50) == []
    assert found(100, 1) == [] and found(5) == []


def plain_periods(runs):
    """Periods of every shop by walking through the runs: {run: {shop: price or None}} of one product."""
    found, open_ = [], {}
    for run in sorted(runs):
        for shop in list(open_):
            price = runs[run].get(shop, "absent")
            if price is not None and price != open_[shop][2]:
                found.append((shop, *open_.pop(shop), False))
        for shop, price in runs[run].items():
            if price is not None:
                first, _, _, n = open_.get(shop, (run, run, price, 0))
                open_[shop] = (first, run, price, n + 1)
    return sorted(found + [(shop, *period, True) for shop, period in open_.items()])


def test_offer_periods_equal_a_walk_through_the_runs(spark):
    rnd = random.Random(6)
    runs = {}
    for part in ("1", "2", "3"):
        for i in range(60):
            shops = {s: rnd.choice([5, 5, 5, 6, None]) for s in "abcd" if rnd.random() < 0.85}
            if rnd.random() < 0.8 and shops:
                runs.setdefault(part, {})[f"r{i:02d}"] = shops
    rows = [(run, part, s, p and Decimal(p)) for part, own in runs.items() for run, shops in own.items() for s, p in shops.items()]
    offers = spark.createDataFrame(rows, "snapshot_id string, part_id string, shop_name string, price decimal(12,2)")
    found = offer_history(offers).collect()
    for part, own in runs.items():
        mine = sorted(
            (r.shop_name, r.first_snapshot_id, r.last_snapshot_id, int(r.price), r.n_runs, r.is_current) for r in found if r.part_id == part
        )
        assert mine == plain_periods(own)


def test_product_fields_come_from_the_latest_page_that_has_them(spark):
    rows = [
        page_row("s", 1, f"{U}7;0280-0.htm", product_page(offer_div("7", " Old", "5", "s", brand="B1", category="C1")), seconds=1),
        page_row("s", 2, f"{U}7;0280-0.htm", product_page(offer_div("7", "Bad", "x", "s", brand="B2")), seconds=9),
        page_row("s", 3, f"{U}cards", category_page([tile("New", "7", "5"), tile("Other", "8", "6")]), seconds=5),
        page_row("s", 4, f"{U}zestaw/1", set_page([set_row("Set", "7", [set_cell("basket_0", "7", "s", "1", "00", brand="B3")])]), seconds=3),
    ]
    pages = spark.createDataFrame(rows + rows[:2], PAGES_DDL)
    found = {r.part_id: tuple(r)[1:] for r in product_master(product_sightings(pages)).collect()}
    at = lambda s: T0 + dt.timedelta(seconds=s)
    assert found == {
        "7": ("New", "B3", "C", 3, ["category", "product", "set"], at(1), at(5)),
        "8": ("Other", None, None, 1, ["category"], at(5), at(5)),
    }


def test_wide_table_holds_every_price_under_its_baskets_name(spark):
    cells = lambda *names: [set_cell(n, "1", "s.example", str(i + 1), "00") for i, n in enumerate(names)]
    rows = [
        page_row("s1", 1, U + "zestaw/1", set_page([set_row("A", "1", cells("basket_0", "Basket_0", "a.b", "title"))]), seconds=9),
        page_row("s1", 2, U + "zestaw/2", set_page([set_row("A", "1", cells("basket_2"))]), seconds=1),
    ]
    sets = spark.createDataFrame([(U + "zestaw/1",), (U + "zestaw/2",)], "url string")
    comparison = build_set_comparison(sets, spark.createDataFrame(rows, PAGES_DDL)).comparison
    wide = comparison_table(comparison)
    added = [c for c in wide.columns if c not in COMPARISON_COLUMNS and not c.startswith("basket_")]
    assert added == ["Basket_0_2", "a.b", "title_2"]
    second, first = wide.collect()
    assert (second["basket_2"], second["basket_0"], second["a.b"]) == (Decimal(100), None, None)
    assert [first[c] for c in ("basket_0", *added)] == [Decimal(n) for n in (100, 200, 300, 400)]
    prices = [v for row in (first, second) for c, v in row.asDict().items() if c in added or c.startswith("basket_")]
    assert sum(p is not None for p in prices) == comparison.count() == 5

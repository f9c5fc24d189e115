"""Basket snapshots on small hand-built runs."""

from __future__ import annotations

from decimal import Decimal

from pricetrail.plans.baskets import SNAPSHOT_COLUMNS, build_basket_snapshot, page_scan, request_validate, watchlist_expand

from pages import PAGES_DDL, offer_div, page_row, product_page

S1, S2 = "2026_03_02_00_00_00", "2026_03_03_00_00_00"
U = "https://porownaj.example/"


def pages_df(spark, rows):
    return spark.createDataFrame(rows, PAGES_DDL)


def run(spark, lists, rows):
    wl = spark.createDataFrame(lists, "basket_name string, urls array<string>")
    return build_basket_snapshot(wl, pages_df(spark, rows))


def p(pid, name, price, shop="s.example", **kw):
    return product_page(offer_div(pid, name, price, shop, **kw))


def test_expand_keeps_order_repeats_and_nulls(spark):
    wl = spark.createDataFrame(
        [("a", [U + "1", None, U + "1"]), ("empty", [])], "basket_name string, urls array<string>"
    )
    rows = sorted(watchlist_expand(wl).collect())
    assert [(r.basket_name, r.item_pos, r.url) for r in rows] == [
        ("a", 1, U + "1"),
        ("a", 2, None),
        ("a", 3, U + "1"),
    ]


def test_validate_adds_suffix_only_to_valid(spark):
    wl = spark.createDataFrame([("a", [U + "1", "not a url", "http://localhost/x"])], "basket_name string, urls array<string>")
    rows = {r.item_pos: r for r in request_validate(watchlist_expand(wl)).collect()}
    assert rows[1].valid and rows[1].fetch_url == U + "1;0280-0.htm"
    assert not rows[2].valid and rows[2].fetch_url is None
    assert not rows[3].valid


def test_latest_fetch_wins_and_first_offer_is_taken(spark):
    rows = [
        page_row(S1, 1, U + "1;0280-0.htm", p("1", "Old", "50"), seconds=1),
        page_row(S1, 2, U + "1;0280-0.htm", product_page(offer_div("1", "New", "20", "a"), offer_div("1", "New", "10", "b")), seconds=5),
        page_row(S1, 2, U + "1;0280-0.htm", product_page(offer_div("1", "New", "20", "a"), offer_div("1", "New", "10", "b")), seconds=5),
    ]
    r = run(spark, [("k", [U + "1"])], rows)
    out = r.snapshot.collect()
    assert len(out) == 1
    row = out[0]
    assert row.name == "New" and row.price == Decimal("20.00") and row.shop_name == "a"
    assert [tuple(o) for o in row.offers] == [(1, "a", "20"), (2, "b", "10")]
    assert row.status == "ok"
    assert list(r.snapshot.columns) == list(SNAPSHOT_COLUMNS)


def test_unusable_latest_fetch_rejects_even_with_earlier_good_one(spark):
    rows = [
        page_row(S1, 1, U + "1;0280-0.htm", p("1", "A", "5"), seconds=1),
        page_row(S1, 2, U + "1;0280-0.htm", None, status=429, seconds=9),
    ]
    r = run(spark, [("k", [U + "1"])], rows)
    assert r.snapshot.count() == 0
    rej = r.rejects.collect()
    assert [(x.stage, x.page_id) for x in rej] == [("fetch", 2)]
    st = r.status.collect()[0]
    assert (st.n_requested, st.n_found, st.status) == (1, 0, "missing_products")


def test_name_dedupe_keeps_later_entry_and_marks_missing(spark):
    rows = [
        page_row(S1, 1, U + "1;0280-0.htm", p("1", "Same", "5")),
        page_row(S1, 2, U + "2;0280-0.htm", p("2", "Same", "7")),
    ]
    r = run(spark, [("k", [U + "1", U + "2"])], rows)
    out = r.snapshot.collect()
    assert len(out) == 1 and out[0].part_id == "2" and out[0].status == "missing_products"


def test_repeated_url_counts_as_missing(spark):
    rows = [page_row(S1, 1, U + "1;0280-0.htm", p("1", "A", "5"))]
    r = run(spark, [("k", [U + "1", U + "1"])], rows)
    out = r.snapshot.collect()
    assert len(out) == 1 and out[0].status == "missing_products"


def test_page_errors_and_price_errors_are_rejected(spark):
    rows = [
        page_row(S1, 1, U + "1;0280-0.htm", p("1", "A", "1.299,99")),
        page_row(S1, 2, U + "2;0280-0.htm", p("2", "B", "5", drop=("data-brand",))),
        page_row(S1, 3, U + "3;0280-0.htm", "<html><body>maintenance</body></html>"),
        page_row(S1, 4, U + "4;0280-0.htm", product_page(offer_div("4", "D", "9", "a"), offer_div("4", "D", "8", "b", drop=("data-brand",)))),
    ]
    r = run(spark, [("k", [U + "1", U + "2", U + "3", U + "4", "not a url"])], rows)
    assert [x.name for x in r.snapshot.collect()] == ["D"]
    stages = sorted((x.item_pos, x.stage) for x in r.rejects.collect())
    assert stages == [(1, "price"), (2, "parse"), (3, "parse"), (5, "request")]


def test_every_run_and_basket_gets_a_status(spark):
    rows = [
        page_row(S1, 1, U + "1;0280-0.htm", p("1", "A", "5")),
        page_row(S2, 2, U + "9;0280-0.htm", p("9", "Z", "5")),
    ]
    r = run(spark, [("k", [U + "1"]), ("empty", [])], rows)
    st = {(x.snapshot_id, x.basket_name): (x.n_found, x.status) for x in r.status.collect()}
    assert st == {
        (S1, "k"): (1, "ok"),
        (S2, "k"): (0, "missing_products"),
        (S1, "empty"): (0, "ok"),
        (S2, "empty"): (0, "ok"),
    }
    scan = page_scan(request_validate(watchlist_expand(spark.createDataFrame([("k", [U + "1"])], "basket_name string, urls array<string>"))), pages_df(spark, rows))
    assert sorted((x.snapshot_id, x.page_id, x.usable) for x in scan.collect()) == [(S1, 1, True), (S2, None, False)]


def test_timestamp_is_latest_fetch_of_the_basket(spark):
    rows = [
        page_row(S1, 1, U + "1;0280-0.htm", p("1", "A", "5"), seconds=3),
        page_row(S1, 2, U + "2;0280-0.htm", p("2", "B", "5"), seconds=70),
    ]
    r = run(spark, [("k", [U + "1", U + "2"])], rows)
    stamps = {x.timestamp for x in r.snapshot.collect()}
    assert len(stamps) == 1 and stamps.pop().second == 10


def test_empty_input_keeps_schema(spark):
    r = run(spark, [("k", [U + "1"])], [])
    assert r.snapshot.count() == 0 and list(r.snapshot.columns) == list(SNAPSHOT_COLUMNS)

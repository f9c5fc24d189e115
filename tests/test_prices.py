"""Price reports on hand-built pages: distinct shops per day and price-drop alerts."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pages import PAGES_DDL, offer_div, page_row, product_page

from pricetrail.plans.prices import distinct_shops_per_day, hourly_min_price, priced_offers
from pricetrail.streaming.pages_stream import price_drop_alerts

RUN = "2026_03_02_00_00_00"
NEXT = "2026_03_03_00_00_00"


def test_distinct_shops_count_each_shop_once_per_category_and_day(spark):
    rows = [
        page_row(RUN, 1, "https://x.pl/p1;0280-0.htm", product_page(
            offer_div("P1", "Karta", "10,00", "shop-a.pl", category="C"),
            offer_div("P1", "Karta", "11,00", "shop-b.pl", category="C"),
        )),
        page_row(RUN, 2, "https://x.pl/p2;0280-0.htm", product_page(
            offer_div("P2", "Dysk", "5,00", "shop-a.pl", category="C"),
            offer_div("P3", "Myszka", "7,00", "shop-c.pl", category="D", drop=("data-shopurl",)),
        ), seconds=60),
        # The same shop again the next day; a copy of the fetch counts once.
        page_row(NEXT, 3, "https://x.pl/p1;0280-0.htm", product_page(
            offer_div("P1", "Karta", "9,00", "shop-a.pl", category="C"),
        ), seconds=86400),
        page_row(NEXT, 3, "https://x.pl/p1;0280-0.htm", product_page(
            offer_div("P1", "Karta", "9,00", "shop-a.pl", category="C"),
        ), seconds=86400),
    ]
    pages = spark.createDataFrame(rows, PAGES_DDL)
    got = sorted(tuple(r) for r in distinct_shops_per_day(priced_offers(pages)).collect())
    assert got == [
        ("C", dt.date(2026, 3, 2), 2),
        ("C", dt.date(2026, 3, 3), 1),
        # Its only offer names no shop: the day is kept with no shops.
        ("D", dt.date(2026, 3, 2), 0),
    ]


def test_price_drop_alerts_compare_the_threshold_exactly(spark):
    history = spark.createDataFrame(
        [
            ("P1", "2026_03_01_00_00_00", Decimal("33.00")),
            # Exactly 5% lower: 33.00 x 0.95 = 31.35, which double arithmetic puts just below.
            ("P1", "2026_03_02_00_00_00", Decimal("31.35")),
            ("P1", "2026_03_03_00_00_00", Decimal("31.35")),
            ("P1", "2026_03_04_00_00_00", Decimal("29.79")),
            ("P1", "2026_03_05_00_00_00", Decimal("10.00")),
            ("P2", "2026_03_01_00_00_00", Decimal("10.00")),
        ],
        "part_id string, snapshot_id string, price decimal(12,2)",
    )
    got = {
        (r.part_id, r.snapshot_id): (r.prev_snapshot_id, r.prev_price, r.price, round(r.drop, 6))
        for r in price_drop_alerts(history).collect()
    }
    assert got == {
        ("P1", "2026_03_02_00_00_00"): ("2026_03_01_00_00_00", Decimal("33.00"), Decimal("31.35"), 0.05),
        ("P1", "2026_03_05_00_00_00"): ("2026_03_04_00_00_00", Decimal("29.79"), Decimal("10.00"), 0.664317),
    }


def test_hours_do_not_depend_on_the_session_zone(spark):
    """02:30 on the night of the spring clock change stays in its own hour."""
    offers = spark.sql(
        "select 'P1' part_id, 1L page_id, 5.00 price, timestamp_ntz'2026-03-29 02:30:00' fetched_at"
    )
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "Europe/Warsaw")
    try:
        found = hourly_min_price(offers).selectExpr("string(window_start) at").collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert [x["at"] for x in found] == ["2026-03-29 02:00:00"]

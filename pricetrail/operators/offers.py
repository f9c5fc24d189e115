"""Product pages: offers, the offer ladder and the first-offer product record.

All steps work on the nested per-page facts row, so they are plain
projections with array functions: no shuffle and no window per page.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricetrail.functions.columns import parse_price, product_name

OFFER_ATTRS = ("raw_name", "price_raw", "part_id", "brand", "category", "shop_name", "shop_id")


def offer_rows(facts: DataFrame) -> DataFrame:
    """One row per offer block (page_id, offer_pos, name and raw attributes)."""
    o = facts.select("page_id", F.explode("offers").alias("o"))
    return o.select(
        "page_id",
        F.col("o.offer_pos").alias("offer_pos"),
        product_name(F.col("o.raw_name")).alias("name"),
        *[F.col(f"o.{a}").alias(a) for a in OFFER_ATTRS[1:]],
    )


def ladder(offers: Column) -> Column:
    """All offers as (offer_pos, shop_name, price_raw), in page order."""
    return F.transform(
        offers,
        lambda o: F.struct(
            o["offer_pos"].alias("offer_pos"),
            o["shop_name"].alias("shop_name"),
            o["price_raw"].alias("price_raw"),
        ),
    )


def offer_ladder(facts: DataFrame) -> DataFrame:
    """Per page with offers: their count and the ranked (offer_pos, shop, raw price) list."""
    return facts.filter(F.size("offers") > 0).select(
        "page_id",
        F.size("offers").alias("n_offers"),
        ladder(F.col("offers")).alias("offers"),
    )


def _first_offer_error() -> Column:
    first = F.get(F.col("offers"), 0)
    incomplete = F.lit(False)
    for a in OFFER_ATTRS:
        incomplete = incomplete | first[a].isNull()
    later_incomplete = F.exists(
        F.col("offers"), lambda o: o["shop_name"].isNull() | o["price_raw"].isNull()
    )
    return (
        F.when(F.col("parse_error").isNotNull(), F.col("parse_error"))
        .when(F.coalesce(F.size("offers"), F.lit(0)) == 0, F.lit("no offers"))
        .when(incomplete, F.lit("first offer lacks an attribute"))
        .when(later_incomplete, F.lit("an offer lacks shop or price"))
    )


def first_offer(facts: DataFrame) -> DataFrame:
    """Per product page: the product read wholly from its first offer.

    ``error`` is set (and the other fields are not to be used) for a page
    without offers or whose first offer lacks one of the seven attributes.
    The first offer is taken even when a later one is cheaper.
    """
    first = F.get(F.col("offers"), 0)
    return facts.select(
        "page_id",
        product_name(first["raw_name"]).alias("name"),
        first["price_raw"].alias("price_raw"),
        first["part_id"].alias("part_id"),
        first["brand"].alias("brand"),
        first["category"].alias("category"),
        first["shop_name"].alias("shop_name"),
        first["shop_id"].alias("shop_id"),
        ladder(F.col("offers")).alias("offers"),
        _first_offer_error().alias("error"),
    )


def product_records(facts: DataFrame) -> DataFrame:
    """First-offer products with parsed prices, flagged where they are rejected.

    ``stage`` is null for a usable product, 'parse' for missing markup and
    'price' for a first-offer price that does not parse; ``reason`` says why.
    """
    fo = first_offer(facts).withColumn("price", parse_price(F.col("price_raw")))
    stage = F.when(F.col("error").isNotNull(), F.lit("parse")).when(
        F.col("price").isNull(), F.lit("price")
    )
    reason = F.when(F.col("error").isNotNull(), F.col("error")).when(
        F.col("price").isNull(), F.concat(F.lit("unparseable price: "), F.coalesce("price_raw", F.lit("")))
    )
    return fo.withColumn("stage", stage).withColumn("reason", reason)

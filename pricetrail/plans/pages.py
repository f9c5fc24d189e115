"""Extraction jobs over the whole landed page table.

Each job parses every distinct usable page (status 200 with a body) once
and turns the nested facts into one table: offers, titles, listing spans,
set catalog and cells, and the conformed product records of all three page
kinds.  Page-level errors are kept as flags so that ``page_quarantine`` can
remove every row of a failing page and report it.
"""

from __future__ import annotations

import uuid

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricetrail.functions.columns import PRICE_TYPE, is_product_url, parse_price, title_label
from pricetrail.operators.extract import parse_pages
from pricetrail.operators.listings import (
    after_marker_spans,
    listing_errors,
    listing_span_rows,
    listing_tiles,
    marker_errors,
)
from pricetrail.operators.offers import first_offer, offer_ladder, offer_rows
from pricetrail.operators.sets import (
    catalog_entries,
    catalog_errors,
    cell_entries,
    first_error,
    offer_name_lookup,
    set_baskets,
    set_catalog,
    set_offers,
    table_cells,
)
from pricetrail.plans.common import page_rejects, rejects, store_rejects, union_all
from pricetrail.profile import DEFAULT_PROFILE, SiteProfile
from pricetrail.session import kept, work_path
from pricetrail.sources.landed import PAGES, read_table, usable_bodies


def page_facts(pages: DataFrame, kinds, profile: SiteProfile = DEFAULT_PROFILE) -> DataFrame:
    """Facts of every distinct usable page."""
    return parse_pages(usable_bodies(pages), kinds, profile)


def page_index(pages: DataFrame) -> DataFrame:
    """One row per page_id: its run and URL (copies of a fetch are identical)."""
    return pages.groupBy("page_id").agg(
        F.first("snapshot_id").alias("snapshot_id"),
        F.first("url").alias("url"),
        F.first("fetched_at").alias("fetched_at"),
    )


def page_titles(pages: DataFrame, profile: SiteProfile = DEFAULT_PROFILE) -> DataFrame:
    """Title and label of every distinct page with a body, whatever its status."""
    bodies = pages.filter(F.col("html").isNotNull()).select("page_id", "html")
    facts = parse_pages(bodies, ["title"], profile, persist=False)
    return facts.select(
        "page_id",
        "raw_title",
        title_label(F.col("raw_title"), profile).alias("title"),
    )


def first_offer_rows(facts: DataFrame) -> DataFrame:
    """Products read from complete first offers (rejected pages left out)."""
    return first_offer(facts).filter(F.col("error").isNull()).drop("offers", "error")


def listing_products(facts: DataFrame, profile: SiteProfile = DEFAULT_PROFILE) -> DataFrame:
    return listing_tiles(facts.filter(F.col("has_listing")), profile)


def flat_cells(facts: DataFrame) -> DataFrame:
    """Set-page table cells exploded once and persisted for the branches that share them."""
    return table_cells(facts).persist(StorageLevel.MEMORY_AND_DISK)


def set_catalog_rows(facts: DataFrame) -> DataFrame:
    entries = catalog_entries(table_cells(facts))
    good = entries.join(catalog_errors(entries), "page_id", "left_anti")
    return set_catalog(good).select("page_id", "name", "part_id", "cell_pos")


def set_cell_rows(facts: DataFrame) -> DataFrame:
    cells = cell_entries(table_cells(facts))
    return cells.join(first_error(cells), "page_id", "left_anti").drop("error")


def set_offer_rows(facts: DataFrame, profile: SiteProfile = DEFAULT_PROFILE) -> DataFrame:
    offers = set_offers(set_cell_rows(facts), profile)
    return offers.join(first_error(offers), "page_id", "left_anti").drop("error")


def conformed_products(facts: DataFrame, profile: SiteProfile = DEFAULT_PROFILE) -> DataFrame:
    """First offers, listing tiles and set offers in one record shape, flagged.

    Columns: source, page_id, pos, name, price_text, price, part_id.  Rows
    whose price does not parse have a null price.
    """
    product = first_offer_rows(facts).select(
        F.lit("product").alias("source"),
        "page_id",
        F.lit(1).alias("pos"),
        "name",
        F.col("price_raw").alias("price_text"),
        "part_id",
    )
    category = listing_products(facts, profile).select(
        F.lit("category").alias("source"),
        "page_id",
        F.col("span_pos").alias("pos"),
        "name",
        "price_text",
        "part_id",
    )
    offers = set_offer_rows(facts, profile)
    named = offer_name_lookup(offers, set_catalog_rows(facts))
    sets = named.select(
        F.lit("set").alias("source"),
        "page_id",
        F.col("cell_pos").alias("pos"),
        "name",
        "price_text",
        F.col("part_id").cast("string").alias("part_id"),
    )
    rows = union_all([product, category, sets])
    return rows.withColumn("price", parse_price(F.col("price_text")))


def product_conform(facts: DataFrame, profile: SiteProfile = DEFAULT_PROFILE) -> DataFrame:
    """Parsed product rows of pages whose every price parses."""
    rows = conformed_products(facts, profile)
    bad = rows.filter(F.col("price").isNull()).select("source", "page_id").distinct()
    return rows.join(bad, ["source", "page_id"], "left_anti").select(
        "source",
        "page_id",
        F.col("pos").cast("int").alias("pos"),
        "name",
        F.col("price").cast(PRICE_TYPE).alias("price"),
        "part_id",
        F.lit("ok").alias("status"),
    )


def page_errors(pages: DataFrame, facts: DataFrame, profile: SiteProfile = DEFAULT_PROFILE) -> DataFrame:
    """Every (source, page) with an extraction or price error, with the first reason.

    product: pages fetched as offer lists; category: pages with a listing
    area; set: pages declaring a catalog.
    """
    index = page_index(pages)
    product_pages = facts.join(
        index.filter(is_product_url(F.col("url"), profile)).select("page_id"), "page_id", "left_semi"
    )
    fo = first_offer(product_pages).withColumn("price", parse_price(F.col("price_raw")))
    product_err = fo.select(
        F.lit("product").alias("source"),
        "page_id",
        F.coalesce(
            F.col("error"),
            F.when(
                F.col("price").isNull(),
                F.concat(F.lit("unparseable price: "), F.coalesce("price_raw", F.lit(""))),
            ),
        ).alias("reason"),
    )

    listing = facts.filter(F.col("has_listing"))
    tiles = listing_tiles(listing, profile)
    tile_price = (
        tiles.filter(parse_price(F.col("price_text")).isNull())
        .groupBy("page_id")
        .agg(F.min_by("price_text", "span_pos").alias("bad_price"))
    )
    category_err = union_all(
        [
            listing_errors(listing, profile).select(
                F.lit("category").alias("source"), "page_id", "reason"
            ),
            tile_price.select(
                F.lit("category").alias("source"),
                "page_id",
                F.concat(F.lit("unparseable price: "), F.coalesce("bad_price", F.lit(""))).alias(
                    "reason"
                ),
            ),
        ]
    )

    flat = flat_cells(facts)
    entries = catalog_entries(flat)
    cells = cell_entries(flat)
    offers = set_offers(cells, profile).withColumn("price", parse_price(F.col("price_text")))
    price_err = (
        offers.filter(F.col("error").isNull() & F.col("price").isNull())
        .groupBy("page_id")
        .agg(
            F.min_by(
                F.concat(F.lit("unparseable price: "), F.coalesce("price_text", F.lit(""))),
                F.col("cell_pos"),
            ).alias("reason")
        )
    )
    set_err = union_all(
        [
            catalog_errors(entries).withColumn("_o", F.lit(1)),
            first_error(cells).withColumn("_o", F.lit(2)),
            first_error(offers).withColumn("_o", F.lit(3)),
            price_err.withColumn("_o", F.lit(4)),
        ]
    ).groupBy("page_id").agg(F.min_by("reason", "_o").alias("reason"))
    set_err = set_err.select(F.lit("set").alias("source"), "page_id", "reason")

    errs = union_all([product_err, category_err, set_err]).filter(F.col("reason").isNotNull())
    errs = errs.groupBy("source", "page_id").agg(F.first("reason").alias("reason"))
    return errs.join(index, "page_id").select("source", "page_id", "snapshot_id", "url", "reason")


# Table-level jobs.


def _pages(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, PAGES)


def offer_extract_job(spark: SparkSession, root: str) -> DataFrame:
    return offer_rows(page_facts(_pages(spark, root), ["offers"]))


def offer_ladder_job(spark: SparkSession, root: str) -> DataFrame:
    return offer_ladder(page_facts(_pages(spark, root), ["offers"]))


def first_offer_job(spark: SparkSession, root: str, reject_table: str | None = None) -> DataFrame:
    """Products of all complete first offers; other product pages go to the reject table."""
    pages = _pages(spark, root)
    facts = page_facts(pages, ["offers"])
    bad = first_offer(facts).filter(F.col("error").isNotNull()).select("page_id", F.col("error").alias("reason"))
    asked = pages.filter(is_product_url(F.col("url"), DEFAULT_PROFILE))
    store_rejects(page_rejects(bad, asked, "first_offer"), "first_offer", reject_table)
    return first_offer_rows(facts)


def page_titles_job(spark: SparkSession, root: str) -> DataFrame:
    return page_titles(_pages(spark, root))


def listing_spans_job(spark: SparkSession, root: str) -> DataFrame:
    return listing_span_rows(page_facts(_pages(spark, root), ["listing"]))


def after_marker_job(spark: SparkSession, root: str, reject_table: str | None = None) -> DataFrame:
    """Listing spans after each page's marker; pages without a usable one go to the reject table."""
    pages = _pages(spark, root)
    facts = page_facts(pages, ["listing"])
    store_rejects(page_rejects(marker_rejects(facts), pages, "after_marker"), "after_marker", reject_table)
    return after_marker_spans(facts.filter(F.col("has_listing")))


def listing_products_job(spark: SparkSession, root: str, reject_table: str | None = None) -> DataFrame:
    """Products of all listings; pages without a marker or with a cut-off tile go to the reject table."""
    pages = _pages(spark, root)
    facts = page_facts(pages, ["listing"])
    bad = listing_errors(facts.filter(F.col("has_listing")))
    store_rejects(page_rejects(bad, pages, "listing_products"), "listing_products", reject_table)
    return listing_products(facts)


def set_catalog_job(spark: SparkSession, root: str, reject_table: str | None = None) -> DataFrame:
    """Declared products of all set pages; pages with a bad id go to the reject table."""
    pages = _pages(spark, root)
    facts = page_facts(pages, ["tds"])
    bad = catalog_errors(catalog_entries(table_cells(facts)))
    store_rejects(page_rejects(bad, pages, "set_catalog"), "set_catalog", reject_table)
    return set_catalog_rows(facts)


def set_cells_job(spark: SparkSession, root: str, reject_table: str | None = None) -> DataFrame:
    """Basket cells of all set pages; pages with a malformed cell go to the reject table."""
    pages = _pages(spark, root)
    facts = page_facts(pages, ["tds"])
    bad = first_error(cell_entries(table_cells(facts)))
    store_rejects(page_rejects(bad, pages, "set_cells"), "set_cells", reject_table)
    return set_cell_rows(facts)


def set_offers_job(spark: SparkSession, root: str, reject_table: str | None = None) -> DataFrame:
    """Offers of all set pages; pages with a malformed cell or a missing field go to the reject table."""
    pages = _pages(spark, root)
    facts = page_facts(pages, ["tds"])
    cells = cell_entries(table_cells(facts))
    bad = first_error(cells).unionByName(first_error(set_offers(cells)))
    store_rejects(page_rejects(bad, pages, "set_offers"), "set_offers", reject_table)
    return set_offer_rows(facts)


def set_baskets_job(spark: SparkSession, root: str) -> DataFrame:
    return set_baskets(set_cell_rows(page_facts(_pages(spark, root), ["tds"])))


def offer_name_lookup_job(spark: SparkSession, root: str) -> DataFrame:
    facts = page_facts(_pages(spark, root), ["tds"])
    named = offer_name_lookup(set_offer_rows(facts), set_catalog_rows(facts))
    return named.select("page_id", "cell_pos", "part_id", "name")


def product_conform_job(spark: SparkSession, root: str) -> DataFrame:
    return product_conform(page_facts(_pages(spark, root), ["offers", "listing", "tds"]))


def quarantine(pages: DataFrame, profile: SiteProfile = DEFAULT_PROFILE) -> tuple[DataFrame, DataFrame]:
    """(rows, errors): the product rows of all pages without any error, and the pages with one.

    Both come from one parse of the pages.  A page with an error keeps no
    row; the rows of the others are complete.
    """
    facts = page_facts(pages, ["offers", "listing", "tds"], profile)
    errors = kept(page_errors(pages, facts, profile))
    return product_conform(facts, profile).join(errors, "page_id", "left_anti"), errors


def page_quarantine_job(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """The pages with an error.  The tables ``rows`` and ``rejects`` below ``target`` hold both outputs."""
    target = target or work_path(spark, "quarantine", uuid.uuid4().hex)
    rows, errors = quarantine(_pages(spark, root))
    rows.write.parquet(f"{target}/rows")
    bad = rejects(
        errors, "page_quarantine", F.col("source"), F.col("url"), F.lit("parse"), F.col("reason"), page_id=F.col("page_id")
    )
    store_rejects(bad, "page_quarantine", f"{target}/rejects")
    return errors


def marker_rejects(facts: DataFrame) -> DataFrame:
    """Listing pages without a usable marker, with the reason."""
    return marker_errors(facts.filter(F.col("has_listing")))

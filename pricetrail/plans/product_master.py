"""One record per product id, put together from all kinds of pages."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricetrail.operators.sets import offer_name_lookup
from pricetrail.plans.common import union_all
from pricetrail.plans.pages import (
    first_offer_rows,
    listing_products,
    page_errors,
    page_facts,
    page_index,
    set_catalog_rows,
    set_offer_rows,
)
from pricetrail.profile import DEFAULT_PROFILE, SiteProfile
from pricetrail.sources.landed import PAGES, read_table


def product_sightings(pages: DataFrame, profile: SiteProfile = DEFAULT_PROFILE) -> DataFrame:
    """(source, page_id, pos, part_id, name, brand, category, fetched_at): every product on every page without error."""
    facts = page_facts(pages, ["offers", "listing", "tds"], profile)
    none = F.lit(None).cast("string")
    columns = ["page_id", "pos", F.col("part_id").cast("string").alias("part_id"), "name", "brand", "category"]
    named = offer_name_lookup(set_offer_rows(facts, profile), set_catalog_rows(facts))
    found = union_all(
        rows.select(F.lit(source).alias("source"), *columns)
        for source, rows in {
            "product": first_offer_rows(facts).withColumn("pos", F.lit(1)),
            "category": listing_products(facts, profile)
            .withColumnRenamed("span_pos", "pos")
            .withColumn("brand", none)
            .withColumn("category", none),
            "set": named.withColumnRenamed("cell_pos", "pos"),
        }.items()
    )
    fetched = page_index(pages.select("page_id", "snapshot_id", "url", "fetched_at")).select("page_id", "fetched_at")
    return found.join(page_errors(pages, facts, profile), "page_id", "left_anti").join(fetched, "page_id")


def product_master(sightings: DataFrame) -> DataFrame:
    """Each product's latest name, brand and category, with when and on which kinds of pages it was seen.

    Every field takes its latest value that isn't null, so fields may come
    from different pages.  Later means fetched later, then a larger page_id,
    then further down the page.
    """
    seen = F.struct("fetched_at", "page_id", "pos")
    latest = [F.max_by(c, F.when(F.col(c).isNotNull(), seen)).alias(c) for c in ("name", "brand", "category")]
    return (
        sightings.filter(F.col("part_id").isNotNull())
        .groupBy("part_id")
        .agg(
            *latest,
            F.size(F.collect_set("name")).cast("bigint").alias("n_names"),
            F.array_sort(F.collect_set("source")).alias("sources"),
            F.min("fetched_at").alias("first_seen"),
            F.max("fetched_at").alias("last_seen"),
        )
    )


def product_master_job(spark: SparkSession, root: str) -> DataFrame:
    return product_master(product_sightings(read_table(spark, root, PAGES)))

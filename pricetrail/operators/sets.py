"""Comparison-set pages: catalog, basket cells, priced offers, matrix and extremes.

Every step is keyed by ``page_id`` first.  Parsed facts arrive
hash-partitioned by ``page_id``, so the per-page groupings and joins below
(catalog per name, id lookup, per-basket dedupe, extremes) reuse that
partitioning instead of shuffling again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pricetrail.functions.columns import PRICE_TYPE, parse_price, strict_bigint, unquote
from pricetrail.profile import DEFAULT_PROFILE, SiteProfile


def set_pages(facts: DataFrame) -> DataFrame:
    """Pages that are set pages: some table cell holds an input."""
    return facts.filter(F.exists("tds", lambda t: t["has_input"]))


def table_cells(facts: DataFrame) -> DataFrame:
    """One row (page_id, t) per table cell of each set page.

    Exploding once and persisting the flat rows lets the catalog, cell,
    error and basket branches read small flat columns instead of each
    deserialising the nested per-page cell arrays again.
    """
    return set_pages(facts).select("page_id", F.explode("tds").alias("t"))


def catalog_entries(cells: DataFrame) -> DataFrame:
    """One row per declaring cell: page_id, cell_pos, name, part_id (null if not an integer).

    Reads the flat rows of ``table_cells``.
    """
    c = cells.filter(F.col("t.has_input"))
    return c.select(
        "page_id",
        F.col("t.cell_pos").alias("cell_pos"),
        F.col("t.img_alt").alias("name"),
        strict_bigint(unquote(F.col("t.input_value"))).alias("part_id"),
        F.col("t.input_value").alias("id_raw"),
    )


def catalog_errors(entries: DataFrame) -> DataFrame:
    """Pages whose catalog has a cell without an image name or an integer id."""
    bad = entries.filter(F.col("part_id").isNull() | F.col("name").isNull())
    return bad.groupBy("page_id").agg(
        F.min_by(
            F.when(F.col("name").isNull(), F.lit("catalog cell without image name")).otherwise(
                F.concat(F.lit("non-integer product id: "), F.coalesce("id_raw", F.lit("")))
            ),
            F.col("cell_pos"),
        ).alias("reason")
    )


def set_catalog(entries: DataFrame) -> DataFrame:
    """One row per page and name: part_id of the last declaring cell, position of the first."""
    return entries.groupBy("page_id", "name").agg(
        F.max_by("part_id", "cell_pos").alias("part_id"),
        F.min("cell_pos").cast("int").alias("cell_pos"),
    )


def cell_entries(cells: DataFrame) -> DataFrame:
    """One row per basket cell (a cell without an input); reads ``table_cells`` rows."""
    c = cells.filter(~F.col("t.has_input"))
    pid_raw = unquote(F.col("t.pid"))
    return c.select(
        "page_id",
        F.col("t.cell_pos").alias("cell_pos"),
        F.col("t.basket").alias("basket_name"),
        strict_bigint(pid_raw).alias("part_id"),
        unquote(F.col("t.brand")).alias("brand"),
        unquote(F.col("t.category")).alias("category"),
        F.col("t.spans").alias("fields"),
        F.when(F.col("t.basket").isNull(), F.lit("cell without class"))
        .when(F.exists("t.spans", lambda f: f["k"].isNull()), F.lit("span without class"))
        .when(
            F.col("t.pid").isNotNull() & strict_bigint(pid_raw).isNull(),
            F.concat(F.lit("non-integer product id: "), F.col("t.pid")),
        )
        .alias("error"),
    )


def first_error(rows: DataFrame, pos_col: str = "cell_pos") -> DataFrame:
    """Per page with any error, the first error by position."""
    return (
        rows.filter(F.col("error").isNotNull())
        .groupBy("page_id")
        .agg(F.min_by("error", F.col(pos_col)).alias("reason"))
    )


def last_field(key: str) -> Column:
    """Text of the last span whose first class is ``key``, or null."""
    values = F.transform(F.filter("fields", lambda f: f["k"] == F.lit(key)), lambda f: f["v"])
    return F.try_element_at(values, F.lit(-1))


def set_offers(cells: DataFrame, profile: SiteProfile = DEFAULT_PROFILE) -> DataFrame:
    """Cells with spans to offers: shop and price parts from the last span of each class.

    ``error`` names a missing span class; such a page is rejected as a whole.
    """
    keys = {
        "shop_name": profile.set_shop_key,
        "price_text": profile.set_price_key,
        "price_format": profile.set_format_key,
        "value": profile.set_value_key,
        "penny": profile.set_penny_key,
    }
    out = cells.filter(F.size("fields") > 0).select(
        "page_id",
        "cell_pos",
        "basket_name",
        "part_id",
        "brand",
        "category",
        *[last_field(k).alias(c) for c, k in keys.items()],
    )
    missing = None
    for c, k in keys.items():
        cond = F.col(c).isNull()
        reason = F.lit(f"cell without '{k}' span")
        missing = F.when(cond, reason) if missing is None else missing.when(cond, reason)
    return out.withColumn("error", missing)


def offer_name_lookup(offers: DataFrame, catalog: DataFrame) -> DataFrame:
    """Each offer named by its id; a shared id gives the name declared last (by first position)."""
    names = catalog.filter(F.col("part_id").isNotNull()).groupBy("page_id", "part_id").agg(
        F.max_by("name", "cell_pos").alias("name")
    )
    return offers.join(names, ["page_id", "part_id"], "left")


def named_priced_offers(named: DataFrame) -> DataFrame:
    """Offers with a catalog name and a parsed price."""
    return named.withColumn("price", parse_price(F.col("price_text"))).filter(
        F.col("name").isNotNull()
    )


def price_matrix(offers: DataFrame) -> DataFrame:
    """Long form: one row per page, product (name, brand, category, part_id) and basket.

    Within a page and basket the last cell of a name wins.  Grouping on the
    product key is null-safe, so null brands or categories match each other.
    """
    w = Window.partitionBy("page_id", "basket_name", "name").orderBy(F.col("cell_pos").desc())
    kept = offers.withColumn("_rn", F.row_number().over(w)).filter("_rn = 1")
    return kept.select(
        "page_id",
        "name",
        "brand",
        "category",
        F.col("part_id").cast("string").alias("part_id"),
        "basket_name",
        F.col("price").cast(PRICE_TYPE).alias("price"),
    )


def cheapest_offer(offers: DataFrame) -> DataFrame:
    """Lowest price per page and name over all baskets; ties go to the later cell."""
    return offers.groupBy("page_id", "name").agg(
        F.min_by("shop_name", F.struct(F.col("price"), (-F.col("cell_pos")).alias("p"))).alias(
            "cheapest_shop"
        ),
        F.min("price").alias("cheapest_price"),
    )


def most_expensive_offer(offers: DataFrame) -> DataFrame:
    """Highest price per page and name over all baskets; ties go to the later cell."""
    return offers.groupBy("page_id", "name").agg(
        F.max_by("shop_name", F.struct("price", "cell_pos")).alias("most_expensive_shop"),
        F.max("price").alias("most_expensive_price"),
    )


def attach_extremes(matrix: DataFrame, cheapest: DataFrame, dearest: DataFrame) -> DataFrame:
    """Add the four extreme columns of the same page and name to every matrix row."""
    return matrix.join(cheapest, ["page_id", "name"], "left").join(
        dearest, ["page_id", "name"], "left"
    )


def set_status(catalog: DataFrame, matrix: DataFrame, page_ids: DataFrame) -> DataFrame:
    """Per page: declared names, those without a matrix row, and the status."""
    in_matrix = matrix.select("page_id", "name").distinct().withColumn("_in", F.lit(True))
    counts = (
        catalog.join(in_matrix, ["page_id", "name"], "left")
        .groupBy("page_id")
        .agg(
            F.count(F.lit(1)).alias("n_declared"),
            F.count(F.when(F.col("_in").isNull(), F.lit(1))).alias("n_missing"),
        )
    )
    return (
        page_ids.select("page_id")
        .join(counts, "page_id", "left")
        .select(
            "page_id",
            F.coalesce("n_declared", F.lit(0)).cast("bigint").alias("n_declared"),
            F.coalesce("n_missing", F.lit(0)).cast("bigint").alias("n_missing"),
        )
        .withColumn(
            "status",
            F.when(F.col("n_missing") == 0, F.lit("ok")).otherwise(F.lit("missing_products")),
        )
    )


def set_baskets(cells: DataFrame) -> DataFrame:
    """Distinct basket names of each page's cells, empty cells included."""
    return cells.filter(F.col("basket_name").isNotNull()).select("page_id", "basket_name").distinct()

"""Set comparisons: for every run and comparison set, each product's price in
each proposed basket, its cheapest and dearest shop, and whether the set is
complete.

Plan outline:

1. distinct valid set URLs resolved to their page in every run (metadata);
2. each page parsed once for its title and table cells;
3. catalog, basket cells and priced offers derived per page; any catalog,
   cell, span-class or price error rejects the whole page;
4. offers named through the catalog, de-duplicated per basket and name
   (the later cell wins) into the long-form matrix; extremes come from all
   named offers before that de-duplication;
5. completeness per page, title and fetch time attached.

The matrix is kept long (one row per product and basket).  ``present_wide``
pivots it when a caller wants one price column per basket.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import chain, count

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricetrail.functions.columns import PRICE_TYPE, is_valid_url, parse_price, title_label
from pricetrail.operators.extract import parse_pages
from pricetrail.operators.sets import (
    attach_extremes,
    catalog_entries,
    catalog_errors,
    cell_entries,
    cheapest_offer,
    first_error,
    most_expensive_offer,
    named_priced_offers,
    offer_name_lookup,
    price_matrix,
    set_baskets,
    set_catalog,
    set_offers,
    set_status,
    table_cells,
)
from pricetrail.plans.common import fetch_reason, rejects, stored_snapshot, union_all
from pricetrail.profile import DEFAULT_PROFILE, SiteProfile
from pricetrail.session import kept, releasing
from pricetrail.sources.landed import (
    PAGES,
    SET_REQUESTS,
    latest_pages,
    overview_bodies,
    per_run,
    read_table,
    runs,
)

DATASET = "set_comparison"

COMPARISON_COLUMNS = (
    "snapshot_id",
    "set_url",
    "title",
    "basket_name",
    "name",
    "brand",
    "category",
    "part_id",
    "price",
    "cheapest_shop",
    "cheapest_price",
    "most_expensive_shop",
    "most_expensive_price",
    "status",
    "timestamp",
)

#: Baskets that the wide table always shows.
USUAL_BASKETS = tuple(f"basket_{i}" for i in range(6))


@dataclass
class SetResult:
    comparison: DataFrame
    matrix: DataFrame
    catalog: DataFrame
    cells: DataFrame
    offers: DataFrame
    named: DataFrame
    cheapest: DataFrame
    dearest: DataFrame
    status: DataFrame
    baskets: DataFrame
    facts: DataFrame
    hits: DataFrame
    page_errors: DataFrame
    rejects: DataFrame


def set_request_urls(set_requests: DataFrame) -> DataFrame:
    """Distinct requested set URLs with their validity."""
    return (
        set_requests.select("url")
        .distinct()
        .withColumn("valid", is_valid_url(F.col("url")))
    )


def build_set_comparison(
    set_requests: DataFrame, pages: DataFrame, profile: SiteProfile = DEFAULT_PROFILE
) -> SetResult:
    requests = set_request_urls(set_requests)
    valid = requests.filter("valid").select(F.col("url").alias("set_url"))
    latest = latest_pages(pages)
    hits = kept(
        latest.join(valid, latest.url == valid.set_url)
        .drop("url")
    )
    served = hits.filter(F.col("http_status") == 200)
    facts = parse_pages(overview_bodies(pages, profile), ["title", "tds"], profile, only=served)
    # Page-level columns and the flat cells are read by many branches; both
    # are derived from the nested facts once and kept.
    page_info = kept(
        facts.select(
            "page_id",
            "parse_error",
            "raw_title",
            F.exists("tds", lambda t: t["has_input"]).alias("is_set"),
        )
    )
    flat = kept(table_cells(facts))

    entries = catalog_entries(flat)
    cells = cell_entries(flat)
    offers = set_offers(cells, profile).withColumn("price", parse_price(F.col("price_text")))

    no_catalog = page_info.filter(~F.col("is_set")).select(
        "page_id",
        F.coalesce(F.col("parse_error"), F.lit("no product catalog")).alias("reason"),
    )
    parse_bad = union_all(
        [
            no_catalog,
            catalog_errors(entries),
            first_error(cells),
            first_error(offers),
        ]
    ).groupBy("page_id").agg(F.first("reason").alias("reason"))
    price_bad = (
        offers.filter(F.col("price").isNull() & F.col("error").isNull())
        .groupBy("page_id")
        .agg(
            F.min_by(
                F.concat(F.lit("unparseable price: "), F.coalesce("price_text", F.lit(""))),
                F.col("cell_pos"),
            ).alias("reason")
        )
        .join(parse_bad.select("page_id"), "page_id", "left_anti")
    )
    page_errors = kept(
        parse_bad.withColumn("stage", F.lit("parse")).unionByName(
            price_bad.withColumn("stage", F.lit("price"))
        )
    )

    good_ids = (
        page_info.filter("is_set").select("page_id").join(page_errors, "page_id", "left_anti")
    )
    catalog = set_catalog(entries.join(good_ids, "page_id", "left_semi"))
    good_cells = cells.join(good_ids, "page_id", "left_semi")
    good_offers = offers.join(good_ids, "page_id", "left_semi").drop("error")
    named_all = offer_name_lookup(good_offers, catalog)
    named = kept(named_priced_offers(named_all.drop("price")))
    matrix = price_matrix(named)
    cheapest = cheapest_offer(named)
    dearest = most_expensive_offer(named)
    status = set_status(catalog, matrix, good_ids)

    titles = page_info.select("page_id", title_label(F.col("raw_title"), profile).alias("title"))
    comparison = (
        served.select("snapshot_id", "set_url", "page_id", F.col("fetched_at").alias("timestamp"))
        .join(attach_extremes(matrix, cheapest, dearest), "page_id")
        .join(status.select("page_id", "status"), "page_id")
        .join(titles, "page_id")
        .select(*COMPARISON_COLUMNS)
    )

    all_runs = runs(pages)
    missing = per_run(all_runs, valid).join(
        hits.select("snapshot_id", "set_url"), ["snapshot_id", "set_url"], "left_anti"
    )
    bad = [
        rejects(
            per_run(all_runs, requests.filter(~F.col("valid"))),
            DATASET, F.col("url"), F.col("url"), F.lit("request"), F.lit("invalid url"),
        ),
        rejects(missing, DATASET, F.col("set_url"), F.col("set_url"), F.lit("fetch"),
                F.lit("no landed page in the run")),
        rejects(hits.filter(F.col("http_status") != 200), DATASET, F.col("set_url"),
                F.col("set_url"), F.lit("fetch"),
                fetch_reason(F.col("page_id"), F.col("http_status")), page_id=F.col("page_id")),
        rejects(served.join(page_info.select("page_id"), "page_id", "left_anti"), DATASET,
                F.col("set_url"), F.col("set_url"), F.lit("fetch"), F.lit("page without body"),
                page_id=F.col("page_id")),
        rejects(served.join(page_errors, "page_id"), DATASET, F.col("set_url"),
                F.col("set_url"), F.col("stage"), F.col("reason"), page_id=F.col("page_id")),
    ]
    return SetResult(
        comparison=comparison,
        matrix=matrix,
        catalog=catalog,
        cells=good_cells,
        offers=good_offers,
        named=named,
        cheapest=cheapest,
        dearest=dearest,
        status=status,
        baskets=set_baskets(cells),
        facts=facts,
        hits=hits,
        page_errors=page_errors,
        rejects=union_all(bad),
    )


def present_wide(long_rows: DataFrame, basket_names, keys=("page_id", "name", "brand", "category", "part_id")) -> DataFrame:
    """One price column per basket, in the given order (largest basket first by default).

    The basket names are passed explicitly, so the pivot needs no extra pass
    to discover them; see ``basket_order`` to compute the order.
    """
    return (
        long_rows.groupBy(*keys)
        .pivot("basket_name", list(basket_names))
        .agg(F.max("price").cast(PRICE_TYPE))
    )


def comparison_table(comparison: DataFrame) -> DataFrame:
    """The set comparison with one line per product and one price column per basket, oldest first.

    The columns basket_0 to basket_5 are always there; each other basket of
    the input adds one under its own name, numbered only if it would clash
    with another column.  All sets share one pivot, whatever their number.
    """
    fixed = [c for c in COMPARISON_COLUMNS if c not in ("basket_name", "price")]
    names = [r[0] for r in comparison.select("basket_name").distinct().collect()]
    baskets = [*USUAL_BASKETS, *sorted(set(names) - set(USUAL_BASKETS))]
    taken, columns = {c.lower() for c in (*fixed, *USUAL_BASKETS)}, list(USUAL_BASKETS)
    for name in baskets[len(columns) :]:
        column = next(c for c in chain([name], (f"{name}_{i}" for i in count(2))) if c.lower() not in taken)
        taken.add(column.lower())
        columns.append(column)
    # Baskets are numbered for the pivot, as their names may hold dots or differ only by case.
    number = F.array_position(F.array(*map(F.lit, baskets)), F.col("basket_name"))
    wide = (
        comparison.select(*(F.col(c).alias(f"f{i}") for i, c in enumerate(fixed)), number.alias("basket"), "price")
        .groupBy(*(f"f{i}" for i in range(len(fixed))))
        .pivot("basket", list(range(1, len(baskets) + 1)))
        .agg(F.max("price").cast(PRICE_TYPE))
        .toDF(*fixed, *columns)
    )
    keys = fixed.index("cheapest_shop")
    quoted = [f"`{c.replace('`', '``')}`" for c in (*fixed[:keys], *columns, *fixed[keys:])]
    return wide.select(*quoted).orderBy("timestamp")


def basket_order(long_rows: DataFrame) -> DataFrame:
    """Basket names with their row counts, largest first (ties by name)."""
    return (
        long_rows.groupBy("basket_name")
        .agg(F.count(F.lit(1)).alias("n_rows"))
        .orderBy(F.col("n_rows").desc(), "basket_name")
    )


def _inputs(spark: SparkSession, root: str):
    return read_table(spark, root, SET_REQUESTS), read_table(spark, root, PAGES)


def set_comparison_job(spark: SparkSession, root: str, archive: str | None = None) -> DataFrame:
    """The set comparison of every run, as stored in the archive along with its rejections."""
    set_requests, pages = _inputs(spark, root)
    with releasing():
        result = build_set_comparison(set_requests, pages)
        return stored_snapshot(pages, DATASET, result.comparison, result.rejects, archive)


def comparison_table_job(spark: SparkSession, root: str) -> DataFrame:
    return comparison_table(kept(build_set_comparison(*_inputs(spark, root)).comparison))

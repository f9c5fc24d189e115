"""Price history and price analytics over product pages.

Two inputs feed everything here:

* ``listed_products`` - per run and product URL, the latest usable fetch,
  priced by its first offer (the site's listed best offer);
* ``priced_offers`` - every offer with a parseable price on every distinct
  usable product page.

Both parse each page once.  Time series steps are windows partitioned by
product id (one row per run), aggregations use map-side partial
aggregation, and page-level minima are array expressions on the page row.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pricetrail.functions.columns import CHANGE_TYPE, PRICE_TYPE, is_product_url, parse_price, run_start
from pricetrail.operators.extract import parse_pages
from pricetrail.operators.offers import product_records
from pricetrail.profile import DEFAULT_PROFILE, SiteProfile
from pricetrail.sources.landed import PAGES, product_bodies, read_table

#: A price, or the mean of two.
MEDIAN_TYPE = "decimal(13,3)"


def usable_product_meta(pages: DataFrame, profile: SiteProfile = DEFAULT_PROFILE) -> DataFrame:
    """Metadata of usable fetches of offer-list URLs (copies collapse later)."""
    return pages.filter(
        is_product_url(F.col("url"), profile)
        & (F.col("http_status") == 200)
        & F.col("html").isNotNull()
    ).select("snapshot_id", "url", "page_id", "fetched_at")


def latest_usable_product_pages(pages: DataFrame, profile: SiteProfile = DEFAULT_PROFILE) -> DataFrame:
    """Per run and product URL: its latest usable fetch (ties to the larger page_id)."""
    m = F.max(F.struct("fetched_at", "page_id")).alias("m")
    return (
        usable_product_meta(pages, profile)
        .groupBy("snapshot_id", "url")
        .agg(m)
        .select("snapshot_id", "url", "m.page_id", "m.fetched_at")
    )


def listed_products(pages: DataFrame, profile: SiteProfile = DEFAULT_PROFILE) -> DataFrame:
    """Per run and product URL, the product of its latest usable page, if it parses."""
    chosen = latest_usable_product_pages(pages, profile)
    facts = parse_pages(product_bodies(pages, profile), ["offers"], profile, only=chosen)
    products = product_records(facts).filter(F.col("stage").isNull())
    return chosen.join(
        products.select(
            "page_id", "name", "price", "part_id", "brand", "category", "shop_name", "shop_id"
        ),
        "page_id",
    )


def product_price_history(listed: DataFrame) -> DataFrame:
    """One row per run and part_id; when two URLs give one id, the later fetch wins."""
    best = F.max_by(
        F.struct("url", "price", "shop_name", "fetched_at"), F.struct("fetched_at", "page_id")
    ).alias("b")
    return (
        listed.groupBy("snapshot_id", "part_id")
        .agg(best)
        .select("snapshot_id", "part_id", "b.url", "b.price", "b.shop_name", "b.fetched_at")
    )


def price_change_events(history: DataFrame) -> DataFrame:
    """Consecutive priced runs of a product whose price differs."""
    w = Window.partitionBy("part_id").orderBy("snapshot_id")
    prev = history.select(
        "part_id",
        "snapshot_id",
        F.lag("snapshot_id").over(w).alias("prev_snapshot_id"),
        F.lag("price").over(w).alias("prev_price"),
        "price",
    )
    return prev.filter(
        F.col("prev_price").isNotNull() & (F.col("price") != F.col("prev_price"))
    ).withColumn("change", (F.col("price") - F.col("prev_price")).cast(CHANGE_TYPE))


def price_spikes(history: DataFrame, threshold: float = 0.1) -> DataFrame:
    """One-off jumps of a product's listed price, against the medians of the three rows before and after.

    A price is a spike if it lies at least ``threshold`` below ('low') or
    above ('high') both medians.  At the ends of a history fewer rows count;
    the median of two is their mean.  A price that changes and stays is none.
    """
    w = Window.partitionBy("part_id").orderBy("snapshot_id")

    def median(near) -> Column:
        prices = F.array_sort(F.array_compact(F.array(*(near("price", i).over(w) for i in (1, 2, 3)))))
        middle = F.get(prices, F.floor((F.size(prices) - 1) / 2).cast("int")) + F.get(prices, F.floor(F.size(prices) / 2).cast("int"))
        return (middle / 2).cast(MEDIAN_TYPE)

    near = [F.col("before_price"), F.col("after_price")]
    bound = Decimal(str(threshold))
    low = F.col("price") <= F.least(*near) * F.lit(1 - bound)
    high = F.col("price") >= F.greatest(*near) * F.lit(1 + bound)
    return (
        history.filter(F.col("price").isNotNull())
        .withColumn("before_price", median(F.lag))
        .withColumn("after_price", median(F.lead))
        .filter((near[0] > 0) & (near[1] > 0) & (low | high))
        .select("part_id", "snapshot_id", F.when(low, "low").otherwise("high").alias("direction"), "price", *near)
    )


def run_offers(pages: DataFrame, profile: SiteProfile = DEFAULT_PROFILE) -> DataFrame:
    """(snapshot_id, part_id, shop_name, price): each shop's lowest price for each product in each run.

    Offers come from the latest usable page of each product URL; the price is
    null where none of the shop's prices parses.
    """
    chosen = latest_usable_product_pages(pages, profile)
    facts = parse_pages(product_bodies(pages, profile), ["offers"], profile, only=chosen)
    offers = facts.select("page_id", F.explode("offers").alias("o")).select(
        "page_id", "o.part_id", "o.shop_name", parse_price(F.col("o.price_raw")).alias("price")
    )
    return (
        chosen.join(offers.filter("part_id is not null and shop_name is not null"), "page_id")
        .groupBy("snapshot_id", "part_id", "shop_name")
        .agg(F.min("price").alias("price"))
    )


def offer_history(offers: DataFrame) -> DataFrame:
    """Every shop's price for every product as periods of runs.

    A period ends when a later run shows the shop at another price, or the
    product without that shop.  Runs without any offer for the product, and
    runs in which the shop's price doesn't parse, neither end a period nor
    count.
    """
    # Number the runs that show the product: a shop that skips a number was missing there.
    shown = offers.groupBy("part_id", "snapshot_id").agg(F.count(F.lit(1)).alias("_n")).drop("_n")
    product = Window.partitionBy("part_id")
    shown = shown.withColumn("at", F.row_number().over(product.orderBy("snapshot_id"))).withColumn("last_at", F.max("at").over(product))
    shop = Window.partitionBy("part_id", "shop_name")
    order = shop.orderBy("snapshot_id")
    absent = F.coalesce(F.col("at") - F.lag("at").over(order) > 1, F.lit(False))
    seen = (
        offers.join(shown, ["part_id", "snapshot_id"])
        .withColumn("absent", absent.cast("int"))
        .withColumn("absences", F.sum("absent").over(order))
        .withColumn("gone", (F.col("last_at") > F.max("at").over(shop)).cast("int"))
        .withColumn("all_absences", F.sum("absent").over(shop) + F.col("gone"))
        .filter(F.col("price").isNotNull())
    )
    before = F.lag(F.struct("price", "absences")).over(order)
    starts = F.coalesce(before != F.struct("price", "absences"), F.lit(True)).cast("int")
    periods = seen.withColumn("starts", starts).withColumn("period", F.sum("starts").over(order)).withColumn("periods", F.sum("starts").over(shop))
    return (
        periods.groupBy("part_id", "shop_name", "period")
        .agg(
            F.min("snapshot_id").alias("first_snapshot_id"),
            F.max("snapshot_id").alias("last_snapshot_id"),
            F.first("price").alias("price"),
            F.count(F.lit(1)).alias("n_runs"),
            F.max((F.col("period") == F.col("periods")) & (F.col("absences") == F.col("all_absences"))).alias("is_current"),
        )
        .drop("period")
    )


def priced_offers(pages: DataFrame, profile: SiteProfile = DEFAULT_PROFILE) -> DataFrame:
    """Every offer of every distinct usable product page with its parsed price.

    Columns: page_id, snapshot_id, url, fetched_at, offer_pos, part_id,
    category, shop_name, price (null when the price text does not parse).
    """
    meta = usable_product_meta(pages, profile)
    index = meta.groupBy("page_id").agg(
        F.first("snapshot_id").alias("snapshot_id"),
        F.first("url").alias("url"),
        F.first("fetched_at").alias("fetched_at"),
    )
    bodies = product_bodies(pages, profile)
    facts = parse_pages(bodies, ["offers"], profile)
    offers = facts.select("page_id", F.explode("offers").alias("o")).select(
        "page_id",
        F.col("o.offer_pos").alias("offer_pos"),
        F.col("o.part_id").alias("part_id"),
        F.col("o.category").alias("category"),
        F.col("o.shop_name").alias("shop_name"),
        parse_price(F.col("o.price_raw")).alias("price"),
    )
    return offers.join(index, "page_id")


def offer_spread(pages: DataFrame, profile: SiteProfile = DEFAULT_PROFILE) -> DataFrame:
    """Per usable product page with offers: price range and whether offer 1 is cheapest."""
    bodies = product_bodies(pages, profile)
    facts = parse_pages(bodies, ["offers"], profile)
    priced = facts.filter(F.size("offers") > 0).select(
        "page_id",
        F.size("offers").cast("bigint").alias("n_offers"),
        F.transform("offers", lambda o: parse_price(o["price_raw"])).alias("prices"),
    )
    valid = F.filter("prices", lambda p: p.isNotNull())
    out = priced.select(
        "page_id",
        "n_offers",
        F.size(valid).cast("bigint").alias("n_priced"),
        F.array_min(valid).alias("min_price"),
        F.array_max(valid).alias("max_price"),
        F.get(F.col("prices"), 0).alias("first_price"),
    )
    return out.withColumn("first_is_cheapest", F.col("first_price") == F.col("min_price"))


def hourly_min_price(offers: DataFrame) -> DataFrame:
    """Lowest parseable offer price per clock hour of fetch time and product id.

    Hours are those of the zoneless fetch time, whatever the session's zone.
    """
    return (
        offers.filter(F.col("price").isNotNull())
        .withColumn("window_start", F.window(F.col("fetched_at"), "1 hour")["start"])
        .groupBy("window_start", "part_id")
        .agg(
            F.min("price").alias("min_price"),
            F.count_distinct("page_id").alias("n_pages"),
            F.count(F.lit(1)).alias("n_offers"),
        )
    )


def daily_price_summary(history: DataFrame) -> DataFrame:
    """Per product and day of the run start: run count, min, max and mean listed price."""
    return (
        history.withColumn("day", F.to_date(run_start(F.col("snapshot_id"))))
        .groupBy("part_id", "day")
        .agg(
            F.count(F.lit(1)).alias("n_runs"),
            F.min("price").alias("min_price"),
            F.max("price").alias("max_price"),
            F.avg(F.col("price").cast("double")).alias("avg_price"),
        )
    )


def shop_best_offer_share(listed: DataFrame) -> DataFrame:
    """Per run and shop: product URLs whose listed best offer it holds, and the share."""
    per_shop = listed.groupBy("snapshot_id", "shop_name").agg(
        F.count_distinct("url").alias("n_products")
    )
    per_run = listed.groupBy("snapshot_id").agg(F.count_distinct("url").alias("n_urls"))
    return per_shop.join(per_run, "snapshot_id").select(
        "snapshot_id",
        "shop_name",
        "n_products",
        (F.col("n_products") / F.col("n_urls")).cast("double").alias("share"),
    )


def name_collisions(first_offers: DataFrame) -> DataFrame:
    """Exact names shared by several distinct product ids."""
    ids = first_offers.select("name", "part_id").distinct()
    return (
        ids.groupBy("name")
        .agg(F.count(F.lit(1)).alias("n_ids"), F.sort_array(F.collect_list("part_id")).alias("ids"))
        .filter(F.col("n_ids") > 1)
    )


def shop_price_index(offers: DataFrame) -> DataFrame:
    """Per shop: its offers' mean ratio to their page's cheapest price, and how often it is cheapest."""
    page_min = offers.filter(F.col("price").isNotNull()).groupBy("page_id").agg(
        F.min("price").alias("page_min")
    )
    priced = (
        offers.filter(F.col("price").isNotNull())
        .join(page_min, "page_id")
        .filter(F.col("page_min") > 0)
    )
    return priced.groupBy("shop_name").agg(
        F.count(F.lit(1)).alias("n_offers"),
        F.avg(F.col("price").cast("double") / F.col("page_min").cast("double")).alias("mean_ratio"),
        F.count(F.when(F.col("price") == F.col("page_min"), F.lit(1))).alias("n_cheapest"),
    )


def product_top_shops(offers: DataFrame, k: int = 3) -> DataFrame:
    """Per product, the k shops with the lowest best price (ties by shop name)."""
    best = (
        offers.filter(F.col("price").isNotNull())
        .groupBy("part_id", "shop_name")
        .agg(F.min("price").alias("best_price"))
    )
    w = Window.partitionBy("part_id").orderBy("best_price", "shop_name")
    return (
        best.withColumn("rank", F.row_number().over(w))
        .filter(F.col("rank") <= k)
        .select("part_id", F.col("rank").cast("int").alias("rank"), "shop_name", "best_price")
    )


def distinct_shops_per_day(offers: DataFrame) -> DataFrame:
    """Distinct shops per offer category and fetch day.

    The (category, day, shop) triples are de-duplicated with map-side partial
    aggregation first; the count over them is then exact, which stays cheap
    because the number of shops is small next to the number of offers.
    """
    triples = offers.select("category", F.to_date("fetched_at").alias("day"), "shop_name").distinct()
    # Offers without a shop keep their (category, day) row, counted as 0 shops.
    return triples.groupBy("category", "day").agg(F.count("shop_name").alias("approx_shops"))


def _ols(y: Column, t: Column):
    return (
        F.count(F.lit(1)).alias("n_points"),
        F.regr_slope(y, t).alias("slope"),
        F.regr_intercept(y, t).alias("intercept"),
        F.regr_r2(y, t).alias("r2"),
        F.var_pop(y).alias("var_y"),
    )


def product_price_trend(history: DataFrame, first_run: Column) -> DataFrame:
    """Least-squares daily price trend per product with at least two runs."""
    t = (F.unix_timestamp(run_start(F.col("snapshot_id"))) - F.unix_timestamp(first_run)) / 86400.0
    fit = (
        history.withColumn("t", t.cast("double"))
        .groupBy("part_id")
        .agg(*_ols(F.col("price").cast("double"), F.col("t")))
        .filter(F.col("n_points") >= 2)
    )
    return fit.select(
        "part_id",
        "n_points",
        F.col("slope").alias("slope_per_day"),
        "intercept",
        F.when(F.col("var_y") > 0, F.col("r2")).alias("r2"),
    )


def first_and_last_run(pages: DataFrame):
    """Earliest and latest run start of the page table (a one-row aggregate)."""
    row = pages.agg(
        F.min(run_start(F.col("snapshot_id"))).alias("first"),
        F.max(run_start(F.col("snapshot_id"))).alias("last"),
    ).first()
    return row["first"], row["last"]


# Table-level jobs.


def _pages(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, PAGES)


def product_price_history_job(spark: SparkSession, root: str) -> DataFrame:
    return product_price_history(listed_products(_pages(spark, root)))


def price_change_events_job(spark: SparkSession, root: str) -> DataFrame:
    return price_change_events(product_price_history_job(spark, root))


def hourly_min_price_job(spark: SparkSession, root: str) -> DataFrame:
    return hourly_min_price(priced_offers(_pages(spark, root)))


def daily_price_summary_job(spark: SparkSession, root: str) -> DataFrame:
    return daily_price_summary(product_price_history_job(spark, root))


def shop_best_offer_share_job(spark: SparkSession, root: str) -> DataFrame:
    return shop_best_offer_share(listed_products(_pages(spark, root)))


def offer_spread_job(spark: SparkSession, root: str) -> DataFrame:
    return offer_spread(_pages(spark, root))


def shop_price_index_job(spark: SparkSession, root: str) -> DataFrame:
    return shop_price_index(priced_offers(_pages(spark, root)))


def product_top_shops_job(spark: SparkSession, root: str) -> DataFrame:
    return product_top_shops(priced_offers(_pages(spark, root)))


def approx_distinct_shops_job(spark: SparkSession, root: str) -> DataFrame:
    return distinct_shops_per_day(priced_offers(_pages(spark, root)))


def product_price_trend_job(spark: SparkSession, root: str) -> DataFrame:
    pages = _pages(spark, root)
    first, _ = first_and_last_run(pages)
    return product_price_trend(
        product_price_history(listed_products(pages)), F.lit(first).cast("timestamp_ntz")
    )


def price_spikes_job(spark: SparkSession, root: str) -> DataFrame:
    return price_spikes(product_price_history_job(spark, root))


def offer_history_job(spark: SparkSession, root: str) -> DataFrame:
    return offer_history(run_offers(_pages(spark, root)))

"""What whole builds cost over time: an hourly series without gaps, tested
forecasts, and whether now is a good time to buy.

A product's price holds from the run that read it until the next run that
reads one, so a lost page changes nothing.  Only changes are joined to the
builds: each adds its difference to the build's total at its hour, and a
running sum over the hours gives the series.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pricetrail.functions.columns import CHANGE_TYPE, run_start
from pricetrail.operators.extract import parse_pages
from pricetrail.operators.offers import product_records
from pricetrail.plans.baskets import request_validate, watchlist_expand
from pricetrail.profile import DEFAULT_PROFILE, SiteProfile
from pricetrail.session import kept
from pricetrail.sources.landed import PAGES, WATCHLISTS, latest_pages, product_bodies, read_table

TOTAL_TYPE = "decimal(22,2)"
SERIES_DDL = "basket_name string, hour timestamp_ntz, n_urls bigint, n_priced bigint, n_carried bigint, total decimal(22,2)"
#: Forecast methods; a tie goes to the first.
METHODS = ("last", "week", "line")
WEEK_HOURS = 168
AHEAD_HOURS = 24


@dataclass
class BuildPrices:
    """``series``: totals per basket and hour; ``prices``: (url, hour, price) at each product's priced hours;
    ``urls``: the distinct products (basket_name, url) of the builds."""

    series: DataFrame
    prices: DataFrame
    urls: DataFrame


def hourly_prices(urls: DataFrame, pages: DataFrame, profile: SiteProfile = DEFAULT_PROFILE) -> DataFrame:
    """(url, hour, price): the last price read in each clock hour in which a run priced the product."""
    wanted = urls.select("url", "fetch_url").distinct()
    served = (
        latest_pages(pages)
        .filter("http_status = 200")
        .withColumn("start", run_start(F.col("snapshot_id")))
        .filter(F.col("start").isNotNull())
        .select("page_id", "start", F.col("url").alias("fetch_url"))
        .join(wanted, "fetch_url")
    )
    facts = parse_pages(product_bodies(pages, profile), ["offers"], profile, only=served)
    priced = product_records(facts).filter(F.col("stage").isNull()).select("page_id", "price")
    return (
        served.join(priced, "page_id")
        .withColumn("hour", F.window("start", "1 hour")["start"])
        .groupBy("url", "hour")
        .agg(F.max_by("price", "start").alias("price"))
    )


def build_price_series(watchlists: DataFrame, pages: DataFrame, profile: SiteProfile = DEFAULT_PROFILE) -> BuildPrices:
    """Each build's total at every hour from the first run's to the last one's.

    n_urls: its distinct valid products; n_priced: those with a price by
    then; n_carried: those whose price is from an earlier hour; total: the
    sum of the prices, null if there is none.
    """
    requests = request_validate(watchlist_expand(watchlists), profile).filter("valid")
    urls = kept(requests.select("basket_name", "url", "fetch_url").distinct())
    prices = kept(hourly_prices(urls, pages, profile))

    start = run_start(F.col("snapshot_id"))
    first, last = pages.select(start.alias("start")).agg(F.min("start"), F.max("start")).first()
    if first is None:
        return BuildPrices(pages.sparkSession.createDataFrame([], SERIES_DDL), prices, urls)
    hours = F.sequence(*(F.lit(t.replace(minute=0, second=0)).cast("timestamp_ntz") for t in (first, last)), F.expr("interval 1 hour"))

    before = F.lag("price").over(Window.partitionBy("url").orderBy("hour"))
    changes = prices.select("url", "hour", (F.col("price") - F.coalesce(before, F.lit(0))).alias("change"), before.isNull().alias("new"))
    events = (
        urls.join(changes, "url")
        .groupBy("basket_name", "hour")
        .agg(F.sum("change").alias("change"), F.sum(F.col("new").cast("int")).alias("new"), F.count(F.lit(1)).alias("fresh"))
    )
    sizes = urls.groupBy("basket_name").agg(F.count(F.lit(1)).alias("n_urls"))
    grid = (
        watchlists.select("basket_name")
        .join(sizes, "basket_name", "left")
        .select("basket_name", F.coalesce("n_urls", F.lit(0)).alias("n_urls"), F.explode(hours).alias("hour"))
    )
    so_far = Window.partitionBy("basket_name").orderBy("hour")
    n_priced = F.coalesce(F.sum("new").over(so_far), F.lit(0))
    series = grid.join(events, ["basket_name", "hour"], "left").select(
        "basket_name",
        "hour",
        "n_urls",
        n_priced.alias("n_priced"),
        (n_priced - F.coalesce("fresh", F.lit(0))).alias("n_carried"),
        F.sum("change").over(so_far).cast(TOTAL_TYPE).alias("total"),
    )
    return BuildPrices(series, prices, urls)


def comparable_hours(series: DataFrame) -> DataFrame:
    """The hours at which as many products of the build had a price as at the last one, so that totals compare."""
    whole = Window.partitionBy("basket_name")
    return (
        series.withColumn("last_priced", F.max("n_priced").over(whole))
        .filter("n_priced = last_priced and n_priced > 0")
        .drop("last_priced")
    )


def forecast_backtest(series: DataFrame) -> DataFrame:
    """How far three forecasts of each build's total a day ahead would have missed.

    At every hour with a week of totals behind it and a day ahead, each method
    forecasts from the totals up to that hour: ``last`` repeats the total,
    ``week`` takes the mean of the last week, ``line`` extends the
    least-squares line through all totals so far.  Running sums serve all
    hours in one pass.
    """
    order = Window.partitionBy("basket_name").orderBy("hour")
    week = order.rowsBetween(1 - WEEK_HOURS, 0)
    n = F.row_number().over(order)
    rows = comparable_hours(series).select(
        "basket_name", "hour", "total", n.alias("n"), F.lead("total", AHEAD_HOURS).over(order).alias("actual"),
        F.first("total").over(order).alias("base"), F.sum("total").over(week).alias("week"),
    )
    # Distances from the first total keep the sums small and the line exact.
    rise = F.col("total") - F.col("base")
    x, sum_y, sum_xy = F.col("n").cast("double"), F.sum(rise).over(order), F.sum(rise * F.col("n")).over(order)
    rows = rows.select("*", sum_y.cast("double").alias("sum_y"), sum_xy.cast("double").alias("sum_xy"))
    mean_x = (x + 1) / 2
    slope = (F.col("sum_xy") - mean_x * F.col("sum_y")) / (x * (x * x - 1) / 12)
    forecasts = {
        "last": F.col("total").cast("double"),
        "week": F.col("week").cast("double") / WEEK_HOURS,
        "line": F.col("base").cast("double") + F.col("sum_y") / x + slope * (x + AHEAD_HOURS - mean_x),
    }
    missed = lambda forecast: F.abs(forecast - F.col("actual").cast("double"))
    errors = F.array(*(F.struct(F.lit(i).alias("i"), F.lit(m).alias("method"), missed(forecasts[m]).alias("error")) for i, m in enumerate(METHODS)))
    scored = (
        rows.filter((F.col("n") >= WEEK_HOURS) & F.col("actual").isNotNull())
        .select("basket_name", F.explode(errors).alias("e"))
        .groupBy("basket_name", "e.i", "e.method")
        .agg(F.count(F.lit(1)).alias("n_forecasts"), F.round(F.avg("e.error"), 6).alias("mae"), F.round(F.max("e.error"), 6).alias("worst"))
    )
    best = F.row_number().over(Window.partitionBy("basket_name").orderBy("mae", "i")) == 1
    return scored.select("basket_name", "method", "n_forecasts", "mae", "worst", best.alias("is_best"))


def buy_now_report(builds: BuildPrices) -> DataFrame:
    """Where each build's total stands among its comparable past ones, and its most overpriced product.

    dearest_url: the product whose price now lies furthest above its own
    lowest price in the comparable hours, by the amount url_excess.
    """
    hours = comparable_hours(builds.series)
    whole = Window.partitionBy("basket_name")
    now = (
        hours.withColumn("total_now", F.last("total").over(whole.orderBy("hour").rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)))
        .withColumn("lowest_total", F.min("total").over(whole))
        .groupBy("basket_name", "total_now", "lowest_total")
        .agg(
            F.min("hour").alias("since"),
            F.max(F.when(F.col("total") == F.col("lowest_total"), F.col("hour"))).alias("lowest_hour"),
            F.avg((F.col("total") < F.col("total_now")).cast("double")).alias("share_cheaper"),
        )
    )
    # A price holds until the product's next one; those that still held in a comparable hour count.
    until = F.lead("hour").over(Window.partitionBy("url").orderBy("hour"))
    held = builds.prices.withColumn("until", until)
    excess = (
        builds.urls.join(held, "url")
        .join(now.select("basket_name", "since"), "basket_name")
        .filter(F.col("until").isNull() | (F.col("until") > F.col("since")))
        .groupBy("basket_name", "url")
        .agg((F.max_by("price", "hour") - F.min("price")).cast(CHANGE_TYPE).alias("excess"))
        .groupBy("basket_name")
        .agg(F.min(F.struct((-F.col("excess")).alias("less"), "url")).alias("top"))
    )
    return now.join(excess, "basket_name").select(
        "basket_name", "total_now", "lowest_total", "lowest_hour", "share_cheaper",
        F.col("top.url").alias("dearest_url"),
        (-F.col("top.less")).cast(CHANGE_TYPE).alias("url_excess"),
    )


def _builds(spark: SparkSession, root: str) -> BuildPrices:
    return build_price_series(read_table(spark, root, WATCHLISTS), read_table(spark, root, PAGES))


def build_price_series_job(spark: SparkSession, root: str) -> DataFrame:
    return _builds(spark, root).series


def forecast_backtest_job(spark: SparkSession, root: str) -> DataFrame:
    return forecast_backtest(_builds(spark, root).series)


def buy_now_report_job(spark: SparkSession, root: str) -> DataFrame:
    return buy_now_report(_builds(spark, root))

"""Structured Streaming over landing page files.

Every job reads the landed page files as a file stream with the fixed page
schema and processes each micro-batch with ``foreachBatch``:

* the batch's rows are staged under ``{state}/batch_id={n}`` with overwrite,
  so a batch replayed after a failure replaces its own output and nothing
  is counted twice;
* the results touched by the batch (its runs, or the products it prices)
  are recomputed from the staged rows with the same batch functions the
  table jobs use, and written under the batch's own id.

Late rows therefore update the run they belong to, however late, and copies
of a fetch collapse by ``page_id`` in the staged rows.  The stream checkpoint
lives in the session's shared checkpoint folder, so a restart resumes
after the last committed batch.
"""

from __future__ import annotations

import os
import uuid
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from pricetrail.plans.archive import current_prices_batch, merge_current, usable_product_rows
from pricetrail.plans.baskets import SNAPSHOT_COLUMNS, build_basket_snapshot
from pricetrail.plans.health import fetch_health, page_kinds
from pricetrail.plans.prices import latest_usable_product_pages, listed_products, product_price_history
from pricetrail.session import releasing, work_path
from pricetrail.sources.landed import CATEGORY_SEEDS, PAGES, PAGES_DDL, WATCHLISTS, read_table


def stream_source(path: str) -> str:
    """A path the file stream can watch: a folder as is, a single file as a glob naming it."""
    if os.path.isfile(path):
        head, last = path[:-1], path[-1]
        return f"{head}[{last}]"
    return path


def page_stream(spark: SparkSession, path: str, files_per_trigger: int | None = None) -> DataFrame:
    reader = spark.readStream.schema(PAGES_DDL)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    return reader.parquet(stream_source(path))


def _read(spark: SparkSession, path: str, ddl: str) -> DataFrame:
    try:
        return spark.read.schema(ddl).parquet(path)
    except AnalysisException:
        return spark.createDataFrame([], ddl)


def run_stream(stream: DataFrame, checkpoint: str, on_batch) -> None:
    """Process everything available now, batch by batch, then stop."""
    def handle(df: DataFrame, batch_id: int) -> None:
        with releasing():
            on_batch(df, batch_id)

    query = (
        stream.writeStream.foreachBatch(handle)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def _stage(df: DataFrame, state: str, batch_id: int) -> None:
    df.write.mode("overwrite").parquet(f"{state}/batch_id={batch_id}")


# Fetch health kept current.


def streaming_fetch_health(spark: SparkSession, source: str, seeds: DataFrame, base: str) -> DataFrame:
    state, ckpt = f"{base}/state", f"{base}/checkpoint"
    meta_ddl = PAGES_DDL

    def on_batch(df: DataFrame, batch_id: int) -> None:
        # Bodies are not needed here, only whether one is present.
        meta = df.withColumn("html", F.when(F.col("html").isNotNull(), F.lit("")))
        _stage(meta, state, batch_id)

    run_stream(page_stream(spark, source), ckpt, on_batch)
    staged = _read(spark, state, meta_ddl)
    return fetch_health(page_kinds(staged, seeds))


# Basket snapshots kept current.


def streaming_basket_snapshot(
    spark: SparkSession, source: str, watchlists: DataFrame, base: str
) -> DataFrame:
    state, ckpt = f"{base}/state", f"{base}/checkpoint"
    out, touched_runs = f"{base}/basket_snapshot", f"{base}/runs"
    empty = build_basket_snapshot(watchlists, spark.createDataFrame([], PAGES_DDL)).snapshot

    def on_batch(df: DataFrame, batch_id: int) -> None:
        _stage(df, state, batch_id)
        runs = df.select("snapshot_id").distinct()
        _stage(runs, touched_runs, batch_id)
        pages = _read(spark, state, PAGES_DDL).filter(
            F.col("snapshot_id").isin([r["snapshot_id"] for r in runs.collect()])
        )
        _stage(build_basket_snapshot(watchlists, pages).snapshot, out, batch_id)

    run_stream(page_stream(spark, source), ckpt, on_batch)
    # A run's rows are those of the last batch that touched it, even if that left none.
    last = _read(spark, touched_runs, "snapshot_id string, batch_id long").groupBy("snapshot_id").agg(
        F.max("batch_id").alias("batch_id")
    )
    stored = spark.read.schema(empty.schema.add("batch_id", "long")).parquet(out) if last.head(1) else None
    return stored.join(last, ["snapshot_id", "batch_id"], "left_semi").select(*SNAPSHOT_COLUMNS) if stored else empty


# Listed prices: alerts and the current price table.

LISTED_DDL = (
    "snapshot_id string, url string, page_id bigint, fetched_at timestamp_ntz, name string, "
    "price decimal(12,2), part_id string, brand string, category string, shop_name string, "
    "shop_id string"
)


def _stage_listed(spark: SparkSession, state: str):
    """A batch handler that parses the batch's product pages once and stages them.

    A usable page that yields no product is staged without one: as the latest
    fetch of its URL it withdraws the price that an earlier fetch gave.
    """

    def on_batch(df: DataFrame, batch_id: int) -> None:
        keys = ["snapshot_id", "url", "page_id", "fetched_at"]
        listed = latest_usable_product_pages(df).join(listed_products(df), keys, "left")
        _stage(listed.select(*[c.split()[0] for c in LISTED_DDL.split(", ")]), state, batch_id)

    return on_batch


def listed_history(listed: DataFrame) -> DataFrame:
    """Price history from staged per-page rows: per run and URL the latest usable page."""
    m = F.max(F.struct("fetched_at", "page_id")).alias("m")
    latest = listed.groupBy("snapshot_id", "url").agg(m).select(
        "snapshot_id", "url", F.col("m.page_id").alias("page_id")
    )
    chosen = listed.join(latest.select("page_id"), "page_id", "left_semi")
    return product_price_history(chosen.filter(F.col("part_id").isNotNull()))


def price_drop_alerts(history: DataFrame, threshold: float = 0.05) -> DataFrame:
    """Runs in which a product's listed price fell at least ``threshold`` below its previous priced run."""
    from pyspark.sql import Window

    w = Window.partitionBy("part_id").orderBy("snapshot_id")
    prev = history.select(
        "part_id",
        "snapshot_id",
        F.lag("snapshot_id").over(w).alias("prev_snapshot_id"),
        F.lag("price").over(w).alias("prev_price"),
        "price",
    )
    # Compared in decimals, so a drop of exactly the threshold alerts.
    keep = Decimal(str(round(1 - threshold, 12)))
    return prev.filter(
        F.col("prev_price").isNotNull() & (F.col("price") <= F.col("prev_price") * F.lit(keep))
    ).withColumn(
        "drop", (F.lit(1.0) - F.col("price").cast("double") / F.col("prev_price").cast("double"))
    )


def streaming_price_drop_alerts(
    spark: SparkSession, source: str, base: str, threshold: float = 0.05
) -> DataFrame:
    state, ckpt = f"{base}/state", f"{base}/checkpoint"
    run_stream(page_stream(spark, source), ckpt, _stage_listed(spark, state))
    return price_drop_alerts(listed_history(_read(spark, state, LISTED_DDL)), threshold)


CURRENT_DDL = (
    "part_id string, name string, price decimal(12,2), shop_name string, shop_id string, "
    "snapshot_id string, fetched_at timestamp_ntz, page_id bigint"
)


def streaming_current_prices(spark: SparkSession, source: str, base: str) -> DataFrame:
    """Upsert each batch's products into a versioned current-price table."""
    ckpt, versions = f"{base}/checkpoint", f"{base}/current"

    def on_batch(df: DataFrame, batch_id: int) -> None:
        previous = _read(spark, f"{versions}/v={batch_id - 1}", CURRENT_DDL) if batch_id > 0 else None
        batch = current_prices_batch(usable_product_rows(df))
        merged = merge_current(previous, batch)
        merged.write.mode("overwrite").parquet(f"{versions}/v={batch_id}")

    run_stream(page_stream(spark, source), ckpt, on_batch)
    try:
        stored = spark.read.parquet(versions)
    except AnalysisException:
        return spark.createDataFrame([], CURRENT_DDL).drop("page_id")
    last = stored.agg(F.max("v")).first()[0]
    return stored.filter(F.col("v") == last).select(*[c.split()[0] for c in CURRENT_DDL.split(", ")]).drop("page_id")


# Table-level jobs: stream the page table of a folder through a fresh checkpoint.


def _base(spark: SparkSession, what: str) -> str:
    return work_path(spark, "streams", what, uuid.uuid4().hex)


def streaming_fetch_health_job(spark: SparkSession, root: str) -> DataFrame:
    return streaming_fetch_health(
        spark, f"{root.rstrip('/')}/{PAGES}.parquet", read_table(spark, root, CATEGORY_SEEDS), _base(spark, "health")
    )


def streaming_basket_snapshot_job(spark: SparkSession, root: str) -> DataFrame:
    return streaming_basket_snapshot(
        spark, f"{root.rstrip('/')}/{PAGES}.parquet", read_table(spark, root, WATCHLISTS), _base(spark, "baskets")
    )


def price_drop_alerts_stream_job(spark: SparkSession, root: str) -> DataFrame:
    return streaming_price_drop_alerts(spark, f"{root.rstrip('/')}/{PAGES}.parquet", _base(spark, "alerts"))


def streaming_current_prices_job(spark: SparkSession, root: str) -> DataFrame:
    return streaming_current_prices(spark, f"{root.rstrip('/')}/{PAGES}.parquet", _base(spark, "current"))

"""Shared shapes of the snapshot jobs: the reject table and small helpers."""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricetrail.session import work_path
from pricetrail.sources.run_store import RunStore

REJECT_COLUMNS = (
    "dataset",
    "snapshot_id",
    "group_name",
    "item_pos",
    "url",
    "page_id",
    "stage",
    "reason",
)
REJECT_DDL = (
    "dataset string, snapshot_id string, group_name string, item_pos int, url string, "
    "page_id bigint, stage string, reason string"
)


def rejects(
    df: DataFrame,
    dataset: str,
    group_name: Column,
    url: Column,
    stage: Column,
    reason: Column,
    item_pos: Column | None = None,
    page_id: Column | None = None,
) -> DataFrame:
    """Project rows onto the reject table's fixed columns."""
    return df.select(
        F.lit(dataset).alias("dataset"),
        F.col("snapshot_id").cast("string").alias("snapshot_id"),
        group_name.cast("string").alias("group_name"),
        (item_pos if item_pos is not None else F.lit(None)).cast("int").alias("item_pos"),
        url.cast("string").alias("url"),
        (page_id if page_id is not None else F.lit(None)).cast("bigint").alias("page_id"),
        stage.cast("string").alias("stage"),
        reason.cast("string").alias("reason"),
    )


def fetch_reason(page_id: Column, http_status: Column) -> Column:
    """Why a request's page in a run is not usable."""
    return (
        F.when(page_id.isNull(), F.lit("no landed page in the run"))
        .when(http_status != 200, F.concat(F.lit("http status "), http_status.cast("string")))
        .otherwise(F.lit("page without body"))
    )


def union_all(dfs) -> DataFrame:
    dfs = list(dfs)
    out = dfs[0]
    for d in dfs[1:]:
        out = out.unionByName(d)
    return out


def store_rejects(rows: DataFrame, dataset: str, path: str | None = None) -> str:
    """Write a job's rejections to a reject table of their own and return its path.

    Without ``path`` the table goes to a fresh folder below the cluster's
    shared one.
    """
    path = path or work_path(rows.sparkSession, "rejects", f"{dataset}-{uuid.uuid4().hex}")
    rows.select(*REJECT_COLUMNS).write.parquet(path)
    return path


def page_rejects(errors: DataFrame, pages: DataFrame, dataset: str) -> DataFrame:
    """Pages that a job couldn't read (page_id, reason), as rows of the reject table."""
    index = pages.select("page_id", "snapshot_id", "url").dropDuplicates(["page_id"])
    found = errors.groupBy("page_id").agg(F.min("reason").alias("reason")).join(index, "page_id")
    return rejects(
        found, dataset, F.col("url"), F.col("url"), F.lit("parse"), F.col("reason"), page_id=F.col("page_id")
    )


def stored_snapshot(
    pages: DataFrame, dataset: str, rows: DataFrame, bad: DataFrame, archive: str | None = None
) -> DataFrame:
    """Store a snapshot job's rows and rejections of all runs of ``pages``; return the rows as stored.

    Without ``archive`` they go to a fresh archive below the cluster's shared
    folder.
    """
    spark = pages.sparkSession
    store = RunStore(spark, archive or work_path(spark, "archive", f"{dataset}-{uuid.uuid4().hex}"))
    store.commit(pages, {dataset: rows, "rejects": bad})
    return store.read(dataset)

"""Intermediate tables and running numbers for jobs that survive lost executors."""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pricetrail.session import work_path


def stored(df: DataFrame, name: str) -> DataFrame:
    """The rows written to a fresh table in the cluster's shared folder and read back.

    Later steps then start from the files instead of recomputing the past.
    """
    path = work_path(df.sparkSession, f"{name}-{uuid.uuid4().hex}")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def numbered(df: DataFrame, group: str, name: str, order: list[str | Column], spread: int | None = None) -> DataFrame:
    """Number the rows of every group from 0, without gaps, as column ``name``.

    A group may hold most of the rows: its rows are numbered in ``spread``
    parts by the hash of ``order``, and each part starts where the one before
    it ends.
    """
    spread = spread or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    df = df.withColumn("_part", F.pmod(F.xxhash64(*order), F.lit(spread)).cast("int"))
    before = Window.partitionBy("_group").orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    starts = (
        df.groupBy(F.col(group).alias("_group"), "_part")
        .agg(F.count("*").alias("_n"))
        .select("_group", F.col("_part").alias("_of"), F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_start"))
    )
    within = Window.partitionBy(group, "_part").orderBy(*order)
    return (
        df.withColumn("_place", F.row_number().over(within) - 1)
        .join(starts, F.col(group).eqNullSafe(F.col("_group")) & (F.col("_part") == F.col("_of")))
        .withColumn(name, (F.col("_start") + F.col("_place")).cast("long"))
        .drop("_part", "_place", "_group", "_of", "_start")
    )

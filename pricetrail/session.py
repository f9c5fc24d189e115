"""Session-level helpers that read, and only where unset fill in, settings."""

from __future__ import annotations

import tempfile
import threading
from contextlib import contextmanager

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession

_open = threading.local()


def kept(df: DataFrame) -> DataFrame:
    """Persist rows that several branches of a job read (memory, spilling to disk)."""
    df = df.persist(StorageLevel.MEMORY_AND_DISK)
    if getattr(_open, "frames", None) is not None:
        _open.frames.append(df)
    return df


@contextmanager
def releasing():
    """Unpersist what ``kept`` persists inside, and nothing of the caller's."""
    outer, _open.frames = getattr(_open, "frames", None), []
    try:
        yield
    finally:
        for df in _open.frames:
            df.unpersist()
        _open.frames = outer


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared folder for checkpoints and intermediate tables.

    Taken from the session (``spark.checkpoint.dir`` or the context's
    checkpoint directory).  Only when neither is set and the session runs
    in local mode (a single machine, as in tests) is a fresh local folder
    created and registered; on a cluster an unset folder is an error,
    because a machine-local folder would not survive the loss of an
    executor.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get(
        "spark.checkpoint.dir", None
    )
    if not configured:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; name a shared folder for checkpoints "
                "and intermediate tables"
            )
        configured = tempfile.mkdtemp(prefix="pricetrail-ckpt-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def work_path(spark: SparkSession, *parts: str) -> str:
    """A path under the shared checkpoint folder."""
    base = checkpoint_dir(spark).rstrip("/")
    return "/".join([base, *parts])

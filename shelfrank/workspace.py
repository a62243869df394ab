"""Checkpointing and caching helpers for intermediate results that must survive executor loss."""

from __future__ import annotations

import atexit
import shutil
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_SETTING = "spark.checkpoint.dir"

_ADAPTIVE_CACHE_SETTING = "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning"


def get_shared_root(spark: SparkSession) -> str:
    """Return the session's checkpoint directory, which must be accessible to all executors.

    It may only be unset in local mode, which falls back to a temporary directory that is deleted on process exit.
    """
    sc = spark.sparkContext
    root = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if root is None:
        if sc.master.partition("[")[0] != "local":
            raise ValueError(
                f"set {CHECKPOINT_SETTING} to a folder that all executors share"
            )
        root = tempfile.mkdtemp(prefix="shelfrank-")
        atexit.register(shutil.rmtree, root, ignore_errors=True)
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def new_work_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the shared checkpoint directory."""
    return f"{get_shared_root(spark)}/{prefix}-{uuid.uuid4().hex}"


def materialize(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows`` to the shared directory. Use for results that are read more than once."""
    get_shared_root(rows.sparkSession)
    return rows.checkpoint()


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache ``rows`` within a ``with`` block and unpersist on exit. Lost partitions are recomputed.

    Adaptive query execution is allowed to coalesce the cached partitions. By default Spark would keep the session's
    full shuffle partition count, and a small batch would be written as thousands of files.
    """
    conf = rows.sparkSession.conf
    original_value = conf.get(_ADAPTIVE_CACHE_SETTING)
    conf.set(_ADAPTIVE_CACHE_SETTING, "true")
    try:
        rows.persist()
    finally:
        conf.set(_ADAPTIVE_CACHE_SETTING, original_value)
    try:
        yield rows
    finally:
        rows.unpersist()

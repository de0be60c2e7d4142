"""Session helpers: where durable intermediate results go."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession

#: Removes a query's shuffle files at its end. It is read when a DataFrame is made, not when it runs.
_CLEAN_UP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    Falls back to a folder inside the session's warehouse (shared storage on
    a cluster) only when no checkpoint folder is configured.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        warehouse = spark.conf.get("spark.sql.warehouse.dir")
        configured = warehouse.rstrip("/") + "/_checkpoints"
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def durable(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in the checkpoint folder and cut its lineage.

    Used before a result is read by several jobs (model fitting makes
    several passes), so that neither recomputation nor a lost executor
    re-runs the whole upstream plan. The shuffle files behind the result
    are of no more use and go at once, so that long jobs don't fill the disks.
    """
    spark = df.sparkSession
    checkpoint_root(spark)
    before = spark.conf.get(_CLEAN_UP, None)
    spark.conf.set(_CLEAN_UP, "true")
    try:
        own = df.select("*")
    finally:
        if before is None:
            spark.conf.unset(_CLEAN_UP)
        else:
            spark.conf.set(_CLEAN_UP, before)
    return own.checkpoint(eager=True)


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh, unique path under the checkpoint folder for a written table."""
    return os.path.join(checkpoint_root(spark), f"{name}-{uuid.uuid4().hex}")

"""Streaming post jobs bound to a folder of Parquet tables.

Each job streams ``posts_train`` and ``posts_test`` from ``data_dir`` until
all available input is processed, and returns the maintained result table.
State, progress and result are kept in ``folder``. A later call with the same
folder goes on where the last one stopped and reads only files added since;
without a folder, a new one under the session's checkpoint folder is used.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from tessera.session import scratch_path
from tessera.streaming import posts as streams


def table_glob(data_dir: str, name: str) -> str:
    """A path pattern matching exactly the table file ``name`` (a file source reads folders or globs)."""
    return os.path.join(data_dir, f"[{name[0]}]{name[1:]}.parquet")


def _inputs(spark: SparkSession, data_dir: str, max_files_per_trigger: int | None):
    train = streams.post_stream(spark, table_glob(data_dir, "posts_train"), "posts_train", "train", max_files_per_trigger)
    test = streams.post_stream(spark, table_glob(data_dir, "posts_test"), "posts_test", "test", max_files_per_trigger)
    return streams.distinct_posts(train, test)


def stream_channel_daily_post_counts(
    spark: SparkSession, data_dir: str, max_files_per_trigger: int | None = None, folder: str | None = None
) -> DataFrame:
    root = folder or scratch_path(spark, "daily-counts")
    query = streams.start_daily_counts(
        _inputs(spark, data_dir, max_files_per_trigger), os.path.join(root, "result"), os.path.join(root, "checkpoint")
    )
    query.awaitTermination()
    return streams.read_daily_counts(spark, os.path.join(root, "result"))


def stream_post_history_features(
    spark: SparkSession, data_dir: str, max_files_per_trigger: int | None = None, folder: str | None = None
) -> DataFrame:
    root = folder or scratch_path(spark, "history-features")
    query = streams.start_history_features(
        _inputs(spark, data_dir, max_files_per_trigger),
        os.path.join(root, "result"),
        os.path.join(root, "posts"),
        os.path.join(root, "checkpoint"),
    )
    query.awaitTermination()
    return streams.read_history_features(spark, os.path.join(root, "result"))

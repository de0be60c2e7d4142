"""Structured Streaming versions of the post jobs.

Posts arrive as files appended to the training and test folders. Both
streams are tagged with their split, and repeated posts are dropped with
streaming de-duplication on ``(id, split)`` (rows with equal ids are copies),
kept in the state store across micro-batches and restarts.

Late posts of any age are accepted, so no watermark bounds that state: the
state holds one key per distinct post. Progress and state live in the
checkpoint folder; a stopped query resumes from it without losing or
double-counting posts.

* Daily counts: a streaming aggregation in complete mode; each micro-batch
  replaces the result table with the current counts (channels x days rows).
* History features: a late post changes the features of every later post
  of its channel, so each micro-batch appends its new posts to a history
  table partitioned by channel bucket, reads back only the buckets it
  touched, and recomputes their features, overwriting those bucket
  partitions of the result. Replaying a batch after a failure rewrites the
  same partitions with the same rows.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tessera.plans import posts as plans
from tessera.sources.tables import SCHEMAS

KEY_COLUMNS = ["id", "channel_id", "date"]


def post_stream(spark: SparkSession, path: str, table: str, split: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the post files under ``path`` (folder or glob) with the declared schema."""
    reader = spark.readStream.schema(SCHEMAS[table])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path).select(*KEY_COLUMNS).withColumn("split", F.lit(split))


def distinct_posts(train: DataFrame, test: DataFrame) -> DataFrame:
    """Both streams with repeats dropped across micro-batches."""
    return train.unionByName(test).dropDuplicates(["id", "split"])


def daily_counts(posts: DataFrame) -> DataFrame:
    return plans.daily_post_counts(posts)


def start_daily_counts(
    posts: DataFrame, output_path: str, checkpoint_path: str, available_now: bool = True
) -> StreamingQuery:
    """Keep the per-channel daily counts table current."""

    def replace(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(output_path)

    writer = (
        daily_counts(posts).writeStream.outputMode("complete").foreachBatch(replace)
        .option("checkpointLocation", checkpoint_path)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def _bucket(buckets: int):
    return F.pmod(F.xxhash64("channel_id"), F.lit(buckets)).cast("int")


def start_history_features(
    posts: DataFrame,
    output_path: str,
    history_path: str,
    checkpoint_path: str,
    buckets: int = 64,
    available_now: bool = True,
) -> StreamingQuery:
    """Keep the channel-history features of every post current, late posts included."""

    def update(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        fresh = batch.withColumn("bucket", _bucket(buckets))
        # History is laid out as batch_id=<n>/bucket=<b>, so reading a few buckets prunes the rest.
        written = os.path.join(history_path, f"batch_id={batch_id}")
        fresh.write.mode("overwrite").partitionBy("bucket").parquet(written)
        # Read back what was written rather than re-running the stateful batch; at most ``buckets`` integers.
        back = spark.read.schema(fresh.schema).parquet(written)
        touched = [r["bucket"] for r in back.select("bucket").distinct().collect()]
        if not touched:
            return
        affected = spark.read.parquet(history_path).where(F.col("bucket").isin(touched)).drop("batch_id")
        features = plans.history_features(affected.drop("bucket")).withColumn("bucket", _bucket(buckets))
        (
            features.write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("bucket")
            .parquet(output_path)
        )

    writer = posts.writeStream.foreachBatch(update).option("checkpointLocation", checkpoint_path)
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def read_history_features(spark: SparkSession, output_path: str) -> DataFrame:
    cols = ["id", "split", "channel_id", "days_since_first_post", "avg_num_posts_per_day", "post_row_number_over_day"]
    return spark.read.parquet(output_path).select(*cols)


def read_daily_counts(spark: SparkSession, output_path: str) -> DataFrame:
    return spark.read.parquet(output_path).select("channel_id", "day", "num_posts")

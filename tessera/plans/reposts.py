"""Posts whose text another channel published first."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: A text is popular with one in so many posts; there can't be more popular texts than that.
POPULAR = 1000


def trace_reposts(posts: DataFrame) -> DataFrame:
    """The earliest post of each reposted text, and the delay of every repost in another channel.

    ``posts`` has distinct ``id, split, channel_id, date, text``. Texts are
    compared by a cryptographic hash, so they never travel themselves. The
    earliest post is a minimum, taken in part before any shuffle. It is sent to
    all tasks for the few popular texts, whose posts therefore stay where they
    are, and joined by hash for all others.
    """
    own = posts.where(F.col("text") != "").select("id", "split", "channel_id", "date", F.sha2("text", 256).alias("text"))
    earliest = F.min(F.struct("date", "id", "split", "channel_id")).alias("source")
    texts = own.groupBy("text").agg(
        earliest, F.count(F.lit(1)).alias("posts"), (F.min("channel_id") != F.max("channel_id")).alias("travelled")
    )
    texts = texts.where("travelled").select("text", "source", "posts")
    limit = own.count() / POPULAR
    popular = F.broadcast(texts.where(F.col("posts") > limit))
    rest = own.join(popular.select("text"), "text", "left_anti").join(texts.where(F.col("posts") <= limit), "text")
    traced = own.join(popular, "text").unionByName(rest)
    return traced.where("channel_id != source.channel_id").select(
        "id", "split", "channel_id",
        F.col("source.id").alias("source_id"),
        F.col("source.split").alias("source_split"),
        F.col("source.channel_id").alias("source_channel_id"),
        F.expr("(date - source.date) div interval '1' second").alias("delay_seconds"),
    )

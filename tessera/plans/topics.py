"""What channels write about."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.operators.relational import top_k_per_group
from tessera.session import durable

WHITE_SPACE = r"[\s\p{Z}\x0B\x{85}]+"
WORD = r"[\p{L}\p{M}]+"


def channel_words(posts: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` words that most set each channel's posts apart from other channels.

    ``posts`` has distinct ``id, split, channel_id, text``. A word scores the share
    of the channel's posts that hold it, times the logarithm of how few channels
    use it. Links are left out, and so are posts without words. Posts are counted
    in part before any shuffle, so only counts of a channel's words travel.
    """
    pieces = F.filter(F.split("text", WHITE_SPACE), lambda piece: ~F.lower(piece).contains("http"))
    words = F.array_distinct(F.regexp_extract_all(F.lower(F.array_join(pieces, " ")), F.lit(WORD), F.lit(0)))
    # An empty word stands for the post itself, so one count gives a channel's posts as well.
    held = posts.select("channel_id", words.alias("words")).where(F.size("words") > 0)
    held = held.select("channel_id", F.explode(F.array_append("words", F.lit(""))).alias("word"))
    counts = durable(held.groupBy("channel_id", "word").agg(F.count(F.lit(1)).alias("num_posts")))
    sizes = counts.where("word = ''").select("channel_id", F.col("num_posts").alias("_posts"))
    users = counts.where("word <> ''").groupBy("word").agg(F.count(F.lit(1)).alias("_users"))
    rarity = F.log(F.lit(sizes.count()) / F.col("_users"))
    scored = counts.join(users, "word").join(sizes, "channel_id").withColumn(
        "score", F.round(F.col("num_posts") / F.col("_posts") * rarity, 6)
    )
    ranked = top_k_per_group(scored.where("score > 0"), ["channel_id"], [F.desc("score"), F.asc("word")], k)
    return ranked.select("channel_id", "rank", "word", "num_posts", "score")

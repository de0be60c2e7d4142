"""Titles that are like each other by the people who worked on them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.operators.relational import top_k_per_group
from tessera.session import durable

#: People with more titles than this are busy: their titles are never all paired.
BUSY = 1000


def _sharing(credits: DataFrame) -> DataFrame:
    """Pairs of titles, each once, with the number of people credited in both."""
    pairs = credits.join(credits.withColumnRenamed("tconst", "similar_tconst"), "nconst").where("tconst < similar_tconst")
    return pairs.groupBy("tconst", "similar_tconst").agg(F.count(F.lit(1)).alias("others"))


def similar_titles(principals: DataFrame, k: int = 10, busy: int = BUSY) -> DataFrame:
    """The ``k`` titles most like each title: people in both, divided by people in either.

    Titles that share somebody who isn't busy are paired directly. Titles are
    also grouped by the busy people they have. Of a group, only the titles with
    the fewest people can be among the best ``k`` unless they share somebody
    else too, which the first step finds. So each title meets ``k`` + 1 titles
    of a group, itself perhaps included, and the result is still exact.

    Likeness is mutual, so a pair is counted and scored once and then offered to both titles.
    """
    credits = durable(principals.select("tconst", "nconst").distinct())
    people = credits.groupBy("nconst").agg((F.count(F.lit(1)) > busy).alias("busy"))
    known = durable(credits.join(people, "nconst"))
    busy_people = F.sort_array(F.collect_list(F.when(F.col("busy"), F.col("nconst"))))
    titles = durable(known.groupBy("tconst").agg(F.count(F.lit(1)).alias("size"), busy_people.alias("stars")))

    direct = _sharing(known.where("not busy").select("nconst", "tconst"))

    starred = titles.where(F.size("stars") > 0)
    smallest = top_k_per_group(starred, ["stars"], [F.asc("size"), F.asc("tconst")], k + 1)
    groups = starred.select("stars").distinct().withColumn("star", F.explode("stars"))
    meeting = groups.join(groups.withColumnRenamed("stars", "their_stars"), "star").select("stars", "their_stars").distinct()
    offered = meeting.join(smallest.select(F.col("stars").alias("their_stars"), F.col("tconst").alias("similar_tconst")), "their_stars")
    by_stars = starred.join(offered, "stars").where("tconst <> similar_tconst")

    ends = [side("tconst", "similar_tconst").alias(name) for side, name in ((F.least, "tconst"), (F.greatest, "similar_tconst"))]
    pairs = direct.unionByName(by_stars.select(*ends, F.lit(0).cast("long").alias("others")))
    pairs = pairs.groupBy("tconst", "similar_tconst").agg(F.max("others").alias("others"))
    theirs = titles.toDF("similar_tconst", "their_size", "their_stars")
    shared = F.col("others") + F.size(F.array_intersect("stars", "their_stars"))
    scored = pairs.join(titles, "tconst").join(theirs, "similar_tconst").withColumn("num_shared", shared)
    scored = scored.withColumn("similarity", F.col("num_shared") / (F.col("size") + F.col("their_size") - F.col("num_shared")))
    ways = [F.struct(F.col(a).alias("tconst"), F.col(b).alias("similar_tconst")) for a, b in (("tconst", "similar_tconst"), ("similar_tconst", "tconst"))]
    scored = scored.select(F.inline(F.array(*ways)), "num_shared", "similarity")
    order = [F.desc("similarity"), F.desc("num_shared"), F.asc("similar_tconst")]
    return top_k_per_group(scored, ["tconst"], order, k).select("tconst", "rank", "similar_tconst", "num_shared", "similarity")

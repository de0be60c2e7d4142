"""How far people are from each other through the titles they worked on together."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.session import durable

TOGETHER = ("director", "actress", "actor", "self")


def collaboration_distance(principals: DataFrame, person: str) -> DataFrame:
    """``nconst`` and ``distance`` of everybody linked to ``person`` by a chain of shared titles.

    A breadth-first search over two steps a round: the people found last lead to
    their titles, and these to everyone in them. Pairs of people are never made,
    so a title adds as many rows as it has people, however many those are.
    """
    credits = durable(principals.where(F.col("category").isin(*TOGETHER)).select("nconst", "tconst").distinct())
    reached = durable(credits.where(F.col("nconst") == person).select("nconst", F.lit(0).alias("distance")).distinct())
    distance = 0
    while True:
        last = reached.where(F.col("distance") == distance)
        if last.isEmpty():
            return reached
        distance += 1
        titles = credits.join(last, "nconst", "left_semi").select("tconst").distinct()
        people = credits.join(titles, "tconst", "left_semi").select("nconst").distinct()
        found = people.join(reached, "nconst", "left_anti").select("nconst", F.lit(distance).alias("distance"))
        reached = durable(reached.unionByName(found))

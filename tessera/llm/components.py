"""Connected components of a graph given as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.session import durable


def _hook(edges: DataFrame) -> DataFrame:
    """Tie the larger neighbours of each node to its smallest one."""
    both = edges.union(edges.select("b", "a"))
    least = both.groupBy("a").agg(F.min("b").alias("least")).select("a", F.least("a", "least").alias("least"))
    return both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()


def _flatten(edges: DataFrame) -> DataFrame:
    """Tie each node and its smaller neighbours to the smallest of them. Edges run from larger to smaller."""
    least = edges.groupBy("a").agg(F.min("b").alias("least"))
    others = edges.join(least, "a").where("b > least").select(F.col("b").alias("a"), F.col("least").alias("b"))
    return others.union(least).distinct()


def component_roots(edges: DataFrame) -> DataFrame:
    """The smallest node reachable from each node of ``edges``, as columns ``node`` and ``root``.

    ``edges`` has two long columns, in any order and with repeats. Hooking and
    flattening in turn halves long chains, so few rounds are needed, and a
    node with many neighbours is only ever aggregated. Nothing but two numbers
    per round reaches the driver.
    """
    a, b = edges.columns
    now = durable(
        edges.select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b")).where("a > b").distinct()
    )
    mark = None
    while True:
        after = durable(_flatten(_hook(now)))
        # Equal sums of hashes and counts mean that a round changed no edge.
        seen = tuple(after.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())
        now = after
        if seen == mark:
            break
        mark = seen
    roots = now.select(F.col("a").alias("node"), F.col("b").alias("root"))
    own = now.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct()
    return roots.union(own)

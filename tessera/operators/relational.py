"""Relational building blocks: de-duplication, list explosion and top-k.

These compose built-in DataFrame operators only; Catalyst plans and
optimises them like hand-written SQL.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def distinct_rows(df: DataFrame) -> DataFrame:
    """Collapse exact repeated rows.

    Spark plans this as a hash aggregate with a map-side partial step, so a
    row repeated millions of times is reduced inside each task before the
    shuffle instead of landing whole in one reducer.
    """
    return df.distinct()


def explode_delimited(
    df: DataFrame, column: str, alias: str, sep: str = ",", outer: bool = False
) -> DataFrame:
    """One row per token of a delimited list column.

    Every separator splits (regular-expression split with no limit), so
    empty tokens are kept and nothing is trimmed. A NULL list gives no row,
    unless ``outer`` keeps it with a NULL token.
    """
    tokens = F.split(F.col(column), sep, -1)
    exploded = F.explode_outer(tokens) if outer else F.explode(tokens)
    keep = [c for c in df.columns if c != column]
    return df.select(*keep, exploded.alias(alias))


def explode_pairs(
    df: DataFrame,
    left: str,
    right: str,
    left_alias: str,
    right_alias: str,
    sep: str = ",",
) -> DataFrame:
    """The per-row cross product of two delimited lists.

    Two chained explodes: a row with ``a`` left tokens and ``b`` right tokens
    gives ``a * b`` rows, and a NULL list on either side gives none.
    """
    step = explode_delimited(df, left, left_alias, sep)
    return explode_delimited(step, right, right_alias, sep)


def top_k_per_group(
    df: DataFrame,
    group_cols: Sequence[str],
    order: Sequence[Column],
    k: int,
    rank_col: str = "rank",
) -> DataFrame:
    """The first ``k`` rows of each group under a total order, with a 1-based rank.

    Filtering on ``row_number`` lets Spark insert a partial window group limit
    before the shuffle, so each map task forwards at most ``k`` rows per
    group: a group holding a large share of the data costs no more shuffle
    than a small one.
    """
    w = Window.partitionBy(*group_cols).orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(w)).where(F.col(rank_col) <= k)


def spread(df: DataFrame, min_partitions: int | None = None) -> DataFrame:
    """Round-robin repartition a compute-heavy input that has too few partitions.

    A small file is read as one split, which would run a heavy per-row step
    (such as text tokenisation) in a single task. Inputs that already have
    at least as many partitions as the cluster runs at once are left as
    they are, so large inputs pay no extra shuffle.
    """
    target = min_partitions or df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < target:
        return df.repartition(target)
    return df

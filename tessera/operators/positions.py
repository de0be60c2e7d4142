"""Global positions (0-based ranks) under a total order, without a single-task sort.

``row_number()`` over an unpartitioned window moves every row into one task.
Instead the rows are range-partitioned and sorted by Spark, each partition's
row count is taken (one small row per partition), and a row's position is
its partition's offset plus its place inside the partition. The sorted rows
are checkpointed first so that the counting pass and the numbering pass read
the same partitioning even if a task is retried.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.session import durable

_LOW_BITS = (1 << 33) - 1


def with_global_position(df: DataFrame, order: Sequence[str | Column], position_col: str = "position") -> DataFrame:
    """Add ``position_col``: the 0-based rank of each row under ``order`` (which must be total)."""
    ordered = durable(df.orderBy(*order).withColumn("_mono", F.monotonically_increasing_id()))
    parts = ordered.select(F.shiftright("_mono", 33).alias("_part")).groupBy("_part").agg(
        F.count(F.lit(1)).alias("_rows")
    )
    # One row per partition: the running total runs over a table as small as the partition count.
    offsets = parts.select(
        "_part",
        (F.sum("_rows").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1))).alias("_offset"),
    ).fillna(0, ["_offset"])
    return (
        ordered.withColumn("_part", F.shiftright("_mono", 33))
        .join(F.broadcast(offsets), "_part")
        .withColumn(position_col, (F.col("_offset") + F.col("_mono").bitwiseAND(F.lit(_LOW_BITS))).cast("long"))
        .drop("_part", "_offset", "_mono")
    )

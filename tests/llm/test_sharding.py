"""Sharding: equal counts, gapless slots, and few rows that move when a shard is added."""

from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from tessera.llm.sharding import assign_shards, bounded_loads


def test_overflow_goes_clockwise():
    # Arcs of shards 0, 1, 0, 2; each shard has room for 4 rows.
    assert bounded_loads([0, 1, 0, 2], [6, 1, 3, 2], 3) == [
        (0, 4, 0), (4, 6, 1), (6, 7, 1), (7, 9, 2), (9, 10, 1), (10, 12, 2)
    ]


@pytest.mark.parametrize("shards", [1, 7, 24])
def test_counts_and_slots(spark, shards):
    rows = spark.range(2000).select(
        F.when(F.col("id") % 3 == 0, 5).when(F.col("id") % 50 == 1, None).otherwise(F.col("id")).alias("id"),
        F.lit("x").alias("shard"),
        F.lit(1).alias("place"),
    )
    slots = defaultdict(list)
    for r in assign_shards(rows, "id", shards, also=("place",)).collect():
        slots[r.shard].append(r.slot)
    assert set(slots) == set(range(shards))
    sizes = [len(s) for s in slots.values()]
    assert max(sizes) - min(sizes) <= 1 and sum(sizes) == 2000
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())


def test_few_rows_move_to_one_more_shard(spark):
    rows = spark.range(20000)
    before, after = ({r.id: r.shard for r in assign_shards(rows, "id", n).collect()} for n in (24, 25))
    moved = sum(before[i] != after[i] for i in before)
    assert moved < 0.2 * 20000  # by remainder, 96% would move


def test_small_and_empty(spark):
    assert sorted(r.shard for r in assign_shards(spark.range(2), "id", 24).collect()) == [0, 1]
    assert assign_shards(spark.range(0), "id", 24).count() == 0

"""Shards on a consistent-hash ring with bounded loads.

Every shard stands at many places of a ring (virtual nodes) and takes the rows
between a place and the one before it. No shard takes more than its share:
what overflows a full shard goes on clockwise to the next one with room. With
one more shard, only the rows near its places and a part of the overflow move.

The ring has a fixed number of places, so its walk is over counts per place,
however many rows there are. A row needs its rank in ring order, which the
distributed position operator gives, to know which side of a cut it is on.
"""

from __future__ import annotations

from collections import defaultdict

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators.positions import with_global_position

RING_PLACES = 1 << 16


def ring_arcs(spark: SparkSession, shards: int, virtual_nodes: int) -> list[tuple[int, int]]:
    """(place, shard) of the virtual nodes, in ring order.

    Each shard's places depend on its own number alone, so further shards do not
    move them. Where two nodes meet, the smaller shard keeps the place.
    """
    node = F.pmod(F.xxhash64(F.lit("node"), "shard", "copy"), F.lit(RING_PLACES)).cast("int")
    nodes = (
        spark.range(shards)
        .withColumnRenamed("id", "shard")
        .withColumn("copy", F.explode(F.sequence(F.lit(1), F.lit(virtual_nodes))))
        .groupBy(node.alias("place"))
        .agg(F.min("shard").alias("shard"))
    )
    return sorted((r.place, r.shard) for r in nodes.collect())


def bounded_loads(owners: list[int], loads: list[int], shards: int) -> list[tuple[int, int, int]]:
    """Hand out ranked rows to shards, as (first rank, rank after the last, shard) in rank order.

    Arc i belongs to shard ``owners[i]`` and holds ``loads[i]`` rows; ranks run
    along the ring. Each shard has room for an equal share, give or take one
    row. Rows go to their own arc's shard first; overflow then moves clockwise,
    arc by arc. Shards that own no arc take what no other has room for.
    """
    total = sum(loads)
    room = [total // shards + (s < total % shards) for s in range(shards)]
    out: list[tuple[int, int, int]] = []

    def take(first: int, end: int, shard: int) -> int:
        taken = min(room[shard], end - first)
        if taken:
            out.append((first, first + taken, shard))
            room[shard] -= taken
        return first + taken

    waiting: dict[int, list[tuple[int, int]]] = {}
    start = 0
    for i, load in enumerate(loads):
        waiting[i] = [(start, start + load)]
        start += load
    while any(room[s] for s in set(owners)) and any(waiting.values()):
        moved: dict[int, list[tuple[int, int]]] = defaultdict(list)
        for i, pieces in waiting.items():
            for first, end in pieces:
                first = take(first, end, owners[i])
                if first < end:
                    moved[(i + 1) % len(owners)].append((first, end))
        waiting = moved
    for first, end in (piece for pieces in waiting.values() for piece in pieces):
        for shard in range(shards):
            first = take(first, end, shard)
    return sorted(out)


def assign_shards(
    rows: DataFrame, key: str, shards: int, virtual_nodes: int = 128, also: tuple[str, ...] = ()
) -> DataFrame:
    """Give each row a ``shard`` from 0 to ``shards`` - 1 and a gapless ``slot`` there.

    Returns the key, the columns named in ``also``, ``shard`` and ``slot``. Rows
    are placed by a hash of the key. Those that share a place, like rows of one
    key or of null, are ordered by all these values and may be cut apart, so
    reruns agree up to rows that are equal in them. Shard sizes differ by one
    row at most. An empty table gives no rows.
    """
    if shards < 1 or virtual_nodes < 1:
        raise ValueError("shards and virtual_nodes must be at least 1")
    nodes = ring_arcs(rows.sparkSession, shards, virtual_nodes)
    # Count places from behind the last node, so that each node's rows are next to each other.
    origin = nodes[-1][0] + 1
    node_at = {(place - origin) % RING_PLACES: shard for place, shard in nodes}
    place = F.pmod(F.xxhash64(F.lit("row"), "key") - F.lit(origin), F.lit(RING_PLACES)).cast("int")
    light = rows.select(F.col(key).alias("key"), *(F.col(c).alias(f"also_{c}") for c in also))
    ranked = with_global_position(
        light.withColumn("place", place).withColumn("row", F.monotonically_increasing_id()),
        ["place", *light.columns, "row"],
        "rank",
    )
    # At most one row per place of the ring.
    counts = dict(ranked.groupBy("place").count().collect())
    cuts = _cuts(counts, node_at, shards)
    schema = "place int, first long, end long, shard int, first_slot long"
    table = rows.sparkSession.createDataFrame(cuts, schema).withColumnRenamed("place", "cut_place")
    inside = (F.col("place") == F.col("cut_place")) & (F.col("rank") >= F.col("first")) & (F.col("rank") < F.col("end"))
    return ranked.join(F.broadcast(table), inside).select(
        F.col("key").alias(key),
        *(F.col(f"also_{c}").alias(c) for c in also),
        "shard",
        (F.col("first_slot") + F.col("rank") - F.col("first")).alias("slot"),
    )


def _cuts(counts: dict[int, int], node_at: dict[int, int], shards: int) -> list[tuple[int, int, int, int, int]]:
    """For each place and shard that takes rows of it: the ranks, the shard, and the slot of the first one."""
    owners, loads, load = [], [], 0
    for place in range(RING_PLACES):
        load += counts.get(place, 0)
        if place in node_at:
            owners.append(node_at[place])
            loads.append(load)
            load = 0
    pieces = bounded_loads(owners, loads, shards)
    filled = [0] * shards
    out, at, start = [], 0, 0
    for place in sorted(counts):
        end = start + counts[place]
        while start < end:
            _, piece_end, shard = pieces[at]
            stop = min(end, piece_end)
            out.append((place, start, stop, shard, filled[shard]))
            filled[shard] += stop - start
            start = stop
            at += stop == piece_end
    return out

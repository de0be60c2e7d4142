"""Nearest vectors by inner product, with vantage-point trees in shards of similar vectors.

Angles between vectors obey the triangle inequality: if a vector lies at most r
from a vantage point and a query lies at a > r from it, the two are at least
a - r apart. With the lengths of the vectors, that bounds every inner product in
a part of a tree, and parts whose bound is below what a query has already found
are left out. A factor on that distance leaves out more; with a factor of one,
the search is exact.

The same rule works twice: a small tree, fitted on a sample, deals all vectors
into shards, and each shard has a tree of its own.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.llm.near_vectors import _usable as usable
from tessera.session import durable

#: Bounds are compared with this much room for rounding.
_ROOM = 1e-9


@dataclass(frozen=True)
class Node:
    """A part of a tree: rows of a leaf, or a vantage point, a radius and the parts within and beyond it."""

    rows: np.ndarray
    shortest: float
    longest: float
    point: np.ndarray | None = None
    radius: float = 0.0
    within: Node | None = None
    beyond: Node | None = None


def _angles(unit: np.ndarray, point: np.ndarray) -> np.ndarray:
    return np.arccos(np.clip(unit @ point, -1.0, 1.0))


def grow(unit: np.ndarray, lengths: np.ndarray, leaf_rows: int, seed: int) -> Node:
    """A tree over unit vectors, halved again and again by their angle to one of them."""
    rng = np.random.default_rng(seed)

    def split(rows: np.ndarray) -> Node:
        own = lengths[rows]
        ends = (float(own.min(initial=np.inf)), float(own.max(initial=0.0)))
        if len(rows) > leaf_rows:
            # Of a few points, the one that spreads the others most.
            tried = unit[rng.choice(rows, 4)]
            seen = unit[rng.choice(rows, min(len(rows), 200))]
            point = tried[np.argmax([_angles(seen, p).std() for p in tried])]
            angles = _angles(unit[rows], point)
            radius = float(np.median(angles))
            near = angles <= radius
            if not near.all():
                return Node(rows, *ends, point, radius, split(rows[near]), split(rows[~near]))
        return Node(rows, *ends)

    return split(np.arange(len(unit)))


def _leaves(node: Node) -> list[Node]:
    return [node] if node.point is None else _leaves(node.within) + _leaves(node.beyond)


def _bound(node: Node, gap: np.ndarray, factor: float) -> np.ndarray:
    """The largest inner product that a unit query at least ``gap`` from all of a part can have there."""
    cosine = np.cos(np.minimum(np.pi, factor * gap))
    return cosine * np.where(cosine > 0, node.longest, node.shortest)


def _visit(node: Node, unit: np.ndarray, asked: np.ndarray, gap: np.ndarray, reached, factor: float, home: bool):
    """Leaves with the queries that have to look there; ``reached`` is read anew at each part.

    With ``home``, each query goes only to the leaf on its own side of every radius.
    """
    if not home:
        open_ = _bound(node, gap, factor) >= reached[asked] - _ROOM * (1 + np.abs(reached[asked]))
        asked, gap = asked[open_], gap[open_]
    if not len(asked):
        return
    if node.point is None:
        yield node, asked
        return
    off = _angles(unit[asked], node.point) - node.radius
    for part, away in ((node.within, off), (node.beyond, -off)):
        if home:
            side = away <= 0 if part is node.within else away < 0
            yield from _visit(part, unit, asked[side], gap[side], reached, factor, home)
        else:
            yield from _visit(part, unit, asked, np.maximum(gap, away), reached, factor, home)


class Found:
    """The best rows of each query so far: larger inner products first, then smaller keys."""

    def __init__(self, queries: int, k: int):
        self.score = np.full((queries, k), -np.inf)
        self.row = np.full((queries, k), -1, np.int64)

    def add(self, asked: np.ndarray, rows: np.ndarray, scores: np.ndarray, keys: np.ndarray) -> None:
        k = self.score.shape[1]
        score = np.concatenate([self.score[asked], scores], axis=1)
        row = np.concatenate([self.row[asked], np.broadcast_to(rows, scores.shape)], axis=1)
        order = np.lexsort((keys[row], -score), axis=-1)[:, :k]
        self.score[asked] = np.take_along_axis(score, order, 1)
        self.row[asked] = np.take_along_axis(row, order, 1)


def search(
    vectors: np.ndarray, keys: np.ndarray, queries: np.ndarray, reached: np.ndarray, k: int, factor: float, leaf_rows: int = 100
) -> Found:
    """The ``k`` rows of ``vectors`` with the largest inner product with each query.

    ``reached`` holds an inner product per query below which rows are of no use.
    """
    lengths = np.linalg.norm(vectors, axis=1)
    sizes = np.linalg.norm(queries, axis=1)
    unit = queries / sizes[:, None]
    tree = grow(vectors / lengths[:, None], lengths, leaf_rows, seed=len(vectors))
    found = Found(len(queries), k)
    least = reached / sizes
    everyone, no_gap = np.arange(len(queries)), np.zeros(len(queries))
    seen = np.full(len(queries), -1)
    for home in (True, False):
        for leaf, asked in _visit(tree, unit, everyone, no_gap, least, factor, home):
            if home:
                seen[asked] = leaf.rows[0]
            else:
                asked = asked[seen[asked] != leaf.rows[0]]
            for at in range(0, len(asked), 2000):
                some = asked[at : at + 2000]
                found.add(some, leaf.rows, queries[some] @ vectors[leaf.rows].T, keys)
                least[some] = np.maximum(least[some], found.score[some, -1] / sizes[some])
    return found


def _matrix(column) -> np.ndarray:
    return np.array(list(column), dtype=np.float64)


def nearest_vectors(
    vectors: DataFrame,
    is_query: Column,
    key: str = "vec_id",
    embedding: str = "embedding",
    k: int = 20,
    factor: float = 3.0,
    shard_rows: int = 20_000,
    sample_rows: int = 8_000,
    block_queries: int = 20_000,
) -> DataFrame:
    """For each row that ``is_query`` names, the ``k`` other rows with the largest inner product.

    Columns: ``query_id``, ``rank`` (from 1, largest first, ties by smaller key),
    the key, and ``score``, the inner product in double precision. A query has
    fewer rows only where there are fewer others.

    ``factor`` scales the distances by which parts of the index are left out: one
    is exact, more is faster and may miss rows. The tree that deals vectors into
    shards is fitted on at most ``sample_rows`` of them; all are indexed. Each
    query looks into its own shard first and then into those that can still hold
    something better.

    Rows without a key, and vectors that are null, of zeros, or hold null or
    non-finite components, take no part. Vectors need equal lengths. Equal
    vectors are indexed once, with their ``k`` + 1 smallest keys, as no query can
    need more. Rows with the query's own key are never its neighbours; if they hold
    several vectors, the smallest one asks. Other columns are ignored.
    """
    if factor < 1:
        raise ValueError("factor must be at least 1")
    rows = vectors.select(
        F.col(key).alias("key"), F.col(embedding).cast("array<double>").alias("vector"), is_query.alias("asks")
    ).where(F.col("key").isNotNull() & usable(F.col("vector")))
    nth = F.dense_rank().over(Window.partitionBy("vector").orderBy("key"))
    distinct = (
        rows.select("key", "vector").withColumn("nth", nth).where(F.col("nth") <= k + 1)
        .groupBy("vector").agg(F.array_sort(F.collect_set("key")).alias("keys"))
    )
    distinct = durable(distinct)
    n = distinct.count()
    sample = distinct.orderBy(F.xxhash64("vector")).select("vector").limit(sample_rows)
    sample = _matrix(r[0] for r in sample.collect())
    if not len(sample):
        sample = np.ones((1, 1))
    shards = min(-(-n // shard_rows), len(sample) // 16) or 1
    # Lengths in the sample say nothing of other rows, so shards are judged by the measured ones.
    router = grow(sample / np.linalg.norm(sample, axis=1, keepdims=True), np.ones(len(sample)), len(sample) // shards, seed=7)
    shard_of = {int(leaf.rows[0]): i for i, leaf in enumerate(_leaves(router))}

    def at_home(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if len(batch):
                own = _matrix(batch["vector"])
                length = np.linalg.norm(own, axis=1)
                shard = np.zeros(len(batch), np.int64)
                every = np.arange(len(batch))
                for leaf, asked in _visit(router, own / length[:, None], every, np.zeros(len(batch)), None, 1.0, True):
                    shard[asked] = shard_of[int(leaf.rows[0])]
                yield batch.assign(shard=shard, length=length)

    kind = rows.schema["key"].dataType.simpleString()
    placed = durable(distinct.mapInPandas(at_home, f"vector array<double>, keys array<{kind}>, shard long, length double"))
    sizes = placed.groupBy("shard").agg(
        F.ceil(F.count(F.lit(1)) / (2 * shard_rows)).alias("parts"), F.min("length").alias("shortest"), F.max("length").alias("longest")
    )
    # One row per shard, and a shard has at least 16 rows of the sample.
    ends = {r["shard"]: (r["shortest"], r["longest"]) for r in sizes.collect()}
    parts = F.broadcast(sizes.select("shard", "parts"))

    def look(index: pd.DataFrame, asked: pd.DataFrame) -> pd.DataFrame:
        if not len(index) or not len(asked):
            return pd.DataFrame({"query": [], "keys": [], "score": []})
        own, queries = _matrix(index["vector"]), _matrix(asked["vector"])
        first = np.array([keys[0] for keys in index["keys"]])
        found = search(own, np.argsort(np.argsort(first)), queries, asked["reached"].to_numpy(), k + 1, factor)
        query, place = np.nonzero(found.row >= 0)
        row = found.row[query, place]
        # Summed in one order, whatever the block, so that reruns agree to the last bit.
        score = (queries[query] * own[row]).sum(axis=1)
        return pd.DataFrame({"query": asked["query"].to_numpy()[query], "keys": index["keys"].to_numpy()[row], "score": score})

    def looked_up(asked: DataFrame) -> DataFrame:
        """Search the shards that ``asked`` names; large shards and large sets of queries meet in blocks."""
        blocks = asked.groupBy("shard").agg(F.ceil(F.count(F.lit(1)) / block_queries).alias("blocks"))
        block = F.pmod(F.xxhash64("query"), "blocks").alias("block")
        counted = F.broadcast(blocks)
        queries = asked.join(counted, "shard").join(parts, "shard").select(
            "shard", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("part"), block, "query", "vector", "reached"
        )
        index = placed.join(counted, "shard").join(parts, "shard").select(
            "shard", F.pmod(F.xxhash64("vector"), "parts").alias("part"),
            F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("block"), "vector", "keys",
        )
        by = ["shard", "part", "block"]
        found = index.groupBy(*by).cogroup(queries.groupBy(*by)).applyInPandas(look, f"query {kind}, keys array<{kind}>, score double")
        each = found.select("query", F.explode("keys").alias("key"), "score").where(F.col("key") != F.col("query"))
        return durable(ranked(each))

    def ranked(each: DataFrame) -> DataFrame:
        best = F.row_number().over(Window.partitionBy("query").orderBy(F.desc("score"), "key"))
        return each.select("query", "key", "score").withColumn("rank", best).where(F.col("rank") <= k)

    asking = rows.where("asks").groupBy(F.col("key").alias("query")).agg(F.min("vector").alias("vector"))
    homes = asking.mapInPandas(at_home, "query {0}, vector array<double>, shard long, length double".format(kind))
    homes = durable(homes.withColumn("reached", F.lit(float("-inf"))))
    near = looked_up(homes)
    last = near.where(F.col("rank") == k).select("query", F.col("score").alias("reached"))

    def elsewhere(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        leaves = _leaves(router)
        for batch in batches:
            if not len(batch):
                continue
            own = _matrix(batch["vector"])
            length = np.linalg.norm(own, axis=1)
            gaps = _gaps(router, own / length[:, None])
            least = batch["reached"].to_numpy() / length
            for i, leaf in enumerate(leaves):
                if i in ends:
                    bound = _bound(Node(leaf.rows, *ends[i]), gaps[i], factor)
                    open_ = np.isneginf(least) | (bound >= least - _ROOM * (1 + np.abs(least)))
                    open_ &= batch["shard"].to_numpy() != i
                    yield batch.loc[open_, ["query", "vector", "reached"]].assign(shard=i)

    further = homes.drop("reached").join(last, "query", "left").fillna(float("-inf"), ["reached"])
    further = further.mapInPandas(elsewhere, f"query {kind}, vector array<double>, shard long, reached double")
    both = near.unionByName(looked_up(durable(further)))
    return ranked(both).select(
        F.col("query").alias("query_id"), F.col("rank").cast("int").alias("rank"), F.col("key").alias(key), "score"
    )


def _gaps(node: Node, unit: np.ndarray) -> list[np.ndarray]:
    """For each leaf in order, the least angle between each query and anything there."""

    def down(part: Node, gap: np.ndarray) -> list[np.ndarray]:
        if part.point is None:
            return [gap]
        off = _angles(unit, part.point) - part.radius
        return down(part.within, np.maximum(gap, off)) + down(part.beyond, np.maximum(gap, -off))

    return down(node, np.zeros(len(unit)))

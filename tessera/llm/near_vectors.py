"""Near-duplicate vectors by a forest of random-projection trees.

Each tree splits the vectors again and again by a random direction at a sparse
place near the middle. Vectors close to a split go to both sides, and there
are several trees, so near duplicates that one split parts meet elsewhere.
Vectors that share a leaf are compared exactly; links are then united.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.llm.components import component_roots
from tessera.session import durable

#: Rows of one comparison; larger leaves are compared block by block.
BLOCK_ROWS = 1500
_CODE_BITS = 48


@dataclass(frozen=True)
class Tree:
    """One direction per level; thresholds by the path through the levels that the sample supports."""

    directions: np.ndarray
    thresholds: list[np.ndarray]
    known_levels: int


def _sparse_middle(values: np.ndarray, spill: float) -> float:
    """Of 25 places in the middle of ``values``, the one with the fewest values close by."""
    values = np.sort(values)
    places = np.quantile(values, np.linspace(0.3, 0.7, 25))
    near = np.searchsorted(values, places + spill) - np.searchsorted(values, places - spill)
    return float(places[np.argmin(near)])


def fit_tree(sample: np.ndarray, depth: int, spill: float, seed: int, least_rows: int = 32) -> Tree:
    """Choose directions and thresholds for ``depth`` levels from a sample of unit vectors.

    Levels below those where parts of the sample have ``least_rows`` rows go on
    with the thresholds of the last part, so the table of them stays small.
    """
    directions = np.random.default_rng(seed).normal(size=(depth, sample.shape[1]))
    directions /= np.linalg.norm(directions, axis=1, keepdims=True)
    known = min(depth, max(0, int(math.log2(max(len(sample), 1) / least_rows))) if len(sample) else 0)
    path = np.zeros(len(sample), np.int64)
    thresholds = []
    for level in range(depth):
        values = sample @ directions[level]
        paths = 1 << min(level, known)
        own = np.zeros(paths)
        order = np.argsort(path, kind="stable")
        for part in np.split(order, np.flatnonzero(np.diff(path[order])) + 1):
            if len(part):
                own[path[part[0]]] = _sparse_middle(values[part], spill)
        thresholds.append(own)
        if level < known:
            path = path * 2 + (values >= own[path])
    return Tree(directions, thresholds, known)


def leaves_of(vectors: np.ndarray, tree: Tree, spill: float) -> tuple[np.ndarray, np.ndarray]:
    """(row, leaf) pairs; a row close to a split has several leaves."""
    row, code = np.arange(len(vectors)), np.zeros(len(vectors), np.int64)
    for level, direction in enumerate(tree.directions):
        values = (vectors @ direction)[row]
        path = code >> max(0, level - tree.known_levels)
        off = values - tree.thresholds[level][path]
        left, right = off < spill, off >= -spill
        row = np.concatenate([row[left], row[right]])
        code = np.concatenate([code[left] * 2, code[right] * 2 + 1])
    return row, code


def _unit(vectors) -> np.ndarray:
    matrix = np.array(list(vectors), dtype=np.float64)
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def _compare(group: pd.DataFrame, least_cosine: float) -> pd.DataFrame:
    """Links within one block, or between two blocks, of a leaf."""
    first = group["block"].to_numpy() == group["block_a"].iloc[0]
    both = group["block_a"].iloc[0] == group["block_b"].iloc[0]
    a, b = group[first], group if both else group[~first]
    if not len(a) or not len(b):
        return pd.DataFrame({"vector": [], "links": [], "root": []})
    hits = _unit(a["embedding"]) @ _unit(b["embedding"]).T >= least_cosine
    if both:
        np.fill_diagonal(hits, False)
    # A pair that shares an earlier leaf was counted there.
    leaf = group["leaf"].iloc[0]
    counted = hits.copy()
    members: dict[int, tuple[list[int], list[int]]] = {}
    for side, rows in enumerate((a, b)):
        for i, own in enumerate(rows["leaves"]):
            for other in own:
                if other < leaf:
                    members.setdefault(other, ([], []))[side].append(i)
    for rows_a, rows_b in members.values():
        if rows_a and rows_b:
            counted[np.ix_(rows_a, rows_b)] = False
    ids_a, ids_b = a["vector"].to_numpy(), b["vector"].to_numpy()
    links_a, links_b = counted @ b["copies"].to_numpy(), counted.T @ a["copies"].to_numpy()
    # The smallest vector reachable inside this block stands for the links found in it.
    root_a, root_b = ids_a.copy(), ids_b.copy()
    top = np.iinfo(np.int64).max
    while True:
        new_b = np.minimum(root_b, np.where(hits, root_a[:, None], top).min(axis=0))
        new_a = np.minimum(root_a, np.where(hits, new_b[None, :], top).min(axis=1))
        if (new_a == root_a).all() and (new_b == root_b).all():
            break
        root_a, root_b = new_a, new_b
    out = pd.DataFrame({"vector": ids_a, "links": links_a, "root": root_a})
    if not both:
        out = pd.concat([out, pd.DataFrame({"vector": ids_b, "links": links_b, "root": root_b})])
    return out[(out["links"] > 0) | (out["root"] != out["vector"])]


def _usable(vector: Column) -> Column:
    """Not null, with finite components that are not all zero."""
    finite = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != F.lit(float("inf")))
    return F.coalesce(F.forall(vector, finite) & F.exists(vector, lambda x: x != 0), F.lit(False))


def near_vectors(
    vectors: DataFrame,
    key: str = "vec_id",
    embedding: str = "embedding",
    label: str = "label",
    least_cosine: float = 0.98,
    trees: int = 6,
    leaf_rows: int = 400,
    sample_rows: int = 20_000,
    spill: float = 0.015,
    seed: int = 11,
) -> DataFrame:
    """Link vectors of one label whose cosine is at least ``least_cosine``; one row per vector.

    Columns: the key, ``n_links`` (other vectors linked directly),
    ``component_id`` (the smallest key reachable by links, itself included) and
    ``kept`` (the key is the component's). Equal vectors are compared once and
    counted as often as they occur. Trees are fitted on a sample of at most
    ``sample_rows`` vectors; every vector goes through every tree.

    A null label or vector, one of zeros, and one with null or non-finite
    components link with nothing. Vectors of one label need equal lengths. A
    null key counts as a link but never names a component with other keys.
    """
    usable = F.col("label").isNotNull() & _usable(F.col("embedding"))
    rows = vectors.select(
        F.col(key).alias("key"), F.col(label).alias("label"), F.col(embedding).cast("array<double>").alias("embedding")
    )
    # A vector's number is a hash of its value, the same for all copies of it.
    named = rows.withColumn("vector", F.when(usable, F.xxhash64("label", "embedding")))
    distinct = durable(
        named.where("vector is not null")
        .groupBy("vector")
        .agg(F.first("label").alias("label"), F.first("embedding").alias("embedding"), F.count(F.lit(1)).alias("copies"))
    )
    n = distinct.count()
    sample = [r[0] for r in distinct.orderBy(F.xxhash64(F.lit(seed), "vector")).select("embedding").limit(sample_rows).collect()]
    depth = max(0, math.ceil(math.log2(max(n, 1) / leaf_rows)))
    forest = [fit_tree(_unit(sample), depth, spill, seed + t) for t in range(trees)] if sample else []

    def place(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if not len(batch):
                continue
            unit = _unit(batch["embedding"])
            found = [leaves_of(unit, tree, spill) for tree in forest]
            row = np.concatenate([r for r, _ in found])
            leaf = np.concatenate([c + (t << _CODE_BITS) for t, (_, c) in enumerate(found)])
            order = np.argsort(row, kind="stable")
            batch["leaves"] = np.split(leaf[order], np.cumsum(np.bincount(row, minlength=len(batch)))[:-1])
            yield batch

    schema = "vector long, label {}, embedding array<double>, copies long, leaves array<long>"
    kind = distinct.schema["label"].dataType.simpleString()
    placed = durable(distinct.mapInPandas(place, schema.format(kind)))
    leaf_keys = ["label", "leaf"]
    blocks = (
        placed.select("label", F.explode("leaves").alias("leaf"))
        .groupBy(*leaf_keys)
        .agg(F.ceil(F.count(F.lit(1)) / BLOCK_ROWS).cast("int").alias("blocks"), F.count(F.lit(1)).alias("size"))
        .where("size > 1")
        .drop("size")
    )
    spread = (
        placed.withColumn("leaf", F.explode("leaves"))
        .join(blocks, leaf_keys)
        .withColumn("block", F.pmod(F.xxhash64(F.lit(seed), "vector"), F.col("blocks")).cast("int"))
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        .withColumns({"block_a": F.least("block", "other"), "block_b": F.greatest("block", "other")})
        .drop("other", "blocks")
    )
    found = durable(
        spread.groupBy(*leaf_keys, "block_a", "block_b").applyInPandas(
            lambda group: _compare(group, least_cosine), "vector long, links long, root long"
        )
    )
    links = found.groupBy("vector").agg(F.sum("links").alias("links"))
    roots = component_roots(found.select("vector", "root").where("vector != root"))
    united = (
        distinct.select("vector", "copies")
        .join(links, "vector", "left")
        .join(roots.withColumnRenamed("node", "vector"), "vector", "left")
        .select("vector", (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"), F.coalesce("root", "vector").alias("root"))
    )
    joined = durable(named.select("key", "vector").join(united, "vector", "left"))
    least = joined.where("root is not null").groupBy("root").agg(F.min("key").alias("least"))
    component = F.coalesce("least", "key")
    return joined.join(least, "root", "left").select(
        F.col("key").alias(key),
        F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
        component.alias("component_id"),
        F.coalesce(F.col("key") == component, F.lit(False)).alias("kept"),
    )

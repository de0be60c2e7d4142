"""Exact nearest neighbours and label ranking over embedding tables.

Exact search is quadratic in work but need not be in memory or shuffle.
Rows are hashed by id into ``B`` blocks. Each query block meets each
candidate block in one co-grouped task, where a NumPy kernel computes exact
double-precision distances and keeps only each query's best ``k`` rows (or
best ``n`` labels). The partial results are merged per query afterwards.

Most pairs are ruled out by a matrix product, which gives a lower bound of
every squared distance, rounding errors included. Only pairs that may be among
the best get their exact distance, so the result is that of comparing all.

Merging is exact: a row in a query's global top ``k`` is also in the top
``k`` of its own block, and a label in the global top ``n`` is in the top
``n`` of the block holding its nearest row, because every label ahead of it
there is ahead of it globally too.

Blocks are assigned by a hash of the id, so their sizes stay balanced even
when one label holds a large share of the rows; task memory is bounded by
``block_rows``.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.session import durable

NEIGHBOR_SCHEMA = T.StructType(
    [
        T.StructField("query_id", T.LongType(), False),
        T.StructField("neighbor_id", T.LongType(), False),
        T.StructField("neighbor_label", T.LongType(), True),
        T.StructField("distance", T.DoubleType(), False),
    ]
)

LABEL_SCHEMA = T.StructType(
    [
        T.StructField("query_id", T.LongType(), False),
        T.StructField("label", T.LongType(), True),
        T.StructField("distance", T.DoubleType(), False),
        T.StructField("min_id", T.LongType(), False),
    ]
)

# Elements held at once of the (queries x candidates x width) difference tensor, or of a table of bounds.
_CHUNK_ELEMENTS = 1 << 22

#: Rows of a block. Each row is sent once per block of the other side, so large blocks move less.
BLOCK_ROWS = 1 << 15
# Smaller tables are cut into a few blocks too, of no fewer rows than this, to share the work out.
_LEAST_ROWS, _FEW_BLOCKS = 1 << 11, 4


def _matrix(values: pd.Series) -> np.ndarray:
    if len(values) == 0:
        return np.zeros((0, 0))
    return np.stack([np.asarray(v, dtype=np.float64) for v in values])


def exact_distances(q: np.ndarray, c: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """Yield (first query row, distance block) in chunks of query rows.

    Squared differences are summed directly, so identical vectors are at
    distance exactly 0 and no distance is NaN for finite input.
    """
    width = max(q.shape[1], 1)
    step = max(1, _CHUNK_ELEMENTS // max(1, c.shape[0] * width))
    for start in range(0, q.shape[0], step):
        diff = q[start : start + step, None, :] - c[None, :, :]
        yield start, np.sqrt(np.einsum("ijk,ijk->ij", diff, diff))


def _margin(width: int) -> float:
    """A generous bound of the relative rounding errors in a squared distance and its lower bound."""
    return 4 * (width + 4) * np.finfo(np.float64).eps


def _lower_bounds(q: np.ndarray, c: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """Yield (first query row, bounds) in chunks: squared distances less the query's own square, or a little below."""
    squares = np.einsum("ij,ij->i", c, c) * (1 - _margin(c.shape[1]))
    right = np.column_stack([c, squares]).T
    step = max(1, _CHUNK_ELEMENTS // max(1, len(c)))
    for start in range(0, len(q), step):
        part = q[start : start + step]
        with np.errstate(invalid="ignore", over="ignore"):
            low = np.column_stack([-2 * part, np.ones(len(part))]) @ right
        if not (np.isfinite(squares).all() and np.isfinite(part).all()):
            low[~np.isfinite(low)] = np.inf
        yield start, low


def _slack(low: np.ndarray, squares: np.ndarray, width: int) -> np.ndarray:
    """How far above ``low`` the bounds of rows that are no farther away may lie; ``squares`` are the queries' own."""
    return 8 * _margin(width) * (np.abs(low) + 2 * squares)


def _pair_distances(q: np.ndarray, c: np.ndarray, row: np.ndarray, col: np.ndarray) -> np.ndarray:
    """Exact distances of single pairs."""
    out = np.empty(len(row))
    step = max(1, _CHUNK_ELEMENTS // max(1, q.shape[1]))
    for start in range(0, len(row), step):
        part = slice(start, start + step)
        diff = q[row[part]] - c[col[part]]
        out[part] = np.sqrt(np.einsum("ij,ij->i", diff, diff))
    return out


def _where(table: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Rows and columns of the true entries; much faster than ``np.nonzero`` where few are."""
    return np.divmod(np.flatnonzero(table), table.shape[1])


def _first_of_runs(*keys: np.ndarray) -> np.ndarray:
    """Where a run of equal keys begins."""
    return np.flatnonzero(np.r_[True, np.any([k[1:] != k[:-1] for k in keys], axis=0)])


def _nearest(q: np.ndarray, ids: np.ndarray, c: np.ndarray, cids: np.ndarray, k: int, groups: np.ndarray | None = None):
    """Yield ``(query row, candidate row, distance)`` arrays of each query's ``k`` nearest candidates with other ids.

    With ``groups``, ascending numbers of the candidates' groups, these are the nearest members
    of the ``k`` nearest groups. Ties go to the smaller id.
    """
    width, own = q.shape[1], np.nan_to_num(np.einsum("ij,ij->i", q, q), nan=np.inf, posinf=np.inf)
    # Some of the candidates tell how near the best k are at least.
    every = max(1, len(c) // 2048)
    starts = None if groups is None else _first_of_runs(groups[::every])
    for start, low in _lower_bounds(q, c):
        chunk, squares = ids[start : start + len(low)], own[start : start + len(low)]
        shared = np.flatnonzero(np.isin(cids, chunk))
        row, col = np.nonzero(chunk[:, None] == cids[shared])
        low[row, shared[col]] = np.inf
        some = low[:, ::every]
        if groups is not None:
            some = np.minimum.reduceat(some, starts, axis=1)
        limit = np.full(len(low), np.inf)
        if some.shape[1] >= k:
            limit = np.partition(some, k - 1, axis=1)[:, k - 1]
            limit = limit + _slack(limit, squares, width)
        row, col = _where(low <= limit[:, None])
        other = chunk[row] != cids[col]
        row, col = row[other], col[other]
        if not len(row):
            continue
        if groups is not None:
            # Of a group, only members that may be its nearest one matter.
            bounds, runs = low[row, col], _first_of_runs(row, groups[col])
            least = np.minimum.reduceat(bounds, runs)
            least = least + _slack(least, squares[row[runs]], width)
            near = bounds <= np.repeat(least, np.diff(np.r_[runs, len(row)]))
            row, col = row[near], col[near]
        distance = _pair_distances(q[start : start + len(low)], c, row, col)
        order = np.lexsort((cids[col], distance, row))
        row, col, distance = row[order], col[order], distance[order]
        if groups is not None:
            first = np.sort(np.unique(row * len(c) + groups[col], return_index=True)[1])
            row, col, distance = row[first], col[first], distance[first]
        best = np.arange(len(row)) - np.searchsorted(row, row) < k
        yield start + row[best], col[best], distance[best]


def _top_rows(k: int):
    def kernel(queries: pd.DataFrame, cands: pd.DataFrame) -> pd.DataFrame:
        out = [pd.DataFrame({f.name: pd.Series(dtype="float64" if f.name == "distance" else "int64") for f in NEIGHBOR_SCHEMA})]
        if len(queries) and len(cands):
            qid, cid, clab = queries["id"].to_numpy(np.int64), cands["id"].to_numpy(np.int64), cands["label"].to_numpy()
            for row, col, near in _nearest(_matrix(queries["embedding"]), qid, _matrix(cands["embedding"]), cid, k):
                found = pd.DataFrame({"query_id": qid[row], "neighbor_id": cid[col], "neighbor_label": clab[col], "distance": near})
                out.append(found[np.isfinite(near)])
        return pd.concat(out[1:] or out, ignore_index=True)

    return kernel


def _top_labels(n: int):
    def kernel(queries: pd.DataFrame, cands: pd.DataFrame) -> pd.DataFrame:
        out = [pd.DataFrame({"query_id": pd.Series(dtype="int64"), "label": pd.Series(dtype="int64"),
                             "distance": pd.Series(dtype="float64"), "min_id": pd.Series(dtype="int64")})]
        if len(queries) and len(cands):
            groups, labels = pd.factorize(cands["label"], use_na_sentinel=False)
            order = np.argsort(groups, kind="stable")
            groups, labels = groups[order], np.asarray(labels)
            qid, cid = queries["id"].to_numpy(np.int64), cands["id"].to_numpy(np.int64)[order]
            for row, col, near in _nearest(_matrix(queries["embedding"]), qid, _matrix(cands["embedding"])[order], cid, n, groups):
                out.append(pd.DataFrame({"query_id": qid[row], "label": labels[groups[col]], "distance": near, "min_id": cid[col]}))
        return pd.concat(out[1:] or out, ignore_index=True)

    return kernel


def block_count(num_rows: int, block_rows: int) -> int:
    few = min(_FEW_BLOCKS, math.ceil(num_rows / _LEAST_ROWS))
    return max(1, few, math.ceil(num_rows / max(1, block_rows)))


def _fresh(cols=("id", "label", "embedding")):
    return [F.col(c).alias(c) for c in cols]


def _blocked_pairs(rows: DataFrame, blocks: int):
    """Group rows as (query block, candidate block) on both sides of a co-group."""
    base = rows.select("id", "label", "embedding").withColumn(
        "_blk", F.pmod(F.xxhash64("id"), F.lit(blocks)).cast("int")
    )
    every = F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))
    # Both sides derive from the same rows: give each its own column identities,
    # or the optimizer may resolve and prune one side's columns as the other's.
    queries = base.select(F.col("_blk").alias("_qb"), every.alias("_cb"), *_fresh())
    cands = base.select(every.alias("_qb"), F.col("_blk").alias("_cb"), *_fresh())
    return queries.groupBy("_qb", "_cb"), cands.groupBy("_qb", "_cb")


def k_nearest_between(queries: DataFrame, candidates: DataFrame, k: int, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """Exact ``k`` nearest candidates (other ids) of each query row; both ``(id, label, embedding)``.

    Returns ``query_id, neighbor_id, neighbor_label, distance`` unranked.
    """
    n = max(queries.count(), candidates.count())
    blocks = block_count(n, block_rows)
    every = F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))
    blk = F.pmod(F.xxhash64("id"), F.lit(blocks)).cast("int")
    # Fresh column identities, since queries are often a subset of the candidates.
    q = queries.select(blk.alias("_qb"), every.alias("_cb"), *_fresh())
    c = candidates.select(every.alias("_qb"), blk.alias("_cb"), *_fresh())
    return q.groupBy("_qb", "_cb").cogroup(c.groupBy("_qb", "_cb")).applyInPandas(_top_rows(k), NEIGHBOR_SCHEMA)


def rank_neighbors(partial: DataFrame, k: int) -> DataFrame:
    """Merge per-block candidates into each query's ranked top ``k``."""
    w = Window.partitionBy("query_id").orderBy("distance", "neighbor_id")
    return (
        partial.withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= k)
        .select("query_id", F.col("rank").cast("int").alias("rank"), "neighbor_id", "neighbor_label", "distance")
    )


def k_nearest(rows: DataFrame, k: int = 5, block_rows: int = BLOCK_ROWS, num_rows: int | None = None) -> DataFrame:
    """Exact ``k`` nearest other rows of every row of ``rows(id, label, embedding)``.

    Ranked by distance, then neighbour id. Returns
    ``query_id, rank, neighbor_id, neighbor_label, distance``.
    """
    n = rows.count() if num_rows is None else num_rows
    if n == 0:
        return rows.sparkSession.createDataFrame([], NEIGHBOR_SCHEMA).select(
            "query_id", F.lit(1).alias("rank"), "neighbor_id", "neighbor_label", "distance"
        )
    q, c = _blocked_pairs(rows, block_count(n, block_rows))
    partial = q.cogroup(c).applyInPandas(_top_rows(k), NEIGHBOR_SCHEMA)
    w = Window.partitionBy("query_id").orderBy("distance", "neighbor_id")
    return (
        partial.withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= k)
        .select("query_id", F.col("rank").cast("int").alias("rank"), "neighbor_id", "neighbor_label", "distance")
    )


def label_ranking(rows: DataFrame, n: int = 5, block_rows: int = BLOCK_ROWS, num_rows: int | None = None) -> DataFrame:
    """For each row, the first ``n`` distinct labels in order of nearest other row.

    A label's key is its nearest row's distance, ties broken by that row's
    id. Returns ``query_id, label, preds`` (the query's own label and the
    ranked labels, shorter when fewer labels exist).
    """
    count = rows.count() if num_rows is None else num_rows
    labels = rows.select(F.col("id").alias("query_id"), "label")
    if count == 0:
        return labels.withColumn("preds", F.array().cast("array<bigint>"))
    q, c = _blocked_pairs(rows, block_count(count, block_rows))
    partial = q.cogroup(c).applyInPandas(_top_labels(n), LABEL_SCHEMA)
    best = partial.groupBy("query_id", "label").agg(F.min(F.struct("distance", "min_id")).alias("key"))
    w = Window.partitionBy("query_id").orderBy(F.col("key.distance"), F.col("key.min_id"))
    ranked = best.withColumn("_r", F.row_number().over(w)).where(F.col("_r") <= n)
    preds = ranked.groupBy("query_id").agg(
        F.sort_array(F.collect_list(F.struct("_r", "label"))).alias("_ranked")
    ).select("query_id", F.transform("_ranked", lambda x: x["label"]).alias("preds"))
    return labels.join(preds, "query_id", "left").select(
        "query_id", "label", F.coalesce("preds", F.array().cast("array<bigint>")).alias("preds")
    )


def top_n_accuracy(ranked: DataFrame, ns=(1, 5), target: str = "label", preds: str = "preds") -> DataFrame:
    """Share of rows whose target is among the first ``n`` predictions, per ``n``."""
    aggs = []
    for n in ns:
        hit = F.coalesce(F.array_contains(F.slice(F.col(preds), 1, n), F.col(target)), F.lit(False))
        aggs.append(F.avg(hit.cast("double")).alias(f"acc_{n}"))
    summary = ranked.agg(F.count(F.lit(1)).alias("num_queries"), *aggs)
    stacked = F.explode(
        F.array(*[F.struct(F.lit(n).alias("n"), F.col(f"acc_{n}").alias("accuracy")) for n in ns])
    )
    return summary.select("num_queries", stacked.alias("s")).select(
        F.col("s.n").cast("int").alias("n"), "num_queries", "s.accuracy"
    )


def met_in_cells(asked: DataFrame, held: DataFrame, block_rows: int):
    """Co-group queries and candidates by their column ``cell``.

    A cell that holds many rows, or that many queries look into, is met block by block.
    """
    blocks = lambda df, name: df.groupBy("cell").agg(F.ceil(F.count(F.lit(1)) / block_rows).alias(name))
    sizes = F.broadcast(durable(blocks(held, "held").join(blocks(asked, "asked"), "cell")))
    part = lambda count: F.pmod(F.xxhash64("id"), count)
    every = lambda count: F.explode(F.sequence(F.lit(0), F.col(count) - 1))
    by = ["cell", "of_held", "of_asked"]
    queries = asked.join(sizes, "cell").select("cell", every("held").alias(by[1]), part("asked").alias(by[2]), *_fresh())
    candidates = held.join(sizes, "cell").select("cell", part("held").alias(by[1]), every("asked").alias(by[2]), *_fresh())
    return queries.groupBy(*by).cogroup(candidates.groupBy(*by))


def _nearest_own(queries: pd.DataFrame, candidates: pd.DataFrame) -> pd.DataFrame:
    """Per query, its nearest candidate with its own label."""
    out = [pd.DataFrame({"id": [], "distance": [], "own_id": []})]
    held = candidates.groupby("label").indices
    for label, rows in queries.groupby("label").indices.items():
        if label in held:
            part, own = queries.iloc[rows], candidates.iloc[held[label]]
            ids, own_ids = part["id"].to_numpy(), own["id"].to_numpy()
            for row, col, near in _nearest(_matrix(part["embedding"]), ids, _matrix(own["embedding"]), own_ids, 1):
                found = pd.DataFrame({"id": ids[row], "distance": near, "own_id": own_ids[col]})
                out.append(found[np.isfinite(near)])
    return pd.concat(out[1:] or out)


def _labels_before_own(queries: pd.DataFrame, candidates: pd.DataFrame, most: int) -> pd.DataFrame:
    """Per query, up to ``most`` labels with a candidate before its nearest own one; candidates come by label."""
    out = [pd.DataFrame({"id": [], "label": []})]
    ids, labels = candidates["id"].to_numpy(), candidates["label"].to_numpy()
    q, c = _matrix(queries["embedding"]), _matrix(candidates["embedding"])
    for start, low in _lower_bounds(q, c) if len(q) and len(c) else ():
        part, vectors = queries.iloc[start : start + len(low)], q[start : start + len(low)]
        own, squares = part["distance"].to_numpy(), np.einsum("ij,ij->i", vectors, vectors)
        limit, slack = own**2 - squares, _slack(own**2, squares, q.shape[1])
        row, col = _where(low <= (limit + slack)[:, None])
        nearer = labels[col] != part["label"].to_numpy()[row]
        # Close to the limit, exact distances decide.
        close = np.flatnonzero(nearer & (low[row, col] >= (limit - slack)[row]))
        r, other = row[close], col[close]
        distance = _pair_distances(vectors, c, r, other)
        nearer[close] = (distance < own[r]) | ((distance == own[r]) & (ids[other] < part["own_id"].to_numpy()[r]))
        row, found = row[nearer], labels[col[nearer]]
        if len(row):
            once = _first_of_runs(row, found)
            row, found = row[once], found[once]
            first = np.arange(len(row)) - np.searchsorted(row, row) < most
            out.append(pd.DataFrame({"id": part["id"].to_numpy()[row[first]], "label": found[first]}))
    return pd.concat(out[1:] or out)


def _nearer_labels(most: int):
    """As :func:`_labels_before_own`, but queries that some of the candidates settle don't meet the others."""

    def find(queries: pd.DataFrame, candidates: pd.DataFrame) -> pd.DataFrame:
        candidates = candidates.sort_values("label")
        found = _labels_before_own(queries, candidates.iloc[::16], most)
        settled = found.groupby("id")["label"].nunique().loc[lambda n: n >= most].index
        others = queries[~queries["id"].isin(settled)]
        return pd.concat([found[found["id"].isin(settled)], _labels_before_own(others, candidates, most)])

    return find


def accuracy_between(queries: DataFrame, candidates: DataFrame, ns=(1, 5), block_rows: int = BLOCK_ROWS) -> DataFrame:
    """How often a query's own label is among the first ``n`` labels of the candidates nearest to it.

    Both tables are ``(id, label, embedding)``. Rows with a query's id are left out; ties go to
    the smaller id. Nothing is ranked: a first pass finds each query's nearest candidate with its
    own label, among those alone, and a second one counts the other labels that come before it. A
    query without such a candidate never hits. Returns ``n, num_queries, accuracy``, null without queries.
    """
    left, right = (F.lit(block_count(rows.count(), block_rows)) for rows in (queries, candidates))
    block = lambda count: F.pmod(F.xxhash64("id"), count).cast("int")
    every = lambda count: F.explode(F.sequence(F.lit(0), count - 1))
    by = ["query_block", "block"]
    placed = candidates.select(every(left).alias(by[0]), block(right).alias(by[1]), *_fresh()).groupBy(*by)

    def met(rows: DataFrame, *more: str):
        return rows.select(block(left).alias(by[0]), every(right).alias(by[1]), *_fresh(("id", "label", "embedding", *more))).groupBy(*by)

    in_cells = lambda rows: rows.select(F.pmod(F.xxhash64("label"), 16 * right).alias("cell"), *_fresh())
    own = met_in_cells(in_cells(queries), in_cells(candidates), block_rows)
    own = own.applyInPandas(_nearest_own, "id long, distance double, own_id long")
    own = durable(own.groupBy("id").agg(F.min(F.struct("distance", "own_id")).alias("own")).select("id", "own.*"))
    known = queries.join(own, "id")
    nearer = met(known, "distance", "own_id").cogroup(placed).applyInPandas(_nearer_labels(max(ns)), "id long, label long")
    before = nearer.groupBy("id").agg(F.count_distinct("label").alias("before"))
    place = F.when(F.col("own_id").isNotNull(), F.coalesce("before", F.lit(0)))
    places = queries.select("id").join(own, "id", "left").join(before, "id", "left").select(place.alias("place"))
    shares = F.array(*(
        F.struct(F.lit(n).alias("n"), F.avg(F.coalesce(F.col("place") < n, F.lit(False)).cast("double")).alias("accuracy")) for n in ns
    ))
    return places.agg(F.count(F.lit(1)).alias("num_queries"), shares.alias("shares")).select(
        F.explode("shares").alias("share"), "num_queries"
    ).select("share.n", "num_queries", "share.accuracy")

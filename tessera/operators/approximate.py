"""Approximate nearest neighbours by inverted-file search.

The square root of the number of rows, chosen by a hash of their ids, serve as
centres. Each row belongs to the cell of its nearest centre, and each query
looks only into the cells whose centres are nearest to it. Centres and cells
both grow with the square root: a billion rows have some 32,000 centres, small
enough to be sent to all tasks.

How many cells a query has to look into depends on the data, so it is measured:
the exact neighbours of a few rows tell in which of their cells they lie.
Nothing depends on how the input is partitioned.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.operators import neighbors
from tessera.session import durable


def nearest_centres(vectors: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """All centres from near to far, per vector."""
    return np.argsort((centres**2).sum(axis=1) - 2 * vectors @ centres.T, axis=1, kind="stable")


def measured_probes(rows: DataFrame, tried: DataFrame, centres: np.ndarray, k: int, recall: float, block_rows: int) -> int:
    """How many cells hold ``recall`` of the exact neighbours of the rows ``tried``, and of their nearest ones."""
    exact = neighbors.rank_neighbors(neighbors.k_nearest_between(tried, rows, k, block_rows), k)
    query = tried.select(F.col("id").alias("query_id"), F.col("embedding").alias("query"))
    near = rows.select(F.col("id").alias("neighbor_id"), "embedding")
    pairs = exact.join(F.broadcast(query), "query_id").join(near, "neighbor_id").select("rank", "query", "embedding").toPandas()
    if not len(pairs):
        return 1
    cells = nearest_centres(neighbors._matrix(pairs["query"]), centres)
    own = nearest_centres(neighbors._matrix(pairs["embedding"]), centres)[:, :1]
    place = (cells == own).argmax(axis=1)
    nearest = place[pairs["rank"] == 1]
    return 1 + int(max(np.quantile(p, recall, method="higher") for p in (place, nearest)))


def approx_k_nearest(
    rows: DataFrame, k: int = 5, recall: float = 0.96, tried_rows: int = 400, block_rows: int = 2048
) -> DataFrame:
    """Approximate ``k`` nearest other rows of each row of ``rows(id, label, embedding)``.

    ``recall`` is the share of true neighbours to aim at, measured with at most
    ``tried_rows`` rows. Distances are exact. Queries whose cells hold too few
    rows are answered by the exact search, so each has the full number.
    """
    rows = durable(rows.select("id", "label", "embedding"))
    n = rows.count()
    if not n:
        return neighbors.k_nearest(rows, k, block_rows, n)
    by_hash = rows.orderBy(F.xxhash64("id"), "id")
    centres = neighbors._matrix(by_hash.limit(math.isqrt(n - 1) + 1).select("embedding").toPandas()["embedding"])
    # Another hash, so that the rows tried are not the centres themselves.
    tried = durable(rows.orderBy(F.xxhash64(F.lit(1), "id"), "id").limit(tried_rows))
    probes = measured_probes(rows, tried, centres, k, recall, block_rows)

    @F.pandas_udf("array<int>")
    def nearest_cells(vectors: pd.Series) -> pd.Series:
        found = [
            nearest_centres(neighbors._matrix(vectors.iloc[at : at + 1000]), centres)[:, :probes].astype(np.int32)
            for at in range(0, len(vectors), 1000)
        ]
        return pd.Series([cells for part in found for cells in part])

    placed = durable(rows.withColumn("cells", nearest_cells("embedding")))
    columns = ["id", "label", "embedding"]
    asked = placed.select(F.explode("cells").alias("cell"), *columns)
    held = placed.select(F.get("cells", F.lit(0)).alias("cell"), *columns)
    met = neighbors.met_in_cells(asked, held, block_rows)
    found = durable(neighbors.rank_neighbors(met.applyInPandas(neighbors._top_rows(k), neighbors.NEIGHBOR_SCHEMA), k))

    full = found.where(F.col("rank") == min(k, n - 1)).select(F.col("query_id").alias("id"))
    missing = durable(rows.join(full, "id", "left_anti"))
    exact = neighbors.rank_neighbors(neighbors.k_nearest_between(missing, rows, k, block_rows), k)
    return found.join(full.withColumnRenamed("id", "query_id"), "query_id", "left_semi").unionByName(exact)

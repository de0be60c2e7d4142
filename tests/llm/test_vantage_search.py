import numpy as np
import pytest
from pyspark.sql import functions as F

from tessera.llm.queries import search_vectors
from tessera.llm.vantage_search import nearest_vectors, search
from tessera.sources.tables import read_table

SCHEMA = "vec_id long, embedding array<float>, rank string"


def brute_force(rows, is_query, k):
    """All inner products, one query after the other."""
    usable = [(i, np.array(v, np.float32).astype(float)) for i, v, *_ in rows if i is not None and v and None not in v]
    usable = [(i, v) for i, v in usable if np.isfinite(v).all() and v.any()]
    found = {}
    for query, vector in usable:
        if is_query(query):
            near = sorted((-(vector * other).sum(), i) for i, other in usable if i != query)[:k]
            found |= {(query, rank): (i, -score) for rank, (score, i) in enumerate(near, 1)}
    return found


def collected(df):
    return {(r["query_id"], r["rank"]): (r["vec_id"], r["score"]) for r in df.collect()}


def test_factor_one_equals_brute_force(spark):
    """Small whole numbers give many ties; a third of the rows are copies; some vectors can't take part."""
    rng = np.random.default_rng(5)
    vectors = rng.integers(-3, 4, (600, 5)).astype(float)
    vectors[::3] = vectors[0]
    vectors[7] *= 1000
    odd = [[0.0] * 5, [1.0, None, 0.0, 0.0, 0.0], [float("nan")] * 5, [float("inf")] + [1.0] * 4, None, []]
    rows = [(i, v.tolist(), "x") for i, v in enumerate(vectors)] + [(1000 + 10 * i, v, None) for i, v in enumerate(odd)]
    rows.append((None, [1.0] * 5, "x"))
    df = spark.createDataFrame(rows, SCHEMA).repartition(5)
    for shard_rows in (10_000, 60):
        found = nearest_vectors(df, F.col("vec_id") % 10 == 0, k=7, factor=1.0, shard_rows=shard_rows, block_queries=25)
        assert found.columns == ["query_id", "rank", "vec_id", "score"]
        assert collected(found) == brute_force(rows, lambda i: i % 10 == 0, 7)


def test_few_rows_give_all_others(spark):
    df = spark.createDataFrame([(1, [1.0, 0.0], ""), (2, [-1.0, 0.0], ""), (3, [0.0, 2.0], "")], SCHEMA)
    assert collected(nearest_vectors(df, F.col("vec_id") < 2)) == {(1, 1): (3, 0.0), (1, 2): (2, -1.0)}
    assert nearest_vectors(df.limit(0), F.lit(True)).collect() == []
    assert nearest_vectors(df.where("vec_id = 1"), F.lit(True)).collect() == []


def test_relaxed_search_leaves_out_parts_and_finds_most():
    """On clustered vectors, a larger factor looks at fewer rows and still finds nine tenths."""
    rng = np.random.default_rng(3)
    vectors = np.repeat(rng.normal(size=(40, 16)), 100, axis=0) + 0.3 * rng.normal(size=(4000, 16))
    keys, queries, open_ = np.arange(4000), vectors[::50], np.full(80, -np.inf)
    exact = search(vectors, keys, queries, open_, 10, 1.0).row
    assert (np.sort(exact) == np.sort(np.argsort(-queries @ vectors.T)[:, :10])).all()
    relaxed = search(vectors, keys, queries, open_, 10, 3.0).row
    assert np.mean([len(set(a) & set(b)) / 10 for a, b in zip(exact, relaxed)]) >= 0.9


def test_query_reaches_its_recall(spark, sf_mid):
    rows = [(r["vec_id"], r["embedding"]) for r in read_table(spark, sf_mid, "embeddings").collect()]
    expected = brute_force(rows, lambda i: i % 20 == 0, 20)
    found = collected(search_vectors(spark, sf_mid))
    assert found.keys() == expected.keys()
    same = {(q, i) for (q, _), (i, _) in found.items()} & {(q, i) for (q, _), (i, _) in expected.items()}
    assert len(same) >= 0.9 * len(expected)


def test_factor_below_one_is_refused(spark):
    with pytest.raises(ValueError):
        nearest_vectors(spark.createDataFrame([], SCHEMA), F.lit(True), factor=0.5)

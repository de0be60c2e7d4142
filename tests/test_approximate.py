import numpy as np
import pytest

from tessera.operators.approximate import approx_k_nearest

SCHEMA = "id long, label long, embedding array<float>"


def accuracy(found, exact, k):
    """Shares of nearest distances and of all neighbours that were found."""
    nearest = np.mean([found[q][0][1] == pytest.approx(exact[q][0][1], rel=1e-6) for q in exact])
    return nearest, np.mean([len({i for i, _ in found[q]} & {i for i, _ in exact[q]}) / k for q in exact])


@pytest.mark.parametrize("partitions", [1, 8])
def test_accuracy_does_not_depend_on_partitions(spark, partitions):
    """3,000 made-up vectors in loose clusters have 55 cells."""
    rng = np.random.default_rng(12)
    vectors = (rng.normal(size=(300, 32))[rng.integers(300, size=3000)] + 0.6 * rng.normal(size=(3000, 32))).astype(np.float32)
    rows = spark.createDataFrame([(i, i % 7, v.tolist()) for i, v in enumerate(vectors)], SCHEMA).repartition(partitions)
    found = {}
    for r in approx_k_nearest(rows, 5).orderBy("query_id", "rank").collect():
        found.setdefault(r["query_id"], []).append((r["neighbor_id"], r["distance"]))
    wide = vectors.astype(float)
    exact = {}
    for q in range(0, 3000, 5):
        distance = np.sqrt(((wide - wide[q]) ** 2).sum(axis=1))
        distance[q] = np.inf
        exact[q] = [(int(i), distance[i]) for i in np.argsort(distance, kind="stable")[:5]]
    assert all(len(near) == 5 for near in found.values()) and len(found) == 3000
    nearest, all_ = accuracy(found, exact, 5)
    assert nearest >= 0.93 and all_ >= 0.9


@pytest.mark.parametrize("n", [0, 1, 2, 4])
def test_few_rows(spark, n):
    rows = spark.createDataFrame([(i, i, [float(i)]) for i in range(n)], SCHEMA)
    found = approx_k_nearest(rows, 5).collect()
    assert len({(r["query_id"], r["neighbor_id"]) for r in found}) == len(found) == n * (n - 1)

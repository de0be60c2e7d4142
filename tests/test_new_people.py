import numpy as np
import pandas as pd
import pytest

from tessera.jobs import training as jobs
from tessera.operators import neighbors
from tessera.operators.neighbors import accuracy_between

SCHEMA = "id long, label long, embedding array<float>"


def brute_force(queries, candidates, n):
    hits = 0
    for i, label, vector in queries:
        near = sorted((float(((np.array(vector) - np.array(v)) ** 2).sum()), j, other) for j, other, v in candidates if j != i)
        hits += label in list(dict.fromkeys(other for _, _, other in near))[:n]
    return hits / len(queries)


@pytest.mark.parametrize("block_rows", [2048, 17])
def test_equals_ranking_all_labels(spark, block_rows):
    """Vectors of small whole numbers: exact copies and ties are common."""
    rng = np.random.default_rng(4)
    rows = [(i, int(rng.integers(12)), rng.integers(0, 3, 4).astype(float).tolist()) for i in range(150)]
    rows.append((150, 99, [1.0] * 4))  # nobody else has this label
    queries = rows[::3]
    found = accuracy_between(spark.createDataFrame(queries, SCHEMA), spark.createDataFrame(rows, SCHEMA), (1, 2, 5), block_rows)
    assert {r["n"]: r["accuracy"] for r in found.collect()} == pytest.approx({n: brute_force(queries, rows, n) for n in (1, 2, 5)})


def test_without_queries(spark):
    rows = spark.createDataFrame([(1, 1, [0.0])], SCHEMA)
    assert [tuple(r) for r in accuracy_between(rows.limit(0), rows).collect()] == [(1, 0, None), (5, 0, None)]


def test_job(spark, sf_small):
    rows = {r["n"]: r for r in jobs.new_people_retrieval(spark, sf_small, epochs=1, batch_size=64).collect()}
    assert set(rows) == {1, 5}
    for stage in ("accuracy_before", "accuracy_after"):
        assert 0 <= rows[1][stage] <= rows[5][stage] <= 1


def test_nearest_own_photo_is_sought_among_own_photos(monkeypatch):
    rng = np.random.default_rng(9)
    rows = pd.DataFrame({"id": np.arange(600), "label": np.arange(600) % 30, "embedding": list(rng.normal(size=(600, 4)))})
    met, bounds = [], neighbors._lower_bounds
    monkeypatch.setattr(neighbors, "_lower_bounds", lambda q, c: met.append(len(q) * len(c)) or bounds(q, c))
    found = neighbors._nearest_own(rows, rows).set_index("id")["own_id"]
    assert sum(met) == 30 * 20**2
    for at, row in rows.iterrows():
        own = rows[(rows["label"] == row["label"]) & (rows["id"] != at)]
        assert found[at] == min(own["id"], key=lambda i: ((rows["embedding"][i] - row["embedding"]) ** 2).sum())

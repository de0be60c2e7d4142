"""Face retrieval and triplet jobs: reference SQL, worked examples and brute force."""

import os

import numpy as np
import pandas as pd
import pytest

from tessera.jobs import faces as jobs
from tessera.operators import neighbors
from tessera.plans import faces as plans
from tessera.plans.sql import reference_sql
from tessera.sources.tables import SCHEMAS
from tests.oracle import assert_same

SQL_BACKED = [
    "face_nearest_neighbors",
    "face_label_ranking",
    "face_retrieval_accuracy",
    "singleton_identities",
    "embedding_quality_report",
    "sample_triplets",
    "check_triplets",
    "gather_triplets",
    "triplet_losses",
    "assign_triplet_batches",
    "hardest_triplets",
    "stack_triplets",
    "validation_triplet_loss",
]


@pytest.mark.parametrize("name", SQL_BACKED)
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_matches_reference_sql(spark, data_root, name, folder):
    data_dir = os.path.join(data_root, folder)
    assert_same(getattr(jobs, name)(spark, data_dir), data_dir, reference_sql(name))


def _vectors(spark):
    rows = [(0, "a", 0, "val", [0.0]), (1, "b", 0, "val", [1.0]), (2, "c", 1, "val", [3.0]),
            (3, "d", 1, "val", [7.0]), (4, "e", 2, "val", [15.0])]
    return spark.createDataFrame(rows, SCHEMAS["face_embeddings"])


def test_label_ranking_worked_example(spark):
    ranked = {r.query_id: list(r.preds) for r in plans.label_ranking(_vectors(spark), "val", 3).collect()}
    assert ranked == {0: [0, 1, 2], 1: [0, 1, 2], 2: [0, 1, 2], 3: [1, 0, 2], 4: [1, 0]}
    acc = {r.n: r.accuracy for r in plans.retrieval_accuracy(_vectors(spark), "val", (1, 2)).collect()}
    assert acc == {1: pytest.approx(0.6), 2: pytest.approx(0.8)}


def test_top_n_accuracy_golden_value(spark):
    df = spark.createDataFrame(
        [(7, [7, 5]), (5, [6, 7, 5]), (6, [8, 6, 7]), (8, []), (9, [9])], "label bigint, preds array<bigint>"
    )
    acc = {r.n: r.accuracy for r in neighbors.top_n_accuracy(df, (1, 2, 3)).collect()}
    assert acc == {1: 0.4, 2: 0.6, 3: 0.8}


def test_blocked_search_equals_brute_force(spark):
    rng = np.random.default_rng(3)
    vecs = rng.normal(size=(90, 6)).round(2)
    vecs[5] = vecs[7]  # an exact copy
    labels = rng.integers(0, 7, size=90)
    rows = spark.createDataFrame(
        [(int(i), int(labels[i]), [float(x) for x in vecs[i]]) for i in range(90)],
        "id bigint, label bigint, embedding array<float>",
    )
    f32 = np.array([r.embedding for r in rows.orderBy("id").collect()], dtype=np.float64)
    dist = np.sqrt(((f32[:, None, :] - f32[None, :, :]) ** 2).sum(-1))
    for block_rows in (7, 1000):
        # Counting needs no output column; the search must still see the vectors.
        assert neighbors.k_nearest(rows, 4, block_rows).count() == 90 * 4
        assert neighbors.label_ranking(rows, 3, block_rows).select("query_id").count() == 90
        got = neighbors.k_nearest(rows, 4, block_rows).collect()
        by_query = {}
        for r in got:
            by_query.setdefault(r.query_id, []).append((r.rank, r.neighbor_id, r.distance))
        for q in range(90):
            d = dist[q].copy()
            d[q] = np.inf
            want = list(np.lexsort((np.arange(90), d))[:4])
            assert [n for _, n, _ in sorted(by_query[q])] == want
        ranked = {r.query_id: list(r.preds) for r in neighbors.label_ranking(rows, 3, block_rows).collect()}
        for q in range(90):
            d = dist[q].copy()
            d[q] = np.inf
            seen = []
            for idx in np.lexsort((np.arange(90), d)):
                if idx != q and labels[idx] not in seen:
                    seen.append(int(labels[idx]))
            assert ranked[q] == seen[:3]


def test_triplet_worked_example(spark):
    emb = _vectors(spark)
    t = spark.createDataFrame([(2, 3, 1), (0, 1, 2)], "anchor_id bigint, positive_id bigint, negative_id bigint")
    losses = {r.anchor_id: r.loss for r in plans.triplet_losses(plans.gather_triplets(t, emb)).collect()}
    assert losses == {2: 3.0, 0: 0.0}


def test_sampling_independent_of_partitioning(spark, data_root):
    emb = spark.read.parquet(os.path.join(data_root, "sf0.01", "face_embeddings.parquet"))
    a = sorted(map(tuple, plans.sample_triplets(emb, "train", 3, 1).collect()))
    b = sorted(map(tuple, plans.sample_triplets(emb.repartition(5), "train", 3, 1).collect()))
    c = sorted(map(tuple, plans.sample_triplets(emb, "train", 3, 2).collect()))
    assert a == b and a != c
    bad = plans.check_triplets(plans.sample_triplets(emb.repartition(3), "train", 3, 1), emb).first()
    assert (bad.bad_positive, bad.bad_negative, bad.missing) == (0, 0, 0)


def test_single_label_gives_no_triplets(spark):
    emb = spark.createDataFrame([(1, "a", 5, "train", [0.0]), (2, "b", 5, "train", [1.0])], SCHEMAS["face_embeddings"])
    assert plans.sample_triplets(emb).count() == 0


def test_batch_metrics_match_brute_force(spark, data_root):
    data_dir = os.path.join(data_root, "sf0.01")
    emb = spark.read.parquet(os.path.join(data_dir, "face_embeddings.parquet"))
    batched = plans.assign_batches(plans.sample_triplets(emb, "train", 0, 0), 40)
    got = {r.batch: r for r in plans.triplet_batch_metrics(batched, emb).collect()}
    stacked = plans.stack_triplets(batched.select("anchor_id", "positive_id", "negative_id"), emb).join(
        batched.select("anchor_id", "batch"), "anchor_id").toPandas()
    order = {"anchor": 0, "positive": 1, "negative": 2}
    for batch, pdf in stacked.groupby("batch"):
        pdf = pdf.assign(r=pdf.role.map(order)).sort_values(["id", "anchor_id", "r"])
        v = np.stack(pdf.embedding.map(lambda e: np.asarray(e, dtype=np.float64)))
        lab = pdf.label.to_numpy()
        d = np.sqrt(((v[:, None] - v[None]) ** 2).sum(-1))
        hits1 = hits5 = 0
        for i in range(len(v)):
            di = d[i].copy()
            di[i] = np.inf
            seen = []
            for j in np.lexsort((np.arange(len(v)), di)):
                if j != i and lab[j] not in seen:
                    seen.append(lab[j])
            hits1 += lab[i] in seen[:1]
            hits5 += lab[i] in seen[:5]
        assert got[batch].acc_1 == pytest.approx(hits1 / len(v))
        assert got[batch].acc_5 == pytest.approx(hits5 / len(v))
        assert got[batch].num_triplets == len(v) // 3
    assert got[max(got)].num_triplets <= 40
    assert all(got[b].num_triplets == 40 for b in got if b != max(got))


@pytest.mark.parametrize("folder", ["sf0.01", "sf0.1"])
def test_approx_neighbors_within_allowed_error(spark, data_root, folder):
    data_dir = os.path.join(data_root, folder)
    exact = {}
    for r in jobs.face_nearest_neighbors(spark, data_dir).collect():
        exact.setdefault(r.query_id, []).append(r)
    approx = {}
    for r in jobs.approx_face_neighbors(spark, data_dir).collect():
        approx.setdefault(r.query_id, []).append(r)
    assert set(approx) == set(exact)
    first_ok = recall = total = 0
    for q, rows in exact.items():
        got = sorted(approx[q], key=lambda r: r.rank)
        assert len(got) == len(rows)
        assert [r.rank for r in got] == list(range(1, len(got) + 1))
        assert all(a.distance <= b.distance for a, b in zip(got, got[1:]))
        first_ok += abs(got[0].distance - min(r.distance for r in rows)) <= 1e-9 * max(1.0, got[0].distance)
        recall += len({r.neighbor_id for r in got} & {r.neighbor_id for r in rows})
        total += len(rows)
    assert first_ok >= 0.9 * len(exact)
    assert recall >= 0.8 * total


def test_few_pairs_need_exact_distances(monkeypatch):
    """Far from the origin, a matrix product alone would put near vectors in a wrong order."""
    rng = np.random.default_rng(6)
    vecs = (1e4 + rng.normal(size=(1500, 8))).astype(np.float32).astype(np.float64)
    vecs[700:720] = vecs[3]
    rows = pd.DataFrame({"id": rng.permutation(1500), "label": rng.integers(0, 60, 1500), "embedding": list(vecs)})
    compared = []
    exact = neighbors._pair_distances
    monkeypatch.setattr(neighbors, "_pair_distances", lambda q, c, row, col: compared.append(len(row)) or exact(q, c, row, col))
    near = neighbors._top_rows(5)(rows, rows).groupby("query_id")["neighbor_id"].agg(list)
    labels = neighbors._top_labels(5)(rows, rows).groupby("query_id")["label"].agg(list)
    assert sum(compared) < 0.05 * len(rows) ** 2
    for at in range(0, 1500, 50):
        distance = np.sqrt(((vecs[at] - vecs) ** 2).sum(axis=1))
        ranked = rows.assign(distance=distance).drop(index=at).sort_values(["distance", "id"])
        assert near[rows["id"][at]] == ranked["id"].head(5).tolist()
        assert labels[rows["id"][at]] == ranked["label"].drop_duplicates().head(5).tolist()

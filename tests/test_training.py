"""Projection training: gradients, optimiser rules and learning on separable clusters."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from tessera.jobs import training as jobs
from tessera.plans import faces, training
from tessera.sources.tables import SCHEMAS, read_table


def test_gradient_matches_finite_differences():
    rng = np.random.default_rng(0)
    p = training.init_projection(4, 6, seed=1)
    a, pos, neg = (rng.normal(size=(7, 4)) for _ in range(3))
    _, grad, _, _ = training.triplet_objective(p, a, pos, neg, n_hardest=5)
    flat = p.flat()
    num = np.zeros_like(flat)
    for i in range(len(flat)):
        for sign in (1, -1):
            q = flat.copy()
            q[i] += sign * 1e-6
            loss, _, _, _ = training.triplet_objective(p.unflat(q), a, pos, neg, n_hardest=5)
            num[i] += sign * loss / 2e-6
    np.testing.assert_allclose(grad.flat(), num, atol=1e-5)


def test_hardest_keeps_largest_losses_first_rows_on_ties():
    p = training.Projection([np.eye(1)] * 3, [np.zeros(1)] * 3)
    a = np.array([[0.0], [0.0], [0.0], [0.0]])
    pos = np.array([[1.0], [3.0], [3.0], [0.0]])
    neg = np.array([[1.0], [1.0], [1.0], [5.0]])
    _, _, keep, _ = training.triplet_objective(p, a, pos, neg, n_hardest=2)
    assert list(keep) == [1, 2]


def test_plateau_lowers_rate():
    opt, rule = training.Adam(lr=1.0), training.Plateau(patience=1)
    for v in (1.0, 1.0, 1.0):
        rule.step(v, opt)
    assert opt.lr == pytest.approx(0.1)


def test_training_separates_clusters(spark):
    rng = np.random.default_rng(5)
    rows = []
    # Labels differ in two dimensions only; six noisy dimensions hide them from raw distances.
    centres = np.zeros((6, 8))
    centres[:, :2] = rng.normal(size=(6, 2)) * 3
    for i in range(240):
        lab = i % 6
        split = "val" if i % 5 == 4 else "train"
        noise = np.concatenate([rng.normal(size=2) * 0.3, rng.normal(size=6) * 3])
        vec = centres[lab] + noise
        rows.append((i, f"{i}.jpg", lab, split, [float(x) for x in vec]))
    # Synthetic clustered vectors, made up for the test.
    emb = spark.createDataFrame(rows, SCHEMAS["face_embeddings"])
    result = training.fit_projection(emb, epochs=8, batch_size=64, n_hardest=40, lr=1e-2, hidden=16)
    val = [h for h in result.history if h["split"] == "val"]
    assert val[-1]["loss"] < val[0]["loss"]
    assert result.best_val_loss == min(h["loss"] for h in val)
    before = {r.n: r.accuracy for r in faces.retrieval_accuracy(emb, "val").collect()}
    after = {r.n: r.accuracy for r in faces.retrieval_accuracy(training.project(emb, result.best), "val").collect()}
    assert after[1] > before[1]


def clustered(spark, n=600):
    """Vectors of 10 made-up people."""
    rng = np.random.default_rng(8)
    centres = rng.normal(size=(10, 6))
    rows = [(i, f"{i}.jpg", i % 10, "val" if i % 7 == 0 else "train", (centres[i % 10] + rng.normal(size=6)).tolist()) for i in range(n)]
    return spark.createDataFrame(rows, SCHEMAS["face_embeddings"])


def jobs_of(spark, batch_size):
    spark.sparkContext.setJobGroup(f"fit-{batch_size}", "")
    result = training.fit_projection(clustered(spark), epochs=3, batch_size=batch_size, n_hardest=20, lr=3e-3, hidden=8, least_batches=2)
    jobs = spark.sparkContext.statusTracker().getJobIdsForGroup(f"fit-{batch_size}")
    spark.sparkContext.setJobGroup("", "")
    return len(jobs), result


def test_replicas_learn_and_jobs_do_not_grow_with_batches(spark):
    few, one_copy = jobs_of(spark, 400)
    many, copies = jobs_of(spark, 32)
    assert [h["num_batches"] for h in copies.history if h["split"] == "train"] == [17] * 3
    assert abs(many - few) <= 6  # stages planned anew at run time count as jobs, whatever the batches
    losses = [h["loss"] for h in copies.history if h["split"] == "val"]
    assert losses[-1] < losses[0]


def test_vectors_go_straight_to_their_batch(spark, capsys):
    """Only ids meet the vectors, which are kept by id; none is moved to find the next member."""
    rows = clustered(spark, 60).select("id", "label", "embedding")
    kept = rows.repartition(int(spark.conf.get("spark.sql.shuffle.partitions")), "id").persist()
    kept.count()
    triplets = spark.createDataFrame([(7, 1, 11, 2), (7, 2, 12, 1)], "batch long, anchor_id long, positive_id long, negative_id long")
    members = training._members(triplets.repartition(4), kept.hint("merge"))
    members.explain()
    above = capsys.readouterr().out.split("InMemoryRelation")[0]
    assert above.count("Exchange hashpartitioning(id") == 1
    vectors = {r["id"]: (r["label"], r["embedding"]) for r in rows.collect()}
    found = {(r["batch"], r["anchor_id"], r["role"]): (r["label"], r["embedding"]) for r in members.collect()}
    assert found == {(7, a, role): vectors[i] for a, *ids in ((1, 1, 11, 2), (2, 2, 12, 1)) for role, i in zip(faces.ROLES, ids)}
    kept.unpersist()


def test_average_weighs_replicas_by_steps():
    start = training.init_projection(2, 3)
    optimiser, size = training.Adam(), len(start.flat())
    rows = [{"steps": 1, "state": [1.0] * 3 * size}, {"steps": 3, "state": [5.0] * 3 * size}]
    assert (training._averaged(start, optimiser, rows).flat() == 4.0).all()
    assert (optimiser.m == 4.0).all() and optimiser.t == 3


def test_batches_are_cut_from_any_frames():
    frame = training.pd.DataFrame({"batch": [1, 1, 2, 2, 2, 5]})
    for cuts in ([], [1], [2], [1, 3, 4]):
        frames = np.split(np.arange(6), cuts)
        found = training._whole_batches(frame.iloc[rows] for rows in frames)
        assert [b["batch"].tolist() for b in found] == [[1, 1], [2, 2, 2], [5]]


def test_jobs(spark, sf_small, scratch):
    settings = {"epochs": 2, "batch_size": 64, "n_hardest": 40}
    folder = f"{scratch}/projection"
    compared = {(r["stage"], r["n"]): r["accuracy"] for r in jobs.compare_retrieval_accuracy(spark, sf_small, folder=folder, **settings).collect()}
    stored = faces.retrieval_accuracy(read_table(spark, sf_small, "face_embeddings"))
    assert {r["n"]: r["accuracy"] for r in stored.collect()} == {n: compared["before", n] for n in (1, 5)}
    assert compared["after", 1] <= compared["after", 5] <= 1
    epochs = jobs.projection_epoch_metrics(spark, sf_small, **settings).drop("learning_rate").collect()
    assert epochs == spark.read.parquet(f"{folder}/epochs").drop("learning_rate").orderBy("epoch", "split").collect()
    losses = {r["epoch"]: r["loss"] for r in epochs if r["split"] == "val"}
    (best,) = jobs.best_projection_epoch(spark, sf_small, **settings).collect()
    assert best == min(((e, loss) for e, loss in losses.items()), key=lambda x: x[1])
    weights = jobs.fit_face_projection(spark, sf_small, **settings)
    assert weights.exceptAll(spark.read.parquet(f"{folder}/weights")).count() == 0
    mapped = jobs.project_embeddings(spark, sf_small, **settings)
    learned = training.load_projection(spark, f"{folder}/weights")
    assert mapped.exceptAll(training.project(read_table(spark, sf_small, "face_embeddings"), learned)).count() == 0


def test_replicas_get_equal_shares(spark):
    batches = training._dealt(spark.range(24).selectExpr("id AS batch"), 5)
    assert sorted(batches.groupBy(F.spark_partition_id()).count().toPandas()["count"]) == [4, 5, 5, 5, 5]

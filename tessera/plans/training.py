"""Metric learning: a projection network trained on mined triplets.

The network maps a stored embedding through Linear-ReLU-Linear-ReLU-Linear
to a vector of the same width. Each epoch draws fresh triplets on Spark
(:func:`tessera.plans.faces.sample_triplets`) and cuts them into batches in
anchor order.

An epoch is one Spark job. Its batches are dealt to a few replicas of the
network, one per task. Each replica goes through its batches on its own: it
keeps the hardest ``n_hardest`` triplets of a batch and takes an Adam step on
their mean loss. Afterwards the replicas' weights and moments are averaged, by
the number of steps each took. A second job scores validation triplets without
mining, for the reduce-on-plateau learning-rate rule and the best-weights rule.

So the number of jobs depends on the epochs alone, a task holds one batch at a
time, and the driver sees one set of parameters per replica.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field, replace

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.plans import faces
from tessera.session import durable, scratch_path


@dataclass
class Projection:
    """Weights ``(in, out)`` and biases of the three linear layers."""

    weights: list[np.ndarray]
    biases: list[np.ndarray]

    def flat(self) -> np.ndarray:
        return np.concatenate([a.ravel() for pair in zip(self.weights, self.biases) for a in pair])

    def unflat(self, vec: np.ndarray) -> Projection:
        out_w, out_b, i = [], [], 0
        for w, b in zip(self.weights, self.biases):
            out_w.append(vec[i : i + w.size].reshape(w.shape))
            i += w.size
            out_b.append(vec[i : i + b.size].reshape(b.shape))
            i += b.size
        return Projection(out_w, out_b)


def init_projection(width: int, hidden: int, seed: int = 0) -> Projection:
    """Uniform(-1/sqrt(fan_in), 1/sqrt(fan_in)) weights and biases, as common deep-learning defaults."""
    rng = np.random.default_rng(seed)
    dims = [width, hidden, hidden, width]
    ws, bs = [], []
    for fan_in, fan_out in zip(dims[:-1], dims[1:]):
        bound = 1.0 / np.sqrt(fan_in)
        ws.append(rng.uniform(-bound, bound, size=(fan_in, fan_out)))
        bs.append(rng.uniform(-bound, bound, size=fan_out))
    return Projection(ws, bs)


def forward(p: Projection, x: np.ndarray):
    acts = [x]
    h = x
    for i, (w, b) in enumerate(zip(p.weights, p.biases)):
        h = h @ w + b
        if i < len(p.weights) - 1:
            h = np.maximum(h, 0.0)
        acts.append(h)
    return h, acts


def backward(p: Projection, acts: list[np.ndarray], grad_out: np.ndarray) -> Projection:
    gw, gb = [None] * len(p.weights), [None] * len(p.biases)
    g = grad_out
    for i in reversed(range(len(p.weights))):
        if i < len(p.weights) - 1:
            g = g * (acts[i + 1] > 0)
        gw[i] = acts[i].T @ g
        gb[i] = g.sum(axis=0)
        g = g @ p.weights[i].T
    return Projection(gw, gb)


def _distance(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return np.sqrt(((a - b) ** 2).sum(axis=1))


def triplet_objective(p: Projection, a, pos, neg, n_hardest: int | None, margin: float = 1.0):
    """Mean margin loss over the hardest triplets and its gradient.

    Returns ``(loss, gradient, kept_index, projected (a, p, n))``. Ties among
    equal losses keep the earlier row (rows come in anchor order).
    """
    k = len(a)
    x = np.concatenate([a, pos, neg])
    out, acts = forward(p, x)
    ya, yp, yn = out[:k], out[k : 2 * k], out[2 * k :]
    dp, dn = _distance(ya, yp), _distance(ya, yn)
    losses = np.maximum(dp - dn + margin, 0.0)
    keep = np.arange(k)
    if n_hardest is not None and n_hardest < k:
        keep = np.lexsort((np.arange(k), -losses))[:n_hardest]
    kept = np.zeros(k, dtype=bool)
    kept[keep] = True
    active = kept & (losses > 0)
    m = max(len(keep), 1)
    with np.errstate(invalid="ignore", divide="ignore"):
        up = np.where(dp[:, None] > 0, (ya - yp) / dp[:, None], 0.0)
        un = np.where(dn[:, None] > 0, (ya - yn) / dn[:, None], 0.0)
    scale = active[:, None] / m
    grad_out = np.concatenate([(up - un) * scale, -up * scale, un * scale])
    loss = float(losses[keep].mean()) if len(keep) else 0.0
    return loss, backward(p, acts, grad_out), keep, (ya, yp, yn)


@dataclass
class Adam:
    lr: float = 1e-4
    beta1: float = 0.9
    beta2: float = 0.999
    eps: float = 1e-8
    t: int = 0
    m: np.ndarray | None = None
    v: np.ndarray | None = None

    def step(self, params: np.ndarray, grad: np.ndarray) -> np.ndarray:
        if self.m is None:
            self.m, self.v = np.zeros_like(params), np.zeros_like(params)
        self.t += 1
        self.m = self.beta1 * self.m + (1 - self.beta1) * grad
        self.v = self.beta2 * self.v + (1 - self.beta2) * grad * grad
        mhat = self.m / (1 - self.beta1**self.t)
        vhat = self.v / (1 - self.beta2**self.t)
        return params - self.lr * mhat / (np.sqrt(vhat) + self.eps)


@dataclass
class Plateau:
    """Divide the rate by ten after ``patience`` epochs without a relative improvement of 1e-4."""

    patience: int = 3
    factor: float = 0.1
    threshold: float = 1e-4
    best: float = float("inf")
    bad: int = 0

    def step(self, value: float, opt: Adam) -> None:
        if value < self.best * (1 - self.threshold):
            self.best, self.bad = value, 0
        else:
            self.bad += 1
        if self.bad > self.patience:
            opt.lr *= self.factor
            self.bad = 0


#: A row per batch, and from each replica one with its number of steps and its final state.
STEP_SCHEMA = "batch long, loss double, acc_1 double, acc_5 double, steps int, state array<double>"


def _vecs(series: pd.Series) -> np.ndarray:
    return np.stack([np.asarray(v, dtype=np.float64) for v in series])


def _members(triplets: DataFrame, vectors: DataFrame) -> DataFrame:
    """Label and vector of every triplet's members, a row each.

    Short rows of ids go to the vectors, and each vector then goes straight to its batch.
    """
    roles = F.array(*(F.struct(F.lit(r).alias("role"), F.col(f"{r}_id").alias("id")) for r in faces.ROLES))
    return triplets.select("batch", "anchor_id", F.inline(roles)).join(vectors, "id").drop("id")


def _scored(p: Projection, batch: pd.DataFrame, n_hardest: int | None, margin: float) -> tuple[pd.DataFrame, Projection]:
    """A batch's loss and accuracies as a row, and the gradient of the loss."""
    parts = [batch.loc[batch["role"] == r, ["anchor_id", "label", "embedding"]].set_index("anchor_id").add_prefix(f"{r}_") for r in faces.ROLES]
    triplets = parts[0].join(parts[1]).join(parts[2]).sort_index()
    vectors = [_vecs(triplets[f"{role}_embedding"]) for role in faces.ROLES]
    loss, gradient, keep, projected = triplet_objective(p, *vectors, n_hardest, margin)
    labels = np.concatenate([triplets[f"{role}_label"].to_numpy()[keep] for role in faces.ROLES])
    accuracy = faces.leave_one_out_accuracy(np.concatenate([y[keep] for y in projected]), labels, (1, 5), exact=False)
    row = {"batch": int(batch["batch"].iloc[0]), "loss": loss, "acc_1": accuracy[1], "acc_5": accuracy[5], "steps": 0, "state": None}
    return pd.DataFrame([row]), gradient


def _whole_batches(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Frames sorted by batch, joined and cut so that each holds one batch."""
    held: list[pd.DataFrame] = []
    for frame in frames:
        for number, part in frame.groupby("batch"):
            if held and held[0]["batch"].iloc[0] != number:
                yield pd.concat(held)
                held = []
            held.append(part)
    if held:
        yield pd.concat(held)


def _dealt(members: DataFrame, copies: int) -> DataFrame:
    """Batches in turn to ``copies`` tasks, so that none has more than one batch above the others."""
    return members.repartitionById(copies, F.pmod("batch", F.lit(copies)).cast("int")).sortWithinPartitions("batch")


def _replica(start: Projection, optimiser: Adam, n_hardest: int, margin: float):
    """Train a copy of the network on the batches of one task."""

    def train(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        params, own = start, replace(optimiser)
        for batch in _whole_batches(frames):
            row, gradient = _scored(params, batch, n_hardest, margin)
            params = params.unflat(own.step(params.flat(), gradient.flat()))
            yield row
        if own.t > optimiser.t:
            state = np.concatenate([params.flat(), own.m, own.v])
            yield pd.DataFrame([{"steps": own.t - optimiser.t, "state": state}]).reindex(columns=row.columns)

    return train


def _judge(params: Projection, margin: float):
    return lambda batch: _scored(params, batch, None, margin)[0]


def _averaged(params: Projection, optimiser: Adam, replicas: list) -> Projection:
    """The mean of the replicas' weights; their mean moments go to ``optimiser``."""
    steps = [r["steps"] for r in replicas]
    state = np.average([r["state"] for r in replicas], axis=0, weights=steps)
    flat, optimiser.m, optimiser.v = np.split(state, 3)
    optimiser.t += max(steps)
    return params.unflat(flat)


def epoch_triplets(embeddings: DataFrame, split: str, seed: int, epochs, batch_size: int) -> DataFrame:
    """Fresh triplets of every epoch as ids with their batch number, written once.

    Draws depend only on (seed, epoch, id), not on the weights, so all
    epochs are sampled in one pass. Anchors are the same every epoch, so
    batch numbers (consecutive ``batch_size`` anchors in id order) are too.
    """
    triplets = faces.sample_triplet_epochs(embeddings, split, seed, list(epochs))
    anchors = triplets.where(F.col("epoch") == int(list(epochs)[0])).select("anchor_id", "positive_id", "negative_id")
    batches = faces.assign_batches(anchors, batch_size).select("anchor_id", "batch")
    path = scratch_path(embeddings.sparkSession, f"triplets-{split}")
    triplets.join(batches, "anchor_id").repartition("epoch").write.partitionBy("epoch").parquet(path)
    return embeddings.sparkSession.read.parquet(path)


@dataclass
class TrainingResult:
    best: Projection
    best_epoch: int
    best_val_loss: float
    history: list[dict] = field(default_factory=list)


def fit_projection(
    embeddings: DataFrame,
    epochs: int = 20,
    batch_size: int = 1024,
    n_hardest: int = 700,
    lr: float = 1e-4,
    hidden: int | None = None,
    seed: int = 0,
    margin: float = 1.0,
    train_split: str = "train",
    val_split: str = "val",
    replicas: int = 12,
    least_batches: int = 8,
) -> TrainingResult:
    """Train the projection; keep the weights of the epoch with the lowest validation loss.

    At most ``replicas`` copies train side by side, with ``least_batches`` batches an epoch each on average.
    With one copy, this is ordinary training, batch after batch.
    """
    emb = durable(embeddings.select("id", "label", "split", "embedding"))
    width = len(emb.select("embedding").first()["embedding"])
    params = init_projection(width, hidden or 2 * width, seed)
    opt, plateau = Adam(lr=lr), Plateau()
    best, best_epoch, best_loss = params, -1, float("inf")
    history: list[dict] = []
    train_ids = epoch_triplets(emb, train_split, seed, range(epochs), batch_size)
    val_ids = epoch_triplets(emb, val_split, seed, range(epochs), batch_size)
    batches = (train_ids.select(F.max("batch")).first()[0] or 0) + 1
    copies = max(1, min(replicas, batches // least_batches))

    # Kept by id, so that the vectors wait for each epoch's ids where they are.
    parts = int(emb.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    kept = {split: faces.split_rows(emb, split).repartition(parts, "id").persist() for split in (train_split, val_split)}
    for rows in kept.values():
        rows.count()  # only of a filled cache do joins know how it is dealt out

    def gathered(ids: DataFrame, split: str, epoch: int) -> DataFrame:
        return _members(ids.where(F.col("epoch") == epoch), kept[split])

    for epoch in range(epochs):
        dealt = _dealt(gathered(train_ids, train_split, epoch), copies)
        rows = dealt.mapInPandas(_replica(params, opt, n_hardest, margin), STEP_SCHEMA).collect()
        trained = [r for r in rows if r["state"]]
        if trained:
            params = _averaged(params, opt, trained)
        judged = gathered(val_ids, val_split, epoch).groupBy("batch").applyInPandas(_judge(params, margin), STEP_SCHEMA).collect()
        for split, logs in (("train", [r for r in rows if not r["state"]]), ("val", judged)):
            if logs:
                means = {c: float(np.mean([r[c] for r in logs])) for c in ("loss", "acc_1", "acc_5")}
                history.append({"epoch": epoch, "split": split, **means, "learning_rate": opt.lr, "num_batches": len(logs)})
        val_loss = float(np.mean([r["loss"] for r in judged])) if judged else float("inf")
        if val_loss < best_loss:
            best, best_epoch, best_loss = params, epoch, val_loss
        plateau.step(val_loss, opt)
    for rows in kept.values():
        rows.unpersist()
    return TrainingResult(best, best_epoch, best_loss, history)


def project(embeddings: DataFrame, p: Projection) -> DataFrame:
    """Map every embedding through the projection (weights shipped with the task)."""
    out_type = T.ArrayType(T.FloatType())

    @F.pandas_udf(out_type)
    def apply(vectors: pd.Series) -> pd.Series:
        if len(vectors) == 0:
            return pd.Series([], dtype=object)
        y, _ = forward(p, _vecs(vectors))
        return pd.Series(list(y.astype(np.float32)))

    return embeddings.withColumn("embedding", apply("embedding"))


def history_frame(spark: SparkSession, result: TrainingResult) -> DataFrame:
    schema = T.StructType(
        [
            T.StructField("epoch", T.IntegerType()),
            T.StructField("split", T.StringType()),
            T.StructField("loss", T.DoubleType()),
            T.StructField("acc_1", T.DoubleType()),
            T.StructField("acc_5", T.DoubleType()),
            T.StructField("learning_rate", T.DoubleType()),
            T.StructField("num_batches", T.IntegerType()),
        ]
    )
    rows = [(h["epoch"], h["split"], h["loss"], h["acc_1"], h["acc_5"], h["learning_rate"], h["num_batches"]) for h in result.history]
    return spark.createDataFrame(rows, schema)


def projection_frame(spark: SparkSession, p: Projection) -> DataFrame:
    """Parameters as a table: one row per layer, kind and input unit."""
    rows = []
    for layer, (w, b) in enumerate(zip(p.weights, p.biases)):
        for unit in range(w.shape[0]):
            rows.append((layer, "weight", unit, [float(x) for x in w[unit]]))
        rows.append((layer, "bias", 0, [float(x) for x in b]))
    schema = "layer int, kind string, unit int, values array<double>"
    return spark.createDataFrame(rows, schema)


def save_projection(spark: SparkSession, p: Projection, path: str) -> None:
    projection_frame(spark, p).write.mode("overwrite").parquet(path)


def load_projection(spark: SparkSession, path: str) -> Projection:
    rows = spark.read.parquet(path).orderBy("layer", "kind", "unit").collect()
    layers = sorted({r.layer for r in rows})
    ws, bs = [], []
    for layer in layers:
        ws.append(np.array([r["values"] for r in rows if r.layer == layer and r.kind == "weight"]))
        bs.append(np.array([r["values"] for r in rows if r.layer == layer and r.kind == "bias"][0]))
    return Projection(ws, bs)

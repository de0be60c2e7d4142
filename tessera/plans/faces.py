"""Face embeddings: retrieval quality, triplet sampling and triplet scoring.

Embeddings arrive as ``face_embeddings(id, image, label, split, embedding)``.
Retrieval asks, for every image of a split, which other images (or labels)
are nearest; metric learning samples (anchor, positive, negative) triplets
each epoch, scores them in batches and keeps the hardest.

Scale notes:

* Neighbour search is the blocked exact search of
  :mod:`tessera.operators.neighbors`; nothing is collected.
* Sampling uses rank arithmetic over a global (label, id) order instead of
  a same-label self join, so a label holding a third of all images costs
  the same as any other; every choice is a hash of (seed, epoch, id), stable
  under any partitioning or retry.
* Batches are bounded (``batch_size`` rows), so per-batch work may run as a
  grouped pandas function.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.functions.columns import l2_distance, md5_uniform_int, triplet_loss
from tessera.operators import neighbors
from tessera.operators.positions import with_global_position
from tessera.operators.relational import distinct_rows, top_k_per_group

ROLES = ("anchor", "positive", "negative")


def split_rows(embeddings: DataFrame, split: str) -> DataFrame:
    return embeddings.where(F.col("split") == split).select("id", "label", "embedding")


# ---------------------------------------------------------------------------
# Retrieval
# ---------------------------------------------------------------------------


def nearest_neighbors(embeddings: DataFrame, split: str = "val", k: int = 5, block_rows: int = neighbors.BLOCK_ROWS) -> DataFrame:
    """Exact ``k`` nearest other images of each image in one split."""
    return neighbors.k_nearest(split_rows(embeddings, split), k, block_rows)


def label_ranking(embeddings: DataFrame, split: str = "val", n: int = 5, block_rows: int = neighbors.BLOCK_ROWS) -> DataFrame:
    """For each image, the first ``n`` distinct labels in order of nearest other image."""
    return neighbors.label_ranking(split_rows(embeddings, split), n, block_rows)


def retrieval_accuracy(embeddings: DataFrame, split: str = "val", ns=(1, 5), block_rows: int = neighbors.BLOCK_ROWS) -> DataFrame:
    """Leave-one-out top-n label retrieval accuracy for each ``n`` in ``ns``."""
    ranked = neighbors.label_ranking(split_rows(embeddings, split), max(ns), block_rows)
    return neighbors.top_n_accuracy(ranked, ns)


def approx_nearest_neighbors(embeddings: DataFrame, split: str = "val", k: int = 5) -> DataFrame:
    """Approximate ``k`` nearest other images per image (inverted-file search)."""
    from tessera.operators.approximate import approx_k_nearest

    return approx_k_nearest(split_rows(embeddings, split), k)


def singleton_identities(embeddings: DataFrame, split: str = "train") -> DataFrame:
    """Labels with exactly one image in a split (they cannot anchor a triplet)."""
    return (
        embeddings.where(F.col("split") == split)
        .groupBy("label")
        .agg(F.count(F.lit(1)).alias("_n"), F.min("id").alias("image_id"))
        .where(F.col("_n") == 1)
        .select("label", "image_id")
    )


def embedding_quality_report(embeddings: DataFrame, manifest: DataFrame) -> DataFrame:
    """Stored embeddings with a wrong width, non-finite values, a copy, or a label clash.

    Copies are found by grouping on the vector itself (partial aggregation,
    so a vector copied a million times is reduced inside each task).
    """
    widths = embeddings.groupBy(F.size("embedding").alias("width")).agg(F.count(F.lit(1)).alias("_n"))
    # One number: the most common width, the larger on ties.
    top = widths.orderBy(F.desc("_n"), F.desc("width")).first()
    expected = F.lit(top["width"] if top else -1)
    first = embeddings.groupBy("embedding").agg(F.min("id").alias("_first"))
    tagged = embeddings.join(first, "embedding")
    second = (
        tagged.where(F.col("id") != F.col("_first"))
        .groupBy("embedding")
        .agg(F.min("id").alias("_second"))
    )
    tagged = tagged.join(second, "embedding", "left")
    duplicate_of = F.when(F.col("id") == F.col("_first"), F.col("_second")).otherwise(F.col("_first"))
    man = distinct_rows(manifest).select("image", F.col("label").alias("_m_label"), F.col("split").alias("_m_split"))
    clash = (
        embeddings.select("id", "image", "label", "split")
        .join(man, "image")
        .groupBy("id")
        .agg(F.max(((F.col("label") != F.col("_m_label")) | (F.col("split") != F.col("_m_split"))).cast("int")).alias("_clash"))
    )
    bad = F.exists("embedding", lambda x: F.isnan(x) | (x == float("inf")) | (x == float("-inf")))
    report = (
        tagged.join(clash, "id", "left")
        .select(
            "id",
            "image",
            (F.size("embedding") != expected).alias("bad_width"),
            F.coalesce(bad, F.lit(False)).alias("non_finite"),
            duplicate_of.alias("duplicate_of"),
            F.coalesce(F.col("_clash") == 1, F.lit(False)).alias("label_mismatch"),
        )
    )
    return report.where(
        F.col("bad_width") | F.col("non_finite") | F.col("duplicate_of").isNotNull() | F.col("label_mismatch")
    )


# ---------------------------------------------------------------------------
# Triplets
# ---------------------------------------------------------------------------


def _placed_rows(embeddings: DataFrame, split: str):
    """Rows of a split in (label, id) order with label size ``c`` and offset ``o``; and N."""
    rows = embeddings.where(F.col("split") == split).select("id", "label")
    stats = rows.agg(F.count(F.lit(1)).alias("n"), F.countDistinct("label").alias("labels")).first()
    if stats["labels"] < 2:
        return None, 0
    placed = with_global_position(rows, ["label", "id"], "pos")
    by_label = placed.groupBy("label").agg(F.count(F.lit(1)).alias("c"), F.min("pos").alias("o"))
    return placed.join(by_label, "label"), stats["n"]


def sample_triplet_epochs(embeddings: DataFrame, split: str = "train", seed: int = 0, epochs=(0,)) -> DataFrame:
    """Triplets of several epochs at once: ``epoch, anchor_id, positive_id, negative_id``.

    Rows are placed in a global order by (label, id): a label of size ``c``
    starts at offset ``o`` and an image has rank ``r`` inside it. With
    ``h1, h2`` hashed from (seed, epoch, id), the positive sits at rank
    ``(r + 1 + h1 mod (c - 1)) mod c`` of the same label (never the anchor),
    and the negative at position ``j = h2 mod (N - c)`` of the other rows,
    shifted by ``c`` past the anchor's label. Both are uniform, and are
    looked up with equi-joins on position. The placement is computed once
    for all epochs.
    """
    schema = "epoch int, anchor_id bigint, positive_id bigint, negative_id bigint"
    placed, total = _placed_rows(embeddings, split)
    if placed is None:
        return embeddings.sparkSession.createDataFrame([], schema)
    anchors = placed.where(F.col("c") >= 2)
    if len(epochs) > 1:
        # Few short rows become many draws: share them out first.
        anchors = anchors.repartition(embeddings.sparkSession.sparkContext.defaultParallelism, "id")
    anchors = anchors.select(
        "id", "pos", "c", "o", F.explode(F.array(*[F.lit(int(e)) for e in epochs])).alias("epoch")
    )
    h1 = md5_uniform_int(F.lit(seed), F.col("epoch"), F.col("id"), F.lit("positive"))
    h2 = md5_uniform_int(F.lit(seed), F.col("epoch"), F.col("id"), F.lit("negative"))
    r = F.col("pos") - F.col("o")
    j = F.pmod(h2, F.lit(total) - F.col("c"))
    picks = anchors.select(
        F.col("epoch").cast("int").alias("epoch"),
        F.col("id").alias("anchor_id"),
        (F.col("o") + F.pmod(r + 1 + F.pmod(h1, F.col("c") - 1), F.col("c"))).alias("_ppos"),
        F.when(j < F.col("o"), j).otherwise(j + F.col("c")).alias("_npos"),
    )
    positions = placed.select("pos", "id")
    return (
        picks.join(positions.withColumnRenamed("pos", "_ppos").withColumnRenamed("id", "positive_id"), "_ppos")
        .join(positions.withColumnRenamed("pos", "_npos").withColumnRenamed("id", "negative_id"), "_npos")
        .select("epoch", "anchor_id", "positive_id", "negative_id")
    )


def sample_triplets(embeddings: DataFrame, split: str = "train", seed: int = 0, epoch: int = 0) -> DataFrame:
    """One (anchor, positive, negative) triplet per image whose label has another image.

    Choices depend only on (seed, epoch, id); see :func:`sample_triplet_epochs`.
    """
    return sample_triplet_epochs(embeddings, split, seed, (epoch,)).drop("epoch")


def _role_lookup(embeddings: DataFrame, role: str, with_vec: bool = True) -> DataFrame:
    cols = [F.col("id").alias(f"{role}_id"), F.col("label").alias(f"{role}_label")]
    if with_vec:
        cols.append(F.col("embedding").alias(f"{role}_vec"))
    return embeddings.select(*cols)


def check_triplets(triplets: DataFrame, embeddings: DataFrame) -> DataFrame:
    """Count triplets with a wrong positive or negative label, or an unknown id."""
    t = triplets
    for role in ROLES:
        t = t.join(_role_lookup(embeddings, role, with_vec=False), f"{role}_id", "left")
    missing = F.col("anchor_label").isNull() | F.col("positive_label").isNull() | F.col("negative_label").isNull()
    return t.agg(
        F.count(F.lit(1)).alias("num_triplets"),
        F.count_if(
            (F.col("positive_label") != F.col("anchor_label")) | (F.col("positive_id") == F.col("anchor_id"))
        ).alias("bad_positive"),
        F.count_if(F.col("negative_label") == F.col("anchor_label")).alias("bad_negative"),
        F.count_if(missing).alias("missing"),
    )


def gather_triplets(triplets: DataFrame, embeddings: DataFrame) -> DataFrame:
    """Attach label and vector of all three members of each triplet."""
    t = triplets
    for role in ROLES:
        t = t.join(_role_lookup(embeddings, role), f"{role}_id")
    return t.select(
        "anchor_id", "positive_id", "negative_id",
        "anchor_label", "positive_label", "negative_label",
        "anchor_vec", "positive_vec", "negative_vec",
    )


def triplet_losses(gathered: DataFrame, margin: float = 1.0) -> DataFrame:
    """Margin loss of each triplet on its vectors."""
    d_pos = l2_distance("anchor_vec", "positive_vec")
    d_neg = l2_distance("anchor_vec", "negative_vec")
    return gathered.select(
        "anchor_id", "positive_id", "negative_id", d_pos.alias("d_pos"), d_neg.alias("d_neg")
    ).withColumn("loss", triplet_loss("d_pos", "d_neg", margin))


def assign_batches(triplets: DataFrame, batch_size: int = 1024) -> DataFrame:
    """Consecutive batches of ``batch_size`` triplets in anchor order."""
    placed = with_global_position(triplets, ["anchor_id"], "position")
    return placed.select(
        "anchor_id", "positive_id", "negative_id", "position",
        F.floor(F.col("position") / F.lit(batch_size)).cast("long").alias("batch"),
    )


def hardest_triplets(batched_losses: DataFrame, n_hardest: int = 700) -> DataFrame:
    """The ``n_hardest`` largest-loss triplets of each batch (ties: smaller anchor id)."""
    order: list[Column] = [F.col("loss").desc(), F.col("anchor_id").asc()]
    return top_k_per_group(batched_losses, ["batch"], order, n_hardest, "hard_rank").select(
        "batch", "anchor_id", "positive_id", "negative_id", "loss", F.col("hard_rank").cast("int")
    )


def stack_triplets(triplets: DataFrame, embeddings: DataFrame) -> DataFrame:
    """One row per triplet member and role, keeping repeated ids."""
    roles = F.inline(
        F.array(*[F.struct(F.lit(r).alias("role"), F.col(f"{r}_id").alias("id")) for r in ROLES])
    )
    unfolded = triplets.select("anchor_id", roles)
    return unfolded.join(embeddings.select("id", "label", "embedding"), "id").select(
        "anchor_id", "role", "id", "label", "embedding"
    )


BATCH_METRIC_SCHEMA = T.StructType(
    [
        T.StructField("batch", T.LongType()),
        T.StructField("acc_1", T.DoubleType()),
        T.StructField("acc_5", T.DoubleType()),
    ]
)


def distance_matrix(vecs: np.ndarray, exact: bool = True) -> np.ndarray:
    """All-pairs distances of one bounded batch of rows.

    ``exact`` sums squared differences (identical rows are exactly 0);
    otherwise the faster Gram identity is used, clamped at 0.
    """
    if exact:
        out = np.empty((len(vecs), len(vecs)))
        for start, block in neighbors.exact_distances(vecs, vecs):
            out[start : start + block.shape[0]] = block
        return out
    sq = (vecs * vecs).sum(axis=1)
    out = (-2.0 * vecs) @ vecs.T
    out += sq[:, None]
    out += sq
    return np.sqrt(np.maximum(out, 0.0, out=out), out=out)


def leave_one_out_accuracy(vecs: np.ndarray, labels: np.ndarray, ns=(1, 5), exact: bool = True) -> dict[int, float]:
    """Share of rows whose label is among the first ``n`` distinct labels of the other rows.

    A label's key for a row is its nearest other row's distance, ties broken
    by that row's position; each row is its own identity, so a repeated
    vector is another row at distance 0.
    """
    m = len(labels)
    if m == 0:
        return {n: float("nan") for n in ns}
    dist = distance_matrix(vecs, exact)
    np.fill_diagonal(dist, np.inf)
    codes = np.unique(labels, return_inverse=True)[1]
    place, least = np.zeros(m, dtype=int), np.empty(m)
    by_label = np.argsort(codes, kind="stable")
    for group in np.split(by_label, np.flatnonzero(np.diff(codes[by_label])) + 1):
        own = dist[np.ix_(group, group)]
        first = own.argmin(axis=1)  # the first of equal distances
        place[group], least[group] = group[first], own[np.arange(len(group)), first]
    reachable = np.isfinite(least)
    row, col = np.divmod(np.flatnonzero(dist <= np.where(reachable, least, -np.inf)[:, None]), m)
    nearer = (dist[row, col] < least[row]) | (col < place[row])
    seen = np.zeros((m, codes.max() + 1), dtype=bool)
    seen[row[nearer], codes[col[nearer]]] = True
    before = seen.sum(axis=1)
    return {n: float(((before < n) & reachable).mean()) for n in ns}


def _batch_accuracy(ns=(1, 5)):
    role_order = {r: i for i, r in enumerate(ROLES)}

    def kernel(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.assign(_role=pdf["role"].map(role_order)).sort_values(["id", "anchor_id", "_role"], kind="stable")
        vecs = np.stack([np.asarray(v, dtype=np.float64) for v in pdf["embedding"]])
        accs = leave_one_out_accuracy(vecs, pdf["label"].to_numpy(), ns)
        return pd.DataFrame({"batch": [int(pdf["batch"].iloc[0])], **{f"acc_{n}": [accs[n]] for n in ns}})

    return kernel


def triplet_batch_metrics(batched: DataFrame, embeddings: DataFrame, margin: float = 1.0) -> DataFrame:
    """Per batch: mean triplet loss and leave-one-out top-1/top-5 accuracy of its stacked rows.

    A batch holds at most ``batch_size`` triplets, so its stacked rows are
    scored together in one grouped pandas task with bounded memory.
    """
    losses = triplet_losses(gather_triplets(batched.select("anchor_id", "positive_id", "negative_id"), embeddings), margin)
    per_batch_loss = losses.join(batched.select("anchor_id", "batch"), "anchor_id").groupBy("batch").agg(
        F.count(F.lit(1)).alias("num_triplets"), F.avg("loss").alias("loss")
    )
    stacked = stack_triplets(batched.select("anchor_id", "positive_id", "negative_id"), embeddings).join(
        batched.select("anchor_id", "batch"), "anchor_id"
    )
    accs = stacked.groupBy("batch").applyInPandas(_batch_accuracy(), BATCH_METRIC_SCHEMA)
    return per_batch_loss.join(accs, "batch").select("batch", "num_triplets", "loss", "acc_1", "acc_5")


def mean_triplet_loss(embeddings: DataFrame, split: str = "val", seed: int = 0, epoch: int = 0, margin: float = 1.0) -> DataFrame:
    """Mean loss of freshly sampled triplets of a split, with no mining."""
    triplets = sample_triplets(embeddings, split, seed, epoch)
    losses = triplet_losses(gather_triplets(triplets, embeddings), margin)
    return losses.agg(F.count(F.lit(1)).alias("num_triplets"), F.avg("loss").alias("mean_loss"))

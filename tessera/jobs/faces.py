"""Face-embedding jobs bound to a folder of Parquet tables.

Inputs: ``face_embeddings`` (stored backbone vectors with label and split)
and ``face_manifest`` (the labelled image list).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tessera.plans import faces as plans
from tessera.sources.tables import read_table


def _emb(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "face_embeddings")


def face_nearest_neighbors(spark: SparkSession, data_dir: str, split: str = "val", k: int = 5) -> DataFrame:
    return plans.nearest_neighbors(_emb(spark, data_dir), split, k)


def approx_face_neighbors(spark: SparkSession, data_dir: str, split: str = "val", k: int = 5) -> DataFrame:
    return plans.approx_nearest_neighbors(_emb(spark, data_dir), split, k)


def face_label_ranking(spark: SparkSession, data_dir: str, split: str = "val", n: int = 5) -> DataFrame:
    return plans.label_ranking(_emb(spark, data_dir), split, n)


def face_retrieval_accuracy(spark: SparkSession, data_dir: str, split: str = "val") -> DataFrame:
    return plans.retrieval_accuracy(_emb(spark, data_dir), split, (1, 5))


def singleton_identities(spark: SparkSession, data_dir: str) -> DataFrame:
    return plans.singleton_identities(_emb(spark, data_dir), "train")


def embedding_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return plans.embedding_quality_report(_emb(spark, data_dir), read_table(spark, data_dir, "face_manifest"))


def sample_triplets(spark: SparkSession, data_dir: str, seed: int = 0, epoch: int = 0) -> DataFrame:
    return plans.sample_triplets(_emb(spark, data_dir), "train", seed, epoch)


def check_triplets(spark: SparkSession, data_dir: str) -> DataFrame:
    emb = _emb(spark, data_dir)
    return plans.check_triplets(plans.sample_triplets(emb, "train", 0, 0), emb)


def gather_triplets(spark: SparkSession, data_dir: str) -> DataFrame:
    emb = _emb(spark, data_dir)
    return plans.gather_triplets(plans.sample_triplets(emb, "train", 0, 0), emb)


def triplet_losses(spark: SparkSession, data_dir: str) -> DataFrame:
    emb = _emb(spark, data_dir)
    return plans.triplet_losses(plans.gather_triplets(plans.sample_triplets(emb, "train", 0, 0), emb))


def assign_triplet_batches(spark: SparkSession, data_dir: str, batch_size: int = 1024) -> DataFrame:
    emb = _emb(spark, data_dir)
    return plans.assign_batches(plans.sample_triplets(emb, "train", 0, 0), batch_size)


def hardest_triplets(spark: SparkSession, data_dir: str, batch_size: int = 1024, n_hardest: int = 700) -> DataFrame:
    emb = _emb(spark, data_dir)
    triplets = plans.sample_triplets(emb, "train", 0, 0)
    batched = plans.assign_batches(triplets, batch_size).select("anchor_id", "batch")
    losses = plans.triplet_losses(plans.gather_triplets(triplets, emb)).join(batched, "anchor_id")
    return plans.hardest_triplets(losses, n_hardest)


def stack_triplets(spark: SparkSession, data_dir: str) -> DataFrame:
    emb = _emb(spark, data_dir)
    return plans.stack_triplets(plans.sample_triplets(emb, "train", 0, 0), emb)


def triplet_batch_metrics(spark: SparkSession, data_dir: str, batch_size: int = 1024) -> DataFrame:
    emb = _emb(spark, data_dir)
    batched = plans.assign_batches(plans.sample_triplets(emb, "train", 0, 0), batch_size)
    return plans.triplet_batch_metrics(batched, emb)


def validation_triplet_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    return plans.mean_triplet_loss(_emb(spark, data_dir), "val", 0, 0)

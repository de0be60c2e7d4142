"""Projection-training jobs over ``face_embeddings``.

Each job trains the projection on the ``train`` split with validation on
``val`` (20 epochs, batches of 1024, the 700 hardest triplets per batch,
Adam at 1e-4 by default) and reports one view of the result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.operators import neighbors
from tessera.plans import faces, training
from tessera.session import scratch_path
from tessera.sources.tables import read_table


def _train(spark: SparkSession, data_dir: str, epochs: int, batch_size: int, n_hardest: int, lr: float):
    emb = read_table(spark, data_dir, "face_embeddings")
    return emb, training.fit_projection(emb, epochs, batch_size, n_hardest, lr)


def fit_face_projection(spark: SparkSession, data_dir: str, epochs: int = 20, batch_size: int = 1024,
                        n_hardest: int = 700, lr: float = 1e-4) -> DataFrame:
    """The kept (best-epoch) projection weights as a parameter table."""
    _, result = _train(spark, data_dir, epochs, batch_size, n_hardest, lr)
    return training.projection_frame(spark, result.best)


def projection_epoch_metrics(spark: SparkSession, data_dir: str, epochs: int = 20, batch_size: int = 1024,
                             n_hardest: int = 700, lr: float = 1e-4) -> DataFrame:
    """Per epoch and split: mean batch loss, top-1 and top-5 accuracy, learning rate."""
    _, result = _train(spark, data_dir, epochs, batch_size, n_hardest, lr)
    return training.history_frame(spark, result)


def best_projection_epoch(spark: SparkSession, data_dir: str, epochs: int = 20, batch_size: int = 1024,
                          n_hardest: int = 700, lr: float = 1e-4) -> DataFrame:
    """The epoch with the lowest validation loss (earliest on ties)."""
    _, result = _train(spark, data_dir, epochs, batch_size, n_hardest, lr)
    schema = T.StructType([T.StructField("epoch", T.IntegerType()), T.StructField("val_loss", T.DoubleType())])
    return spark.createDataFrame([(result.best_epoch, result.best_val_loss)], schema)


def project_embeddings(spark: SparkSession, data_dir: str, epochs: int = 20, batch_size: int = 1024,
                       n_hardest: int = 700, lr: float = 1e-4) -> DataFrame:
    """Every stored embedding mapped through the learned projection."""
    emb, result = _train(spark, data_dir, epochs, batch_size, n_hardest, lr)
    return training.project(emb, result.best)


def save_training(spark: SparkSession, result: training.TrainingResult, folder: str) -> None:
    """Write the kept weights to ``<folder>/weights`` and the log of all epochs to ``<folder>/epochs``."""
    training.save_projection(spark, result.best, f"{folder}/weights")
    training.history_frame(spark, result).write.mode("overwrite").parquet(f"{folder}/epochs")


def _learned(spark: SparkSession, data_dir: str, folder: str | None, *settings) -> tuple[DataFrame, training.Projection]:
    """The stored embeddings and a projection learned from them, by way of its files."""
    emb, result = _train(spark, data_dir, *settings)
    folder = folder or scratch_path(spark, "projection")
    save_training(spark, result, folder)
    return emb, training.load_projection(spark, f"{folder}/weights")


def compare_retrieval_accuracy(spark: SparkSession, data_dir: str, epochs: int = 20, batch_size: int = 1024,
                               n_hardest: int = 700, lr: float = 1e-4, folder: str | None = None) -> DataFrame:
    """Validation top-1 and top-5 accuracy before and after the learned projection.

    The weights and the log of all epochs are kept in ``folder``, a new one by default.
    """
    emb, learned = _learned(spark, data_dir, folder, epochs, batch_size, n_hardest, lr)
    before = faces.retrieval_accuracy(emb, "val", (1, 5))
    after = faces.retrieval_accuracy(training.project(emb, learned), "val", (1, 5))
    return before.select(F.lit("before").alias("stage"), "*").unionByName(
        after.select(F.lit("after").alias("stage"), "*")
    )


def new_people_retrieval(spark: SparkSession, data_dir: str, epochs: int = 20, batch_size: int = 1024,
                         n_hardest: int = 700, lr: float = 1e-4, folder: str | None = None) -> DataFrame:
    """Top-1 and top-5 accuracy for photos of people unknown to training, among everybody's photos."""
    emb, learned = _learned(spark, data_dir, folder, epochs, batch_size, n_hardest, lr)
    columns = ["id", "label", "embedding"]
    unseen = read_table(spark, data_dir, "unseen_face_embeddings").select(*columns)
    everybody = unseen.unionByName(emb.select(*columns))
    before = neighbors.accuracy_between(unseen, everybody, (1, 5))
    after = neighbors.accuracy_between(training.project(unseen, learned), training.project(everybody, learned), (1, 5))
    return before.withColumnRenamed("accuracy", "accuracy_before").join(
        after.select("n", F.col("accuracy").alias("accuracy_after")), "n"
    )

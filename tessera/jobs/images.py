"""Image jobs bound to a folder holding ``face_manifest`` and ``face_pixels``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tessera.plans import images as plans
from tessera.session import scratch_path
from tessera.sources.files import stored
from tessera.sources.tables import read_table


def _images(spark: SparkSession, data_dir: str) -> DataFrame:
    return plans.load_labeled_images(read_table(spark, data_dir, "face_manifest"), read_table(spark, data_dir, "face_pixels"))


def load_labeled_images(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """Decoded images with their labels.

    They are kept in ``<folder>/images``, and the missing and corrupt ones are listed in
    ``<folder>/failures``; the folder is a new one by default.
    """
    folder = folder or scratch_path(spark, "labeled-images")
    image_decode_failures(spark, data_dir).write.parquet(f"{folder}/failures")
    return stored(_images(spark, data_dir), f"{folder}/images")


def image_decode_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    return plans.decode_failures(read_table(spark, data_dir, "face_manifest"), read_table(spark, data_dir, "face_pixels"))


def embed_face_images(spark: SparkSession, data_dir: str, width: int = 128, make_model=None) -> DataFrame:
    """Embeddings of every decoded labelled image from a frozen network, by default one of random projections.

    ``make_model`` is as in :func:`tessera.plans.images.embed_images`.
    """
    return plans.embed_images(_images(spark, data_dir), make_model, width)

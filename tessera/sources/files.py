"""File sources and sinks: image folders, embedding tables and prediction files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read_image_files(spark: SparkSession, path: str, recursive: bool = True) -> DataFrame:
    """Decode an image folder with Spark's image source: ``origin, image`` rows.

    Unreadable files are kept (height -1, empty data) so that a decode
    report can list them; pixel bytes are height x width x channels in BGR
    order, the layout the image jobs expect.
    """
    df = (
        spark.read.format("image")
        .option("dropInvalid", False)
        .option("recursiveFileLookup", recursive)
        .load(path)
    )
    return df.select(F.col("image.origin").alias("origin"), "image")


def stored(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as Parquet to a new folder and return the written rows."""
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def save_embeddings(df: DataFrame, path: str) -> None:
    """Store ``(id, image, label, split, embedding)`` rows for reuse, replacing earlier output."""
    df.write.mode("overwrite").parquet(path)


def load_embeddings(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path)


def write_predictions(df: DataFrame, path: str, fmt: str = "parquet") -> None:
    """Write ``(id, views)`` predictions as Parquet or CSV with a header."""
    out = df.select("id", "views").write.mode("overwrite")
    if fmt == "csv":
        out.option("header", True).csv(path)
    else:
        out.parquet(path)

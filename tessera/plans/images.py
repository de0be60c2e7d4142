"""Labelled images: pair a manifest with decoded files and turn pixels into model input.

Files arrive as an image source delivers them: ``origin`` (path) and an
``image`` struct with ``height, width, nChannels, mode, data``, where
``data`` is row-major height x width x channels bytes (blue, green, red).
Unreadable files carry height -1 and no data.

A manifest image matches the file whose path ends with ``/`` and exactly
that file name. Decoding reorders the bytes into channel-first floats in
[0, 1], repeating a grey channel into three and dropping a fourth.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.operators.relational import distinct_rows

CHANNELS = 3


def file_name(origin: str | Column = "origin") -> Column:
    """The part of a path after its last ``/`` (NULL when there is no ``/``)."""
    c = F.col(origin) if isinstance(origin, str) else origin
    return F.when(c.contains("/"), F.substring_index(c, "/", -1))


def decodes(image: str = "image") -> Column:
    """True when the struct describes a readable image whose data has the right length."""
    # Wide numbers, so that a header with huge sides is just another wrong length.
    h, w, n = (F.col(f"{image}.{side}").cast("decimal(12,0)") for side in ("height", "width", "nChannels"))
    fits = (h > 0) & (w > 0) & (n > 0) & (F.length(F.col(f"{image}.data")) == h * w * n)
    return F.coalesce(fits, F.lit(False))


@F.pandas_udf(T.ArrayType(T.FloatType()))
def channel_first_pixels(height: pd.Series, width: pd.Series, channels: pd.Series, data: pd.Series) -> pd.Series:
    """Bytes in height x width x channels order to 3 x height x width floats / 255."""
    out = []
    for h, w, n, raw in zip(height, width, channels, data):
        px = np.frombuffer(raw, dtype=np.uint8).reshape(int(h), int(w), int(n))
        picks = [min(c, int(n) - 1) if int(n) < CHANNELS else c for c in range(CHANNELS)]
        out.append((px[:, :, picks].transpose(2, 0, 1).astype(np.float32) / np.float32(255.0)).ravel())
    return pd.Series(out)


def _matched(manifest: DataFrame, pixels: DataFrame) -> DataFrame:
    files = pixels.select(file_name("origin").alias("image"), F.col("image").alias("_img"))
    return distinct_rows(manifest).join(files, "image", "left")


def load_labeled_images(manifest: DataFrame, pixels: DataFrame) -> DataFrame:
    """One row per listed image whose file exists and decodes, with channel-first pixels."""
    ok = _matched(manifest, pixels).where(F.col("_img").isNotNull() & decodes("_img"))
    return ok.select(
        "image",
        "label",
        "split",
        F.col("_img.height").alias("height"),
        F.col("_img.width").alias("width"),
        F.lit(CHANNELS).alias("channels"),
        channel_first_pixels("_img.height", "_img.width", "_img.nChannels", "_img.data").alias("pixels"),
    )


def decode_failures(manifest: DataFrame, pixels: DataFrame) -> DataFrame:
    """Listed images that are missing or do not decode, and files no manifest row lists."""
    listed = _matched(manifest, pixels)
    bad = listed.where(F.col("_img").isNull() | ~decodes("_img")).select(
        "image", "label", "split", F.when(F.col("_img").isNull(), "missing").otherwise("corrupt").alias("reason")
    )
    names = distinct_rows(manifest).select("image")
    files = pixels.select(file_name("origin").alias("_name"), F.substring_index("origin", "/", -1).alias("image"))
    unlisted = files.join(names, files["_name"] == names["image"], "left_anti").select(
        "image", F.lit(None).cast("long").alias("label"), F.lit(None).cast("string").alias("split"),
        F.lit("unlisted").alias("reason"),
    )
    return bad.unionByName(unlisted)


def random_projection_network(width: int = 128, seed: int = 0):
    """A frozen stand-in image network: fixed random projection, ReLU, unit length.

    Used when no trained model is supplied; any model taking a batch of
    flattened channel-first images and returning vectors can replace it.
    """

    def make_model():
        weights: list[np.ndarray] = []

        def predict(batch: np.ndarray) -> np.ndarray:
            if not weights:
                # Drawn from the seed alone, so every task builds the same network.
                size = batch.shape[1]
                weights.append(np.random.default_rng(seed).normal(scale=size**-0.5, size=(size, width)).astype(np.float32))
            z = np.maximum(batch.astype(np.float32) @ weights[0], 0.0)
            norm = np.linalg.norm(z, axis=1, keepdims=True)
            return (z / np.where(norm == 0, 1.0, norm)).astype(np.float32)

        return predict

    return make_model


def resampled(pixels: np.ndarray, height: int, width: int, side: int) -> np.ndarray:
    """An image's flattened channels on a grid of ``side`` x ``side``, so that images of any size compare."""
    rows, columns = (((np.arange(side) + 0.5) * n / side).astype(int) for n in (height, width))
    return pixels.reshape(CHANNELS, height, width)[:, rows[:, None], columns].ravel()


def embed_images(images: DataFrame, make_model=None, width: int = 128, side: int = 16) -> DataFrame:
    """Run a frozen network over every decoded image; one embedding per image with its label.

    ``make_model`` returns a function from a (batch, features) array to a
    (batch, width) array. It is built once per task and fed Arrow batches of
    images brought to ``side`` x ``side`` pixels.
    """
    make_model = make_model or random_projection_network(width)
    schema = T.StructType(
        [
            T.StructField("image", T.StringType()),
            T.StructField("label", T.LongType()),
            T.StructField("split", T.StringType()),
            T.StructField("embedding", T.ArrayType(T.FloatType())),
        ]
    )

    def run(batches):
        predict = make_model()
        for pdf in batches:
            if pdf.empty:
                continue
            shapes = zip(pdf["pixels"], pdf["height"], pdf["width"])
            batch = np.stack([resampled(np.asarray(p, np.float32), h, w, side) for p, h, w in shapes])
            vectors = list(predict(batch))
            yield pd.DataFrame({"image": pdf["image"], "label": pdf["label"], "split": pdf["split"], "embedding": vectors})

    return images.select("image", "label", "split", "height", "width", "pixels").mapInPandas(run, schema)

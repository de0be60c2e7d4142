"""Image decoding and decode-failure report."""

import os

import numpy as np
import pytest

from tessera.jobs import images as jobs
from tessera.plans import images as plans
from tessera.plans.sql import reference_sql
from tessera.sources.tables import SCHEMAS
from tests.oracle import assert_same


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_decode_failures_match_reference_sql(spark, data_root, folder):
    data_dir = os.path.join(data_root, folder)
    assert_same(jobs.image_decode_failures(spark, data_dir), data_dir, reference_sql("image_decode_failures"))


def _img(h, w, n, data):
    return {"origin": "x", "height": h, "width": w, "nChannels": n, "mode": 16, "data": bytes(data)}


def test_pixels_are_channel_first_and_normalised(spark):
    # One red pixel in blue-green-red order, a 2x3 colour image, a grey image, a 4-channel image
    # and a file whose data is too short (made up for the test).
    red = _img(1, 1, 3, [0, 0, 255])
    rect = _img(2, 3, 3, list(range(18)))
    grey = _img(1, 2, 1, [10, 20])
    four = _img(1, 1, 4, [1, 2, 3, 4])
    short = _img(2, 2, 3, [1, 2, 3])
    pixels = spark.createDataFrame(
        [("/d/red.jpg", red), ("/d/rect.jpg", rect), ("/d/grey.jpg", grey), ("/d/four.jpg", four),
         ("/d/short.jpg", short), ("/d/extra.jpg", red)],
        SCHEMAS["face_pixels"],
    )
    manifest = spark.createDataFrame(
        [("red.jpg", 1, "train"), ("rect.jpg", 2, "train"), ("grey.jpg", 3, "val"), ("four.jpg", 4, "val"),
         ("short.jpg", 5, "val"), ("gone.jpg", 6, "train"), ("red.jpg", 1, "train")],
        SCHEMAS["face_manifest"],
    )
    got = {r.image: r for r in plans.load_labeled_images(manifest, pixels).collect()}
    assert set(got) == {"red.jpg", "rect.jpg", "grey.jpg", "four.jpg"}
    assert list(got["red.jpg"].pixels) == [0.0, 0.0, 1.0]
    want = np.arange(18, dtype=np.float32).reshape(2, 3, 3).transpose(2, 0, 1).ravel() / np.float32(255)
    np.testing.assert_allclose(got["rect.jpg"].pixels, want, rtol=1e-6)
    assert (got["rect.jpg"].height, got["rect.jpg"].width, got["rect.jpg"].channels) == (2, 3, 3)
    np.testing.assert_allclose(got["grey.jpg"].pixels, np.array([10, 20] * 3) / 255, rtol=1e-6)
    np.testing.assert_allclose(got["four.jpg"].pixels, np.array([1, 2, 3]) / 255, rtol=1e-6)
    failures = {r.image: r.reason for r in plans.decode_failures(manifest, pixels).collect()}
    assert failures == {"short.jpg": "corrupt", "gone.jpg": "missing", "extra.jpg": "unlisted"}


def test_embeddings_one_per_decoded_image(spark, data_root):
    data_dir = os.path.join(data_root, "sf0.01")
    decoded = jobs.load_labeled_images(spark, data_dir)
    emb = jobs.embed_face_images(spark, data_dir, width=16)
    rows = emb.collect()
    assert len(rows) == decoded.count() == len({r.image for r in rows})
    assert all(len(r.embedding) == 16 for r in rows)
    again = {r.image: list(r.embedding) for r in jobs.embed_face_images(spark, data_dir, width=16).repartition(3).collect()}
    assert all(again[r.image] == list(r.embedding) for r in rows)


def test_huge_header_and_missing_data_are_corrupt(spark):
    rows = [("a/1.jpg", (50_000, 50_000, b"xyz")), ("a/2.jpg", (1, 1, None)), ("a/3.jpg", (1, 1, b"xyz"))]
    images = [(o, (o, h, w, 3, 16, data)) for o, (h, w, data) in rows]
    pixels = spark.createDataFrame(images, SCHEMAS["face_pixels"])
    assert [r[0] for r in pixels.select(plans.decodes("image")).collect()] == [False, False, True]


def test_images_are_kept_with_their_failures(spark, sf_small, scratch):
    folder = f"{scratch}/images"
    images = jobs.load_labeled_images(spark, sf_small, folder)
    failures = jobs.image_decode_failures(spark, sf_small)
    assert images.exceptAll(spark.read.parquet(f"{folder}/images")).count() == 0 < images.count()
    assert failures.exceptAll(spark.read.parquet(f"{folder}/failures")).count() == 0


def test_size_of_an_image_does_not_change_its_embedding(spark, sf_small):
    small = np.arange(3 * 4 * 5, dtype=np.float32).reshape(3, 4, 5) / 60
    large = small.repeat(8, axis=1).repeat(8, axis=2)
    rows = [(str(x.shape), 1, "val", *x.shape[1:], x.ravel().tolist()) for x in (small, large)]
    df = spark.createDataFrame(rows, "image string, label long, split string, height int, width int, pixels array<float>")
    a, b = (r["embedding"] for r in plans.embed_images(df).collect())
    assert a == b and len(a) == 128

    sums = lambda: lambda batch: batch.sum(axis=1, keepdims=True)
    own = jobs.embed_face_images(spark, sf_small, make_model=sums).first()
    assert len(own["embedding"]) == 1

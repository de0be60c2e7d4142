"""Sources and sinks: image folders, delimited dumps and round trips."""

import os
import struct
import tempfile

from pyspark.sql import functions as F

from tessera.plans import images
from tessera.sources import files, tables


def _bmp(path, width, height, pixels):
    """Write an uncompressed 24-bit BMP; ``pixels[row][col]`` is (b, g, r), top row first."""
    pad = (4 - (width * 3) % 4) % 4
    body = b""
    for row in reversed(pixels):
        body += b"".join(bytes(px) for px in row) + b"\0" * pad
    header = struct.pack("<2sIHHI", b"BM", 54 + len(body), 0, 0, 54)
    info = struct.pack("<IiiHHIIiiII", 40, width, height, 1, 24, 0, len(body), 2835, 2835, 0, 0)
    with open(path, "wb") as f:
        f.write(header + info + body)


def test_image_folder_decodes_like_the_pixel_table(spark):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    _bmp(os.path.join(folder, "red.bmp"), 1, 1, [[(0, 0, 255)]])
    _bmp(os.path.join(folder, "wide.bmp"), 3, 2, [[(1, 2, 3), (4, 5, 6), (7, 8, 9)], [(10, 11, 12), (13, 14, 15), (16, 17, 18)]])
    with open(os.path.join(folder, "broken.bmp"), "wb") as f:
        f.write(b"not an image")  # deliberately corrupt, made up for the test
    pixels = files.read_image_files(spark, folder)
    manifest = spark.createDataFrame(
        [("red.bmp", 1, "train"), ("wide.bmp", 2, "val"), ("broken.bmp", 3, "val")], tables.SCHEMAS["face_manifest"]
    )
    got = {r.image: r for r in images.load_labeled_images(manifest, pixels).collect()}
    assert list(got["red.bmp"].pixels) == [0.0, 0.0, 1.0]
    assert (got["wide.bmp"].height, got["wide.bmp"].width) == (2, 3)
    assert [round(x * 255) for x in got["wide.bmp"].pixels[:6]] == [1, 4, 7, 10, 13, 16]
    failures = {r.image: r.reason for r in images.decode_failures(manifest, pixels).collect()}
    assert failures == {"broken.bmp": "corrupt"}


def test_delimited_dump_and_round_trips(spark):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    dump = os.path.join(folder, "ratings.tsv")
    with open(dump, "w") as f:
        f.write("tconst\taverageRating\tnumVotes\ntt1\t7.5\t10\ntt2\t\\N\t12k\n")
    df = tables.read_delimited(spark, dump, tables.SCHEMAS["title_ratings_raw"])
    assert [tuple(r) for r in df.orderBy("tconst").collect()] == [("tt1", "7.5", "10"), ("tt2", None, "12k")]
    emb = spark.createDataFrame([(1, "a", 2, "val", [0.5, 1.0])], tables.SCHEMAS["face_embeddings"])
    files.save_embeddings(emb, os.path.join(folder, "emb"))
    assert [tuple(r) for r in files.load_embeddings(spark, os.path.join(folder, "emb")).collect()] == [tuple(r) for r in emb.collect()]
    preds = spark.createDataFrame([(1, 4.5)], "id bigint, views double")
    files.write_predictions(preds, os.path.join(folder, "pred"), "csv")
    back = spark.read.option("header", True).csv(os.path.join(folder, "pred")).select(F.col("id").cast("long"), F.col("views").cast("double"))
    assert [tuple(r) for r in back.collect()] == [(1, 4.5)]

"""Declared schemas of the raw input tables and readers for them.

Reading with a declared schema (instead of trusting the file footer) keeps a
job's types stable when an upstream writer changes, and lets Spark prune
columns and push filters straight into the Parquet scan.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


def _strings(*names: str) -> T.StructType:
    return T.StructType([T.StructField(n, T.StringType(), True) for n in names])


IMAGE_STRUCT = T.StructType(
    [
        T.StructField("origin", T.StringType(), True),
        T.StructField("height", T.IntegerType(), True),
        T.StructField("width", T.IntegerType(), True),
        T.StructField("nChannels", T.IntegerType(), True),
        T.StructField("mode", T.IntegerType(), True),
        T.StructField("data", T.BinaryType(), True),
    ]
)

_POST_FIELDS = [
    T.StructField("id", T.LongType(), True),
    T.StructField("channel_id", T.LongType(), True),
    T.StructField("date", T.TimestampNTZType(), True),
    T.StructField("text", T.StringType(), True),
]

SCHEMAS: dict[str, T.StructType] = {
    # Film catalogue dumps: every column arrives as text.
    "title_basics_raw": _strings(
        "tconst", "titleType", "primaryTitle", "originalTitle", "isAdult",
        "startYear", "endYear", "runtimeMinutes", "genres",
    ),
    "title_ratings_raw": _strings("tconst", "averageRating", "numVotes"),
    "title_crew_raw": _strings("tconst", "directors", "writers"),
    "name_basics_raw": _strings(
        "nconst", "primaryName", "birthYear", "deathYear",
        "primaryProfession", "knownForTitles",
    ),
    "title_akas_raw": _strings(
        "titleId", "ordering", "title", "region", "language", "types",
        "attributes", "isOriginalTitle",
    ),
    "title_principals_raw": _strings(
        "tconst", "ordering", "nconst", "category", "job", "characters"
    ),
    # Channel posts.
    "channels": T.StructType(
        [
            T.StructField("channel_id", T.LongType(), True),
            T.StructField("title", T.StringType(), True),
            T.StructField("description", T.StringType(), True),
            T.StructField("category", T.StringType(), True),
            T.StructField("is_private", T.IntegerType(), True),
            T.StructField("post_count", T.LongType(), True),
            T.StructField("user_count", T.LongType(), True),
        ]
    ),
    "posts_train": T.StructType(_POST_FIELDS + [T.StructField("views", T.LongType(), True)]),
    "posts_test": T.StructType(list(_POST_FIELDS)),
    # Prose like that of the posts, whose language is known.
    "language_samples": T.StructType(
        [
            T.StructField("sample_id", T.LongType(), True),
            T.StructField("lang", T.StringType(), True),
            T.StructField("split", T.StringType(), True),
            T.StructField("text", T.StringType(), True),
        ]
    ),
    "documents": T.StructType(
        [
            T.StructField("doc_id", T.LongType(), True),
            T.StructField("text", T.StringType(), True),
            T.StructField("lang", T.StringType(), True),
            T.StructField("source", T.StringType(), True),
            T.StructField("n_chars", T.LongType(), True),
        ]
    ),
    # Face images and their stored embeddings.
    "face_manifest": T.StructType(
        [
            T.StructField("image", T.StringType(), True),
            T.StructField("label", T.LongType(), True),
            T.StructField("split", T.StringType(), True),
        ]
    ),
    "face_pixels": T.StructType(
        [
            T.StructField("origin", T.StringType(), True),
            T.StructField("image", IMAGE_STRUCT, True),
        ]
    ),
    "face_embeddings": T.StructType(
        [
            T.StructField("id", T.LongType(), True),
            T.StructField("image", T.StringType(), True),
            T.StructField("label", T.LongType(), True),
            T.StructField("split", T.StringType(), True),
            T.StructField("embedding", T.ArrayType(T.FloatType(), True), True),
        ]
    ),
    # People of whom no other face table has an image.
    "unseen_face_embeddings": T.StructType(
        [
            T.StructField("id", T.LongType(), True),
            T.StructField("image", T.StringType(), True),
            T.StructField("label", T.LongType(), True),
            T.StructField("embedding", T.ArrayType(T.FloatType(), True), True),
        ]
    ),
}


def table_path(data_dir: str, name: str) -> str:
    """Location of table ``name`` inside a folder of Parquet tables."""
    return os.path.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one input table with its declared schema."""
    schema = SCHEMAS.get(name)
    reader = spark.read if schema is None else spark.read.schema(schema)
    return reader.parquet(table_path(data_dir, name))


def read_delimited(
    spark: SparkSession,
    path: str,
    schema: T.StructType,
    sep: str = "\t",
    header: bool = True,
    null_value: str | None = "\\N",
    quote: str | None = None,
) -> DataFrame:
    """Read delimited text dumps (such as tab-separated catalogue exports).

    The schema is always declared: inference would need an extra pass over
    the data and can guess different types for different files.
    """
    reader = spark.read.schema(schema).option("header", header).option("sep", sep)
    if null_value is not None:
        reader = reader.option("nullValue", null_value)
    if quote is not None:
        reader = reader.option("quote", quote)
    return reader.csv(path)


def read_orc(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame:
    """Read an ORC file or folder, optionally with a declared schema."""
    reader = spark.read if schema is None else spark.read.schema(schema)
    return reader.orc(path)

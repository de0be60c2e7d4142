"""Source files as partners deliver them, written and read without losing anything.

Text files hold one row per line, with values between separators. Four
characters are written as a backslash and a letter, and NULL as ``\\N``, so
every value comes back as it was: tabs, line breaks and backslashes stay, and
NULL differs from an empty value. Plain dumps that never needed an escape read
the same way.
"""

from __future__ import annotations

import re
from urllib.parse import quote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.sources.tables import SCHEMAS, read_orc, table_path

TEXT_TABLES = (
    "title_basics_raw", "title_ratings_raw", "title_crew_raw",
    "name_basics_raw", "title_akas_raw", "title_principals_raw",
)
ORC_TABLES = ("channels", "posts_train", "posts_test")
IMAGE_LIST = "face_manifest"
NULL = "\\N"


def _escapes(sep: str) -> dict[str, str]:
    # The backslash comes first when writing and last when reading.
    return {"\\": "\\s", sep: "\\t", "\n": "\\n", "\r": "\\r"}


def _written(value: Column, sep: str) -> Column:
    value = value.cast("string")
    for plain, escaped in _escapes(sep).items():
        value = F.replace(value, F.lit(plain), F.lit(escaped))
    return F.coalesce(value, F.lit(NULL))


def _read(value: Column, sep: str) -> Column:
    out = value
    for plain, escaped in reversed(_escapes(sep).items()):
        out = F.replace(out, F.lit(escaped), F.lit(plain))
    return F.when(value != NULL, out)


def write_text_table(df: DataFrame, path: str, sep: str = "\t") -> None:
    """Write all columns as lines of text, in their order."""
    df.select(F.concat_ws(sep, *(_written(F.col(c), sep) for c in df.columns)).alias("value")).write.text(path)


def read_text_table(spark: SparkSession, path: str, schema: T.StructType, sep: str = "\t") -> DataFrame:
    """Read lines of text into the columns of ``schema``; values missing at the end of a line are NULL."""
    values = F.split("value", re.escape(sep), -1)
    typed = (_read(F.get(values, F.lit(i)), sep).cast(f.dataType).alias(f.name) for i, f in enumerate(schema))
    return spark.read.text(path).select(*typed)


def write_image_lists(manifest: DataFrame, folder: str) -> None:
    """One comma-separated list of images and labels per split, named for the split."""
    for row in manifest.select("split").distinct().collect():  # a few values
        part = manifest.where(F.col("split") == row["split"]).select("image", "label")
        write_text_table(part, f"{folder}/{quote(row['split'], safe='')}.csv", ",")


def read_image_lists(spark: SparkSession, folder: str) -> DataFrame:
    """All lists of a folder as one table. A row's split is the name of its list."""
    schema = SCHEMAS[IMAGE_LIST]
    lines = spark.read.option("recursiveFileLookup", True).text(folder)
    values = F.split("value", ",", -1)
    name = F.regexp_extract("_metadata.file_path", r"([^/]+)\.csv(?:/[^/]*)?$", 1)
    # A path is shown with its special characters encoded, of which the name has some of its own.
    split = F.url_decode(F.url_decode(name))
    columns = [_read(F.get(values, F.lit(i)), ",").cast(schema[c].dataType).alias(c) for i, c in enumerate(("image", "label"))]
    return lines.select(*columns, split.alias("split"))


def export_source_files(tables: dict[str, DataFrame], folder: str) -> None:
    """Write tables as the files that partners deliver: text dumps, ORC archives and image lists."""
    for name, df in tables.items():
        if name in TEXT_TABLES:
            write_text_table(df, f"{folder}/{name}.tsv")
        elif name == IMAGE_LIST:
            write_image_lists(df, f"{folder}/{name}")
        else:
            df.write.orc(f"{folder}/{name}.orc")


def read_source_files(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    """The delivered files of a folder as typed tables."""
    tables = {name: read_text_table(spark, f"{folder}/{name}.tsv", SCHEMAS[name]) for name in TEXT_TABLES}
    tables |= {name: read_orc(spark, f"{folder}/{name}.orc", SCHEMAS[name]) for name in ORC_TABLES}
    return tables | {IMAGE_LIST: read_image_lists(spark, f"{folder}/{IMAGE_LIST}")}


def completeness(df: DataFrame, name: str) -> DataFrame:
    """One row per column: rows, NULLs, empty strings and characters, from one pass."""
    def measures(field: T.StructField) -> Column:
        value, is_text = F.col(f"`{field.name}`"), isinstance(field.dataType, T.StringType)
        return F.struct(
            F.lit(name).alias("table_name"),
            F.lit(field.name).alias("column_name"),
            F.count(F.lit(1)).alias("num_rows"),
            F.count_if(value.isNull()).alias("num_null"),
            (F.count_if(value == "") if is_text else F.lit(0)).cast("long").alias("num_empty"),
            (F.coalesce(F.sum(F.length(value)), F.lit(0)) if is_text else F.lit(None)).cast("long").alias("num_chars"),
        )

    return df.agg(F.array(*map(measures, df.schema)).alias("columns")).select(F.inline("columns"))


def import_source_files(spark: SparkSession, source_dir: str, data_dir: str) -> DataFrame:
    """Load delivered files into a new folder of Parquet tables, which every job takes as its ``data_dir``.

    Returns how complete each column is, as counted in the loaded tables.
    """
    report = None
    for name, df in read_source_files(spark, source_dir).items():
        df.write.parquet(table_path(data_dir, name))
        own = completeness(spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name)), name)
        report = report.unionByName(own) if report else own
    return report

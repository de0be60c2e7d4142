"""From raw documents to packed training sequences.

Each stage takes the documents that the one before it wrote, so a run can be
looked at, and taken up again, between any two stages.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.jaccard_join import unique_documents
from tessera.llm.mixing import mixed_documents
from tessera.llm.packing import pack_examples
from tessera.llm.quality import good_documents
from tessera.llm.secrets import redacted
from tessera.session import scratch_path
from tessera.sources.tables import read_table


def keep_good(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that the weighted quality rules reject."""
    return good_documents(docs)


def keep_unique(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    return unique_documents(docs)


def redact_secrets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Put the kind of each secret in its place; all documents stay."""
    text = redacted(F.col("text"))
    return docs.withColumn("text", text).withColumn("n_chars", F.length("text").cast("long"))


def mix_by_source(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Repeat or drop documents until each source has its target share of words."""
    return mixed_documents(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Tokenize the documents and pack their ids into sequences of 4,096."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    # Workers stay between stages and keep what they remember, so it is less here than usual.
    return pack_examples(docs, path, end_id=2, keep_ids=True, cached_pieces=100_000)


STAGES = [
    ("quality rules", keep_good),
    ("near duplicates", keep_unique),
    ("secrets", redact_secrets),
    ("source mix", mix_by_source),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder; the packed pieces are returned."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        path = scratch_path(spark, name.replace(" ", "-"))
        stage(spark, docs, data_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs

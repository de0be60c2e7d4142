"""The operators of this package applied to a folder of tables, with their usual settings."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.jaccard_join import jaccard_components
from tessera.llm.mixing import mix_sources
from tessera.llm.near_vectors import near_vectors
from tessera.llm.packing import pack_examples
from tessera.llm.quality import fit_votes, judge, measure
from tessera.llm.repeated_passages import remove_repeated_passages
from tessera.llm.secrets import scan_secrets
from tessera.llm.sharding import assign_shards
from tessera.llm.source_audit import audit_sources
from tessera.llm.token_files import read_token_files, write_token_files
from tessera.llm.toxicity import fit_chain, labelled_sample
from tessera.llm.vantage_search import nearest_vectors
from tessera.session import durable, scratch_path
from tessera.sources.tables import read_table

END_ID = 2
SHARDS = 24


def _tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def pack_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents in sequences of 4,096 tokens: one row per piece of a document."""
    return pack_examples(read_table(spark, data_dir, "documents"), _tokenizer("word_bpe_49k.json"), END_ID)


def write_token_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents' token ids to range-coded files and read them back, one row per document."""
    path = scratch_path(spark, "token-ids")
    write_token_files(read_table(spark, data_dir, "documents"), path, _tokenizer("byte_bpe_50k.json"), END_ID)
    return read_token_files(spark, path)


def join_similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Components of documents that share nine tenths of their three-word shingles."""
    return jaccard_components(read_table(spark, data_dir, "documents"), words=3, percent=90)


def score_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's probability of being poor and of being toxic, and whether the latter is likely."""
    docs = read_table(spark, data_dir, "documents")
    labels = read_table(spark, data_dir, "labels").select("doc_id", (1 - F.col("quality")).alias("poor"), "toxic")
    chain = fit_chain(labelled_sample(docs, labels, "doc_id"), ["poor", "toxic"])
    return chain.score(docs).withColumn("is_toxic", F.col("toxic") >= 0.5)


def mix_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document a mix with weights 1, 2, 3 by source takes."""
    mixed = mix_sources(read_table(spark, data_dir, "documents"))
    return mixed.select("doc_id", "size", "source_size", "target", "taken", "source", "copies")


def link_near_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate vectors within each label."""
    return near_vectors(read_table(spark, data_dir, "embeddings"))


def find_secrets_in_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Open and encoded secrets of every document."""
    return scan_secrets(read_table(spark, data_dir, "documents"))


def judge_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality measures of every document and the verdict of the weighted rules."""
    # Written once: the votes of all documents are read before the first verdict.
    measured = durable(measure(read_table(spark, data_dir, "documents").select("doc_id", "text")).drop("text"))
    judged = judge(measured, fit_votes(measured))
    first = ["doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept"]
    return judged.select(*first, *(c for c in judged.columns if c not in first))


def shard_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's shard and place there, with equal numbers of rows per shard."""
    text = F.coalesce("text", F.lit(""))
    docs = read_table(spark, data_dir, "documents").select(
        "doc_id", (F.octet_length(text) + 8).cast("long").alias("size"), F.crc32(text.cast("binary")).alias("text_crc32")
    )
    placed = assign_shards(docs, "doc_id", SHARDS, also=("size", "text_crc32"))
    return placed.select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )


def remove_passages_found_elsewhere(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document without the passages of 200 bytes that occur more than once."""
    return remove_repeated_passages(read_table(spark, data_dir, "documents"))


def search_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every twentieth vector, the 20 others with the largest inner product."""
    return nearest_vectors(read_table(spark, data_dir, "embeddings"), F.col("vec_id") % 20 == 0)


def audit_document_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """How the sources of each language differ in their words, and by which words each stands out."""
    return audit_sources(read_table(spark, data_dir, "documents"))

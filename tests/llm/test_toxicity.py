"""The classifier chain on held-out rows, and its edge cases."""

import os

from pyspark.sql import functions as F

from tessera.llm.toxicity import fit_chain, labelled_sample


def test_held_out_accuracy(spark, data_root):
    folder = os.path.join(data_root, "sf0.1")
    docs = spark.read.parquet(os.path.join(folder, "documents.parquet"))
    labels = spark.read.parquet(os.path.join(folder, "labels.parquet"))
    labelled = docs.join(labels, "doc_id").withColumn("poor", 1 - F.col("quality")).withColumn("is_toxic", F.col("toxic"))
    held = F.pmod(F.xxhash64("text"), F.lit(4)) == 0
    chain = fit_chain(labelled.where(~held), ["poor", "toxic"])
    scored = chain.score(labelled.where(held), keep=("doc_id", "is_toxic"))
    n = {(r.is_toxic, r.said): r["count"] for r in scored.groupBy("is_toxic", (F.col("toxic") >= 0.5).alias("said")).count().collect()}
    caught, missed, wrong = n.get((1, True), 0), n.get((1, False), 0), n.get((0, True), 0)
    assert caught / (caught + missed) > 0.8 and caught / (caught + wrong) > 0.9


def test_odd_labels(spark):
    rows = [(1, None, None, 1), (2, "", 1, 1), (3, "bad words here", 1, 1), (4, "good words here", 0, 1), (4, "good words here", 0, 1)]
    table = spark.createDataFrame(rows, "doc_id long, text string, first int, second int")
    chain = fit_chain(table, ["first", "second"])
    out = chain.score(table).collect()
    assert len(out) == 5 and all(r.second > 0.8 and 0 <= r.first <= 1 for r in out)
    assert fit_chain(table.limit(0), ["first"]).score(table).where("first = 0.5").count() == 5
    assert chain.score(table.limit(0)).count() == 0


def test_copies_leave_room_for_other_texts(spark):
    rows = [(f"{'nasty' if i % 2 else 'kind'} number {i}", i % 2) for i in range(60)]
    table = spark.createDataFrame(rows, "text string, toxic int")
    first = table.orderBy(F.xxhash64("text")).first()
    chain = fit_chain(table.union(spark.createDataFrame([first] * 100, table.schema)), ["toxic"], most_rows=60)
    wrong = chain.score(table.withColumnRenamed("toxic", "label"), keep=("label",)).where("(toxic >= 0.5) != (label = 1)")
    assert wrong.count() == 0


def test_sample_has_the_lowest_distinct_rows(spark, data_root):
    folder = os.path.join(data_root, "sf0.1")
    docs = spark.read.parquet(os.path.join(folder, "documents.parquet"))
    labels = spark.read.parquet(os.path.join(folder, "labels.parquet")).select("doc_id", "quality", "toxic")
    row = (F.xxhash64("text").alias("h"), "quality", "toxic")
    expected = docs.join(labels, "doc_id").select(*row).distinct().orderBy("h", "quality", "toxic").limit(500).collect()
    got = labelled_sample(docs, labels, "doc_id", most_rows=500).select(*row).collect()
    key = lambda r: (r.h, str(r.quality), str(r.toxic))
    assert sorted(got, key=key) == sorted(expected, key=key)

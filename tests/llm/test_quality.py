"""Quality rules: exact measures, and verdicts close to held labels that the model never sees."""

import os
import re
from collections import Counter


from tessera.llm.quality import REJECT, RULES, fit_votes, good_documents, judge, measure

WORD = r"[^\x20\x09-\x0D]+"


def brute(text):
    text = text or ""
    words = re.findall(WORD, text)
    windows = list(zip(words, words[1:], words[2:]))
    counts = Counter(windows)
    covered = {i + k for i, w in enumerate(windows) if counts[w] > 1 for k in range(3)}
    lines = [x for x in text.split("\n") if re.search(WORD, x)]
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(covered))


def test_measures(spark, sf_small):
    odd = [None, "", " \n\t", "a", "a b c", "a b c a b c", "a a a a", "x y z\nx y z\n\nx y z", "\r\n漢字 é😀 #*$", "a b c d b c d b c"]
    docs = spark.createDataFrame([(i, t, 7) for i, t in enumerate(odd)], "doc_id long, text string, n_words int")
    docs = docs.unionByName(spark.read.parquet(os.path.join(sf_small, "documents.parquet")).selectExpr("doc_id", "text", "1 n_words"))
    rows = measure(docs).collect()
    assert len(rows) == docs.count()
    for r in rows:
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == brute(r.text), r.text[:80]


def test_verdicts_follow_labels(spark, data_root):
    folder = os.path.join(data_root, "sf0.1")
    docs = spark.read.parquet(os.path.join(folder, "documents.parquet"))
    labels = spark.read.parquet(os.path.join(folder, "labels.parquet")).where("quality is not null")
    measured = measure(docs).drop("text").cache()
    judged = judge(measured, fit_votes(measured)).join(labels, "doc_id").where("not base_failed")
    n = {(r.quality_label, r.kept): r["count"] for r in judged.select(labels["quality"].alias("quality_label"), "kept").groupBy("quality_label", "kept").count().collect()}
    measured.unpersist()
    assert n.get((1, False), 0) <= 0.005 * n[1, True]
    assert n.get((0, True), 0) <= 0.1 * n[0, False]


def test_one_rejecting_vote_can_be_outweighed(spark, sf_mid):
    """Tables made up for the test, prose with a bar after every sixth word, are rich in symbols alone."""
    docs = spark.read.parquet(os.path.join(sf_mid, "documents.parquet")).select("doc_id", "text")
    prose = docs.where("doc_id % 10 = 0 and not text rlike '[#*$%&|<>]'")
    tables = prose.selectExpr("-1 - doc_id as doc_id", r"regexp_replace(text, '((?:\\S+\\s+){6})', '$1| ') as text")
    measured = measure(docs.unionByName(tables)).drop("text").cache()
    judged = judge(measured, fit_votes(measured)).withColumn("symbols", next(r for r in RULES if r.name == "symbols").vote())
    votes = Counter((r.symbols, r.kept) for r in judged.where("doc_id < 0 and not base_failed").collect())
    assert votes[REJECT, True] > 50 and votes[REJECT, False] == 0
    assert judged.where("doc_id >= 0 and not base_failed and not kept").count() > 0
    measured.unpersist()


def test_words_of_prose(spark):
    texts = [None, "", "a b c", " the end.\nof it", "naïve über-lang x1 1 don't", "a|b the!! (so) the, l’eau 漢字 ab\u0301", "abcd abcde"]
    got = measure(spark.createDataFrame(enumerate(texts), "id long, text string")).orderBy("id").collect()
    assert [(r.n_short_words, r.n_plain_words) for r in got] == [(0, 0), (0, 0), (3, 3), (3, 4), (0, 5), (1, 5), (1, 2)]


def test_empty_and_equal_documents(spark):
    docs = spark.createDataFrame([], "doc_id long, text string, kept boolean")
    assert good_documents(docs).count() == 0
    text = " ".join(f"word{i}" for i in range(60))
    docs = spark.createDataFrame([(1, text, False)] * 3 + [(None, None, True)], "doc_id long, text string, kept boolean")
    out = good_documents(docs)
    assert out.columns == docs.columns and [r.kept for r in out.collect()] == [False] * 3

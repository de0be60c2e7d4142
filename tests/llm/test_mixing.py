"""Mixing: targets by water-filling, whole copies, totals near their targets."""

import re
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from tessera.llm.mixing import mix_sources, mixed_documents, source_targets, word_count


def brute_targets(sizes, weights=(1, 2, 3), most=3):
    names = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(names)}
    total, fixed, free = sum(sizes.values()), {}, set(names)
    while free:
        left = total - sum(fixed.values())
        share = {s: left * weight[s] / sum(weight[x] for x in free) for s in free}
        over = {s for s in free if share[s] > most * sizes[s]}
        if not over:
            return fixed | share
        fixed |= {s: most * sizes[s] for s in over}
        free -= over
    return fixed


def test_word_count(spark):
    texts = ["", None, " a\tb\n\nc ", " ", "x\x0b\x0cy", "one"]
    rows = spark.createDataFrame([(t,) for t in texts], "t string").select("t", word_count(F.col("t")).alias("n")).collect()
    assert all(r.n == len(re.findall(r"[^\x20\x09-\x0D]+", r.t or "")) for r in rows)


@pytest.mark.parametrize("sizes", [{"a": 10, "b": 1000, "c": 3, None: 50, "d": 0}, {"a": 5}, {"a": 0, "b": 0}, {"é": 100, "z": 100, "Z": 100}])
def test_targets(spark, sizes):
    table = spark.createDataFrame(list(sizes.items()), "source string, source_size long")
    got = {r.source: r.target for r in source_targets(table, (1, 2, 3), 1.0, 3).collect()}
    assert got == pytest.approx(brute_targets(sizes))


@pytest.fixture(scope="module")
def documents(spark):
    rows = []
    for i in range(1500):
        source = ["hot", "hot", "b", "c", None, "tiny"][i % 6] if i % 60 != 5 else "e"
        n = (i * 7919) % 97 * (10 if i % 50 == 0 else 1)
        rows.append((i, None if i % 77 == 0 else " ".join(["w%d" % i] * n), source, 1))
    rows += [(4, "same row here", "hot", 1)] * 40 + [(None, "no id", None, 1)]
    return spark.createDataFrame(rows, "doc_id long, text string, source string, copies int")


def test_mix_reaches_targets_and_agrees(documents):
    rows = mix_sources(documents).collect()
    again = mix_sources(documents.repartition(5)).collect()
    assert sorted(map(str, rows)) == sorted(map(str, again))
    taken, target, sizes = defaultdict(int), {}, defaultdict(int)
    for r in rows:
        taken[r.source] += r.taken
        target[r.source] = r.target
        sizes[r.source] += r["size"]
        assert r.taken <= 3 * r["size"] and r.taken == r.copies * r["size"]
    assert {s: r for s, r in sizes.items()} == {r.source: r.source_size for r in rows}
    assert target == pytest.approx(brute_targets(dict(sizes)))
    for s in target:
        assert abs(taken[s] - target[s]) <= max(10, 0.01 * target[s]), s


def test_mixed_documents(documents):
    copies = {}
    for r in mix_sources(documents).collect():
        copies[r.doc_id] = copies.get(r.doc_id, 0) + r.copies
    out = mixed_documents(documents)
    assert out.columns == documents.columns
    assert {r.doc_id: r["count"] for r in out.groupBy("doc_id").count().collect()} == {k: v for k, v in copies.items() if v}


def test_empty(spark):
    docs = spark.createDataFrame([], "doc_id long, text string, source string")
    assert mix_sources(docs).count() == 0 and mixed_documents(docs).count() == 0

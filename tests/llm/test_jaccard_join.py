"""The Jaccard join against all pairs, on texts that the test makes."""

import random
import re

import numpy as np
import pytest

from tessera.llm.jaccard_join import _differing, _parities, jaccard_components, unique_documents


def brute(rows, words, percent):
    sets = {}
    for i, text in rows:
        lowered = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
        w = re.findall(r"[^\x20\x09-\x0D]+", lowered)
        sets[i] = {tuple(w[k : k + words]) for k in range(max(1, len(w) - words + 1))} if w else set()
    keys = sorted(sets)
    root = {i: i for i in keys}

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for n, a in enumerate(keys):
        for b in keys[n + 1 :]:
            shared = len(sets[a] & sets[b])
            if shared and 100 * shared >= percent * len(sets[a] | sets[b]):
                x, y = sorted((find(a), find(b)))
                root[y] = x
    return {i: (len(sets[i]), find(i)) for i in keys}


def made_texts(n, seed):
    """Invented texts: fresh ones, copies, near copies of a few families, and shared passages."""
    rng = random.Random(seed)
    vocabulary = [f"w{i}" for i in range(400)]
    passage = [rng.choice(vocabulary) for _ in range(40)]
    texts = [[rng.choice(vocabulary) for _ in range(rng.choice([1, 2, 3, 30, 120]))] for _ in range(20)]
    while len(texts) < n:
        kind = rng.randrange(5)
        base = list(texts[rng.randrange(min(len(texts), 30))])
        if kind == 0:
            base = [rng.choice(vocabulary) for _ in range(rng.randrange(1, 150))]
        elif kind == 1:
            base = base + passage
        elif kind < 4:
            for _ in range(rng.randrange(1, 6)):
                base[rng.randrange(len(base))] = rng.choice(vocabulary)
        texts.append(base)
    return [(i, rng.choice([" ", "\n", "  "]).join(t)) for i, t in enumerate(texts)]


ODD = [None, "", " \n", "One", "one", "one two", "ONE\ttwo", "É É É É É É", "é é é é é é", "a a a a a a a"]


@pytest.mark.parametrize("words, percent", [(3, 90), (5, 80)])
def test_components_match_all_pairs(spark, words, percent):
    rows = made_texts(400, words) + [(1000 + i, t) for i, t in enumerate(ODD)]
    docs = spark.createDataFrame([(i, t, 0) for i, t in rows], "doc_id long, text string, size int")
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in jaccard_components(docs, words=words, percent=percent).collect()}
    assert got == brute(rows, words, percent)


def test_unique_documents(spark):
    rows = [(3, "a b c d e f g h"), (1, "A b c d e f g h"), (2, "other words are here now"), (5, None), (6, ""), (2, "other words are here now")]
    docs = spark.createDataFrame([(*r, "x") for r in rows], "doc_id long, text string, class string")
    out = unique_documents(docs)
    assert out.columns == docs.columns
    assert sorted(r.doc_id for r in out.collect()) == [1, 2, 5, 6]
    assert unique_documents(docs.limit(0)).count() == 0


def test_unique_documents_tells_rows_of_one_key_apart(spark):
    rows = [(7, "one text of its own here"), (7, "quite another text under this key"), (None, "no key but words to keep"), (None, "also without any key at all")]
    rows += [(None, "one text of its own here"), (9, "quite another text under this key")]
    out = unique_documents(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted(map(str, out)) == sorted(map(str, spark.createDataFrame(rows[:4], "doc_id long, text string").collect()))


def test_unique_documents_moves_only_texts_of_repeated_rows(spark, capsys):
    rows = [(1, "some words of a text"), (2, "words that come twice here"), (2, "words that come twice here"), (3, " "), (3, " ")]
    out = unique_documents(spark.createDataFrame(rows, "doc_id long, text string"))
    out.explain()
    above = capsys.readouterr().out.split("Aggregate")[0]
    assert "BroadcastHashJoin" in above and "Exchange hashpartitioning" not in above
    assert sorted(map(tuple, out.collect())) == rows[:2] + rows[3:]


def test_sketches_never_exceed_the_difference():
    """Each differing bin stands for a shingle of one set only, whatever the two sizes."""
    rng = np.random.default_rng(2)
    for size_a, size_b, shared in [(1, 1, 0), (1, 1, 1), (60, 70, 50), (1000, 1100, 1000), (5000, 4000, 3900)]:
        all_ = rng.integers(0, 1 << 63, size_a + size_b - shared, dtype=np.uint64)
        a, b = all_[:size_a], all_[size_a - shared :]
        assert _differing(_parities(a), _parities(b)) <= size_a + size_b - 2 * shared
        assert _differing(_parities(a), _parities(a)) == 0

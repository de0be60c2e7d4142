import random
import re
from collections import Counter

import numpy as np
import pytest

from tessera.llm import spelling
from tessera.llm.spelling import one_letter_apart, spelling_variants


def one_edit(a, b):
    """Whether exactly one inserted, deleted or replaced letter separates two words."""
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) == len(a) + 1 and any(a == b[:i] + b[i + 1 :] for i in range(len(b)))


def brute_force(texts, least_letters=6, least_count=5, ratio=5):
    counts = Counter()
    for text in texts:
        runs = re.findall("[A-Za-zÀ-ÿ]+", text or "")
        counts.update(re.sub("[A-Z]", lambda m: m[0].lower(), r) for r in runs)
    counts = {w: n for w, n in counts.items() if len(w) >= least_letters and n >= least_count}
    near = {w: [v for v in counts if one_edit(w, v)] for w in counts}
    form = {}
    for w, others in near.items():
        best = min(others, key=lambda v: (-counts[v], v), default=None)
        form[w] = best if best and counts[best] >= ratio * counts[w] else None
    out = {}
    for w, n in counts.items():
        root = w
        while form[root]:
            root = form[root]
        out[w] = (form[w], root, n, len(near[w]), counts.get(form[w]))
    return out


def made_texts(seed, words, letters, sizes):
    """Made-up words, many of them one letter apart, with counts from 1 to some hundreds."""
    rng = random.Random(seed)
    known = ["".join(rng.choices(letters, k=rng.choice(sizes))) for _ in range(words)]
    for word in known[: words // 2]:
        at = rng.randrange(len(word))
        known.append(rng.choice([word[:at] + word[at + 1 :], word[:at] + rng.choice(letters) + word[at:], word[:at] + "a" + word[at + 1 :]]))
    drawn = rng.choices(known, weights=[1 / (i % 97 + 1) ** 2 for i in range(len(known))], k=12_000)
    return [rng.choice(", .-1\n").join(drawn[i : i + 40]) for i in range(0, len(drawn), 40)]


def collected(df):
    rows = df.collect()
    assert len(rows) == len({r["word"] for r in rows})
    return {r["word"]: tuple(r)[1:] for r in rows}


@pytest.mark.parametrize("block_letters", [20_000, 300])
def test_equals_brute_force(spark, monkeypatch, block_letters):
    """Two letters only give many near words; small blocks cut the groups that share a half."""
    monkeypatch.setattr(spelling, "BLOCK_LETTERS", block_letters)
    texts = made_texts(1, 150, "ab", (5, 6, 7, 8)) + made_texts(2, 200, "eéÿœABZ", (6, 9, 13))
    texts += [None, "", "×" * 9, *["x" * 4000 + " " + "x" * 4001] * 5, *["Straße straße STRAßE straſe strasse"] * 5]
    df = spark.createDataFrame([(t, i, "x") for i, t in enumerate(texts)], "text string, n long, word string").repartition(4)
    found = spelling_variants(df)
    assert found.columns == ["word", "form", "root", "n", "n_near", "form_n"]
    assert collected(found) == brute_force(texts)


def test_chains_lead_to_the_last_form(spark):
    counts = {"abcdef": 1, "abcdeg": 5, "abcdhg": 25, "abcihg": 125, "abjihg": 625, "akjihg": 3125}
    df = spark.createDataFrame([(" ".join([w] * n),) for w, n in counts.items()], "text string")
    found = collected(spelling_variants(df, least_count=1))
    assert {w: r[1] for w, r in found.items()} == dict.fromkeys(counts, "akjihg")


def test_nothing_to_compare(spark):
    assert spelling_variants(spark.createDataFrame([], "text string")).collect() == []
    assert collected(spelling_variants(spark.createDataFrame([("lonely " * 5,)], "text string"))) == {"lonely": (None, "lonely", 5, 0, None)}
    with pytest.raises(ValueError):
        spelling_variants(spark.createDataFrame([], "text string"), ratio=1)


def test_pairs_stay_within_groups():
    words = ["abc", "abd", "abcd", "xabc", "ab"]
    groups = np.array([0, 0, 0, 1, 0])
    assert set(zip(*(x.tolist() for x in one_letter_apart(words, groups)))) == {(0, 1), (0, 2), (1, 2), (4, 0), (4, 1)}

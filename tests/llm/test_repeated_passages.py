"""Repeated passages against a direct search, on texts that the test makes."""

import hashlib
import random
from collections import Counter

import pytest

from tessera.llm import repeated_passages as module
from tessera.llm.repeated_passages import remove_repeated_passages, repeated_starts


def brute(texts, length):
    raw = [(t or "").encode() for t in texts]
    counts = Counter(r[i : i + length] for r in raw for i in range(len(r) - length + 1))
    out = []
    for r in raw:
        gone = [False] * len(r)
        for i in range(len(r) - length + 1):
            if counts[r[i : i + length]] > 1:
                gone[i : i + length] = [True] * length
        spans = sum(g and not p for g, p in zip(gone, [False, *gone]))
        kept = bytes(b for b, g in zip(r, gone) if not g)
        out.append((len(r), sum(gone), spans, hashlib.sha256(kept).hexdigest()))
    return out


def made_texts(n, seed):
    """Invented texts with shared passages, copies, near copies and periods."""
    rng = random.Random(seed)
    word = lambda: rng.choice(["ab", "é", "xyz", "q", "the", "漢"]) + rng.choice("abcdef")
    passage = " ".join(word() for _ in range(120))
    texts = [None, "", "short", "ab" * 300, "x" * 250, "x" * 200, "x" * 199]
    while len(texts) < n:
        own = " ".join(word() for _ in range(rng.randrange(1, 200)))
        kind = rng.randrange(6)
        if kind == 0:
            a = rng.randrange(100)
            own = own + passage[a : a + rng.randrange(150, 400)] + own[:50]
        elif kind == 1 and len(texts) > 12:
            own = texts[rng.randrange(7, len(texts))]
        elif kind == 2 and len(texts) > 12:
            own = texts[rng.randrange(7, len(texts))]
            at = rng.randrange(len(own) + 1)
            own = own[:at] + "#" + own[at:]
        texts.append(own)
    return texts


@pytest.mark.parametrize("seed", range(6))
def test_transform_finds_repeated_starts(seed):
    rng = random.Random(seed)
    segments = [bytes(rng.choice(b"ab") for _ in range(rng.randrange(0, 60))) for _ in range(12)] + [b"ab" * 20, b"\0\0\0\0\0\0\xff\xff"]
    for length in (1, 5, 9):
        counts = Counter(s[i : i + length] for s in segments for i in range(len(s) - length + 1))
        wanted = [[counts[s[i : i + length]] > 1 for i in range(len(s) - length + 1)] for s in segments]
        assert [list(x) for x in repeated_starts(segments, length)] == wanted


@pytest.mark.parametrize("size", [6_000_000, 3000])
def test_removal_matches_direct_search(spark, monkeypatch, size):
    monkeypatch.setattr(module, "TRANSFORM_BYTES", size)
    texts = made_texts(150, size)
    docs = spark.createDataFrame([(i, t, i) for i, t in enumerate(texts)], "doc_id long, text string, anchor long").repartition(3)
    got = {r.doc_id: tuple(r)[1:] for r in remove_repeated_passages(docs).collect()}
    assert [got[i] for i in range(len(texts))] == brute(texts, 200)


def test_empty(spark):
    assert remove_repeated_passages(spark.createDataFrame([], "doc_id long, text string")).count() == 0

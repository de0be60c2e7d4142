"""Similar titles equal brute force, whoever counts as busy."""

import random

import pytest

from tessera.plans.recommend import _sharing, similar_titles


def brute_force(credits, k):
    casts = {}
    for title, person in credits:
        casts.setdefault(title, set()).add(person)
    out = set()
    for title, cast in casts.items():
        found = [(-len(cast & c) / len(cast | c), -len(cast & c), t) for t, c in casts.items() if t != title and cast & c]
        out |= {(title, i + 1, t, -n, -s) for i, (s, n, t) in enumerate(sorted(found)[:k])}
    return out


@pytest.mark.parametrize("busy", [0, 4, 1000])
def test_equals_brute_force(spark, busy):
    """Made-up credits: two people are in many titles, and many titles have equal casts."""
    rng = random.Random(busy)
    people = ["star"] * 12 + ["sidekick"] * 6 + [f"p{i}" for i in range(40)]
    credits = [(f"t{t}", rng.choice(people)) for t in range(90) for _ in range(rng.randrange(1, 6))]
    found = similar_titles(spark.createDataFrame(credits, "tconst string, nconst string"), k=3, busy=busy).collect()
    assert len(found) == len(set(found)) and set(map(tuple, found)) == brute_force(credits, 3)


def test_a_pair_is_counted_once(spark):
    credits = spark.createDataFrame([("t1", "a"), ("t2", "a"), ("t1", "b"), ("t2", "b"), ("t3", "b")], "tconst string, nconst string")
    assert sorted(map(tuple, _sharing(credits).collect())) == [("t1", "t2", 2), ("t1", "t3", 1), ("t2", "t3", 1)]

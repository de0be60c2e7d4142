import random
from collections import defaultdict

from tessera.plans.collaboration import TOGETHER, collaboration_distance

SCHEMA = "tconst string, nconst string, category string"


def brute_force(rows, person):
    casts = defaultdict(set)
    for title, name, category in rows:
        if category in TOGETHER:
            casts[title].add(name)
    found = {person: 0} if any(person in cast for cast in casts.values()) else {}
    while True:
        more = {b: d + 1 for a, d in found.items() for cast in casts.values() if a in cast for b in cast if b not in found}
        if not more:
            return found
        found |= more


def distances(spark, rows, person):
    out = collaboration_distance(spark.createDataFrame(rows, SCHEMA), person).collect()
    assert len(out) == len({r["nconst"] for r in out})
    return {r["nconst"]: r["distance"] for r in out}


def test_equals_brute_force(spark):
    rng = random.Random(6)
    rows = [(f"t{rng.randrange(90)}", f"n{rng.randrange(110)}", rng.choice([*TOGETHER, "writer", "Actor"])) for _ in range(260)]
    rows += [("all", f"m{i}", "self") for i in range(300)] + [("all", "n1", "actor")] * 3
    assert distances(spark, rows, "n1") == brute_force(rows, "n1")


def test_long_chain_and_unknown_person(spark):
    chain = [(f"t{i}", f"n{i + k}", "actor") for i in range(12) for k in (0, 1)]
    assert distances(spark, chain, "n0") == {f"n{i}": i for i in range(13)}
    assert distances(spark, chain + [("t0", "w", "writer")], "w") == {}

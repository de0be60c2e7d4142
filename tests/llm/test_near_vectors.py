"""Near vectors against all pairs, on vectors that the test makes."""

import numpy as np
import pytest

from tessera.llm import near_vectors as module
from tessera.llm.components import component_roots
from tessera.llm.near_vectors import near_vectors


def brute(rows):
    vectors = {}
    for i, v, label in rows:
        good = label is not None and v is not None and all(x is not None and np.isfinite(x) for x in v) and any(v)
        vectors[i] = (np.array(v, float), label) if good else None
    keys = list(vectors)
    linked = {i: set() for i in keys}
    for a in keys:
        for b in keys:
            if a != b and vectors[a] and vectors[b] and vectors[a][1] == vectors[b][1]:
                x, y = vectors[a][0], vectors[b][0]
                if x @ y / np.linalg.norm(x) / np.linalg.norm(y) >= 0.98:
                    linked[a].add(b)
    root = {}
    for i in sorted(keys):
        work = [i]
        while work:
            k = work.pop()
            if k not in root:
                root[k] = i
                work += linked[k]
    return {i: (len(linked[i]), root[i]) for i in keys}


def made_rows(n, seed):
    rng = np.random.default_rng(seed)
    rows = []
    for i in range(n):
        kind = rng.integers(5)
        v = rng.normal(size=16).astype(np.float32)
        if rows and kind == 0:
            v = np.array(rows[rng.integers(len(rows))][1], np.float32)
        elif rows and kind < 3:
            v = np.array(rows[rng.integers(min(len(rows), 50))][1], np.float32) + rng.normal(size=16).astype(np.float32) * 0.08
        rows.append((i, [float(x) for x in v], int(rng.integers(2))))
    return rows


ODD = [(None, 0), ([0.0] * 16, 0), ([float("nan")] * 16, 1), ([1.0] * 15 + [None], 0), ([float("inf")] + [1.0] * 15, 0), ([1.0] * 16, None), ([1.0] * 16, None)]


@pytest.mark.parametrize("block", [1500, 40])
def test_links_match_all_pairs(spark, monkeypatch, block):
    monkeypatch.setattr(module, "BLOCK_ROWS", block)
    rows = made_rows(700, 5)
    rows += [(1000 + i, v, label) for i, (v, label) in enumerate(ODD)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int")
    wanted = brute(rows)
    got = {r.vec_id: r for r in near_vectors(table, leaf_rows=60).collect()}
    assert len(got) == len(rows)
    assert {i: (r.n_links, r.component_id) for i, r in got.items()} == wanted
    assert all(r.kept == (r.vec_id == r.component_id) for r in got.values())


def test_empty(spark):
    assert near_vectors(spark.createDataFrame([], "vec_id long, embedding array<float>, label int")).count() == 0


def test_components_of_a_long_chain(spark):
    chain = [(i, i + 1) for i in range(300)] + [(500, 501), (501, 500), (7, 7)]
    roots = {r.node: r.root for r in component_roots(spark.createDataFrame(chain, "x long, y long")).collect()}
    assert roots == {i: 0 for i in range(301)} | {500: 500, 501: 500}

import numpy as np
import pytest

from eventide.llm import grid_join
from tests.llm.helpers import components

SCHEMA = "vec_id long, embedding array<float>, label int"


def brute(rows, limit):
    good = [
        (i, np.array(v, float), lab)
        for i, v, lab in rows
        if i is not None and v and lab is not None and all(x is not None and np.isfinite(x) for x in v) and any(v)
    ]
    pairs = [
        (a, b)
        for n, (a, x, p) in enumerate(good)
        for b, y, q in good[:n]
        if p == q and len(x) == len(y) and x @ y / np.linalg.norm(x) / np.linalg.norm(y) >= limit
    ]
    root = components({r[0] for r in rows if r[0] is not None}, pairs)
    count = dict.fromkeys(root, 0)
    for a, b in pairs:
        count[a] += 1
        count[b] += 1
    return {i: (count[i], root[i]) for i in root}


@pytest.mark.parametrize("block,dim,limit", [(7, 12, 0.9), (16, 3, 0.995), (1024, 12, 0.93)])
def test_matches_all_pairs(spark, monkeypatch, block, dim, limit):
    monkeypatch.setattr(grid_join, "BLOCK", block)
    monkeypatch.setattr(grid_join, "SPLIT", 2)
    rng = np.random.default_rng(block)
    centres = rng.standard_normal((30, dim))
    rows = []
    for i in range(500):
        v = centres[rng.integers(30)] * rng.uniform(0.5, 3) + rng.standard_normal(dim) * rng.choice([0.0, 0.1, 0.35])
        rows.append((int(i * 7 % 500), [float(x) for x in v.astype(np.float32)], int(rng.integers(3))))
    got = {r["vec_id"]: (r["n_links"], r["component_id"]) for r in grid_join.similar_vectors(spark.createDataFrame(rows, SCHEMA), limit).collect()}
    assert got == brute(rows, limit)


def test_odd_rows(spark):
    nan = float("nan")
    rows = [(1, [1.0, 2.0], 0), (2, [2.0, 4.0], 0), (3, [1.0, 2.0], 1), (4, [1.0, 2.0], None), (5, None, 0), (6, [0.0, 0.0], 0)]
    rows += [(7, [nan, 1.0], 0), (8, [None, 1.0], 0), (9, [], 0), (10, [1.0, 2.0, 0.0], 0), (11, [1.0, 2.0], 0), (11, [1.0, 2.0], 0), (12, [float("inf"), 1.0], 0)]
    table = spark.createDataFrame([*rows, (None, [1.0, 2.0], 0)], SCHEMA).selectExpr("*", "1 as node", "2 as links", "3 as place")
    got = sorted((r["vec_id"] or 0, r["n_links"], r["component_id"]) for r in grid_join.similar_vectors(table, 0.93).collect())
    alone = [(i, 0, i) for i in (3, 4, 5, 6, 7, 8, 9, 10, 12)]
    assert got == sorted([(0, 0, None), (1, 3, 1), (2, 3, 1), (11, 3, 1), (11, 3, 1), *alone])
    assert grid_join.similar_vectors(table.limit(0), 0.93).count() == 0

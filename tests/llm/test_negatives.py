"""Hard negatives against a search that scores all rows.  All vectors are made up."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from stumpline.llm import negatives

ROWS = "vec_id long, embedding array<float>, label int, score string, rank int"


def all_pairs(rows, positives=5, share=3):
    rows = [(i, [math.floor(256 * float(np.float32(v))) for v in x], label) for i, x, label, *_ in rows
            if label is not None and x is not None and all(v is not None and math.isfinite(v) for v in x)]
    out = []
    for anchor, a, own in rows:
        if anchor % 5 == 0:
            scored = sorted((-sum(p * q for p, q in zip(a, x)), i, label) for i, x, label in rows if len(x) == len(a) and i != anchor)
            for s, i, _ in [r for r in scored if r[2] == own][:positives]:
                fit = [r for r in scored if r[2] != own and 50 * -s <= 100 * -r[0] <= 95 * -s][:share]
                out += [(anchor, i, k + 1, r[1], -s, -r[0]) for k, r in enumerate(fit)]
    return sorted(out)


@pytest.fixture(scope="module")
def rows():
    draw = np.random.default_rng(5)
    centres = draw.standard_normal((12, 8))
    vectors = centres[draw.integers(0, 12, 300)] + 0.2 * draw.standard_normal((300, 8))
    out = [(i, [float(v) for v in x], int(draw.integers(0, 4)), "x", 1) for i, x in enumerate(vectors)]
    odd = [(1000, None, 1, None, None), (1005, [float("nan")] * 8, 1, None, None), (1010, [1.0] * 8, None, None, None), (1015, [None, *[1.0] * 7], 1, None, None),
           (1020, [0.0] * 8, 2, None, None), (1025, [1.0, 2.0], 1, None, None), (1026, [1.0, 2.0], 1, None, None), (1027, [1.0, 1.0], 2, None, None), (1030, [], 1, None, None)]
    return out + odd + [(2000 + i, out[7][1], i % 3, None, None) for i in range(40)]


@pytest.mark.parametrize("tree", [7, 1024])
def test_negatives_agree_with_all_pairs(spark, rows, tree, monkeypatch):
    monkeypatch.setattr(negatives, "TREE", tree)
    monkeypatch.setattr(negatives, "HELD", 4096)
    found = negatives.hard_negatives(spark.createDataFrame(rows, ROWS), F.col("id") % 5 == 0)
    assert sorted(map(tuple, found.collect())) == all_pairs(rows)


def test_no_rows_and_no_partners(spark):
    none = spark.createDataFrame([], ROWS)
    alone = spark.createDataFrame([(5, [1.0, 0.0], 1, None, None)], ROWS)
    assert negatives.hard_negatives(none, F.col("id") % 5 == 0).count() == 0
    assert negatives.hard_negatives(alone, F.col("id") % 5 == 0).count() == 0


def test_spanning_tree_is_the_shortest():
    x = np.random.default_rng(2).standard_normal((40, 3))
    order, parents, edges = negatives.spanning_tree(x)
    assert sorted(order) == list(range(40)) and parents[0] == -1 and all(p < i for i, p in enumerate(parents))
    np.testing.assert_allclose(edges[1:], np.linalg.norm(x[order[1:]] - x[order[parents[1:]]], axis=1))
    joined, total = {0: 0} | {i: i for i in range(1, 40)}, 0
    for d, a, b in sorted((np.linalg.norm(x[a] - x[b]), a, b) for a in range(40) for b in range(a)):
        if joined[a] != joined[b]:
            total, old, new = total + d, joined[a], joined[b]
            joined = {k: new if v == old else v for k, v in joined.items()}
    assert math.isclose(total, edges.sum())

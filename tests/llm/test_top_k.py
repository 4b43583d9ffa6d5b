"""Top-k search against scoring every pair."""

from __future__ import annotations

import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from marketlens.llm.top_k import SortedLists, best_rows, top_inner_products


def made_up_vectors():
    """Invented vectors with ties, copies, nulls and odd components."""
    rng = random.Random(4)
    rows = [(i, [rng.gauss(0, 0.2) for _ in range(6)]) for i in range(240)]
    rows += [(i, rows[3][1]) for i in range(240, 300)]
    return [*rows, (300, None), (301, [0.1, None, 0.0, 0.0, 0.0, 0.0]), (302, [math.nan] + [0.0] * 5), (303, [math.inf] + [0.0] * 5), (40, rows[40][1])]


@pytest.mark.parametrize("block_rows", [50, 4096])
def test_matches_all_pairs(spark, block_rows):
    rows = made_up_vectors()
    df = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    got = top_inner_products(df, F.col("vec_id") % 20 == 0, k=7, block_rows=block_rows).collect()
    ok = [(i, [math.floor(64 * float(np.float32(x))) for x in v]) for i, v in rows if v and all(x is not None and math.isfinite(x) for x in v)]
    plain = []
    for a, (q, x) in enumerate(ok):
        if q % 20 == 0:
            scores = sorted((-sum(p * r for p, r in zip(x, y)), i) for b, (i, y) in enumerate(ok) if a != b)
            plain += [(q, n, i, -s) for n, (s, i) in enumerate(scores[:7], 1)]
    assert sorted(map(tuple, got)) == sorted(plain)


def test_fewer_rows_than_asked_for_and_none(spark):
    df = spark.createDataFrame([(0, [1.0]), (20, [2.0])], "vec_id long, embedding array<double>")
    assert top_inner_products(df, F.col("vec_id") % 20 == 0).count() == 2
    assert top_inner_products(df.limit(0), F.col("vec_id") % 20 == 0).count() == 0


def test_bounds_hold_at_every_depth():
    rng = np.random.default_rng(1)
    rows, queries = rng.integers(-9, 9, (40, 5)).astype(float), rng.integers(-9, 9, (8, 5)).astype(float)
    lists, exact = SortedLists(rows), queries @ rows.T
    for depth in range(41):
        low, high = lists.bounds(queries, depth)
        assert (low <= exact).all() and (exact <= high).all()
    assert (low == exact).all() and all(len(r) >= 3 for r, _ in best_rows(lists, queries, 3))

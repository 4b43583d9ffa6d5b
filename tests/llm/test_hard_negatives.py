"""Hard negatives against scoring every pair."""

from __future__ import annotations

import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from marketlens.llm import hard_negatives as mining

SCHEMA = "vec_id long, embedding array<float>, label int, rank string"


def made_up_rows(dimensions: int, spread: float):
    """Invented vectors around one centre per label, with copies, ties, nulls and odd components."""
    rng = random.Random(dimensions)
    centres = [[rng.gauss(0, 1) for _ in range(dimensions)] for _ in range(4)]
    rows = [(i, [c + rng.gauss(0, spread) for c in centres[rng.randrange(4)]], rng.choice((0, 1, 1, 2))) for i in range(200)]
    rows += [(i, rows[3][1], i % 3) for i in range(200, 260)]
    rows += [(260, [0.0] * dimensions, 1), (10, rows[10][1], rows[10][2]), (270, rows[5][1], None), (280, None, 1)]
    rows += [(290, [math.nan] * dimensions, 1), (300, [None] * dimensions, 2), (310, [math.inf] * dimensions, 2), (320, [1.0, 2.0], 1)]
    return [(*r, "x") for r in rows]


def scored_by_pairs(rows, positives, negatives):
    ok = [(i, [math.floor(256 * float(np.float32(x))) for x in v], y) for i, v, y, _ in rows
          if y is not None and v and all(x is not None and math.isfinite(x) for x in v)]
    for a, (anchor, x, label) in enumerate(ok):
        if anchor % 10 == 0:
            scores = sorted((-sum(p * q for p, q in zip(x, v)), i, y) for b, (i, v, y) in enumerate(ok) if a != b and len(v) == len(x))
            for minus, positive, _ in [s for s in scores if s[2] == label][:positives]:
                fitting = [s for s in scores if s[2] != label and 80 * -minus <= 100 * -s[0] <= 100 * -minus]
                yield from ((anchor, positive, n, i, -minus, -s) for n, (s, i, _) in enumerate(fitting[:negatives], 1))


@pytest.mark.parametrize("dimensions, spread, bucket, block_values", [(3, 0.3, 16, 100), (24, 0.05, 64, 2000), (24, 2.0, 1024, 4_000_000)])
def test_equals_all_pairs(spark, dimensions, spread, bucket, block_values):
    rows = made_up_rows(dimensions, spread)
    got = mining.hard_negatives(spark.createDataFrame(rows, SCHEMA), F.col("vec_id") % 10 == 0, positives=4, negatives=3,
                                bucket_rows=bucket, block_values=block_values).collect()
    assert sorted(map(tuple, got)) == sorted(scored_by_pairs(rows, 4, 3)) and got


def test_tables_without_anchors_or_rows(spark):
    df = spark.createDataFrame(made_up_rows(3, 0.3), SCHEMA)
    assert mining.hard_negatives(df, F.col("vec_id") < 0).count() == 0
    assert mining.hard_negatives(df.limit(0), F.col("vec_id") >= 0).count() == 0


def test_ranges_rule_out_only_rows_below_the_score():
    rng = np.random.default_rng(3)
    rows = rng.normal(0, 1, (300, 5))
    rows /= mining.lengths(rows)[:, None] * rng.uniform(1, 1.05, (300, 1))
    anchors = rng.normal(0, 1, (40, 5))
    exact = anchors @ rows.T
    least = np.quantile(exact, 0.97, axis=1)
    found = mining.LengthBucket(rows).scores(anchors, least)
    assert np.allclose(found[exact >= least[:, None]], exact[exact >= least[:, None]])
    assert np.isinf(found).mean() > 0.5

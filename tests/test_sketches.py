"""Approximate distinct count and per-cycle quantiles stay within bounds."""

from __future__ import annotations

import math

from pyspark.sql import functions as F

from marketlens.operators.history import approx_asset_count, change_quantiles_by_cycle
from marketlens.operators.normalize import normalize_quotes
from marketlens.sources.tables import read_table
from tests.conftest import data_dir


def test_approx_asset_count_within_three_percent(spark):
    quotes = read_table(spark, data_dir("sf0.1"), "market_quotes")
    exact = quotes.select(F.count_distinct("id")).first()[0]
    est = approx_asset_count(quotes).first()["assets"]
    assert abs(est - exact) <= 0.03 * exact


def test_quantiles_are_values_near_the_exact_place(spark):
    h = normalize_quotes(read_table(spark, data_dir("sf0.01"), "market_quotes"))
    got = {r["fetched_at"]: (r["p50"], r["p90"]) for r in change_quantiles_by_cycle(h).collect()}
    per_cycle = {}
    for r in h.select("fetched_at", "price_change_pct_24h").collect():
        per_cycle.setdefault(r[0], []).append(r[1])
    for stamp, values in per_cycle.items():
        values.sort()
        n = len(values)
        slack = max(1, math.floor(0.01 * n))
        for q, v in zip((0.5, 0.9), got[stamp]):
            place = math.ceil(q * n)
            window = values[max(0, place - 1 - slack): place + slack]
            assert v in window


def test_volatility_quantiles_are_values_near_the_exact_place(spark):
    from marketlens.operators.history import volatility_history

    h = normalize_quotes(read_table(spark, data_dir("odd"), "market_quotes"))
    got = {r["fetched_at"]: (r["range_p50"], r["range_p90"]) for r in volatility_history(h).collect()}
    per_cycle = {}
    for r in h.filter("low_24h > 0").select("fetched_at", "high_24h", "low_24h").collect():
        per_cycle.setdefault(r[0], []).append((r[1] - r[2]) / r[2] * 100.0)
    assert set(got) == set(per_cycle)
    for stamp, values in per_cycle.items():
        values.sort()
        n = len(values)
        slack = max(1, math.floor(0.01 * n))
        for q, v in zip((0.5, 0.9), got[stamp]):
            place = math.ceil(q * n)
            window = values[max(0, place - 1 - slack): place + slack]
            assert min(abs(v - w) for w in window) <= 1e-9 * max(1.0, abs(v))

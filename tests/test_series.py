"""Time series against plain loops over made-up quotes, and against reference SQL."""

from __future__ import annotations

import datetime as dt
import math
import os
import random
from collections import defaultdict

import numpy as np
import pytest

from marketlens.operators import series
from marketlens.plans import reports, series_sql
from tests.conftest import data_dir, duck_for

SCHEMA = "fetched_at timestamp, landed_at timestamp, position int, id string, current_price double, market_cap double"
START = dt.datetime(2026, 3, 1, 21, 0, 7)


def made_up_quotes(seed: int):
    """Prices from a few values, so that peaks and falls tie; with gaps, repeats, late copies and odd rows."""
    rng = random.Random(seed)
    rows = []
    for cycle in range(60):
        at = START + dt.timedelta(minutes=10 * cycle * (1 + cycle // 40))
        for asset in "abcdef":
            if (cycle == 9) if asset == "f" else rng.random() < 0.8:
                rows.append((at, at, rng.randrange(5), asset, rng.choice((1.0, 2.0, 4.0, 5.0)), rng.choice((None, 0.0, 3.0, 8.0))))
    rows += [(at, at + dt.timedelta(hours=3), 9, i, p * 2, c) for at, _, _, i, p, c in rng.sample(rows, 20)]
    rows += rng.sample(rows, 20) + [(START, START, 0, None, 3.0, 1.0), (START, START, 0, "a", None, 1.0), (START, START, 99, "b", 0.0, 1.0)]
    rows += [(START + dt.timedelta(minutes=10 * c), START, 0, "flat", 3.0, 0.0) for c in range(9)]
    rng.shuffle(rows)
    return rows


def by_cycle(rows):
    best = {}
    for at, landed, position, asset, price, cap in rows:
        if asset and price and price > 0:
            best[at, asset] = max(best.get((at, asset), (landed, -1)), (landed, position, price, cap or 0))
    cycles = defaultdict(dict)
    for (at, asset), (_, _, price, cap) in best.items():
        cycles[at][asset] = price, cap
    return dict(sorted(cycles.items()))


@pytest.mark.parametrize("seed", [1, 2])
def test_index_equals_a_plain_loop(spark, seed):
    rows = made_up_quotes(seed)
    expected, level, before = [], 100.0, {}
    for at, now in by_cycle(rows).items():
        both = [a for a in now if a in before]
        weight = sum(before[a][1] for a in both)
        level *= sum(before[a][1] * now[a][0] / before[a][0] for a in both) / weight if weight else 1
        expected.append((at, level, len(both)))
        before = now
    got = sorted(map(tuple, series.market_index(spark.createDataFrame(rows, SCHEMA)).collect()))
    assert [(a, n) for a, _, n in got] == [(a, n) for a, _, n in expected]
    assert np.allclose([x for _, x, _ in got], [x for _, x, _ in expected], rtol=1e-12)


@pytest.mark.parametrize("block", ["hour", "day", "year"])
def test_drawdowns_equal_a_plain_scan(spark, block):
    rows = made_up_quotes(3)
    expected = {}
    for asset in {"flat", *"abcdef"}:
        peak = best = None
        for at, now in by_cycle(rows).items():
            if asset in now:
                price = now[asset][0]
                if peak is None or price > peak[0]:
                    peak = price, at
                fall = (price - peak[0]) / peak[0] * 100
                if best is None or fall < best[0]:
                    best = fall, peak[1], at
        expected[asset] = best
    got = {r.id: tuple(r)[1:] for r in series.asset_drawdowns(spark.createDataFrame(rows, SCHEMA), block).collect()}
    assert got == expected and got["flat"] == (0.0, START, START)


def test_risk_equals_numpy(spark):
    rows = made_up_quotes(4)
    returns, before = defaultdict(list), {}
    for now in by_cycle(rows).values():
        both = {a: now[a][0] / before[a][0] - 1 for a in now if a in before}
        weight = sum(before[a][1] for a in both)
        if weight:
            market = sum(before[a][1] * r for a, r in both.items()) / weight
            for asset, r in both.items():
                returns[asset].append((r, market))
        before = now
    got = {r.id: r for r in series.asset_risk(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert got.keys() == returns.keys() and got["flat"].correlation is None and got["flat"].volatility_pct == 0
    for asset in set(returns) - {"flat"}:
        r, m = np.array(returns[asset]).T
        assert got[asset].returns == len(r)
        assert math.isclose(got[asset].volatility_pct, r.std(ddof=1) * 100, rel_tol=1e-9)
        assert math.isclose(got[asset].beta, np.cov(r, m)[0, 1] / m.var(ddof=1), rel_tol=1e-9)
        assert math.isclose(got[asset].correlation, np.corrcoef(r, m)[0, 1], rel_tol=1e-9)
    one = [(START + dt.timedelta(minutes=10 * i), START, 0, "a", 1.0 + i, 1.0) for i in range(2)]
    assert [tuple(r) for r in series.asset_risk(spark.createDataFrame(one, SCHEMA)).collect()] == [("a", 1, None, None, None)]


CASES = [
    (reports.hourly_candles_report, series_sql.HOURLY_CANDLES_SQL), (reports.market_index_report, series_sql.MARKET_INDEX_SQL),
    (reports.asset_drawdowns_report, series_sql.ASSET_DRAWDOWNS_SQL), (reports.asset_risk_report, series_sql.ASSET_RISK_SQL),
    (reports.cap_change_drivers_report, series_sql.CAP_CHANGE_DRIVERS_SQL), (reports.trend_outcomes_report, series_sql.TREND_OUTCOMES_SQL),
]


@pytest.mark.parametrize("job, reference", CASES, ids=[c[0].__name__ for c in CASES])
def test_reports_match_reference_sql(spark, job, reference):
    for folder in filter(os.path.isdir, map(data_dir, ("sf0.01", "odd"))):
        got, want = job(spark, folder), duck_for(folder).execute(reference)
        assert got.columns == [d[0] for d in want.description]
        plain = lambda rows: sorted(tuple(v.replace(tzinfo=None) if isinstance(v, dt.datetime) else v for v in r) for r in rows)
        rows, expected = plain(got.collect()), plain(want.fetchall())
        assert len(rows) == len(expected) and rows
        for a, b in zip(rows, expected):
            assert all(x == y or isinstance(x, float) and math.isclose(x, y, rel_tol=1e-6, abs_tol=1e-9) for x, y in zip(a, b)), (a, b)
    empty = spark.createDataFrame([], SCHEMA)
    assert series.market_index(empty).count() == series.asset_drawdowns(empty).count() == series.asset_risk(empty).count() == 0

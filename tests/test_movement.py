"""Movement between cycles on small made-up histories."""

from __future__ import annotations

import datetime as dt

from marketlens.operators.movement import asset_returns, peg_watch, rank_movers, universe_churn
from marketlens.schema import SNAPSHOT_SCHEMA

C1 = dt.datetime(2026, 3, 1, 23, 50)
C2 = dt.datetime(2026, 3, 2, 0, 0)
C3 = dt.datetime(2026, 3, 2, 0, 10)


def row(stamp, ident, price, cap, rank, high=None, low=None):
    high = price if high is None else high
    low = price if low is None else low
    return (ident, ident.upper(), ident.title(), price, cap, rank, 1.0, high, low,
            0.0, 0.0, 0.0, 1.0, 1.0, 0.0, stamp)


def history(spark, rows):
    return spark.createDataFrame(rows, SNAPSHOT_SCHEMA)


def test_asset_returns_pairs_consecutive_cycles(spark):
    h = history(spark, [
        row(C1, "a", 10.0, 100.0, 1), row(C1, "z", 0.0, 5.0, 3),
        row(C2, "a", 11.0, 110.0, 1), row(C2, "a", 99.0, 1.0, 9), row(C2, "z", 2.0, 6.0, 3),
        row(C2, "b", 5.0, 50.0, 2),
        row(C3, "b", 4.0, 40.0, 2),
    ])
    got = {(r["fetched_at"], r["id"]): (r["price_before"], r["price_now"], r["return_pct"])
           for r in asset_returns(h).collect()}
    assert got == {
        (C2, "a"): (10.0, 11.0, 10.0),
        (C2, "z"): (0.0, 2.0, None),
        (C3, "b"): (5.0, 4.0, -20.0),
    }


def test_peg_watch_band_edges(spark):
    h = history(spark, [
        row(C1, "wide", 1.0, 1.0, 1, high=1.02, low=1.0),
        row(C1, "tight", 1.0, 1.0, 2, high=1.005, low=1.0),
        row(C1, "far", 1.2, 1.0, 3, high=1.5, low=1.0),
        row(C1, "inside", 1.0078125, 1.0, 4, high=1.03, low=1.0),
        row(C1, "nolow", 1.0, 1.0, 5, high=1.5, low=0.0),
    ])
    assert sorted(r["id"] for r in peg_watch(h).collect()) == ["inside", "wide"]


def test_rank_movers_and_churn(spark):
    h = history(spark, [
        row(C2, "a", 1.0, 300.0, 1), row(C2, "b", 1.0, 200.0, 2), row(C2, "c", 1.0, 100.0, 3),
        row(C3, "c", 1.0, 300.0, 1), row(C3, "a", 1.0, 200.0, 2), row(C3, "d", 1.0, 100.0, 3),
    ])
    moves = [(r["symbol"], r["rank_before"], r["rank_now"], r["change"]) for r in rank_movers(h).collect()]
    assert moves == [("C", 3, 1, 2), ("A", 1, 2, -1)]
    churn = [
        (r["fetched_at"], r["assets"], r["entered"], r["left"])
        for r in universe_churn(h, n=2).collect()
    ]
    assert churn == [(C2, 2, 0, 0), (C3, 2, 1, 1)]


def test_churn_ranks_assets_not_rows(spark):
    h = history(spark, [
        row(C2, "a", 1.0, 300.0, 1), row(C2, "a", 1.0, 299.0, 1), row(C2, "b", 1.0, 200.0, 2),
        row(C3, "a", 1.0, 300.0, 1), row(C3, "c", 1.0, 250.0, 2), row(C3, "c", 1.0, 249.0, 2), row(C3, "b", 1.0, 200.0, 3),
    ])
    got = [(r["fetched_at"], r["assets"], r["entered"], r["left"]) for r in universe_churn(h, n=2).collect()]
    assert got == [(C2, 2, 0, 0), (C3, 2, 1, 1)]

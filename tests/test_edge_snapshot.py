"""An eight-row snapshot with hand-derived answers, in order.

The rows are made up for the test: tickers repeat (two ``btc``), one row has
every key missing, and changes sit exactly on bucket edges (0, 5, -5).
"""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import types as T

from marketlens.operators import history, panels, snapshot
from marketlens.operators.normalize import normalize_quotes
from marketlens.schema import RAW_QUOTE_SCHEMA

STAMP = dt.datetime(2026, 1, 1, 0, 10, 0)

# id, symbol, name, price, cap, rank, vol, high, low, p24, p7, ath, ath_pct
ROWS = [
    ("alpha", "btc", "Alpha", 50000.0, 1e12, 1, 4e10, 51000.0, 50000.0, 5.0, 2.0, 100000.0, -50.0),
    ("beta", "eth", "Beta", 2500.0, 5e11, 2, 5e10, 2750.0, 2500.0, 7.5, -3.0, 5000.0, -50.0),
    ("peg", "usdx", "Peg", 1.0, 2e11, 3, 1e11, 1.0, 1.0, 0.0, 0.0, 1.25, -20.0),
    ("ten", "ten", "Ten", 10.0, 1.5e11, 10, 3e9, 12.0, 10.0, -5.0, 4.0, 40.0, -75.0),
    ("eleven", "elv", "Eleven", 0.5, 1e11, 11, 1e10, 0.625, 0.5, -2.0, -6.0, 5.0, -90.0),
    ("twin", "btc", "Twin", 100.0, 4e10, 51, 2e9, 100.0, 80.0, 0.125, None, 100.0, 0.0),
    ("tail", "tl", "Tail", 0.01, 1e10, 101, 1e9, 0.02, 0.01, -12.0, -20.0, 1.0, -99.0),
    (None,) * 13,
]


@pytest.fixture(scope="module")
def snap(spark):
    schema = T.StructType(list(RAW_QUOTE_SCHEMA.fields) + [T.StructField("fetched_at", T.TimestampType())])
    data = []
    for r in ROWS:
        (i, sym, name, price, cap, rank, vol, hi, lo, p24, p7, ath, athp) = r
        data.append((i, sym, name, price, cap, rank, vol, hi, lo, None, p24, p7, None, ath, athp, STAMP))
    return normalize_quotes(spark.createDataFrame(data, schema)).cache()


def col(df, name):
    return [r[name] for r in df.collect()]


def test_leaderboard_puts_missing_rank_first(snap):
    assert col(snapshot.leaderboard(snap), "name") == [
        "unknown", "Alpha", "Beta", "Peg", "Ten", "Eleven", "Twin", "Tail"
    ]


def test_lookup_picks_largest_cap(snap):
    assert col(snapshot.lookup_symbol(snap), "id") == ["alpha"]


def test_price_counts_and_stats(snap):
    assert snapshot.count_priced_above(snap).first()["assets"] == 4
    assert snapshot.share_priced_below(snap).first()["share_pct"] == 37.5
    st = snapshot.price_stats(snap).first()
    assert (st["min_price"], st["max_price"]) == (0.0, 50000.0)
    assert st["avg_price"] == pytest.approx(6576.43875)


def test_totals_and_card_text(snap):
    assert snapshot.total_market_cap(snap).first()["market_cap_tn"] == 2.0
    assert panels.card_market_cap(snap).first()["total_market_cap"] == "$2T"
    assert panels.card_dominance(snap).first()["dominance_pct"] == 50.0


def test_dominance_counts_every_copy_of_a_ticker(snap):
    rows = [(r["name"], r["dominance_pct"]) for r in snapshot.dominance(snap).collect()]
    assert rows == [("Alpha", 50.0), ("Beta", 25.0), ("Twin", 2.0)]


def test_tiers(snap):
    rows = [tuple(r) for r in snapshot.tier_concentration(snap).collect()]
    assert rows == [("Top 10", 5, 1850.0, 92.5), ("Rank 11-250", 3, 150.0, 7.5)]


def test_gainers_round_half_even(snap):
    rows = [(r["name"], r["change_24h_pct"]) for r in snapshot.top_gainers(snap).collect()]
    assert rows == [("Beta", 7.5), ("Alpha", 5.0), ("Twin", 0.12)]
    assert col(snapshot.top_losers(snap), "name") == ["Tail", "Ten", "Eleven"]


def test_sentiment_flat_and_four_bucket_panel(snap):
    five = {r["bucket"]: r["assets"] for r in snapshot.sentiment_buckets(snap).collect()}
    assert five == {"Up >5%": 1, "Up 0-5%": 2, "Flat": 2, "Down 0-5%": 1, "Down >5%": 2}
    four = {r["bucket"]: r["assets"] for r in panels.panel_sentiment(snap).collect()}
    assert four == {"Up >5%": 1, "Up 0-5%": 2, "Down 0-5%": 3, "Down >5%": 2}


def test_trend_zero_is_downtrend(snap):
    trends = {r["name"]: r["trend"] for r in snapshot.trend_regimes(snap).collect()}
    assert trends["Alpha"] == "Uptrend"
    assert trends["Beta"] == "Recovery"
    assert trends["Ten"] == "Correction"
    for name in ("Peg", "Eleven", "Twin", "Tail", "unknown"):
        assert trends[name] == "Downtrend"


def test_turnover_ties_break_on_id(snap):
    rows = [(r["name"], r["turnover_pct"]) for r in snapshot.top_turnover(snap).collect()]
    assert rows == [("Peg", 50.0), ("Beta", 10.0), ("Eleven", 10.0), ("Tail", 10.0),
                    ("Twin", 5.0), ("Alpha", 4.0), ("Ten", 2.0)]


def test_volatility(snap):
    rows = [(r["name"], r["range_pct"]) for r in snapshot.most_volatile(snap).collect()]
    assert rows == [("Tail", 100.0), ("Eleven", 25.0), ("Twin", 25.0), ("Ten", 20.0),
                    ("Beta", 10.0), ("Alpha", 2.0), ("Peg", 0.0)]
    assert col(panels.panel_volatility(snap), "name") == ["Eleven", "Ten", "Beta", "Alpha", "Peg"]


def test_ath_queries(snap):
    assert col(snapshot.nearest_ath(snap), "name") == [
        "Twin", "Peg", "Alpha", "Beta", "Ten", "Eleven", "Tail"
    ]
    assert col(snapshot.farthest_from_ath(snap), "name") == [
        "Eleven", "Ten", "Alpha", "Beta", "Peg", "Twin"
    ]
    assert col(panels.panel_ath(snap), "name") == [
        "unknown", "Alpha", "Beta", "Peg", "Ten", "Eleven"
    ]


def test_breadth_above_average_and_consistent(snap):
    b = history.breadth_history(snap).first()
    assert (b["advancers"], b["decliners"], b["net"]) == (3, 3, 0)
    assert col(snapshot.above_average_cap(snap), "name") == ["Alpha", "Beta"]
    assert col(snapshot.consistent_gainers(snap), "name") == ["Alpha"]


def test_empty_snapshot(spark, snap):
    empty = snap.limit(0)
    assert snapshot.total_market_cap(empty).first()["market_cap_tn"] == 0.0
    assert panels.card_market_cap(empty).first()["total_market_cap"] == "$0T"
    assert snapshot.share_priced_below(empty).first()["share_pct"] is None
    assert panels.card_dominance(empty).first()["dominance_pct"] is None
    assert panels.card_assets(empty).first()["total_assets"] == 0
    st = snapshot.price_stats(empty).first()
    assert st["min_price"] is None and st["avg_price"] is None

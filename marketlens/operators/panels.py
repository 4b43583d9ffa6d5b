"""Datasets behind the dashboard: seven charts and five cards.

Several charts resemble a snapshot operator but differ in filter, sort key or
columns. The five cards come from one aggregate, so they always describe the
same rows and need one scan, whether over one snapshot or per cycle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.functions.exprs import round_half_even as r
from marketlens.functions.exprs import safe_ratio, trillions_text
from marketlens.operators.snapshot import (
    ath_columns,
    day_range_pct,
    sentiment_buckets,
    top,
)


def _keys(by: Sequence[str] | None) -> list[str]:
    return list(by or [])


def panel_market_cap(s: DataFrame, n: int = 10, by: Sequence[str] | None = None) -> DataFrame:
    """Largest ``n`` by raw cap, in billions, without the rank."""
    return top(s, n, F.col("market_cap").desc(), by=by).select(
        *_keys(by), "name", "symbol", r(F.col("market_cap") / 1e9, 2).alias("market_cap_bn")
    )


def panel_sentiment(s: DataFrame, band: float = 5, by: Sequence[str] | None = None) -> DataFrame:
    """Four 24h change buckets; a change of exactly 0 counts as a mild loss."""
    return sentiment_buckets(s, band=band, flat=False, by=by)


def panel_gainers(s: DataFrame, n: int = 10, by: Sequence[str] | None = None) -> DataFrame:
    """Biggest 24h gainers: ticker, name, change, price."""
    p24 = F.col("price_change_pct_24h")
    return top(s.filter(p24 > 0), n, p24.desc(), by=by).select(
        *_keys(by), "symbol", "name", r(p24, 2).alias("change_24h_pct"),
        r(F.col("current_price"), 4).alias("price"),
    )


def panel_losers(s: DataFrame, n: int = 10, by: Sequence[str] | None = None) -> DataFrame:
    """Biggest 24h losers: ticker, name, change, price."""
    p24 = F.col("price_change_pct_24h")
    return top(s.filter(p24 < 0), n, p24.asc(), by=by).select(
        *_keys(by), "symbol", "name", r(p24, 2).alias("change_24h_pct"),
        r(F.col("current_price"), 4).alias("price"),
    )


def panel_volume(s: DataFrame, n: int = 15, by: Sequence[str] | None = None) -> DataFrame:
    """Highest raw volume among rows with a cap, with cap and turnover."""
    cap, vol = F.col("market_cap"), F.col("total_volume")
    return top(s.filter(cap > 0), n, vol.desc(), by=by).select(
        *_keys(by), "symbol", "name", r(vol / 1e6, 1).alias("volume_mn"),
        r(cap / 1e9, 2).alias("market_cap_bn"),
        r(vol / cap * 100.0, 2).alias("turnover_pct"),
    )


def panel_volatility(
    s: DataFrame, n: int = 15, max_rank: int = 50, by: Sequence[str] | None = None
) -> DataFrame:
    """Widest rounded 24h range among ranks ``<= max_rank`` (filtered first)."""
    kept = s.filter((F.col("low_24h") > 0) & (F.col("market_cap_rank") <= max_rank))
    kept = kept.withColumn("range_pct", day_range_pct(2))
    return top(kept, n, F.desc("range_pct"), by=by).select(
        *_keys(by), "symbol", "name", "range_pct", r(F.col("high_24h"), 4).alias("high"),
        r(F.col("low_24h"), 4).alias("low"),
    )


def panel_ath(s: DataFrame, max_rank: int = 20, by: Sequence[str] | None = None) -> DataFrame:
    """Every row ranked ``<= max_rank`` (a filter, not a limit), by rank."""
    return (
        s.filter(F.col("market_cap_rank") <= max_rank)
        .orderBy(*_keys(by), F.col("market_cap_rank").asc(), F.asc("id"))
        .select(*_keys(by), *ath_columns())
    )


CARD_COLUMNS = ["total_assets", "total_market_cap", "advancers", "decliners", "dominance_pct"]


def dashboard_cards(rows: DataFrame, by: list[str] | None = None, symbol: str = "BTC") -> DataFrame:
    """All five cards from one aggregate, over all rows or per group ``by``.

    total_assets counts rows; total_market_cap is text in trillions;
    advancers and decliners count positive and negative 24h changes; and
    dominance_pct is the largest ``symbol`` cap (0 when absent) over the
    total cap, NULL when the total is 0 or there are no rows.
    """
    total_cap = F.sum(F.col("market_cap"))
    largest = F.coalesce(F.max(F.when(F.col("symbol") == symbol, F.col("market_cap"))), F.lit(0.0))
    aggs = [
        F.count("*").alias("total_assets"),
        trillions_text(F.coalesce(total_cap, F.lit(0.0))).alias("total_market_cap"),
        F.count_if(F.col("price_change_pct_24h") > 0).alias("advancers"),
        F.count_if(F.col("price_change_pct_24h") < 0).alias("decliners"),
        r(safe_ratio(largest, total_cap) * 100.0, 1).alias("dominance_pct"),
    ]
    if by:
        return rows.groupBy(*by).agg(*aggs)
    return rows.agg(*aggs)


def _agg(s: DataFrame, by: Sequence[str] | None, *aggs) -> DataFrame:
    return s.groupBy(*by).agg(*aggs) if by else s.agg(*aggs)


def card_assets(s: DataFrame, by: Sequence[str] | None = None) -> DataFrame:
    """Rows in the snapshot."""
    return _agg(s, by, F.count("*").alias("total_assets"))


def card_market_cap(s: DataFrame, by: Sequence[str] | None = None) -> DataFrame:
    """Total cap as text, e.g. ``$2.5T``; ``$0T`` for an empty snapshot."""
    total = F.coalesce(F.sum(F.col("market_cap")), F.lit(0.0))
    return _agg(s, by, trillions_text(total).alias("total_market_cap"))


def card_advancers(s: DataFrame, by: Sequence[str] | None = None) -> DataFrame:
    """Rows whose 24h change is positive."""
    return _agg(s, by, F.count_if(F.col("price_change_pct_24h") > 0).alias("advancers"))


def card_decliners(s: DataFrame, by: Sequence[str] | None = None) -> DataFrame:
    """Rows whose 24h change is negative."""
    return _agg(s, by, F.count_if(F.col("price_change_pct_24h") < 0).alias("decliners"))


def card_dominance(s: DataFrame, symbol: str = "BTC", by: Sequence[str] | None = None) -> DataFrame:
    """Largest cap with that ticker over the total cap, at 1 place."""
    cap = F.col("market_cap")
    largest = F.coalesce(F.max(F.when(F.col("symbol") == symbol, cap)), F.lit(0.0))
    return _agg(s, by, r(safe_ratio(largest, F.sum(cap)) * 100.0, 1).alias("dominance_pct"))


# Chart builders of one refresh, by dataset name (cards come from one aggregate).
CHARTS = {
    "panel_market_cap": panel_market_cap,
    "panel_sentiment": panel_sentiment,
    "panel_gainers": panel_gainers,
    "panel_losers": panel_losers,
    "panel_volume": panel_volume,
    "panel_volatility": panel_volatility,
    "panel_ath": panel_ath,
}

CARDS = ["card_assets", "card_market_cap", "card_advancers", "card_decliners", "card_dominance"]

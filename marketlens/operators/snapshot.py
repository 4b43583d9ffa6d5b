"""Questions about one market snapshot (one cycle of normalised rows).

Each operator takes a snapshot DataFrame and returns a lazy DataFrame; none
collects. Rankings are ``orderBy(...).limit(n)`` with ``id`` as the final tie
break, which Spark runs as ``TakeOrderedAndProject``: every task keeps its own
top ``n`` and only those rows travel. Whole-snapshot totals are scalar
subqueries, computed as partial and final aggregates.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketlens.functions.exprs import (
    round_half_even as r,
    safe_ratio,
    sentiment_bucket,
    trend_label,
)


# Ranks covered by one fetch; the lower tier reads "Rank 11-250" for top_n=10.
TOP_TIER_UNIVERSE = 250


def latest_snapshot(history: DataFrame, as_of=None) -> DataFrame:
    """Rows of the newest cycle (greatest ``fetched_at``), repeats included.

    The newest stamp is a scalar subquery; Spark pushes the equality into the
    Parquet scan, so row groups of older cycles are skipped. ``as_of`` limits
    the history to cycles at or before that time first.
    """
    h = history if as_of is None else history.filter(F.col("fetched_at") <= F.lit(as_of))
    newest = h.select(F.max("fetched_at")).scalar()
    return h.filter(F.col("fetched_at") == newest)


def top(df: DataFrame, n: int, *order: Column, by: Sequence[str] | None = None) -> DataFrame:
    """First ``n`` rows by ``order``, ties broken by ``id`` ascending.

    With ``by``, the first ``n`` of every group; Spark plans that as a
    partial ``WindowGroupLimit`` before the shuffle.
    """
    if not by:
        return df.orderBy(*order, F.asc("id")).limit(n)
    w = Window.partitionBy(*by).orderBy(*order, F.asc("id"))
    return df.withColumn("_pos", F.row_number().over(w)).filter(F.col("_pos") <= n).drop("_pos")


def by_rank(s: DataFrame, n: int) -> DataFrame:
    """First ``n`` rows by reported rank (a missing rank is 0 and comes first)."""
    return top(s, n, F.col("market_cap_rank").asc())


def snapshot_total(s: DataFrame, column: str = "market_cap") -> Column:
    """Sum of ``column`` over the whole snapshot, as a scalar subquery."""
    return s.select(F.sum(column)).scalar()


def _rank() -> Column:
    return F.col("market_cap_rank").alias("rank")


def leaderboard(s: DataFrame, n: int = 10) -> DataFrame:
    """First ``n`` by rank with price, 24h change and cap, unrounded."""
    return by_rank(s, n).select(
        _rank(), "symbol", "name", F.col("current_price").alias("price"),
        F.col("price_change_pct_24h").alias("change_24h_pct"), "market_cap",
    )


def leaderboard_rounded(s: DataFrame, n: int = 10) -> DataFrame:
    """The leaderboard with price at 4 places, change at 2 and cap in billions."""
    price, p24, cap = F.col("current_price"), F.col("price_change_pct_24h"), F.col("market_cap")
    return by_rank(s, n).select(
        _rank(), "symbol", "name", r(price, 4).alias("price"),
        r(p24, 2).alias("change_24h_pct"), r(cap / 1e9, 2).alias("market_cap_bn"),
    )


def load_preview(s: DataFrame, n: int = 5) -> DataFrame:
    """First ``n`` by rank, unrounded, as shown after a load."""
    return by_rank(s, n).select(
        _rank(), "symbol", F.col("current_price").alias("price"),
        F.col("price_change_pct_24h").alias("change_24h_pct"), "market_cap",
    )


def lookup_symbol(s: DataFrame, symbol: str = "BTC") -> DataFrame:
    """The one row with that (normalised) ticker and the largest cap, or none."""
    return top(s.filter(F.col("symbol") == symbol), 1, F.col("market_cap").desc())


def count_priced_above(s: DataFrame, threshold: float = 1.0) -> DataFrame:
    """Rows priced strictly above ``threshold``."""
    return s.agg(F.count_if(F.col("current_price") > threshold).alias("assets"))


def price_stats(s: DataFrame) -> DataFrame:
    """Minimum, maximum and unweighted mean price; NULLs on an empty snapshot."""
    price = F.col("current_price")
    return s.agg(
        F.min(price).alias("min_price"), F.max(price).alias("max_price"),
        F.avg(price).alias("avg_price"),
    )


def top_market_cap(s: DataFrame, n: int = 10) -> DataFrame:
    """Largest ``n`` by raw market cap (not by reported rank), in billions."""
    cap = F.col("market_cap")
    return top(s, n, cap.desc()).select(
        _rank(), "symbol", "name", r(cap / 1e9, 2).alias("market_cap_bn")
    )


def total_market_cap(s: DataFrame) -> DataFrame:
    """Total cap in trillions at 3 places; 0 for an empty snapshot."""
    total = F.coalesce(F.sum("market_cap"), F.lit(0.0))
    return s.agg(r(total / 1e12, 3).alias("market_cap_tn"))


def _shares(s: DataFrame, symbols: Sequence[str], columns: list[str]) -> DataFrame:
    share = r(safe_ratio(F.col("market_cap"), snapshot_total(s)) * 100.0, 2)
    return (
        s.filter(F.col("symbol").isin(list(symbols)))
        .select(*columns, share.alias("dominance_pct"), "id")
        .orderBy(F.desc("dominance_pct"), F.asc("id"))
        .drop("id")
    )


def dominance(s: DataFrame, symbols: Sequence[str] = ("BTC", "ETH")) -> DataFrame:
    """Each row with one of ``symbols`` and its share of the whole snapshot's
    cap (not of the matches), at 2 places, largest share first."""
    return _shares(s, symbols, ["symbol", "name"])


def dominance_brief(s: DataFrame, symbols: Sequence[str] = ("BTC", "ETH")) -> DataFrame:
    """Dominance without the name."""
    return _shares(s, symbols, ["symbol"])


def tier_concentration(s: DataFrame, top_n: int = 10) -> DataFrame:
    """Cap split between ranks ``<= top_n`` and the rest.

    The per-tier sums come from one aggregate; the snapshot total is summed
    over those (at most two) tier rows, so the snapshot is scanned once.
    """
    top_label = f"Top {top_n}"
    rest_label = f"Rank {top_n + 1}-{TOP_TIER_UNIVERSE}"
    tier = F.when(F.col("market_cap_rank") <= top_n, top_label).otherwise(rest_label)
    tiers = s.groupBy(tier.alias("tier")).agg(
        F.count("*").alias("assets"), F.sum("market_cap").alias("_cap")
    )
    total = tiers.select(F.sum("_cap")).scalar()
    cap = F.col("_cap")
    return tiers.select(
        "tier",
        "assets",
        r(cap / 1e9, 1).alias("market_cap_bn"),
        r(safe_ratio(cap, total) * 100.0, 1).alias("dominance_pct"),
    ).orderBy(F.desc("market_cap_bn"), F.asc("tier"))


def _movers(s: DataFrame, n: int, rising: bool) -> DataFrame:
    p24 = F.col("price_change_pct_24h")
    kept = s.filter(p24 > 0) if rising else s.filter(p24 < 0)
    return top(kept, n, p24.desc() if rising else p24.asc()).select(
        _rank(), "symbol", "name", r(F.col("current_price"), 4).alias("price"),
        r(p24, 2).alias("change_24h_pct"),
    )


def top_gainers(s: DataFrame, n: int = 10) -> DataFrame:
    """Largest positive 24h changes."""
    return _movers(s, n, rising=True)


def top_losers(s: DataFrame, n: int = 10) -> DataFrame:
    """Largest 24h falls."""
    return _movers(s, n, rising=False)


def gainers_brief(s: DataFrame, n: int = 10) -> DataFrame:
    """Ticker, name and rounded 24h gain of the biggest gainers."""
    p24 = F.col("price_change_pct_24h")
    return top(s.filter(p24 > 0), n, p24.desc()).select(
        "symbol", "name", r(p24, 2).alias("change_24h_pct")
    )


def sentiment_buckets(
    s: DataFrame, band: float = 5, flat: bool = True, by: Sequence[str] | None = None
) -> DataFrame:
    """Rows per 24h change bucket, largest bucket first; empty buckets absent."""
    keys = list(by or [])
    bucket = sentiment_bucket(F.col("price_change_pct_24h"), band, flat)
    return (
        s.groupBy(*keys, bucket.alias("bucket"))
        .agg(F.count("*").alias("assets"))
        .orderBy(*keys, F.desc("assets"), F.asc("bucket"))
    )


def trend_regimes(s: DataFrame, n: int = 20) -> DataFrame:
    """First ``n`` by rank labelled by the signs of their 24h and 7d changes."""
    p24, p7 = F.col("price_change_pct_24h"), F.col("price_change_pct_7d")
    return by_rank(s, n).select(
        "symbol", "name", r(p24, 2).alias("change_24h_pct"), r(p7, 2).alias("change_7d_pct"),
        trend_label(p24, p7).alias("trend"),
    )


def top_volume(s: DataFrame, n: int = 10) -> DataFrame:
    """Largest 24h volumes, in millions."""
    vol = F.col("total_volume")
    return top(s, n, vol.desc()).select(
        _rank(), "symbol", "name", r(vol / 1e6, 1).alias("volume_mn")
    )


def top_turnover(s: DataFrame, n: int = 15) -> DataFrame:
    """Highest volume-to-cap ratio; sorted on the rounded ratio, so rows
    equal after rounding tie and fall back to ``id``."""
    cap = F.col("market_cap")
    turnover = r(F.col("total_volume") / cap * 100.0, 2)
    kept = s.filter(cap > 0).withColumn("turnover_pct", turnover)
    return top(kept, n, F.desc("turnover_pct")).select(
        "symbol", "name", r(F.col("current_price"), 4).alias("price"), "turnover_pct"
    )


def day_range_pct(places: int) -> Column:
    """24h range relative to the low, in percent, rounded."""
    high, low = F.col("high_24h"), F.col("low_24h")
    return r((high - low) / low * 100.0, places)


def most_volatile(s: DataFrame, n: int = 15) -> DataFrame:
    """Widest 24h range over the low (a day range, not a deviation)."""
    kept = s.filter(F.col("low_24h") > 0).withColumn("range_pct", day_range_pct(2))
    return top(kept, n, F.desc("range_pct")).select(
        _rank(), "symbol", "name", r(F.col("high_24h"), 4).alias("high"),
        r(F.col("low_24h"), 4).alias("low"), "range_pct",
    )


def least_volatile(s: DataFrame, n: int = 10) -> DataFrame:
    """Narrowest 24h range over the low, rounded to 4 places before sorting."""
    kept = s.filter(F.col("low_24h") > 0).withColumn("range_pct", day_range_pct(4))
    return top(kept, n, F.asc("range_pct")).select(
        "symbol", "name", r(F.col("current_price"), 4).alias("price"), "range_pct"
    )


def ath_columns() -> list[Column]:
    """Ticker, name, price, all-time high and the gap to it, rounded."""
    return [
        F.col("symbol"), F.col("name"), r(F.col("current_price"), 4).alias("price"),
        r(F.col("ath"), 4).alias("ath"), r(F.col("ath_change_pct"), 2).alias("ath_gap_pct"),
    ]


def ath_distance(s: DataFrame, n: int = 15) -> DataFrame:
    """Distance from the all-time high for the first ``n`` by rank."""
    return by_rank(s, n).select(_rank(), *ath_columns())


def nearest_ath(s: DataFrame, n: int = 10) -> DataFrame:
    """Closest to their all-time high (ath > 0)."""
    return top(s.filter(F.col("ath") > 0), n, F.col("ath_change_pct").desc()).select(*ath_columns())


def farthest_from_ath(s: DataFrame, n: int = 10, max_rank: int = 100) -> DataFrame:
    """Furthest below their all-time high among ranks ``<= max_rank``."""
    kept = s.filter((F.col("ath") > 0) & (F.col("market_cap_rank") <= max_rank))
    return top(kept, n, F.col("ath_change_pct").asc()).select(*ath_columns())


def above_average_cap(s: DataFrame) -> DataFrame:
    """Every row whose cap exceeds the snapshot's mean cap, largest first."""
    cap = F.col("market_cap")
    mean_cap = s.select(F.avg(cap)).scalar()
    return (
        s.filter(cap > mean_cap)
        .orderBy(cap.desc(), F.asc("id"))
        .select("symbol", "name", r(cap / 1e9, 2).alias("market_cap_bn"))
    )


def share_priced_below(s: DataFrame, threshold: float = 1.0) -> DataFrame:
    """Percent of rows priced strictly below ``threshold``; NULL when empty."""
    below = F.count_if(F.col("current_price") < threshold)
    return s.agg(r(safe_ratio(below * 100.0, F.count("*")), 1).alias("share_pct"))


def consistent_gainers(s: DataFrame, n: int = 15) -> DataFrame:
    """Rose over both 24 hours and 7 days, by 24h gain."""
    p24, p7 = F.col("price_change_pct_24h"), F.col("price_change_pct_7d")
    return top(s.filter((p24 > 0) & (p7 > 0)), n, p24.desc()).select(
        _rank(), "symbol", "name", r(p24, 2).alias("change_24h_pct"),
        r(p7, 2).alias("change_7d_pct"),
    )

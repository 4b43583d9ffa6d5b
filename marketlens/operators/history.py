"""Questions about the cycle history (every normalised row of every cycle).

Per-cycle results group on ``fetched_at``. Aggregates are partial before the
shuffle, so a cycle holding a large share of the rows still reaches the
final aggregate as one small row per task. Per-cycle top-k uses a partial
``WindowGroupLimit`` for the same reason.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketlens.functions.exprs import round_half_even as r
from marketlens.functions.exprs import safe_ratio, sentiment_bucket
from marketlens.operators.panels import dashboard_cards


def row_count(h: DataFrame) -> DataFrame:
    """Rows in the history, repeats and rows with nulls included."""
    return h.agg(F.count("*").alias("total_rows"))


def last_updated(h: DataFrame) -> DataFrame:
    """The newest cycle stamp; NULL on an empty table."""
    return h.agg(F.max("fetched_at").alias("last_updated"))


def cycle_count(h: DataFrame) -> DataFrame:
    """Exact number of distinct cycle stamps."""
    return h.agg(F.count_distinct("fetched_at").alias("cycles"))


def price_history(h: DataFrame, symbol: str = "BTC") -> DataFrame:
    """Price at 2 places of every row with that ticker, oldest cycle first.

    Every asset sharing the ticker and every repeat appears; cycles without a
    match are absent (no gap filling)."""
    return (
        h.filter(F.col("symbol") == symbol)
        .orderBy("fetched_at", "id")
        .select("fetched_at", r(F.col("current_price"), 2).alias("price"))
    )


def market_cap_history(h: DataFrame) -> DataFrame:
    """Total cap per cycle in trillions, oldest first."""
    return (
        h.groupBy("fetched_at")
        .agg(r(F.sum(F.col("market_cap")) / 1e12, 3).alias("market_cap_tn"))
        .orderBy("fetched_at")
    )


def breadth_history(h: DataFrame) -> DataFrame:
    """Advancers, decliners and their difference per cycle, oldest first."""
    return (
        h.groupBy("fetched_at")
        .agg(
            F.count_if(F.col("price_change_pct_24h") > 0).alias("advancers"),
            F.count_if(F.col("price_change_pct_24h") < 0).alias("decliners"),
        )
        .withColumn("net", F.col("advancers") - F.col("decliners"))
        .orderBy("fetched_at")
    )


def sentiment_history(h: DataFrame, band: float = 5) -> DataFrame:
    """Five-bucket sentiment counts per cycle."""
    return (
        h.groupBy("fetched_at", sentiment_bucket(F.col("price_change_pct_24h"), band, True).alias("bucket"))
        .agg(F.count("*").alias("assets"))
        .orderBy("fetched_at", F.desc("assets"), "bucket")
    )


def cycle_totals(h: DataFrame) -> DataFrame:
    """One row per cycle with its total cap."""
    return h.groupBy("fetched_at").agg(F.sum(F.col("market_cap")).alias("_cycle_cap"))


def dominance_history(h: DataFrame, symbols: Sequence[str] = ("BTC", "ETH")) -> DataFrame:
    """Per cycle, each matching row's share of that cycle's total cap.

    The totals are one row per cycle, aggregated partially before the
    shuffle; they are joined back to the matching rows only, so the bulk of
    the history is never shuffled.
    """
    matches = h.filter(F.col("symbol").isin(list(symbols)))
    return matches.join(cycle_totals(h), "fetched_at").select(
        "fetched_at", "id", "symbol",
        r(safe_ratio(F.col("market_cap"), F.col("_cycle_cap")) * 100.0, 2).alias("dominance_pct"),
    )


def gainers_by_cycle(h: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` largest positive 24h changes in every cycle."""
    w = Window.partitionBy("fetched_at").orderBy(F.col("price_change_pct_24h").desc(), F.asc("id"))
    return (
        h.filter(F.col("price_change_pct_24h") > 0)
        .withColumn("_pos", F.row_number().over(w))
        .filter(F.col("_pos") <= n)
        .select(
            "fetched_at", "symbol", "name", r(F.col("price_change_pct_24h"), 2).alias("change_24h_pct"),
            r(F.col("current_price"), 4).alias("price"),
        )
    )


def dashboard_cards_history(h: DataFrame, symbol: str = "BTC") -> DataFrame:
    """The five dashboard cards for every cycle, from one grouped aggregate."""
    return dashboard_cards(h, by=["fetched_at"], symbol=symbol).orderBy("fetched_at")


def change_quantiles_by_cycle(h: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median and 90th percentile of the 24h change per cycle.

    ``percentile_approx`` keeps a mergeable sketch per cycle and task, so the
    shuffle carries sketches, not rows; the rank error is about 1/accuracy.
    """
    q = F.percentile_approx(F.col("price_change_pct_24h"), [0.5, 0.9], accuracy)
    return (
        h.groupBy("fetched_at")
        .agg(q.alias("_q"))
        .select("fetched_at", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"))
    )


def approx_asset_count(quotes: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct non-null ids (HyperLogLog++, relative error ``rsd``)."""
    return quotes.agg(F.approx_count_distinct("id", rsd).cast("long").alias("assets"))


def volatility_history(h: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median and 90th percentile of the 24h range over the low
    (in percent) per cycle, among rows with a positive low; oldest first.

    Like the change quantiles, a mergeable sketch per cycle and task keeps a
    cycle with most of the rows from being gathered into one task.
    """
    low, high = F.col("low_24h"), F.col("high_24h")
    q = F.percentile_approx((high - low) / low * 100.0, [0.5, 0.9], accuracy)
    return (
        h.filter(low > 0)
        .groupBy("fetched_at")
        .agg(q.alias("_q"))
        .select(
            "fetched_at", F.col("_q")[0].alias("range_p50"), F.col("_q")[1].alias("range_p90")
        )
        .orderBy("fetched_at")
    )

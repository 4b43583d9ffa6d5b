"""Movement between consecutive cycles: rank changes, universe churn,
price returns, and pegged assets that moved.

Consecutive cycles are paired through a one-row-per-cycle table that carries
each cycle's predecessor, and assets are matched by an equi-join on
(cycle, id). Rows without an id belong to no asset and must be left out by the
caller; repeats of an asset in one cycle fold into one row. No window runs over an asset's whole history, so an asset quoted
in every cycle does not pull its rows into one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.functions.exprs import round_half_even as r
from marketlens.functions.exprs import safe_ratio
from marketlens.operators.normalize import top_universe
from marketlens.operators.sequence import carry_forward


def previous_cycles(history: DataFrame) -> DataFrame:
    """One row per cycle: ``fetched_at`` and the stamp of the cycle before it."""
    cycles = history.select("fetched_at").distinct().withColumn("_day", F.to_date("fetched_at"))
    return carry_forward(
        cycles.withColumn("_stamp", F.col("fetched_at")), "_stamp", "previous_at",
        ["fetched_at"], "_day", inclusive=False,
    ).select("fetched_at", "previous_at")


def best_rank(rows: DataFrame) -> DataFrame:
    """Per (cycle, id): the best reported rank (a missing rank, 0, ignored)
    with the symbol and name of that row."""
    ranked = rows.filter(F.col("market_cap_rank") > 0)
    return ranked.groupBy("fetched_at", "id").agg(
        F.min(F.struct("market_cap_rank", "symbol", "name")).alias("_b")
    ).select(
        "fetched_at", "id", F.col("_b.market_cap_rank").alias("rank"),
        F.col("_b.symbol").alias("symbol"), F.col("_b.name").alias("name"),
    )


def rank_movers(history: DataFrame, n: int = 10) -> DataFrame:
    """Assets whose reported rank changed most between the two newest cycles.

    ``change`` is the previous rank minus the current one (positive: moved
    up). Largest absolute change first, ties by id.
    """
    newest = history.select(F.max("fetched_at")).scalar()
    before = history.filter(F.col("fetched_at") < newest).select(F.max("fetched_at")).scalar()
    now = best_rank(history.filter(F.col("fetched_at") == newest))
    prev = best_rank(history.filter(F.col("fetched_at") == before)).select(
        "id", F.col("rank").alias("rank_before")
    )
    moved = now.join(prev, "id").select(
        "id", "symbol", "name", "rank_before", F.col("rank").alias("rank_now"),
        (F.col("rank_before") - F.col("rank")).alias("change"),
    ).filter(F.col("change") != 0)
    return moved.orderBy(F.abs("change").desc(), F.asc("id")).limit(n).drop("id")


def universe_churn(history: DataFrame, n: int = 250) -> DataFrame:
    """Per cycle: assets in the top ``n`` by cap, and how many entered or
    left that set since the previous cycle (the first cycle has no previous
    one, so nothing entered or left)."""
    assets = history.groupBy("fetched_at", "id").agg(F.max("market_cap").alias("market_cap"))
    pairs = previous_cycles(history)
    members = top_universe(assets, n).select("fetched_at", "id")
    now = members.withColumn("is_in", F.lit(True))
    before = members.join(
        pairs.select(F.col("previous_at").alias("fetched_at"), F.col("fetched_at").alias("next_at")), "fetched_at"
    ).select(F.col("next_at").alias("fetched_at"), "id", F.lit(True).alias("was_in"))
    return (
        now.join(before, ["fetched_at", "id"], "full")
        .join(pairs, "fetched_at")
        .groupBy("fetched_at")
        .agg(
            F.count("is_in").alias("assets"),
            F.count_if(F.col("was_in").isNull() & F.col("previous_at").isNotNull()).alias("entered"),
            F.count_if(F.col("is_in").isNull()).alias("left"),
        )
        .orderBy("fetched_at")
    )


def cycle_prices(rows: DataFrame) -> DataFrame:
    """Per (cycle, id): symbol, name and price of the row with the largest
    cap (repeats of an asset in one cycle fold into one row)."""
    return rows.groupBy("fetched_at", "id").agg(
        F.max(F.struct("market_cap", "current_price", "symbol", "name")).alias("_b")
    ).select(
        "fetched_at", "id", F.col("_b.symbol").alias("symbol"), F.col("_b.name").alias("name"),
        F.col("_b.current_price").alias("price"),
    )


def asset_returns(history: DataFrame) -> DataFrame:
    """Per cycle, each asset quoted in it and in the previous cycle, with its
    price then and now and the change in percent (4 places; NULL from a zero
    price)."""
    prices = cycle_prices(history)
    now = prices.join(previous_cycles(history).filter(F.col("previous_at").isNotNull()), "fetched_at")
    before = prices.select(
        F.col("fetched_at").alias("previous_at"), "id", F.col("price").alias("price_before")
    )
    change = r(safe_ratio(F.col("price") - F.col("price_before"), F.col("price_before")) * 100.0, 4)
    return now.join(before, ["previous_at", "id"]).select(
        "fetched_at", "id", "symbol", "name", "price_before", F.col("price").alias("price_now"),
        change.alias("return_pct"),
    )


def peg_watch(history: DataFrame, target: float = 1.0, band_pct: float = 1.0) -> DataFrame:
    """Per cycle, assets priced within ``band_pct`` percent of ``target`` whose
    24h range exceeds ``band_pct`` percent of the low: pegged assets that
    moved more than a peg should. An asset quoted twice in a cycle counts with
    the row of its largest cap."""
    assets = history.groupBy("fetched_at", "id").agg(
        F.max(F.struct("market_cap", "current_price", "symbol", "name", "high_24h", "low_24h")).alias("best")
    ).select("fetched_at", "id", "best.*")
    price, high, low = F.col("current_price"), F.col("high_24h"), F.col("low_24h")
    near = F.abs(price - target) <= target * band_pct / 100.0
    range_pct = (high - low) / low * 100.0
    return (
        assets.filter(near & (low > 0) & (range_pct > band_pct))
        .select(
            "fetched_at", "id", "symbol", "name", r(price, 4).alias("price"),
            r(range_pct, 2).alias("range_pct"),
        )
    )

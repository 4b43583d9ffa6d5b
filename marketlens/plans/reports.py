"""Reports over a data folder holding ``market_quotes``.

Each function takes ``(spark, data_dir)``, normalises the quote history and
answers one question, either about the newest cycle (the snapshot) or about
every cycle. Parameters keep their documented defaults.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marketlens.operators import history as hist
from marketlens.operators import series
from marketlens.operators import panels
from marketlens.operators import snapshot as snap
from marketlens.operators.movement import asset_returns, peg_watch, rank_movers, universe_churn
from marketlens.session import run_dir
from marketlens.sources.tables import asset_history, current_snapshot, quote_history, read_table


# Snapshot rankings and aggregates.

def latest_snapshot_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """All 16 columns of every row of the newest cycle."""
    return current_snapshot(spark, data_dir)


def leaderboard_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """First ten by reported rank with price, 24h change and cap, unrounded."""
    return snap.leaderboard(current_snapshot(spark, data_dir))


def leaderboard_rounded_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """First ten by rank with rounded price, change and cap in billions."""
    return snap.leaderboard_rounded(current_snapshot(spark, data_dir))


def load_preview_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """First five by rank, unrounded, as shown after a load."""
    return snap.load_preview(current_snapshot(spark, data_dir))


def lookup_symbol_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The BTC-ticker row with the largest cap, all 16 columns."""
    return snap.lookup_symbol(current_snapshot(spark, data_dir))


def count_priced_above_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows priced above one dollar."""
    return snap.count_priced_above(current_snapshot(spark, data_dir))


def price_stats_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Minimum, maximum and mean price."""
    return snap.price_stats(current_snapshot(spark, data_dir))


def top_market_cap_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten largest by raw market cap, in billions."""
    return snap.top_market_cap(current_snapshot(spark, data_dir))


def total_market_cap_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total market cap in trillions."""
    return snap.total_market_cap(current_snapshot(spark, data_dir))


def dominance_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of the total cap held by each BTC or ETH ticker row."""
    return snap.dominance(current_snapshot(spark, data_dir))


def dominance_brief_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """BTC and ETH shares of the total cap, without names."""
    return snap.dominance_brief(current_snapshot(spark, data_dir))


def tier_concentration_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cap split between the top-10 ranks and the rest."""
    return snap.tier_concentration(current_snapshot(spark, data_dir))


def top_gainers_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten largest 24h gains."""
    return snap.top_gainers(current_snapshot(spark, data_dir))


def top_losers_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten largest 24h falls."""
    return snap.top_losers(current_snapshot(spark, data_dir))


def gainers_brief_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ticker, name and 24h gain of the ten biggest gainers."""
    return snap.gainers_brief(current_snapshot(spark, data_dir))


def sentiment_buckets_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows in five 24h change buckets (zero is Flat)."""
    return snap.sentiment_buckets(current_snapshot(spark, data_dir))


def trend_regimes_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top-20 ranks labelled by the signs of their 24h and 7d changes."""
    return snap.trend_regimes(current_snapshot(spark, data_dir))


def top_volume_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten largest 24h volumes, in millions."""
    return snap.top_volume(current_snapshot(spark, data_dir))


def top_turnover_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fifteen highest volume-to-cap ratios."""
    return snap.top_turnover(current_snapshot(spark, data_dir))


def most_volatile_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fifteen widest 24h ranges relative to the low."""
    return snap.most_volatile(current_snapshot(spark, data_dir))


def least_volatile_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten narrowest 24h ranges relative to the low."""
    return snap.least_volatile(current_snapshot(spark, data_dir))


def ath_distance_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distance from the all-time high for the first fifteen by rank."""
    return snap.ath_distance(current_snapshot(spark, data_dir))


def nearest_ath_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten closest to their all-time high."""
    return snap.nearest_ath(current_snapshot(spark, data_dir))


def farthest_from_ath_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten furthest below their all-time high among the top 100 ranks."""
    return snap.farthest_from_ath(current_snapshot(spark, data_dir))


def above_average_cap_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every asset whose cap exceeds the mean cap."""
    return snap.above_average_cap(current_snapshot(spark, data_dir))


def share_priced_below_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Percent of rows priced below one dollar."""
    return snap.share_priced_below(current_snapshot(spark, data_dir))


def consistent_gainers_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fifteen that rose over both 24 hours and 7 days."""
    return snap.consistent_gainers(current_snapshot(spark, data_dir))


# Dashboard charts and cards over the snapshot.

def panel_market_cap_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Chart: ten largest by cap, in billions."""
    return panels.panel_market_cap(current_snapshot(spark, data_dir))


def panel_sentiment_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Chart: four 24h change buckets (zero counts as a small loss)."""
    return panels.panel_sentiment(current_snapshot(spark, data_dir))


def panel_gainers_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Chart: ten biggest 24h gainers."""
    return panels.panel_gainers(current_snapshot(spark, data_dir))


def panel_losers_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Chart: ten biggest 24h losers."""
    return panels.panel_losers(current_snapshot(spark, data_dir))


def panel_volume_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Chart: fifteen highest volumes with cap and turnover."""
    return panels.panel_volume(current_snapshot(spark, data_dir))


def panel_volatility_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Chart: widest 24h ranges among the top 50 ranks."""
    return panels.panel_volatility(current_snapshot(spark, data_dir))


def panel_ath_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Chart: distance from the all-time high for ranks 20 or better."""
    return panels.panel_ath(current_snapshot(spark, data_dir))


def card_assets_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Card: rows in the snapshot."""
    return panels.card_assets(current_snapshot(spark, data_dir))


def card_market_cap_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Card: total cap as text, such as $2.5T."""
    return panels.card_market_cap(current_snapshot(spark, data_dir))


def card_advancers_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Card: assets up over 24 hours."""
    return panels.card_advancers(current_snapshot(spark, data_dir))


def card_decliners_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Card: assets down over 24 hours."""
    return panels.card_decliners(current_snapshot(spark, data_dir))


def card_dominance_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Card: the largest BTC-ticker cap as a share of the total."""
    return panels.card_dominance(current_snapshot(spark, data_dir))


# Questions over every cycle of the history.

def row_count_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows in the quote history."""
    return hist.row_count(read_table(spark, data_dir, "market_quotes"))


def last_updated_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Newest cycle stamp."""
    return hist.last_updated(read_table(spark, data_dir, "market_quotes"))


def cycle_count_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact number of distinct cycles."""
    return hist.cycle_count(read_table(spark, data_dir, "market_quotes"))


def price_history_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """BTC-ticker price in every cycle, oldest first."""
    return hist.price_history(quote_history(spark, data_dir))


def market_cap_history_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total cap per cycle in trillions, oldest first."""
    return hist.market_cap_history(quote_history(spark, data_dir))


def breadth_history_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Advancers, decliners and their difference per cycle."""
    return hist.breadth_history(quote_history(spark, data_dir))


def sentiment_history_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five-bucket sentiment counts per cycle."""
    return hist.sentiment_history(quote_history(spark, data_dir))


def dominance_history_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per cycle, each BTC or ETH row's share of that cycle's cap."""
    return hist.dominance_history(quote_history(spark, data_dir))


def gainers_by_cycle_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten biggest 24h gainers of every cycle."""
    return hist.gainers_by_cycle(quote_history(spark, data_dir))


def dashboard_cards_history_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five dashboard cards for every cycle, stored as one row per cycle
    under the shared folder and read back."""
    root = run_dir(spark, "dashboard-cards")
    hist.dashboard_cards_history(quote_history(spark, data_dir)).write.mode(
        "errorifexists"
    ).parquet(root)
    return spark.read.parquet(root).orderBy("fetched_at")


def change_quantiles_by_cycle_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median and 90th percentile of the 24h change per cycle."""
    return hist.change_quantiles_by_cycle(quote_history(spark, data_dir))


def approx_asset_count_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated number of distinct assets ever quoted."""
    return hist.approx_asset_count(read_table(spark, data_dir, "market_quotes"))


# Movement between cycles.

def rank_movers_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Largest reported-rank changes between the two newest cycles."""
    return rank_movers(asset_history(spark, data_dir))


def universe_churn_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per cycle, assets entering and leaving the top 250 by cap."""
    return universe_churn(asset_history(spark, data_dir))


def asset_returns_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per cycle, each asset's price change since the previous cycle."""
    return asset_returns(asset_history(spark, data_dir))


def peg_watch_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per cycle, dollar-priced assets whose 24h range exceeds 1% of the low."""
    return peg_watch(asset_history(spark, data_dir))


def volatility_history_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median and 90th percentile of the 24h range per cycle."""
    return hist.volatility_history(quote_history(spark, data_dir))


# Time series.

def hourly_candles_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Open, high, low and close price of every asset and hour."""
    return series.hourly_candles(read_table(spark, data_dir, "market_quotes"))


def market_index_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cap-weighted market index per cycle, unmoved by missing assets."""
    return series.market_index(read_table(spark, data_dir, "market_quotes"))


def asset_drawdowns_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deepest fall of every asset from an earlier peak."""
    return series.asset_drawdowns(read_table(spark, data_dir, "market_quotes"))


def asset_risk_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Volatility, beta and market correlation of every asset."""
    return series.asset_risk(read_table(spark, data_dir, "market_quotes"))


def cap_change_drivers_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """What changed the total cap in each cycle: prices, supplies, or assets that appeared or vanished."""
    return series.cap_change_drivers(read_table(spark, data_dir, "market_quotes"))


def trend_outcomes_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """How prices went on 1, 6 and 24 hours after each trend label."""
    return series.trend_outcomes(read_table(spark, data_dir, "market_quotes"))

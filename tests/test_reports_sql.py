"""Every report equals its reference SQL run in DuckDB over the same tables."""

from __future__ import annotations

import os

import pytest

from marketlens.plans import loads, loads_sql
from marketlens.plans import reference_sql as sql
from marketlens.plans import reports
from tests.conftest import data_dir, duck_for, normalize_rows, same_multiset

CASES = [
    (reports.latest_snapshot_report, sql.LATEST_SNAPSHOT_SQL),
    (reports.leaderboard_report, sql.LEADERBOARD_SQL),
    (reports.leaderboard_rounded_report, sql.LEADERBOARD_ROUNDED_SQL),
    (reports.load_preview_report, sql.LOAD_PREVIEW_SQL),
    (reports.lookup_symbol_report, sql.LOOKUP_SYMBOL_SQL),
    (reports.count_priced_above_report, sql.COUNT_PRICED_ABOVE_SQL),
    (reports.price_stats_report, sql.PRICE_STATS_SQL),
    (reports.top_market_cap_report, sql.TOP_MARKET_CAP_SQL),
    (reports.total_market_cap_report, sql.TOTAL_MARKET_CAP_SQL),
    (reports.dominance_report, sql.DOMINANCE_SQL),
    (reports.dominance_brief_report, sql.DOMINANCE_BRIEF_SQL),
    (reports.tier_concentration_report, sql.TIER_CONCENTRATION_SQL),
    (reports.top_gainers_report, sql.TOP_GAINERS_SQL),
    (reports.top_losers_report, sql.TOP_LOSERS_SQL),
    (reports.gainers_brief_report, sql.GAINERS_BRIEF_SQL),
    (reports.sentiment_buckets_report, sql.SENTIMENT_BUCKETS_SQL),
    (reports.trend_regimes_report, sql.TREND_REGIMES_SQL),
    (reports.top_volume_report, sql.TOP_VOLUME_SQL),
    (reports.top_turnover_report, sql.TOP_TURNOVER_SQL),
    (reports.most_volatile_report, sql.MOST_VOLATILE_SQL),
    (reports.least_volatile_report, sql.LEAST_VOLATILE_SQL),
    (reports.ath_distance_report, sql.ATH_DISTANCE_SQL),
    (reports.nearest_ath_report, sql.NEAREST_ATH_SQL),
    (reports.farthest_from_ath_report, sql.FARTHEST_FROM_ATH_SQL),
    (reports.above_average_cap_report, sql.ABOVE_AVERAGE_CAP_SQL),
    (reports.share_priced_below_report, sql.SHARE_PRICED_BELOW_SQL),
    (reports.consistent_gainers_report, sql.CONSISTENT_GAINERS_SQL),
    (reports.panel_market_cap_report, sql.PANEL_MARKET_CAP_SQL),
    (reports.panel_sentiment_report, sql.PANEL_SENTIMENT_SQL),
    (reports.panel_gainers_report, sql.PANEL_GAINERS_SQL),
    (reports.panel_losers_report, sql.PANEL_LOSERS_SQL),
    (reports.panel_volume_report, sql.PANEL_VOLUME_SQL),
    (reports.panel_volatility_report, sql.PANEL_VOLATILITY_SQL),
    (reports.panel_ath_report, sql.PANEL_ATH_SQL),
    (reports.card_assets_report, sql.CARD_ASSETS_SQL),
    (reports.card_market_cap_report, sql.CARD_MARKET_CAP_SQL),
    (reports.card_advancers_report, sql.CARD_ADVANCERS_SQL),
    (reports.card_decliners_report, sql.CARD_DECLINERS_SQL),
    (reports.card_dominance_report, sql.CARD_DOMINANCE_SQL),
    (reports.row_count_report, sql.ROW_COUNT_SQL),
    (reports.last_updated_report, sql.LAST_UPDATED_SQL),
    (reports.cycle_count_report, sql.CYCLE_COUNT_SQL),
    (reports.price_history_report, sql.PRICE_HISTORY_SQL),
    (reports.market_cap_history_report, sql.MARKET_CAP_HISTORY_SQL),
    (reports.breadth_history_report, sql.BREADTH_HISTORY_SQL),
    (reports.sentiment_history_report, sql.SENTIMENT_HISTORY_SQL),
    (reports.dominance_history_report, sql.DOMINANCE_HISTORY_SQL),
    (reports.gainers_by_cycle_report, sql.GAINERS_BY_CYCLE_SQL),
    (reports.dashboard_cards_history_report, sql.DASHBOARD_CARDS_HISTORY_SQL),
    (reports.rank_movers_report, sql.RANK_MOVERS_SQL),
    (reports.universe_churn_report, sql.UNIVERSE_CHURN_SQL),
    (reports.asset_returns_report, sql.ASSET_RETURNS_SQL),
    (reports.peg_watch_report, sql.PEG_WATCH_SQL),
    (loads.normalize_quotes_report, sql.NORMALIZE_QUOTES_SQL),
    (loads.top_universe_report, loads_sql.TOP_UNIVERSE_SQL),
    (loads.upsert_latest_quotes_job, loads_sql.UPSERT_LATEST_QUOTES_SQL),
    (loads.fetch_page_audit_report, loads_sql.FETCH_PAGE_AUDIT_SQL),
    (loads.missing_cycles_report, loads_sql.MISSING_CYCLES_SQL),
    (loads.late_cycles_report, loads_sql.LATE_CYCLES_SQL),
    (loads.duplicate_quotes_report, loads_sql.DUPLICATE_QUOTES_SQL),
    (loads.landing_file_validation_report, loads_sql.LANDING_FILE_VALIDATION_SQL),
    (loads.conform_landing_report, loads_sql.CONFORM_LANDING_SQL),
    (loads.load_audit_report, loads_sql.LOAD_AUDIT_SQL),
    (loads.load_landed_snapshot_job, loads_sql.LOAD_LANDED_SNAPSHOT_SQL),
    (loads.append_history_batch_job, loads_sql.APPEND_HISTORY_BATCH_SQL),
    (loads.curate_history_job, loads_sql.CURATE_HISTORY_SQL),
    (loads.land_market_cycles_job, loads_sql.LAND_MARKET_CYCLES_SQL),
    (loads.fetch_and_load_cycles_job, loads_sql.FETCH_AND_LOAD_CYCLES_SQL),
]

FOLDERS = [f for f in ("sf0.01", "odd") if os.path.isdir(data_dir(f))]


@pytest.fixture(scope="module", params=FOLDERS)
def folder(request):
    return data_dir(request.param)


@pytest.mark.parametrize("job,reference", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_reference_sql(spark, folder, job, reference):
    result = job(spark, folder)
    con = duck_for(folder)
    expected = con.execute(reference)
    names = [d[0] for d in expected.description]
    assert result.columns == names
    rows = result.collect()
    want = expected.fetchall()
    assert len(rows) == len(want)
    assert same_multiset(rows, want)


ORDERED = [
    reports.leaderboard_report, reports.top_market_cap_report, reports.top_gainers_report,
    reports.top_losers_report, reports.most_volatile_report, reports.least_volatile_report,
    reports.dominance_report, reports.sentiment_buckets_report, reports.panel_ath_report,
    reports.above_average_cap_report, reports.market_cap_history_report,
    reports.breadth_history_report, reports.sentiment_history_report,
]

_REFERENCE_FOR = {job: ref for job, ref in CASES}


@pytest.mark.parametrize("job", ORDERED, ids=[j.__name__ for j in ORDERED])
def test_ordered_reports_keep_reference_order(spark, job):
    folder = data_dir("sf0.01")
    rows = normalize_rows(job(spark, folder).collect())
    want = normalize_rows(duck_for(folder).execute(_REFERENCE_FOR[job]).fetchall())
    assert rows == want

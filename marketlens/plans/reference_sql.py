"""Reference SQL (DuckDB dialect) stating what the quote reports return.

Each constant is a complete query over the ``market_quotes`` table registered
as a view; the tests run it in DuckDB and compare it with the Spark report.
``q`` is the normalised history and ``s`` its newest cycle. Rounding is
half-to-even on the scaled value, plus 0.0 to clear a negative zero.
"""

from __future__ import annotations


def _r(expr: str, places: int) -> str:
    return f"(round_even(({expr}) * 1e{places}, 0) / 1e{places} + 0.0)"


NORMALIZED_QUOTES_CTE = """q AS (
  SELECT coalesce(id, 'unknown') AS id,
         coalesce(upper(symbol), '') AS symbol,
         coalesce(name, 'unknown') AS name,
         coalesce(current_price, 0.0) AS current_price,
         coalesce(market_cap, 0.0) AS market_cap,
         coalesce(market_cap_rank, 0) AS market_cap_rank,
         coalesce(total_volume, 0.0) AS total_volume,
         coalesce(high_24h, 0.0) AS high_24h,
         coalesce(low_24h, 0.0) AS low_24h,
         coalesce(price_change_24h, 0.0) AS price_change_24h,
         coalesce(price_change_percentage_24h, 0.0) AS price_change_pct_24h,
         coalesce(price_change_percentage_7d_in_currency, 0.0) AS price_change_pct_7d,
         coalesce(circulating_supply, 0.0) AS circulating_supply,
         coalesce(ath, 0.0) AS ath,
         coalesce(ath_change_percentage, 0.0) AS ath_change_pct,
         fetched_at
  FROM market_quotes)"""

HISTORY_PREFIX = f"WITH {NORMALIZED_QUOTES_CTE}\n"

SNAPSHOT_PREFIX = (
    f"WITH {NORMALIZED_QUOTES_CTE},\n"
    "s AS (SELECT * FROM q WHERE fetched_at = (SELECT max(fetched_at) FROM q))\n"
)

_CARD_TEXT = (
    "'$' || rtrim(regexp_replace(printf('%.2f', {t}), '(\\.[0-9]*?)0+$', '\\1'), '.') || 'T'"
)

LATEST_SNAPSHOT_SQL = SNAPSHOT_PREFIX + "SELECT * FROM s"

LEADERBOARD_SQL = SNAPSHOT_PREFIX + """
SELECT market_cap_rank AS rank, symbol, name, current_price AS price,
       price_change_pct_24h AS change_24h_pct, market_cap
FROM s ORDER BY market_cap_rank, id LIMIT 10"""

LEADERBOARD_ROUNDED_SQL = SNAPSHOT_PREFIX + f"""
SELECT market_cap_rank AS rank, symbol, name, {_r('current_price', 4)} AS price,
       {_r('price_change_pct_24h', 2)} AS change_24h_pct,
       {_r('market_cap / 1e9', 2)} AS market_cap_bn
FROM s ORDER BY market_cap_rank, id LIMIT 10"""

LOAD_PREVIEW_SQL = SNAPSHOT_PREFIX + """
SELECT market_cap_rank AS rank, symbol, current_price AS price,
       price_change_pct_24h AS change_24h_pct, market_cap
FROM s ORDER BY market_cap_rank, id LIMIT 5"""

LOOKUP_SYMBOL_SQL = SNAPSHOT_PREFIX + """
SELECT * FROM s WHERE symbol = 'BTC' ORDER BY market_cap DESC, id LIMIT 1"""

COUNT_PRICED_ABOVE_SQL = SNAPSHOT_PREFIX + """
SELECT count(*) FILTER (WHERE current_price > 1) AS assets FROM s"""

PRICE_STATS_SQL = SNAPSHOT_PREFIX + """
SELECT min(current_price) AS min_price, max(current_price) AS max_price,
       avg(current_price) AS avg_price FROM s"""

TOP_MARKET_CAP_SQL = SNAPSHOT_PREFIX + f"""
SELECT market_cap_rank AS rank, symbol, name, {_r('market_cap / 1e9', 2)} AS market_cap_bn
FROM s ORDER BY market_cap DESC, id LIMIT 10"""

TOTAL_MARKET_CAP_SQL = SNAPSHOT_PREFIX + f"""
SELECT {_r('coalesce(sum(market_cap), 0.0) / 1e12', 3)} AS market_cap_tn FROM s"""

DOMINANCE_SQL = SNAPSHOT_PREFIX + f"""
SELECT symbol, name,
       {_r('market_cap / nullif((SELECT sum(market_cap) FROM s), 0) * 100', 2)} AS dominance_pct
FROM s WHERE symbol IN ('BTC', 'ETH') ORDER BY dominance_pct DESC, id"""

DOMINANCE_BRIEF_SQL = SNAPSHOT_PREFIX + f"""
SELECT symbol,
       {_r('market_cap / nullif((SELECT sum(market_cap) FROM s), 0) * 100', 2)} AS dominance_pct
FROM s WHERE symbol IN ('BTC', 'ETH') ORDER BY dominance_pct DESC, id"""

TIER_CONCENTRATION_SQL = SNAPSHOT_PREFIX + f"""
SELECT CASE WHEN market_cap_rank <= 10 THEN 'Top 10' ELSE 'Rank 11-250' END AS tier,
       count(*) AS assets,
       {_r('sum(market_cap) / 1e9', 1)} AS market_cap_bn,
       {_r('sum(market_cap) / nullif((SELECT sum(market_cap) FROM s), 0) * 100', 1)} AS dominance_pct
FROM s GROUP BY 1 ORDER BY market_cap_bn DESC, tier"""

TOP_GAINERS_SQL = SNAPSHOT_PREFIX + f"""
SELECT market_cap_rank AS rank, symbol, name, {_r('current_price', 4)} AS price,
       {_r('price_change_pct_24h', 2)} AS change_24h_pct
FROM s WHERE price_change_pct_24h > 0
ORDER BY price_change_pct_24h DESC, id LIMIT 10"""

TOP_LOSERS_SQL = SNAPSHOT_PREFIX + f"""
SELECT market_cap_rank AS rank, symbol, name, {_r('current_price', 4)} AS price,
       {_r('price_change_pct_24h', 2)} AS change_24h_pct
FROM s WHERE price_change_pct_24h < 0
ORDER BY price_change_pct_24h ASC, id LIMIT 10"""

GAINERS_BRIEF_SQL = SNAPSHOT_PREFIX + f"""
SELECT symbol, name, {_r('price_change_pct_24h', 2)} AS change_24h_pct
FROM s WHERE price_change_pct_24h > 0
ORDER BY price_change_pct_24h DESC, id LIMIT 10"""

SENTIMENT_BUCKETS_SQL = SNAPSHOT_PREFIX + """
SELECT CASE WHEN price_change_pct_24h > 5 THEN 'Up >5%'
            WHEN price_change_pct_24h > 0 THEN 'Up 0-5%'
            WHEN price_change_pct_24h = 0 THEN 'Flat'
            WHEN price_change_pct_24h > -5 THEN 'Down 0-5%'
            ELSE 'Down >5%' END AS bucket,
       count(*) AS assets
FROM s GROUP BY 1 ORDER BY assets DESC, bucket"""

TREND_REGIMES_SQL = SNAPSHOT_PREFIX + f"""
SELECT symbol, name, {_r('price_change_pct_24h', 2)} AS change_24h_pct,
       {_r('price_change_pct_7d', 2)} AS change_7d_pct,
       CASE WHEN price_change_pct_24h > 0 AND price_change_pct_7d < 0 THEN 'Recovery'
            WHEN price_change_pct_24h > 0 AND price_change_pct_7d > 0 THEN 'Uptrend'
            WHEN price_change_pct_24h < 0 AND price_change_pct_7d > 0 THEN 'Correction'
            ELSE 'Downtrend' END AS trend
FROM s ORDER BY market_cap_rank, id LIMIT 20"""

TOP_VOLUME_SQL = SNAPSHOT_PREFIX + f"""
SELECT market_cap_rank AS rank, symbol, name, {_r('total_volume / 1e6', 1)} AS volume_mn
FROM s ORDER BY total_volume DESC, id LIMIT 10"""

TOP_TURNOVER_SQL = SNAPSHOT_PREFIX + f"""
SELECT symbol, name, {_r('current_price', 4)} AS price,
       {_r('total_volume / market_cap * 100', 2)} AS turnover_pct
FROM s WHERE market_cap > 0 ORDER BY turnover_pct DESC, id LIMIT 15"""

MOST_VOLATILE_SQL = SNAPSHOT_PREFIX + f"""
SELECT market_cap_rank AS rank, symbol, name, {_r('high_24h', 4)} AS high,
       {_r('low_24h', 4)} AS low,
       {_r('(high_24h - low_24h) / low_24h * 100', 2)} AS range_pct
FROM s WHERE low_24h > 0 ORDER BY range_pct DESC, id LIMIT 15"""

LEAST_VOLATILE_SQL = SNAPSHOT_PREFIX + f"""
SELECT symbol, name, {_r('current_price', 4)} AS price,
       {_r('(high_24h - low_24h) / low_24h * 100', 4)} AS range_pct
FROM s WHERE low_24h > 0 ORDER BY range_pct ASC, id LIMIT 10"""

_ATH_COLUMNS = (
    f"symbol, name, {_r('current_price', 4)} AS price, {_r('ath', 4)} AS ath, "
    f"{_r('ath_change_pct', 2)} AS ath_gap_pct"
)

ATH_DISTANCE_SQL = SNAPSHOT_PREFIX + f"""
SELECT market_cap_rank AS rank, {_ATH_COLUMNS}
FROM s ORDER BY market_cap_rank, id LIMIT 15"""

NEAREST_ATH_SQL = SNAPSHOT_PREFIX + f"""
SELECT {_ATH_COLUMNS} FROM s WHERE ath > 0 ORDER BY ath_change_pct DESC, id LIMIT 10"""

FARTHEST_FROM_ATH_SQL = SNAPSHOT_PREFIX + f"""
SELECT {_ATH_COLUMNS} FROM s WHERE ath > 0 AND market_cap_rank <= 100
ORDER BY ath_change_pct ASC, id LIMIT 10"""

ABOVE_AVERAGE_CAP_SQL = SNAPSHOT_PREFIX + f"""
SELECT symbol, name, {_r('market_cap / 1e9', 2)} AS market_cap_bn
FROM s WHERE market_cap > (SELECT avg(market_cap) FROM s) ORDER BY market_cap DESC, id"""

SHARE_PRICED_BELOW_SQL = SNAPSHOT_PREFIX + f"""
SELECT {_r('(count(*) FILTER (WHERE current_price < 1)) * 100.0 / nullif(count(*), 0)', 1)}::DOUBLE
       AS share_pct FROM s"""

CONSISTENT_GAINERS_SQL = SNAPSHOT_PREFIX + f"""
SELECT market_cap_rank AS rank, symbol, name, {_r('price_change_pct_24h', 2)} AS change_24h_pct,
       {_r('price_change_pct_7d', 2)} AS change_7d_pct
FROM s WHERE price_change_pct_24h > 0 AND price_change_pct_7d > 0
ORDER BY price_change_pct_24h DESC, id LIMIT 15"""

PANEL_MARKET_CAP_SQL = SNAPSHOT_PREFIX + f"""
SELECT name, symbol, {_r('market_cap / 1e9', 2)} AS market_cap_bn
FROM s ORDER BY market_cap DESC, id LIMIT 10"""

PANEL_SENTIMENT_SQL = SNAPSHOT_PREFIX + """
SELECT CASE WHEN price_change_pct_24h > 5 THEN 'Up >5%'
            WHEN price_change_pct_24h > 0 THEN 'Up 0-5%'
            WHEN price_change_pct_24h > -5 THEN 'Down 0-5%'
            ELSE 'Down >5%' END AS bucket,
       count(*) AS assets
FROM s GROUP BY 1 ORDER BY assets DESC, bucket"""

PANEL_GAINERS_SQL = SNAPSHOT_PREFIX + f"""
SELECT symbol, name, {_r('price_change_pct_24h', 2)} AS change_24h_pct, {_r('current_price', 4)} AS price
FROM s WHERE price_change_pct_24h > 0 ORDER BY price_change_pct_24h DESC, id LIMIT 10"""

PANEL_LOSERS_SQL = SNAPSHOT_PREFIX + f"""
SELECT symbol, name, {_r('price_change_pct_24h', 2)} AS change_24h_pct, {_r('current_price', 4)} AS price
FROM s WHERE price_change_pct_24h < 0 ORDER BY price_change_pct_24h ASC, id LIMIT 10"""

PANEL_VOLUME_SQL = SNAPSHOT_PREFIX + f"""
SELECT symbol, name, {_r('total_volume / 1e6', 1)} AS volume_mn,
       {_r('market_cap / 1e9', 2)} AS market_cap_bn,
       {_r('total_volume / market_cap * 100', 2)} AS turnover_pct
FROM s WHERE market_cap > 0 ORDER BY total_volume DESC, id LIMIT 15"""

PANEL_VOLATILITY_SQL = SNAPSHOT_PREFIX + f"""
SELECT symbol, name, {_r('(high_24h - low_24h) / low_24h * 100', 2)} AS range_pct,
       {_r('high_24h', 4)} AS high, {_r('low_24h', 4)} AS low
FROM s WHERE low_24h > 0 AND market_cap_rank <= 50 ORDER BY range_pct DESC, id LIMIT 15"""

PANEL_ATH_SQL = SNAPSHOT_PREFIX + f"""
SELECT {_ATH_COLUMNS} FROM s WHERE market_cap_rank <= 20 ORDER BY market_cap_rank, id"""

CARD_ASSETS_SQL = SNAPSHOT_PREFIX + "SELECT count(*) AS total_assets FROM s"

CARD_MARKET_CAP_SQL = SNAPSHOT_PREFIX + "SELECT " + _CARD_TEXT.format(
    t=_r("coalesce(sum(market_cap), 0.0) / 1e12", 2)
) + " AS total_market_cap FROM s"

CARD_ADVANCERS_SQL = SNAPSHOT_PREFIX + """
SELECT count(*) FILTER (WHERE price_change_pct_24h > 0) AS advancers FROM s"""

CARD_DECLINERS_SQL = SNAPSHOT_PREFIX + """
SELECT count(*) FILTER (WHERE price_change_pct_24h < 0) AS decliners FROM s"""

_BTC_SHARE = "coalesce(max(market_cap) FILTER (WHERE symbol = 'BTC'), 0.0) / nullif(sum(market_cap), 0) * 100"

CARD_DOMINANCE_SQL = SNAPSHOT_PREFIX + f"""
SELECT {_r(_BTC_SHARE, 1)} AS dominance_pct FROM s"""

ROW_COUNT_SQL = "SELECT count(*) AS total_rows FROM market_quotes"

LAST_UPDATED_SQL = "SELECT max(fetched_at) AS last_updated FROM market_quotes"

CYCLE_COUNT_SQL = "SELECT count(DISTINCT fetched_at) AS cycles FROM market_quotes"

PRICE_HISTORY_SQL = HISTORY_PREFIX + f"""
SELECT fetched_at, {_r('current_price', 2)} AS price FROM q WHERE symbol = 'BTC'
ORDER BY fetched_at, id"""

MARKET_CAP_HISTORY_SQL = HISTORY_PREFIX + f"""
SELECT fetched_at, {_r('sum(market_cap) / 1e12', 3)} AS market_cap_tn
FROM q GROUP BY fetched_at ORDER BY fetched_at"""

BREADTH_HISTORY_SQL = HISTORY_PREFIX + """
SELECT fetched_at,
       count(*) FILTER (WHERE price_change_pct_24h > 0) AS advancers,
       count(*) FILTER (WHERE price_change_pct_24h < 0) AS decliners,
       count(*) FILTER (WHERE price_change_pct_24h > 0)
         - count(*) FILTER (WHERE price_change_pct_24h < 0) AS net
FROM q GROUP BY fetched_at ORDER BY fetched_at"""

SENTIMENT_HISTORY_SQL = HISTORY_PREFIX + """
SELECT fetched_at,
       CASE WHEN price_change_pct_24h > 5 THEN 'Up >5%'
            WHEN price_change_pct_24h > 0 THEN 'Up 0-5%'
            WHEN price_change_pct_24h = 0 THEN 'Flat'
            WHEN price_change_pct_24h > -5 THEN 'Down 0-5%'
            ELSE 'Down >5%' END AS bucket,
       count(*) AS assets
FROM q GROUP BY 1, 2 ORDER BY fetched_at, assets DESC, bucket"""

DOMINANCE_HISTORY_SQL = HISTORY_PREFIX + f"""
SELECT fetched_at, id, symbol,
       {_r('market_cap / nullif(sum(market_cap) OVER (PARTITION BY fetched_at), 0) * 100', 2)}
       AS dominance_pct
FROM q QUALIFY symbol IN ('BTC', 'ETH')"""

GAINERS_BY_CYCLE_SQL = HISTORY_PREFIX + f"""
SELECT fetched_at, symbol, name, {_r('price_change_pct_24h', 2)} AS change_24h_pct,
       {_r('current_price', 4)} AS price
FROM q WHERE price_change_pct_24h > 0
QUALIFY row_number() OVER (PARTITION BY fetched_at ORDER BY price_change_pct_24h DESC, id) <= 10"""

DASHBOARD_CARDS_HISTORY_SQL = HISTORY_PREFIX + "SELECT fetched_at, count(*) AS total_assets, " + (
    _CARD_TEXT.format(t=_r("sum(market_cap) / 1e12", 2))
) + f""" AS total_market_cap,
       count(*) FILTER (WHERE price_change_pct_24h > 0) AS advancers,
       count(*) FILTER (WHERE price_change_pct_24h < 0) AS decliners,
       {_r(_BTC_SHARE, 1)} AS dominance_pct
FROM q GROUP BY fetched_at ORDER BY fetched_at"""

NORMALIZE_QUOTES_SQL = HISTORY_PREFIX + "SELECT * FROM q"

#: Only rows that name their asset.
ASSET_PREFIX = HISTORY_PREFIX.replace("FROM market_quotes)", "FROM market_quotes WHERE id IS NOT NULL)")

RANK_MOVERS_SQL = ASSET_PREFIX + """,
stamps AS (SELECT DISTINCT fetched_at FROM q),
last2 AS (SELECT fetched_at, row_number() OVER (ORDER BY fetched_at DESC) AS k FROM stamps),
best AS (
  SELECT q.fetched_at, q.id, arg_min(struct_pack(r := market_cap_rank, s := symbol, n := name),
         struct_pack(r := market_cap_rank, s := symbol, n := name)) AS b
  FROM q WHERE market_cap_rank > 0 GROUP BY q.fetched_at, q.id),
now AS (SELECT id, b.r AS rank_now, b.s AS symbol, b.n AS name FROM best
        WHERE fetched_at = (SELECT fetched_at FROM last2 WHERE k = 1)),
prev AS (SELECT id, b.r AS rank_before FROM best
         WHERE fetched_at = (SELECT fetched_at FROM last2 WHERE k = 2))
SELECT symbol, name, rank_before, rank_now, rank_before - rank_now AS change
FROM now JOIN prev USING (id) WHERE rank_before <> rank_now
ORDER BY abs(rank_before - rank_now) DESC, id LIMIT 10"""

UNIVERSE_CHURN_SQL = ASSET_PREFIX + """,
m AS (
  SELECT fetched_at, id FROM (SELECT fetched_at, id, max(market_cap) AS market_cap FROM q GROUP BY ALL)
  QUALIFY row_number() OVER (PARTITION BY fetched_at ORDER BY market_cap DESC, id) <= 250),
c AS (SELECT fetched_at, lag(fetched_at) OVER (ORDER BY fetched_at) AS prev_at
      FROM (SELECT DISTINCT fetched_at FROM q))
SELECT c.fetched_at,
       (SELECT count(*) FROM m WHERE m.fetched_at = c.fetched_at) AS assets,
       CASE WHEN c.prev_at IS NULL THEN 0 ELSE (SELECT count(*) FROM m WHERE m.fetched_at = c.fetched_at
            AND m.id NOT IN (SELECT id FROM m p WHERE p.fetched_at = c.prev_at)) END AS entered,
       CASE WHEN c.prev_at IS NULL THEN 0 ELSE (SELECT count(*) FROM m p WHERE p.fetched_at = c.prev_at
            AND p.id NOT IN (SELECT id FROM m x WHERE x.fetched_at = c.fetched_at)) END AS "left"
FROM c ORDER BY c.fetched_at"""

ASSET_RETURNS_SQL = ASSET_PREFIX + f""",
p AS (
  SELECT fetched_at, id,
         arg_max(struct_pack(s := symbol, n := name, p := current_price),
                 struct_pack(c := market_cap, p := current_price, s := symbol, n := name)) AS b
  FROM q GROUP BY fetched_at, id),
c AS (SELECT fetched_at, lag(fetched_at) OVER (ORDER BY fetched_at) AS previous_at
      FROM (SELECT DISTINCT fetched_at FROM q))
SELECT now.fetched_at, now.id, now.b.s AS symbol, now.b.n AS name, prev.b.p AS price_before,
       now.b.p AS price_now,
       {_r("(now.b.p - prev.b.p) / nullif(prev.b.p, 0) * 100", 4)} AS return_pct
FROM p now JOIN c ON now.fetched_at = c.fetched_at
JOIN p prev ON prev.fetched_at = c.previous_at AND prev.id = now.id"""

PEG_WATCH_SQL = ASSET_PREFIX + f""",
a AS (
  SELECT fetched_at, id, unnest(max(struct_pack(market_cap, current_price, symbol, name, high_24h, low_24h)))
  FROM q GROUP BY fetched_at, id)
SELECT fetched_at, id, symbol, name, {_r("current_price", 4)} AS price,
       {_r("(high_24h - low_24h) / low_24h * 100", 2)} AS range_pct
FROM a WHERE abs(current_price - 1.0) <= 0.01 AND low_24h > 0
  AND (high_24h - low_24h) / low_24h * 100 > 1.0"""

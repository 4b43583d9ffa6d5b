"""Reference SQL (DuckDB dialect) for the time-series reports over ``market_quotes``."""

from __future__ import annotations

#: One quote per asset and cycle, with the price and cap of the cycle just before where the asset was quoted there too.
QUOTES_CTE = """WITH q AS (
  SELECT fetched_at, id, current_price AS price, coalesce(market_cap, 0) AS cap FROM market_quotes WHERE id IS NOT NULL AND current_price > 0
  QUALIFY row_number() OVER (PARTITION BY fetched_at, id ORDER BY landed_at DESC, position DESC, current_price DESC, coalesce(market_cap, 0) DESC) = 1),
c AS (SELECT fetched_at, lag(fetched_at) OVER (ORDER BY fetched_at) AS previous_at FROM (SELECT DISTINCT fetched_at FROM q)),
s AS (SELECT q.fetched_at, q.id, q.price / b.price AS growth, b.cap AS weight
  FROM q JOIN c USING (fetched_at) JOIN q b ON b.fetched_at = c.previous_at AND b.id = q.id)
"""

HOURLY_CANDLES_SQL = QUOTES_CTE + """SELECT id, date_trunc('hour', fetched_at) AS hour, arg_min(price, fetched_at) AS open, max(price) AS high,
  min(price) AS low, arg_max(price, fetched_at) AS close, count(*) AS quotes FROM q GROUP BY ALL"""

MARKET_INDEX_SQL = QUOTES_CTE + """, g AS (SELECT fetched_at, sum(weight * growth) / nullif(sum(weight), 0) AS growth, count(*) AS assets FROM s GROUP BY fetched_at)
SELECT fetched_at, 100 * product(coalesce(growth, 1)) OVER (ORDER BY fetched_at) AS index_level, coalesce(assets, 0) AS assets FROM c LEFT JOIN g USING (fetched_at)"""

ASSET_DRAWDOWNS_SQL = QUOTES_CTE + """, p AS (SELECT *, max(price) OVER (PARTITION BY id ORDER BY fetched_at) AS peak FROM q),
d AS (SELECT id, fetched_at AS trough_at, peak, (price - peak) / peak * 100 AS drawdown_pct FROM p
  QUALIFY row_number() OVER (PARTITION BY id ORDER BY (price - peak) / peak, fetched_at) = 1)
SELECT id, drawdown_pct, (SELECT min(fetched_at) FROM q WHERE q.id = d.id AND q.price = d.peak AND q.fetched_at <= d.trough_at) AS peak_at, trough_at FROM d"""

ASSET_RISK_SQL = QUOTES_CTE + """, m AS (SELECT fetched_at, sum(weight * (growth - 1)) / sum(weight) AS m FROM s GROUP BY fetched_at HAVING sum(weight) > 0),
r AS (SELECT id, growth - 1 AS r, m FROM s JOIN m USING (fetched_at))
SELECT id, count(*) AS returns, stddev_samp(r * 100) AS volatility_pct,
  CASE WHEN max(m) > min(m) THEN covar_pop(r, m) / var_pop(m) END AS beta,
  CASE WHEN max(m) > min(m) AND max(r) > min(r) THEN corr(r, m) END AS correlation FROM r GROUP BY id"""


CAP_CHANGE_DRIVERS_SQL = """WITH q AS (
  SELECT fetched_at, id, current_price AS price, market_cap AS cap FROM market_quotes
  WHERE id IS NOT NULL AND current_price > 0 AND isfinite(current_price) AND market_cap > 0 AND isfinite(market_cap)
  QUALIFY row_number() OVER (PARTITION BY fetched_at, id ORDER BY landed_at DESC, position DESC, current_price DESC, market_cap DESC) = 1),
c AS (SELECT fetched_at, lag(fetched_at) OVER (ORDER BY fetched_at) AS previous_at FROM (SELECT DISTINCT fetched_at FROM q)),
n AS (SELECT fetched_at, id, price, cap FROM q JOIN c USING (fetched_at) WHERE previous_at IS NOT NULL),
b AS (SELECT c.fetched_at, id, price, cap FROM q JOIN c ON q.fetched_at = c.previous_at),
e AS (SELECT fetched_at, coalesce(sum(n.cap), 0) - coalesce(sum(b.cap), 0) AS cap_change, coalesce(sum(b.cap * (n.price / b.price - 1)), 0) AS price_effect,
  coalesce(sum(n.cap - b.cap), 0) AS kept, coalesce(sum(n.cap) FILTER (b.cap IS NULL), 0) AS appeared, -coalesce(sum(b.cap) FILTER (n.cap IS NULL), 0) AS vanished
  FROM n FULL JOIN b USING (fetched_at, id) GROUP BY fetched_at)
SELECT fetched_at, round_even(cap_change, 0) + 0.0::DOUBLE AS cap_change, round_even(price_effect, 0) + 0.0::DOUBLE AS price_effect, round_even(kept - price_effect, 0) + 0.0::DOUBLE AS supply_effect,
  round_even(appeared, 0) + 0.0::DOUBLE AS appeared, round_even(vanished, 0) + 0.0::DOUBLE AS vanished FROM e"""

TREND_OUTCOMES_SQL = """WITH v AS (
  SELECT *, CASE WHEN isnan(price_change_percentage_24h) THEN 0 ELSE coalesce(price_change_percentage_24h, 0) END AS p24,
    CASE WHEN isnan(price_change_percentage_7d_in_currency) THEN 0 ELSE coalesce(price_change_percentage_7d_in_currency, 0) END AS p7,
    time_bucket(INTERVAL 10 MINUTE, fetched_at) AS slot
  FROM market_quotes WHERE id IS NOT NULL AND current_price > 0 AND isfinite(current_price)),
q AS (SELECT id, slot, current_price AS price, CASE WHEN p24 > 0 AND p7 < 0 THEN 'Recovery' WHEN p24 > 0 AND p7 > 0 THEN 'Uptrend'
    WHEN p24 < 0 AND p7 > 0 THEN 'Correction' ELSE 'Downtrend' END AS trend FROM v
  QUALIFY row_number() OVER (PARTITION BY id, slot ORDER BY fetched_at DESC, landed_at DESC, position DESC, current_price DESC, p24 DESC, p7 DESC) = 1)
SELECT a.trend, h.hours, count(*) AS quotes, avg((b.price - a.price) / a.price * 100) AS mean_change_pct, avg((b.price > a.price)::INT) * 100 AS rose_pct
FROM q a CROSS JOIN (VALUES (1), (6), (24)) h(hours) JOIN q b ON b.id = a.id AND b.slot = a.slot + to_hours(h.hours) GROUP BY a.trend, h.hours"""

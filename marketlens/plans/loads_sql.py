"""Reference SQL (DuckDB dialect) for the landing, loading and audit jobs.

Each constant is a complete query over the tables registered as views under
their own names; the tests run it in DuckDB and compare it with the job.
"""

from __future__ import annotations

from marketlens.plans.reference_sql import HISTORY_PREFIX, NORMALIZED_QUOTES_CTE

_SNAPSHOT_COLUMNS = (
    "id, symbol, name, current_price, market_cap, market_cap_rank, total_volume, high_24h, "
    "low_24h, price_change_24h, price_change_pct_24h, price_change_pct_7d, circulating_supply, "
    "ath, ath_change_pct, fetched_at"
)

_LANDED_NUMBERS = [
    "current_price", "market_cap", "total_volume", "high_24h", "low_24h", "price_change_24h",
    "price_change_pct_24h", "price_change_pct_7d", "circulating_supply", "ath", "ath_change_pct",
]

# Typed fields and a per-line state for landing_records.
PARSED_LANDING_CTE = (
    "v AS (\n  SELECT file_name, line_no, landed_at, trim(line) = '[]' AS is_empty,\n"
    "         CASE WHEN json_valid(line) THEN line END AS line\n  FROM landing_records),\n"
    "p AS (\n  SELECT file_name, line_no, landed_at, is_empty,\n"
    "         coalesce(json_type(line) = 'OBJECT', false) AS is_object,\n"
    "         json_extract_string(line, '$.id') AS id,\n"
    "         json_extract_string(line, '$.symbol') AS symbol,\n"
    "         json_extract_string(line, '$.name') AS name,\n"
    + "".join(
        f"         TRY_CAST(json_extract_string(line, '$.{c}') AS DOUBLE) AS {c},\n"
        for c in _LANDED_NUMBERS
    )
    + "         TRY_CAST(trunc(TRY_CAST(json_extract_string(line, '$.market_cap_rank') AS DOUBLE))"
    " AS BIGINT) AS market_cap_rank,\n"
    "         timezone('UTC', try_strptime(json_extract_string(line, '$.fetched_at'),"
    " '%Y-%m-%d %H:%M:%S')::TIMESTAMP) AS fetched_at\n"
    "  FROM v),\n"
    "l AS (\n  SELECT *, CASE WHEN is_empty THEN 'empty'\n"
    "    WHEN coalesce(is_object, false) AND id IS NOT NULL AND symbol IS NOT NULL AND name IS NOT NULL"
    + "".join(f" AND {c} IS NOT NULL" for c in _LANDED_NUMBERS)
    + " AND market_cap_rank IS NOT NULL AND fetched_at IS NOT NULL THEN 'record'\n"
    "    ELSE 'bad' END AS line_state\n  FROM p),\n"
    "f AS (\n  SELECT file_name, count(*) AS lines, min(landed_at) AS landed_at,\n"
    "         count(*) FILTER (WHERE line_state = 'record') AS records,\n"
    "         CASE WHEN count(*) FILTER (WHERE line_state = 'empty') = count(*) THEN 'empty'\n"
    "              WHEN count(*) FILTER (WHERE line_state <> 'record') > 0 THEN 'bad'\n"
    "              ELSE 'ok' END AS verdict,\n"
    "         min(line_no) FILTER (WHERE line_state <> 'record') AS first_nonrecord\n"
    "  FROM l GROUP BY file_name)\n"
)

LANDING_FILE_VALIDATION_SQL = "WITH " + PARSED_LANDING_CTE + """
SELECT file_name, lines, verdict,
       CASE WHEN verdict = 'bad' THEN first_nonrecord END::INTEGER AS first_bad_line
FROM f"""

CONFORM_LANDING_SQL = "WITH " + PARSED_LANDING_CTE + f"""
SELECT file_name, line_no, {_SNAPSHOT_COLUMNS}
FROM l WHERE line_state = 'record' AND file_name IN (SELECT file_name FROM f WHERE verdict = 'ok')"""

LOAD_AUDIT_SQL = "WITH " + PARSED_LANDING_CTE + """,
a AS (
  SELECT file_name, landed_at, verdict IN ('ok', 'empty') AS loaded,
         CASE WHEN verdict = 'ok' THEN records WHEN verdict = 'empty' THEN 0 END AS rows_in
  FROM f)
SELECT x.file_name,
       coalesce((SELECT y.rows_in FROM a y
                 WHERE y.loaded AND (y.landed_at, y.file_name) < (x.landed_at, x.file_name)
                 ORDER BY y.landed_at DESC, y.file_name DESC LIMIT 1), 0) AS rows_before,
       x.rows_in,
       coalesce((SELECT y.rows_in FROM a y
                 WHERE y.loaded AND (y.landed_at, y.file_name) <= (x.landed_at, x.file_name)
                 ORDER BY y.landed_at DESC, y.file_name DESC LIMIT 1), 0) AS rows_after,
       x.loaded
FROM a x"""

LOAD_LANDED_SNAPSHOT_SQL = "WITH " + PARSED_LANDING_CTE + f""",
last_file AS (
  SELECT file_name FROM f WHERE verdict IN ('ok', 'empty')
  ORDER BY landed_at DESC, file_name DESC LIMIT 1)
SELECT {_SNAPSHOT_COLUMNS} FROM l
WHERE line_state = 'record' AND file_name IN (SELECT file_name FROM last_file)"""

TOP_UNIVERSE_SQL = HISTORY_PREFIX + """
SELECT * FROM q
QUALIFY row_number() OVER (PARTITION BY fetched_at ORDER BY market_cap DESC, id) <= 250"""

UPSERT_LATEST_QUOTES_SQL = "WITH " + NORMALIZED_QUOTES_CTE.replace(
    "fetched_at\n  FROM market_quotes)",
    "fetched_at, landed_at, position\n  FROM market_quotes WHERE id IS NOT NULL)",
) + f"""
SELECT {_SNAPSHOT_COLUMNS} FROM q
QUALIFY row_number() OVER (PARTITION BY id ORDER BY fetched_at DESC, landed_at DESC, position DESC) = 1"""

FETCH_PAGE_AUDIT_SQL = """
WITH stored AS (SELECT request_id, count(*) AS n FROM market_quotes GROUP BY request_id)
SELECT r.cycle_at, r.page, count(*) AS attempts,
       bool_or(coalesce(r.status_code = 200, false)) AS succeeded,
       (array_agg(r.status_code ORDER BY r.attempt DESC))[1] AS last_status,
       max(r.rows_returned) FILTER (WHERE r.status_code = 200) AS rows_returned,
       coalesce(sum(s.n), 0)::BIGINT AS rows_stored
FROM fetch_requests r LEFT JOIN stored s USING (request_id)
GROUP BY r.cycle_at, r.page"""

MISSING_CYCLES_SQL = """
WITH slots AS (
  SELECT unnest(generate_series(min(cycle_at), max(cycle_at), INTERVAL 10 MINUTE)) AS cycle_at
  FROM fetch_requests),
pages AS (
  SELECT cycle_at, page, bool_or(coalesce(status_code = 200, false)) AS ok
  FROM fetch_requests GROUP BY cycle_at, page),
per_cycle AS (
  SELECT cycle_at, count(*) AS pages_requested, count(*) FILTER (WHERE ok) AS pages_ok
  FROM pages GROUP BY cycle_at)
SELECT s.cycle_at, coalesce(pages_requested, 0) AS pages_requested, coalesce(pages_ok, 0) AS pages_ok
FROM slots s LEFT JOIN per_cycle USING (cycle_at)
WHERE coalesce(pages_ok, 0) < coalesce(pages_requested, 0) OR pages_requested IS NULL"""

LATE_CYCLES_SQL = """
WITH c AS (SELECT fetched_at, min(landed_at) AS first_landed FROM market_quotes GROUP BY fetched_at)
SELECT i.fetched_at, i.first_landed, count(*) AS newer_before
FROM c i JOIN c j ON j.fetched_at > i.fetched_at AND j.first_landed < i.first_landed
GROUP BY i.fetched_at, i.first_landed"""

DUPLICATE_QUOTES_SQL = """
SELECT fetched_at, id, count(*) AS copies, count(DISTINCT current_price) AS versions
FROM market_quotes WHERE id IS NOT NULL GROUP BY fetched_at, id HAVING count(*) > 1"""

_LANDED_ROWS_CTE = """ok_cycles AS (
  SELECT cycle_at FROM (
    SELECT cycle_at, page, bool_or(coalesce(status_code = 200, false)) AS ok
    FROM fetch_requests GROUP BY cycle_at, page)
  GROUP BY cycle_at HAVING bool_and(ok)),
ok_requests AS (
  SELECT request_id, cycle_at FROM fetch_requests
  WHERE status_code = 200 AND cycle_at IN (SELECT cycle_at FROM ok_cycles)),
landed AS (
  SELECT m.*, o.cycle_at FROM market_quotes m JOIN ok_requests o USING (request_id))"""

LAND_MARKET_CYCLES_SQL = "WITH " + _LANDED_ROWS_CTE + ",\n" + NORMALIZED_QUOTES_CTE.replace(
    "FROM market_quotes)", "FROM landed)"
) + f"\nSELECT {_SNAPSHOT_COLUMNS} FROM q"

FETCH_AND_LOAD_CYCLES_SQL = "WITH " + _LANDED_ROWS_CTE + ",\n" + NORMALIZED_QUOTES_CTE.replace(
    "fetched_at\n  FROM market_quotes)",
    "fetched_at, cycle_at\n  FROM landed)",
) + f"\nSELECT {_SNAPSHOT_COLUMNS} FROM q WHERE cycle_at = (SELECT max(cycle_at) FROM q)"

APPEND_HISTORY_BATCH_SQL = HISTORY_PREFIX + f"""
SELECT {_SNAPSHOT_COLUMNS} FROM snapshot_history
WHERE fetched_at NOT IN (SELECT DISTINCT fetched_at FROM market_quotes)
UNION ALL
SELECT {_SNAPSHOT_COLUMNS} FROM q"""

CURATE_HISTORY_SQL = "WITH " + NORMALIZED_QUOTES_CTE.replace("fetched_at\n", "fetched_at, landed_at, position\n") + f""",
a AS (SELECT {_SNAPSHOT_COLUMNS}, landed_at, position FROM q UNION ALL
  SELECT {_SNAPSHOT_COLUMNS}, NULL, NULL FROM snapshot_history WHERE fetched_at NOT IN (SELECT fetched_at FROM market_quotes))
SELECT {_SNAPSHOT_COLUMNS} FROM a WHERE id <> 'unknown'
QUALIFY row_number() OVER (PARTITION BY id, fetched_at ORDER BY landed_at DESC NULLS LAST, position DESC NULLS LAST,
  {", ".join(f"{c} DESC" for c in _SNAPSHOT_COLUMNS.split(", "))}) = 1"""

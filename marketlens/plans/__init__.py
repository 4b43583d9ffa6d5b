"""Runnable jobs: each reads a data folder and returns its result DataFrame.

- ``reports``: questions over ``market_quotes`` (newest cycle and history)
- ``loads``: landing, loading, history appends, audits and dashboard refresh
- ``reference_sql`` / ``loads_sql``: DuckDB SQL stating what the jobs return
"""

"""marketlens: Spark jobs for periodic market snapshots.

Quotes for the largest assets by market capitalisation arrive in 10-minute
cycles. The package normalises them to a fixed 16-field schema, lands and
loads them (batch or Structured Streaming), keeps the latest snapshot and the
cycle history in Parquet, and answers market questions as plain
``DataFrame -> DataFrame`` operators: rankings, dominance, gainers and losers,
sentiment and trend, volume and turnover, daily range, distance from the
all-time high, breadth over time, and the datasets behind a dashboard.
"""

__all__ = ["functions", "operators", "plans", "sinks", "sources", "streaming"]

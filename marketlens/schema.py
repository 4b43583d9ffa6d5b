"""Fixed schemas of raw quotes, snapshots and landed records."""

from __future__ import annotations

from pyspark.sql import types as T

# Snapshot columns in table order, with their Spark types.
SNAPSHOT_FIELDS: list[tuple[str, T.DataType]] = [
    ("id", T.StringType()),
    ("symbol", T.StringType()),
    ("name", T.StringType()),
    ("current_price", T.DoubleType()),
    ("market_cap", T.DoubleType()),
    ("market_cap_rank", T.LongType()),
    ("total_volume", T.DoubleType()),
    ("high_24h", T.DoubleType()),
    ("low_24h", T.DoubleType()),
    ("price_change_24h", T.DoubleType()),
    ("price_change_pct_24h", T.DoubleType()),
    ("price_change_pct_7d", T.DoubleType()),
    ("circulating_supply", T.DoubleType()),
    ("ath", T.DoubleType()),
    ("ath_change_pct", T.DoubleType()),
    ("fetched_at", T.TimestampType()),
]

SNAPSHOT_COLUMNS: list[str] = [name for name, _ in SNAPSHOT_FIELDS]

SNAPSHOT_SCHEMA = T.StructType([T.StructField(n, t, True) for n, t in SNAPSHOT_FIELDS])

# Snapshot columns whose raw quote key has another name.
RAW_KEY_FOR: dict[str, str] = {
    "price_change_pct_24h": "price_change_percentage_24h",
    "price_change_pct_7d": "price_change_percentage_7d_in_currency",
    "ath_change_pct": "ath_change_percentage",
}

# The eleven measures that default to 0.0 when missing.
MEASURE_COLUMNS: list[str] = [
    n for n, t in SNAPSHOT_FIELDS if isinstance(t, T.DoubleType)
]

# Raw quote keys a fetch keeps; every other key of the API object is ignored.
RAW_QUOTE_KEYS: list[str] = [
    RAW_KEY_FOR.get(n, n) for n in SNAPSHOT_COLUMNS if n != "fetched_at"
]

RAW_QUOTE_SCHEMA = T.StructType(
    [
        T.StructField(RAW_KEY_FOR.get(n, n), t, True)
        for n, t in SNAPSHOT_FIELDS
        if n != "fetched_at"
    ]
)

# Text layout of fetched_at in landed records (always UTC).
LANDING_TIME_FORMAT = "yyyy-MM-dd HH:mm:ss"

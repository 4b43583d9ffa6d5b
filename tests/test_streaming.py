"""Streaming ingest and per-cycle stream statistics on small made-up files."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from marketlens.operators.normalize import normalize_quotes
from marketlens.schema import SNAPSHOT_SCHEMA
from marketlens.streaming.cycle_stats import cycle_stats, read_cycle_stats, start_cycle_stats
from tests.conftest import same_multiset
from tests.test_landing import record

BASE = dt.datetime(2026, 3, 5, 0, 0, 0)


def write_file(folder: str, name: str, lines: list[str], landed_minutes: int) -> None:
    os.makedirs(folder, exist_ok=True)
    path = os.path.join(folder, name)
    with open(path, "w") as fh:
        fh.write("\n".join(lines) + "\n")
    t = (BASE + dt.timedelta(minutes=landed_minutes)).replace(tzinfo=dt.timezone.utc).timestamp()
    os.utime(path, (t, t))


def landing_case(root: str) -> None:
    """Made-up landed files: two good cycles, a copy, a late older cycle,
    a bad file and an empty batch, in landing order."""
    a = "2026-03-05 00:00:05"
    b = "2026-03-05 00:10:05"
    old = "2026-03-04 22:00:05"
    write_file(f"{root}/c1", "p1.json", [record(1, a), record(2, a)], 1)
    write_file(f"{root}/c2", "p1.json", [record(1, b), record(2, b), record(3, b)], 11)
    write_file(f"{root}/c3", "p1.json", ["[]"], 12)
    solo = "2026-03-05 00:05:05"
    write_file(f"{root}/c4", "p1.json", [record(4, solo), record(5, solo, current_price="abc")], 13)
    write_file(f"{root}/c2b", "p2.json", [record(1, b), record(2, b), record(3, b)], 14)
    write_file(f"{root}/c0", "p1.json", [record(9, old)], 15)


def seed(spark):
    stamp = dt.datetime(2026, 3, 4, 21, 50, 0)
    row = ("seed", "S", "Seed", 1.0, 1.0, 1, 1.0, 1.0, 1.0, 0.0, 0.0, 0.0, 1.0, 1.0, 0.0, stamp)
    return spark.createDataFrame([row, row], SNAPSHOT_SCHEMA)


def expected_history():
    return sorted(["seed", "seed", "asset-1", "asset-2", "asset-1", "asset-2", "asset-3", "asset-9"])


def test_cycle_stats_stream_equals_batch(spark, scratch):
    rows = []
    for k in range(6):
        stamp = BASE + dt.timedelta(minutes=10 * k)
        landed = stamp + dt.timedelta(minutes=1 if k != 2 else 45)
        for i in range(5):
            p24 = None if i == 4 else float(i - 2)
            rows.append((stamp, landed, f"a{i}", 100.0 * (i + 1), p24))
    quotes = spark.createDataFrame(
        rows, "fetched_at timestamp, landed_at timestamp, id string, market_cap double, "
        "price_change_percentage_24h double",
    )
    src = f"{scratch}/quotes"
    quotes.withColumn("landing_batch", F.date_format("landed_at", "yyyyMMddHHmm")).write.partitionBy(
        "landing_batch"
    ).parquet(src)
    checkpoint, out = f"{scratch}/ckpt", f"{scratch}/stats"
    q = start_cycle_stats(spark, f"{src}/landing_batch=*/*.parquet", quotes.schema, out, checkpoint, 1)
    q.awaitTermination()
    streamed = read_cycle_stats(spark, out)
    batch = cycle_stats(normalize_quotes(quotes))
    assert same_multiset(streamed.collect(), batch.select(*streamed.columns).collect())
    q = start_cycle_stats(spark, f"{src}/landing_batch=*/*.parquet", quotes.schema, out, checkpoint, 1)
    q.awaitTermination()
    assert same_multiset(read_cycle_stats(spark, out).collect(), streamed.collect())

"""Atomic snapshot replacement and cycle-keyed history writes."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from marketlens.schema import SNAPSHOT_SCHEMA
from marketlens.sinks.tables import read_history, read_snapshot, replace_snapshot, write_history


def rows(spark, stamp, ids):
    data = [(f"a{i}", "S", "N", 1.0, 10.0 * i, i, 1.0, 1.0, 1.0, 0.0, 0.0, 0.0, 1.0, 1.0, 0.0, stamp)
            for i in ids]
    return spark.createDataFrame(data, SNAPSHOT_SCHEMA)


def test_failed_replacement_keeps_previous_snapshot(spark, scratch):
    root = f"{scratch}/snapshot"
    s1 = dt.datetime(2026, 1, 1, 0, 0)
    replace_snapshot(rows(spark, s1, [1, 2]), root)
    broken = rows(spark, s1, [3]).withColumn("market_cap", F.raise_error(F.lit("bad value")))
    with pytest.raises(Exception):
        replace_snapshot(broken, root)
    assert sorted(r["id"] for r in read_snapshot(spark, root).collect()) == ["a1", "a2"]
    replace_snapshot(rows(spark, s1, []), root)
    assert read_snapshot(spark, root).count() == 0


def test_history_replaces_reloaded_cycles_only(spark, scratch):
    root = f"{scratch}/history"
    c1, c2 = dt.datetime(2026, 1, 1, 0, 0), dt.datetime(2026, 1, 1, 0, 10)
    write_history(rows(spark, c1, [1, 2]).unionByName(rows(spark, c2, [1])), root)
    write_history(rows(spark, c2, [5, 6, 7]), root)
    write_history(rows(spark, c2, [5, 6, 7]), root)
    got = read_history(spark, root).groupBy("fetched_at").count().orderBy("fetched_at").collect()
    assert [(r[0], r[1]) for r in got] == [(c1, 2), (c2, 3)]


def test_latest_cycle_from_partition_folders(spark, scratch):
    from marketlens.sinks.tables import read_latest_cycle

    root = f"{scratch}/history"
    assert read_latest_cycle(spark, root).count() == 0
    c1 = dt.datetime(2026, 1, 1, 23, 50)
    c2 = dt.datetime(2026, 1, 2, 0, 0)
    c3 = dt.datetime(2026, 1, 2, 9, 10)
    batch = rows(spark, c1, [1]).unionByName(rows(spark, c3, [1, 2])).unionByName(rows(spark, c2, [3]))
    write_history(batch, root)
    got = read_latest_cycle(spark, root)
    assert sorted(r["id"] for r in got.collect()) == ["a1", "a2"]
    assert {r["fetched_at"] for r in got.collect()} == {c3}


def test_history_keeps_stamps_within_one_second_apart(spark, scratch):
    root = f"{scratch}/history"
    a = dt.datetime(2026, 1, 1, 0, 0, 0, 250000)
    b = dt.datetime(2026, 1, 1, 0, 0, 0, 750000)
    write_history(rows(spark, a, [1]), root)
    write_history(rows(spark, b, [2]), root)
    assert sorted(r["fetched_at"] for r in read_history(spark, root).collect()) == [a, b]

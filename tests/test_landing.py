"""Landed-file parsing, verdicts and the replacing loader."""

from __future__ import annotations

import datetime as dt
import json

from marketlens.plans.loads import file_load_audit, load_landed_files

T0 = dt.datetime(2026, 3, 5, 0, 0, 0)


def record(i: int, stamp: str = "2026-03-05 00:00:05", **over) -> str:
    # A made-up landed record; fields follow the snapshot schema.
    rec = {
        "id": f"asset-{i}", "symbol": "AS", "name": f"Asset {i}", "current_price": 1.5 * i,
        "market_cap": 1000.0 * i, "market_cap_rank": i, "total_volume": 10.0, "high_24h": 2.0,
        "low_24h": 1.0, "price_change_24h": 0.1, "price_change_pct_24h": 1.0,
        "price_change_pct_7d": -1.0, "circulating_supply": 5.0, "ath": 3.0, "ath_change_pct": -10.0,
        "fetched_at": stamp,
    }
    rec.update(over)
    return json.dumps(rec)


def lines_frame(spark, files):
    rows = []
    for k, (name, lines) in enumerate(files):
        for n, line in enumerate(lines, start=1):
            rows.append((name, n, line, T0 + dt.timedelta(minutes=k)))
    return spark.createDataFrame(rows, "file_name string, line_no int, line string, landed_at timestamp")


def test_replacing_loader_audit_and_final_table(spark, scratch):
    files = [
        ("a.json", [record(1), record(2), record(3)]),
        ("b.json", [record(1), record(2, current_price="abc")]),
        ("c.json", ["[]"]),
        ("d.json", [record(7, stamp="2026-03-04 23:50:00")]),
        ("e.json", [record(8)[:30]]),
    ]
    lines = lines_frame(spark, files)
    audit = {r["file_name"]: tuple(r)[1:] for r in file_load_audit(lines).collect()}
    assert audit == {
        "a.json": (0, 3, 3, True),
        "b.json": (3, None, 3, False),
        "c.json": (3, 0, 0, True),
        "d.json": (0, 1, 1, True),
        "e.json": (1, None, 1, False),
    }
    # The older cycle in d.json was loaded last among the good files, so it wins.
    assert [r["id"] for r in load_landed_files(lines, scratch).collect()] == ["asset-7"]
    assert {r["file_name"]: tuple(r)[1:] for r in spark.read.parquet(f"{scratch}/_audit").collect()} == audit


def test_conform_casts_or_fails(spark):
    import pytest

    from marketlens.operators.normalize import conform
    from marketlens.sinks.tables import load_audit

    df = spark.createDataFrame(
        [("a", "A", "x", "2.5", "3.0", "2026-03-05 00:00:05")],
        "id string, symbol string, name string, current_price string, market_cap_rank string, "
        "fetched_at string",
    )
    row = conform(df).first()
    assert row["current_price"] == 2.5 and row["market_cap_rank"] == 3
    assert row["fetched_at"] == dt.datetime(2026, 3, 5, 0, 0, 5)
    broken = df.withColumn("current_price", __import__("pyspark.sql.functions", fromlist=["lit"]).lit("abc"))
    with pytest.raises(Exception, match="does not cast"):
        conform(broken).collect()
    audit = load_audit(df, df.limit(0), df).first()
    assert tuple(audit) == (1, 0, 1)

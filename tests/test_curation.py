"""Curated history: which row stays, what is counted, and that a second pass changes nothing."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Observation

from marketlens.operators.curation import curate
from marketlens.operators.normalize import normalize_quotes
from marketlens.schema import RAW_QUOTE_SCHEMA, SNAPSHOT_COLUMNS
from tests.conftest import same_multiset

DAY = dt.datetime(2026, 3, 2)


def test_rows_are_chosen_counted_and_stable(spark):
    # Made-up quotes: (id, price, cycle, landed after so many minutes, position)
    quotes = [("a", 1.0, 0, 1, 0), ("a", 2.0, 0, 1, 7), ("a", 3.0, 0, 0, 9), ("a", 2.0, 0, 1, 7), (None, 9.0, 0, 1, 1), ("unknown", 9.0, 0, 1, 1), ("b", None, 1, 1, 0)]
    schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in RAW_QUOTE_SCHEMA) + ", fetched_at timestamp, landed_at timestamp, position int"
    at = lambda minutes: DAY + dt.timedelta(minutes=minutes)
    blank = dict.fromkeys(f.name for f in RAW_QUOTE_SCHEMA)
    raw = spark.createDataFrame([{**blank, "id": i, "current_price": p, "fetched_at": at(c), "landed_at": at(c + m), "position": n} for i, p, c, m, n in quotes], schema)
    # Stored rows: one of a cycle that was quoted, a repeat, and a tie that the greater price decides.
    old = normalize_quotes(raw.filter("id = 'a'")).drop("fetched_at", "current_price").limit(1)
    stored = old.crossJoin(spark.createDataFrame([(5.0, at(0)), (5.0, at(-10)), (5.0, at(-10)), (4.0, at(-10))], "current_price double, fetched_at timestamp")).select(*SNAPSHOT_COLUMNS)
    report = Observation("test")
    rows = curate(stored, raw, report).collect()
    assert sorted((r.id, r.current_price, r.fetched_at) for r in rows) == [("a", 2.0, at(0)), ("a", 5.0, at(-10)), ("b", 0.0, at(1))]
    assert report.get == {"rows_read": 11, "without_id": 2, "replaced_cycles": 1, "rows_kept": 3, "rows_merged": 5}
    assert same_multiset(curate(spark.createDataFrame(rows, stored.schema), raw.limit(0)).collect(), rows)

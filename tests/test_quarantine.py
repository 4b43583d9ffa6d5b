"""Contradictory quotes against the rules in plain Python, over given and made-up rows."""

from __future__ import annotations

import os
from collections import Counter
from math import inf, isfinite, nan

from pyspark.sql import functions as F

from marketlens.operators.quarantine import with_reasons
from marketlens.plans.loads import quarantine_quotes_job
from marketlens.sources.tables import read_table
from tests.conftest import data_dir

FIELDS = ["id", "current_price", "low_24h", "high_24h", "ath", "market_cap", "circulating_supply", "price_change_24h", "price_change_percentage_24h"]


def broken_rules(asset, price, low, high, ath, cap, supply, change, percent) -> str:
    # In Python too, a comparison with NaN is false.
    low, high, ath, cap, supply, change, percent = (nan if x is None else x for x in (low, high, ath, cap, supply, change, percent))
    found = [] if asset else ["id"]
    if price is None or not isfinite(price) or not price > 0:
        return ",".join([*found, "price"])
    before = price - change
    implied = change / before * 100 if before else nan
    worth = price * supply
    checks = {"range": price < low or price > high, "ath": price > ath, "cap": abs(cap - worth) > worth * 0.01, "change": before <= 0 or abs(percent - implied) > 0.1}
    return ",".join(found + [name for name, broken in checks.items() if broken])


def test_rules_on_odd_rows(spark):
    sound = ("a", 10.0, 9.0, 11.0, 12.0, 1000.0, 100.0, 1.0, 100 / 9)
    rows = [sound] + [sound[:i] + (value,) + sound[i + 1:] for i in range(1, 9) for value in (None, nan, inf, -inf, 0.0, -1.0, 10.0, 20.0)]
    rows += [(None, *sound[1:]), ("", None, *sound[2:]), (" ", *sound[1:])]
    df = spark.createDataFrame(rows, ", ".join(["id string", *[f"{c} double" for c in FIELDS[1:]]]))
    got = with_reasons(df).collect()
    assert [r.reasons for r in got] == [broken_rules(*r) for r in rows] and got[0].reasons == "" and got[0].quarantined is False


def test_every_quote_is_stored_once(spark):
    for folder in filter(os.path.isdir, map(data_dir, ("sf0.001", "odd"))):
        quotes = read_table(spark, folder, "market_quotes").select("request_id", "position", "fetched_at", *FIELDS).collect()
        want = Counter((r.request_id, r.position, r.id, r.fetched_at, reasons) for r in quotes if (reasons := broken_rules(*r[3:])))
        got = quarantine_quotes_job(spark, folder)
        assert Counter(map(tuple, got.collect())) == want and want
        root = os.path.dirname(os.path.dirname(got.inputFiles()[0]))
        stored = spark.read.parquet(root)
        assert stored.count() == len(quotes) and stored.filter(F.col("quarantined").cast("boolean") != (F.col("reasons") != "")).count() == 0

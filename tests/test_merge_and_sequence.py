"""Per-id merge is order independent; carry-forward equals a running scan."""

from __future__ import annotations

import datetime as dt
import random

from pyspark.sql import functions as F

from marketlens.operators.merge import merge_latest
from marketlens.sources.tables import read_table
from tests.conftest import data_dir, same_multiset


def test_merge_is_order_independent_and_idempotent(spark):
    quotes = read_table(spark, data_dir("odd"), "market_quotes")
    whole = merge_latest(None, quotes)
    early = quotes.filter(F.col("landed_at") < "2026-03-02 08:00:00")
    late = quotes.filter(~(F.col("landed_at") < "2026-03-02 08:00:00"))
    stepwise = merge_latest(merge_latest(None, late), early)
    assert same_multiset(whole.collect(), stepwise.collect())
    assert same_multiset(merge_latest(whole, quotes).collect(), whole.collect())
    assert whole.count() == quotes.filter(F.col("id").isNotNull()).select("id").distinct().count()

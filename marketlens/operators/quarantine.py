"""Quotes whose own numbers contradict each other."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _above(a: Column, b: Column) -> Column:
    """``a > b``; false where either is null or NaN."""
    return F.coalesce(~F.isnan(a) & ~F.isnan(b) & (a > b), F.lit(False))


def breach_reasons(tolerance: float = 0.01, points: float = 0.1) -> Column:
    """The rules that a raw quote breaks, joined by commas; empty for a sound one.

    ``id``: it has none. ``price``: it has no finite price above 0, and no other rule of these applies. ``range``: the price lies
    outside the day's low and high. ``ath``: it is above the all-time high. ``cap``: the cap differs from price times
    supply by more than ``tolerance``. ``change``: the price a day before, as the change implies it, isn't above 0, or the
    change in percent differs from the implied one by more than ``points``. Missing values break no rule.
    """
    price, cap, change, zero = F.col("current_price"), F.col("market_cap"), F.col("price_change_24h"), F.lit(0.0)
    priced = _above(price, zero) & (price < float("inf"))
    worth = price * F.col("circulating_supply")
    before = price - change
    implied = F.try_divide(change, before) * 100
    rules = {
        "range": _above(F.col("low_24h"), price) | _above(price, F.col("high_24h")),
        "ath": _above(price, F.col("ath")),
        "cap": _above(F.abs(cap - worth), worth * tolerance),
        "change": F.coalesce(~F.isnan(before) & (before <= 0), F.lit(False)) | _above(F.abs(F.col("price_change_percentage_24h") - implied), F.lit(points)),
    }
    return F.concat_ws(
        ",", F.when(F.coalesce(F.col("id") == "", F.lit(True)), "id"), F.when(~priced, "price"),
        *[F.when(priced & broken, name) for name, broken in rules.items()])


def with_reasons(quotes: DataFrame) -> DataFrame:
    """``quotes`` with ``reasons`` (see :func:`breach_reasons`) and ``quarantined``, whether there are any."""
    return quotes.withColumn("reasons", breach_reasons()).withColumn("quarantined", F.col("reasons") != "")

"""Time series over the quote history: candles, a market index, drawdowns and risk per asset.

All start from one quote per asset and cycle. Nothing needs an asset's or the market's whole
history in one task: candles and risk are aggregates that tasks add up in
part, and values that run along time do so within a day, with one row per day
carrying them on.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketlens.functions.exprs import round_half_even, trend_label
from marketlens.operators.movement import previous_cycles
from marketlens.operators.sequence import running_product


def cycle_quotes(quotes: DataFrame) -> DataFrame:
    """One quote per asset and cycle: ``fetched_at``, ``id``, ``price`` and ``cap`` (0 if missing).

    ``quotes`` are raw quote rows. Of repeats the one that landed last stays, then
    the one furthest down the page, then the greatest price and cap. Rows without an id
    or a positive price are left out.
    """
    best = F.max(F.struct("landed_at", "position", "current_price", F.coalesce("market_cap", F.lit(0.0)).alias("cap")))
    return (
        quotes.filter(F.col("id").isNotNull() & (F.col("current_price") > 0))
        .groupBy("fetched_at", "id").agg(best.alias("best"))
        .select("fetched_at", "id", F.col("best.current_price").alias("price"), F.col("best.cap").alias("cap"))
    )


def hourly_candles(quotes: DataFrame) -> DataFrame:
    """First, greatest, least and last price of every asset and hour, and in how many cycles it was quoted."""
    return (
        cycle_quotes(quotes).groupBy("id", F.date_trunc("hour", "fetched_at").alias("hour"))
        .agg(
            F.min_by("price", "fetched_at").alias("open"), F.max("price").alias("high"), F.min("price").alias("low"),
            F.max_by("price", "fetched_at").alias("close"), F.count("*").alias("quotes"),
        )
    )


def price_steps(quotes: DataFrame) -> DataFrame:
    """``fetched_at``, ``id``, ``growth`` and ``weight`` of assets quoted both in a cycle and in the one just before.

    ``quotes`` are the rows of :func:`cycle_quotes`. ``growth`` is the price divided by that before, ``weight`` the cap before.
    """
    following = previous_cycles(quotes).filter(F.col("previous_at").isNotNull())
    before = quotes.withColumnRenamed("fetched_at", "previous_at").join(following, "previous_at").select(
        "fetched_at", "id", F.col("price").alias("price_before"), F.col("cap").alias("weight"))
    return quotes.join(before, ["fetched_at", "id"]).select(
        "fetched_at", "id", (F.col("price") / F.col("price_before")).alias("growth"), "weight")


def market_index(quotes: DataFrame, base: float = 100.0) -> DataFrame:
    """Cap-weighted index per cycle: ``fetched_at``, ``index_level`` and ``assets``, the number of assets behind its last step.

    The level starts at ``base`` and grows from cycle to cycle with the assets quoted in both,
    weighted by their caps in the first of the two. An asset or page that is missing from a
    cycle therefore doesn't move it. Without any weight it stays as it was.
    """
    rows = cycle_quotes(quotes)
    total = F.sum("weight")
    steps = price_steps(rows).groupBy("fetched_at").agg(
        F.when(total > 0, F.sum(F.col("weight") * F.col("growth")) / total).alias("growth"), F.count("*").alias("assets"))
    cycles = rows.select("fetched_at").distinct().join(steps, "fetched_at", "left").select(
        "fetched_at", F.coalesce("growth", F.lit(1.0)).alias("growth"), F.coalesce("assets", F.lit(0)).cast("long").alias("assets"),
        F.to_date("fetched_at").alias("day"))
    return running_product(cycles, "growth", "level", ["fetched_at"], "day").select(
        "fetched_at", (F.col("level") * base).alias("index_level"), "assets")


def asset_drawdowns(quotes: DataFrame, block: str = "day") -> DataFrame:
    """Per asset the deepest fall from an earlier peak, in percent, with the times of peak and trough.

    Of equal falls the earliest counts, of equal peaks too. An asset that never fell has 0 and its first quote's time.
    Peaks are followed within each ``block`` of time (a unit of ``date_trunc``); the highest of the blocks before is carried in.
    """
    rows = cycle_quotes(quotes).withColumn("block", F.date_trunc(block, "fetched_at"))
    # The greatest of these is the highest price, and the earliest of equals.
    peak = F.struct("price", (-F.unix_micros("fetched_at")).alias("minus_time"))
    so_far = Window.partitionBy("id", "block").orderBy("fetched_at").rowsBetween(Window.unboundedPreceding, 0)
    earlier = Window.partitionBy("id").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = rows.groupBy("id", "block").agg(F.max(peak).alias("highest")).select("id", "block", F.max("highest").over(earlier).alias("earlier_peak"))
    peaks = rows.withColumn("peak", F.max(peak).over(so_far)).join(blocks, ["id", "block"]).withColumn("peak", F.greatest("peak", "earlier_peak"))
    fall = (F.col("price") - F.col("peak.price")) / F.col("peak.price") * 100
    return (
        peaks.groupBy("id").agg(F.min(F.struct(fall.alias("fall"), "fetched_at", "peak")).alias("deepest"))
        .select("id", F.col("deepest.fall").alias("drawdown_pct"), F.timestamp_micros(-F.col("deepest.peak.minus_time")).alias("peak_at"),
                F.col("deepest.fetched_at").alias("trough_at"))
    )


def asset_risk(quotes: DataFrame) -> DataFrame:
    """Per asset how its returns from cycle to cycle vary, and how they follow the market's.

    The market's return is the mean over all assets, weighted by their caps in the cycle before;
    cycles without any weight are left out. ``volatility_pct`` is a sample standard deviation,
    ``beta`` the covariance with the market divided by the market's variance, ``correlation`` Pearson's.
    They are null for fewer than two returns, the last two also where nothing varies.
    """
    steps = price_steps(cycle_quotes(quotes)).withColumn("r", F.col("growth") - 1)
    total = F.sum("weight")
    market = steps.groupBy("fetched_at").agg((F.sum(F.col("weight") * F.col("r")) / F.nullif(total, F.lit(0.0))).alias("m")).filter("m is not null")
    enough = F.count("*") > 1
    varies = lambda column: F.max(column) > F.min(column)
    return steps.join(market, "fetched_at").groupBy("id").agg(
        F.count("*").alias("returns"), F.when(enough, F.stddev_samp(F.col("r") * 100)).alias("volatility_pct"),
        F.when(enough & varies("m"), F.covar_pop("r", "m") / F.nullif(F.var_pop("m"), F.lit(0.0))).alias("beta"),
        F.when(enough & varies("m") & varies("r"), F.covar_pop("r", "m") / F.nullif(F.stddev_pop("r") * F.stddev_pop("m"), F.lit(0.0))).alias("correlation"),
    )


def _positive(column: str) -> Column:
    """Whether a value is finite and above 0."""
    return (F.col(column) > 0) & (F.col(column) < float("inf"))


def cap_change_drivers(quotes: DataFrame) -> DataFrame:
    """What changed the total cap since the cycle before: prices, supplies, or assets that ``appeared`` or ``vanished``, in whole dollars.

    Only quotes with a price and a cap count. ``price_effect`` is what the caps before would have gained with the prices now,
    ``supply_effect`` the rest of the change of assets quoted in both cycles.
    """
    rows = cycle_quotes(quotes.filter(_positive("current_price") & _positive("market_cap")))
    pairs = previous_cycles(rows).filter(F.col("previous_at").isNotNull())
    now = rows.join(pairs, "fetched_at").select("fetched_at", "id", F.struct("price", "cap").alias("now"))
    before = rows.withColumnRenamed("fetched_at", "previous_at").join(pairs, "previous_at").select("fetched_at", "id", F.struct("price", "cap").alias("before"))
    both = now.unionByName(before, allowMissingColumns=True).groupBy("fetched_at", "id").agg(F.max("now").alias("now"), F.max("before").alias("before"))
    old, new = F.col("before.cap"), F.col("now.cap")
    total = lambda value: F.coalesce(F.sum(value), F.lit(0.0))
    by_price = total(old * (F.col("now.price") / F.col("before.price") - 1))
    effects = {
        "cap_change": total(new) - total(old), "price_effect": by_price, "supply_effect": total(new - old) - by_price,
        "appeared": total(F.when(old.isNull(), new)), "vanished": -total(F.when(new.isNull(), old)),
    }
    return both.groupBy("fetched_at").agg(*[round_half_even(value, 0).alias(name) for name, value in effects.items()])


def trend_outcomes(quotes: DataFrame, hours: Sequence[int] = (1, 6, 24), slot_minutes: int = 10) -> DataFrame:
    """How prices went on after each trend label: per ``trend`` and ``hours`` the mean change in percent and how many percent of prices rose.

    A quote is compared with the same asset's quote exactly that many hours later, by slots of ``slot_minutes``. The
    newest quote of an asset stands for its slot.
    """
    change = lambda column: F.nanvl(F.coalesce(column, F.lit(0.0)), F.lit(0.0))
    best = F.max(F.struct(
        "fetched_at", "landed_at", "position", F.col("current_price").alias("price"),
        change("price_change_percentage_24h").alias("p24"), change("price_change_percentage_7d_in_currency").alias("p7")))
    slot = F.floor(F.unix_seconds("fetched_at") / (slot_minutes * 60)).alias("slot")
    rows = quotes.filter(F.col("id").isNotNull() & _positive("current_price")).groupBy("id", slot).agg(best.alias("best"))
    later = rows.select("id", "slot", F.col("best.price").alias("later"))
    asked = rows.select("id", "slot", F.col("best.price").alias("price"), trend_label("best.p24", "best.p7").alias("trend"), F.explode(F.array(*map(F.lit, hours))).alias("hours"))
    pairs = asked.withColumn("slot", F.col("slot") + F.col("hours") * (60 // slot_minutes)).join(later, ["id", "slot"])
    return pairs.groupBy("trend", "hours").agg(
        F.count("*").alias("quotes"), F.avg((F.col("later") - F.col("price")) / F.col("price") * 100).alias("mean_change_pct"),
        (F.avg((F.col("later") > F.col("price")).cast("double")) * 100).alias("rose_pct"))

"""Rounding, safe division, labels and text formatting as Column expressions.

Everything here composes built-in functions, so it stays inside whole-stage
code generation and never calls back into Python.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def _col(c: ColumnOrName) -> Column:
    return F.col(c) if isinstance(c, str) else c


def round_half_even(c: ColumnOrName, places: int) -> Column:
    """Round a double half-to-even at ``places`` decimals.

    The value is scaled, rounded to the nearest integer with ties to even
    (``rint``) and scaled back. Adding 0.0 turns a negative zero into 0.0.
    """
    scale = float(10**places)
    return F.rint(_col(c) * F.lit(scale)) / F.lit(scale) + F.lit(0.0)


def safe_ratio(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    """``numerator / denominator``, or NULL when the denominator is 0 or NULL."""
    return F.try_divide(_col(numerator), _col(denominator))


def _band_text(band: float) -> str:
    return str(int(band)) if float(band).is_integer() else str(band)


def sentiment_labels(band: float = 5, flat: bool = True) -> list[str]:
    """Bucket labels from the strongest rise to the strongest fall.

    With the default band of 5 they read: Up >5%, Up 0-5%, Flat, Down 0-5%,
    Down >5% (without ``flat``, the same four without Flat).
    """
    b = _band_text(band)
    labels = [f"Up >{b}%", f"Up 0-{b}%", "Flat", f"Down 0-{b}%", f"Down >{b}%"]
    return labels if flat else [x for x in labels if x != "Flat"]


def sentiment_bucket(change: ColumnOrName, band: float = 5, flat: bool = True) -> Column:
    """Label a 24-hour change; the first matching bucket wins.

    With ``flat`` a change of exactly 0 is its own bucket; without it, 0 falls
    into the mild-loss bucket. ``+band`` is mild while ``-band`` is severe.
    """
    c = _col(change)
    up_strong, up_mild, flat_label, down_mild, down_strong = sentiment_labels(band, True)
    expr = F.when(c > band, up_strong).when(c > 0, up_mild)
    if flat:
        expr = expr.when(c == 0, flat_label)
    return expr.when(c > -band, down_mild).otherwise(down_strong)


# Trend regimes by the signs of the 24-hour and 7-day changes.
TREND_RECOVERY = "Recovery"
TREND_UP = "Uptrend"
TREND_CORRECTION = "Correction"
TREND_DOWN = "Downtrend"


def trend_label(change_24h: ColumnOrName, change_7d: ColumnOrName) -> Column:
    """(+,-) Recovery, (+,+) Uptrend, (-,+) Correction; anything else,
    including a zero in either horizon, Downtrend."""
    d, w = _col(change_24h), _col(change_7d)
    return (
        F.when((d > 0) & (w < 0), TREND_RECOVERY)
        .when((d > 0) & (w > 0), TREND_UP)
        .when((d < 0) & (w > 0), TREND_CORRECTION)
        .otherwise(TREND_DOWN)
    )


def plain_decimal(c: ColumnOrName, places: int = 2) -> Column:
    """Fixed-point text with trailing zeros and a trailing point removed."""
    fixed = F.format_string(f"%.{places}f", _col(c))
    trimmed = F.regexp_replace(fixed, r"(\.\d*?)0+$", "$1")
    return F.regexp_replace(trimmed, r"\.$", "")


def trillions_text(total_cap: ColumnOrName) -> Column:
    """Dashboard text for a total cap: ``$`` + trillions at 2 places + ``T``.

    2.0 reads ``$2T``, 2.5 ``$2.5T``; no exponent and no thousands separator.
    """
    t = round_half_even(_col(total_cap) / F.lit(1e12), 2)
    return F.concat(F.lit("$"), plain_decimal(t, 2), F.lit("T"))


#: A decimal number as text; other forms that a cast accepts (``2.5d``, ``NaN``) are no numbers here.
NUMBER = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"


def number(text: Column) -> Column:
    """``text`` as a finite double, or NULL."""
    value = F.when(text.rlike(NUMBER), text.try_cast("double"))
    return F.when(F.abs(value) < float("inf"), value)

"""Column expressions shared by the operators (all built-in, JVM-side)."""

from marketlens.functions.exprs import (
    round_half_even,
    safe_ratio,
    sentiment_bucket,
    trend_label,
    trillions_text,
)

__all__ = [
    "round_half_even",
    "safe_ratio",
    "sentiment_bucket",
    "trend_label",
    "trillions_text",
]

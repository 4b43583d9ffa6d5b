"""Normalisation of raw quotes to the fixed 16-field snapshot schema.

Every step is one narrow projection, so it works the same on a batch, a
stream, or the history, and Catalyst folds the steps into a single Project
right above the Parquet scan.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marketlens.functions.exprs import number
from marketlens.schema import RAW_KEY_FOR, SNAPSHOT_COLUMNS, SNAPSHOT_FIELDS

UNKNOWN = "unknown"


def _source(df: DataFrame, column: str) -> Column:
    """The raw key for ``column`` if present, else the snapshot name, else
    NULL (a key missing from every object is absent, like a null).

    Accepting both names makes normalising a normalised frame a no-op.
    """
    raw = RAW_KEY_FOR.get(column, column)
    if raw in df.columns:
        return F.col(raw)
    if column in df.columns:
        return F.col(column)
    return F.lit(None)


def select_quote_fields(raw: DataFrame) -> DataFrame:
    """Keep the 15 quote fields (plus ``fetched_at`` when present) under
    their snapshot names. Drops no rows and does not deduplicate."""
    cols = [_source(raw, c).alias(c) for c in SNAPSHOT_COLUMNS if c != "fetched_at"]
    if "fetched_at" in raw.columns:
        cols.append(F.col("fetched_at"))
    return raw.select(*cols)


def identifier_columns(df: DataFrame) -> list[Column]:
    """id and name default to 'unknown'; symbol is upper-cased, not trimmed,
    and defaults to ''."""
    return [
        F.coalesce(_source(df, "id").cast("string"), F.lit(UNKNOWN)).alias("id"),
        F.coalesce(F.upper(_source(df, "symbol").cast("string")), F.lit("")).alias("symbol"),
        F.coalesce(_source(df, "name").cast("string"), F.lit(UNKNOWN)).alias("name"),
    ]


def _is_text(df: DataFrame, column: str) -> bool:
    raw = RAW_KEY_FOR.get(column, column)
    name = raw if raw in df.columns else column
    field = next((f for f in df.schema.fields if f.name == name), None)
    return field is not None and isinstance(field.dataType, T.StringType)


def measure_column(df: DataFrame, column: str, dtype: T.DataType) -> Column:
    """A missing measure or rank becomes zero.

    For text input an empty string also counts as missing; other text must
    be numeric, or the cast fails the batch.
    """
    src = _source(df, column)
    if _is_text(df, column):
        src = F.nullif(src, F.lit(""))
    if isinstance(dtype, T.LongType):
        value = src.cast("double").cast("long")
        return F.coalesce(value, F.lit(0).cast("long")).alias(column)
    return F.coalesce(src.cast("double"), F.lit(0.0)).alias(column)


def clean_identifiers(df: DataFrame) -> DataFrame:
    """Apply the identifier defaults, keeping every other column."""
    rest = [c for c in df.columns if c not in ("id", "symbol", "name")]
    return df.select(*identifier_columns(df), *rest)


def default_measures(df: DataFrame) -> DataFrame:
    """Replace missing measures and ranks by zero, keeping other columns.

    Measures may carry their raw or their snapshot names; the output uses
    the snapshot names.
    """
    measures = [(n, t) for n, t in SNAPSHOT_FIELDS if n not in ("id", "symbol", "name", "fetched_at")]
    present = [(n, t) for n, t in measures if RAW_KEY_FOR.get(n, n) in df.columns or n in df.columns]
    replaced = {RAW_KEY_FOR.get(n, n) for n, _ in present} | {n for n, _ in present}
    rest = [F.col(c) for c in df.columns if c not in replaced]
    return df.select(*rest, *[measure_column(df, n, t) for n, t in present])


def normalized_columns(raw: DataFrame) -> list[Column]:
    """The 16 snapshot column expressions over a raw or normalised frame."""
    cols = identifier_columns(raw)
    for name, dtype in SNAPSHOT_FIELDS:
        if name in ("id", "symbol", "name", "fetched_at"):
            continue
        cols.append(measure_column(raw, name, dtype))
    cols.append(F.col("fetched_at").cast("timestamp").alias("fetched_at"))
    return cols


def normalize_quotes(raw: DataFrame) -> DataFrame:
    """Raw quote objects to the 16 snapshot columns, one row per input row.

    ``id``/``name`` default to 'unknown', ``symbol`` is upper-cased (white
    space kept) or '', every number and the rank default to 0, and the three
    percent keys take their short names. ``fetched_at`` is copied. Extra keys
    (roi, last_updated, request and landing bookkeeping) are dropped.
    Normalising the output again changes nothing.
    """
    return raw.select(*normalized_columns(raw))


def stamp_cycle(df: DataFrame, fetched_at: dt.datetime) -> DataFrame:
    """Give every row the same cycle stamp, taken once and truncated to the
    second. The stamp is a literal so that it cannot drift between actions."""
    stamp = fetched_at.replace(microsecond=0)
    return df.withColumn("fetched_at", F.lit(stamp).cast("timestamp"))


def top_universe(history: DataFrame, n: int = 250) -> DataFrame:
    """Keep the ``n`` largest assets by market cap in every cycle.

    Ties break on ``id``. Spark plans this as a partial ``WindowGroupLimit``
    before the shuffle, so each task forwards at most ``n`` rows per cycle and
    a cycle holding most of the rows does not overload one task.
    """
    w = Window.partitionBy("fetched_at").orderBy(F.desc("market_cap"), F.asc("id"))
    return (
        history.withColumn("_pos", F.row_number().over(w))
        .filter(F.col("_pos") <= n)
        .drop("_pos")
    )


def conform(df: DataFrame) -> DataFrame:
    """Cast a record frame to the 16 snapshot columns in table order.

    Numbers may arrive as text (``"2.5"``), a fractional rank is truncated,
    and ``fetched_at`` may be text ``yyyy-MM-dd HH:mm:ss`` (UTC). A value
    that does not cast fails the whole batch instead of turning into NULL.
    """
    cols = []
    for name, dtype in SNAPSHOT_FIELDS:
        src = _source(df, name)
        if isinstance(dtype, T.StringType):
            value = src.cast("string")
        elif isinstance(dtype, T.LongType):
            value = _number(df, name, src).try_cast("long")
        elif isinstance(dtype, T.TimestampType):
            text = src.cast("string")
            value = F.coalesce(
                src.try_cast("timestamp") if _is_timestamp(df, name) else F.lit(None).cast("timestamp"),
                F.try_to_timestamp(F.concat(text, F.lit(" +00:00")), F.lit("yyyy-MM-dd HH:mm:ss XXX")),
            )
        else:
            value = _number(df, name, src)
        checked = F.when(
            src.isNotNull() & value.isNull(),
            F.raise_error(F.concat(F.lit(f"{name} does not cast: "), src.cast("string"))),
        ).otherwise(value)
        cols.append(checked.cast(dtype).alias(name))
    return df.select(*cols)


def _number(df: DataFrame, name: str, value: Column) -> Column:
    """A numeric column as double; text only if it is a plain decimal number."""
    field = next((f for f in df.schema.fields if f.name == name), None)
    return number(value) if field is not None and isinstance(field.dataType, T.StringType) else value.try_cast("double")


def _is_timestamp(df: DataFrame, name: str) -> bool:
    field = next((f for f in df.schema.fields if f.name == name), None)
    return field is not None and isinstance(field.dataType, (T.TimestampType, T.TimestampNTZType))

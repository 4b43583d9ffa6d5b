"""Per-asset current table: the newest quote of every id."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.operators.normalize import normalized_columns
from marketlens.schema import SNAPSHOT_COLUMNS

# Columns that order two quotes of the same id, most significant first.
RECENCY_COLUMNS = ["fetched_at", "landed_at", "position"]

CURRENT_TABLE_COLUMNS = SNAPSHOT_COLUMNS + ["landed_at", "position"]


def current_rows(quotes: DataFrame) -> DataFrame:
    """Normalised quotes with a non-null id, keeping the recency columns."""
    kept = quotes.filter(F.col("id").isNotNull())
    return kept.select(
        *normalized_columns(kept),
        F.col("landed_at").cast("timestamp").alias("landed_at"),
        F.col("position").cast("int").alias("position"),
    )


def latest_by_id(rows: DataFrame) -> DataFrame:
    """Keep, per id, the row with the greatest (fetched_at, landed_at, position).

    ``max`` over a struct led by the recency columns is an ordinary
    aggregate, so Spark combines it map-side: a heavily quoted id costs one
    row per task in the shuffle, and the result does not depend on the order
    rows arrive in. Rows still tied are exact repeats.
    """
    payload = [c for c in CURRENT_TABLE_COLUMNS if c not in RECENCY_COLUMNS + ["id"]]
    best = F.max(F.struct(*RECENCY_COLUMNS, *payload)).alias("_best")
    return rows.groupBy("id").agg(best).select(
        "id", *[F.col("_best")[c].alias(c) for c in RECENCY_COLUMNS + payload]
    ).select(*CURRENT_TABLE_COLUMNS)


def merge_latest(current: DataFrame | None, incoming: DataFrame) -> DataFrame:
    """Merge incoming quotes into a current table keyed by id.

    A stored row is replaced only by a newer one; merging the same rows again
    changes nothing.
    """
    fresh = current_rows(incoming)
    both = fresh if current is None else current.select(*CURRENT_TABLE_COLUMNS).unionByName(fresh)
    return latest_by_id(both)

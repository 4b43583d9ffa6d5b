"""Current-snapshot table, cycle history and landing folders.

The snapshot table is a folder of versions. A replacement writes a complete
new version next to the old one; readers take the newest version whose
``_SUCCESS`` marker exists, so a failed or interrupted write never exposes a
half-written or empty table, and the previous snapshot stays current.

The history is Parquet partitioned by ``snapshot_date`` and ``cycle``.
Writing a batch overwrites only the partitions of the cycles it contains
(dynamic partition overwrite), so loading a cycle again replaces it instead of
duplicating it, and replaying a failed batch is harmless.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.schema import LANDING_TIME_FORMAT, SNAPSHOT_COLUMNS, SNAPSHOT_SCHEMA
from marketlens.sinks import storage

VERSION_PREFIX = "version="
_VERSION = re.compile(r"^version=(\d+)$")


def _version_numbers(spark: SparkSession, root: str) -> list[int]:
    """Version numbers present under ``root`` (complete or not), ascending."""
    return sorted(int(m.group(1)) for n in storage.list_names(spark, root) if (m := _VERSION.match(n)))


def _next_version(spark: SparkSession, root: str) -> int:
    return max(_version_numbers(spark, root), default=0) + 1


def version_folder(root: str, version: int) -> str:
    return f"{root}/{VERSION_PREFIX}{version:010d}"


def next_version_folder(spark: SparkSession, root: str) -> str:
    """Folder for a new version of the table at ``root``; it becomes current once its write has completed."""
    return version_folder(root, _next_version(spark, root))


def current_version(spark: SparkSession, root: str) -> int | None:
    """Newest complete version of the snapshot table, or None if absent.

    Versions are checked newest first, so the cost does not grow with the
    number of old versions kept.
    """
    for v in reversed(_version_numbers(spark, root)):
        if storage.exists(spark, f"{version_folder(root, v)}/_SUCCESS"):
            return v
    return None


def remove_superseded(spark: SparkSession, root: str, created: set[int], keep: int = 2) -> None:
    """Remove versions this same run created, except the ``keep`` newest
    complete ones (a reader may still be on the previous version). Versions
    written by other runs are never touched."""
    current = current_version(spark, root)
    if current is None:
        return
    newer_kept = [v for v in sorted(created, reverse=True) if v <= current][:keep]
    for v in sorted(created):
        if v < current and v not in newer_kept:
            storage.remove_own(spark, version_folder(root, v))
            created.discard(v)


def read_snapshot(spark: SparkSession, root: str) -> DataFrame:
    """The current snapshot; an empty frame when the table has no version."""
    v = current_version(spark, root)
    if v is None:
        return spark.createDataFrame([], SNAPSHOT_SCHEMA)
    return spark.read.schema(SNAPSHOT_SCHEMA).parquet(version_folder(root, v))


def replace_snapshot(df: DataFrame, root: str) -> int:
    """Replace the whole snapshot table with ``df``; returns the new version.

    Creates the table on first use. Rows are sorted by (fetched_at, rank)
    within each file so Parquet statistics skip row groups. An empty ``df``
    leaves an empty, but current, table.
    """
    spark = df.sparkSession
    version = _next_version(spark, root)
    (
        df.select(*SNAPSHOT_COLUMNS)
        .sortWithinPartitions("fetched_at", "market_cap_rank")
        .write.mode("errorifexists")
        .parquet(version_folder(root, version))
    )
    return version


def with_cycle_partitions(df: DataFrame) -> DataFrame:
    """Add the history partition columns derived from ``fetched_at`` (UTC)."""
    return df.withColumn("snapshot_date", F.to_date("fetched_at")).withColumn(
        "cycle", F.date_format("fetched_at", "HH-mm-ss.SSSSSS")
    )


def rebalanced(df: DataFrame, *keys: str) -> DataFrame:
    """Spread a partitioned write over tasks by its partition keys.

    The ``rebalance`` hint lets adaptive execution split a partition key that
    holds a large share of the rows over several tasks and merge small ones,
    so a hot cycle neither lands in one task nor leaves many tiny files.
    """
    return df.hint("rebalance", *keys)


def partition_writer(df: DataFrame, root: str, *keys: str):
    """Writer that replaces only the partitions ``df`` contains.

    A table that does not exist yet is written directly, which spares the
    per-partition moves of a dynamic overwrite.
    """
    writer = rebalanced(df, *keys).write.partitionBy(*keys)
    if storage.exists(df.sparkSession, root):
        return writer.mode("overwrite").option("partitionOverwriteMode", "dynamic")
    return writer.mode("errorifexists")


def write_history(df: DataFrame, root: str) -> None:
    """Write cycles into the history, replacing only the cycles present."""
    out = with_cycle_partitions(df.select(*SNAPSHOT_COLUMNS))
    partition_writer(out, root, "snapshot_date", "cycle").parquet(root)


def read_history(spark: SparkSession, root: str) -> DataFrame:
    """All history rows, 16 columns; empty when nothing was written yet."""
    if not storage.exists(spark, root):
        return spark.createDataFrame([], SNAPSHOT_SCHEMA)
    return spark.read.parquet(root).select(*SNAPSHOT_COLUMNS)


def read_latest_cycle(spark: SparkSession, root: str) -> DataFrame:
    """The newest cycle of the history, found from its partition folders.

    Only the folder names are listed (the newest day, then its newest
    cycle), so finding the newest cycle costs no scan of the history.
    """
    days = sorted(n for n in storage.list_names(spark, root) if n.startswith("snapshot_date="))
    for day in reversed(days):
        cycles = sorted(n for n in storage.list_names(spark, f"{root}/{day}") if n.startswith("cycle="))
        if cycles:
            return (
                spark.read.option("basePath", root)
                .parquet(f"{root}/{day}/{cycles[-1]}")
                .select(*SNAPSHOT_COLUMNS)
            )
    return spark.createDataFrame([], SNAPSHOT_SCHEMA)


def landing_folder_name(fetched_at_col) -> F.Column:
    """Folder of one landed cycle, ``<stamp>`` as yyyy-MM-ddTHH-mm-ss (UTC)."""
    return F.date_format(fetched_at_col, "yyyy-MM-dd'T'HH-mm-ss")


def write_landing(df: DataFrame, root: str, cycle_col: str = "fetched_at") -> None:
    """Land normalised records as JSON Lines, one folder per cycle.

    The folder is named after ``cycle_col`` (the scheduled cycle time when
    known, else the stamp). ``fetched_at`` is written as UTC text
    ``yyyy-MM-dd HH:mm:ss``. Each cycle's folder is replaced if it exists;
    other cycles are untouched.
    """
    out = df.select(
        *[c for c in SNAPSHOT_COLUMNS if c != "fetched_at"],
        F.date_format("fetched_at", LANDING_TIME_FORMAT).alias("fetched_at"),
        landing_folder_name(F.col(cycle_col)).alias("cycle"),
    )
    partition_writer(out, root, "cycle").option("ignoreNullFields", "false").json(root)


def load_audit(before: DataFrame, incoming: DataFrame, after: DataFrame) -> DataFrame:
    """One row: ``rows_before``, ``rows_in`` and ``rows_after`` of a load."""
    return before.agg(F.count("*").alias("rows_before")).select(
        "rows_before",
        incoming.select(F.count("*")).scalar().alias("rows_in"),
        after.select(F.count("*")).scalar().alias("rows_after"),
    )

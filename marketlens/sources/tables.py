"""Parquet tables of a data folder, read with pruning and pushdown intact."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marketlens.operators.normalize import normalize_quotes
from marketlens.operators.snapshot import latest_snapshot


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """``<data_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def quote_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every quote row of ``market_quotes``, normalised."""
    return normalize_quotes(read_table(spark, data_dir, "market_quotes"))


def asset_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quote rows that name their asset, normalised; without an id a row belongs to none."""
    return normalize_quotes(read_table(spark, data_dir, "market_quotes").filter("id is not null"))


def current_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """The newest cycle of the normalised quote history."""
    return latest_snapshot(quote_history(spark, data_dir))

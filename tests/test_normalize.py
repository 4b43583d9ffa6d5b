"""Normalisation keeps every row, applies the defaults and is idempotent."""

from __future__ import annotations

from pyspark.sql import functions as F

from marketlens.operators.normalize import normalize_quotes, top_universe
from marketlens.schema import SNAPSHOT_COLUMNS
from marketlens.sources.tables import read_table
from tests.conftest import data_dir, same_multiset


def test_defaults_and_no_row_dropped(spark):
    raw = read_table(spark, data_dir("odd"), "market_quotes")
    out = normalize_quotes(raw)
    assert out.columns == SNAPSHOT_COLUMNS
    assert out.count() == raw.count()
    nulls = out.select([F.count_if(F.col(c).isNull()).alias(c) for c in SNAPSHOT_COLUMNS]).first()
    assert all(v == 0 for v in nulls)
    missing_id = raw.filter(F.col("id").isNull()).count()
    assert out.filter(F.col("id") == "unknown").count() >= missing_id


def test_symbol_upper_cased_not_trimmed(spark):
    rows = spark.createDataFrame(
        [("a", "btc ", "A"), ("b", None, None), ("c", "Btc", "C")], "id string, symbol string, name string"
    ).withColumn("fetched_at", F.current_timestamp())
    got = {r["id"]: (r["symbol"], r["name"]) for r in normalize_quotes(rows).collect()}
    assert got == {"a": ("BTC ", "A"), "b": ("", "unknown"), "c": ("BTC", "C")}


def test_normalising_twice_changes_nothing(spark):
    raw = read_table(spark, data_dir("odd"), "market_quotes")
    once = normalize_quotes(raw)
    assert same_multiset(normalize_quotes(once).collect(), once.collect())


def test_top_universe_keeps_n_per_cycle(spark):
    h = normalize_quotes(read_table(spark, data_dir("sf0.01"), "market_quotes"))
    kept = top_universe(h, 10)
    per_cycle = kept.groupBy("fetched_at").count()
    assert per_cycle.agg(F.max("count")).first()[0] == 10
    assert per_cycle.count() == h.select("fetched_at").distinct().count()


def test_text_measures_treat_empty_as_missing(spark):
    import pytest

    rows = spark.createDataFrame(
        [("a", "", "3"), ("b", "2.5", "")], "id string, current_price string, market_cap_rank string"
    ).withColumn("fetched_at", F.current_timestamp())
    got = {r["id"]: (r["current_price"], r["market_cap_rank"]) for r in normalize_quotes(rows).collect()}
    assert got == {"a": (0.0, 3), "b": (2.5, 0)}
    junk = rows.withColumn("current_price", F.lit("abc"))
    with pytest.raises(Exception):
        normalize_quotes(junk).collect()


def test_separate_steps_compose_to_normalize(spark):
    from marketlens.operators.normalize import clean_identifiers, default_measures, select_quote_fields

    raw = read_table(spark, data_dir("odd"), "market_quotes")
    stepwise = default_measures(clean_identifiers(select_quote_fields(raw))).select(*SNAPSHOT_COLUMNS)
    assert same_multiset(stepwise.collect(), normalize_quotes(raw).collect())
    assert select_quote_fields(raw).columns == SNAPSHOT_COLUMNS

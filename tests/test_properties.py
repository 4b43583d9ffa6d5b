"""Properties: rounding agrees with DuckDB's half-even, buckets partition rows."""

from __future__ import annotations

import duckdb
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from marketlens.functions.exprs import round_half_even
from marketlens.operators.history import breadth_history, sentiment_history
from marketlens.operators.normalize import normalize_quotes
from marketlens.operators.panels import dashboard_cards
from marketlens.sources.tables import read_table
from tests.conftest import data_dir

ties = st.builds(lambda k, n: (k + 0.5) / 10**n, st.integers(-10**6, 10**6), st.integers(0, 4))
values = st.one_of(ties, st.floats(-1e9, 1e9, allow_nan=False), st.just(-0.0), st.just(2.675))


@settings(max_examples=5, deadline=None)
@given(st.lists(values, min_size=1, max_size=400), st.integers(0, 4))
def test_rounding_matches_duckdb_round_even(spark, xs, places):
    df = spark.createDataFrame([(x,) for x in xs], "x double")
    got = [r[0] for r in df.select(round_half_even("x", places)).collect()]
    con = duckdb.connect()
    want = [
        con.execute(f"SELECT round_even(?::DOUBLE * 1e{places}, 0) / 1e{places} + 0.0", [x]).fetchone()[0]
        for x in xs
    ]
    assert got == want
    assert all(str(v) != "-0.0" for v in got)


def test_buckets_and_breadth_partition_every_cycle(spark):
    h = normalize_quotes(read_table(spark, data_dir("odd"), "market_quotes"))
    rows = h.groupBy("fetched_at").agg(F.count("*").alias("n"))
    buckets = sentiment_history(h).groupBy("fetched_at").agg(F.sum("assets").alias("b"))
    flat = h.groupBy("fetched_at").agg(F.count_if(F.col("price_change_pct_24h") == 0).alias("f"))
    breadth = breadth_history(h)
    cards = dashboard_cards(h, by=["fetched_at"])
    joined = (
        rows.join(buckets, "fetched_at").join(flat, "fetched_at").join(breadth, "fetched_at")
        .join(cards.select("fetched_at", "total_assets"), "fetched_at")
    )
    bad = joined.filter(
        (F.col("n") != F.col("b"))
        | (F.col("advancers") + F.col("decliners") + F.col("f") != F.col("n"))
        | (F.col("total_assets") != F.col("n"))
    )
    assert joined.count() == rows.count()
    assert bad.count() == 0


@settings(max_examples=5, deadline=None)
@given(st.lists(st.one_of(st.integers(0, 10**16).map(float), st.just(2.5e12), st.just(0.0)),
                min_size=1, max_size=200))
def test_card_text_matches_plain_rendering(spark, totals):
    from marketlens.functions.exprs import trillions_text

    df = spark.createDataFrame([(t,) for t in totals], "t double")
    got = [r[0] for r in df.select(trillions_text("t")).collect()]
    con = duckdb.connect()
    want = []
    for t in totals:
        rounded = con.execute("SELECT round_even(?::DOUBLE / 1e12 * 1e2, 0) / 1e2 + 0.0", [t]).fetchone()[0]
        text = f"{rounded:.2f}".rstrip("0").rstrip(".")
        want.append(f"${text}T")
    assert got == want

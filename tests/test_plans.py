"""Physical plans: top-k is bounded, filters reach the scan, no Python UDF."""

from __future__ import annotations

from marketlens.operators.history import gainers_by_cycle
from marketlens.plans import reports
from marketlens.sources.tables import quote_history
from tests.conftest import data_dir


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_topk_uses_take_ordered_and_scan_pushdown(spark):
    df = reports.top_market_cap_report(spark, data_dir("sf0.01"))
    text = df._jdf.queryExecution().toString()
    assert "TakeOrderedAndProject" in plan(df)
    assert "PushedFilters: [IsNotNull(fetched_at), EqualTo(fetched_at,ScalarSubquery" in text
    assert "roi" not in text.split("ReadSchema:")[1].split("\n")[0]


def test_per_cycle_topk_limits_before_shuffle(spark):
    df = gainers_by_cycle(quote_history(spark, data_dir("sf0.01")))
    df.collect()
    text = plan(df)
    assert "WindowGroupLimit" in text


def test_no_python_udf_in_reports(spark):
    for name in dir(reports):
        if name.endswith("_report"):
            text = plan(getattr(reports, name)(spark, data_dir("sf0.001")))
            assert "PythonUDF" not in text and "BatchEvalPython" not in text, name

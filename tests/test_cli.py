"""The command line lists jobs and runs one into a Parquet folder."""

from __future__ import annotations

from marketlens.__main__ import jobs, main
from tests.conftest import data_dir


def test_list_and_run(spark, scratch, capsys):
    assert main(["list"]) == 0
    listed = capsys.readouterr().out
    assert "top_market_cap" in listed and "fetch_and_load_cycles" in listed
    assert all(fn.__doc__ for fn in jobs().values())
    out = f"{scratch}/top"
    assert main(["top_market_cap", data_dir("sf0.001"), "--out", out]) == 0
    assert spark.read.parquet(out).count() == 10

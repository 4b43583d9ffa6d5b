"""Jobs keep their state under the session's shared checkpoint folder."""

from __future__ import annotations

from marketlens.session import run_dir, shared_dir, use_utc


def test_run_dirs_live_under_the_checkpoint_dir(spark):
    base = shared_dir(spark)
    assert base == spark.sparkContext.getCheckpointDir()
    a, b = run_dir(spark, "job"), run_dir(spark, "job")
    assert a != b and a.startswith(base) and b.startswith(base)


def test_use_utc_sets_the_session_zone(spark):
    use_utc(spark)
    assert spark.conf.get("spark.sql.session.timeZone") == "UTC"

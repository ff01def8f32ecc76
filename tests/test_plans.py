"""Physical-plan checks: the flagship stays JVM-side, shuffles little and prunes at the scan."""

import contextlib
import datetime as dt
import io

import pytest

from ratecast import jobs
from tests.compare import data_dir


def _physical(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _formatted(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain("formatted")
    return buf.getvalue()


def test_flagship_mart_plan(spark):
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        df = jobs.decision_features(spark, data_dir("sf0.001"))
        plan = _physical(df)
        text = _formatted(df)
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    assert "NestedLoop" not in plan and "Cartesian" not in plan and "Python" not in plan
    # Resolution, clean rows, staging and the one as-of window: four shuffles.
    assert plan.count("Exchange hashpartitioning") <= 4
    assert "In(measure, [" in text
    assert "partial_min" in plan or "partial_max" in plan


def test_latest_version_choice_is_a_partial_aggregate(spark):
    plan = _physical(jobs.latest_observation_per_period(spark, data_dir("sf0.001")))
    assert "partial_min" in plan and "Window" not in plan


@pytest.mark.parametrize("job", [jobs.indicator_freshness, jobs.decision_surprise_features, jobs.release_time_feature_mart])
def test_figures_known_on_decision_days_are_not_broadcast(spark, tmp_path, job):
    """The decisions' files are small whatever the number of rows, so Spark would take their table for small."""
    day = dt.datetime(2020, 1, 1, tzinfo=dt.timezone.utc)
    spark.createDataFrame([("AAA", "5 Feb 2020", "0.25", "1.50", day)], "area_code string, date string, change string, "
                          "cash_rate string, loaded_at timestamp").write.parquet(f"{tmp_path}/rate_decisions.parquet")
    spark.createDataFrame([(1, "AAA", "cpi", "S", "trimmed_mean_yoy", 0, 1.0, day, day.date())],
                          "obs_id long, area_code string, dataset string, series_id string, measure string, period_ns long, "
                          "value double, released_at timestamp, snapshot_date date").write.parquet(f"{tmp_path}/observations.parquet")
    assert "Broadcast" not in _physical(job(spark, str(tmp_path)))

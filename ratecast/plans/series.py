"""Per-series window reports over resolved observations."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratecast.operators import (asof_join_bucketed, backward_fill, forward_fill, lag_diff,
                                percent_change, series_extent)
from ratecast.plans.decisions import DECISION_STAGING_SQL
from ratecast.plans.observations import LATEST_OBSERVATION_SQL

SERIES = ["area_code", "series_id"]


def series_lag_diff(latest: DataFrame) -> DataFrame:
    """Previous row's value and the first difference, per series by period."""
    base = latest.select("area_code", "series_id", "period", "value")
    return lag_diff(base, SERIES, "period", "value", "lag1", "diff")


def percent_change_n(latest: DataFrame, n: int = 12) -> DataFrame:
    """Percent change over n rows after padding gaps forward."""
    base = latest.select("area_code", "series_id", "period", "value")
    return percent_change(base, SERIES, "period", "value", n, "padded", "pct_change")


def series_gap_fill(latest: DataFrame) -> DataFrame:
    """Forward fill, then backward fill of the remaining leading gap."""
    base = latest.select("area_code", "series_id", "period", "value")
    filled = forward_fill(base, SERIES, "period", "value", "ffill")
    filled = backward_fill(filled, SERIES, "period", "ffill", "_bfill")
    return filled.select("area_code", "series_id", "period", "value", "ffill",
                         F.col("_bfill").alias("filled"))


def series_extent_report(latest: DataFrame) -> DataFrame:
    """Per series: periods, periods with a value, first and last period, dataset and measure."""
    ext = series_extent(latest, SERIES, "period", "value")
    names = latest.groupBy(*SERIES).agg(F.max("dataset").alias("dataset"), F.max("measure").alias("measure"))
    return ext.join(names, SERIES).select("area_code", "series_id", "dataset", "measure", "periods",
                                          "valued", "first_period", "last_period")


def asof_latest_value(staged: DataFrame, latest: DataFrame, measure: str) -> DataFrame:
    """For each staged decision, the latest observation of ``measure`` in its area at or
    before the decision date; the matched row's value is returned even when NULL.

    Uses the bucketed as-of plan, so an area with very many series of one measure
    is spread over (area, year) tasks.
    """
    right = latest.where(F.col("measure") == F.lit(measure)).select("area_code", "period", "series_id", "value")
    out = asof_join_bucketed(staged.select("area_code", "date"), right, ["area_code"], "date", "period",
                             ["series_id", "value"], tie_breaker="series_id", how="left",
                             match_time="matched_period")
    return out.select("area_code", "date", "matched_period", "series_id", "value")


SERIES_LAG_DIFF_SQL = f"""
WITH latest AS ({LATEST_OBSERVATION_SQL})
SELECT area_code, series_id, period, value,
       lag(value) OVER (PARTITION BY area_code, series_id ORDER BY period) AS lag1,
       value - lag(value) OVER (PARTITION BY area_code, series_id ORDER BY period) AS diff
FROM latest
"""

PERCENT_CHANGE_SQL = f"""
WITH latest AS ({LATEST_OBSERVATION_SQL}),
padded AS (
  SELECT area_code, series_id, period, value,
         last_value(value IGNORE NULLS) OVER (PARTITION BY area_code, series_id ORDER BY period
             ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS padded
  FROM latest)
SELECT area_code, series_id, period, value, padded,
       (padded / nullif(lag(padded, 12) OVER (PARTITION BY area_code, series_id ORDER BY period), 0) - 1) * 100
         AS pct_change
FROM padded
"""

SERIES_GAP_FILL_SQL = f"""
WITH latest AS ({LATEST_OBSERVATION_SQL})
SELECT area_code, series_id, period, value,
       last_value(value IGNORE NULLS) OVER (PARTITION BY area_code, series_id ORDER BY period
           ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS ffill,
       coalesce(last_value(value IGNORE NULLS) OVER (PARTITION BY area_code, series_id ORDER BY period
           ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW),
                first_value(value IGNORE NULLS) OVER (PARTITION BY area_code, series_id ORDER BY period
           ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING)) AS filled
FROM latest
"""

SERIES_EXTENT_SQL = f"""
WITH latest AS ({LATEST_OBSERVATION_SQL})
SELECT area_code, series_id, max(dataset) AS dataset, max(measure) AS measure, count(*) AS periods,
       count(value) AS valued, min(period) AS first_period, max(period) AS last_period
FROM latest GROUP BY area_code, series_id
"""

ASOF_LATEST_VALUE_SQL = f"""
WITH latest AS ({LATEST_OBSERVATION_SQL}),
staged AS ({DECISION_STAGING_SQL}),
m AS (SELECT area_code, period, series_id, value FROM latest WHERE measure = 'trimmed_mean_yoy'),
cand AS (
  SELECT s.area_code, s.date, m.period AS matched_period, m.series_id, m.value,
         row_number() OVER (PARTITION BY s.area_code, s.date ORDER BY m.period DESC, m.series_id DESC) AS rn
  FROM staged s LEFT JOIN m ON s.area_code = m.area_code AND m.period <= s.date)
SELECT area_code, date, matched_period, series_id, value FROM cand WHERE rn = 1
"""

"""Report tables behind the dashboard and charts: latest values, chart series, model views."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ratecast.functions import percent_text, round_half_even
from ratecast.plans.marts import DECISION_FEATURE_MART_SQL, FEATURE_NAMES

# Fixed reference levels drawn on each chart series, ascending: the inflation
# target band, unemployment comfort levels, trend growth, the neutral cash rate
# and no change.
CHART_LEVELS = {
    "trimmed_mean_yoy": (2.0, 3.0),
    "unemployment_rate": (4.0, 4.5),
    "GDP_growth": (2.5,),
    "cash_rate": (2.5,),
    "rate_change": (0.0,),
}

DEFAULT_CHART_CUTOFF = dt.date(1990, 1, 1)


def dashboard_latest_values(mart: DataFrame, metrics=FEATURE_NAMES) -> DataFrame:
    """Per area and metric: value at the latest and second-latest mart date, change and display text."""
    w = Window.partitionBy("area_code").orderBy(F.col("date").desc())
    last_two = mart.withColumn("_rank", F.row_number().over(w)).where(F.col("_rank") <= 2)
    latest = last_two.groupBy("area_code").agg(
        F.max(F.when(F.col("_rank") == 1, F.col("date"))).alias("date"),
        *[F.max(F.when(F.col("_rank") == 1, F.struct(F.col(m).alias("v")))).alias(f"c_{m}") for m in metrics],
        *[F.max(F.when(F.col("_rank") == 2, F.struct(F.col(m).alias("v")))).alias(f"p_{m}") for m in metrics],
    )
    entries = F.array(*[
        F.struct(F.lit(m).alias("metric"), F.col(f"c_{m}.v").alias("current"), F.col(f"p_{m}.v").alias("previous"))
        for m in metrics])
    long = latest.select("area_code", "date", F.inline(entries))
    return long.select(
        "area_code", "metric", "date", "current", "previous",
        round_half_even(F.col("current") - F.col("previous"), 2).alias("delta"),
        F.when(F.col("current").isNotNull(), percent_text("current", 2)).alias("display"),
    )


def chart_series_with_levels(mart: DataFrame, cutoff: dt.date = DEFAULT_CHART_CUTOFF) -> DataFrame:
    """Long chart series from ``cutoff`` (inclusive), each row with its series' reference levels."""
    entries = F.array(*[
        F.struct(F.lit(s).alias("series"), F.col(s).cast("double").alias("value"),
                 F.array(*[F.lit(float(v)) for v in levels]).alias("levels"))
        for s, levels in CHART_LEVELS.items()])
    return (mart.where(F.col("date") >= F.lit(cutoff))
            .select("area_code", "date", F.inline(entries))
            .select("area_code", "series", "date", "value", "levels"))


def predicted_vs_actual_by_year(predictions: DataFrame) -> DataFrame:
    """Counts of (year, actual, predicted) over model output rows."""
    return (predictions.groupBy(F.year("date").alias("year"), "actual", "predicted")
            .agg(F.count(F.lit(1)).alias("n")))


def _dashboard_sql() -> str:
    parts = []
    for m in FEATURE_NAMES:
        parts.append(f"""SELECT area_code, '{m}' AS metric, max(date) FILTER (WHERE rk = 1) AS date,
  max({m}) FILTER (WHERE rk = 1) AS current, max({m}) FILTER (WHERE rk = 2) AS previous,
  round_even(max({m}) FILTER (WHERE rk = 1) - max({m}) FILTER (WHERE rk = 2), 2) AS delta,
  printf('%.2f%%', round_even(max({m}) FILTER (WHERE rk = 1), 2)) AS display
FROM ranked GROUP BY area_code""")
    return (f"WITH mart AS ({DECISION_FEATURE_MART_SQL}),\n"
            "ranked AS (SELECT *, row_number() OVER (PARTITION BY area_code ORDER BY date DESC) AS rk FROM mart)\n"
            + "\nUNION ALL\n".join(parts))


DASHBOARD_LATEST_VALUES_SQL = _dashboard_sql()


def _chart_sql() -> str:
    parts = []
    for s, levels in CHART_LEVELS.items():
        lv = ", ".join(f"{float(v)}::DOUBLE" for v in levels)
        parts.append(f"SELECT area_code, '{s}' AS series, date, CAST({s} AS DOUBLE) AS value, [{lv}] AS levels "
                     f"FROM mart WHERE date >= DATE '1990-01-01'")
    return f"WITH mart AS ({DECISION_FEATURE_MART_SQL})\n" + "\nUNION ALL\n".join(parts)


CHART_SERIES_SQL = _chart_sql()


def predicted_vs_actual_sql(predictions_sql: str) -> str:
    return (f"WITH pred AS ({predictions_sql}) SELECT CAST(year(date) AS INTEGER) AS year, actual, predicted, "
            "count(*) AS n FROM pred GROUP BY ALL")

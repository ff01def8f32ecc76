"""Resolving loaded observations into one value per series period, and clean dataset rows.

``observations`` holds every load of every series: repeated loads, revisions from
later snapshots, NaN values and placeholder periods.  The resolution is a single
partial aggregate on (area, series, period), so it scales with the table and is
immune to one area holding most rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ratecast.functions import epoch_ns_to_date, nan_to_null, sql_safe_name, sql_safe_names
from ratecast.operators import first_by, guarded_pivot

# The six statistical datasets and their two clean measures each, in the order
# of the source files' columns.
DATASET_MEASURES = {
    "cpi": ("trimmed_mean_yoy", "trimmed_mean_quarterly"),
    "labour_force": ("unemployed_%", "unemployed_trend"),
    "commodity_prices": ("overall_AU$", "bulk_AU$"),
    "government_expenditure": ("household_consump", "government_spending"),
    "gdp": ("GDP_%", "ratio_exp_to_imp"),
    "productivity": ("year_ended_wage_growth", "year_ended_productivity_growth"),
}

HEADLINE_MEASURES = tuple(m for pair in DATASET_MEASURES.values() for m in pair)

SERIES_KEYS = ("area_code", "series_id", "period")


def latest_observation_per_period(observations: DataFrame) -> DataFrame:
    """One row per (area_code, series_id, period): the latest-snapshot value.

    period is the UTC date of ``period_ns``.  The chosen row has the latest
    snapshot_date, then released_at, then obs_id; its value is kept even when
    NULL, and NaN becomes NULL.
    """
    rows = observations.select(
        "area_code", "series_id",
        epoch_ns_to_date(F.col("period_ns")).alias("period"),
        "dataset", "measure",
        nan_to_null("value").alias("value"),
        "released_at", "snapshot_date", "obs_id",
    ).where(F.col("period").isNotNull())
    latest = first_by(rows, SERIES_KEYS,
                      [("snapshot_date", "desc", True), ("released_at", "desc", True), ("obs_id", "desc", True)])
    return latest.select("area_code", "series_id", "period", "dataset", "measure", "value",
                         "released_at", "snapshot_date", "obs_id")


def clean_dataset_rows(latest: DataFrame) -> DataFrame:
    """Per (area_code, dataset, period) with both clean measures present: the two values.

    Returns ``area_code, dataset, period, m1, m2`` where m1 and m2 are the dataset's
    measures in ``DATASET_MEASURES`` order.  One aggregation covers all datasets.
    """
    pairs = [(d, m1, m2) for d, (m1, m2) in DATASET_MEASURES.items()]
    first = F.coalesce(*[F.when((F.col("dataset") == d) & (F.col("measure") == m1), F.col("value")) for d, m1, _ in pairs])
    second = F.coalesce(*[F.when((F.col("dataset") == d) & (F.col("measure") == m2), F.col("value")) for d, _, m2 in pairs])
    headline = latest.where(F.col("measure").isin(list(HEADLINE_MEASURES)))
    return (headline.groupBy("area_code", "dataset", "period")
            .agg(F.max(first).alias("m1"), F.max(second).alias("m2"))
            .where(F.col("m1").isNotNull() & F.col("m2").isNotNull()))


def headline_wide_panel(latest: DataFrame) -> DataFrame:
    """The twelve headline measures pivoted to one row per (area_code, period).

    Column names are SQL-safe ('%' and '$' become '_').  Two series of one area
    giving one measure and period fail the job.
    """
    columns = dict(zip(HEADLINE_MEASURES, sql_safe_names(HEADLINE_MEASURES)))
    return guarded_pivot(latest, ["area_code", "period"], "measure", "value", columns,
                         what="measure, area and period", one_row=True)


def measure_vintage_report(observations: DataFrame) -> DataFrame:
    """What each snapshot loaded and revised, per dataset.

    A version is a series period as one snapshot has it, by its latest release.  It is
    compared with the same period in the nearest earlier snapshot; NULL to a number and
    back is a revision without a size.  Periods after their snapshot are placeholders.
    """
    rows = observations.select("dataset", "area_code", "series_id", epoch_ns_to_date("period_ns").alias("period"),
                               "snapshot_date", "released_at", "obs_id", nan_to_null("value").alias("value"))
    versions = first_by(rows.where(F.col("period") <= F.col("snapshot_date")), [*SERIES_KEYS, "snapshot_date"],
                        [("released_at", "desc", True), ("obs_id", "desc", True)])
    earlier = F.lag(F.struct("value")).over(Window.partitionBy(*SERIES_KEYS).orderBy("snapshot_date"))
    change = F.col("value") - F.col("_earlier.value")
    revised = F.col("_earlier").isNotNull() & ~F.col("value").eqNullSafe(F.col("_earlier.value"))
    size = F.when(revised, F.abs(change))
    return versions.withColumn("_earlier", earlier).groupBy("dataset", "snapshot_date").agg(
        F.count(F.lit(1)).alias("periods"), F.count_if(F.col("_earlier").isNull()).alias("new_periods"),
        F.count_if(revised).alias("revised"), F.count_if(F.coalesce(revised & (change > 0), F.lit(False))).alias("raised"),
        F.avg(size).alias("mean_abs_change"), F.max(size).alias("max_abs_change"))


LATEST_OBSERVATION_SQL = """
WITH rows AS (
  SELECT area_code, series_id,
         DATE '1970-01-01' + CAST((period_ns - (((period_ns % 86400000000000) + 86400000000000)
                                   % 86400000000000)) // 86400000000000 AS INTEGER) AS period,
         dataset, measure, CASE WHEN isnan(value) THEN NULL ELSE value END AS value,
         released_at, snapshot_date, obs_id
  FROM observations
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY area_code, series_id, period
                               ORDER BY snapshot_date DESC, released_at DESC, obs_id DESC) AS rn
  FROM rows
)
SELECT area_code, series_id, period, dataset, measure, value, released_at, snapshot_date, obs_id
FROM ranked WHERE rn = 1
"""


def _headline_sql() -> str:
    cols = ", ".join(f"max(CASE WHEN measure = '{m}' THEN value END) AS {sql_safe_name(m)}" for m in HEADLINE_MEASURES)
    names = ", ".join(f"'{m}'" for m in HEADLINE_MEASURES)
    return (f"WITH latest AS ({LATEST_OBSERVATION_SQL}) SELECT area_code, period, {cols} FROM latest "
            f"WHERE measure IN ({names}) GROUP BY area_code, period")


HEADLINE_WIDE_PANEL_SQL = _headline_sql()

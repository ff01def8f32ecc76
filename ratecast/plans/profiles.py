"""Data profiles of the observation, area and mart tables."""

from __future__ import annotations

from pyspark.sql import DataFrame

from ratecast.operators import approx_quartiles, correlation_matrix, null_profile, summary_stats
from ratecast.plans.marts import DECISION_FEATURE_MART_SQL, FEATURE_NAMES
from ratecast.plans.observations import LATEST_OBSERVATION_SQL


def measure_summary_stats(latest: DataFrame) -> DataFrame:
    """Count, mean, sample deviation, extremes and interpolated quartiles per measure."""
    stats = summary_stats(latest, ["dataset", "measure"], "value")
    return stats.select("dataset", "measure", "n", "mean", "std", "min",
                        stats["q0"].alias("q25"), stats["q1"].alias("q50"), stats["q2"].alias("q75"), "max")


def approx_measure_quartiles(latest: DataFrame, relative_error: float = 0.001) -> DataFrame:
    """Approximate quartiles of every series with a stated rank error."""
    return approx_quartiles(latest, ["area_code", "series_id"], "value", relative_error)


def table_null_profiles(tables: dict[str, DataFrame]) -> DataFrame:
    """Null profile of several tables, one row per table column."""
    frames = [null_profile(df, name) for name, df in tables.items()]
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def feature_correlation(mart: DataFrame) -> DataFrame:
    """Per area, the Pearson matrix of the six mart features over pairwise complete rows."""
    return correlation_matrix(mart, ["area_code"], list(FEATURE_NAMES))


MEASURE_SUMMARY_STATS_SQL = f"""
WITH latest AS ({LATEST_OBSERVATION_SQL})
SELECT dataset, measure, count(value) AS n, avg(value) AS mean,
       CASE WHEN count(value) >= 2 THEN stddev_samp(value) END AS std, min(value) AS min,
       quantile_cont(value, 0.25) AS q25, quantile_cont(value, 0.5) AS q50, quantile_cont(value, 0.75) AS q75,
       max(value) AS max
FROM latest WHERE value IS NOT NULL GROUP BY dataset, measure
"""


def _null_profile_sql(table: str, columns: list[tuple[str, str, bool]]) -> str:
    parts = []
    for name, typ, floating in columns:
        miss = f'"{name}" IS NULL' + (f' OR isnan("{name}")' if floating else "")
        parts.append(f"SELECT '{table}' AS table_name, '{name}' AS column_name, '{typ}' AS type, "
                     f"count(*) FILTER (WHERE {miss}) AS missing, count(*) FILTER (WHERE NOT ({miss})) AS present "
                     f"FROM {table}")
    return " UNION ALL ".join(parts)


NULL_PROFILE_SQL = (
    _null_profile_sql("observations", [
        ("obs_id", "bigint", False), ("area_code", "string", False), ("dataset", "string", False),
        ("series_id", "string", False), ("measure", "string", False), ("period_ns", "bigint", False),
        ("value", "double", True), ("released_at", "timestamp", False), ("snapshot_date", "date", False)])
    + " UNION ALL " +
    _null_profile_sql("areas", [
        ("area_id", "bigint", False), ("area_code", "string", False), ("area_name", "string", False),
        ("kind", "string", False), ("parent_code", "string", False), ("currency", "string", False),
        ("first_year", "int", False)])
)


def _correlation_sql() -> str:
    f = list(FEATURE_NAMES)
    parts = []
    for x in f:
        for y in f:
            parts.append(
                f"SELECT area_code, '{x}' AS feature_x, '{y}' AS feature_y, regr_count({y}, {x}) AS pairs, "
                f"CASE WHEN regr_count({y}, {x}) >= 2 AND regr_sxx({y}, {x}) > 0 AND regr_syy({y}, {x}) > 0 "
                f"THEN regr_sxy({y}, {x}) / sqrt(regr_sxx({y}, {x}) * regr_syy({y}, {x})) END AS corr "
                f"FROM mart GROUP BY area_code")
    return f"WITH mart AS ({DECISION_FEATURE_MART_SQL})\n" + "\nUNION ALL\n".join(parts)


FEATURE_CORRELATION_SQL = _correlation_sql()

"""Jobs paired with their expected-result SQL, for order-insensitive comparison in DuckDB."""

from ratecast import jobs
from ratecast.ml import scoring
from ratecast.plans import  marts, profiles, reports, series, training
from ratecast.plans import decisions as dec
from ratecast.plans import observations as obs
from ratecast.sources import sdmx

CASES = {
    "latest_observation_per_period": (jobs.latest_observation_per_period, obs.LATEST_OBSERVATION_SQL),
    "decision_staging": (jobs.decision_staging, dec.DECISION_STAGING_SQL),
    "decision_sentinel_purge": (jobs.decision_sentinel_purge, dec.SENTINEL_PURGE_SQL),
    "range_rate_count": (jobs.range_rate_count, dec.RANGE_RATE_COUNT_SQL),
    "recent_decisions": (jobs.recent_decisions, dec.RECENT_DECISIONS_SQL),
    "decision_change_counts": (jobs.decision_change_counts, dec.DECISION_CHANGE_COUNTS_SQL),
    "decision_duplicate_report": (jobs.decision_duplicate_report, dec.DECISION_DUPLICATE_REPORT_SQL),
    "decision_corrections": (jobs.decision_corrections, dec.DECISION_CORRECTIONS_SQL),
    "decision_feature_mart": (jobs.decision_feature_mart, marts.DECISION_FEATURE_MART_SQL),
    "gap_filled_panel": (jobs.gap_filled_panel, marts.GAP_FILLED_PANEL_SQL),
    "headline_wide_panel": (jobs.headline_wide_panel, obs.HEADLINE_WIDE_PANEL_SQL),
    "series_lag_diff": (jobs.series_lag_diff, series.SERIES_LAG_DIFF_SQL),
    "percent_change_n": (jobs.percent_change_n, series.PERCENT_CHANGE_SQL),
    "series_gap_fill": (jobs.series_gap_fill, series.SERIES_GAP_FILL_SQL),
    "series_extent": (jobs.series_extent, series.SERIES_EXTENT_SQL),
    "asof_latest_value": (jobs.asof_latest_value, series.ASOF_LATEST_VALUE_SQL),
    "measure_summary_stats": (jobs.measure_summary_stats, profiles.MEASURE_SUMMARY_STATS_SQL),
    "null_profile": (jobs.null_profile, profiles.NULL_PROFILE_SQL),
    "feature_correlation": (jobs.feature_correlation, profiles.FEATURE_CORRELATION_SQL),
    "dashboard_latest_values": (jobs.dashboard_latest_values, reports.DASHBOARD_LATEST_VALUES_SQL),
    "chart_series_with_levels": (jobs.chart_series_with_levels, reports.CHART_SERIES_SQL),
    "meeting_training_set": (jobs.meeting_training_set, training.MEETING_TRAINING_SET_SQL),
    "classification_scores": (jobs.classification_scores, scoring.scores_sql(training.PERSISTENCE_PREDICTIONS_SQL)),
    "classification_report": (jobs.classification_report, scoring.report_sql(training.PERSISTENCE_PREDICTIONS_SQL)),
    "predicted_vs_actual_by_year": (jobs.predicted_vs_actual_by_year,
                                    reports.predicted_vs_actual_sql(training.PERSISTENCE_PREDICTIONS_SQL)),
    "persistence_predictions": (jobs.persistence_predictions, training.PERSISTENCE_PREDICTIONS_SQL),
    "sdmx_observations": (jobs.sdmx_observations, sdmx.SDMX_OBSERVATIONS_SQL),
    "sdmx_dimensions": (jobs.sdmx_dimensions, sdmx.SDMX_DIMENSIONS_SQL),
}

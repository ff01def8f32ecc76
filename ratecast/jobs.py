"""Named jobs over a folder of landed source tables.

Each job takes a SparkSession and the folder holding the source tables (one
Parquet table per name, see ``ratecast.sources.tables``) and returns a lazy
DataFrame.  Jobs compose the plans in ``ratecast.plans``; writing the result is
left to the caller or to the publishing jobs that say so.
"""

from __future__ import annotations

import datetime as dt
from concurrent.futures import ThreadPoolExecutor

from pyspark.errors import AnalysisException
from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratecast.ml import models, scoring
from ratecast.operators import first_by
from ratecast.plans import decisions as dec
from ratecast.plans import marts
from ratecast.plans import observations as obs
from ratecast.plans import annual, history, modeling, profiles, quality, release_time, reports, series, training
from ratecast.session import work_path
from ratecast.sources import html_tables, indicator_api, indicator_fetch, sdmx, sinks, stat_files
from ratecast.sources.tables import read_table, table_path
from ratecast.streaming import feed as feed_stream
from ratecast.streaming import forecasts, publisher


def _published(spark: SparkSession, base_dir: str, job: str, rows: DataFrame) -> DataFrame:
    """The job's result table, replaced with ``rows`` and read back."""
    path = f"{sinks.job_output(spark, job, base_dir)}/table"
    sinks.replace_table(rows, path)
    return spark.read.parquet(path)


# ---------------------------------------------------------------- observations

def latest_observation_per_period(spark: SparkSession, base_dir: str) -> DataFrame:
    """The latest-snapshot value of every series period (revisions and reloads resolved)."""
    return obs.latest_observation_per_period(read_table(spark, base_dir, "observations"))


def measure_vintage_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per dataset and snapshot: series periods loaded, new and revised, and the size of revisions."""
    return obs.measure_vintage_report(read_table(spark, base_dir, "observations"))


def _headline_rows(observations: DataFrame) -> DataFrame:
    # A series keeps one measure, so selecting headline measures before resolving
    # versions is exact; the filter reaches the Parquet scan and skips component series.
    return obs.latest_observation_per_period(observations.where(F.col("measure").isin(list(obs.HEADLINE_MEASURES))))


def _headline_latest(spark: SparkSession, base_dir: str) -> DataFrame:
    return _headline_rows(read_table(spark, base_dir, "observations"))


def headline_wide_panel(spark: SparkSession, base_dir: str) -> DataFrame:
    """The twelve headline measures of every area, one row per area and period."""
    return obs.headline_wide_panel(_headline_latest(spark, base_dir))


def _clean_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    return obs.clean_dataset_rows(_headline_latest(spark, base_dir))


def _clean_from(observations: DataFrame) -> DataFrame:
    return obs.clean_dataset_rows(_headline_rows(observations))


# ------------------------------------------------------------------- decisions

def decision_staging(spark: SparkSession, base_dir: str, range_mode: str = "midpoint") -> DataFrame:
    """The loaded decision table parsed, de-duplicated and cleared of sentinel rows."""
    return dec.stage_decisions(read_table(spark, base_dir, "rate_decisions"), range_mode)


def decision_sentinel_purge(spark: SparkSession, base_dir: str, table_root: str | None = None) -> DataFrame:
    """The loaded decision table without its sentinel test rows.

    Every run writes a new version below ``table_root`` from all rows landed so far and
    then repoints the table, so the version being read is never overwritten.
    """
    root = table_root or sinks.job_output(spark, "decision_table", base_dir)
    purged = dec.purge_sentinel_rows(read_table(spark, base_dir, "rate_decisions"))
    return spark.read.parquet(sinks.rewrite_version(spark, purged, root))


def range_rate_count(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per area, loaded rows that give the cash rate as a range."""
    return dec.range_rate_count(read_table(spark, base_dir, "rate_decisions"))


def recent_decisions(spark: SparkSession, base_dir: str, n: int = 5) -> DataFrame:
    """Per area, its last ``n`` staged decisions."""
    return dec.recent_decisions(decision_staging(spark, base_dir), n)


def decision_change_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per area, how often each rate change occurs."""
    return dec.decision_change_counts(decision_staging(spark, base_dir))


def decision_duplicate_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Areas whose loaded table repeats a decision date."""
    return dec.decision_duplicate_report(read_table(spark, base_dir, "rate_decisions"))


def decision_corrections(spark: SparkSession, base_dir: str, patch=None) -> DataFrame:
    """Staged decisions (ranges coerced to NULL) with keyed manual corrections applied.

    ``patch`` lists (area_code, date, cash_rate, change).  By default decisions whose rate
    is a range get the middle of the range.
    """
    if patch is None:
        patch_df = dec.range_midpoints(read_table(spark, base_dir, "rate_decisions"))
    else:
        patch_df = spark.createDataFrame(list(patch), "area_code string, date string, cash_rate double, change double")
        patch_df = patch_df.withColumn("date", F.col("date").cast("date"))
    return dec.apply_corrections(decision_staging(spark, base_dir, "coerce"), patch_df)


# ------------------------------------------------------------------------ marts

def decision_feature_mart(spark: SparkSession, base_dir: str) -> DataFrame:
    """Flagship mart: each decision with six as-of indicators and their previous values; replaces the mart table."""
    return _published(spark, base_dir, "decision_feature_mart", decision_features(spark, base_dir))


def decision_features(spark: SparkSession, base_dir: str) -> DataFrame:
    """The rows of the decision feature mart, not written anywhere."""
    return marts.decision_feature_mart(decision_staging(spark, base_dir), _clean_rows(spark, base_dir))


def release_time_feature_mart(spark: SparkSession, base_dir: str) -> DataFrame:
    """The decision mart as known on each decision day: only figures released before it."""
    return release_time.release_time_mart(decision_staging(spark, base_dir),
                                          read_table(spark, base_dir, "observations"))


def decision_surprise_features(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each decision with the change in every indicator since the area's previous one, as known on each day."""
    return release_time.surprise_features(release_time_feature_mart(spark, base_dir))


def indicator_freshness(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per area and dataset: the age of the figures in use on decision days."""
    return release_time.indicator_freshness(decision_staging(spark, base_dir), read_table(spark, base_dir, "observations"))


def gap_filled_panel(spark: SparkSession, base_dir: str) -> DataFrame:
    """Left as-of decision panel with government spending gap-filled; complete rows.  Replaces the panel table."""
    panel = marts.gap_filled_panel(decision_staging(spark, base_dir), _clean_rows(spark, base_dir))
    return _published(spark, base_dir, "gap_filled_panel", panel)


# ----------------------------------------------------------------------- series

def series_lag_diff(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per series, the previous row's value and the first difference."""
    return series.series_lag_diff(latest_observation_per_period(spark, base_dir))


def percent_change_n(spark: SparkSession, base_dir: str, n: int = 12) -> DataFrame:
    """Per series, percent change over ``n`` rows after padding gaps forward."""
    return series.percent_change_n(latest_observation_per_period(spark, base_dir), n)


def series_gap_fill(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per series, forward then backward gap fill."""
    return series.series_gap_fill(latest_observation_per_period(spark, base_dir))


def series_extent(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per series, its periods, valued periods and first and last period."""
    return series.series_extent_report(latest_observation_per_period(spark, base_dir))


def asof_latest_value(spark: SparkSession, base_dir: str, measure: str = "trimmed_mean_yoy") -> DataFrame:
    """Each staged decision with the latest observation of one measure at or before it."""
    rows = read_table(spark, base_dir, "observations").where(F.col("measure") == measure)
    return series.asof_latest_value(decision_staging(spark, base_dir), obs.latest_observation_per_period(rows), measure)


# --------------------------------------------------------------------- profiles

def measure_summary_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    """Summary statistics of every measure across all areas."""
    return profiles.measure_summary_stats(latest_observation_per_period(spark, base_dir))


def approx_measure_quartiles(spark: SparkSession, base_dir: str, relative_error: float = 0.001) -> DataFrame:
    """Approximate quartiles of every series."""
    return profiles.approx_measure_quartiles(latest_observation_per_period(spark, base_dir), relative_error)


def null_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per column of the observation and area tables: type, missing and present counts."""
    return profiles.table_null_profiles({"observations": read_table(spark, base_dir, "observations"),
                                         "areas": read_table(spark, base_dir, "areas")})


def feature_correlation(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per area, the correlation matrix of the six mart features."""
    return profiles.feature_correlation(decision_features(spark, base_dir))


# ---------------------------------------------------------------------- reports

def dashboard_latest_values(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per area and indicator: latest and previous values, change and display text."""
    return reports.dashboard_latest_values(decision_features(spark, base_dir))


def chart_series_with_levels(spark: SparkSession, base_dir: str, cutoff=reports.DEFAULT_CHART_CUTOFF) -> DataFrame:
    """Long chart series of mart indicators from a cut-off date, with reference levels."""
    return reports.chart_series_with_levels(decision_features(spark, base_dir), cutoff)


# --------------------------------------------------------------------- training

def meeting_training_set(spark: SparkSession, base_dir: str) -> DataFrame:
    """Labelled, complete mart rows with a per-area row id."""
    return training.meeting_training_set(decision_features(spark, base_dir))


def persistence_predictions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Baseline predictions: each decision repeats the direction of the area's previous one."""
    return training.persistence_predictions(meeting_training_set(spark, base_dir))


def classification_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """Score table of the persistence baseline, replaced on every run."""
    scores = scoring.classification_scores(persistence_predictions(spark, base_dir))
    return _published(spark, base_dir, "classification_scores", scores)


def classification_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per-class report of the persistence baseline."""
    return scoring.classification_report(persistence_predictions(spark, base_dir))


def predicted_vs_actual_by_year(spark: SparkSession, base_dir: str) -> DataFrame:
    """Predicted against actual direction counts by year, for the persistence baseline."""
    return reports.predicted_vs_actual_by_year(persistence_predictions(spark, base_dir))


# ----------------------------------------------------------------- annual path

def annual_indicators_silver(spark: SparkSession, base_dir: str, output_dir: str | None = None,
                             fetched_dir: str | None = None) -> DataFrame:
    """Land indicator pages as bronze envelopes and decode them to silver rows.

    Both layers are written partitioned by indicator and snapshot_date with
    dynamic overwrite, so re-running a snapshot date replaces only its partitions.
    ``fetched_dir`` is the folder of an ``indicator_full_fetch``, whose pages are landed
    beside the others.  Returns the silver table as written.
    """
    out = output_dir or sinks.job_output(spark, "annual_indicators", base_dir)
    pages = read_table(spark, base_dir, "indicator_pages")
    if fetched_dir:
        fetched = indicator_fetch.fetched_pages(indicator_fetch.request_log(spark, f"{fetched_dir}/requests"))
        pages = pages.select(fetched.columns).unionByName(fetched)
    env = indicator_api.envelopes(pages)
    sinks.write_partitions(env, f"{out}/bronze", ["indicator", "snapshot_date"])
    bronze = spark.read.parquet(f"{out}/bronze").withColumn("snapshot_date", F.col("snapshot_date").cast("date"))
    sinks.write_partitions(indicator_api.silver_from_envelopes(bronze), f"{out}/silver",
                           ["indicator", "snapshot_date"])
    silver = spark.read.parquet(f"{out}/silver").withColumn("snapshot_date", F.col("snapshot_date").cast("date"))
    return silver.select(*indicator_api.SILVER_COLUMNS)


def _annual_silver(spark: SparkSession, base_dir: str) -> DataFrame:
    return indicator_api.annual_silver(read_table(spark, base_dir, "indicator_pages"))


def api_response_decode(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every landed indicator page split into metadata and records, with its envelope summary."""
    return indicator_api.api_response_decode(read_table(spark, base_dir, "indicator_pages"))


def indicator_page_completeness(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per indicator request: whether every page was landed."""
    return indicator_api.page_completeness(read_table(spark, base_dir, "indicator_pages"))


def indicator_full_fetch(spark: SparkSession, base_dir: str, source: indicator_fetch.Source | None = None,
                         output_dir: str | None = None) -> DataFrame:
    """Fetch every page of the annual indicators that has not been landed; one row per request with its outcome.

    Covers all nations that the tables or the source know.  Without a ``source`` the recorded
    replies in ``api_replies`` answer.  Requests and replies are logged below ``output_dir``, by default a
    new folder; a run over an earlier folder asks only for what is still missing.
    """
    areas = read_table(spark, base_dir, "areas").where(F.col("kind") == "nation").select("area_code")
    if source is None:
        replies = read_table(spark, base_dir, "api_replies")
        areas, source = areas.union(replies.select("area_code")), indicator_fetch.table_source(replies)
    log_path = f"{output_dir or work_path(spark, 'indicator_full_fetch', unique=True)}/requests"
    sent = indicator_fetch.fetch_missing(areas, read_table(spark, base_dir, "indicator_pages"),
                                         list(annual.INDICATOR_COLUMNS), source, log_path)
    records = F.when(F.col("error").isNull(), F.json_array_length(F.get_json_object("body", "$[1]")))
    return sent.select("area_code", "indicator", "page", "reason", "snapshot_date", "per_page", "request", "status",
                       records.alias("records"))


def country_annual_mart(spark: SparkSession, base_dir: str, country_name: str = annual.DEFAULT_COUNTRY) -> DataFrame:
    """Distinct non-NULL annual observations of one country; replaces the country mart table."""
    mart = annual.country_annual_mart(_annual_silver(spark, base_dir), country_name)
    return _published(spark, base_dir, "country_annual_mart", mart)


def annual_wide_panel(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every country's annual indicators, one row per country and year."""
    return annual.annual_wide_panel(_annual_silver(spark, base_dir))


def annual_training_set(spark: SparkSession, base_dir: str, country_name: str = annual.DEFAULT_COUNTRY) -> DataFrame:
    """One country's annual training rows."""
    return annual.annual_training_set(_annual_silver(spark, base_dir), country_name)


def indicator_revision_log(spark: SparkSession, base_dir: str) -> DataFrame:
    """Annual values that change between consecutive snapshots."""
    return annual.indicator_revision_log(_annual_silver(spark, base_dir))


# ------------------------------------------------------------ statistical files

STAT_DATASETS = tuple(stat_files.MEASURE_POSITIONS)


def stat_files_bronze(spark: SparkSession, base_dir: str, output_dir: str | None = None) -> DataFrame:
    """Land the latest fetched bytes per area, dataset and run date, partitioned by
    dataset and snapshot_date; a rerun replaces only its run dates."""
    out = output_dir or sinks.job_output(spark, "stat_files_bronze", base_dir)
    objects = stat_files.bronze_objects(read_table(spark, base_dir, "stat_files"))
    sinks.write_partitions(objects, out, ["dataset", "snapshot_date"])
    landed = spark.read.parquet(out).withColumn("snapshot_date", F.col("snapshot_date").cast("date"))
    return landed.select("dataset", "snapshot_date", "area_code", "file_id", "fetched_at", "content", "size")


def snapshot_read(spark: SparkSession, base_dir: str, run_date=None, datasets=STAT_DATASETS,
                  on_missing: str = "skip", output_dir: str | None = None) -> DataFrame:
    """One run date of the landed raw files for the requested datasets (default: the latest date).

    Only that date's partition is read.  A date whose files have not been landed yet, or have changed
    since, is landed first; others are left alone.
    """
    out = output_dir or sinks.job_output(spark, "snapshots", base_dir)
    files = read_table(spark, base_dir, "stat_files")
    objects = stat_files.landed_snapshot(files, out, run_date)
    return stat_files.snapshot_objects(objects, list(datasets), on_missing)


def stat_file_cells(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every data record of every fetched file as its list of text cells."""
    return stat_files.stat_file_cells(read_table(spark, base_dir, "stat_files"))


def time_order_check(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per fetched file: do its data records run in non-decreasing date order?"""
    return stat_files.time_order_check(read_table(spark, base_dir, "stat_files"))


def stat_file_rejected_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Data records with invalid dates, and fetches that landed no content."""
    return stat_files.rejected_rows(read_table(spark, base_dir, "stat_files"))


def stat_tables_silver(spark: SparkSession, base_dir: str, output_dir: str | None = None) -> DataFrame:
    """Clean long series from the statistical files.

    Also writes one wide silver table per dataset (SQL-safe names) and the
    rejected records beside them; missing fetches are reported there and skipped.
    """
    out = output_dir or sinks.job_output(spark, "stat_tables_silver", base_dir)
    stat_files_bronze(spark, base_dir, f"{out}/_raw")
    counted, records = stat_files.parsed_counted_records(read_table(spark, base_dir, "stat_files"))
    # Each file is parsed once; the wide tables, the rejects and the long result
    # all read the persisted records.
    records = records.persist()
    clean = stat_files.clean_from_records(records).persist()
    tables = {dataset: stat_files.wide_from_clean(clean, dataset) for dataset in STAT_DATASETS}
    tables["_rejected"] = stat_files.rejects_from_records(counted, records)
    clean.count()
    # Each table is many small files and keeps few tasks busy, so they are written side by side.
    with ThreadPoolExecutor(max_workers=len(tables)) as pool:
        list(pool.map(lambda name: sinks.write_partitions(tables[name], f"{out}/{name}", ["snapshot_date"]), tables))
    return stat_files.long_from_clean(clean)


def stat_refresh_audit(spark: SparkSession, base_dir: str, output_dir: str | None = None) -> DataFrame:
    """Refresh the statistical tables and account for every file and data record on the way."""
    out = output_dir or sinks.job_output(spark, "stat_refresh_audit", base_dir)
    stat_tables_silver(spark, base_dir, out)
    landed = spark.read.parquet(f"{out}/_raw").withColumn("snapshot_date", F.col("snapshot_date").cast("date"))
    return stat_files.refresh_audit(read_table(spark, base_dir, "stat_files"), landed)


def not_null_checks(spark: SparkSession, base_dir: str) -> DataFrame:
    """The 23 not-null rules of the source tables: failures per rule, pass or fail."""
    def missing(table: str, *columns: str) -> quality.Rules:
        return {(table, c): F.col(c).isNull() for c in columns}

    wide = {(dataset, name): (F.col("dataset") == dataset) & F.col(column).isNull()
            for dataset in STAT_DATASETS for name, column in stat_files.wide_names(dataset).items()}
    return quality.not_null_checks([
        (_annual_silver(spark, base_dir), missing("annual_indicators_silver", "date", "indicator_id", "countryiso3code")),
        (read_table(spark, base_dir, "rate_decisions"), missing("rate_decisions", "date", "cash_rate")),
        (stat_files.clean_records(read_table(spark, base_dir, "stat_files")), wide)])


# ---------------------------------------------------------------- web pages

def html_first_table_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every row of the first table of each fetched decision page, as cell texts."""
    return html_tables.html_first_table_rows(read_table(spark, base_dir, "decision_pages"))


def decisions_from_pages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Decision rows parsed from the first table of each fetched page."""
    return html_tables.decisions_from_pages(read_table(spark, base_dir, "decision_pages"))


def keyword_in_context(spark: SparkSession, base_dir: str, keyword: str = "Cash rate") -> DataFrame:
    """Up to twenty 100-character snippets per page from each match of ``keyword``."""
    return html_tables.keyword_in_context(read_table(spark, base_dir, "decision_pages"), keyword)


# --------------------------------------------------------------- SDMX cubes

def sdmx_observations(spark: SparkSession, base_dir: str, series_key: str | None = None) -> DataFrame:
    """Long observations of every SDMX-JSON cube (optionally one series key)."""
    return sdmx.sdmx_observations(read_table(spark, base_dir, "sdmx_documents"), series_key)


def sdmx_dimensions(spark: SparkSession, base_dir: str) -> DataFrame:
    """The series and observation dimensions of every cube with their code values."""
    return sdmx.sdmx_dimensions(read_table(spark, base_dir, "sdmx_documents"))


# ------------------------------------------------------------- decision feed

def _ingest(spark: SparkSession, base_dir: str, dedup: bool, output_dir: str | None):
    job = "feed_consumer_dedup" if dedup else "feed_consumer"
    out = output_dir or sinks.job_output(spark, job, base_dir)
    return feed_stream.ingest(spark, table_path(base_dir, "decision_feed"), out, dedup=dedup)


def decision_feed_ingest(spark: SparkSession, base_dir: str, output_dir: str | None = None) -> DataFrame:
    """Stream the feed into the decision table (no de-duplication); malformed messages rejected."""
    accepted, _ = _ingest(spark, base_dir, False, output_dir)
    return feed_stream.read_output(spark, accepted, feed_stream.ACCEPTED_COLUMNS)


def feed_reject_messages(spark: SparkSession, base_dir: str, output_dir: str | None = None) -> DataFrame:
    """The reject table of the feed consumer: messages whose data is not a JSON object."""
    _, rejected = _ingest(spark, base_dir, False, output_dir)
    return feed_stream.read_output(spark, rejected, feed_stream.REJECT_COLUMNS)


def decision_feed_dedup_stream(spark: SparkSession, base_dir: str, output_dir: str | None = None) -> DataFrame:
    """Stream the feed with redelivered messages removed by msg_id."""
    accepted, _ = _ingest(spark, base_dir, True, output_dir)
    return feed_stream.read_output(spark, accepted, feed_stream.ACCEPTED_COLUMNS)


def decisions_with_feed(spark: SparkSession, base_dir: str) -> DataFrame:
    """Staged decisions over the loaded table and the de-duplicated feed together."""
    rows = feed_stream.loaded_with_feed(read_table(spark, base_dir, "rate_decisions"),
                                        decision_feed_dedup_stream(spark, base_dir))
    return dec.stage_decisions(rows, "midpoint")


def decision_publisher(spark: SparkSession, base_dir: str, output_dir: str | None = None) -> DataFrame:
    """Compare each area's newest page with the staged table; bootstrap or publish.

    Side effects go below ``output_dir`` (default: the job's own folder): the decision
    table is created if absent and receives the bootstrap rows, and the topic receives one
    JSON message per published row.  A second run with the same pages adds nothing.
    """
    out = output_dir or sinks.job_output(spark, "decision_publisher", base_dir)
    plan = publisher.publication_plan(read_table(spark, base_dir, "decision_pages"),
                                      decision_staging(spark, base_dir))
    publisher.publish(spark, plan, f"{out}/decision_table", f"{out}/topic")
    return plan.drop("fetched_at")


def live_decision_mart(spark: SparkSession, base_dir: str, output_dir: str | None = None) -> DataFrame:
    """The decision mart over loaded, bootstrapped and streamed decisions together; replaces its table.

    New decisions on the pages are published first, and their messages are consumed like those
    of the feed.  A second run over the same tables publishes and loads nothing.
    """
    out = output_dir or sinks.job_output(spark, "live_decision_mart", base_dir)
    decision_publisher(spark, base_dir, out)
    accepted, _ = feed_stream.ingest(spark, f"{out}/topic", f"{out}/consumer", dedup=True)
    rows = feed_stream.loaded_with_feed(read_table(spark, base_dir, "rate_decisions"),
                                        decision_feed_dedup_stream(spark, base_dir))
    rows = feed_stream.loaded_with_feed(rows, feed_stream.read_output(spark, accepted, feed_stream.ACCEPTED_COLUMNS))
    rows = rows.unionByName(spark.read.schema(publisher.DECISION_TABLE_SCHEMA).parquet(f"{out}/decision_table"))
    mart = marts.decision_feature_mart(dec.stage_decisions(rows), _clean_rows(spark, base_dir))
    sinks.replace_table(mart, f"{out}/mart")
    return spark.read.parquet(f"{out}/mart")


def rate_cycles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every area's tightening and easing cycles with the state of the economy at their start."""
    return history.rate_cycles(decisions_with_feed(spark, base_dir), _clean_rows(spark, base_dir))


def series_screening(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every published series as a possible model input: its cover of the decisions and its correlation with them."""
    return history.series_screening(decisions_with_feed(spark, base_dir), latest_observation_per_period(spark, base_dir))


def refresh_changes(spark: SparkSession, base_dir: str, run_date: dt.date = history.LAST_REFRESHES[1],
                    previous_date: dt.date = history.LAST_REFRESHES[0]) -> DataFrame:
    """What the refresh of one day changed in the decision mart since that of an earlier one.

    Each mart rests on what was stored before its day: decisions, messages and observations alike.
    """
    streamed = decision_feed_dedup_stream(spark, base_dir)

    def mart(day: dt.date) -> DataFrame:
        start = F.lit(dt.datetime(day.year, day.month, day.day, tzinfo=dt.timezone.utc))
        rows = feed_stream.loaded_with_feed(read_table(spark, base_dir, "rate_decisions"), streamed).where(F.col("loaded_at") < start)
        known = read_table(spark, base_dir, "observations").where(F.col("snapshot_date") < F.lit(day))
        return marts.decision_feature_mart(dec.stage_decisions(rows), _clean_from(known))

    return history.mart_changes(mart(previous_date), mart(run_date))


def decision_reconciliation(spark: SparkSession, base_dir: str) -> DataFrame:
    """Decisions that the newest official pages and the stored and streamed ones do not agree on."""
    return dec.reconcile(decisions_from_pages(spark, base_dir), decisions_with_feed(spark, base_dir))


# ---------------------------------------------------------------------- models

def train_test_split(spark: SparkSession, base_dir: str, share: float = modeling.MEETING_TEST_SHARE,
                     seed: int = 42) -> DataFrame:
    """Seeded exact-size train/test split of the meeting training set."""
    split = modeling.split_rows(meeting_training_set(spark, base_dir), share=share, seed=seed)
    return split.select("area_code", "date", "split")


def smote_oversample(spark: SparkSession, base_dir: str, seed: int = 42) -> DataFrame:
    """Balanced training rows: every train row plus exact-neighbour synthetic rows."""
    split = modeling.split_rows(meeting_training_set(spark, base_dir), seed=seed)
    return modeling.balanced_train(split.where("split = 'train'"), seed=seed).select(
        "area_code", "date", "synthetic", *marts.LAG_NAMES, training.LABEL)


def smote_approx_neighbours(spark: SparkSession, base_dir: str, seed: int = 42) -> DataFrame:
    """As smote_oversample, with neighbours looked for in a row's own part of the feature space alone."""
    split = modeling.split_rows(meeting_training_set(spark, base_dir), seed=seed)
    return modeling.balanced_train(split.where("split = 'train'"), seed=seed, exact=False).select(
        "area_code", "date", "synthetic", *marts.LAG_NAMES, training.LABEL)


def _meeting(spark: SparkSession, base_dir: str, *names: str):
    return modeling.meeting_comparison(meeting_training_set(spark, base_dir), names=names or models.MODEL_ORDER)


def logistic_regression_classifier(spark: SparkSession, base_dir: str) -> DataFrame:
    """Test-row predictions of the logistic regression."""
    return modeling.model_predictions(_meeting(spark, base_dir, "logistic_regression")[1], "logistic_regression")


def random_forest_classifier(spark: SparkSession, base_dir: str) -> DataFrame:
    """Test-row predictions of the random forest."""
    return modeling.model_predictions(_meeting(spark, base_dir, "random_forest")[1], "random_forest")


def boosted_trees_classifier(spark: SparkSession, base_dir: str) -> DataFrame:
    """Test-row predictions of the boosted trees."""
    return modeling.model_predictions(_meeting(spark, base_dir, "boosted_trees")[1], "boosted_trees")


def best_model_holdout_predictions(spark: SparkSession, base_dir: str) -> DataFrame:
    """The most accurate model's test predictions with features; outputs published."""
    return spark.read.parquet(_contest(spark, base_dir, meeting_training_set(spark, base_dir))["predictions"])


def _contest(spark: SparkSession, base_dir: str, rows: DataFrame, run_date: dt.date | None = None) -> dict[str, str]:
    """Train and compare the models on ``rows`` and publish everything; returns the paths."""
    split, comp = modeling.meeting_comparison(rows)
    # The split holds every training row, already computed.
    return modeling.publish_meeting_outputs(spark, sinks.job_output(spark, "meeting_models", base_dir), split, comp, split,
                                            run_date or dt.date.today())


def forest_feature_importance(spark: SparkSession, base_dir: str) -> DataFrame:
    """Random forest importances of the six lag features, ranked."""
    return modeling.feature_importance(spark, _meeting(spark, base_dir, "random_forest")[1])


def next_decision_forecast(spark: SparkSession, base_dir: str, run_date: dt.date | None = None,
                           mode: str = "current") -> DataFrame:
    """Per area, the saved winner's forecast of the next decision's direction; replaces the forecast table.

    The models are trained and published first if no winner has been saved yet.
    """
    # Cached, because training needs the same rows.
    rows = meeting_training_set(spark, base_dir).persist()
    forecast = modeling.forecast_next(_saved_winner(spark, base_dir, rows), rows, run_date or dt.date.today(), mode)
    published = _published(spark, base_dir, "next_decision_forecast", forecast)
    rows.unpersist()
    return published


def _saved_winner(spark: SparkSession, base_dir: str, rows: DataFrame | None = None) -> PipelineModel:
    """The published winner.  If there is none yet, the models are trained first, on ``rows`` if given."""
    path = f"{sinks.job_output(spark, 'meeting_models', base_dir)}/model"
    try:
        spark.read.text(f"{path}/metadata")
    except AnalysisException as missing:
        if missing.getCondition() != "PATH_NOT_FOUND":
            raise
        _contest(spark, base_dir, rows or meeting_training_set(spark, base_dir))
    return PipelineModel.load(path)


def decision_stream_forecast(spark: SparkSession, base_dir: str, output_dir: str | None = None) -> DataFrame:
    """For each decision that arrives by message, the forecast of the area's next one from that day's indicators.

    Uses the saved winner like ``next_decision_forecast``.  The figures are read anew for every
    batch of messages; decisions for which one is missing give no row.
    """
    model, names = _saved_winner(spark, base_dir), marts.FEATURE_NAMES

    def forecast(decisions: DataFrame) -> DataFrame:
        known = marts.decision_indicators(decisions, _clean_rows(spark, base_dir)).dropna(subset=list(names))
        return modeling.directions_after(model, known)

    schema = f"area_code string, date date, {', '.join(f'{f} double' for f in names)}, predicted_direction string"
    return forecasts.score_new_decisions(spark, table_path(base_dir, "decision_feed"),
                                         output_dir or sinks.job_output(spark, "decision_stream_forecast", base_dir),
                                         forecast, schema)


def walk_forward_backtest(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every year's decisions as a model trained on earlier years alone would have predicted them.

    Features hold only figures released before each decision.  Replaces the backtest table.
    """
    rows = training.meeting_training_set(release_time_feature_mart(spark, base_dir))
    return _published(spark, base_dir, "walk_forward_backtest", modeling.walk_forward_backtest(rows))


def model_save_reload(spark: SparkSession, base_dir: str) -> DataFrame:
    """The winner's test predictions before saving and after reloading the model."""
    split, comp = _meeting(spark, base_dir)
    path = modeling.save_model(comp.fitted[comp.winner],
                               f"{sinks.job_output(spark, 'meeting_models_reload', base_dir)}/model")
    test = split.where(F.col("split") == "test")
    # The fitted winner predicted the test rows when the models were compared.
    before = modeling.model_predictions(comp, comp.winner).withColumnRenamed("predicted", "predicted_before")
    after = models.predict(PipelineModel.load(path), test, ["area_code", "date"]).withColumnRenamed(
        "predicted", "predicted_after")
    joined = before.join(after, ["area_code", "date"])
    return joined.select("area_code", "date", "predicted_before", "predicted_after",
                         (F.col("predicted_before") == F.col("predicted_after")).alias("same"))


def train_meeting_classifiers(spark: SparkSession, base_dir: str, run_date: dt.date | None = None) -> DataFrame:
    """Train, compare and publish the meeting classifiers; returns the score table."""
    return spark.read.parquet(_contest(spark, base_dir, meeting_training_set(spark, base_dir), run_date)["scores"])


def annual_direction_classifier(spark: SparkSession, base_dir: str,
                                country_name: str = annual.DEFAULT_COUNTRY) -> DataFrame:
    """The annual winner's predictions for the held-out years; none for a country without complete years."""
    rows = annual_training_set(spark, base_dir, country_name)
    predicted, winner = modeling.annual_predictions(modeling.split_rows(rows, ["date"], modeling.ANNUAL_TEST_SHARE), ["date"])
    return predicted.select("date", "actual", "predicted", F.lit(winner).alias("model_name"))


def train_annual_classifiers(spark: SparkSession, base_dir: str, country_name: str = annual.DEFAULT_COUNTRY) -> DataFrame:
    """Train and compare the annual classifiers; publish predictions, scores and importances."""
    split, comp = modeling.annual_comparison(annual_training_set(spark, base_dir, country_name))
    out = sinks.job_output(spark, "annual_models", base_dir)
    features = split.select("date", *modeling.ANNUAL_FEATURES)
    sinks.replace_table(features.join(modeling.model_predictions(comp, comp.winner), "date")
                        .withColumn("model_name", F.lit(comp.winner)), f"{out}/predictions")
    sinks.replace_table(comp.scores, f"{out}/scores")
    sinks.replace_table(modeling.feature_importance(spark, comp), f"{out}/importances")
    return spark.read.parquet(f"{out}/scores")


def pooled_annual_predictions(spark: SparkSession, base_dir: str) -> DataFrame:
    """One model for the annual rows of all countries: its held-out predictions beside the rows it learnt from.

    The test rows replace the predictions table.
    """
    rows = modeling.pooled_annual_predictions(annual.pooled_training_set(annual_wide_panel(spark, base_dir)))
    tested = _published(spark, base_dir, "pooled_annual_predictions", rows.where(F.col("split") == "test"))
    return rows.where(F.col("split") == "train").unionByName(tested)


# --------------------------------------------------------------------- refresh

def live_refresh(spark: SparkSession, base_dir: str, run_date: dt.date | None = None,
                 output_dir: str | None = None) -> DataFrame:
    """Every area's next decision as forecast by a model trained on all decisions, however they came.

    Rebuilds the live decision mart, so decisions known only from a page or a message count as
    well, and trains and publishes the models on it.  Returns a row per area with the values that its
    forecast rests on.
    """
    out = output_dir or sinks.job_output(spark, "live_refresh", base_dir)
    # The split holds every training row, already computed.
    rows, comp = modeling.meeting_comparison(training.meeting_training_set(live_decision_mart(spark, base_dir, f"{out}/decisions")))
    day = run_date or dt.date.today()
    paths = modeling.publish_meeting_outputs(spark, out, rows, comp, rows, day)
    known = first_by(rows, ["area_code"], [("date", "desc", True)]).select("area_code", "rate_change", "cash_rate",
                                                                          *marts.FEATURE_NAMES)
    sizes = rows.groupBy("area_code").agg(F.count("*").alias("training_rows"))
    return (spark.read.parquet(paths["forecast"]).join(known, "area_code").join(sizes, "area_code")
            .select("area_code", "date", "based_on", "rate_change", "cash_rate", *marts.FEATURE_NAMES, "training_rows",
                    "predicted_direction", F.lit(comp.winner).alias("model_name")))


def similar_past_decisions(spark: SparkSession, base_dir: str, k: int = 5, output_dir: str | None = None) -> DataFrame:
    """Precedents to set beside each area's forecast: what was decided in the ``k`` most similar situations.

    Rests on the same decisions as ``live_refresh``, however they came.
    """
    out = output_dir or sinks.job_output(spark, "similar_past_decisions", base_dir)
    return history.similar_decisions(training.meeting_training_set(live_decision_mart(spark, base_dir, out)), k)


def scheduled_refresh(spark: SparkSession, base_dir: str, run_date: dt.date | None = None) -> DataFrame:
    """The monthly refresh of every layer; one summary row per written table."""
    from ratecast.plans.refresh import scheduled_refresh as refresh
    return refresh(spark, base_dir, run_date)

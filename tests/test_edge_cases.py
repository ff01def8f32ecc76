"""Unusual input, built by hand, for the functions and jobs that read raw sources."""

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from ratecast import jobs
from ratecast.functions.dates import epoch_ns_to_date
from ratecast.functions.text import decode_html_entities, stripped
from ratecast.ml.split import hash_split
from ratecast.operators import approx_quartiles
from ratecast.plans import observations


@pytest.mark.parametrize("n", [1_000, 30_000])
def test_split_is_exact_with_repeated_and_missing_keys(spark, n):
    rows = spark.range(n).select(F.when(F.col("id") % 10 > 0, F.floor(F.col("id") / 2)).alias("k"), "id")
    found = hash_split(rows, ["k"], 0.2)
    assert found.count() == n and found.select("id").distinct().count() == n
    assert found.where("split = 'test'").count() == math.ceil(n * 0.2)


@pytest.mark.parametrize("text, decoded", [
    ("&rsquo;&eacute;&euro;", "’é€"), ("&#38;lt; &amp;lt;", "&lt; &lt;"), ("&#1114112;&#0;&#99999999999999999999;", "�" * 3),
    ("&#x20AC; &#8364;", "€ €"), ("a & b &unknown; &;", "a & b &unknown; &;"), (None, None), ("", ""),
])
def test_character_references(spark, text, decoded):
    row = spark.createDataFrame([(text,)], "t string").select(decode_html_entities("t").alias("d"))
    assert row.first()["d"] == decoded


def test_white_space_and_extreme_times(spark):
    row = spark.createDataFrame([("\t 7 May\n", -2**63, -1, 2**63 - 1)], "t string, low bigint, before bigint, high bigint").select(
        stripped("t").alias("t"), *(epoch_ns_to_date(c).alias(c) for c in ("low", "before", "high"))).first()
    assert row.asDict() == {"t": "7 May", "low": dt.date(1677, 9, 21), "before": dt.date(1969, 12, 31), "high": dt.date(2262, 4, 11)}


def test_quartiles_of_small_groups_are_the_nearest_ranks(spark):
    rows = spark.range(60).select(F.lit("a").alias("g"), F.col("id").cast("double").alias("v"))
    found = approx_quartiles(rows, ["g"], "v").first()
    for name, p in (("q25", 0.25), ("q50", 0.5), ("q75", 0.75)):
        assert abs(found[name] - p * 59) <= 0.6


def test_two_series_in_one_panel_cell_fail(spark):
    day = dt.date(2020, 3, 31)
    rows = [("AAA", day, "trimmed_mean_yoy", 1.0), ("AAA", day, "trimmed_mean_yoy", 1.0)]
    table = spark.createDataFrame(rows, "area_code string, period date, measure string, value double")
    with pytest.raises(Exception, match="two rows for one"):
        observations.headline_wide_panel(table).collect()
    assert observations.headline_wide_panel(table.limit(1)).count() == 1


DECISIONS = "area_code string, date string, change string, cash_rate string, loaded_at timestamp"


def test_purge_covers_rows_landed_later(spark, tmp_path):
    now = dt.datetime(2026, 1, 1)
    rows = [("AAA", "7 May 2024", "0", "4.1", now), ("AAA", "\t99 May 2099\n", "0", "0", now), ("AAA", None, "0", "0", now)]
    path = str(tmp_path / "landed" / "rate_decisions.parquet")
    spark.createDataFrame(rows, DECISIONS).write.parquet(path)
    assert jobs.decision_sentinel_purge(spark, str(tmp_path / "landed")).count() == 2
    spark.createDataFrame([("BBB", "8 May 2024", "0", "4.1", now)], DECISIONS).write.mode("append").parquet(path)
    assert jobs.decision_sentinel_purge(spark, str(tmp_path / "landed")).count() == 3


def test_corrections_by_default_and_by_hand(spark, tmp_path):
    now = dt.datetime(2026, 1, 1)
    rows = [("AAA", "7 May 1990", "-0.50", "17.00 to 17.50", now), ("AAA", "8 June 1990", "0.25", "17.00", now)]
    spark.createDataFrame(rows, DECISIONS).write.parquet(str(tmp_path / "rate_decisions.parquet"))
    found = jobs.decision_corrections(spark, str(tmp_path)).orderBy("date").collect()
    assert [(r["cash_rate"], r["patched"]) for r in found] == [(17.25, True), (17.0, False)]
    fix = ("AAA", "1990-06-08", None, 0.5)
    found = jobs.decision_corrections(spark, str(tmp_path), [fix]).orderBy("date").collect()
    assert [(r["cash_rate"], r["rate_change"], r["patched"]) for r in found] == [(None, -0.5, False), (17.0, 0.5, True)]
    with pytest.raises(Exception, match="repeated in the patch"):
        jobs.decision_corrections(spark, str(tmp_path), [fix, fix]).collect()


def test_vintages(spark):
    ns = lambda day: (day - dt.date(1970, 1, 1)).days * 86_400 * 10**9
    march, june = dt.date(2020, 3, 31), dt.date(2020, 6, 30)
    first, second = dt.date(2020, 7, 1), dt.date(2020, 10, 1)
    rows = [(1, march, 1.0, first), (1, march, 1.0, first), (2, june, None, first), (3, march, 1.5, second), (4, june, 2.0, second),
            (5, dt.date(2255, 1, 1), 9.0, second)]
    table = spark.createDataFrame([(i, "AAA", "cpi", "s", ns(p), v, dt.datetime(2020, 7, 1), s) for i, p, v, s in rows],
                                  "obs_id bigint, area_code string, dataset string, series_id string, period_ns bigint, value double, "
                                  "released_at timestamp, snapshot_date date")
    assert [tuple(r)[1:] for r in observations.measure_vintage_report(table).orderBy("snapshot_date").collect()] == [
        (first, 2, 2, 0, 0, None, None), (second, 2, 0, 2, 1, 0.5, 0.5)]

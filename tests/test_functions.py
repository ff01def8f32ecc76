"""Column expressions on hand-made odd inputs."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from ratecast.functions import (day_first_date, decode_html_entities, direction_three_way, direction_two_way,
                                epoch_ns_to_date, month_name_date, plain_number, rate_value, sql_safe_name,
                                sql_safe_names)
from ratecast.functions.display import percent_text
from ratecast.functions.text import html_cell_text


def _one(spark, expr, value, schema="v string"):
    return spark.createDataFrame([(value,)], schema).select(expr(F.col("v")).alias("o")).first()["o"]


@pytest.mark.parametrize("text,want", [
    ("7 May 2024", dt.date(2024, 5, 7)), ("18 June 2024", dt.date(2024, 6, 18)),
    ("  4 Feb 1991 ", dt.date(1991, 2, 4)), ("12 September 1991", dt.date(1991, 9, 12)),
    ("99 May 2099", None), ("5 Sept 2001", None), ("", None), (None, None)])
def test_month_name_date(spark, text, want):
    assert _one(spark, month_name_date, text) == want


@pytest.mark.parametrize("text,want", [
    ("31/03/2023", dt.date(2023, 3, 31)), ("1/3/2023", dt.date(2023, 3, 1)), ("31/02/2023", None),
    ("3/13/2023", None), ("2018-06", None), ("n.a.", None)])
def test_day_first_date(spark, text, want):
    assert _one(spark, day_first_date, text) == want


@pytest.mark.parametrize("text,want", [
    (" 1.5 ", 1.5), ("-0.25", -0.25), ("+1", 1.0), ("3.", 3.0), (".5", 0.5), ("n/a", None), ("..", None),
    ("-", None), ("", None), ("1e3", None), ("NaN", None), ("1,000", None)])
def test_plain_number(spark, text, want):
    assert _one(spark, plain_number, text) == want


@pytest.mark.parametrize("text,mode,want", [
    ("+0.25", "midpoint", 0.25), ("17.00 to 17.50", "midpoint", 17.25), ("0.25 to -0.25", "midpoint", 0.0),
    ("-0.50 to -1.00", "midpoint", -0.75), ("17.00 to 17.50", "coerce", None), ("0", "strict", 0.0),
    ("abc", "midpoint", None)])
def test_rate_value(spark, text, mode, want):
    assert _one(spark, lambda c: rate_value(c, mode), text) == want


def test_rate_value_strict_fails_on_range(spark):
    with pytest.raises(Exception):
        _one(spark, lambda c: rate_value(c, "strict"), "1.00 to 2.00")


def test_epoch_nanos_to_utc_date(spark):
    cases = [(0, dt.date(1970, 1, 1)), (-1, dt.date(1969, 12, 31)),
             (86_400_000_000_000 - 1, dt.date(1970, 1, 1)), (-86_400_000_000_000, dt.date(1969, 12, 31)),
             (1_656_547_200_000_000_000, dt.date(2022, 6, 30))]
    for ns, want in cases:
        assert _one(spark, epoch_ns_to_date, ns, "v long") == want


def test_direction_labels_keep_null_and_nan(spark):
    df = spark.createDataFrame([(0.25,), (0.0,), (-0.5,), (None,), (float("nan"),)], "v double")
    three = [r[0] for r in df.select(direction_three_way("v")).collect()]
    two = [r[0] for r in df.select(direction_two_way("v")).collect()]
    assert three == ["raise", "hold", "cut", None, None]
    assert two == ["up", "down", "down", None, None]


def test_html_text_and_entities(spark):
    assert _one(spark, decode_html_entities, "a &amp;lt; b &#8364; &#x41;") == "a &lt; b € A"
    assert _one(spark, html_cell_text, "<th scope='row'>\n   19 Mar\n 2026  </th>") == "19 Mar 2026"


def test_percent_text_rounds_half_even(spark):
    assert _one(spark, percent_text, 3.4, "v double") == "3.40%"
    assert _one(spark, percent_text, 0.125, "v double") == "0.12%"


def test_sql_safe_names():
    assert sql_safe_name("GDP_%") == "GDP__"
    assert sql_safe_name("overall_AU$") == "overall_AU_"
    assert sql_safe_names(["GDP_%", "bulk_AU$"]) == ["GDP__", "bulk_AU_"]
    with pytest.raises(ValueError):
        sql_safe_names(["rate_%", "rate_$"])

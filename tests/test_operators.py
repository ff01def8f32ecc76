"""Generic operators against brute-force Python on hand-made inputs with ties, NULLs and skew."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from ratecast.ml import scoring
from ratecast.operators import (asof_join, asof_join_bucketed, asof_join_many, correlation_matrix, exact_quantiles,
                                first_by, percent_change, series_extent, summary_stats)
from ratecast.plans.series import series_gap_fill


def _brute_asof(left, right):
    out = []
    for (lid, key, t) in left:
        cands = [r for r in right if r[0] == key and r[1] is not None and r[1] <= t]
        if not cands:
            out.append((lid, None, None, None))
            continue
        best = max(cands, key=lambda r: (r[1], r[2]))
        out.append((lid, best[1], best[2], best[3]))
    return sorted(out)


@pytest.fixture(scope="module")
def asof_input(spark):
    rng = random.Random(7)
    left = [(i, rng.choice(["a", "b", "c", None]), rng.randint(0, 60)) for i in range(300)]
    # One hot key holds most right rows; ties at equal times, NULL values and NULL times.
    right = [(rng.choice(["a"] * 6 + ["b", "c", "d"]), rng.choice([None] + list(range(0, 60))),
              f"s{rng.randint(0, 3)}", rng.choice([None, 1.0, 2.5, -3.0])) for _ in range(600)]
    right = list({(k, t, s): (k, t, s, v) for k, t, s, v in right}.values())
    l_df = spark.createDataFrame(left, "id long, k string, t long")
    r_df = spark.createDataFrame(right, "k string, rt long, sid string, v double")
    return left, right, l_df, r_df


def _rows(df):
    return sorted((r["id"], r["matched_time"], r["sid"], r["v"]) for r in df.collect())


def test_asof_join_matches_brute_force(spark, asof_input):
    left, right, l_df, r_df = asof_input
    got = asof_join(l_df, r_df, ["k"], "t", "rt", ["sid", "v"], tie_breaker="sid")
    assert _rows(got) == _brute_asof(left, right)


def test_bucketed_asof_equals_brute_force(spark, asof_input):
    left, right, l_df, r_df = asof_input
    got = asof_join_bucketed(l_df, r_df, ["k"], "t", "rt", ["sid", "v"], tie_breaker="sid",
                             bucket=lambda c: F.floor(c / 7))
    assert _rows(got) == _brute_asof(left, right)


def test_asof_plan_has_no_nested_loop_or_python(spark, asof_input):
    _, _, l_df, r_df = asof_input
    plan = asof_join(l_df, r_df, ["k"], "t", "rt", ["sid", "v"])._jdf.queryExecution().executedPlan().toString()
    assert "NestedLoop" not in plan and "Python" not in plan and "Cartesian" not in plan


def test_asof_many_inner_and_left(spark):
    spine = spark.createDataFrame([("x", 5), ("x", 10), ("y", 1)], "k string, t long")
    s1 = spark.createDataFrame([("x", 5, 1.0), ("x", 9, None), ("y", 2, 3.0)], "k string, t long, v double")
    s2 = spark.createDataFrame([("x", 1, 7.0)], "k string, t long, w double")
    left = {(r.k, r.t): (r.a, r.b) for r in asof_join_many(spine, {"a": s1, "b": s2}, ["k"], "t", "t").collect()}
    assert left[("x", 5)] == ((5, 1.0), (1, 7.0))
    assert left[("x", 10)] == ((9, None), (1, 7.0))   # the matched row's NULL is kept
    assert left[("y", 1)] == (None, None)
    inner = asof_join_many(spine, {"a": s1, "b": s2}, ["k"], "t", "t", how="inner")
    assert sorted((r.k, r.t) for r in inner.collect()) == [("x", 5), ("x", 10)]


def test_first_by_matches_sort(spark):
    rng = random.Random(3)
    rows = [(rng.choice("ab"), rng.choice([None, 1, 2, 3]), rng.random(), i) for i in range(200)]
    df = spark.createDataFrame(rows, "k string, a long, b double, i long")
    got = {r.k: r.i for r in first_by(df, ["k"], [("a", "desc", True), ("b", "asc", True)]).collect()}
    for k in "ab":
        group = [r for r in rows if r[0] == k]
        want = sorted(group, key=lambda r: (r[1] is None, -(r[1] or 0), r[2]))[0][3]
        assert got[k] == want


def test_exact_quantiles_small_and_large_groups(spark):
    rng = np.random.default_rng(5)
    big = np.concatenate([np.full(9000, 2.5), rng.normal(size=16000)])   # a hot value and a large group
    rows = [("big", float(x)) for x in big] + [("tiny", x) for x in (1.0, 2.0, 3.0, 4.0)] + [("one", 7.0)]
    df = spark.createDataFrame(rows, "g string, v double")
    got = {r.g: (r.q0, r.q1, r.q2) for r in exact_quantiles(df, ["g"], "v", [0.25, 0.5, 0.75]).collect()}
    assert got["tiny"] == pytest.approx((1.75, 2.5, 3.25))
    assert got["one"] == pytest.approx((7.0, 7.0, 7.0))
    assert got["big"] == pytest.approx(tuple(np.percentile(big, [25, 50, 75])))


def test_summary_stats_std_needs_two_values(spark):
    df = spark.createDataFrame([("a", 1.0), ("a", 3.0), ("b", 5.0), ("b", None)], "g string, v double")
    got = {r.g: r for r in summary_stats(df, ["g"], "v").collect()}
    assert got["a"].n == 2 and got["a"].std == pytest.approx(2 ** 0.5)
    assert got["b"].n == 1 and got["b"].std is None


def test_correlation_pairwise_complete(spark):
    df = spark.createDataFrame([("a", 1.0, 1.0), ("a", 2.0, 3.0), ("a", None, 9.0), ("a", 4.0, 4.0),
                                ("a", 5.0, None)], "g string, x double, y double")
    got = {(r.feature_x, r.feature_y): (r.pairs, r.corr) for r in correlation_matrix(df, ["g"], ["x", "y"]).collect()}
    assert got[("x", "y")][0] == 3 and got[("x", "y")][1] == pytest.approx(0.928571, abs=1e-6)
    assert got[("y", "x")] == got[("x", "y")]
    assert got[("x", "x")][1] == pytest.approx(1.0)


def test_correlation_constant_side_is_null(spark):
    df = spark.createDataFrame([("a", 1.0, 2.0), ("a", 1.0, 3.0)], "g string, x double, y double")
    got = {(r.feature_x, r.feature_y): r.corr for r in correlation_matrix(df, ["g"], ["x", "y"]).collect()}
    assert got[("x", "y")] is None


def test_percent_change_pads_and_guards_zero(spark):
    df = spark.createDataFrame([("s", i, v) for i, v in enumerate([1.0, None, 2.0, 0.0, 3.0])],
                               "k string, t long, v double")
    got = [r.pct_change for r in percent_change(df, ["k"], "t", "v", 1).orderBy("t").collect()]
    assert got[0] is None and got[1] == 0.0 and got[2] == 100.0 and got[3] == -100.0 and got[4] is None


def test_gap_fill_forward_then_backward(spark):
    import datetime as dt
    df = spark.createDataFrame([("A", "s", dt.date(2020, m, 1), v) for m, v in [(1, None), (2, 2.0), (3, None), (4, 4.0)]],
                               "area_code string, series_id string, period date, value double")
    rows = series_gap_fill(df).orderBy("period").collect()
    assert [r.ffill for r in rows] == [None, 2.0, 2.0, 4.0]
    assert [r.filled for r in rows] == [2.0, 2.0, 2.0, 4.0]


def test_series_extent_counts(spark):
    df = spark.createDataFrame([("s", 1, None), ("s", 2, 1.0), ("s", 5, 2.0)], "k string, t long, v double")
    r = series_extent(df, ["k"], "t", "v").first()
    assert (r.periods, r.valued, r.first_period, r.last_period) == (3, 2, 1, 5)


def test_classification_scores_worked_example(spark):
    rows = [("m", "hold", "hold")] * 3 + [("m", "hold", "raise"), ("m", "raise", "raise"), ("m", "raise", "hold")] \
        + [("m", "cut", "hold")] * 2
    df = spark.createDataFrame(rows, "model_name string, actual string, predicted string")
    r = scoring.classification_scores(df).first()
    assert (r.accuracy, r.precision, r.recall, r.f1) == pytest.approx((0.5, 0.375, 0.5, 0.425))
    report = {x.label: x for x in scoring.classification_report(df).collect()}
    assert report["cut"].precision == 0.0 and report["cut"].support == 2
    assert report["accuracy"].f1 == pytest.approx(0.5) and report["accuracy"].precision is None
    assert report["weighted avg"].f1 == pytest.approx(0.425)

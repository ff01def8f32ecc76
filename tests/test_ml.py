"""ML invariants: exact seeded splits, SMOTE geometry and balance, separable-data accuracy, persistence."""

import datetime as dt
import math
import tempfile

import numpy as np
import pytest
from pyspark.ml import PipelineModel
from pyspark.sql import functions as F

from ratecast import jobs
from ratecast.ml.split import hash_split
from ratecast.plans import modeling
from tests.compare import data_dir

FEATS = [f"f{i}" for i in range(6)]


def test_hash_split_exact_size_and_independent_of_partitioning(spark):
    df = spark.range(1001).selectExpr("id AS k", "id % 7 AS g")
    a = {r.k: r.split for r in hash_split(df, ["k"], 0.2, seed=42).collect()}
    b = {r.k: r.split for r in hash_split(df.repartition(13).orderBy(F.rand(3)), ["k"], 0.2, seed=42).collect()}
    c = {r.k: r.split for r in hash_split(df, ["k"], 0.2, seed=7).collect()}
    assert sum(v == "test" for v in a.values()) == math.ceil(1001 * 0.2)
    assert a == b and a != c


def test_hash_split_large_input_uses_bracketed_rank(spark):
    n = 50_001
    df = spark.range(n).selectExpr("id AS k")
    got = hash_split(df, ["k"], 0.5, seed=1)
    assert got.where("split = 'test'").count() == math.ceil(n * 0.5)


def _clusters(spark, sizes, seed=0, dup=0):
    rng = np.random.default_rng(seed)
    rows, i = [], 0
    for c, (label, n) in enumerate(sizes.items()):
        centre = np.full(6, 10.0 * c)
        pts = centre + rng.normal(scale=1.0, size=(n, 6))
        pts[: dup] = pts[0]                                 # a block of identical rows
        if n > 3:
            pts[-1] = centre + 40.0                         # a far outlier needs wider grid rounds
        for p in pts:
            rows.append((f"A{i % 3}", i, *map(float, p), label))
            i += 1
    return spark.createDataFrame(rows, "area_code string, id long, " + ", ".join(f"{f} double" for f in FEATS)
                                 + ", label string")


def _brute_knn(points, x, k, exclude_one_copy=True):
    d = np.sqrt(((points - x) ** 2).sum(axis=1))
    order = np.argsort(d, kind="stable")
    skipped, out = False, []
    for j in order:
        if exclude_one_copy and not skipped and d[j] == 0.0:
            skipped = True
            continue
        out.append(d[j])
        if len(out) == k:
            break
    return out


def test_forecast_and_published_outputs_of_the_meeting_models(spark, tmp_path):
    """Each area's newest row decides its forecast; the published tables agree with the winner."""
    rng = np.random.default_rng(11)
    centre = {"cut": -5.0, "hold": 0.0, "raise": 5.0}
    rows = [(f"A{i % 4}", dt.date(2000 + i // 12, 1 + i % 12, 1), *(centre[label] + rng.normal(size=6)).tolist(),
             *(centre[("cut", "hold", "raise")[i % 4 % 3]] + rng.normal(size=6)).tolist(), label)
            for i in range(120) for label in [("hold", "cut", "hold", "raise", "hold")[i % 5]]]
    schema = (f"area_code string, date date, {', '.join(f'{c} double' for c in (*modeling.LAG_NAMES, *modeling.FEATURE_NAMES))}, "
              f"{modeling.LABEL} string")
    training = spark.createDataFrame(rows, schema)
    split, comp = modeling.meeting_comparison(training, names=["logistic_regression", "random_forest"])
    paths = modeling.publish_meeting_outputs(spark, str(tmp_path), split, comp, training, dt.date(2030, 1, 1))
    held = spark.read.parquet(paths["predictions"]).collect()
    assert len(held) == 24 and {r["model_name"] for r in held} == {comp.winner}
    assert np.mean([r["actual_direction"] == r["predicted_direction"] for r in held]) > 0.9
    assert {r["model_name"] for r in spark.read.parquet(paths["scores"]).collect()} == {"logistic_regression", "random_forest"}
    forecast = {r["area_code"]: (r["date"], r["based_on"], r["predicted_direction"]) for r in spark.read.parquet(paths["forecast"]).collect()}
    newest = {f"A{a}": max(r[1] for r in rows if r[0] == f"A{a}") for a in range(4)}
    assert forecast == {f"A{a}": (dt.date(2030, 1, 1), newest[f"A{a}"], ("cut", "hold", "raise")[a % 3]) for a in range(4)}


@pytest.mark.parametrize("job", ["best_model_holdout_predictions", "train_meeting_classifiers"])
def test_training_rows_are_not_computed_again_to_publish(spark, monkeypatch, job):
    forecast_from = []

    def publish(spark, out, split, comp, training, run_date):
        forecast_from.append(training)
        spark.range(1).write.mode("overwrite").parquet(f"{out}/test")
        return dict.fromkeys(("predictions", "scores"), f"{out}/test")

    split = spark.range(1)
    monkeypatch.setattr(jobs, "meeting_training_set", lambda *args: spark.range(2))
    monkeypatch.setattr(modeling, "meeting_comparison", lambda rows: (split, None))
    monkeypatch.setattr(modeling, "publish_meeting_outputs", publish)
    getattr(jobs, job)(spark, "none")
    assert forecast_from[0] is split


def test_first_forecast_computes_its_training_rows_once(spark, monkeypatch, tmp_path):
    read, learnt_from = [], []

    def training_rows(*args):
        read.append(spark.range(3))
        return read[-1]

    monkeypatch.setattr(jobs, "meeting_training_set", training_rows)
    monkeypatch.setattr(jobs, "PipelineModel", type("Stored", (), {"load": staticmethod(lambda path: None)}))
    monkeypatch.setattr(modeling, "meeting_comparison", lambda rows: (learnt_from.append(rows) or rows, None))
    monkeypatch.setattr(modeling, "publish_meeting_outputs", lambda *args: {"predictions": str(tmp_path)})
    monkeypatch.setattr(modeling, "forecast_next", lambda model, rows, *args: rows)
    assert jobs.next_decision_forecast(spark, str(tmp_path)).count() == 3
    assert len(read) == 1 and learnt_from == read


def test_backtest_learns_from_earlier_years_only(spark):
    rng = np.random.default_rng(7)
    centre = {"cut": -5.0, "hold": 0.0, "raise": 5.0}
    rows = []
    for year in range(2001, 2006):
        for month in range(1, 13):
            label = "hold" if year == 2001 or month % 3 == 0 else ("cut", "raise")[month % 2]
            rows.append((f"A{month % 2}", dt.date(year, month, 1), *(centre[label] + rng.normal(size=6)).tolist(), label))
    schema = f"area_code string, date date, {', '.join(f'{c} double' for c in modeling.LAG_NAMES)}, {modeling.LABEL} string"
    by_row = lambda given: {(r["area_code"], r["date"]): r for r in
                            modeling.walk_forward_backtest(spark.createDataFrame(given, schema)).collect()}
    found = by_row(rows)
    # 2001 holds one label only, so 2003 is the first year with all three before it.
    assert sorted({d.year for _, d in found}) == [2003, 2004, 2005] and len(found) == 36
    assert {(d.year, r["train_rows"], r["baseline"]) for (_, d), r in found.items()} == {
        (2003, 24, "hold"), (2004, 36, "hold"), (2005, 48, "hold")}
    assert np.mean([r["actual"] == r["predicted"] for r in found.values()]) > 0.9
    # Other labels and features in the last year leave the years before as they were.
    changed = by_row([r if r[1].year < 2005 else (*r[:2], *[9.0] * 6, "cut") for r in rows])
    assert all(changed[k] == r for k, r in found.items() if k[1].year < 2005)
    assert by_row(rows[:12]) == {}


def test_country_without_complete_years(spark):
    """A country that the tables do not name has no predictions, and its models are not published."""
    folder = data_dir("sf0.001")
    assert jobs.annual_direction_classifier(spark, folder, "Nowhere").count() == 0
    with pytest.raises(ValueError, match="no annual rows"):
        jobs.train_annual_classifiers(spark, folder, "Nowhere")

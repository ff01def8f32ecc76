"""Training and publishing the decision-direction classifiers.

Meeting path: the meeting training set is split by a seeded hash (test share
0.2), the training rows are balanced with SMOTE, and logistic regression, a
random forest and boosted trees are fitted on the same balanced rows.  The most
accurate on the test rows wins (ties to the earlier model); its predictions,
the score table, the forest's importances, the saved model and the next-decision
forecast are published in the job's own namespace.  The annual path does the
same for one country's yearly up/down labels with half the rows held out and no
oversampling.
"""

from __future__ import annotations

import datetime as dt
from collections import Counter
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field
from functools import partial

from pyspark.ml import PipelineModel
from pyspark.ml.feature import StringIndexerModel, VectorAssembler
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratecast.ml import models, scoring, store
from ratecast.ml.smote import smote
from ratecast.ml.split import hash_split
from ratecast.plans.marts import FEATURE_NAMES, LAG_NAMES
from ratecast.plans.training import LABEL
from ratecast.session import checkpoint_root
from ratecast.sources import sinks

MEETING_KEYS = ("area_code", "date")
MEETING_TEST_SHARE = 0.2
ANNUAL_FEATURES = ("cpi_lag1", "gdp_lag1", "pop_growth_lag1", "unemployment_lag1")
ANNUAL_TEST_SHARE = 0.5


def split_rows(training: DataFrame, keys=MEETING_KEYS, share: float = MEETING_TEST_SHARE,
               seed: int = 42) -> DataFrame:
    """Training rows with a ``split`` column of 'train' or 'test'."""
    return hash_split(training, list(keys), share, seed)


def balanced_train(train: DataFrame, seed: int = 42, exact: bool = True) -> DataFrame:
    """SMOTE output over the train rows of a meeting split."""
    return smote(train, list(MEETING_KEYS), LABEL, list(LAG_NAMES), seed=seed, exact=exact)


@dataclass
class Comparison:
    """Fitted models, their test predictions and the winner of one split."""
    fitted: dict[str, PipelineModel]
    predictions: DataFrame            # model_name, keys, actual, predicted
    scores: DataFrame                 # model_name, accuracy, precision, recall, f1
    winner: str
    features: tuple = field(default=LAG_NAMES)


def compare_models(train: DataFrame, test: DataFrame, keys, features, label: str, seed: int = 42,
                   boosting: dict | None = None, names=models.MODEL_ORDER,
                   balance: Callable[[DataFrame, int], DataFrame] | None = None) -> Comparison:
    """Fit the named models on ``train``, score them on ``test`` and pick the winner.

    ``balance`` makes the rows to learn from out of ``train``; it must depend on these and the seed alone.
    Models that were fitted before on the same rows with the same settings are loaded.
    """
    spark = train.sparkSession
    digest = store.rows_digest(train, [*keys, *features, label], seed=seed, boosting=boosting or models.BOOSTING,
                               boosting_rows=models.MLLIB_BOOSTING_ROWS,
                               forest=(models.FOREST_TREES, models.FOREST_DEPTH, models.MLLIB_FOREST_ROWS),
                               balance=balance and balance.__name__)
    fitted = {name: model for name in names if (model := store.stored(spark, digest, name))}
    missing = [name for name in names if name not in fitted]
    if missing:
        prepared = models.prepare(balance(train, seed) if balance else train, features, label)
        # The fits are independent Spark jobs; running them from threads lets
        # the scheduler interleave their tasks.
        with ThreadPoolExecutor(max_workers=len(missing)) as pool:
            futures = {name: pool.submit(store.fitted_once, spark, digest, name,
                                         partial(models.fit, name, prepared, seed, boosting)) for name in missing}
            fitted |= {name: f.result() for name, f in futures.items()}
        # The fitted models hold everything they need; release the cached training rows.
        prepared.rows.unpersist()
        prepared.source.unpersist()
    preds = []
    for name in names:
        p = models.predict(fitted[name], test, [*keys, label])
        preds.append(p.select(F.lit(name).alias("model_name"), *keys, F.col(label).alias("actual"), "predicted"))
    predictions = preds[0]
    for p in preds[1:]:
        predictions = predictions.unionByName(p)
    predictions = predictions.checkpoint()
    scores = scoring.classification_scores(predictions)
    acc = {r["model_name"]: r["accuracy"] for r in scores.select("model_name", "accuracy").collect()}
    winner = max(names, key=lambda m: (acc.get(m, -1.0), -models.MODEL_ORDER.index(m)))
    return Comparison(fitted, predictions, scores, winner, tuple(features))


def meeting_comparison(training: DataFrame, seed: int = 42, boosting: dict | None = None,
                       names=models.MODEL_ORDER) -> tuple[DataFrame, Comparison]:
    """Split, balance and compare on the meeting training set; returns (split rows, comparison)."""
    split = split_rows(training, seed=seed)
    train, test = (split.where(F.col("split") == side) for side in ("train", "test"))
    return split, compare_models(train, test, list(MEETING_KEYS), list(LAG_NAMES), LABEL, seed, boosting, names, balanced_train)


def model_predictions(comp: Comparison, name: str) -> DataFrame:
    """One model's test predictions: keys, actual and predicted."""
    return comp.predictions.where(F.col("model_name") == name).drop("model_name")


def best_holdout_predictions(split: DataFrame, comp: Comparison) -> DataFrame:
    """The winner's test predictions with the six lag features."""
    test = split.where(F.col("split") == "test").select(*MEETING_KEYS, *LAG_NAMES)
    win = model_predictions(comp, comp.winner)
    return test.join(win, list(MEETING_KEYS)).select(
        *MEETING_KEYS, *LAG_NAMES, F.col("actual").alias("actual_direction"),
        F.col("predicted").alias("predicted_direction"), F.lit(comp.winner).alias("model_name"))


def feature_importance(spark: SparkSession, comp: Comparison) -> DataFrame:
    """Random forest importances, ranked descending, ties by feature name."""
    pairs = models.forest_importances(comp.fitted["random_forest"], comp.features)
    df = spark.createDataFrame(pairs, "feature string, importance double")
    from pyspark.sql import Window
    w = Window.orderBy(F.col("importance").desc(), F.col("feature").asc())
    return df.withColumn("rank", F.row_number().over(w).cast("int"))


def save_model(model: PipelineModel, path: str) -> str:
    """Save a fitted pipeline (label decoding included), replacing any earlier save."""
    model.write().overwrite().save(path)
    return path


def forecast_next(model: PipelineModel, training: DataFrame, run_date: dt.date,
                  mode: str = "current") -> DataFrame:
    """Per area, the predicted direction of its next decision from its newest training row.

    ``current`` feeds the row's current feature values into the model's lag
    inputs (the values the next decision will see as its lags); ``last_row``
    feeds the row's own lag values.
    """
    if mode not in ("current", "last_row"):
        raise ValueError("mode must be 'current' or 'last_row'")
    from ratecast.operators import first_by
    newest = first_by(training, ["area_code"], [("date", "desc", True)])
    if mode == "current":
        pred = directions_after(model, newest)
    else:
        pred = models.predict(model, newest, MEETING_KEYS).withColumnRenamed("predicted", "predicted_direction")
    return pred.select("area_code", F.lit(run_date).cast("date").alias("date"), F.col("date").alias("based_on"),
                       "predicted_direction")


def directions_after(model: PipelineModel, rows: DataFrame) -> DataFrame:
    """Area, date, the six indicators and the predicted direction of the decision after each row.

    The next decision will see the row's values as its lags, so they take the place of the
    model's lag inputs.
    """
    kept = [*MEETING_KEYS, *FEATURE_NAMES]
    inputs = rows.select(*kept, *[F.col(f).alias(lag) for f, lag in zip(FEATURE_NAMES, LAG_NAMES)],
                         F.lit("hold").alias(LABEL))
    return models.predict(model, inputs, kept).withColumnRenamed("predicted", "predicted_direction")


def publish_meeting_outputs(spark: SparkSession, out: str, split: DataFrame, comp: Comparison,
                            training: DataFrame, run_date: dt.date) -> dict[str, str]:
    """Write predictions, scores, importances, the winner model and the forecast below ``out``."""
    paths = {k: f"{out}/{k}" for k in ("predictions", "scores", "importances", "model", "forecast")}
    sinks.replace_table(best_holdout_predictions(split, comp), paths["predictions"])
    sinks.replace_table(comp.scores, paths["scores"])
    sinks.replace_table(feature_importance(spark, comp), paths["importances"])
    save_model(comp.fitted[comp.winner], paths["model"])
    model = PipelineModel.load(paths["model"])
    sinks.replace_table(forecast_next(model, training, run_date), paths["forecast"])
    return paths


def annual_comparison(training: DataFrame, seed: int = 42, boosting: dict | None = None) -> tuple[DataFrame, Comparison]:
    """Half the annual rows held out, no oversampling, three binary models compared."""
    split = hash_split(training, ["date"], ANNUAL_TEST_SHARE, seed)
    train = split.where(F.col("split") == "train")
    if train.isEmpty():
        raise ValueError("no annual rows to train on")
    test = split.where(F.col("split") == "test")
    return split, compare_models(train, test, ["date"], list(ANNUAL_FEATURES), "direction", seed, boosting)


def annual_predictions(split: DataFrame, keys: list[str], seed: int = 42,
                       boosting: dict | None = None) -> tuple[DataFrame, str]:
    """The winner's predictions for the test rows of a split of annual rows, and its name.

    If the train rows hold a single label, that label is predicted; without train rows
    the predictions are NULL.
    """
    train, test = (split.where(F.col("split") == side) for side in ("train", "test"))
    labels = [r["direction"] for r in train.select("direction").distinct().collect()]
    if len(labels) > 1:
        comp = compare_models(train, test, keys, list(ANNUAL_FEATURES), "direction", seed, boosting)
        return model_predictions(comp, comp.winner), comp.winner
    label = F.lit(labels[0] if labels else None).cast("string")
    return test.select(*keys, F.col("direction").alias("actual"), label.alias("predicted")), models.MODEL_ORDER[0]


def pooled_annual_predictions(training: DataFrame, seed: int = 42, boosting: dict | None = None) -> DataFrame:
    """Every country's annual rows with their split and, on test rows, the winner's prediction."""
    keys = ["countryiso3code", "date"]
    split = hash_split(training, keys, ANNUAL_TEST_SHARE, seed)
    predicted, winner = annual_predictions(split, keys, seed, boosting)
    return split.join(predicted.drop("actual"), keys, "left").select(
        *keys, "split", *ANNUAL_FEATURES, F.col("direction").alias("actual_direction"),
        F.col("predicted").alias("predicted_direction"), F.lit(winner).alias("model_name"))


DIRECTIONS = ("cut", "hold", "raise")
BACKTEST_ROWS_PER_PARTITION = 200_000
BACKTEST_COLUMNS = "area_code string, date date, actual string, predicted string, baseline string, train_rows bigint, model_name string"


def walk_forward_backtest(training: DataFrame) -> DataFrame:
    """Each year's decisions predicted by a logistic regression fitted on all earlier years.

    Years start once the earlier rows hold all three labels.  Rows are weighted so that the
    labels weigh the same in every fit.  ``baseline`` is the most frequent earlier label.
    There is one fit for each calendar year, whatever the number of rows.
    """
    rows = training.select(*MEETING_KEYS, *LAG_NAMES, LABEL, F.year("date").alias("_year"))
    counts: dict[int, Counter] = {}
    for r in rows.groupBy("_year", LABEL).count().collect():
        counts.setdefault(r["_year"], Counter())[r[LABEL]] = r["count"]
    size = sum(sum(c.values()) for c in counts.values())
    checkpoint_root(training.sparkSession)
    # In a fixed order, so that later rows do not change the sums over earlier ones.
    rows = (rows.repartition(max(1, -(-size // BACKTEST_ROWS_PER_PARTITION)), "area_code")
            .sortWithinPartitions("date", "area_code").checkpoint())
    assembler = VectorAssembler(inputCols=list(LAG_NAMES), outputCol="features")
    indexer = StringIndexerModel.from_labels(list(DIRECTIONS), inputCol=LABEL, outputCol="label_idx")

    def predicted(year: int, past: Counter) -> DataFrame:
        most = max(past.values())
        weight = F.lit(0.0)
        for label in DIRECTIONS:
            weight = F.when(F.col(LABEL) == label, most / past[label]).otherwise(weight)
        earlier = rows.where(F.col("_year") < year).withColumn("_weight", weight)
        earlier = indexer.transform(assembler.transform(earlier))
        model = models.fit("logistic_regression",
                           models.Prepared(assembler, indexer, earlier, most * len(DIRECTIONS), earlier), weight="_weight")
        baseline = min(DIRECTIONS, key=lambda label: (-past[label], label))
        return models.predict(model, rows.where(F.col("_year") == year), [*MEETING_KEYS, LABEL]).select(
            *MEETING_KEYS, F.col(LABEL).alias("actual"), "predicted", F.lit(baseline).alias("baseline"),
            F.lit(sum(past.values())).cast("long").alias("train_rows"), F.lit("logistic_regression").alias("model_name"))

    past, years = Counter(), []
    for year in sorted(counts):
        if len(past) == len(DIRECTIONS):
            years.append((year, past.copy()))
        past.update(counts[year])
    out = training.sparkSession.createDataFrame([], BACKTEST_COLUMNS)
    with ThreadPoolExecutor(max_workers=4) as pool:
        for part in pool.map(lambda job: predicted(*job), years):
            out = out.unionByName(part)
    return out

"""Expected severity of abusive language by cumulative-link ordinal regression.

Severity is a grade from 0 (clean) upwards.  One set of weights over sparse text features
places a text on a scale; ordered thresholds on that scale separate the grades:
P(grade > k) = sigmoid(score - threshold_k).  The expected severity is the sum of these
probabilities.
"""

from __future__ import annotations

from collections import Counter
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratecast.llm.frames import map_rows, saved

# The model is fitted on so many labelled documents at most; more would not fit the driver.
TRAINING_ROWS = 5_000
FEATURES = 2048
MIN_DOCUMENTS = 5
STEMS = (4, 5, 6, 7)


@lru_cache(maxsize=200_000)
def word_features(word: str) -> tuple[str, ...]:
    """The word without punctuation and its first letters, which inflected forms share."""
    word = word.strip(".,;:!?\"'()[]{}*#$%&|<>-_")
    return (word, *(word[:n] + "-" for n in STEMS if len(word) >= n)) if word else ()


def text_features(text: str | None) -> Counter:
    """How many distinct words of the text have each feature."""
    return Counter(f for word in set((text or "").lower().split()) for f in word_features(word))


@dataclass
class SeverityModel:
    """Weights of the features and the thresholds between grades."""
    weights: dict[str, float]
    thresholds: list[float]

    def score(self, text: str | None) -> float:
        weights = self.weights
        return sum(weights[f] for word in set((text or "").lower().split()) for f in word_features(word) if f in weights)

    def above(self, text: str | None) -> np.ndarray:
        """P(grade > k) for each threshold k."""
        return 1 / (1 + np.exp(-np.clip(self.score(text) - np.array(self.thresholds), -500, 500)))


def fit_ordinal(x: np.ndarray, grades: np.ndarray, steps: int = 400, rate: float = 0.1,
                penalty: float = 0.0001) -> tuple[np.ndarray, np.ndarray]:
    """Weights and ordered thresholds that maximise the likelihood of ``grades``, by gradient steps (Adam).

    Gaps between thresholds are exponentials of free parameters, so they stay in order.
    """
    levels = max(1, int(grades.max(initial=0)))
    theta = np.zeros(x.shape[1] + levels)
    share = np.clip((grades > 0).mean() if len(grades) else 0.5, 0.001, 0.999)
    theta[x.shape[1]] = np.log((1 - share) / share)
    moment, spread = np.zeros_like(theta), np.zeros_like(theta)
    rows, eps = np.arange(len(grades)), 1e-9
    for step in range(1, steps + 1 if len(grades) else 0):
        weights, raw = theta[:x.shape[1]], theta[x.shape[1]:]
        gaps = np.exp(raw[1:])
        cuts = raw[0] + np.concatenate([[0.0], np.cumsum(gaps)])
        above = 1 / (1 + np.exp(-np.clip((x @ weights.astype(x.dtype))[:, None] - cuts, -30, 30)))
        edges = np.hstack([np.ones((len(x), 1)), above, np.zeros((len(x), 1))])
        slope = edges * (1 - edges)
        likely = np.maximum(edges[rows, grades] - edges[rows, grades + 1], eps)
        by_score = -(slope[rows, grades] - slope[rows, grades + 1]) / likely
        by_cut = np.zeros((len(x), levels + 2))
        by_cut[rows, grades] += slope[rows, grades] / likely
        by_cut[rows, grades + 1] -= slope[rows, grades + 1] / likely
        by_cut = by_cut[:, 1:-1].mean(axis=0)
        gradient = np.concatenate([by_score.astype(x.dtype) @ x / len(x) + penalty * weights, [by_cut.sum()],
                                   [by_cut[k:].sum() * gaps[k - 1] for k in range(1, levels)]])
        moment = 0.9 * moment + 0.1 * gradient
        spread = 0.999 * spread + 0.001 * gradient ** 2
        theta -= rate * (moment / (1 - 0.9 ** step)) / (np.sqrt(spread / (1 - 0.999 ** step)) + 1e-8)
    raw = theta[x.shape[1]:]
    return theta[:x.shape[1]], raw[0] + np.concatenate([[0.0], np.cumsum(np.exp(raw[1:]))])


def train(documents: DataFrame, labels: DataFrame, rows: int = TRAINING_ROWS, id_column: str = "doc_id",
          text_column: str = "text", label_column: str = "toxic") -> SeverityModel:
    """Fits the model on up to ``rows`` labelled documents, chosen by a hash of their id.

    Labels say toxic or not.  A toxic text is of grade 2 if it has more features that mark
    toxic texts than the median of toxic texts, else of grade 1.  NULL labels and
    labels without a document are left out; without any labels all texts score alike.
    """
    chosen = (labels.where(f"`{label_column}` is not null and `{id_column}` is not null")
              .select(id_column, F.col(label_column).cast("int").alias("_label"))
              .orderBy(F.xxhash64(id_column), id_column).limit(rows))
    sample = documents.select(id_column, text_column).join(F.broadcast(chosen), id_column)

    def count(text: str | None) -> tuple:
        counts = text_features(text)
        return list(counts), list(counts.values())

    counted = saved(map_rows(sample, [text_column], count, "features array<string>, n array<int>",
                             keep=["_label"]).withColumn("_row", F.monotonically_increasing_id()), "severity_sample")
    sizes = {r["_label"]: r["count"] for r in counted.groupBy("_label").count().collect()}
    toxic, clean = sum(n for v, n in sizes.items() if v), sizes.get(0, 0)
    if not toxic or not clean:
        return SeverityModel({}, [float(np.log((clean + 1) / (toxic + 1)))])
    # Features that are most unevenly spread between the classes, in standard errors.
    spread = (counted.select(F.explode("features").alias("feature"), (F.col("_label") > 0).cast("int").alias("t"))
              .groupBy("feature").agg(F.sum("t").alias("t"), F.count("*").alias("n")).where(F.col("n") >= MIN_DOCUMENTS))
    share = toxic / (toxic + clean)
    spread = spread.withColumn("z", (F.col("t") - F.col("n") * share) / F.sqrt(F.col("n") * share * (1 - share)))
    vocabulary = spread.orderBy(F.abs("z").desc(), "feature").limit(FEATURES).select("feature", "z")
    column = {r["feature"]: (i, r["z"]) for i, r in enumerate(vocabulary.collect())}
    marks = {f for f, (_, z) in column.items() if z > 4}

    def kept(features: list[str], n: list[int]) -> tuple:
        known = [(column[f][0], k) for f, k in zip(features, n, strict=True) if f in column]
        return ([i for i, _ in known], [k for _, k in known],
                sum(k for f, k in zip(features, n, strict=True) if f in marks))

    found = map_rows(counted, ["features", "n"], kept, "at array<int>, k array<int>, marked int",
                     keep=["_label", "_row"]).orderBy("_row").collect()
    x = np.zeros((len(found), len(column)), dtype=np.float32)
    for row, r in enumerate(found):
        x[row, r["at"]] = r["k"]
    label, marked = np.array([r["_label"] > 0 for r in found]), np.array([r["marked"] for r in found])
    grades = label.astype(int) + (label & (marked > np.median(marked[label])))
    weights, thresholds = fit_ordinal(x, grades)
    return SeverityModel({f: float(weights[i]) for f, (i, _) in column.items()}, thresholds.tolist())


def severity(documents: DataFrame, model: SeverityModel, id_column: str = "doc_id",
             text_column: str = "text") -> DataFrame:
    """(id, expected_severity, toxic) of every document; ``toxic`` if a grade above 0 is likelier than not.

    Labels say only whether a text is toxic.  The two toxic grades differ in how many telling words
    a text has, so a severity above 1 means more such words, not a worse grade given by a person.
    A NULL or empty text has no features and gets the base rate.  Repeated rows stay.
    """

    def grade(text: str | None) -> tuple[float, bool]:
        above = model.above(text)
        return float(above.sum()), bool(above[0] > 0.5)

    return map_rows(documents, [text_column], grade, "expected_severity double, toxic boolean", keep=[id_column])

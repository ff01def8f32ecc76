"""Classification scores from (model, actual, predicted) rows.

Every score derives from one confusion-count aggregate, so scoring millions of
predictions is a single partial aggregation followed by arithmetic on a table
of (model, label) rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _div(a, b):
    return F.coalesce(F.try_divide(a, b), F.lit(0.0))


def per_label_counts(predictions: DataFrame, model_col: str = "model_name",
                     actual_col: str = "actual", predicted_col: str = "predicted") -> DataFrame:
    """Per model and label seen as actual or predicted: precision, recall, F1 and support."""
    confusion = predictions.groupBy(model_col, actual_col, predicted_col).agg(F.count(F.lit(1)).alias("_n"))
    roles = F.array(
        F.struct(F.col(actual_col).alias("label"), F.col("_n").alias("a"), F.lit(0).cast("long").alias("p"),
                 F.when(F.col(actual_col) == F.col(predicted_col), F.col("_n")).otherwise(0).alias("tp")),
        F.struct(F.col(predicted_col).alias("label"), F.lit(0).cast("long").alias("a"), F.col("_n").alias("p"),
                 F.lit(0).cast("long").alias("tp")))
    labels = (confusion.select(F.col(model_col).alias("model_name"), F.inline(roles))
              .groupBy("model_name", "label")
              .agg(F.sum("a").alias("support"), F.sum("p").alias("predicted_n"), F.sum("tp").alias("tp")))
    precision = _div(F.col("tp"), F.col("predicted_n"))
    recall = _div(F.col("tp"), F.col("support"))
    return (labels.withColumn("precision", precision).withColumn("recall", recall)
            .withColumn("f1", _div(2 * F.col("precision") * F.col("recall"), F.col("precision") + F.col("recall"))))


def classification_scores(predictions: DataFrame, **cols) -> DataFrame:
    """Per model: accuracy and support-weighted precision, recall and F1."""
    labels = per_label_counts(predictions, **cols)
    total = F.sum("support")
    return labels.groupBy("model_name").agg(
        (F.sum("tp") / total).alias("accuracy"),
        (F.sum(F.col("precision") * F.col("support")) / total).alias("precision"),
        (F.sum(F.col("recall") * F.col("support")) / total).alias("recall"),
        (F.sum(F.col("f1") * F.col("support")) / total).alias("f1"),
    )


def classification_report(predictions: DataFrame, **cols) -> DataFrame:
    """Per-class rows, then 'accuracy', 'macro avg' and 'weighted avg' rows per model."""
    labels = per_label_counts(predictions, **cols)
    per_class = labels.select("model_name", "label", "precision", "recall", "f1",
                              F.col("support").cast("long").alias("support"))
    total = F.sum("support")
    summary = labels.groupBy("model_name").agg(
        total.cast("long").alias("_total"),
        (F.sum("tp") / total).alias("_acc"),
        F.avg("precision").alias("_mp"), F.avg("recall").alias("_mr"), F.avg("f1").alias("_mf"),
        (F.sum(F.col("precision") * F.col("support")) / total).alias("_wp"),
        (F.sum(F.col("recall") * F.col("support")) / total).alias("_wr"),
        (F.sum(F.col("f1") * F.col("support")) / total).alias("_wf"),
    )
    rows = F.array(
        F.struct(F.lit("accuracy").alias("label"), F.lit(None).cast("double").alias("precision"),
                 F.lit(None).cast("double").alias("recall"), F.col("_acc").alias("f1")),
        F.struct(F.lit("macro avg").alias("label"), F.col("_mp").alias("precision"),
                 F.col("_mr").alias("recall"), F.col("_mf").alias("f1")),
        F.struct(F.lit("weighted avg").alias("label"), F.col("_wp").alias("precision"),
                 F.col("_wr").alias("recall"), F.col("_wf").alias("f1")))
    tail = summary.select("model_name", F.inline(rows), F.col("_total").alias("support"))
    return per_class.unionByName(tail)


def _labels_sql(pred: str) -> str:
    return f"""
labels AS (
  SELECT model_name, label, sum(a) AS support, sum(p) AS predicted_n, sum(tp) AS tp FROM (
    SELECT model_name, actual AS label, 1 AS a, 0 AS p, CASE WHEN actual = predicted THEN 1 ELSE 0 END AS tp FROM {pred}
    UNION ALL
    SELECT model_name, predicted AS label, 0 AS a, 1 AS p, 0 AS tp FROM {pred}) GROUP BY model_name, label),
scored AS (
  SELECT *, coalesce(tp / nullif(predicted_n, 0), 0) AS precision, coalesce(tp / nullif(support, 0), 0) AS recall
  FROM labels),
f AS (SELECT *, coalesce(2 * precision * recall / nullif(precision + recall, 0), 0) AS f1 FROM scored)"""


def scores_sql(predictions_sql: str) -> str:
    return f"""WITH pred AS ({predictions_sql}),{_labels_sql('pred')}
SELECT model_name, sum(tp) / sum(support) AS accuracy, sum(precision * support) / sum(support) AS precision,
       sum(recall * support) / sum(support) AS recall, sum(f1 * support) / sum(support) AS f1
FROM f GROUP BY model_name"""


def report_sql(predictions_sql: str) -> str:
    return f"""WITH pred AS ({predictions_sql}),{_labels_sql('pred')}
SELECT model_name, label, precision, recall, f1, CAST(support AS BIGINT) AS support FROM f
UNION ALL
SELECT model_name, 'accuracy', NULL, NULL, sum(tp) / sum(support), CAST(sum(support) AS BIGINT) FROM f GROUP BY model_name
UNION ALL
SELECT model_name, 'macro avg', avg(precision), avg(recall), avg(f1), CAST(sum(support) AS BIGINT) FROM f GROUP BY model_name
UNION ALL
SELECT model_name, 'weighted avg', sum(precision * support) / sum(support), sum(recall * support) / sum(support),
       sum(f1 * support) / sum(support), CAST(sum(support) AS BIGINT) FROM f GROUP BY model_name"""

"""Training rows for the decision classifiers, and the persistence baseline.

The meeting training set labels each mart row raise, hold or cut and keeps
complete rows.  The persistence baseline predicts each decision's direction
from the area's previous decision; it needs no model, so it scores the report
tables' plumbing and gives the classifiers a floor to beat.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ratecast.functions import direction_three_way
from ratecast.plans.marts import DECISION_FEATURE_MART_SQL, MART_COLUMNS

LABEL = "rate_change_cat"


def meeting_training_set(mart: DataFrame) -> DataFrame:
    """Mart rows labelled raise/hold/cut; rows with any NULL dropped; ``id`` is the
    0-based position within the area by date."""
    labelled = mart.withColumn(LABEL, direction_three_way("rate_change")).dropna(how="any")
    w = Window.partitionBy("area_code").orderBy("date")
    out = labelled.withColumn("id", (F.row_number().over(w) - 1).cast("long"))
    return out.select("area_code", "id", *[c for c in MART_COLUMNS if c != "area_code"], LABEL)


def persistence_predictions(training: DataFrame, model_name: str = "persistence") -> DataFrame:
    """Each row except an area's first predicts the previous row's label."""
    w = Window.partitionBy("area_code").orderBy("date")
    return (training.withColumn("predicted", F.lag(LABEL).over(w))
            .where(F.col("predicted").isNotNull())
            .select(F.lit(model_name).alias("model_name"), "area_code", "date",
                    F.col(LABEL).alias("actual"), "predicted"))


_MART_NOT_NULL = " AND ".join(f"{c} IS NOT NULL" for c in MART_COLUMNS)

MEETING_TRAINING_SET_SQL = f"""
WITH mart AS ({DECISION_FEATURE_MART_SQL}),
labelled AS (
  SELECT *, CASE WHEN rate_change > 0 THEN 'raise' WHEN rate_change = 0 THEN 'hold'
                 WHEN rate_change < 0 THEN 'cut' END AS rate_change_cat
  FROM mart WHERE {_MART_NOT_NULL})
SELECT area_code, CAST(row_number() OVER (PARTITION BY area_code ORDER BY date) - 1 AS BIGINT) AS id,
       {", ".join(c for c in MART_COLUMNS if c != "area_code")}, rate_change_cat
FROM labelled WHERE rate_change_cat IS NOT NULL
"""

PERSISTENCE_PREDICTIONS_SQL = f"""
WITH training AS ({MEETING_TRAINING_SET_SQL}),
p AS (SELECT area_code, date, rate_change_cat AS actual,
             lag(rate_change_cat) OVER (PARTITION BY area_code ORDER BY date) AS predicted FROM training)
SELECT 'persistence' AS model_name, area_code, date, actual, predicted FROM p WHERE predicted IS NOT NULL
"""

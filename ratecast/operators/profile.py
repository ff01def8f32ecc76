"""Profiling operators: summary statistics, quantiles, null counts, correlations.

Exact quantiles are computed without gathering a group in one task: an
approximate sketch first brackets each requested rank, then only the values
inside the brackets (small bands, ties collapsed to counts) are ranked exactly.
A group holding a third of all rows therefore costs one scan and a small sort.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Rank accuracy of the bracketing sketch.  For large groups the bracket spans
# about eight times n / SKETCH_ACCURACY values around each rank.
SKETCH_ACCURACY = 10_000


def summary_stats(df: DataFrame, group_cols: Sequence[str], value_col: str,
                  probs: Sequence[float] = (0.25, 0.5, 0.75)) -> DataFrame:
    """Per group: n, mean, sample std (NULL below two values), min, max and exact quantiles ``q0``, ``q1``, ...

    A quantile is interpolated at position p * (n - 1) of the sorted values; ``probs`` ascend.  NULL
    values are ignored.  One aggregate gives the moments and a bracket around each rank.  A
    second one counts the values by themselves inside the brackets and together between them, so
    running totals over this short list give the exact ranks.
    """
    g, v = list(group_cols), F.col("_v")
    vals = df.where(F.col(value_col).isNotNull()).select(*g, F.col(value_col).cast("double").alias("_v"))
    margin = 3.0 / SKETCH_ACCURACY
    moments = vals.groupBy(*g).agg(
        F.count("_v").alias("n"), F.avg("_v").alias("mean"),
        F.when(F.count("_v") >= 2, F.stddev_samp("_v")).alias("std"), F.min("_v").alias("min"), F.max("_v").alias("max"),
        F.percentile_approx("_v", [max(p - margin, 0.0) for p in probs], SKETCH_ACCURACY).alias("_low"),
        F.percentile_approx("_v", [min(p + margin, 1.0) for p in probs], SKETCH_ACCURACY).alias("_high"))
    # The sketch's rank error is n / SKETCH_ACCURACY, and the rank convention of a
    # sketch answer differs from p * (n - 1) by up to two places; the margin covers
    # both once n >= SKETCH_ACCURACY.  Smaller groups use their whole range.
    small = F.col("n") < 2 * SKETCH_ACCURACY
    low = [F.when(small | F.lit(p <= margin), F.col("min")).otherwise(F.col("_low")[i]) for i, p in enumerate(probs)]
    high = [F.when(small | F.lit(p + margin >= 1), F.col("max")).otherwise(F.col("_high")[i]) for i, p in enumerate(probs)]
    brackets = moments.select(*g, F.array(*low).alias("_low"), F.array(*high).alias("_high"))
    inside = F.exists(F.arrays_zip("_low", "_high"), lambda b: (b["_low"] <= v) & (v <= b["_high"]))
    cells = (vals.join(brackets, g)
             .select(*g, "_v", F.size(F.filter("_high", lambda h: h < v)).alias("_gap"), F.when(inside, v).alias("_own"))
             .groupBy(*g, "_gap", "_own").agg(F.count("*").alias("_count"), F.max("_v").alias("_top")))
    order = Window.partitionBy(*g).orderBy("_top").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ranked = (cells.withColumn("_upto", F.sum("_count").over(order)).where(F.col("_own").isNotNull())
              .join(moments.select(*g, "n"), g))

    def at(position: Column) -> Column:
        """The value at a position from 0 of the sorted ones."""
        return F.max(F.when((position >= F.col("_upto") - F.col("_count")) & (position < F.col("_upto")), F.col("_own")))

    quantiles = []
    for i, p in enumerate(probs):
        position = F.lit(float(p)) * (F.col("n") - 1)
        part = F.max(position - F.floor(position))
        below, above = at(F.floor(position)), at(F.ceil(position))
        quantiles.append((below + part * (above - below)).alias(f"q{i}"))
    return moments.drop("_low", "_high").join(ranked.groupBy(*g).agg(*quantiles), g, "left")


def exact_quantiles(df: DataFrame, group_cols: Sequence[str], value_col: str, probs: Sequence[float]) -> DataFrame:
    """The group columns and quantiles of ``summary_stats``."""
    return summary_stats(df, group_cols, value_col, probs).select(*group_cols, *[f"q{i}" for i in range(len(probs))])


def approx_quartiles(df: DataFrame, group_cols: Sequence[str], value_col: str,
                     relative_error: float = 0.001) -> DataFrame:
    """Per group: exact count and approximate quartiles in one partial aggregate.

    Each quartile is a value of the group whose rank is within
    ``relative_error * n`` of the exact rank.
    """
    accuracy = max(int(round(1.0 / relative_error)), 1)
    vals = df.where(F.col(value_col).isNotNull())
    # The sketch answers with rank ceil(p * n).  For the first quartile of 4, 8, ... values
    # the next rank is nearer to p * (n - 1), so p lies a trace higher.
    q = F.percentile_approx(value_col, [0.25 + 1e-9, 0.5, 0.75], accuracy)
    return (vals.groupBy(*group_cols).agg(F.count(value_col).alias("n"), q.alias("_q"))
            .select(*group_cols, "n", F.col("_q")[0].alias("q25"), F.col("_q")[1].alias("q50"),
                    F.col("_q")[2].alias("q75")))


def null_profile(df: DataFrame, table_name: str) -> DataFrame:
    """Per column: Spark type name, missing count (NULL, plus NaN for floats) and present count.

    One aggregation pass over the table, then an unpivot of the single result row.
    """
    checks: list[Column] = []
    for field in df.schema.fields:
        c = F.col(field.name)
        missing = c.isNull()
        if isinstance(field.dataType, (T.DoubleType, T.FloatType)):
            missing = missing | F.isnan(c)
        checks.append(F.count_if(missing).alias(field.name))
    counts = df.agg(F.count(F.lit(1)).alias("_rows"), *checks)
    entries = F.array(*[
        F.struct(F.lit(f.name).alias("column_name"), F.lit(f.dataType.simpleString()).alias("type"),
                 F.col(f"`{f.name}`").alias("missing"))
        for f in df.schema.fields])
    return counts.select(F.lit(table_name).alias("table_name"), "_rows", F.inline(entries)).select(
        "table_name", "column_name", "type", "missing", (F.col("_rows") - F.col("missing")).alias("present"))


def correlation_matrix(df: DataFrame, group_cols: Sequence[str], features: Sequence[str]) -> DataFrame:
    """Per group and ordered feature pair: pairwise-complete row count and Pearson r.

    r is NULL with fewer than two complete pairs or a constant side.  Each
    unordered pair is aggregated once (diagonal included) and mirrored.
    """
    g = list(group_cols)
    aggs, pairs = [], []
    for i, x in enumerate(features):
        for y in features[i:]:
            k = len(pairs)
            pairs.append((x, y))
            aggs += [F.regr_count(F.col(y), F.col(x)).alias(f"_n{k}"),
                     F.regr_sxy(F.col(y), F.col(x)).alias(f"_sxy{k}"),
                     F.regr_sxx(F.col(y), F.col(x)).alias(f"_sxx{k}"),
                     F.regr_syy(F.col(y), F.col(x)).alias(f"_syy{k}")]
    stats = df.groupBy(*g).agg(*aggs)
    entries = []
    for k, (x, y) in enumerate(pairs):
        r = F.when(F.col(f"_n{k}") >= 2,
                   F.try_divide(F.col(f"_sxy{k}"), F.sqrt(F.col(f"_sxx{k}") * F.col(f"_syy{k}"))))
        for a, b in ({(x, y), (y, x)}):
            entries.append(F.struct(F.lit(a).alias("feature_x"), F.lit(b).alias("feature_y"),
                                    F.col(f"_n{k}").cast("long").alias("pairs"), r.alias("corr")))
    return stats.select(*g, F.inline(F.array(*entries)))

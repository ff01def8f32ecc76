"""Per-series window operators: lag and difference, fills, percent change, extent.

Every operator takes the entity keys ``by`` and a ``time`` column, so one call
processes millions of series at once.  Windows partition by ``by``; a series is
bounded by its calendar (one row per period), so a partition never holds more
than one series' periods however large the table grows.  Chained operators that
share ``by`` reuse one shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def _window(by: Sequence[str], time: str, descending: bool = False):
    order = F.col(time).desc() if descending else F.col(time).asc()
    return Window.partitionBy(*by).orderBy(order)


def lag_diff(df: DataFrame, by: Sequence[str], time: str, value: str,
             lag_col: str = "lag1", diff_col: str = "diff", n: int = 1) -> DataFrame:
    """Previous row's value (not the previous calendar period) and the difference."""
    w = _window(by, time)
    return (df.withColumn(lag_col, F.lag(value, n).over(w))
              .withColumn(diff_col, F.col(value) - F.col(lag_col)))


def forward_fill(df: DataFrame, by: Sequence[str], time: str, value: str, out: str) -> DataFrame:
    """Last non-NULL value at or before each row."""
    w = _window(by, time).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return df.withColumn(out, F.last(value, ignorenulls=True).over(w))


def backward_fill(df: DataFrame, by: Sequence[str], time: str, value: str, out: str) -> DataFrame:
    """First non-NULL value at or after each row.

    Written as a forward fill over descending time, which keeps the frame
    running (unbounded preceding) instead of an unbounded-following frame.
    """
    w = _window(by, time, descending=True).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return df.withColumn(out, F.last(value, ignorenulls=True).over(w))


def percent_change(df: DataFrame, by: Sequence[str], time: str, value: str, n: int = 12,
                   padded_col: str = "padded", out: str = "pct_change") -> DataFrame:
    """Percent change over ``n`` rows after padding gaps forward.

    ``(padded / padded n rows earlier - 1) * 100``; NULL without an earlier row, with
    a NULL on either side, or with a zero base.
    """
    if n < 1:
        raise ValueError("n must be at least 1")
    filled = forward_fill(df, by, time, value, padded_col)
    base = F.lag(padded_col, n).over(_window(by, time))
    return filled.withColumn(out, (F.try_divide(F.col(padded_col), base) - F.lit(1.0)) * F.lit(100.0))


def series_extent(df: DataFrame, by: Sequence[str], time: str, value: str) -> DataFrame:
    """Per series: rows, rows with a value, first and last time."""
    return df.groupBy(*by).agg(
        F.count(F.lit(1)).alias("periods"),
        F.count(value).alias("valued"),
        F.min(time).alias("first_period"),
        F.max(time).alias("last_period"),
    )

"""As-of join: each left row takes the latest right row at or before its time.

Spark 4.1 has no ``ASOF JOIN``.  Both plans here tag left and right rows, union
them, and carry the right row forward with ``last(struct, ignorenulls=True)``
over a running window, so no inequality join and no nested loop is planned.

* Right rows sort before left rows at equal times, so exact matches count.
* The whole right row travels as one struct: a NULL field in the matched row
  stays NULL instead of exposing an older value.
* Right rows with a NULL key or time are discarded.
* Ties between right rows at one time go to the greatest ``tie_breaker``.

``asof_join`` windows over ``by`` alone: one shuffle, right for keys whose rows
are bounded (one row per calendar period).  ``asof_join_bucketed`` also splits
each key into time buckets and carries the last row of earlier buckets through a
small per-bucket table, so one key holding a third of all rows is spread over
many tasks.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_SIDE_RIGHT, _SIDE_LEFT = 0, 1


def _tagged_union(left: DataFrame, right: DataFrame, by: Sequence[str], left_time: str,
                  right_time: str, right_cols: Sequence[str], tie_breaker: str | None,
                  match_time: str) -> tuple[DataFrame, list[str]]:
    keys_present = F.lit(True)
    for k in by:
        keys_present = keys_present & F.col(k).isNotNull()
    tie = F.col(tie_breaker) if tie_breaker else F.lit(None).cast("string")
    payload = F.struct(F.col(right_time).alias(match_time), *[F.col(c) for c in right_cols])
    r = (right.where(keys_present & F.col(right_time).isNotNull())
         .select(*[F.col(k) for k in by], F.col(right_time).alias("_t"), F.lit(_SIDE_RIGHT).alias("_side"),
                 tie.alias("_tie"), payload.alias("_m")))
    left_cols = list(left.columns)
    l = left.select(*[F.col(c) for c in left_cols], F.col(left_time).alias("_t"),
                    F.lit(_SIDE_LEFT).alias("_side"), F.lit(None).cast(r.schema["_tie"].dataType).alias("_tie"),
                    F.lit(None).cast(r.schema["_m"].dataType).alias("_m"))
    return l.unionByName(r, allowMissingColumns=True), left_cols


def _finish(matched: DataFrame, left_cols: Sequence[str], right_cols: Sequence[str],
            match_time: str, how: str) -> DataFrame:
    if how == "inner":
        matched = matched.where(F.col("_m").isNotNull())
    elif how != "left":
        raise ValueError("how must be 'left' or 'inner'")
    return matched.select(*[F.col(c) for c in left_cols],
                          *[F.col(f"_m.{c}").alias(c) for c in [match_time, *right_cols]])


def asof_join(left: DataFrame, right: DataFrame, by: Sequence[str], left_time: str, right_time: str,
              right_cols: Sequence[str], tie_breaker: str | None = None, how: str = "left",
              match_time: str = "matched_time") -> DataFrame:
    """Left rows with the latest same-key right row whose time is <= the left time.

    Returns the left columns, ``match_time`` (the matched right time) and
    ``right_cols``; unmatched left rows keep NULLs (``how="left"``) or are dropped
    (``how="inner"``).
    """
    u, left_cols = _tagged_union(left, right, by, left_time, right_time, right_cols, tie_breaker, match_time)
    w = (Window.partitionBy(*by).orderBy("_t", "_side", "_tie")
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    matched = u.withColumn("_m", F.last("_m", ignorenulls=True).over(w)).where(F.col("_side") == _SIDE_LEFT)
    return _finish(matched, left_cols, right_cols, match_time, how)


def year_bucket(time: Column) -> Column:
    """Default bucket for the bucketed as-of: the calendar year of the time."""
    return F.year(time)


def asof_join_bucketed(left: DataFrame, right: DataFrame, by: Sequence[str], left_time: str,
                       right_time: str, right_cols: Sequence[str], tie_breaker: str | None = None,
                       how: str = "left", match_time: str = "matched_time",
                       bucket: Callable[[Column], Column] = year_bucket) -> DataFrame:
    """As ``asof_join``, with each key split into time buckets.

    1. Within each (key, bucket): the running last right row, as in ``asof_join``.
    2. Per (key, bucket): the bucket's last right row, reduced by a partial aggregate.
    3. Per key, over its buckets only: the last row of all earlier buckets (carry).
    4. A left row takes its in-bucket match, else the carry of its bucket.

    ``bucket`` must be non-decreasing in time.  Step 3's window sees one row per
    bucket, so its size is bounded by the key's time span, not by its row count.
    """
    u, left_cols = _tagged_union(left, right, by, left_time, right_time, right_cols, tie_breaker, match_time)
    u = u.withColumn("_b", bucket(F.col("_t")))
    keys_b = [*by, "_b"]
    w_in = (Window.partitionBy(*keys_b).orderBy("_t", "_side", "_tie")
            .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    in_bucket = u.withColumn("_in", F.last("_m", ignorenulls=True).over(w_in))
    left_rows = in_bucket.where(F.col("_side") == _SIDE_LEFT)

    right_rows = u.where(F.col("_side") == _SIDE_RIGHT)
    bucket_last = right_rows.groupBy(*keys_b).agg(F.max(F.struct("_t", "_tie", "_m")).alias("_last"))
    left_buckets = left_rows.select(*keys_b).distinct()
    w_carry = Window.partitionBy(*by).orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    carry = (left_buckets.join(bucket_last, keys_b, "full")
             .withColumn("_carry", F.last(F.col("_last._m"), ignorenulls=True).over(w_carry))
             .select(*keys_b, "_carry"))
    matched = (left_rows.join(carry, keys_b, "left")
               .withColumn("_m", F.coalesce(F.col("_in"), F.col("_carry"))))
    return _finish(matched, left_cols, right_cols, match_time, how)


def asof_join_many(spine: DataFrame, series: dict[str, DataFrame], by: Sequence[str], spine_time: str,
                   series_time: str, how: str = "left") -> DataFrame:
    """Attach several series of mixed frequency to one spine with a single window.

    ``series`` maps a name to a DataFrame of ``by``, ``series_time`` and value
    columns.  Each spine row gains one struct column per name holding the latest
    row of that series at or before the spine time (``series_time`` included), or
    NULL.  ``how="inner"`` drops spine rows lacking any series.  All series share
    one union and one shuffle on ``by``.
    """
    names = list(series)
    spine_cols = list(spine.columns)
    parts = [spine.select(*[F.col(c) for c in spine_cols], F.col(spine_time).alias("_t"),
                          F.lit(_SIDE_LEFT).alias("_side"))]
    struct_types = {}
    for name, frame in series.items():
        keys_present = F.lit(True)
        for k in by:
            keys_present = keys_present & F.col(k).isNotNull()
        value_cols = [c for c in frame.columns if c not in by]
        s = F.struct(*[F.col(c) for c in value_cols]).alias(name)
        part = (frame.where(keys_present & F.col(series_time).isNotNull())
                .select(*[F.col(k) for k in by], F.col(series_time).alias("_t"),
                        F.lit(_SIDE_RIGHT).alias("_side"), s))
        struct_types[name] = part.schema[name].dataType
        parts.append(part)
    union = parts[0]
    for part in parts[1:]:
        union = union.unionByName(part, allowMissingColumns=True)
    w = (Window.partitionBy(*by).orderBy("_t", "_side")
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    carried = union.select(*[F.col(c) for c in spine_cols], "_side",
                           *[F.last(n, ignorenulls=True).over(w).alias(n) for n in names])
    out = carried.where(F.col("_side") == _SIDE_LEFT).drop("_side")
    if how == "inner":
        for n in names:
            out = out.where(F.col(n).isNotNull())
    elif how != "left":
        raise ValueError("how must be 'left' or 'inner'")
    return out


def asof_join_long(spine: DataFrame, series: DataFrame, by: Sequence[str], spine_time: str, series_time: str,
                   name_col: str, names: Sequence[str], value_cols: Sequence[str], how: str = "left") -> DataFrame:
    """``asof_join_many`` for series held in one long frame, told apart by ``name_col``.

    The frame is scanned once: each row becomes a struct in the column of its
    series name, and one window carries every name forward.
    """
    spine_cols = list(spine.columns)
    keys_present = F.lit(True)
    for k in by:
        keys_present = keys_present & F.col(k).isNotNull()
    payload = F.struct(F.col(series_time).alias(series_time), *[F.col(c) for c in value_cols])
    right = series.where(keys_present & F.col(series_time).isNotNull() & F.col(name_col).isin(list(names))).select(
        *[F.col(k) for k in by], F.col(series_time).alias("_t"), F.lit(_SIDE_RIGHT).alias("_side"),
        *[F.when(F.col(name_col) == F.lit(n), payload).alias(n) for n in names])
    left = spine.select(*[F.col(c) for c in spine_cols], F.col(spine_time).alias("_t"),
                        F.lit(_SIDE_LEFT).alias("_side"),
                        *[F.lit(None).cast(right.schema[n].dataType).alias(n) for n in names])
    union = left.unionByName(right, allowMissingColumns=True)
    w = (Window.partitionBy(*by).orderBy("_t", "_side")
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    carried = union.select(*[F.col(c) for c in spine_cols], "_side",
                           *[F.last(n, ignorenulls=True).over(w).alias(n) for n in names])
    out = carried.where(F.col("_side") == _SIDE_LEFT).drop("_side")
    if how == "inner":
        for n in names:
            out = out.where(F.col(n).isNotNull())
    elif how != "left":
        raise ValueError("how must be 'left' or 'inner'")
    return out

"""Helpers shared by the text operators: saved tables, per-row Python functions, running totals."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from ratecast.session import work_path

ROWS_AT_ONCE = 256


def saved(df: DataFrame, name: str) -> DataFrame:
    """``df`` written to a fresh folder of the shared work area and read back.

    Later steps read the files, so nothing is computed twice and no executor holds
    the only copy of a result.
    """
    spark = df.sparkSession
    path = work_path(spark, "llm", name, unique=True)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def map_rows(df: DataFrame, inputs: Sequence[str], function: Callable[..., tuple], adds: str,
             keep: Sequence[str] = ()) -> DataFrame:
    """The ``keep`` columns of each row with the fields that ``function`` makes of its ``inputs``.

    ``adds`` names and types the fields (DDL).  Kept columns pass through as Arrow
    data, so NULL and large integers stay exact.  At most ``ROWS_AT_ONCE`` rows are
    Python objects at a time.
    """
    added = T.StructType.fromDDL(adds)
    fields = list(to_arrow_schema(added))
    keep, inputs = list(keep), list(inputs)
    schema = T.StructType([df.schema[c] for c in keep] + added.fields)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for start in range(0, whole.num_rows, ROWS_AT_ONCE):
                batch = whole.slice(start, ROWS_AT_ONCE)
                rows = [function(*row) for row in zip(*(batch.column(c).to_pylist() for c in inputs), strict=True)]
                made = [pa.array(values, f.type) for f, values in zip(fields, zip(*rows, strict=True), strict=True)]
                yield pa.RecordBatch.from_arrays([batch.column(c) for c in keep] + made,
                                                 names=keep + [f.name for f in fields])

    return df.select(*dict.fromkeys([*keep, *inputs])).mapInArrow(run, schema)


def running_start(df: DataFrame, group: Sequence[str], order: str, ties: Sequence[str], amount: Column,
                  name: str = "start") -> DataFrame:
    """Adds the sum of ``amount`` over the rows of the same group that come earlier in ``order``.

    ``order`` is a column of evenly spread 64-bit hashes.  Its leading bits cut each
    group into slices that are summed by themselves, so a group of any size is spread
    over many tasks.  ``df`` is read twice: save it first.
    """
    # 4,096 slices keep a group of ten billion rows at a few million rows in a task.
    cut = df.withColumn("_slice", F.shiftright(order, 52)).withColumn("_amount", amount.cast("long"))
    sums = cut.groupBy(*group, "_slice").agg(F.sum("_amount").alias("_total"))
    earlier = Window.partitionBy(*group).orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    starts = sums.withColumn("_base", F.coalesce(F.sum("_total").over(earlier), F.lit(0))).drop("_total")
    same = [F.col(f"a.{c}").eqNullSafe(F.col(f"b.{c}")) for c in (*group, "_slice")]
    joined = cut.alias("a").join(starts.alias("b"), same).select("a.*", "b._base")
    within = (Window.partitionBy(*group, "_slice").orderBy(order, *ties)
              .rowsBetween(Window.unboundedPreceding, -1))
    return (joined.withColumn(name, F.col("_base") + F.coalesce(F.sum("_amount").over(within), F.lit(0)))
            .drop("_slice", "_amount", "_base"))

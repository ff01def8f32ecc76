"""Keep one row per key, chosen by an ordering, as a single partial aggregate.

Picking "the latest row per key" with ``row_number()`` sorts every row of a key
inside one task.  Here the ordering is folded into a struct and reduced with
``min``, which Spark aggregates partially on the map side: a key that holds a
third of all rows is reduced before the shuffle and never gathered in one task.
Spark sorts by key to aggregate structs, before the shuffle and after it.
The remaining columns ride along in the struct, so the choice is deterministic
even for rows that tie on the ordering.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# An ordering term: (column, "asc" | "desc", nulls_last)
OrderTerm = tuple[str, str, bool]

_NUMERIC = (T.ByteType, T.ShortType, T.IntegerType, T.LongType, T.FloatType, T.DoubleType, T.DecimalType)


def _ascending_terms(df: DataFrame, term: OrderTerm) -> list[Column]:
    name, direction, nulls_last = term
    c = F.col(name)
    dtype = df.schema[name].dataType
    if direction == "desc":
        if isinstance(dtype, T.DateType):
            value = -F.unix_date(c)
        elif isinstance(dtype, (T.TimestampType, T.TimestampNTZType)):
            value = -F.unix_micros(c.cast("timestamp"))
        elif isinstance(dtype, _NUMERIC):
            value = -c
        elif isinstance(dtype, T.BooleanType):
            value = ~c
        else:
            raise TypeError(f"descending order on {dtype} is not supported: {name}")
    elif direction == "asc":
        value = c
    else:
        raise ValueError(f"direction must be asc or desc: {direction}")
    flag = c.isNull() if nulls_last else c.isNotNull()
    return [flag, value]


def first_by(df: DataFrame, keys: Sequence[str], order: Sequence[OrderTerm],
             columns: Sequence[str] | None = None) -> DataFrame:
    """One row per ``keys``: the first row under ``order``.

    ``order`` lists ``(column, "asc"|"desc", nulls_last)``.  ``columns`` are the
    non-key columns to return (default: all).  Equivalent to ``row_number() = 1``
    over ``partitionBy(keys).orderBy(order)``, but planned as a partial aggregate.
    """
    keys = list(keys)
    columns = [c for c in (columns or df.columns) if c not in keys]
    sort_terms: list[Column] = []
    for term in order:
        sort_terms.extend(_ascending_terms(df, term))
    fields = [t.alias(f"_k{i}") for i, t in enumerate(sort_terms)]
    payload = F.struct(*[F.col(c) for c in columns]).alias("_row")
    best = F.min(F.struct(*fields, payload)).alias("_best")
    return (df.groupBy(*keys).agg(best)
            .select(*keys, *[F.col(f"_best._row.{c}").alias(c) for c in columns]))

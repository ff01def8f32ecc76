"""Seeded train/test split of exact size that ignores partitioning and row order.

Each row gets a 64-bit hash of the seed and its key columns; the ``ceil(N * share)``
rows with the smallest (hash, key) are the test set.  The k-th smallest hash is found by
counting, without a global sort, and each row is compared with it.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ratecast.session import checkpoint_root


def flag_smallest(df: DataFrame, order: Sequence[Column], k: int, n: int, flag: str) -> DataFrame:
    """Add boolean ``flag``: true for exactly the ``k`` rows smallest under ``order``.

    ``order[0]`` must be a 64-bit hash; later terms break ties.  ``n`` is the row count.
    Counts by the hash's leading 16 bits, then of the hashes that share them, give the
    k-th smallest hash: 65,536 rows at most, then n / 65,536.  Rows are marked by comparing
    with it.  Only rows with that very hash, copies of one key, are ranked among themselves.
    """
    if k <= 0 or k >= n:
        return df.withColumn(flag, F.lit(k > 0))
    scored = df.withColumn("_o", order[0])
    lead = F.shiftright("_o", 48)

    def reach(counts: dict[int, int], wanted: int) -> tuple[int, int]:
        for value in sorted(counts):
            if wanted <= counts[value]:
                return value, wanted
            wanted -= counts[value]
        raise ValueError("fewer rows than n")

    start, wanted = reach({r["_v"]: r["count"] for r in scored.groupBy(lead.alias("_v")).count().collect()}, k)
    edge, wanted = reach({r["_o"]: r["count"] for r in scored.where(lead == start).groupBy("_o").count().collect()}, wanted)
    clear = scored.where(F.col("_o") != edge).withColumn(flag, F.col("_o") < edge)
    tied = scored.where(F.col("_o") == edge).withColumn(flag, F.row_number().over(Window.orderBy(*order)) <= wanted)
    return clear.unionByName(tied).drop("_o")


def hash_split(df: DataFrame, keys: Sequence[str], test_share: float, seed: int = 42,
               split_col: str = "split") -> DataFrame:
    """Add ``split`` = 'test' for exactly ``ceil(N * test_share)`` rows, else 'train'.

    The input is written to the shared work folder: it is computed once and reused by every fit.
    """
    if not 0.0 <= test_share <= 1.0:
        raise ValueError("test_share must lie in [0, 1]")
    checkpoint_root(df.sparkSession)
    rows = df.checkpoint()
    n = rows.count()
    k = math.ceil(n * test_share - 1e-12)
    h = F.xxhash64(F.lit(int(seed)), *[F.col(c) for c in keys])
    order = [h, *[F.col(c) for c in keys]]
    flagged = flag_smallest(rows, order, k, n, "_test")
    return flagged.withColumn(split_col, F.when(F.col("_test"), "test").otherwise("train")).drop("_test")

"""Splits a table into shards of bounded size by extendible hashing.

A shard is all rows whose hash begins with the same bits.  Only a shard over the limit
splits, on one more bit, until each fits; the directory maps every longer prefix to its
shard.  Everything is a DataFrame aggregate or join, and nothing but the total size
reaches the driver.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ratecast.llm.frames import saved

# Levels below the expected depth that one pass looks at.
SPARE_LEVELS = 6


def _prefix(bits: Column, depth: Column | int) -> Column:
    """The first ``depth`` of the 64 bits, as text of 0 and 1."""
    return F.substring(F.lpad(F.bin(bits), 64, "0"), F.lit(1), F.lit(depth) if isinstance(depth, int) else depth)


def extendible_shards(rows: DataFrame, key: Sequence[str], size: str, limit: int) -> DataFrame:
    """All ``rows`` and columns with ``shard``, the bits that its rows' hashes share ("" if all fit in one).

    The sum of ``size`` in a shard is at most ``limit``, unless a single row is larger: such
    a row is a shard of its own.  Half of the hash comes from ``key`` and half from the
    row, so repeated keys and rows can be split too.  NULL sizes count as 0.
    Pass keys and sizes only; texts can stay where they are until ``write_shards``.
    """
    both = F.shiftleft(F.shiftright(F.xxhash64(*key), 32), 32).bitwiseOR(
        F.shiftrightunsigned(F.xxhash64(*key, "_row"), 32))
    left = rows.withColumn("_row", F.monotonically_increasing_id())
    left = saved(left.withColumn("_bits", both).withColumn("_size", F.coalesce(F.col(size), F.lit(0)).cast("long")),
                 "shard_rows")
    total = left.agg(F.coalesce(F.sum("_size"), F.lit(0))).first()[0]
    top, depth, parts = 0, min(64, (total // limit).bit_length() + SPARE_LEVELS), []
    while True:
        cells = (left.groupBy(_prefix(F.col("_bits"), depth).alias("_cell"))
                 .agg(F.sum("_size").alias("_bytes"), F.count("*").alias("_rows")))
        nodes = cells.select("*", F.explode(F.sequence(F.lit(top), F.lit(depth))).alias("_depth"))
        node = F.substring("_cell", F.lit(1), F.col("_depth"))
        sizes = nodes.groupBy(node.alias("_node")).agg(F.sum("_bytes").alias("_bytes"), F.sum("_rows").alias("_rows"))
        fitting = sizes.where((F.col("_bytes") <= limit) | (F.col("_rows") == 1)).select("_node")
        directory = (nodes.withColumn("_node", node).join(fitting, "_node").groupBy("_cell")
                     .agg(F.min("_depth").alias("_depth")))
        placed = saved(left.withColumn("_cell", _prefix(F.col("_bits"), depth)).join(directory, "_cell", "left"),
                       "shards")
        known = placed.where("_depth is not null") if depth < 64 else placed.fillna(64, ["_depth"])
        parts.append(known.withColumn("shard", F.substring("_cell", F.lit(1), F.col("_depth")).cast("string")))
        left = placed.where("_depth is null").drop("_cell", "_depth")
        if depth == 64 or left.isEmpty():
            break
        top, depth = depth + 1, min(64, depth + 2 * SPARE_LEVELS)
    shards = parts[0]
    for part in parts[1:]:
        shards = shards.unionByName(part)
    return shards.select(*rows.columns, "shard")


def write_shards(documents: DataFrame, shards: DataFrame, key: str, path: str) -> None:
    """Writes the documents as Parquet files below one folder for each shard; ``key`` is unique in both tables."""
    placed = documents.join(shards.select(key, "shard"), key)
    placed.repartition("shard").write.partitionBy("shard").parquet(path)

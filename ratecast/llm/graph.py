"""Connected components of a graph whose edges are rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratecast.llm.frames import saved


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, component) for every node of the edges ``(a, b)``; a component is named by its smallest node.

    Alternates two steps until nothing changes: every node links its larger neighbours to
    the smallest node it sees, then its smaller neighbours.  Chains halve in length each
    time, and the work is aggregates and joins over the edges alone.  Loops, repeated
    edges and an empty table are allowed.
    """
    links = saved(edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                  .where("a <> b").distinct(), "links")
    before = None
    while True:
        size = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b") % 1_000_000_007)).first()
        if size == before or not size[0]:
            break
        before = size
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        lowest = both.groupBy("a").agg(F.least("a", F.min("b")).alias("low"))
        large = (both.where("b > a").join(lowest, "a").select(F.col("b").alias("a"), F.col("low").alias("b"))
                 .where("a <> b").distinct())
        large = saved(large, "links")
        lowest = large.groupBy("a").agg(F.min("b").alias("low"))
        small = large.join(lowest, "a").select(F.explode(F.array("a", "b")).alias("a"), F.col("low").alias("b"))
        links = saved(small.where("a <> b").distinct(), "links")
    return (links.select(F.col("a").alias("node"), F.col("b").alias("component"))
            .unionByName(links.select(F.col("b").alias("node"), F.col("b").alias("component"))).distinct())

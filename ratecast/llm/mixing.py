"""Draws documents so that domains, languages and sources reach target weights.

The token budget flows down the tree of domains, their languages and their sources by the
weights of siblings.  What a branch cannot use goes to its siblings, and only what they
cannot use either goes back up.  A source with less than its budget is read again, up to
a number of epochs; the last epoch takes the documents that come first in a seeded order.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ratecast.llm.frames import running_start, saved


def _shared_out(children: DataFrame, parent: Sequence[str]) -> DataFrame:
    """Adds ``budget``: each parent's ``given`` split by ``weight``, none above its ``room``.

    In order of room for its weight, full children come first.  The level that the others
    reach is the highest of (what is left) / (weights left) along that order.
    """
    ordered = Window.partitionBy(*parent).orderBy(F.col("room") / F.col("weight"), *children.columns[:len(parent) + 1])
    before, onwards = ordered.rowsBetween(Window.unboundedPreceding, -1), ordered.rowsBetween(0, Window.unboundedFollowing)
    level = (F.col("given") - F.coalesce(F.sum("room").over(before), F.lit(0.0))) / F.sum("weight").over(onwards)
    highest = F.max("_level").over(Window.partitionBy(*parent))
    return (children.withColumn("_level", level)
            .withColumn("budget", F.greatest(F.lit(0.0), F.least("room", F.col("weight") * highest))).drop("_level"))


def leaf_budgets(leaves: DataFrame, levels: Sequence[str], weights: Mapping[str, Mapping[str, float]],
                 total: float | None = None, epochs: int = 4) -> DataFrame:
    """``leaves`` (levels and ``tokens``) with the ``budget`` of each.

    ``weights[level][value]`` is a value's weight among its siblings, 1 if absent; NULL
    values form a branch like any other.  ``total`` defaults to all tokens there are.
    """
    if total is None:
        total = float(leaves.agg(F.coalesce(F.sum("tokens"), F.lit(0))).first()[0])
    nodes = leaves.withColumn("room", F.col("tokens") * float(epochs)).withColumn("_root", F.lit(0))
    budgets = None
    for i, level in enumerate(levels):
        parent, own = ["_root", *levels[:i]], ["_root", *levels[:i + 1]]
        children = nodes.groupBy(*own).agg(F.sum("room").alias("room"))
        weight = F.lit(1.0)
        for value, given in weights.get(level, {}).items():
            weight = F.when(F.col(level) == value, float(given)).otherwise(weight)
        children = children.withColumn("weight", weight)
        if budgets is None:
            children = children.withColumn("given", F.lit(float(total)))
        else:
            same = [F.col(f"a.{c}").eqNullSafe(F.col(f"b.{c}")) for c in parent]
            children = children.alias("a").join(budgets.alias("b"), same).select("a.*", F.col("b.budget").alias("given"))
        budgets = _shared_out(children, parent).select(*own, "budget")
    same = [F.col(f"a.{c}").eqNullSafe(F.col(f"b.{c}")) for c in levels]
    return leaves.alias("a").join(budgets.alias("b"), same).select("a.*", "b.budget")


def mixed(documents: DataFrame, levels: Sequence[str], weights: Mapping[str, Mapping[str, float]],
          tokens: str = "n_tokens", total: float | None = None, epochs: int = 4, seed: int = 11,
          id_column: str = "doc_id") -> DataFrame:
    """(id, levels, tokens, epoch): a row for each time that a document is drawn.

    ``documents`` needs the id, the levels and the token count; NULL counts are 0 and such
    documents are drawn with the first epoch.  A source gets at most one document more than
    its budget.  Repeated rows are drawn one by one.
    """
    rows = saved(documents.select(id_column, *levels, F.coalesce(F.col(tokens), F.lit(0)).cast("long").alias(tokens)),
                 "mixing")
    leaves = saved(leaf_budgets(rows.groupBy(*levels).agg(F.sum(tokens).alias("tokens")), levels, weights, total, epochs)
                   .withColumn("_whole", F.when(F.col("tokens") > 0, F.floor(F.col("budget") / F.col("tokens")))
                               .otherwise(1).cast("int"))
                   .withColumn("_rest", F.col("budget") - F.col("_whole") * F.col("tokens")), "mixing_budgets")
    same = [F.col(f"a.{c}").eqNullSafe(F.col(f"b.{c}")) for c in levels]
    drawn = rows.alias("a").join(leaves.alias("b"), same).select("a.*", "_whole", "_rest")
    drawn = saved(drawn.withColumn("_order", F.xxhash64(F.lit(seed), "_whole", id_column)), "mixing_order")
    placed = running_start(drawn, levels, "_order", [id_column], F.col(tokens), name="_start")
    times = F.col("_whole") + F.when(F.col("_start") < F.col("_rest"), 1).otherwise(0)
    return (placed.withColumn("_times", times).where("_times > 0")
            .select(id_column, *levels, tokens, F.explode(F.sequence(F.lit(0), F.col("_times") - 1)).alias("epoch")))


def drawn(documents: DataFrame, draws: DataFrame, id_column: str = "doc_id") -> DataFrame:
    """The documents as often as ``draws`` has their id, with all columns; those without an id are left out."""
    times = draws.groupBy(id_column).agg(F.countDistinct("epoch").cast("int").alias("_times"))
    return (documents.join(times, id_column).withColumn("_epoch", F.explode(F.sequence(F.lit(1), "_times")))
            .select(documents.columns))

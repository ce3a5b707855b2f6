"""Mixing the sources of a corpus to target weights.

Weights form a tree (for instance domain, language, source).  The token budget
runs down the tree: children share their parent's budget by weight, a child
that has too little gives its share to its siblings, and only when a whole
branch is exhausted do the branches beside it get more.  Each leaf then takes
a prefix of its documents in an order drawn from a seed; a leaf that may be
repeated starts again in a new order (an epoch).  Whether the document that
crosses a leaf's budget is taken depends on what the leaves beside it left.
"""

from __future__ import annotations

from functools import reduce

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skillscope.operators.materialize import materialize

BUCKET_BITS = 12


def _weight(level: str, weights: dict[str, float]) -> Column:
    """The weight of a value; values not listed weigh 1."""
    return reduce(lambda other, item: F.when(F.col(level) == item[0], float(item[1])).otherwise(other), weights.items(), F.lit(1.0))


def share_budget(nodes: DataFrame, parents: list[str]) -> DataFrame:
    """Share each parent's ``budget`` among its children by ``weight``, none above its ``room``.

    Children are taken in order of room per weight: the first ones are full,
    the others share what is left.
    """
    among = Window.partitionBy(*parents) if parents else Window.partitionBy(F.lit(0))
    order = among.orderBy(F.when(F.col("weight") > 0, F.col("room") / F.col("weight")).asc_nulls_last(), "room", "node")
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    onward = order.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    left = F.col("budget") - F.coalesce(F.sum("room").over(before), F.lit(0))
    full = F.col("room") * F.sum("weight").over(onward) <= left * F.col("weight")
    nodes = nodes.withColumn("full", full & (F.col("weight") > 0))
    spare = F.col("budget") - F.coalesce(F.sum(F.when(F.col("full"), F.col("room"))).over(among), F.lit(0))
    rest = F.sum(F.when(~F.col("full"), F.col("weight"))).over(among)
    given = F.when(F.col("full"), F.col("room")).when(F.col("weight") > 0, spare * F.col("weight") / rest).otherwise(0.0)
    return nodes.withColumn("budget", given).drop("full")


def leaf_budgets(leaves: DataFrame, levels: list[str], weights: dict[str, dict[str, float]], total: float, epochs: int) -> DataFrame:
    """Budgets of the leaves (levels..., tokens): adds ``budget``, at most tokens * epochs."""
    budgets = None
    for depth, level in enumerate(levels, 1):
        path, above = levels[:depth], levels[:depth - 1]
        nodes = (leaves.groupBy(*path).agg((F.sum("tokens") * epochs).cast("double").alias("room"))
                 .withColumn("weight", _weight(level, weights.get(level, {}))).withColumn("node", F.col(level)))
        nodes = nodes.withColumn("budget", F.lit(float(total))) if budgets is None else nodes.join(budgets, above)
        budgets = share_budget(nodes, above).select(*path, "budget")
    return leaves.join(budgets, levels)


def draw(seed: int, epoch: Column) -> Column:
    """A document's place in its leaf's order of one epoch."""
    return F.xxhash64(F.col("id"), F.lit(seed), epoch.cast("int"))


def round_ends(ends: DataFrame, levels: list[str]) -> DataFrame:
    """Decide for each leaf whether to take the document that crosses its budget.

    ``ends``: (levels..., over, tokens), the document's tokens and how many of
    them lie above the budget.  What a leaf leaves unspent, or spends too much,
    is carried on to its siblings and then to the next leaves of the same
    branch; long documents are decided first, so that short ones even them
    out.  Rows: (levels..., crosses).
    """
    branch = levels[:1] if len(levels) > 1 else []

    def decide(leaves: pd.DataFrame) -> pd.DataFrame:
        leaves = leaves.sort_values([*levels[:-1], "tokens", levels[-1]], ascending=[True] * (len(levels) - 1) + [False, True])
        carried, crosses = 0, []
        for over, tokens in zip(leaves["over"], leaves["tokens"], strict=True):
            with_it, without = carried + over, carried + over - tokens
            crosses.append(abs(with_it) < abs(without))
            carried = with_it if crosses[-1] else without
        return leaves[levels].assign(crosses=crosses)

    return ends.groupBy(*branch).applyInPandas(decide, ", ".join(f"`{n}` string" for n in levels) + ", crosses boolean")


def mix_documents(docs: DataFrame, levels: dict[str, Column], weights: dict[str, dict[str, float]], share: float = 0.5,
                  epochs: int = 1, seed: int = 0, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Choose documents so that the corpus has the target weights.

    ``levels`` names the tree's levels, root first, each with its column;
    ``weights`` gives weights of values per level (1 where none is given, 0 to
    leave a value out).  ``share`` is the token target as a part of all tokens;
    tokens are white-space separated words.  Returns the documents with
    ``n_tokens``, ``copies`` (how often to take the document, up to
    ``epochs``) and the leaf's ``budget``; copies is 0 for those left out.
    A leaf misses its budget by less than one document, above or below, and
    the leaves of a branch make up for each other (``round_ends``).  Null level values form one branch with the empty value; null
    and empty texts have no tokens and are taken with the documents around
    them.  Rows that repeat an id are taken together.
    """
    names = [f"_level_{name}" for name in levels]
    weights = {f"_level_{k}": v for k, v in weights.items()}
    placed = docs.withColumns({n: F.coalesce(c.cast("string"), F.lit("")) for n, c in zip(names, levels.values(), strict=True)})
    tokens = F.size(F.array_remove(F.split(F.coalesce(F.col(text_col), F.lit("")), r"[\x20\x09-\x0D]+"), "")).cast("long")
    rows = materialize(placed.select(F.col(id_col).alias("id"), *names, tokens.alias("tokens")), "tokens")
    leaves = materialize(rows.groupBy(*names).agg(F.sum("tokens").alias("tokens")), "leaves")
    total = share * (leaves.agg(F.sum("tokens")).first()[0] or 0)
    leaves = leaf_budgets(leaves, names, weights, total, epochs).withColumn(
        "whole", F.least(F.floor(F.col("budget") / F.greatest("tokens", F.lit(1))), F.lit(epochs)).cast("int")).withColumn(
        "part", F.floor(F.col("budget") - F.col("whole") * F.col("tokens") + 1e-6).cast("long"))
    leaves = materialize(leaves.select(*names, "budget", "whole", "part"), "leaves")

    # The prefix ends at one place in the order.  Sums over ranges of places find the range that holds
    # it; only the rows of that range are then put in order.
    placed_rows = rows.join(leaves, names).withColumn("place", draw(seed, F.col("whole")))
    placed_rows = placed_rows.withColumn("range", F.shiftright("place", 64 - BUCKET_BITS))
    sums = placed_rows.groupBy(*names, "range", "part").agg(F.sum("tokens").alias("tokens"))
    upto = F.sum("tokens").over(Window.partitionBy(*names).orderBy("range"))
    edge = (sums.withColumn("upto", upto).filter("upto > part").groupBy(*names)
            .agg(F.min(F.struct("range", (F.col("upto") - F.col("tokens")).alias("before"))).alias("edge")))
    edge = materialize(edge.select(*names, F.col("edge.range").alias("range"), F.col("edge.before").alias("before")), "edges")
    inside = placed_rows.join(edge, [*names, "range"])
    inside = inside.groupBy(*names, "place", "part", "before").agg(F.sum("tokens").alias("tokens"))
    running = F.col("before") + F.sum("tokens").over(Window.partitionBy(*names).orderBy("place"))
    over = (inside.withColumn("running", running).filter("running > part").groupBy(*names)
            .agg(F.min(F.struct("place", (F.col("running") - F.col("part")).alias("over"), "tokens")).alias("end")))
    ends = leaves.join(over.select(*names, "end.*"), names, "left")
    crossed = ends.filter((F.col("whole") < epochs) & (F.col("budget") > 0) & F.col("place").isNotNull())
    chosen = round_ends(crossed.select(*names, "over", "tokens"), names)
    leaves = materialize(ends.join(chosen, names, "left").select(
        *names, F.col("budget").alias("_budget"), F.col("whole").alias("_whole"), F.col("place").alias("_end"),
        F.coalesce("crosses", F.lit(False)).alias("_crosses")), "leaves")

    place = F.xxhash64(F.col(id_col), F.lit(seed), F.col("_whole"))
    taken = (place < F.col("_end")) | (F.col("_crosses") & (place == F.col("_end")))
    copies = F.col("_whole") + (F.coalesce(taken, F.lit(True)) & (F.col("_whole") < epochs) & (F.col("_budget") > 0)).cast("int")
    extra = {"n_tokens": tokens, "copies": copies, "budget": F.col("_budget")}
    return placed.join(leaves, names).withColumns(extra).drop(*names, "_budget", "_whole", "_end", "_crosses")

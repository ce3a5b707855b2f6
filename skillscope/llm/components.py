"""Connected components of a distributed link table.

Alternates two steps that re-hang links under the smallest known neighbour
until every component is a star around its smallest id.  A step is a grouped
minimum, which is pre-aggregated, and an equi-join that Spark can split when
one id has very many links.  Each pass is written to the shared checkpoint
folder, so a lost executor costs one pass at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skillscope.operators.materialize import materialize


def _hang(links: DataFrame) -> DataFrame:
    """For links (a, b): the smallest b of each a, beside every b."""
    least = links.groupBy("a").agg(F.min("b").alias("m"))
    return links.join(least, "a")


def connected_components(links: DataFrame) -> DataFrame:
    """Components of the undirected links (a, b): rows (id, component_id).

    ``component_id`` is the smallest id in the component.  Ids without a link
    to another id have no row.  Repeated, reversed and self links and nulls
    are allowed and change nothing.
    """
    state = materialize(
        links.filter("a <> b")
        .select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links")
    seen = None
    while True:
        both = state.unionByName(state.select(F.col("b").alias("a"), F.col("a").alias("b")))
        large = (_hang(both).filter("b > a")
                 .select(F.col("b").alias("a"), F.least("a", "m").alias("b")).distinct())
        hung = _hang(large)
        small = (hung.select("a", F.col("m").alias("b"))
                 .unionByName(hung.filter("b <> m").select(F.col("b").alias("a"), F.col("m").alias("b")))
                 .distinct())
        state = materialize(small, "links")
        now = state.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == seen:
            return state.select(F.col("a").alias("id"), F.col("b").alias("component_id")).unionByName(
                state.select(F.col("b").alias("id"), F.col("b").alias("component_id")).distinct())
        seen = now

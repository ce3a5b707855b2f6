"""Keyed merges that give the next snapshot of a table.

Parquet tables have no MERGE or DELETE, so an upsert is a join of the stored
snapshot with the incoming batch that yields the complete next snapshot; it
is then written to a new folder (see ``skillscope.operators.snapshots``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def keyed_merge(target: DataFrame, batch: DataFrame, keys: list[str],
                updated: list[str], columns: list[str] | None = None) -> DataFrame:
    """Upsert ``batch`` into ``target`` on ``keys``.

    Keys only in the target keep their row, keys only in the batch come in
    whole, and a shared key takes the batch value of every ``updated`` column,
    even a null one, while the remaining columns keep the target value.
    The batch must hold one row per key.
    """
    columns = columns or target.columns
    t = target.select(*columns, F.lit(True).alias("_in_t"))
    b = batch.select(*columns, F.lit(True).alias("_in_b"))
    joined = t.alias("t").join(b.alias("b"), on=keys, how="full_outer")
    out = []
    for c in columns:
        if c in keys:
            out.append(F.col(c))
        elif c in updated:
            out.append(F.when(F.col("b._in_b"), F.col(f"b.{c}")).otherwise(F.col(f"t.{c}")).alias(c))
        else:
            out.append(F.when(F.col("t._in_t"), F.col(f"t.{c}")).otherwise(F.col(f"b.{c}")).alias(c))
    return joined.select(*out)


def replace_merge(target: DataFrame, batch: DataFrame, keys: list[str]) -> DataFrame:
    """Upsert where a shared key takes every batch column (the batch row replaces the stored one)."""
    kept = target.join(batch.select(*keys), on=keys, how="left_anti")
    return kept.unionByName(batch.select(*target.columns))


def insert_ignore(target: DataFrame, batch: DataFrame) -> DataFrame:
    """Add batch rows absent from the target; existing rows are never changed or removed."""
    return target.unionByName(batch.select(*target.columns)).distinct()


def insert_new_keys(target: DataFrame, batch: DataFrame, keys: list[str]) -> DataFrame:
    """Add batch rows whose key is not yet in the target; stored rows stay untouched."""
    fresh = batch.join(target.select(*keys), on=keys, how="left_anti")
    return target.unionByName(fresh.select(*target.columns))

"""Spreading a narrow scan over all task slots.

A landed table made of a few large row groups is read by a few tasks, and
every per-row step after it (exploding hit arrays, parsing HTML, splitting
texts) runs on those tasks only.  Spark cuts such files into about one range
for each slot, but a row group is read whole by the task that holds its
middle, so most ranges can be empty.  When a scan yields fewer than two
partitions for each task slot, its rows are therefore redistributed
round-robin first; a large input has more partitions, each as large as a row
group, and is left as it is, so no extra shuffle is added at scale.
"""

from __future__ import annotations

from pyspark.sql import DataFrame


def spread(df: DataFrame) -> DataFrame:
    slots = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < 2 * slots:
        return df.repartition(slots)
    return df

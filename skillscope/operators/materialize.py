"""Cutting lineage of an intermediate result that several outputs reuse.

A result used by several tables (the per-run offer batches, the parsed
catalogue cards, the survey aggregates) is written once as Parquet to a new
folder under the shared checkpoint folder (``spark.checkpoint.dir``) and
read back.  Every later plan scans that table instead of recomputing its
lineage; a lost executor costs a re-read, not a recomputation from the raw
input.  Unlike an RDD checkpoint this computes the result once and keeps it
columnar, so later scans prune columns and push filters.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from skillscope.session import fresh_folder

SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


@contextmanager
def shuffles_dropped(spark: SparkSession) -> Iterator[None]:
    """Let Spark remove the shuffle files of each result that is written within, as soon as it is written.

    Otherwise they stay until the JVM collects their plan, which adds up where
    one job writes several large results.
    """
    before = spark.conf.get(SHUFFLE_CLEANUP, "false")
    spark.conf.set(SHUFFLE_CLEANUP, "true")
    try:
        yield
    finally:
        spark.conf.set(SHUFFLE_CLEANUP, before)


def materialize(df: DataFrame, name: str = "stage", rows_at_once: int | None = None) -> DataFrame:
    """Write a result and read it back.

    Tasks write and read a row group in one piece, and look at its size only
    after a hundred rows.  Where rows have megabytes, ``rows_at_once`` is the
    most that a row group may hold.
    """
    path = fresh_folder(df.sparkSession, name)
    writer = df.write
    if rows_at_once:
        writer = writer.option("parquet.block.row.count.limit", rows_at_once).option("parquet.page.size.row.check.min", 1)
    writer.parquet(path)
    return df.sparkSession.read.parquet(path)

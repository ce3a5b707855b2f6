"""Blocks of texts: what a task holds of them does not grow with their number."""

from __future__ import annotations

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from skillscope.llm.blocks import BLOCKS_AT_ONCE, with_answers
from skillscope.operators.materialize import materialize


def test_a_row_group_holds_few_blocks(spark):
    written = materialize(spark.range(0, 50, 1, 1).select("id", F.repeat(F.lit("x"), F.lit(1000)).alias("codes")), "blocks", BLOCKS_AT_ONCE)
    (file,) = [f.removeprefix("file://") for f in written.inputFiles()]
    groups = pq.ParquetFile(file).metadata
    assert written.count() == 50
    assert max(groups.row_group(i).num_rows for i in range(groups.num_row_groups)) <= BLOCKS_AT_ONCE


def test_more_blocks_are_dealt_over_more_tasks(spark):
    blocks = spark.range(60).select(F.col("id").alias("block"), F.array("id", F.lit(-1)).alias("keys"))
    facts = spark.range(-1, 60).select(F.col("id").alias("key"), (F.col("id") * 2).alias("total"))
    answered = with_answers(blocks, "keys", facts)
    assert answered.rdd.getNumPartitions() == 60 // BLOCKS_AT_ONCE
    assert all([tuple(f) for f in r["found"]] == [(-1, -2), (r["block"], 2 * r["block"])] for r in answered.collect())

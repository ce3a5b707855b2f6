"""Documents in blocks that share a dictionary, and corpus-wide facts about its entries.

Some scores of a text need numbers about each of its parts that only the whole
corpus gives.  Asking for every part of every text would move the corpus several
times.  Here a task writes its texts as rows of some megabytes, each with a
dictionary of its distinct parts, and only dictionary entries are counted,
joined and sent back.  A part found everywhere costs one row per block.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skillscope.operators.materialize import materialize

BLOCK_BYTES = 4 << 20
# Blocks that a task holds at a time, about.
BLOCKS_AT_ONCE = 2


def merge_codes(keys: list[np.ndarray], codes: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """One dictionary out of several: its sorted keys, where each stood first, and the new codes.

    ``codes[i]`` are places in ``keys[i]``.
    """
    shift = np.cumsum([0] + [len(k) for k in keys[:-1]])
    merged, first, back = np.unique(np.concatenate(keys), return_index=True, return_inverse=True)
    return merged, first, np.concatenate([back[c + s] for c, s in zip(codes, shift, strict=True)]).astype(np.uint32)


def ragged(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The places of runs that begin at ``starts`` and have these ``sizes``, one run after another."""
    before = np.cumsum(sizes) - sizes
    return np.repeat(starts - before, sizes) + np.arange(int(sizes.sum()))


def sums_of(values: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The sum over each of successive runs of ``values``; 0 for an empty run."""
    total = np.concatenate([np.zeros(1, values.dtype), np.cumsum(values)])
    ends = np.cumsum(sizes)
    return total[ends] - total[ends - sizes]


def corpus_totals(blocks: DataFrame, keys: str, counts: str) -> DataFrame:
    """Rows (key, total): ``counts`` of every key added up over all blocks."""
    entries = blocks.select(F.explode(F.arrays_zip(F.col(keys).alias("key"), F.col(counts).alias("n"))).alias("e"))
    return entries.groupBy("e.key").agg(F.sum("e.n").alias("total"))


def with_answers(blocks: DataFrame, keys: str, facts: DataFrame) -> DataFrame:
    """Blocks with ``found``: the row of ``facts`` (key, ...) for each of the block's keys, in their order.

    ``facts`` needs one row for every key.  A key's rows are as many as the
    blocks that have it, which Spark can split in the join.  Blocks are dealt
    over more tasks as they become more, so a task's memory does not grow.
    """
    tasks = max(1, blocks.count() // BLOCKS_AT_ONCE)
    asked = blocks.select("block", F.explode(keys).alias("key"))
    found = asked.join(facts, "key").groupBy("block").agg(
        F.sort_array(F.collect_list(F.struct("key", *(c for c in facts.columns if c != "key")))).alias("found"))
    answers = materialize(found, "answers", BLOCKS_AT_ONCE)
    return blocks.repartition(tasks, "block").join(answers.repartition(tasks, "block"), "block", "left")

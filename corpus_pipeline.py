"""From raw documents to packed training sequences, in five stages.

Each stage is a function of (spark, docs, folder).  ``docs`` is what the stage
before it kept, as written and read again; ``folder`` holds the other tables.
All but the last return the columns of the documents table, and columns that a
stage does not need come back unchanged, whatever their names.

Ids must be unique integers.  Null texts count as empty, and an empty table
gives no sequences.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skillscope.llm import jobs, line_dedup, near_dedup, packing, quality_rules
from skillscope.operators.materialize import materialize


def with_own_columns(docs: DataFrame, used: list[str], stage: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Run ``stage`` while all columns but the ``used`` ones have names that it cannot touch."""
    hidden = {c: f"_own_{c}" for c in docs.columns if c not in used}
    done = stage(docs.withColumnsRenamed(hidden))
    return done.select(*(F.col(f"`{hidden.get(c, c)}`").alias(c) for c in docs.columns))


def drop_low_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the quality rules keep; null, empty and very short texts go."""
    labels = jobs.table(spark, folder, "labels")
    return with_own_columns(docs, ["doc_id", "text"], lambda d: quality_rules.judge_documents(d, labels).filter("kept"))


def drop_common_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without widely shared lines, which the largest id keeps; those left without text go."""
    def cut(d: DataFrame) -> DataFrame:
        left = line_dedup.drop_common_lines(d).filter(F.col("text").rlike(r"[^\x20\x09-\x0D]"))
        return left.withColumn("n_chars", F.char_length("text").cast("long"))
    return with_own_columns(docs, ["doc_id", "text", "n_chars"], cut)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The document with the smallest id of each near-duplicate group; texts without words are no duplicates."""
    groups = near_dedup.near_duplicate_groups(docs)
    return docs.join(groups.filter("not kept").select("doc_id"), "doc_id", "left_anti").select(*docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents chosen to the target weights, each once at most; a null language or source is one of its own."""
    return with_own_columns(docs, ["doc_id", "text", "lang", "source"], lambda d: jobs.mixed(d, epochs=1).filter("copies > 0"))


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Pieces of documents in training sequences, with their tokens."""
    return packing.pack_documents(docs)


STAGES = [
    ("quality rules", drop_low_quality),
    ("line dedup", drop_common_lines),
    ("near dedup", drop_near_duplicates),
    ("source mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents of a folder."""
    docs = jobs.table(spark, folder, "documents")
    for name, stage in STAGES[:-1]:
        docs = materialize(stage(spark, docs, folder), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, folder)

"""Removing lines that many documents share, with a store of known line hashes.

The store keeps hashes in sorted runs on levels, each hash in one run only.  A
new batch is anti-joined with the runs: hashes that none of them knows become
a new run, with the document that keeps the line.  When a level has
``fan_out`` runs they are merged into one run of the next level, so a lookup
reads few runs and a hash is rewritten once per level.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from skillscope.operators.materialize import materialize

STRIPPED = " \t\n\x0b\x0c\r"
MIN_POINTS = 40
MIN_DOCUMENTS = 5
BATCHES = 4
FAN_OUT = 4
KEY = ["key_a", "key_b"]


def line_key(line: str) -> bytes | None:
    """The line stripped, A-Z lower-cased; null for one too short to judge."""
    line = line.strip(STRIPPED)
    return line.encode(errors="replace").lower() if len(line) >= MIN_POINTS else None


def hashed(key: bytes) -> tuple[int, int]:
    return xxhash.xxh3_64_intdigest(key) - (1 << 63), xxhash.xxh3_64_intdigest(key, 1) - (1 << 63)


class LineRuns:
    """Levelled sorted runs of (key_a, key_b, keeper)."""

    def __init__(self, spark: SparkSession, fan_out: int = FAN_OUT) -> None:
        self.spark, self.fan_out = spark, fan_out
        self.levels: list[list[DataFrame]] = []

    def known(self) -> DataFrame | None:
        """All hashes of all runs with the document that keeps each line."""
        runs = [run for level in self.levels for run in level]
        return reduce(DataFrame.unionByName, runs) if runs else None

    def _write(self, rows: DataFrame) -> DataFrame:
        return materialize(rows.repartition(*KEY).sortWithinPartitions(*KEY), "run")

    def add(self, batch: DataFrame) -> None:
        """Add the lines (key_a, key_b, doc) of one batch; a line known before keeps its keeper."""
        fresh = batch.groupBy(*KEY).agg(F.max("doc").alias("keeper"))
        known = self.known()
        if known is not None:
            fresh = fresh.join(known, KEY, "left_anti")
        self._put(self._write(fresh), 0)

    def _put(self, run: DataFrame, level: int) -> None:
        if level == len(self.levels):
            self.levels.append([])
        self.levels[level].append(run)
        if len(self.levels[level]) >= self.fan_out:
            merged = self._write(reduce(DataFrame.unionByName, self.levels[level]))
            self.levels[level] = []
            self._put(merged, level + 1)


def _line_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        docs, keys = [], []
        for doc, text in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
            own = {hashed(k) for line in (text.as_py() or "").split("\n") if (k := line_key(line)) is not None}
            keys += own
            docs += [doc] * len(own)
        yield pa.RecordBatch.from_arrays([pa.array(docs, pa.int64()), pa.array([a for a, _ in keys], pa.int64()),
                                          pa.array([b for _, b in keys], pa.int64())], ["doc", *KEY])


def _strip_lines(texts: pd.Series, drops: pd.Series) -> pd.DataFrame:
    rows = []
    for text, drop in zip(texts, drops, strict=True):
        lines = (text or "").split("\n")
        gone = {(d["key_a"], d["key_b"]) for d in drop} if drop is not None else ()
        kept = [x for x in lines if (k := line_key(x)) is None or hashed(k) not in gone] if gone else lines
        rows.append((len(lines), len(lines) - len(kept), "\n".join(kept)))
    return pd.DataFrame(rows, columns=["n_lines", "n_dropped", "text"])


def drop_common_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                      min_documents: int = MIN_DOCUMENTS, batches: int = BATCHES) -> DataFrame:
    """Remove lines of at least 40 characters that ``min_documents`` documents share.

    Only the document with the largest id keeps such a line, wherever it
    stands there.  Lines are compared without outer white space and ASCII
    case.  Returns the documents with the text changed, and with n_lines
    (before) and n_dropped.  A null text counts as one empty line and comes
    back empty; so does a text that loses its only line.  Ids must be
    integers, unique and not null.

    The corpus is added to the store in ``batches`` ranges of ids, largest
    first, so that the first batch with a line holds its keeper.
    """
    spark = docs.sparkSession
    lines = materialize(docs.select(F.col(id_col).cast("long"), F.col(text_col))
                        .mapInArrow(_line_rows, "doc long, key_a long, key_b long"), "lines")
    common = materialize(lines.groupBy(*KEY).agg(F.count("*").alias("n")).filter(F.col("n") >= min_documents).select(*KEY), "common")
    bounds = lines.approxQuantile("doc", [i / batches for i in range(1, batches)], 0.01)
    runs, upper = LineRuns(spark), None
    for lower in [*sorted(set(bounds), reverse=True), None]:
        own = lines if lower is None else lines.filter(F.col("doc") > int(lower))
        runs.add(own if upper is None else own.filter(F.col("doc") <= int(upper)))
        upper = lower
    keepers = materialize(runs.known().join(common, KEY, "left_semi"), "keepers")
    drops = (lines.join(keepers, KEY).filter("doc <> keeper")
             .groupBy(F.col("doc").alias("_line_doc")).agg(F.collect_list(F.struct(*KEY)).alias("_line_drops")))
    cut = F.pandas_udf(_strip_lines, T.StructType([T.StructField("n_lines", T.LongType()), T.StructField("n_dropped", T.LongType()), T.StructField("text", T.StringType())]))
    joined = docs.join(drops, docs[id_col].cast("long") == F.col("_line_doc"), "left").withColumn("_line_cut", cut(docs[text_col], F.col("_line_drops")))
    others = [F.col("_line_cut.text").alias(text_col) if c == text_col else docs[c] for c in docs.columns if c not in ("n_lines", "n_dropped")]
    return joined.select(*others, "_line_cut.n_lines", "_line_cut.n_dropped")

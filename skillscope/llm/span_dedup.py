"""Removing passages that repeat across a corpus, by runs of consecutive sentences.

Every run of several consecutive sentences is hashed and the hashes are
joined over the whole corpus.  The first occurrence of a run stays; the
sentences of every other occurrence go.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from zlib import crc32

import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from skillscope.operators.materialize import materialize

RUN_SENTENCES = 3
RUN_WORDS = 10
LONGEST_SENTENCE = 16
# A sentence ends after its stop, at a line break, or before a capitalised word: a passage
# pasted into running text begins like that.
BOUNDARY = re.compile(r"(?<=[.!?])\s+|\s*\n\s*|\s+(?=[A-ZÀ-ÖØ-Þ][a-zß-öø-ÿ])")
WORD = re.compile(r"\S+\s*")


def sentences(text: str) -> list[tuple[int, int, int]]:
    """(start, end, words) of the text's sentences.

    One of over 16 words is cut behind every word that a checksum picks (one
    in eight), so that its copies are cut alike even where their starts
    differ, and after 16 words at the latest.
    """
    found, start = [], 0
    for end, after in [*((m.start(), m.end()) for m in BOUNDARY.finditer(text)), (len(text), len(text))]:
        words = len(text[start:end].split())
        if words > LONGEST_SENTENCE:
            words = 0
            for word in WORD.finditer(text, start, end):
                words += 1
                if crc32(word[0].strip().lower().encode()) % 8 == 0 or word.end() == end or words == LONGEST_SENTENCE:
                    found.append((start, word.end(), words))
                    start, words = word.end(), 0
        elif words:
            found.append((start, end, words))
        start = after
    return found


def runs(counts: list[int], size: int = RUN_SENTENCES, least: int = RUN_WORDS) -> list[tuple[int, int]]:
    """(first, end) of runs of sentences that have enough sentences and words.

    The shortest run from each sentence on, and the shortest up to each
    sentence at which none of those ends: wherever a repeated passage starts
    and ends, runs reach both of its ends.
    """
    sums = [0]
    for n in counts:
        sums.append(sums[-1] + n)
    found, end, first = set(), 0, 0
    for i in range(len(counts)):
        end = max(end, i + size)
        while end <= len(counts) and sums[end] - sums[i] < least:
            end += 1
        if end > len(counts):
            break
        found.add((i, end))
    ends = {end for _, end in found}
    for j in range(size, len(counts) + 1):
        while first + 1 <= j - size and sums[j] - sums[first + 1] >= least:
            first += 1
        if j not in ends and sums[j] - sums[first] >= least:
            found.add((first, j))
    return sorted(found)


def run_hashes(text: str) -> list[tuple[int, int, int, int]]:
    """(first, end, hash, check) of every run; white space and case do not count."""
    parts = sentences(text)
    codes = [xxhash.xxh3_128_digest(" ".join(text[s:e].split()).lower().encode(errors="replace")) for s, e, _ in parts]
    out = []
    for i, j in runs([n for _, _, n in parts]):
        code = xxhash.xxh3_128_intdigest(b"".join(codes[i:j]))
        out.append((i, j, (code >> 64) - (1 << 63), (code & 0xFFFFFFFF) - (1 << 31)))
    return out


def _hash_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        docs, rows = [], []
        for doc, text in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
            own = run_hashes(text.as_py() or "")
            rows += own
            docs += [doc] * len(own)
            if len(rows) > 100_000:
                yield _packed(docs, rows)
                docs, rows = [], []
        yield _packed(docs, rows)


def _packed(docs: list[int], rows: list[tuple[int, int, int, int]]) -> pa.RecordBatch:
    kinds = (pa.int32(), pa.int32(), pa.int64(), pa.int32())
    return pa.RecordBatch.from_arrays(
        [pa.array(docs, pa.int64())] + [pa.array([r[k] for r in rows], kind) for k, kind in enumerate(kinds)],
        ["doc", "first", "end", "hash", "check"])


def _remove(texts: pd.Series, spans: pd.Series) -> pd.DataFrame:
    rows = []
    for text, own in zip(texts, spans, strict=True):
        text = text or ""
        if own is None:
            rows.append((0, [], text))
            continue
        parts = sentences(text)
        gone = sorted({i for s in own for i in range(s["first"], s["end"])})
        kept, cuts, at = [], [], 0
        for i in gone:
            start, end = parts[i][0], parts[i + 1][0] if i + 1 < len(parts) else len(text)
            if cuts and cuts[-1]["end"] == start:
                cuts[-1]["end"] = end
            else:
                cuts.append({"start": start, "end": end})
        for c in cuts:
            kept.append(text[at:c["start"]])
            at = c["end"]
        rows.append((len(gone), cuts, "".join(kept) + text[at:]))
    return pd.DataFrame(rows, columns=["n_removed", "removed", "text"])


def drop_repeated_passages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Remove sentences that lie in a repeat of an earlier run of sentences.

    A run has at least three sentences and ten words.  Its first occurrence, by
    id, then place, stays.  One row per document: id_col, n_removed
    (sentences), removed (array of start and end in code points) and the
    remaining text.  Repeats within a document count too.  Null texts come
    back empty.  Ids must be integers, unique and not null.
    """
    rows = docs.select(F.col(id_col).cast("long").alias("doc"), F.col(text_col).alias("text"))
    spans = materialize(rows.mapInArrow(_hash_rows, "doc long, first int, end int, hash long, check int"), "runs")
    repeated = materialize(spans.groupBy("hash", "check").agg(F.min(F.struct("doc", "first")).alias("lead"), F.count("*").alias("n"))
                           .filter("n > 1").select("hash", "check", "lead"), "repeated")
    later = (spans.join(repeated, ["hash", "check"]).filter("doc <> lead.doc or first <> lead.first")
             .groupBy("doc").agg(F.collect_list(F.struct("first", "end")).alias("spans")))
    removed = T.ArrayType(T.StructType([T.StructField("start", T.LongType()), T.StructField("end", T.LongType())]))
    cut = F.pandas_udf(_remove, T.StructType([
        T.StructField("n_removed", T.LongType()),
        T.StructField("removed", removed), T.StructField("text", T.StringType())]))
    return (rows.join(later, "doc", "left").select(F.col("doc").alias(id_col), cut("text", "spans").alias("cut"))
            .select(id_col, "cut.n_removed", "cut.removed", F.col("cut.text").alias(text_col)))

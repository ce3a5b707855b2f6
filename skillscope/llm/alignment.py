"""Aligning the tokens that two tokenizers give for the same text.

Both cut the same bytes, so tokens are compared by the bytes they cover.  Every
token points to the token that overlaps it and reaches farthest to the right.
Following the pointers ends at a token behind which both cut; doubling all
pointers at once gets there in few steps, and tokens with one end form a group.

A pair of ids is a good translation if the corpus links it often.  Those
counts need all texts, so each block of texts keeps its distinct groups, and
only their distinct id pairs are counted and looked up across the corpus.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skillscope.llm.blocks import BLOCK_BYTES, BLOCKS_AT_ONCE, corpus_totals, merge_codes, ragged, sums_of, with_answers
from skillscope.llm.encoders import ByteEncoder, PieceEncoder
from skillscope.llm.text_batches import mix, row_chunks
from skillscope.operators.materialize import materialize

CHUNK_CHARS = 1 << 19
ROW_CHARS = 4 << 20


def last_tokens(a_ends: np.ndarray, b_ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For the tokens of a and of b: the token of a that ends their group.

    Both arrays hold the rising ends of tokens over the same bytes and close
    with the same end.
    """
    n = len(a_ends)
    over_a, over_b = np.searchsorted(b_ends, a_ends), np.searchsorted(a_ends, b_ends)
    to = np.concatenate([np.where(b_ends[over_a] == a_ends, np.arange(n), n + over_a), over_b])
    while True:
        further = to[to]
        if (further == to).all():
            return to[:n], to[n:]
        to = further


class Groups:
    """The distinct groups of a chunk of texts, and the texts as lists of them."""

    def __init__(self, a: np.ndarray, b: np.ndarray, a_bytes: np.ndarray, b_bytes: np.ndarray) -> None:
        a_ends, b_ends = np.cumsum(a_bytes), np.cumsum(b_bytes)
        last_a, last_b = last_tokens(a_ends, b_ends)
        self.ends = a_ends[last_a == np.arange(len(a))]
        group_a = np.searchsorted(self.ends, a_ends)
        group_b = np.searchsorted(self.ends, a_ends[last_b])
        # Between two neighbouring cuts of either kind lies one overlap of an a and a b token.
        is_cut = np.zeros(a_ends[-1] + 1, bool)
        is_cut[a_ends] = is_cut[b_ends] = True
        cuts = np.flatnonzero(is_cut)
        links = a[np.searchsorted(a_ends, cuts)].astype(np.int64) << 32 | b[np.searchsorted(b_ends, cuts)].astype(np.int64)
        parts = [(a, group_a), (b, group_b), (links, np.searchsorted(self.ends, cuts))]
        mark = np.zeros(len(self.ends), np.uint64)
        runs = []
        for kind, (values, group) in enumerate(parts):
            sizes = np.bincount(group, minlength=len(self.ends))
            starts = np.cumsum(sizes) - sizes
            place = (np.arange(len(values)) - starts[group]).astype(np.uint64)
            mark = mix(mark + sums_of(mix(mix(values.astype(np.uint64)) + place * np.uint64(3) + np.uint64(kind)), sizes))
            runs.append((values, starts, sizes))
        self.keys, first, codes = np.unique(mark.view(np.int64), return_index=True, return_inverse=True)
        self.codes = codes.astype(np.uint32)
        self.runs = [(values[ragged(starts[first], sizes[first])], sizes[first]) for values, starts, sizes in runs]


class _Block:
    """What a task has gathered for its next row."""

    def __init__(self) -> None:
        self.ids, self.sizes, self.groups, self.bytes = [], [], [], 0

    def row(self, number: int) -> pa.RecordBatch:
        ids = pa.concat_arrays(self.ids)
        chunks = self.groups
        if chunks:
            _, first, codes = merge_codes([g.keys for g in chunks], [g.codes for g in chunks])
            runs = []
            for kind in range(3):
                values = np.concatenate([g.runs[kind][0] for g in chunks])
                sizes = np.concatenate([g.runs[kind][1] for g in chunks])
                runs.append((values[ragged((np.cumsum(sizes) - sizes)[first], sizes[first])], sizes[first]))
        else:
            codes, runs = np.zeros(0, np.uint32), [(np.zeros(0, np.int64),) * 2] * 3
        (a, n_a), (b, n_b), (links, n_links) = runs
        pairs, places = np.unique(links, return_inverse=True)
        often = np.repeat(np.bincount(codes, minlength=len(n_links)), n_links)
        counts = np.bincount(places, often, len(pairs)).astype(np.int64)
        packed = [np.concatenate(self.sizes), codes, a, n_a, b, n_b, places, n_links]
        listed = lambda values: pa.ListArray.from_arrays(pa.array([0, len(values)], pa.int32()), values)
        return pa.RecordBatch.from_arrays(
            [pa.array([number], pa.int64()), listed(ids), *(pa.array([p.astype(np.uint32).tobytes()], pa.binary()) for p in packed),
             listed(pa.array(pairs, pa.int64())), listed(pa.array(counts, pa.int64()))], [*COLUMNS])


PACKED = ["sizes", "codes", "a", "n_a", "b", "n_b", "links", "n_links"]
COLUMNS = ["block", "ids", *PACKED, "pairs", "counts"]


def _block_builder(byte_file: str | None, piece_file: str | None):
    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        folder = os.environ.get("TOKENIZER_DIR", "")
        encode_a = ByteEncoder(byte_file or os.path.join(folder, "byte_bpe_50k.json"), plain=True)
        encode_b = PieceEncoder(piece_file or os.path.join(folder, "piece_bpe_32k.model"))
        bytes_b = encode_b.token_bytes()
        size_a, size_b = (np.array([len(t) for t in table]) for table in (encode_a.token_bytes(), bytes_b))
        number = TaskContext.get().partitionId() << 32
        block = _Block()

        def add(ids: pa.Array, texts: list[str]) -> None:
            all_a, all_b, ends, at = [], [], [], 0
            for text, b in zip(texts, encode_b(texts), strict=True):
                a = encode_a(" " + text) if text else []
                whole = (" " + text).encode()
                if text and encode_a.bytes_of(a) == whole == b"".join([bytes_b[i] for i in b]):
                    all_a += a
                    all_b += b
                    at += len(whole)
                ends.append(at)
            cuts = np.zeros(len(texts) + 1, np.int64)
            if all_a:
                a, b = np.array(all_a, np.uint32), np.array(all_b, np.uint32)
                groups = Groups(a, b, size_a[a], size_b[b])
                block.groups.append(groups)
                cuts[1:] = np.searchsorted(groups.ends, np.array(ends), "right")
            block.ids.append(ids)
            block.sizes.append(np.diff(cuts))
            block.bytes += sum(map(len, texts))

        for part in row_chunks(batches, CHUNK_CHARS):
            add(part.column(0), [t or "" for t in part.column(1).to_pylist()])
            if block.bytes >= BLOCK_BYTES:
                yield block.row(number)
                number, block = number + 1, _Block()
        if block.ids:
            yield block.row(number)
    return build


def _score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for i in range(batch.num_rows):
            sizes, codes, a, n_a, b, n_b, links, n_links = (
                np.frombuffer(batch.column(c)[i].as_py(), np.uint32).astype(np.int64) for c in PACKED)
            ids, found = batch.column("ids")[i].values, batch.column("found")[i].values
            total, best = (found.field(c).to_numpy(zero_copy_only=False) if found is not None else np.zeros(0, np.int64)
                           for c in ("total", "best"))
            numbers = [np.ones(len(n_a), np.int64), n_a, n_b, n_links, sums_of(best.astype(np.int64)[links], n_links),
                       sums_of(total.astype(np.int64)[links], n_links)]
            per_text = [sums_of(n[codes], sizes) for n in numbers]
            named = []
            for values, runs in ((a, n_a), (b, n_b)):
                names, ends = list(map(str, values.tolist())), np.cumsum(runs).tolist()
                named.append([",".join(names[s:e]) for s, e in zip([0, *ends], ends, strict=False)])
            names = [f"{x}|{y}" for x, y in zip(*named, strict=True)]
            ends, texts, first, held = np.cumsum(sizes).tolist(), [], 0, 0
            for k, (start, end) in enumerate(zip([0, *ends], ends, strict=False)):
                texts.append(";".join([names[c] for c in codes[start:end].tolist()]))
                held += len(texts[-1])
                if held > ROW_CHARS or k + 1 == len(ends):
                    yield pa.RecordBatch.from_arrays(
                        [ids.slice(first, len(texts)), *(pa.array(n[first:k + 1]) for n in per_text), pa.array(texts, pa.string())],
                        ["id", "n_groups", "n_a", "n_b", "n_links", "n_best", "count_sum", "groups"])
                    texts, first, held = [], k + 1, 0


def align_tokenizers(docs: DataFrame, byte_file: str | None = None, piece_file: str | None = None,
                     id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Align a byte-level BPE (a) with a sentencepiece model (b) on every text.

    The files must be readable on every worker (default: byte_bpe_50k.json and
    piece_bpe_32k.model in the folder that TOKENIZER_DIR names there).  Both
    read the text behind one space.  One row per document: id_col, n_a and n_b
    (tokens), n_groups, n_links (overlapping token pairs), n_best (links whose
    id pair is the most frequent one of its b id in the corpus, ties
    included), count_sum (over the links, how often the corpus links that id
    pair) and groups (``a1,a2|b1;a3|b2,b3``, ids in text order).

    Null and empty texts, and texts whose bytes the tokens do not give back,
    have no tokens: zeros and an empty ``groups``.  Names of special tokens
    are plain text.  Repeated rows are counted and returned once each.  Other
    columns are ignored.  A task's memory follows its longest text.
    """
    kind = docs.schema[id_col].dataType.simpleString()
    packed = ", ".join(f"{c} binary" for c in PACKED)
    blocks = materialize(docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).mapInArrow(
        _block_builder(byte_file, piece_file), f"block long, ids array<{kind}>, {packed}, pairs array<long>, counts array<long>"),
        "token-blocks", BLOCKS_AT_ONCE)
    totals = materialize(corpus_totals(blocks, "pairs", "counts").withColumn("b", F.col("key").bitwiseAND(F.lit(0xFFFFFFFF))), "pairs")
    highest = totals.groupBy("b").agg(F.max("total").alias("highest"))
    facts = materialize(totals.join(highest, "b").select("key", "total", (F.col("total") == F.col("highest")).alias("best")), "pairs")
    found = with_answers(blocks, "pairs", facts).select("ids", *PACKED, "found").mapInArrow(
        _score, f"id {kind}, n_groups long, n_a long, n_b long, n_links long, n_best long, count_sum long, groups string")
    return found.withColumnRenamed("id", id_col)

"""Packing tokenized documents into fixed-length training sequences.

Each task reads its share of the corpus once, tokenizes it and packs it by
best fit over a bounded number of open sequences: a bitset marks which
amounts of free space some open sequence has, so the tightest one that a
piece fits into is found with a shift.  When none fits and no more may be
opened, the fullest one is closed.  Nothing is shuffled.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skillscope.llm.encoders import ByteEncoder
from skillscope.llm.text_batches import row_chunks

SEQUENCE_TOKENS = 2048
OPEN_SEQUENCES = 16_384
END_ID = 0
CHUNK_CHARS = 2 << 20


class OpenSequences:
    """A bounded set of open sequences, found by their free space."""

    def __init__(self, size: int, most: int) -> None:
        self.size, self.most = size, most
        self.free = 0
        self.by_space: dict[int, list[int]] = {}
        self.open = self.started = 0

    def _put(self, sequence: int, space: int) -> None:
        if space:
            self.by_space.setdefault(space, []).append(sequence)
            self.free |= 1 << space
            self.open += 1

    def _take(self, space: int) -> int:
        held = self.by_space[space]
        sequence = held.pop()
        if not held:
            self.free &= ~(1 << space)
        self.open -= 1
        return sequence

    def place(self, length: int) -> tuple[int, int]:
        """Give a piece its sequence and offset."""
        fitting = self.free >> length
        if fitting:
            space = length + (fitting & -fitting).bit_length() - 1
            sequence = self._take(space)
        else:
            if self.open >= self.most:
                self._take((self.free & -self.free).bit_length() - 1)
            space, sequence = self.size, self.started
            self.started += 1
        self._put(sequence, space - length)
        return sequence, self.size - space


def cut(length: int, size: int) -> list[tuple[int, int]]:
    """(start, length) of a document's pieces: whole when it fits, else full ones behind a shorter first."""
    first = length % size or size
    return [(0, min(first, length))] + [(start, size) for start in range(first, length, size)]


def pack_documents(docs: DataFrame, tokenizer_file: str | None = None, id_col: str = "doc_id", text_col: str = "text",
                   size: int = SEQUENCE_TOKENS, most_open: int = OPEN_SEQUENCES, end_id: int = END_ID) -> DataFrame:
    """Tokenize documents and pack them into sequences of at most ``size`` tokens.

    ``tokenizer_file`` is readable on every worker (default: byte_bpe_50k.json
    in the folder that TOKENIZER_DIR names there).  One row per piece: id_col,
    piece, start (tokens of its document before it), length, tokens (unsigned
    little-endian 32-bit ids), sequence_id, offset.  A document's tokens end
    with ``end_id``; only a longer one than ``size`` is cut.  A null or empty
    text is the end id alone.  Names of special tokens in a text become those
    tokens.  Repeated rows are packed once each, an empty table gives no rows,
    and other columns are ignored.  Texts are taken some megabytes at a time,
    and the longest pieces of each such chunk are placed first.
    """
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = ByteEncoder(tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
        sequences = OpenSequences(size, most_open)
        part = TaskContext.get().partitionId() << 36
        for chunk in row_chunks(batches, CHUNK_CHARS):
            rows = []
            for i, text in enumerate(chunk.column(1)):
                tokens = np.append(encode(text.as_py() or ""), np.uint32(end_id)).astype("<u4")
                rows += [(length, i, piece, start, tokens[start:start + length].tobytes())
                         for piece, (start, length) in enumerate(cut(len(tokens), size))]
            rows.sort(key=lambda r: -r[0])
            places = [sequences.place(r[0]) for r in rows]
            column = lambda k, kind=pa.int64(): pa.array([r[k] for r in rows], kind)
            yield pa.RecordBatch.from_arrays(
                [chunk.column(0).take(column(1)), column(2, pa.int32()), column(3), column(0), column(4, pa.binary()),
                 pa.array([part + s for s, _ in places], pa.int64()), pa.array([o for _, o in places], pa.int64())],
                ["id", "piece", "start", "length", "tokens", "sequence_id", "offset"])

    kind = docs.schema[id_col].dataType.simpleString()
    return (docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
            .mapInArrow(pack, f"id {kind}, piece int, start long, length long, tokens binary, sequence_id long, offset long")
            .withColumnRenamed("id", id_col))

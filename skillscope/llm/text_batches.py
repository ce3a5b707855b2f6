"""Vectorised access to the texts of an Arrow batch: bytes, words and word shingles.

Python steps of the operators run inside ``mapInArrow`` tasks.  They look at
the UTF-8 buffer of a text column as one NumPy array, a few megabytes at a
time, so that memory follows the longest single text and not the batch.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

CHUNK_BYTES = 1 << 20
WHITE = np.zeros(256, bool)
WHITE[[9, 10, 11, 12, 13, 32]] = True
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32
BASE = 0x9E3779B97F4A7C15 | 1
BASE_INVERSE = pow(BASE, -1, 1 << 64)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (an invertible scramble)."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def text_chunks(column: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Cut a text column into chunks of whole texts: (first row, bytes, offsets).

    A null counts as an empty text.  A chunk has about ``CHUNK_BYTES`` bytes,
    or one text that is longer.
    """
    column = column.fill_null("").cast(pa.large_string())
    if not len(column):
        return
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset:column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    first = 0
    while first < len(column):
        last = int(np.searchsorted(offsets, offsets[first] + CHUNK_BYTES, "right")) - 1
        last = min(max(last, first + 1), len(column))
        yield first, data[offsets[first]:offsets[last]], offsets[first:last + 1] - offsets[first]
        first = last


def row_chunks(batches: Iterator[pa.RecordBatch], most: int, text: int = 1) -> Iterator[pa.RecordBatch]:
    """Cut batches into slices whose texts have about ``most`` bytes, or one text that is longer."""
    for batch in batches:
        sizes = np.cumsum(pc.fill_null(pc.binary_length(batch.column(text)), 0).to_numpy(zero_copy_only=False))
        first = 0
        while first < batch.num_rows:
            done = sizes[first - 1] if first else 0
            last = max(first + 1, int(np.searchsorted(sizes, done + most, "right")))
            yield batch.slice(first, last - first)
            first = last


class WordHasher:
    """Hashes every white-space separated word of a chunk, ASCII letters lower-cased."""

    def __init__(self) -> None:
        self.powers = self.inverses = np.ones(1, np.uint64)

    def _grow(self, size: int) -> None:
        if len(self.powers) < size:
            size = 1 << (size - 1).bit_length()
            for name, base in (("powers", BASE), ("inverses", BASE_INVERSE)):
                steps = np.full(size, base, np.uint64)
                steps[0] = 1
                setattr(self, name, np.cumprod(steps))

    def __call__(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the word hashes in text order and each text's first word (with an end mark)."""
        self._grow(len(data) + 1)
        solid = ~WHITE[data]
        before = np.zeros(len(data) + 1, bool)
        before[1:] = solid
        begins = before[:-1].copy()
        begins[offsets[:-1][offsets[:-1] < len(data)]] = False
        starts = np.flatnonzero(solid & ~begins)
        after = np.zeros(len(data) + 1, bool)
        after[:-1] = solid
        after[offsets[1:]] = False
        ends = np.flatnonzero(solid & ~after[1:]) + 1
        sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum((LOWER[data].astype(np.uint64) + np.uint64(1)) * self.powers[:len(data)], out=sums[1:])
        words = mix((sums[ends] - sums[starts]) * self.inverses[starts])
        return words, np.searchsorted(starts, offsets)


def shingles(words: np.ndarray, size: int) -> np.ndarray:
    """Hashes of every run of ``size`` words; a shorter text gives one run of all its words."""
    if not len(words):
        return words
    size = min(size, len(words))
    out = np.zeros(len(words) - size + 1, np.uint64)
    for i in range(size):
        out = out * np.uint64(BASE) + words[i:len(words) - size + 1 + i]
    return mix(out)

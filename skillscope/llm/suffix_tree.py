"""Scoring texts with a probabilistic suffix tree over words.

The tree's states are contexts of one to a few words.  A context becomes a
state when the words that follow it diverge enough from those that follow the
same context without its first word: the likelihood gained must pay for naming
the words it is gained on.  Each word of a text is then predicted from the
longest state that the text before it ends with, and every distribution is
smoothed with that of the next shorter state, down to single word counts.

Counts cover the whole learning corpus, and every run of words found at least
twice in it belongs to the tree, whatever the size of the corpus.  So the tree
grows with the corpus and is nowhere held as a whole: blocks of texts ask for
the runs they hold, and each range of runs is added up by a task of its own.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skillscope.llm.blocks import BLOCK_BYTES, BLOCKS_AT_ONCE, merge_codes, sums_of
from skillscope.llm.text_batches import WordHasher, mix, text_chunks
from skillscope.operators.materialize import materialize, shuffles_dropped

CONTEXT_WORDS = 3
# Occurrences from which on a run of words belongs to the tree.
SUPPORT = 2
SMOOTHING = 4.0
END = np.uint64(0x8D26B4E1F1C3A957)
PACKED = ["sizes", "learned", "codes", "words"]
# Words of the corpus for each range of runs that a task adds up.
RANGE_WORDS = 1 << 20
REPLY = "block long, asked string, part int, answers binary, fresh long"


def packed(values: np.ndarray) -> bytes:
    """Numbers as compressed bytes, the lowest bytes of all numbers first, behind the size without compression."""
    planes = np.ascontiguousarray(values.view(np.uint8).reshape(-1, values.itemsize).T)
    return planes.size.to_bytes(8, "little") + pa.compress(planes, codec="zstd", asbytes=True)


def unpacked(data: bytes, kind: type) -> np.ndarray:
    planes = pa.decompress(data[8:], int.from_bytes(data[:8], "little"), codec="zstd")
    return np.ascontiguousarray(np.frombuffer(planes, np.uint8).reshape(np.dtype(kind).itemsize, -1).T).view(kind).ravel()


def distinct(values: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The sorted values without repeats, where one of each stands, and the place of each value among them."""
    order = np.argsort(values)
    values = values[order]
    new = np.ones(len(values), bool)
    new[1:] = values[1:] != values[:-1]
    places = np.empty(len(values), np.int64)
    places[order] = np.cumsum(new) - 1
    return values[new], order[new], places


def _word_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows of many texts: their words as places in a dictionary of word hashes."""
    hasher = WordHasher()
    number = TaskContext.get().partitionId() << 32
    ids, sizes, learned, keys, codes, held = [], [], [], [], [], 0

    def row() -> pa.RecordBatch:
        words, _, places = merge_codes(keys, codes)
        size, learn = np.concatenate(sizes), np.concatenate(learned)
        names = pa.concat_arrays(ids)
        return pa.RecordBatch.from_arrays(
            [pa.array([number], pa.int64()), pa.ListArray.from_arrays(pa.array([0, len(names)], pa.int32()), names),
             *(pa.array([packed(x)], pa.binary()) for x in (size.astype(np.uint32), learn.astype(np.uint32), places, words)),
             pa.array([len(places)]), pa.array([int(size @ learn)])], ["block", "ids", *PACKED, "n_tokens", "n_learned"])

    for batch in batches:
        for first, data, offsets in text_chunks(batch.column(1)):
            words, starts = hasher(data, offsets)
            tokens = np.insert(words, starts[1:], END)
            found, places = np.unique(tokens.view(np.int64), return_inverse=True)
            n = len(offsets) - 1
            ids.append(batch.column(0).slice(first, n))
            sizes.append(np.diff(starts) + 1)
            learned.append(batch.column(2).slice(first, n).to_numpy(zero_copy_only=False).astype(np.int64))
            keys.append(found)
            codes.append(places.astype(np.uint32))
            held += len(data)
            if held >= BLOCK_BYTES:
                yield row()
                number, ids, sizes, learned, keys, codes, held = number + 1, [], [], [], [], [], 0
    if ids:
        yield row()


@dataclass
class Runs:
    """The runs of one length that a block of texts holds and the corpus supports.

    ``place`` is the run that ends at each word of the block, or -1.  ``n`` counts
    a run in the corpus, and ``own`` is true in one of the blocks that hold it.
    ``p`` is the probability of a run's last word behind the others.  ``rest`` is,
    for a run that is a state, the factor by which it changes the probability of a
    word not seen behind it, and NaN for all other runs.
    """

    keys: np.ndarray
    place: np.ndarray
    n: np.ndarray
    own: np.ndarray
    p: np.ndarray | None = None
    rest: np.ndarray | None = None


class Block:
    """The runs of a block of texts, as far as the replies to its questions tell them.

    ``questions`` holds what is asked next: sorted keys, and a row of numbers for
    each fact that is added up over all blocks.  States of more than one word are
    asked for once runs of all lengths are ``counted``, so that less moves at a time.
    """

    def __init__(self, block: pa.Table, replies: pa.Table, depth: int, n: int, words: int, counted: bool):
        columns = (block.column(c)[0].as_py() for c in PACKED)
        sizes, learned, codes, names = (unpacked(x, t) for x, t in zip(columns, [np.uint32] * 3 + [np.int64], strict=True))
        self.sizes, self.codes = sizes.astype(np.int64), codes.astype(np.int64)
        self.learned = np.repeat(learned > 0, self.sizes)
        self.starts = np.cumsum(self.sizes) - self.sizes
        self.replies: dict[str, list[bytes]] = {}
        for row in replies.select(["asked", "part", "answers"]).sort_by("part").to_pylist():
            self.replies.setdefault(row["asked"], []).append(row["answers"])
        self.questions: dict[str, tuple[np.ndarray, np.ndarray]] = {}
        self.levels: list[Runs] = []

        total = self._ask("count 1", names, partial(self._counted, self.codes, len(names)), np.int64)
        if total is None:
            return
        self.totals = total >> 1
        self.plain = (self.totals + 0.5) / (n + 0.5 * (words + 1))
        self.levels.append(self._supported(names, self.codes, total))
        self.levels[0].p = self.plain[self.totals >= SUPPORT]
        for length in range(2, depth + 2):
            keys, place, at = self._longer(self.levels[-1])
            total = self._ask(f"count {length}", keys, partial(self._counted, place, len(keys)), np.int64)
            if total is None:
                return
            self.levels.append(self._supported(keys, place, total))
            if length == 2 or counted:
                self._weigh(length, at[total >> 1 >= SUPPORT], words)

    def _ask(self, question: str, keys: np.ndarray, facts: Callable[[], np.ndarray], kind: type) -> np.ndarray | None:
        """The answer for each key; without a reply yet, the question is noted."""
        if len(keys) and question not in self.replies:
            self.questions[question] = keys, facts()
            return None
        return np.concatenate([np.zeros(0, kind), *(unpacked(x, kind) for x in self.replies.get(question, []))])

    def _counted(self, place: np.ndarray, runs: int) -> np.ndarray:
        """How often the learning texts of the block hold each run."""
        return np.bincount(place[self.learned & (place >= 0)], minlength=runs)[None]

    @staticmethod
    def _supported(keys: np.ndarray, place: np.ndarray, total: np.ndarray) -> Runs:
        """The runs with enough occurrences.  ``total`` is twice their number, and one more in the block that owns the run."""
        held = total >> 1 >= SUPPORT
        moved = np.append(np.where(held, np.cumsum(held) - 1, -1), -1)
        return Runs(keys[held], moved[place], total[held] >> 1, total[held] % 2 > 0)

    def _longer(self, runs: Runs) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Runs of one word more than the given ones: their keys, the one that ends at each word, and where one of each ends."""
        place, keys = runs.place, runs.keys.view(np.uint64)
        open_ = place >= 0
        open_[1:] &= place[:-1] >= 0
        open_[self.starts] = False
        at = np.flatnonzero(open_)
        keys, some, found = distinct(mix(keys[place[at - 1]] * np.uint64(0x2545F4914F6CDD1D) + keys[place[at]]).view(np.int64))
        place = np.full(len(place), -1)
        place[at] = found
        return keys, place, at[some]

    def _weigh(self, length: int, at: np.ndarray, words: int) -> None:
        """Tell which of the runs before the longest, each of which ends at ``at``, are states."""
        shorter, runs = self.levels[-2:]
        if shorter.p is None:
            return
        before, plain = shorter.place[at - 1], shorter.p[shorter.place[at]]
        gain = (runs.n * np.log(runs.n / (shorter.n[before] * plain)) - math.log(words + 1)).astype(np.float32)
        # Where one word stands behind all occurrences of a context, the block knows all of it, and only the run's owner tells the others.
        only = np.flatnonzero(runs.n == shorter.n[before])
        asked = np.ones(len(shorter.n), bool)
        asked[before[only]] = False
        asked[before[runs.own]] = True
        asked = np.flatnonzero(asked)

        def facts() -> np.ndarray:
            add = lambda values: np.bincount(before[runs.own], values[runs.own], len(shorter.n))[asked]
            return np.stack([shorter.n[asked], add(runs.n), add(plain), add(gain)])

        rest = self._ask(f"state {length - 1}", shorter.keys[asked], facts, np.float64)
        if rest is not None:
            shorter.rest = np.full(len(shorter.n), np.nan)
            shorter.rest[before[only]] = state_factors(runs.n[only], runs.n[only], plain[only], gain[only])
            shorter.rest[asked] = rest
            runs.p = np.where(np.isnan(shorter.rest[before]), plain, (runs.n + SMOOTHING * plain) / (shorter.n[before] + SMOOTHING))

    def scores(self) -> np.ndarray:
        """Log10 probability of every word, from its longest state."""
        best = np.log10(self.plain)[self.codes]
        for shorter, runs in zip(self.levels, self.levels[1:], strict=False):
            # The state is the run that ends one word earlier; none ends with a text.
            rest = np.append(shorter.rest, np.nan)[shorter.place[:-1]]
            at = np.flatnonzero(~np.isnan(rest)) + 1
            hit = runs.place[at] >= 0
            best[at[hit]] = np.log10(runs.p[runs.place[at[hit]]])
            best[at[~hit]] += np.log10(rest[at[~hit] - 1])
        return best


def _questions(block: pa.Table, replies: pa.Table, ranges: int, **tree: int) -> pa.Table:
    """What a block asks next, cut into ranges of keys."""
    edges = np.array([(i << 64) // ranges - (1 << 63) for i in range(1, ranges)], np.int64)
    rows = []
    for question, (keys, facts) in Block(block, replies, **tree).questions.items():
        cuts = [0, *np.searchsorted(keys, edges).tolist(), len(keys)]
        rows += [{"block": block.column("block")[0].as_py(), "asked": question, "part": part, "keys": packed(keys[i:j]),
                  "facts": packed(facts[:, i:j].astype(np.float64).ravel())} for part, (i, j) in enumerate(zip(cuts, cuts[1:], strict=False)) if i < j]
    return pa.Table.from_pylist(rows, pa.schema({"block": pa.int64(), "asked": pa.string(), "part": pa.int32(),
                                                 "keys": pa.binary(), "facts": pa.binary()}))


def state_factors(total: np.ndarray, seen: np.ndarray, usual: np.ndarray, gain: np.ndarray) -> np.ndarray:
    """``rest`` of contexts found ``total`` times, ``seen`` of them before words that a shorter context gives ``usual``."""
    usual = np.minimum(usual, 1 - 1e-12)
    left = np.maximum(total - seen, 0)
    with np.errstate(divide="ignore", invalid="ignore"):
        gain = gain + np.where(left > 0, left * np.log(left / (total * (1 - usual))), 0)
    return np.where((gain > 0) & (seen > 0), (left + SMOOTHING * (1 - usual)) / (total + SMOOTHING) / (1 - usual), np.nan)


def _answers(asked: pa.Table) -> pa.Table:
    """Add up the facts about one range of runs, and answer every block that asked."""
    asked = asked.sort_by("block")
    parts = [unpacked(k.as_py(), np.int64) for k in asked.column("keys")]
    facts = np.concatenate([unpacked(f.as_py(), np.float64).reshape(-1, len(k)) for f, k in zip(asked.column("facts"), parts, strict=True)], axis=1)
    keys, some, found = distinct(np.concatenate(parts))
    sums = [np.bincount(found, row, len(keys)) for row in facts]
    own = np.zeros(len(found), bool)
    own[some] = True
    if len(sums) == 1:
        # Of runs that do not belong to the tree only the words are told.
        least = 1 if asked.column("asked")[0].as_py() == "count 1" else SUPPORT
        total = sums[0].astype(np.int64)[found]
        answers = np.where(total >= least, 2 * total + own, 0)
    else:
        answers = state_factors(facts[0][some], *sums[1:])[found]
    ends = np.cumsum([len(k) for k in parts])[:-1]
    return pa.table({**{c: asked.column(c) for c in ("block", "asked", "part")},
                     "answers": pa.array([packed(a) for a in np.split(answers, ends)], pa.binary()),
                     "fresh": pa.array([int((a % 2 == 1).sum()) for a in np.split(answers, ends)], pa.int64())})


def _scored(block: pa.Table, replies: pa.Table, **tree: int) -> pa.Table:
    texts = Block(block, replies, **tree)
    sums = lambda values: np.add.reduceat(values, texts.starts)
    return pa.table({"id": block.column("ids").combine_chunks().flatten(), "n_tokens": texts.sizes,
                     "n_known": sums_of((texts.totals > 0).astype(np.int64)[texts.codes], texts.sizes),
                     "base_score": sums(np.log10(texts.plain)[texts.codes]), "score": sums(texts.scores())})


def score_texts(docs: DataFrame, learn: Column, depth: int = CONTEXT_WORDS, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Log10 probability of every text under a suffix tree learned from the rows where ``learn`` is true.

    Tokens are the words between ASCII white space, ASCII letters lower-cased,
    and one end per text.  One row per document: id_col, n_tokens, n_known
    (tokens that the learning texts hold), train_tokens, base_score (by single
    word counts) and score.  All words never learned share one probability.

    A null, empty or blank text is its end alone.  Repeated rows are learned
    from and returned once each.  Without learning texts every score is 0.
    Other columns are ignored.
    """
    kind = docs.schema[id_col].dataType.simpleString()
    binary = ", ".join(f"{c} binary" for c in PACKED)
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"), F.coalesce(learn, F.lit(False)).alias("learn"))
    blocks = materialize(rows.mapInArrow(
        _word_blocks, f"block long, ids array<{kind}>, {binary}, n_tokens long, n_learned long"), "word-blocks", BLOCKS_AT_ONCE)
    size = blocks.agg(F.count("*").alias("blocks"), *(F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in ("n_tokens", "n_learned"))).first()
    tasks, ranges = max(1, size["blocks"] // BLOCKS_AT_ONCE), size["n_tokens"] // RANGE_WORDS + 1
    replies = [docs.sparkSession.createDataFrame([], REPLY)]
    tree = {"depth": depth, "n": size["n_learned"], "words": 0}

    def told(work: Callable[..., pa.Table], columns: list[str], result: str) -> DataFrame:
        """Every block with all replies to it."""
        known = reduce(DataFrame.union, replies).repartition(tasks, "block")
        return (blocks.select("block", *columns).repartition(tasks, "block").groupBy("block")
                .cogroup(known.groupBy("block")).applyInArrow(work, result))

    # First runs of one word, of two and so on are counted, and then the states among them are found in the same order.
    for step in range(max(3, 2 * depth)):
        asked = told(partial(_questions, ranges=ranges, counted=step > depth, **tree), PACKED,
                     "block long, asked string, part int, keys binary, facts binary")
        with shuffles_dropped(docs.sparkSession):
            replies.append(materialize(asked.repartition(ranges, "asked", "part").groupBy("asked", "part").applyInArrow(_answers, REPLY), "replies"))
        if step == 0:
            tree["words"] = replies[-1].agg(F.coalesce(F.sum("fresh"), F.lit(0))).first()[0]
    return (told(partial(_scored, counted=True, **tree), ["ids", *PACKED], f"id {kind}, n_tokens long, n_known long, base_score double, score double")
            .withColumnRenamed("id", id_col).withColumn("train_tokens", F.lit(size["n_learned"]).cast("long")))

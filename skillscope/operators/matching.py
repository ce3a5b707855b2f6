"""Dictionary matching of skill names against free text, survey tokens and course tags.

Every match is an equi-join, so the same plan serves a dictionary of any size:
Spark broadcasts a small one and shuffles the keys of a large one.

Phrases may stand anywhere in a text, also inside words.  They are indexed by
the characters around their first blank; a text offers the characters around
each of its blanks, and only phrases that agree there are compared in full.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skillscope.functions.text import TOKEN_SPLIT

# Largest lookup that is shipped whole to every task.
MAX_BROADCAST_ROWS = 200_000
# Size of the tables that tell which places of a text may name a skill.
MARKS = 1 << 16
TEXTS_AT_ONCE = 256

# Characters that part tokens, in UTF-8: those of one byte, and the others as numbers of two and of three bytes.
_PARTING = [c.encode() for c in map(chr, range(0x3001)) if re.fullmatch(TOKEN_SPLIT, c)]
ONE_BYTE = [c for c in _PARTING if len(c) == 1]
TWO_BYTES, THREE_BYTES = (np.array([int.from_bytes(c, "big") for c in _PARTING if len(c) == n]) for n in (2, 3))
# What a byte is: 1 parts tokens, 2 may begin a longer character that does.
KINDS = bytes(1 if bytes([b]) in ONE_BYTE else 2 if b in {c[0] for c in _PARTING} else 0 for b in range(256))


def _mark(key: Column) -> Column:
    """A key's place in the table, from 1."""
    return (F.pmod(F.xxhash64(key), F.lit(MARKS)) + 1).cast("int")


def row_count_at_most(df: DataFrame, bound: int) -> tuple[bool, int]:
    """Whether a lookup has at most ``bound`` rows, counting no further than bound + 1."""
    n = df.limit(bound + 1).count()
    return n <= bound, n


def bounded_broadcast(df: DataFrame, bound: int | None = None) -> DataFrame:
    """Mark a lookup for broadcast when its size is proven small, else leave it to the planner."""
    small, _ = row_count_at_most(df, MAX_BROADCAST_ROWS if bound is None else bound)
    return F.broadcast(df) if small else df


def match_tokens(df: DataFrame, token_col: str, aliases: DataFrame,
                 skill_col: str = "skill") -> DataFrame:
    """Keep rows whose token equals an alias, adding the alias's canonical name."""
    lookup = bounded_broadcast(aliases.select(F.col("alias").alias("_alias"),
                                              F.col("canonical").alias(skill_col)))
    return df.join(lookup, F.col(token_col) == F.col("_alias"), "inner").drop("_alias")


NEAR = ["mask", "mark", "pair"]


def _near_blanks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Of phrases (head, tail): which bytes next to their first blank count, their place in the table, and the two nearest."""
    for batch in batches:
        masks, marks, pairs = [], [], []
        for head, tail in zip(*(c.to_pylist() for c in batch.columns), strict=True):
            before, after = head.encode()[-4:], tail.encode()[:4]
            window = int.from_bytes(before.rjust(4, b"\0") + after.ljust(4, b"\0"), "little")
            masks.append((b"\xff" * len(before)).rjust(4, b"\0") + (b"\xff" * len(after)).ljust(4, b"\0"))
            marks.append(int(_window_marks(np.array([window], np.uint64))[0]))
            pairs.append(window >> 24 & 0xFFFF)
        yield pa.RecordBatch.from_arrays([pa.array(masks, pa.binary()), pa.array(marks, pa.int32()), pa.array(pairs, pa.int32())], NEAR)


def _beginnings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Of words: their first byte, and the place of their first bytes and their length in the table."""
    for batch in batches:
        words = [w.encode() for w in batch.column(0).to_pylist()]
        first = np.array([int.from_bytes(w[:8], "little") for w in words], np.uint64)
        marks = _word_marks(first, np.array([len(w) for w in words], int))
        yield pa.RecordBatch.from_arrays([pa.array(marks.astype(np.int32)), pa.array([w[0] for w in words], pa.int32())], ["mark", "letter"])


def _window_marks(windows: np.ndarray) -> np.ndarray:
    return ((windows * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(48)).view(np.int64)


def _word_marks(first: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    return _window_marks(first + sizes.astype(np.uint64))


def _table(marks: list[int]) -> np.ndarray:
    table = np.zeros(MARKS, bool)
    table[marks] = True
    return table


class Blanks:
    """Tells by the bytes next to a blank whether it may be the first one of a phrase."""

    def __init__(self, near: list[tuple[bytes, int, int]], head_bytes: int, tail_bytes: int):
        self.masks = sorted({int.from_bytes(mask, "little") for mask, _, _ in near})
        self.table = _table([mark for _, mark, _ in near])
        self.head_bytes, self.tail_bytes = head_bytes, tail_bytes
        pairs = np.zeros((256, 256), bool)
        for mask, _, pair in near:
            pairs[pair >> 8 if mask[4] else slice(None), pair & 255 if mask[3] else slice(None)] = True
        self.pairs = pairs.ravel()

    def possible(self, joined: bytes) -> np.ndarray:
        """Where such blanks stand; the text begins and ends with four other bytes at least."""
        data = np.frombuffer(joined, np.uint8)
        four = np.ndarray(len(data) - 3, "<u4", joined, strides=(1,))
        at = np.flatnonzero(data == 32)
        at = at[self.pairs[data[at - 1] | data[at + 1].astype(int) << 8]]
        windows = four[at - 4].astype(np.uint64) | four[at + 1].astype(np.uint64) << np.uint64(32)
        held = np.zeros(len(at), bool)
        for mask in self.masks:
            held |= self.table[_window_marks(windows & np.uint64(mask))]
        return at[held]


def _by_parts(work: Callable[[list[bytes]], list], kind: pa.DataType) -> Callable[[pa.Array], pa.Array]:
    """A function of an Arrow column that gives ``work`` the UTF-8 of some texts at a time; a null counts as empty."""
    def run(texts: pa.Array) -> pa.Array:
        texts = texts.cast(pa.large_binary())
        parts = (work([t or b"" for t in texts[i:i + TEXTS_AT_ONCE].to_pylist()]) for i in range(0, len(texts), TEXTS_AT_ONCE))
        return pa.array([row for part in parts for row in part], kind)
    return run


def _phrase_finder(blanks: Blanks):
    """A column function: the blanks of each text at which a phrase may stand, with the text around them."""
    def places(texts: list[bytes]) -> list[list[dict]]:
        joined = b"\n\n\n\n" + b"\n".join(texts) + b"\n\n\n\n"
        ends = np.cumsum([len(t) + 1 for t in texts]) + 3
        found = [[] for _ in texts]
        at = blanks.possible(joined)
        for i, row in zip(at.tolist(), np.searchsorted(ends, at).tolist(), strict=True):
            end = int(ends[row])
            # A character cut at the outer end is no part of a phrase that fits.
            found[row].append({"before": joined[max(end - len(texts[row]), i - blanks.head_bytes):i].decode(errors="ignore"),
                               "after": joined[i + 1:min(end, i + 1 + blanks.tail_bytes)].decode(errors="ignore")})
        return found

    around = pa.list_(pa.struct([("before", pa.string()), ("after", pa.string())]))
    return F.arrow_udf(_by_parts(places, around), "array<struct<before:string,after:string>>")


def _tokens(joined: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Where the tokens of a text begin and end; it begins and ends with a line break."""
    kinds = np.frombuffer(bytearray(joined.translate(KINDS)), np.uint8)
    data = np.frombuffer(joined, np.uint8)
    longer = np.flatnonzero(kinds == 2)
    kinds[longer] = 0
    two = data[longer].astype(int) << 8 | data[longer + 1]
    at = longer[np.isin(two, TWO_BYTES)]
    kinds[at] = kinds[at + 1] = 1
    longer = longer[data[longer] >= 0xE0]
    at = longer[np.isin(data[longer].astype(int) << 16 | data[longer + 1].astype(int) << 8 | data[longer + 2], THREE_BYTES)]
    kinds[at] = kinds[at + 1] = kinds[at + 2] = 1
    edges = np.flatnonzero(kinds[1:] != kinds[:-1]) + 1
    return edges[::2], edges[1::2]


def _excerpter(words: np.ndarray, letters: np.ndarray, blanks: Blanks | None, joint: bytes):
    """A column function: the parts of each text in which an alias may stand."""
    kept_bytes = np.array([(1 << 8 * n) - 1 for n in range(9)], np.uint64)

    def excerpts(texts: list[bytes]) -> list[str]:
        joined = b"\n\n\n\n" + b"\n".join(texts) + b"\n" * 8
        data = np.frombuffer(joined, np.uint8)
        begins, ends = _tokens(joined)
        at = np.flatnonzero(letters[data[begins]])
        left, right = begins[at], ends[at]
        first = np.ndarray(len(joined) - 7, "<u8", joined, strides=(1,))[left] & kept_bytes[np.minimum(right - left, 8)]
        held = words[_word_marks(first, right - left)]
        left, right = left[held], right[held]
        row_ends = np.cumsum([len(t) + 1 for t in texts]) + 3
        if blanks and len(at := blanks.possible(joined)):
            row = np.searchsorted(row_ends, at)
            start = np.maximum(at - blanks.head_bytes, np.append(4, row_ends + 1)[row])
            end = np.minimum(at + 1 + blanks.tail_bytes, row_ends[row])
            for _ in range(3):  # to the edge of a character, and then of a token
                start -= data[start] & 0xC0 == 0x80
                end += data[end] & 0xC0 == 0x80
            if len(begins):
                start = np.minimum(start, begins[np.minimum(np.searchsorted(ends, start, "right"), len(ends) - 1)])
                last = np.searchsorted(begins, end) - 1
                end = np.where(last >= 0, np.maximum(end, ends[last]), end)
            left, right = np.append(left, start), np.append(right, end)
        found = [[] for _ in texts]
        if len(left):
            order = np.argsort(left)
            left, right = left[order], np.maximum.accumulate(right[order])
            apart = left[1:] > right[:-1]
            left, right = left[np.append(True, apart)], right[np.append(apart, True)]
            for i, j, row in zip(left.tolist(), right.tolist(), np.searchsorted(row_ends, left).tolist(), strict=True):
                found[row].append(joined[i:j])
        return [joint.join(parts).decode() for parts in found]

    return F.arrow_udf(_by_parts(excerpts, pa.string()), "string")


class TextMatcher:
    """Finds the skills that free texts name.

    An alias without a blank must equal one of the text's tokens; an alias
    with a blank must occur anywhere in the text.  Every alias counts, with
    no longest-match rule, and an empty alias matches nothing.

    Most places of a text name nothing.  Two tables of fixed size tell which
    tokens, and which blanks by the bytes next to them, may belong to an
    alias; only these leave their row and are joined.
    """

    def __init__(self, aliases: DataFrame):
        blank = F.instr("alias", " ")
        parts = aliases.filter("alias <> ''").select(
            "alias", F.col("canonical").alias("skill"), (blank > 0).alias("phrase"),
            F.when(blank > 0, F.expr("left(alias, instr(alias, ' ') - 1)")).otherwise("").alias("head"),
            F.when(blank > 0, F.expr("substring(alias, instr(alias, ' ') + 1)")).otherwise("").alias("tail"))
        key = F.when(F.col("phrase"), F.concat(F.right("head", F.lit(1)), F.lit(" "), F.left("tail", F.lit(1)))).otherwise(F.col("alias"))
        self.index = parts.select(key.alias("_key"), "head", "tail", "skill")
        phrase, no_head, no_tail = F.col("phrase"), F.col("head") == "", F.col("tail") == ""
        # How far phrases reach from their first blank, and whether any begins or ends with it.
        head_bytes, tail_bytes, self.bare, self.begins, self.ends, marks, *in_phrases = parts.agg(
            *(F.max(F.when(phrase, F.octet_length(c))) for c in ("head", "tail")),
            *(F.coalesce(F.bool_or(phrase & c), F.lit(False)) for c in (no_head & no_tail, no_head, no_tail)),
            F.collect_set(F.when(~phrase, _mark(key))),
            *(F.coalesce(F.bool_or(phrase & F.contains("alias", F.lit(c.decode()))), F.lit(False)) for c in ONE_BYTE)).first()
        table = np.zeros(MARKS, np.uint8)
        table[np.array(marks, int) - 1] = 1
        self.tokens = table.tobytes()
        blanks = self.blanks = None
        if head_bytes is not None:
            near = parts.filter("phrase").select("head", "tail").mapInArrow(_near_blanks, "mask binary, mark int, pair int").distinct().collect()
            blanks = Blanks([(bytes(r["mask"]), r["mark"], r["pair"]) for r in near], head_bytes, tail_bytes)
            self.blanks = _phrase_finder(blanks)
        words = parts.filter("not phrase").select("alias").mapInArrow(_beginnings, "mark int, letter int").distinct().collect()
        # Parts of an excerpt are joined by a character that is in no phrase.
        joint = next((c for c, used in zip(ONE_BYTE, in_phrases, strict=True) if c != b" " and not used), None)
        self._excerpt = joint and _excerpter(*(_table([r[c] for r in words]) for c in ("mark", "letter")), blanks, joint)

    def excerpt(self, text: Column) -> Column:
        """A shorter text, often empty, that names the same skills.

        It holds the tokens, as ``tx.tokenize`` cuts them, and the surroundings
        of the blanks that may belong to an alias.
        """
        return self._excerpt(text) if self._excerpt else text

    def _may_name(self, token: Column) -> Column:
        """Whether a token may be an alias; true for every alias."""
        return F.substring(F.lit(self.tokens), _mark(token), F.lit(1)) == F.lit(b"\x01")

    def _keys(self) -> Column:
        """What one place of a text offers to the index: a token, or a blank with the text around it."""
        nothing = F.lit("")
        offer = lambda key, before, after: F.struct(key.alias("key"), before.alias("before"), after.alias("after"))
        token = F.array(offer(F.col("_place.token"), nothing, nothing))
        before, after = F.col("_place.before"), F.col("_place.after")
        x, blank, y = F.right(before, F.lit(1)), F.lit(" "), F.left(after, F.lit(1))
        keys = [F.concat(x, blank, y)]
        if self.begins:
            keys.append(F.concat(blank, y))
        if self.ends:
            keys.append(F.concat(x, blank))
        if self.bare:
            keys.append(blank)
        return F.when(F.col("_place.token").isNotNull(), token).otherwise(F.array(*(offer(k, before, after) for k in keys)))

    def places(self, docs: DataFrame, keys: list[str], text: Column, pieces: Column) -> DataFrame:
        """Rows (keys, _place) for the tokens and blanks of each text that may belong to an alias."""
        place = lambda token, before, after: F.struct(*(c.cast("string").alias(n) for c, n in ((token, "token"), (before, "before"), (after, "after"))))
        found = F.transform(F.filter(pieces, self._may_name), lambda t: place(t, F.lit(None), F.lit(None)))
        if self.blanks:
            found = F.concat(found, F.transform(self.blanks(text), lambda b: place(F.lit(None), b["before"], b["after"])))
        return docs.select(*keys, F.explode(found).alias("_place"))

    def skills(self, docs: DataFrame, keys: list[str], text: Column, pieces: Column) -> DataFrame:
        """Rows (keys, skill) for the skills named in each lower-cased text; a skill may come more than once.

        ``pieces`` are the tokens of the text.  Each text is cut once, so the
        work grows with its length.
        """
        offered = self.places(docs, keys, text, pieces).select(*keys, F.explode(self._keys()).alias("_at")).select(
            *keys, F.col("_at.key").alias("_key"), F.col("_at.before").alias("_before"), F.col("_at.after").alias("_after"))
        found = offered.join(self.index, "_key").filter(F.col("_before").endswith(F.col("head")) & F.col("_after").startswith(F.col("tail")))
        return found.select(*keys, "skill")

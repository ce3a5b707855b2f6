"""Near-duplicate documents by Order MinHash and banded alignment.

A sketch takes the few smallest of a text's occurrence-labelled word shingles
under one random order and keeps them in text order, so two texts share a
sketch only when the same passages stand in the same order.  Texts that share
any sketch are candidates; a candidate pair is linked when the aligned
shingles are at least ``threshold`` of all shingles of the two texts.

Large groups are handled without listing their pairs: equal texts become one
text first, one text of each bucket is then aligned with the others, and only
pairs whose texts are still in different groups after that, and may be similar
by what is known of them, are aligned one by one.  No link between groups is
ever lost.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skillscope.llm.components import connected_components
from skillscope.llm.text_batches import WordHasher, mix, shingles, text_chunks
from skillscope.operators.materialize import materialize

SHINGLE_WORDS = 5
THRESHOLD = 0.8
SKETCHES = 16
KEPT_MINIMA = 4
EARLIER_MARKS = 32


def occurrence_labels(grams: np.ndarray) -> np.ndarray:
    """How often each value stood earlier in the array."""
    order = np.argsort(grams, kind="stable")
    ranked = grams[order]
    fresh = np.ones(len(grams), bool)
    fresh[1:] = ranked[1:] != ranked[:-1]
    place = np.arange(len(grams))
    out = np.empty(len(grams), np.int64)
    out[order] = place - np.maximum.accumulate(np.where(fresh, place, 0))
    return out


def order_sketches(grams: np.ndarray, count: int = SKETCHES, kept: int = KEPT_MINIMA) -> np.ndarray:
    """One key per random order: the ``kept`` smallest labelled shingles, hashed in text order."""
    labelled = mix(grams + occurrence_labels(grams).astype(np.uint64) * np.uint64(0xD1342543DE82EF95))
    seeds = mix(np.arange(1, count + 1, dtype=np.uint64))
    orders = (labelled[None, :] ^ seeds[:, None]) * np.uint64(0x9FB21C651E98DF25)
    orders ^= orders >> np.uint64(32)
    if len(grams) > kept:
        least = np.sort(np.argpartition(orders, kept - 1, axis=1)[:, :kept], axis=1)
    else:
        least = np.tile(np.arange(len(grams)), (count, 1))
    keys = seeds.copy()
    for i in range(least.shape[1]):
        keys = mix(keys * np.uint64(0x2545F4914F6CDD1D) + grams[least[:, i]])
    return keys


def aligned_similarity(a: np.ndarray, b: np.ndarray, threshold: float) -> float:
    """The ordered overlap of two shingle sequences: aligned / (len a + len b - aligned).

    Exact whenever it reaches ``threshold``: an alignment that good cannot
    leave the diagonal by more than the shingles it may miss, so only matches
    inside that band are looked at.  Below the threshold it may come out lower.
    """
    total = len(a) + len(b)
    need = threshold / (1 + threshold) * total
    if len(a) == len(b) and (a == b).all():
        return 1.0
    order = np.argsort(b, kind="stable")
    ranked = b[order]
    low, high = np.searchsorted(ranked, a, "left"), np.searchsorted(ranked, a, "right")
    hits = high - low
    if np.count_nonzero(hits) < need - 1e-9:
        return 0.0
    band = max(len(a), len(b)) - need + 1
    # Longest strictly rising run of matched places: each shingle of a offers its places in b,
    # latest first, so that it is used once at most.
    tails: list[int] = []
    for i in np.flatnonzero(hits).tolist():
        places = order[low[i]:high[i]]
        if hits[i] > 1:
            places = places[(places >= i - band) & (places <= i + band)][::-1]
        elif abs(int(places[0]) - i) > band:
            continue
        for p in places.tolist():
            at = bisect_left(tails, p)
            if at == len(tails):
                tails.append(p)
            else:
                tails[at] = p
    return len(tails) / (total - len(tails))


def _signatures(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    hasher = WordHasher()
    for batch in batches:
        ids = batch.column(0)
        for first, data, offsets in text_chunks(batch.column(1)):
            words, starts = hasher(data, offsets)
            rows = []
            for i in range(len(offsets) - 1):
                own = words[starts[i]:starts[i + 1]]
                if len(own):
                    grams = shingles(own, SHINGLE_WORDS)
                    place = np.arange(1, len(own) + 1, dtype=np.uint64)
                    rows.append((ids[first + i].as_py(), len(grams),
                                 int(mix(own * (place * np.uint64(2) + np.uint64(1))).sum().view(np.int64)),
                                 int(mix(own ^ mix(place)).sum().view(np.int64)),
                                 order_sketches(grams).view(np.int64)))
            if rows:
                yield pa.RecordBatch.from_arrays(
                    [pa.array([r[k] for r in rows], pa.int64()) for k in range(4)]
                    + [pa.array([r[4] for r in rows], pa.list_(pa.int64()))],
                    ["id", "n_grams", "text_a", "text_b", "keys"])


def _word_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    hasher = WordHasher()
    for batch in batches:
        for first, data, offsets in text_chunks(batch.column(1)):
            words, starts = hasher(data, offsets)
            short = words.astype(np.uint32)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).slice(first, len(offsets) - 1),
                 pa.array([short[starts[i]:starts[i + 1]].tobytes() for i in range(len(offsets) - 1)],
                          pa.binary())], ["id", "words"])


def rarest_first(a: np.ndarray, lead: np.ndarray, threshold: float) -> tuple[np.ndarray, int]:
    """The shingles of ``a`` by which a similar text can be found, those that ``lead`` lacks first.

    Two texts that share ``threshold`` of their shingles share one of these,
    in any order that is the same for both.  Also returns how many shingles of
    ``a`` the lead lacks.
    """
    label = lambda x: mix(x + occurrence_labels(x).astype(np.uint64) * np.uint64(0xD1342543DE82EF95))
    own = label(a)
    led = np.isin(own, label(lead))
    order = np.lexsort((own, led))
    return own[order[:len(a) - int(np.ceil(threshold * len(a) - 1e-9)) + 1]], int(np.count_nonzero(~led))


def _aligner(threshold: float, with_marks: bool):
    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        grams = lambda words: shingles(np.frombuffer(words, np.uint32).astype(np.uint64), SHINGLE_WORDS)
        for batch in batches:
            linked, marks, news, known, last = [], [], [], None, None
            for i in range(batch.num_rows):
                if (b := batch.column(1)[i].as_py()) != last:
                    known, last = grams(batch.column(3)[i].as_py()), b
                own = grams(batch.column(2)[i].as_py())
                linked.append(aligned_similarity(own, known, threshold) >= threshold)
                found, new = rarest_first(own, known, threshold) if with_marks else (None, None)
                marks.append(found.view(np.int64) if with_marks else None)
                news.append(new)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array(linked, pa.bool_()),
                 pa.array(marks, pa.list_(pa.int64())), pa.array(news, pa.int64())],
                ["a", "b", "linked", "marks", "new"])
    return align


def _aligned(pairs: DataFrame, words: DataFrame, threshold: float, with_marks: bool = False) -> DataFrame:
    """The pairs (a, b) with whether they are linked and, if asked for, the marks of a beside b."""
    return (pairs.join(words.select(F.col("id").alias("a"), F.col("words").alias("words_a")), "a")
            .join(words.select(F.col("id").alias("b"), F.col("words").alias("words_b")), "b")
            .select("a", "b", "words_a", "words_b")
            .mapInArrow(_aligner(threshold, with_marks), "a long, b long, linked boolean, marks array<long>, new long"))


def _link_buckets(texts: DataFrame, words: DataFrame, threshold: float) -> tuple[DataFrame, DataFrame]:
    """Links (a, b) and groups (id, component_id) of texts (id, n, keys, reach) with shared buckets.

    First every text is aligned with its bucket's lead, the text that meets
    most others over all its buckets.  Among many variants of one text that is
    the variant nearest to all others, so most are linked through it.  Texts of one lead that
    are still in different groups may be linked without it.  Such a pair has
    nearly all shingles in common, so it shares one of the few that come first
    in an order that puts what the lead lacks in front.  Only pairs that meet
    there are aligned, if enough shingles are left from that place on: what the
    lead lacks can only match what it lacks, and the rest only the rest.
    """
    shared = texts.select("id", "reach", F.explode("keys").alias("key"))
    leads = materialize(shared.groupBy("key").agg(F.min(F.struct(-F.col("reach"), "id"))["id"].alias("lead")), "leads")
    first = shared.join(leads, "key").filter("id <> lead").select(F.col("id").alias("a"), F.col("lead").alias("b")).distinct()
    first = materialize(_aligned(materialize(first, "pairs"), words, threshold, with_marks=True), "aligned")
    links = first.filter("linked").select("a", "b")
    groups = materialize(connected_components(links), "groups")

    texts = materialize(texts.join(groups, "id", "left").select("id", "n", F.coalesce("component_id", "id").alias("g")), "texts")
    led = (first.select(F.col("a").alias("id"), F.col("b").alias("lead"), "marks", "new").join(texts, "id"))
    open_leads = materialize(led.groupBy("lead").agg(F.min("g").alias("g"), F.max("g").alias("h"))
                             .filter("g <> h").select("lead"), "open")
    marks = materialize(led.join(open_leads, "lead").join(texts.select(F.col("id").alias("lead"), F.col("g").alias("lead_g")), "lead")
                        .select("lead", "id", "n", "g", "new", (F.col("g") != F.col("lead_g")).alias("apart"), "marks", F.posexplode("marks").alias("at", "mark"))
                        .select("lead", "id", "n", "g", "apart", "mark", F.slice("marks", 1, F.least("at", F.lit(EARLIER_MARKS))).alias("earlier"), F.greatest(F.col("new") - F.col("at"), F.lit(0)).alias("new_left"),
                                (F.col("n") - F.greatest("new", "at")).alias("led_left")), "marks")
    x, y = marks.filter("apart").alias("x"), marks.alias("y")
    # A pair meets at each mark it shares; it is taken at the first, as far as the earliest marks tell.
    rest = x.join(y, ["lead", "mark"]).filter("x.g <> y.g and (x.id > y.id or not y.apart) and not arrays_overlap(x.earlier, y.earlier)").filter(
        F.least("x.new_left", "y.new_left") + F.least("x.led_left", "y.led_left")
        >= threshold / (1 + threshold) * (F.col("x.n") + F.col("y.n")) - 1e-6)
    rest = materialize(rest.select(F.greatest("x.id", "y.id").alias("a"), F.least("x.id", "y.id").alias("b")).distinct(), "pairs")
    links = links.unionByName(materialize(_aligned(rest, words, threshold).filter("linked").select("a", "b"), "links"))
    return links, connected_components(links)


def near_duplicate_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                          threshold: float = THRESHOLD) -> DataFrame:
    """Group near-duplicate texts: one row (id_col, class_id, group_id, n_links, kept) per document.

    ``class_id`` is the smallest id with the same words, ``group_id`` the
    smallest id reachable over links, ``n_links`` the number of other texts
    (classes) found linked to this one directly (pairs already in one group
    are not aligned again), and ``kept`` marks the group's one document
    that stays (the one whose id is ``group_id``).  Words are separated by
    ASCII white space and compared without ASCII case.  Null, empty and blank
    texts belong to no group and are kept.  Rows repeated with the same id and
    text give one row each, all in one group.  Ids must be integers, not null.
    """
    docs = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    marks = materialize(docs.mapInArrow(
        _signatures, "id long, n_grams long, text_a long, text_b long, keys array<long>"), "signatures")
    classes = materialize(marks.groupBy("text_a", "text_b").agg(
        F.min("id").alias("id"), F.first("n_grams").alias("n"), F.first("keys").alias("keys")), "classes")

    members = classes.select("id", "n", F.explode(F.array_distinct("keys")).alias("key"))
    # Written first, so that Spark can split the rows of a very common key in the join.
    common = materialize(members.groupBy("key").agg(F.count("*").alias("size")).filter("size > 1"), "keys")
    shared = materialize(members.join(common, "key").groupBy("id", "n").agg(
        F.collect_list("key").alias("keys"), F.sum("size").alias("reach")), "buckets")
    # The shuffle is asked for at every size: what may be broadcast depends on the corpus.
    words = materialize(docs.join(shared.select("id").hint("merge"), "id", "left_semi").dropDuplicates(["id"])
                        .select("id", "text").mapInArrow(_word_rows, "id long, words binary"), "words")
    links, groups = _link_buckets(shared, words, threshold)
    degree = (links.select(F.explode(F.array("a", "b")).alias("id")).groupBy("id").agg(F.count("*").alias("n_links")))
    classes = materialize(classes.select("text_a", "text_b", F.col("id").alias("class_id"))
                          .join(groups.withColumnRenamed("id", "class_id"), "class_id", "left")
                          .join(degree.withColumnRenamed("id", "class_id"), "class_id", "left"), "classes")
    found = marks.select("id", "text_a", "text_b").join(classes, ["text_a", "text_b"])
    blank = docs.filter(F.coalesce("text", F.lit("")).rlike(r"^[\x20\x09-\x0D]*$")).select("id")
    return (found.select("id", "class_id", "component_id", "n_links")
            .unionByName(blank, allowMissingColumns=True)
            .select(F.col("id").alias(id_col), F.coalesce("class_id", "id").alias("class_id"),
                    F.coalesce("component_id", "class_id", "id").alias("group_id"),
                    F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"))
            .withColumn("kept", F.col(id_col) == F.col("group_id")))

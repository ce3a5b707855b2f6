"""Quality rules for documents: fixed limits and a learned decision list.

Statistics of whole texts are column expressions.  The decision list is
learned by sequential covering: a rule grows by the threshold that separates
low-quality documents best, is pruned on documents it has not seen, and the
documents it covers are set aside before the next rule.  The result is an
ordered ``CASE WHEN`` that anyone can read, and runs without Python.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce
from math import log2

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skillscope.operators.materialize import materialize

SAMPLE_ROWS = 20_000
MIN_WORDS = 50
BINS = 24
MOST_RULES = 6
MOST_CONDITIONS = 3
LEAST_PRECISION = 0.97
LEAST_SHARE = 0.01
LEAST_COVERED = 2
SPACE = r"\x20\x09-\x0D"
FEATURES = ("word_length", "symbol_share", "upper_share", "mark_share", "digit_share", "repeat_share",
            "line_repeat_share", "common_word_share")


def let(value: Column, body) -> Column:
    """``body`` of a value that is computed once per row."""
    return F.transform(F.array(value), body)[0]


def _covered_words(places: Column) -> Column:
    """How many words the three-word windows at ascending ``places`` cover."""
    start = F.struct(F.lit(0).alias("n"), F.lit(-3).alias("last"))
    add = lambda s, p: F.struct((s["n"] + F.least(F.lit(3), p - s["last"])).alias("n"), p.alias("last"))
    return F.aggregate(places, start, add, lambda s: s["n"])


def _repeated(words: Column) -> Column:
    """Words in three-word windows that occur at least twice."""
    windows = F.transform(F.sequence(F.lit(0), F.size(words) - 3),
                          lambda i: F.xxhash64(F.get(words, i), F.get(words, i + 1), F.get(words, i + 2)))

    def places(hashes: Column) -> Column:
        ranked = F.array_sort(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        twice = lambda r: F.filter(
            F.transform(r, lambda x, k: F.when(
                (x["h"] == F.get(r, k - 1)["h"]) | (x["h"] == F.get(r, k + 1)["h"]), x["i"])), lambda i: i.isNotNull())
        return F.array_sort(let(ranked, twice))

    count = lambda hashes: F.when(F.size(F.array_distinct(hashes)) == F.size(hashes), 0).otherwise(_covered_words(places(hashes)))
    return F.when(F.size(words) < 3, 0).otherwise(let(windows, count))


def text_statistics(text: Column) -> Column:
    """A struct of counts over one whole text; a null text counts as empty."""
    text = F.coalesce(text, F.lit(""))
    left = lambda pattern: F.char_length(F.regexp_replace(text, pattern, ""))
    words = F.array_remove(F.split(text, f"[{SPACE}]+"), "")
    lines = F.filter(F.split(text, "\n"), lambda x: x.rlike(f"[^{SPACE}]"))
    of_words = let(words, lambda w: F.struct(F.size(w).alias("n"), _repeated(w).alias("r"), F.size(F.array_distinct(w)).alias("d")))
    line_count = let(lines, lambda x: F.struct(F.size(x).alias("n"), (F.size(x) - F.size(F.array_distinct(x))).alias("d")))
    return F.struct(of_words.alias("w"), line_count.alias("l"), left(f"[{SPACE}]+").alias("word_chars"),
                    left(r"[^#*$%&|<>]+").alias("n_symbols"), left(r"[^\p{Lu}]+").alias("n_upper"),
                    left(r"[^!?]+").alias("n_marks"), left(r"[^0-9]+").alias("n_digits"))


def with_statistics(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """The documents with ``_stats``: the counts above and the shares that rules look at."""
    s = lambda name: F.col(f"_counts.{name}").cast("long")
    share = lambda a, b: a / F.greatest(b, F.lit(1))
    n = s("w.n")
    return docs.withColumn("_counts", text_statistics(docs[text_col])).withColumn("_stats", F.struct(
        n.alias("n_words"), s("word_chars").alias("word_chars"), s("n_symbols").alias("n_symbols"),
        s("l.d").alias("n_dup_lines"), s("w.r").alias("n_repeat_words"),
        share(s("word_chars"), n).alias("word_length"), share(s("n_symbols"), s("word_chars")).alias("symbol_share"),
        share(s("n_upper"), s("word_chars")).alias("upper_share"), share(s("n_marks"), s("word_chars")).alias("mark_share"),
        share(s("n_digits"), s("word_chars")).alias("digit_share"), share(s("w.r"), n).alias("repeat_share"),
        share(s("l.d"), s("l.n")).alias("line_repeat_share"), share(n - s("w.d"), n).alias("common_word_share"),
    )).drop("_counts")


@dataclass(frozen=True)
class Condition:
    feature: str
    above: bool
    limit: float

    def holds(self, stats: str = "_stats") -> Column:
        value = F.col(f"{stats}.{self.feature}")
        return value > self.limit if self.above else value <= self.limit


def covers(rule: tuple[Condition, ...], stats: str = "_stats") -> Column:
    return reduce(lambda a, b: a & b, (c.holds(stats) for c in rule), F.lit(True))


def _limits(rows: DataFrame) -> dict[str, list[float]]:
    """Candidate thresholds: quantiles of each feature over both kinds of documents."""
    steps = [i / BINS for i in range(BINS + 1)]
    found: dict[str, set[float]] = {f: set() for f in FEATURES}
    for row in rows.groupBy("bad").agg(*(F.percentile_approx(f"_stats.{f}", steps).alias(f) for f in FEATURES)).collect():
        for f in FEATURES:
            found[f].update(row[f])
    return {f: sorted(v) for f, v in found.items()}


def _best_condition(rows: DataFrame, limits: dict[str, list[float]], bad: int, good: int, least: int) -> Condition | None:
    """The threshold with the largest information gain times documents kept, from one grouped count."""
    place = lambda f: F.aggregate(F.array(*map(F.lit, limits[f])), F.lit(0), lambda n, x: n + (F.col(f"_stats.{f}") > x).cast("int"))
    cells = F.array(*(F.struct(F.lit(f).alias("feature"), place(f).alias("bin")) for f in FEATURES if limits[f]))
    counts = (rows.select("bad", F.explode(cells).alias("c")).groupBy("c.feature", "c.bin")
              .agg(F.sum("bad").alias("bad"), F.count("*").alias("n")).collect())
    by = {(r["feature"], r["bin"]): (r["bad"], r["n"] - r["bad"]) for r in counts}
    best, gain = None, 0.0
    for f in FEATURES:
        below_bad = below_good = 0
        for i, limit in enumerate(limits[f]):
            b, g = by.get((f, i), (0, 0))
            below_bad, below_good = below_bad + b, below_good + g
            for above, p, q in ((False, below_bad, below_good), (True, bad - below_bad, good - below_good)):
                if p >= least:
                    worth = p * (log2(p / (p + q)) - log2(bad / (bad + good)))
                    if worth > gain + 1e-9:
                        best, gain = Condition(f, above, limit), worth
    return best


def _sizes(rows: DataFrame) -> tuple[int, int]:
    r = rows.agg(F.coalesce(F.sum("bad"), F.lit(0)).alias("bad"), F.count("*").alias("n")).first()
    return r["bad"], r["n"] - r["bad"]


def learn_decision_list(sample: DataFrame) -> list[tuple[Condition, ...]]:
    """Learn rules that find low-quality documents, most useful first.

    ``sample``: (id, _stats, bad), a bounded number of labelled rows.  Two
    thirds grow the rules, the rest prunes and judges them.  A rule must cover
    a hundredth of the low-quality rows, two at least, and joins the list only
    with a precision of 0.97 on the latter.  What an imprecise rule covers is
    set aside, and the search goes on with the rest.
    """
    test = F.pmod(F.xxhash64(F.lit("prune"), "id"), F.lit(3)) == 0
    grow, prune = sample.filter(~test), sample.filter(test)
    limits, rules = _limits(grow), []
    least = max(LEAST_COVERED, round(LEAST_SHARE * _sizes(grow)[0]))
    for _ in range(MOST_RULES):
        rest, rule = grow, ()
        bad, good = _sizes(rest)
        while len(rule) < MOST_CONDITIONS and bad >= least and good:
            condition = _best_condition(rest, limits, bad, good, least)
            if condition is None:
                break
            rule, rest = (*rule, condition), rest.filter(condition.holds())
            bad, good = _sizes(rest)
        if not rule:
            break
        # Prune from the end: the shortest start of the rule that is as precise as any longer one.
        starts = [rule[:k] for k in range(1, len(rule) + 1)]
        judged = prune.agg(*(F.sum(F.when(covers(r), v).otherwise(0)).alias(f"{name}{k}") for k, r in enumerate(starts)
                             for name, v in (("bad", F.col("bad")), ("n", F.lit(1))))).first()
        precision = [(judged[f"bad{k}"] or 0) / max(judged[f"n{k}"] or 0, 1) for k in range(len(starts))]
        best = max(range(len(starts)), key=lambda k: (round(precision[k], 3), -k))
        if precision[best] >= LEAST_PRECISION:
            rules.append(starts[best])
            prune = prune.filter(~covers(starts[best]))
        grow = grow.filter(~covers(starts[best]))
    return rules


def verdict(rules: list[tuple[Condition, ...]]) -> Column:
    """The number of the first rule that rejects a document, or null."""
    found = F.lit(None).cast("int")
    for k, rule in reversed(list(enumerate(rules, 1))):
        found = F.when(covers(rule), k).otherwise(found)
    return found


def judge_documents(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    sample_rows: int = SAMPLE_ROWS) -> DataFrame:
    """Add statistics and a verdict to every document.

    New columns: ``_stats`` (struct), ``base_failed`` (fewer than 50 words, or
    over half of the words in repeated three-word windows), ``rule`` (number
    of the learned rule that rejects it, or null) and ``kept``.  The list is
    learned from at most ``sample_rows`` rows of ``labels`` (id_col, quality;
    0 is low) whose documents pass the fixed limits.  Null and empty texts
    have no words and fail.  Without labels nothing but the fixed limits applies.
    """
    stats = lambda name: F.col(f"_stats.{name}")
    failed = (stats("n_words") < MIN_WORDS) | (100 * stats("n_repeat_words") > 50 * stats("n_words"))
    chosen = (labels.filter(F.col("quality").isin(0, 1)).select(F.col(id_col).alias("id"), (1 - F.col("quality")).cast("int").alias("bad"))
              .orderBy(F.xxhash64("id"), "id").limit(sample_rows))
    sample = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).join(F.broadcast(chosen), "id")
    # Filtered after it is written: a filter on statistics would move ahead of the join and cover all documents.
    sample = materialize(with_statistics(sample).drop("text"), "statistics").filter(~failed)
    rules = learn_decision_list(sample.coalesce(1))
    return (with_statistics(docs, text_col).withColumn("base_failed", failed).withColumn("rule", verdict(rules))
            .withColumn("kept", ~F.col("base_failed") & F.col("rule").isNull()))

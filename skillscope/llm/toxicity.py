"""Toxicity by a weighted finite-state grammar over clauses.

Words become symbols (insult, threat verb, person, negation, report, other).
Transducers rewrite a clause's symbols one after another: insults and threat
verbs under a negation, then those inside reported speech, then insults that
meet a person, then threat verbs that meet the person they are aimed at.
Composed they are one machine, whose output says which pattern a clause
matches.  A document is judged by the weights of its matched clauses in each
pattern, so an insult counts for more when it is aimed at somebody than when
it is quoted or denied, and a threat verb without anybody to suffer it counts
for nothing.

The closed word classes are listed below for four languages.  Insults are
learned from labelled documents, as words or as word stems.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from skillscope.llm.labelled import best_cut, fit_logistic, sigmoid

SAMPLE_ROWS = 20_000
LARGEST_LEXICON = 2_000
LEAST_EVIDENCE = 25.0  # five standard deviations
TOKEN = re.compile(r"[^\W\d_]+|[.!?;\n]")
STEMS = range(3, 9)

# Verbs of violence and the endings of their forms, by language.
VERBS = {"en": "kill hurt destroy beat burn hang shoot stab", "fr": "tuer frapper brûler poignarder",
         "de": "töten schlagen verbrennen erschießen", "es": "matar golpear quemar apuñalar"}
ENDINGS = {"en": (0, "- s ed ing"), "fr": (2, "er e es ons ez ent erai era erons eront é"), "de": (2, "en e st est t et"),
           "es": (2, "ar o as a an amos aré ará arán ado")}
IRREGULAR = "shot hung hanged beaten stabbed stabbing schlägt schlug erschoss".split()
THREATS = [verb[:len(verb) - cut] + end.strip("-") for lang, verbs in VERBS.items() for verb in verbs.split()
           for cut, ends in [ENDINGS[lang]] for end in ends.split()] + IRREGULAR
# Persons who can suffer a verb behind it, in front of it, or on either side; and other words for persons.
BEHIND = "you them him her us toi moi lui eux ihn ihm ihnen usted ustedes ellos ellas ti".split()
BEFORE = "te os lo los la las le les".split()
EITHER = "vous nous dich euch sie uns".split()
PERSONS = "your yours they he she their tu votre ils elles du dir ihr tú".split()
NEGATIONS = "not never no isn aren wasn don doesn didn won pas jamais aucun nicht nie kein keine nunca jamás tampoco".split()
REPORTS = "said says say told wrote quoted claimed called dit disait écrit déclaré sagte sagt schrieb behauptet dijo dice escribió".split()
CLASSES = {word: symbol for symbol, words in {"t": THREATS, "o": BEHIND, "c": BEFORE, "b": EITHER, "y": PERSONS, "n": NEGATIONS, "r": REPORTS}.items()
           for word in words}
SYMBOLS = "witocbynrNQAT"
SETTINGS = "IANQ"  # a clause with a plain insult, an aimed insult or threat, a negated or a quoted one
THREAT_WEIGHT = 5.0


@dataclass(frozen=True)
class Transducer:
    """Reads and writes one symbol a step; ``arcs`` maps (state, symbol) to (state, symbol)."""

    start: object
    arcs: dict

    def after(self, other: Transducer) -> Transducer:
        """This machine reading what ``other`` writes, as one machine."""
        start = (other.start, self.start)
        arcs, open_states = {}, [start]
        symbols = {symbol for _, symbol in other.arcs}
        seen = {start}
        while open_states:
            state = open_states.pop()
            for symbol in symbols:
                first, written = other.arcs[state[0], symbol]
                second, result = self.arcs[state[1], written]
                arcs[state, symbol] = ((first, second), result)
                if (first, second) not in seen:
                    seen.add((first, second))
                    open_states.append((first, second))
        return Transducer(start, arcs)

    def run(self, clause: str) -> str:
        state, out = self.start, []
        for symbol in clause:
            state, written = self.arcs[state, symbol]
            out.append(written)
        return "".join(out)


def within(triggers: str, reach: int, changes: dict[str, str]) -> Transducer:
    """Rewrites symbols that follow one of ``triggers`` by at most ``reach`` words."""
    return Transducer(0, {(left, s): (reach if s in triggers else max(left - 1, 0), changes.get(s, s) if left else s)
                          for left in range(reach + 1) for s in SYMBOLS})


def clause_grammar() -> Transducer:
    """All patterns as one machine; A marks an aimed insult, T a threat."""
    persons = "yocb"
    steps = [within("n", 3, {"i": "N", "t": "N"}), within("r", 12, {"i": "Q", "t": "Q", "N": "Q"}),
             within("t", 2, {"o": "T", "b": "T"}), within("cb", 1, {"t": "T"}),
             within(persons, 6, {"i": "A"}), within("i", 6, dict.fromkeys(persons, "A"))]
    return reduce(lambda machine, step: step.after(machine), steps)


class Lexicon(dict):
    """Word -> (symbol, weight); unknown words are looked up by stem and remembered."""

    def __init__(self, terms: dict[str, float]) -> None:
        super().__init__({word: (symbol, 0.0) for word, symbol in CLASSES.items()} | {c: (".", 0.0) for c in ".!?;\n"})
        self.stems = {t[:-1]: w for t, w in terms.items() if t[-1] == "*"}
        self.update({t: ("i", w) for t, w in terms.items() if t[-1] != "*"})
        self.lengths = sorted({len(s) for s in self.stems})
        self.listed = len(self)

    def __missing__(self, word: str) -> tuple[str, float]:
        found = max((self.stems[word[:n]] for n in self.lengths if word[:n] in self.stems), default=None)
        found = ("w", 0.0) if found is None else ("i", found)
        if len(self) < self.listed + 500_000:
            self[word] = found
        return found


def clause_pattern(marks: str) -> str | None:
    """What a clause says, from the marks that the grammar wrote; None if it matches no pattern."""
    if "T" in marks or "A" in marks:
        return "A"
    return next((pattern for mark, pattern in (("i", "I"), ("Q", "Q"), ("N", "N")) if mark in marks), None)


def clause_features(text: str, lexicon: Lexicon, grammar: Transducer) -> list[float]:
    """Weights of matched clauses by pattern, and the number, density and greatest weight of those that attack."""
    tokens = TOKEN.findall(text.lower())
    known = [lexicon[t] for t in tokens]
    symbols = "".join([s for s, _ in known])
    sums, hits, most = dict.fromkeys(SETTINGS, 0.0), 0, 0.0
    for clause in re.finditer(r"[^.]*[it][^.]*", symbols):
        marks = grammar.run(clause[0])
        if pattern := clause_pattern(marks):
            weights = [w for _, w in known[clause.start():clause.end()] if w]
            weight = sum(weights) + THREAT_WEIGHT * marks.count("T")
            sums[pattern] += weight
            if pattern in "IA":
                hits += max(len(weights), 1)
                most = max(most, *weights, THREAT_WEIGHT * ("T" in marks))
    sums["I"] += sums["A"]  # an aimed insult is one, and more
    words = len(tokens) - symbols.count(".")
    return [*(float(np.log1p(v)) for v in sums.values()), float(np.log1p(hits)),
            float(np.log1p(1000 * hits / (words + 50))), most, float(hits > 0)]


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts: tuple[Counter, Counter] = (Counter(), Counter())
    for batch in batches:
        for text, label in zip(batch.column(0), batch.column(1).to_pylist(), strict=True):
            words = set(TOKEN.findall(text.as_py().lower()))
            counts[label].update(words | {w[:n] + "*" for w in words for n in STEMS if len(w) >= n})
    for label, found in enumerate(counts):
        yield pa.RecordBatch.from_arrays([pa.array(list(found), pa.string()), pa.array([label] * len(found), pa.int32()),
                                          pa.array(list(found.values()), pa.int64())], ["term", "label", "n"])


def _evidence(a: Column, b: Column, toxic: int, clean: int) -> Column:
    """Log-likelihood ratio of a term that ``a`` toxic and ``b`` clean documents hold, against chance."""
    part = lambda n, having, kind: F.when(n > 0, n * F.log(n * (toxic + clean) / (having * kind))).otherwise(0.0)
    held, free = a + b, toxic + clean - a - b
    return 2 * (part(a, held, toxic) + part(b, held, clean) + part(toxic - a, free, toxic) + part(clean - b, free, clean))


def _least_purity(a: Column, b: Column, z: float = 2.0) -> Column:
    """Lower confidence bound (Wilson) of the share of toxic documents among those with a term."""
    n, p = a + b, a / (a + b)
    return (p + z * z / (2 * n) - z * F.sqrt(p * (1 - p) / n + z * z / (4 * n * n))) / (1 + z * z / n)


def learn_terms(sample: DataFrame) -> dict[str, float]:
    """Words and stems (marked *) that are typical of toxic documents, with their log odds.

    A term must be too frequent in toxic documents for chance, which needs no
    clean document that holds it.  Of terms that cover the same words the
    purest is taken, and the longest of equally pure ones, so that a stem
    does not bring in harmless words.
    """
    sizes = dict(sample.groupBy("label").count().collect())
    toxic, clean = sizes.get(1, 0), sizes.get(0, 0)
    counts = (sample.select("text", "label").mapInArrow(_count_terms, "term string, label int, n long").groupBy("term")
              .agg(F.sum(F.when(F.col("label") == 1, F.col("n")).otherwise(0)).alias("a"),
                   F.sum(F.when(F.col("label") == 0, F.col("n")).otherwise(0)).alias("b")))
    a, b = F.col("a"), F.col("b")
    odds = F.log((a + 0.5) / (toxic - a + 0.5)) - F.log((b + 0.5) / (clean - b + 0.5))
    rated = (counts.filter("a >= 5").withColumn("odds", odds).withColumn("evidence", _evidence(a, b, toxic, clean))
             .filter((F.col("odds") >= 1.5) & (F.col("evidence") >= LEAST_EVIDENCE))
             .orderBy(_least_purity(a, b).desc(), F.char_length("term").desc(), "term").limit(LARGEST_LEXICON).collect())
    terms: dict[str, float] = {}
    for row in rated:
        term, own = row["term"], row["term"].rstrip("*")
        covered = any(own[:n] + "*" in terms for n in STEMS)
        if not covered and not (term != own and any(t.startswith(own) for t in terms)):
            terms[term] = row["odds"]
    return terms


def score_toxicity(docs: DataFrame, sample: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Add to every document its toxicity score (0 to 1) and hits (insults and threats in clauses that attack).

    ``sample`` holds the labelled documents to learn from (id, text, label), a
    bounded number.  The score is at least 0.5 for documents judged toxic.
    Null and empty texts have no hits and the lowest evidence.  Without
    labels of both kinds every score is 0.  Rows: (id_col, score, hits).
    """
    sample = sample.select("text", "label")
    terms = learn_terms(sample)

    def features(texts: pd.Series) -> list[list[float]]:
        lexicon, grammar = Lexicon(terms), clause_grammar()
        return [clause_features(t or "", lexicon, grammar) for t in texts]

    rated = F.pandas_udf(lambda texts: pd.Series(features(texts)), T.ArrayType(T.DoubleType()))
    fitted = np.array([(r["label"], *r["x"]) for r in sample.select("label", rated("text").alias("x")).collect()])
    model = None
    if len(fitted) and 0 < fitted[:, 0].mean() < 1:
        weights = fit_logistic(fitted[:, 1:], fitted[:, 0])
        margins = fitted[:, 1:] @ weights[:-1]
        # A text in which nothing was found is never judged toxic.
        silent = float(np.array(clause_features("", Lexicon(terms), clause_grammar())) @ weights[:-1])
        model = weights[:-1], max(best_cut(margins, fitted[:, 0]), silent + 1e-3)

    def judge(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        lexicon, grammar = Lexicon(terms), clause_grammar()
        for texts in batches:
            x = np.array([clause_features(t or "", lexicon, grammar) for t in texts]).reshape(len(texts), -1)
            yield pd.DataFrame({"score": sigmoid(x @ model[0] - model[1]) if model else np.zeros(len(x)),
                                "hits": np.rint(np.expm1(x[:, len(SETTINGS)])).astype(int)})

    judged = F.pandas_udf(judge, T.StructType([T.StructField("score", T.DoubleType()), T.StructField("hits", T.LongType())]), F.PandasUDFType.SCALAR_ITER)
    return docs.select(id_col, judged(F.col(text_col)).alias("_judged")).select(id_col, "_judged.score", "_judged.hits")

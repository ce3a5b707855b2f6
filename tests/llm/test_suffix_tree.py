"""Suffix-tree scores against a plain-Python tree of dictionaries, on made-up texts."""

from __future__ import annotations

import math
import random
import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from skillscope.llm import suffix_tree


def words_of(text):
    return [w.translate({c: c + 32 for c in range(65, 91)}) for w in re.findall(r"[^\x20\x09-\x0D]+", text or "")] + [None]


class PlainTree:
    """The same model with one dictionary of runs, written as its definition reads."""

    def __init__(self, texts, depth):
        self.runs = Counter()
        for text in texts:
            words = words_of(text)
            self.runs.update(tuple(words[i:i + k]) for k in range(1, depth + 2) for i in range(len(words) - k + 1))
        self.single = {r[0]: n for r, n in self.runs.items() if len(r) == 1}
        self.total = sum(self.single.values())
        self.depth = depth
        self.next = defaultdict(dict)
        for run, n in self.runs.items():
            if n >= 2 and len(run) > 1:
                self.next[run[:-1]][run[-1]] = n
        self.states = set()
        for context in sorted(self.next, key=len):
            if self.gain(context) > len(self.next[context]) * math.log(len(self.single) + 1):
                self.states.add(context)

    def gain(self, context):
        n, seen = self.runs[context], self.next[context]
        usual = {w: self.p(context[1:], w) for w in seen}
        left = n - sum(seen.values())
        gain = sum(k * math.log(k / (n * usual[w])) for w, k in seen.items())
        return gain + (left * math.log(left / (n * (1 - sum(usual.values())))) if left else 0)

    def p(self, context, word):
        """The probability of a word behind a context, from its longest state."""
        while context and context not in self.states:
            context = context[1:]
        if not context:
            return (self.single.get(word, 0) + 0.5) / (self.total + 0.5 * (len(self.single) + 1))
        n, seen, smooth = self.runs[context], self.next[context], suffix_tree.SMOOTHING
        below = self.p(context[1:], word)
        if word in seen:
            return (seen[word] + smooth * below) / (n + smooth)
        usual = sum(self.p(context[1:], w) for w in seen)
        return below * (n - sum(seen.values()) + smooth * (1 - usual)) / (n + smooth) / (1 - usual)

    def score(self, text):
        words = words_of(text)
        return sum(math.log10(self.p(tuple(words[max(0, i - self.depth):i]), w)) for i, w in enumerate(words))


def made_up_texts():
    rng = random.Random(1)
    names = ["w%d" % i for i in range(60)]
    phrases = [["red", "Green", "blue", "stone"], ["green", "blue", "sea"], ["one", "two", "one", "two", "three"]]
    texts = [None, "", " \n ", "same " * 40, "é É", "never-seen"]
    for _ in range(120):
        words = []
        while len(words) < 30:
            words += rng.choice(phrases) if rng.random() < 0.3 else [rng.choice(names)]
        texts.append(" ".join(words))
    return texts + texts[6:12]


@pytest.mark.parametrize("depth", [1, 3])
def test_scores_match_a_plain_tree(spark, monkeypatch, depth):
    monkeypatch.setattr(suffix_tree, "BLOCK_BYTES", 2000)
    texts = made_up_texts()
    docs = spark.createDataFrame([(i, t, i, "x") for i, t in enumerate(texts)], "doc_id long, text string, n long, block string")
    tree = PlainTree([t for i, t in enumerate(texts) if i % 5], depth)
    assert len(tree.states) > 3 and (depth == 1 or any(len(s) > 1 for s in tree.states))
    for context in tree.states:  # every distribution adds up to one, unseen words together counting as one
        assert math.isclose(sum(tree.p(context, w) for w in [*tree.single, "unseen"]), 1)
    found = {r["doc_id"]: r for r in suffix_tree.score_texts(docs.repartition(3), F.col("doc_id") % 5 > 0, depth).collect()}
    for i, text in enumerate(texts):
        words, row = words_of(text), found[i]
        assert (row["n_tokens"], row["n_known"], row["train_tokens"]) == (
            len(words), sum(w in tree.single for w in words), tree.total)
        assert math.isclose(row["base_score"], sum(math.log10(tree.p((), w)) for w in words), rel_tol=1e-9)
        assert math.isclose(row["score"], tree.score(text), rel_tol=1e-9)
    held_out = [found[i] for i in range(len(texts)) if i % 5 == 0]
    assert sum(r["score"] for r in held_out) > sum(r["base_score"] for r in held_out) + 50


def test_without_learning_texts_and_without_rows(spark):
    docs = spark.createDataFrame([(1, "a b"), (2, None)], "doc_id long, text string")
    assert [r["score"] for r in suffix_tree.score_texts(docs, F.lit(None).cast("boolean")).collect()] == [0, 0]
    assert suffix_tree.score_texts(docs.limit(0), F.lit(True)).count() == 0


def test_a_text_found_twice_is_told_apart_in_a_corpus_of_any_size(spark):
    rng = random.Random(3)
    words = lambda n: " ".join("w%d" % rng.randrange(3000) for _ in range(n))
    twice = words(50)
    for others in (20, 400):
        docs = spark.createDataFrame([(0, twice), (1, twice), *((i + 2, words(50)) for i in range(others))], "doc_id long, text string")
        found = suffix_tree.score_texts(docs, F.lit(True)).orderBy("doc_id").collect()
        assert all(r["score"] > r["base_score"] / 4 for r in found[:2])
        assert all(r["score"] < r["base_score"] / 2 for r in found[2:])

"""Operators on small corpora that the tests build, against plain-Python results.

All texts, credentials included, are made up for the tests.
"""

from __future__ import annotations

import os
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from skillscope.llm import (components, labelled, line_dedup, mixing, near_dedup, packing, quality_classifier,
                            quality_rules, secrets, span_dedup, toxicity, vector_dedup)

WORDS = [a + b + c for a in "bdfgklmnprst" for b in "aeiou" for c in "lmnrst"]
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, n long, key string"


def prose(rng: random.Random, words: int) -> str:
    """Sentences of random words."""
    out = []
    while words > 0:
        n = min(words, rng.randint(5, 12))
        out.append(" ".join(rng.choice(WORDS) for _ in range(n)).capitalize() + ".")
        words -= n
    return " ".join(out)


def corpus(spark, texts, repeat=()):
    rows = [(i, t, None if i % 7 == 3 else "en", "s%d" % (i % 3), len(t or ""), i, None) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows + [rows[i] for i in repeat], SCHEMA).repartition(3)


ODD = [None, "", " \n\t ", "word", "same same same same same same", "é" * 50, "long " * 30_000]


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(1)
    return ODD + [prose(rng, rng.randint(60, 200)) for _ in range(40)]


def test_components_match_union_find(spark):
    rng = random.Random(2)
    links = [(rng.randrange(200), rng.randrange(200)) for _ in range(120)] + [(5, 5), (None, 3)]
    least = {i: i for i in range(200)}
    for _ in range(200):
        for a, b in links:
            if a is not None:
                least[a] = least[b] = min(least[a], least[b])
    found = {r["id"]: r["component_id"] for r in components.connected_components(
        spark.createDataFrame(links, "a long, b long")).collect()}
    assert all(found.get(i, i) == c for i, c in least.items())
    assert components.connected_components(spark.createDataFrame([], "a long, b long")).count() == 0


def test_near_duplicates_keep_one_of_each_group(spark, texts):
    rng = random.Random(3)
    base = texts[-1].split()
    edited = [" ".join([*base[:k], "edited", *base[k + 1:]]) for k in rng.sample(range(len(base)), 6)]
    moved = " ".join(base[len(base) // 2:] + base[:len(base) // 2])
    docs = corpus(spark, [*texts, *edited, texts[-2].upper()])
    rows = {r["doc_id"]: r for r in near_dedup.near_duplicate_groups(docs).collect()}
    n = len(texts)
    assert {rows[i]["group_id"] for i in range(n, n + 6)} == {n - 1}
    assert rows[n + 6]["class_id"] == n - 2 and not rows[n + 6]["kept"]
    assert all(rows[i]["kept"] and rows[i]["n_links"] == 0 for i in range(n - 2))
    grams = lambda t: near_dedup.shingles(np.array([hash(w) & 0xFFFFFFFF for w in t.split()], np.uint64), 5)
    assert near_dedup.aligned_similarity(grams(" ".join(base)), grams(edited[0]), 0.8) >= 0.8
    assert near_dedup.aligned_similarity(grams(" ".join(base)), grams(moved), 0.8) < 0.8
    assert near_dedup.near_duplicate_groups(docs.limit(0)).count() == 0


def test_variants_of_one_text_are_grouped_as_by_aligning_all_pairs(spark):
    rng = np.random.default_rng(5)
    base = rng.integers(0, 10**6, 150)
    texts = []
    for i in range(70):
        own = base.copy()
        for at in rng.choice(150, int(rng.integers(1, 9)), replace=False):
            own[at] = rng.integers(0, 40) if i % 2 else rng.integers(0, 10**6)
        texts.append(own)
        if i % 7 == 0:  # a neighbour that few others are near to
            texts.append(np.concatenate([own[:140], rng.integers(0, 10**6, 12)]))
    grams = [near_dedup.shingles(t.astype(np.uint64), 5) for t in texts]
    group = list(range(len(texts)))
    for i in range(len(texts)):
        for j in range(i):
            if group[i] != group[j] and near_dedup.aligned_similarity(grams[i], grams[j], 0.8) >= 0.8:
                low, high = sorted((group[i], group[j]))
                group = [low if g == high else g for g in group]
    assert 1 < len(set(group)) < len(texts)
    docs = spark.createDataFrame([(i, " ".join(map(str, t))) for i, t in enumerate(texts)], "doc_id long, text string")
    found = {r["doc_id"]: r["group_id"] for r in near_dedup.near_duplicate_groups(docs).collect()}
    assert [found[i] for i in range(len(texts))] == group


def test_common_lines_stay_in_the_last_document(spark, texts):
    common, rare = "A line that many documents share, word for word, again", "A line that only four documents share in this corpus"
    own = [(t or "") + "\n" + (f"  {common} \n" if i < 6 else "") + (rare if i < 4 else "") for i, t in enumerate(texts)]
    found = {r["doc_id"]: r for r in line_dedup.drop_common_lines(corpus(spark, own)).collect()}
    for i, text in enumerate(own):
        lines = text.split("\n")
        kept = [x for x in lines if not (i < 5 and x.strip() == common)]
        assert (found[i]["text"], found[i]["n_lines"], found[i]["n_dropped"]) == ("\n".join(kept), len(lines), len(lines) - len(kept))
    assert found[0]["key"] is None and found[8]["n"] == 8
    assert line_dedup.drop_common_lines(corpus(spark, own).limit(0)).count() == 0


def test_repeated_passages_go_from_later_documents(spark, texts):
    passage = prose(random.Random(4), 60)
    own = list(texts)
    for i in (20, 30, 40):
        own[i] = f"{own[i]} x{i} {passage} {prose(random.Random(i), 20)}"
    found = {r["doc_id"]: r for r in span_dedup.drop_repeated_passages(corpus(spark, own)).collect()}
    assert found[20]["text"] == own[20] and found[25]["text"] == own[25] and found[0]["text"] == ""
    for i in (30, 40):
        assert passage.split(". ")[1] not in found[i]["text"] and own[i].split(". ")[0] in found[i]["text"]
        cut = "".join(own[i][r["start"]:r["end"]] for r in found[i]["removed"])
        assert len(cut.split()) == len(passage.split())


def test_pieces_rebuild_every_document(spark, texts):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    own = [*texts, "日本語 mixed ŵith text", "a <|endoftext|> b", " " * 1_000_000, "\n" * 1_000_000]
    rows = packing.pack_documents(corpus(spark, own), path, size=256, most_open=4).collect()
    tokenizer = Tokenizer.from_file(path)
    for i, text in enumerate(own):
        pieces = sorted((r for r in rows if r["doc_id"] == i), key=lambda r: r["piece"])
        ids = np.concatenate([np.frombuffer(r["tokens"], "<u4") for r in pieces])
        assert ids.tolist() == [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        assert all(r["length"] == 256 for r in pieces[1:])
    for sequence in {r["sequence_id"] for r in rows}:
        place = 0
        for r in sorted((r for r in rows if r["sequence_id"] == sequence), key=lambda r: r["offset"]):
            assert r["offset"] == place
            place += r["length"]
        assert place <= 256
    assert packing.pack_documents(corpus(spark, own).limit(0), path).count() == 0


def test_secrets_by_owner(spark):
    live, copied = "Zk3vQ9xLw2Rt7YbN5mPc8HdJ", "Aa1Bb2Cc3Dd4Ee5Ff6Gg7Hh8"  # made-up credentials
    own = [f"see {live} here", *(f"try {copied} now {i}" for i in range(3)), "api_key = 'abc' secret: \"abcdef123\"", None, f"see {live} here"]
    found = {r["doc_id"]: r["spans"] for r in secrets.scan_secrets(corpus(spark, own, repeat=[0])).collect()}
    # A copied document is one holder; a value in different texts of several owners is an example.
    assert [(s["start"], s["end"], s["live"]) for s in found[6]] == [(4, 28, True)]
    assert {(s["start"], s["end"], s["live"]) for s in found[0]} == {(4, 28, True)}
    assert found[1] == found[2] == found[3] == found[5] == []
    assert [(s["kind"], s["start"]) for s in found[4]] == [(0, own[4].index("secret"))]


def test_text_statistics_match_a_plain_count(spark, texts):
    own = [*texts, "a b c a b c a b c", "x # y\nx # y\n\nz", "a b c d a b c"]
    rows = quality_rules.with_statistics(corpus(spark, own)).select("doc_id", "_stats.*").collect()
    for r in rows:
        text = own[r["doc_id"]] or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        windows = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
        often = Counter(windows)
        repeated = {j for i, w in enumerate(windows) if often[w] > 1 for j in (i, i + 1, i + 2)}
        lines = [x for x in text.split("\n") if x.split()]
        assert (r["n_words"], r["word_chars"], r["n_symbols"], r["n_dup_lines"], r["n_repeat_words"]) == (
            len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated))


def test_few_low_quality_rows_still_give_a_rule(spark):
    rng = random.Random(16)
    texts = [prose(rng, 80).upper() if i % 20 == 0 else prose(rng, 80) for i in range(200)]
    labels = spark.createDataFrame([(i, int(i % 20 > 0)) for i in range(200)], "doc_id long, quality int")
    kept = {r["doc_id"]: r["kept"] for r in quality_rules.judge_documents(corpus(spark, texts), labels).collect()}
    assert all(kept[i] == (i % 20 > 0) for i in range(200))


def labelled_corpus(spark, spoil):
    rng = random.Random(6)
    texts = [prose(rng, rng.randint(60, 120)) for _ in range(600)]
    bad = [i % 3 == 0 for i in range(600)]
    return corpus(spark, [spoil(t, rng) if b else t for t, b in zip(texts, bad)]), bad


def test_decision_list_finds_junk_and_spares_prose(spark):
    docs, bad = labelled_corpus(spark, lambda t, _: t.upper())
    labels = spark.createDataFrame([(i, int(not b)) for i, b in enumerate(bad)], "doc_id long, quality int")
    kept = {r["doc_id"]: r["kept"] for r in quality_rules.judge_documents(docs, labels).collect()}
    assert all(kept[i] == (not b) for i, b in enumerate(bad))
    assert quality_rules.judge_documents(docs, labels.limit(0)).filter("kept").count() == 600


@pytest.mark.parametrize("score, cut, flip", [(toxicity.score_toxicity, 0.5, False), (quality_classifier.score_quality, 0.7, True)])
def test_classifiers_on_held_out_documents(spark, score, cut, flip):
    def insult(text, rng):
        words = text.split()
        for _ in range(3):
            words.insert(rng.randrange(len(words)), rng.choice(["zzblork", "qqfrump"]))
        return " ".join(words)

    docs, bad = labelled_corpus(spark, insult)
    labels = spark.createDataFrame([(i, int(b != flip)) for i, b in enumerate(bad)], "doc_id long, label int")
    sample = labelled.labelled_sample(docs, labels, "label", 400, F.col("doc_id") % 4 > 0)
    found = {r["doc_id"]: r["score"] for r in score(docs, sample).collect()}
    right = [(found[i] >= cut) == (b != flip) for i, b in enumerate(bad) if i % 4 == 0]
    assert sum(right) >= 0.95 * len(right)
    odd = score(corpus(spark, ODD), sample).collect()
    assert len(odd) == len(ODD) and all(0 <= r["score"] <= 1 for r in odd)


def test_insults_that_no_clean_document_holds_are_learned(spark):
    # Made-up insults; the clean documents hold harmless words that begin alike.
    rng = random.Random(9)
    insults, harmless = ["zzblork", "qqfrump", "xxsnarg"], ["zzbanel", "qqfrond", "xxsnail"]
    rows = [(prose(rng, 40) + " " + insults[i % 3], 1) for i in range(45)]
    rows += [(prose(rng, 40) + (" " + harmless[i % 3] if i < 24 else ""), 0) for i in range(280)]
    lexicon = toxicity.Lexicon(toxicity.learn_terms(spark.createDataFrame(rows, "text string, label int")))
    assert [lexicon[w][0] for w in insults + harmless] == ["i"] * 3 + ["w"] * 3


def test_mixture_shares_shortage_among_siblings_first(spark):
    # Branch a has a small source; its sibling takes over before branch b does.
    rows = [(i, "w " * 10, lang, source) for i, (lang, source) in enumerate([("a", "x")] * 10 + [("a", "y")] * 90 + [("b", "z")] * 100)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")
    levels = {"lang": F.col("lang"), "source": F.col("source")}
    taken = mixing.mix_documents(docs, levels, {}, share=0.5).filter("copies > 0").groupBy("source").count()
    assert {r["source"]: r["count"] for r in taken.collect()} == {"x": 10, "y": 40, "z": 50}
    twice = mixing.mix_documents(docs, levels, {"lang": {"b": 0}}, share=0.75, epochs=2).groupBy("lang").agg(F.sum("copies").alias("n"))
    assert {r["lang"]: r["n"] for r in twice.collect()} == {"a": 150, "b": 0}
    assert mixing.mix_documents(docs.limit(0), levels, {}).count() == 0


def test_mixture_is_filled_despite_long_documents(spark):
    # Ten sources of three long documents each: every budget of 150 words ends inside a document.
    rows = [(i, "w " * 100, "a", f"s{i % 10}") for i in range(30)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")
    levels = {"lang": F.col("lang"), "source": F.col("source")}
    taken = mixing.mix_documents(docs, levels, {}, share=0.5).filter("copies > 0").groupBy("source").count().collect()
    assert sorted(r["count"] for r in taken) == [1] * 5 + [2] * 5


def test_vectors_match_all_pairs(spark):
    rng = np.random.default_rng(8)
    base = rng.normal(size=(60, 16))
    vectors = np.concatenate([base, base + rng.normal(size=(60, 16)) * 0.25, base[:5]])
    rows = [(i, [float(x) for x in v], i % 3 if i < 120 else i - 120) for i, v in enumerate(vectors)]
    rows += [(900, None, 1), (901, [0.0] * 16, 1), (902, [float("nan")] * 16, 1), (903, rows[0][1], None), (904, [None] * 16, 1), (905, [], 1)]
    docs = spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int")
    unit = vectors.astype(np.float32).astype(float)
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    label = np.array([r[2] for r in rows[:125]])
    near = (unit @ unit.T >= 0.93) & (label[:, None] == label[None, :])
    np.fill_diagonal(near, False)
    found = {r["vec_id"]: r for r in vector_dedup.near_vectors(docs).collect()}
    assert near.any() and all(found[i]["n_links"] == near[i].sum() for i in range(125))
    assert all(found[i]["component_id"] <= min(np.flatnonzero(near[i]), default=i) for i in range(125))
    assert all(found[i]["n_links"] == 0 and found[i]["kept"] for i in range(900, 906))


@pytest.mark.parametrize("clause, pattern", [
    ("I will kill you", "A"), ("he killed them", "A"), ("je vais te tuer", "A"), ("wir schlagen dich", "A"), ("you are a zzblork", "A"),
    ("zzblork that you are", "A"), ("such a zzblork", "I"), ("you are not a zzblork", "N"), ("he said you are a zzblork", "Q"),
    ("they never killed you", "N"), ("beat the eggs and hang the ham for your dinner", None), ("the photo shoot was calm", None)])
def test_clauses_match_patterns(clause, pattern):
    lexicon = toxicity.Lexicon({"zzblork": 5.0})  # a made-up insult
    symbols = "".join(lexicon[w][0] for w in clause.lower().split())
    assert toxicity.clause_pattern(toxicity.clause_grammar().run(symbols)) == pattern


def test_without_learned_insults_nothing_is_toxic_but_threats(spark):
    docs = corpus(spark, ["calm words", None, "we met"] * 5)
    sample = spark.createDataFrame([(i, "calm words", int(i == 0)) for i in range(9)], "id long, text string, label int")
    assert all(r["score"] < 0.5 for r in toxicity.score_toxicity(docs, sample).collect())

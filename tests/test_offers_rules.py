"""Offer rules: first hit per run, run folding, free-text matching, enrichment, upserts."""

from __future__ import annotations

import datetime as dt
import random
import re
import time

import pytest
import builders as b
from compare import assert_same_rows, spark_rows
from pyspark.sql import functions as F
from skillscope.functions import text as tx
from skillscope.operators import matching
from skillscope.plans import offers as op


@pytest.fixture(params=["broadcast", "shuffled"])
def lookup_mode(request, monkeypatch, spark):
    """Run each test with lookups that Spark broadcasts and with lookups that it shuffles."""
    if request.param == "shuffled":
        monkeypatch.setattr(matching, "MAX_BROADCAST_ROWS", 1)
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield request.param
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def build(spark, rows, pairs=b.ALIASES):
    return op.OfferBuild(b.responses(spark, rows), b.departments(spark), b.aliases(spark, pairs))


# Made-up aliases: words, phrases of several blanks, and phrases that begin or end with one.
NAMES = ["", "python", "sql", "sql server", "c  d", "a b c d", " x", "y ", " ", "é à"]


@pytest.mark.parametrize("names", [NAMES, NAMES[:6], NAMES[1:3]])
def test_texts_are_matched_as_by_testing_every_alias(spark, lookup_mode, names):
    texts = ["(python)", "mssql servers", "", " ", "a b c d", "a b c", "ac  d", "my x", "y z", "y", "é à é", "python sql server c  d", "x\ny "]
    docs = spark.createDataFrame(list(enumerate(texts)), "id int, text string")
    matcher = matching.TextMatcher(b.aliases(spark, [(n, f"<{n}>") for n in names]))
    found = matcher.skills(docs, ["id"], F.col("text"), F.split("text", tx.TOKEN_SPLIT, -1)).distinct().collect()
    split = lambda t: re.split(r"[\s\-/;,.()\[\]]+", t)
    expected = [(i, f"<{n}>") for i, t in enumerate(texts) for n in names if n and (n in t if " " in n else n in split(t))]
    assert sorted(tuple(r) for r in found) == sorted(expected)


def test_matching_grows_with_the_length_of_a_text_and_not_with_its_square(spark):
    docs = spark.createDataFrame([(1, "a made-up text, " * 100_000 + "sql server")], "id int, text string")
    matcher = matching.TextMatcher(b.aliases(spark))
    started = time.monotonic()
    found = matcher.skills(docs, ["id"], F.col("text"), F.split("text", tx.TOKEN_SPLIT, -1)).distinct().collect()
    assert {r["skill"] for r in found} == {"SQL", "SQL Server"}
    assert time.monotonic() - started < 60


@pytest.mark.parametrize("names", [NAMES, NAMES[1:3], NAMES[3:4], [], ["c\t d", "objective-c", "équipe", "\U0001f600 x", "ab cd"]])
def test_an_excerpt_names_the_same_skills_as_its_text(spark, names):
    rng = random.Random(5)
    parts = [n for n in [*NAMES, "c\t d", "équipe", "\U0001f600", "abcdefghij"] if n] + list("ab cdxy é\n\t-.\xa0\x85\u2003\u3000\u2019\xab")
    texts = ["", None, "\xa0", *("".join(rng.choices(parts, k=rng.randrange(1, 30))) for _ in range(600))]
    docs = spark.createDataFrame(list(enumerate(texts)), "id int, text string")
    matcher = matching.TextMatcher(b.aliases(spark, [(n, f"<{n}>") for n in names]))
    short = docs.withColumn("text", matcher.excerpt(F.col("text")))
    found = matcher.skills(short, ["id"], F.col("text"), F.split("text", tx.TOKEN_SPLIT, -1)).distinct().collect()
    split = lambda t: re.split(r"[\s\-/;,.()\[\]]+", t)
    expected = [(i, f"<{n}>") for i, t in enumerate(texts) for n in names if n and t and (n in t if " " in n else n in split(t))]
    assert sorted(tuple(r) for r in found) == sorted(expected)


def test_an_excerpt_leaves_out_what_names_nothing(spark):
    texts = ["a made-up text without names " * 1000, "made up: " * 1000 + "sql server" + " and more" * 1000]
    docs = spark.createDataFrame(list(enumerate(texts)), "id int, text string")
    matcher = matching.TextMatcher(b.aliases(spark))
    short = [r[0] for r in docs.orderBy("id").select(matcher.excerpt(F.col("text"))).collect()]
    assert short[0] == "" and "sql server" in short[1] and len(short[1]) < 100


def test_only_places_that_may_name_a_skill_leave_their_text(spark):
    texts = ["a made-up text without names " * 1000, "made up: " * 1000 + "sql server"]
    docs = spark.createDataFrame(list(enumerate(texts)), "id int, text string")
    matcher = matching.TextMatcher(b.aliases(spark))
    places = matcher.places(docs, ["id"], F.col("text"), F.split("text", tx.TOKEN_SPLIT, -1)).collect()
    assert {r["id"] for r in places} == {1} and len(places) == 2


@pytest.mark.parametrize("title,skills", [
    ("Python/SQL (py)", {"Python", "SQL"}),
    ("Microsoft SQL Server", {"SQL", "SQL Server"}),
    ("Node.js", {"JavaScript"}),
    ("langage COBOL", {"C", "COBOL"}),
    ("C++, python", {"C++", "Python"}),
    ("python: requis", set()),
    ("CI/CD", set()),
])
def test_free_text_matching(spark, lookup_mode, title, skills):
    links = build(spark, [(1, 1, 0, 0, [b.hit("a", title=title)])]).links()
    assert {r["skill"] for r in links.collect()} == skills


def test_phrase_may_span_title_and_description(spark, lookup_mode):
    links = build(spark, [(1, 1, 0, 0, [b.hit("a", title="Expert SQL", desc="Server admin")])]).links()
    assert {r["skill"] for r in links.collect()} == {"SQL", "SQL Server"}


def test_first_hit_per_run_by_keyword_then_position(spark, lookup_mode):
    rows = [(1, 1, 1, 0, [b.hit("a", title="second keyword")]),
            (2, 1, 0, 0, [b.hit("x"), b.hit("a", title="first keyword")]),
            (3, 1, 0, 0, [b.hit(""), b.hit(None)])]
    got = build(spark, rows).batches.select("run_id", "external_id", "title", "position").collect()
    assert sorted((r["external_id"], r["title"], r["position"]) for r in got) == [
        ("a", "first keyword", 1), ("x", "", 0)]


def test_duplicate_response_rows_are_harmless(spark, lookup_mode):
    one = [(1, 1, 0, 0, [b.hit("a", title="python")])]
    two = one + one
    assert spark_rows(build(spark, one).job_offers()) == spark_rows(build(spark, two).job_offers())


def test_runs_fold_in_order(spark, lookup_mode):
    rows = [(1, 1, 0, 0, [b.hit("a", title="Old", commune="75001", salary="Annuel de 1 Euros à 2 Euros",
                                 company="A", date="2025-01-01T00:00:00Z")]),
            (2, 2, 0, 0, [b.hit("a", title="New", commune="69001", salary=None, company="B",
                                 date="2025-02-01T00:00:00Z")])]
    (row,) = build(spark, rows).job_offers().collect()
    assert row["title"] == "New" and row["company"] == "A" and row["dept_code"] == "75"
    assert row["dept_population"] == 1_800_000
    assert row["salary_min"] is None and row["salary_max"] is None
    assert row["published_at"] == dt.datetime(2025, 1, 1)


def test_population_lookup(spark, lookup_mode):
    rows = [(1, 1, 0, 0, [b.hit("a", commune="75112"), b.hit("b", commune="97411"),
                          b.hit("c", commune="2A004"), b.hit("d", commune="23001"),
                          b.hit("e", commune="")])]
    got = {r["external_id"]: (r["dept_code"], r["dept_population"])
           for r in build(spark, rows).job_offers().collect()}
    assert got == {"a": ("75", 2_119_412), "b": ("97", None), "c": ("2A", None),
                   "d": ("23", 0), "e": (None, None)}


def test_unmatched_offers_per_run(spark, lookup_mode):
    rows = [(1, 1, 0, 0, [b.hit("a", title="rien"), b.hit("b", title="python")]),
            (2, 2, 0, 0, [b.hit("a", title="python"), b.hit("c", title=None)])]
    got = sorted(tuple(r) for r in build(spark, rows).unmatched().collect())
    assert got == [(1, "a", "rien"), (2, "c", "")]


def test_links_only_accumulate(spark, lookup_mode):
    rows = [(1, 1, 0, 0, [b.hit("a", title="python")]), (2, 2, 0, 0, [b.hit("a", title="docker")])]
    build_ = build(spark, rows)
    target = build_.runs(last=1).links()
    batch = build_.runs(first=2).links()
    merged = {tuple(r) for r in op.insert_ignore(target, batch).collect()}
    assert merged == {("a", "Python"), ("a", "Docker")}


def test_upsert_updates_only_the_four_columns(spark, lookup_mode):
    rows = [(1, 1, 0, 0, [b.hit("a", title="T1", commune="75001", company="A"),
                          b.hit("b", title="B", commune="69001")]),
            (2, 2, 0, 0, [b.hit("a", title="T2", commune="69002", company="Z",
                                 salary="Annuel de 10 Euros à 20 Euros"),
                          b.hit("c", title="C")])]
    build_ = build(spark, rows)
    merged = op.offers_upsert_batch(build_.runs(last=1).job_offers(), build_.runs(first=2).batch_rows())
    got = {r["external_id"]: r for r in merged.collect()}
    assert set(got) == {"a", "b", "c"}
    assert (got["a"]["title"], got["a"]["company"], got["a"]["dept_code"]) == ("T2", "A", "75")
    assert (got["a"]["dept_population"], got["a"]["salary_min"]) == (1_800_000, 10)
    assert got["b"]["title"] == "B" and got["c"]["title"] == "C"
    assert_same_rows(spark_rows(merged), spark_rows(build_.job_offers()))


def test_result_does_not_depend_on_partitioning(spark, sf001):
    from skillscope.sources.raw import RawTables
    raw = RawTables(spark, sf001)
    one = op.OfferBuild(raw.offer_responses.coalesce(1), raw.departments, raw.skill_aliases)
    many = op.OfferBuild(raw.offer_responses.repartition(7), raw.departments, raw.skill_aliases)
    assert_same_rows(spark_rows(one.job_offers()), spark_rows(many.job_offers()))
    assert_same_rows(spark_rows(one.links()), spark_rows(many.links()))


def test_every_offer_is_linked_or_unmatched(spark, sf001):
    from skillscope.sources.raw import RawTables
    raw = RawTables(spark, sf001)
    build_ = op.OfferBuild(raw.offer_responses, raw.departments, raw.skill_aliases)
    batches = build_.batches.select("run_id", "external_id")
    linked = build_.matches.select("run_id", "external_id").distinct()
    unmatched = build_.unmatched().select("run_id", "external_id")
    assert batches.count() == linked.count() + unmatched.count()
    assert linked.join(unmatched, ["run_id", "external_id"]).count() == 0

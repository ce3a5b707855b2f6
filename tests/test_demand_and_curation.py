"""Skill pairs, course portfolio, dictionary candidates and survey growth against plain-Python versions.

All skills, courses and answers are made up for the tests.
"""

from __future__ import annotations

import random
import re
from collections import Counter
from itertools import combinations

import builders as b
import pytest
from compare import assert_same_rows, spark_rows
from pyspark.sql import functions as F

from skillscope.functions import text as tx
from skillscope.plans import curation, demand, surveys
from skillscope.plans.offers import OfferBuild
from skillscope.sources.raw import RawTables


def test_pairs_of_the_small_example(spark):
    links = [(f"o{i}", "A") for i in range(5)] + [(f"o{i}", "B") for i in (0, 1, 2, 8)] + [(f"o{i}", "C") for i in (5, 6, 7, 9)]
    found = demand.asked_together(spark.createDataFrame(links, "external_id string, skill string")).collect()
    assert [tuple(r) for r in found] == [("A", "B", 3, 0.6, 0.75, 1.5)]
    assert demand.asked_together(spark.createDataFrame([], "external_id string, skill string")).count() == 0


def test_pairs_match_a_plain_count(spark, sf001):
    raw = RawTables(spark, sf001)
    links = OfferBuild(raw.offer_responses, raw.departments, raw.skill_aliases).links()
    own = {}
    for r in links.collect():
        own.setdefault(r["external_id"], set()).add(r["skill"])
    single = Counter(s for skills in own.values() for s in skills)
    pairs = Counter(p for skills in own.values() for p in combinations(sorted(skills), 2))
    expected = [(x, y, n, n / single[x], n / single[y], n * len(own) / (single[x] * single[y])) for (x, y), n in pairs.items()]
    assert_same_rows(spark_rows(demand.asked_together(links)), expected)


def plain_portfolio(courses, taught_by, wanted):
    done, rows, total = set(), [], sum(wanted.values())
    while True:
        gain = {u: sum(wanted.get(s, 0) for s in taught_by.get(u, set()) - done) for u in courses}
        url = min(courses, key=lambda u: (-gain[u], courses[u] is None, courses[u] or 0, u))
        if not gain[url]:
            return rows
        new = sorted(s for s in taught_by[url] - done if s in wanted)
        done |= set(new)
        rows.append((len(rows) + 1, url, url.upper(), new, gain[url], sum(wanted[s] for s in done) / total))


@pytest.mark.parametrize("at_once", [1, 3, 500])
def test_every_pick_is_the_best_course_left(spark, at_once):
    rng = random.Random(6)
    wanted = {f"s{i}": rng.randint(1, 4) for i in range(14)}
    courses = {f"c{i:02}": rng.choice([None, 3, 6]) for i in range(25)}
    taught_by = {u: set(rng.sample([*wanted, "unwanted"], rng.randint(1, 4))) for u in list(courses)[:-2]}
    links = spark.createDataFrame([(f"{s}-{i}", s) for s, n in wanted.items() for i in range(n)], "external_id string, skill string")
    trainings = spark.createDataFrame([(u, u.upper(), d) for u, d in courses.items()], "url string, title string, duration_months int")
    skills = spark.createDataFrame([(u, s) for u, own in taught_by.items() for s in own], "url string, skill string")
    found = [(*r[:3], list(r[3]), *r[4:]) for r in demand.portfolio(trainings, skills, links, at_once).collect()]
    assert found == plain_portfolio(courses, taught_by, wanted)


def edits(x, y):
    row = list(range(len(y) + 1))
    for i, c in enumerate(x, 1):
        last, row[0] = row[0], i
        for j, d in enumerate(y, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (c != d))
    return row[-1]


@pytest.mark.parametrize("slice_names", [curation.SLICE_NAMES, 7])
def test_nearest_names_equal_a_scan_over_all(spark, monkeypatch, slice_names):
    monkeypatch.setattr(curation, "SLICE_NAMES", slice_names)
    rng = random.Random(7)
    word = lambda most: "".join(rng.choice("abcé 日😀") for _ in range(rng.randint(1, most)))
    names, values = sorted({word(8) for _ in range(40)}), sorted({word(14) for _ in range(60)} | {"x" * 40})
    found = curation.nearest_names(spark.createDataFrame([(v,) for v in values], "value string"),
                                   spark.createDataFrame([(n,) for n in names], "name string")).collect()
    expected = {v: min((edits(v, n), n) for n in names) for v in values}
    assert {r["value"]: (r["distance"], r["closest"]) for r in found} == expected


def test_candidates_of_a_landing_folder(spark, sf001):
    raw = RawTables(spark, sf001)
    aliases = {r["alias"] for r in raw.skill_aliases.collect()}
    rows = curation.dictionary_candidates(spark, sf001).collect()
    values = [r["value"] for r in rows]
    assert rows and len(set(values)) == len(values) and not aliases & set(values)
    assert [(-r["mentions"], r["value"]) for r in rows] == sorted((-r["mentions"], r["value"]) for r in rows)
    tokens = surveys.multivalue_explode(spark, sf001).withColumn("value", F.lower(tx.strip_ws(F.col("token")))).groupBy("value").count()
    counts = {r["value"]: r["count"] for r in tokens.collect()}
    for r in rows:
        if "courses" not in r["sources"]:
            assert r["mentions"] == counts[r["value"]]
    assert next(r for r in rows if r["value"] == "bash/shell (all shells)")["named_skills"] == ["Bash"]


def test_growth_compares_shared_questions_of_neighbouring_editions(spark):
    line = lambda year, i, **cells: {"source_file": f"archive/made_up_{year}.csv", "ResponseId": str(i), **cells}
    rows = [line(2021, i, LanguageHaveWorkedWith="Python;py" if i < 3 else None) for i in range(10)]
    rows += [line(2023, i, LanguageHaveWorkedWith="python" if i < 5 else "SQL", MiscTechHaveWorkedWith="Docker") for i in range(19)]
    rows += [rows[-1]]  # a repeated line is one more respondent
    rows += [line(2024, i, MiscTechHaveWorkedWith="Docker;Python" if i else None) for i in range(4)]
    build = surveys.SurveyBuild(b.survey(spark, rows), b.aliases(spark))
    found = {(r["skill"], r["year"]): tuple(r)[2:] for r in surveys.usage_growth(build.lines, build.aliases).collect()}
    expected = {("Python", 2023): (2021, 0.3, 0.25, -0.05), ("SQL", 2023): (2021, 0, 0.75, 0.75),
                ("Docker", 2024): (2023, 1, 0.75, -0.25), ("Python", 2024): (2023, 0, 0.75, 0.75)}
    assert found.keys() == expected.keys()
    for key, values in expected.items():
        assert found[key] == pytest.approx(values)


def test_skills_of_more_survey_lines_are_grouped_by_more_tasks(spark, monkeypatch):
    # Made-up answers.
    rows = [{"source_file": f"archive/devsurvey_{year}_public.csv", "ResponseId": str(i), "LanguageHaveWorkedWith": "Python;py"}
            for year in (2022, 2023) for i in range(30)]
    build = surveys.SurveyBuild(b.survey(spark, rows), b.aliases(spark))
    monkeypatch.setattr(surveys, "LINES_PER_TASK", 2)
    growth = surveys.usage_growth(build.lines, build.aliases)
    plan = growth._jdf.queryExecution().toString()
    assert re.search(r"hashpartitioning\(ResponseId#\d+, 30\), REPARTITION_BY_NUM", plan)
    assert [tuple(r) for r in growth.collect()] == [("Python", 2023, 2022, 1.0, 1.0, 0.0)]

"""Survey rules: the two aggregations, tokens per edition, unknown tokens, file profile.

The survey lines built here are made up for the tests.
"""

from __future__ import annotations

import pytest

import builders as b
from skillscope.operators import matching
from skillscope.plans import surveys as sv

LATEST = "latest/devsurvey_2025_public.csv"
ARCHIVE = "archive/devsurvey_2023_public.csv"


@pytest.fixture(params=["broadcast", "shuffle"])
def lookup_mode(request, monkeypatch):
    """Run each test with the dictionary broadcast and with it joined by a shuffle."""
    if request.param == "shuffle":
        monkeypatch.setattr(matching, "MAX_BROADCAST_ROWS", 0)
    return request.param


def lines(source, with_copy=False):
    rows = [
        {"source_file": source, "ResponseId": "1", "LanguageHaveWorkedWith": "Python;py",
         "DatabaseHaveWorkedWith": "SQL", "ConvertedCompYearly": "100"},
        {"source_file": source, "ResponseId": "2", "LanguageHaveWorkedWith": "python;Go",
         "ConvertedCompYearly": "400"},
        {"source_file": source, "ResponseId": "3", "LanguageHaveWorkedWith": "Python;",
         "DatabaseHaveWorkedWith": "NA", "ConvertedCompYearly": "NA"},
    ]
    return rows + rows[:1] if with_copy else rows


def stats(df):
    return {r["skill"]: (r["usage_count"], r["avg_salary_usd"]) for r in df.collect()}


def test_latest_counts_respondents(spark, lookup_mode):
    build = sv.SurveyBuild(b.survey(spark, lines(LATEST)), b.aliases(spark))
    assert stats(build.latest_stats()) == {"Python": (3, 250.0), "SQL": (1, 100.0)}


def test_archive_counts_mentions(spark, lookup_mode):
    build = sv.SurveyBuild(b.survey(spark, lines(ARCHIVE)), b.aliases(spark))
    assert stats(build.archive_stats()) == {"Python": (4, 200.0), "SQL": (1, 100.0)}


def test_repeated_line_counts_again(spark, lookup_mode):
    build = sv.SurveyBuild(b.survey(spark, lines(LATEST, with_copy=True)), b.aliases(spark))
    assert stats(build.latest_stats()) == {"Python": (4, 200.0), "SQL": (2, 100.0)}


def test_unknown_tokens_per_edition(spark, lookup_mode):
    rows = lines(LATEST) + lines(ARCHIVE)
    build = sv.SurveyBuild(b.survey(spark, rows), b.aliases(spark))
    latest = {(r["column"], r["token"]) for r in build.unmatched_latest().collect()}
    archive = {(r["year"], r["token"]) for r in build.unmatched_archive().collect()}
    assert latest == {("LanguageHaveWorkedWith", "go")}
    assert archive == {(2023, "go"), (2023, "na"), (2023, "")}


def test_latest_tokens_are_stripped_and_deduplicated(spark):
    rows = [{"source_file": LATEST, "ResponseId": "1",
             "LanguageHaveWorkedWith": " Python ;python;; Go ;py"}]
    build = sv.SurveyBuild(b.survey(spark, rows), b.aliases(spark))
    got = [(r["token_pos"], r["token"]) for r in build.tokens.orderBy("token_pos").collect()]
    assert got == [(0, "python"), (3, "go"), (4, "py")]


def test_archive_tokens_keep_empty_pieces(spark):
    rows = [{"source_file": ARCHIVE, "ResponseId": "1", "LanguageHaveWorkedWith": "A; B;;A"}]
    build = sv.SurveyBuild(b.survey(spark, rows), b.aliases(spark))
    got = [(r["token_pos"], r["token"]) for r in build.tokens.orderBy("token_pos").collect()]
    assert got == [(0, "a"), (1, "b"), (2, ""), (3, "a")]


def test_yearless_archive_file_is_skipped_and_profiled_out(spark):
    rows = lines(ARCHIVE) + [{"source_file": "archive/devsurvey_notes_public.csv", "ResponseId": "1",
                              "LanguageHaveWorkedWith": "Python"}]
    build = sv.SurveyBuild(b.survey(spark, rows), b.aliases(spark))
    profile = {r["source_file"]: (r["rows"], r["usable_columns"], r["missing_optional"])
               for r in sv.file_profile(build.archive).collect()}
    assert profile == {ARCHIVE: (3, 3, ["MiscTechHaveWorkedWith", "ToolsTechHaveWorkedWith"]),
                       "ALL": (3, 1, [])}


def test_archive_wins_on_a_shared_year(spark):
    rows = lines(LATEST) + [dict(r, source_file="archive/devsurvey_2025_public.csv") for r in lines(LATEST)]
    build = sv.SurveyBuild(b.survey(spark, rows), b.aliases(spark))
    assert stats(build.stats().filter("year = 2025")) == {"Python": (4, 200.0), "SQL": (1, 100.0)}


def test_respondent_count_never_exceeds_mentions(spark, sf001):
    from skillscope.sources.raw import RawTables
    raw = RawTables(spark, sf001)
    from pyspark.sql import functions as F
    latest = raw.survey_rows.filter(f"source_file = '{LATEST}'")
    latest_as_archive = latest.withColumn("source_file", F.lit("archive/devsurvey_2025_public.csv")).withColumn(
        "ToolsTechHaveWorkedWith", F.lit(None).cast("string"))
    both = latest.unionByName(latest_as_archive)
    build = sv.SurveyBuild(both, raw.skill_aliases)
    respondents = stats(build.latest_stats())
    mentions = stats(build.archive_stats())
    assert respondents and all(n <= mentions[s][0] for s, (n, _) in respondents.items())

"""Physical plans: Python runs only where HTML is walked, and no job pairs rows without a key."""

from __future__ import annotations

import contextlib
import io

import pytest

from skillscope.operators import matching
from skillscope.plans import catalog, market, offers, quality, reports, surveys

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas")
PAIRING_NODES = ("CartesianProduct", "BroadcastNestedLoopJoin")

JOBS_WITHOUT_PYTHON = {
    "offers_flatten": offers.offers_flatten,
    "offers_dedup": offers.offers_dedup,
    "skills_match_text": offers.skills_match_text,
    "unmatched_offers": offers.unmatched_offers,
    "offers_upsert": offers.offers_upsert,
    "skills_match_tokens": surveys.skills_match_tokens,
    "survey_usage_respondents": surveys.survey_usage_respondents,
    "survey_usage_mentions": surveys.survey_usage_mentions,
    "survey_file_profile": surveys.survey_file_profile,
    "jobs_search": reports.jobs_search,
    "skills_by_salary": reports.skills_by_salary,
    "market_by_department": reports.market_by_department,
    "cascade_delete": quality.cascade_delete,
}
JOBS_WITH_PAGES = {
    "catalog_cards_extract": catalog.catalog_cards_extract,
    "market_summary": market.market_summary,
    "integrity_audit": quality.integrity_audit,
}


def plan_text(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


@pytest.mark.parametrize("name", sorted(JOBS_WITHOUT_PYTHON))
def test_no_python_and_no_pairing(spark, sf0001, name):
    plan = plan_text(JOBS_WITHOUT_PYTHON[name](spark, sf0001))
    assert not [n for n in PYTHON_NODES if n in plan]
    assert not [n for n in PAIRING_NODES if n in plan]


@pytest.mark.parametrize("name", sorted(JOBS_WITH_PAGES))
def test_page_jobs_pair_nothing(spark, sf0001, name):
    plan = plan_text(JOBS_WITH_PAGES[name](spark, sf0001))
    assert not [n for n in PAIRING_NODES if n in plan]


def exchange_inputs(plan: str) -> list[str]:
    """The input column lists of every Exchange node of a formatted plan."""
    sections = plan.split("\n\n")
    return [line for sec in sections if sec.lstrip().split("\n")[0].endswith("Exchange")
            for line in sec.splitlines() if line.startswith("Input")]


def test_offer_text_is_not_shuffled(spark, sf0001):
    from skillscope.sources.raw import RawTables
    raw = RawTables(spark, sf0001)
    matcher = matching.TextMatcher(raw.skill_aliases)
    inputs = exchange_inputs(plan_text(offers.with_skills(offers.run_batches(raw.offer_responses), raw.offer_responses, matcher)))
    # A small landed table is spread over all tasks as it is read; behind that no text moves on.
    inputs = [line for line in inputs if "_extract_" not in line]
    assert any("external_id" in line and "position" in line for line in inputs)
    assert not any(name in line for line in inputs for name in ("description", "text", "_after"))


def test_scan_prunes_columns_and_pushes_filters(spark, sf0001):
    plan = plan_text(surveys.survey_csv_scan(spark, sf0001))
    assert "PushedFilters: [IsNotNull(source_file), EqualTo(source_file," in plan
    read_schema = next(line for line in plan.splitlines() if "ReadSchema" in line)
    assert "MainBranch" not in read_schema and "ToolsTechHaveWorkedWith" not in read_schema


@pytest.mark.parametrize("job", [offers.offers_dept_code, offers.salary_range_parse, offers.offers_upsert,
                                 offers.offers_dedup, reports.offers_by_location, reports.market_by_department])
def test_jobs_without_skills_read_no_offer_text(spark, sf0001, job):
    schemas = [line for line in plan_text(job(spark, sf0001)).splitlines() if "ReadSchema" in line and "resultats" in line]
    assert schemas and not any("description" in line for line in schemas)

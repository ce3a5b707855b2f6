"""Every job that plain SQL can state is compared with its DuckDB statement."""

from __future__ import annotations

from functools import partial

import pytest

from compare import assert_same_rows, duck, duck_rows, spark_rows
from skillscope.plans import departments, lookups, market, offers, quality, reports, surveys, warehouse
from skillscope.plans.sql import load_all
from skillscope.streaming import offers_stream

JOBS = {
    "offers_json_scan": offers.offers_json_scan,
    "offers_flatten": offers.offers_flatten,
    "offers_dept_code": offers.offers_dept_code,
    "salary_range_parse": offers.salary_range_parse,
    "text_tokenize": offers.text_tokenize,
    "offers_enrich_population": offers.offers_enrich_population,
    "offers_dedup": offers.offers_dedup,
    "skills_match_text": offers.skills_match_text,
    "unmatched_offers": offers.unmatched_offers,
    "offers_load": warehouse.offers_load,
    "offers_stream_ingest": offers_stream.offers_stream_ingest,
    "offers_upsert": offers.offers_upsert,
    "links_insert_ignore": offers.links_insert_ignore,
    "best_paid_offers": reports.best_paid_offers,
    "skills_by_salary": reports.skills_by_salary,
    "offers_by_location": reports.offers_by_location,
    "market_by_department": reports.market_by_department,
    "jobs_search": partial(reports.jobs_search, skill="%sql%", dept_code="75", limit=200),
    "cascade_delete": quality.cascade_delete,
    "offers_purge": quality.offers_purge,
    "survey_csv_scan": surveys.survey_csv_scan,
    "survey_archive_scan": surveys.survey_archive_scan,
    "survey_union_years": surveys.survey_union_years,
    "survey_salary_coerce": surveys.survey_salary_coerce,
    "survey_unpivot": surveys.survey_unpivot,
    "multivalue_explode": surveys.multivalue_explode,
    "skills_match_tokens": surveys.skills_match_tokens,
    "unmatched_survey_latest": surveys.unmatched_survey_latest,
    "unmatched_survey_archive": surveys.unmatched_survey_archive,
    "survey_usage_respondents": surveys.survey_usage_respondents,
    "survey_usage_mentions": surveys.survey_usage_mentions,
    "survey_latest_load": warehouse.survey_latest_load,
    "survey_archive_load": warehouse.survey_archive_load,
    "survey_stats_load": warehouse.survey_stats_load,
    "survey_stats_upsert": surveys.survey_stats_upsert,
    "skill_yearly_trend": reports.skill_yearly_trend,
    "salary_usd_to_eur": market.salary_usd_to_eur,
    "survey_file_profile": surveys.survey_file_profile,
    "departments_scan": departments.departments_scan,
    "departments_stats": departments.departments_stats,
    "departments_top": departments.departments_top,
    "department_lookup": departments.department_lookup,
    "departments_upsert": departments.departments_upsert,
    "departments_load": warehouse.departments_load,
    "alias_dictionary_scan": lookups.alias_dictionary_scan,
    "skill_demand_by_run": reports.skill_demand_by_run,
    "skill_salary_by_department": reports.skill_salary_by_department,
}
ORDERED = {"skill_demand_by_run", "skill_salary_by_department", "best_paid_offers", "skills_by_salary", "offers_by_location", "market_by_department",
           "jobs_search", "skill_yearly_trend", "departments_scan", "departments_top"}
STATEMENTS = load_all()


def test_every_statement_has_a_job():
    assert set(STATEMENTS) == set(JOBS)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(JOBS))
def test_job_matches_sql(spark, data_root, name, folder):
    base = str(data_root / folder)
    df = JOBS[name](spark, base)
    cols, expected = duck_rows(duck(base), STATEMENTS[name])
    assert [c.lower() for c in df.columns] == [c.lower() for c in cols]
    assert_same_rows(spark_rows(df), expected, ordered=name in ORDERED)

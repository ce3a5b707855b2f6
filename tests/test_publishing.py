"""Standing reports come from one release of the warehouse, whatever is loaded later."""

from __future__ import annotations

import builders as b
import pytest
from compare import spark_rows

from skillscope.plans import publishing, reports
from skillscope.plans.warehouse import Warehouse
from skillscope.sources.raw import RawTables


def test_reports_change_with_the_next_refresh_only(spark, sf0001, tmp_path):
    raw = RawTables(spark, sf0001)
    wh = Warehouse(spark, str(tmp_path))
    with pytest.raises(ValueError, match="released"):
        wh.released()
    wh.refresh(raw)
    first = {name: spark_rows(df.orderBy("rank")) for name, df in publishing.publish_reports(wh).items()}
    # An offer that lands later, made up for the test.
    late = b.responses(spark, [(10**6, 9, 0, 0, [b.hit("late", title="python", commune="75001", date="2026-01-01T00:00:00Z")])])
    wh.load_offers(late, raw.departments, raw.skill_aliases)
    assert wh.table("job_offers").count() == wh.released().table("job_offers").count() + 1
    assert {name: spark_rows(df.orderBy("rank")) for name, df in publishing.publish_reports(wh).items()} == first
    with pytest.raises(ValueError, match="release"):
        wh.released().load_departments(raw.departments)
    wh.refresh(raw)
    assert publishing.publish_reports(wh)["jobs_search"].orderBy("rank").first()["external_id"] == "late"

    plain = {"skills_list": reports.skills_list, "market_top_skills": reports.market_top_skills, "trainings_list": reports.trainings_list,
             "market_by_department": reports.market_by_department, "survey_top_skills": reports.survey_top_skills, "jobs_search": reports.jobs_search}
    for name, job in plain.items():
        assert [r[0] for r in first[name]] == list(range(1, len(first[name]) + 1))
        assert [r[1:] for r in first[name]] == spark_rows(job(spark, sf0001))

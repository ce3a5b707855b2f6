"""Warehouse runs: replays add no rows, only the reject log grows, a rerun gives the same tables."""

from __future__ import annotations

import tempfile

import pytest
from compare import assert_same_rows, spark_rows
from skillscope.plans.warehouse import Warehouse
from skillscope.sources.raw import RawTables

TABLES = ["departments", "job_offers", "job_offer_skills", "skills", "survey_stats", "trainings",
          "training_skills", "market_summary"]


def snapshot(wh):
    return {t: spark_rows(wh.table(t)) for t in TABLES}


def test_replay_changes_no_table_and_appends_rejects(spark, sf0001):
    raw = RawTables(spark, sf0001)
    wh = Warehouse(spark, tempfile.mkdtemp(prefix="wh-", dir="/tmp"))
    counts = {r["table_name"]: r["row_count"] for r in wh.refresh(raw).collect()}
    first = snapshot(wh)
    assert counts["job_offers"] == len(first["job_offers"]) > 0
    again = {r["table_name"]: r["row_count"] for r in wh.refresh(raw).collect()}
    second = snapshot(wh)
    for t in TABLES:
        assert_same_rows(second[t], first[t])
    assert again["rejects"] == 2 * counts["rejects"]


def test_refresh_writes_every_table_once_and_reports_read_it(spark, sf0001):
    from skillscope.plans import reports
    raw = RawTables(spark, sf0001)
    wh = Warehouse(spark, tempfile.mkdtemp(prefix="wh-", dir="/tmp"))
    wh.refresh(raw)
    assert {t: wh.snap.versions(t) for t in TABLES} == {t: [1] for t in TABLES}
    skills, summary = wh.table("skills"), wh.table("market_summary")
    assert spark_rows(reports.list_skills(skills, summary)) == spark_rows(reports.skills_list(spark, sf0001))
    assert spark_rows(reports.find_skill(skills, summary, "%sql%")) == spark_rows(reports.skill_detail(spark, sf0001))
    assert spark_rows(reports.top_skills(skills, summary)) == spark_rows(reports.market_top_skills(spark, sf0001))


def test_unknown_source_is_an_error(spark, sf0001):
    wh = Warehouse(spark, tempfile.mkdtemp(prefix="wh-", dir="/tmp"))
    with pytest.raises(ValueError, match="jobs"):
        wh.refresh(RawTables(spark, sf0001), "jobs")


def test_single_source_touches_only_its_tables(spark, sf0001):
    raw = RawTables(spark, sf0001)
    wh = Warehouse(spark, tempfile.mkdtemp(prefix="wh-", dir="/tmp"))
    names = {r["table_name"] for r in wh.refresh(raw, "courses").collect()}
    assert names == {"trainings", "training_skills", "skills", "rejects"}
    assert wh.table("job_offers").count() == 0
    assert wh.snap.versions("departments") == []


def test_an_unfinished_write_is_ignored(spark, sf0001):
    raw = RawTables(spark, sf0001)
    root = tempfile.mkdtemp(prefix="wh-", dir="/tmp")
    wh = Warehouse(spark, root)
    wh.load_departments(raw.departments)
    raw.departments.limit(3).write.parquet(f"{root}/departments/v=2")
    spark.sparkContext._jvm.org.apache.hadoop.fs.FileSystem.getLocal(
        spark.sparkContext._jsc.hadoopConfiguration()).delete(
        spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{root}/departments/v=2/_SUCCESS"), False)
    assert wh.snap.versions("departments") == [1]
    assert wh.table("departments").count() == raw.departments.count()
    wh.load_departments(raw.departments)
    assert wh.snap.versions("departments") == [1, 3]


def test_purge_cascades_to_links(spark, sf0001):
    import datetime as dt
    raw = RawTables(spark, sf0001)
    wh = Warehouse(spark, tempfile.mkdtemp(prefix="wh-", dir="/tmp"))
    wh.load_offers(raw.offer_responses, raw.departments, raw.skill_aliases)
    before = wh.table("job_offers").count()
    n, kept = wh.purge_offers(dt.datetime(2025, 8, 31))
    assert n > 0 and kept.count() == before - n
    assert wh.table("job_offer_skills").join(kept, "external_id", "left_anti").count() == 0


def test_replaying_an_old_run_changes_nothing(spark, sf0001):
    raw = RawTables(spark, sf0001)
    wh = Warehouse(spark, tempfile.mkdtemp(prefix="wh-", dir="/tmp"))
    load = lambda run: wh.load_offers(raw.offer_responses.filter(f"run_id = {run}"), raw.departments, raw.skill_aliases)
    for run in (1, 2):
        load(run)
    before = spark_rows(wh.table("job_offers")), spark_rows(wh.table("job_offer_skills"))
    load(1)
    assert_same_rows(spark_rows(wh.table("job_offers")), before[0])
    assert_same_rows(spark_rows(wh.table("job_offer_skills")), before[1])

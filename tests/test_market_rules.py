"""Skills table and summary rules: registration, categories, top department, euros.

The small tables built here are made up for the tests.
"""

from __future__ import annotations

import datetime as dt

import builders as b
from skillscope.plans import market
from skillscope.plans.departments import stats


def test_register_keeps_existing_rows(spark):
    stored = spark.createDataFrame([("Python", "language")], "name string, category string")
    found = spark.createDataFrame([("Python",), ("Git",), ("git",), ("Git",)], "skill string")
    got = {tuple(r) for r in market.register(stored, found).collect()}
    assert got == {("Python", "language"), ("Git", "unknown"), ("git", "unknown")}


def test_last_rule_wins_and_names_match_exactly(spark):
    skills = spark.createDataFrame([("Git", "unknown"), ("Ada", "unknown"), ("git", "unknown")],
                                   "name string, category string")
    rules = spark.createDataFrame([(8, "Git", "devops"), (9, "Git", "tool"), (1, "Nobody", "x")],
                                  "rule_order int, name string, category string")
    got = {tuple(r) for r in market.categorize(skills, rules).collect()}
    assert got == {("Git", "tool"), ("Ada", "unknown"), ("git", "unknown")}


def test_top_department_is_chosen_before_the_lookup(spark):
    skills = spark.createDataFrame([("S",), ("T",), ("U",)], "name string").selectExpr(
        "name", "'unknown' AS category")
    offers = spark.createDataFrame(
        [("o1", "97"), ("o2", "97"), ("o3", "97"), ("o4", "75"), ("o5", "75"), ("o6", None),
         ("o7", "69"), ("o8", "2A")], "external_id string, dept_code string")
    links = spark.createDataFrame(
        [("o1", "S"), ("o2", "S"), ("o3", "S"), ("o4", "S"), ("o5", "S"),
         ("o7", "T"), ("o8", "T"), ("o6", "U")], "external_id string, skill string")
    got = {r["skill"]: tuple(r)[1:] for r in market.top_department(
        skills, offers, links, b.departments(spark)).collect()}
    assert got["S"] == (None, None, None)
    assert got["T"] == ("2A", "Corse-du-Sud", None)
    assert got["U"] == (None, None, None)


def test_summary_counts_and_euros(spark):
    skills = spark.createDataFrame([("A", "x"), ("B", "y")], "name string, category string")
    offers = spark.createDataFrame([("o1", "75")], "external_id string, dept_code string")
    links = spark.createDataFrame([("o1", "A")], "external_id string, skill string")
    courses = spark.createDataFrame([("u1", "A"), ("u2", "A")], "url string, skill string")
    stats_ = spark.createDataFrame([("A", 2025, 5, 100000.0), ("B", 2024, 9, 50.0), ("B", 2025, 3, 0.0)],
                                   "skill string, year int, usage_count bigint, avg_salary_usd double")
    rows = {r["skill"]: r for r in market.summary(skills, offers, links, courses, stats_,
                                                   b.departments(spark)).collect()}
    a, b_ = rows["A"], rows["B"]
    assert (a["job_offer_count"], a["training_count"], a["developer_usage_count"]) == (1, 2, 5)
    assert a["avg_salary_eur"] == 92000.0 and a["top_dept"] == "75"
    assert (b_["job_offer_count"], b_["training_count"], b_["developer_usage_count"]) == (0, 0, 3)
    assert b_["avg_salary_eur"] is None and b_["top_dept"] is None


def test_summary_merge_replaces_whole_rows(spark):
    cols = "skill string, job_offer_count bigint, computed_at timestamp_ntz"
    old = spark.createDataFrame([("A", 1, dt.datetime(2025, 7, 31)), ("B", 2, dt.datetime(2025, 7, 31))], cols)
    new = spark.createDataFrame([("A", None, dt.datetime(2025, 8, 31))], cols)
    got = {tuple(r) for r in market.summary_merge(old, new).collect()}
    assert got == {("A", None, dt.datetime(2025, 8, 31)), ("B", 2, dt.datetime(2025, 7, 31))}


def test_department_stats_ignore_nulls_and_keep_zero(spark):
    (row,) = stats(b.departments(spark)).collect()
    assert tuple(row) == (4, 3_919_412, 1_306_471.0, 2_119_412, 0)


def test_department_order_puts_unknown_population_first(spark):
    from skillscope.plans.departments import by_population
    got = [r["dep"] for r in by_population(b.departments(spark)).collect()]
    assert got == ["2A", "75", "69", "23"]


def test_offers_per_million_example(spark):
    from pyspark.sql import functions as F
    df = spark.createDataFrame([(50, 2_119_412)], "n bigint, pop int")
    (row,) = df.select(F.round(F.col("n") * F.lit(1_000_000) / F.col("pop"), 1).alias("r")).collect()
    assert row["r"] == 23.6

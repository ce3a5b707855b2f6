"""Explicit schemas of the raw inputs and the warehouse tables."""

from __future__ import annotations

from pyspark.sql import types as T

S = T.StringType()
I = T.IntegerType()
L = T.LongType()
D = T.DoubleType()
TS = T.TimestampNTZType()

# One element of the ``resultats`` array of a job-search response.
OFFER_HIT = T.StructType([
    T.StructField("id", S),
    T.StructField("intitule", S),
    T.StructField("description", S),
    T.StructField("typeContrat", S),
    T.StructField("dateCreation", S),
    T.StructField("entreprise", T.StructType([T.StructField("nom", S)])),
    T.StructField("lieuTravail", T.StructType([T.StructField("libelle", S),
                                               T.StructField("commune", S)])),
    T.StructField("salaire", T.StructType([T.StructField("libelle", S)])),
])

# A landed job-search response: request metadata plus the hits array.
OFFER_RESPONSE = T.StructType([
    T.StructField("response_id", L),
    T.StructField("run_id", I),
    T.StructField("keyword", S),
    T.StructField("keyword_rank", I),
    T.StructField("range_start", I),
    T.StructField("fetched_at", TS),
    T.StructField("resultats", T.ArrayType(OFFER_HIT)),
])

# Skill columns of the latest survey edition, in configured order.
LATEST_SKILL_COLUMNS = [
    "LanguageHaveWorkedWith",
    "DatabaseHaveWorkedWith",
    "PlatformHaveWorkedWith",
    "WebframeHaveWorkedWith",
    "MiscTechHaveWorkedWith",
]
# The archive reads the same columns plus the tools column.
ARCHIVE_SKILL_COLUMNS = LATEST_SKILL_COLUMNS + ["ToolsTechHaveWorkedWith"]
OPTIONAL_SKILL_COLUMNS = ["MiscTechHaveWorkedWith", "ToolsTechHaveWorkedWith"]
SALARY_COLUMN = "ConvertedCompYearly"

SURVEY_COLUMNS = [
    "source_file", "ResponseId", "MainBranch", "Age", "RemoteWork", "EdLevel", "YearsCode",
    "YearsCodePro", "DevType", "OrgSize", "Country", "Currency", "CompTotal",
    "LanguageHaveWorkedWith", "LanguageWantToWorkWith", "DatabaseHaveWorkedWith",
    "DatabaseWantToWorkWith", "PlatformHaveWorkedWith", "WebframeHaveWorkedWith",
    "MiscTechHaveWorkedWith", "ToolsTechHaveWorkedWith", "AISelect", "WorkExp",
    "ConvertedCompYearly",
]
SURVEY_ROW = T.StructType([T.StructField(c, S) for c in SURVEY_COLUMNS])

CATALOG_PAGE = T.StructType([
    T.StructField("page_key", S), T.StructField("fetched_at", TS), T.StructField("html", S)])
DETAIL_PAGE = T.StructType([
    T.StructField("slug", S), T.StructField("fetched_at", TS), T.StructField("html", S)])

SKILL_ALIAS = T.StructType([T.StructField("alias", S), T.StructField("canonical", S)])
CATEGORY_RULE = T.StructType([
    T.StructField("rule_order", I), T.StructField("name", S), T.StructField("category", S)])
DEPARTMENT = T.StructType([
    T.StructField("dep", S), T.StructField("nom", S), T.StructField("population", I)])

# Warehouse tables, keyed by business keys.
JOB_OFFER_COLUMNS = [
    "external_id", "title", "company", "location", "dept_code", "dept_population",
    "salary_min", "salary_max", "contract_type", "source", "published_at",
]
# Columns an offer upsert replaces on a key conflict; the others keep their first value.
JOB_OFFER_UPDATED = ["title", "dept_population", "salary_min", "salary_max"]

TRAINING_COLUMNS = ["url", "title", "domain", "level", "duration_months", "provider"]
TRAINING_UPDATED = ["title", "domain", "level", "duration_months"]

SURVEY_STAT_COLUMNS = ["skill", "year", "usage_count", "avg_salary_usd"]

MARKET_SUMMARY_COLUMNS = [
    "skill", "job_offer_count", "developer_usage_count", "avg_salary_eur", "training_count",
    "top_dept", "top_dept_name", "top_dept_population",
]

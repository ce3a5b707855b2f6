"""The skills table and the per-skill market summary.

Every measure is aggregated per skill first (offer links, course links,
per-department offer counts, the 2025 survey row) and only then joined onto
the skills table, so no join multiplies rows and the joins run on one row
per skill.  A skill linked to a third of all offers is handled by the
map-side partial step of each aggregate.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skillscope.operators import matching
from skillscope.operators.materialize import materialize
from skillscope.operators.merge import insert_new_keys, replace_merge
from skillscope.plans.catalog import CatalogBuild
from skillscope.plans.offers import OfferBuild
from skillscope.plans.surveys import LATEST_YEAR, SurveyBuild
from skillscope.sources import schemas
from skillscope.sources.raw import RawTables

USD_TO_EUR = 0.92
DEFAULT_AS_OF = dt.datetime(2025, 8, 31, 0, 0, 0)
UNKNOWN_CATEGORY = "unknown"


def empty_skills(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame([], "name string, category string")


def register(skills: DataFrame, names: DataFrame) -> DataFrame:
    """Add names not yet in the skills table with category 'unknown'; stored rows stay."""
    fresh = names.select(F.col("skill").alias("name")).distinct().select(
        "name", F.lit(UNKNOWN_CATEGORY).alias("category"))
    return insert_new_keys(skills, fresh, ["name"])


def categorize(skills: DataFrame, rules: DataFrame) -> DataFrame:
    """The category of the highest-ordered rule naming the skill exactly; others keep theirs."""
    last = rules.groupBy("name").agg(F.max_by("category", "rule_order").alias("_rule_category"))
    joined = skills.join(matching.bounded_broadcast(last), "name", "left")
    return joined.withColumn("category", F.coalesce("_rule_category", "category")).select(*skills.columns)


def usd_to_eur(usd, rate: float = USD_TO_EUR):
    """Euros at a fixed rate, 2 decimals; a null or zero amount gives null."""
    return F.when(usd.isNotNull() & (usd != 0), F.round(usd * F.lit(rate), 2))


def link_counts(skills: DataFrame, offer_links: DataFrame, course_links: DataFrame) -> DataFrame:
    offers = offer_links.groupBy("skill").agg(F.count(F.lit(1)).alias("job_offer_count"))
    courses = course_links.groupBy("skill").agg(F.count(F.lit(1)).alias("training_count"))
    base = skills.select(F.col("name").alias("skill"))
    return (base.join(offers, "skill", "left").join(courses, "skill", "left")
            .select("skill",
                    F.coalesce("job_offer_count", F.lit(0)).cast("long").alias("job_offer_count"),
                    F.coalesce("training_count", F.lit(0)).cast("long").alias("training_count")))


def top_department(skills: DataFrame, job_offers: DataFrame, offer_links: DataFrame,
                   departments: DataFrame) -> DataFrame:
    """Each skill's department with the most linked offers (ties: smallest code).

    The winner is chosen before the dimension lookup; a winner missing from
    the dimension gives three nulls, with no fallback to the runner-up.
    """
    located = job_offers.filter(F.col("dept_code").isNotNull()).select("external_id", "dept_code")
    per_dept = offer_links.join(located, "external_id", "inner").groupBy("skill", "dept_code").agg(
        F.count(F.lit(1)).alias("n"))
    best = per_dept.groupBy("skill").agg(
        F.min(F.struct((-F.col("n")).alias("neg_n"), F.col("dept_code"))).alias("b")).select(
        "skill", F.col("b.dept_code").alias("winner"))
    dims = matching.bounded_broadcast(departments.select(
        F.col("dep").alias("winner"), F.col("nom").alias("top_dept_name"),
        F.col("population").alias("top_dept_population"), F.lit(True).alias("_known")))
    base = skills.select(F.col("name").alias("skill"))
    joined = base.join(best, "skill", "left").join(dims, "winner", "left")
    return joined.select(
        "skill", F.when(F.col("_known"), F.col("winner")).alias("top_dept"),
        "top_dept_name", "top_dept_population")


def summary(skills: DataFrame, job_offers: DataFrame, offer_links: DataFrame,
            course_links: DataFrame, survey_stats: DataFrame, departments: DataFrame,
            year: int = LATEST_YEAR) -> DataFrame:
    counts = link_counts(skills, offer_links, course_links)
    tops = top_department(skills, job_offers, offer_links, departments)
    survey = survey_stats.filter(F.col("year") == year).select(
        "skill", F.col("usage_count").alias("_usage"), F.col("avg_salary_usd").alias("_usd"))
    joined = counts.join(tops, "skill", "left").join(survey, "skill", "left")
    return joined.select(
        "skill", "job_offer_count",
        F.coalesce("_usage", F.lit(0)).cast("long").alias("developer_usage_count"),
        usd_to_eur(F.col("_usd")).alias("avg_salary_eur"),
        "training_count", "top_dept", "top_dept_name", "top_dept_population")


def stamped(summary_rows: DataFrame, as_of: dt.datetime) -> DataFrame:
    stamp = F.lit(as_of.strftime("%Y-%m-%d %H:%M:%S")).cast("timestamp_ntz")
    return summary_rows.withColumn("computed_at", stamp)


def summary_merge(target: DataFrame, batch: DataFrame) -> DataFrame:
    """A skill in the batch takes every batch value and its stamp; other skills keep their row."""
    return replace_merge(target, batch, ["skill"])


class MarketBuild:
    """The whole warehouse of one landing folder, planned lazily from the raw tables."""

    def __init__(self, raw: RawTables, offers: OfferBuild | None = None,
                 surveys: SurveyBuild | None = None, catalog: CatalogBuild | None = None):
        self.raw = raw
        self.offers = offers or OfferBuild(raw.offer_responses, raw.departments, raw.skill_aliases)
        self.surveys = surveys or SurveyBuild(raw.survey_rows, raw.skill_aliases)
        self.catalog = catalog or CatalogBuild(raw.catalog_pages, raw.detail_pages, raw.skill_aliases)
        self._written: dict[str, DataFrame] = {}

    def _once(self, name: str, make: Callable[[], DataFrame]) -> DataFrame:
        """A table that several results read, written at its first use."""
        if name not in self._written:
            self._written[name] = materialize(make(), name)
        return self._written[name]

    def job_offers(self) -> DataFrame:
        return self._once("job-offers", self.offers.job_offers)

    def offer_links(self) -> DataFrame:
        return self._once("offer-links", self.offers.links)

    def course_links(self) -> DataFrame:
        return self._once("course-links", self.catalog.links)

    def restricted(self, first: int | None = None, last: int | None = None) -> "MarketBuild":
        """The same warehouse with offers of a range of collection runs only."""
        return MarketBuild(self.raw, self.offers.runs(first, last), self.surveys, self.catalog)

    def registered_skills(self) -> DataFrame:
        names = (self.offer_links().select("skill")
                 .unionByName(self.surveys.skill_names())
                 .unionByName(self.course_links().select("skill")))
        return register(empty_skills(self.raw.spark), names)

    def skills(self) -> DataFrame:
        """The categorized skills."""
        return self._once("skills", lambda: categorize(self.registered_skills(), self.raw.category_rules))

    def summary(self) -> DataFrame:
        return self._once("summary", lambda: summary(
            self.skills(), self.job_offers(), self.offer_links(), self.course_links(), self.surveys.stats(), self.raw.departments))


# ---------------------------------------------------------------- queries

def _build(spark: SparkSession, base: str) -> MarketBuild:
    return MarketBuild(RawTables(spark, base))


def skills_register(spark: SparkSession, base: str) -> DataFrame:
    """Every canonical name found by any loader, once, with category 'unknown'."""
    return _build(spark, base).registered_skills()


def skills_categorize(spark: SparkSession, base: str) -> DataFrame:
    """Registered skills with the category of their last matching rule."""
    return _build(spark, base).skills()


def skill_link_counts(spark: SparkSession, base: str) -> DataFrame:
    """Linked offers and linked courses of every skill."""
    m = _build(spark, base)
    return link_counts(m.skills(), m.offer_links(), m.course_links())


def skill_top_department(spark: SparkSession, base: str) -> DataFrame:
    """Each skill's busiest department with its name and population."""
    m = _build(spark, base)
    return top_department(m.skills(), m.job_offers(), m.offer_links(), m.raw.departments)


def market_summary(spark: SparkSession, base: str) -> DataFrame:
    """One summary row per skill: offers, 2025 survey usage, euro salary, courses, top department."""
    return _build(spark, base).summary()


def salary_usd_to_eur(spark: SparkSession, base: str, rate: float = USD_TO_EUR) -> DataFrame:
    """Survey mean salaries converted to euros at a fixed rate."""
    stats = SurveyBuild(RawTables(spark, base).survey_rows, RawTables(spark, base).skill_aliases).stats()
    return stats.select("skill", "year", "avg_salary_usd",
                        usd_to_eur(F.col("avg_salary_usd"), rate).alias("avg_salary_eur"))


def market_summary_upsert(spark: SparkSession, base: str) -> DataFrame:
    """Summary of runs 1-7 (stamped 2025-07-31) replaced skill by skill with the summary of all runs."""
    m = _build(spark, base)
    target = stamped(m.restricted(last=7).summary(), dt.datetime(2025, 7, 31))
    batch = stamped(m.summary(), DEFAULT_AS_OF)
    return summary_merge(target, batch)


SUMMARY_COLUMNS = schemas.MARKET_SUMMARY_COLUMNS + ["computed_at"]

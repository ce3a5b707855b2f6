"""Read-side reports over the warehouse: skills, market, jobs, survey trends, courses.

Each report is one DataFrame plan.  Top-k reports sort with an explicit
tie-break on the business key and stop at k (``TakeOrderedAndProject``),
so they need no global sort; full listings state their null order, which
differs between SQL engines.  Patterns follow SQL ILIKE without an escape
character.

Most reports come in two forms: a function of tables, for those of a
``Warehouse`` or any others, and a job that builds the tables of a landing
folder first.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from skillscope.functions import text as tx
from skillscope.operators import matching
from skillscope.plans.market import UNKNOWN_CATEGORY, MarketBuild, categorize
from skillscope.plans.offers import OfferBuild
from skillscope.plans.catalog import CatalogBuild
from skillscope.plans.surveys import LATEST_YEAR, SurveyBuild
from skillscope.sources import schemas
from skillscope.sources.raw import RawTables

LIST_COLUMNS = ["name", "category", "job_offer_count", "developer_usage_count",
                "avg_salary_eur", "training_count"]


def _market(spark, base) -> MarketBuild:
    return MarketBuild(RawTables(spark, base))


def _offers(spark, base) -> OfferBuild:
    raw = RawTables(spark, base)
    return OfferBuild(raw.offer_responses, raw.departments, raw.skill_aliases)


def with_category(rows: DataFrame, rules: DataFrame) -> DataFrame:
    """Add the category of each row's skill ``name``.

    For skills that some loader found: those are all registered, so the last
    rule that names them, or none, decides, and the skills table is not needed.
    """
    return categorize(rows.withColumn("category", F.lit(UNKNOWN_CATEGORY)), rules)


# ---------------------------------------------------------------- skills and market

def skill_rows(skills: DataFrame, summary: DataFrame) -> DataFrame:
    """Skills with their summary measures; '' for a missing category, 0 for missing counts."""
    s = summary.select(F.col("skill").alias("name"), F.col("job_offer_count").alias("_raw_offers"),
                       "developer_usage_count", "avg_salary_eur", "training_count")
    j = skills.join(s, "name", "left")
    return j.select(
        "name", F.coalesce("category", F.lit("")).alias("category"),
        F.coalesce("_raw_offers", F.lit(0)).cast("long").alias("job_offer_count"),
        F.coalesce("developer_usage_count", F.lit(0)).cast("long").alias("developer_usage_count"),
        "avg_salary_eur",
        F.coalesce("training_count", F.lit(0)).cast("long").alias("training_count"),
        "_raw_offers")


def list_skills(skills: DataFrame, summary: DataFrame) -> DataFrame:
    """All skills, most offers first; skills without a summary row come last."""
    rows = skill_rows(skills, summary)
    return rows.orderBy(F.col("_raw_offers").desc_nulls_last(), F.col("name").asc()).select(*LIST_COLUMNS)


def skills_list(spark: SparkSession, base: str) -> DataFrame:
    """All skills of a landing folder, most offers first."""
    m = _market(spark, base)
    return list_skills(m.skills(), m.summary())


def find_skill(skills: DataFrame, summary: DataFrame, pattern: str) -> DataFrame:
    """The skill matching the pattern with the most offers, or no row."""
    rows = skill_rows(skills, summary).filter(tx.ilike(F.col("name"), pattern))
    return rows.orderBy(F.col("job_offer_count").desc(), F.col("name").asc()).limit(1).select(*LIST_COLUMNS)


def skill_detail(spark: SparkSession, base: str, pattern: str = "%sql%") -> DataFrame:
    """The skill of a landing folder that matches the pattern with the most offers, or no row."""
    m = _market(spark, base)
    return find_skill(m.skills(), m.summary(), pattern)


def market_top_skills(spark: SparkSession, base: str, k: int = 20) -> DataFrame:
    """The ``k`` skills with most offers in a landing folder."""
    m = _market(spark, base)
    return top_skills(m.skills(), m.summary(), k)


def top_skills(skills: DataFrame, summary: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` skills with most offers, with their measures, category and top department."""
    cats = skills.select(F.col("name").alias("skill"), "category")
    rows = summary.filter(F.col("job_offer_count") > 0).join(cats, "skill", "inner")
    top = rows.orderBy(F.col("job_offer_count").desc(), F.col("skill").asc()).limit(k)
    return top.select("skill", F.coalesce("category", F.lit("")).alias("category"),
                      "job_offer_count", "developer_usage_count", "avg_salary_eur",
                      "training_count", "top_dept", "top_dept_name", "top_dept_population")


def busiest_departments(job_offers: DataFrame, departments: DataFrame, k: int = 20) -> DataFrame:
    """Offers of the ``k`` busiest department codes with offers per million inhabitants.

    The busiest codes are picked first; codes without a populated department
    row are then dropped, so fewer than ``k`` rows may remain.
    """
    counts = job_offers.filter(F.col("dept_code").isNotNull()).groupBy("dept_code").agg(
        F.count(F.lit(1)).alias("job_count"))
    top = counts.orderBy(F.col("job_count").desc(), F.col("dept_code").asc()).limit(k)
    dims = matching.bounded_broadcast(departments.filter(F.col("population") > 0).select(
        F.col("dep").alias("dept_code"), F.col("nom").alias("dept_name"), "population"))
    joined = top.join(dims, "dept_code", "inner")
    ratio = F.round(F.col("job_count") * F.lit(1_000_000) / F.col("population"), 2)
    return joined.select("dept_code", "dept_name", "population",
                         F.col("job_count").cast("long").alias("job_count"),
                         ratio.alias("jobs_per_million_hab")).orderBy(
        F.col("job_count").desc(), F.col("dept_code").asc())


def market_by_department(spark: SparkSession, base: str, k: int = 20) -> DataFrame:
    """The busiest departments of a landing folder."""
    raw = RawTables(spark, base)
    return busiest_departments(OfferBuild(raw.offer_responses, raw.departments).job_offers(), raw.departments, k)


def top5_leaderboards(spark: SparkSession, base: str) -> DataFrame:
    """Five skills with most latest-survey respondents and five with most job offers."""
    m = _market(spark, base)

    def board(df, name, count_col):
        top = df.orderBy(F.col(count_col).desc(), F.col("skill").asc()).limit(5)
        return top.select(F.lit(name).alias("board"), "skill",
                          F.col(count_col).cast("long").alias("n"))

    boards = board(m.surveys.latest_stats(), "respondents", "usage_count").unionByName(
        board(m.summary(), "offers", "job_offer_count"))
    rank = F.row_number().over(
        Window.partitionBy("board").orderBy(F.col("n").desc(), F.col("skill").asc()))
    return boards.select("board", rank.cast("int").alias("rank"), "skill", "n")


# ---------------------------------------------------------------- offers

def search_offers(job_offers: DataFrame, links: DataFrame, skill: str | None = None,
                  dept_code: str | None = None, limit: int = 50) -> DataFrame:
    """Distinct offers, optionally by skill pattern and exact department, newest first.

    A null or empty filter filters nothing; ``limit`` is from 1 to 200.
    """
    if not 1 <= limit <= 200:
        raise ValueError("limit must be between 1 and 200")
    offers = job_offers
    if skill:
        wanted = links.filter(tx.ilike(F.col("skill"), skill)).select("external_id")
        offers = offers.join(wanted, "external_id", "left_semi")
    if dept_code:
        offers = offers.filter(F.col("dept_code") == dept_code)
    return offers.orderBy(F.col("published_at").desc_nulls_last(),
                          F.col("external_id").asc()).limit(limit).select(*schemas.JOB_OFFER_COLUMNS)


def jobs_search(spark: SparkSession, base: str, skill: str | None = None,
                dept_code: str | None = None, limit: int = 50) -> DataFrame:
    """The offers of a landing folder that match, newest first."""
    build = _offers(spark, base)
    return search_offers(build.job_offers(), build.links(), skill, dept_code, limit)


def offers_for_skill(build: OfferBuild, skill: str) -> DataFrame:
    wanted = build.links().filter(F.col("skill") == skill).select("external_id")
    return build.job_offers().join(wanted, "external_id", "left_semi")


def best_paid_offers(spark: SparkSession, base: str, skill: str = "Python") -> DataFrame:
    """Ten offers asking for one exact skill with the highest minimum salary."""
    rows = offers_for_skill(_offers(spark, base), skill).filter(F.col("salary_min").isNotNull())
    return rows.orderBy(F.col("salary_min").desc(), F.col("external_id").asc()).limit(10).select(
        "external_id", "title", "company", "location", "salary_min", "salary_max")


def skills_by_demand(spark: SparkSession, base: str) -> DataFrame:
    """Ten skills linked to the most distinct offers."""
    # Links are distinct pairs, so a plain count is the number of offers.
    counts = _offers(spark, base).links().groupBy(F.col("skill").alias("name")).agg(F.count("*").alias("nb_offres"))
    top = counts.orderBy(F.col("nb_offres").desc(), F.col("name").asc()).limit(10)
    return with_category(top, RawTables(spark, base).category_rules).select("name", "category", "nb_offres").orderBy(
        F.col("nb_offres").desc(), F.col("name").asc())


def skills_by_salary(spark: SparkSession, base: str, min_offers: int = 3) -> DataFrame:
    """Ten skills with the highest mean offer-salary midpoint among skills with 3+ salaried offers."""
    build = _offers(spark, base)
    paid = build.job_offers().filter(F.col("salary_min").isNotNull() & F.col("salary_max").isNotNull())
    rows = build.links().join(paid.select("external_id", "salary_min", "salary_max"), "external_id")
    agg = rows.groupBy("skill").agg(
        F.count(F.lit(1)).alias("nb_offres"),
        F.sum(F.col("salary_min").cast("long") + F.col("salary_max").cast("long")).alias("_sum2"))
    mean = F.round(F.col("_sum2") / (F.col("nb_offres") * 2), 0)
    kept = agg.filter(F.col("nb_offres") >= min_offers).select(
        F.col("skill").alias("name"), F.col("nb_offres").cast("long").alias("nb_offres"),
        mean.alias("salaire_moyen_eur"))
    return kept.orderBy(F.col("salaire_moyen_eur").desc(), F.col("name").asc()).limit(10)


def offers_by_location(spark: SparkSession, base: str) -> DataFrame:
    """Ten (department, location) groups with most offers and offers per million inhabitants."""
    raw = RawTables(spark, base)
    offers = OfferBuild(raw.offer_responses, raw.departments).job_offers().filter(F.col("dept_population").isNotNull())
    agg = offers.groupBy("dept_code", "location", "dept_population").agg(
        F.count(F.lit(1)).alias("nb_offres"))
    ratio = F.when(F.col("dept_population") != 0,
                   F.round(F.col("nb_offres") * F.lit(1_000_000) / F.col("dept_population"), 1))
    rows = agg.select("dept_code", "location", "dept_population",
                      F.col("nb_offres").cast("long").alias("nb_offres"),
                      ratio.alias("offres_par_million_hab"))
    return rows.orderBy(F.col("nb_offres").desc(), F.col("dept_code").asc_nulls_last(),
                        F.col("location").asc_nulls_last()).limit(10)


# ---------------------------------------------------------------- survey trends

def _stats_with_category(spark: SparkSession, base: str) -> DataFrame:
    raw = RawTables(spark, base)
    stats = SurveyBuild(raw.survey_rows, raw.skill_aliases).stats().withColumnRenamed("skill", "name")
    return with_category(stats, raw.category_rules).select(
        "name", "category", "year", "usage_count", F.round("avg_salary_usd", 0).alias("avg_salary_usd"))


def most_used_skills(survey_stats: DataFrame, skills: DataFrame, k: int = 50) -> DataFrame:
    """The ``k`` skills most used in the latest survey year, with category and whole-dollar salary."""
    latest = survey_stats.filter(F.col("year") == LATEST_YEAR).withColumnRenamed("skill", "name")
    top = latest.orderBy(F.col("usage_count").desc(), F.col("name").asc()).limit(k)
    return top.join(skills, "name", "left").select(
        "name", "category", "year", "usage_count", F.round("avg_salary_usd", 0).alias("avg_salary_usd")).orderBy(
        F.col("usage_count").desc(), F.col("name").asc())


def survey_top_skills(spark: SparkSession, base: str, k: int = 50) -> DataFrame:
    """The ``k`` skills most used in the 2025 survey, with category and whole-dollar salary."""
    rows = _stats_with_category(spark, base).filter(F.col("year") == LATEST_YEAR)
    return rows.orderBy(F.col("usage_count").desc(), F.col("name").asc()).limit(k)


def survey_skill_history(spark: SparkSession, base: str, pattern: str | None = "python%") -> DataFrame:
    """Yearly survey usage and whole-dollar salary of the skills matching a pattern."""
    if not pattern:
        return survey_top_skills(spark, base)
    rows = _stats_with_category(spark, base).filter(tx.ilike(F.col("name"), pattern))
    return rows.orderBy(F.col("year").asc(), F.col("name").asc())


def skill_yearly_trend(spark: SparkSession, base: str, skill: str = "Python") -> DataFrame:
    """One exact skill's survey usage and whole-dollar salary per year."""
    raw = RawTables(spark, base)
    stats = SurveyBuild(raw.survey_rows, raw.skill_aliases).stats()
    return stats.filter(F.col("skill") == skill).select(
        "year", "usage_count", F.round("avg_salary_usd", 0).alias("salaire_moyen_usd")).orderBy("year")


# ---------------------------------------------------------------- courses

def _blank_nulls(df: DataFrame) -> DataFrame:
    return df.withColumns({c: F.coalesce(c, F.lit("")) for c in ("domain", "level", "provider")})


def list_trainings(trainings: DataFrame) -> DataFrame:
    """All courses by domain (nulls last), then title and url."""
    ordered = trainings.orderBy(F.col("domain").asc_nulls_last(), F.col("title").asc_nulls_last(),
                                F.col("url").asc())
    return _blank_nulls(ordered)


def trainings_list(spark: SparkSession, base: str) -> DataFrame:
    """All courses of a landing folder by domain, title and url."""
    raw = RawTables(spark, base)
    return list_trainings(CatalogBuild(raw.catalog_pages, raw.detail_pages, raw.skill_aliases).trainings())


def trainings_by_skill(spark: SparkSession, base: str, pattern: str = "%sql%") -> DataFrame:
    """Courses linked to skills matching a pattern, once per matching skill."""
    raw = RawTables(spark, base)
    build = CatalogBuild(raw.catalog_pages, raw.detail_pages, raw.skill_aliases)
    links = build.links().filter(tx.ilike(F.col("skill"), pattern))
    rows = build.trainings().join(links, "url", "inner")
    ordered = rows.orderBy(F.col("domain").asc_nulls_last(), F.col("url").asc(), F.col("skill").asc())
    return _blank_nulls(ordered).select(*schemas.TRAINING_COLUMNS, "skill")


# ---------------------------------------------------------------- demand and supply

def skill_training_gap(spark: SparkSession, base: str) -> DataFrame:
    """Skills that job offers ask for but no catalogued course teaches, most offers first."""
    m = _market(spark, base)
    cats = m.skills().select(F.col("name").alias("skill"), "category")
    gap = m.summary().filter((F.col("job_offer_count") > 0) & (F.col("training_count") == 0))
    return gap.join(cats, "skill", "left").select(
        "skill", F.coalesce("category", F.lit("")).alias("category"), "job_offer_count",
        "developer_usage_count").orderBy(F.col("job_offer_count").desc(), F.col("skill").asc())


def skill_demand_by_run(spark: SparkSession, base: str) -> DataFrame:
    """Offers per skill in each collection run's batch, and their share of that batch."""
    build = _offers(spark, base)
    per_run = build.batches.groupBy("run_id").agg(F.count(F.lit(1)).alias("run_offers"))
    per_skill = build.matches.groupBy("run_id", "skill").agg(F.count(F.lit(1)).alias("offers"))
    rows = per_skill.join(per_run, "run_id")
    return rows.select(
        "run_id", "skill", F.col("offers").cast("long").alias("offers"),
        F.col("run_offers").cast("long").alias("run_offers"),
        F.round(F.col("offers") / F.col("run_offers"), 4).alias("share")).orderBy(
        "run_id", F.col("offers").desc(), "skill")


def skill_salary_by_department(spark: SparkSession, base: str, min_offers: int = 3) -> DataFrame:
    """Mean offer-salary midpoint per skill and department, for groups with 3+ salaried offers.

    Pay periods are mixed as stored, as in the per-skill salary report.
    """
    build = _offers(spark, base)
    paid = build.job_offers().filter(
        F.col("salary_min").isNotNull() & F.col("salary_max").isNotNull() & F.col("dept_code").isNotNull())
    rows = build.links().join(paid.select("external_id", "dept_code", "salary_min", "salary_max"), "external_id")
    agg = rows.groupBy("skill", "dept_code").agg(
        F.count(F.lit(1)).alias("nb_offres"),
        F.sum(F.col("salary_min").cast("long") + F.col("salary_max").cast("long")).alias("_sum2"))
    kept = agg.filter(F.col("nb_offres") >= min_offers).select(
        "skill", "dept_code", F.col("nb_offres").cast("long").alias("nb_offres"),
        F.round(F.col("_sum2") / (F.col("nb_offres") * 2), 0).alias("salaire_moyen_eur"))
    return kept.orderBy("skill", F.col("salaire_moyen_eur").desc(), "dept_code")

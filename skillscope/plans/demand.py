"""What job offers ask for together, and which courses teach most of it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skillscope.operators.materialize import materialize
from skillscope.plans.catalog import CatalogBuild
from skillscope.plans.offers import OfferBuild
from skillscope.sources.raw import RawTables

COURSES_AT_ONCE = 500


def asked_together(links: DataFrame) -> DataFrame:
    """How often two skills are asked for by the same offer, and by how much more than chance.

    ``links`` holds distinct (external_id, skill).  Pairs are formed inside
    each offer's own list of skills and added up before they are shuffled.
    """
    own = links.groupBy("external_id").agg(F.array_sort(F.collect_set("skill")).alias("skills"))
    pairs = own.select(F.posexplode("skills").alias("at", "skill_a"), "skills").select(
        "skill_a", F.explode(F.expr("slice(skills, at + 2, size(skills))")).alias("skill_b"))
    pairs = pairs.groupBy("skill_a", "skill_b").agg(F.count("*").alias("nb_offres"))
    single = materialize(links.groupBy("skill").agg(F.count("*").alias("n")), "skill-offers")
    total = links.agg(F.count_distinct("external_id")).first()[0]
    side = lambda s: single.select(F.col("skill").alias(f"skill_{s}"), F.col("n").alias(f"n_{s}"))
    n, a, b = F.col("nb_offres"), F.col("n_a"), F.col("n_b")
    return pairs.join(side("a"), "skill_a").join(side("b"), "skill_b").select(
        "skill_a", "skill_b", "nb_offres", (n / a).alias("share_a"), (n / b).alias("share_b"),
        (n * F.lit(total) / (a * b)).alias("lift"))


def portfolio(trainings: DataFrame, course_skills: DataFrame, links: DataFrame, at_once: int = COURSES_AT_ONCE) -> DataFrame:
    """Courses chosen one after another, each adding most demand for skills not taught by those before.

    Ties go to the shorter course (unknown length last), then to the smaller
    url.  What a course adds can only fall as others are chosen.  So only the
    ``at_once`` most promising courses are looked at, until the best of them
    could be beaten by one left behind; then all are rated anew in Spark.
    """
    demand = materialize(links.groupBy("skill").agg(F.count("*").alias("demand")), "demand")
    total = demand.agg(F.sum("demand")).first()[0]
    wanted = materialize(course_skills.join(demand, "skill"), "course-demand")
    facts = trainings.select("url", "title", "duration_months")
    taught: dict[str, int] = {}
    rows = []
    order = lambda gain, c: (-gain, c["duration_months"] is None, c["duration_months"] or 0, c["url"])
    while True:
        open_ = wanted.filter(~F.col("skill").isin(list(taught))) if taught else wanted
        rated = open_.groupBy("url").agg(F.sum("demand").alias("gain"), F.collect_list(F.struct("skill", "demand")).alias("skills"))
        best = rated.join(facts, "url").orderBy(
            F.col("gain").desc(), F.col("duration_months").asc_nulls_last(), F.col("url").asc()).limit(at_once + 1).collect()
        if not best:
            break
        behind = order(best[-1]["gain"], best[-1]) if len(best) > at_once else None
        courses = best[:at_once]
        while courses:
            adds = lambda c: sum(s["demand"] for s in c["skills"] if s["skill"] not in taught)
            gain, pick = min(((adds(c), c) for c in courses), key=lambda x: order(*x))
            if not gain or (behind and order(gain, pick) > behind):
                break
            new = {s["skill"]: s["demand"] for s in pick["skills"] if s["skill"] not in taught}
            taught |= new
            rows.append((len(rows) + 1, pick["url"], pick["title"], sorted(new), gain, sum(taught.values()) / total))
            courses = [c for c in courses if c is not pick]
        if behind is None:
            break
    return links.sparkSession.createDataFrame(
        rows, "rank int, url string, title string, new_skills array<string>, added_demand long, covered_share double")


def skills_asked_together(spark: SparkSession, base: str) -> DataFrame:
    """Pairs of skills that offers of a landing folder ask for together."""
    raw = RawTables(spark, base)
    return asked_together(OfferBuild(raw.offer_responses, raw.departments, raw.skill_aliases).links())


def training_portfolio(spark: SparkSession, base: str) -> DataFrame:
    """The courses of a landing folder that together teach what its offers ask for."""
    raw = RawTables(spark, base)
    catalog = CatalogBuild(raw.catalog_pages, raw.detail_pages, raw.skill_aliases)
    offers = OfferBuild(raw.offer_responses, raw.departments, raw.skill_aliases)
    return portfolio(catalog.trainings(), catalog.links(), offers.links())

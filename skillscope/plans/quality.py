"""Data-quality and maintenance jobs: purge, cascade, constraint audit, reject log, metrics.

The audit and the metrics are single-pass conditional counts (``count_if``)
over each table, so each costs one scan plus, for distinct keys, one
shuffle of the key column only.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skillscope.plans.catalog import CatalogBuild, clean_fields
from skillscope.plans.market import MarketBuild
from skillscope.plans.offers import WITHOUT_TEXT, OfferBuild, distinct_hits, flatten_hits
from skillscope.plans.retention import purge_split
from skillscope.plans.surveys import SurveyBuild
from skillscope.plans.warehouse import Warehouse, _fresh, rejects_of
from skillscope.sources.raw import RawTables

DEFAULT_AS_OF = dt.datetime(2025, 8, 31, 0, 0, 0)

# Column length limits of the warehouse tables, in characters.
OFFER_LIMITS = {"external_id": 50, "title": 255, "company": 255, "location": 255, "contract_type": 50}
TRAINING_LIMITS = {"url": 500, "title": 255, "domain": 100, "level": 100}


def audit(rows: DataFrame, table: str, key: str, limits: dict[str, int]) -> DataFrame:
    """Violations of one table: duplicate keys, missing keys and over-long strings."""
    usable = F.col(key).isNotNull() & (F.col(key) != "")
    aggs = [F.count_if(usable).alias("_keyed"),
            F.count_distinct(F.when(usable, F.col(key))).alias("_distinct"),
            F.count_if(~usable | F.col(key).isNull()).alias("null_key")]
    aggs += [F.count_if(F.char_length(c) > n).alias(f"too_long:{c}") for c, n in limits.items()]
    totals = rows.agg(*aggs)
    rules = ["duplicate_key", "null_key"] + [f"too_long:{c}" for c in limits]
    values = [F.col("_keyed") - F.col("_distinct"), F.col("null_key")] + [
        F.col(f"`too_long:{c}`") for c in limits]
    stacked = F.explode(F.array(*[F.struct(F.lit(r).alias("rule"), v.cast("long").alias("violations"))
                                  for r, v in zip(rules, values)]))
    return totals.select(F.lit(table).alias("table_name"), stacked.alias("r")).select(
        "table_name", "r.rule", "r.violations")


def unmatched_log(offers: OfferBuild, surveys: SurveyBuild, catalog: CatalogBuild) -> DataFrame:
    """Unmatched values of every loader, tagged by source."""
    parts = [
        rejects_of("offers", F.col("external_id"), F.col("title"), offers.unmatched()),
        rejects_of("survey_latest", F.col("column"), F.col("token"), surveys.unmatched_latest()),
        rejects_of("survey_archive", F.col("year"), F.col("token"), surveys.unmatched_archive()),
        rejects_of("courses", F.col("slug"), F.col("tag"), catalog.unmatched_tags()),
    ]
    return reduce(DataFrame.unionByName, parts)


def _metric(source: str, metric: str, df: DataFrame, value) -> DataFrame:
    return df.agg(value.cast("long").alias("value")).select(
        F.lit(source).alias("source"), F.lit(metric).alias("metric"),
        F.coalesce("value", F.lit(0)).alias("value"))


def metrics(m: MarketBuild) -> DataFrame:
    """Coverage counts of one full load per source."""
    hits = distinct_hits(m.raw.offer_responses, ("id",))
    usable = F.col("id").isNotNull() & (F.col("id") != "")
    offers = m.job_offers()
    links = m.offer_links()
    linked = links.select("external_id").distinct().withColumn("_linked", F.lit(True))
    trainings = m.catalog.trainings()
    course_linked = m.course_links().select("url").distinct().withColumn("_linked", F.lit(True))
    with_links = trainings.join(course_linked, "url", "left")
    titled = F.col("title").isNotNull() & (F.col("title") != "")
    summary = m.summary()
    parts = [
        _metric("offers", "raw_hits", hits, F.count(F.lit(1))),
        _metric("offers", "unique_offers", hits, F.count_distinct(F.when(usable, F.col("id")))),
        _metric("offers", "enriched", offers, F.count_if(F.col("dept_population").isNotNull())),
        _metric("offers", "unmatched", offers.join(linked, "external_id", "left"),
                F.count_if(F.col("_linked").isNull())),
        _metric("offers", "links", links, F.count(F.lit(1))),
        _metric("courses", "cards_kept", trainings, F.count(F.lit(1))),
        _metric("courses", "cards_skipped", m.catalog.cards.filter(titled).join(
            m.catalog.kept.select("page_key", "card_pos"), ["page_key", "card_pos"], "left_anti"),
            F.count(F.lit(1))),
        _metric("courses", "with_skills", with_links, F.count_if(F.col("_linked").isNotNull())),
        _metric("courses", "without_skills", with_links, F.count_if(F.col("_linked").isNull())),
        _metric("survey_latest", "skills", m.surveys.latest_stats(), F.count(F.lit(1))),
        _metric("summary", "with_top_dept", summary, F.count_if(F.col("top_dept").isNotNull())),
    ]
    return reduce(DataFrame.unionByName, parts)


# ---------------------------------------------------------------- queries

def offers_purge(spark: SparkSession, base: str, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Load the offers, report how many fall out of retention, delete them and cascade."""
    raw = RawTables(spark, base)
    wh = _fresh(spark)
    wh.load_offers(raw.offer_responses, raw.departments, raw.skill_aliases)
    _, kept = wh.purge_offers(as_of)
    return kept


def cascade_delete(spark: SparkSession, base: str, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Offer-skill links left after the retention purge removed their offers."""
    raw = RawTables(spark, base)
    build = OfferBuild(raw.offer_responses, raw.departments, raw.skill_aliases)
    _, kept = purge_split(build.job_offers(), as_of)
    return build.links().join(kept.select("external_id"), "external_id", "left_semi")


def integrity_audit(spark: SparkSession, base: str) -> DataFrame:
    """Constraint violations of incoming offers (every hit) and course cards (all cards)."""
    raw = RawTables(spark, base)
    hits = flatten_hits(distinct_hits(raw.offer_responses, WITHOUT_TEXT))
    cards = clean_fields(CatalogBuild(raw.catalog_pages, raw.detail_pages, raw.skill_aliases).cards)
    return audit(hits, "job_offers", "external_id", OFFER_LIMITS).unionByName(
        audit(cards, "trainings", "url", TRAINING_LIMITS))


def unmatched_sink(spark: SparkSession, base: str) -> DataFrame:
    """Append every loader's unmatched values to a fresh reject log and return the log."""
    m = MarketBuild(RawTables(spark, base))
    wh = _fresh(spark)
    wh.append_rejects(unmatched_log(m.offers, m.surveys, m.catalog))
    return wh.rejects()


def load_metrics(spark: SparkSession, base: str) -> DataFrame:
    """Coverage counts of one full load: offers, courses, latest survey and summary."""
    return metrics(MarketBuild(RawTables(spark, base)))

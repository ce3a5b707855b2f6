"""Helping curators to extend the alias dictionary."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skillscope.functions import text as tx
from skillscope.operators.matching import TextMatcher
from skillscope.operators.materialize import materialize
from skillscope.plans.catalog import CatalogBuild
from skillscope.plans.surveys import SurveyBuild, is_latest, unmatched_tokens
from skillscope.sources.raw import RawTables

SLICE_NAMES = 2_000


def unknown_names(surveys: SurveyBuild, catalog: CatalogBuild) -> DataFrame:
    """Unknown skill names with how often and where they occur: (value, mentions, sources)."""
    tokens = unmatched_tokens(surveys.tokens, surveys.aliases).select(
        F.when(is_latest(F.col("source_file")), "survey_latest").otherwise("survey_archive").alias("source"), F.col("token").alias("name"))
    tags = catalog.unmatched_tags().select(F.lit("courses").alias("source"), F.col("tag").alias("name"))
    values = tokens.unionByName(tags).select("source", F.lower(tx.strip_ws(F.col("name"))).alias("value"))
    return values.filter(~F.col("value").isin("", "na")).groupBy("value").agg(
        F.count("*").alias("mentions"), F.array_sort(F.collect_set("source")).alias("sources"))


def nearest_names(values: DataFrame, names: DataFrame) -> DataFrame:
    """For each distinct ``value`` the name that fewest single-character edits turn into it.

    ``values`` has the column value, ``names`` the column name; returns (value,
    closest, distance), ties to the smallest name.  A distance is only worked
    out as far as it can still beat the best one so far, so most names are
    skipped by their length.  Names are dealt in slices of bounded size, and
    each value meets every slice once.
    """
    count = names.count()
    slices = max(1, -(-count // SLICE_NAMES))
    dealt = names.groupBy(F.pmod(F.xxhash64("name"), F.lit(slices)).cast("int").alias("slice")).agg(
        F.array_sort(F.collect_set("name")).alias("names"))
    pairs = values.select("value", F.explode(F.sequence(F.lit(0), F.lit(slices - 1))).alias("slice")).join(materialize(dealt, "names"), "slice")
    size = F.char_length("value") + F.array_max(F.transform("names", lambda n: F.char_length(n))) + 1
    start = F.struct(size.alias("distance"), F.lit("").alias("closest"))

    def closer(best, name):
        found = F.call_function("levenshtein", F.col("value"), name, best["distance"] - 1)
        return tx.let(found, lambda d: F.when(d >= 0, F.struct(d.alias("distance"), name.alias("closest"))).otherwise(best))

    best = pairs.select("value", F.aggregate("names", start, closer).alias("best"))
    return best.groupBy("value").agg(F.min("best").alias("best")).select("value", "best.closest", "best.distance")


def candidates(surveys: SurveyBuild, catalog: CatalogBuild, aliases: DataFrame) -> DataFrame:
    """Unknown names, most frequent first, each with the skills it names and the closest alias."""
    unknown = materialize(unknown_names(surveys, catalog), "unknown-names")
    named = TextMatcher(aliases).skills(unknown, ["value"], F.col("value"), F.split("value", tx.TOKEN_SPLIT, -1))
    named = named.groupBy("value").agg(F.array_sort(F.collect_set("skill")).alias("named_skills"))
    nearest = nearest_names(unknown.select("value"), aliases.select(F.col("alias").alias("name")))
    return (unknown.join(named, "value", "left").join(nearest, "value", "left").select(
        "value", "mentions", "sources", F.coalesce("named_skills", F.array().cast("array<string>")).alias("named_skills"),
        F.col("closest").alias("closest_alias"), "distance").orderBy(F.col("mentions").desc(), F.col("value").asc()))


def dictionary_candidates(spark: SparkSession, base: str) -> DataFrame:
    """Unknown skill names of the surveys and courses of a landing folder, for the dictionary's curators."""
    raw = RawTables(spark, base)
    return candidates(SurveyBuild(raw.survey_rows, raw.skill_aliases),
                      CatalogBuild(raw.catalog_pages, raw.detail_pages, raw.skill_aliases), raw.skill_aliases)

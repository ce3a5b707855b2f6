"""Course catalogue: saved listing and detail pages to trainings and course-skill links.

Only the HTML walk runs Python: ``mapInPandas`` hands each task Arrow
batches of pages and gets back one row per card or tag, so pages are parsed
where they are stored and nothing passes through the driver.  Everything
after the walk (domain filter, field cleaning, first card per URL, tag
matching) is built-in Spark.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skillscope.functions import html as h
from skillscope.functions import text as tx
from skillscope.operators import matching
from skillscope.operators.materialize import materialize
from skillscope.operators.merge import keyed_merge
from skillscope.sources import schemas
from skillscope.sources.raw import RawTables

# Catalogue domains kept as trainings, compared exactly.
ALLOWED_DOMAINS = ["Data", "Développement", "Systèmes & Réseaux", "Cybersécurité"]
DEFAULT_BASE_URL = "https://cours.example.org"
PROVIDER = "OpenClassrooms"

CARD_SCHEMA = ("page_key string, card_pos int, href string, domain string, title string, "
               "level string, duration_text string")
TAG_SCHEMA = "slug string, tag_pos int, tag string"


def _cards_of_pages(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for pages in batches:
        rows = []
        for key, page in zip(pages["page_key"], pages["html"]):
            for card in h.catalogue_cards(page):
                rows.append({"page_key": key, **card})
        yield pd.DataFrame(rows, columns=["page_key", "card_pos", "href", "domain", "title",
                                          "level", "duration_text"])


def _tags_of_pages(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for pages in batches:
        rows = []
        for slug, page in zip(pages["slug"], pages["html"]):
            for pos, tag in enumerate(h.detail_tags(page)):
                rows.append({"slug": slug, "tag_pos": pos, "tag": tag})
        yield pd.DataFrame(rows, columns=["slug", "tag_pos", "tag"])


def extract_cards(pages: DataFrame) -> DataFrame:
    """One row per course card of every catalogue page, in document order."""
    return pages.select("page_key", "html").mapInPandas(_cards_of_pages, CARD_SCHEMA)


def keep_allowed(cards: DataFrame, domains: list[str] = ALLOWED_DOMAINS) -> DataFrame:
    """Titled cards of an allowed domain."""
    titled = F.col("title").isNotNull() & (F.col("title") != "")
    return cards.filter(titled & F.col("domain").isin(domains))


def clean_fields(cards: DataFrame, base_url: str = DEFAULT_BASE_URL) -> DataFrame:
    """Training columns of a card: absolute URL, slug, clean level, months, provider."""
    url = F.when(F.col("href").startswith("/"), F.concat(F.lit(base_url), F.col("href"))).otherwise(F.col("href"))
    slug = F.substring_index(F.regexp_replace(url, "/+$", ""), "/", -1)
    months_re = r"(?U)(\d+)\s*mois"
    months = F.when(F.col("duration_text").rlike(months_re),
                    F.regexp_extract("duration_text", months_re, 1).try_cast("int"))
    return cards.select(
        "page_key", "card_pos", url.alias("url"), slug.alias("slug"), "title", "domain",
        F.translate("level", "\u00a0", " ").alias("level"),
        months.cast("int").alias("duration_months"), F.lit(PROVIDER).alias("provider"))


def first_card_per_url(clean: DataFrame) -> DataFrame:
    """The first card of every URL in (page_key, card_pos) order."""
    rest = [c for c in clean.columns if c not in ("url", "page_key", "card_pos")]
    agg = clean.groupBy("url").agg(F.min(F.struct("page_key", "card_pos", *rest)).alias("f"))
    return agg.select("url", "f.*")


def distinct_details(details: DataFrame) -> DataFrame:
    """Detail pages landed more than once are identical copies: keep one per slug."""
    return details.dropDuplicates(["slug"])


def extract_tags(details: DataFrame) -> DataFrame:
    """Skill tags of each detail page's warning callout, in order.

    Copies of a page give the same tags, which are dropped behind the walk:
    no page is shuffled.
    """
    return details.select("slug", "html").mapInPandas(_tags_of_pages, TAG_SCHEMA).dropDuplicates(["slug", "tag_pos"])


def tag_key(tag) -> F.Column:
    return F.lower(tx.strip_ws(tag))


class CatalogBuild:
    """Catalogue tables of a set of saved pages, as lazily planned DataFrames."""

    def __init__(self, catalog_pages: DataFrame, detail_pages: DataFrame, aliases: DataFrame,
                 base_url: str = DEFAULT_BASE_URL):
        self.aliases = aliases
        self._pages, self._details = catalog_pages, detail_pages
        self._base_url = base_url
        self._cards = self._tags = None

    @property
    def cards(self) -> DataFrame:
        """Parsed cards, checkpointed once so the HTML is walked a single time."""
        if self._cards is None:
            self._cards = materialize(extract_cards(self._pages), "catalog-cards")
        return self._cards

    @property
    def tags(self) -> DataFrame:
        """Parsed detail-page tags, checkpointed once."""
        if self._tags is None:
            self._tags = materialize(extract_tags(self._details), "detail-tags")
        return self._tags

    @property
    def kept(self) -> DataFrame:
        return keep_allowed(self.cards)

    @property
    def clean(self) -> DataFrame:
        return clean_fields(self.kept, self._base_url)

    @property
    def firsts(self) -> DataFrame:
        return first_card_per_url(self.clean)

    def trainings(self) -> DataFrame:
        return self.firsts.select(*schemas.TRAINING_COLUMNS)

    def course_tags(self) -> DataFrame:
        """Tags of the detail page of every stored course's slug."""
        slugs = self.firsts.select("slug").distinct()
        return self.tags.join(slugs, "slug", "left_semi")

    def links(self) -> DataFrame:
        tagged = self.firsts.select("url", "slug").join(self.tags, "slug", "inner")
        keyed = tagged.withColumn("_key", tag_key(F.col("tag")))
        return matching.match_tokens(keyed, "_key", self.aliases).select("url", "skill").distinct()

    def unmatched_tags(self) -> DataFrame:
        keyed = self.course_tags().withColumn("_key", tag_key(F.col("tag")))
        lookup = matching.bounded_broadcast(self.aliases.select(F.col("alias").alias("_key")))
        return keyed.join(lookup, "_key", "left_anti").select("slug", "tag_pos", "tag")


def trainings_merge(target: DataFrame, batch: DataFrame) -> DataFrame:
    """Upsert courses on url: title, domain, level and duration follow the batch, provider stays."""
    return keyed_merge(target, batch, ["url"], schemas.TRAINING_UPDATED, schemas.TRAINING_COLUMNS)


# ---------------------------------------------------------------- queries

def _build(spark: SparkSession, base: str) -> CatalogBuild:
    raw = RawTables(spark, base)
    return CatalogBuild(raw.catalog_pages, raw.detail_pages, raw.skill_aliases)


def html_pages_scan(spark: SparkSession, base: str) -> DataFrame:
    """Saved catalogue and detail pages as keyed HTML strings."""
    raw = RawTables(spark, base)
    cat = raw.catalog_pages.select(F.lit("catalog").alias("kind"), "page_key", "fetched_at", "html")
    det = distinct_details(raw.detail_pages).select(
        F.lit("detail").alias("kind"), F.col("slug").alias("page_key"), "fetched_at", "html")
    return cat.unionByName(det)


def catalog_cards_extract(spark: SparkSession, base: str) -> DataFrame:
    """Every course card of every saved catalogue page."""
    return _build(spark, base).cards


def catalog_domain_filter(spark: SparkSession, base: str) -> DataFrame:
    """Titled cards of the four allowed domains."""
    return _build(spark, base).kept


def catalog_field_clean(spark: SparkSession, base: str) -> DataFrame:
    """Kept cards as training rows with absolute URL, slug, level, months and provider."""
    return _build(spark, base).clean


def trainings_dedup(spark: SparkSession, base: str) -> DataFrame:
    """The first kept card of every course URL."""
    return _build(spark, base).firsts.select("url", "page_key", "card_pos", "title", "domain")


def detail_tags_extract(spark: SparkSession, base: str) -> DataFrame:
    """Skill tags of every distinct detail page."""
    return _build(spark, base).tags


def skills_match_tags(spark: SparkSession, base: str) -> DataFrame:
    """Distinct (course url, canonical skill) pairs from the detail-page tags."""
    return _build(spark, base).links()


def unmatched_tags(spark: SparkSession, base: str) -> DataFrame:
    """Tags of stored courses that match no alias, in original case, repeats kept."""
    return _build(spark, base).unmatched_tags()


def trainings_all(spark: SparkSession, base: str) -> DataFrame:
    """One training row per course URL."""
    return _build(spark, base).trainings()


def trainings_upsert(spark: SparkSession, base: str) -> DataFrame:
    """Courses first listed on odd-numbered pages (stored earlier under provider 'legacy',
    title upper-cased) merged with the full catalogue."""
    build = _build(spark, base)
    page_no = F.regexp_extract(F.col("page_key"), r"([0-9]{4})\.html", 1)
    odd = page_no.try_cast("int") % 2 == 1
    target = build.firsts.filter(odd).select(
        "url", F.upper("title").alias("title"), "domain", "level", "duration_months",
        F.lit("legacy").alias("provider"))
    return trainings_merge(target, build.trainings())

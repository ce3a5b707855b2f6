"""Loaders that write the warehouse tables, and the one-run refresh of all of them.

Each loader computes the next snapshot of its tables from the raw input and
the newest stored snapshot (a keyed merge), writes it to a new version
folder and reads it back.  Replaying an input therefore changes no table
(only the append-only reject log grows), and a run stopped midway is simply
run again: every table it had already written is recomputed to the same
content.

The offer tables are kept in hash buckets of the offer id.  A load reads and
rewrites only the buckets that its offers fall into.

``first_hits``, the first hit of every offer in every run with the skills its
text names, is what all offer tables are derived from.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skillscope.operators.materialize import materialize
from skillscope.operators.merge import insert_ignore, replace_merge
from skillscope.operators.snapshots import Snapshots
from skillscope.plans import departments as dep_plans
from skillscope.plans import market
from skillscope.plans.catalog import CatalogBuild, trainings_merge
from skillscope.plans.history import VERSION_SCHEMA, offer_versions, with_current
from skillscope.plans.offers import OfferBuild, merge_first_hits
from skillscope.plans.retention import not_expired, purge_cutoff
from skillscope.plans.surveys import SurveyBuild, file_profile
from skillscope.session import fresh_folder
from skillscope.sources import schemas
from skillscope.sources.landed import LandedFiles
from skillscope.sources.raw import RawTables

EMPTY = {
    "departments": "dep string, nom string, population int",
    "job_offers": ("external_id string, title string, company string, location string, "
                   "dept_code string, dept_population int, salary_min int, salary_max int, "
                   "contract_type string, source string, published_at timestamp_ntz"),
    "job_offer_skills": "external_id string, skill string",
    "skills": "name string, category string",
    "survey_stats": "skill string, year int, usage_count bigint, avg_salary_usd double",
    "trainings": ("url string, title string, domain string, level string, "
                  "duration_months int, provider string"),
    "training_skills": "url string, skill string",
    "market_summary": ("skill string, job_offer_count bigint, developer_usage_count bigint, "
                       "avg_salary_eur double, training_count bigint, top_dept string, "
                       "top_dept_name string, top_dept_population int, computed_at timestamp_ntz"),
}
# Tables that several loaders change; a refresh writes each of them once.
SHARED = ("skills", "survey_stats")
# Tables that a refresh builds; together they make a release.
TABLES = list(EMPTY)
REJECTS = "rejects"
REJECT_SCHEMA = "source string, context string, value string"
SOURCES = ["departments", "offers", "survey_latest", "survey_archive", "courses", "summary"]


def rejects_of(source: str, context, value, df: DataFrame) -> DataFrame:
    return df.select(F.lit(source).alias("source"), context.cast("string").alias("context"),
                     value.cast("string").alias("value"))


class Warehouse:
    """The warehouse tables of the observatory, stored as versioned snapshots."""

    def __init__(self, spark: SparkSession, root: str, snapshots: Snapshots | None = None):
        self.spark = spark
        self.snap = snapshots or Snapshots(spark, root)
        # During a refresh: the next state of tables that several loaders change.
        self._staged: dict[str, DataFrame] | None = None

    def released(self) -> Warehouse:
        """The tables as the last refresh left them, for reports: later loads do not show."""
        return Warehouse(self.spark, self.snap.root, self.snap.released())

    def table(self, name: str) -> DataFrame:
        if self._staged and name in self._staged:
            return self._staged[name]
        return self.snap.read_or(name, self.spark.createDataFrame([], EMPTY[name]))

    def write(self, name: str, df: DataFrame) -> DataFrame:
        rows = df.select(*self.table(name).columns)
        if self._staged is not None and name in SHARED:
            self._staged[name] = rows
            return rows
        return self.snap.write(name, rows)

    def _write_staged(self) -> None:
        """Write every staged table as one new snapshot."""
        staged, self._staged = self._staged or {}, None
        for name, rows in staged.items():
            self.snap.write(name, rows)

    def rejects(self) -> DataFrame:
        if self.snap.has_log(REJECTS):
            return self.snap.read_log(REJECTS).select("source", "context", "value")
        return self.spark.createDataFrame([], REJECT_SCHEMA)

    def append_rejects(self, df: DataFrame) -> None:
        self.snap.append(REJECTS, df, partition_by=["source"])

    def register_skills(self, found: DataFrame) -> DataFrame:
        return self.write("skills", market.register(self.table("skills"), found.select("skill")))

    # ------------------------------------------------------------ loaders

    def load_departments(self, departments: DataFrame) -> DataFrame:
        batch = departments.dropDuplicates(["dep"]).select(*dep_plans.COLUMNS)
        return self.write("departments", dep_plans.upsert(self.table("departments"), batch))

    def load_offers(self, responses: DataFrame, departments: DataFrame,
                    aliases: DataFrame) -> DataFrame:
        """Merge every run of the responses, in run order, into job_offers and its links.

        The first hits of all runs are kept, and job_offers is the fold over
        them, so an old run loaded again does not undo a later one.
        """
        build = OfferBuild(responses, departments, aliases)
        links = self.store_offers(build)
        self.register_skills(links)
        unmatched = build.unmatched()
        self.append_rejects(rejects_of("offers", F.col("external_id"), F.col("title"), unmatched))
        return self.table("job_offers")

    def store_offers(self, build: OfferBuild) -> DataFrame:
        """Merge first hits into the offer tables, rewriting the buckets of their offers only.

        Returns the links in these buckets.  Offers that an earlier purge
        deleted stay away, however late their responses come again.
        """
        key = ["external_id"]
        cutoff = self._purged_before()
        buckets, hits = self.snap.merge("first_hits", build.batches, key, merge_first_hits)
        offers = build.over(hits).job_offers()
        if cutoff is not None:
            kept = offers.filter(not_expired(F.lit(cutoff)))
            if offers.count() > kept.count():
                kept = materialize(kept, "kept-offers")
                hits = self.snap.write_some("first_hits", hits.join(kept.select(*key), key, "left_semi"), key, buckets)
            offers = kept
        links = insert_ignore(self.snap.read_some("job_offer_skills", buckets) or self.table("job_offer_skills"), build.over(hits).links())
        self.snap.write_some("job_offers", offers, key, buckets)
        self.snap.write_some("runs", self._runs().unionByName(build.runs_seen()).distinct(), ["run_id"])
        return self.snap.write_some("job_offer_skills", links, key, buckets)

    def _runs(self) -> DataFrame:
        return self.snap.read_or("runs", self.spark.createDataFrame([], "run_id int"))

    def _purged_before(self) -> dt.datetime | None:
        """The latest publication time up to which offers were purged."""
        if not self.snap.has_log("purge_log"):
            return None
        return self.snap.read_log("purge_log").agg(F.max("cutoff")).first()[0]

    def refresh_history(self) -> DataFrame:
        """Bring the offer history up to date with the stored first hits; return all versions.

        Only buckets whose first hits were rewritten since the last time are
        computed again.  A run that comes in before stored ones may split the
        versions of any offer, so then all are.
        """
        runs = self._runs()
        known = self.snap.read_or("history_state", self.spark.createDataFrame([], "runs array<int>, bucket int, write int"))
        state = {r["bucket"]: r["write"] for r in known.select("bucket", "write").collect()}
        before = next((r["runs"] for r in known.select("runs").limit(1).collect()), [])
        now = sorted(r["run_id"] for r in runs.collect())
        writes = self.snap.bucket_writes("first_hits")
        in_order = now[:len(before)] == before
        buckets = [b for b in sorted(writes.keys() | state.keys()) if not in_order or state.get(b) != writes.get(b)]
        if buckets:
            hits = self.snap.read_some("first_hits", buckets)
            self.snap.write_some("offer_history", offer_versions(hits, runs), ["external_id"], buckets)
            self.snap.write("history_state", self.spark.createDataFrame(
                [(now, b, w) for b, w in writes.items()], "runs array<int>, bucket int, write int"))
        return with_current(self.snap.read_or("offer_history", self.spark.createDataFrame([], VERSION_SCHEMA)), runs)

    def _merge_stats(self, rows: DataFrame) -> DataFrame:
        return self.write("survey_stats", replace_merge(self.table("survey_stats"), rows, ["skill", "year"]))

    def load_survey_latest(self, survey_rows: DataFrame, aliases: DataFrame) -> DataFrame:
        build = SurveyBuild(survey_rows, aliases)
        stored = build.latest_stats()
        self._merge_stats(stored)
        self.register_skills(stored.select("skill"))
        self.append_rejects(rejects_of("survey_latest", F.col("column"), F.col("token"),
                                       build.unmatched_latest()))
        return stored

    def load_survey_archive(self, survey_rows: DataFrame, aliases: DataFrame) -> DataFrame:
        build = SurveyBuild(survey_rows, aliases)
        stored = build.archive_stats()
        self._merge_stats(stored)
        self.register_skills(stored.select("skill"))
        self.snap.write("survey_file_profile", file_profile(build.archive))
        self.append_rejects(rejects_of("survey_archive", F.col("year"), F.col("token"),
                                       build.unmatched_archive()))
        return stored

    def load_courses(self, catalog_pages: DataFrame, detail_pages: DataFrame,
                     aliases: DataFrame) -> DataFrame:
        build = CatalogBuild(catalog_pages, detail_pages, aliases)
        trainings = self.write("trainings", trainings_merge(self.table("trainings"), build.trainings()))
        links = self.write("training_skills", insert_ignore(self.table("training_skills"), build.links()))
        self.register_skills(links)
        self.append_rejects(rejects_of("courses", F.col("slug"), F.col("tag"), build.unmatched_tags()))
        return trainings

    def apply_categories(self, rules: DataFrame) -> DataFrame:
        return self.write("skills", market.categorize(self.table("skills"), rules))

    def refresh_summary(self, as_of: dt.datetime = market.DEFAULT_AS_OF) -> DataFrame:
        """Recompute every skill's summary from the stored tables and stamp it with ``as_of``."""
        rows = market.summary(self.table("skills"), self.table("job_offers"),
                              self.table("job_offer_skills"), self.table("training_skills"),
                              self.table("survey_stats"), self.table("departments"))
        batch = market.stamped(rows, as_of)
        return self.write("market_summary", market.summary_merge(self.table("market_summary"), batch))

    def purge_offers(self, as_of: dt.datetime) -> tuple[int, DataFrame]:
        """Delete offers published before ``as_of`` minus six months, with their links and first hits.

        Later loads leave such offers out as well.
        """
        offers, key = self.table("job_offers"), ["external_id"]
        doomed = materialize(offers.filter(~not_expired(purge_cutoff(as_of))).select(*key), "expired")
        n = doomed.count()
        # The count is recorded before anything is deleted.
        self.snap.append("purge_log", self.spark.range(1).select(
            F.lit(as_of.strftime("%Y-%m-%d %H:%M:%S")).cast("timestamp_ntz").alias("as_of"),
            purge_cutoff(as_of).alias("cutoff"), F.lit(n).cast("long").alias("deleted")))
        without = lambda stored, gone: stored.join(gone, key, "left_anti")
        for table in ("first_hits", "job_offer_skills", "job_offers"):
            if n and self.snap.exists(table):
                self.snap.merge(table, doomed, key, without)
        return n, self.table("job_offers")

    # ------------------------------------------------------------ one run

    def refresh(self, raw: RawTables, sources: str | list[str] = "all",
                as_of: dt.datetime = market.DEFAULT_AS_OF) -> DataFrame:
        """Run the loaders in order for all sources or the named ones; report written tables.

        Every table gets one new snapshot at most.  An unknown source name is
        an error.
        """
        chosen = SOURCES if sources == "all" else ([sources] if isinstance(sources, str) else sources)
        if unknown := set(chosen) - set(SOURCES):
            raise ValueError(f"unknown sources: {sorted(unknown)}")
        self._staged = {}
        try:
            written = self._load(raw, chosen)
            self._write_staged()
        finally:
            self._staged = None
        if "summary" in chosen:
            self.refresh_summary(as_of)
            written.append("market_summary")
        self.snap.release(TABLES)
        written.append(REJECTS)
        names = list(dict.fromkeys(written))
        counts = [(self.rejects() if n == REJECTS else self.table(n)).agg(
            F.lit(n).alias("table_name"), F.count(F.lit(1)).cast("long").alias("row_count"))
            for n in names]
        return reduce(DataFrame.unionByName, counts)

    def refresh_from_files(self, files: LandedFiles, as_of: dt.datetime = market.DEFAULT_AS_OF) -> DataFrame:
        """A refresh from landed files; those that could not be read are logged in ``unreadable_files``."""
        report = self.refresh(files, as_of=as_of)
        self.snap.append("unreadable_files", files.unreadable())
        return report

    def _load(self, raw: RawTables, chosen: list[str]) -> list[str]:
        """Run the chosen loaders; name the tables they change."""
        written: list[str] = []
        if "departments" in chosen:
            self.load_departments(raw.departments)
            written.append("departments")
        if "offers" in chosen:
            self.load_offers(raw.offer_responses, raw.departments, raw.skill_aliases)
            written += ["job_offers", "job_offer_skills", "skills"]
        if "survey_latest" in chosen:
            self.load_survey_latest(raw.survey_rows, raw.skill_aliases)
            written += ["survey_stats", "skills"]
        if "survey_archive" in chosen:
            self.load_survey_archive(raw.survey_rows, raw.skill_aliases)
            written += ["survey_stats", "skills"]
        if "courses" in chosen:
            self.load_courses(raw.catalog_pages, raw.detail_pages, raw.skill_aliases)
            written += ["trainings", "training_skills", "skills"]
        if "skills" in written or "summary" in chosen:
            self.apply_categories(raw.category_rules)
            written.append("skills")
        return written


# ---------------------------------------------------------------- queries

def _fresh(spark: SparkSession) -> Warehouse:
    return Warehouse(spark, fresh_folder(spark, "warehouse"))


def offers_history(spark: SparkSession, base: str) -> DataFrame:
    """Every version of every offer over the collection runs, from a fresh warehouse."""
    raw = RawTables(spark, base)
    wh = _fresh(spark)
    wh.store_offers(OfferBuild(raw.offer_responses, raw.departments))
    return wh.refresh_history()


def departments_load(spark: SparkSession, base: str) -> DataFrame:
    """Load the department dimension once into a fresh warehouse; return the stored table."""
    return _fresh(spark).load_departments(RawTables(spark, base).departments)


def offers_load(spark: SparkSession, base: str) -> DataFrame:
    """Load every landed response into a fresh warehouse; return the stored job_offers."""
    raw = RawTables(spark, base)
    return _fresh(spark).load_offers(raw.offer_responses, raw.departments, raw.skill_aliases)


def survey_latest_load(spark: SparkSession, base: str) -> DataFrame:
    """Aggregate the latest survey edition and merge it into survey_stats; return its rows."""
    raw = RawTables(spark, base)
    return _fresh(spark).load_survey_latest(raw.survey_rows, raw.skill_aliases)


def survey_archive_load(spark: SparkSession, base: str) -> DataFrame:
    """Aggregate the yearly archive files and merge them into survey_stats; return their rows."""
    raw = RawTables(spark, base)
    return _fresh(spark).load_survey_archive(raw.survey_rows, raw.skill_aliases)


def survey_stats_load(spark: SparkSession, base: str) -> DataFrame:
    """Run the latest then the archive loader; return the stored survey_stats."""
    raw = RawTables(spark, base)
    wh = _fresh(spark)
    wh.load_survey_latest(raw.survey_rows, raw.skill_aliases)
    wh.load_survey_archive(raw.survey_rows, raw.skill_aliases)
    return wh.table("survey_stats")


def catalog_load(spark: SparkSession, base: str) -> DataFrame:
    """Load the saved catalogue into a fresh warehouse; return the stored trainings."""
    raw = RawTables(spark, base)
    return _fresh(spark).load_courses(raw.catalog_pages, raw.detail_pages, raw.skill_aliases)


def market_summary_refresh(spark: SparkSession, base: str) -> DataFrame:
    """Build every table, then recompute and store the market summary."""
    raw = RawTables(spark, base)
    wh = _fresh(spark)
    wh.refresh(raw, "all")
    return wh.table("market_summary")


def warehouse_refresh(spark: SparkSession, base: str) -> DataFrame:
    """Build every warehouse table from the raw inputs in one run; report row counts."""
    return _fresh(spark).refresh(RawTables(spark, base), "all")

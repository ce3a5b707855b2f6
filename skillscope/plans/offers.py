"""Job offers: from landed search responses to the job_offers table and its skill links.

Flow: responses -> one row per hit (posexplode, keeping run, keyword rank and
array position) -> flat offer rows -> first hit per (run, id) -> text
matching -> links; the runs are folded in run order into one row per offer.

Shuffles: the hits are hash-partitioned on the offer id for the per-run
first-hit aggregate.  Texts are matched where they are read, by a join with
the alias index, and only the skills found travel on.  The batches (one small
row per run and id, with its skills) are written once and reused by the fold
over runs, the links and the unmatched list, which regroup those small rows on
the id; the department dimension is broadcast behind a size check.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skillscope.functions import text as tx
from skillscope.operators import matching
from skillscope.operators.materialize import materialize
from skillscope.operators.merge import insert_ignore, keyed_merge
from skillscope.sources import schemas
from skillscope.sources.raw import RawTables

SOURCE_NAME = "france_travail"

# Order of hits for the first-occurrence rules inside one run.
HIT_ORDER = ["keyword_rank", "range_start", "position"]


# ---------------------------------------------------------------- scan

# Offer fields of a hit and where they stand in the response.
HIT_FIELDS = {
    "id": "id", "intitule": "intitule", "description": "description", "typeContrat": "typeContrat",
    "dateCreation": "dateCreation", "entreprise_nom": "entreprise.nom",
    "lieu_libelle": "lieuTravail.libelle", "lieu_commune": "lieuTravail.commune",
    "salaire_libelle": "salaire.libelle",
}
WITHOUT_TEXT = tuple(f for f in HIT_FIELDS if f != "description")


def scan_hits(responses: DataFrame, fields: tuple[str, ...] = tuple(HIT_FIELDS)) -> DataFrame:
    """One row per element of ``resultats``; a null or empty array gives no rows.

    Only the named fields are read.  They are picked before the array is
    exploded, because Spark cannot drop unused fields of an exploded struct.
    """
    picked = F.arrays_zip(*(F.col(f"resultats.{HIT_FIELDS[f]}") for f in fields))
    hits = picked.cast(f"array<struct<{','.join(f'{f}:string' for f in fields)}>>")
    exploded = responses.select(
        "response_id", "run_id", "keyword", "keyword_rank", "range_start",
        F.posexplode(hits).alias("position", "hit"))
    return exploded.select(
        "response_id", "run_id", "keyword", "keyword_rank", "range_start",
        F.col("position").cast("int").alias("position"), *(f"hit.{f}" for f in fields))


def distinct_hits(responses: DataFrame, fields: tuple[str, ...] = tuple(HIT_FIELDS)) -> DataFrame:
    """The hits of every response, a response landed twice (identical rows) counted once."""
    return scan_hits(responses, fields).dropDuplicates(["response_id", "position"])


# ---------------------------------------------------------------- per-hit columns

def flatten_hits(hits: DataFrame) -> DataFrame:
    """Offer columns of each hit; run metadata is kept for the first-occurrence rules.

    A column whose field was not scanned is left out.
    """
    offer = {
        "external_id": ("id", F.col("id")),
        "title": ("intitule", F.coalesce("intitule", F.lit(""))),
        "description": ("description", F.coalesce("description", F.lit(""))),
        "company": ("entreprise_nom", F.col("entreprise_nom")),
        "location": ("lieu_libelle", F.col("lieu_libelle")),
        "commune": ("lieu_commune", F.col("lieu_commune")),
        "salary_label": ("salaire_libelle", F.col("salaire_libelle")),
        "contract_type": ("typeContrat", F.col("typeContrat")),
        "source": (None, F.lit(SOURCE_NAME)),
        "published_at": ("dateCreation", tx.iso_local_timestamp(F.col("dateCreation"))),
        "intitule": ("intitule", F.col("intitule")),
    }
    return hits.select(
        "response_id", "position", "run_id", "keyword_rank", "range_start",
        *(column.alias(name) for name, (field, column) in offer.items() if field is None or field in hits.columns))


def with_dept_code(flat: DataFrame) -> DataFrame:
    return flat.withColumn("dept_code", tx.first_two_chars(F.col("commune")))


def with_salary_bounds(flat: DataFrame) -> DataFrame:
    lo, hi = tx.salary_bounds(F.col("salary_label"))
    return flat.withColumn("salary_min", lo).withColumn("salary_max", hi)


def with_text_tokens(flat: DataFrame) -> DataFrame:
    """Lower-cased ``title + ' ' + description`` and its token set."""
    text = F.lower(F.concat(F.col("title"), F.lit(" "), F.col("description")))
    return flat.withColumn("text", text).withColumn("tokens", tx.tokenize(F.col("text")))


def with_population(flat: DataFrame, departments: DataFrame) -> DataFrame:
    """Population of the offer's department; null for unknown or missing codes."""
    dims = matching.bounded_broadcast(
        departments.select(F.col("dep").alias("_dep"), F.col("population").alias("dept_population")))
    return flat.join(dims, F.col("dept_code") == F.col("_dep"), "left").drop("_dep")


# ---------------------------------------------------------------- batches

def keyed_hits(responses: DataFrame, fields: tuple[str, ...] = WITHOUT_TEXT) -> DataFrame:
    """Flat hits with a usable id."""
    flat = flatten_hits(scan_hits(responses, fields))
    return flat.filter(F.col("external_id").isNotNull() & (F.col("external_id") != ""))


def run_batches(responses: DataFrame, carry: list[str] | None = None,
                fields: tuple[str, ...] = WITHOUT_TEXT) -> DataFrame:
    """Each run's batch: the first hit of every id in (keyword_rank, range_start, position) order.

    A min over a struct led by the order columns is a plain aggregate with a
    map-side partial step, and it is exact even when a response was landed
    twice (identical copies give identical minima).  ``carry`` limits the
    columns kept from the first hit, ``fields`` those read.
    """
    hits = keyed_hits(responses, fields)
    payload = carry or [c for c in hits.columns if c not in ("run_id", "external_id", *HIT_ORDER)]
    best = F.min(F.struct(*HIT_ORDER, *payload)).alias("first")
    agg = hits.groupBy("run_id", "external_id").agg(best)
    return agg.select("run_id", "external_id", "first.*")


def with_skills(batches: DataFrame, responses: DataFrame, matcher: matching.TextMatcher) -> DataFrame:
    """Run batches with ``skills``, the distinct skills that each first hit's text names."""
    hit = ["run_id", "external_id", *HIT_ORDER]
    texts = keyed_hits(responses, ("id", "intitule", "description"))
    text = F.lower(F.concat(F.col("title"), F.lit(" "), F.col("description")))
    texts = texts.select(*hit, matcher.excerpt(text).alias("text"))
    found = matcher.skills(texts, hit, F.col("text"), F.split("text", tx.TOKEN_SPLIT, -1))
    named = found.groupBy(*hit).agg(F.array_sort(F.collect_set("skill")).alias("skills"))
    return batches.join(named, hit, "left").withColumn("skills", F.coalesce("skills", F.array().cast("array<string>")))


def merge_first_hits(stored: DataFrame | None, batch: DataFrame) -> DataFrame:
    """First hits per (run, id) of stored and new batches together.

    A minimum does not depend on the order of delivery, so replaying a run or
    a response, early or late, changes nothing.
    """
    if stored is None:
        return batch
    both = stored.unionByName(batch, allowMissingColumns=True)
    rest = [c for c in both.columns if c not in ("run_id", "external_id", *HIT_ORDER)]
    best = F.min(F.struct(*HIT_ORDER, *rest)).alias("first")
    return both.groupBy("run_id", "external_id").agg(best).select("run_id", "external_id", "first.*")


def batch_offer_rows(batches: DataFrame, departments: DataFrame) -> DataFrame:
    """Warehouse columns for each (run, id) batch row."""
    rows = with_population(with_salary_bounds(with_dept_code(batches)), departments)
    return rows


def fold_runs(batch_rows: DataFrame) -> DataFrame:
    """Fold the run batches in run order as successive upserts.

    The first run of an id sets every column; every later run replaces the
    updated columns, nulls included.  That equals taking the fixed columns
    from the earliest run and the updated ones from the latest run.
    """
    fixed = [c for c in schemas.JOB_OFFER_COLUMNS
             if c not in schemas.JOB_OFFER_UPDATED and c != "external_id"]
    agg = batch_rows.groupBy("external_id").agg(
        F.min_by(F.struct(*fixed), F.col("run_id")).alias("f"),
        F.max_by(F.struct(*schemas.JOB_OFFER_UPDATED), F.col("run_id")).alias("u"))
    cols = {c: F.col(f"f.{c}") for c in fixed}
    cols.update({c: F.col(f"u.{c}") for c in schemas.JOB_OFFER_UPDATED})
    return agg.select("external_id", *[cols[c].alias(c) for c in schemas.JOB_OFFER_COLUMNS[1:]])


def links_of(matches: DataFrame) -> DataFrame:
    """Distinct offer-skill pairs over the given runs."""
    return matches.select("external_id", "skill").distinct()


class OfferBuild:
    """The offer tables of a set of responses, as lazily planned DataFrames.

    Without ``aliases`` no offer text is read, and only the offers can be
    built, not their skills.
    """

    def __init__(self, responses: DataFrame, departments: DataFrame, aliases: DataFrame | None = None):
        self.responses = responses
        self.departments = departments
        self.aliases = aliases
        self._batches = None

    def over(self, batches: DataFrame) -> OfferBuild:
        """The same build over stored first hits instead of its own responses."""
        build = OfferBuild(self.responses, self.departments, self.aliases)
        build._batches = batches
        return build

    @property
    def batches(self) -> DataFrame:
        """Each run's first hit per id, checkpointed once: every offer table reuses it."""
        if self.aliases is None and self._batches is None:
            return run_batches(self.responses)
        if self._batches is None:
            found = with_skills(run_batches(self.responses), self.responses, matching.TextMatcher(self.aliases))
            self._batches = materialize(found, "offer-batches")
        return self._batches

    @property
    def matches(self) -> DataFrame:
        """(run_id, external_id, skill) found in each run's batch text."""
        return self.batches.select("run_id", "external_id", F.explode("skills").alias("skill"))

    def runs(self, first: int | None = None, last: int | None = None) -> "OfferBuild":
        """The same build restricted to a range of collection runs.

        First hits are kept per run, so those already matched are reused.
        """
        cond = F.lit(True)
        if first is not None:
            cond = cond & (F.col("run_id") >= first)
        if last is not None:
            cond = cond & (F.col("run_id") <= last)
        if self.aliases is None:
            return OfferBuild(self.responses.filter(cond), self.departments)
        return self.over(self.batches.filter(cond))

    def runs_seen(self) -> DataFrame:
        """Every run of the responses, also those without hits."""
        return self.responses.select("run_id").distinct()

    def batch_rows(self) -> DataFrame:
        return batch_offer_rows(self.batches, self.departments)

    def job_offers(self) -> DataFrame:
        return fold_runs(self.batch_rows())

    def links(self) -> DataFrame:
        """Distinct offer-skill pairs; none where no texts were matched."""
        if "skills" not in self.batches.columns:
            return self.batches.sparkSession.createDataFrame([], "external_id string, skill string")
        return links_of(self.matches)

    def unmatched(self) -> DataFrame:
        """Batch offers in which no skill was found, per run."""
        return self.batches.filter(F.size("skills") == 0).select(
            "run_id", "external_id", F.coalesce("intitule", F.lit("")).alias("title"))


def offers_upsert_batch(target: DataFrame, batch_rows: DataFrame) -> DataFrame:
    """Merge one run's batch into the offers table (title, population and salary are updated)."""
    batch = batch_rows.select(*schemas.JOB_OFFER_COLUMNS)
    return keyed_merge(target, batch, ["external_id"], schemas.JOB_OFFER_UPDATED,
                       schemas.JOB_OFFER_COLUMNS)


# ---------------------------------------------------------------- queries

def _build(spark: SparkSession, base: str) -> OfferBuild:
    raw = RawTables(spark, base)
    return OfferBuild(raw.offer_responses, raw.departments, raw.skill_aliases)


def offers_json_scan(spark: SparkSession, base: str) -> DataFrame:
    """One row per hit of every distinct landed response, fields as given."""
    return distinct_hits(RawTables(spark, base).offer_responses)


def offers_flatten(spark: SparkSession, base: str) -> DataFrame:
    """Offer columns of every hit: text defaults, constant source, parsed publication time."""
    flat = flatten_hits(offers_json_scan(spark, base))
    return flat.select("response_id", "position", "external_id", "title", "description",
                       "company", "location", "commune", "salary_label", "contract_type",
                       "source", "published_at")


def offers_dept_code(spark: SparkSession, base: str) -> DataFrame:
    """Department code of every hit from its commune code."""
    flat = flatten_hits(distinct_hits(RawTables(spark, base).offer_responses, ("lieu_commune",)))
    return with_dept_code(flat).select("response_id", "position", "commune", "dept_code")


def salary_range_parse(spark: SparkSession, base: str) -> DataFrame:
    """Integer salary range of every hit's salary label."""
    flat = flatten_hits(distinct_hits(RawTables(spark, base).offer_responses, ("salaire_libelle",)))
    return with_salary_bounds(flat).select("response_id", "position", "salary_label", "salary_min", "salary_max")


def text_tokenize(spark: SparkSession, base: str) -> DataFrame:
    """Lower-cased text and token set of every hit, as the skill matcher sees them."""
    return with_text_tokens(offers_flatten(spark, base)).select(
        "response_id", "position", "text", "tokens")


def offers_enrich_population(spark: SparkSession, base: str) -> DataFrame:
    """Department population copied onto every hit."""
    raw = RawTables(spark, base)
    flat = with_dept_code(flatten_hits(distinct_hits(raw.offer_responses, ("lieu_commune",))))
    return with_population(flat, raw.departments).select(
        "response_id", "position", "dept_code", "dept_population")


def offers_dedup(spark: SparkSession, base: str) -> DataFrame:
    """First hit of every usable id within each run."""
    batches = run_batches(RawTables(spark, base).offer_responses, carry=["intitule"], fields=("id", "intitule"))
    return batches.select("run_id", F.col("external_id").alias("id"), *HIT_ORDER, "intitule")


def skills_match_text(spark: SparkSession, base: str) -> DataFrame:
    """Distinct (offer, canonical skill) pairs found in the offers' text over all runs."""
    return _build(spark, base).links()


def unmatched_offers(spark: SparkSession, base: str) -> DataFrame:
    """Per run, the batch offers in which the matcher finds no skill."""
    return _build(spark, base).unmatched()


def job_offers_all_runs(spark: SparkSession, base: str) -> DataFrame:
    """One row per offer id after folding every run's batch in run order."""
    raw = RawTables(spark, base)
    return OfferBuild(raw.offer_responses, raw.departments).job_offers()


def offers_upsert(spark: SparkSession, base: str) -> DataFrame:
    """The offers table of runs 1-7 merged with the batch of run 8."""
    raw = RawTables(spark, base)
    build = OfferBuild(raw.offer_responses, raw.departments)
    target = build.runs(last=7).job_offers()
    batch = build.runs(first=8, last=8).batch_rows()
    return offers_upsert_batch(target, batch)


def links_insert_ignore(spark: SparkSession, base: str) -> DataFrame:
    """Links of runs 1-7 plus the new pairs of run 8; pairs are never removed."""
    build = _build(spark, base)
    target = build.runs(last=7).links()
    batch = build.runs(first=8, last=8).links()
    return insert_ignore(target, batch)

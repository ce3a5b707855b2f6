"""Developer surveys: per-skill usage and pay for every edition.

The latest edition and the yearly archive are aggregated differently on
purpose: the latest counts respondents (a skill once per line, one salary
weight per respondent, rounded), the archive counts every matched mention
with a mention-weighted, unrounded mean.  Both write to ``survey_stats``;
the archive is merged second and wins on a shared (skill, year).

Plan: lines are unpivoted to one row per skill cell (an Expand, no shuffle),
split into tokens with array functions, matched by a broadcast join with
the alias dictionary and aggregated with map-side partial aggregation, so a
skill used by a third of all respondents costs no more than any other.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skillscope.functions import text as tx
from skillscope.operators import matching
from skillscope.operators.materialize import materialize
from skillscope.operators.merge import replace_merge
from skillscope.sources import schemas
from skillscope.sources.raw import RawTables

LATEST_FILE = "latest/devsurvey_2025_public.csv"
LATEST_YEAR = 2025
ARCHIVE_PREFIX = "archive/"

LINE_COLUMNS = ["source_file", "year", "ResponseId", *schemas.ARCHIVE_SKILL_COLUMNS,
                schemas.SALARY_COLUMN]


# Survey lines whose skills one task groups.
LINES_PER_TASK = 100_000


# ---------------------------------------------------------------- scans

def latest_lines(rows: DataFrame, latest_file: str = LATEST_FILE,
                 year: int = LATEST_YEAR) -> DataFrame:
    """Lines of the latest edition with a fixed year, repeats kept."""
    return rows.filter(F.col("source_file") == latest_file).select(
        F.lit(year).cast("int").alias("year"), "ResponseId",
        *schemas.LATEST_SKILL_COLUMNS, schemas.SALARY_COLUMN)


def file_year(source_file) -> F.Column:
    """First four consecutive digits of the file name (after the last '/'), or null."""
    digits = F.regexp_extract(F.substring_index(source_file, "/", -1), r"([0-9]{4})", 1)
    return F.when(digits != "", digits.cast("int"))


def archive_lines(rows: DataFrame) -> DataFrame:
    """Lines of yearly archive files tagged with the file's year; yearless files are skipped."""
    tagged = rows.filter(F.col("source_file").startswith(ARCHIVE_PREFIX)).withColumn(
        "year", file_year(F.col("source_file")))
    return tagged.filter(F.col("year").isNotNull()).select(
        "source_file", "year", "ResponseId", *schemas.ARCHIVE_SKILL_COLUMNS, schemas.SALARY_COLUMN)


def union_years(archive: DataFrame, latest: DataFrame, latest_file: str = LATEST_FILE) -> DataFrame:
    """All editions stacked by column name; columns an edition lacks are null."""
    tagged = latest.withColumn("source_file", F.lit(latest_file))
    stacked = archive.unionByName(tagged, allowMissingColumns=True)
    return stacked.select(*LINE_COLUMNS)


def with_salary(lines: DataFrame) -> DataFrame:
    return lines.withColumn("salary_usd", tx.decimal_or_null(F.col(schemas.SALARY_COLUMN)))


def is_latest(source_file_col: F.Column) -> F.Column:
    return ~source_file_col.startswith(ARCHIVE_PREFIX)


# ---------------------------------------------------------------- cells and tokens

def unpivot_cells(lines: DataFrame) -> DataFrame:
    """One row per non-null skill cell of each line, with the coerced salary.

    The latest edition carries no tools column (it is null in the stacked
    frame), so each edition yields exactly its own skill columns.
    """
    salaried = with_salary(lines)
    long = salaried.unpivot(
        ["source_file", "year", "ResponseId", "salary_usd"], schemas.ARCHIVE_SKILL_COLUMNS,
        "column", "raw_skills")
    return long.filter(F.col("raw_skills").isNotNull()).select(
        "source_file", "year", "ResponseId", "column", "raw_skills", "salary_usd")


def explode_tokens(cells: DataFrame) -> DataFrame:
    """Split cells on ';' into tokens with the edition's normalisation rules.

    Archive: every piece, empty ones included, space-trimmed and lower-cased.
    Latest: an 'NA' cell gives nothing; pieces are stripped of all white space
    and lower-cased, empty pieces dropped, and a repeated token is kept once,
    at its first position.
    """
    pieces = F.split(F.col("raw_skills"), ";", -1)
    archive_tok = F.transform(pieces, lambda p, i: F.struct(i.alias("pos"), F.lower(F.trim(p)).alias("tok")))
    latest_tok = tx.let(
        F.transform(pieces, lambda p: F.lower(tx.strip_ws(p))),
        lambda tokens: F.transform(
            F.array_remove(F.array_distinct(tokens), ""),
            lambda t: F.struct((F.array_position(tokens, t) - 1).cast("int").alias("pos"), t.alias("tok"))))
    latest = is_latest(F.col("source_file"))
    chosen = (F.when(~latest, archive_tok)
              .when(F.col("raw_skills") != F.lit("NA"), latest_tok)
              .otherwise(F.array().cast(archive_tok_type())))
    exploded = cells.select("source_file", "year", "ResponseId", "column", "salary_usd",
                            F.explode(chosen).alias("t"))
    return exploded.select("source_file", "year", "ResponseId", "column",
                           F.col("t.pos").cast("int").alias("token_pos"),
                           F.col("t.tok").alias("token"), "salary_usd")


def archive_tok_type() -> str:
    return "array<struct<pos:int,tok:string>>"


def match_key(token: F.Column, source_file: F.Column) -> F.Column:
    """The form compared with aliases: archive tokens lose all white space first."""
    return F.when(is_latest(source_file), token).otherwise(tx.strip_ws(token))


def matched_tokens(tokens: DataFrame, aliases: DataFrame) -> DataFrame:
    """Tokens equal to an alias, with the canonical skill name."""
    keyed = tokens.withColumn("_key", match_key(F.col("token"), F.col("source_file")))
    return matching.match_tokens(keyed, "_key", aliases).drop("_key")


def unmatched_tokens(tokens: DataFrame, aliases: DataFrame) -> DataFrame:
    keyed = tokens.withColumn("_key", match_key(F.col("token"), F.col("source_file")))
    lookup = matching.bounded_broadcast(aliases.select(F.col("alias").alias("_key")))
    return keyed.join(lookup, "_key", "left_anti").drop("_key")


def numbered(lines: DataFrame) -> DataFrame:
    """Lines whose ResponseId is a number of the line itself, so that repeated lines differ."""
    return lines.withColumn("ResponseId", F.monotonically_increasing_id().cast("string"))


# ---------------------------------------------------------------- aggregates

def usage_by_respondent(latest_tokens_matched: DataFrame, year: int = LATEST_YEAR) -> DataFrame:
    """Respondents per skill and their mean salary, one weight per respondent.

    A respondent is a CSV line, also a repeated one; ``line`` numbers them.
    All tokens of a line are read by one task, so its repeated skills are
    dropped before anything is shuffled.
    """
    users = latest_tokens_matched.groupBy("line", "skill").agg(F.first("salary_usd").alias("salary_usd"))
    return users.groupBy("skill").agg(F.count("*").alias("usage_count"), F.round(F.avg("salary_usd"), 2).alias("avg_salary_usd")).select(
        "skill", F.lit(year).cast("int").alias("year"), "usage_count", "avg_salary_usd")


def usage_by_mention(archive_tokens_matched: DataFrame) -> DataFrame:
    """Matched mentions per (skill, year) with the mention-weighted mean salary."""
    return archive_tokens_matched.groupBy("skill", "year").agg(
        F.count(F.lit(1)).alias("usage_count"),
        F.avg("salary_usd").alias("avg_salary_usd")).select(*schemas.SURVEY_STAT_COLUMNS)


def file_profile(archive: DataFrame) -> DataFrame:
    """Rows, usable columns and missing optional columns of every archive file, plus totals."""
    present = [F.max(F.col(c).isNotNull().cast("int")).alias(c)
               for c in [*schemas.ARCHIVE_SKILL_COLUMNS, schemas.SALARY_COLUMN]]
    per_file = archive.groupBy("source_file", "year").agg(F.count(F.lit(1)).alias("rows"), *present)
    usable = sum((F.coalesce(F.col(c), F.lit(0))
                  for c in [*schemas.ARCHIVE_SKILL_COLUMNS, schemas.SALARY_COLUMN]), F.lit(0))
    missing = F.filter(
        F.array(*[F.when(F.col(c) == 0, F.lit(c)) for c in schemas.OPTIONAL_SKILL_COLUMNS]),
        lambda x: x.isNotNull())
    files = per_file.select("source_file", F.col("year").cast("int").alias("year"),
                            F.col("rows").cast("long").alias("rows"),
                            usable.cast("int").alias("usable_columns"),
                            missing.alias("missing_optional"))
    total = files.agg(F.sum("rows").alias("rows"), F.count(F.lit(1)).alias("files")).select(
        F.lit("ALL").alias("source_file"), F.lit(None).cast("int").alias("year"),
        F.coalesce(F.col("rows"), F.lit(0)).cast("long").alias("rows"),
        F.col("files").cast("int").alias("usable_columns"),
        F.array().cast("array<string>").alias("missing_optional"))
    return files.unionByName(total)


def first_column_of_unknown(latest_unmatched: DataFrame) -> DataFrame:
    """Each unknown latest-edition token once, with the first configured column it occurs in."""
    rank = F.array_position(F.array(*[F.lit(c) for c in schemas.LATEST_SKILL_COLUMNS]), F.col("column"))
    agg = latest_unmatched.groupBy("token").agg(F.min(rank).alias("_rank"))
    names = F.array(*[F.lit(c) for c in schemas.LATEST_SKILL_COLUMNS])
    return agg.select(F.element_at(names, F.col("_rank").cast("int")).alias("column"), "token")


class SurveyBuild:
    """Survey tables of one set of survey lines, as lazily planned DataFrames."""

    def __init__(self, rows: DataFrame, aliases: DataFrame):
        self.aliases = aliases
        self.latest = latest_lines(rows)
        self.archive = archive_lines(rows)
        self.lines = union_years(self.archive, self.latest)
        self.tokens = explode_tokens(unpivot_cells(self.lines))
        self._latest_stats = None
        self._archive_stats = None

    def latest_tokens(self) -> DataFrame:
        """Tokens of the latest edition only, planned from its own scan."""
        only_latest = union_years(self.archive.limit(0), self.latest)
        return explode_tokens(unpivot_cells(only_latest))

    def respondent_tokens(self) -> DataFrame:
        """Tokens of the latest edition with the number of their ``line``."""
        only_latest = union_years(self.archive.limit(0), self.latest)
        return explode_tokens(unpivot_cells(numbered(only_latest))).withColumnRenamed("ResponseId", "line")

    def archive_tokens(self) -> DataFrame:
        """Tokens of the archive files only, planned from their own scan."""
        return explode_tokens(unpivot_cells(union_years(self.archive, self.latest.limit(0))))

    def matches(self) -> DataFrame:
        return matched_tokens(self.tokens, self.aliases)

    def latest_stats(self) -> DataFrame:
        """Per-skill respondents of the latest edition, checkpointed once (one row per skill)."""
        if self._latest_stats is None:
            self._latest_stats = materialize(
                usage_by_respondent(matched_tokens(self.respondent_tokens(), self.aliases)), "survey-latest")
        return self._latest_stats

    def archive_stats(self) -> DataFrame:
        """Per-skill, per-year mentions of the archive, checkpointed once."""
        if self._archive_stats is None:
            self._archive_stats = materialize(
                usage_by_mention(matched_tokens(self.archive_tokens(), self.aliases)), "survey-archive")
        return self._archive_stats

    def skill_names(self) -> DataFrame:
        """Skills matched by any survey token: exactly the skills with a stats row."""
        return self.latest_stats().select("skill").unionByName(self.archive_stats().select("skill"))

    def stats(self) -> DataFrame:
        """Latest edition first, then the archive, which wins on a shared (skill, year)."""
        return replace_merge(self.latest_stats(), self.archive_stats(), ["skill", "year"])

    def unmatched_latest(self) -> DataFrame:
        return first_column_of_unknown(unmatched_tokens(self.latest_tokens(), self.aliases))

    def unmatched_archive(self) -> DataFrame:
        return unmatched_tokens(self.archive_tokens(), self.aliases).select("year", "token").distinct()


# ---------------------------------------------------------------- growth

def usage_growth(lines: DataFrame, aliases: DataFrame) -> DataFrame:
    """Each skill's share of respondents in an edition and in the nearest earlier one.

    Only questions that both editions asked count (skill columns with an
    answer in each), so a new question is no growth.  Every line is a
    respondent, also a repeated one.
    """
    columns = schemas.ARCHIVE_SKILL_COLUMNS
    asked = lines.groupBy("year").agg(F.count("*").alias("lines"), *(F.count(c).alias(c) for c in columns)).orderBy("year").collect()
    # Which edition a year's answers are counted for: its own, and the next one as the earlier share.
    roles = []
    for before, now in zip(asked, asked[1:], strict=False):
        shared = sum(1 << i for i, c in enumerate(columns) if before[c] and now[c])
        roles += [(now["year"], now["year"], before["year"], shared, True, now["lines"]),
                  (before["year"], now["year"], before["year"], shared, False, before["lines"])]
    roles = lines.sparkSession.createDataFrame(
        roles, "year int, for_year int, previous_year int, shared int, current boolean, lines long")
    bit = F.element_at(F.create_map(*(F.lit(x) for i, c in enumerate(columns) for x in (c, 1 << i))), F.col("column"))
    # Nearly every (line, skill) is a group of its own; more lines are dealt over more tasks, so none holds more groups.
    tasks = max(lines.sparkSession.sparkContext.defaultParallelism, sum(a["lines"] for a in asked) // LINES_PER_TASK)
    named = matched_tokens(explode_tokens(unpivot_cells(numbered(lines))), aliases).select("ResponseId", "year", "skill", bit.alias("bit"))
    users = named.repartition(tasks, "ResponseId").groupBy("ResponseId", "year", "skill").agg(F.bit_or("bit").alias("columns"))
    counted = users.groupBy("year", "skill", "columns").agg(F.count("*").alias("users"))
    found = counted.join(matching.bounded_broadcast(roles), "year").filter(F.col("columns").bitwiseAND(F.col("shared")) != 0)
    share = lambda now: F.coalesce(F.sum(F.when(F.col("current") == now, F.col("users"))) / F.max(F.when(F.col("current") == now, F.col("lines"))), F.lit(0.0))
    shares = found.groupBy("skill", "for_year", "previous_year").agg(share(False).alias("previous_share"), share(True).alias("share"))
    return shares.select("skill", F.col("for_year").alias("year"), "previous_year", "previous_share", "share",
                         (F.col("share") - F.col("previous_share")).alias("share_change"))


# ---------------------------------------------------------------- queries

def _build(spark: SparkSession, base: str) -> SurveyBuild:
    raw = RawTables(spark, base)
    return SurveyBuild(raw.survey_rows, raw.skill_aliases)


def survey_csv_scan(spark: SparkSession, base: str) -> DataFrame:
    """Lines of the latest survey edition with year 2025, text unchanged."""
    return latest_lines(RawTables(spark, base).survey_rows)


def survey_archive_scan(spark: SparkSession, base: str) -> DataFrame:
    """Lines of every yearly archive file, tagged with the year of the file name."""
    return archive_lines(RawTables(spark, base).survey_rows)


def survey_union_years(spark: SparkSession, base: str) -> DataFrame:
    """Archive and latest lines stacked by column name."""
    return _build(spark, base).lines


def survey_salary_coerce(spark: SparkSession, base: str) -> DataFrame:
    """The yearly pay text of every stacked line read as a number, null on junk."""
    return with_salary(_build(spark, base).lines).select(
        "source_file", "ResponseId", schemas.SALARY_COLUMN, "salary_usd")


def survey_unpivot(spark: SparkSession, base: str) -> DataFrame:
    """One row per non-null skill cell of every line."""
    return unpivot_cells(_build(spark, base).lines)


def multivalue_explode(spark: SparkSession, base: str) -> DataFrame:
    """Normalised tokens of every skill cell, with their position in the cell."""
    return _build(spark, base).tokens


def skills_match_tokens(spark: SparkSession, base: str) -> DataFrame:
    """Survey tokens mapped to canonical skill names; unknown tokens dropped."""
    return _build(spark, base).matches().select(
        "source_file", "year", "ResponseId", "column", "token_pos", "token", "skill")


def unmatched_survey_latest(spark: SparkSession, base: str) -> DataFrame:
    """Unknown tokens of the latest edition, each with its first configured column."""
    return _build(spark, base).unmatched_latest()


def unmatched_survey_archive(spark: SparkSession, base: str) -> DataFrame:
    """Distinct unknown archive tokens per year, the empty token included."""
    return _build(spark, base).unmatched_archive()


def survey_usage_respondents(spark: SparkSession, base: str) -> DataFrame:
    """Respondents and their mean pay per skill in the latest edition."""
    return _build(spark, base).latest_stats()


def survey_usage_mentions(spark: SparkSession, base: str) -> DataFrame:
    """Mentions and mention-weighted mean pay per skill and archive year."""
    return _build(spark, base).archive_stats()


def survey_file_profile(spark: SparkSession, base: str) -> DataFrame:
    """Row and column profile of every yearly archive file, plus an 'ALL' total row."""
    return file_profile(_build(spark, base).archive)


def survey_stats_upsert(spark: SparkSession, base: str) -> DataFrame:
    """Latest-edition stats with the archive stats merged on (skill, year)."""
    return _build(spark, base).stats()


def survey_stats_all(spark: SparkSession, base: str) -> DataFrame:
    """survey_stats built from both loaders, latest first and archive second."""
    return _build(spark, base).stats()


def survey_skill_growth(spark: SparkSession, base: str) -> DataFrame:
    """How each skill's share of respondents changes from one survey edition to the next."""
    build = _build(spark, base)
    return usage_growth(build.lines, build.aliases)

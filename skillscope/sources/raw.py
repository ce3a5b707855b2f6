"""Readers for the raw inputs.

``RawTables`` reads the landed Parquet tables of one input folder with their
explicit schemas, so Parquet column pruning and filter pushdown apply and no
schema is inferred.  The ``read_*_files`` functions read the same inputs from
the formats they arrive in (JSON responses, CSV survey files, saved HTML,
a JSON alias dictionary) and return the same columns.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skillscope.operators.spread import spread
from skillscope.sources import schemas


# Rows that a scan decodes at a time.  A search response has hundreds of kilobytes,
# and Spark's default of 4096 rows would need more memory than a task has.
ROWS_AT_ONCE = 64


class RawTables:
    """The raw input tables of one landing folder, read lazily by name.

    Opening them sets the session's number of rows that a Parquet scan decodes
    at a time to ``ROWS_AT_ONCE``.
    """

    SCHEMAS = {
        "offer_responses": schemas.OFFER_RESPONSE,
        "survey_rows": schemas.SURVEY_ROW,
        "catalog_pages": schemas.CATALOG_PAGE,
        "detail_pages": schemas.DETAIL_PAGE,
        "skill_aliases": schemas.SKILL_ALIAS,
        "category_rules": schemas.CATEGORY_RULE,
        "departments": schemas.DEPARTMENT,
    }

    def __init__(self, spark: SparkSession, base: str):
        self.spark = spark
        self.base = base.rstrip("/")
        spark.conf.set("spark.sql.parquet.columnarReaderBatchSize", ROWS_AT_ONCE)

    # Tables whose rows carry heavy per-row work (hit arrays, survey lines, HTML).
    SPREAD = {"offer_responses", "survey_rows", "catalog_pages", "detail_pages"}

    def read(self, name: str) -> DataFrame:
        path = f"{self.base}/{name}.parquet"
        df = self.spark.read.schema(self.SCHEMAS[name]).parquet(path)
        return spread(df) if name in self.SPREAD else df

    @property
    def offer_responses(self) -> DataFrame:
        return self.read("offer_responses")

    @property
    def survey_rows(self) -> DataFrame:
        return self.read("survey_rows")

    @property
    def catalog_pages(self) -> DataFrame:
        return self.read("catalog_pages")

    @property
    def detail_pages(self) -> DataFrame:
        return self.read("detail_pages")

    @property
    def skill_aliases(self) -> DataFrame:
        return self.read("skill_aliases")

    @property
    def category_rules(self) -> DataFrame:
        return self.read("category_rules")

    @property
    def departments(self) -> DataFrame:
        return self.read("departments")


def read_offer_response_files(spark: SparkSession, path: str) -> DataFrame:
    """Landed JSON search responses (one object per file) with the explicit nested schema."""
    return spark.read.schema(schemas.OFFER_RESPONSE).option("multiLine", "true").json(path)


def read_survey_csv_files(spark: SparkSession, paths: list[str], source_names: list[str]) -> DataFrame:
    """Survey CSV files read one by one and stacked by header name.

    Yearly files have different headers; one scan over all of them would
    assign values by position, so each file is scanned alone and the frames
    are stacked with ``unionByName(allowMissingColumns=True)``.  Standard CSV
    quoting is used, so doubled quotes and embedded newlines survive.  An
    empty cell is null, a quoted empty text is ''.
    """
    frames = []
    for path, name in zip(paths, source_names):
        df = (spark.read.option("header", "true").option("multiLine", "true")
              .option("escape", '"').option("inferSchema", "false").option("nullValue", "\x00")
              .option("ignoreLeadingWhiteSpace", "false").option("ignoreTrailingWhiteSpace", "false")
              .csv(path))
        keep = [c for c in schemas.SURVEY_COLUMNS if c in df.columns and c != "source_file"]
        frames.append(df.select(F.lit(name).alias("source_file"), *keep))
    stacked = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), frames)
    return stacked.select(*[
        (F.col(c) if c in stacked.columns else F.lit(None)).cast("string").alias(c)
        for c in schemas.SURVEY_COLUMNS])


def read_html_files(spark: SparkSession, path: str, key_column: str) -> DataFrame:
    """Saved HTML files as ``(key, fetched_at, html)``; the key is the file's name without .html."""
    df = spark.read.text(path, wholetext=True)
    return df.select(
        F.regexp_replace("_metadata.file_name", r"\.html$", "").alias(key_column),
        F.col("_metadata.file_modification_time").cast("timestamp_ntz").alias("fetched_at"),
        F.col("value").alias("html"))


def read_alias_json(spark: SparkSession, path: str) -> DataFrame:
    """An alias dictionary stored as one flat JSON object ``{alias: canonical}``."""
    text = spark.read.text(path, wholetext=True)
    pairs = text.select(F.explode(F.from_json("value", "map<string,string>")).alias("alias", "canonical"))
    return pairs.select("alias", "canonical")

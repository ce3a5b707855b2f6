"""Raw inputs as the sources deliver them: one folder of JSON, CSV and HTML files.

====================  ============================================================
``responses/``        one JSON object per search response; its other fields name
                      the folders: ``run_id=3/keyword=spark/.../response_id=17/``
``surveys/``          one CSV file per survey edition, below the path that
                      ``source_file`` gives
``catalog/``          saved catalogue pages, named by their key
``details/``          saved course pages, ``SLUG.html``
``skill_aliases.json``  one object from alias to canonical name
====================  ============================================================

Category rules and departments are curated tables and stay Parquet.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from skillscope.operators.materialize import materialize
from skillscope.sources import schemas
from skillscope.sources.raw import RawTables, read_alias_json, read_survey_csv_files

UNREADABLE = "path string, reason string"


class LandedFiles(RawTables):
    """The raw tables of a folder of landed files, found by looking into it.

    A file that cannot be read is left out and named by ``unreadable``; all
    others load.  A missing folder is an empty table.  The order of files does
    not matter.
    """

    def _files(self, folder: str) -> list[str]:
        """Paths of all non-empty and empty files below a folder, sorted."""
        try:
            found = (self.spark.read.format("binaryFile").option("recursiveFileLookup", "true")
                     .load(f"{self.base}/{folder}").select("path").collect())
        except AnalysisException:
            return []
        return sorted(r["path"] for r in found)

    def _empty(self, name: str) -> DataFrame:
        return self.spark.createDataFrame([], self.SCHEMAS[name])

    @cached_property
    def _responses(self) -> DataFrame | None:
        """Every response file parsed once, broken ones with their text in ``_corrupt_record``."""
        if not self._files("responses"):
            return None
        schema = StructType([*schemas.OFFER_RESPONSE.fields, StructField("_corrupt_record", StringType())])
        rows = self.spark.read.schema(schema).option("multiLine", "true").json(f"{self.base}/responses")
        return materialize(rows.select("*", F.col("_metadata.file_path").alias("_path")), "responses")

    @property
    def offer_responses(self) -> DataFrame:
        if self._responses is None:
            return self._empty("offer_responses")
        return self._responses.filter("_corrupt_record is null").select(*schemas.OFFER_RESPONSE.names)

    @cached_property
    def _surveys(self) -> tuple[DataFrame, list[tuple[str, str]]]:
        """All survey lines, and the files without a readable header."""
        paths, names, broken = [], [], []
        for path in self._files("surveys"):
            try:
                header = self.spark.read.option("header", "true").csv(path).columns
                reason = "" if "ResponseId" in header else "no ResponseId column"
            except AnalysisException as error:
                reason = str(error.getCondition())
            if reason:
                broken.append((path, reason))
            else:
                paths.append(path)
                names.append(path.split(f"{self.base}/surveys/", 1)[-1])
        return (read_survey_csv_files(self.spark, paths, names) if paths else self._empty("survey_rows")), broken

    @property
    def survey_rows(self) -> DataFrame:
        return self._surveys[0]

    def _pages(self, folder: str, name: str, key: str, suffix: str) -> DataFrame:
        if not self._files(folder):
            return self._empty(name)
        pages = self.spark.read.option("recursiveFileLookup", "true").text(f"{self.base}/{folder}", wholetext=True)
        within = F.substring_index("_metadata.file_path", f"/{folder}/", -1)
        return pages.select(F.regexp_replace(within, suffix, "").alias(key),
                            F.col("_metadata.file_modification_time").cast("timestamp_ntz").alias("fetched_at"), F.col("value").alias("html"))

    @property
    def catalog_pages(self) -> DataFrame:
        return self._pages("catalog", "catalog_pages", "page_key", "^$")

    @property
    def detail_pages(self) -> DataFrame:
        return self._pages("details", "detail_pages", "slug", r"\.html\z")

    @property
    def skill_aliases(self) -> DataFrame:
        return read_alias_json(self.spark, f"{self.base}/skill_aliases.json")

    def unreadable(self) -> DataFrame:
        """The files that were left out: (path, reason)."""
        found = self.spark.createDataFrame(self._surveys[1], UNREADABLE)
        if self._responses is None:
            return found
        return found.unionByName(self._responses.filter("_corrupt_record is not null").select(
            F.col("_path").alias("path"), F.lit("broken JSON").alias("reason")))

"""Readers of landed files: JSON responses, per-file survey CSVs, saved HTML, a JSON dictionary.

Each test writes files derived from the Parquet tables into a fresh folder
and checks that reading them back gives the same rows.
"""

from __future__ import annotations

import json
import tempfile
from pathlib import Path

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from compare import assert_same_rows, spark_rows
from skillscope.sources import raw as readers
from skillscope.sources.raw import RawTables


def test_json_responses_read_back(spark, sf0001):
    table = RawTables(spark, sf0001).offer_responses
    folder = tempfile.mkdtemp(prefix="json-", dir="/tmp")
    for i, row in enumerate(pq.read_table(f"{sf0001}/offer_responses.parquet").to_pylist()):
        row["fetched_at"] = row["fetched_at"].isoformat()
        Path(folder, f"response-{i:04d}.json").write_text(json.dumps(row, ensure_ascii=False, indent=1))
    back = readers.read_offer_response_files(spark, folder)
    assert_same_rows(spark_rows(back), spark_rows(table))


def test_survey_files_are_stacked_by_header_name(spark, sf0001):
    rows = RawTables(spark, sf0001).survey_rows
    folder = Path(tempfile.mkdtemp(prefix="csv-", dir="/tmp"))
    names = sorted(r["source_file"] for r in rows.select("source_file").distinct().collect())
    paths = []
    for i, name in enumerate(names):
        part = rows.filter(F.col("source_file") == name).drop("source_file")
        present = [c for c in part.columns if part.filter(F.col(c).isNotNull()).limit(1).count()]
        # Each file gets its own column order, as yearly files do.
        present = present[i % 3:] + present[:i % 3]
        path = str(folder / f"file{i}")
        (part.select(*present).coalesce(1).write.option("header", "true").option("escape", '"')
         .option("ignoreLeadingWhiteSpace", "false").option("ignoreTrailingWhiteSpace", "false")
         .csv(path))
        paths.append(path)
    back = readers.read_survey_csv_files(spark, paths, names)
    assert_same_rows(spark_rows(back), spark_rows(rows))


def test_html_files_read_as_whole_text(spark, sf0001):
    folder = Path(tempfile.mkdtemp(prefix="html-", dir="/tmp"))
    pages = pq.read_table(f"{sf0001}/catalog_pages.parquet").to_pylist()
    for p in pages:
        Path(folder, p["page_key"].replace("/", "_")).write_text(p["html"], encoding="utf-8")
    back = {r["page_key"]: r["html"] for r in readers.read_html_files(spark, str(folder), "page_key").collect()}
    assert back == {p["page_key"].replace("/", "_").removesuffix(".html"): p["html"] for p in pages}


def test_alias_json_read_back(spark, sf0001):
    pairs = pq.read_table(f"{sf0001}/skill_aliases.parquet").to_pylist()
    path = Path(tempfile.mkdtemp(prefix="alias-", dir="/tmp"), "aliases.json")
    path.write_text(json.dumps({p["alias"]: p["canonical"] for p in pairs}, ensure_ascii=False, indent=2))
    back = readers.read_alias_json(spark, str(path))
    assert sorted(tuple(r) for r in back.collect()) == sorted((p["alias"], p["canonical"]) for p in pairs)


def test_csv_quoting_survives(spark):
    # A made-up two-line survey file with a quoted newline, doubled quotes and a missing column.
    folder = Path(tempfile.mkdtemp(prefix="csvq-", dir="/tmp"))
    (folder / "f.csv").write_text(
        'ResponseId,LanguageHaveWorkedWith,ConvertedCompYearly\n'
        '1,"Python;SQL",100\n'
        '2,"C ""sharp"";Go\nstill line two", NA \n', encoding="utf-8")
    rows = readers.read_survey_csv_files(spark, [str(folder / "f.csv")], ["archive/x_2024.csv"]).collect()
    got = {r["ResponseId"]: (r["LanguageHaveWorkedWith"], r["ConvertedCompYearly"], r["ToolsTechHaveWorkedWith"])
           for r in rows}
    assert got == {"1": ("Python;SQL", "100", None),
                   "2": ('C "sharp";Go\nstill line two', " NA ", None)}


def test_scans_hold_few_search_responses_at_a_time(spark, sf0001):
    spark.conf.unset("spark.sql.parquet.columnarReaderBatchSize")
    RawTables(spark, sf0001)
    assert int(spark.conf.get("spark.sql.parquet.columnarReaderBatchSize")) <= 64

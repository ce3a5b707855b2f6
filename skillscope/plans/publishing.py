"""The service's standing reports, written from one release of the warehouse."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skillscope.operators.matching import bounded_broadcast
from skillscope.operators.materialize import materialize
from skillscope.plans import reports
from skillscope.plans.warehouse import Warehouse
from skillscope.session import fresh_folder
from skillscope.sources.raw import RawTables

# What names a row of each report, and its leading number.
HEADLINES = {
    "skills_list": ("name", "job_offer_count"),
    "market_top_skills": ("skill", "job_offer_count"),
    "market_by_department": ("dept_code", "job_count"),
    "survey_top_skills": ("name", "usage_count"),
    "trainings_list": ("url", "duration_months"),
    "jobs_search": ("external_id", "salary_min"),
}


def standing_reports(wh: Warehouse) -> dict[str, DataFrame]:
    """Every standing report, in its order, from stored tables only."""
    t = wh.table
    return {
        "skills_list": reports.list_skills(t("skills"), t("market_summary")),
        "market_top_skills": reports.top_skills(t("skills"), t("market_summary")),
        "market_by_department": reports.busiest_departments(t("job_offers"), t("departments")),
        "survey_top_skills": reports.most_used_skills(t("survey_stats"), t("skills")),
        "trainings_list": reports.list_trainings(t("trainings")),
        "jobs_search": reports.search_offers(t("job_offers"), t("job_offer_skills")),
    }


def ranked(ordered: DataFrame) -> DataFrame:
    """Sorted rows with their place, ``rank``, counted from 1.

    The sort leaves each task a range of rows; only the number of rows per task is gathered.
    """
    placed = materialize(ordered.withColumn("_at", F.monotonically_increasing_id()), "ranked")
    task = F.shiftright("_at", 33)
    sizes = sorted(tuple(r) for r in placed.groupBy(task.alias("task")).count().collect())
    starts, done = [], 0
    for number, size in sizes:
        starts.append((number, done - (number << 33) + 1))
        done += size
    shift = ordered.sparkSession.createDataFrame(starts, "_task long, _shift long")
    rows = placed.withColumn("_task", task).join(bounded_broadcast(shift), "_task")
    return rows.select((F.col("_at") + F.col("_shift")).cast("int").alias("rank"), *ordered.columns)


def publish_reports(wh: Warehouse) -> dict[str, DataFrame]:
    """Write every standing report in full, as ``reports/<name>`` beside the tables.

    They answer from the newest release: what was loaded since the last
    refresh does not show, and publishing again gives the same rows.
    """
    return {name: wh.snap.write(f"reports/{name}", ranked(rows)) for name, rows in standing_reports(wh.released()).items()}


def headlines(published: dict[str, DataFrame]) -> DataFrame:
    """One row per report row: report, rank, item and value."""
    rows = [df.select(F.lit(name).alias("report"), "rank", F.col(HEADLINES[name][0]).alias("item"),
                      F.col(HEADLINES[name][1]).cast("long").alias("value")) for name, df in published.items()]
    return reduce(DataFrame.unionByName, rows)


def reports_publish(spark: SparkSession, base: str) -> DataFrame:
    """Refresh a new warehouse once and publish its standing reports."""
    wh = Warehouse(spark, fresh_folder(spark, "warehouse"))
    wh.refresh(RawTables(spark, base))
    return headlines(publish_reports(wh))

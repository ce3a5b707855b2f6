"""Versions of job offers over the collection runs.

A version is a longest stretch of successive runs that list the offer with the
same visible values.  Only an offer's own runs are looked at together, so its
history is one small sort.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from skillscope.operators.matching import bounded_broadcast
from skillscope.plans.offers import with_dept_code, with_salary_bounds

# What makes a version: a change of any of these starts a new one.
VALUES = ["title", "company", "location", "dept_code", "salary_min", "salary_max", "contract_type"]
VERSION_SCHEMA = ("external_id string, version int, first_run int, last_run int, title string, company string, location string, "
                  "dept_code string, salary_min int, salary_max int, contract_type string")


def offer_versions(first_hits: DataFrame, runs: DataFrame) -> DataFrame:
    """One row per version of each offer, numbered from 1 in run order.

    ``first_hits`` has one row per run and offer, ``runs`` every run, also
    those without hits: an offer that misses a run starts a new version.
    """
    order = runs.select("run_id", F.row_number().over(Window.orderBy("run_id")).alias("_place"))
    rows = with_salary_bounds(with_dept_code(first_hits)).select("run_id", "external_id", F.struct(*VALUES).alias("_values"))
    rows = rows.join(bounded_broadcast(order), "run_id")
    own = Window.partitionBy("external_id").orderBy("_place")
    goes_on = (F.lag("_place").over(own) == F.col("_place") - 1) & F.lag("_values").over(own).eqNullSafe(F.col("_values"))
    rows = rows.withColumn("_new", (~F.coalesce(goes_on, F.lit(False))).cast("int"))
    rows = rows.withColumn("version", F.sum("_new").over(own).cast("int"))
    return rows.groupBy("external_id", "version").agg(
        F.min("run_id").alias("first_run"), F.max("run_id").alias("last_run"), F.first("_values").alias("_values")).select(
        "external_id", "version", "first_run", "last_run", "_values.*")


def with_current(versions: DataFrame, runs: DataFrame) -> DataFrame:
    """Versions with ``is_current``: whether the latest run still lists them."""
    latest = runs.agg(F.max("run_id")).first()[0]
    return versions.select("external_id", "version", "first_run", "last_run",
                           F.coalesce(F.col("last_run") == F.lit(latest).cast("int"), F.lit(False)).alias("is_current"), *VALUES)

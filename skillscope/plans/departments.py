"""The department dimension: scans, statistics and its keyed upsert.

The dimension is small and fixed in size (one row per department), so the
global sorts and aggregates here run on a handful of rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skillscope.operators.merge import keyed_merge
from skillscope.sources.raw import RawTables

COLUMNS = ["dep", "nom", "population"]


def by_population(departments: DataFrame) -> DataFrame:
    """Largest population first, unknown populations ahead of all others, then by code."""
    return departments.select(*COLUMNS).orderBy(F.col("population").desc_nulls_first(),
                                                 F.col("dep").asc())


def stats(departments: DataFrame) -> DataFrame:
    mean = F.avg("population")
    return departments.agg(
        F.count(F.lit(1)).alias("total"),
        F.sum("population").cast("long").alias("total_population"),
        F.when(mean != 0, F.round(mean, 0)).alias("avg_population"),
        F.max("population").alias("max_population"),
        F.min("population").alias("min_population"))


def upsert(target: DataFrame, batch: DataFrame) -> DataFrame:
    """Merge on dep: a known code takes the batch's name and population."""
    return keyed_merge(target, batch, ["dep"], ["nom", "population"], COLUMNS)


def departments_scan(spark: SparkSession, base: str) -> DataFrame:
    """All departments, largest population first."""
    return by_population(RawTables(spark, base).departments)


def departments_stats(spark: SparkSession, base: str) -> DataFrame:
    """Row count, total, rounded mean, maximum and minimum population."""
    return stats(RawTables(spark, base).departments)


def departments_top(spark: SparkSession, base: str, n: int = 10) -> DataFrame:
    """The ``n`` most populous departments."""
    return by_population(RawTables(spark, base).departments).limit(n)


def department_lookup(spark: SparkSession, base: str, dept_code: str = "75") -> DataFrame:
    """The department with exactly this code, or no row."""
    return RawTables(spark, base).departments.filter(F.col("dep") == dept_code).select(*COLUMNS)


def departments_upsert(spark: SparkSession, base: str) -> DataFrame:
    """Codes below '50' (population + 1) merged with codes from '30' on (name upper-cased)."""
    d = RawTables(spark, base).departments
    target = d.filter(F.col("dep") < "50").select(
        "dep", "nom", (F.col("population") + 1).alias("population"))
    batch = d.filter(F.col("dep") >= "30").select("dep", F.upper("nom").alias("nom"), "population")
    return upsert(target, batch)

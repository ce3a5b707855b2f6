"""The alias dictionary shared by every skill matcher."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from skillscope.sources.raw import RawTables


def alias_dictionary_scan(spark: SparkSession, base: str) -> DataFrame:
    """Alias and canonical-name pairs, unchanged; several aliases may share a canonical name."""
    return RawTables(spark, base).skill_aliases.select("alias", "canonical")

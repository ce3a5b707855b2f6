"""How long offers are kept."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

RETENTION_MONTHS = 6


def purge_cutoff(as_of: dt.datetime) -> Column:
    """``as_of`` minus six calendar months, the day clamped to the month's end."""
    stamp = F.lit(as_of.strftime("%Y-%m-%d %H:%M:%S")).cast("timestamp_ntz")
    return stamp - F.make_ym_interval(F.lit(0), F.lit(RETENTION_MONTHS))


def not_expired(cutoff: Column) -> Column:
    """Whether an offer is kept: published at the cutoff or later, or at an unknown time."""
    return F.col("published_at").isNull() | (F.col("published_at") >= cutoff.cast("timestamp_ntz"))


def purge_split(offers: DataFrame, as_of: dt.datetime) -> tuple[DataFrame, DataFrame]:
    """(offers to delete, offers kept)."""
    kept = not_expired(purge_cutoff(as_of))
    return offers.filter(~kept), offers.filter(kept)

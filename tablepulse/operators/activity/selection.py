"""Activity log filters and aggregations shared by most reports."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablepulse.functions.times import truncate_to_month
from tablepulse.sources.activity import VIEW

TIMESTAMP_COL = "activity_timestamp"


def activity_month() -> Column:
    """Truncate the activity timestamp to its calendar month, aliased as ``month_start``."""
    return truncate_to_month(TIMESTAMP_COL).alias("month_start")


def having(log: DataFrame, *required: str) -> DataFrame:
    """Drop rows with a null in any ``required`` column. Unlike ``dropna``, the filter is pushed down to the scan."""
    return (
        log.filter(" AND ".join(f"{name} IS NOT NULL" for name in required))
        if required
        else log
    )


def filter_attributable(log: DataFrame) -> DataFrame:
    """Return the rows with a non-null user id and timestamp."""
    return having(log, "user_id", TIMESTAMP_COL)


def views(log: DataFrame, *required: str) -> DataFrame:
    """Return the product views in which all ``required`` columns are non-null."""
    return having(log.filter(F.col("activity_type") == VIEW), *required)


def user_months(log: DataFrame) -> DataFrame:
    """Aggregate to one row per user and month: ``user_id, month_start, activities, first_seen``.

    Partial aggregation runs before the shuffle, and afterwards even a hot key has only one row per month,
    so a window partitioned by user is safe from skew.
    """
    return log.groupBy("user_id", activity_month()).agg(
        F.count("*").alias("activities"), F.min(TIMESTAMP_COL).alias("first_seen")
    )

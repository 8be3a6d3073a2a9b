"""The monthly report: active users, new-user retention, activities per user and top products."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablepulse.functions.numbers import format_percent, ratio
from tablepulse.functions.times import format_month
from tablepulse.operators.activity.products import (
    most_viewed_products,
    top_products_summary,
)
from tablepulse.operators.activity.retention import monthly_user_counts
from tablepulse.operators.activity.selection import TIMESTAMP_COL, having, user_months

# Multiplier applied to the retention rate before the percent sign is appended.
RETENTION_FORMATS = {"percent": 100, "legacy": 1}

METRIC_COLUMNS = ("mau", "retention_rate", "avg_activities_per_user", "top_products")


def user_activity_summary(
    log: DataFrame, k: int = 3, retention_format: str = "percent"
) -> DataFrame:
    """Return one row per month with activity, newest first. Null timestamps form a null month that sorts last.

    Three retained users of eight are formatted as ``37.50%``, or as ``0.38%`` in the ``legacy`` format. The log is read
    in three column-pruned scans: for the user metrics, for the ranking and for the top products' payloads.
    """
    top_products = most_viewed_products(having(log, TIMESTAMP_COL), k)
    return assemble_summary(
        monthly_user_counts(user_months(log)),
        top_products_summary(top_products),
        retention_format,
    )


def assemble_summary(
    user_counts: DataFrame, product_lists: DataFrame, retention_format: str = "percent"
) -> DataFrame:
    """Build the report from the results of ``monthly_user_counts`` and ``top_products_summary``."""
    if retention_format not in RETENTION_FORMATS:
        raise ValueError(
            f"retention_format must be one of {sorted(RETENTION_FORMATS)}, not {retention_format!r}"
        )
    scaled_retained = F.col("retained_users") * RETENTION_FORMATS[retention_format]
    # Plain equality would push a not-null filter into one of the ranking's two uses, and Spark would compute it twice.
    join_condition = F.col("year_month").eqNullSafe(F.col("listed_month"))
    return (
        user_counts.withColumn("year_month", format_month("month_start"))
        .join(
            product_lists.withColumnRenamed("year_month", "listed_month"),
            join_condition,
            "left",
        )
        .orderBy(F.desc_nulls_last("month_start"))
        .select(
            "year_month",
            "mau",
            format_percent(
                ratio(scaled_retained, F.greatest("new_users", F.lit(1)), scale=2)
            ).alias("retention_rate"),
            ratio(F.col("activities"), F.col("mau")).alias("avg_activities_per_user"),
            "top_products",
        )
    )

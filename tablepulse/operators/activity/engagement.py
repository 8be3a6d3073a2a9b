"""Active user counts and engagement metrics."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tablepulse.functions.moments import beyond
from tablepulse.functions.numbers import ratio
from tablepulse.functions.times import format_month
from tablepulse.operators.activity.selection import (
    TIMESTAMP_COL,
    activity_month,
    filter_attributable,
    user_months,
)
from tablepulse.runtime import repartition_by_keys


def monthly_active_users(activity_df: DataFrame) -> DataFrame:
    """Count distinct active users per month. Rows with a null timestamp are grouped under a null month."""
    return activities_per_user(activity_df).select("month_start", "year_month", "mau")


def activities_per_user(activity_df: DataFrame) -> DataFrame:
    """Return monthly active users, total activities and average activities per user.

    Rows with a null user id count towards activities but not users.
    """
    return (
        user_months(activity_df)
        .groupBy("month_start")
        .agg(
            F.count("user_id").alias("mau"),
            F.sum("activities").alias("total_activity_cnt"),
        )
        .transform(with_average)
    )


def with_average(months: DataFrame) -> DataFrame:
    """Add the month label and average activities per user to ``month_start, mau, total_activity_cnt``."""
    return months.select(
        "month_start",
        format_month("month_start").alias("year_month"),
        "mau",
        "total_activity_cnt",
        ratio(F.col("total_activity_cnt"), F.col("mau")).alias(
            "avg_activities_per_user"
        ),
    )


def _activity_histogram(activity_df: DataFrame) -> DataFrame:
    """Count ``users`` by month and number of ``activities``, and add each month's ``mau`` and ``total``.

    N rows produce at most sqrt(2N) distinct counts, so a month's histogram always fits in one task.
    """
    month_window = Window.partitionBy("month_start")
    histogram = (
        user_months(filter_attributable(activity_df))
        .groupBy("month_start", "activities")
        .agg(F.count("*").alias("users"))
    )
    return histogram.withColumns(
        {
            "mau": F.sum("users").over(month_window),
            "total": F.sum(F.col("users") * F.col("activities")).over(month_window),
        }
    )


def activities_per_user_distribution(
    activity_df: DataFrame, percentiles: Sequence[int] = (50, 90, 99)
) -> DataFrame:
    """Compute exact monthly nearest-rank percentiles of activities per user, and the most active user's share."""
    cumulative_users = F.sum("users").over(
        Window.partitionBy("month_start").orderBy("activities")
    )
    percentile_aggs = [
        F.min(
            F.when(
                F.col("users_so_far") * 100 >= F.col("mau") * percentile,
                F.col("activities"),
            )
        ).alias(f"p{percentile}")
        for percentile in percentiles
    ]
    return (
        _activity_histogram(activity_df)
        .withColumn("users_so_far", cumulative_users)
        .groupBy("month_start", "mau")
        .agg(
            *percentile_aggs,
            F.max("activities").alias("max_activities"),
            ratio(F.max("activities"), F.max("total")).alias("top_user_share"),
        )
        .select(format_month("month_start").alias("year_month"), "*")
        .drop("month_start")
    )


def activity_without_outlier_users(
    activity_df: DataFrame, threshold: float = 3
) -> DataFrame:
    """Compute monthly average activities per user, with and without outlier users.

    An outlier's activity count is more than ``threshold`` standard deviations above the monthly mean.
    """
    activities, users, mau, total = map(F.col, ("activities", "users", "mau", "total"))
    mean = total / mau
    sum_of_squares = F.sum(users * F.pow(activities - mean, 2)).over(
        Window.partitionBy("month_start")
    )
    is_outlier = (activities > mean) & beyond(
        activities, mean, F.col("deviation"), threshold
    )
    outlier_users = F.when(is_outlier, users).otherwise(0)
    return (
        _activity_histogram(activity_df)
        .withColumn("deviation", F.sqrt(F.try_divide(sum_of_squares, mau - 1)))
        .groupBy("month_start", "mau", "total")
        .agg(
            F.sum(outlier_users).alias("outlier_users"),
            F.sum(outlier_users * activities).alias("outlier_activities"),
        )
        .select(
            format_month("month_start").alias("year_month"),
            "mau",
            "outlier_users",
            "outlier_activities",
            ratio(total, mau).alias("avg_all"),
            ratio(
                total - F.col("outlier_activities"), mau - F.col("outlier_users")
            ).alias("avg_without_outliers"),
        )
    )


def rolling_active_users(
    activity_df: DataFrame, window_days: Sequence[int] = (7, 30)
) -> DataFrame:
    """Count exact distinct users for each day with activity and for its trailing windows of ``window_days`` days.

    Each user is attributed only to their most recent active day, which covers the interval until their next one.
    This turns distinct counts into sums, and intervals are exploded into days only after users are aggregated.
    """
    max_window_days = max(window_days)
    next_active_day = F.lead("day").over(Window.partitionBy("user_id").orderBy("day"))
    intervals = (
        filter_attributable(activity_df)
        .select("user_id", F.to_date(TIMESTAMP_COL).alias("day"))
        .distinct()
        .select(
            "day",
            F.least(F.datediff(next_active_day, "day"), F.lit(max_window_days)).alias(
                "length"
            ),
        )
        .groupBy("day", "length")
        .agg(F.count("*").alias("users"))
    )
    return (
        intervals.withColumn(
            "age", F.explode(F.sequence(F.lit(0), F.col("length") - 1))
        )
        .groupBy(F.date_add("day", "age").alias("activity_date"))
        .agg(
            *[
                F.sum(F.when(F.col("age") < days, F.col("users"))).alias(
                    f"users_{days}d"
                )
                for days in (1, *window_days)
            ]
        )
        .filter(F.col("users_1d") > 0)
        .withColumn(
            "stickiness", ratio(F.col("users_1d"), F.col(f"users_{max_window_days}d"))
        )
    )


def activity_type_rollup(activity_df: DataFrame) -> DataFrame:
    """Count activities, distinct users and distinct products by month and type, with subtotals and a grand total.

    Rows are pre-aggregated to one per id, month and type. Each subtotal counts only the first row of an id, which
    turns distinct counts into sums. The cube's four-fold expansion then applies only to the sums per month and type.
    """
    exploded_ids = F.posexplode(F.array("user_id", "product_id")).alias("kind", "id")
    dimensions = ["month_start", "activity_type"]
    id_counts = (
        activity_df.select(activity_month(), "activity_type", exploded_ids)
        .groupBy("id", "kind", *dimensions)
        .count()
    )
    id_window = Window.partitionBy("id", "kind").orderBy("month_start")
    id_type_window = Window.partitionBy("id", "kind", "activity_type").orderBy(
        "month_start"
    )
    is_first = F.row_number().over(id_window) == 1
    is_first_by_grain = {
        "month_type": F.lit(True),
        "month": is_first
        | ~F.lag("month_start").over(id_window).eqNullSafe(F.col("month_start")),
        "type": F.row_number().over(id_type_window) == 1,
        "total": is_first,
    }
    is_user = F.col("kind") == 0
    grouping_id = F.grouping_id().cast("int")

    def count_distinct_ids(kind_filter: Column) -> Column:
        return F.array(
            *[
                F.sum(F.when(kind_filter, F.col(grain)).otherwise(0))
                for grain in is_first_by_grain
            ]
        )[grouping_id]

    return (
        repartition_by_keys(id_counts, ["id", "kind"], activity_df.count())
        .withColumns(
            {
                grain: flag & F.col("id").isNotNull()
                for grain, flag in is_first_by_grain.items()
            }
        )
        .groupBy("kind", *dimensions)
        .agg(
            F.sum("count").alias("activities"),
            *[F.count_if(grain).alias(grain) for grain in is_first_by_grain],
        )
        .cube(*dimensions)
        .agg(
            F.array(*map(F.lit, is_first_by_grain))[grouping_id].alias("grain"),
            F.sum(F.when(is_user, F.col("activities"))).alias("activity_count"),
            count_distinct_ids(is_user).alias("user_count"),
            count_distinct_ids(~is_user).alias("product_count"),
        )
        .select(
            "grain",
            format_month("month_start").alias("year_month"),
            "activity_type",
            "activity_count",
            "user_count",
            "product_count",
        )
    )

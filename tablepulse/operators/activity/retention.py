"""New-user cohorts and retention metrics.

"New" means first seen anywhere in the input, so filtering the log by date beforehand changes the cohorts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tablepulse.functions.numbers import ratio
from tablepulse.functions.times import format_month, months_apart
from tablepulse.operators.activity.selection import (
    TIMESTAMP_COL,
    activity_month,
    filter_attributable,
    user_months,
)
from tablepulse.sources.activity import VIEW


def _user_history_window() -> WindowSpec:
    return Window.partitionBy("user_id").orderBy(F.asc_nulls_last("month_start"))


def _retention_rate() -> Column:
    return ratio(F.col("retained_users"), F.col("new_users")).alias("retention_rate")


def with_lifecycle(months: DataFrame) -> DataFrame:
    """Flag each user-month ``is_new`` if it is the user's first and ``retained`` if the next month is active too.

    Rows with a null ``user_id`` are treated as a single user that is never retained.
    """
    next_active_month = F.lead("month_start").over(_user_history_window())
    is_retained = F.col("user_id").isNotNull() & (
        next_active_month == F.add_months("month_start", 1)
    )
    return months.withColumns(
        {
            "is_new": F.row_number().over(_user_history_window()) == 1,
            "retained": F.coalesce(is_retained, F.lit(False)),
        }
    )


def monthly_user_counts(months: DataFrame) -> DataFrame:
    """Aggregate user-months into ``month_start, mau, activities, new_users, retained_users``."""
    return (
        with_lifecycle(months)
        .groupBy("month_start")
        .agg(
            F.count("user_id").alias("mau"),
            F.sum("activities").alias("activities"),
            F.count_if("is_new").alias("new_users"),
            F.count_if(F.col("is_new") & F.col("retained")).alias("retained_users"),
        )
    )


def first_activity(log: DataFrame) -> DataFrame:
    """Return each user's earliest timestamp, or null if they have none."""
    return log.groupBy("user_id").agg(F.min(TIMESTAMP_COL).alias("first_activity_ts"))


def user_milestones(log: DataFrame) -> DataFrame:
    """Return each user's first activity, their first in any later month, and whether those months are consecutive."""
    return (
        with_lifecycle(user_months(filter_attributable(log)))
        .withColumn(
            "second_month_activity_ts",
            F.lead("first_seen").over(_user_history_window()),
        )
        .filter("is_new")
        .select(
            "user_id",
            F.col("first_seen").alias("first_activity_ts"),
            "second_month_activity_ts",
            "retained",
        )
    )


def second_month_activity(log: DataFrame) -> DataFrame:
    """Return each returning user's earliest activity in any month after their first."""
    return user_milestones(log).select("user_id", "second_month_activity_ts").dropna()


def new_user_retention(log: DataFrame) -> DataFrame:
    """Return the share of each month's new users who are active in the next calendar month."""
    return compute_cohort_retention(monthly_user_counts(user_months(log)))


def compute_cohort_retention(user_counts: DataFrame) -> DataFrame:
    """Compute the retention rate of each month with new users from ``month_start, new_users, retained_users``."""
    return user_counts.filter(F.col("new_users") > 0).select(
        format_month("month_start").alias("year_month"),
        "new_users",
        "retained_users",
        _retention_rate(),
    )


def cohort_retention_matrix(log: DataFrame) -> DataFrame:
    """Count how many of each month's new users are active 0, 1, 2 and more months later."""
    return (
        user_months(filter_attributable(log))
        .withColumn("cohort", F.min("month_start").over(Window.partitionBy("user_id")))
        .groupBy("cohort", "month_start")
        .agg(F.count("*").alias("active_users"))
        .withColumn(
            "cohort_size", F.max("active_users").over(Window.partitionBy("cohort"))
        )
        .select(
            format_month("cohort").alias("cohort_month"),
            months_apart("cohort", "month_start").alias("months_since"),
            "cohort_size",
            "active_users",
            ratio(F.col("active_users"), F.col("cohort_size")).alias("retention_rate"),
        )
    )


def user_growth_accounting(log: DataFrame) -> DataFrame:
    """Count each month's new, continuing and returning users, and the users who churned since the previous month.

    The month after an active one always has a row, since that is where churn is counted.
    """
    current_and_next_month = F.expr(
        "stack(2, month_start, users, newcomers, 0L, 0L, add_months(month_start, 1), 0L, 0L, staying, users - staying)"
    ).alias("month", "active", "new", "continuing", "lost")
    return (
        with_lifecycle(user_months(filter_attributable(log)))
        .groupBy("month_start")
        .agg(
            F.count("*").alias("users"),
            F.count_if("is_new").alias("newcomers"),
            F.count_if("retained").alias("staying"),
        )
        .select(current_and_next_month)
        .groupBy(format_month("month").alias("year_month"))
        .agg(
            F.sum("active").alias("mau"),
            F.sum("new").alias("new_users"),
            F.sum("continuing").alias("continuing_users"),
            F.sum(F.col("active") - F.col("new") - F.col("continuing")).alias(
                "returning_users"
            ),
            F.sum("lost").alias("lost_users"),
        )
    )


def retention_by_first_product(log: DataFrame) -> DataFrame:
    """Return new-user retention by the first product viewed in the user's first month (null if they viewed none)."""
    is_view = (F.col("activity_type") == VIEW) & F.col("product_id").isNotNull()
    return (
        filter_attributable(log)
        .groupBy("user_id", activity_month())
        .agg(
            F.min(F.when(is_view, F.struct(TIMESTAMP_COL, "product_id")))[
                "product_id"
            ].alias("first_product_id")
        )
        .transform(with_lifecycle)
        .filter("is_new")
        .groupBy("first_product_id")
        .agg(
            F.count("*").alias("new_users"),
            F.count_if("retained").alias("retained_users"),
        )
        .select("*", _retention_rate())
    )

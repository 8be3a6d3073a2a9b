"""Active user, retention and monthly report queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tablepulse.operators.activity import engagement, journeys, retention, summary
from tablepulse.queries import shop


def user_activity_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the monthly report: active users, new-user retention, activities per user and the top three products."""
    return summary.user_activity_summary(shop.log(spark, data_dir))


def user_activity_summary_legacy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the monthly report for consumers that expect retention as a fraction with a percent sign (``0.38%``)."""
    return summary.user_activity_summary(
        shop.log(spark, data_dir), retention_format="legacy"
    )


def monthly_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count distinct users with any activity in each month."""
    return engagement.monthly_active_users(shop.log(spark, data_dir))


def activities_per_user(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the average number of activities per active user in each month."""
    return engagement.activities_per_user(shop.log(spark, data_dir))


def activities_per_user_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the median, p90, p99 and maximum of activities per user, to expose skew that the average hides."""
    return engagement.activities_per_user_distribution(shop.log(spark, data_dir))


def activity_without_outlier_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly activities per user with and without outliers such as shared or automated accounts."""
    return engagement.activity_without_outlier_users(shop.log(spark, data_dir))


def rolling_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact daily, rolling 7-day and rolling 30-day active user counts."""
    return engagement.rolling_active_users(shop.log(spark, data_dir))


def activity_type_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count activities, users and products by month and activity type, with subtotals and a grand total."""
    return engagement.activity_type_rollup(shop.log(spark, data_dir))


def first_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's earliest activity timestamp."""
    return retention.first_activity(shop.log(spark, data_dir))


def second_month_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each returning user's earliest activity timestamp after their first month."""
    return retention.second_month_activity(shop.log(spark, data_dir))


def new_user_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the fraction of each month's new users who are active in the next calendar month."""
    return retention.new_user_retention(shop.log(spark, data_dir))


def cohort_retention_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute retention for each monthly cohort of new users across all subsequent months."""
    return retention.cohort_retention_matrix(shop.log(spark, data_dir))


def user_growth_accounting(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each month's new, continuing, returning and churned users."""
    return retention.user_growth_accounting(shop.log(spark, data_dir))


def retention_by_first_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute new-user retention grouped by the first product viewed."""
    return retention.retention_by_first_product(shop.log(spark, data_dir))


def user_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return user sessions (30-minute inactivity timeout) with their time range, product count and purchase count."""
    return journeys.user_sessions(shop.log(spark, data_dir))

"""Low-cost approximate aggregations based on data sketches."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tablepulse.functions.columns import union_table_results
from tablepulse.operators.activity import estimates
from tablepulse.operators.anomalies import profile
from tablepulse.queries import shop
from tablepulse.sources.warehouse import Warehouse


def approx_active_users_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate active users per month, quarter, year and overall from saved monthly sketches."""
    sketches_df = estimates.monthly_user_sketches(shop.log(spark, data_dir))
    return estimates.active_users_rollup(
        Warehouse.fresh(spark).table("monthly_user_sketches").replace(sketches_df)
    )


def approx_returning_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the user overlap between each pair of months from saved monthly sketches."""
    sketches_df = estimates.monthly_overlap_sketches(shop.log(spark, data_dir))
    return estimates.returning_users(
        Warehouse.fresh(spark).table("monthly_overlap_sketches").replace(sketches_df)
    )


def approx_top_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top three products per month by estimated viewer count."""
    return estimates.approx_top_products(shop.log(spark, data_dir))


def approx_column_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate five percentiles of each sensor column for use in setting outlier bounds."""
    return profile.approx_column_quantiles(shop.depot_readings(spark, data_dir))


def approx_frequent_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the users, activity types and products estimated to appear in at least 1% of activity log rows."""
    return profile.approx_frequent_values(
        shop.log(spark, data_dir), ["user_id", "activity_type", "product_id"]
    )


def approx_category_cutoffs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify activity log and shipment string columns that may contain rare values and need the exact check."""
    tables = shop.load_monitored_tables(
        spark, data_dir, "user_activity_log", "shipments"
    )
    return union_table_results(
        {
            name: profile.approx_category_cutoffs(table.frame)
            for name, table in tables.items()
        }
    )

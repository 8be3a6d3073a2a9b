"""Diagnostic queries that explain findings or detect anomalies the five standard checks miss."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tablepulse.operators.activity import payloads
from tablepulse.operators.activity.selection import TIMESTAMP_COL, views
from tablepulse.operators.anomalies import drift, grouped, monthly, numeric, profile
from tablepulse.plans import quarantine
from tablepulse.queries import shop
from tablepulse.queries.shop import READ_AT, SHIPPED_AT
from tablepulse.sources.warehouse import Warehouse


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact counts and statistics used by the checks for every checked shipment column."""
    return profile.column_profile(shop.shipments(spark, data_dir), SHIPPED_AT)


def worst_outliers_per_column(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five most extreme outlier values per sensor for triage."""
    return numeric.worst_outliers_per_column(
        shop.depot_readings(spark, data_dir), READ_AT
    )


def payload_field_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count monthly nulls and outliers in the payload's price, quantity and page view fields."""
    return payloads.payload_field_anomalies(shop.log(spark, data_dir))


def payload_key_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile payload keys and value types by month to detect schema drift, such as renamed keys or type changes."""
    return payloads.payload_key_profile(shop.log(spark, data_dir))


def product_volume_shifts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find products with a spike or drop in monthly views."""
    shifts_df = monthly.detect_group_volume_shifts(
        views(shop.log(spark, data_dir)), TIMESTAMP_COL, "product_id"
    )
    return shifts_df.withColumnRenamed("row_count", "view_count")


def volume_shift_drivers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the users, activity types and products whose row counts changed most in each month with a volume shift."""
    return monthly.explain_volume_shifts(
        shop.log(spark, data_dir),
        TIMESTAMP_COL,
        ["user_id", "activity_type", "product_id"],
    )


def zscore_outliers_by_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find price outliers using per-product z-scores."""
    return payloads.price_outliers_by_product(shop.log(spark, data_dir))


def zscore_outliers_trailing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find charge outliers relative to each depot's trailing 90-day window."""
    charges_df = shop.shipments(spark, data_dir).select(
        "shipment_id", "depot_code", SHIPPED_AT, "charge"
    )
    return grouped.zscore_outliers_trailing(
        charges_df, SHIPPED_AT, "depot_code", "charge"
    )


def median_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each numeric shipment column's exact median and median absolute deviation, and save the outliers."""
    shipments_df = shop.shipments(spark, data_dir)
    return quarantine.save_median_outliers(
        Warehouse.fresh(spark), shipments_df, "shipments", SHIPPED_AT
    )


def iterated_zscore_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each numeric shipment column after iteratively removing all outliers, and save the removed values."""
    shipments_df = shop.shipments(spark, data_dir)
    return quarantine.save_iterated_outliers(
        Warehouse.fresh(spark), shipments_df, "shipments", SHIPPED_AT
    )


def category_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure month-over-month distribution drift in each shipment string column."""
    return drift.category_drift(shop.shipments(spark, data_dir), SHIPPED_AT)


def numeric_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure month-over-month distribution drift in each numeric shipment column, e.g. after a change of unit."""
    return drift.numeric_drift(shop.shipments(spark, data_dir), SHIPPED_AT)

"""Queries that fit a model to the data and then use it for scoring."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablepulse.operators.activity import prediction, recommendations, segments
from tablepulse.operators.anomalies import forecast, multivariate
from tablepulse.operators.anomalies.unusual_rows import unusual_rows
from tablepulse.queries import shop
from tablepulse.queries.shop import READ_AT, SHIPPED_AT

TEMPERATURES = [f"temp_{probe:02d}" for probe in range(1, 25)]

# The 99.9th percentile of the chi-squared distribution with 24 degrees of freedom.
TEMPERATURE_DISTANCE_LIMIT = 51.18


def retention_prediction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the second-month retention probability of each user first seen in December 2023 or later."""
    return prediction.retention_prediction(
        shop.log(spark, data_dir), first_scored_month=date(2023, 12, 1)
    )


def user_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster users into four segments by activity frequency and type."""
    return segments.user_segments(shop.log(spark, data_dir))


def product_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend the three products each user is most likely to view, excluding those they viewed before 2024."""
    return recommendations.product_recommendations(
        shop.log(spark, data_dir), before=date(2024, 1, 1)
    )


def multivariate_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find sensor readings whose temperatures break their usual correlation, e.g. because of a faulty probe."""
    readings = shop.depot_readings(spark, data_dir)
    outliers = multivariate.multivariate_outliers(
        readings, TEMPERATURES, TEMPERATURE_DISTANCE_LIMIT
    )
    return outliers.select("reading_id", READ_AT, "depot_code", "squared_distance")


def expected_value_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find charges that are outliers for the shipment's weight, distance and parcel count, even if normal overall."""
    feature_cols = ["weight_kg", "distance_km", "parcel_count"]
    outliers = multivariate.expected_value_outliers(
        shop.shipments(spark, data_dir), "charge", feature_cols
    )
    return outliers.select(
        "shipment_id",
        SHIPPED_AT,
        "charge",
        F.col("expected").alias("expected_charge"),
        "zscore",
    )


def daily_volume_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare forecast and actual daily shipments per depot for May 2024, flagging deviations over 50%."""
    shipments = shop.shipments(spark, data_dir)
    forecast_df = forecast.daily_volume_forecast(
        shipments, SHIPPED_AT, "depot_code", start=date(2024, 5, 1), days=31
    )
    return forecast_df.withColumnRenamed("day", "ship_date")


def mixed_type_row_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all shipments by row-level anomaly score and report the top contributing column for each."""
    return unusual_rows(
        shop.shipments(spark, data_dir), SHIPPED_AT, keep=["shipment_id", SHIPPED_AT]
    )

"""Queries that run the five anomaly checks, individually or together, and summarize their findings."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablepulse.functions.columns import union_table_results
from tablepulse.functions.times import start_of_day
from tablepulse.operators.activity.selection import TIMESTAMP_COL
from tablepulse.operators.anomalies import (
    categorical,
    monthly,
    numeric,
    review,
    scan,
    temporal,
    watched,
)
from tablepulse.queries import shop
from tablepulse.queries.shop import READ_AT, RUN_AT, SHIPPED_AT, TODAY
from tablepulse.runtime import run_concurrently
from tablepulse.sources.activity import PAYLOAD
from tablepulse.sources.datasets import read_table

_OPERATIONS_TABLES = ("shipments", "depot_readings", "stock_counts")


def column_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each monitored column and the check for its data type. Column names are matched case-insensitively."""
    datetime_cols = {
        "shipments": "SHIPPED_AT",
        "depot_readings": "read_at",
        "stock_counts": "Counted_On",
    }
    return union_table_results(
        {
            name: watched.column_checks(read_table(spark, data_dir, name), col)
            for name, col in datetime_cols.items()
        }
    )


def zscore_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find numeric shipment values more than three standard deviations from their column's mean."""
    return numeric.zscore_outliers(shop.shipments(spark, data_dir), SHIPPED_AT)


def zscore_outliers_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find z-score outliers in destination and scan latitudes, using destination latitude as the baseline for both."""
    return numeric.zscore_outliers(
        shop.shipments(spark, data_dir),
        SHIPPED_AT,
        ["lat", "scan_lat"],
        baseline_col="lat",
    )


def rare_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find shipment string values whose frequency is below 5% of their column's average value frequency."""
    return categorical.rare_categories(shop.shipments(spark, data_dir), SHIPPED_AT)


def date_range_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find shipment dates before 2000 or in the future."""
    return temporal.date_range_violations(
        shop.shipments(spark, data_dir), SHIPPED_AT, as_of=TODAY
    )


def monthly_null_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find shipment columns with a monthly null rate above 5%."""
    return monthly.monthly_null_rates(shop.shipments(spark, data_dir), SHIPPED_AT)


def monthly_volume_shifts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find months whose shipment count changed by more than 50% from the previous non-empty month."""
    return monthly.monthly_volume_shifts(shop.shipments(spark, data_dir), SHIPPED_AT)


def monthly_volume_shifts_filled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find shipment volume shifts, counting empty months as zero so that outages are detected."""
    return monthly.monthly_volume_shifts(
        shop.shipments(spark, data_dir), SHIPPED_AT, fill_gaps=True
    )


def detect_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all five checks across the columns of the wide sensor table."""
    return scan.detect_anomalies(shop.depot_readings(spark, data_dir), READ_AT, TODAY)


def activity_log_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find rare IDs and types, null spikes and volume shifts in the log, excluding the non-categorical payload."""
    return scan.detect_anomalies(
        shop.log(spark, data_dir).drop(PAYLOAD), TIMESTAMP_COL, TODAY
    )


def anomaly_alert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build one alert per monitored table with findings, including the name of its report table."""
    return review.build_anomaly_alerts(
        shop.load_monitored_tables(spark, data_dir, *_OPERATIONS_TABLES), RUN_AT
    )


def anomaly_digest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count findings by table, check and column across four tables with different schemas."""
    return review.anomaly_digest(
        shop.load_monitored_tables(
            spark, data_dir, "shipments", "orders", "lineitem", "events"
        ),
        TODAY,
    )


def anomaly_report_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return shipment findings that were added, removed or changed in count since a run on 2024-01-01."""
    previous_run_date = date(2024, 1, 1)
    shipments_df = shop.shipments(spark, data_dir)
    snapshot_df = shipments_df.filter(
        F.col(SHIPPED_AT) < start_of_day(previous_run_date)
    )
    previous_report_df, current_report_df = run_concurrently(
        spark,
        lambda: scan.detect_anomalies(snapshot_df, SHIPPED_AT, previous_run_date),
        lambda: scan.detect_anomalies(shipments_df, SHIPPED_AT, TODAY),
    )
    return review.diff_reports(previous_report_df, current_report_df)


def anomaly_threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count shipment findings for each check at four different thresholds."""
    return review.sweep_thresholds(shop.shipments(spark, data_dir), SHIPPED_AT)

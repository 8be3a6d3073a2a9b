"""Streaming jobs backfilled from the stored tables. Each job stops and resumes between batches."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablepulse.functions.times import start_of_day
from tablepulse.operators.activity.selection import TIMESTAMP_COL
from tablepulse.queries import shop
from tablepulse.queries.shop import BACKFILL_BATCHES, RECEIVED_AT, SHIPPED_AT, TODAY
from tablepulse.sources.batches import split_into_time_batches
from tablepulse.sources.warehouse import Warehouse
from tablepulse.streaming.activity import (
    ActivityLoad,
    MonthlyActiveUsers,
    NewUserRetention,
    TopProducts,
)
from tablepulse.streaming.anomalies import (
    CellChecks,
    MonthlyChecks,
    SlidingWindowVolumeChecks,
)


def stream_activity_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally append the feed to the activity log, deduplicating unchanged redeliveries."""
    return ActivityLoad(Warehouse.fresh(spark)).backfill(
        shop.batches(spark, data_dir, "activity_feed")
    )


def stream_monthly_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update monthly active users and activities per user from the feed."""
    batches = shop.batches(spark, data_dir, "activity_feed", "user_id", TIMESTAMP_COL)
    return MonthlyActiveUsers(Warehouse.fresh(spark)).backfill(batches)


def stream_new_user_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update new-user retention. The backfill runs newest first, so users move to earlier cohorts."""
    batches = shop.batches(
        spark, data_dir, "user_activity_log", "user_id", TIMESTAMP_COL
    )
    return NewUserRetention(Warehouse.fresh(spark)).backfill(reversed(batches))


def stream_top_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update each month's top three products by distinct viewers."""
    batches = shop.batches(
        spark,
        data_dir,
        "activity_feed",
        "user_id",
        "activity_type",
        TIMESTAMP_COL,
        "product_id",
    )
    return TopProducts(Warehouse.fresh(spark)).backfill(batches)


def stream_volume_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monitor the feed's volume and late-arriving events over sliding windows."""
    job = SlidingWindowVolumeChecks(
        Warehouse.fresh(spark), "activity_feed", TIMESTAMP_COL, RECEIVED_AT
    )
    return job.backfill(
        shop.batches(spark, data_dir, "activity_feed", TIMESTAMP_COL, RECEIVED_AT)
    )


def stream_anomaly_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check shipments from 2024 onwards, and those with a null timestamp, against pre-2024 baselines."""
    shipments = shop.shipments(spark, data_dir)
    is_historical = F.col(SHIPPED_AT) < start_of_day(date(2024, 1, 1))
    job = CellChecks(Warehouse.fresh(spark), "shipments", SHIPPED_AT, TODAY)
    job.learn(shipments.filter(is_historical))
    incoming_df = shipments.filter(~is_historical | F.col(SHIPPED_AT).isNull())
    return job.backfill(
        split_into_time_batches(incoming_df, SHIPPED_AT, BACKFILL_BATCHES)
    )


def stream_monthly_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update null-rate and volume findings for shipments, retracting those resolved by later rows."""
    job = MonthlyChecks(Warehouse.fresh(spark), "shipments", SHIPPED_AT)
    return job.backfill(shop.batches(spark, data_dir, "shipments"))

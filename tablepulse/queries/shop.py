"""Readers for the shop's tables, and the fixed run timestamp that makes its queries reproducible."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from tablepulse.operators.anomalies.watched import MonitoredTable
from tablepulse.sources.batches import split_into_time_batches
from tablepulse.sources.datasets import read_table

RUN_AT = datetime(2024, 6, 22, 9, 5)
TODAY = RUN_AT.date()
BACKFILL_BATCHES = 3

SHIPPED_AT = "shipped_at"
READ_AT = "read_at"
RECEIVED_AT = "received_at"
SHIPMENT_CATEGORIES = ("carrier", "service_level", "depot_code")

DATETIME_COLUMNS = {
    "user_activity_log": "activity_timestamp",
    "activity_feed": RECEIVED_AT,
    "shipments": SHIPPED_AT,
    "depot_readings": READ_AT,
    "stock_counts": "counted_on",
    "orders": "o_orderdate",
    "lineitem": "l_shipdate",
    "events": "ts",
}

# Maps each foreign key column to the columns it references.
REFERENCES = {
    ("shipments", "user_id"): [
        ("user_activity_log", "user_id"),
        ("activity_feed", "user_id"),
    ],
    ("orders", "o_custkey"): [("customer", "c_custkey")],
    ("lineitem", "l_orderkey"): [("orders", "o_orderkey")],
    ("lineitem", "l_partkey"): [("part", "p_partkey")],
}


def log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the activity log, with one row per user activity."""
    return read_table(spark, data_dir, "user_activity_log")


def feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read activity events as delivered by a message queue, including redeliveries and corrections."""
    return read_table(spark, data_dir, "activity_feed")


def shipments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the shipments table, with one row per shipment and mixed column types."""
    return read_table(spark, data_dir, "shipments")


def depot_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the depot readings in wide format, with one row per sensor poll."""
    return read_table(spark, data_dir, "depot_readings")


def load_monitored_tables(
    spark: SparkSession, data_dir: str, *names: str
) -> dict[str, MonitoredTable]:
    """Load the named tables, each paired with its primary datetime column."""
    return {
        name: MonitoredTable(read_table(spark, data_dir, name), DATETIME_COLUMNS[name])
        for name in names
    }


def batches(
    spark: SparkSession, data_dir: str, name: str, *columns: str
) -> list[DataFrame]:
    """Split a table into time-ordered batches to backfill an incremental job, optionally selecting ``columns``."""
    batch_dfs = split_into_time_batches(
        read_table(spark, data_dir, name), DATETIME_COLUMNS[name], BACKFILL_BATCHES
    )
    return (
        [batch_df.select(*columns) for batch_df in batch_dfs] if columns else batch_dfs
    )

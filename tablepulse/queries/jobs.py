"""Load, anomaly detection and incremental update jobs. Each writes its tables and returns results read from them."""

from __future__ import annotations

import uuid
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablepulse.functions.columns import constant
from tablepulse.functions.times import start_of_day
from tablepulse.operators.anomalies.findings import REPORT_COLUMNS
from tablepulse.operators.anomalies.scan import detect_anomalies
from tablepulse.plans import activity_load, anomaly_job
from tablepulse.plans.column_stats import ColumnStatistics
from tablepulse.plans.quarantine import quarantine_rows
from tablepulse.plans.scan_requests import process_requests
from tablepulse.plans.summary_refresh import StoredSummary
from tablepulse.plans.upserts import EventLog, UserMilestones
from tablepulse.queries import shop
from tablepulse.queries.shop import RECEIVED_AT, RUN_AT, SHIPPED_AT, TODAY
from tablepulse.sources import activity
from tablepulse.sources.datasets import read_table
from tablepulse.sources.warehouse import Warehouse


def activity_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast the activity log to its declared schema and extract price, quantity and page views from the payload."""
    return activity.with_payload_fields(
        activity.build_activity_log(shop.log(spark, data_dir))
    )


def activity_log_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the feed into the log with its declared types and comments, quarantining rows with invalid JSON payloads."""
    load_result = activity_load.load_activity_log(
        Warehouse.fresh(spark), shop.feed(spark, data_dir)
    )
    return activity.with_payload_fields(load_result.log)


def activity_load_scan_summarize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the feed with pre- and post-load anomaly scans, then publish a monthly summary with finding counts."""
    feed_df = shop.feed(spark, data_dir)
    return activity_load.load_scan_summarize(
        Warehouse.fresh(spark), feed_df, "activity_feed", RECEIVED_AT, RUN_AT
    )


def write_anomaly_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the ``events`` findings to a table named with the run timestamp and read them back, without alerting."""
    warehouse = Warehouse.fresh(spark)
    report_df = detect_anomalies(
        read_table(spark, data_dir, "events"), shop.DATETIME_COLUMNS["events"], TODAY
    )
    return anomaly_job.read_report(
        warehouse,
        anomaly_job.write_anomaly_report(warehouse, report_df, "events", RUN_AT),
    )


def anomaly_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scan the shipments with all five checks, save the report, record an alert and return the saved findings."""
    warehouse = Warehouse.fresh(spark)
    result = anomaly_job.run_anomaly_job(
        warehouse, shop.shipments(spark, data_dir), "shipments", SHIPPED_AT, RUN_AT
    )
    return anomaly_job.read_report(warehouse, result)


def anomaly_run_clean_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the anomaly job on the clean stock counts table. A run with no findings writes no report or alert."""
    ((name, table),) = shop.load_monitored_tables(
        spark, data_dir, "stock_counts"
    ).items()
    result = anomaly_job.run_anomaly_job(
        Warehouse.fresh(spark), table.frame, name, table.datetime_col, RUN_AT
    )
    return table.frame.agg(
        F.lit(name).alias("table_name"),
        F.count("*").alias("row_count"),
        F.lit(len(table.checked_columns())).alias("columns_checked"),
        F.lit(result.anomaly_count).cast("bigint").alias("anomaly_count"),
        F.lit(result.report_table).cast("string").alias("report_table"),
        F.lit(result.message).cast("string").alias("message"),
    )


def anomaly_run_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each scan request, run the anomaly job for the valid ones and return a result for every request."""
    table_names = ("shipments", "depot_readings", "stock_counts", "user_activity_log")
    tables = {name: read_table(spark, data_dir, name) for name in table_names}
    return process_requests(
        Warehouse.fresh(spark), read_table(spark, data_dir, "scan_requests"), tables
    )


def catalog_publish_and_review(
    spark: SparkSession, data_dir: str, namespace: str | None = None
) -> DataFrame:
    """Publish and scan the log as of the start of the month and again today, then return each alert's findings.

    Tables are registered in the catalog under ``namespace`` (a new one by default) and read back by name only.
    """
    warehouse = Warehouse.fresh(spark, namespace or f"shop_{uuid.uuid4().hex}")
    feed_df = shop.feed(spark, data_dir)
    month_start = datetime(TODAY.year, TODAY.month, 1)
    snapshots = {
        month_start: feed_df.filter(
            F.col(RECEIVED_AT) < start_of_day(month_start.date())
        ),
        RUN_AT: feed_df,
    }
    runs = [
        activity_load.publish_and_scan(warehouse, raw_df, run_at)
        for run_at, raw_df in snapshots.items()
    ]
    row_counts = {
        result.report_table: row_count
        for row_count, result in runs
        if result.report_table
    }
    row_count_col = F.try_element_at(
        constant(row_counts, "map<string, bigint>"), "report_table"
    ).alias("log_rows")
    return anomaly_job.query_alert_findings(warehouse).select(
        "message", "report_table", row_count_col, *REPORT_COLUMNS
    )


def anomalous_row_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split shipments into accepted and quarantined tables, and return each row's destination and failed columns."""
    split = quarantine_rows(
        Warehouse.fresh(spark),
        shop.shipments(spark, data_dir),
        "shipments",
        SHIPPED_AT,
        TODAY,
    )
    accepted_df = split.accepted.withColumn("destination", F.lit("accepted"))
    quarantined_df = split.quarantined.withColumn("destination", F.lit("quarantined"))
    combined_df = accepted_df.unionByName(quarantined_df, allowMissingColumns=True)
    return combined_df.select(
        "shipment_id", SHIPPED_AT, "destination", "failed_columns"
    )


def activity_feed_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert feed batches into one row per event, replaying the first batch to simulate a queue rewind."""
    event_log = EventLog(Warehouse.fresh(spark))
    batches = shop.batches(spark, data_dir, "activity_feed")
    for batch_df in [*batches, batches[0]]:
        event_log.merge(batch_df)
    return event_log.read()


def first_activity_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each user's first and second active months from the log, then upsert updates from each feed batch."""
    milestones = UserMilestones(Warehouse.fresh(spark))
    for batch_df in [
        shop.log(spark, data_dir),
        *shop.batches(spark, data_dir, "activity_feed"),
    ]:
        milestones.merge(batch_df)
    return milestones.read()


def summary_incremental_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save the log's monthly summary, refresh it incrementally from the feed and flag added or changed months."""
    summary = StoredSummary(Warehouse.fresh(spark))
    summary.build(shop.log(spark, data_dir))
    return summary.refresh(shop.feed(spark, data_dir))


def column_stats_incremental(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute sensor statistics incrementally. The first batch is replayed to simulate a retry and is counted once."""
    statistics = ColumnStatistics(Warehouse.fresh(spark), "depot_readings")
    batches = list(enumerate(shop.batches(spark, data_dir, "depot_readings")))
    for batch_id, batch_df in [*batches, batches[0]]:
        statistics.add(batch_id, batch_df)
    return statistics.read()

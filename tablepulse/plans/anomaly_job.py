"""Anomaly detection job: scan a table, write the findings to a timestamped report table and record an alert.

The alert is written last and marks the run as complete. Alerts are stored in a table for a notifier to deliver.
"""

from __future__ import annotations

import logging
import time
from collections.abc import Callable
from dataclasses import dataclass
from datetime import datetime
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablepulse.functions.columns import create_metadata_df
from tablepulse.operators.anomalies.findings import (
    REPORT_SCHEMA,
    Thresholds,
    create_empty_report,
)
from tablepulse.operators.anomalies.review import ALERT_MESSAGE, build_report_name
from tablepulse.operators.anomalies.scan import detect_anomalies
from tablepulse.operators.anomalies.watched import MonitoredTable
from tablepulse.sources.catalog import ExternalTable
from tablepulse.sources.warehouse import KeyedTable, Warehouse

ALERT_SCHEMA = (
    "report_table string, anomaly_count bigint, message string, scan_settings string"
)

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class RunOutcome:
    """The result of a run. A run with no anomalies has no report or message."""

    anomaly_count: int = 0
    report_table: str | None = None

    @property
    def message(self) -> str | None:
        """The alert text."""
        return self.report_table and ALERT_MESSAGE.format(report=self.report_table)


def get_alerts_table(warehouse: Warehouse) -> KeyedTable:
    """Return the alerts table, which is keyed by report name to prevent duplicate alerts."""
    return warehouse.ledger("alerts", ALERT_SCHEMA)


def write_anomaly_report(
    warehouse: Warehouse, report: DataFrame, table_name: str, run_at: datetime
) -> RunOutcome:
    """Save the findings to the run's report table in one distributed write. An empty report leaves no table."""
    report_name = build_report_name(table_name, run_at)
    count = warehouse.table(report_name).replace_or_withdraw(report.hint("rebalance"))
    return RunOutcome(count, report_name if count else None)


def read_report(warehouse: Warehouse, outcome: RunOutcome) -> DataFrame:
    """Read a run's findings with ``report_table`` as the first column. The result is empty if there were none."""
    name = outcome.report_table
    findings = (
        warehouse.table(name).read(REPORT_SCHEMA)
        if name
        else create_empty_report(warehouse.spark)
    )
    return findings.select(F.lit(name).cast("string").alias("report_table"), "*")


def audit_run(warehouse: Warehouse, outcome: RunOutcome) -> DataFrame:
    """Count a run's saved findings per column and check, along with the alerts recorded for its report."""
    alerts = (
        get_alerts_table(warehouse)
        .read()
        .filter(F.col("report_table") == outcome.report_table)
    )
    alert_count = alerts.agg(F.count("*")).scalar().alias("alert_count")
    return (
        read_report(warehouse, outcome)
        .groupBy("report_table", "column_name", "check_type")
        .agg(F.count("*").alias("finding_count"))
        .select(
            "column_name", "check_type", "finding_count", "report_table", alert_count
        )
    )


def run_anomaly_job(
    warehouse: Warehouse,
    df: DataFrame,
    table_name: str,
    datetime_col: str,
    run_at: datetime,
    thresholds: Thresholds = Thresholds(),
    retries: int = 0,
    retry_delay_seconds: float = 20,
) -> RunOutcome:
    """Run all five checks on ``df``, saving a report and recording an alert only if there are findings.

    Report names are derived from ``run_at`` rather than the current time, so a retry overwrites any partial output
    and rerunning a job that has already alerted is a no-op. Rerunning with different settings replaces the report
    and its alert, or removes both if no anomalies are found.
    """
    table = MonitoredTable(df, datetime_col)
    warehouse.folder(build_report_name(table_name, run_at))
    scan = partial(detect_anomalies, df, table.datetime_col, run_at.date(), thresholds)
    run_attempt = partial(
        record_run, warehouse, scan, table_name, table.datetime_col, run_at, thresholds
    )
    for _ in range(retries):
        try:
            return run_attempt()
        except Exception as error:
            logger.warning(
                "Scanning %s failed and will be retried: %s", table_name, error
            )
            time.sleep(retry_delay_seconds)
    return run_attempt()


def record_run(
    warehouse: Warehouse,
    scan: Callable[[], DataFrame],
    table_name: str,
    datetime_col: str,
    run_at: datetime,
    thresholds: Thresholds,
) -> RunOutcome:
    """Save and alert on the findings from ``scan``, unless this run has already alerted with the same settings."""
    report_name = build_report_name(table_name, run_at)
    settings = f"{datetime_col}: {thresholds}"
    alert_entry = get_alerts_table(warehouse).entry(report_name)
    existing_alert = (
        alert_entry.read(ALERT_SCHEMA).first() if alert_entry.exists() else None
    )
    if existing_alert and existing_alert.scan_settings == settings:
        warehouse.table(report_name).publish()
        return RunOutcome(existing_alert.anomaly_count, report_name)
    alert_entry.withdraw()
    outcome = write_anomaly_report(warehouse, scan(), table_name, run_at)
    if outcome.report_table:
        row = (report_name, outcome.anomaly_count, outcome.message, settings)
        alert_entry.replace(create_metadata_df(warehouse.spark, [row], ALERT_SCHEMA))
    return outcome


def query_alert_findings(warehouse: Warehouse) -> DataFrame:
    """Query each alert's report via the catalog and return its findings with ``message`` and ``report_table``."""
    spark = warehouse.spark
    reports = [
        create_empty_report(spark).selectExpr(
            "string(NULL) AS message", "string(NULL) AS report_table", "*"
        )
    ]
    for alert in get_alerts_table(warehouse).read().toLocalIterator():
        statement = f"SELECT :message, :report_table, * FROM {ExternalTable(warehouse.namespace, alert.report_table)}"
        reports.append(
            spark.sql(
                statement,
                {"message": alert.message, "report_table": alert.report_table},
            )
        )
    return reduce(DataFrame.union, reports)

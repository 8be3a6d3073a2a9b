"""Load raw activity into the typed log and route invalid records to separate tables."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import datetime
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablepulse.operators.activity.selection import TIMESTAMP_COL
from tablepulse.operators.activity.summary import user_activity_summary
from tablepulse.plans.anomaly_job import RunOutcome, read_report, run_anomaly_job
from tablepulse.runtime import run_concurrently
from tablepulse.sources.activity import PAYLOAD, validate_payload, conform_to_log_schema
from tablepulse.sources.catalog import ExternalTable
from tablepulse.sources.json_lines import LOADED, read_activity_lines
from tablepulse.sources.warehouse import Warehouse

LOG_TABLE = "user_activity_log"
REJECTED_TABLE = "user_activity_rejected"
BAD_LINES_TABLE = "user_activity_bad_lines"
SUMMARY_TABLE = "user_activity_summary"


class LoadResult(NamedTuple):
    """The loaded and rejected records, read back from the warehouse. Together they contain every input row."""

    log: DataFrame
    set_aside: DataFrame


def load_activity_log(
    warehouse: Warehouse, raw_df: DataFrame, columns: Mapping[str, str] | None = None
) -> LoadResult:
    """Overwrite the log with ``raw_df``, parsing its payload. Rows with invalid JSON are saved unparsed as rejects."""
    validated = validate_payload(conform_to_log_schema(raw_df, columns))
    log = conform_to_log_schema(validated.filter("is_valid"), {PAYLOAD: "payload"})
    rejected = validated.filter("NOT is_valid").drop("payload", "is_valid")
    return LoadResult(
        *warehouse.replace_all(
            {LOG_TABLE: log, REJECTED_TABLE: rejected.hint("rebalance")}
        )
    )


def load_activity_files(warehouse: Warehouse, input_dir: str) -> LoadResult:
    """Overwrite the log with the JSON Lines files under ``input_dir``, recording each row's source ``file_name``.

    Bad lines are written to a separate table with their file name, raw text and status.
    """
    lines = read_activity_lines(warehouse.spark, input_dir)
    log = conform_to_log_schema(
        lines.filter(F.col("status") == LOADED), keep=["file_name"]
    )
    bad_lines = lines.filter(F.col("status") != LOADED).select(
        "file_name", "raw_line", "status"
    )
    return LoadResult(
        *warehouse.replace_all(
            {LOG_TABLE: log, BAD_LINES_TABLE: bad_lines.hint("rebalance")}
        )
    )


def get_line_statuses(load_result: LoadResult) -> DataFrame:
    """Return one row per input line with its file name, status and, if it was loaded, parsed values."""
    has_details = F.col(PAYLOAD).isNotNull().alias("has_details")
    loaded = load_result.log.select(
        "file_name",
        F.lit(LOADED).alias("status"),
        "user_id",
        "activity_type",
        TIMESTAMP_COL,
        "product_id",
        has_details,
    )
    return loaded.unionByName(
        load_result.set_aside.select("file_name", "status"), allowMissingColumns=True
    )


def publish_and_scan(
    warehouse: Warehouse, raw_df: DataFrame, run_at: datetime
) -> tuple[int, RunOutcome]:
    """Overwrite the log in the warehouse's namespace, then count and scan it via the catalog, as a consumer would."""
    if not warehouse.namespace:
        raise ValueError("The warehouse needs a namespace to publish to")
    load_activity_log(warehouse, raw_df)
    log = warehouse.spark.sql(
        f"SELECT * FROM {ExternalTable(warehouse.namespace, LOG_TABLE)}"
    )
    return log.count(), run_anomaly_job(
        warehouse, log, LOG_TABLE, TIMESTAMP_COL, run_at
    )


def load_scan_summarize(
    warehouse: Warehouse,
    feed: DataFrame,
    feed_name: str,
    arrival_col: str,
    run_at: datetime,
) -> DataFrame:
    """Load a feed, scan both the raw and loaded data, and save the monthly report with a ``finding_count``.

    Findings do not filter out rows; the count flags months with potential data quality issues.
    """
    _, summary = run_concurrently(
        warehouse.spark,
        lambda: run_anomaly_job(warehouse, feed, feed_name, arrival_col, run_at),
        lambda: _build_summary_with_finding_counts(
            warehouse, load_activity_log(warehouse, feed).log, run_at
        ),
    )
    return warehouse.table(SUMMARY_TABLE).replace(summary)


def _build_summary_with_finding_counts(
    warehouse: Warehouse, log: DataFrame, run_at: datetime
) -> DataFrame:
    report = read_report(
        warehouse, run_anomaly_job(warehouse, log, LOG_TABLE, TIMESTAMP_COL, run_at)
    )
    monthly_counts = report.groupBy(
        F.regexp_extract("date_info", r"^[+-]?\d+-\d\d", 0).alias("finding_month")
    ).count()
    summary = user_activity_summary(log)
    joined = summary.join(
        monthly_counts, F.col("year_month").eqNullSafe(F.col("finding_month")), "left"
    )
    return joined.select(
        *summary.columns, F.coalesce("count", F.lit(0)).alias("finding_count")
    )

"""Process a queue of scan requests, each specifying a table and its datetime column."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import date, datetime
from functools import partial
from itertools import islice

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablepulse.functions.columns import create_metadata_df
from tablepulse.operators.anomalies.findings import Thresholds
from tablepulse.operators.anomalies.review import REPORT_NAME
from tablepulse.operators.anomalies.scan import detect_date_independent_anomalies
from tablepulse.operators.anomalies.temporal import date_range_violations
from tablepulse.operators.anomalies.watched import TEMPORAL, check_family
from tablepulse.plans.anomaly_job import record_run
from tablepulse.runtime import checkpoint_and_aggregate, run_concurrently
from tablepulse.sources.warehouse import Warehouse

_SCAN_KEYS = ["known_table", "known_column"]
_COUNTS_SCHEMA = (
    "known_table string, known_column string, day string, anomaly_count bigint"
)
_REPORT_BATCH_SIZE = 100


def validate_requests(
    requests: DataFrame, tables: Mapping[str, DataFrame]
) -> DataFrame:
    """Resolve each request to ``known_table`` and ``known_column``, with a ``refusal`` reason if it is invalid.

    User input is only ever compared against known names, case-insensitively and without trimming.
    """
    spark = requests.sparkSession
    known_tables = create_metadata_df(
        spark, [(name,) for name in tables], "known_table string"
    )
    column_metadata = [
        (name, field.name, check_family(field.dataType) == TEMPORAL)
        for name, df in tables.items()
        for field in df.schema
    ]
    known_columns = create_metadata_df(
        spark, column_metadata, "owner string, known_column string, is_temporal boolean"
    )
    column_matches = (F.col("owner") == F.col("known_table")) & (
        F.lower("known_column") == F.lower("datetime_column")
    )
    rejection_reason = (
        F.when(F.col("known_table").isNull(), "unknown_table")
        .when(F.col("known_column").isNull(), "unknown_column")
        .when(~F.col("is_temporal"), "not_temporal")
    )
    return (
        requests.join(
            F.broadcast(known_tables),
            F.lower("known_table") == F.lower("table_name"),
            "left",
        )
        .join(F.broadcast(known_columns), column_matches, "left")
        .select(
            *requests.columns,
            "known_table",
            "known_column",
            rejection_reason.alias("refusal"),
        )
    )


def process_requests(
    warehouse: Warehouse,
    requests: DataFrame,
    tables: Mapping[str, DataFrame],
    thresholds: Thresholds = Thresholds(),
) -> DataFrame:
    """Run the anomaly job for each valid request and return ``request_id, status, anomaly_count, report_table``.

    Date-independent checks run once per table and datetime column, and requests from the same day also share the
    date check. If several requests with findings map to the same report name, the report for the highest request ID
    is saved.
    """
    spark = warehouse.spark
    validated = validate_requests(requests, tables).selectExpr(
        "*",
        "string(date(requested_at)) AS day",
        "substring_index(string(requested_at), ':', 2) AS minute",
    )
    scan_specs = (
        validated.filter("refusal IS NULL")
        .groupBy(*_SCAN_KEYS)
        .agg(F.collect_set("day"))
        .collect()
    )
    jobs = {
        (name, col): partial(_SharedScan, tables[name], col, days, thresholds)
        for name, col, days in scan_specs
    }
    scans = dict(zip(jobs, run_concurrently(spark, *jobs.values())))
    counts = [
        (*key, day, count)
        for key, scan in scans.items()
        for day, count in scan.counts.items()
    ]
    results = validated.join(
        create_metadata_df(spark, counts, _COUNTS_SCHEMA), [*_SCAN_KEYS, "day"], "left"
    )

    def save_report(name: str, minute: str, col: str) -> None:
        run_at = datetime.fromisoformat(minute)
        record_run(
            warehouse,
            partial(scans[name, col].findings, run_at.date()),
            name,
            col,
            run_at,
            thresholds,
        )

    has_findings = F.col("anomaly_count") > 0
    reports = (
        results.filter(has_findings)
        .groupBy("known_table", "minute")
        .agg(F.max_by("known_column", "request_id"))
    )
    pending_reports = reports.toLocalIterator()
    while batch := list(islice(pending_reports, _REPORT_BATCH_SIZE)):
        run_concurrently(spark, *[partial(save_report, *report) for report in batch])

    timestamp = F.translate("minute", "- :", "__")
    report_name = F.format_string(
        REPORT_NAME.format(table="%s", stamp="%s"), F.upper("known_table"), timestamp
    )
    status = F.coalesce(
        "refusal", F.when(has_findings, "anomalies").otherwise("clean")
    ).alias("status")
    return results.select(
        "request_id",
        status,
        "anomaly_count",
        F.when(has_findings, report_name).alias("report_table"),
    )


class _SharedScan:
    """Checkpointed findings and per-day ``counts`` for one table and datetime column across the requested days."""

    def __init__(
        self,
        df: DataFrame,
        datetime_col: str,
        days: Sequence[str],
        thresholds: Thresholds,
    ) -> None:
        shared_findings = detect_date_independent_anomalies(
            df, datetime_col, thresholds
        )
        self._standing, shared_count = checkpoint_and_aggregate(
            shared_findings, F.count("*")
        )
        self._dates, self.counts = {}, {}
        for day in days:
            violations = date_range_violations(
                df, datetime_col, earliest=thresholds.earliest, as_of=day
            )
            self._dates[day], violation_count = checkpoint_and_aggregate(
                violations, F.count("*")
            )
            self.counts[day] = shared_count + violation_count

    def findings(self, day: date) -> DataFrame:
        """Return all findings for a run on ``day``."""
        return self._standing.unionByName(self._dates[day.isoformat()])

"""Run all five anomaly checks on a table."""

from __future__ import annotations

from datetime import date
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablepulse.functions.columns import column
from tablepulse.operators.anomalies.categorical import (
    ValueSet,
    rare_categories,
    rare_values,
)
from tablepulse.operators.anomalies.findings import RARE_LABEL, Thresholds, label
from tablepulse.operators.anomalies.monthly import (
    compute_monthly_counts,
    build_monthly_findings,
)
from tablepulse.operators.anomalies.numeric import (
    is_outlier,
    collect_baselines_with_outliers,
    zscore_outliers,
)
from tablepulse.operators.anomalies.temporal import (
    date_range_violations,
    out_of_range_sql,
)
from tablepulse.operators.anomalies.watched import (
    CATEGORICAL,
    NUMERIC,
    TEMPORAL,
    MonitoredTable,
)
from tablepulse.runtime import run_concurrently


def detect_anomalies(
    frame: DataFrame,
    datetime_col: str,
    as_of: date | str | None = None,
    thresholds: Thresholds = Thresholds(),
) -> DataFrame:
    """Return a combined report of outliers, rare values, out-of-range dates, null spikes and volume shifts.

    The report has one row per anomalous cell or month and is not deduplicated. The table is scanned six times
    regardless of column count, plus once more if there are too many rare values to broadcast. Only the monthly scan
    reads all columns.
    """
    date_violations_df = date_range_violations(
        frame, datetime_col, earliest=thresholds.earliest, as_of=as_of
    )
    return detect_date_independent_anomalies(
        frame, datetime_col, thresholds
    ).unionByName(date_violations_df)


def detect_date_independent_anomalies(
    frame: DataFrame, datetime_col: str, thresholds: Thresholds = Thresholds()
) -> DataFrame:
    """Run the four checks that do not depend on the run date (all except the date range check)."""
    table = MonitoredTable(frame, datetime_col)
    report_dfs = run_concurrently(
        frame.sparkSession,
        lambda: zscore_outliers(frame, datetime_col, threshold=thresholds.zscore),
        lambda: rare_categories(frame, datetime_col, ratio=thresholds.rare_ratio),
        lambda: _run_monthly_checks(table, thresholds),
    )
    return reduce(DataFrame.unionByName, report_dfs)


def count_anomalies(
    frame: DataFrame,
    datetime_col: str,
    as_of: date | str | None = None,
    thresholds: Thresholds = Thresholds(),
) -> DataFrame:
    """Count findings per check and column, returning ``check_type, column_name, finding_count``.

    Rare value counts are derived directly from value frequencies.
    """
    table = MonitoredTable(frame, datetime_col)
    rare_counts_df = rare_values(
        frame, table.columns(CATEGORICAL), thresholds.rare_ratio
    ).select(
        F.lit(label(RARE_LABEL, thresholds.rare_ratio, 100)).alias("check_type"),
        "column_name",
        "occurrences",
    )
    return (
        zscore_outliers(frame, datetime_col, threshold=thresholds.zscore)
        .unionByName(
            date_range_violations(
                frame, datetime_col, earliest=thresholds.earliest, as_of=as_of
            )
        )
        .unionByName(_run_monthly_checks(table, thresholds))
        .select("check_type", "column_name", F.lit(1).alias("occurrences"))
        .unionByName(rare_counts_df)
        .groupBy("check_type", "column_name")
        .agg(F.sum("occurrences").alias("finding_count"))
    )


def _run_monthly_checks(table: MonitoredTable, thresholds: Thresholds) -> DataFrame:
    col_names = table.checked_columns()
    return build_monthly_findings(
        compute_monthly_counts(table, col_names), col_names, thresholds
    )


def flag_rows(
    frame: DataFrame,
    datetime_col: str,
    as_of: date | str | None = None,
    thresholds: Thresholds = Thresholds(),
) -> DataFrame:
    """Add ``failed_columns`` to every row: the sorted, comma-separated names of the columns that hold an
    outlier, rare value or out-of-range date, or null if there are none."""
    table = MonitoredTable(frame, datetime_col)
    baselines, rare_value_set = run_concurrently(
        frame.sparkSession,
        lambda: collect_baselines_with_outliers(
            frame, table.columns(NUMERIC), thresholds.zscore
        ),
        lambda: ValueSet.rare_in(
            frame, table.columns(CATEGORICAL), thresholds.rare_ratio
        ),
    )
    failure_conditions = {
        name: is_outlier(name, baseline, thresholds.zscore)
        for name, baseline in baselines.items()
    }
    for name in table.columns(TEMPORAL):
        failure_conditions[name] = F.expr(
            out_of_range_sql(table, name, thresholds.earliest, as_of)
        )
    flagged_df = frame
    for position, name in enumerate(rare_value_set.columns):
        flagged_df = rare_value_set.mark(flagged_df, name, f"_rare_{position}")
        failure_conditions[name] = F.col(f"_rare_{position}")
    failed_columns = F.concat_ws(
        ",",
        *[
            F.when(failure_conditions[name], name)
            for name in sorted(failure_conditions)
        ],
    )
    return flagged_df.select(
        *map(column, frame.columns),
        F.nullif(failed_columns, F.lit("")).alias("failed_columns"),
    )

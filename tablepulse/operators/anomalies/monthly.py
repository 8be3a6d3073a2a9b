"""Monthly checks for high null rates and sharp changes in row count."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tablepulse.functions.columns import constant, quoted
from tablepulse.functions.numbers import (
    exceeds_percent,
    moved_over,
    format_percent,
    ratio,
)
from tablepulse.functions.times import format_month
from tablepulse.operators.anomalies.findings import (
    NULL_RATE_LABEL,
    VOLUME_COLUMN_NAME,
    VOLUME_LABEL,
    Thresholds,
    build_finding_columns,
    label,
)
from tablepulse.operators.anomalies.watched import MonitoredTable
from tablepulse.operators.cells import column_name, unpivot_strings
from tablepulse.operators.ordering import top_k_by_row_number


def compute_monthly_counts(
    table: MonitoredTable, col_names: Sequence[str] = ()
) -> DataFrame:
    """Return ``month_start``, ``row_count`` and a ``null_counts`` array in ``col_names`` order. Supports streaming."""
    null_counts_sql = ", ".join(
        f"count(*) - count({quoted(name)})" for name in col_names
    )
    return table.frame.groupBy(table.month()).agg(
        F.count("*").alias("row_count"),
        F.expr(f"CAST(array({null_counts_sql}) AS array<bigint>)").alias("null_counts"),
    )


def add_previous_month(monthly_df: DataFrame, *partition_cols: str) -> DataFrame:
    """Add ``previous_month`` and ``previous_count`` from the preceding row; the null month is partitioned separately.

    Each window partition has at most one row per calendar month, regardless of table size.
    """
    month_window = Window.partitionBy(
        *partition_cols, F.col("month_start").isNull()
    ).orderBy("month_start")
    return monthly_df.withColumns(
        {
            "previous_month": F.lag("month_start").over(month_window),
            "previous_count": F.lag("row_count").over(month_window),
        }
    )


def _change_pct() -> Column:
    return ratio(
        (F.col("row_count") - F.col("previous_count")) * 100,
        F.col("previous_count"),
        scale=2,
    )


def _is_volume_shift(threshold_pct: float) -> Column:
    return moved_over(F.col("row_count"), F.col("previous_count"), threshold_pct)


def _null_rate_check(col_names: Sequence[str], threshold_pct: float) -> Column:
    row_count = F.col("row_count")
    check_type = label(NULL_RATE_LABEL, threshold_pct)

    def check_column(name: Column, null_count: Column) -> Column:
        report_row = F.struct(
            *build_finding_columns(
                format_month("month_start"),
                name,
                ratio(null_count * 100, row_count),
                check_type,
            )
        )
        return F.when(exceeds_percent(null_count, row_count, threshold_pct), report_row)

    return F.zip_with(
        constant(list(col_names), "array<string>"), "null_counts", check_column
    )


def _volume_check(threshold_pct: float) -> Column:
    formatted_change = format_percent(_change_pct())
    check_type = label(VOLUME_LABEL, threshold_pct)
    report_row = F.struct(
        *build_finding_columns(
            format_month("month_start"),
            F.lit(VOLUME_COLUMN_NAME),
            formatted_change,
            check_type,
        )
    )
    return F.array(F.when(_is_volume_shift(threshold_pct), report_row))


def _report(monthly_df: DataFrame, *checks: Column) -> DataFrame:
    """Flatten checks into findings. Each check is a per-month array with a report row per failure and null per pass."""
    return monthly_df.select(F.inline(F.array_compact(F.concat(*checks))))


def build_monthly_findings(
    monthly_df: DataFrame, col_names: Sequence[str], thresholds: Thresholds
) -> DataFrame:
    """Build null-rate and volume findings in a single pass over the output of ``compute_monthly_counts``."""
    checks = _null_rate_check(col_names, thresholds.null_pct), _volume_check(
        thresholds.volume_pct
    )
    return _report(add_previous_month(monthly_df), *checks)


def monthly_null_rates(
    df: DataFrame,
    datetime_col: str,
    cols: Sequence[str] | None = None,
    threshold_pct: float = 5,
) -> DataFrame:
    """Report each column and month whose null rate exceeds ``threshold_pct`` percent.

    Null timestamps are grouped into a null month. NaN and empty strings are not null. ``cols`` may be of any type.
    """
    table = MonitoredTable(df, datetime_col)
    col_names = table.checked_columns(cols)
    return _report(
        compute_monthly_counts(table, col_names),
        _null_rate_check(col_names, threshold_pct),
    )


def monthly_volume_shifts(
    df: DataFrame, datetime_col: str, threshold_pct: float = 50, fill_gaps: bool = False
) -> DataFrame:
    """Report months whose row count changed by more than ``threshold_pct`` percent from the last non-empty month.

    Skipping empty months hides outages. With ``fill_gaps``, an empty month counts as zero and is reported as -100%;
    the month after a zero has no baseline for comparison and is not reported.
    """
    monthly_df = compute_monthly_counts(MonitoredTable(df, datetime_col))
    if fill_gaps:
        range_start = F.coalesce(F.add_months("previous_month", 1), "month_start")
        month = F.explode(
            F.sequence(range_start, "month_start", F.expr("INTERVAL 1 MONTH"))
        )
        monthly_df = add_previous_month(monthly_df).withColumn("month", month)
        monthly_df = monthly_df.selectExpr(
            "IF(month = month_start, row_count, 0) AS row_count", "month AS month_start"
        )
    return _report(add_previous_month(monthly_df), _volume_check(threshold_pct))


def detect_group_volume_shifts(
    df: DataFrame,
    datetime_col: str,
    group_col: str,
    threshold_pct: float = 50,
    min_count: int = 10,
) -> DataFrame:
    """Detect volume shifts per ``group_col`` value where either compared month has at least ``min_count`` rows."""
    table = MonitoredTable(df, datetime_col)
    group_key = quoted(group_col)
    non_null_df = df.filter(
        f"{group_key} IS NOT NULL AND {quoted(table.datetime_col)} IS NOT NULL"
    )
    monthly_df = non_null_df.groupBy(group_key, table.month()).agg(
        F.count("*").alias("row_count")
    )
    return (
        add_previous_month(monthly_df, group_key)
        .filter(
            _is_volume_shift(threshold_pct)
            & (F.greatest("row_count", "previous_count") >= min_count)
        )
        .select(
            group_key,
            format_month("month_start").alias("year_month"),
            "row_count",
            format_month("previous_month").alias("previous_month"),
            "previous_count",
            _change_pct().alias("change_pct"),
        )
    )


def explain_volume_shifts(
    df: DataFrame,
    datetime_col: str,
    cols: Sequence[str],
    k: int = 3,
    threshold_pct: float = 50,
) -> DataFrame:
    """Return the top ``k`` values by absolute count change for each of ``cols`` in each month with a volume shift.

    The comparison months (at most two entries per calendar month) are broadcast, so rows from all other months
    are dropped before the shuffle.
    """
    table = MonitoredTable(df, datetime_col)
    col_names = table.checked_columns(cols)
    comparison_months_df = (
        add_previous_month(compute_monthly_counts(table))
        .filter(_is_volume_shift(threshold_pct))
        .select(
            F.col("month_start").alias("flagged"),
            F.explode(F.array("month_start", "previous_month")),
        )
        .toDF("flagged", "month_start")
    )
    is_flagged = F.col("month_start") == F.col("flagged")
    abs_change = F.abs(F.col("row_count") - F.col("previous_count"))
    changes_df = (
        unpivot_strings(df, col_names, table.month())
        .join(F.broadcast(comparison_months_df), "month_start")
        .groupBy("flagged", "position", "value")
        .agg(
            F.count_if(is_flagged).alias("row_count"),
            F.count_if(~is_flagged).alias("previous_count"),
        )
        .filter(abs_change > 0)
    )
    return top_k_by_row_number(
        changes_df,
        ["flagged", "position"],
        [abs_change.desc(), F.asc_nulls_last("value")],
        k,
    ).select(
        format_month("flagged").alias("year_month"),
        column_name(col_names),
        "place",
        "value",
        "row_count",
        "previous_count",
    )

"""Tools for reviewing findings: alerts, rollups, report diffs and threshold sweeps."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from datetime import date, datetime
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tablepulse.functions.columns import create_metadata_df, union_table_results
from tablepulse.functions.moments import beyond
from tablepulse.functions.numbers import exceeds_percent, moved_over
from tablepulse.operators.anomalies.categorical import compute_rare_cutoff, value_counts
from tablepulse.operators.anomalies.findings import REPORT_COLUMNS, Thresholds
from tablepulse.operators.anomalies.monthly import (
    compute_monthly_counts,
    add_previous_month,
)
from tablepulse.operators.anomalies.numeric import (
    unpivot_baseline_columns,
    get_cell_baseline,
    collect_baselines_with_outliers,
)
from tablepulse.operators.anomalies.scan import count_anomalies
from tablepulse.operators.anomalies.watched import CATEGORICAL, NUMERIC, MonitoredTable
from tablepulse.operators.cells import column_name
from tablepulse.runtime import run_concurrently

# Templates for a run's report name and the alert message that references it.
REPORT_NAME = "{table}_ANOMALIES_{stamp}"
ALERT_MESSAGE = "Anomalies Found: {report}"


def build_report_name(table_name: str, run_at: datetime) -> str:
    """The name of a run's report, such as ``ORDERS_ANOMALIES_2024_06_22_0905``."""
    return REPORT_NAME.format(table=table_name.upper(), stamp=f"{run_at:%Y_%m_%d_%H%M}")


def anomaly_alert(report_df: DataFrame, report_table: str) -> DataFrame:
    """Return one ``report_table, anomaly_count, message`` row if there are findings, otherwise an empty DataFrame.

    ``report_df`` holds either individual findings or pre-aggregated counts in a ``finding_count`` column.
    """
    anomaly_count = (
        F.sum("finding_count") if "finding_count" in report_df.columns else F.count("*")
    )
    return report_df.agg(
        F.lit(report_table).alias("report_table"),
        anomaly_count.alias("anomaly_count"),
        F.lit(ALERT_MESSAGE.format(report=report_table)).alias("message"),
    ).filter(F.col("anomaly_count") > 0)


def _count_findings_by_table(
    tables: Mapping[str, MonitoredTable], as_of: date | None, thresholds: Thresholds
) -> dict[str, DataFrame]:
    if not tables:
        raise ValueError("Name at least one table to scan.")
    spark = next(iter(tables.values())).frame.sparkSession
    scans = [
        partial(count_anomalies, table.frame, table.datetime_col, as_of, thresholds)
        for table in tables.values()
    ]
    return dict(zip(tables, run_concurrently(spark, *scans)))


def build_anomaly_alerts(
    tables: Mapping[str, MonitoredTable],
    run_at: datetime,
    thresholds: Thresholds = Thresholds(),
) -> DataFrame:
    """Scan the given tables and return an ``anomaly_alert`` row for each one with findings."""
    counts_by_table = _count_findings_by_table(tables, run_at.date(), thresholds)
    alert_dfs = [
        anomaly_alert(counts_df, build_report_name(name, run_at))
        for name, counts_df in counts_by_table.items()
    ]
    return reduce(DataFrame.unionByName, alert_dfs)


def anomaly_digest(
    tables: Mapping[str, MonitoredTable],
    as_of: date | None = None,
    thresholds: Thresholds = Thresholds(),
) -> DataFrame:
    """Roll up finding counts at column, check and table ``grain``. A table with no findings has a total of 0."""
    counts_df = union_table_results(_count_findings_by_table(tables, as_of, thresholds))
    zero_counts_df = create_metadata_df(
        counts_df.sparkSession,
        [(name, 0) for name in tables],
        "table_name string, finding_count bigint",
    )
    grain = F.when(F.grouping("check_type") == 1, "table").when(
        F.grouping("column_name") == 1, "check"
    )
    return (
        counts_df.unionByName(zero_counts_df, allowMissingColumns=True)
        .rollup("table_name", "check_type", "column_name")
        .agg(
            grain.otherwise("column").alias("grain"),
            F.sum("finding_count").alias("finding_count"),
        )
        .filter("table_name IS NOT NULL AND (grain = 'table' OR finding_count > 0)")
        .select(
            "grain",
            F.lower("table_name").alias("table_name"),
            "check_type",
            "column_name",
            "finding_count",
        )
    )


def diff_reports(earlier_df: DataFrame, later_df: DataFrame) -> DataFrame:
    """Return findings that are ``new``, ``gone`` or ``recounted`` between two reports, with the count from each."""
    status = (
        F.when(F.col("earlier_count") == 0, "new")
        .when(F.col("later_count") == 0, "gone")
        .otherwise("recounted")
    )
    return (
        earlier_df.select(*REPORT_COLUMNS, F.lit(False).alias("is_later"))
        .unionByName(later_df.select(*REPORT_COLUMNS, F.lit(True).alias("is_later")))
        .groupBy(*REPORT_COLUMNS)
        .agg(
            F.count_if(~F.col("is_later")).alias("earlier_count"),
            F.count_if("is_later").alias("later_count"),
        )
        .filter(F.col("earlier_count") != F.col("later_count"))
        .withColumn("status", status)
    )


def sweep_thresholds(
    df: DataFrame,
    datetime_col: str,
    zscores: Sequence[int] = (2, 3, 4, 6),
    rare_pcts: Sequence[int] = (1, 5, 10, 20),
    null_pcts: Sequence[int] = (1, 5, 10, 20),
    volume_pcts: Sequence[int] = (10, 25, 50, 100),
) -> DataFrame:
    """Count findings per check, column and threshold, including zero counts.

    All thresholds for a check are evaluated in a single pass, so adding thresholds does not add scans.
    """
    table = MonitoredTable(df, datetime_col)
    numeric_cols = table.columns(NUMERIC)
    string_cols = table.columns(CATEGORICAL)
    checked_cols = table.checked_columns()
    sweep_dfs = [
        _add_zero_counts(
            _sweep_zscores(df, numeric_cols, zscores),
            "zscore_outliers",
            numeric_cols,
            zscores,
        ),
        _add_zero_counts(
            _sweep_rarity(df, string_cols, rare_pcts),
            "rare_categories",
            string_cols,
            rare_pcts,
        ),
        _add_zero_counts(
            _sweep_null_rates(table, checked_cols, null_pcts),
            "monthly_null_rates",
            checked_cols,
            null_pcts,
        ),
        _add_zero_counts(
            _sweep_volume(table, volume_pcts),
            "monthly_volume_shifts",
            [None],
            volume_pcts,
        ),
    ]
    grouped = reduce(DataFrame.unionByName, sweep_dfs).groupBy(
        "check_name", "column_name", "threshold"
    )
    return grouped.agg(F.sum("finding_count").alias("finding_count"))


def _sweep_zscores(
    df: DataFrame, col_names: Sequence[str], thresholds: Sequence[int]
) -> DataFrame:
    baselines = collect_baselines_with_outliers(df, col_names, min(thresholds))
    is_outlier = partial(beyond, F.col("value"), *get_cell_baseline(baselines))
    return _count_findings_by_threshold(
        unpivot_baseline_columns(df, baselines), list(baselines), thresholds, is_outlier
    )


def _sweep_rarity(
    df: DataFrame, col_names: Sequence[str], thresholds: Sequence[int]
) -> DataFrame:
    # N rows have at most sqrt(2N) distinct frequencies, so each column's window partition stays small.
    column_window = Window.partitionBy("position")
    frequencies_df = (
        value_counts(df, col_names)
        .groupBy("position", "occurrences")
        .agg(F.count("*").alias("values"), F.count("key").alias("non_null_values"))
        .withColumn(
            "rows", F.sum(F.col("values") * F.col("occurrences")).over(column_window)
        )
        .withColumn("groups", F.sum("values").over(column_window))
    )

    def is_rare(threshold_pct: int) -> Column:
        return F.col("occurrences") <= compute_rare_cutoff(
            F.col("rows"), F.col("groups"), threshold_pct / 100
        )

    return _count_findings_by_threshold(
        frequencies_df,
        col_names,
        thresholds,
        is_rare,
        weight=F.col("non_null_values") * F.col("occurrences"),
    )


def _sweep_null_rates(
    table: MonitoredTable, col_names: Sequence[str], thresholds: Sequence[int]
) -> DataFrame:
    monthly_df = compute_monthly_counts(table, col_names).select(
        "row_count", F.posexplode("null_counts").alias("position", "nulls")
    )
    return _count_findings_by_threshold(
        monthly_df,
        col_names,
        thresholds,
        partial(exceeds_percent, F.col("nulls"), F.col("row_count")),
    )


def _sweep_volume(table: MonitoredTable, thresholds: Sequence[int]) -> DataFrame:
    monthly_df = add_previous_month(compute_monthly_counts(table)).withColumn(
        "position", F.lit(0)
    )
    return _count_findings_by_threshold(
        monthly_df,
        [None],
        thresholds,
        partial(moved_over, F.col("row_count"), F.col("previous_count")),
    )


def _count_findings_by_threshold(
    candidates_df: DataFrame,
    col_names: Sequence[str | None],
    thresholds: Sequence[int],
    is_anomaly: Callable[[int], Column],
    weight: Column | int = 1,
) -> DataFrame:
    count_aggs = [
        F.struct(
            F.lit(threshold).alias("threshold"),
            F.sum(F.when(is_anomaly(threshold), weight)).alias("finding_count"),
        )
        for threshold in dict.fromkeys(thresholds)
    ]
    counts_df = candidates_df.groupBy("position").agg(
        F.array(*count_aggs).alias("counts")
    )
    return counts_df.select(column_name(col_names), F.inline("counts"))


def _add_zero_counts(
    counts_df: DataFrame,
    check_name: str,
    col_names: Sequence[str | None],
    thresholds: Sequence[int],
) -> DataFrame:
    zero_rows = [(name, threshold, 0) for name in col_names for threshold in thresholds]
    zero_counts_df = create_metadata_df(
        counts_df.sparkSession,
        zero_rows,
        "column_name string, threshold int, finding_count bigint",
    )
    return counts_df.unionByName(zero_counts_df).withColumn(
        "check_name", F.lit(check_name)
    )

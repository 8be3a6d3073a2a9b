"""Month-over-month distribution drift for each column."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tablepulse.functions.columns import column
from tablepulse.functions.numbers import multiply_counts, ratio
from tablepulse.functions.times import format_month
from tablepulse.operators.anomalies.categorical import value_key
from tablepulse.operators.anomalies.monthly import (
    compute_monthly_counts,
    add_previous_month,
)
from tablepulse.operators.anomalies.watched import CATEGORICAL, NUMERIC, MonitoredTable
from tablepulse.operators.cells import column_name, unpivot_finite, unpivot_strings
from tablepulse.operators.joins import Lookup
from tablepulse.operators.ordering import (
    assign_range_slices,
    add_running_totals_by_slice,
)


def _filter_non_null_datetime(df: DataFrame, datetime_col: str) -> MonitoredTable:
    resolved_name = MonitoredTable(df, datetime_col).datetime_col
    return MonitoredTable(df.filter(column(resolved_name).isNotNull()), resolved_name)


def category_drift(df: DataFrame, datetime_col: str) -> DataFrame:
    """Compute each string column's total variation distance from the previous non-empty month.

    New and lost values are also counted. The distance is 1 minus the overlap of the two distributions, with null
    treated as a value. Only values present in both months overlap, so a window partitioned by value replaces a full
    outer join. Only the monthly row counts are broadcast.
    """
    table = _filter_non_null_datetime(df, datetime_col)
    names = table.columns(CATEGORICAL)
    value_window = Window.partitionBy("position", "key").orderBy("month_start")
    seen_last_month = F.lag("month_start").over(value_window) == F.col("previous_month")
    overlap = F.least(
        multiply_counts("count", "previous_count"),
        multiply_counts("count_before", "row_count"),
    )
    monthly_stats = (
        unpivot_strings(table.frame, names, table.month())
        .groupBy("position", value_key(F.col("value")).alias("key"), "month_start")
        .count()
        .join(
            F.broadcast(add_previous_month(compute_monthly_counts(table))),
            "month_start",
        )
        .withColumn(
            "count_before",
            F.when(seen_last_month, F.lag("count").over(value_window)).otherwise(0),
        )
        .groupBy("position", "month_start", "row_count", "previous_count")
        .agg(
            F.sum(F.when(F.col("count_before") > 0, overlap).otherwise(0)).alias(
                "overlap"
            ),
            F.count("key").alias("values"),
            F.count(F.when(F.col("count_before") > 0, F.col("key"))).alias("shared"),
        )
    )
    max_overlap = multiply_counts("row_count", "previous_count")
    return (
        monthly_stats.withColumn(
            "values_before",
            F.lag("values").over(Window.partitionBy("position").orderBy("month_start")),
        )
        .filter(F.col("values_before").isNotNull())
        .select(
            column_name(names),
            format_month("month_start").alias("year_month"),
            ratio(max_overlap - F.col("overlap"), max_overlap).alias("distance"),
            (F.col("values") - F.col("shared")).alias("new_values"),
            (F.col("values_before") - F.col("shared")).alias("lost_values"),
        )
    )


def numeric_drift(df: DataFrame, datetime_col: str) -> DataFrame:
    """Compute each numeric column's exact Kolmogorov-Smirnov distance from its previous month with finite values.

    Every value contributes to two comparisons, its own month's and the next one's. The cumulative counts are
    computed over range partitions of the values, so no task has to sort a whole month of a column.
    """
    table = _filter_non_null_datetime(df, datetime_col)
    names = table.columns(NUMERIC)
    values = unpivot_finite(table.frame, names, table.month())
    group_keys = ["position", "month_start"]
    counts = assign_range_slices(
        values.groupBy(*group_keys, "value").count(), ["position", "value"]
    )
    monthly_counts = add_previous_month(
        counts.groupBy(*group_keys).agg(F.sum("count").alias("row_count")), "position"
    )
    next_month = F.lead("month_start").over(
        Window.partitionBy("position").orderBy("month_start")
    )
    month_lookup = Lookup.store(monthly_counts.withColumn("next_month", next_month))
    stack_sql = (
        "stack(2, month_start, count, 0L, next_month, 0L, count) AS (month, now, then)"
    )
    stacked_counts = (
        month_lookup.attach(counts, group_keys)
        .selectExpr("position", "slice", "value", stack_sql)
        .filter(F.col("month").isNotNull())
        .withColumnRenamed("month", "month_start")
    )
    running_total_exprs = {"now_so_far": F.col("now"), "then_so_far": F.col("then")}
    cumulative_counts = add_running_totals_by_slice(
        stacked_counts, group_keys, ["value"], running_total_exprs
    )
    scaled_cdf_diff = F.abs(
        multiply_counts("now_so_far", "previous_count")
        - multiply_counts("then_so_far", "row_count")
    )
    return (
        month_lookup.attach(cumulative_counts, group_keys)
        .filter(F.col("previous_count").isNotNull())
        .groupBy(*group_keys, "row_count", "previous_count")
        .agg(F.max(scaled_cdf_diff).alias("gap"))
        .select(
            column_name(names),
            format_month("month_start").alias("year_month"),
            F.col("row_count").alias("value_count"),
            "previous_count",
            ratio(F.col("gap"), multiply_counts("row_count", "previous_count")).alias(
                "distance"
            ),
        )
    )

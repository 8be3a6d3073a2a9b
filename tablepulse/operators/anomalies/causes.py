"""Root cause analysis for common findings: sources of nulls, misspelt categories and duplicate loads."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, MapType, StructField, StructType, VariantType

from tablepulse.functions.columns import column, quoted
from tablepulse.functions.numbers import multiply_counts, exceeds_percent, ratio
from tablepulse.functions.times import format_month
from tablepulse.operators.anomalies.watched import (
    CATEGORICAL,
    MonitoredTable,
    get_columns_by_family,
)
from tablepulse.operators.cells import column_name, unpivot_strings
from tablepulse.operators.ordering import top_k_by_row_number
from tablepulse.runtime import checkpoint

_NESTED_TYPES = (ArrayType, MapType, StructType, VariantType)


def explain_null_bursts(
    df: DataFrame,
    datetime_col: str,
    group_cols: Sequence[str],
    k: int = 3,
    threshold_pct: float = 5,
) -> DataFrame:
    """Return the top ``k`` values of ``group_cols`` by excess nulls for each month and column failing the null check.

    ``excess_nulls`` is a value's null count minus the count expected at the month's overall null rate. If it is small
    relative to ``null_count``, the nulls are spread evenly and no single source is responsible.
    """
    table = MonitoredTable(df, datetime_col)
    names = table.checked_columns()
    group_names = table.checked_columns(group_cols)
    counts = _count_nulls_by_group(table, names, group_names)
    # Any single group column sums to the monthly totals. The result has at most one row per month and column.
    bursts = (
        counts.filter(F.col("group_column").isin(group_names[:1]))
        .groupBy("burst")
        .agg(
            F.sum("row_count").alias("month_rows"),
            F.sum("null_count").alias("month_nulls"),
        )
        .filter(
            exceeds_percent(F.col("month_nulls"), F.col("month_rows"), threshold_pct)
        )
    )
    scaled_excess = multiply_counts("null_count", "month_rows") - multiply_counts(
        "row_count", "month_nulls"
    )
    is_candidate = (F.col("group_column") != F.col("burst.column_name")) & (
        scaled_excess > 0
    )
    candidates = counts.join(F.broadcast(bursts), "burst").filter(is_candidate)
    sort_order = [scaled_excess.desc(), "group_column", F.asc_nulls_last("group_value")]
    return top_k_by_row_number(candidates, ["burst"], sort_order, k).select(
        format_month("burst.month_start").alias("year_month"),
        "burst.column_name",
        "place",
        "group_column",
        "group_value",
        "row_count",
        "null_count",
        ratio(scaled_excess, F.col("month_rows"), scale=2).alias("excess_nulls"),
    )


def _count_nulls_by_group(
    table: MonitoredTable, names: Sequence[str], group_cols: Sequence[str]
) -> DataFrame:
    """Count each group's rows and nulls per ``burst``, a (month, column) struct that serves as a null-safe join key."""
    null_flags = [
        F.expr(f"{quoted(name)} IS NULL AS _null_{index}")
        for index, name in enumerate(names)
    ]
    null_counts_sql = ", ".join(
        f"count_if(_null_{index})" for index in range(len(names))
    )
    counts = (
        unpivot_strings(table.frame, group_cols, table.month(), *null_flags)
        .groupBy(
            "month_start",
            column_name(group_cols).alias("group_column"),
            F.col("value").alias("group_value"),
        )
        .agg(
            F.count("*").alias("row_count"),
            F.expr(f"CAST(array({null_counts_sql}) AS array<bigint>) AS null_counts"),
        )
    )
    exploded = checkpoint(counts).select(
        "*", F.posexplode("null_counts").alias("position", "null_count")
    )
    return exploded.withColumn("burst", F.struct("month_start", column_name(names)))


def spelling_variants(df: DataFrame, cols: Sequence[str] | None = None) -> DataFrame:
    """Find strings that differ from a more common one only in case, accents, Unicode form, whitespace, ``-`` or ``_``.

    ``usual_value`` is the canonical spelling: the most frequent one, with ties broken by the smallest value.
    """
    names = get_columns_by_family(df, CATEGORICAL, cols)
    normalised_value = F.collate(
        F.regexp_replace("value", r"(?U)[\s_-]+", ""), "UNICODE_CI_AI"
    )
    spellings = (
        unpivot_strings(df, names)
        .filter(F.col("value").isNotNull())
        .groupBy("position", "value")
        .agg(F.count("*").alias("row_count"))
        .withColumn("letters", normalised_value)
    )
    canonical = top_k_by_row_number(
        spellings, ["position", "letters"], [F.desc("row_count"), "value"], 1
    ).selectExpr(
        "position", "letters", "value AS usual_value", "row_count AS usual_count"
    )
    variants = spellings.join(canonical.hint("merge"), ["position", "letters"]).filter(
        "value != usual_value"
    )
    return variants.select(
        column_name(names), "value", "row_count", "usual_value", "usual_count"
    )


def duplicate_row_rates(df: DataFrame, datetime_col: str) -> DataFrame:
    """Return each month's count and rate of exact duplicate rows, to distinguish a duplicate load from real growth.

    Rows are compared by a 128-bit hash of all their columns, so shuffled rows stay small for a table of any width.
    """
    month = MonitoredTable(df, datetime_col).month()
    hash_inputs = [
        expr for field in df.schema for expr in _get_null_safe_hash_inputs(field)
    ]
    hash_counts = df.groupBy(
        month,
        *[
            F.xxhash64(F.lit(seed), *hash_inputs).alias(f"hash_{seed}")
            for seed in (0, 1)
        ],
    ).count()
    row_count = F.sum("count")
    duplicate_count = F.sum(F.col("count") - 1)
    return (
        hash_counts.groupBy("month_start")
        .agg(
            row_count.alias("row_count"),
            duplicate_count.alias("repeated_rows"),
            ratio(duplicate_count, row_count).alias("repeated_share"),
            F.max("count").alias("most_copies"),
        )
        .select(format_month("month_start").alias("year_month"), "*")
        .drop("month_start")
    )


def _get_null_safe_hash_inputs(field: StructField) -> tuple[Column, Column]:
    """Return a null flag and the value (JSON if nested), as Spark's hash skips nulls and would lose their position."""
    value = column(field.name)
    return value.isNull(), (
        F.to_json(value) if isinstance(field.dataType, _NESTED_TYPES) else value
    )

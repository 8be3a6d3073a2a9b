"""Exact and approximate column profiling."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DateType,
    DoubleType,
    FloatType,
    IntegralType,
    StructField,
    TimestampType,
)

from tablepulse.functions.columns import quoted
from tablepulse.functions.moments import stddev
from tablepulse.functions.sketches import build_hll_sketch
from tablepulse.operators.anomalies.numeric import compute_numeric_statistics
from tablepulse.operators.anomalies.watched import (
    CATEGORICAL,
    NUMERIC,
    MonitoredTable,
    get_columns_by_family,
)
from tablepulse.operators.cells import (
    lookup_by_position,
    cells,
    column_name,
    unpivot_finite,
    reindex_by_column_name,
    unpivot_strings,
)


def _value_key_sql(field: StructField) -> str:
    """Return SQL for a value's ``struct<text, whole, fraction>`` grouping key, avoiding a string cast for most types."""
    name = quoted(field.name)
    data_type = field.dataType
    if isinstance(data_type, (FloatType, DoubleType)):
        return f"struct(NULL, NULL, {name})"
    if isinstance(data_type, IntegralType):
        return f"struct(NULL, {name}, NULL)"
    if isinstance(data_type, DateType):
        return f"struct(NULL, unix_date({name}), NULL)"
    if isinstance(data_type, TimestampType):
        return f"struct(NULL, unix_micros({name}), NULL)"
    return f"struct({name}, NULL, NULL)"


def column_profile(df: DataFrame, datetime_col: str) -> DataFrame:
    """Compute exact row, null and distinct counts for every checked column; min, max, mean and standard deviation of
    finite values for numeric columns; and the mode for string columns, breaking ties by smallest value.
    """
    table = MonitoredTable(df, datetime_col)
    col_names = table.checked_columns()
    numeric_cols = table.columns(NUMERIC)
    string_cols = table.columns(CATEGORICAL)
    key_exprs = [_value_key_sql(df.schema[name]) for name in col_names]
    is_null = F.expr("text IS NULL AND whole IS NULL AND fraction IS NULL")
    is_string = (
        lookup_by_position([name in string_cols for name in col_names], "boolean")
        & ~is_null
    )
    most_frequent = F.min(
        F.when(is_string, F.struct((-F.col("count")).alias("negated_count"), "text"))
    )
    counts_df = (
        cells(df, key_exprs, "struct<text: string, whole: bigint, fraction: double>")
        .groupBy("position", "value.text", "value.whole", "value.fraction")
        .count()
        .groupBy("position")
        .agg(
            F.sum("count").alias("row_count"),
            F.sum(F.when(is_null, F.col("count"))).alias("null_count"),
            F.count_if(~is_null).alias("distinct_count"),
            most_frequent["text"].alias("top_value"),
            (-most_frequent["negated_count"]).alias("top_count"),
        )
    )
    numeric_stats_df = compute_numeric_statistics(df, numeric_cols).select(
        column_name(numeric_cols),
        "min_value",
        "max_value",
        F.col("moments.mean").alias("mean"),
        stddev(F.col("moments")).alias("stddev"),
    )
    count_cols = ["row_count", "null_count", "distinct_count"]
    return (
        reindex_by_column_name(counts_df, col_names)
        .fillna(0, count_cols)
        .join(numeric_stats_df, "column_name", "left")
        .select(
            "column_name",
            *count_cols,
            "min_value",
            "max_value",
            "mean",
            "stddev",
            "top_value",
            "top_count",
        )
    )


def approx_column_quantiles(
    df: DataFrame,
    percentiles: Sequence[int] = (1, 25, 50, 75, 99),
    rank_error: float = 0.001,
) -> DataFrame:
    """Estimate percentiles of each numeric column's finite values, returning observed values within ``rank_error``."""
    col_names = get_columns_by_family(df, NUMERIC)
    estimates = F.percentile_approx(
        "value", [percent / 100 for percent in percentiles], math.ceil(1 / rank_error)
    )
    return (
        unpivot_finite(df, col_names)
        .groupBy("position")
        .agg(
            F.count("*").alias("value_count"),
            F.map_from_arrays(F.lit(list(percentiles)), estimates).alias("found"),
        )
        .select(
            column_name(col_names),
            "value_count",
            F.explode("found").alias("percentile", "approx_value"),
        )
        .select("column_name", "percentile", "value_count", "approx_value")
    )


def approx_frequent_values(
    df: DataFrame, cols: Sequence[str] | None = None, min_support: float = 0.01
) -> DataFrame:
    """Find non-null strings in at least a ``min_support`` fraction of rows, using one frequent-items sketch per column.

    The frequency error is below ``0.1 * min_support``, so there are no false negatives and no value below
    ``0.8 * min_support`` is returned. Only the sketches are shuffled.
    """
    col_names = get_columns_by_family(df, CATEGORICAL, cols)
    top_items = F.expr(
        f"approx_top_k(value, {math.ceil(1.25 / min_support) + 1}, {math.ceil(50 / min_support)})"
    )
    return (
        unpivot_strings(df, col_names)
        .groupBy("position")
        .agg(F.count("*").alias("rows"), top_items.alias("leaders"))
        .select("position", "rows", F.inline("leaders"))
        .filter(
            F.col("item").isNotNull()
            & (F.col("count") >= F.col("rows") * (0.9 * min_support))
        )
        .select(
            column_name(col_names),
            F.col("item").alias("value"),
            F.col("count").alias("approx_count"),
        )
    )


def approx_category_cutoffs(df: DataFrame, ratio: float = 0.05) -> DataFrame:
    """Estimate each string column's cardinality (including null) and the count below which a value is rare.

    A column whose cutoff is at most 1 cannot have rare values, so the exact check can skip it.
    """
    col_names = get_columns_by_family(df, CATEGORICAL)
    cardinality = F.hll_sketch_estimate(build_hll_sketch(F.col("value")))
    return (
        unpivot_strings(df, col_names)
        .groupBy("position")
        .agg(
            F.count("*").alias("row_count"),
            F.least(cardinality, F.count("*")).alias("approx_groups"),
        )
        .select(column_name(col_names), "row_count", "approx_groups")
        .withColumn("rare_cutoff", F.col("row_count") * ratio / F.col("approx_groups"))
        .withColumn("can_have_rare", F.col("rare_cutoff") > 1)
    )

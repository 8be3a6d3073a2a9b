"""Z-score outlier detection for numeric columns."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from tablepulse.functions.columns import quoted
from tablepulse.functions.moments import beyond, moments, stddev
from tablepulse.functions.numbers import format_float, is_finite
from tablepulse.operators.anomalies.findings import (
    ZSCORE_LABEL,
    build_finding_columns,
    label,
    create_empty_report,
)
from tablepulse.operators.anomalies.watched import NUMERIC, MonitoredTable
from tablepulse.operators.cells import (
    lookup_by_position,
    cells,
    column_name,
    unpivot_numeric,
)
from tablepulse.operators.ordering import top_k_by_row_number

_LARGEST_EXACT_DOUBLE = 2**53


@dataclass(frozen=True)
class Baseline:
    """The center and positive deviation used to score a column's values.

    ``origin`` is an integer offset, subtracted first in exact arithmetic for values that exceed double precision.
    """

    center: float
    deviation: float
    origin: int = 0


def compute_numeric_statistics(df: DataFrame, col_names: Sequence[str]) -> DataFrame:
    """Compute row and null counts, plus the moments, min and max of finite values, per column ``position``."""
    value = F.col("value")
    finite_value = F.when(is_finite(value), value)
    return (
        unpivot_numeric(df, col_names)
        .groupBy("position")
        .agg(
            F.count("*").alias("row_count"),
            F.count_if(value.isNull()).alias("null_count"),
            moments(finite_value).alias("moments"),
            F.min(finite_value).alias("min_value"),
            F.max(finite_value).alias("max_value"),
        )
    )


def build_baseline_table(df: DataFrame, col_names: Sequence[str]) -> DataFrame:
    """Return the mean, standard deviation, min, max and ``has_non_finite`` for each column whose finite values vary."""
    return _describe_numeric_columns(df, col_names).filter(F.col("stddev") > 0)


def _describe_numeric_columns(df: DataFrame, col_names: Sequence[str]) -> DataFrame:
    return compute_numeric_statistics(df, col_names).select(
        column_name(col_names),
        F.col("moments.mean").alias("mean"),
        stddev(F.col("moments")).alias("stddev"),
        "min_value",
        "max_value",
        F.expr("row_count > null_count + moments.n").alias("has_non_finite"),
    )


def collect_baselines(baselines_df: DataFrame) -> dict[str, Baseline]:
    """Collect the output of ``build_baseline_table`` (at most one row per column), keyed by column name."""
    return {
        row.column_name: Baseline(row.mean, row.stddev)
        for row in sorted(baselines_df.collect())
    }


def collect_baselines_with_outliers(
    df: DataFrame, col_names: Sequence[str], threshold: float
) -> dict[str, Baseline]:
    """Collect baselines only for columns that contain an outlier, so later scans can prune the rest.

    Statistics for bigint columns that lose precision as doubles are recomputed after subtracting the column minimum.
    """
    min_is_outlier, max_is_outlier = (
        beyond(F.col(bound), F.col("mean"), F.col("stddev"), threshold)
        for bound in ("min_value", "max_value")
    )
    has_outliers = (F.col("stddev") > 0) & (
        min_is_outlier | max_is_outlier | F.col("has_non_finite")
    )

    def collect_stats(origins: Mapping[str, int]) -> dict[str, Row]:
        shifted_df = df.selectExpr(
            *map(_subtract_origin_sql, origins, origins.values())
        ).toDF(*origins)
        rows = (
            _describe_numeric_columns(shifted_df, list(origins))
            .withColumn("is_violated", has_outliers)
            .collect()
        )
        return {row.column_name: row for row in rows}

    column_stats, dtypes = (
        collect_stats(dict.fromkeys(col_names, 0)) if col_names else {}
    ), dict(df.dtypes)
    lossy_cols = [
        name
        for name, row in column_stats.items()
        if dtypes[name] == "bigint" and _loses_precision_as_double(row)
    ]
    origins = {name: int(column_stats[name].min_value) for name in lossy_cols}
    if origins:
        column_stats |= collect_stats(origins)
    return {
        name: Baseline(row.mean, row.stddev, origins.get(name, 0))
        for name, row in sorted(column_stats.items())
        if row.is_violated
    }


def _loses_precision_as_double(stats: Row) -> bool:
    """Return whether the rounding error from casting to double exceeds 1e-12 of the column's standard deviation."""
    magnitude = abs(stats.mean or 0)
    return magnitude >= _LARGEST_EXACT_DOUBLE and magnitude > 1e4 * (stats.stddev or 0)


def _subtract_origin_sql(name: str, origin: int) -> str:
    return f"({quoted(name)} - {origin}BD)" if origin else quoted(name)


def is_outlier(name: str, baseline: Baseline, threshold: float) -> Column:
    """Return a predicate that is true where column ``name`` is an outlier relative to ``baseline``."""
    value = F.expr(_subtract_origin_sql(name, baseline.origin)).cast("double")
    return beyond(value, F.lit(baseline.center), F.lit(baseline.deviation), threshold)


def unpivot_baseline_columns(
    df: DataFrame, baselines: Mapping[str, Baseline], *id_cols: Column | str
) -> DataFrame:
    """Unpivot the columns in ``baselines`` to doubles after subtracting each column's origin."""
    return cells(
        df,
        [
            _subtract_origin_sql(name, baseline.origin)
            for name, baseline in baselines.items()
        ],
        "double",
        *id_cols,
    )


def get_cell_baseline(baselines: Mapping[str, Baseline]) -> tuple[Column, Column]:
    """Return expressions that look up the center and deviation for each row of ``unpivot_baseline_columns``."""
    return (
        lookup_by_position(
            [baseline.center for baseline in baselines.values()], "double"
        ),
        lookup_by_position(
            [baseline.deviation for baseline in baselines.values()], "double"
        ),
    )


def build_outlier_findings(
    table: MonitoredTable, baselines: Mapping[str, Baseline], threshold: float
) -> DataFrame:
    """Build findings for outliers relative to each column's baseline, in a single scan with no shuffle."""
    if not baselines:
        return create_empty_report(table.frame.sparkSession)
    col_names = list(baselines)
    dtypes = dict(table.frame.dtypes)
    original_cols = [
        F.expr(f"{quoted(name)} AS _cell_{position}")
        for position, name in enumerate(col_names)
    ]
    cell_type = lookup_by_position([dtypes[name] for name in col_names], "string")
    string_casts_sql = ", ".join(
        f"string(_cell_{position})" for position in range(len(col_names))
    )
    formatted_value = (
        F.when(cell_type == "double", format_float(F.col("value"), "double"))
        .when(cell_type == "float", format_float(F.col("value"), "float"))
        .otherwise(F.expr(f"elt(position + 1, {string_casts_sql})"))
    )
    return (
        unpivot_baseline_columns(table.frame, baselines, table.time(), *original_cols)
        .filter(beyond(F.col("value"), *get_cell_baseline(baselines), threshold))
        .select(
            *build_finding_columns(
                F.col("_time"),
                column_name(col_names),
                formatted_value,
                label(ZSCORE_LABEL, threshold),
            )
        )
    )


def zscore_outliers(
    df: DataFrame,
    datetime_col: str,
    cols: Sequence[str] | None = None,
    threshold: float = 3,
    baseline_col: str | None = None,
) -> DataFrame:
    """Report each number more than ``threshold`` sample deviations from the mean of its column's finite values.

    NaN and infinities are reported and nulls are not; a column without spread gives nothing. With
    ``baseline_col``, all columns are scored against that one, as suits several measurements of one quantity.
    """
    table = MonitoredTable(df, datetime_col)
    col_names = table.columns(NUMERIC, cols)
    if baseline_col is None:
        return build_outlier_findings(
            table, collect_baselines_with_outliers(df, col_names, threshold), threshold
        )
    shared_baselines = collect_baselines(
        build_baseline_table(df, table.columns(NUMERIC, [baseline_col]))
    )
    return build_outlier_findings(
        table,
        {
            name: baseline
            for baseline in shared_baselines.values()
            for name in col_names
        },
        threshold,
    )


def worst_outliers_per_column(
    df: DataFrame, datetime_col: str, k: int = 5, threshold: float = 3
) -> DataFrame:
    """Return each numeric column's ``k`` most extreme distinct finite outliers, with counts and first/last seen times."""
    table = MonitoredTable(df, datetime_col)
    baselines = collect_baselines_with_outliers(df, table.columns(NUMERIC), threshold)
    col_names = list(baselines)
    mean, std_dev = get_cell_baseline(baselines)
    outliers_df = (
        unpivot_baseline_columns(df, baselines, table.time())
        .filter(
            is_finite(F.col("value")) & beyond(F.col("value"), mean, std_dev, threshold)
        )
        .groupBy("position", "value")
        .agg(
            F.count("*").alias("cell_count"),
            F.min("_time").alias("first_seen"),
            F.max("_time").alias("last_seen"),
        )
        .withColumn("zscore", (F.col("value") - mean) / std_dev)
        .withColumn(
            "value",
            F.col("value")
            + lookup_by_position(
                [baseline.origin for baseline in baselines.values()], "double"
            ),
        )
    )
    return top_k_by_row_number(
        outliers_df, ["position"], [F.abs("zscore").desc(), "value"], k
    ).select(
        column_name(col_names),
        "place",
        "value",
        "zscore",
        "cell_count",
        "first_seen",
        "last_seen",
    )

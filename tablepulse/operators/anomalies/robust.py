"""Robust outlier detection.

A single extreme value can inflate a column's standard deviation enough to mask all other outliers. These checks
avoid masking by using the median or by removing outliers iteratively.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from tablepulse.functions.columns import column, create_metadata_df
from tablepulse.functions.moments import (
    ROUNDING_MARGIN,
    beyond,
    moments,
    merge_moments,
    stddev,
)
from tablepulse.operators.anomalies.watched import NUMERIC, MonitoredTable
from tablepulse.operators.cells import lookup_by_position, column_name, unpivot_finite
from tablepulse.operators.medians import compute_exact_medians
from tablepulse.runtime import checkpoint, materialize

# Scales a median absolute deviation to the standard deviation of normally distributed values.
MAD_TO_STDDEV = 1.4826


class Outliers(NamedTuple):
    """Outlier detection results.

    ``columns`` has one row of statistics per numeric column. ``cells`` has one row per outlier, with
    ``column_name``, ``value`` and the source row's datetime.
    """

    columns: DataFrame
    cells: DataFrame


def _select_outlier_cells(
    table: MonitoredTable, col_names: Sequence[str], condition: Column
) -> DataFrame:
    outliers_df = unpivot_finite(
        table.frame, col_names, column(table.datetime_col).alias("_time")
    ).filter(condition)
    return outliers_df.select(
        column_name(col_names), "value", F.col("_time").alias(table.datetime_col)
    )


def median_outliers(df: DataFrame, datetime_col: str, threshold: float = 3) -> Outliers:
    """Find finite values more than ``threshold`` scaled median absolute deviations (MAD) from the column median.

    Both the median and the MAD are exact. A column with a MAD of 0 has no outliers.
    """
    table = MonitoredTable(df, datetime_col)
    col_names = table.columns(NUMERIC)
    values_df = unpivot_finite(df, col_names)
    medians = compute_exact_medians(values_df, len(col_names))
    median_expr = lookup_by_position([median.value for median in medians], "double")
    mads = compute_exact_medians(
        values_df.withColumn("value", F.abs(F.col("value") - median_expr)),
        len(col_names),
    )
    mad_expr = lookup_by_position([mad.value for mad in mads], "double")
    stats = [
        (name, median.size, median.value, mad.value)
        for name, median, mad in zip(col_names, medians, mads)
    ]
    return Outliers(
        create_metadata_df(
            df.sparkSession,
            stats,
            "column_name string, value_count bigint, median double, mad double",
        ),
        _select_outlier_cells(
            table,
            col_names,
            beyond(F.col("value"), median_expr, mad_expr, threshold * MAD_TO_STDDEV),
        ),
    )


@dataclass
class _ClippingState:
    """Sigma clipping state for one column. Retained values always form an interval, so two bounds identify them."""

    name: str
    low: float = -math.inf
    high: float = math.inf
    cuts: int = 0
    total: int = 0
    kept: int = 0
    mean: float | None = None
    deviation: float | None = None

    def cut(self, stats: Row, threshold: float) -> bool:
        """Record the retained values' statistics and tighten the bounds. Return whether any values were clipped."""
        self.total = max(self.total, stats.kept)
        self.kept, self.mean, self.deviation = stats.kept, stats.mean, stats.deviation
        if not stats.deviation:
            return False
        max_distance = stats.deviation * threshold * ROUNDING_MARGIN
        if (
            stats.mean - max_distance <= stats.lowest
            and stats.highest <= stats.mean + max_distance
        ):
            return False
        self.low, self.high = max(self.low, stats.mean - max_distance), min(
            self.high, stats.mean + max_distance
        )
        self.cuts += 1
        return True

    def keeps(self, min_value: float, max_value: float) -> bool:
        """Return whether the given range lies entirely within the current bounds."""
        return self.low <= min_value and max_value <= self.high


def _is_within_clip_bounds(states: Sequence[_ClippingState]) -> Column:
    lower_bounds = [state.low for state in states]
    upper_bounds = [state.high for state in states]
    return F.col("value").between(
        lookup_by_position(lower_bounds, "double"),
        lookup_by_position(upper_bounds, "double"),
    )


def _select_unclipped_cells(
    df: DataFrame, states: Sequence[_ClippingState]
) -> DataFrame:
    return unpivot_finite(df, [state.name for state in states]).filter(
        _is_within_clip_bounds(states)
    )


def _aggregate_column_stats(values_df: DataFrame, *extra_aggs: Column) -> DataFrame:
    min_max_aggs = F.min("value").alias("lowest"), F.max("value").alias("highest")
    return values_df.groupBy("position").agg(
        moments(F.col("value")).alias("moments"), *min_max_aggs, *extra_aggs
    )


def _run_clipping_pass(
    states: Sequence[_ClippingState], stats_df: DataFrame, threshold: float
) -> list[Row]:
    """Run one clipping pass per column in ``stats_df`` and return the statistics of those with clipped values."""
    with_stddev_df = stats_df.withColumn("deviation", stddev(F.col("moments")))
    stats_rows = with_stddev_df.selectExpr(
        "*", "moments.n AS kept", "moments.mean AS mean"
    ).collect()
    return [row for row in stats_rows if states[row.position].cut(row, threshold)]


def _clip_tails(
    df: DataFrame,
    states: Sequence[_ClippingState],
    quartiles: Sequence[Sequence[float]],
    threshold: float,
) -> list[_ClippingState]:
    """Continue clipping using the materialized tails and pre-aggregated statistics for each column's core range.

    Return the states of columns whose core range was clipped, as these need another table scan.
    """
    q1, q3 = (lookup_by_position(values, "double") for values in zip(*quartiles))
    in_core = F.col("value").between(q1 - (q3 - q1), q3 + (q3 - q1))
    values_df = _select_unclipped_cells(df, states)
    tails_df = materialize(values_df.filter(~in_core))
    core_stats_df = checkpoint(_aggregate_column_stats(values_df.filter(in_core)))
    core_bounds = {
        row.position: (row.lowest, row.highest) for row in core_stats_df.collect()
    }
    merge_aggs = (
        merge_moments(F.sort_array(F.collect_list("moments"))),
        F.min("lowest"),
        F.max("highest"),
    )
    active_positions = list(core_bounds)
    while intact_positions := [
        position
        for position in active_positions
        if states[position].keeps(*core_bounds[position])
    ]:
        partial_stats_df = core_stats_df.union(
            _aggregate_column_stats(tails_df.filter(_is_within_clip_bounds(states)))
        ).filter(F.col("position").isin(intact_positions))
        stats_df = (
            partial_stats_df.groupBy("position")
            .agg(*merge_aggs)
            .toDF(*core_stats_df.columns)
        )
        active_positions = [
            row.position for row in _run_clipping_pass(states, stats_df, threshold)
        ]
    return [
        states[position]
        for position, bounds in core_bounds.items()
        if not states[position].keeps(*bounds)
    ]


def iterated_zscore_outliers(
    df: DataFrame, datetime_col: str, threshold: float = 3
) -> Outliers:
    """Iteratively remove each column's z-score outliers until a pass finds none (sigma clipping).

    Clipping rarely affects a column's core range, [Q1 - IQR, Q3 + IQR]. The core is therefore aggregated once after
    the first pass, and later passes read only the materialized tails. The table is rescanned only for columns whose
    core is clipped. The choice of core range affects performance, not results.
    """
    if threshold < 1:
        raise ValueError("A threshold below one deviation could remove every value.")
    table = MonitoredTable(df, datetime_col)
    col_names = table.columns(NUMERIC)
    states = active_states = [_ClippingState(name) for name in col_names]
    quartiles = F.percentile_approx("value", [0.25, 0.75], 100).alias("quartiles")
    while active_states and (
        clipped_stats := _run_clipping_pass(
            active_states,
            _aggregate_column_stats(
                _select_unclipped_cells(df, active_states), quartiles
            ),
            threshold,
        )
    ):
        active_states = [active_states[row.position] for row in clipped_stats]
        active_states = _clip_tails(
            df, active_states, [row.quartiles for row in clipped_stats], threshold
        )
    stats = [
        (
            state.name,
            state.cuts,
            state.kept,
            state.total - state.kept,
            state.mean,
            state.deviation,
        )
        for state in states
    ]
    schema = "column_name string, rounds int, kept_count bigint, removed_count bigint, mean double, stddev double"
    return Outliers(
        create_metadata_df(df.sparkSession, stats, schema),
        _select_outlier_cells(table, col_names, ~_is_within_clip_bounds(states)),
    )

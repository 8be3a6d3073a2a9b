"""Exact medians of columns that are too large to sort."""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F

from tablepulse.functions.numbers import integer_divide
from tablepulse.operators.cells import lookup_by_position

_GRID_STEPS = 1000
_MARGIN_STEPS = 3


@dataclass(frozen=True)
class Median:
    """The median of ``size`` values. For an even count, this is the mean of the two middle values."""

    size: int = 0
    value: float | None = None


@dataclass(frozen=True)
class _MedianBounds:
    """Bounds on a column's middle values, with at most ``inside`` values strictly between ``low`` and ``high``."""

    low: float = -math.inf
    high: float = math.inf
    inside: float = math.inf

    def narrowed(self, sketch: Row) -> _MedianBounds:
        if sketch.inside <= _GRID_STEPS:
            return _MedianBounds(self.low, self.high, sketch.inside)
        median_quantile = ((sketch.total + 1) / 2 - sketch.below) / sketch.inside
        step = round(min(max(median_quantile, 0), 1) * _GRID_STEPS)
        low = sketch.grid[step - _MARGIN_STEPS] if step > _MARGIN_STEPS else self.low
        high = (
            sketch.grid[step + _MARGIN_STEPS]
            if step < _GRID_STEPS - _MARGIN_STEPS
            else self.high
        )
        return _MedianBounds(low, high, sketch.inside * 4 * _MARGIN_STEPS / _GRID_STEPS)


def compute_exact_medians(
    values: DataFrame, num_columns: int, sort_limit: int = 1_000_000
) -> list[Median]:
    """Compute the median of the finite ``value`` cells for each ``position`` below ``num_columns``.

    A quantile sketch's bounded rank error gives a range guaranteed to contain the median. Each further pass narrows
    it about 100x without a shuffle, so only the remaining ``sort_limit`` values per column need to be sorted.
    """
    column_bounds = [_MedianBounds()] * num_columns
    while any(bounds.inside > max(sort_limit, _GRID_STEPS) for bounds in column_bounds):
        sketches = _collect_quantile_sketches(values, column_bounds)
        column_bounds = [
            (
                bounds.narrowed(sketches[position])
                if position in sketches
                else _MedianBounds(inside=0)
            )
            for position, bounds in enumerate(column_bounds)
        ]
    return _compute_medians_within_bounds(values, column_bounds)


def _get_bound_columns(column_bounds: list[_MedianBounds]) -> tuple[Column, Column]:
    lows = [bounds.low for bounds in column_bounds]
    highs = [bounds.high for bounds in column_bounds]
    return lookup_by_position(lows, "double"), lookup_by_position(highs, "double")


def _collect_quantile_sketches(
    values: DataFrame, column_bounds: list[_MedianBounds]
) -> dict[int, Row]:
    low, high = _get_bound_columns(column_bounds)
    value = F.col("value")
    value_in_bounds = F.when((value > low) & (value < high), value)
    quantiles = F.expr(
        f"array({', '.join(f'{step / _GRID_STEPS}D' for step in range(_GRID_STEPS + 1))})"
    )
    sketches = values.groupBy("position").agg(
        F.count("*").alias("total"),
        F.count_if(value <= low).alias("below"),
        F.count(value_in_bounds).alias("inside"),
        F.percentile_approx(value_in_bounds, quantiles, 2 * _GRID_STEPS).alias("grid"),
    )
    return {row.position: row for row in sketches.collect()}


def _compute_medians_within_bounds(
    values: DataFrame, column_bounds: list[_MedianBounds]
) -> list[Median]:
    """Compute exact medians after clamping each column's values to its bounds.

    Clamping preserves the median and lets all out-of-range values aggregate into two rows.
    """
    low, high = _get_bound_columns(column_bounds)
    column_window = Window.partitionBy("position")
    lower, upper = (
        F.min(
            F.when(
                F.col("so_far") >= integer_divide(F.col("value_count") + offset, 2),
                F.col("value"),
            )
        )
        for offset in (1, 2)
    )
    medians = (
        values.groupBy(
            "position", F.least(F.greatest("value", low), high).alias("value")
        )
        .count()
        .withColumn("so_far", F.sum("count").over(column_window.orderBy("value")))
        .withColumn("value_count", F.sum("count").over(column_window))
        .groupBy("position", "value_count")
        .agg((lower / 2 + upper / 2).alias("median"))
    )
    medians_by_position = {
        row.position: Median(row.value_count, row.median) for row in medians.collect()
    }
    return [
        medians_by_position.get(position, Median())
        for position in range(len(column_bounds))
    ]

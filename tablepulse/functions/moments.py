"""Count, mean and standard deviation as a single struct that can be stored and merged later."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Tolerance so that floating-point rounding never flags a value that is exactly at the threshold.
ROUNDING_MARGIN = 1 + 1e-12

# Values above this magnitude can overflow when squared unless they are scaled down first.
_OVERFLOW_THRESHOLD = 1e140
_SCALE_DOWN = 2.0**-600


def moments(value: Column) -> Column:
    """Aggregate finite or null doubles into ``struct<n, mean, spread>``; ``spread`` is the population stddev.

    Constant input has a standard deviation of exactly zero. Sentinels such as the maximum double do not overflow the
    variance, which would disable the outlier check meant to detect them.
    """
    count = F.count(value)
    minimum = F.min(value)
    maximum = F.max(value)
    scaled = F.when(F.abs(value) > _OVERFLOW_THRESHOLD * 1e-30, value * _SCALE_DOWN)
    scaled_mean = F.sum(scaled) / count
    scaled_std = F.sqrt(
        F.abs(F.sum(scaled * scaled) / count - scaled_mean * scaled_mean)
    )
    is_constant = minimum == maximum
    needs_scaling = F.greatest(-minimum, maximum) > _OVERFLOW_THRESHOLD
    mean = (
        F.when(is_constant, minimum)
        .when(needs_scaling, scaled_mean / _SCALE_DOWN)
        .otherwise(F.avg(value))
    )
    std = (
        F.when(is_constant, 0.0)
        .when(needs_scaling, scaled_std / _SCALE_DOWN)
        .otherwise(F.stddev_pop(value))
    )
    return F.struct(count.alias("n"), mean.alias("mean"), std.alias("spread"))


def empty_moments() -> Column:
    """Return the moments struct for an empty set."""
    return F.expr("named_struct('n', 0L, 'mean', double(NULL), 'spread', double(NULL))")


def _merge_moment_pair(left: Column, right: Column) -> Column:
    count = left["n"] + right["n"]
    delta = right["mean"] - left["mean"]
    left_weight = left["n"] / count
    right_weight = right["n"] / count
    within_std = F.hypot(
        left["spread"] * F.sqrt(left_weight), right["spread"] * F.sqrt(right_weight)
    )
    std = F.hypot(within_std, delta * F.sqrt(left_weight * right_weight))
    merged = F.struct(
        count.alias("n"),
        (left["mean"] + delta * right_weight).alias("mean"),
        std.alias("spread"),
    )
    return F.when(left["n"] == 0, right).when(right["n"] == 0, left).otherwise(merged)


def merge_moments(partial_moments: Column) -> Column:
    """Merge an array of moments computed over disjoint sets (Chan, Golub and LeVeque, 1979)."""
    return F.aggregate(partial_moments, empty_moments(), _merge_moment_pair)


def stddev(stats: Column) -> Column:
    """Return the sample standard deviation from a moments struct, or null for fewer than two values."""
    return F.when(
        stats["n"] > 1, stats["spread"] * F.sqrt(stats["n"] / (stats["n"] - 1))
    )


def beyond(
    value: Column, center: Column, deviation: Column, deviations: float
) -> Column:
    """Check whether ``value`` is strictly more than ``deviations * deviation`` from ``center``.

    NaN and infinite values count as outliers. No value is flagged if the deviation is zero or null.
    """
    return (deviation > 0) & (
        F.abs(value - center) > deviation * (deviations * ROUNDING_MARGIN)
    )

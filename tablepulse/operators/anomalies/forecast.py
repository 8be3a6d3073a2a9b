"""Daily volume forecasts that flag days on which a group's row count deviates from its weekday baseline."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablepulse.functions.columns import column, constant
from tablepulse.operators.anomalies.watched import MonitoredTable
from tablepulse.runtime import materialize

_LEVEL_WEEKS = 13
_RECENT_WEEKS = 4
_HALF_LIFE_WEEKS = 26
_PRIOR_ROWS = 100
_SIGNIFICANT_DEVIATIONS = 4


@dataclass(frozen=True)
class _OverallBaseline:
    """Row counts across all groups: baseline and time-decayed counts per weekday, and the total for recent weeks."""

    usual: list[float]
    weights: list[float]
    recent: float


def daily_volume_forecast(
    df: DataFrame,
    datetime_col: str,
    group_col: str,
    start: date,
    days: int,
    threshold_pct: float = 50,
) -> DataFrame:
    """Return ``day, actual_rows, expected_rows, flagged`` per previously seen group for ``days`` days from ``start``.

    The forecast is fitted only on rows before ``start``. It is the table-wide baseline for the weekday, which is
    robust to outliers such as an outage or a sale, times the group's share of rows on that weekday.
    """
    table = MonitoredTable(df, datetime_col)
    day_offset = F.datediff(F.to_date(table.time()), F.lit(start))
    group_offsets = df.select(
        column(group_col).alias("group"), day_offset.alias("offset")
    )
    in_scope = group_offsets.filter(
        F.col("group").isNotNull() & (F.col("offset") < days)
    )
    daily_counts = materialize(in_scope.groupBy("group", "offset").count())
    history = daily_counts.filter(F.col("offset") < 0).selectExpr(
        "group",
        "count",
        "pmod(offset, 7) AS weekday",
        "(-offset - 1) div 7 AS week",
        f"count * pow(0.5, least(week / {_HALF_LIFE_WEEKS}, 40)) AS weight",
    )
    group_stats = history.groupBy("group").agg(
        F.sum("weight").alias("weight"),
        F.expr(f"sum(IF(week < {_RECENT_WEEKS}, count, 0))").alias("recent"),
        F.array(
            *[
                F.expr(f"sum(IF(weekday = {weekday}, weight, 0))")
                for weekday in range(7)
            ]
        ).alias("weights"),
    )
    expected = F.col("expected_rows")
    actual = F.coalesce("count", F.lit(0))
    return (
        group_stats.withColumn(
            "offset", F.explode(F.sequence(F.lit(0), F.lit(days - 1), F.lit(1)))
        )
        .withColumn("expected_rows", _expected_rows(_fit_overall_baseline(history)))
        .join(daily_counts.filter(F.col("offset") >= 0), ["group", "offset"], "left")
        .select(
            F.col("group").alias(group_col),
            F.date_add(F.lit(start), "offset").alias("day"),
            actual.alias("actual_rows"),
            expected,
            (F.abs(actual - expected) > expected * (threshold_pct / 100)).alias(
                "flagged"
            ),
        )
    )


def _fit_overall_baseline(history: DataFrame) -> _OverallBaseline:
    """Fit each weekday's baseline as the interquartile mean of its counts over the last ``_LEVEL_WEEKS`` weeks.

    One row per day in that period is collected to the driver, plus one per weekday for all older history.
    """
    daily_totals = history.groupBy(F.least("week", F.lit(_LEVEL_WEEKS)), "weekday").agg(
        F.sum("count"), F.sum("weight")
    )
    counts = np.zeros((_LEVEL_WEEKS + 1, 7))
    weights = np.zeros(7)
    num_weeks = 1
    for week, weekday, count, weight in daily_totals.collect():
        counts[week, weekday] = count
        weights[weekday] += weight
        num_weeks = min(max(num_weeks, week + 1), _LEVEL_WEEKS)
    trimmed_counts = np.sort(counts[:num_weeks], axis=0)[
        num_weeks // 4 : num_weeks - num_weeks // 4
    ]
    return _OverallBaseline(
        trimmed_counts.mean(axis=0).tolist(),
        weights.tolist(),
        float(counts[:_RECENT_WEEKS].sum()),
    )


def _expected_rows(baseline: _OverallBaseline) -> Column:
    """Estimate a group's row count from its long-run share, or from its recent share after a significant level shift.

    The weekday seasonality factor is shrunk towards 1, so a small group follows the table-wide weekly pattern.
    """
    weekday = F.col("offset") % 7
    long_run_share = F.try_divide("weight", F.lit(sum(baseline.weights)))
    expected_recent = long_run_share * baseline.recent
    has_level_shift = (
        F.abs(F.col("recent") - expected_recent)
        > F.sqrt(expected_recent + 1) * _SIGNIFICANT_DEVIATIONS
    )
    share = F.when(
        has_level_shift, F.try_divide("recent", F.lit(baseline.recent))
    ).otherwise(long_run_share)
    expected_weekday_weight = (
        long_run_share * constant(baseline.weights, "array<double>")[weekday]
    )
    seasonal_factor = (F.col("weights")[weekday] + _PRIOR_ROWS) / (
        expected_weekday_weight + _PRIOR_ROWS
    )
    return constant(baseline.usual, "array<double>")[weekday] * share * seasonal_factor

"""Z-score outlier detection with per-group and trailing-window baselines, for outliers a global mean would mask."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tablepulse.functions.columns import column, evaluated_once
from tablepulse.functions.moments import beyond, moments, merge_moments, stddev
from tablepulse.functions.numbers import is_finite
from tablepulse.operators.anomalies.watched import MonitoredTable
from tablepulse.operators.joins import Lookup


def zscore_outliers_by_group(
    df: DataFrame, group_col: str, value_col: str, threshold: float = 3
) -> DataFrame:
    """Return rows whose value is more than ``threshold`` standard deviations from their group's mean.

    The result has all input columns plus ``baseline_count``, ``baseline_mean`` and ``zscore``. Rows with a null
    group or a non-finite value are ignored.
    """
    scorable_df = _filter_scorable_rows(df, group_col, value_col)
    group_stats_df = _aggregate_group_stats(scorable_df, ["_group"]).withColumnRenamed(
        "moments", "baseline"
    )
    return _select_outlier_rows(scorable_df, group_stats_df, ["_group"], threshold)


def zscore_outliers_trailing(
    df: DataFrame,
    datetime_col: str,
    group_col: str,
    value_col: str,
    days: int = 90,
    min_count: int = 10,
    threshold: float = 3,
) -> DataFrame:
    """Like ``zscore_outliers_by_group``, but use the ``days`` days before each row's date as the group baseline.

    The window runs over daily aggregates per group rather than raw rows, so it is not affected by group skew.
    A baseline requires at least ``min_count`` values.
    """
    table = MonitoredTable(df, datetime_col)
    keys = ["_group", "_day"]
    scorable_df = (
        _filter_scorable_rows(df, group_col, value_col)
        .filter(column(table.datetime_col).isNotNull())
        .withColumn("_day", F.unix_date(F.to_date(table.time())))
    )
    trailing_window = (
        Window.partitionBy("_group").orderBy("_day").rangeBetween(-days, -1)
    )
    daily_stats_df = _aggregate_group_stats(scorable_df, keys).withColumn(
        "baseline", merge_moments(F.collect_list("moments").over(trailing_window))
    )
    return _select_outlier_rows(scorable_df, daily_stats_df, keys, threshold, min_count)


def _filter_scorable_rows(df: DataFrame, group_col: str, value_col: str) -> DataFrame:
    prepared_df = df.withColumns(
        {"_group": column(group_col), "_value": column(value_col).cast("double")}
    )
    return prepared_df.filter(F.col("_group").isNotNull() & is_finite(F.col("_value")))


def _aggregate_group_stats(df: DataFrame, keys: list[str]) -> DataFrame:
    value = F.col("_value")
    min_max_aggs = F.min(value).alias("low"), F.max(value).alias("high")
    return df.groupBy(*keys).agg(moments(value).alias("moments"), *min_max_aggs)


def _select_outlier_rows(
    df: DataFrame,
    group_stats_df: DataFrame,
    keys: list[str],
    threshold: float,
    min_count: int = 2,
) -> DataFrame:
    """Return outlier rows, joining only the baselines of groups whose min or max is an outlier."""
    mean = F.col("baseline_mean")
    std_dev = F.col("_deviation")
    baselines_df = (
        evaluated_once(group_stats_df, "baseline")
        .withColumns(
            {
                "baseline_count": F.col("baseline.n"),
                "baseline_mean": F.col("baseline.mean"),
                "_deviation": stddev(F.col("baseline")),
            }
        )
        .filter(F.col("baseline_count") >= min_count)
        .filter(
            beyond(F.col("low"), mean, std_dev, threshold)
            | beyond(F.col("high"), mean, std_dev, threshold)
        )
        .select(*keys, "baseline_count", mean, std_dev)
    )
    return (
        Lookup.store(baselines_df)
        .attach(df, keys)
        .filter(beyond(F.col("_value"), mean, std_dev, threshold))
        .withColumn("zscore", (F.col("_value") - mean) / std_dev)
        .drop(*keys, "_value", "_deviation")
    )

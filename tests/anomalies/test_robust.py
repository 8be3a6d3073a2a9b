import math
import statistics

import numpy as np
import pytest

from tablepulse.operators.anomalies.robust import (
    iterated_zscore_outliers,
    median_outliers,
)
from tests.compare import assert_rows, count_scanned_rows
from tests.samples import at, make_single_value_column_df, table


def clip(values, threshold=3):
    inliers, rounds = [
        value for value in values if value is not None and math.isfinite(value)
    ], 0
    total = len(inliers)
    while len(inliers) > 1:
        mean, stddev = statistics.mean(inliers), statistics.stdev(inliers)
        remaining = [
            value for value in inliers if abs(value - mean) <= threshold * stddev
        ]
        if len(remaining) == len(inliers):
            return rounds, len(inliers), total - len(inliers), mean, stddev
        inliers, rounds = remaining, rounds + 1
    return (
        rounds,
        len(inliers),
        total - len(inliers),
        inliers[0] if inliers else None,
        None,
    )


def test_sigma_clipping_matches_reference_implementation(spark):
    columns = {
        "heavy_tail": np.random.default_rng(2).standard_cauchy(200).tolist(),
        "masked": [1.0, 2.0] * 98 + [1e3, -1e6, 1e15, math.nan],
        "ends_constant": [0.1] * 199 + [7.0],
        "single": [3.0] + [None] * 199,
        "unusable": [math.inf] + [None] * 199,
    }
    df = table(
        spark,
        zip([None] * 200, *columns.values()),
        "ts date, " + ", ".join(f"{name} double" for name in columns),
    )
    result = iterated_zscore_outliers(df, "ts")
    assert_rows(
        result.columns, [(name, *clip(values)) for name, values in columns.items()]
    )
    removed_counts_df = result.columns.filter("removed_count > 0").select(
        "column_name", "removed_count"
    )
    assert_rows(
        result.cells.groupBy("column_name").count(), removed_counts_df.collect()
    )


@pytest.mark.parametrize("threshold", [1, 1.5])
def test_sigma_clipping_continues_past_tails_at_low_thresholds(spark, threshold):
    values = np.random.default_rng(3).exponential(size=40).tolist()
    result = iterated_zscore_outliers(
        make_single_value_column_df(spark, values, "double"), "ts", threshold
    )
    assert_rows(result.columns, [("x", *clip(values, threshold))])


def test_multi_round_sigma_clipping_scans_input_three_times(spark, tmp_path):
    values = [1.0, 2.0] * 97 + [100.0**power for power in range(1, 7)]
    path = f"{tmp_path}/values"
    make_single_value_column_df(spark, values, "double").write.parquet(path)
    result = iterated_zscore_outliers(spark.read.parquet(path), "ts")
    assert_rows(result.columns.select("rounds", "removed_count"), [(6, 6)])
    assert count_scanned_rows(spark, path) == 3 * len(values)


def test_median_outliers_detects_outlier_masked_by_extreme_value(spark):
    result = median_outliers(
        make_single_value_column_df(
            spark, [1, 2, 3, 4, 5, 6, 50, 1e9, math.nan, None], "double"
        ),
        "ts",
    )
    assert_rows(result.columns, [("x", 8, 4.5, 2.0)])
    assert_rows(
        result.cells, [("x", 50.0, at("2024-01-15")), ("x", 1e9, at("2024-01-15"))]
    )


def test_no_outliers_when_median_absolute_deviation_is_zero(spark):
    result = median_outliers(
        make_single_value_column_df(spark, [1, 1, 1, 900], "int"), "ts"
    )
    assert_rows(result.columns, [("x", 4, 1.0, 0.0)])
    assert result.cells.isEmpty()

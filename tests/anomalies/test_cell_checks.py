import math
import sys
from datetime import date
from decimal import Decimal

import pytest

from tablepulse.operators.anomalies.categorical import rare_categories
from tablepulse.operators.anomalies.numeric import (
    worst_outliers_per_column,
    zscore_outliers,
)
from tablepulse.operators.anomalies.temporal import date_range_violations
from tablepulse.operators.joins import BROADCAST_BYTES_SETTING
from tests.compare import assert_rows, get_physical_plan
from tests.samples import at, make_single_value_column_df, table


def reported_values(report_df):
    return sorted(row.value for row in report_df.collect())


@pytest.mark.parametrize(
    ("values", "expected"),
    [
        ([0] * 10 + [100, None], ["100.0"]),
        ([0] * 9 + [20, 100], []),
        ([-0.7] + [0] * 17 + [0.7], []),
        ([0] * 10 + [100, math.nan, -math.inf], ["-Infinity", "100.0", "NaN"]),
        ([0] * 40 + [-1e7, -1e7], ["-1.0E7", "-1.0E7"]),
        ([1, 2] * 10 + [sys.float_info.max], ["1.7976931348623157E308"]),
        ([0.1] * 50 + [math.nan], []),
        ([5, math.inf], []),
        ([None, None], []),
    ],
    ids=[
        "above",
        "sample deviation",
        "on the limit",
        "not finite",
        "repeated",
        "sentinel",
        "constant",
        "single",
        "null",
    ],
)
def test_zscore_outliers_edge_cases(spark, values, expected):
    assert (
        reported_values(
            zscore_outliers(
                make_single_value_column_df(spark, values, "double").repartition(7),
                "ts",
            )
        )
        == expected
    )


@pytest.mark.parametrize(
    ("data_type", "outlier", "text"),
    [
        ("bigint", 2**62 + 1, "4611686018427387905"),
        ("decimal(12,2)", Decimal("90.50"), "90.50"),
        ("float", 4.99, "4.99"),
    ],
)
def test_outliers_are_formatted_using_source_data_type(spark, data_type, outlier, text):
    report_df = zscore_outliers(
        make_single_value_column_df(spark, [0] * 8 + [outlier], data_type),
        "ts",
        threshold=2.5,
    )
    assert_rows(report_df, [("2024-01-15 00:00:00", "x", text, "ZSCORE > 2.5")])


def test_columns_are_scored_against_baseline_column(spark):
    df = table(
        spark,
        [(None, i % 2, 50) for i in range(6)],
        "ts date, planned int, measured int",
    )
    assert_rows(
        zscore_outliers(df, "ts", baseline_col="PLANNED"),
        [(None, "measured", "50", "ZSCORE > 3")] * 6,
    )
    assert_rows(zscore_outliers(df, "ts", baseline_col="measured"), [])


def test_worst_outliers_break_ties_by_value(spark):
    outliers_df = worst_outliers_per_column(
        make_single_value_column_df(spark, [0] * 200 + [9, -9, 8, 8, -8, -8], "int"),
        "ts",
        k=3,
    )
    assert_rows(
        outliers_df.select("place", "value", "cell_count"),
        [(1, -9.0, 1), (2, 9.0, 1), (3, -8.0, 2)],
    )


@pytest.mark.parametrize(
    ("values", "expected"),
    [
        (["a"] * 40 + ["b"], ["b"]),
        (["a"] * 39 + ["b"], []),
        (["a"] * 40 + ["b", None], []),
        (["a"] * 100 + [None], []),
        ([None] * 100 + ["", ""], ["", ""]),
        (["é"] * 200 + ["é", "É", "é "], ["é", "É", "é "]),
        ([str(number) for number in range(100)], []),
    ],
    ids=[
        "below",
        "on the limit",
        "null is a group",
        "null is not rare",
        "empty",
        "exact comparison",
        "all different",
    ],
)
def test_rare_categories_edge_cases(spark, values, expected):
    assert (
        reported_values(
            rare_categories(make_single_value_column_df(spark, values, "string"), "ts")
        )
        == expected
    )


def test_long_strings_are_compared_and_reported_without_truncation(spark, both_paths):
    prefix = "line\n" * 5000
    df = make_single_value_column_df(
        spark, [prefix + "a"] * 60 + [prefix + "b"], "string"
    )
    assert reported_values(rare_categories(df, "ts")) == [prefix + "b"]


@pytest.mark.parametrize(
    ("data_type", "zone"), [("timestamp_ntz", ""), ("timestamp", "Z")]
)
def test_timestamp_bounds_are_inclusive(spark, data_type, zone):
    out_of_range = ["1999-12-31 23:59:59.5", "2024-06-22 00:00:01"]
    timestamps = [
        at(text + zone)
        for text in (*out_of_range, "2000-01-01 00:00:00", "2024-06-22 00:00:00")
    ]
    df = make_single_value_column_df(spark, [*timestamps, None], data_type)
    assert (
        reported_values(date_range_violations(df, "ts", as_of="2024-06-22"))
        == out_of_range
    )


def test_dates_compare_as_midnight_and_as_of_defaults_to_today(spark):
    df = make_single_value_column_df(
        spark,
        [date(1999, 12, 31), date(2000, 1, 1), date(2024, 6, 22), date(9999, 1, 1)],
        "date",
    )
    assert reported_values(date_range_violations(df, "ts")) == [
        "1999-12-31",
        "9999-01-01",
    ]
    assert "2024-06-22" in reported_values(
        date_range_violations(df, "ts", as_of=at("2024-06-21 23:59:59"))
    )


def test_column_with_many_rare_values_does_not_prevent_broadcast_join_for_others(
    spark, large_data_paths
):
    spark.conf.set(BROADCAST_BYTES_SETTING, 1000)
    user_expr = "IF(id < 50, string(id), 'kiosk') AS user"
    kind_expr = "IF(id = 7, 'odd', 'usual') AS kind"
    report_df = rare_categories(
        spark.range(5000).selectExpr("DATE '2024-01-15' AS ts", user_expr, kind_expr),
        "ts",
    )
    assert (
        get_physical_plan(report_df).count("BroadcastHashJoin")
        == get_physical_plan(report_df).count("SortMergeJoin")
        == 1
    )
    assert sorted(reported_values(report_df)) == sorted([*map(str, range(50)), "odd"])


@pytest.mark.parametrize("origin", [2**62, -(2**63), 2**63 - 101])
def test_detects_outlier_in_integers_beyond_double_precision(spark, origin):
    df = make_single_value_column_df(
        spark, [origin + offset for offset in [0, 1] * 20 + [100]], "bigint"
    )
    assert_rows(zscore_outliers(df, "ts").select("value"), [(str(origin + 100),)])

"""Tests for approximate profiling. Sketches are exact on small inputs, so edge cases can be asserted exactly."""

import math

from tablepulse.operators.anomalies import profile
from tests.compare import assert_rows
from tests.samples import make_single_value_column_df


def test_quantiles_cover_finite_values_only(spark):
    df = make_single_value_column_df(
        spark, [1.0, 2.0, 2.0, 2.0, 9.0, None, math.nan, math.inf, -math.inf], "double"
    )
    expected = [("x", 1, 5, 1.0), ("x", 50, 5, 2.0), ("x", 99, 5, 9.0)]
    assert_rows(profile.approx_column_quantiles(df, (1, 50, 99)), expected)
    assert profile.approx_column_quantiles(
        make_single_value_column_df(spark, [None], "int")
    ).isEmpty()


def test_frequent_values_exclude_nulls_but_count_them_in_row_total(spark):
    df = make_single_value_column_df(
        spark, [None] * 193 + [""] * 2 + ["a"] * 3 + ["A", "a "], "string"
    )
    assert_rows(profile.approx_frequent_values(df), [("x", "", 2), ("x", "a", 3)])


def test_null_and_empty_string_are_distinct_categories(spark):
    df = make_single_value_column_df(spark, [None, "", " "] + ["a"] * 77, "string")
    assert_rows(profile.approx_category_cutoffs(df), [("x", 80, 4, 1.0, False)])
    assert profile.approx_category_cutoffs(
        make_single_value_column_df(spark, [], "string")
    ).isEmpty()

import math
from datetime import date, timedelta
from decimal import Decimal

from tablepulse.operators.anomalies.drift import category_drift, numeric_drift
from tablepulse.operators.anomalies.grouped import (
    zscore_outliers_by_group,
    zscore_outliers_trailing,
)
from tablepulse.operators.anomalies.profile import column_profile
from tests.anomalies.test_monthly import make_monthly_df
from tests.compare import assert_rows
from tests.samples import make_single_value_column_df, table


def test_category_drift_compares_with_previous_non_empty_month(spark):
    df = make_monthly_df(
        spark, ["a", None], [], ["a", "a", None, None], ["b"], ["a", "b", None, None]
    )
    drift_df = category_drift(df, "day").drop("column_name")
    assert_rows(
        drift_df,
        [
            ("2024-03", 0, 0, 0),
            ("2024-04", 1, 1, 1),
            ("2024-05", Decimal("0.75"), 1, 0),
        ],
    )


def test_numeric_drift_is_max_distance_between_cdfs(spark, both_paths):
    values_by_month = [
        range(100),
        [math.nan, None],
        range(25, 125),
        [0.0, 200],
        [-0.0, -0.0, 200, 200],
    ]
    drift_df = numeric_drift(
        make_monthly_df(spark, *values_by_month, data_type="double"), "day"
    ).drop("column_name")
    assert_rows(
        drift_df,
        [
            ("2024-03", 100, 100, Decimal("0.25")),
            ("2024-04", 2, 100, Decimal("0.5")),
            ("2024-05", 4, 2, 0),
        ],
    )


def test_profile_distinct_count_normalizes_nan_and_signed_zero(spark):
    profile_df = column_profile(
        make_single_value_column_df(
            spark, [0.0, -0.0, math.nan, -math.nan, math.inf, 3.0, None], "double"
        ),
        "ts",
    )
    assert_rows(profile_df, [("x", 7, 1, 4, 0.0, 3.0, 1.0, math.sqrt(3), None, None)])


def test_profile_distinguishes_large_integers_and_breaks_ties_lexicographically(spark):
    assert (
        column_profile(
            make_single_value_column_df(spark, [2**60, 2**60 + 1], "bigint"), "ts"
        )
        .first()
        .distinct_count
        == 2
    )
    profile_df = column_profile(
        make_single_value_column_df(
            spark, ["b", "b", "B", "B", "A", None, None, None], "string"
        ),
        "ts",
    )
    assert_rows(
        profile_df.select("distinct_count", "top_value", "top_count"), [(3, "B", 2)]
    )


def test_grouped_outliers_use_per_group_statistics(spark, both_paths):
    prices = (
        [("pen", 1)] * 30
        + [("pen", 500), (None, 500), ("pen", None)]
        + [("sofa", 500)] * 30
    )
    outliers_df = zscore_outliers_by_group(
        table(spark, prices, "item string, price int"), "item", "price"
    )
    assert_rows(outliers_df, [("pen", 500, 31, 530 / 31, 30 / math.sqrt(31))])


def test_trailing_baseline_covers_previous_90_days(spark, both_paths):
    first_day = date(2024, 1, 1)
    histories = {
        "in reach": ([9, 11] * 5, 90),
        "too old": ([9, 11] * 5, 91),
        "same day": ([9, 11] * 20, 0),
    }
    histories |= {"too few": ([9, 11, 10] * 3, 1), "all equal": ([10] * 10, 1)}
    rows = [
        (depot, first_day, charge)
        for depot, (charges, _) in histories.items()
        for charge in charges
    ]
    rows += [
        (depot, first_day + timedelta(age_days), 20)
        for depot, (_, age_days) in histories.items()
    ]
    outliers_df = zscore_outliers_trailing(
        table(spark, rows, "depot string, day date, charge int"),
        "day",
        "depot",
        "charge",
    )
    assert_rows(
        outliers_df,
        [("in reach", first_day + timedelta(90), 20, 10, 10.0, math.sqrt(90))],
    )

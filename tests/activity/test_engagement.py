import re
from datetime import date
from decimal import Decimal

from tablepulse.operators.activity import engagement
from tests.compare import assert_rows, get_physical_plan, count_shuffled_rows
from tests.samples import activity, make_log_df


def make_month_log(spark, counts):
    return make_log_df(
        spark,
        [
            activity(str(user), "2024-01-05")
            for user, count in enumerate(counts)
            for _ in range(count)
        ],
    )


def test_average_is_null_for_month_with_only_null_users(spark):
    log_df = make_log_df(spark, [activity(None, "2024-01-05")])
    assert_rows(
        engagement.activities_per_user(log_df),
        [(date(2024, 1, 1), "2024-01", 0, 1, None)],
    )


def test_percentiles_use_nearest_rank(spark):
    result_df = engagement.activities_per_user_distribution(
        make_month_log(spark, [1, 1, 2, 3, 5, 8, 10, 10, 20, 40])
    )
    assert_rows(result_df, [("2024-01", 10, 5, 20, 40, 40, Decimal("0.4"))])


def test_user_exactly_three_stddevs_above_mean_is_not_an_outlier(spark):
    at_threshold_df = engagement.activity_without_outlier_users(
        make_month_log(spark, [1, *[8] * 17, 15])
    )
    assert_rows(at_threshold_df, [("2024-01", 19, 0, 0, 8, 8)])
    above_threshold_df = engagement.activity_without_outlier_users(
        make_month_log(spark, [*[1] * 10, 100])
    )
    assert_rows(above_threshold_df, [("2024-01", 11, 1, 100, 10, 1)])


def test_rolling_windows_include_days_without_activity(spark):
    visits = [
        ("a", "2024-01-01"),
        ("b", "2024-01-07"),
        ("b", "2024-01-08"),
        ("c", "2024-01-30"),
        ("c", "2024-01-31"),
    ]
    result_df = engagement.rolling_active_users(
        make_log_df(spark, [activity(*visit) for visit in visits])
    )
    counts_df = result_df.selectExpr(
        "day(activity_date)", "users_1d", "users_7d", "users_30d"
    )
    assert_rows(
        counts_df,
        [(1, 1, 1, 1), (7, 1, 2, 2), (8, 1, 1, 2), (30, 1, 1, 3), (31, 1, 1, 2)],
    )


def test_rollup_distinguishes_null_keys_from_subtotals(spark):
    result_df = engagement.activity_type_rollup(
        make_log_df(spark, [activity("a", None, None), activity("a", None, None, "P")])
    )
    assert_rows(
        result_df,
        [
            (grain, None, None, 2, 1, 1)
            for grain in ("month_type", "month", "type", "total")
        ],
    )


def test_rollup_limits_shuffled_rows_and_scales_partitions_with_row_count(
    spark, configure
):
    configure("spark.tablepulse.taskRows", 100)
    visits = [("2024-01-05", "login"), ("2024-01-06", "purchase"), (None, "login")]
    log_df = make_log_df(
        spark,
        [
            activity(f"user {n}", day, activity_type, f"P{n}")
            for n in range(1000)
            for day, activity_type in visits
        ],
    )
    result_df = engagement.activity_type_rollup(log_df)
    groups = [
        ("month_type", "2024-01", "login", 1000),
        ("month_type", "2024-01", "purchase", 1000),
        ("month_type", None, "login", 1000),
        ("month", "2024-01", None, 2000),
        ("month", None, None, 1000),
        ("type", None, "login", 2000),
        ("type", None, "purchase", 1000),
        ("total", None, None, 3000),
    ]
    assert (
        count_shuffled_rows(
            spark,
            lambda: assert_rows(result_df, [(*group, 1000, 1000) for group in groups]),
        )
        < 13_000
    )
    assert re.search(
        r"hashpartitioning\(id#\d+, kind#\d+, 30\)", get_physical_plan(result_df)
    )

from decimal import Decimal

import pytest

from tablepulse.operators.activity import retention
from tests.compare import assert_rows
from tests.samples import activity, at, make_log_df, view


@pytest.mark.parametrize(
    ("user", "first", "later", "retained"),
    [
        ("a", "2024-01-31 23:59:59", "2024-02-01", 1),
        ("", "2023-12-01", "2024-01-31", 1),
        ("a", "2024-01-15", "2024-03-01", 0),
        ("a", "2023-01-15", "2024-02-15", 0),
        (None, "2024-01-15", "2024-02-15", 0),
    ],
)
def test_retention_requires_activity_in_next_calendar_month(
    spark, user, first, later, retained
):
    log_df = make_log_df(
        spark,
        [activity(user, event_time) for event_time in (later, first, first, None)],
    )
    assert_rows(
        retention.new_user_retention(log_df), [(first[:7], 1, retained, retained)]
    )


def test_users_without_timestamps_form_null_cohort(spark):
    log_df = make_log_df(spark, [activity("a", None), activity(None, None)])
    assert_rows(retention.new_user_retention(log_df), [(None, 2, 0, 0)])
    assert_rows(retention.first_activity(log_df), [("a", None), (None, None)])


def test_same_month_of_later_year_counts_as_second_active_month(spark):
    visits = [
        ("a", "2023-01-05"),
        ("a", "2023-01-20"),
        ("a", "2024-01-09"),
        ("a", "2024-01-02"),
        ("A", "2024-05-01"),
    ]
    log_df = make_log_df(spark, [activity(*visit) for visit in visits])
    assert_rows(retention.second_month_activity(log_df), [("a", at("2024-01-02"))])


def test_cohort_retention_and_growth_accounting_handle_inactive_months(spark):
    months_by_user = {"steady": [1, 2, 3], "back": [1, 5], "once": [2]}
    log_df = make_log_df(
        spark,
        [
            activity(user, f"2024-0{month}-10")
            for user, months in months_by_user.items()
            for month in months
        ],
    )
    half = Decimal("0.5")
    assert_rows(
        retention.cohort_retention_matrix(log_df),
        [
            ("2024-01", 0, 2, 2, 1),
            *[("2024-01", offset, 2, 1, half) for offset in (1, 2, 4)],
            ("2024-02", 0, 1, 1, 1),
        ],
    )
    assert_rows(
        retention.user_growth_accounting(log_df),
        [
            ("2024-01", 2, 2, 0, 0, 0),
            ("2024-02", 2, 1, 1, 0, 1),
            ("2024-03", 1, 0, 1, 0, 1),
            ("2024-04", 0, 0, 0, 0, 1),
            ("2024-05", 1, 0, 0, 1, 0),
            ("2024-06", 0, 0, 0, 0, 1),
        ],
    )


def test_first_product_uses_only_views_in_cohort_month(spark):
    rows = [
        view("a", "2024-01-01", None),
        view("a", "2024-01-02", "b"),
        view("a", "2024-01-02", "B"),
    ]
    rows += [
        activity("late", "2024-01-01", "purchase", "X"),
        view("late", "2024-02-01", "Y"),
    ]
    assert_rows(
        retention.retention_by_first_product(make_log_df(spark, rows)),
        [("B", 1, 0, 0), (None, 1, 1, 1)],
    )

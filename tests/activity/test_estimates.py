"""Sketches are exact on small inputs, so these tests can assert exact results for edge cases."""

import pytest

from tablepulse.operators.activity import estimates
from tests.compare import assert_rows
from tests.samples import make_log_df, view


@pytest.fixture
def log(spark):
    december = [view(user, "2023-12-31 23:59:59", "P") for user in ("", " ", "a", "a")]
    january = [view("", "2024-01-01", "Q"), view("A", "2024-01-01", "")]
    ignored = [view(None, "2024-02-01", "P"), view("b", None, "P")]
    return make_log_df(
        spark, [*december, *january, view("c", "2024-03-01", None), *ignored]
    )


def test_rollup_counts_each_user_once_per_period(log):
    months = [
        ("month", "2023-12", 4, 3),
        ("month", "2024-01", 2, 2),
        ("month", "2024-03", 1, 1),
    ]
    quarters = [("quarter", "2023-Q4", 4, 3), ("quarter", "2024-Q1", 3, 3)]
    years_and_total = [
        ("year", "2023", 4, 3),
        ("year", "2024", 3, 3),
        ("all", "all", 7, 5),
    ]
    assert_rows(
        estimates.active_users_rollup(estimates.monthly_user_sketches(log)),
        months + quarters + years_and_total,
    )


def test_returning_users_includes_month_pairs_without_overlap(log):
    expected = [
        ("2023-12", "2024-01", 1, 1),
        ("2023-12", "2024-03", 3, 0),
        ("2024-01", "2024-03", 2, 0),
    ]
    assert_rows(
        estimates.returning_users(estimates.monthly_overlap_sketches(log)), expected
    )


def test_top_products_breaks_ties_by_product_id(log):
    expected = [("2023-12", 1, "P", 3), ("2024-01", 1, "", 1), ("2024-01", 2, "Q", 1)]
    assert_rows(estimates.approx_top_products(log), expected)


def test_empty_log_returns_no_estimates(spark):
    log_df = make_log_df(spark, [])
    assert estimates.active_users_rollup(
        estimates.monthly_user_sketches(log_df)
    ).isEmpty()
    assert estimates.returning_users(
        estimates.monthly_overlap_sketches(log_df)
    ).isEmpty()

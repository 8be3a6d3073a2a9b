"""Check estimates against exact results and their error bounds, on tables large enough to make sketches lossy."""

from collections import defaultdict

import numpy as np
import pytest

from tablepulse.queries import estimates
from tablepulse.queries.shop_sql import (
    ACTIVITY_LOG,
    DEPOT_READINGS,
    KNOWN_ACTIVITY,
    MONTH,
    SHIPMENTS,
    unpivot_finite_sql,
)
from tests.compare import run_sql


@pytest.fixture
def exact(largest_data_dir):
    return lambda query: run_sql(largest_data_dir, query)[1]


def test_approx_active_users_are_within_tolerance_for_every_period(
    spark, largest_data_dir, exact
):
    period_exprs = {
        "month": MONTH,
        "quarter": "strftime(activity_timestamp, '%Y-Q') || quarter(activity_timestamp)",
        "year": "strftime(activity_timestamp, '%Y')",
        "all": "'all'",
    }
    expected = {
        (grain, period): counts
        for grain, period_expr in period_exprs.items()
        for period, *counts in exact(
            f"SELECT {period_expr}, count(*), count(DISTINCT user_id) FROM {KNOWN_ACTIVITY} GROUP BY 1"
        )
    }
    actual = estimates.approx_active_users_rollup(spark, largest_data_dir).collect()
    assert sorted(row[:2] for row in actual) == sorted(expected)
    for row in actual:
        activity_count, user_count = expected[row.grain, row.period]
        assert row.activity_count == activity_count
        assert row.approx_users == pytest.approx(user_count, rel=0.05, abs=2)


def test_approx_shared_users_are_within_tolerance_for_every_month_pair(
    spark, largest_data_dir, exact
):
    monthly_rows = exact(
        f"SELECT {MONTH}, list(DISTINCT user_id) FROM {KNOWN_ACTIVITY} GROUP BY 1"
    )
    users = {month: set(ids) for month, ids in monthly_rows}
    actual = estimates.approx_returning_users(spark, largest_data_dir).collect()
    assert sorted(row[:2] for row in actual) == sorted(
        (a, b) for a in users for b in users if a < b
    )
    for row in actual:
        earlier = users[row.earlier_month]
        later = users[row.later_month]
        assert abs(row.approx_shared_users - len(earlier & later)) <= max(
            0.03 * len(earlier | later), 2
        )
        assert row.months_apart == (
            np.datetime64(row.later_month) - np.datetime64(row.earlier_month)
        ).astype(int)


def test_approx_top_products_match_exact_ranking_within_tolerance(
    spark, largest_data_dir, exact
):
    viewer_counts = defaultdict(dict)
    top_products = defaultdict(list)
    for month, product, count in exact(
        f"""SELECT {MONTH}, product_id, count(DISTINCT user_id) FROM {KNOWN_ACTIVITY}
        WHERE activity_type = 'view_product' AND product_id IS NOT NULL GROUP BY ALL"""
    ):
        viewer_counts[month][product] = count
    for row in sorted(estimates.approx_top_products(spark, largest_data_dir).collect()):
        top_products[row.year_month].append(row)
    for month, remaining in viewer_counts.items():
        assert [row.place for row in top_products[month]] == [1, 2, 3][: len(remaining)]
        assert top_products[month] == sorted(
            top_products[month], key=lambda row: (-row.approx_viewers, row.product_id)
        )
        exact_counts = [remaining.pop(row.product_id) for row in top_products[month]]
        assert [row.approx_viewers for row in top_products[month]] == pytest.approx(
            exact_counts, rel=0.05, abs=1
        )
        assert max(remaining.values(), default=0) <= 1.11 * min(exact_counts) + 2


def test_approx_quantiles_are_within_rank_error(spark, largest_data_dir, exact):
    query = f"SELECT column_name, list(value ORDER BY value) FROM ({unpivot_finite_sql(DEPOT_READINGS)}) GROUP BY 1"
    values_by_column = {name: np.array(values) for name, values in exact(query)}
    actual = estimates.approx_column_quantiles(spark, largest_data_dir).collect()
    assert len(actual) == 5 * len(values_by_column)
    for row in actual:
        values = values_by_column[row.column_name]
        ranks = np.flatnonzero(values == row.approx_value) + 1
        assert row.value_count == len(values)
        assert (
            np.abs(ranks - row.percentile / 100 * len(values)).min()
            <= 0.002 * len(values) + 1
        )


def test_frequent_values_are_found_and_infrequent_ones_are_not(
    spark, largest_data_dir, exact
):
    [(row_count,)] = exact("SELECT count(*) FROM user_activity_log")
    exact_counts = {
        (name, value): count
        for name in ACTIVITY_LOG.strings
        for value, count in exact(
            f"SELECT {name}, count({name}) FROM user_activity_log GROUP BY 1"
        )
    }
    actual = {
        row[:2]: row.approx_count
        for row in estimates.approx_frequent_values(spark, largest_data_dir).collect()
    }
    assert {
        key for key, count in exact_counts.items() if count >= 0.01 * row_count
    } <= actual.keys()
    for key, estimate in actual.items():
        assert exact_counts[key] >= 0.008 * row_count
        assert abs(estimate - exact_counts[key]) <= 0.002 * row_count


def test_rare_category_cutoffs_are_derived_from_cardinality(
    spark, largest_data_dir, exact
):
    actual = estimates.approx_category_cutoffs(spark, largest_data_dir).collect()
    assert sorted(row.column_name for row in actual) == sorted(
        [*ACTIVITY_LOG.strings, "activity_details", *SHIPMENTS.strings]
    )
    for row in actual:
        frequencies_sql = (
            f"SELECT count(*) AS n FROM {row.table_name} GROUP BY {row.column_name}"
        )
        [(row_count, group_count)] = exact(
            f"SELECT sum(n), count(*) FROM ({frequencies_sql})"
        )
        assert row.row_count == row_count
        assert row.approx_groups == pytest.approx(group_count, rel=0.05, abs=1)
        assert row.rare_cutoff == pytest.approx(0.05 * row_count / row.approx_groups)
        assert row.can_have_rare == (row.rare_cutoff > 1)

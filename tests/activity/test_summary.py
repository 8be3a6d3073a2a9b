from datetime import datetime, timedelta
from decimal import Decimal

import pytest

from tablepulse.operators.activity.summary import user_activity_summary
from tablepulse.sources.activity import build_activity_log
from tests.samples import activity, make_log_df, view

# Three months of synthetic activity with known results: user, activity type, days before 22 June, product, page views.
WORKED_EXAMPLE = [
    (1, "view_product", 30, "A", 5),
    (1, "view_product", 29, "B", 5),
    (1, "add_to_cart", 0, "A", 8),
    (2, "view_product", 30, "A", 8),
    (2, "view_product", 29, "B", 10),
    (2, "add_to_cart", 0, "A", 10),
    (3, "view_product", 30, "A", 11),
    (3, "view_product", 29, "A", 11),
    (3, "view_product", 0, "B", 10),
    (4, "view_product", 30, "C", 10),
    (4, "add_to_cart", 29, "C", 14),
    (5, "view_product", 30, "A", 14),
    (5, "add_to_cart", 29, "A", 14),
    (6, "view_product", 30, "B", 14),
    (6, "add_to_cart", 29, "B", 14),
    (7, "view_product", 60, "A", 17),
    (7, "view_product", 0, "A", 17),
    (8, "view_product", 60, "D", 17),
    (8, "add_to_cart", 30, "B", 17),
    (9, "login", 60, "D", 19),
    (9, "view_product", 60, "D", 19),
    (9, "add_to_cart", 30, "C", 19),
    (10, "view_product", 60, "D", 14),
    (10, "add_to_cart", 59, "C", 14),
    (11, "view_product", 60, "D", 14),
    (11, "add_to_cart", 29, "C", 14),
    (12, "view_product", 29, "C", 5),
    (13, "view_product", 29, "D", 5),
]


@pytest.mark.parametrize(
    ("retention_format", "rates"),
    [
        ("percent", ["0.00%", "37.50%", "60.00%"]),
        ("legacy", ["0.00%", "0.38%", "0.60%"]),
    ],
)
def test_summary_matches_worked_example(spark, retention_format, rates):
    rows = [
        activity(
            str(user),
            datetime(2024, 6, 22) - timedelta(days_ago),
            activity_type,
            f"PRODUCT_{product}",
            {"pageViews": str(page_views)},
        )
        for user, activity_type, days_ago, product, page_views in WORKED_EXAMPLE
    ]
    assert user_activity_summary(
        build_activity_log(make_log_df(spark, rows)), retention_format=retention_format
    ).collect() == [
        ("2024-06", 4, rates[0], Decimal("1.000000"), "PRODUCT_A:17, PRODUCT_B:10"),
        (
            "2024-05",
            11,
            rates[1],
            Decimal("1.545455"),
            "PRODUCT_A:49, PRODUCT_B:29, PRODUCT_C:15",
        ),
        ("2024-04", 5, rates[2], Decimal("1.400000"), "PRODUCT_D:64, PRODUCT_A:17"),
    ]


def test_summary_handles_nulls_and_months_without_new_users_or_views(spark):
    rows = [
        activity("a", "2024-01-31"),
        activity("a", "2024-02-01"),
        activity(None, "2024-03-01"),
        view("b", None, "P", {"pageViews": 1}),
    ]
    assert user_activity_summary(make_log_df(spark, rows)).collect() == [
        ("2024-03", 0, "0.00%", None, None),
        ("2024-02", 1, "0.00%", 1, None),
        ("2024-01", 1, "100.00%", 1, None),
        (None, 1, "0.00%", 1, None),
    ]


def test_rejects_unknown_retention_format(spark):
    with pytest.raises(ValueError, match="retention_format"):
        user_activity_summary(make_log_df(spark, []), retention_format="fraction")

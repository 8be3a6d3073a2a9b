import random
from decimal import Decimal

import pytest

from tablepulse.operators.activity import products
from tests.compare import assert_rows, collect_sorted_rows
from tests.samples import activity, make_log_df, view

DAY = "2024-01-05"


def test_page_views_ignore_non_numeric_values(spark):
    payloads = [
        {"pageViews": "5"},
        {"pageViews": 7},
        {"pageViews": "2.5"},
        {"pageViews": "n/a"},
        {},
        '{"pageViews": 9',
        None,
    ]
    rows = [view("a", DAY, "P", payload) for payload in payloads] + [
        view(None, None, None)
    ]
    assert_rows(
        products.product_view_stats(make_log_df(spark, rows)),
        [("2024-01", "P", 1, 15), (None, None, 0, None)],
    )


@pytest.mark.parametrize(
    ("viewers", "ranks"), [([5, 4, 3, 3, 2], [1, 2, 3, 3]), ([5, 5, 5, 4], [1, 1, 1])]
)
def test_ties_share_a_rank(spark, viewers, ranks):
    rows = [
        view(str(user), DAY, str(product))
        for product, count in enumerate(viewers)
        for user in range(count)
    ]
    top_df = products.top_products_by_viewers(
        products.product_view_stats(make_log_df(spark, rows))
    )
    assert collect_sorted_rows(top_df, "rnk") == list(zip(ranks))


def test_null_product_or_page_views_are_ranked_but_omitted_from_summary(spark):
    viewers_by_entry = {
        (None, 1): "abcd",
        ("quiet", None): "abc",
        ("shown", 2): "ab",
        ("fourth", 9): "a",
    }
    rows = [
        view(user, DAY, product, {"pageViews": page_views})
        for (product, page_views), users in viewers_by_entry.items()
        for user in users
    ]
    log_df = make_log_df(spark, rows)
    top_df = products.top_products_by_viewers(products.product_view_stats(log_df))
    assert_rows(products.top_products_summary(top_df), [("2024-01", "shown:4")])
    assert_rows(
        products.top_products_columns(log_df, k=4),
        [("2024-01", "quiet", None, "shown", 4, "fourth", 9, None, None)],
    )


@pytest.mark.parametrize("buckets", [1, 2**20])
def test_ranking_before_parsing_returns_same_top_products_despite_hash_collisions(
    spark, monkeypatch, buckets
):
    monkeypatch.setattr(products, "_LEADER_BUCKETS", buckets)
    rng = random.Random(5)
    field_choices = (
        [*"abcdefgh", None],
        [DAY, "2024-02-05", None],
        [*"PQRST", "", None],
        [{"pageViews": 3}, None],
    )
    log_df = make_log_df(
        spark, [view(*map(rng.choice, field_choices)) for _ in range(120)]
    )
    expected = products.top_products_by_viewers(
        products.product_view_stats(log_df)
    ).collect()
    assert_rows(products.most_viewed_products(log_df), expected)


def test_revenue_rounds_each_sale_and_requires_numeric_price_and_quantity(spark):
    sales = [("a", "1.005", "2.5"), ("b", 10, -1), ("c", "free", 1), ("d", 3, None)]
    rows = [
        activity(user, DAY, "purchase", "P", {"price": price, "quantity": quantity})
        for user, price, quantity in sales
    ]
    assert_rows(
        products.top_products_by_revenue(make_log_df(spark, rows)),
        [("2024-01", "P", Decimal("-6.97"), 2, 2, 1)],
    )

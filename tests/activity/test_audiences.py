import random
from collections import defaultdict
from itertools import combinations

import pytest

from tablepulse.operators.activity import audiences
from tests.compare import assert_rows
from tests.samples import make_log_df, view


def random_viewers(seed):
    """Generate viewers by product: a few crawlers that view many products, and users who view a few nearby IDs."""
    rng = random.Random(seed)
    viewers = defaultdict(set)
    for crawler in range(2 + 2 * seed):
        for product in rng.sample(range(90), rng.randint(10, 45)):
            viewers[f"P{product}"].add(f"crawler{crawler}")
    for user in range(60 * seed + 30):
        range_start = rng.randrange(60)
        for product in rng.sample(
            range(range_start, range_start + 6), rng.randint(1, 4)
        ):
            viewers[f"P{product}"].add(f"user{user}")
    return viewers


def make_viewer_log(spark, viewers):
    rows = [
        view(user, None, product)
        for product, users in viewers.items()
        for user in users
    ]
    return make_log_df(
        spark, [*rows, *rows[:20], view(None, None, "P1"), view("user1", None, None)]
    )


def expected_top_co_viewed(viewers):
    for product, users in viewers.items():
        ranked = sorted(
            (-len(users & other_users), other)
            for other, other_users in viewers.items()
            if other != product
        )
        yield from (
            (product, rank, other, -neg_count)
            for rank, (neg_count, other) in enumerate(ranked[:3], 1)
            if neg_count
        )


def expected_product_components(viewers):
    components = {product: {product} for product in viewers}
    for left, right in combinations(viewers, 2):
        shared_count = len(viewers[left] & viewers[right])
        if shared_count >= 3 and 5 * shared_count >= len(
            viewers[left] | viewers[right]
        ):
            merged = components[left] | components[right]
            components.update(dict.fromkeys(merged, merged))
    return [
        (product, min(component), len(component))
        for product, component in components.items()
    ]


@pytest.fixture
def small_tiles(monkeypatch):
    monkeypatch.setattr("tablepulse.operators.pairing.TILE_ROWS", 12)


CASES = [(0, 10), (1, 10), (2, 10), (3, 10), (2, 1), (2, 1000)]


@pytest.mark.parametrize(("seed", "busy_from"), CASES)
def test_co_viewers_match_brute_force(spark, small_tiles, seed, busy_from):
    viewers = random_viewers(seed)
    result_df = audiences.product_co_viewers(
        make_viewer_log(spark, viewers), busy_from=busy_from
    )
    assert_rows(result_df.drop("viewer_share"), expected_top_co_viewed(viewers))


@pytest.mark.parametrize(("seed", "busy_from"), CASES)
def test_view_groups_match_brute_force(spark, small_tiles, seed, busy_from):
    viewers = random_viewers(seed)
    assert_rows(
        audiences.product_view_groups(
            make_viewer_log(spark, viewers), busy_from=busy_from
        ),
        expected_product_components(viewers),
    )


def test_accounts_viewing_all_products_do_not_cause_pair_explosion(spark):
    """Generating all product pairs for these three accounts would produce 15 billion rows."""
    log_df = spark.range(300_000).selectExpr(
        "string(id % 3) AS user_id",
        "'view_product' AS activity_type",
        "format_string('P%06d', id div 3) AS product_id",
    )
    counts_df = (
        audiences.product_co_viewers(log_df)
        .groupBy("other_product_id", "shared_viewers")
        .count()
    )
    assert_rows(
        counts_df, [*[(f"P00000{i}", 3, 99_999) for i in range(3)], ("P000003", 3, 3)]
    )
    assert_rows(
        audiences.product_view_groups(log_df).groupBy("group_id", "group_size").count(),
        [("P000000", 100_000, 100_000)],
    )


def test_many_crawlers_across_product_ranges_yield_bounded_candidates_and_exact_results(
    spark,
):
    rng, viewers = random.Random(9), defaultdict(set)
    for crawler in range(200):
        for product in rng.sample(
            range(crawler % 3 * 300, crawler % 3 * 300 + 310), rng.randint(200, 280)
        ):
            viewers[f"P{product}"].add(f"crawler{crawler}")
    log_df = make_viewer_log(spark, viewers)
    assert audiences.co_viewer_candidates(
        audiences.Audiences.of(log_df), 3
    ).count() <= 4 * len(viewers)
    assert_rows(
        audiences.product_co_viewers(log_df).drop("viewer_share"),
        expected_top_co_viewed(viewers),
    )
    assert_rows(
        audiences.product_view_groups(log_df), expected_product_components(viewers)
    )

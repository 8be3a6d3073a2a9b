import random
from collections import Counter
from datetime import datetime, timedelta
from itertools import groupby, pairwise

import pytest

from tablepulse.operators.activity import journeys
from tests.compare import assert_rows
from tests.operators.test_graphs import reference_pagerank
from tests.samples import activity, make_log_df, view

START = datetime(2024, 1, 31, 12)
WEEK = timedelta(days=7)
ONE_MICROSECOND = timedelta(microseconds=1)


@pytest.fixture
def browsing():
    """Generate visits around the Unix epoch with gaps at and near the session timeout; half belong to one account."""
    rng = random.Random(3)
    gaps = [
        timedelta(0),
        ONE_MICROSECOND,
        *(
            timedelta(minutes=30) + offset
            for offset in (-ONE_MICROSECOND, timedelta(0), ONE_MICROSECOND)
        ),
        WEEK,
    ]
    rows = []
    for user, visit_count in {
        "kiosk": 150,
        **{f"user{i}": 10 for i in range(15)},
    }.items():
        ts = datetime(1969, 12, 31, 22)
        for _ in range(visit_count):
            ts += rng.choices(gaps, weights=[4, 2, 4, 8, 3, 1])[0]
            activity_type = rng.choice(
                ["view_product", "view_product", "purchase", None]
            )
            rows += [
                activity(user, ts, activity_type, rng.choice([*"ABCDEF", None]))
            ] * rng.choice([1, 1, 2])
    rng.shuffle(rows)
    return rows


def test_sessions_match_reference_implementation(spark, both_paths, browsing):
    expected = []
    for user, rows in groupby(
        sorted(browsing, key=lambda row: (row[0], row[2])), key=lambda row: row[0]
    ):
        sessions = []
        for _, activity_type, ts, product, _ in rows:
            if not sessions or ts - sessions[-1][-1][0] > timedelta(minutes=30):
                sessions.append([])
            sessions[-1].append((ts, activity_type, product))
        for session_number, session in enumerate(sessions, 1):
            times, activity_types, products = zip(*session)
            expected.append(
                (
                    user,
                    session_number,
                    times[0],
                    times[-1],
                    len(times),
                    activity_types.count("purchase"),
                    len({*products} - {None}),
                )
            )
    ignored = [activity(None, START), activity("kiosk", None)]
    assert_rows(
        journeys.user_sessions(make_log_df(spark, browsing + ignored)), expected
    )


def count_transitions(rows):
    views = sorted(
        (user, ts, product)
        for user, activity_type, ts, product, _ in rows
        if activity_type == "view_product" and product
    )
    return Counter(
        (prev[2], curr[2])
        for prev, curr in pairwise(views)
        if prev[0] == curr[0] and prev[2] != curr[2]
    )


def test_transitions_match_reference_implementation(spark, both_paths, browsing):
    assert_rows(
        journeys.product_transitions(make_log_df(spark, browsing)),
        [(*transition, n) for transition, n in count_transitions(browsing).items()],
    )


def test_view_rank_includes_products_without_transitions(spark, browsing):
    products = "ABCDEFG"
    edges = [
        (products.index(src), products.index(dst), n)
        for (src, dst), n in count_transitions(browsing).items()
    ]
    expected = [
        (
            product,
            sum(n for _, dst, n in edges if dst == node),
            sum(n for src, _, n in edges if src == node),
            score,
        )
        for node, (product, score) in enumerate(
            zip(products, reference_pagerank(len(products), edges, 0.85))
        )
    ]
    assert_rows(
        journeys.product_view_rank(
            make_log_df(spark, [*browsing, view("loner", START, "G")])
        ),
        expected,
        1e-7,
    )


@pytest.mark.parametrize(
    ("carts", "purchases", "reached"),
    [
        ([timedelta(0)], [timedelta(0)], (1, 1)),
        ([WEEK], [WEEK], (1, 1)),
        ([WEEK], [WEEK + ONE_MICROSECOND, WEEK - ONE_MICROSECOND], (1, 0)),
        ([-ONE_MICROSECOND, WEEK + ONE_MICROSECOND], [ONE_MICROSECOND], (0, 0)),
        ([WEEK, ONE_MICROSECOND], [2 * ONE_MICROSECOND], (1, 1)),
    ],
)
def test_funnel_requires_ordered_steps_within_conversion_window(
    spark, carts, purchases, reached
):
    rows = [
        view("a", START, "P"),
        view("a", START + WEEK, "P"),
        activity("a", START, "add_to_cart", "never viewed"),
    ]
    rows += [activity("a", START + delay, "add_to_cart", "P") for delay in carts]
    rows += [activity("a", START + delay, "purchase", "P") for delay in purchases]
    assert_rows(
        journeys.purchase_funnel(make_log_df(spark, rows)),
        [("2024-01", 1, *reached, reached[1])],
    )


def test_funnel_counts_skewed_user_product_pair_once(spark, large_data_paths):
    steps = ("view_product", "add_to_cart", "purchase")
    rows = [
        activity("bot", START + i * ONE_MICROSECOND, step, "P")
        for i in range(60)
        for step in steps
    ]
    assert_rows(
        journeys.purchase_funnel(make_log_df(spark, rows).repartition(5)),
        [("2024-01", 1, 1, 1, 1)],
    )


def test_sessionization_keeps_partitions_near_target_row_count(spark, configure):
    configure("spark.tablepulse.taskRows", 200)
    sessions_df = journeys.user_sessions(
        make_log_df(spark, [activity(f"user {n}", START) for n in range(4000)])
    )
    partition_sizes = Counter(
        partition_id
        for [partition_id] in sessions_df.selectExpr("spark_partition_id()").collect()
    )
    assert partition_sizes.total() == 4000 and max(partition_sizes.values()) < 300

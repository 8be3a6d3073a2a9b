import random
from datetime import date

import pytest

from tablepulse.operators.activity.prediction import retention_prediction
from tablepulse.operators.activity.recommendations import product_recommendations
from tablepulse.operators.activity.segments import user_segments
from tablepulse.operators.joins import BROADCAST_BYTES_SETTING
from tests.compare import assert_rows, collect_sorted_rows, count_shuffled_rows
from tests.samples import activity, make_log_df, view

MARCH = date(2024, 3, 1)
INCOMPLETE_EVENTS = [view(None, "2024-01-05", "P"), view("timeless", None, "P")]


def test_retention_prediction_identifies_returning_users_without_future_leakage(spark):
    buyers = [
        activity(f"buyer {n}", day, "purchase")
        for n in range(20)
        for day in ("2024-01-05", "2024-02-05")
    ]
    visitors = [activity(f"visitor {n}", "2024-01-05") for n in range(20)]
    recent_events = [
        activity("buys", "2024-03-05", "purchase"),
        activity("goes", "2024-03-05"),
        activity("stays", "2024-03-05"),
    ]
    future_events = [activity("stays", "2024-04-05", "purchase")]
    log_df = make_log_df(
        spark, [*buyers, *visitors, *recent_events, *future_events, *INCOMPLETE_EVENTS]
    )
    probabilities = dict(
        collect_sorted_rows(
            retention_prediction(log_df, MARCH), "user_id", "return_probability"
        )
    )
    assert probabilities.keys() == {"buys", "goes", "stays"}
    assert (
        probabilities["buys"] > 0.8
        and probabilities["goes"] == probabilities["stays"] < 0.2
    )


def test_return_probability_defaults_to_half_without_earlier_cohorts(spark):
    log_df = make_log_df(spark, [activity("", "2024-03-05")] * 2)
    assert_rows(retention_prediction(log_df, MARCH), [("", "2024-03", 2, 0.5)])


def test_segments_separate_distinct_users_and_group_identical_users(spark):
    activity_types = ("login", "view_product", "add_to_cart", "purchase")
    rows = [
        activity(activity_type, "2024-01-05", activity_type)
        for activity_type in activity_types
    ]
    rows += [activity(f"login {n}", "2024-01-05") for n in range(200)]
    segments = dict(
        collect_sorted_rows(
            user_segments(make_log_df(spark, [*rows, activity(None, None)])),
            "user_id",
            "segment",
        )
    )
    assert {segments[activity_type] for activity_type in activity_types} == {0, 1, 2, 3}
    assert {
        segment for user, segment in segments.items() if user.startswith("login")
    } == {segments["login"]}


@pytest.mark.parametrize("users", [[], ["a", "A"]])
def test_users_with_identical_features_form_one_segment(spark, users):
    log_df = make_log_df(spark, [activity(user, None, None) for user in users])
    assert_rows(user_segments(log_df), [(user, 0, 0, 0, 0, 0, 0) for user in users])


def test_recommendations_rank_related_product_above_most_popular(spark):
    camper_views = [
        view(f"camper {n}", "2024-01-05", product)
        for n in range(30)
        for product in ("tent", "stove")
    ]
    shopper_views = [view(f"shopper {n}", "2024-01-05", "phone") for n in range(60)]
    log_df = make_log_df(
        spark, [*camper_views, *shopper_views, view("new", "2024-01-05", "tent")]
    )
    recommendations_df = product_recommendations(log_df, MARCH).filter(
        "user_id = 'new'"
    )
    assert collect_sorted_rows(recommendations_df, "place", "product_id") == [
        (1, "stove"),
        (2, "phone"),
    ]


def test_recommends_only_unseen_products_known_before_cutoff(spark, both_paths):
    crawler_views = [view("crawler", "2024-01-05", f"P{n}") for n in range(40)]
    kiosk_views = [view("kiosk", "2024-01-05", f"P{n}") for n in range(38)] * 2
    cutoff_day_views = [
        view("kiosk", "2024-03-01", "P39"),
        view("newcomer", "2024-03-01", "novelty"),
    ]
    log_df = make_log_df(
        spark, [*crawler_views, *kiosk_views, *cutoff_day_views, *INCOMPLETE_EVENTS]
    )
    assert collect_sorted_rows(
        product_recommendations(log_df, MARCH), "user_id", "product_id"
    ) == [("kiosk", "P38"), ("kiosk", "P39")]


def test_recommendations_are_independent_of_chunking(
    spark, data_dir, request, monkeypatch
):
    log_df = spark.read.parquet(f"{data_dir}/user_activity_log.parquet")
    expected = product_recommendations(log_df, MARCH).collect()
    request.getfixturevalue("large_data_paths")
    monkeypatch.setattr("tablepulse.operators.activity.recommendations._CHUNK_ROWS", 3)
    assert_rows(product_recommendations(log_df, MARCH), expected)


def test_recommendations_limit_shuffled_rows_when_catalog_exceeds_broadcast_threshold(
    spark, configure
):
    rng = random.Random(7)
    log_df = make_log_df(
        spark,
        [
            view(f"user {n % 400}", "2024-01-05", f"P{rng.randrange(2000)}")
            for n in range(4000)
        ],
    )
    expected = product_recommendations(log_df, MARCH).collect()
    configure(BROADCAST_BYTES_SETTING, 10_000)
    assert (
        count_shuffled_rows(
            spark, lambda: assert_rows(product_recommendations(log_df, MARCH), expected)
        )
        < 4000 * 15
    )

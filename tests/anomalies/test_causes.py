from datetime import date, timedelta
from decimal import Decimal

from tablepulse.operators.anomalies.causes import (
    explain_null_bursts,
    duplicate_row_rates,
    spelling_variants,
)
from tablepulse.operators.anomalies.timeliness import (
    compute_delivery_delays,
    detect_activity_gaps,
)
from tests.compare import assert_rows
from tests.samples import at, make_single_value_column_df, table

DAY = date(2024, 1, 15)


def test_null_burst_is_attributed_to_faulty_group_even_if_larger_group_has_more_nulls(
    spark,
):
    large_group = [(DAY, "large", 1)] * 85 + [(DAY, "large", None)] * 10
    faulty_group = [(DAY, None, None)] * 5
    normal_month = [(date(2024, 2, 1), "large", 1)] * 19 + [
        (date(2024, 2, 1), "small", None)
    ]
    df = table(
        spark,
        large_group + faulty_group + normal_month,
        "day date, depot string, value int",
    )
    assert_rows(
        explain_null_bursts(df, "day", ["depot"]),
        [("2024-01", "value", 1, "depot", None, 5, 5, 4.25)],
    )


def test_spelling_variants_map_to_most_frequent_spelling(spark, both_paths):
    canonical = "Café Post"
    variants = ["Café Post", "CAFE-POST", " café post"]
    df = make_single_value_column_df(
        spark,
        [canonical, canonical, *variants, "Cafe Host", "", " ", None, None],
        "string",
    )
    assert_rows(
        spelling_variants(df),
        [
            *[("x", variant, 1, canonical, 2) for variant in variants],
            ("x", " ", 1, "", 1),
        ],
    )


def test_duplicate_detection_distinguishes_null_positions(spark):
    distinct_rows = [
        (DAY, "a", None, None),
        (DAY, None, "a", None),
        (DAY, "", "", [1, None]),
        (DAY, "", "", [None, 1]),
    ]
    df = table(
        spark,
        [*distinct_rows, *[(None,) * 4] * 4],
        "day date, one string, other string, items array<int>",
    )
    assert_rows(
        duplicate_row_rates(df, "day"),
        [("2024-01", 4, 0, 0, 1), (None, 4, 3, Decimal("0.75"), 4)],
    )


def test_activity_gaps_require_minimum_expected_rows(spark):
    def make_dates(*offsets):
        return [DAY + timedelta(days=offset) for offset in offsets]

    high_volume_rows = [(day, "busy") for day in make_dates(*range(28), 30, 500) * 10]
    ignored_rows = (
        [(day, "seldom") for day in make_dates(-9000, 0, 20)]
        + [(None, "busy")]
        + [(DAY, None)] * 100
    )
    gaps_df = detect_activity_gaps(
        table(spark, high_volume_rows + ignored_rows, "day date, depot string"),
        "day",
        "depot",
        *make_dates(35)
    )
    assert_rows(
        gaps_df,
        [
            ("busy", *make_dates(28, 29), 2, 20, False),
            ("busy", *make_dates(31, 34), 4, Decimal("37.14"), True),
        ],
    )


def test_delay_thresholds_are_exclusive_and_short_delays_can_cross_month_boundary(
    spark,
):
    arrivals = [
        "2024-01-31 22:00",
        "2024-02-01 00:00",
        "2024-02-07 23:00",
        "2024-02-07 23:00:01",
        None,
    ]
    rows = [(at("2024-01-31 23:00"), at(arrival)) for arrival in arrivals] + [
        (None, at("2024-01-01"))
    ]
    delays_df = compute_delivery_delays(
        table(spark, rows, "sent timestamp_ntz, got timestamp_ntz"), "sent", "got"
    )
    assert_rows(delays_df, [("2024-01", 4, 1, 2, 2, 1, 3, Decimal("0.75"))])

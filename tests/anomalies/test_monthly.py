from datetime import date
from decimal import Decimal

from tablepulse.operators.anomalies import monthly
from tests.compare import assert_rows
from tests.samples import at, table


def make_monthly_df(spark, *values_by_month, data_type="string"):
    rows = [
        (date(2024, month, 5), value)
        for month, values in enumerate(values_by_month, 1)
        for value in values
    ]
    return table(spark, rows, f"day date, x {data_type}")


def make_monthly_df_from_counts(spark, *row_counts):
    return make_monthly_df(spark, *[["a"] * count for count in row_counts])


def test_null_rate_at_threshold_is_not_flagged(spark):
    report_df = monthly.monthly_null_rates(
        make_monthly_df(spark, [""] * 19 + [None], [""] * 18 + [None] * 2), "day"
    )
    assert_rows(
        report_df,
        [("2024-02", "x", "10.000000", "NULL ROWS > 5% OF TOTAL ROWS BY YEAR-MONTH")],
    )


def test_unchecked_types_are_null_checked_only_when_explicitly_selected(spark):
    df = make_monthly_df(spark, [None, True, False], data_type="boolean")
    assert monthly.monthly_null_rates(df, "day").isEmpty()
    assert_rows(
        monthly.monthly_null_rates(df, "day", cols=["X"]).select("value"),
        [("33.333333",)],
    )


def test_volume_shift_at_threshold_is_not_flagged(spark):
    report_df = monthly.monthly_volume_shifts(
        make_monthly_df_from_counts(spark, 100, 150, 226, 113, 56), "day"
    )
    name = "ROW COUNT CHANGE TO PREVIOUS MONTH IS HIGH"
    check_type = "ROW COUNT > 50% CHANGE FROM PREVIOUS YEAR-MONTH"
    assert_rows(
        report_df,
        [
            ("2024-03", name, "50.67%", check_type),
            ("2024-05", name, "-50.44%", check_type),
        ],
    )


def test_outage_is_detected_only_when_gaps_are_filled(spark):
    df = make_monthly_df_from_counts(spark, 100, 0, 0, 100).union(
        table(spark, [(None, "a")], "day date, x string")
    )
    assert monthly.monthly_volume_shifts(df, "day").isEmpty()
    report_df = monthly.monthly_volume_shifts(df, "day", fill_gaps=True)
    assert_rows(report_df.select("date_info", "value"), [("2024-02", "-100.00%")])


def test_timezone_aware_timestamps_are_grouped_by_utc_month(spark):
    df = table(
        spark, [(at("2024-02-01 00:30Z"), None), (None, None)], "ts timestamp, x int"
    )
    assert_rows(
        monthly.monthly_null_rates(df, "ts").select("date_info"),
        [("2024-02",), (None,)],
    )


def test_group_volume_shifts_require_minimum_row_count(spark):
    df = make_monthly_df(
        spark,
        ["small"] * 9 + ["large"] * 10 + [None] * 30,
        [],
        ["small", "large", None],
    )
    assert_rows(
        monthly.detect_group_volume_shifts(df, "day", "x"),
        [("large", "2024-03", 1, "2024-01", 10, Decimal(-90))],
    )


def test_volume_shift_contributors_are_ranked_by_change_with_nulls_last(spark):
    df = make_monthly_df(
        spark, ["same", "gone"], ["same", None, None, "b", "b", "a", "a"]
    )
    contributors_df = monthly.explain_volume_shifts(df, "day", ["x"], k=5).drop(
        "year_month", "column_name"
    )
    assert_rows(
        contributors_df,
        [(1, "a", 2, 0), (2, "b", 2, 0), (3, None, 2, 0), (4, "gone", 0, 1)],
    )

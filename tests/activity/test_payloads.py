from tablepulse.operators.activity import payloads
from tests.compare import assert_rows
from tests.samples import activity, make_log_df, view

DAY = "2024-01-05"


def test_payloads_without_keys_are_counted_by_reason(spark):
    # Synthetic payloads, two of them deliberately malformed.
    raw_payloads = [
        None,
        "",
        "{",
        "{}",
        "null",
        "[1]",
        '{"a": "1", "": {"nested": 1}}',
        '{"a": 1}',
    ]
    keyless_counts = [(None, "missing", 1), (None, "invalid", 2), (None, "no_keys", 3)]
    profile_df = payloads.payload_key_profile(
        make_log_df(
            spark, [activity("a", None, details=payload) for payload in raw_payloads]
        )
    )
    assert_rows(
        profile_df.drop("year_month"),
        [*keyless_counts, ("a", "string", 1), ("a", "number", 1), ("", "object", 1)],
    )


def test_field_anomalies_use_all_months_as_baseline_and_exclude_logins(spark):
    january_views = [view("a", DAY, "P", {"price": "1"})] * 19 + [
        view("a", DAY, "P", {"price": "n/a"})
    ]
    rows = [
        *january_views,
        view("a", None, "P", {"price": 500}),
        activity("a", DAY, details={"price": 10**9}),
    ]
    expected = [("2024-01", "price", 20, 1, False, 0), (None, "price", 1, 0, False, 1)]
    assert_rows(
        payloads.payload_field_anomalies(make_log_df(spark, rows), ["price"]), expected
    )

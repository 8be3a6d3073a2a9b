from decimal import Decimal

from tablepulse.sources.activity import (
    LOG_SCHEMA,
    build_activity_log,
    with_payload_fields,
)
from tests.compare import assert_rows
from tests.samples import activity, at, make_log_df, table


def test_raw_events_are_conformed_to_log_schema(spark):
    raw_df = table(
        spark,
        [(7, "purchase", at("2024-03-10 02:30Z"), 42, {"price": 9.5, "quantity": 2})],
        "`user.id` bigint, activity_type string, happened timestamp, product_id int,"
        " extra struct<price:double,quantity:int>",
    )
    df = build_activity_log(
        raw_df,
        {
            "user_id": "user.id",
            "activity_timestamp": "happened",
            "activity_details": "extra",
        },
    )
    assert df.schema == LOG_SCHEMA
    assert_rows(
        with_payload_fields(df),
        [("7", "purchase", at("2024-03-10 02:30"), "42", Decimal("9.50"), 2, None)],
    )


def test_build_activity_log_is_idempotent(spark):
    # Both payloads are synthetic; the second is deliberately malformed.
    df = build_activity_log(
        make_log_df(
            spark,
            [
                activity("a", None, details={"pageViews": "3"}),
                activity(None, None, details="{"),
            ],
        )
    )
    assert_rows(
        with_payload_fields(build_activity_log(df)).select("user_id", "page_views"),
        [("a", 3), (None, None)],
    )

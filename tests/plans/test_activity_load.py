from datetime import datetime

from tablepulse.plans import activity_load
from tablepulse.plans.anomaly_job import get_alerts_table
from tablepulse.sources.activity import LOG_SCHEMA, with_payload_fields
from tablepulse.sources.warehouse import Warehouse
from tests.compare import assert_rows
from tests.samples import activity, delivery, make_feed_df


def test_reload_overwrites_table_keeps_column_comments_and_prunes_old_versions(spark):
    warehouse = Warehouse.fresh(spark, "loads")
    # The last two payloads are deliberately corrupted for the test.
    payloads = [
        '{"pageViews": "2"}',
        '{"pageViews": "2"}',
        None,
        "null",
        "[]",
        "",
        '{"pageViews": ',
    ]
    feed_df = make_feed_df(
        spark,
        [
            delivery(i, 1, activity(7, None, details=payload))
            for i, payload in enumerate(payloads)
        ],
    )
    *_, result = [
        activity_load.load_activity_log(warehouse, df)
        for df in (feed_df.limit(1), feed_df, feed_df)
    ]
    log_table = warehouse.table(activity_load.LOG_TABLE)
    assert log_table.read().schema == LOG_SCHEMA
    assert_rows(
        with_payload_fields(log_table.read()).select("user_id", "page_views"),
        [("7", 2)] * 2 + [("7", None)] * 3,
    )
    assert_rows(result.set_aside.select("activity_details"), zip(payloads[-2:]))
    assert (
        spark.table("loads.user_activity_log").count() == 5
        and len(log_table.superseded()) == 1
    )
    comments = [
        column.description
        for column in spark.catalog.listColumns("loads.user_activity_log")
    ]
    assert comments == [field.metadata["comment"] for field in LOG_SCHEMA]


def test_malformed_lines_are_quarantined_verbatim(warehouse, tmp_path):
    # Synthetic input lines, two of them deliberately malformed.
    lines = [
        '{"user_id": 1, "activity_details": {"quantity": 4}}',
        '{"user_id": ',
        '{"activity_timestamp":  "soon"}',
        "",
    ]
    (tmp_path / "week.jsonl").write_text("\n".join(lines))
    result = activity_load.load_activity_files(warehouse, str(tmp_path))
    assert_rows(
        with_payload_fields(result.log).select("file_name", "user_id", "quantity"),
        [("week.jsonl", "1", 4)],
    )
    assert_rows(
        result.set_aside,
        [
            ("week.jsonl", lines[1], "bad_json"),
            ("week.jsonl", lines[2], "bad_timestamp"),
        ],
    )


def test_writes_anomaly_reports_for_feed_and_loaded_table(spark, warehouse):
    events = [
        activity(1, "1999-05-01", product="P"),
        activity(1, "1999-06-01"),
        activity(None, None),
    ]
    feed_df = make_feed_df(
        spark, [delivery(i, i, event) for i, event in enumerate(events)]
    )
    summary_df = activity_load.load_scan_summarize(
        warehouse, feed_df, "feed", "received_at", datetime(2024, 6, 22, 9, 5)
    )
    assert_rows(
        summary_df.select("year_month", "finding_count"),
        [("1999-05", 0), ("1999-06", 1), (None, 2)],
    )
    assert_rows(
        warehouse.table(activity_load.SUMMARY_TABLE).read(), summary_df.collect()
    )
    assert_rows(
        get_alerts_table(warehouse).read().select("report_table"),
        [
            ("FEED_ANOMALIES_2024_06_22_0905",),
            ("USER_ACTIVITY_LOG_ANOMALIES_2024_06_22_0905",),
        ],
    )

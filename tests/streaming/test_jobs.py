"""Streaming job tests. Each step creates a new job instance to simulate a restart and checks the persisted table."""

import re
from datetime import date
from decimal import Decimal
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from tablepulse.runtime import get_shuffle_partitions
from tablepulse.sources.warehouse import KeyedTable, Table
from tablepulse.streaming.activity import (
    ActivityLoad,
    MonthlyActiveUsers,
    NewUserRetention,
    TopProducts,
)
from tablepulse.streaming.anomalies import (
    CellChecks,
    MonthlyChecks,
    SlidingWindowVolumeChecks,
)
from tests.compare import assert_rows
from tests.samples import (
    activity,
    at,
    delivery,
    make_feed_df,
    make_log_df,
    make_single_value_column_df,
    table,
    view,
)


def fail_once_after(monkeypatch, target, method_name):
    """Patch a write method to raise once after succeeding, so that Spark replays an already written batch."""
    original_write = getattr(target, method_name)

    def write_and_crash(*args):
        monkeypatch.undo()
        original_write(*args)
        raise ConnectionError("made-up crash")

    monkeypatch.setattr(target, method_name, write_and_crash)


def test_ingestion_deduplicates_redeliveries_and_appends_corrections(spark, warehouse):
    original = activity(None, "1970-01-01 00:00:00.000001")
    corrected = activity(None, "1970-01-01 00:00:00.000002")
    invalid = activity(1, None, details="")
    ActivityLoad(warehouse).backfill(
        [
            make_feed_df(
                spark,
                [
                    delivery(1, 1, original),
                    delivery(2, 1, original),
                    delivery(3, 3, invalid),
                ],
            )
        ]
    )
    new_rows = [
        delivery(4, 1, original),
        delivery(5, 1, corrected),
        delivery(6, 2, original),
        delivery(7, 3, invalid),
    ]
    job = ActivityLoad(warehouse)
    assert_rows(
        job.backfill([make_feed_df(spark, new_rows)]),
        [(1, *original), (1, *corrected), (2, *original)],
    )
    assert_rows(
        spark.read.parquet(warehouse.folder(job.rejected_name)).select("delivery_id"),
        [(3,), (7,)],
    )


def test_replayed_batch_does_not_double_count_activities(spark, warehouse, monkeypatch):
    df = make_log_df(
        spark,
        [
            activity("a", "2024-01-05"),
            activity("a", "2024-01-06"),
            activity(None, None),
        ],
    )
    fail_once_after(monkeypatch, Table, "replace")
    with pytest.raises(StreamingQueryException):
        MonthlyActiveUsers(warehouse).backfill([df])
    assert_rows(
        MonthlyActiveUsers(warehouse).backfill([df]),
        [("2024-01", 1, 4, 4), (None, 0, 2, None)],
    )


def logins(spark, *user_days):
    return [make_log_df(spark, [activity(user, day) for user, day in user_days])]


def test_late_event_moves_user_to_earlier_cohort(spark, warehouse):
    assert_rows(
        NewUserRetention(warehouse).backfill(logins(spark, ("a", "2024-02-05"))),
        [("2024-02", 1, 0, 0)],
    )
    assert_rows(
        NewUserRetention(warehouse).backfill(logins(spark, ("a", "2024-01-05"))),
        [("2024-01", 1, 1, 1)],
    )


def test_replayed_batch_updates_cohorts_exactly_once(spark, warehouse, monkeypatch):
    NewUserRetention(warehouse).backfill(
        logins(spark, ("a", "2024-02-05"), ("b", "2023-06-05"), (None, None))
    )
    fail_once_after(monkeypatch, Table, "replace")
    with pytest.raises(StreamingQueryException):
        NewUserRetention(warehouse).backfill(
            logins(spark, ("a", "2024-01-05"), ("c", "2024-01-05"))
        )
    cohorts_df = NewUserRetention(warehouse).backfill(
        logins(spark, ("c", "2024-01-06"))
    )
    assert_rows(cohorts_df, [("2023-06", 1, 0, 0), ("2024-01", 2, 1, Decimal("0.5"))])


def test_product_reenters_ranking_with_cumulative_viewer_count(spark, warehouse):
    def run_top_products(*pairs):
        batch_df = make_log_df(
            spark, [view(user, "2024-01-05", product) for user, product in pairs]
        )
        return TopProducts(warehouse, k=1).backfill([batch_df])

    assert_rows(
        run_top_products("aP", "aQ"), [("2024-01", "P", 1, 1), ("2024-01", "Q", 1, 1)]
    )
    assert_rows(run_top_products("aP", "bQ"), [("2024-01", "Q", 2, 1)])
    assert_rows(run_top_products("cP", "dP"), [("2024-01", "P", 3, 1)])


def test_anomaly_is_retracted_when_later_rows_resolve_it(spark, warehouse):
    report_df = MonthlyChecks(warehouse, "orders", "ts").backfill(
        [make_single_value_column_df(spark, [1, None], "int")]
    )
    assert_rows(report_df.select("column_name", "value"), [("x", "50.000000")])
    assert (
        MonthlyChecks(warehouse, "orders", "ts")
        .backfill([make_single_value_column_df(spark, [1] * 18, "int")])
        .isEmpty()
    )


def test_windows_are_compared_with_previous_day(spark, warehouse):
    on_time = (at("2024-03-09 06:00"), at("2024-03-10 06:00"))
    late = (at("2024-03-10 11:59"), at("2024-03-11 12:00"))
    df = table(
        spark,
        [on_time, late, late, (None, at("2024-03-11"))],
        "happened timestamp_ntz, arrived timestamp_ntz",
    )
    windows_df = SlidingWindowVolumeChecks(
        warehouse, "feed", "happened", "arrived"
    ).backfill([df])
    first_day = [
        (at(f"2024-03-{start}:00"), 1, 0, 0, False)
        for start in ("08 12", "08 18", "09 00", "09 06")
    ]
    second_day = [
        (at(f"2024-03-{start}:00"), 2, 2, 1, True)
        for start in ("09 12", "09 18", "10 00", "10 06")
    ]
    assert_rows(windows_df, first_day + second_day)


def test_cells_are_checked_against_history_exactly_once(
    spark, warehouse, both_paths, monkeypatch
):
    def make_job():
        return CellChecks(warehouse, "orders", "day", as_of=date(2024, 6, 22))

    schema = "day date, amount int, kind string, code string"
    make_job().learn(
        table(
            spark,
            [(None, n % 2, "usual" if n else "seldom", str(n)) for n in range(100)],
            schema,
        )
    )
    new_rows = [
        (None, 9, "usual", "new"),
        (None, 1, "seldom", "new"),
        (None, 0, "unseen", None),
        (None, None, None, None),
    ]
    fail_once_after(monkeypatch, KeyedTable, "put")
    with pytest.raises(StreamingQueryException):
        make_job().backfill([table(spark, new_rows, schema)])
    report_df = make_job().backfill([table(spark, new_rows * 50, schema)])
    assert_rows(
        report_df.groupBy("value").count(), [("9", 51), ("seldom", 51), ("unseen", 51)]
    )


@pytest.mark.parametrize(
    "kind", [ActivityLoad, MonthlyActiveUsers, NewUserRetention, TopProducts]
)
def test_state_uses_session_shuffle_partitions_and_no_python_udfs_after_empty_first_batch(
    spark, warehouse, kind
):
    original_conf = spark.conf.getAll
    job = kind(warehouse)
    empty_df = make_feed_df(spark, [])
    empty_df.write.parquet(warehouse.folder("inbox"))
    queries = job.start(
        spark.readStream.schema(empty_df.schema).parquet(warehouse.folder("inbox")),
        availableNow=True,
    )
    for query in queries:
        query.awaitTermination()
        plan = query._jsq.explainInternal(False)
        assert "FileScan" in plan and not re.search("Python|InArrow|InPandas", plan)
    state_dir = Path(warehouse.folder(f"{job.name}.checkpoint"), "state")
    assert len(
        {partition.name for partition in state_dir.glob("*/[0-9]*")}
    ) == get_shuffle_partitions(spark)
    assert job.read().isEmpty() and spark.conf.getAll == original_conf


def test_skewed_user_is_counted_once_across_state_partitions(spark, warehouse):
    [batch_df] = logins(
        spark,
        *[(user, "2024-01-05") for user in ["kiosk"] * 500 + [None, "", *"abcdef"]],
    )
    assert_rows(
        MonthlyActiveUsers(warehouse).backfill([batch_df.repartition(4)] * 2),
        [("2024-01", 8, 1016, 127)],
    )

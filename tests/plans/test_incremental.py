import math
import statistics

import pytest

from tablepulse.operators.activity.summary import user_activity_summary
from tablepulse.plans.column_stats import ColumnStatistics
from tablepulse.plans.summary_refresh import StoredSummary
from tablepulse.plans.upserts import EVENTS_PER_PARTITION, EventLog, UserMilestones
from tests.compare import assert_rows
from tests.samples import activity, at, delivery, make_feed_df, make_log_df, table, view


@pytest.mark.parametrize("order", [(0, 1, 0), (1, 0)])
def test_merge_keeps_full_row_of_highest_delivery_id_in_any_batch_order(
    spark, warehouse, order
):
    batches = [
        [
            delivery(1, 10, view(1, "2024-01-01", "P", "{}")),
            delivery(2, -11, activity(1, None)),
        ],
        [
            delivery(4, 10, activity(2, None, None)),
            delivery(3, 10, view(3, None, "Q")),
            delivery(5, 12, activity(1, None)),
        ],
    ]
    for index in order:
        EventLog(warehouse).merge(make_feed_df(spark, batches[index]))
    login = ("1", "login", None, None, None)
    assert_rows(
        EventLog(warehouse).read(),
        [(10, 4, "2", None, None, None, None), (-11, 2, *login), (12, 5, *login)],
    )


def test_merge_leaves_other_partitions_untouched(spark, warehouse):
    events = EventLog(warehouse)
    events.merge(make_feed_df(spark, [delivery(1, 1, activity(1, None))]))
    old_files = set(events.read().inputFiles())
    events.merge(
        make_feed_df(spark, [delivery(2, EVENTS_PER_PARTITION, activity(2, None))])
    )
    assert old_files < set(events.read().inputFiles()) and events.read().count() == 2


def test_upsert_preserves_other_rows_in_partition_and_replay_is_noop(
    spark, warehouse, both_paths
):
    events = EventLog(warehouse)
    events.merge(
        make_feed_df(
            spark,
            [delivery(1, 1, activity(1, None)), delivery(2, 2, activity(2, None))],
        )
    )
    corrections_df = make_feed_df(
        spark, [delivery(i, 2, activity(i, None)) for i in range(3, 100)] * 2
    )
    events.merge(corrections_df)
    files = events.read().inputFiles()
    events.merge(corrections_df)
    assert events.read().inputFiles() == files
    assert_rows(events.read().select("event_id", "user_id"), [(1, "1"), (2, "99")])


def test_late_arriving_row_shifts_first_active_month_to_second(
    spark, warehouse, both_paths
):
    users = UserMilestones(warehouse)
    users.merge(
        make_log_df(
            spark,
            [
                activity("1", "2024-02-10"),
                activity("1", "2024-05-01"),
                activity("guest", "2024-01-01"),
            ],
        )
    )
    late_events = [
        activity(1, "2024-01-31"),
        activity(2, "2024-06-01"),
        activity(None, "2024-06-01"),
        activity(3, None),
    ]
    for _ in range(2):
        users.merge(
            make_feed_df(
                spark, [delivery(i, i, event) for i, event in enumerate(late_events)]
            )
        )
    assert_rows(
        users.read(),
        [
            ("1", at("2024-01-31"), at("2024-02-10"), True),
            ("2", at("2024-06-01"), None, False),
            ("guest", at("2024-01-01"), None, False),
        ],
    )


def test_small_batch_writes_only_affected_users_until_compaction(spark, warehouse):
    users = UserMilestones(warehouse, "users", max_deltas=2)
    layered_table = warehouse.layered_table("users")
    users.merge(
        make_log_df(spark, [activity(str(user), "2024-02-10") for user in range(50)])
    )
    base_location = layered_table.location()
    users.merge(make_log_df(spark, [activity("7", "2024-03-01")]))
    assert (
        layered_table.location() == base_location
        and layered_table.deltas(users.SCHEMA).count() == 1
    )
    users.merge(make_log_df(spark, [activity("new", "2024-03-01")]))
    assert layered_table.deltas(users.SCHEMA).isEmpty()
    assert_rows(users.read().groupBy("retained").count(), [(False, 50), (True, 1)])


def test_statistics_count_each_batch_once(spark, warehouse):
    batches = {"a": [1.0, None, 4.0], "empty": [], "b": [math.nan, 10.0]}
    for name in ("a", "empty", "b", "a"):
        batch_df = table(
            spark,
            [(value, 0.1, None) for value in batches[name]],
            "x double, constant double, unset int",
        )
        ColumnStatistics(warehouse, "sensors").add(name, batch_df)
    assert_rows(
        ColumnStatistics(warehouse, "sensors").read(),
        [
            ("x", 5, 1, 3, 5.0, statistics.stdev([1, 4, 10])),
            ("constant", 5, 0, 5, 0.1, 0.0),
            ("unset", 5, 5, 0, None, None),
        ],
    )


def test_refresh_restates_months_without_new_rows_and_applies_corrections(
    spark, warehouse
):
    payload = {"pageViews": 2}
    history = [
        activity("9", "2023-06-01"),
        view("1", "2024-02-10", "P", payload),
        activity("1", "2024-03-01"),
    ]
    history += [activity("2", "2024-02-11"), activity(None, "2024-02-12")]
    summary = StoredSummary(warehouse)
    summary.build(make_log_df(spark, history))

    deliveries = [
        delivery(1, 100, activity(1, "2024-01-20")),
        delivery(2, 101, activity(None, None)),
    ]
    unchanged = [("2023-06", "unchanged"), ("2024-03", "unchanged")]
    first_refresh_df = summary.refresh(make_feed_df(spark, deliveries)).select(
        "year_month", "status"
    )
    assert_rows(
        first_refresh_df,
        [*unchanged, ("2024-01", "added"), ("2024-02", "changed"), (None, "added")],
    )
    assert_rows(
        summary.refresh(make_feed_df(spark, deliveries)).select("status"),
        [("unchanged",)] * 5,
    )

    summary.refresh(
        make_feed_df(
            spark, [*deliveries, delivery(3, 100, view(1, "2024-02-20", "P", payload))]
        )
    )
    corrected_df = make_log_df(
        spark, [*history, activity(None, None), view("1", "2024-02-20", "P", payload)]
    )
    assert_rows(summary.read(), user_activity_summary(corrected_df).collect())

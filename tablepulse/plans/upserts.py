"""Batch upserts into keyed tables.

Merges are idempotent and order-independent, so replaying a batch or changing the batch boundaries produces
the same table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablepulse.functions.numbers import integer_divide
from tablepulse.operators.activity.retention import user_milestones
from tablepulse.operators.activity.selection import TIMESTAMP_COL, filter_attributable
from tablepulse.operators.joins import Lookup
from tablepulse.operators.ordering import top_k_by_row_number
from tablepulse.sources.activity import conform_to_log_schema
from tablepulse.sources.warehouse import Warehouse

EVENTS_PER_PARTITION = 2**26
_MAX_PARTITIONS = 2**14


def deduplicate_deliveries(deliveries: DataFrame) -> DataFrame:
    """Conform deliveries to the log schema and keep the row with the highest ``delivery_id`` per ``event_id``."""
    events = conform_to_log_schema(deliveries, keep=["event_id", "delivery_id"])
    return top_k_by_row_number(events, ["event_id"], [F.desc("delivery_id")], 1).drop(
        "place"
    )


def _event_partition() -> Column:
    return F.pmod(
        integer_divide(F.col("event_id"), EVENTS_PER_PARTITION), F.lit(_MAX_PARTITIONS)
    )


class EventLog:
    """An event table in which redeliveries are deduplicated and corrections replace earlier versions.

    Events are partitioned by ranges of consecutive IDs. A batch, which mostly contains recent events, rewrites
    only the affected partitions.
    """

    SCHEMA = (
        "event_id bigint, delivery_id bigint, user_id string, activity_type string,"
        " activity_timestamp timestamp_ntz, product_id string, activity_details string"
    )

    def __init__(self, warehouse: Warehouse, name: str = "activity_events") -> None:
        self._table = warehouse.partitioned_table(name, self.SCHEMA)

    def merge(self, deliveries: DataFrame) -> None:
        """Upsert a batch, inserting new events and replacing those with a newer delivery.

        Changes are detected from the IDs alone, so a replayed batch writes nothing.
        """
        incoming_ids = deliveries.groupBy("event_id").agg(
            F.max("delivery_id").alias("offered_id")
        )
        existing_ids = self._stored_near(deliveries).selectExpr(
            "event_id AS known_event", "delivery_id"
        )
        is_outdated = F.expr("event_id = known_event AND offered_id <= delivery_id")
        changed_ids = Lookup.store(
            incoming_ids.join(existing_ids, is_outdated, "left_anti").select("event_id")
        )
        if changed_ids.size:
            unchanged = changed_ids.attach(
                self._stored_near(changed_ids.frame), ["event_id"], "left_anti"
            )
            upserts = changed_ids.attach(
                deduplicate_deliveries(deliveries), ["event_id"], "left_semi"
            )
            self._table.replace_partitions(
                upserts, _event_partition(), carried_over=unchanged
            )

    def _stored_near(self, events: DataFrame) -> DataFrame:
        """Read the partitions that ``events`` map to. At most ``_MAX_PARTITIONS`` partition IDs are collected."""
        return self._table.read(
            row[0] for row in events.select(_event_partition()).distinct().collect()
        )

    def read(self) -> DataFrame:
        """Read the saved events."""
        return self._table.read()


class UserMilestones:
    """Each user's first activity and first activity in a later month, maintained incrementally.

    A late-arriving row can only supersede these two timestamps, so the full history is never rescanned. Each batch
    writes a delta containing only its own users. Deltas are merged on read and compacted into the base table every
    ``max_deltas`` batches.
    """

    SCHEMA = "user_id string, first_activity_ts timestamp_ntz, second_month_activity_ts timestamp_ntz, retained boolean"

    def __init__(
        self, warehouse: Warehouse, name: str = "user_milestones", max_deltas: int = 16
    ) -> None:
        self._table = warehouse.layered_table(name)
        self._max_deltas = max_deltas

    def merge(self, activity: DataFrame) -> None:
        """Upsert milestones for the users in the batch."""
        milestones = user_milestones(
            filter_attributable(conform_to_log_schema(activity)).select(
                "user_id", TIMESTAMP_COL
            )
        )
        if not self._table.exists():
            self._table.replace(milestones)
        elif self._table.append_delta(milestones) >= self._max_deltas:
            self._table.replace(self.read())

    def read(self) -> DataFrame:
        """Read the base table merged with its deltas.

        Users without a delta are not shuffled, provided the changed user IDs can be broadcast.
        """
        base = self._table.read(self.SCHEMA)
        deltas = self._table.deltas(self.SCHEMA)
        changed_ids = Lookup.store(deltas.select("user_id").distinct())
        versions = changed_ids.attach(base, ["user_id"], "left_semi").unionByName(
            deltas
        )
        timestamps = versions.selectExpr(
            "user_id",
            f"explode(array(first_activity_ts, second_month_activity_ts)) AS {TIMESTAMP_COL}",
        )
        return changed_ids.attach(base, ["user_id"], "left_anti").unionByName(
            user_milestones(timestamps)
        )

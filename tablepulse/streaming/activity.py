"""Streaming jobs that maintain the activity log and its monthly metrics.

The metrics require only the log columns they use and accept user IDs of any type. Streaming ``dropDuplicates``
shuffles every row, so the metric jobs pre-aggregate or salt their keys to avoid skew from high-volume accounts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from tablepulse.functions.times import format_month
from tablepulse.operators.activity.engagement import with_average
from tablepulse.operators.activity.products import top_products_by_viewers
from tablepulse.operators.activity.retention import compute_cohort_retention
from tablepulse.operators.activity.selection import (
    TIMESTAMP_COL,
    activity_month,
    filter_attributable,
    having,
    views,
)
from tablepulse.runtime import get_shuffle_partitions
from tablepulse.sources.activity import (
    LOG_SCHEMA,
    validate_payload,
    conform_to_log_schema,
)
from tablepulse.sources.warehouse import Warehouse
from tablepulse.streaming.job import LiveReport, StreamJob


class ActivityLoad(StreamJob):
    """Appends events to the log exactly once. Identical redeliveries are deduplicated; a correction adds a row.

    The state stores an event ID and a SHA-256 digest per row, never the payload. Events with an invalid JSON
    payload are quarantined unchanged in ``<name>_rejected``.
    """

    SCHEMA = (
        "event_id bigint, user_id string, activity_type string, activity_timestamp timestamp_ntz,"
        " product_id string, activity_details string"
    )

    def __init__(
        self, warehouse: Warehouse, name: str = "streamed_activity_log"
    ) -> None:
        super().__init__(warehouse, name)
        self.rejected_name = f"{name}_rejected"

    def writers(self, stream: DataFrame) -> dict[str, DataStreamWriter]:
        validated_df = validate_payload(stream)
        row_json = F.to_json(
            F.array(*[F.col(name).cast("string") for name in LOG_SCHEMA.names])
        )
        valid_df = conform_to_log_schema(
            validated_df.filter("is_valid"), keep=["event_id"]
        )
        events_df = valid_df.withColumn("digest", F.unhex(F.sha2(row_json, 256)))
        tables = {
            self.name: events_df.dropDuplicates(["event_id", "digest"]).drop("digest"),
            self.rejected_name: validated_df.filter("NOT is_valid").select(
                *stream.columns
            ),
        }
        return {
            name: df.writeStream.format("parquet").option(
                "path", self.warehouse.folder(name)
            )
            for name, df in tables.items()
        }

    def read(self) -> DataFrame:
        return self.warehouse.spark.read.schema(self.SCHEMA).parquet(
            self.warehouse.folder(self.name)
        )


def _new_active_months(activities_df: DataFrame) -> DataFrame:
    """Emit each ``(user_id, month_start)`` when first seen, with all the user's active months so far in ``after``."""
    months_df = activities_df.groupBy("user_id").agg(
        F.collect_set(F.struct("month_start")).alias("months")
    )
    exploded_df = months_df.select(
        "user_id", F.inline("months"), F.col("months.month_start").alias("after")
    )
    return exploded_df.dropDuplicates(["user_id", "month_start"])


class MonthlyActiveUsers(LiveReport):
    """Maintains exact monthly active user (MAU) counts and activities per user."""

    output_mode = "update"

    def __init__(
        self, warehouse: Warehouse, name: str = "live_monthly_active_users"
    ) -> None:
        super().__init__(warehouse, name)

    def aggregate(self, stream: DataFrame) -> DataFrame:
        activities_df = stream.select(activity_month(), "user_id")
        new_user_months_df = _new_active_months(having(activities_df, "user_id"))
        return new_user_months_df.selectExpr(
            "month_start", "1L AS mau", "0L AS total_activity_cnt"
        ).union(activities_df.selectExpr("month_start", "0L", "1L"))

    def report(self, batch_df: DataFrame, batch_id: int) -> DataFrame:
        return self._added_to_saved(batch_df, "month_start", batch_id)

    def read(self) -> DataFrame:
        return with_average(super().read().drop("batch_id")).drop("month_start")


class NewUserRetention(LiveReport):
    """Maintains new-user retention. A late event can move a user to an earlier cohort.

    The state stores each user's active months. A batch emits only users with a new active month, retracts their old
    contribution to the saved counts and adds the new one, so its cost does not grow with the total number of users.
    """

    output_mode = "update"

    def __init__(
        self, warehouse: Warehouse, name: str = "live_new_user_retention"
    ) -> None:
        super().__init__(warehouse, name)

    def aggregate(self, stream: DataFrame) -> DataFrame:
        return _new_active_months(
            filter_attributable(stream).select("user_id", activity_month())
        )

    def report(self, batch_df: DataFrame, batch_id: int) -> DataFrame:
        cohort = F.array_min("months")
        is_retained = F.array_contains("months", F.add_months(cohort, 1))
        previous_months = F.array_except("after", F.collect_list("month_start")).alias(
            "before"
        )
        users_df = batch_df.groupBy("user_id", "after").agg(previous_months)
        changes_df = users_df.selectExpr(
            "stack(2, before, -1L, after, 1L) AS (months, sign)"
        ).select(
            cohort.alias("month_start"),
            F.col("sign").alias("new_users"),
            F.when(is_retained, F.col("sign")).otherwise(0).alias("retained_users"),
        )
        return self._added_to_saved(
            having(changes_df, "month_start"), "month_start", batch_id
        )

    def read(self) -> DataFrame:
        return compute_cohort_retention(super().read())


class TopProducts(LiveReport):
    """Maintains the top ``k`` products per month by exact distinct viewer count, including ties.

    Viewer counts never decrease, so each batch only ranks the saved top products and those with new viewers.
    """

    output_mode = "update"

    def __init__(
        self, warehouse: Warehouse, name: str = "live_top_products", k: int = 3
    ) -> None:
        super().__init__(warehouse, name)
        self.k = k

    def aggregate(self, stream: DataFrame) -> DataFrame:
        views_df = views(stream, "user_id", "product_id", TIMESTAMP_COL)
        viewers_df = views_df.select(activity_month(), "product_id", "user_id")
        salted_df = viewers_df.withColumn(
            "salt", F.spark_partition_id() % get_shuffle_partitions(stream.sparkSession)
        )
        deduplicated_df = salted_df.dropDuplicates().dropDuplicates(viewers_df.columns)
        return deduplicated_df.groupBy("month_start", "product_id").agg(
            F.count("*").alias("unique_viewers")
        )

    def report(self, batch_df: DataFrame, batch_id: int) -> DataFrame:
        updated_df = batch_df.select(
            format_month("month_start").alias("year_month"),
            "product_id",
            "unique_viewers",
        )
        candidates = self._with_saved(updated_df).groupBy("year_month", "product_id")
        return top_products_by_viewers(
            candidates.agg(F.max("unique_viewers").alias("unique_viewers")), self.k
        )

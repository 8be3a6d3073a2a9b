"""Incrementally refresh the saved monthly report from delivered events without rescanning the log."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablepulse.operators.activity.products import (
    product_viewers,
    aggregate_product_viewers,
    top_products_by_viewers,
    top_products_summary,
)
from tablepulse.operators.activity.retention import monthly_user_counts
from tablepulse.operators.activity.selection import (
    TIMESTAMP_COL,
    activity_month,
    having,
    user_months,
    views,
)
from tablepulse.operators.activity.summary import METRIC_COLUMNS, assemble_summary
from tablepulse.operators.joins import Lookup
from tablepulse.operators.ordering import top_k_by_row_number
from tablepulse.plans.upserts import deduplicate_deliveries
from tablepulse.runtime import run_concurrently, materialize
from tablepulse.sources.warehouse import Warehouse

_COUNT_COLUMNS = ("mau", "activities", "new_users", "retained_users")


class StoredSummary:
    """The saved report and the base aggregates of the log needed to restate it.

    A refresh never modifies the base aggregates. It takes all deliveries that are not yet in the log, so it is
    idempotent and a corrected event replaces its earlier version.
    """

    def __init__(
        self, warehouse: Warehouse, name: str = "user_activity_summary"
    ) -> None:
        self._spark = warehouse.spark
        self._report = warehouse.table(name)
        self._user_months = warehouse.table(f"{name}_user_months")
        self._user_counts = warehouse.table(f"{name}_user_counts")
        self._viewers = warehouse.table(f"{name}_viewers")
        self._leaders = warehouse.table(f"{name}_leaders")

    def build(self, log: DataFrame) -> DataFrame:
        """Build and save the report and its base aggregates from ``log``."""

        def build_user_counts() -> DataFrame:
            return self._user_counts.replace(
                monthly_user_counts(
                    self._user_months.replace(_aggregate_user_activity(log))
                )
            )

        def build_top_products() -> DataFrame:
            viewers = self._viewers.replace(product_viewers(having(log, TIMESTAMP_COL)))
            return top_products_summary(
                self._leaders.replace(
                    top_products_by_viewers(aggregate_product_viewers(viewers))
                )
            )

        return self._report.replace(
            assemble_summary(
                *run_concurrently(self._spark, build_user_counts, build_top_products)
            )
        )

    def refresh(self, deliveries: DataFrame) -> DataFrame:
        """Restate the saved report and return it with each month's ``status``: added, changed or unchanged."""
        events = materialize(deduplicate_deliveries(deliveries))
        previous = self.read().select(
            F.col("year_month").alias("saved_month"),
            F.struct(*METRIC_COLUMNS).alias("saved"),
        )
        jobs = [
            partial(restate, events)
            for restate in (self._restated_counts, self._restated_lists)
        ]
        refreshed = self._report.replace(
            assemble_summary(*run_concurrently(self._spark, *jobs))
        )
        status = (
            F.when(F.col("saved").isNull(), "added")
            .when(F.col("saved").eqNullSafe(F.struct(*METRIC_COLUMNS)), "unchanged")
            .otherwise("changed")
        )
        joined = refreshed.join(
            previous, F.col("year_month").eqNullSafe(F.col("saved_month")), "left"
        )
        return joined.select(*refreshed.columns, status.alias("status"))

    def read(self) -> DataFrame:
        """Read the saved report."""
        return self._report.read()

    def _restated_counts(self, events: DataFrame) -> DataFrame:
        """Subtract the affected users from the saved counts, then add their counts recomputed with the new events.

        This also corrects months with no new rows, which lose a new user when a late event falls in an earlier month.
        """
        incoming = _aggregate_user_activity(events)
        existing = _filter_by_keys(self._user_months.read(), events.select("user_id"))
        merged = (
            existing.unionByName(incoming)
            .groupBy("user_id", "month_start")
            .agg(F.sum("activities").alias("activities"))
        )
        retractions = monthly_user_counts(existing).withColumns(
            {name: -F.col(name) for name in _COUNT_COLUMNS}
        )
        partial_counts = (
            self._user_counts.read()
            .unionByName(retractions)
            .unionByName(monthly_user_counts(merged))
        )
        return partial_counts.groupBy("month_start").agg(
            *[F.sum(name).alias(name) for name in _COUNT_COLUMNS]
        )

    def _restated_lists(self, events: DataFrame) -> DataFrame:
        """Rerank the top products, recounting only those with new views.

        Counts never decrease, so other products are candidates only if they were already top-ranked.
        """
        existing = _filter_by_keys(
            self._viewers.read(),
            views(events, TIMESTAMP_COL).select(activity_month(), "product_id"),
        )
        viewers = (
            existing.unionByName(product_viewers(having(events, TIMESTAMP_COL)))
            .groupBy("month_start", "product_id", "user_id")
            .agg(F.try_sum("page_views").alias("page_views"))
        )
        versions = aggregate_product_viewers(viewers).unionByName(
            self._leaders.read(), allowMissingColumns=True
        )
        recounted_first = F.asc_nulls_first("rnk")
        candidates = top_k_by_row_number(
            versions, ["year_month", "product_id"], [recounted_first], 1
        )
        return top_products_summary(top_products_by_viewers(candidates))


def _aggregate_user_activity(log: DataFrame) -> DataFrame:
    return user_months(log).drop("first_seen")


def _filter_by_keys(df: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Semi-join ``df`` to ``keys_df``, wrapping the join keys in a struct for null-safe equality."""
    key = F.struct(*keys_df.columns).alias("_key")
    return (
        Lookup.store(keys_df.distinct().select(key))
        .attach(df.select("*", key), ["_key"], "left_semi")
        .drop("_key")
    )

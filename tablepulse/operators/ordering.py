"""Order-dependent operations on groups that may be too large for one task."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tablepulse.runtime import materialize


def top_k_by_rank(
    df: DataFrame, group_by: Sequence[str], order_by: Sequence[Column | str], k: int
) -> DataFrame:
    """Return the rows with ``rnk`` at most ``k`` in each group. Ties share a rank and leave a gap after it.

    Spark also applies the limit before the shuffle, so a group's task receives only each partition's top rows.
    """
    ranked = df.withColumn(
        "rnk", F.rank().over(Window.partitionBy(*group_by).orderBy(*order_by))
    )
    return ranked.filter(F.col("rnk") <= k).withColumn(
        "rnk", F.col("rnk").cast("bigint")
    )


def top_k_by_row_number(
    df: DataFrame, group_by: Sequence[str], order_by: Sequence[Column | str], k: int
) -> DataFrame:
    """Return the first ``k`` rows of each group, with a 1-based row number in ``place``.

    Spark also applies the limit before the shuffle.
    """
    numbered = df.withColumn(
        "place", F.row_number().over(Window.partitionBy(*group_by).orderBy(*order_by))
    )
    return numbered.filter(F.col("place") <= k)


def assign_range_slices(df: DataFrame, order_by: Sequence[Column | str]) -> DataFrame:
    """Range-partition rows into similarly sized slices, adding a ``slice`` ID that is non-decreasing in ``order_by``.

    Range boundaries are sampled, so the result is materialized to keep them stable across readers and retries.
    """
    return materialize(
        df.repartitionByRange(*order_by).withColumn("slice", F.spark_partition_id())
    )


def add_running_totals(
    df: DataFrame,
    group_by: Sequence[str],
    order_by: Sequence[Column | str],
    totals: Mapping[str, Column],
) -> DataFrame:
    """Add a running sum per group for each entry of ``totals``, without sorting a group in one task.

    Rows that tie on ``order_by`` get the same running total.
    """
    return add_running_totals_by_slice(
        assign_range_slices(df, [*group_by, *order_by]), group_by, order_by, totals
    )


def add_running_totals_by_slice(
    sliced_df: DataFrame,
    group_by: Sequence[str],
    order_by: Sequence[Column | str],
    totals: Mapping[str, Column],
) -> DataFrame:
    """Like ``add_running_totals``, but for rows already partitioned by ``assign_range_slices``.

    Each slice is summed independently, then offset by the totals of the preceding slices.
    """
    prior_slices = (
        Window.partitionBy(*group_by)
        .orderBy("slice")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    offsets = (
        sliced_df.groupBy(*group_by, "slice")
        .agg(*[F.sum(amount).alias(name) for name, amount in totals.items()])
        .select(
            *group_by,
            "slice",
            F.struct(*[F.sum(name).over(prior_slices).alias(name) for name in totals]),
        )
        .toDF(*group_by, "slice", "_offset")
    )
    running_window = Window.partitionBy(*group_by, "slice").orderBy(*order_by)
    running_sums = {
        name: F.sum(amount).over(running_window)
        + F.coalesce(F.col("_offset")[name], F.lit(0))
        for name, amount in totals.items()
    }
    return (
        sliced_df.join(offsets, [*group_by, "slice"])
        .withColumns(running_sums)
        .drop("slice", "_offset")
    )

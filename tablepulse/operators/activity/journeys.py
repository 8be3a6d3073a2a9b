"""User journey analysis: sessionization, purchase funnels and product-to-product transitions."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tablepulse.functions.numbers import ratio
from tablepulse.functions.times import epoch_seconds, format_month, truncate_to_month
from tablepulse.operators.activity.selection import (
    TIMESTAMP_COL,
    filter_attributable,
    having,
    views,
)
from tablepulse.operators.graphs import compute_pagerank
from tablepulse.operators.joins import build_hot_key_predicate, salted_join
from tablepulse.operators.ordering import assign_range_slices
from tablepulse.runtime import materialize, repartition_by_keys
from tablepulse.sources.activity import CART, PURCHASE


def user_sessions(
    activity_df: DataFrame, gap: timedelta = timedelta(minutes=30)
) -> DataFrame:
    """Return each user's sessions, numbered from 1. Inactivity strictly longer than ``gap`` starts a new session.

    Regular users need one shuffle, into partitions sized by row count. A hot key, such as a shared account too large
    for one task, is pre-aggregated into time slots shorter than the gap. A slot cannot contain a session boundary,
    so only the slots need to be sorted.
    """
    if gap < timedelta(seconds=2):
        raise ValueError("The gap between sessions must be at least two seconds.")
    events = filter_attributable(activity_df).select(
        "user_id",
        "product_id",
        F.col(TIMESTAMP_COL).alias("start"),
        F.col(TIMESTAMP_COL).alias("end"),
        F.lit(1).alias("activities"),
        F.col("activity_type").eqNullSafe(PURCHASE).cast("int").alias("purchases"),
    )
    is_hot_key = build_hot_key_predicate(events, ["user_id"])
    regular_events = events if is_hot_key is None else events.filter(~is_hot_key)
    sessions = _aggregate_sessions(
        _number_sessions(
            repartition_by_keys(regular_events, ["user_id"], activity_df.count()), gap
        )
    )
    if is_hot_key is None:
        return sessions
    return sessions.unionByName(
        _aggregate_sessions(_number_sessions_by_slot(events.filter(is_hot_key), gap))
    )


def _number_sessions(intervals: DataFrame, gap: timedelta) -> DataFrame:
    user_window = Window.partitionBy("user_id").orderBy("start")
    new_session_flag = F.when(
        F.col("start") <= F.lag("end").over(user_window) + F.lit(gap), 0
    ).otherwise(1)
    cumulative_window = user_window.rowsBetween(Window.unboundedPreceding, 0)
    return intervals.withColumn("opens", new_session_flag).withColumn(
        "session_no", F.sum("opens").over(cumulative_window)
    )


def _number_sessions_by_slot(events: DataFrame, gap: timedelta) -> DataFrame:
    slotted_events = events.withColumn(
        "slot", F.floor(epoch_seconds("start") / (int(gap.total_seconds()) - 1))
    )
    time_bounds = [F.min("start").alias("start"), F.max("end").alias("end")]
    sum_aggs = [F.sum(name).alias(name) for name in ("activities", "purchases")]
    slot_products = materialize(
        slotted_events.groupBy("user_id", "slot", "product_id").agg(
            *time_bounds, *sum_aggs
        )
    )
    slot_sessions = _number_sessions(
        slot_products.groupBy("user_id", "slot").agg(*time_bounds), gap
    )
    return salted_join(
        slot_products,
        slot_sessions.select("user_id", "slot", "session_no"),
        ["user_id", "slot"],
    )


def _aggregate_sessions(sessionized_df: DataFrame) -> DataFrame:
    return sessionized_df.groupBy("user_id", "session_no").agg(
        F.min("start").alias("session_start"),
        F.max("end").alias("session_end"),
        F.sum("activities").alias("activity_count"),
        F.sum("purchases").alias("purchase_count"),
        F.count_distinct("product_id").alias("product_count"),
    )


def purchase_funnel(
    activity_df: DataFrame, within: timedelta = timedelta(days=7)
) -> DataFrame:
    """Compute the view, cart and purchase funnel for user-product pairs, by month of first view.

    Both later steps must occur ``within`` the given time of the first view. Equal timestamps count as in order.
    """
    key_cols = ["user_id", "product_id"]
    first_views = (
        views(activity_df, *key_cols, TIMESTAMP_COL)
        .groupBy(*key_cols)
        .agg(F.min(TIMESTAMP_COL).alias("start"))
    )
    funnel_events = having(
        activity_df.filter(F.col("activity_type").isin(CART, PURCHASE)),
        *key_cols,
        TIMESTAMP_COL,
    ).select(
        *key_cols, TIMESTAMP_COL, (F.col("activity_type") == CART).alias("is_cart")
    )
    first_cart = F.min(F.when(F.col("is_cart"), F.col(TIMESTAMP_COL)))
    last_purchase = F.max(F.when(~F.col("is_cart"), F.col(TIMESTAMP_COL)))
    conversions = (
        salted_join(funnel_events, first_views, key_cols)
        .filter(
            F.col(TIMESTAMP_COL).between(F.col("start"), F.col("start") + F.lit(within))
        )
        .groupBy(*key_cols, "start")
        .agg(
            first_cart.isNotNull().alias("carted"),
            (last_purchase >= first_cart).alias("purchased"),
        )
    )
    stages = ("viewed", "carted", "purchased")
    return (
        first_views.withColumn("viewed", F.lit(True))
        .unionByName(conversions, allowMissingColumns=True)
        .groupBy(truncate_to_month("start").alias("month_start"))
        .agg(*[F.count_if(stage).alias(stage) for stage in stages])
        .select(
            format_month("month_start").alias("year_month"),
            *stages,
            ratio(F.col("purchased"), F.col("viewed")).alias("conversion_rate"),
        )
    )


def product_transitions(activity_df: DataFrame) -> DataFrame:
    """Count, as ``weight``, a user's consecutive views from product ``source`` to a different product ``target``.

    Views with the same timestamp are ordered by product id. Views for a hot user key are split into range slices,
    and transitions across slice boundaries are recovered from each slice's first and last view.
    """
    return _drop_self_transitions(_build_view_transitions(activity_df))


def _drop_self_transitions(transitions: DataFrame) -> DataFrame:
    return transitions.filter(F.col("source") != F.col("target"))


def _build_view_transitions(activity_df: DataFrame) -> DataFrame:
    """Like ``product_transitions``, but include self-transitions and each user's first view (null ``source``)."""
    sort_cols = ["user_id", TIMESTAMP_COL, "product_id"]
    view_events = views(activity_df, *sort_cols).select(*sort_cols)
    is_hot_key = build_hot_key_predicate(view_events, ["user_id"])
    if is_hot_key is None:
        transitions = _get_transitions_within_group(view_events, "user_id")
    else:
        sliced_views = assign_range_slices(
            view_events.filter(is_hot_key).distinct(), sort_cols
        )
        transitions = (
            _get_transitions_within_group(view_events.filter(~is_hot_key), "user_id")
            .unionByName(
                _get_transitions_within_group(sliced_views, "user_id", "slice")
            )
            .unionByName(_get_transitions_between_slices(sliced_views))
        )
    return transitions.groupBy("source", "target").agg(F.count("*").alias("weight"))


def _get_transitions_within_group(
    view_events: DataFrame, *partition_cols: str
) -> DataFrame:
    previous_product = F.lag("product_id").over(
        Window.partitionBy(*partition_cols).orderBy(TIMESTAMP_COL, "product_id")
    )
    return view_events.select(
        previous_product.alias("source"), F.col("product_id").alias("target")
    )


def _get_transitions_between_slices(sliced_views: DataFrame) -> DataFrame:
    sort_key = F.struct(TIMESTAMP_COL, "product_id")
    slice_bounds = sliced_views.groupBy("user_id", "slice").agg(
        F.min(sort_key)["product_id"].alias("target"),
        F.max(sort_key)["product_id"].alias("last"),
    )
    return slice_bounds.select(
        F.lag("last")
        .over(Window.partitionBy("user_id").orderBy("slice"))
        .alias("source"),
        "target",
    )


def product_view_rank(activity_df: DataFrame, damping: float = 0.85) -> DataFrame:
    """Return each viewed product's inbound and outbound transition counts and its PageRank in the transition graph.

    Unlike a viewer count, the score favours products that users navigate to from other products.
    """
    transitions = materialize(_build_view_transitions(activity_df))
    edges = _drop_self_transitions(transitions)
    nodes = transitions.selectExpr("target AS node").distinct()
    endpoint_weights = F.expr("stack(2, target, weight, 0L, source, 0L, weight)").alias(
        "node", "moves_in", "moves_out"
    )
    return (
        compute_pagerank(nodes, edges, damping)
        .unionByName(edges.select(endpoint_weights), allowMissingColumns=True)
        .groupBy(F.col("node").alias("product_id"))
        .agg(
            F.sum("moves_in").alias("moves_in"),
            F.sum("moves_out").alias("moves_out"),
            F.sum("share").alias("score"),
        )
        .fillna(0, ["moves_in", "moves_out"])
    )

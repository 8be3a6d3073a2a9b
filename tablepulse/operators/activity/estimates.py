"""Approximate user counts from HLL and Theta sketches, for when exact distinct counts are too expensive."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablepulse.functions.sketches import build_hll_sketch, build_theta_sketch
from tablepulse.functions.times import format_month, months_apart
from tablepulse.operators.activity.selection import (
    TIMESTAMP_COL,
    activity_month,
    filter_attributable,
    views,
)
from tablepulse.operators.ordering import top_k_by_row_number


def monthly_user_sketches(activity_df: DataFrame) -> DataFrame:
    """Return each month's exact ``activity_count`` and an HLL sketch of its ``users``. Only sketches are shuffled."""
    user_sketch = build_hll_sketch(F.col("user_id")).alias("users")
    return (
        filter_attributable(activity_df)
        .groupBy(activity_month())
        .agg(F.count("*").alias("activity_count"), user_sketch)
    )


def active_users_rollup(sketches: DataFrame) -> DataFrame:
    """Estimate active users per month, quarter, year and overall, using only ``monthly_user_sketches``."""
    year = F.regexp_replace(format_month("month_start"), "-[0-9]+$", "")
    periods = {
        "month": format_month("month_start"),
        "quarter": F.concat(year, F.lit("-Q"), F.quarter("month_start").cast("string")),
        "year": year,
        "all": F.lit("all"),
    }
    grains = [
        F.struct(F.lit(grain).alias("grain"), period.alias("period"))
        for grain, period in periods.items()
    ]
    return (
        sketches.select("activity_count", "users", F.inline(F.array(*grains)))
        .groupBy("grain", "period")
        .agg(
            F.sum("activity_count").alias("activity_count"),
            F.hll_sketch_estimate(F.hll_union_agg("users")).alias("approx_users"),
        )
    )


def monthly_overlap_sketches(activity_df: DataFrame) -> DataFrame:
    """Build a Theta sketch of each month's ``users``, which supports intersection across months."""
    return (
        filter_attributable(activity_df)
        .groupBy(activity_month())
        .agg(build_theta_sketch(F.col("user_id")).alias("users"))
    )


def returning_users(sketches: DataFrame) -> DataFrame:
    """Estimate the users shared by each pair of months, using only ``monthly_overlap_sketches``."""
    last_month = sketches.agg(F.max("month_start")).scalar()
    month_pairs = (
        sketches.select(F.col("month_start").alias("earlier"), last_month.alias("last"))
        .select(
            "earlier",
            F.explode(F.sequence("earlier", "last", F.expr("INTERVAL 1 MONTH"))).alias(
                "later"
            ),
        )
        .filter(F.col("earlier") < F.col("later"))
        .join(
            sketches.selectExpr("month_start AS later", "users AS later_users"), "later"
        )
        .join(
            sketches.selectExpr("month_start AS earlier", "users AS earlier_users"),
            "earlier",
        )
    )
    return month_pairs.select(
        format_month("earlier").alias("earlier_month"),
        format_month("later").alias("later_month"),
        months_apart("earlier", "later").alias("months_apart"),
        F.theta_sketch_estimate(
            F.theta_intersection("earlier_users", "later_users")
        ).alias("approx_shared_users"),
    )


def approx_top_products(activity_df: DataFrame, k: int = 3) -> DataFrame:
    """Return each month's top ``k`` products by estimated viewers, without shuffling a hot product's viewer ids."""
    viewer_counts = (
        views(activity_df, "user_id", "product_id", TIMESTAMP_COL)
        .groupBy(activity_month(), "product_id")
        .agg(
            F.hll_sketch_estimate(build_hll_sketch(F.col("user_id"))).alias(
                "approx_viewers"
            )
        )
    )
    top_products = top_k_by_row_number(
        viewer_counts, ["month_start"], [F.desc("approx_viewers"), "product_id"], k
    )
    return top_products.select(
        format_month("month_start").alias("year_month"),
        "place",
        "product_id",
        "approx_viewers",
    )

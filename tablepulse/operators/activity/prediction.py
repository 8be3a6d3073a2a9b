"""Retention prediction for new users."""

from __future__ import annotations

from datetime import date

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablepulse.functions.times import format_month, months_apart
from tablepulse.operators.activity.retention import with_lifecycle
from tablepulse.operators.activity.selection import (
    TIMESTAMP_COL,
    activity_month,
    filter_attributable,
)
from tablepulse.runtime import materialize
from tablepulse.sources.activity import CART, PURCHASE

_FEATURE_COLUMNS = ("activities", "active_days", "carts", "purchases", "idle_days")
_HALF_LIFE_MONTHS = 12


def _build_first_month_features(activity_df: DataFrame) -> DataFrame:
    """Build each user's first-month features, including idle days at month end, and the ``retained`` label."""
    return (
        filter_attributable(activity_df)
        .groupBy("user_id", activity_month())
        .agg(
            F.count("*").alias("activities"),
            F.expr(
                f"bit_count(bit_or(shiftleft(1L, dayofmonth({TIMESTAMP_COL}))))"
            ).alias("active_days"),
            F.count_if(F.col("activity_type") == CART).alias("carts"),
            F.count_if(F.col("activity_type") == PURCHASE).alias("purchases"),
            F.to_date(F.max(TIMESTAMP_COL)).alias("last_day"),
        )
        .withColumn("idle_days", F.datediff(F.last_day("month_start"), "last_day"))
        .transform(with_lifecycle)
        .filter("is_new")
        .select("user_id", "month_start", *_FEATURE_COLUMNS, "retained")
    )


def _fit_retention_probability(training_df: DataFrame, cutoff: date) -> Column:
    """Fit a logistic regression and return the retention probability as a column expression.

    Users with identical features and label are merged into one weighted example. Older cohorts are down-weighted.
    """
    features = [F.log1p(name) for name in _FEATURE_COLUMNS]
    recency_weight = F.pow(
        0.5,
        F.least(
            months_apart("month_start", F.lit(cutoff)) / _HALF_LIFE_MONTHS, F.lit(20.0)
        ),
    )
    examples = training_df.groupBy(*_FEATURE_COLUMNS, "retained").agg(
        F.sum(recency_weight).alias("weight")
    )
    user_count, retained_count = training_df.agg(
        F.count("*"), F.count_if("retained")
    ).first()
    if retained_count in (0, user_count):
        return F.lit((retained_count + 1) / (user_count + 2))
    feature_vector = array_to_vector(F.array(*features)).alias("features")
    label = F.col("retained").cast("int").alias("label")
    estimator = LogisticRegression(
        weightCol="weight", regParam=0.001, maxIter=30, tol=1e-4
    )
    model = estimator.fit(examples.select(feature_vector, label, "weight"))
    terms = [
        feature * weight
        for feature, weight in zip(features, model.coefficients.toArray().tolist())
    ]
    return 1 / (1 + F.exp(-sum(terms, F.lit(model.intercept))))


def retention_prediction(activity_df: DataFrame, first_scored_month: date) -> DataFrame:
    """Predict the next-month retention probability of each user first seen in or after ``first_scored_month``.

    A logistic regression is trained on the earlier cohorts. Its features come from a user's first month only, so
    the score is available as soon as that month ends.
    """
    user_features = materialize(_build_first_month_features(activity_df))
    is_scored = F.col("month_start") >= first_scored_month.replace(day=1)
    probability = _fit_retention_probability(
        user_features.filter(~is_scored), first_scored_month
    )
    return user_features.filter(is_scored).select(
        "user_id",
        format_month("month_start").alias("cohort_month"),
        F.col("activities").alias("first_month_activities"),
        probability.alias("return_probability"),
    )

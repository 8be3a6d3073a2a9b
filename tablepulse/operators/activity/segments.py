"""K-means user segmentation by activity frequency and type."""

from __future__ import annotations

from functools import partial

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablepulse.operators.activity.selection import activity_month, having
from tablepulse.operators.anomalies.numeric import (
    build_baseline_table,
    collect_baselines,
)
from tablepulse.runtime import run_concurrently, materialize
from tablepulse.sources.activity import CART, LOGIN, PURCHASE, VIEW

_ACTIVITY_TYPE_BY_COLUMN = {
    "logins": LOGIN,
    "views": VIEW,
    "carts": CART,
    "purchases": PURCHASE,
}
_FEATURE_COLUMNS = ("active_months", *_ACTIVITY_TYPE_BY_COLUMN)


def user_profiles(log: DataFrame) -> DataFrame:
    """Count each user's active months, logins, views, carts and purchases."""
    return (
        having(log, "user_id")
        .groupBy("user_id", activity_month())
        .agg(
            *[
                F.count_if(F.col("activity_type") == activity_type).alias(name)
                for name, activity_type in _ACTIVITY_TYPE_BY_COLUMN.items()
            ]
        )
        .groupBy("user_id")
        .agg(
            F.count("month_start").alias("active_months"),
            *[F.sum(name).alias(name) for name in _ACTIVITY_TYPE_BY_COLUMN],
        )
    )


def _standardise_features(profiles: DataFrame) -> list[Column]:
    """Return the log-transformed, standardised features, omitting those with zero variance."""
    log_features = profiles.select(
        *[F.log1p(name).alias(name) for name in _FEATURE_COLUMNS]
    )
    baselines = collect_baselines(build_baseline_table(log_features, _FEATURE_COLUMNS))
    return [
        (F.log1p(name) - baseline.center) / baseline.deviation
        for name, baseline in baselines.items()
    ]


def _fit_kmeans(points: DataFrame, k: int, seed: int) -> KMeansModel:
    # k-means|| finds small, distant clusters; random initialisation avoids wasting a center on a single outlier.
    init_mode = "random" if seed % 2 else "k-means||"
    return KMeans(
        k=k, weightCol="count", initMode=init_mode, seed=seed, maxIter=100, tol=1e-3
    ).fit(points)


def _model_selection_key(model: KMeansModel) -> tuple[int, float]:
    return (
        -sum(size > 0 for size in model.summary.clusterSizes),
        model.summary.trainingCost,
    )


def user_segments(log: DataFrame, k: int = 4, restarts: int = 4) -> DataFrame:
    """Return ``user_profiles`` with a k-means ``segment``, numbered from 0 in ascending order of activity.

    Identical profiles are deduplicated into one weighted point, so iterations run over far fewer rows than there
    are users. The best of ``restarts`` fits is kept.
    """
    profiles = materialize(user_profiles(log))
    features = _standardise_features(profiles)
    if not features:
        return profiles.withColumn("segment", F.lit(0))
    distinct_profiles = materialize(profiles.groupBy(*_FEATURE_COLUMNS).count())
    points = distinct_profiles.select(
        array_to_vector(F.array(*features)).alias("features"), "count"
    )
    models = run_concurrently(
        log.sparkSession,
        *[partial(_fit_kmeans, points, k, seed) for seed in range(restarts)],
    )
    centers = sorted(
        (
            center.tolist()
            for center in min(models, key=_model_selection_key).clusterCenters()
        ),
        key=sum,
    )
    distances = F.array(
        *[
            sum(
                F.pow(feature - center_value, 2)
                for feature, center_value in zip(features, center)
            )
            for center in centers
        ]
    )
    nearest_center = F.array_position("distances", F.array_min("distances")) - 1
    return profiles.withColumn("distances", distances).select(
        "user_id", *_FEATURE_COLUMNS, nearest_center.cast("int").alias("segment")
    )

"""Evaluate the ML queries against simple baselines, using held-out data for the predictive models."""

from collections import Counter, defaultdict
from itertools import islice

import numpy as np
import pandas as pd
import pytest

from tablepulse.queries import models
from tablepulse.queries.shop_sql import KNOWN_ACTIVITY
from tests.compare import run_sql


def area_under_roc(scores, labels):
    positives = labels.sum()
    negatives = (~labels).sum()
    return (scores.rank()[labels].sum() - positives * (positives + 1) / 2) / (
        positives * negatives
    )


def test_retention_predictions_are_near_baseline_auc_and_calibrated(
    spark, largest_data_dir
):
    columns, rows = run_sql(
        largest_data_dir,
        f"""WITH months AS (
            SELECT user_id, date_trunc('month', activity_timestamp) AS month, count(*) AS n
            FROM {KNOWN_ACTIVITY} GROUP BY ALL)
        SELECT user_id, strftime(min(month), '%Y-%m') AS cohort_month, arg_min(n, month) AS first_month_activities,
               list_contains(list(month), min(month) + INTERVAL 1 MONTH) AS retained
        FROM months GROUP BY 1 HAVING cohort_month >= '2023-12'""",
    )
    predictions = models.retention_prediction(spark, largest_data_dir).toPandas()
    labeled = predictions.merge(pd.DataFrame(rows, columns=columns))
    assert len(labeled) == len(predictions) == len(rows)
    assert labeled.return_probability.between(0, 1).all()
    mature_cohorts = labeled[labeled.cohort_month <= "2024-02"]
    baseline_auc = area_under_roc(
        mature_cohorts.first_month_activities, mature_cohorts.retained
    )
    assert (
        area_under_roc(mature_cohorts.return_probability, mature_cohorts.retained)
        >= baseline_auc - 0.05
    )
    assert mature_cohorts.return_probability.mean() == pytest.approx(
        mature_cohorts.retained.mean(), abs=0.05
    )


def test_recommendations_outperform_popularity_baseline(spark, largest_data_dir):
    train_views = defaultdict(set)
    test_views = set()
    recommendations = defaultdict(list)
    for user, product, is_train in run_sql(
        largest_data_dir,
        f"""SELECT DISTINCT user_id, product_id, activity_timestamp < '2024-01-01' FROM {KNOWN_ACTIVITY}
        WHERE activity_type = 'view_product' AND product_id IS NOT NULL""",
    )[1]:
        if is_train:
            train_views[user].add(product)
        else:
            test_views.add((user, product))
    viewer_counts = Counter(
        product for products in train_views.values() for product in products
    )
    popular_products = sorted(
        viewer_counts, key=lambda product: (-viewer_counts[product], product)
    )
    for row in sorted(
        models.product_recommendations(spark, largest_data_dir).collect()
    ):
        recommendations[row.user_id].append(row)

    assert recommendations.keys() == train_views.keys()
    hits = baseline_hits = 0
    for user, rows in recommendations.items():
        assert [row.place for row in rows] == [1, 2, 3]
        assert rows[0].score >= rows[1].score >= rows[2].score
        assert (
            len(
                {row.product_id for row in rows if row.product_id in viewer_counts}
                - train_views[user]
            )
            == 3
        )
        hits += sum((user, row.product_id) in test_views for row in rows)
        unseen = (
            product for product in popular_products if product not in train_views[user]
        )
        baseline_hits += sum(
            (user, product) in test_views for product in islice(unseen, 3)
        )
    assert hits > baseline_hits


def squared_distances(points, centers):
    return np.square(points[:, None] - centers).sum(axis=2)


def compute_centroids(points, segments):
    return np.array(
        [points[segments == segment].mean(axis=0) for segment in np.unique(segments)]
    )


def reference_k_means_cost(points, seed):
    centers = np.random.default_rng(seed).choice(points, 4)
    for _ in range(50):
        centers = compute_centroids(
            points, squared_distances(points, centers).argmin(axis=1)
        )
    return squared_distances(points, centers).min(axis=1).sum()


def test_segments_converge_near_best_reference_k_means_cost(spark, largest_data_dir):
    users = models.user_segments(spark, largest_data_dir).toPandas()
    [(distinct_users,)] = run_sql(
        largest_data_dir, "SELECT count(DISTINCT user_id) FROM user_activity_log"
    )[1]
    assert len(users) == users.user_id.nunique() == distinct_users
    log_features = np.log1p(
        users[["active_months", "logins", "views", "carts", "purchases"]]
    )
    points = ((log_features - log_features.mean()) / log_features.std()).to_numpy()
    segments = users.segment.to_numpy()
    distances = squared_distances(points, compute_centroids(points, segments))
    assert set(segments) == {0, 1, 2, 3}
    assert (distances.argmin(axis=1) == segments).mean() >= 0.99
    best_cost = min(reference_k_means_cost(points, seed) for seed in range(10))
    assert distances[np.arange(len(points)), segments].sum() <= 1.1 * best_cost


def test_forecast_outperforms_trailing_four_week_mean(spark, largest_data_dir):
    _, depot_means = run_sql(
        largest_data_dir,
        """SELECT depot_code, count_if(shipped_at >= DATE '2024-05-01' - 28) / 28 FROM shipments
        WHERE depot_code IS NOT NULL AND shipped_at < '2024-05-01' GROUP BY 1""",
    )
    _, rows = run_sql(
        largest_data_dir,
        "SELECT depot_code, shipped_at::DATE, count(*) FROM shipments GROUP BY ALL",
    )
    volumes = {(depot, day): count for depot, day, count in rows}
    forecast = models.daily_volume_forecast(spark, largest_data_dir).toPandas()
    assert len(forecast) == 31 * len(depot_means)
    assert forecast.actual_rows.tolist() == [
        volumes.get(key, 0) for key in zip(forecast.depot_code, forecast.ship_date)
    ]
    errors = forecast.actual_rows - forecast.expected_rows
    assert (forecast.flagged == (errors.abs() > forecast.expected_rows / 2)).all()
    assert (
        np.square(errors).sum()
        < np.square(
            forecast.actual_rows - forecast.depot_code.map(dict(depot_means))
        ).sum()
    )

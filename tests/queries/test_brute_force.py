"""Compare queries whose exact results cannot be expressed in SQL against single-node reference implementations."""

from collections import Counter
from dataclasses import replace
from itertools import pairwise

import numpy as np

from tablepulse.queries import (
    checks,
    checks_sql,
    diagnostics,
    jobs,
    models,
    products,
    shop_sql,
)
from tablepulse.queries.shop_sql import KNOWN_ACTIVITY, SHIPMENTS
from tests.compare import assert_rows, collect_sorted_rows, run_sql


def all_finite_predicate(columns):
    return " AND ".join(f"isfinite({column}::DOUBLE)" for column in columns)


def test_view_rank_matches_exact_pagerank(spark, data_dir):
    _, views = run_sql(
        data_dir,
        f"""SELECT user_id, product_id FROM {KNOWN_ACTIVITY}
        WHERE activity_type = 'view_product' AND product_id IS NOT NULL ORDER BY 1, activity_timestamp, 2""",
    )
    index = {product: i for i, product in enumerate({product for _, product in views})}
    transitions = np.zeros((len(index), len(index)), dtype=int)
    for (user, source), (next_user, target) in pairwise(views):
        transitions[index[source], index[target]] += (
            user == next_user and source != target
        )
    weights = np.where(transitions.any(axis=1, keepdims=True), transitions, 1)
    probabilities = weights / weights.sum(axis=1, keepdims=True)
    scores = np.linalg.solve(
        np.eye(len(index)) - 0.85 * probabilities.T,
        np.full(len(index), 0.15 / len(index)),
    )
    expected = zip(
        index,
        transitions.sum(axis=0).tolist(),
        transitions.sum(axis=1).tolist(),
        scores.tolist(),
    )
    assert_rows(products.product_view_rank(spark, data_dir), expected, tolerance=2e-8)


def test_iterated_outliers_match_sigma_clipping(spark, data_dir):
    expected = []
    query = f"SELECT column_name, list(value) FROM ({shop_sql.unpivot_finite_sql(SHIPMENTS)}) GROUP BY 1"
    for name, values in run_sql(data_dir, query)[1]:
        inliers, rounds = np.array(values), 0
        while (
            is_outlier := np.abs(inliers - inliers.mean()) > 3 * inliers.std(ddof=1)
        ).any():
            inliers, rounds = inliers[~is_outlier], rounds + 1
        expected.append(
            (
                name,
                rounds,
                len(inliers),
                len(values) - len(inliers),
                inliers.mean(),
                inliers.std(ddof=1),
            )
        )
    assert_rows(diagnostics.iterated_zscore_outliers(spark, data_dir), expected)


def test_multivariate_outliers_match_squared_mahalanobis_distance(spark, data_dir):
    _, readings = run_sql(
        data_dir,
        f"""SELECT reading_id, read_at, depot_code, {", ".join(models.TEMPERATURES)} FROM depot_readings
        WHERE {all_finite_predicate(models.TEMPERATURES)}""",
    )
    points = np.array([reading[3:] for reading in readings])
    centered = points - points.mean(axis=0)
    distances = (centered @ np.linalg.inv(np.cov(points.T)) * centered).sum(axis=1)
    expected = [
        (*reading[:3], distance)
        for reading, distance in zip(readings, distances)
        if distance > 51.18
    ]
    assert expected
    assert_rows(models.multivariate_outliers(spark, data_dir), expected)


def test_charge_outliers_match_least_squares(spark, data_dir):
    columns = ["charge", "weight_kg", "distance_km", "parcel_count"]
    query = f"SELECT shipment_id, shipped_at, {', '.join(columns)}, 1 FROM shipments WHERE {all_finite_predicate(columns)}"
    _, rows = run_sql(data_dir, query)
    charges = np.array([float(row[2]) for row in rows])
    features = np.array([row[3:] for row in rows])
    fitted = features @ np.linalg.lstsq(features, charges, rcond=None)[0]
    zscores = (charges - fitted) / (charges - fitted).std(ddof=1)
    expected = [
        (*row[:3], fit, zscore)
        for row, fit, zscore in zip(rows, fitted, zscores)
        if abs(zscore) > 3
    ]
    assert expected
    assert_rows(models.expected_value_outliers(spark, data_dir), expected)


def test_each_column_is_listed_with_its_check_family(spark, data_dir):
    checks_df = checks.column_checks(spark, data_dir)
    assert Counter(row.table_name for row in checks_df.collect()) == {
        "shipments": 20,
        "depot_readings": 86,
        "stock_counts": 6,
    }
    families = {
        "numeric": SHIPMENTS.numbers,
        "categorical": SHIPMENTS.strings,
        "temporal": SHIPMENTS.dates + SHIPMENTS.zoned,
        "none": ("is_signed", "handling_tags", "box_size"),
    }
    expected = [
        (column, family) for family, columns in families.items() for column in columns
    ]
    assert_rows(
        checks_df.filter("table_name = 'shipments'").select(
            "column_name", "check_family"
        ),
        expected,
    )


def test_valid_requests_count_anomalies_for_requested_column_and_date(spark, data_dir):
    log = replace(
        shop_sql.ACTIVITY_LOG,
        strings=(*shop_sql.ACTIVITY_LOG.strings, "activity_details"),
    )
    layouts = {
        layout.relation: layout
        for layout in (SHIPMENTS, shop_sql.DEPOT_READINGS, shop_sql.STOCK_COUNTS, log)
    }
    query = "SELECT request_id, lower(table_name), lower(datetime_column), requested_at::DATE FROM scan_requests"
    expected = {}
    for request_id, name, time_col, day in run_sql(data_dir, query)[1]:
        time_cols = (
            {layouts[name].time, *layouts[name].dates} if name in layouts else set()
        )
        expected[request_id] = None
        if time_col in time_cols:
            sql = checks_sql.findings(
                replace(
                    layouts[name], time=time_col, dates=tuple(time_cols - {time_col})
                ),
                str(day),
            )
            [(expected[request_id],)] = run_sql(
                data_dir, f"SELECT count(*) FROM ({sql})"
            )[1]
    assert (
        dict(
            collect_sorted_rows(
                jobs.anomaly_run_requests(spark, data_dir),
                "request_id",
                "anomaly_count",
            )
        )
        == expected
    )

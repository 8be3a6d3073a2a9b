import math
from datetime import date, timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F

from tablepulse.operators.anomalies.forecast import daily_volume_forecast
from tablepulse.operators.anomalies.multivariate import (
    expected_value_outliers,
    multivariate_outliers,
)
from tablepulse.operators.anomalies.unusual_rows import unusual_rows
from tablepulse.operators.joins import BROADCAST_BYTES_SETTING
from tests.compare import assert_rows, count_shuffled_rows
from tests.samples import table

MAY = date(2024, 5, 1)


@pytest.fixture
def points():
    """Return three correlated columns with a multivariate outlier in row 0."""
    rng = np.random.default_rng(4)
    values = rng.normal(size=(300, 1)) + 0.1 * rng.normal(size=(300, 3))
    values[0] = [1, 1, -1]
    return values


def make_points_df(spark, points):
    invalid_rows = [
        (-1, 50.0, None, 0.0),
        (-2, math.nan, 50.0, 0.0),
        (-3, 0.0, 0.0, math.inf),
    ]
    rows = [(index, *point) for index, point in enumerate(points.tolist())]
    return table(
        spark, rows + invalid_rows, "id int, a double, b double, c double"
    ).repartition(3)


def test_mahalanobis_distance_ignores_scale_and_zero_variance_directions(spark, points):
    centered = points - points.mean(axis=0)
    distances = np.einsum(
        "ij,jk,ik->i", centered, np.linalg.inv(np.cov(points.T)), centered
    )
    df = make_points_df(spark, points).selectExpr(
        "id", "a * 1e9 + 1e10 AS a", "b * 1e-9 AS b", "c", "0.1D AS d", "2 * c AS e"
    )
    outliers_df = multivariate_outliers(df, list("abcde"), limit=9).select(
        "id", "squared_distance"
    )
    assert_rows(
        outliers_df,
        [
            (index, distance)
            for index, distance in enumerate(distances.tolist())
            if distance > 9
        ],
    )
    assert distances.argmax() == 0


def test_residuals_match_least_squares_with_duplicate_feature(spark, points):
    design_matrix = np.column_stack([points[:, :2], np.ones(len(points))])
    fitted = design_matrix @ np.linalg.lstsq(design_matrix, points[:, 2])[0]
    zscores = (points[:, 2] - fitted) / np.std(points[:, 2] - fitted, ddof=1)
    outliers_df = expected_value_outliers(
        make_points_df(spark, points).withColumn("again", F.col("a")),
        "c",
        ["a", "b", "again"],
        1.5,
    )
    expected = [
        row
        for row in zip(range(len(points)), fitted.tolist(), zscores.tolist())
        if abs(row[2]) > 1.5
    ]
    assert_rows(outliers_df.select("id", "expected", "zscore"), expected)


def test_no_outliers_for_perfect_fit_or_insufficient_rows(spark, points):
    df = make_points_df(spark, points)
    for target_expr in ("0.3 * a - 0.7 * b + 1e6", "0.1D"):
        assert expected_value_outliers(
            df.withColumn("c", F.expr(target_expr)), "c", ["a", "b"], threshold=1
        ).isEmpty()
    assert expected_value_outliers(
        make_points_df(spark, points[:3]), "c", ["a", "b"], threshold=0
    ).isEmpty()
    assert multivariate_outliers(
        make_points_df(spark, points[:1]), list("abc"), limit=0
    ).isEmpty()


def make_deliveries_df(spark, get_row_count):
    days = [MAY + timedelta(offset) for offset in range(-140, 14)]
    rows = [
        (depot, day)
        for day in days
        for depot in ("north", "south")
        for _ in range(get_row_count(depot, day))
    ]
    return table(
        spark,
        [*rows, (None, MAY), ("north", None), ("opened later", MAY)],
        "depot string, day date",
    )


def baseline_row_count(_depot, day):
    return 0 if day.weekday() == 6 else 20


def test_forecast_learns_weekly_seasonality_despite_outage_without_future_leakage(
    spark,
):
    def get_row_count(depot, day):
        is_outage = date(2024, 3, 1) <= day <= date(2024, 3, 14)
        return (
            0
            if is_outage
            else {("north", MAY): 31, ("south", MAY): 29}.get(
                (depot, day), baseline_row_count(depot, day)
            )
        )

    forecast = daily_volume_forecast(
        make_deliveries_df(spark, get_row_count), "day", "depot", MAY, 14
    ).collect()
    assert len(forecast) == 28
    assert all(
        row.expected_rows == pytest.approx(baseline_row_count(row.depot, row.day))
        for row in forecast
    )
    assert [(row.depot, row.day) for row in forecast if row.flagged] == [("north", MAY)]


def test_forecast_adapts_to_volume_shift_between_groups(spark):
    def get_row_count(depot, day):
        return baseline_row_count(depot, day) * (
            1 if day < date(2024, 4, 1) else {"north": 2, "south": 0}[depot]
        )

    forecast = daily_volume_forecast(
        make_deliveries_df(spark, get_row_count), "day", "depot", MAY, 1
    ).collect()
    assert {row.depot: round(row.expected_rows) for row in forecast} == {
        "north": 40,
        "south": 0,
    }


def test_rare_combinations_of_common_values_rank_first(spark):
    rng = np.random.default_rng(5)

    def make_parcel(number, service, **overrides):
        sent = date(2024, 1, 1) + timedelta(int(rng.integers(100)))
        fee, days, insured, tags = {
            "economy": (5.0, 6, None, []),
            "express": (20.0, 1, True, ["fast"]),
        }[service]
        fields = {
            "fee": fee,
            "days": days,
            "insured": insured,
            "tags": tags,
        } | overrides
        size = {"length": int(rng.integers(3))}
        due = sent + timedelta(fields["days"])
        return (
            number,
            sent,
            f"code{number}",
            service,
            fields["fee"],
            due,
            fields["insured"],
            fields["tags"],
            size,
        )

    anomalous_rows = [
        make_parcel(-1, "express", fee=5.0),
        make_parcel(-2, "economy", days=1),
        make_parcel(-3, "express", insured=None),
    ]
    rows = anomalous_rows + [
        make_parcel(number, ("economy", "express")[number % 2])
        for number in range(3000)
    ]
    schema = (
        "number int, sent date, code string, service string, fee double, due date, insured boolean,"
        " tags array<string>, size struct<length: int>"
    )
    parcels_df = table(spark, rows, schema).drop("number")
    ranked_rows = (
        unusual_rows(parcels_df, "sent", keep=["code"])
        .orderBy("anomaly_rank")
        .collect()
    )
    assert len(ranked_rows) == len(rows) and ranked_rows[0].anomaly_rank == 1
    flagged_cols = {
        row.code: {row.unusual_column, row.given_column} for row in ranked_rows[:3]
    }
    assert (
        "fee" in flagged_cols["code-1"]
        and "due" in flagged_cols["code-2"]
        and "insured" in flagged_cols["code-3"]
    )


@pytest.mark.parametrize("codes", [100, 5000])
def test_high_cardinality_code_mismatch_and_rare_tag_rank_first(spark, codes):
    df = spark.range(30_002).selectExpr(
        "string(id) AS name",
        "DATE '2024-01-01' AS day",
        f"concat('shop', id % {codes}) AS shop",
        f"concat('till', (id + int(id = 30000)) % {codes}) AS till",
        "array(IF(id = 30001, 'radioactive', string(pmod(hash(id), 30))), string(pmod(hash(-id), 1000) + 30)) AS tags",
    )
    first, second = (
        unusual_rows(df, "day", keep=["name"]).orderBy("anomaly_rank").take(2)
    )
    flagged_cols = {
        row.name: {row.unusual_column, row.given_column} for row in (first, second)
    }
    assert flagged_cols == {"30000": {"shop", "till"}, "30001": {"tags[]", None}}


def test_identifier_column_does_not_force_shuffle_of_all_cells(
    spark, configure, monkeypatch
):
    flag_exprs = [f"pmod(hash(id, {n}), 3) = 0 AS flag_{n}" for n in range(24)]
    df = spark.range(2000, numPartitions=1).selectExpr(
        "string(id) AS name", "DATE '2024-01-01' AS day", *flag_exprs
    )
    expected = unusual_rows(df, "day", keep=["name"]).collect()
    configure(BROADCAST_BYTES_SETTING, 50_000)
    monkeypatch.setattr(
        "tablepulse.operators.anomalies.unusual_rows._COMMON_SHARE", 1e-3, raising=False
    )
    assert (
        count_shuffled_rows(
            spark, lambda: assert_rows(unusual_rows(df, "day", keep=["name"]), expected)
        )
        < 2000 * 24
    )

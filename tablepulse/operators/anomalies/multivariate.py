"""Multivariate outlier detection for rows whose values are anomalous in combination, even if normal individually."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tablepulse.functions.columns import column, quoted
from tablepulse.functions.moments import beyond
from tablepulse.operators.anomalies.watched import NUMERIC, get_columns_by_family

# Correlation matrix eigenvalues and relative residuals below these tolerances are floating-point noise.
_VARIANCE_TOLERANCE = 1e-12
_RESIDUAL_TOLERANCE = 1e-13


@dataclass(frozen=True)
class _Covariance:
    rows: int
    means: np.ndarray
    matrix: np.ndarray


def _filter_finite_rows(df: DataFrame, col_names: Sequence[str]) -> DataFrame:
    return df.filter(
        " AND ".join(
            f"abs(double({quoted(name)})) < double('Infinity')" for name in col_names
        )
    )


def _build_feature_array(col_names: Sequence[str]) -> Column:
    return F.expr(
        f"array({', '.join(f'double({quoted(name)})' for name in col_names)})"
    )


def _compute_partition_moments(df: DataFrame, col_names: Sequence[str]) -> DataFrame:
    """Compute the row count, both column means and the co-moment per input partition and covariance matrix ``cell``.

    One matrix product per batch is far cheaper than a separate aggregate for each column pair.
    """
    num_cols = len(col_names)

    def accumulate_moments(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        count = 0
        means = np.zeros(num_cols)
        comoments = np.zeros((num_cols, num_cols))
        for batch in filter(len, batches):
            values = batch.column(0).flatten().to_numpy().reshape(-1, num_cols)
            batch_means = values[0] + (values - values[0]).mean(axis=0)
            centered = values - batch_means
            delta = batch_means - means
            batch_weight = len(values) / (count + len(values))
            comoments += np.einsum("ij,ik->jk", centered, centered) + np.outer(
                delta * count * batch_weight, delta
            )
            count = count + len(values)
            means = means + delta * batch_weight
        if count:
            arrays = [
                np.arange(num_cols**2),
                np.full(num_cols**2, count),
                means.repeat(num_cols),
                np.tile(means, num_cols),
            ]
            yield pa.record_batch(
                [*arrays, comoments.ravel()], ["cell", "n", "one", "other", "products"]
            )

    schema = "cell bigint, n bigint, one double, other double, products double"
    return df.select(_build_feature_array(col_names).alias("vector")).mapInArrow(
        accumulate_moments, schema
    )


def _fit_covariance(df: DataFrame, col_names: Sequence[str]) -> _Covariance:
    """Merge per-partition moments into a sample covariance matrix. Constant columns have exactly zero covariance."""
    num_cols = len(col_names)
    count = F.col("n")
    cell_window = Window.partitionBy("cell")
    mean, other_mean = (
        F.sum(count * F.col(mean_col)).over(cell_window) / F.col("rows")
        for mean_col in ("one", "other")
    )
    cells = sorted(
        _compute_partition_moments(df, col_names)
        .withColumn("rows", F.sum(count).over(cell_window))
        .withColumns({"mean": mean, "other_mean": other_mean})
        .groupBy("cell", "rows", "mean")
        .agg(
            F.expr("sum(products + n * (one - mean) * (other - other_mean)) AS pooled"),
            F.expr("max(products) > 0 OR min(one) < max(one) AS varies"),
        )
        .collect()
    )
    if not cells or cells[0].rows < 2:
        return _Covariance(0, np.zeros(num_cols), np.zeros((num_cols, num_cols)))
    diagonal = cells[:: num_cols + 1]
    has_variance = np.array([cell.varies for cell in diagonal])
    covariance = np.array([cell.pooled / (cell.rows - 1) for cell in cells]).reshape(
        num_cols, num_cols
    )
    means = np.array([cell.mean for cell in diagonal])
    return _Covariance(
        cells[0].rows,
        means,
        np.where(np.outer(has_variance, has_variance), covariance, 0.0),
    )


def _compute_whitening_matrix(covariance: np.ndarray) -> np.ndarray:
    """Return a matrix mapping centered rows to uncorrelated unit-variance components, dropping degenerate ones.

    It is derived from the correlation matrix, so column scales do not affect which components are retained.
    """
    std_devs = np.sqrt(np.diag(covariance))
    scale = np.divide(1.0, std_devs, out=np.zeros_like(std_devs), where=std_devs > 0)
    eigenvalues, eigenvectors = np.linalg.eigh(
        np.nan_to_num(covariance * np.outer(scale, scale))
    )
    has_variance = eigenvalues > _VARIANCE_TOLERANCE
    return (
        scale[:, None]
        * eigenvectors[:, has_variance]
        / np.sqrt(eigenvalues[has_variance])
    )


def multivariate_outliers(
    df: DataFrame, cols: Sequence[str], limit: float
) -> DataFrame:
    """Return rows whose squared Mahalanobis distance over ``cols`` exceeds ``limit``, adding ``squared_distance``.

    Only rows whose ``cols`` are all finite are fitted and scored. For normally distributed data the squared distance
    is chi-squared with one degree of freedom per column; use that distribution to choose ``limit``.
    """
    col_names = get_columns_by_family(df, NUMERIC, cols)
    finite_df = _filter_finite_rows(df, col_names)
    fit = _fit_covariance(finite_df, col_names)
    means = fit.means
    whitening = _compute_whitening_matrix(fit.matrix)

    @F.arrow_udf("double")
    def squared_distance(vectors: pa.Array) -> pa.Array:
        centered = vectors.flatten().to_numpy().reshape(-1, len(means)) - means
        return pa.array(
            np.square(np.einsum("ij,jk->ik", centered, whitening)).sum(axis=1)
        )

    # The UDF is marked non-deterministic only to stop the filter from evaluating it a second time.
    scored_df = finite_df.withColumn(
        "squared_distance",
        squared_distance.asNondeterministic()(_build_feature_array(col_names)),
    )
    return scored_df.filter(F.col("squared_distance") > limit)


def expected_value_outliers(
    df: DataFrame, target_col: str, feature_cols: Sequence[str], threshold: float = 3
) -> DataFrame:
    """Return residual outliers of a least-squares fit of the target on the features, with ``expected`` and ``zscore``.

    The z-score is the residual divided by the sample standard deviation of all residuals. Only rows whose target and
    features are all finite are used. A perfect fit, or one with no more rows than coefficients, has no outliers.
    """
    feature_names = get_columns_by_family(df, NUMERIC, feature_cols)
    col_names = [*feature_names, *get_columns_by_family(df, NUMERIC, [target_col])]
    finite_df = _filter_finite_rows(df, col_names)
    fit = _fit_covariance(finite_df, col_names)
    whitening = _compute_whitening_matrix(fit.matrix[:-1, :-1])
    slopes = whitening @ whitening.T @ fit.matrix[:-1, -1]
    expected = F.lit(float(fit.means[-1]))
    for name, mean, slope in zip(feature_names, fit.means.tolist(), slopes.tolist()):
        expected += (column(name).cast("double") - mean) * slope
    fitted_df = finite_df.withColumn("expected", expected)
    residual = column(col_names[-1]).cast("double") - F.col("expected")
    std_dev = fitted_df.agg(F.stddev_samp(residual)).first()[0]
    term_magnitude = np.abs([*slopes, 1]) @ (
        np.abs(fit.means) + np.sqrt(np.diag(fit.matrix))
    )
    if fit.rows <= len(col_names) or not std_dev > _RESIDUAL_TOLERANCE * term_magnitude:
        std_dev = None
    std_dev_lit = F.lit(std_dev).cast("double")
    return fitted_df.filter(
        beyond(residual, F.lit(0.0), std_dev_lit, threshold)
    ).withColumn("zscore", residual / std_dev_lit)

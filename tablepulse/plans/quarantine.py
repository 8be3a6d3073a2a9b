"""Quarantine anomalous rows and cells in separate tables for manual review."""

from __future__ import annotations

from datetime import date
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablepulse.operators.anomalies.findings import Thresholds
from tablepulse.operators.anomalies.robust import (
    iterated_zscore_outliers,
    median_outliers,
)
from tablepulse.operators.anomalies.scan import flag_rows
from tablepulse.sources.warehouse import Warehouse


class QuarantineResult(NamedTuple):
    """The accepted and quarantined tables, read back after writing. Together they contain exactly the input rows."""

    accepted: DataFrame
    quarantined: DataFrame


def quarantine_rows(
    warehouse: Warehouse,
    df: DataFrame,
    table_name: str,
    datetime_col: str,
    as_of: date | None = None,
    thresholds: Thresholds = Thresholds(),
) -> QuarantineResult:
    """Save the rows that pass the cell checks to ``<table>_accepted`` and the rest to ``<table>_quarantined``."""
    flagged = flag_rows(df, datetime_col, as_of, thresholds)
    is_valid = F.col("failed_columns").isNull()
    tables = {
        f"{table_name}_accepted": flagged.filter(is_valid).drop("failed_columns"),
        f"{table_name}_quarantined": flagged.filter(~is_valid).hint("rebalance"),
    }
    return QuarantineResult(*warehouse.replace_all(tables))


def save_median_outliers(
    warehouse: Warehouse, df: DataFrame, table_name: str, datetime_col: str
) -> DataFrame:
    """Save median-based outliers to ``<table>_median_outliers`` and return per-column statistics."""
    outliers = median_outliers(df, datetime_col)
    saved_cells = warehouse.table(f"{table_name}_median_outliers").replace(
        outliers.cells.hint("rebalance")
    )
    counts = saved_cells.groupBy("column_name").agg(F.count("*").alias("outlier_count"))
    return outliers.columns.join(counts, "column_name", "left").fillna(
        0, ["outlier_count"]
    )


def save_iterated_outliers(
    warehouse: Warehouse, df: DataFrame, table_name: str, datetime_col: str
) -> DataFrame:
    """Save iterative z-score outliers to ``<table>_iterated_outliers`` and return per-column statistics."""
    outliers = iterated_zscore_outliers(df, datetime_col)
    warehouse.table(f"{table_name}_iterated_outliers").replace(
        outliers.cells.hint("rebalance")
    )
    return outliers.columns

"""The report schema and thresholds shared by all five anomaly checks."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablepulse.functions.numbers import exact, format_threshold

REPORT_COLUMNS = ("date_info", "column_name", "value", "check_type")
REPORT_SCHEMA = ", ".join(f"{name} string" for name in REPORT_COLUMNS)

# Downstream consumers filter on these labels; {} is the placeholder for the threshold.
ZSCORE_LABEL = "ZSCORE > {}"
RARE_LABEL = "CATEGORY FREQUENCY < {}%"
DATE_RANGE_LABEL = "DATE RANGE ISSUE"
NULL_RATE_LABEL = "NULL ROWS > {}% OF TOTAL ROWS BY YEAR-MONTH"
VOLUME_LABEL = "ROW COUNT > {}% CHANGE FROM PREVIOUS YEAR-MONTH"
VOLUME_COLUMN_NAME = "ROW COUNT CHANGE TO PREVIOUS MONTH IS HIGH"


@dataclass(frozen=True)
class Thresholds:
    """Thresholds for the five checks. Every comparison is strict: a value equal to a threshold passes."""

    zscore: float = 3
    rare_ratio: float = 0.05
    earliest: date | str = "2000-01-01"
    null_pct: float = 5
    volume_pct: float = 50

    def __post_init__(self) -> None:
        if (
            min(self.zscore, self.null_pct, self.volume_pct) < 0
            or not 0 <= self.rare_ratio <= 1
        ):
            raise ValueError(
                f"Thresholds must not be negative, and rare_ratio must be at most 1: {self}"
            )


def label(template: str, threshold: float, scale: int = 1) -> str:
    """Format a check's ``check_type`` label with the threshold that was applied."""
    return template.format(format_threshold(exact(threshold) * scale))


def build_finding_columns(
    date_info: Column, column_name: Column, value: Column, check_type: str
) -> list[Column]:
    """Build the four string columns of a report row."""
    exprs = (date_info, column_name, value, F.lit(check_type))
    return [
        expr.cast("string").alias(name) for expr, name in zip(exprs, REPORT_COLUMNS)
    ]


def create_empty_report(spark: SparkSession) -> DataFrame:
    """Create an empty report, which the optimizer prunes from any union."""
    return (
        spark.range(1)
        .selectExpr(*[f"string(NULL) AS {name}" for name in REPORT_COLUMNS])
        .limit(0)
    )

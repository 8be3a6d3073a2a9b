"""Builders for small synthetic test inputs."""

from __future__ import annotations

import json
from collections.abc import Iterable, Sequence
from datetime import datetime

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

LOG_DDL = "user_id string, activity_type string, activity_timestamp timestamp_ntz, product_id string, activity_details string"
FEED_DDL = (
    "delivery_id bigint, event_id bigint, received_at timestamp_ntz, user_id bigint, activity_type string,"
    " activity_timestamp timestamp_ntz, product_id string, activity_details string"
)


def at(text: str | None) -> datetime | None:
    return None if text is None else datetime.fromisoformat(text)


def table(spark: SparkSession, rows: Iterable[Sequence], schema: str) -> DataFrame:
    """Create a local DataFrame through Arrow so that reading it does not start Python workers."""
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )


def activity(
    user_id: object,
    ts: str | datetime | None,
    activity_type: str | None = "login",
    product: str | None = None,
    details=None,
) -> tuple:
    """Build an activity log row. ``details`` may be a JSON string or a dict."""
    details_json = json.dumps(details) if isinstance(details, dict) else details
    return (
        user_id,
        activity_type,
        ts if isinstance(ts, datetime) else at(ts),
        product,
        details_json,
    )


def view(
    user_id: object, ts: str | datetime | None, product: str | None, details=None
) -> tuple:
    return activity(user_id, ts, "view_product", product, details)


def make_log_df(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    return table(spark, rows, LOG_DDL)


def delivery(
    delivery_id: int, event_id: int, event: tuple, received_at: str = "2024-06-01"
) -> tuple:
    return delivery_id, event_id, at(received_at), *event


def make_feed_df(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    return table(spark, rows, FEED_DDL)


def make_single_value_column_df(
    spark: SparkSession, values: Iterable[object], data_type: str
) -> DataFrame:
    """Build a DataFrame for anomaly checks, with a constant timestamp column ``ts`` and ``values`` in column ``x``."""
    return table(
        spark,
        [(at("2024-01-15"), value) for value in values],
        f"ts timestamp_ntz, x {data_type}",
    )

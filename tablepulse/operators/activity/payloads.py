"""Data quality checks for JSON payload fields, which column-level scans do not cover."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablepulse.functions.columns import column
from tablepulse.functions.moments import beyond
from tablepulse.functions.numbers import exceeds_percent
from tablepulse.functions.payload import NumericField, json_type, with_numeric_fields
from tablepulse.functions.times import format_month
from tablepulse.operators.activity.selection import (
    TIMESTAMP_COL,
    activity_month,
    having,
)
from tablepulse.operators.anomalies.findings import Thresholds
from tablepulse.operators.anomalies.grouped import zscore_outliers_by_group
from tablepulse.operators.anomalies.numeric import (
    Baseline,
    unpivot_baseline_columns,
    get_cell_baseline,
    collect_baselines_with_outliers,
)
from tablepulse.operators.cells import column_name
from tablepulse.runtime import materialize
from tablepulse.sources.activity import CART, PAYLOAD, PURCHASE, VIEW, validate_payload


def _materialize_numeric_fields(
    activity_df: DataFrame, keys: Sequence[str], *passthrough_cols: Column | str
) -> DataFrame:
    """Materialize numeric payload fields as a narrow table, since checks read them twice and parsing is expensive."""
    parsed_df = with_numeric_fields(
        activity_df, PAYLOAD, {key: NumericField(key, "double") for key in keys}
    )
    return materialize(parsed_df.select(*passthrough_cols, *map(column, keys)))


def payload_field_anomalies(
    activity_df: DataFrame,
    keys: Sequence[str] = ("price", "quantity", "pageViews"),
    activity_types: Sequence[str] = (VIEW, CART, PURCHASE),
    thresholds: Thresholds = Thresholds(),
) -> DataFrame:
    """Count missing or invalid numbers and outliers per month and payload key. Baselines cover all months."""
    parsed_df = _materialize_numeric_fields(
        activity_df.filter(F.col("activity_type").isin(*activity_types)),
        keys,
        activity_month(),
    )
    outlier_baselines = collect_baselines_with_outliers(
        parsed_df, keys, thresholds.zscore
    )
    baselines = {
        key: outlier_baselines.get(key, Baseline(center=0.0, deviation=0.0))
        for key in keys
    }
    return (
        unpivot_baseline_columns(parsed_df, baselines, "month_start")
        .groupBy("month_start", "position")
        .agg(
            F.count("*").alias("row_count"),
            F.count_if(F.col("value").isNull()).alias("null_count"),
            F.count_if(
                beyond(F.col("value"), *get_cell_baseline(baselines), thresholds.zscore)
            ).alias("outlier_count"),
        )
        .select(
            format_month("month_start").alias("year_month"),
            column_name(keys).alias("field_name"),
            "row_count",
            "null_count",
            exceeds_percent(
                F.col("null_count"), F.col("row_count"), thresholds.null_pct
            ).alias("null_rate_high"),
            "outlier_count",
        )
    )


def payload_key_profile(activity_df: DataFrame) -> DataFrame:
    """Count rows by month, top-level payload key and JSON type, to detect renamed keys and type changes.

    Rows without keys have a null ``key_name`` and the type ``missing``, ``invalid`` or ``no_keys``.
    """
    entries = F.explode_outer(
        F.try_variant_get("payload", "$", "map<string, variant>")
    ).alias("key_name", "entry")
    no_keys_reason = (
        F.when(~F.col("is_valid"), "invalid")
        .when(F.col("payload").isNull(), "missing")
        .otherwise("no_keys")
    )
    entry_type = F.when(F.col("key_name").isNull(), F.col("why_keyless")).otherwise(
        json_type(F.col("entry"))
    )
    return (
        validate_payload(activity_df)
        .select(activity_month(), no_keys_reason.alias("why_keyless"), "payload")
        .select("month_start", "why_keyless", entries)
        .groupBy("month_start", "key_name", entry_type.alias("json_type"))
        .agg(F.count("*").alias("row_count"))
        .select(
            format_month("month_start").alias("year_month"),
            "key_name",
            "json_type",
            "row_count",
        )
    )


def price_outliers_by_product(
    activity_df: DataFrame, threshold: float = 3
) -> DataFrame:
    """Return activities whose payload price is more than ``threshold`` standard deviations from the product mean."""
    passthrough_cols = ["product_id", "user_id", TIMESTAMP_COL]
    prices = _materialize_numeric_fields(
        having(activity_df, "product_id"), ["price"], *passthrough_cols
    )
    outliers = zscore_outliers_by_group(prices, "product_id", "price", threshold)
    return outliers.select(
        *passthrough_cols,
        "price",
        F.col("baseline_mean").alias("product_mean"),
        "zscore",
    )

"""Root cause analysis for anomalies: null spikes, misspellings, duplicates, outages, late data and orphaned rows."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablepulse.operators.activity.selection import TIMESTAMP_COL
from tablepulse.operators.anomalies import causes, references, timeliness
from tablepulse.queries import shop
from tablepulse.queries.shop import RECEIVED_AT, SHIPMENT_CATEGORIES, SHIPPED_AT, TODAY
from tablepulse.sources.datasets import read_table


def null_burst_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the carriers, service levels and depots that contribute most to each shipment null-rate finding."""
    return causes.explain_null_bursts(
        shop.shipments(spark, data_dir), SHIPPED_AT, SHIPMENT_CATEGORIES
    )


def category_spelling_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find spelling variants of more frequent shipment categories, a common cause of rare values."""
    return causes.spelling_variants(
        shop.shipments(spark, data_dir), SHIPMENT_CATEGORIES
    )


def repeated_row_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the monthly rate of duplicate activity rows, which inflate volumes and page views."""
    return causes.duplicate_row_rates(shop.log(spark, data_dir), TIMESTAMP_COL)


def activity_silent_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find consecutive days with no rows for a normally active activity type, including ongoing gaps."""
    return timeliness.detect_activity_gaps(
        shop.log(spark, data_dir), TIMESTAMP_COL, "activity_type", TODAY
    )


def feed_delivery_delays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize activity delivery delays by month, including the share of rows that arrived after month end."""
    return timeliness.compute_delivery_delays(
        shop.feed(spark, data_dir), TIMESTAMP_COL, RECEIVED_AT
    )


def missing_reference_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the monthly rate of rows whose foreign key references a missing user, customer, order or part."""
    rate_dfs = []
    for (table_name, foreign_key), targets in shop.REFERENCES.items():
        parent_key_dfs = [
            read_table(spark, data_dir, target).select(target_key)
            for target, target_key in targets
        ]
        df = read_table(spark, data_dir, table_name)
        datetime_col = shop.DATETIME_COLUMNS[table_name]
        rates_df = references.missing_reference_rates(
            df, datetime_col, foreign_key, parent_key_dfs
        )
        rate_dfs.append(rates_df.select(F.lit(table_name).alias("table_name"), "*"))
    return reduce(DataFrame.union, rate_dfs)

"""Timeliness checks for activity gaps and late-arriving data."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tablepulse.functions.columns import column
from tablepulse.functions.numbers import ratio
from tablepulse.functions.times import format_month, truncate_to_month
from tablepulse.operators.anomalies.watched import MonitoredTable

_DELAY_THRESHOLDS = {
    "over_1_hour": timedelta(hours=1),
    "over_1_day": timedelta(days=1),
    "over_7_days": timedelta(days=7),
}


def detect_activity_gaps(
    df: DataFrame,
    datetime_col: str,
    group_col: str,
    as_of: date,
    lookback_days: int = 28,
    min_rows: int = 20,
) -> DataFrame:
    """Find runs of full days before ``as_of`` on which a group has no rows.

    This catches outages too short for the monthly check. ``missing_rows`` is the expected row count for the gap,
    based on the group's daily rate over the preceding ``lookback_days``. Both this estimate and the lookback row
    count must reach ``min_rows``, so an isolated row does not trigger a false outage.
    An ``ongoing`` gap extends to ``as_of``, meaning the group is stale.
    """
    day = F.to_date(MonitoredTable(df, datetime_col).time())
    group_window = Window.partitionBy("group").orderBy(F.unix_date("day"))
    gap_end_exclusive = F.coalesce("next_day", F.lit(as_of))
    gap_days = F.datediff(gap_end_exclusive, "day") - 1
    return (
        df.select(column(group_col).alias("group"), day.alias("day"))
        .filter(F.col("group").isNotNull() & (F.col("day") < as_of))
        .groupBy("group", "day")
        .count()
        .withColumn("next_day", F.lead("day").over(group_window))
        .withColumn(
            "recent_rows",
            F.sum("count").over(group_window.rangeBetween(1 - lookback_days, 0)),
        )
        .filter((gap_days > 0) & (F.col("recent_rows") >= min_rows))
        .filter(F.col("recent_rows") * gap_days >= min_rows * lookback_days)
        .select(
            F.col("group").alias(group_col),
            F.date_add("day", 1).alias("first_day"),
            F.date_sub(gap_end_exclusive, 1).alias("last_day"),
            gap_days.alias("silent_days"),
            ratio(F.col("recent_rows") * gap_days, F.lit(lookback_days), scale=2).alias(
                "missing_rows"
            ),
            F.col("next_day").isNull().alias("ongoing"),
        )
    )


def compute_delivery_delays(
    df: DataFrame, datetime_col: str, arrival_col: str
) -> DataFrame:
    """Summarize arrival delays by event month, to show how long a month's metrics take to become reliable.

    Every row counts as one delivery, including unchanged redeliveries. ``early`` counts rows that arrived before
    their event time, which indicates clock skew. ``after_month_end`` counts rows that arrived after the month's
    report could have been published, so ``restated_share`` is an upper bound on the share of rows that restate it.
    Rows with a null event or arrival time are excluded.
    """
    event_time = F.col("happened")
    arrival_time = F.col("arrived")
    timestamp_cols = [
        MonitoredTable(df, name).time().cast("timestamp_ntz")
        for name in (datetime_col, arrival_col)
    ]
    after_month_end_count = F.count_if(
        truncate_to_month(arrival_time) > truncate_to_month(event_time)
    )
    return (
        df.select(*timestamp_cols)
        .toDF("happened", "arrived")
        .dropna()
        .groupBy(truncate_to_month(event_time).alias("month_start"))
        .agg(
            F.count("*").alias("row_count"),
            F.count_if(arrival_time < event_time).alias("early"),
            *[
                F.count_if(arrival_time > event_time + F.lit(delay)).alias(name)
                for name, delay in _DELAY_THRESHOLDS.items()
            ],
            after_month_end_count.alias("after_month_end"),
            ratio(after_month_end_count, F.count("*")).alias("restated_share"),
        )
        .select(format_month("month_start").alias("year_month"), "*")
        .drop("month_start")
    )

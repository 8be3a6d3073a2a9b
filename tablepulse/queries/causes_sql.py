"""DuckDB SQL equivalents of the root cause analysis queries."""

from __future__ import annotations

from tablepulse.queries.shop import DATETIME_COLUMNS, REFERENCES, SHIPMENT_CATEGORIES
from tablepulse.queries.shop_sql import (
    MONTH,
    SHIPMENTS,
    TODAY,
    rounded_ratio_sql,
    union_all,
)

_NULLS_BY_GROUP = union_all(
    f"""SELECT strftime(shipped_at, '%Y-%m') AS year_month, '{name}' AS column_name, '{group_col}' AS group_column,
               {group_col} AS group_value, count(*) AS row_count, count(*) - count({name}) AS null_count
    FROM shipments GROUP BY ALL"""
    for name in SHIPMENTS.checked
    for group_col in SHIPMENT_CATEGORIES
    if group_col != name
)

NULL_BURST_SOURCES = f"""
WITH compared AS (
    SELECT *, sum(row_count) OVER whole_month AS month_rows, sum(null_count) OVER whole_month AS month_nulls,
           null_count * month_rows - row_count * month_nulls AS excess
    FROM ({_NULLS_BY_GROUP}) WINDOW whole_month AS (PARTITION BY year_month, column_name, group_column))
SELECT year_month, column_name,
       row_number() OVER (PARTITION BY year_month, column_name
                          ORDER BY excess DESC, group_column, group_value NULLS LAST)::INT AS place,
       group_column, group_value, row_count, null_count, {rounded_ratio_sql("excess", "month_rows", scale=2)} AS excess_nulls
FROM compared WHERE 20 * month_nulls > month_rows AND excess > 0 QUALIFY place <= 3"""

REPEATED_ROW_RATES = f"""
SELECT {MONTH} AS year_month, sum(copies)::BIGINT AS row_count, sum(copies - 1)::BIGINT AS repeated_rows,
       {rounded_ratio_sql("repeated_rows", "row_count")} AS repeated_share, max(copies) AS most_copies
FROM (SELECT *, count(*) AS copies FROM user_activity_log GROUP BY ALL) GROUP BY 1"""

ACTIVITY_SILENT_PERIODS = f"""
WITH days AS (
    SELECT activity_type, activity_timestamp::DATE AS day, count(*) AS n FROM user_activity_log
    WHERE activity_timestamp < '{TODAY}' GROUP BY ALL),
followed AS (
    SELECT activity_type, a.day, min(b.day) FILTER (b.day > a.day) AS next_day,
           sum(b.n) FILTER (b.day BETWEEN a.day - 27 AND a.day) AS recent_rows
    FROM days a JOIN days b USING (activity_type) GROUP BY 1, 2)
SELECT activity_type, day + 1 AS first_day, coalesce(next_day, DATE '{TODAY}') - 1 AS last_day,
       (last_day - day)::INT AS silent_days, {rounded_ratio_sql("recent_rows * silent_days", "28", scale=2)} AS missing_rows,
       next_day IS NULL AS ongoing
FROM followed WHERE recent_rows >= 20 AND recent_rows * silent_days >= 20 * 28"""

FEED_DELIVERY_DELAYS = f"""
SELECT {MONTH} AS year_month, count(*) AS row_count, count(*) FILTER (received_at < activity_timestamp) AS early,
       count(*) FILTER (received_at > activity_timestamp + INTERVAL 1 HOUR) AS over_1_hour,
       count(*) FILTER (received_at > activity_timestamp + INTERVAL 1 DAY) AS over_1_day,
       count(*) FILTER (received_at > activity_timestamp + INTERVAL 7 DAY) AS over_7_days,
       count(*) FILTER (received_at::DATE > last_day(activity_timestamp)) AS after_month_end,
       {rounded_ratio_sql("after_month_end", "row_count")} AS restated_share
FROM activity_feed WHERE activity_timestamp IS NOT NULL GROUP BY 1"""

MISSING_REFERENCE_RATES = union_all(
    f"""SELECT '{table_name}' AS table_name, '{foreign_key}' AS column_name,
               strftime({DATETIME_COLUMNS[table_name]}, '%Y-%m') AS year_month, count(*) AS row_count,
               count(*) - count({foreign_key}) AS null_count, count({foreign_key}) FILTER (lacks) AS orphan_count,
               count(DISTINCT {foreign_key}) FILTER (lacks) AS missing_keys,
               {rounded_ratio_sql("orphan_count", "row_count")} AS orphan_share
    FROM (SELECT *, NOT EXISTS (
              FROM ({union_all(f"SELECT {target_key}::VARCHAR AS known FROM {target}" for target, target_key in targets)})
              WHERE known = {foreign_key}::VARCHAR) AS lacks
          FROM {table_name})
    GROUP BY 3""" for (table_name, foreign_key), targets in REFERENCES.items()
)

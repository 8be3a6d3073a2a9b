"""DuckDB SQL for the expected results of the load, anomaly and incremental jobs, computed over the full input."""

from __future__ import annotations

from dataclasses import replace

from tablepulse.queries import checks_sql, shop_sql
from tablepulse.queries.checks_sql import findings, report_name_sql
from tablepulse.queries.shop_sql import (
    FEED_ACTIVITY,
    LATEST_FEED,
    SHIPMENTS,
    VALID_FEED,
    payload_number_sql,
    union_all,
)
from tablepulse.queries.users_sql import summary

_LOADED_FEED_SUBQUERY = f"(SELECT {FEED_ACTIVITY} FROM {VALID_FEED})"

_TYPED_ACTIVITY = f"""
SELECT user_id, activity_type, activity_timestamp, product_id, {payload_number_sql("price", "DECIMAL(18, 2)")} AS price,
       try_cast({payload_number_sql("quantity", "DECIMAL(19, 0)")} AS BIGINT) AS quantity,
       try_cast({payload_number_sql("pageViews", "DECIMAL(19, 0)")} AS BIGINT) AS page_views"""

ACTIVITY_LOG = f"{_TYPED_ACTIVITY} FROM user_activity_log"
ACTIVITY_LOG_LOAD = f"{_TYPED_ACTIVITY} FROM {_LOADED_FEED_SUBQUERY}"

ACTIVITY_LOAD_SCAN_SUMMARIZE = f"""
WITH loaded AS MATERIALIZED {_LOADED_FEED_SUBQUERY},
report AS MATERIALIZED ({findings(replace(shop_sql.ACTIVITY_LOG, relation="loaded"))})
SELECT *, (SELECT count(*) FROM report WHERE date_info[:7] IS NOT DISTINCT FROM year_month) AS finding_count
FROM ({summary("loaded")})"""

WRITE_ANOMALY_REPORT = f"SELECT {report_name_sql(shop_sql.EVENTS)} AS report_table, * FROM ({findings(shop_sql.EVENTS)})"
ANOMALY_RUN = f"SELECT {report_name_sql(SHIPMENTS)} AS report_table, * FROM ({findings(SHIPMENTS)})"

ANOMALY_RUN_CLEAN_TABLE = f"""
SELECT 'stock_counts' AS table_name, (SELECT count(*) FROM stock_counts) AS row_count,
       {len(shop_sql.STOCK_COUNTS.checked)} AS columns_checked, count(*) AS anomaly_count,
       if(count(*) > 0, {report_name_sql(shop_sql.STOCK_COUNTS)}, NULL) AS report_table,
       'Anomalies Found: ' || report_table AS message
FROM ({findings(shop_sql.STOCK_COUNTS)})"""

CATALOG_PUBLISH_AND_REVIEW = union_all(
    f"""SELECT 'Anomalies Found: {report_table}' AS message, '{report_table}' AS report_table, * FROM (
        WITH loaded AS MATERIALIZED (SELECT {FEED_ACTIVITY} FROM {VALID_FEED} WHERE {received_filter})
        SELECT (SELECT count(*) FROM loaded) AS log_rows, *
        FROM ({findings(replace(shop_sql.ACTIVITY_LOG, relation="loaded"))}))"""
    for report_table, received_filter in (
        ("USER_ACTIVITY_LOG_ANOMALIES_2024_06_01_0000", "received_at < '2024-06-01'"),
        ("USER_ACTIVITY_LOG_ANOMALIES_2024_06_22_0905", "true"),
    )
)

_FAILURE_PREDICATES = {
    **{name: checks_sql.is_outlier(SHIPMENTS, name) for name in SHIPMENTS.numbers},
    **{name: checks_sql.is_rare(SHIPMENTS, name) for name in SHIPMENTS.strings},
    **{
        name: checks_sql.is_out_of_range(SHIPMENTS, name)
        for name in SHIPMENTS.dates + SHIPMENTS.zoned
    },
}
_FAILED_COLUMN_EXPRS = ", ".join(
    f"if({predicate}, '{name}', NULL)"
    for name, predicate in sorted(_FAILURE_PREDICATES.items())
)

ANOMALOUS_ROW_QUARANTINE = f"""
SELECT shipment_id, shipped_at, if(failed = '', 'accepted', 'quarantined') AS destination,
       nullif(failed, '') AS failed_columns
FROM (SELECT *, concat_ws(',', {_FAILED_COLUMN_EXPRS}) AS failed FROM shipments)"""

ACTIVITY_FEED_MERGE = (
    f"SELECT event_id, delivery_id, {FEED_ACTIVITY} FROM {LATEST_FEED}"
)

FIRST_ACTIVITY_UPSERT = f"""
WITH histories AS (
    SELECT user_id, list(activity_timestamp ORDER BY activity_timestamp) AS times
    FROM (SELECT {FEED_ACTIVITY} FROM user_activity_log UNION ALL SELECT {FEED_ACTIVITY} FROM activity_feed)
    WHERE user_id IS NOT NULL AND activity_timestamp IS NOT NULL GROUP BY 1),
milestones AS (
    SELECT user_id, times[1] AS first_activity_ts,
           [moment FOR moment IN times IF last_day(moment) > last_day(times[1])][1] AS second_month_activity_ts
    FROM histories)
SELECT *, coalesce(last_day(first_activity_ts) + 1 = date_trunc('month', second_month_activity_ts), false) AS retained
FROM milestones"""

SUMMARY_INCREMENTAL_REFRESH = f"""
WITH combined AS MATERIALIZED (
    SELECT {FEED_ACTIVITY} FROM user_activity_log UNION ALL SELECT {FEED_ACTIVITY} FROM {LATEST_FEED}),
saved AS ({summary("user_activity_log")}),
refreshed AS ({summary("combined")})
SELECT refreshed.*, CASE WHEN saved.mau IS NULL THEN 'added' WHEN saved IS NOT DISTINCT FROM refreshed THEN 'unchanged'
                         ELSE 'changed' END AS status
FROM refreshed LEFT JOIN saved ON saved.year_month IS NOT DISTINCT FROM refreshed.year_month"""

COLUMN_STATS_INCREMENTAL = union_all(
    f"""SELECT '{name}' AS column_name, count(*) AS row_count, count(*) - count(cell) AS null_count,
               count(value) AS value_count, avg(value) AS mean, stddev_samp(value) AS stddev
    FROM (SELECT {name}::DOUBLE AS cell, if(isfinite(cell), cell, NULL) AS value FROM depot_readings)"""
    for name in shop_sql.DEPOT_READINGS.numbers
)

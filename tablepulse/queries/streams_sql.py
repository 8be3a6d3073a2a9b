"""Expected final results of the streaming jobs, as DuckDB batch queries over the full input."""

from __future__ import annotations

from dataclasses import replace

from tablepulse.queries import checks_sql
from tablepulse.queries.checks_sql import SHIPMENTS_BEFORE_2024, finding_select_sql
from tablepulse.queries.shop_sql import (
    FEED_ACTIVITY,
    KNOWN_ACTIVITY,
    MONTH,
    SHIPMENTS,
    VALID_FEED,
    rounded_ratio_sql,
    union_all,
)
from tablepulse.queries.users_sql import retention

STREAM_ACTIVITY_LOAD = f"SELECT DISTINCT event_id, {FEED_ACTIVITY} FROM {VALID_FEED}"

STREAM_MONTHLY_ACTIVE_USERS = f"""
SELECT {MONTH} AS year_month, count(DISTINCT user_id) AS mau, count(*) AS total_activity_cnt,
       {rounded_ratio_sql("count(*)", "count(DISTINCT user_id)")} AS avg_activities_per_user
FROM activity_feed GROUP BY 1"""

STREAM_NEW_USER_RETENTION = retention(KNOWN_ACTIVITY)

STREAM_TOP_PRODUCTS = f"""
WITH viewers AS (
    SELECT {MONTH} AS year_month, product_id, count(DISTINCT user_id) AS unique_viewers FROM activity_feed
    WHERE activity_type = 'view_product' AND user_id IS NOT NULL AND product_id IS NOT NULL
      AND activity_timestamp IS NOT NULL
    GROUP BY 1, 2)
SELECT *, rank() OVER (PARTITION BY year_month ORDER BY unique_viewers DESC) AS rnk FROM viewers QUALIFY rnk <= 3"""

STREAM_VOLUME_WINDOWS = """
WITH placed AS (
    SELECT time_bucket(INTERVAL 6 HOUR, activity_timestamp) - to_hours(unnest([0, 6, 12, 18])) AS window_start,
           received_at > activity_timestamp + INTERVAL 24 HOUR AS is_late
    FROM activity_feed WHERE activity_timestamp IS NOT NULL),
windows AS (SELECT window_start, count(*) AS row_count, count(*) FILTER (is_late) AS late_count FROM placed GROUP BY 1)
SELECT a.*, coalesce(b.row_count, 0) AS previous_count,
       coalesce(2 * abs(a.row_count - b.row_count) > b.row_count, false) AS shifted
FROM windows a LEFT JOIN windows b ON b.window_start = a.window_start - INTERVAL 24 HOUR"""

_HISTORICAL_SHIPMENTS = SHIPMENTS_BEFORE_2024.relation
_INCOMING_SHIPMENTS = replace(
    SHIPMENTS,
    relation="(SELECT * FROM shipments WHERE coalesce(shipped_at >= '2024-01-01', true))",
)


def _outliers_against_history_sql(name: str) -> str:
    return f"""{finding_select_sql("shipped_at", name, checks_sql.format_number_sql(SHIPMENTS, name), "ZSCORE > 3")}
    FROM {_INCOMING_SHIPMENTS.relation} WHERE {checks_sql.is_outlier(SHIPMENTS_BEFORE_2024, name)}"""


def _rare_in_history_sql(name: str) -> str:
    counts_sql = (
        f"(SELECT {name}, count(*) AS n FROM {_HISTORICAL_SHIPMENTS} GROUP BY 1)"
    )
    return f"""{finding_select_sql("shipped_at", name, name, "CATEGORY FREQUENCY < 5%")}
    FROM {_INCOMING_SHIPMENTS.relation} LEFT JOIN {counts_sql} USING ({name})
    WHERE {name} IS NOT NULL
      AND 20 * coalesce(n, 1) * (SELECT count(*) FROM {counts_sql}) < (SELECT count(*) FROM {_HISTORICAL_SHIPMENTS})"""


STREAM_ANOMALY_FINDINGS = union_all(
    [
        *map(_outliers_against_history_sql, SHIPMENTS.numbers),
        *map(_rare_in_history_sql, SHIPMENTS.strings),
        *(
            checks_sql.date_findings_sql(_INCOMING_SHIPMENTS, name)
            for name in SHIPMENTS.dates + SHIPMENTS.zoned
        ),
    ]
)

STREAM_MONTHLY_CHECKS = checks_sql.monthly_findings_sql(SHIPMENTS)

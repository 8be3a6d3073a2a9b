"""DuckDB SQL equivalents of the user queries."""

from __future__ import annotations

from tablepulse.queries.products_sql import top_product_lists_sql
from tablepulse.queries.shop_sql import (
    KNOWN_ACTIVITY,
    MONTH,
    rounded_ratio_sql,
    union_all,
)

_USER_MONTHS = f"""(
    SELECT user_id, date_trunc('month', activity_timestamp) AS month, count(*) AS activities
    FROM {KNOWN_ACTIVITY} GROUP BY 1, 2)"""


def _cohort_members_sql(relation: str) -> str:
    return f"""
    SELECT user_id, first_ts,
           EXISTS (SELECT 1 FROM {relation} l
                   WHERE l.user_id = f.user_id
                     AND date_trunc('month', activity_timestamp) = date_trunc('month', first_ts) + INTERVAL 1 MONTH
           ) AS retained
    FROM (SELECT user_id, min(activity_timestamp) AS first_ts FROM {relation} GROUP BY 1) f"""


def retention(relation: str) -> str:
    """Build SQL that computes new-user retention from ``relation``."""
    return f"""
    SELECT strftime(first_ts, '%Y-%m') AS year_month, count(*) AS new_users,
           count(*) FILTER (retained) AS retained_users, {rounded_ratio_sql("retained_users", "new_users")} AS retention_rate
    FROM ({_cohort_members_sql(relation)}) GROUP BY 1"""


def summary(relation: str, retention_factor: int = 100) -> str:
    """Build SQL that computes the monthly report from ``relation``."""
    rate_sql = rounded_ratio_sql(
        f"retained_users * {retention_factor}", "new_users", scale=2
    )
    return f"""
    SELECT year_month, mau, coalesce({rate_sql}::VARCHAR, '0.00') || '%' AS retention_rate,
           {rounded_ratio_sql("activities", "mau")} AS avg_activities_per_user, top_products
    FROM (SELECT {MONTH} AS year_month, count(DISTINCT user_id) AS mau, count(*) AS activities FROM {relation} GROUP BY 1)
    LEFT JOIN ({retention(relation)}) USING (year_month)
    LEFT JOIN ({top_product_lists_sql(relation)}) USING (year_month)
    ORDER BY year_month DESC NULLS LAST"""


USER_ACTIVITY_SUMMARY = summary("user_activity_log")
USER_ACTIVITY_SUMMARY_LEGACY = summary("user_activity_log", retention_factor=1)

ACTIVITIES_PER_USER = f"""
SELECT date_trunc('month', activity_timestamp)::DATE AS month_start, {MONTH} AS year_month,
       count(DISTINCT user_id) AS mau, count(*) AS total_activity_cnt,
       {rounded_ratio_sql("count(*)", "count(DISTINCT user_id)")} AS avg_activities_per_user
FROM user_activity_log GROUP BY 1, 2"""

MONTHLY_ACTIVE_USERS = (
    f"SELECT month_start, year_month, mau FROM ({ACTIVITIES_PER_USER})"
)

ACTIVITIES_PER_USER_DISTRIBUTION = f"""
WITH months AS (
    SELECT month, count(*) AS mau, sum(activities) AS total, list(activities ORDER BY activities) AS counts
    FROM {_USER_MONTHS} GROUP BY 1)
SELECT strftime(month, '%Y-%m') AS year_month, mau, counts[(mau * 50 + 99) // 100] AS p50,
       counts[(mau * 90 + 99) // 100] AS p90, counts[(mau * 99 + 99) // 100] AS p99, counts[mau] AS max_activities,
       {rounded_ratio_sql("counts[mau]", "total")} AS top_user_share
FROM months"""

ACTIVITY_WITHOUT_OUTLIER_USERS = f"""
WITH sums AS (
    SELECT month, count(*)::HUGEINT AS n, sum(activities) AS s, sum(activities * activities) AS q
    FROM {_USER_MONTHS} GROUP BY 1),
flagged AS (
    SELECT month, activities, n * activities - s AS excess,
           excess > 0 AND excess * excess * (n - 1) > 9 * n * (n * q - s * s) AS is_outlier
    FROM {_USER_MONTHS} JOIN sums USING (month)),
months AS (
    SELECT month, count(*) AS mau, sum(activities) AS total, count(*) FILTER (is_outlier) AS outlier_users,
           coalesce(sum(activities) FILTER (is_outlier), 0)::BIGINT AS outlier_activities
    FROM flagged GROUP BY 1)
SELECT strftime(month, '%Y-%m') AS year_month, mau, outlier_users, outlier_activities,
       {rounded_ratio_sql("total", "mau")} AS avg_all,
       {rounded_ratio_sql("total - outlier_activities", "mau - outlier_users")} AS avg_without_outliers
FROM months"""

ROLLING_ACTIVE_USERS = f"""
WITH visits AS (SELECT DISTINCT user_id, activity_timestamp::DATE AS day FROM {KNOWN_ACTIVITY}),
spans AS (
    SELECT activity_date, count(DISTINCT user_id) FILTER (day = activity_date) AS users_1d,
           count(DISTINCT user_id) FILTER (day > activity_date - 7) AS users_7d, count(DISTINCT user_id) AS users_30d
    FROM (SELECT DISTINCT day AS activity_date FROM visits)
    JOIN visits ON day BETWEEN activity_date - 29 AND activity_date GROUP BY 1)
SELECT *, {rounded_ratio_sql("users_1d", "users_30d")} AS stickiness FROM spans"""

ACTIVITY_TYPE_ROLLUP = union_all(
    f"""SELECT '{grain}' AS grain, {month_expr}::VARCHAR AS year_month, {type_expr}::VARCHAR AS activity_type,
        count(*) AS activity_count, count(DISTINCT user_id) AS user_count, count(DISTINCT product_id) AS product_count
    FROM user_activity_log GROUP BY 1, 2, 3"""
    for grain, month_expr, type_expr in (
        ("month_type", MONTH, "activity_type"),
        ("month", MONTH, "NULL"),
        ("type", "NULL", "activity_type"),
        ("total", "NULL", "NULL"),
    )
)

FIRST_ACTIVITY = "SELECT user_id, min(activity_timestamp) AS first_activity_ts FROM user_activity_log GROUP BY 1"

SECOND_MONTH_ACTIVITY = f"""
SELECT user_id, min(activity_timestamp) AS second_month_activity_ts
FROM user_activity_log JOIN ({FIRST_ACTIVITY}) USING (user_id)
WHERE activity_timestamp::DATE > last_day(first_activity_ts) GROUP BY 1"""

NEW_USER_RETENTION = retention("user_activity_log")

COHORT_RETENTION_MATRIX = f"""
WITH members AS (SELECT user_id, min(month) AS cohort FROM {_USER_MONTHS} GROUP BY 1),
sizes AS (SELECT cohort, count(*) AS cohort_size FROM members GROUP BY 1)
SELECT strftime(cohort, '%Y-%m') AS cohort_month, date_diff('month', cohort, month)::INT AS months_since, cohort_size,
       count(*) AS active_users, {rounded_ratio_sql("count(*)", "cohort_size")} AS retention_rate
FROM {_USER_MONTHS} JOIN members USING (user_id) JOIN sizes USING (cohort) GROUP BY 1, 2, 3"""

USER_GROWTH_ACCOUNTING = f"""
WITH present AS (
    SELECT user_id, month, month = min(month) OVER (PARTITION BY user_id) AS is_new FROM {_USER_MONTHS}),
carried AS (SELECT user_id, month + INTERVAL 1 MONTH AS month, true AS was_active FROM present)
SELECT strftime(month, '%Y-%m') AS year_month, count(is_new) AS mau, count(*) FILTER (is_new) AS new_users,
       count(is_new) FILTER (was_active) AS continuing_users,
       count(*) FILTER (NOT is_new AND was_active IS NULL) AS returning_users,
       count(*) FILTER (is_new IS NULL) AS lost_users
FROM present FULL JOIN carried USING (user_id, month) GROUP BY 1"""

RETENTION_BY_FIRST_PRODUCT = f"""
WITH users AS (
    SELECT retained,
           (SELECT first(product_id ORDER BY activity_timestamp, product_id) FROM user_activity_log l
            WHERE l.user_id = m.user_id AND activity_type = 'view_product' AND product_id IS NOT NULL
              AND last_day(activity_timestamp) = last_day(first_ts)) AS first_product_id
    FROM ({_cohort_members_sql(KNOWN_ACTIVITY)}) m)
SELECT first_product_id, count(*) AS new_users, count(*) FILTER (retained) AS retained_users,
       {rounded_ratio_sql("count(*) FILTER (retained)", "count(*)")} AS retention_rate
FROM users GROUP BY 1"""

USER_SESSIONS = f"""
WITH times AS (SELECT DISTINCT user_id, activity_timestamp AS opened FROM {KNOWN_ACTIVITY}),
openings AS (
    SELECT * FROM times
    QUALIFY coalesce(opened > lag(opened) OVER (PARTITION BY user_id ORDER BY opened) + INTERVAL 30 MINUTE, true)),
sessions AS (SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY opened) AS session_no FROM openings)
SELECT l.user_id, session_no, min(activity_timestamp) AS session_start, max(activity_timestamp) AS session_end,
       count(*) AS activity_count, count(*) FILTER (activity_type = 'purchase') AS purchase_count,
       count(DISTINCT product_id) AS product_count
FROM {KNOWN_ACTIVITY} l ASOF JOIN sessions s ON l.user_id = s.user_id AND l.activity_timestamp >= s.opened
GROUP BY 1, 2"""

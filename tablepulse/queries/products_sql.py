"""DuckDB SQL equivalents of the product queries."""

from __future__ import annotations

from tablepulse.queries.shop_sql import (
    KNOWN_ACTIVITY,
    MONTH,
    payload_number_sql,
    rounded_ratio_sql,
)


def _view_stats_sql(relation: str) -> str:
    return f"""
    SELECT {MONTH} AS year_month, product_id, count(DISTINCT user_id) AS unique_viewers,
           sum({payload_number_sql("pageViews", "DECIMAL(19, 0)")})::BIGINT AS page_views
    FROM {relation} WHERE activity_type = 'view_product' GROUP BY 1, 2"""


def _top_by_viewers_sql(relation: str) -> str:
    return f"""
    SELECT *, rank() OVER (PARTITION BY year_month ORDER BY unique_viewers DESC) AS rnk
    FROM ({_view_stats_sql(relation)}) QUALIFY rnk <= 3"""


def top_product_lists_sql(relation: str) -> str:
    """Build SQL that lists each month's top products in ``relation``."""
    return f"""
    SELECT year_month, string_agg(product_id || ':' || page_views, ', ' ORDER BY rnk, product_id) AS top_products
    FROM ({_top_by_viewers_sql(relation)}) GROUP BY 1"""


PRODUCT_VIEW_STATS = _view_stats_sql("user_activity_log")
TOP_PRODUCTS_BY_VIEWERS = _top_by_viewers_sql("user_activity_log")
TOP_PRODUCTS_SUMMARY = top_product_lists_sql("user_activity_log")

TOP_PRODUCTS_COLUMNS = f"""
WITH ordered AS (
    SELECT year_month, list(product_id ORDER BY unique_viewers DESC, product_id) AS products,
           list(page_views ORDER BY unique_viewers DESC, product_id) AS totals
    FROM ({PRODUCT_VIEW_STATS}) WHERE year_month IS NOT NULL AND product_id IS NOT NULL GROUP BY 1)
SELECT year_month, products[1] AS product_1, totals[1] AS page_views_1, products[2] AS product_2,
       totals[2] AS page_views_2, products[3] AS product_3, totals[3] AS page_views_3
FROM ordered"""

TOP_PRODUCTS_BY_REVENUE = f"""
WITH sales AS (
    SELECT {MONTH} AS year_month, product_id, user_id, {payload_number_sql("price", "DECIMAL(19, 2)")} AS price,
           {payload_number_sql("quantity", "DECIMAL(19, 0)")} AS quantity
    FROM user_activity_log
    WHERE activity_type = 'purchase' AND product_id IS NOT NULL AND activity_timestamp IS NOT NULL),
totals AS (
    SELECT year_month, product_id, sum(price * quantity)::DECIMAL(38, 2) AS revenue, sum(quantity)::BIGINT AS units,
           count(DISTINCT user_id) AS buyers
    FROM sales WHERE price IS NOT NULL AND quantity IS NOT NULL GROUP BY 1, 2)
SELECT *, rank() OVER (PARTITION BY year_month ORDER BY revenue DESC) AS rnk FROM totals QUALIFY rnk <= 3"""

PURCHASE_FUNNEL = f"""
WITH log AS (SELECT * FROM {KNOWN_ACTIVITY} WHERE product_id IS NOT NULL),
starts AS (
    SELECT user_id, product_id, min(activity_timestamp) AS viewed_at, viewed_at + INTERVAL 168 HOUR AS deadline
    FROM log WHERE activity_type = 'view_product' GROUP BY 1, 2),
carts AS (
    SELECT *, (SELECT min(activity_timestamp) FROM log l
               WHERE l.user_id = s.user_id AND l.product_id = s.product_id AND activity_type = 'add_to_cart'
                 AND activity_timestamp BETWEEN viewed_at AND deadline) AS carted_at
    FROM starts s),
outcomes AS (
    SELECT *, (SELECT min(activity_timestamp) FROM log l
               WHERE l.user_id = c.user_id AND l.product_id = c.product_id AND activity_type = 'purchase'
                 AND activity_timestamp BETWEEN carted_at AND deadline) AS purchased_at
    FROM carts c)
SELECT strftime(viewed_at, '%Y-%m') AS year_month, count(*) AS viewed, count(carted_at) AS carted,
       count(purchased_at) AS purchased, {rounded_ratio_sql("count(purchased_at)", "count(*)")} AS conversion_rate
FROM outcomes GROUP BY 1"""

_SHARED_VIEWERS = """
viewings AS (
    SELECT DISTINCT user_id, product_id FROM user_activity_log
    WHERE activity_type = 'view_product' AND user_id IS NOT NULL AND product_id IS NOT NULL),
sized AS (SELECT *, count(*) OVER (PARTITION BY product_id) AS viewers FROM viewings),
pairs AS (
    SELECT a.product_id, a.viewers, b.product_id AS other, b.viewers AS other_viewers, count(*) AS shared
    FROM sized a JOIN sized b ON a.user_id = b.user_id AND a.product_id <> b.product_id GROUP BY ALL)"""

PRODUCT_CO_VIEWERS = f"""
WITH {_SHARED_VIEWERS}
SELECT product_id, row_number() OVER (PARTITION BY product_id ORDER BY shared DESC, other)::INT AS place,
       other AS other_product_id, shared AS shared_viewers, {rounded_ratio_sql("shared", "viewers")} AS viewer_share
FROM pairs QUALIFY place <= 3"""

PRODUCT_VIEW_GROUPS = f"""
WITH RECURSIVE {_SHARED_VIEWERS},
links AS (SELECT * FROM pairs WHERE shared >= 3 AND 5 * shared >= viewers + other_viewers - shared),
reachable(product_id, reached) AS (
    SELECT DISTINCT product_id, product_id FROM viewings
    UNION
    SELECT r.product_id, l.other FROM reachable r JOIN links l ON l.product_id = r.reached)
SELECT *, count(*) OVER (PARTITION BY group_id) AS group_size
FROM (SELECT product_id, min(reached) AS group_id FROM reachable GROUP BY 1)"""

"""DuckDB SQL equivalents of the diagnostic queries."""

from __future__ import annotations

from tablepulse.queries.shop_sql import (
    DEPOT_READINGS,
    MONTH,
    SHIPMENTS,
    unpivot_finite_sql,
    payload_number_sql,
    rounded_ratio_sql,
    union_all,
)


def _column_profile_sql(name: str) -> str:
    numeric_expr = (
        f"if(isfinite({name}::DOUBLE), {name}::DOUBLE, NULL)"
        if name in SHIPMENTS.numbers
        else "NULL::DOUBLE"
    )
    string_expr = name if name in SHIPMENTS.strings else "NULL::VARCHAR"
    return f"""
    SELECT * FROM (
        SELECT '{name}' AS column_name, count(*) AS row_count, count(*) - count({name}) AS null_count,
               count(DISTINCT {name}) AS distinct_count, min({numeric_expr}) AS min_value, max({numeric_expr}) AS max_value,
               avg({numeric_expr}) AS mean, stddev_samp({numeric_expr}) AS stddev
        FROM shipments)
    LEFT JOIN (SELECT {string_expr} AS top_value, count(*) AS top_count FROM shipments WHERE {string_expr} IS NOT NULL
               GROUP BY 1 ORDER BY 2 DESC, 1 LIMIT 1) ON true"""


COLUMN_PROFILE = union_all(map(_column_profile_sql, SHIPMENTS.checked))

WORST_OUTLIERS_PER_COLUMN = f"""
WITH cells AS ({unpivot_finite_sql(DEPOT_READINGS)}),
spread AS (
    SELECT column_name, avg(value) AS mean, stddev_samp(value) AS deviation
    FROM cells GROUP BY 1 HAVING min(value) < max(value)),
scored AS (
    SELECT column_name, value, (value - mean) / deviation AS zscore, count(*) AS cell_count,
           min(time) AS first_seen, max(time) AS last_seen
    FROM cells JOIN spread USING (column_name) GROUP BY ALL)
SELECT column_name, row_number() OVER (PARTITION BY column_name ORDER BY abs(zscore) DESC, value)::INT AS place,
       value, zscore, cell_count, first_seen, last_seen
FROM scored WHERE abs(zscore) > 3 QUALIFY place <= 5"""

_PAYLOAD_CELLS = union_all(
    f"""SELECT {MONTH} AS year_month, '{key}' AS field_name, {payload_number_sql(key, "DOUBLE")} AS value
    FROM user_activity_log WHERE activity_type IN ('view_product', 'add_to_cart', 'purchase')"""
    for key in ("price", "quantity", "pageViews")
)

PAYLOAD_FIELD_ANOMALIES = f"""
WITH cells AS MATERIALIZED ({_PAYLOAD_CELLS}),
spread AS (SELECT field_name, avg(value) AS mean, stddev_samp(value) AS deviation FROM cells GROUP BY 1)
SELECT year_month, field_name, count(*) AS row_count, count(*) - count(value) AS null_count,
       20 * null_count > row_count AS null_rate_high,
       count(*) FILTER (deviation > 0 AND abs(value - mean) > 3 * deviation) AS outlier_count
FROM cells JOIN spread USING (field_name) GROUP BY 1, 2"""

PAYLOAD_KEY_PROFILE = f"""
WITH payloads AS (
    SELECT {MONTH} AS year_month, activity_details AS text, if(json_valid(text), text, NULL) AS payload
    FROM user_activity_log),
typed AS (
    SELECT year_month, unnest(json_keys(payload)) AS key_name, unnest(json_type(payload, '$.*')) AS kind FROM payloads)
SELECT year_month, key_name,
       CASE WHEN kind = 'VARCHAR' THEN 'string' WHEN kind IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
            ELSE lower(kind) END AS json_type,
       count(*) AS row_count
FROM typed GROUP BY ALL
UNION ALL
SELECT year_month, NULL, CASE WHEN text IS NULL THEN 'missing' WHEN payload IS NULL THEN 'invalid' ELSE 'no_keys' END,
       count(*)
FROM payloads WHERE coalesce(len(json_keys(payload)), 0) = 0 GROUP BY ALL"""

PRODUCT_VOLUME_SHIFTS = f"""
WITH months AS (
    SELECT product_id, date_trunc('month', activity_timestamp) AS month, count(*) AS n FROM user_activity_log
    WHERE activity_type = 'view_product' AND product_id IS NOT NULL AND activity_timestamp IS NOT NULL GROUP BY 1, 2)
SELECT a.product_id, strftime(a.month, '%Y-%m') AS year_month, a.n AS view_count,
       strftime(b.month, '%Y-%m') AS previous_month, b.n AS previous_count,
       {rounded_ratio_sql("100 * (a.n - b.n)", "b.n", scale=2)} AS change_pct
FROM months a ASOF JOIN months b ON a.product_id = b.product_id AND a.month > b.month
WHERE 2 * abs(a.n - b.n) > b.n AND greatest(a.n, b.n) >= 10"""

_LOG_CELLS = union_all(
    f"SELECT {MONTH} AS month, '{name}' AS column_name, {name} AS value FROM user_activity_log"
    for name in ("user_id", "activity_type", "product_id")
)

VOLUME_SHIFT_DRIVERS = f"""
WITH months AS (
    SELECT {MONTH} AS month, count(*) AS n FROM user_activity_log WHERE activity_timestamp IS NOT NULL GROUP BY 1),
flagged AS (
    SELECT a.month AS year_month, b.month AS earlier
    FROM months a ASOF JOIN months b ON a.month > b.month WHERE 2 * abs(a.n - b.n) > b.n),
changes AS (
    SELECT year_month, column_name, value, count(*) FILTER (month = year_month) AS row_count,
           count(*) FILTER (month = earlier) AS previous_count
    FROM flagged JOIN ({_LOG_CELLS}) ON month IN (year_month, earlier) GROUP BY ALL)
SELECT year_month, column_name,
       row_number() OVER (PARTITION BY year_month, column_name
                          ORDER BY abs(row_count - previous_count) DESC, value NULLS LAST)::INT AS place,
       value, row_count, previous_count
FROM changes WHERE row_count <> previous_count QUALIFY place <= 3"""

ZSCORE_OUTLIERS_BY_PRODUCT = f"""
WITH prices AS MATERIALIZED (
    SELECT product_id, user_id, activity_timestamp, {payload_number_sql("price", "DOUBLE")} AS price
    FROM user_activity_log),
spread AS (
    SELECT product_id, avg(price) AS product_mean, stddev_samp(price) AS deviation
    FROM prices GROUP BY 1 HAVING min(price) < max(price))
SELECT prices.*, product_mean, (price - product_mean) / deviation AS zscore
FROM prices JOIN spread USING (product_id) WHERE abs(zscore) > 3"""

ZSCORE_OUTLIERS_TRAILING = """
WITH days AS (SELECT DISTINCT depot_code, shipped_at::DATE AS day FROM shipments),
baselines AS (
    SELECT d.depot_code, day, count(charge) AS baseline_count, avg(charge::DOUBLE) AS baseline_mean,
           stddev_samp(charge::DOUBLE) AS deviation
    FROM days d JOIN shipments s ON s.depot_code = d.depot_code AND shipped_at::DATE BETWEEN day - 90 AND day - 1
    GROUP BY 1, 2 HAVING count(charge) >= 10 AND min(charge) < max(charge))
SELECT shipment_id, s.depot_code, shipped_at, charge, baseline_count, baseline_mean,
       (charge::DOUBLE - baseline_mean) / deviation AS zscore
FROM shipments s JOIN baselines b ON s.depot_code = b.depot_code AND shipped_at::DATE = day
WHERE abs(zscore) > 3"""

MEDIAN_OUTLIERS = union_all(
    f"""WITH cells AS (SELECT {name}::DOUBLE AS value FROM shipments WHERE isfinite({name}::DOUBLE)),
    distances AS (SELECT value, abs(value - (SELECT median(value) FROM cells)) AS distance FROM cells)
    SELECT '{name}' AS column_name, count(*) AS value_count, median(value) AS median, median(distance) AS mad,
           count(*) FILTER (distance > (SELECT 3 * 1.4826 * nullif(median(distance), 0) FROM distances))
               AS outlier_count
    FROM distances"""
    for name in SHIPMENTS.numbers
)

_SHIPMENT_STRINGS = union_all(
    f"SELECT '{name}' AS column_name, shipped_at AS time, {name} AS value FROM shipments"
    for name in SHIPMENTS.strings
)


def _month_over_month_ctes(unpivoted_sql: str) -> str:
    return f"""
    cells AS (SELECT column_name, strftime(time, '%Y-%m') AS month, value FROM ({unpivoted_sql}) WHERE time IS NOT NULL),
    sizes AS (SELECT column_name, month, count(*) AS n FROM cells GROUP BY 1, 2),
    compared AS (
        SELECT a.column_name, a.month AS year_month, b.month AS earlier, a.n AS size, b.n AS earlier_size
        FROM sizes a ASOF JOIN sizes b ON a.column_name = b.column_name AND a.month > b.month),
    counts AS (
        SELECT column_name, year_month, size, earlier_size, value, count(*) FILTER (month = year_month) AS n,
               count(*) FILTER (month = earlier) AS earlier_n
        FROM compared JOIN cells USING (column_name) WHERE month IN (year_month, earlier) GROUP BY ALL)"""


CATEGORY_DRIFT = f"""
WITH {_month_over_month_ctes(_SHIPMENT_STRINGS)}
SELECT column_name, year_month,
       {rounded_ratio_sql("sum(abs(n * earlier_size - earlier_n * size))", "2 * size * earlier_size")} AS distance,
       count(value) FILTER (earlier_n = 0) AS new_values, count(value) FILTER (n = 0) AS lost_values
FROM counts GROUP BY column_name, year_month, size, earlier_size"""

NUMERIC_DRIFT = f"""
WITH {_month_over_month_ctes(unpivot_finite_sql(SHIPMENTS))},
gaps AS (
    SELECT *, abs(sum(n * earlier_size - earlier_n * size)
                  OVER (PARTITION BY column_name, year_month ORDER BY value)) AS gap
    FROM counts)
SELECT column_name, year_month, size AS value_count, earlier_size AS previous_count,
       {rounded_ratio_sql("max(gap)", "size * earlier_size")} AS distance
FROM gaps GROUP BY column_name, year_month, size, earlier_size"""

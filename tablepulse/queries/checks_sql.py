"""DuckDB SQL equivalents of the anomaly checks, with one statement per check and column."""

from __future__ import annotations

from dataclasses import replace

from tablepulse.queries import shop_sql
from tablepulse.queries.shop_sql import (
    SHIPMENTS,
    TODAY,
    TableSpec,
    rounded_ratio_sql,
    union_all,
)


def format_number_sql(spec: TableSpec, name: str) -> str:
    """Build an expression that formats a numeric column as a string for the anomaly report."""
    if name in spec.exact:
        return f"{name}::VARCHAR"
    sql_type = "FLOAT" if name in spec.floats else "DOUBLE"
    candidates = (
        f"[printf('%.' || digits || 'e', {name}::DOUBLE) FOR digits IN range(1, 17)]"
    )
    shortest_repr = f"[attempt FOR attempt IN {candidates} IF try_cast(attempt AS {sql_type}) = {name}][1]"
    return f"""CASE WHEN {name}::VARCHAR LIKE '%nan' THEN 'NaN'
        WHEN isinf({name}) THEN if({name} > 0, 'Infinity', '-Infinity')
        WHEN {name} = 0 OR (abs({name}) >= 0.001 AND abs({name}) < 1e7) THEN {name}::VARCHAR
        ELSE regexp_replace({shortest_repr}, 'e[+]?(-?)0*', 'E\\1') END"""


def finding_select_sql(
    date_expr: str, name: str, value_expr: str, check_type: str
) -> str:
    """Build the SELECT clause for an anomaly report row."""
    return f"""SELECT {date_expr}::VARCHAR AS date_info, '{name}' AS column_name, {value_expr} AS value,
    '{check_type}' AS check_type"""


def _outlier_findings_sql(
    spec: TableSpec, name: str, threshold: int = 3, baseline: str | None = None
) -> str:
    return f"""{finding_select_sql(spec.time, name, format_number_sql(spec, name), f"ZSCORE > {threshold}")}
    FROM {spec.relation} WHERE {is_outlier(spec, name, threshold, baseline)}"""


def is_outlier(
    spec: TableSpec, name: str, threshold: int = 3, baseline: str | None = None
) -> str:
    """Build a predicate matching numeric values that fail the z-score check."""
    baseline_expr = f"{baseline or name}::DOUBLE"
    finite_rows_sql = f"FROM {spec.relation} WHERE isfinite({baseline_expr})"
    return f"""abs({name}::DOUBLE - (SELECT avg({baseline_expr}) {finite_rows_sql}))
        > (SELECT {threshold} * stddev_samp({baseline_expr}) {finite_rows_sql} HAVING min({baseline_expr}) < max({baseline_expr}))"""


def is_rare(spec: TableSpec, name: str, threshold_pct: int = 5) -> str:
    """Build a predicate matching string values that fail the frequency check."""
    return f"""{name} IN (
        SELECT {name} FROM (SELECT {name}, count(*) AS n FROM {spec.relation} GROUP BY 1)
        QUALIFY 100 * n * count(*) OVER () < {threshold_pct} * sum(n) OVER ())"""


def _rare_findings_sql(spec: TableSpec, name: str, threshold_pct: int = 5) -> str:
    return f"""{finding_select_sql(spec.time, name, name, f"CATEGORY FREQUENCY < {threshold_pct}%")}
    FROM {spec.relation} WHERE {is_rare(spec, name, threshold_pct)}"""


def _naive_timestamp_sql(spec: TableSpec, name: str) -> str:
    return f"make_timestamp(epoch_us({name}))" if name in spec.zoned else name


def is_out_of_range(spec: TableSpec, name: str, as_of: str = TODAY) -> str:
    """Build a predicate matching dates that fail the range check."""
    return f"{_naive_timestamp_sql(spec, name)} NOT BETWEEN TIMESTAMP '2000-01-01' AND TIMESTAMP '{as_of}'"


def date_findings_sql(spec: TableSpec, name: str, as_of: str = TODAY) -> str:
    """Build the query for a column's date range findings."""
    return f"""{finding_select_sql(spec.time, name, f"{_naive_timestamp_sql(spec, name)}::VARCHAR", "DATE RANGE ISSUE")}
    FROM {spec.relation} WHERE {is_out_of_range(spec, name, as_of)}"""


def _null_rate_findings_sql(spec: TableSpec, name: str, threshold_pct: int = 5) -> str:
    check_type = f"NULL ROWS > {threshold_pct}% OF TOTAL ROWS BY YEAR-MONTH"
    return f"""{finding_select_sql("month", name, rounded_ratio_sql("100 * missing", "n") + "::VARCHAR", check_type)}
    FROM (SELECT strftime({spec.time}, '%Y-%m') AS month, count(*) AS n, count(*) - count({name}) AS missing
          FROM {spec.relation} GROUP BY 1)
    WHERE 100 * missing > {threshold_pct} * n"""


def _monthly_counts_sql(spec: TableSpec) -> str:
    return f"""SELECT date_trunc('month', {spec.time}) AS month, count(*) AS n
    FROM {spec.relation} WHERE {spec.time} IS NOT NULL GROUP BY 1"""


def _volume_findings_sql(counts_sql: str, threshold_pct: int = 50) -> str:
    name = "ROW COUNT CHANGE TO PREVIOUS MONTH IS HIGH"
    change_expr = (
        rounded_ratio_sql("100 * (a.n - b.n)", "b.n", scale=2) + "::VARCHAR || '%'"
    )
    check_type = f"ROW COUNT > {threshold_pct}% CHANGE FROM PREVIOUS YEAR-MONTH"
    return f"""{finding_select_sql("strftime(a.month, '%Y-%m')", name, change_expr, check_type)}
    FROM ({counts_sql}) a ASOF JOIN ({counts_sql}) b ON a.month > b.month
    WHERE b.n > 0 AND 100 * abs(a.n - b.n) > {threshold_pct} * b.n"""


def monthly_findings_sql(spec: TableSpec) -> str:
    """Build the query for a table's monthly null-rate and volume findings."""
    return union_all(
        [
            *(_null_rate_findings_sql(spec, name) for name in spec.checked),
            _volume_findings_sql(_monthly_counts_sql(spec)),
        ]
    )


def findings(spec: TableSpec, as_of: str = TODAY) -> str:
    """Build the query for a table's full anomaly report."""
    return union_all(
        [
            *(_outlier_findings_sql(spec, name) for name in spec.numbers),
            *(_rare_findings_sql(spec, name) for name in spec.strings),
            *(date_findings_sql(spec, name, as_of) for name in spec.dates + spec.zoned),
            monthly_findings_sql(spec),
        ]
    )


def report_name_sql(spec: TableSpec) -> str:
    """Return the report table name for the shop's fixed run timestamp, as a SQL literal."""
    return f"'{spec.relation.upper()}_ANOMALIES_2024_06_22_0905'"


ZSCORE_OUTLIERS = union_all(
    _outlier_findings_sql(SHIPMENTS, name) for name in SHIPMENTS.numbers
)
ZSCORE_OUTLIERS_BASELINE = union_all(
    _outlier_findings_sql(SHIPMENTS, name, baseline="lat")
    for name in ("lat", "scan_lat")
)
RARE_CATEGORIES = union_all(
    _rare_findings_sql(SHIPMENTS, name) for name in SHIPMENTS.strings
)
DATE_RANGE_VIOLATIONS = union_all(
    date_findings_sql(SHIPMENTS, name) for name in SHIPMENTS.dates + SHIPMENTS.zoned
)
MONTHLY_NULL_RATES = union_all(
    _null_rate_findings_sql(SHIPMENTS, name) for name in SHIPMENTS.checked
)
MONTHLY_VOLUME_SHIFTS = _volume_findings_sql(_monthly_counts_sql(SHIPMENTS))

MONTHLY_VOLUME_SHIFTS_FILLED = _volume_findings_sql(f"""
    SELECT month, coalesce(n, 0) AS n
    FROM (SELECT unnest(generate_series(min(month), max(month), INTERVAL 1 MONTH)) AS month
          FROM ({_monthly_counts_sql(SHIPMENTS)}))
    LEFT JOIN ({_monthly_counts_sql(SHIPMENTS)}) USING (month)""")

DETECT_ANOMALIES = findings(shop_sql.DEPOT_READINGS)
ACTIVITY_LOG_ANOMALIES = findings(shop_sql.ACTIVITY_LOG)

ANOMALY_ALERT = union_all(
    f"""SELECT {report_name_sql(spec)} AS report_table, count(*) AS anomaly_count,
               'Anomalies Found: ' || {report_name_sql(spec)} AS message
    FROM ({findings(spec)}) HAVING count(*) > 0"""
    for spec in (SHIPMENTS, shop_sql.DEPOT_READINGS, shop_sql.STOCK_COUNTS)
)

ANOMALY_DIGEST = union_all(
    f"""WITH report AS MATERIALIZED ({findings(spec)})
    SELECT 'column' AS grain, '{spec.relation}' AS table_name, check_type, column_name, count(*) AS finding_count
    FROM report GROUP BY ALL
    UNION ALL SELECT 'check', '{spec.relation}', check_type, NULL, count(*) FROM report GROUP BY check_type
    UNION ALL SELECT 'table', '{spec.relation}', NULL, NULL, count(*) FROM report"""
    for spec in (SHIPMENTS, shop_sql.ORDERS, shop_sql.LINEITEM, shop_sql.EVENTS)
)

SHIPMENTS_BEFORE_2024 = replace(
    SHIPMENTS, relation="(SELECT * FROM shipments WHERE shipped_at < '2024-01-01')"
)

ANOMALY_REPORT_DIFF = f"""
WITH earlier AS (
    SELECT f AS finding, count(*) AS n FROM ({findings(SHIPMENTS_BEFORE_2024, "2024-01-01")}) f GROUP BY 1),
later AS (SELECT f AS finding, count(*) AS n FROM ({findings(SHIPMENTS)}) f GROUP BY 1)
SELECT unnest(coalesce(e.finding, l.finding)), coalesce(e.n, 0) AS earlier_count, coalesce(l.n, 0) AS later_count,
       CASE WHEN e.n IS NULL THEN 'new' WHEN l.n IS NULL THEN 'gone' ELSE 'recounted' END AS status
FROM earlier e FULL JOIN later l ON e.finding IS NOT DISTINCT FROM l.finding
WHERE e.n IS DISTINCT FROM l.n"""

_SWEEP_CASES = [
    *(
        ("zscore_outliers", name, t, _outlier_findings_sql(SHIPMENTS, name, t))
        for name in SHIPMENTS.numbers
        for t in (2, 3, 4, 6)
    ),
    *(
        ("rare_categories", name, t, _rare_findings_sql(SHIPMENTS, name, t))
        for name in SHIPMENTS.strings
        for t in (1, 5, 10, 20)
    ),
    *(
        ("monthly_null_rates", name, t, _null_rate_findings_sql(SHIPMENTS, name, t))
        for name in SHIPMENTS.checked
        for t in (1, 5, 10, 20)
    ),
    *(
        (
            "monthly_volume_shifts",
            "",
            t,
            _volume_findings_sql(_monthly_counts_sql(SHIPMENTS), t),
        )
        for t in (10, 25, 50, 100)
    ),
]

ANOMALY_THRESHOLD_SWEEP = union_all(
    f"""SELECT '{check}' AS check_name, nullif('{name}', '') AS column_name, {threshold} AS threshold,
               count(*) AS finding_count FROM ({statement})"""
    for check, name, threshold, statement in _SWEEP_CASES
)

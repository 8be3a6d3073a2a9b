"""Detect dates and timestamps that are implausibly old or in the future."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, datetime, timezone

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import TimestampType

from tablepulse.functions.columns import quoted
from tablepulse.operators.anomalies.findings import (
    DATE_RANGE_LABEL,
    build_finding_columns,
    create_empty_report,
)
from tablepulse.operators.anomalies.watched import TEMPORAL, MonitoredTable
from tablepulse.operators.cells import column_name


def _format_utc(value: date | str) -> str:
    parsed = datetime.fromisoformat(str(value))
    if parsed.tzinfo is not None:
        parsed = parsed.astimezone(timezone.utc).replace(tzinfo=None)
    return parsed.isoformat(sep=" ")


def out_of_range_sql(
    table: MonitoredTable, col_name: str, earliest: date | str, as_of: date | str | None
) -> str:
    """Build a column's out-of-range SQL predicate. Bounds use the matching timestamp type for predicate pushdown."""
    literal_template = (
        "TIMESTAMP_LTZ '{}Z'"
        if table.frame.schema[col_name].dataType == TimestampType()
        else "TIMESTAMP_NTZ '{}'"
    )
    latest = as_of or datetime.now(timezone.utc).date()
    lower_bound = literal_template.format(_format_utc(earliest))
    upper_bound = literal_template.format(_format_utc(latest))
    return f"({quoted(col_name)} < {lower_bound} OR {quoted(col_name)} > {upper_bound})"


def date_range_violations(
    df: DataFrame,
    datetime_col: str,
    cols: Sequence[str] | None = None,
    earliest: date | str = "2000-01-01",
    as_of: date | str | None = None,
) -> DataFrame:
    """Report each date or timestamp strictly before ``earliest`` or after ``as_of``, without a shuffle.

    Dates are interpreted as midnight, so the default ``as_of`` of today (UTC) also reports any timestamp after
    00:00 today. Pass a ``datetime`` for an exact cutoff. Timezone-aware timestamps are converted to UTC.
    """
    table = MonitoredTable(df, datetime_col)
    col_names = table.columns(TEMPORAL, cols)
    if not col_names:
        return create_empty_report(df.sparkSession)
    predicates = [out_of_range_sql(table, name, earliest, as_of) for name in col_names]
    invalid_values = [
        F.when(F.expr(predicate), table.zoneless(name).cast("string"))
        for name, predicate in zip(col_names, predicates)
    ]
    return (
        df.filter(" OR ".join(predicates))
        .select(
            table.time(),
            F.posexplode(F.array(*invalid_values)).alias("position", "value"),
        )
        .filter(F.col("value").isNotNull())
        .select(
            *build_finding_columns(
                F.col("_time"), column_name(col_names), F.col("value"), DATE_RANGE_LABEL
            )
        )
    )

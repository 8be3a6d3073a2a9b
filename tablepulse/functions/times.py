"""Date and time helpers independent of the session time zone. Months are represented by their first day."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, TimestampType

_EPOCH = date(1970, 1, 1)


def start_of_day(day: date) -> Column:
    """Return the start of ``day`` as a ``TIMESTAMP_NTZ``."""
    return F.expr(f"TIMESTAMP_NTZ '{day:%Y-%m-%d} 00:00:00'")


def to_utc_ntz(value: Column, data_type: DataType) -> Column:
    """Convert a time-zone-aware timestamp to ``TIMESTAMP_NTZ`` in UTC; return other types unchanged."""
    if isinstance(data_type, TimestampType):
        return F.timestamp_add(
            "MICROSECOND", F.unix_micros(value), start_of_day(_EPOCH)
        )
    return value


def epoch_seconds(timestamp: Column | str) -> Column:
    """Convert a ``TIMESTAMP_NTZ`` to whole seconds since the Unix epoch."""
    return F.timestamp_diff("SECOND", start_of_day(_EPOCH), timestamp)


def truncate_to_month(timestamp: Column | str) -> Column:
    """Truncate a date or ``TIMESTAMP_NTZ`` to the first day of its month."""
    return F.trunc(F.to_date(timestamp), "month")


def format_month(month: Column | str) -> Column:
    """Format a month as ``yyyy-MM``."""
    month = F.col(month) if isinstance(month, str) else month
    return F.regexp_replace(month.cast("string"), "-01$", "")


def months_apart(start: Column | str, end: Column | str) -> Column:
    """Count the month boundaries between two dates, e.g. 31 January to 1 February is 1."""
    return (F.year(end) - F.year(start)) * 12 + F.month(end) - F.month(start)

"""Assign a check family to each column of a monitored table, based on its current schema."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.types import (
    CharType,
    DataType,
    DateType,
    NumericType,
    StringType,
    StructField,
    TimestampNTZType,
    TimestampType,
    VarcharType,
)

from tablepulse.functions.columns import column, create_metadata_df
from tablepulse.functions.times import truncate_to_month, to_utc_ntz

NUMERIC = "numeric"
CATEGORICAL = "categorical"
TEMPORAL = "temporal"
UNCHECKED = "none"

_FAMILY_TYPES = {
    NUMERIC: (NumericType,),
    CATEGORICAL: (StringType, CharType, VarcharType),
    TEMPORAL: (DateType, TimestampType, TimestampNTZType),
}


def check_family(data_type: DataType) -> str:
    """Return the check family for a data type. Identifiers are checked like any other number or string."""
    return next(
        (
            family
            for family, types in _FAMILY_TYPES.items()
            if isinstance(data_type, types)
        ),
        UNCHECKED,
    )


def resolve_column(df: DataFrame, name: str) -> StructField:
    """Look up a schema field by case-insensitive ``name``, preferring an exact match."""
    matches = [field for field in df.schema if field.name.lower() == name.lower()]
    if not matches:
        raise ValueError(f"The table has no column {name!r}")
    return next((field for field in matches if field.name == name), matches[0])


def get_columns_by_family(
    df: DataFrame, family: str, cols: Sequence[str] | None = None
) -> list[str]:
    """Return all column names in ``family``, or resolve ``cols`` and validate that they belong to it."""
    if cols is None:
        return [
            field.name for field in df.schema if check_family(field.dataType) == family
        ]
    fields = [resolve_column(df, name) for name in cols]
    invalid_cols = [
        field.name for field in fields if check_family(field.dataType) != family
    ]
    if invalid_cols:
        raise ValueError(f"Not {family} columns: {invalid_cols}")
    return list(dict.fromkeys(field.name for field in fields))


class MonitoredTable:
    """A table and its main datetime column, which timestamps the findings and is excluded from checks by default."""

    def __init__(self, df: DataFrame, datetime_col: str) -> None:
        datetime_field = resolve_column(df, datetime_col)
        if check_family(datetime_field.dataType) != TEMPORAL:
            raise ValueError(
                f"Column {datetime_field.name!r} is {datetime_field.dataType.simpleString()}, not a date or timestamp"
            )
        self.frame = df
        self.datetime_col = datetime_field.name
        self.fields = [
            field for field in df.schema if field.name != datetime_field.name
        ]

    def columns(self, family: str, cols: Sequence[str] | None = None) -> list[str]:
        """Return the columns in ``family`` except the main datetime column, or those named in ``cols``."""
        col_names = get_columns_by_family(self.frame, family, cols)
        return (
            col_names
            if cols is not None
            else [name for name in col_names if name != self.datetime_col]
        )

    def checked_columns(self, cols: Sequence[str] | None = None) -> list[str]:
        """Return all checkable columns except the main datetime column, or those in ``cols`` regardless of type."""
        if cols is not None:
            return list(
                dict.fromkeys(resolve_column(self.frame, name).name for name in cols)
            )
        return [
            field.name
            for field in self.fields
            if check_family(field.dataType) != UNCHECKED
        ]

    def zoneless(self, name: str) -> Column:
        """Return a temporal column, converting timezone-aware timestamps to timezone-naive UTC."""
        return to_utc_ntz(column(name), self.frame.schema[name].dataType)

    def time(self) -> Column:
        """Return the main datetime column, aliased as ``_time``."""
        return self.zoneless(self.datetime_col).alias("_time")

    def month(self) -> Column:
        """Return the main datetime column truncated to the month, aliased as ``month_start``."""
        return truncate_to_month(self.zoneless(self.datetime_col)).alias("month_start")


def column_checks(df: DataFrame, datetime_col: str) -> DataFrame:
    """Return ``column_name, data_type, check_family`` for every column except ``datetime_col``. No rows are read."""
    column_metadata = [
        (
            field.name,
            field.dataType.simpleString().lower(),
            check_family(field.dataType),
        )
        for field in MonitoredTable(df, datetime_col).fields
    ]
    return create_metadata_df(
        df.sparkSession,
        column_metadata,
        "column_name string, data_type string, check_family string",
    )

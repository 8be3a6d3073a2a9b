"""Unpivot a table to long format, with one row per cell.

Statistics are grouped by column ``position`` instead of using a separate aggregate per column. This keeps the
generated code the same size for any table width, giving about a 5x speedup on a table with 60 numeric columns.
Per-column expressions are passed as SQL strings, which takes one JVM call instead of several per column.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablepulse.functions.columns import constant, quoted
from tablepulse.functions.numbers import is_finite


def cells(
    df: DataFrame, expressions: Iterable[str], data_type: str, *id_cols: Column | str
) -> DataFrame:
    """Unpivot each row into one row per SQL expression, with ``id_cols``, ``position`` and ``value``."""
    values_sql = ", ".join(
        f"CAST({expression} AS {data_type})" for expression in expressions
    )
    values_array = F.expr(f"CAST(array({values_sql}) AS array<{data_type}>)")
    return df.select(*id_cols, F.posexplode(values_array).alias("position", "value"))


def unpivot_numeric(
    df: DataFrame, col_names: Sequence[str], *id_cols: Column | str
) -> DataFrame:
    """Unpivot the given columns, casting values to double."""
    return cells(df, map(quoted, col_names), "double", *id_cols)


def unpivot_finite(
    df: DataFrame, col_names: Sequence[str], *id_cols: Column | str
) -> DataFrame:
    """Unpivot the given numeric columns, dropping null, NaN and infinite values."""
    return unpivot_numeric(df, col_names, *id_cols).filter(is_finite(F.col("value")))


def unpivot_strings(
    df: DataFrame, col_names: Sequence[str], *id_cols: Column | str
) -> DataFrame:
    """Unpivot the given columns, casting values to string."""
    return cells(df, map(quoted, col_names), "string", *id_cols)


def lookup_by_position(values: Iterable[object], data_type: str) -> Column:
    """Return an expression that indexes the per-column ``values`` by each cell's ``position``."""
    return constant(list(values), f"array<{data_type}>")[F.col("position")]


def column_name(col_names: Sequence[str]) -> Column:
    """Return each cell's source column name, aliased as ``column_name``."""
    return lookup_by_position(col_names, "string").alias("column_name")


def reindex_by_column_name(stats_df: DataFrame, col_names: Sequence[str]) -> DataFrame:
    """Replace ``position`` with ``column_name``, adding a row of nulls for each column that had no cells."""
    positions_df = stats_df.sparkSession.range(
        len(col_names), numPartitions=1
    ).selectExpr("int(id) AS position")
    return (
        positions_df.join(stats_df, "position", "left")
        .select(column_name(col_names), "*")
        .drop("position")
    )

"""Helpers for quoting column names and building literals."""

from __future__ import annotations

import json
from collections.abc import Iterable, Mapping, Sequence
from functools import reduce
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def quoted(name: str) -> str:
    """Quote ``name`` as a SQL identifier so that dots, spaces and SQL syntax are treated literally."""
    return "`" + name.replace("`", "``") + "`"


def column(name: str) -> Column:
    """Return the top-level column with the literal name ``name``."""
    return F.col(quoted(name))


def constant(value: Any, data_type: str) -> Column:
    """Build a single literal from a nested Python value; ``lit`` would make a JVM call for every element."""
    return F.from_json(F.lit(json.dumps(value)), data_type)


def create_metadata_df(
    spark: SparkSession, rows: Iterable[Sequence[Any]], schema: str
) -> DataFrame:
    """Create a small metadata DataFrame without the Python workers that ``createDataFrame`` needs at read time."""
    row_type = StructType.fromDDL(schema)
    records = [dict(zip(row_type.names, row, strict=True)) for row in rows]
    return spark.range(1, numPartitions=1).select(
        F.inline(constant(records, f"array<{row_type.simpleString()}>"))
    )


def union_table_results(results: Mapping[str, DataFrame]) -> DataFrame:
    """Union per-table results, adding ``table_name`` as the first column."""
    tagged_dfs = [
        df.select(F.lit(name).alias("table_name"), "*") for name, df in results.items()
    ]
    return reduce(DataFrame.unionByName, tagged_dfs)


def evaluated_once(frame: DataFrame, name: str) -> DataFrame:
    """Block predicate pushdown on an expensive column so that downstream filters do not recompute it."""
    return frame.withColumn(name, F.explode(F.array(column(name))))

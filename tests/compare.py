"""Helpers for comparing Spark results with expected rows or with DuckDB queries over the same Parquet files."""

from __future__ import annotations

import math
import re
from collections.abc import Callable, Iterable, Sequence
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame, SparkSession


def run_sql(data_dir: str, query: str) -> tuple[list[str], list[tuple]]:
    """Register each Parquet table in ``data_dir`` as a DuckDB view and return the query's column names and rows."""
    with duckdb.connect() as connection:
        for table_path in Path(data_dir).glob("*.parquet"):
            files = table_path / "*.parquet" if table_path.is_dir() else table_path
            connection.execute(
                f"CREATE VIEW {table_path.stem} AS SELECT * FROM read_parquet('{files}')"
            )
        result = connection.sql(query)
        return result.columns, result.fetchall()


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as tuples in a deterministic order, with nulls last."""
    return _sort_rows((df.select(*columns) if columns else df).collect())


def _sort_rows(rows: Iterable[Sequence]) -> list[tuple]:
    def sort_key(row: tuple) -> list:
        non_float_key = [
            (value is None, value) for value in row if not isinstance(value, float)
        ]
        return [
            non_float_key,
            [f"{value:.6e}" for value in row if isinstance(value, float)],
        ]

    return sorted(map(tuple, rows), key=sort_key)


def _values_match(actual: object, expected: object, tolerance: float) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        both_nan = math.isnan(actual) and math.isnan(expected)
        return both_nan or math.isclose(
            actual, expected, rel_tol=tolerance, abs_tol=1e-12
        )
    return actual == expected


def assert_rows(
    df: DataFrame, expected: Iterable[Sequence], tolerance: float = 1e-9
) -> None:
    """Assert that ``df`` has exactly the expected rows, duplicates included, in any order. Floats use ``tolerance``."""
    actual_rows = collect_sorted_rows(df)
    expected_rows = _sort_rows(expected)
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        assert len(actual_row) == len(expected_row) and all(
            map(_values_match, actual_row, expected_row, [tolerance] * len(actual_row))
        ), f"{actual_row} != {expected_row}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows instead of {len(expected_rows)}"


def assert_matches_sql(df: DataFrame, data_dir: str, query: str) -> None:
    """Assert that ``df`` matches the query's columns and rows, with no Cartesian or nested loop join in its plan."""
    assert not re.search("CartesianProduct|NestedLoopJoin", get_physical_plan(df))
    expected_columns, expected = run_sql(data_dir, query)
    assert df.columns == expected_columns
    assert_rows(df, expected)


def count_scanned_rows(spark: SparkSession, path: str) -> int:
    """Count the rows the session's recent queries read from a Parquet directory, using Spark SQL metrics."""
    spark._jsc.sc().listenerBus().waitUntilEmpty()
    store = spark._jsparkSession.sharedState().statusStore()
    as_java = spark._jvm.scala.jdk.javaapi.CollectionConverters.asJava
    counts = {}
    for execution in as_java(store.executionsList()):
        if path in execution.physicalPlanDescription():
            metrics = store.executionMetrics(execution.executionId()).mkString(";")
            values = dict(re.findall(r"(\d+) -> (\d[\d,]*)", metrics))
            for node in as_java(store.planGraph(execution.executionId()).allNodes()):
                for metric in (
                    as_java(node.metrics())
                    if node.name().startswith("Scan parquet")
                    else []
                ):
                    if (
                        metric.name() == "number of output rows"
                        and str(metric.accumulatorId()) in values
                    ):
                        counts[metric.accumulatorId()] = int(
                            values[str(metric.accumulatorId())].replace(",", "")
                        )
    return sum(counts.values())


def count_shuffled_rows(spark: SparkSession, action: Callable[[], object]) -> int:
    """Run ``action`` and return the number of shuffle records written."""
    return _sum_metric(spark, action, "Exchange", "shuffle records written")


def count_broadcast_rows(spark: SparkSession, action: Callable[[], object]) -> int:
    """Run ``action`` and return the total number of rows broadcast."""
    return _sum_metric(spark, action, "BroadcastExchange", "number of output rows")


def _sum_metric(
    spark: SparkSession, action: Callable[[], object], node_name: str, metric_name: str
) -> int:
    store = spark._jsparkSession.sharedState().statusStore()
    as_java = spark._jvm.scala.jdk.javaapi.CollectionConverters.asJava

    def get_execution_ids() -> set[int]:
        spark._jsc.sc().listenerBus().waitUntilEmpty()
        return {
            execution.executionId() for execution in as_java(store.executionsList())
        }

    previous_ids, counts = get_execution_ids(), {}
    action()
    for execution_id in get_execution_ids() - previous_ids:
        values = dict(
            re.findall(
                r"(\d+) -> (\d[\d,]*)",
                store.executionMetrics(execution_id).mkString(";"),
            )
        )
        for node in as_java(store.planGraph(execution_id).allNodes()):
            if node.name() == node_name:
                [accumulator_id] = re.findall(
                    rf"\({metric_name},(\d+),", node.metrics().mkString(";")
                )
                counts[accumulator_id] = int(
                    values.get(accumulator_id, "0").replace(",", "")
                )
    return sum(counts.values())


def get_physical_plan(df: DataFrame) -> str:
    """Return the initial physical plan, or the final adaptive plan once ``df`` has been collected."""
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )

"""Incrementally maintained column statistics for the numeric and null checks."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablepulse.functions.moments import empty_moments, merge_moments, stddev
from tablepulse.operators.anomalies.numeric import compute_numeric_statistics
from tablepulse.operators.anomalies.watched import NUMERIC, get_columns_by_family
from tablepulse.operators.cells import reindex_by_column_name
from tablepulse.sources.warehouse import Warehouse


class ColumnStatistics:
    """Mergeable statistics for every numeric column of a table. Earlier batches are never rescanned."""

    SCHEMA = (
        "column_name string, row_count bigint, null_count bigint,"
        " moments struct<n: bigint, mean: double, spread: double>, batch_ids array<string>"
    )

    def __init__(self, warehouse: Warehouse, table_name: str) -> None:
        self._table = warehouse.table(f"{table_name}_column_stats")

    def add(self, batch_id: int | str, batch: DataFrame) -> None:
        """Merge a batch unless its ID was already processed. IDs and statistics are saved in the same write."""
        stored = self._table.read(self.SCHEMA) if self._table.exists() else None
        if (
            stored is not None
            and not stored.filter(
                F.array_contains("batch_ids", str(batch_id))
            ).isEmpty()
        ):
            return
        numeric_cols = get_columns_by_family(batch, NUMERIC)
        batch_stats = reindex_by_column_name(
            compute_numeric_statistics(batch, numeric_cols), numeric_cols
        ).select(
            "column_name",
            F.coalesce("row_count", F.lit(0)).alias("row_count"),
            F.coalesce("null_count", F.lit(0)).alias("null_count"),
            F.coalesce("moments", empty_moments()).alias("moments"),
            F.array(F.lit(str(batch_id))).alias("batch_ids"),
        )
        grouped_stats = (
            batch_stats if stored is None else stored.unionByName(batch_stats)
        ).groupBy("column_name")
        self._table.replace(
            grouped_stats.agg(
                F.sum("row_count").alias("row_count"),
                F.sum("null_count").alias("null_count"),
                merge_moments(F.collect_list("moments")).alias("moments"),
                F.flatten(F.collect_list("batch_ids")).alias("batch_ids"),
            )
        )

    def read(self) -> DataFrame:
        """Each column's rows, nulls, and the count, mean and sample deviation of its finite values."""
        return self._table.read(self.SCHEMA).select(
            "column_name",
            "row_count",
            "null_count",
            F.col("moments.n").alias("value_count"),
            F.col("moments.mean").alias("mean"),
            stddev(F.col("moments")).alias("stddev"),
        )

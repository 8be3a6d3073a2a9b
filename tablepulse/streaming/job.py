"""Base classes for streaming jobs, handling checkpoints, triggers and backfills."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Iterable
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from tablepulse.sources.warehouse import Warehouse


class StreamJob(ABC):
    """A streaming job that stores checkpoints with its tables, so any process can resume it from the warehouse."""

    def __init__(self, warehouse: Warehouse, name: str) -> None:
        self.warehouse = warehouse
        self.name = name

    @abstractmethod
    def writers(self, stream: DataFrame) -> dict[str, DataStreamWriter]:
        """Return the job's stream writers by table name, with no trigger or checkpoint configured."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Read the output written so far."""

    def start(self, stream: DataFrame, **trigger: Any) -> list[StreamingQuery]:
        """Start or resume the job. ``trigger`` is forwarded to Spark, e.g. ``processingTime="1 minute"``.

        The first run permanently fixes the number of state partitions at the session's shuffle partition count.
        """
        queries = []
        for table_name, writer in self.writers(stream).items():
            configured_writer = writer.trigger(**trigger) if trigger else writer
            queries.append(
                configured_writer.start(
                    checkpointLocation=self.warehouse.folder(f"{table_name}.checkpoint")
                )
            )
        return queries

    def catch_up(self, stream: DataFrame) -> None:
        """Process all data that has arrived since the last run, then stop."""
        queries = self.start(stream, availableNow=True)
        try:
            for query in queries:
                query.awaitTermination()
        finally:
            for query in queries:
                query.stop()

    def backfill(self, batches: Iterable[DataFrame]) -> DataFrame:
        """Replay historical batches through the job's input directory and return the result.

        The job stops after each batch and resumes from its checkpoint for the next.
        """
        input_dir = self.warehouse.folder(f"{self.name}.inbox")
        for batch_df in batches:
            batch_df.write.mode("append").parquet(input_dir)
            self.catch_up(
                self.warehouse.spark.readStream.schema(batch_df.schema).parquet(
                    input_dir
                )
            )
        return self.read()


class LiveReport(StreamJob):
    """A job that overwrites a small report table after each micro-batch, which also removes stale rows."""

    # Complete mode suits aggregates with one row per month or window. Those that grow with the data must use "update".
    output_mode = "complete"

    def __init__(self, warehouse: Warehouse, name: str) -> None:
        super().__init__(warehouse, name)
        self._table = warehouse.table(name)

    @abstractmethod
    def aggregate(self, stream: DataFrame) -> DataFrame:
        """Build the streaming aggregation that Spark maintains in its state store."""

    @abstractmethod
    def report(self, batch_df: DataFrame, batch_id: int) -> DataFrame:
        """Return the table's new contents. Must be idempotent, since Spark may replay an already saved batch."""

    def writers(self, stream: DataFrame) -> dict[str, DataStreamWriter]:
        return {
            self.name: self.aggregate(stream)
            .writeStream.outputMode(self.output_mode)
            .foreachBatch(self._save)
        }

    def read(self) -> DataFrame:
        return self._table.read()

    def _with_saved(self, df: DataFrame) -> DataFrame:
        return (
            df.unionByName(self._table.read(df.schema)) if self._table.exists() else df
        )

    def _added_to_saved(
        self, changes_df: DataFrame, key_col: str, batch_id: int
    ) -> DataFrame:
        """Add ``changes_df`` to the saved counts. Saved rows record their last batch ID, so replays are idempotent."""
        is_already_applied = F.col("batch_id") == batch_id
        totals = [
            F.coalesce(
                F.sum(F.when(is_already_applied, F.col(name))), F.sum(name)
            ).alias(name)
            for name in changes_df.columns
            if name != key_col
        ]
        combined_df = self._with_saved(
            changes_df.withColumn("batch_id", F.lit(None).cast("bigint"))
        )
        return combined_df.groupBy(key_col).agg(
            *totals, F.lit(batch_id).cast("bigint").alias("batch_id")
        )

    def _save(self, batch_df: DataFrame, batch_id: int) -> None:
        self._table.replace(self.report(batch_df, batch_id))

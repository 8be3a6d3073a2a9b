"""Versioned Parquet tables with atomic writes, used to store job results.

Each write goes to a new version directory, ``<table>/<number>-<id>``, and becomes visible once committed. A job can
therefore overwrite the table it is reading, and readers never see a partial write.

Retention: a process keeps the active versions and those superseded by its last write, and deletes older versions
that it wrote itself. It never deletes another process's versions; ``Table.superseded`` lists those directories.
"""

from __future__ import annotations

import re
import uuid
from collections import defaultdict
from collections.abc import Iterable, Mapping
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame, DataFrameWriter, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tablepulse.runtime import run_concurrently, hadoop_path, new_shared_path
from tablepulse.sources.catalog import ExternalTable

_TABLE_NAME_PATTERN = re.compile(r"[^\W_][\w.-]*")
_PARTITION_COLUMN = "part"
_SUCCESS_MARKER = "_SUCCESS"
# Suffixes for delta versions (changes only) and tombstone versions (table dropped).
_DELTA, _WITHDRAWN = "-delta", "-withdrawn"

_versions_written_by_process: dict[str, set[str]] = defaultdict(set)


def _write_without_success_marker(writer: DataFrameWriter, path: str) -> None:
    writer.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false").parquet(
        path
    )


class _VersionedFolder:
    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.path = path

    def _matches(self, pattern: str) -> list[list[str]]:
        file_system, glob_path = hadoop_path(self.spark, f"{self.path}/{pattern}")
        statuses = file_system.globStatus(glob_path) or []
        return sorted(
            status.getPath().toString().split("/")[-pattern.count("/") - 1 :]
            for status in statuses
        )

    def _versions(self) -> list[str]:
        return [version for version, _ in self._matches(f"*/{_SUCCESS_MARKER}")]

    def _next_version(self) -> str:
        versions = self._versions()
        number = int(versions[-1].split("-")[0]) + 1 if versions else 1
        return f"{number:010d}-{uuid.uuid4().hex[:12]}"

    def _write(self, writer: DataFrameWriter, suffix: str = "") -> str:
        """Write an uncommitted version and return its name."""
        version = self._next_version() + suffix
        _write_without_success_marker(writer, f"{self.path}/{version}")
        return version

    def _commit(self, version: str, active_versions: Iterable[str]) -> None:
        """Commit ``version``, then delete this process's earlier versions that are not in ``active_versions``."""
        file_system, marker = hadoop_path(
            self.spark, f"{self.path}/{version}/{_SUCCESS_MARKER}"
        )
        file_system.create(marker).close()
        owned_versions = _versions_written_by_process[self.path]
        for stale_version in owned_versions.difference(active_versions):
            file_system.delete(
                hadoop_path(self.spark, f"{self.path}/{stale_version}")[1], True
            )
            owned_versions.remove(stale_version)
        owned_versions.add(version)


class Table(_VersionedFolder):
    """A table that is overwritten in full. If ``catalog_name`` is set, SQL can query the current version by name."""

    def __init__(
        self, spark: SparkSession, path: str, catalog_name: ExternalTable | None = None
    ) -> None:
        super().__init__(spark, path)
        self.catalog_name = catalog_name

    def exists(self) -> bool:
        """Return whether the table has a committed version and has not since been dropped."""
        return bool(self._current())

    def location(self) -> str:
        """Return the path of the current version, a plain Parquet directory."""
        active_versions = self._current()
        if not active_versions:
            raise FileNotFoundError(f"No table has been saved at {self.path}")
        return f"{self.path}/{active_versions[0]}"

    def superseded(self) -> list[str]:
        """Return the paths of superseded versions, oldest first. They can be deleted once no reader uses them."""
        versions = self._versions()
        return [
            f"{self.path}/{version}"
            for version in versions[: -max(len(self._current()), 1)]
        ]

    def read(self, schema: StructType | str | None = None) -> DataFrame:
        """Read the current version. Passing ``schema`` avoids a schema inference job."""
        reader = self.spark.read if schema is None else self.spark.read.schema(schema)
        return reader.parquet(self.location())

    def replace(self, df: DataFrame) -> DataFrame:
        """Create or overwrite the table and return a DataFrame that reads the new version.

        The result stays readable through the next overwrite; the one after that may delete its files.
        """
        self._commit(self._write(df.write), self._current())
        self.publish(df.schema)
        return self.read(df.schema)

    def replace_or_withdraw(self, df: DataFrame) -> int:
        """Overwrite the table, or drop it if ``df`` is empty. Evaluate ``df`` once and return its row count."""
        staging_dir = f"{self.path}.staging-{uuid.uuid4().hex}"
        observation = Observation()
        _write_without_success_marker(
            df.observe(observation, F.count("*").alias("rows")).write, staging_dir
        )
        file_system, staging_path = hadoop_path(self.spark, staging_dir)
        if not observation.get["rows"]:
            file_system.delete(staging_path, True)
            self.withdraw()
            return 0
        version = self._next_version()
        _, target_path = hadoop_path(self.spark, f"{self.path}/{version}")
        if not (
            file_system.mkdirs(target_path.getParent())
            and file_system.rename(staging_path, target_path)
        ):
            raise OSError(f"Could not move {staging_dir} into {self.path}")
        self._commit(version, self._current())
        self.publish(df.schema)
        return observation.get["rows"]

    def withdraw(self) -> None:
        """Drop the table by committing a tombstone version and removing its catalog entry."""
        if active_versions := self._current():
            self._commit(self._next_version() + _WITHDRAWN, active_versions)
        if self.catalog_name:
            self.catalog_name.release(self.spark)

    def publish(self, schema: StructType | None = None) -> None:
        """Point the table's catalog entry, if any, at the current version. Called after every overwrite."""
        if self.catalog_name:
            self.catalog_name.point_to(
                self.spark, self.location(), schema or self.read().schema
            )

    def _current(self) -> list[str]:
        """Return the latest full snapshot version and any subsequent deltas."""
        versions = self._versions()
        base_indices = [
            index
            for index, version in enumerate(versions)
            if not version.endswith(_DELTA)
        ]
        return (
            versions[base_indices[-1] :]
            if base_indices and not versions[base_indices[-1]].endswith(_WITHDRAWN)
            else []
        )


class LayeredTable(Table):
    """A table that stores changes as deltas until an overwrite compacts them. ``read`` excludes the deltas."""

    def append_delta(self, df: DataFrame) -> int:
        """Append ``df`` as a delta without reading the table, and return the new number of deltas."""
        active_versions = self._current()
        self._commit(self._write(df.write, _DELTA), active_versions)
        return len(active_versions)

    def deltas(self, schema: StructType | str) -> DataFrame:
        """Read the rows appended since the last overwrite."""
        return self.spark.read.schema(schema).parquet(
            *[f"{self.path}/{version}" for version in self._current()[1:]]
        )


class PartitionedTable(_VersionedFolder):
    """A table with dynamic partition overwrite. Reads use the latest committed version of each partition."""

    def __init__(
        self, spark: SparkSession, path: str, schema: StructType | str
    ) -> None:
        super().__init__(spark, path)
        self.schema = schema

    def _current_versions(self) -> dict[str, str]:
        committed = set(self._versions())
        partition_dirs = self._matches(f"*/{_PARTITION_COLUMN}=*")
        return {
            dir_name.partition("=")[2]: version
            for version, dir_name in partition_dirs
            if version in committed
        }

    def read(self, partitions: Iterable[object] | None = None) -> DataFrame:
        """Read the given partitions, or all by default. The result is empty if the table was never written."""
        versions = self._current_versions()
        selected = (
            versions.keys()
            if partitions is None
            else versions.keys() & map(str, partitions)
        )
        paths = [
            f"{self.path}/{versions[name]}/{_PARTITION_COLUMN}={name}"
            for name in sorted(selected)
        ]
        return self.spark.read.schema(self.schema).parquet(*paths)

    def replace_partitions(
        self,
        df: DataFrame,
        partition_expr: Column,
        carried_over: DataFrame | None = None,
    ) -> None:
        """Atomically overwrite the partitions present in ``df``, leaving the others unchanged.

        ``carried_over`` holds existing rows to retain in those partitions; they are rewritten without a shuffle.
        """
        output_df = df.withColumn(_PARTITION_COLUMN, partition_expr).hint(
            "rebalance", _PARTITION_COLUMN
        )
        if carried_over is not None:
            output_df = output_df.unionByName(
                carried_over.withColumn(_PARTITION_COLUMN, partition_expr)
            )
        self._commit(
            self._write(output_df.write.partitionBy(_PARTITION_COLUMN)),
            self._current_versions().values(),
        )


class KeyedTable(_VersionedFolder):
    """A table of keyed entries. Each is a table in its own directory, so writing one never lists the others."""

    def __init__(
        self, spark: SparkSession, path: str, schema: StructType | str
    ) -> None:
        super().__init__(spark, path)
        self.schema = schema

    def entry(self, key: object) -> Table:
        """Return a handle to the entry for ``key``, which may not exist yet."""
        return Warehouse(self.spark, self.path).table(str(key))

    def put(self, key: object, df: DataFrame) -> None:
        """Create or overwrite the entry for ``key`` with ``df``, so retries are idempotent."""
        self.entry(key).replace(df)

    def exists(self) -> bool:
        """Return whether the table has any entries."""
        return bool(self._folders())

    def read(self) -> DataFrame:
        """Read the rows of all entries."""
        return self.spark.read.schema(self.schema).parquet(*self._folders())

    def _folders(self) -> list[str]:
        latest = {
            key: version for key, version, _ in self._matches(f"*/*/{_SUCCESS_MARKER}")
        }
        return [
            f"{self.path}/{key}/{version}"
            for key, version in latest.items()
            if not version.endswith(_WITHDRAWN)
        ]


@dataclass(frozen=True)
class Warehouse:
    """A directory of named tables on storage shared by all executors.

    If ``namespace`` is set, tables written through ``table`` are also registered in the Spark catalog.
    """

    spark: SparkSession
    root: str
    namespace: str | None = None

    @classmethod
    def fresh(cls, spark: SparkSession, namespace: str | None = None) -> Warehouse:
        """Create an empty warehouse in the session's shared directory."""
        return cls(spark, new_shared_path(spark, "warehouse"), namespace)

    def folder(self, name: str) -> str:
        """Return the path for ``name``, rejecting names that allow path traversal or act as glob patterns."""
        if not _TABLE_NAME_PATTERN.fullmatch(name):
            raise ValueError(f"Not a valid table name: {name!r}")
        return f"{self.root.rstrip('/')}/{name}"

    def table(self, name: str) -> Table:
        """Return a handle to the table ``name``, which may not exist yet."""
        return Table(
            self.spark,
            self.folder(name),
            ExternalTable(self.namespace, name) if self.namespace else None,
        )

    def replace_all(self, tables: Mapping[str, DataFrame]) -> list[DataFrame]:
        """Overwrite several tables concurrently and return DataFrames that read the new versions."""
        return run_concurrently(
            self.spark,
            *[partial(self.table(name).replace, df) for name, df in tables.items()],
        )

    def layered_table(self, name: str) -> LayeredTable:
        """Return a handle to the layered table ``name``, which may not exist yet."""
        return LayeredTable(self.spark, self.folder(name))

    def ledger(self, name: str, schema: StructType | str) -> KeyedTable:
        """Return a handle to the keyed table ``name``, which may have no entries yet."""
        return KeyedTable(self.spark, self.folder(name), schema)

    def partitioned_table(
        self, name: str, schema: StructType | str
    ) -> PartitionedTable:
        """Return a handle to the partitioned table ``name``, which may not exist yet."""
        return PartitionedTable(self.spark, self.folder(name), schema)

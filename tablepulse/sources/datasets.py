"""Reader for input tables stored as ``<name>.parquet`` in a single directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the table ``name`` with its current schema."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")

"""Runtime helpers for multi-step jobs: shared scratch storage, lineage truncation and concurrent actions."""

from __future__ import annotations

import math
import tempfile
import uuid
from collections.abc import Callable, Sequence
from concurrent.futures import ThreadPoolExecutor
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, Observation, SparkSession

MAX_PARALLEL_ACTIONS = 6
SHUFFLE_PARTITIONS_SETTING = "spark.sql.shuffle.partitions"
TASK_ROWS_SETTING = "spark.tablepulse.taskRows"

_DEFAULT_TASK_ROWS = str(500_000)


def get_shared_dir(spark: SparkSession) -> str:
    """The folder that every executor can reach, as named by ``spark.checkpoint.dir``.

    Only a local session may leave it unset; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if sc.master != "local" and not sc.master.startswith("local["):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that all executors share."
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="tablepulse-"))
    return sc.getCheckpointDir()


def new_shared_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the shared directory."""
    return f"{get_shared_dir(spark)}/{prefix}-{uuid.uuid4().hex}"


def hadoop_path(spark: SparkSession, path: str) -> tuple[Any, Any]:
    """Return the Hadoop ``FileSystem`` and ``Path`` for a location on any storage that Spark can write to."""
    jvm_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return jvm_path.getFileSystem(spark._jsc.hadoopConfiguration()), jvm_path


def create_scratch_dir(spark: SparkSession, prefix: str) -> str:
    """Create a scratch directory under the shared directory. It is deleted when the application exits."""
    path = new_shared_path(spark, prefix)
    fs, jvm_path = hadoop_path(spark, path)
    fs.mkdirs(jvm_path)
    fs.deleteOnExit(jvm_path)
    return path


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to a new scratch table in the shared directory and read it back.

    The result survives executor loss, has no lineage and gives the optimizer accurate size statistics.
    The scratch table is deleted when the application exits.
    """
    spark = df.sparkSession
    path = f"{create_scratch_dir(spark, 'scratch')}/rows"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def checkpoint(df: DataFrame) -> DataFrame:
    """Eagerly write ``df`` to a reliable checkpoint in the shared directory.

    This takes half the time of ``materialize`` for a small result, but a large one is slower to read back.
    """
    sc = df.sparkSession.sparkContext
    shared_dir = get_shared_dir(df.sparkSession)
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(shared_dir)
    return df.checkpoint()


def checkpoint_and_aggregate(df: DataFrame, agg_expr: Column) -> tuple[DataFrame, Any]:
    """Checkpoint ``df`` and evaluate ``agg_expr`` in the same pass. A null aggregate is returned as 0."""
    observation = Observation()
    checkpointed_df = checkpoint(df.observe(observation, agg_expr.alias("measure")))
    return checkpointed_df, observation.get["measure"] or 0


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently so that straggler tasks do not leave executors idle."""
    with ThreadPoolExecutor(MAX_PARALLEL_ACTIONS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get(SHUFFLE_PARTITIONS_SETTING))


def repartition_by_keys(
    df: DataFrame, keys: Sequence[str], row_count: int
) -> DataFrame:
    """Repartition ``df`` by ``keys`` into enough partitions to process ``row_count`` rows within the per-task budget.

    Spark sizes partitions by compressed bytes, which is a poor estimate of the memory a sort or aggregation needs.
    """
    spark = df.sparkSession
    num_partitions = math.ceil(
        row_count / int(spark.conf.get(TASK_ROWS_SETTING, _DEFAULT_TASK_ROWS))
    )
    return df.repartition(
        max(num_partitions, spark.sparkContext.defaultParallelism), *keys
    )

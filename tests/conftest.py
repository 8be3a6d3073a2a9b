from __future__ import annotations

import os
from collections.abc import Callable, Iterator
from concurrent.futures import Future, ThreadPoolExecutor

import pytest
from pyspark.sql import SparkSession

from tablepulse.operators.joins import BROADCAST_BYTES_SETTING, HOT_KEY_ROWS_SETTING
from tablepulse.session import BATCH_JVM_OPTIONS, build_session
from tablepulse.sources.warehouse import Warehouse

pytest.register_assert_rewrite("tests.compare")


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    """Yield a SparkSession in a time zone with daylight saving time, so time-zone-dependent results fail tests."""
    settings = {
        "spark.sql.session.timeZone": "America/New_York",
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "6g",
        "spark.driver.extraJavaOptions": BATCH_JVM_OPTIONS,
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
    }
    session = build_session("tablepulse-tests", "local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> str:
    """Return the directory containing the sample tables for each scale factor."""
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def data_dir(data_root: str) -> str:
    return f"{data_root}/sf0.01"


@pytest.fixture(scope="session")
def largest_data_dir(data_root: str) -> str:
    return f"{data_root}/sf0.1"


@pytest.fixture(scope="module")
def side_by_side(
    request: pytest.FixtureRequest,
) -> Iterator[Callable[[Callable[[str], None]], dict[str, Future]]]:
    """Yield a function that submits a check for the ``name`` parameter of each selected test in the module.

    The checks run concurrently because small Spark jobs spend most of their time waiting.
    """
    callspecs = [
        getattr(item, "callspec", None)
        for item in request.session.items
        if item.module is request.module
    ]
    names = [
        callspec.params["name"]
        for callspec in callspecs
        if callspec and "name" in callspec.params
    ]
    pool = ThreadPoolExecutor(4)
    yield lambda check: {name: pool.submit(check, name) for name in names}
    pool.shutdown(cancel_futures=True)


@pytest.fixture
def warehouse(spark: SparkSession) -> Warehouse:
    return Warehouse.fresh(spark)


@pytest.fixture
def configure(
    spark: SparkSession, request: pytest.FixtureRequest
) -> Callable[[str, int], None]:
    """Return a function that overrides a default session setting for the duration of the test."""

    def override(name: str, value: int) -> None:
        spark.conf.set(name, str(value))
        request.addfinalizer(lambda: spark.conf.unset(name))

    return override


@pytest.fixture
def large_data_paths(spark: SparkSession) -> Iterator[None]:
    """Force the large-data code paths: disable broadcasts and partition coalescing, and lower the hot key threshold."""
    settings = {
        BROADCAST_BYTES_SETTING: "-1",
        HOT_KEY_ROWS_SETTING: "20",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    for name, value in settings.items():
        spark.conf.set(name, value)
    yield
    for name in settings:
        spark.conf.unset(name)


@pytest.fixture(params=["small data", "large data"])
def both_paths(request: pytest.FixtureRequest) -> None:
    if request.param == "large data":
        request.getfixturevalue("large_data_paths")

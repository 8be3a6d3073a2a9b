from pathlib import Path

import pytest
from pyspark.errors import AnalysisException, SparkRuntimeException
from pyspark.sql import functions as F

from tablepulse.runtime import hadoop_path
from tablepulse.sources.warehouse import Warehouse
from tests.compare import assert_rows


def test_table_can_be_replaced_using_itself_as_source(spark, warehouse):
    table = warehouse.table("numbers")
    assert not table.exists()
    table.replace(spark.range(3))
    table.replace(table.read().selectExpr("id * 2 AS id"))
    assert_rows(warehouse.table("numbers").read(), [(0,), (2,), (4,)])


def test_reading_missing_table_raises_file_not_found(warehouse):
    with pytest.raises(FileNotFoundError, match="absent"):
        warehouse.table("absent").read()


def test_failed_write_preserves_existing_rows(spark, warehouse):
    table = warehouse.table("numbers")
    table.replace(spark.range(2))
    with pytest.raises(SparkRuntimeException):
        table.replace(
            spark.range(100).selectExpr("IF(id = 99, raise_error('lost'), id) AS id")
        )
    assert_rows(table.read(), [(0,), (1,)])


def test_uncommitted_files_are_ignored(spark, warehouse):
    table = warehouse.table("numbers")
    writer = spark.range(5).write.option(
        "mapreduce.fileoutputcommitter.marksuccessfuljobs", "false"
    )
    writer.parquet(f"{table.path}/0000000001-ffffffffffff")
    assert not table.exists()
    assert_rows(table.replace(spark.range(1)), [(0,)])


def test_process_retains_its_last_two_versions_and_all_from_other_processes(
    spark, warehouse
):
    previous_run_path = f"{warehouse.folder('numbers')}/0000000001-ffffffffffff"
    spark.range(1).write.parquet(previous_run_path)
    versions = [
        warehouse.table("numbers").replace(spark.range(size)) for size in (2, 3, 4, 5)
    ]
    assert len(list(Path(warehouse.folder("numbers")).iterdir())) == 3
    assert [df.count() for df in versions[-2:]] == [4, 5]
    assert [
        spark.read.parquet(path).count()
        for path in warehouse.table("numbers").superseded()
    ] == [1, 4]


def test_catalog_reflects_table_replacement_and_removal(spark):
    table = Warehouse.fresh(spark, "published").table("Numbers")
    for df in (
        spark.range(1),
        spark.range(2),
        spark.range(3).selectExpr("string(id) AS `it's`"),
    ):
        table.replace(df)
        for session in (spark, spark.newSession()):
            assert_rows(session.sql("SELECT * FROM published.numbers"), df.collect())
    assert table.replace_or_withdraw(spark.range(0)) == 0
    assert not table.exists() and not spark.catalog.tableExists("published.numbers")


def test_catalog_table_not_owned_by_warehouse_is_not_replaced(spark):
    spark.range(4).write.saveAsTable("default.theirs")
    with pytest.raises(AnalysisException, match="already exists"):
        Warehouse.fresh(spark, "default").table("theirs").replace(spark.range(1))
    assert spark.table("default.theirs").count() == 4


def test_only_written_partitions_are_replaced(spark, warehouse):
    table = warehouse.partitioned_table("numbers", "id bigint")
    assert table.read().isEmpty()
    table.replace_partitions(spark.range(6), F.col("id") % 3)
    for start in (10, 13, 16):
        table.replace_partitions(spark.range(start, start + 1), F.col("id") % 3)
    assert_rows(table.read(), [(0,), (3,), (16,), (2,), (5,)])
    assert_rows(table.read([1, 7]), [(16,)])


def test_put_is_idempotent_and_does_not_list_other_keys(spark, warehouse, monkeypatch):
    table = warehouse.ledger("numbers", "id bigint")
    accessed_paths = []
    for key in ("a", "b"):
        table.put(key, spark.range(2))

    def spy_hadoop_path(session, path):
        accessed_paths.append(path)
        return hadoop_path(session, path)

    monkeypatch.setattr("tablepulse.sources.warehouse.hadoop_path", spy_hadoop_path)
    table.put("a", spark.range(2))
    assert accessed_paths and all(
        path.startswith(f"{table.path}/a/") for path in accessed_paths
    )
    assert table.read().count() == 4


@pytest.mark.parametrize(
    "name", ["", "..", "../other", "a/b", "a*", "_hidden", "orders where 1=1"]
)
def test_invalid_table_names_are_rejected(warehouse, name):
    with pytest.raises(ValueError, match="table name"):
        warehouse.table(name)

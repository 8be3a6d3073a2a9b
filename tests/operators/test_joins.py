import pytest
from pyspark.sql import functions as F

from tablepulse.operators.joins import Lookup, build_hot_key_predicate, salted_join
from tests.compare import assert_rows, get_physical_plan
from tests.samples import table


@pytest.fixture
def facts(spark):
    key_expr = (
        "CASE WHEN id % 2 = 0 THEN 'hot' WHEN id % 7 > 0 THEN string(id) END AS key"
    )
    return spark.range(800, numPartitions=8).selectExpr(key_expr)


@pytest.fixture
def lookup(spark):
    return table(
        spark,
        [("hot", 1), ("hot", 2), ("3", 3), (None, 4), ("unused", 5)],
        "key string, label int",
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_lookup_matches_standard_join(both_paths, facts, lookup, how):
    assert_rows(
        Lookup.store(lookup).attach(facts, ["key"], how),
        facts.join(lookup, "key", how).collect(),
    )


def test_salted_join_spreads_identical_hot_key_rows_across_partitions(
    large_data_paths, facts, lookup
):
    joined_df = salted_join(facts, lookup, ["key"], "left_semi")
    hot_key_df = joined_df.withColumn("task", F.spark_partition_id()).filter(
        "key = 'hot'"
    )
    assert hot_key_df.groupBy("task").count().agg(F.max("count")).first()[0] <= 200


def test_small_tables_have_no_hot_keys(facts):
    assert build_hot_key_predicate(facts, ["key"]) is None


def test_lookup_is_broadcast_only_within_byte_threshold(spark, facts):
    long_texts_df = spark.range(70).selectExpr(
        "string(id) AS key", "repeat('x', 1024 * 1024) AS text"
    )
    assert "Broadcast" not in get_physical_plan(
        Lookup.store(long_texts_df).attach(facts, ["key"])
    )
    assert "BroadcastHashJoin" in get_physical_plan(
        Lookup.store(long_texts_df.drop("text")).attach(facts, ["key"])
    )


def test_key_exceeding_task_row_limit_is_hot_regardless_of_relative_frequency(
    spark, large_data_paths
):
    df = spark.range(40_030).selectExpr("IF(id < 40000, id % 4000, -1) AS key")
    assert_rows(df.filter(build_hot_key_predicate(df, ["key"])), [(-1,)] * 30)

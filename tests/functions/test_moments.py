import statistics

import pytest
from pyspark.sql import functions as F

from tablepulse.functions.moments import moments, merge_moments, stddev
from tests.samples import table


def pooled(spark, groups):
    df = table(
        spark,
        [
            (group_id, value)
            for group_id, values in enumerate(groups)
            for value in values
        ],
        "part int, x double",
    )
    merged = merge_moments(F.collect_list("summary"))
    summaries_df = (
        df.repartition(7).groupBy("part").agg(moments(F.col("x")).alias("summary"))
    )
    return tuple(summaries_df.agg(merged["n"], merged["mean"], stddev(merged)).first())


def test_merge_moments_is_numerically_stable_for_large_values(spark):
    groups = [[1e9 + 0.25, 1e9 + 0.5], [None], [1e9 - 1], [1e9 + 3, 1e9 + 4, None]]
    values = [value for group in groups for value in group if value is not None]
    assert pooled(spark, groups) == pytest.approx(
        (5, statistics.mean(values), statistics.stdev(values)), rel=1e-7
    )


def test_stddev_is_exactly_zero_for_constant_values(spark):
    assert pooled(spark, [[0.1] * 3, [0.1] * 49, [0.1] * 11]) == (63, 0.1, 0.0)


def test_stddev_is_null_for_fewer_than_two_values(spark):
    assert pooled(spark, [[None]]) == (0, None, None)
    assert pooled(spark, [[2.0], [None]]) == (1, 2.0, None)

import pytest

from tablepulse.sources.batches import split_into_time_batches
from tests.samples import at, table


@pytest.mark.parametrize(
    "times",
    [
        [],
        [None, None],
        ["2024-01-01"] * 5,
        [*(f"2024-01-{day:02d} 00:00:00.5" for day in range(1, 20)), None],
    ],
)
def test_batches_contain_each_row_once_in_timestamp_order(spark, times):
    batches = split_into_time_batches(
        table(spark, zip(map(at, times)), "ts timestamp_ntz"), "ts", 4
    )
    assert len(batches) == 4
    assert [row.ts for batch in batches for row in batch.collect()] == list(
        map(at, times)
    )


@pytest.mark.parametrize("tied_time", ["TIMESTAMP_NTZ '2020-01-01'", "NULL"])
def test_rows_with_tied_timestamps_are_split_across_batches(spark, tied_time):
    ts_expr = f"IF(id % 5 < 4, {tied_time}, TIMESTAMP_NTZ '2024-01-01' + make_dt_interval(int(id))) AS ts"
    df = spark.range(3000).selectExpr("id", ts_expr)
    batches = [
        {row.id for row in batch.collect()}
        for batch in split_into_time_batches(df, "ts", 3)
    ]
    assert [len(batch) for batch in batches] == pytest.approx([1000] * 3, abs=100)
    assert sum(map(len, batches)) == len(set().union(*batches)) == 3000

import random
from itertools import accumulate, combinations

from pyspark.sql import functions as F

from tablepulse.operators import pairing
from tablepulse.operators.ordering import assign_range_slices, add_running_totals
from tests.compare import assert_rows
from tests.samples import table


def test_running_totals_carry_across_slice_boundaries(spark, large_data_paths):
    amounts = {
        "large": [random.Random(step).randint(-5, 9) for step in range(500)],
        "small": [4, 2],
        "z": [1],
    }
    rows = [
        (group, step, amount)
        for group, series in amounts.items()
        for step, amount in enumerate(series)
    ]
    df = table(spark, rows, "group string, step int, amount int").repartition(5)
    totals_df = add_running_totals(
        df, ["group"], ["step"], {"total": F.col("amount")}
    ).select("group", "step", "total")
    assert_rows(
        totals_df,
        [
            (group, *entry)
            for group, series in amounts.items()
            for entry in enumerate(accumulate(series))
        ],
    )
    assert (
        assign_range_slices(df, ["group", "step"])
        .filter("group = 'large'")
        .select("slice")
        .distinct()
        .count()
        > 4
    )


def test_blocked_pairing_emits_each_pair_once_per_group(spark, monkeypatch):
    monkeypatch.setattr(pairing, "BLOCK_SIZE", 4)
    groups = {"large": range(11), "small": [3, 5], "single": [8]}
    members_df = table(
        spark,
        [(group, member_id) for group, ids in groups.items() for member_id in ids],
        "group string, id int",
    )
    assert_rows(
        pairing.generate_blocked_pairs(members_df, "group", "id"),
        [pair for ids in groups.values() for pair in combinations(ids, 2)],
    )

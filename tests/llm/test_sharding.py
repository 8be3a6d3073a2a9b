from collections import Counter

import pytest
from pyspark.sql import functions as F

from tablepulse.llm.sharding import Shard, ShardTree, assign_shards, write_shards
from tests.compare import collect_sorted_rows
from tests.llm.corpus import CONFLICTING_COLUMN_NAMES, documents

NUM_KEYS = 40_000


def collect_shard_assignments(spark, *trees):
    shard_cols = [
        tree.place(F.col("id"))["shard"].alias(f"tree_{n}")
        for n, tree in enumerate(trees)
    ]
    return [
        shards.to_pylist()
        for shards in spark.range(NUM_KEYS).select(*shard_cols).toArrow().columns
    ]


def assert_distribution_matches_weights(shards, tree):
    counts = Counter(shards)
    total_weight = sum(shard.weight for shard in tree.shards)
    for shard in tree.shards:
        expected = NUM_KEYS * shard.weight / total_weight
        assert abs(counts[shard.number] - expected) <= 4.5 * expected**0.5


def test_adding_shards_stays_balanced_and_moves_keys_only_to_new_shards(spark):
    shard_counts = [1, 2, 5, 6, 40, 41, 42]
    trees = [ShardTree.regular(count) for count in shard_counts]
    assignments = collect_shard_assignments(spark, *trees)
    for tree, shards in zip(trees, assignments):
        assert_distribution_matches_weights(shards, tree)
    for count, before, after in zip(shard_counts, assignments, assignments[1:]):
        assert all(new == old or new >= count for old, new in zip(before, after))


def test_rebalancing_moves_rows_only_to_or_from_changed_subtree(spark):
    tree = ShardTree(
        [
            Shard(n, "eu" if n < 5 else "us", f"rack {n // 2}", 1 + n % 3, 1 + n % 3)
            for n in range(12)
        ]
    )
    upweighted = tree.reweighted({3: 4})
    drained = tree.reweighted({6: 0, 7: 0})
    extended = ShardTree([*tree.shards, Shard(12, "eu", "rack 0")])
    baseline, *rebalanced = collect_shard_assignments(
        spark, tree, upweighted, drained, extended
    )
    for variant, shards in zip(
        (tree, upweighted, drained, extended), (baseline, *rebalanced)
    ):
        assert_distribution_matches_weights(shards, variant)
    upweighted_moves, drained_moves, extended_moves = (
        {move for move in zip(baseline, new) if move[0] != move[1]}
        for new in rebalanced
    )
    assert {new for _, new in upweighted_moves} == {3}
    assert {old for old, _ in drained_moves} == {6, 7}
    assert {new for _, new in extended_moves} <= {0, 1, 2, 3, 4, 12}


def test_slots_are_contiguous_with_null_and_duplicate_keys(spark, tmp_path, both_paths):
    rows = (
        [(n, f"text {n}") for n in range(200)]
        + [(7, "copy")] * 100
        + [(None, None)] * 30
        + [(-1, "x" * 10**6)]
    )
    sharded_df = assign_shards(
        documents(spark, rows).withColumn("Shard", F.lit("replaced")),
        ShardTree.regular(4),
    )
    assert sharded_df.columns == [
        "doc_id",
        "text",
        *CONFLICTING_COLUMN_NAMES,
        "shard",
        "region",
        "rack",
        "slot",
    ]
    assignments = collect_sorted_rows(
        sharded_df, "shard", "slot", "doc_id", "text", "key"
    )
    assert Counter(row[2:4] for row in assignments) == Counter(rows) and {
        row[4] for row in assignments
    } == {"own key"}
    sizes = sorted(Counter(row[0] for row in assignments).items())
    assert [row[:2] for row in assignments] == [
        (shard, slot) for shard, size in sizes for slot in range(size)
    ]
    assert len({(row[2], row[0]) for row in assignments}) == len(
        {key for key, _ in rows}
    )
    write_shards(sharded_df, f"{tmp_path}/shards")
    assert (
        collect_sorted_rows(
            spark.read.parquet(f"{tmp_path}/shards"),
            "shard",
            "slot",
            "doc_id",
            "text",
            "key",
        )
        == assignments
    )


def test_slots_do_not_depend_on_input_order(spark):
    rows = [(n, "") for n in range(100)]
    tree = ShardTree.regular(3)
    forward_df, reversed_df = (
        assign_shards(documents(spark, input_rows), tree)
        for input_rows in (rows, rows[::-1])
    )
    assert collect_sorted_rows(forward_df) == collect_sorted_rows(reversed_df)


def test_empty_input_returns_no_rows(spark):
    assert assign_shards(documents(spark, []), ShardTree.regular(3)).collect() == []


@pytest.mark.parametrize(
    "shards", [[], [Shard(0, "a", "a")] * 2, [Shard(0, "a", "a", capacity=0)]]
)
def test_rejects_invalid_shard_trees(shards):
    with pytest.raises(ValueError):
        ShardTree(shards)

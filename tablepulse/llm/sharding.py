"""Shard assignment over a weighted hierarchy of regions, racks and shards, implemented entirely in Spark SQL.

At each level, every child draws an exponential waiting time from a hash of the key, with its capacity as the rate,
and the earliest child is selected (CRUSH straw buckets, Weil et al., 2006). A child's arrival time is its parent's
plus the difference between its draw and the minimum sibling draw. The exponential distribution is memoryless, so
this gives each shard an independent arrival time without sampling them all.

A shard's weight rescales only its own arrival time. Changing it therefore moves rows only into or out of that shard,
and traversal needs to visit only the earliest unchanged subtree and those with a changed weight.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablepulse.functions.columns import column, constant
from tablepulse.llm.expressions import let, unpack_row, pack_row
from tablepulse.operators.ordering import add_running_totals
from tablepulse.runtime import materialize

_LEVELS = ("region", "rack", "number")
_SHARDS_TYPE = "array<struct<name:string,capacity:double,weight:double,number:int,region:string,rack:string>>"
_BRANCHES_TYPE = (
    "array<struct<name:string,capacity:double,changed:boolean,children:{}>>"
)
_UNIFORM_BITS = 52


@dataclass(frozen=True)
class Shard:
    """A leaf of the shard tree. ``capacity`` is its planned share of the rows and ``weight`` its current share."""

    number: int
    region: str
    rack: str
    capacity: float = 1.0
    weight: float = 1.0


@dataclass(frozen=True)
class ShardTree:
    """A region/rack/shard hierarchy. Adding a shard or changing its capacity moves rows only to or from its region."""

    shards: Sequence[Shard]

    def __post_init__(self) -> None:
        if len({shard.number for shard in self.shards}) < len(self.shards):
            raise ValueError("shard numbers must be unique")
        if not all(
            0 < shard.capacity < math.inf and 0 <= shard.weight < math.inf
            for shard in self.shards
        ):
            raise ValueError(
                "capacities must be positive, weights must not be negative, and both must be finite"
            )
        if not any(shard.weight for shard in self.shards):
            raise ValueError("at least one shard must have a weight")

    @classmethod
    def regular(
        cls, count: int, racks_per_region: int = 2, shards_per_rack: int = 5
    ) -> ShardTree:
        """Build a tree of equally weighted shards numbered 0 to ``count`` - 1.

        The last region is padded with zero-weight shards, so adding a shard to it only changes a weight.
        """
        shards_per_region = racks_per_region * shards_per_rack
        numbers = range(math.ceil(count / shards_per_region) * shards_per_region)
        locations = [
            (number, str(number // shards_per_region), str(number // shards_per_rack))
            for number in numbers
        ]
        return cls([Shard(*location) for location in locations]).reweighted(
            dict.fromkeys(numbers[count:], 0.0)
        )

    def reweighted(self, weights: Mapping[int, float]) -> ShardTree:
        """Return a copy with new weights for the given shard numbers. A weight of 0 drains a shard."""
        return ShardTree(
            [
                replace(shard, weight=weights.get(shard.number, shard.weight))
                for shard in self.shards
            ]
        )

    def place(self, key: Column) -> Column:
        """Return a struct of each key's ``shard``, ``region`` and ``rack``. Null is treated like any other key."""
        tree = constant(
            _build_hierarchy(self.shards, _LEVELS),
            _BRANCHES_TYPE.format(_BRANCHES_TYPE.format(_SHARDS_TYPE)),
        )
        key_hash = F.xxhash64(key.cast("string"))
        return let(
            key_hash,
            lambda seed: _select_earliest_shard(seed, tree, None, len(_LEVELS)),
        ).dropFields("time")


def assign_shards(df: DataFrame, tree: ShardTree, key_col: str = "doc_id") -> DataFrame:
    """Add each row's ``shard``, ``region``, ``rack`` and ``slot``, replacing existing columns with those names.

    Slots number a shard's rows consecutively from 0, in a deterministic pseudorandom key order. Rows with the same
    key, including null, share a shard and get adjacent slots. Numbering is distributed, even within a shard or key.
    Empty input returns empty output.
    """
    key = column(key_col).cast("string")
    keyed_df = pack_row(
        df,
        key=key,
        draw=F.xxhash64(F.lit("slot"), key),
        serial=F.monotonically_increasing_id(),
    )
    assigned_df = materialize(
        keyed_df.select("*", F.inline(F.array(tree.place(F.col("key")))))
    )
    order_cols = ["draw", "key", "serial"]
    ranked_df = add_running_totals(
        assigned_df.select("shard", *order_cols),
        ["shard"],
        order_cols,
        {"so_far": F.lit(1)},
    )
    slots_df = ranked_df.selectExpr("serial", "so_far - 1 AS slot")
    return unpack_row(
        assigned_df.join(slots_df, "serial"), "shard", "region", "rack", "slot"
    )


def write_shards(assigned_df: DataFrame, path: str) -> None:
    """Write ``assign_shards`` output as Parquet partitioned by shard, with a sorted, contiguous slot range per file."""
    sorted_df = assigned_df.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    sorted_df.write.partitionBy("shard").parquet(path)


def _build_hierarchy(
    shards: Sequence[Shard], levels: Sequence[str], parent_path: str = ""
) -> list[dict]:
    shards_by_path: dict[str, list[Shard]] = {}
    for shard in shards:
        shards_by_path.setdefault(
            f"{parent_path}/{getattr(shard, levels[0])!r}", []
        ).append(shard)
    if len(levels) == 1:
        return [
            {"name": name, **vars(shard)} for name, (shard,) in shards_by_path.items()
        ]
    return [
        {
            "name": name,
            "capacity": math.fsum(shard.capacity for shard in subtree_shards),
            "changed": any(shard.weight != shard.capacity for shard in subtree_shards),
            "children": _build_hierarchy(subtree_shards, levels[1:], name),
        }
        for name, subtree_shards in shards_by_path.items()
    ]


def _draw_exponential(seed: Column, node: Column) -> Column:
    bits = F.shiftrightunsigned(F.xxhash64(seed, node["name"]), 64 - _UNIFORM_BITS)
    return -F.ln((bits + 0.5) / 2.0**_UNIFORM_BITS) / node["capacity"]


def _compute_arrival_times(
    seed: Column, nodes: Column, parent_time: Column | None
) -> Column:
    """Compute the arrival times of sibling ``nodes``, given that their parent, if any, arrives at ``parent_time``."""
    waiting_times = F.transform(nodes, lambda node: _draw_exponential(seed, node))
    if parent_time is None:
        return waiting_times

    def offset_from_parent(draws: Column) -> Column:
        return let(
            F.array_min(draws),
            lambda min_draw: F.transform(
                draws, lambda draw: parent_time + (draw - min_draw)
            ),
        )

    return let(waiting_times, offset_from_parent)


def _select_earliest_shard(
    seed: Column, nodes: Column, parent_time: Column | None, depth: int
) -> Column:
    """Return the ``time`` and location of the earliest shard under ``nodes``, or null if all weights are zero."""

    def score_shard(node: Column, time: Column) -> Column:
        weighted_time = (time * (node["capacity"] / node["weight"])).alias("time")
        location = (
            node["number"].alias("shard"),
            node["region"].alias("region"),
            node["rack"].alias("rack"),
        )
        return F.when(node["weight"] > 0, F.struct(weighted_time, *location))

    def search_subtrees(times: Column, min_unchanged_time: Column) -> Column:
        def visit_node(node: Column, time: Column) -> Column:
            is_candidate = node["changed"] | (time == min_unchanged_time)
            return F.when(
                is_candidate,
                _select_earliest_shard(seed, node["children"], time, depth - 1),
            )

        return F.zip_with(nodes, times, visit_node)

    def find_candidate_shards(times: Column) -> Column:
        if depth == 1:
            return F.zip_with(nodes, times, score_shard)
        unchanged_times = F.zip_with(
            nodes, times, lambda node, time: F.when(~node["changed"], time)
        )
        return let(
            F.array_min(unchanged_times),
            lambda min_time: search_subtrees(times, min_time),
        )

    return F.array_min(
        let(_compute_arrival_times(seed, nodes, parent_time), find_candidate_shards)
    )

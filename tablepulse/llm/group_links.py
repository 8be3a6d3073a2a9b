"""Connected components within groups of any size, without materialising pairs or loading a group into one task.

A large group is hash-partitioned into blocks, and a few anchor members are replicated to every block. Members
connected to the same anchor share a component, so a large set of near duplicates merges in one linear pass. Only
members outside the group's largest component are then compared with the other blocks. No link that would merge two
components is skipped.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablepulse.llm.expressions import index_range
from tablepulse.llm.tasks import map_tiles
from tablepulse.operators.graphs import connected_components
from tablepulse.operators.joins import Lookup
from tablepulse.runtime import materialize

# Takes a tile's values and returns a function that maps a row index and candidate indices to the matching candidates.
Matcher = Callable[[pa.ChunkedArray], Callable[[int, np.ndarray], np.ndarray]]

_ANCHOR_COUNT = 16
_BLOCK_BYTES = 2**23
_ROOTS_SCHEMA = "group long, node long, root long"


def find_components_within_groups(
    members: DataFrame, matcher: Matcher, block_rows: int
) -> DataFrame:
    """Return ``node, component`` for the linked nodes in ``members``.

    ``members`` must be a materialised table of distinct ``group, node`` rows with a binary ``value``. A block has
    about ``block_rows`` members, or fewer if their values are large.
    """
    num_blocks = F.greatest(
        F.count("*") / block_rows, F.sum(F.octet_length("value")) / _BLOCK_BYTES
    )
    sizes = members.groupBy("group").agg(
        F.count("*").alias("size"), F.ceil(num_blocks).cast("int").alias("blocks")
    )
    large_groups = Lookup.store(sizes.filter(F.col("blocks") > 1))
    roots = materialize(
        map_tiles(
            _build_anchored_blocks(members, large_groups),
            lambda tile: _merge_tile_components(tile, matcher),
            _ROOTS_SCHEMA,
        )
    )
    if large_groups.size:
        tiles = _build_unmatched_tiles(members, large_groups, roots)
        roots = roots.union(
            map_tiles(
                tiles, lambda tile: _merge_tile_components(tile, matcher), _ROOTS_SCHEMA
            )
        )
    edges = roots.filter(F.col("node") != F.col("root")).selectExpr(
        "node AS source", "root AS target"
    )
    return connected_components(edges)


def _assign_block(num_blocks: Column) -> Column:
    return F.pmod(F.hash("group", "node"), num_blocks)


def _build_anchored_blocks(members: DataFrame, large_groups: Lookup) -> DataFrame:
    with_sizes = large_groups.attach(members, ["group"], "left").fillna(
        1, ["size", "blocks"]
    )
    is_anchor = F.pmod(F.xxhash64("group", "node"), "size") < F.least(
        F.lit(_ANCHOR_COUNT), F.col("size") / F.col("blocks")
    )
    target_blocks = F.when(is_anchor, index_range(F.col("blocks"))).otherwise(
        F.array(_assign_block(F.col("blocks")))
    )
    return with_sizes.withColumn("block", F.explode(target_blocks)).select(
        F.struct("group", "block").alias("tile"),
        "node",
        "value",
        F.col("node").alias("root"),
        F.lit(True).alias("asks"),
        F.lit(True).alias("answers"),
    )


def _build_unmatched_tiles(
    members: DataFrame, large_groups: Lookup, roots: DataFrame
) -> DataFrame:
    """Build tiles pairing each batch of members outside a large group's largest component with each of its blocks."""
    known_roots = (
        large_groups.attach(roots, ["group"], "left_semi")
        .groupBy("group", "node")
        .agg(F.min("root").alias("root"))
    )
    with_roots = large_groups.attach(members, ["group"]).join(
        known_roots, ["group", "node"], "left"
    )
    with_roots = materialize(with_roots.withColumn("root", F.coalesce("root", "node")))
    components = with_roots.groupBy("group", "blocks", "root").agg(
        F.count("*").alias("rows"), F.sum(F.octet_length("value") + 1).alias("bytes")
    )
    largest = F.max(F.struct("rows", "bytes", "root"))
    unmatched_fraction = 1 - F.least(
        largest["rows"] / F.sum("rows"), largest["bytes"] / F.sum("bytes")
    )
    num_batches = (
        F.ceil(F.max("blocks") * unmatched_fraction).cast("int").alias("batches")
    )
    largest_components = Lookup.store(
        components.groupBy("group").agg(largest["root"].alias("core"), num_batches)
    )

    def assign_tile(batch: Column, block: Column, is_query: bool) -> Column:
        tile_key = F.struct("group", batch.alias("batch"), block.alias("block"))
        return F.struct(
            tile_key.alias("tile"),
            F.lit(is_query).alias("asks"),
            F.lit(not is_query).alias("answers"),
        )

    target_blocks = index_range(F.when(F.col("root") != F.col("core"), F.col("blocks")))
    query_tiles = F.transform(
        target_blocks,
        lambda block: assign_tile(_assign_block(F.col("batches")), block, True),
    )
    candidate_tiles = F.transform(
        index_range(F.col("batches")),
        lambda batch: assign_tile(batch, _assign_block(F.col("blocks")), False),
    )
    return largest_components.attach(with_roots, ["group"]).select(
        F.inline(F.concat(query_tiles, candidate_tiles)), "node", "value", "root"
    )


def _merge_tile_components(tile: pa.Table, matcher: Matcher) -> dict[str, np.ndarray]:
    """Merge the component of each query row (``asks``) with those of its matching candidate rows (``answers``).

    Rows already in the same component are not compared. Returns the smallest root in each linked row's component.
    """
    nodes, roots, is_query, is_candidate = (
        tile[name].to_numpy().copy() for name in ("node", "root", "asks", "answers")
    )
    find_matches = matcher(tile["value"])
    is_linked = np.zeros(len(nodes), bool)
    for row in np.flatnonzero(is_query):
        is_candidate[row] = False
        candidates = np.flatnonzero(is_candidate & (roots != roots[row]))
        if len(candidates) and len(matches := find_matches(row, candidates)):
            merge_mask = np.isin(roots, roots[matches]) | (roots == roots[row])
            roots[merge_mask], is_linked[merge_mask] = roots[merge_mask].min(), True
    group_ids = np.full(is_linked.sum(), tile["tile"][0]["group"].as_py(), np.int64)
    return {"group": group_ids, "node": nodes[is_linked], "root": roots[is_linked]}

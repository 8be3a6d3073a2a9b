"""Pairwise comparison of group members in blocks of bounded size."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Mapping

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tablepulse.runtime import checkpoint_and_aggregate, get_shuffle_partitions

BLOCK_SIZE = 512
TILE_ROWS = 2048
_TILE_BITS = 2**24


def generate_blocked_pairs(df: DataFrame, group: str, member_col: str) -> DataFrame:
    """Generate each unordered pair of distinct members within a group as ``one, other``, with ``one < other``.

    Groups are split into blocks, and block pairs are repartitioned before being exploded. No single task explodes
    a large group, and the pairs exist only within the stage that aggregates them. The cost is still quadratic in
    group size, so callers should collapse large groups first.
    """
    block = F.floor(
        (F.row_number().over(Window.partitionBy(group).orderBy(member_col)) - 1)
        / BLOCK_SIZE
    )
    blocks = (
        df.withColumn("block", block)
        .groupBy(group, "block")
        .agg(F.collect_list(member_col).alias("members"))
    )
    return (
        blocks.join(blocks.toDF(group, "later_block", "later_members"), group)
        .filter(F.col("block") <= F.col("later_block"))
        .repartition(
            get_shuffle_partitions(df.sparkSession), group, "block", "later_block"
        )
        .select(F.explode("members").alias("one"), "later_members")
        .select("one", F.explode("later_members").alias("other"))
        .filter(F.col("one") < F.col("other"))
    )


def compare_bitmasks(
    rows: DataFrame,
    order: str,
    keep: Callable[[pa.Table, pa.Table, np.ndarray], Iterable[Mapping]],
    schema: str,
) -> DataFrame:
    """Count the set bits in ``mask`` that each query row (``asks`` is true) shares with every row, tile by tile.

    ``keep`` receives a tile's query rows, its candidate rows sorted by ``order`` and the matrix of overlap counts,
    and yields the output columns. Pairs are never materialized as rows. Masks are equal-length arrays of 64-bit words.
    """
    sizes = F.expr("array(count(*), count_if(asks), max(size(mask)))")
    rows, (num_rows, num_queries, num_words) = checkpoint_and_aggregate(rows, sizes)
    tile_rows = min(TILE_ROWS, math.ceil(_TILE_BITS / 64 / (num_words or 1)))
    candidate_blocks, query_blocks = (
        max(math.ceil(count / tile_rows), 1) for count in (num_rows, num_queries)
    )

    def compare_tile(tile: pa.Table) -> pa.Table:
        sides = tile.filter(tile["asks"]), tile.filter(pc.invert(tile["asks"])).sort_by(
            order
        )
        if not all(map(len, sides)):
            return pa.table({})
        packed = [
            side["mask"].combine_chunks().flatten().to_numpy().view(np.uint8)
            for side in sides
        ]
        left, right = (
            np.unpackbits(bits).reshape(-1, 64 * num_words).astype(np.float32)
            for bits in packed
        )
        return pa.concat_tables(
            [pa.table(part) for part in keep(*sides, (left @ right.T).astype(np.int64))]
        )

    def assign_tiles(
        df: DataFrame,
        hash_col: str,
        num_blocks: int,
        replica_col: str,
        num_replicas: int,
    ) -> DataFrame:
        return df.selectExpr(
            "*",
            f"pmod(hash({order}), {num_blocks}) AS {hash_col}",
            f"explode(sequence(0, {num_replicas - 1})) AS {replica_col}",
        )

    tiles = assign_tiles(
        rows.filter("asks"), "_down", query_blocks, "_across", candidate_blocks
    ).unionByName(
        assign_tiles(
            rows.withColumn("asks", F.lit(False)),
            "_across",
            candidate_blocks,
            "_down",
            query_blocks,
        )
    )
    repartitioned = tiles.repartition(
        get_shuffle_partitions(rows.sparkSession), "_down", "_across"
    )
    return repartitioned.groupBy("_down", "_across").applyInArrow(compare_tile, schema)

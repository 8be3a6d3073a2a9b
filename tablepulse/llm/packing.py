"""Bin packing of document pieces into training sequences, with a lower bound on the sequence count.

Pieces are hash-partitioned, and each partition is packed with best-fit decreasing. Dual feasible functions (Fekete
and Schepers, 2001) give a lower bound on each partition's sequence count. A partition that meets its bound is optimal
and is finalized. The others finalize only their full sequences; the remaining sequences are shuffled into new
partitions and repacked until the sequence count stops decreasing.
"""

from __future__ import annotations

import bisect
import itertools
import math
from collections import defaultdict
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablepulse.functions.columns import column
from tablepulse.llm.expressions import unpack_row, pack_row
from tablepulse.llm.tasks import map_tiles
from tablepulse.runtime import materialize

_DUAL_FEASIBLE_STEPS = range(1, 21)
_PLACEMENT_COLUMNS = (
    "serial",
    "length",
    "sequence_id",
    "offset",
    "fill",
    "partition_id",
    "lower_bound",
    "gap",
    "full_sequences",
)


def pack_pieces(
    pieces: DataFrame,
    capacity: int,
    length_col: str = "length",
    partition_pieces: int = 50_000,
) -> DataFrame:
    """Add each row's ``sequence_id`` and ``offset``, and the optimality ``certificate`` of its final partition.

    Existing columns with these names are replaced. Every row is placed exactly once, including duplicates. A null
    length is treated as 0, a length outside 0 to ``capacity`` fails the job, and empty input returns empty output.
    Tie-breaking between equal lengths depends on input order.
    """
    length = F.coalesce(column(length_col).cast("bigint"), F.lit(0))
    length_error = F.raise_error(
        F.format_string(
            f"a piece of length %d does not fit a sequence of {capacity}", length
        )
    )
    length = F.when(length.between(0, capacity), length).otherwise(length_error)
    indexed_df = materialize(
        pack_row(pieces, length=length, serial=F.monotonically_increasing_id())
    )
    placements_df = reduce(
        DataFrame.union,
        _iter_final_placements(indexed_df.drop("row"), capacity, partition_pieces),
    )
    return unpack_row(
        indexed_df.join(placements_df, "serial"), "sequence_id", "offset", "certificate"
    )


def get_packing_certificates(packed_df: DataFrame) -> DataFrame:
    """Return each partition's ``sequences`` count, ``lower_bound`` and optimality ``gap`` (0 means optimal)."""
    counts_df = packed_df.groupBy("certificate").agg(
        F.count_distinct("sequence_id").alias("sequences")
    )
    return counts_df.selectExpr(
        "certificate.*", "sequences", "sequences - certificate.lower_bound AS gap"
    )


def assemble_sequences(packed_df: DataFrame) -> DataFrame:
    """Build ``sequence_id, ids, offsets`` rows from the packed output of ``tokenize_to_pieces``.

    The offsets mark the boundaries that attention must not cross.
    """
    parts = F.sort_array(F.collect_list(F.struct("offset", "ids"))).alias("parts")
    ids = F.aggregate(
        "parts.ids", F.lit(b""), lambda acc, piece_ids: F.concat(acc, piece_ids)
    ).alias("ids")
    return (
        packed_df.groupBy("sequence_id")
        .agg(parts)
        .select("sequence_id", ids, F.col("parts.offset").alias("offsets"))
    )


def best_fit_decreasing(lengths: np.ndarray, capacity: int) -> np.ndarray:
    """Return each item's bin index, placing items from longest to shortest in the fullest bin that fits them."""
    bins = np.empty(len(lengths), np.int64)
    bin_counter = itertools.count()
    residuals: list[int] = []
    bins_by_residual: dict[int, list[int]] = defaultdict(list)
    order = np.argsort(-lengths, kind="stable")
    for item, length in zip(order.tolist(), lengths[order].tolist()):
        best_fit_idx = bisect.bisect_left(residuals, length)
        if best_fit_idx == len(residuals):
            residual, bin_id = capacity, next(bin_counter)
        else:
            residual = residuals[best_fit_idx]
            bin_id = bins_by_residual[residual].pop()
            if not bins_by_residual[residual]:
                del residuals[best_fit_idx]
        if not bins_by_residual[residual - length]:
            bisect.insort(residuals, residual - length)
        bins_by_residual[residual - length].append(bin_id)
        bins[item] = bin_id
    return bins


def compute_bin_lower_bound(lengths: np.ndarray, capacity: int) -> int:
    """Compute a lower bound on the bin count of any packing, using exact integer arithmetic.

    A dual feasible function rescales items so that any set that fit in a bin still fits, so the rescaled total gives
    a bound. Each function tried here drops items below a cutoff, counts items larger than ``capacity - cutoff`` as a
    full bin, and either leaves the rest unchanged or rounds them with a step function.
    """
    if not len(lengths):
        return 0
    sizes, counts = np.unique(lengths, return_counts=True)
    cutoffs = np.arange((capacity + 1) // 2 + 1)
    small_end = np.searchsorted(sizes, cutoffs)
    large_start = np.searchsorted(sizes, capacity - cutoffs, side="right")
    large_counts = len(lengths) - np.append(0, counts.cumsum())[large_start]

    def compute_bound(scaled_sizes: np.ndarray, bin_size: int) -> int:
        prefix_sums = np.append(0, (scaled_sizes * counts).cumsum())
        return int(
            (
                large_counts
                - (prefix_sums[small_end] - prefix_sums[large_start]) // bin_size
            ).max()
        )

    bounds = [1, compute_bound(sizes, capacity)]
    for steps in _DUAL_FEASIBLE_STEPS:
        quotient, remainder = np.divmod(sizes * (steps + 1), capacity)
        bounds.append(
            compute_bound(
                np.where(remainder, quotient * capacity, sizes * steps),
                steps * capacity,
            )
        )
    return max(bounds)


def _iter_final_placements(
    pieces: DataFrame, capacity: int, partition_pieces: int
) -> Iterator[DataFrame]:
    """Yield the placements finalized by the initial packing and by each repacking round."""
    schema = ", ".join(f"{name} long" for name in _PLACEMENT_COLUMNS)
    is_pending = F.expr(f"gap > 0 AND fill < {capacity}")
    is_first = F.expr("serial = sequence_id")
    pending_df = pieces.withColumn("sequence_id", F.col("serial"))
    n_pending_pieces = pieces.count()
    prev_n_sequences = None
    for round_idx in itertools.count():
        n_partitions = max(math.ceil(n_pending_pieces / partition_pieces), 1)
        tile = F.struct(
            F.pmod(
                F.xxhash64(F.lit(round_idx), "sequence_id"), F.lit(n_partitions)
            ).alias("number")
        )
        partitioned_df = pending_df.select(
            tile.alias("tile"), "serial", "length", "sequence_id"
        )
        placements_df = materialize(
            map_tiles(
                partitioned_df, lambda rows: _pack_partition(rows, capacity), schema
            )
        )
        counts_df = placements_df.agg(
            F.count_if(is_first),
            F.count_if(is_pending),
            F.count_if(is_first & is_pending),
        )
        n_sequences, n_pending_pieces, n_pending_sequences = counts_df.first()
        if not n_pending_pieces or n_partitions == 1 or n_sequences == prev_n_sequences:
            yield _select_placements(placements_df, round_idx, "lower_bound")
            return
        yield _select_placements(
            placements_df.filter(~is_pending),
            round_idx,
            "IF(gap > 0, full_sequences, lower_bound)",
        )
        pending_df = placements_df.filter(is_pending)
        prev_n_sequences = n_pending_sequences


def _select_placements(
    placements_df: DataFrame, round_idx: int, lower_bound: str
) -> DataFrame:
    certificate = f"struct({round_idx} AS exchange, partition_id, {lower_bound} AS lower_bound) AS certificate"
    return placements_df.selectExpr("serial", "sequence_id", "offset", certificate)


def _pack_partition(rows: pa.Table, capacity: int) -> dict[str, np.ndarray]:
    """Repack a partition, keeping the current packing if it uses fewer sequences.

    Each sequence's ID is the ``serial`` of its first piece.
    """
    rows = rows.sort_by("serial")
    row_ids = rows["serial"].to_numpy()
    lengths = rows["length"].to_numpy()
    _, current_bins = np.unique(rows["sequence_id"].to_numpy(), return_inverse=True)
    bins = min(best_fit_decreasing(lengths, capacity), current_bins, key=np.max)
    order = np.argsort(bins, kind="stable")
    row_ids = row_ids[order]
    lengths = lengths[order]
    bins = bins[order]
    bin_starts = np.flatnonzero(np.diff(bins, prepend=-1))
    offsets = lengths.cumsum() - lengths
    bin_loads = np.add.reduceat(lengths, bin_starts)
    bound = compute_bin_lower_bound(lengths, capacity)
    per_piece = (
        row_ids,
        lengths,
        row_ids[bin_starts][bins],
        offsets - offsets[bin_starts][bins],
        bin_loads[bins],
    )
    per_partition = (
        rows["tile"][0]["number"].as_py(),
        bound,
        len(bin_starts) - bound,
        (bin_loads == capacity).sum(),
    )
    return dict(
        zip(
            _PLACEMENT_COLUMNS,
            np.broadcast_arrays(*per_piece, *per_partition),
            strict=True,
        )
    )

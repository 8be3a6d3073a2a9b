"""DartMinHash signatures for weighted sets (Christiani, 2020) and weighted word shingling.

Each element seeds a unit-rate Poisson process of points ("darts") in the weight-rank plane. A set selects the darts
below each of its elements' weights. Each dart hashes to one signature bucket, which keeps the selected dart with the
minimum rank. Two sets match in a bucket with probability equal to their weighted Jaccard similarity.

Only low-rank darts need to be generated, so a set of size ``n`` costs ``O(n + k log k)`` instead of ``O(n * k)``.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import xxhash

from tablepulse.llm.arrays import expand_counts, mix_hash64
from tablepulse.llm.tasks import split_words

# An odd multiplier that spreads small numbers over 64 bits: 2**64 divided by the golden ratio.
_GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
# CDF of Poisson(1), truncated where it becomes indistinguishable from 1 in double precision.
_POISSON_CDF = np.cumsum([math.exp(-1) / math.factorial(count) for count in range(18)])
_SETS_PER_BATCH = 32


class WeightedSet(NamedTuple):
    """Distinct 64-bit elements in ascending order, with their positive weights."""

    elements: np.ndarray
    weights: np.ndarray


def build_weighted_shingles(text: str, shingle_size: int) -> WeightedSet:
    """Return hashed shingles of ``shingle_size`` case-folded words, weighted by occurrence count.

    Shorter text produces a single shingle, and text with no words produces none.
    """
    word_hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, split_words(text.casefold())), np.uint64
    )
    num_shingles = len(word_hashes) - min(shingle_size, len(word_hashes)) + 1
    shingles = word_hashes[:num_shingles].copy()
    for offset in range(1, min(shingle_size, len(word_hashes))):
        shingles *= _GOLDEN_GAMMA
        shingles += word_hashes[offset : offset + num_shingles]
    return WeightedSet(*np.unique(shingles, return_counts=True))


def weighted_jaccard(
    query: WeightedSet, candidates: Sequence[WeightedSet]
) -> np.ndarray:
    """Compute the exact weighted Jaccard similarity of ``query`` to each candidate. All sets must be non-empty."""
    elements, weights = map(np.concatenate, zip(*candidates))
    offsets = np.cumsum(
        [0, *(len(candidate.elements) for candidate in candidates[:-1])]
    )
    idx = np.minimum(np.searchsorted(query.elements, elements), len(query.elements) - 1)
    intersection = np.add.reduceat(
        np.minimum(weights, query.weights[idx]) * (query.elements[idx] == elements),
        offsets,
    )
    return intersection / (
        query.weights.sum() + np.add.reduceat(weights, offsets) - intersection
    )


def compute_dart_signatures(sets: Sequence[WeightedSet], num_hashes: int) -> np.ndarray:
    """Compute a signature row per non-empty set, with a one-byte fingerprint of each bucket's minimum-rank dart."""
    signatures = np.zeros((len(sets), num_hashes), np.uint8)
    pending = np.arange(len(sets))
    expected_darts = num_hashes * (math.log(num_hashes) + 2)
    while len(pending):
        incomplete = []
        for batch in np.array_split(pending, math.ceil(len(pending) / _SETS_PER_BATCH)):
            min_darts = _find_min_rank_darts(
                [sets[index] for index in batch], num_hashes, expected_darts
            )
            signatures[batch] = min_darts.astype(np.uint8)
            incomplete.append(batch[(min_darts == np.iinfo(np.uint64).max).any(axis=1)])
        pending = np.concatenate(incomplete)
        expected_darts = 2 * expected_darts
    return signatures


def _find_min_rank_darts(
    sets: Sequence[WeightedSet], num_hashes: int, expected_darts: float
) -> np.ndarray:
    """Sample about ``expected_darts`` per set; return each bucket's minimum rank bits, ending in a fingerprint byte."""
    elements, weights = map(np.concatenate, zip(*sets))
    set_ids, _ = expand_counts(
        np.array([len(weighted_set.elements) for weighted_set in sets])
    )
    rank_limits = (expected_darts / np.bincount(set_ids, weights))[set_ids]
    min_darts = np.full(len(sets) * num_hashes, np.iinfo(np.uint64).max)
    for elem_idx, rank, dart in _generate_darts_within_limits(
        mix_hash64(elements), weights.astype(float), rank_limits
    ):
        fingerprint = mix_hash64(dart)
        bucket = (
            (fingerprint >> np.uint64(32)) * np.uint64(num_hashes) >> np.uint64(32)
        ).view(np.int64)
        tagged_rank = rank.view(np.uint64) & ~np.uint64(0xFF) | fingerprint & np.uint64(
            0xFF
        )
        np.minimum.at(min_darts, set_ids[elem_idx] * num_hashes + bucket, tagged_rank)
    return min_darts.reshape(len(sets), num_hashes)


def _generate_darts_within_limits(
    elements: np.ndarray, weights: np.ndarray, rank_limits: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """For each region, yield the element index, rank and hash of the darts below each element's weight and rank limit.

    Regions double in size along both axes. Each is a grid of unit-area cells, shaped so that few cells cross the
    boundary of a query rectangle, regardless of its aspect ratio.
    """
    for weight_span in (
        2**power for power in range(math.ceil(math.log2(weights.max() + 2)))
    ):
        active = np.flatnonzero(weights > weight_span - 1)
        for rank_span in (
            2**power
            for power in range(
                math.ceil(math.log2(rank_limits[active].max(initial=0) + 2))
            )
        ):
            active = active[rank_limits[active] > rank_span - 1]
            columns = np.minimum(
                (weights[active] - (weight_span - 1)) * rank_span / weight_span,
                rank_span,
            )
            rows = np.minimum(
                (rank_limits[active] - (rank_span - 1)) * weight_span / rank_span,
                weight_span,
            )
            region_seed = np.uint64(
                xxhash.xxh3_64_intdigest(f"{weight_span} {rank_span}")
            )
            index, row_position, dart = _generate_grid_darts(
                elements[active] ^ region_seed, columns, rows, weight_span
            )
            yield active[index], rank_span - 1 + row_position * (
                rank_span / weight_span
            ), dart


def _generate_grid_darts(
    seeds: np.ndarray, columns: np.ndarray, rows: np.ndarray, grid_rows: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the grid index, row position and hash of darts within the fractional ``columns`` and ``rows`` bounds."""
    row_counts = np.ceil(rows).astype(np.int64)
    grid, cell_offset = expand_counts(np.ceil(columns).astype(np.int64) * row_counts)
    column, row = np.divmod(cell_offset, row_counts[grid])
    cell_hashes = mix_hash64(
        seeds[grid] + (column * grid_rows + row).view(np.uint64) * _GOLDEN_GAMMA
    )
    cell, dart_idx = expand_counts(
        np.searchsorted(
            _POISSON_CDF, (cell_hashes >> np.uint64(11)).view(np.int64) * 2.0**-53
        )
    )
    darts = mix_hash64(cell_hashes[cell] + dart_idx.view(np.uint64) * _GOLDEN_GAMMA)
    x_offset, y_offset = darts.view(np.uint32).reshape(-1, 2).T * 2.0**-32
    in_bounds = np.flatnonzero(
        (x_offset < (columns[grid] - column)[cell])
        & (y_offset < (rows[grid] - row)[cell])
    )
    return (
        grid[cell[in_bounds]],
        row[cell[in_bounds]] + y_offset[in_bounds],
        darts[in_bounds],
    )

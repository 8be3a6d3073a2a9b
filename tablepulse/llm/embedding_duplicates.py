"""Exact near-duplicate detection for embeddings, using tiled int8 dot products with a rigorous error bound.

A unit vector ``x`` is quantised to ``x' = scale * codes`` with a residual of norm ``e``. By Cauchy-Schwarz,
``x.y <= x'.y' + e_x + e_y + e_x * e_y``. Pairs whose upper bound is below the threshold are pruned using the integer
dot product, and only the rest are recomputed in double precision. There are no false negatives or false positives.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablepulse.functions.columns import column
from tablepulse.llm.arrays import merge_components
from tablepulse.llm.expressions import index_range, text_digest
from tablepulse.llm.tasks import map_tiles
from tablepulse.operators.graphs import connected_components
from tablepulse.operators.joins import Lookup
from tablepulse.runtime import materialize

_MAX_QUANTISED_VALUE = 127
_ROWS_PER_BATCH = 128
# Covers rounding error in the few single-precision operations that turn an integer dot product into an upper bound.
_ROUNDING_TOLERANCE = 1e-5


def find_embedding_duplicates(
    embeddings: DataFrame,
    threshold: float = 0.98,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    label_col: str | None = "label",
    block_rows: int = 4096,
) -> DataFrame:
    """Cluster near-duplicate embeddings and return ``vec_id, n_links, component_id, kept`` for every row.

    Two rows are linked if they have the same label and dimension and a cosine similarity of at least ``threshold``.
    Without a ``label_col``, all rows are compared. ``component_id`` is the smallest id in the connected component,
    and ``kept`` is true for rows with that id. Null ids sort last, and duplicate rows are linked to each other. A row
    has no links if its label is null, or its vector is null, zero, or contains a null or non-finite element. Other
    columns are ignored.

    Identical vectors are deduplicated before comparison. Each label's distinct vectors are hash-partitioned into
    blocks of about ``block_rows``. A task processes two blocks at a time and returns link counts and a spanning
    forest instead of the pairs. Compute cost is quadratic in the number of distinct vectors per label.
    """
    if not 0 < threshold <= 1:
        raise ValueError("threshold must be above 0 and at most 1")
    label = column(label_col) if label_col else F.lit(0)
    rows = embeddings.select(column(id_col), column(vector_col), label).toDF(
        "vec_id", "vector", "label"
    )
    digest = text_digest(F.to_json(F.struct("label", "vector")))
    rows = materialize(
        rows.withColumn(
            "digest", F.when(_is_comparable(F.col("vector"), F.col("label")), digest)
        )
    )
    distinct_vectors = (
        rows.filter(F.col("digest").isNotNull())
        .groupBy("digest", "label", "vector")
        .agg(F.count("*").alias("copies"), F.min("vec_id").alias("first_id"))
    )
    nodes = materialize(
        distinct_vectors.withColumns(
            {"node": F.monotonically_increasing_id(), "length": F.size("vector")}
        )
    )
    tiles = _replicate_to_tiles(nodes, block_rows)
    links = materialize(
        map_tiles(
            tiles,
            lambda tile: _link_tile(tile, threshold),
            "node long, root long, links long",
        )
    )

    clustered = _build_component_lookup(nodes, links).attach(
        rows.select("vec_id", "digest"), ["digest"], "left"
    )
    component_id = F.coalesce("component_id", "vec_id")
    return clustered.select(
        "vec_id",
        F.coalesce("n_links", F.lit(0)).alias("n_links"),
        component_id.alias("component_id"),
        component_id.eqNullSafe(F.col("vec_id")).alias("kept"),
    )


def _is_comparable(vector: Column, label: Column) -> Column:
    is_finite = F.forall(vector, lambda x: F.abs(x.cast("double")) < float("inf"))
    return label.isNotNull() & is_finite & F.exists(vector, lambda x: x != 0)


def _replicate_to_tiles(nodes: DataFrame, block_rows: int) -> DataFrame:
    """Replicate each vector to one tile per block with the same label and dimension."""
    num_blocks = F.ceil(F.count("*") / block_rows).cast("int").alias("blocks")
    groups = Lookup.store(
        nodes.groupBy("label", "length").agg(F.min("node").alias("group"), num_blocks)
    )
    partitioned = groups.attach(nodes, ["label", "length"]).withColumn(
        "block", F.pmod(F.hash("node"), "blocks")
    )
    replicated = partitioned.withColumn(
        "other", F.explode(index_range(F.col("blocks")))
    )
    tile_key = F.struct(
        "group",
        F.least("block", "other").alias("low"),
        F.greatest("block", "other").alias("high"),
    )
    return replicated.select(
        tile_key.alias("tile"), "block", "node", "copies", "vector"
    )


def _build_component_lookup(nodes: DataFrame, links: DataFrame) -> Lookup:
    """Build a ``digest, n_links, component_id`` lookup of distinct vectors that have a link or an exact duplicate."""
    forest = links.filter(F.col("node") != F.col("root")).selectExpr(
        "node AS source", "root AS target"
    )
    linked_nodes = (
        links.groupBy("node")
        .agg(F.sum("links").alias("links"))
        .join(connected_components(forest), "node")
    )
    members = nodes.join(linked_nodes, "node", "left").select(
        "digest",
        "first_id",
        (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
        F.coalesce("component", "node").alias("component"),
    )
    members = materialize(members.filter(F.col("n_links") > 0))
    component_ids = Lookup.store(
        members.groupBy("component").agg(F.min("first_id").alias("component_id"))
    )
    return Lookup.store(
        component_ids.attach(members, ["component"]).select(
            "digest", "n_links", "component_id"
        )
    )


class QuantisedVectors(NamedTuple):
    """Full-precision vectors, with their unit vectors approximated as ``scale * codes`` to within ``error``."""

    vectors: np.ndarray
    norms: np.ndarray
    codes: np.ndarray
    scale: np.ndarray
    error: np.ndarray

    @classmethod
    def of(cls, vectors: np.ndarray) -> QuantisedVectors:
        """Quantise finite, non-zero rows. Scaling them by a power of two is exact and keeps their squares in range."""
        vectors = vectors.astype(np.float64)
        vectors = np.ldexp(
            vectors, -np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1]
        )
        norms = np.linalg.norm(vectors, axis=1)
        unit_vectors = vectors / norms[:, None]
        scale = np.abs(unit_vectors).max(axis=1) / _MAX_QUANTISED_VALUE
        codes = np.rint(unit_vectors / scale[:, None]).astype(np.int8)
        return cls(
            vectors,
            norms,
            codes,
            scale,
            np.linalg.norm(unit_vectors - codes * scale[:, None], axis=1),
        )


def find_candidate_links(
    quantised: QuantisedVectors, left: np.ndarray, right: np.ndarray, threshold: float
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield batches of ``left`` indices, each with a mask of the ``right`` rows the error bound cannot rule out."""
    # This dtype represents the integer dot products exactly, and NumPy multiplies floats much faster than integers.
    dtype = (
        np.float32
        if quantised.codes.shape[1] * _MAX_QUANTISED_VALUE**2 < 2**24
        else np.float64
    )
    codes, scale, error = (
        array[right].astype(dtype)
        for array in (quantised.codes, quantised.scale, quantised.error)
    )
    for start in range(0, len(left) if len(right) else 0, _ROWS_PER_BATCH):
        batch = left[start : start + _ROWS_PER_BATCH]
        bound = quantised.codes[batch].astype(dtype) @ codes.T
        bound *= scale
        bound *= quantised.scale[batch, None].astype(dtype)
        bound += error
        left_error = (
            quantised.error[batch, None] * (1 + error.max()) + _ROUNDING_TOLERANCE
        )
        yield batch, bound >= (threshold - left_error).astype(dtype)


def _link_tile(tile: pa.Table, threshold: float) -> dict[str, np.ndarray]:
    """Return the linked row count and tile-local component root of each vector that has links in the tile."""
    nodes, copies, blocks = (
        tile[name].to_numpy() for name in ("node", "copies", "block")
    )
    quantised = QuantisedVectors.of(
        tile["vector"].combine_chunks().flatten().to_numpy().reshape(len(nodes), -1)
    )
    tile_key = tile["tile"][0].as_py()
    left = np.flatnonzero(blocks == tile_key["low"])
    right = np.flatnonzero(blocks == tile_key["high"])
    roots = np.arange(len(nodes))
    link_counts = np.zeros(len(nodes), np.int64)
    for batch, candidate_mask in find_candidate_links(
        quantised, left, right, threshold
    ):
        if tile_key["low"] == tile_key["high"]:
            candidate_mask &= batch[:, None] < right
        for offset in np.flatnonzero(candidate_mask.any(axis=1)):
            source = batch[offset]
            targets = right[candidate_mask[offset]]
            cosines = (
                quantised.vectors[targets]
                @ quantised.vectors[source]
                / (quantised.norms[targets] * quantised.norms[source])
            )
            targets = targets[cosines >= threshold]
            link_counts[source] += copies[targets].sum()
            link_counts[targets] += copies[source]
            roots = merge_components(roots, np.full(len(targets), source), targets)
    is_linked = link_counts > 0
    return {
        "node": nodes[is_linked],
        "root": nodes[roots[is_linked]],
        "links": link_counts[is_linked],
    }

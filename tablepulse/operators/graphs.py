"""Iterative graph algorithms on an edge table with ``source`` and ``target`` columns.

Lineage is truncated by checkpointing to shared storage, so losing an executor requires recomputing only a few
steps rather than the whole run.
"""

from __future__ import annotations

import itertools
import math
from collections.abc import Callable, Iterator, Sequence
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablepulse.operators.joins import (
    Lookup,
    get_broadcast_threshold,
    build_hot_key_predicate,
    salted_join_with_predicate,
)
from tablepulse.runtime import checkpoint, checkpoint_and_aggregate, materialize

_STEPS_PER_CHECKPOINT = 3
_STEPS_PER_EXTRAPOLATION = 12
_MAX_EXTRAPOLATIONS = 20
_RIDGE = 1e-13


def connected_components(edges_df: DataFrame) -> DataFrame:
    """Return ``node, component`` for every node with an edge, where ``component`` is a representative node.

    Each iteration merges every node into the nearby node with the lowest hash and drops the resulting self-loops
    (randomized contraction; Boegeholz, Brand and Todor, 2020). The graph shrinks by a constant factor each time,
    so even a long chain converges in a logarithmic number of iterations.
    """
    labels_df = None
    edges_df = materialize(edges_df.select("source", "target"))
    iteration = 0
    while labels_df is None or not edges_df.isEmpty():
        leader_lookup = Lookup.store(_leaders(edges_df, iteration))
        if labels_df is None:
            labels_df = leader_lookup.frame.withColumnRenamed("leader", "component")
        else:
            joined_df = leader_lookup.renamed(node="component").attach(
                labels_df, ["component"], "left"
            )
            labels_df = joined_df.select(
                "node", F.coalesce("leader", "component").alias("component")
            )
        edges_df = materialize(_contract_edges(edges_df, leader_lookup))
        iteration += 1
    return labels_df


def _leaders(edges_df: DataFrame, seed: int) -> DataFrame:
    """Return each node's ``leader``: the lowest-hash node reachable within any single Arrow batch of edges."""

    def find_local_leaders(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            endpoints = pa.concat_arrays(batch.columns[:2]).dictionary_encode()
            nodes = endpoints.dictionary
            endpoint_indices = endpoints.indices.to_numpy()
            hashes = np.empty(len(nodes), dtype=np.int64)
            hashes[endpoint_indices] = pa.concat_arrays(batch.columns[2:])
            hash_order = hashes.argsort()
            endpoint_ranks = hash_order.argsort()[endpoint_indices].reshape(2, -1)
            roots = np.arange(len(nodes))
            while (roots[endpoint_ranks[0]] != roots[endpoint_ranks[1]]).any():
                np.minimum.at(
                    roots,
                    roots[endpoint_ranks].max(axis=0),
                    roots[endpoint_ranks].min(axis=0),
                )
                while (roots != roots[roots]).any():
                    roots = roots[roots]
            leaders = hash_order[roots]
            yield pa.record_batch(
                {
                    "node": nodes.take(hash_order),
                    "leader": nodes.take(leaders),
                    "draw": hashes[leaders],
                }
            )

    node_type = edges_df.schema["source"].dataType.simpleString()
    hashed_df = edges_df.selectExpr(
        "source",
        "target",
        f"xxhash64({seed}, source) AS a",
        f"xxhash64({seed}, target) AS b",
    )
    candidates_df = hashed_df.mapInArrow(
        find_local_leaders, f"node {node_type}, leader {node_type}, draw bigint"
    )
    return candidates_df.groupBy("node").agg(F.min_by("leader", "draw").alias("leader"))


def _contract_edges(edges_df: DataFrame, leader_lookup: Lookup) -> DataFrame:
    relabeled_df = leader_lookup.renamed(node="source", leader="one").attach(
        edges_df, ["source"]
    )
    relabeled_df = leader_lookup.renamed(node="target", leader="other").attach(
        relabeled_df, ["target"]
    )
    remaining_df = relabeled_df.filter(F.col("one") != F.col("other"))
    return (
        remaining_df.select(F.least("one", "other"), F.greatest("one", "other"))
        .toDF("source", "target")
        .distinct()
    )


def compute_pagerank(
    nodes_df: DataFrame,
    edges_df: DataFrame,
    damping: float = 0.85,
    tolerance: float = 1e-8,
) -> DataFrame:
    """Compute PageRank over edges with a ``weight`` column, returning ``node, share``. The shares sum to 1.

    Shares are proportional to the expected visit counts of random walks that start with unit mass at every node and
    terminate instead of teleporting. Iteration stops once no node's residual mass exceeds ``tolerance``, which
    bounds each share's relative error by ``2 * tolerance``.
    """
    if not 0 < damping < 1:
        raise ValueError("damping must lie between 0 and 1")
    out_weights_df = nodes_df.unionByName(
        edges_df.selectExpr("source AS node", "weight"), allowMissingColumns=True
    )
    total_weights_df = out_weights_df.groupBy("node").agg(
        F.sum("weight").alias("total")
    )
    node_lookup = Lookup.store(
        total_weights_df.withColumn("id", F.monotonically_increasing_id())
    )
    initial_mass_df = node_lookup.frame.select("id", F.lit(1.0).alias("mass"))
    visits = _count_visits(
        initial_mass_df,
        _build_walk_step(node_lookup, edges_df, damping, tolerance),
        tolerance,
    )
    share = F.col("mass") / visits.agg(F.sum("mass")).scalar()
    return node_lookup.frame.join(visits, "id").select("node", share.alias("share"))


def _build_walk_step(
    node_lookup: Lookup, edges_df: DataFrame, damping: float, tolerance: float
) -> Callable[[DataFrame], DataFrame]:
    """Build a function that propagates residuals (``id, mass``) one hop. Integer IDs make this much cheaper.

    Residuals change on every step, so they are broadcast only if their total size over all expected steps fits
    within the broadcast threshold.
    """
    with_source_df = node_lookup.renamed(node="source").attach(edges_df, ["source"])
    indexed_edges_df = node_lookup.renamed(
        node="target", id="next_id", total="next_total"
    ).attach(with_source_df, ["target"])
    transitions_df = materialize(
        indexed_edges_df.select(
            "id",
            "next_id",
            (F.col("weight") / F.col("total") * damping).alias("chance"),
        )
    )
    # The next step's join implies this filter. Applying it here lets all consumers of a step reuse the same shuffle.
    transitions_df = transitions_df.filter(F.col("next_id").isNotNull())
    expected_steps = max(
        math.log(max(tolerance, math.ulp(0)), damping), _STEPS_PER_CHECKPOINT
    )
    can_broadcast = node_lookup.size * expected_steps <= get_broadcast_threshold(
        edges_df.sparkSession
    )
    is_hot_key = (
        None if can_broadcast else build_hot_key_predicate(transitions_df, ["id"])
    )
    join_strategy = "broadcast" if can_broadcast else "shuffle_hash"

    def propagate_mass(residual_df: DataFrame) -> DataFrame:
        contributions_df = salted_join_with_predicate(
            transitions_df, residual_df.hint(join_strategy), ["id"], is_hot_key
        )
        return (
            contributions_df.groupBy("next_id")
            .agg(F.expr("sum(mass * chance)"))
            .toDF("id", "mass")
        )

    return propagate_mass


def _count_visits(
    residual_df: DataFrame, step_fn: Callable[[DataFrame], DataFrame], tolerance: float
) -> DataFrame:
    """Sum each node's mass over all steps. Plain iteration always converges; extrapolation only accelerates it."""
    visits = residual_df.withColumn("mass", F.lit(0.0))
    for cycle in itertools.count():
        residuals = [residual_df]
        while len(residuals) <= _STEPS_PER_EXTRAPOLATION:
            new_residuals, max_residual = _run_walk_steps(residuals[-1], step_fn)
            residuals += new_residuals
            if max_residual <= tolerance:
                return _sum_masses([visits, *residuals])
        if cycle < _MAX_EXTRAPOLATIONS:
            visits, residual_df = _extrapolate(visits, residuals)
        else:
            visits = _sum_masses([visits, *residuals[:-1]])
            residual_df = residuals[-1]


def _run_walk_steps(
    residual_df: DataFrame, step_fn: Callable[[DataFrame], DataFrame]
) -> tuple[list[DataFrame], float]:
    """Run and checkpoint a batch of steps. Return each step's residuals and the last step's maximum absolute mass."""
    residuals = [step_fn(residual_df)]
    while len(residuals) < _STEPS_PER_CHECKPOINT:
        residuals.append(step_fn(residuals[-1]))
    final_residual = F.when(F.col("step") == len(residuals) - 1, F.abs("mass"))
    checkpointed_df, max_residual = checkpoint_and_aggregate(
        _union_with_step_index(residuals), F.max(final_residual)
    )
    return [
        checkpointed_df.filter(F.col("step") == step).drop("step")
        for step in range(len(residuals))
    ], max_residual


def _union_with_step_index(mass_dfs: Sequence[DataFrame], first: int = 0) -> DataFrame:
    return reduce(
        DataFrame.union,
        [df.withColumn("step", F.lit(step)) for step, df in enumerate(mass_dfs, first)],
    )


def _sum_masses(mass_dfs: Sequence[DataFrame]) -> DataFrame:
    return checkpoint(
        reduce(DataFrame.union, mass_dfs).groupBy("id").agg(F.sum("mass").alias("mass"))
    )


def _extrapolate(
    visits: DataFrame, residuals: Sequence[DataFrame]
) -> tuple[DataFrame, DataFrame]:
    """Return updated visit counts and residuals using reduced rank extrapolation (Sidi, 2008).

    Iteration can resume from any step in ``residuals``, and therefore from any weighted mean of them. The weights
    that minimize the residual norm are derived from the steps' Gram matrix, the only data collected to the driver.
    """
    steps = range(len(residuals))
    pivot_sql = ", ".join(f"sum(IF(step = {step}, mass, 0))" for step in steps)
    agg_exprs = F.expr("sum(IF(step < 0, mass, 0)) AS mass"), F.expr(
        f"array({pivot_sql}) AS trail"
    )
    pivoted_df = checkpoint(
        _union_with_step_index([visits, *residuals], first=-1)
        .groupBy("id")
        .agg(*agg_exprs)
    )
    inner_products_sql = ", ".join(f"sum(col * trail[{step}])" for step in steps)
    gram_rows = (
        pivoted_df.select("trail", F.posexplode("trail"))
        .groupBy("pos")
        .agg(F.expr(f"array({inner_products_sql})"))
        .collect()
    )
    gram_matrix = np.array([row for _, row in sorted(gram_rows)])
    scale = 1 / np.sqrt(np.diag(gram_matrix))
    weights = scale * np.linalg.solve(
        gram_matrix * np.outer(scale, scale) + _RIDGE * np.eye(len(residuals)), scale
    )
    weights /= weights.sum()

    def build_weighted_sum_sql(factors: np.ndarray) -> str:
        return " + ".join(
            f"trail[{step}] * {factor!r}D"
            for step, factor in enumerate(factors.tolist())
        )

    updated_visits_df = pivoted_df.selectExpr(
        "id", f"mass + {build_weighted_sum_sql(1 - weights.cumsum())} AS mass"
    )
    return updated_visits_df, pivoted_df.selectExpr(
        "id", f"{build_weighted_sum_sql(weights)} AS mass"
    )

from collections import defaultdict

import numpy as np
import pytest

from tablepulse.operators import graphs
from tablepulse.operators.graphs import connected_components, compute_pagerank
from tablepulse.operators.joins import BROADCAST_BYTES_SETTING
from tests.compare import assert_rows, count_broadcast_rows, count_scanned_rows
from tests.samples import table

EDGE_SCHEMA = "source bigint, target bigint, weight bigint"


def test_connected_components_of_chain_star_and_self_loop(spark, both_paths):
    chain = [(node, node + 1) for node in range(120)]
    star = [(500, leaf) for leaf in range(400, 450)]
    edges_df = table(
        spark, [*chain, *star, (7, 6), (900, 900)], "source int, target int"
    )
    members = defaultdict(list)
    for node, component in sorted(connected_components(edges_df).collect()):
        members[component].append(node)
    assert sorted(members.values()) == [
        list(range(121)),
        [*range(400, 450), 500],
        [900],
    ]


def test_connected_components_span_partitions(spark, large_data_paths):
    three_chains_df = spark.range(900).selectExpr(
        "string(id) AS source", "string(id + 3) AS target"
    )
    components = connected_components(
        three_chains_df.repartition(8, "source")
    ).collect()
    assert sorted(int(row.node) for row in components) == list(range(903))
    assert len({row.component for row in components}) == 3
    assert all(int(node) % 3 == int(component) % 3 for node, component in components)


def reference_pagerank(num_nodes, edges, damping):
    weights = np.zeros((num_nodes, num_nodes))
    for source, target, weight in edges:
        weights[source, target] = weight
    weights[weights.sum(axis=1) == 0] = 1
    transition_matrix = weights / weights.sum(axis=1, keepdims=True)
    return np.linalg.solve(
        np.eye(num_nodes) - damping * transition_matrix.T,
        np.full(num_nodes, (1 - damping) / num_nodes),
    ).tolist()


@pytest.mark.parametrize(
    ("size", "edges", "damping"),
    [(4, [], 0.85), (6, [(0, 1, 1), (1, 0, 1), (2, 0, 3), (2, 3, 1), (3, 4, 1)], 0.5)],
    ids=["no edges", "a cycle, a dead end and a lone node"],
)
def test_pagerank_matches_linear_system_solution(spark, size, edges, damping):
    edges_df = table(spark, edges, EDGE_SCHEMA)
    ranks_df = compute_pagerank(spark.range(size).toDF("node"), edges_df, damping)
    assert_rows(
        ranks_df, enumerate(reference_pagerank(size, edges, damping)), tolerance=1e-7
    )


def test_pagerank_converges_without_extrapolation(spark, monkeypatch):
    monkeypatch.setattr("tablepulse.operators.graphs._MAX_EXTRAPOLATIONS", 0)
    edges = [(0, 1, 1), (1, 0, 1), (2, 0, 1)]
    ranks_df = compute_pagerank(
        spark.range(3).toDF("node"), table(spark, edges, EDGE_SCHEMA), damping=0.3
    )
    assert_rows(ranks_df, enumerate(reference_pagerank(3, edges, 0.3)), tolerance=1e-7)


def test_pagerank_iterations_materialized_together_each_scan_edges_once(
    spark, tmp_path, monkeypatch
):
    def materialize_to_parquet(edges_df):
        edges_df.write.parquet(f"{tmp_path}/links")
        return spark.read.parquet(f"{tmp_path}/links")

    monkeypatch.setattr(graphs, "materialize", materialize_to_parquet)
    ring_df = table(
        spark, [(node, (node + 1) % 50, 1) for node in range(50)], EDGE_SCHEMA
    )
    compute_pagerank(spark.range(50).toDF("node"), ring_df, damping=0.5, tolerance=0.2)
    assert count_scanned_rows(spark, f"{tmp_path}/links") == 3 * 50


def test_pagerank_handles_skewed_out_degree(spark, large_data_paths):
    edges = [(0, leaf, leaf) for leaf in range(1, 40)] + [(1, 0, 1), (2, 1, 1)]
    ranks_df = compute_pagerank(
        spark.range(40).toDF("node"), table(spark, edges, EDGE_SCHEMA)
    )
    assert_rows(
        ranks_df, enumerate(reference_pagerank(40, edges, 0.85)), tolerance=1e-7
    )


def test_ranks_that_fit_one_broadcast_are_not_rebroadcast_every_iteration(
    spark, configure
):
    configure(BROADCAST_BYTES_SETTING, 20_000)
    ring_df = table(
        spark, [(node, (node + 1) % 200, 1) for node in range(200)], EDGE_SCHEMA
    )

    def run_pagerank():
        ranks_df = compute_pagerank(
            spark.range(200).toDF("node"), ring_df, damping=0.5, tolerance=0.02
        )
        assert_rows(ranks_df, [(node, 1 / 200) for node in range(200)])

    assert count_broadcast_rows(spark, run_pagerank) <= 3 * 200

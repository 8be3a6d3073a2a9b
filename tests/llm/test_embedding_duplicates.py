import math

import numpy as np
import pytest

from tablepulse.llm.embedding_duplicates import (
    QuantisedVectors,
    find_embedding_duplicates,
    find_candidate_links,
)
from tests.compare import assert_rows
from tests.llm.corpus import find_connected_components, table

SCHEMA = "vec_id long, embedding array<double>, label int"


def pairwise_cosine_similarity(vectors):
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    return unit_vectors @ unit_vectors.T


@pytest.mark.parametrize("dimensions", [2, 64, 1500])
def test_error_bound_prunes_dissimilar_pairs_without_false_negatives(dimensions):
    rng = np.random.default_rng(dimensions)
    vectors = rng.standard_t(2, (20, dimensions)).repeat(15, axis=0) * rng.normal(
        1, 0.14, (300, dimensions)
    )
    indices = np.arange(len(vectors))
    candidate_mask = np.vstack(
        [
            mask
            for _, mask in find_candidate_links(
                QuantisedVectors.of(vectors), indices, indices, 0.98
            )
        ]
    )
    assert candidate_mask[pairwise_cosine_similarity(vectors) >= 0.98].all()
    assert not candidate_mask[pairwise_cosine_similarity(vectors) < 0.7].any()


def test_links_and_components_match_brute_force_across_blocks(spark, both_paths):
    rng = np.random.default_rng(3)
    centroids = rng.normal(size=(12, 16))[
        rng.integers(0, 12, 260) * rng.integers(0, 2, 260)
    ]
    vectors = centroids + rng.normal(0, 0.19, centroids.shape)
    vectors = np.vstack([vectors, vectors[:1].repeat(40, axis=0)])
    labels = (rng.random(len(vectors)) < 0.2).astype(int)
    adjacency = (
        (pairwise_cosine_similarity(vectors) >= 0.98)
        & (labels[:, None] == labels)
        & ~np.eye(len(labels), dtype=bool)
    )
    component_ids = map(
        min, find_connected_components(len(labels), lambda i, j: adjacency[i, j])
    )
    expected = [
        (vec_id, int(adjacency[vec_id].sum()), component_id, component_id == vec_id)
        for vec_id, component_id in enumerate(component_ids)
    ]
    rows = zip(range(len(labels)), vectors.tolist(), labels.tolist())
    assert_rows(
        find_embedding_duplicates(table(spark, rows, SCHEMA), block_rows=50), expected
    )


def test_invalid_vectors_are_singletons_and_null_or_duplicate_ids_are_preserved(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, math.nan],
        [1.0, math.inf],
    ] * 2
    rows = [(100 + i, vector, 1) for i, vector in enumerate(invalid_vectors)]
    rows += [(50, [1.0, 1.0], None), (51, [1.0, 1.0], None)]
    expected_singletons = [(vec_id, 0, vec_id, True) for vec_id, _, _ in rows] + [
        (9, 0, 9, True)
    ]
    rows += [
        (9, [1.0, 1.0, 0.0], 1),
        (4, [1e300, 1e300], 1),
        (None, [1e-300, 1e-300], 1),
        *[(3, [1.0, 1.0], 1)] * 2,
    ]
    expected_duplicates = [
        (3, 3, 3, True),
        (3, 3, 3, True),
        (4, 3, 3, False),
        (None, 3, 3, False),
    ]
    assert_rows(
        find_embedding_duplicates(table(spark, rows, SCHEMA)),
        expected_singletons + expected_duplicates,
    )


def test_empty_input_returns_no_rows(spark):
    assert find_embedding_duplicates(table(spark, [], SCHEMA)).collect() == []

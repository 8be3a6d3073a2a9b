import random
from collections import Counter

import numpy as np
import pytest

from tablepulse.llm.dart_minhash import (
    WeightedSet,
    compute_dart_signatures,
    weighted_jaccard,
    build_weighted_shingles,
)
from tablepulse.llm.group_links import find_components_within_groups
from tablepulse.llm.near_duplicates import drop_near_duplicates, cluster_near_duplicates
from tests.compare import assert_rows, collect_sorted_rows
from tests.llm.corpus import (
    find_connected_components,
    documents,
    plain_words,
    random_words,
    table,
)


def shingle_counts(text):
    words = plain_words(text.casefold())
    return Counter(
        tuple(words[start : start + 5]) for start in range(max(len(words) - 4, 1))
    )


def multiset_jaccard(left, right):
    return (left & right).total() / (left | right).total()


def apply_random_edits(rng, words, num_edits):
    words = list(words)
    for index in rng.sample(range(len(words)), num_edits):
        words[index] = f"edit{rng.random()}".replace(".", "")
    return words


@pytest.mark.parametrize(
    ("size", "scale"), [(2, 0.01), (3, 1), (50, 0.3), (50, 900), (20_000, 1)]
)
def test_signature_match_rate_approximates_weighted_jaccard(size, scale):
    rng = np.random.default_rng(size)
    num_hashes = 4096
    sets = [
        WeightedSet(np.arange(size, dtype=np.uint64), rng.exponential(scale, size))
        for _ in range(3)
    ]
    sets.append(WeightedSet(sets[0].elements, sets[0].weights * 0.8))
    signatures = compute_dart_signatures(sets, num_hashes)
    exact_jaccard = weighted_jaccard(sets[0], sets)
    assert exact_jaccard[[0, 3]] == pytest.approx([1, 0.8])
    assert (signatures == signatures[0]).mean(axis=1) == pytest.approx(
        exact_jaccard, abs=0.03
    )


def test_signatures_are_independent_of_batching():
    rng = random.Random(2)
    sets = [
        build_weighted_shingles(" ".join(random_words(rng, num_words) * 3), 5)
        for num_words in (1, 7, 90, 4000) * 10
    ]
    assert (
        compute_dart_signatures(sets, 192)
        == np.vstack([compute_dart_signatures([shingles], 192) for shingles in sets])
    ).all()


def test_clusters_match_brute_force_when_groups_span_many_blocks(spark, both_paths):
    rng = random.Random(5)
    base_words = random_words(rng, 120)
    edit_chain = [random_words(rng, 80)]
    while len(edit_chain) < 25:
        edit_chain.append(apply_random_edits(rng, edit_chain[-1], 1))
    variants = [
        apply_random_edits(rng, base_words, rng.randint(0, 4)) for _ in range(150)
    ] + edit_chain
    variants += [
        base_words[:80] + random_words(rng, rng.randint(1, 60)) for _ in range(40)
    ] + [random_words(rng, 30) for _ in range(20)]
    texts = [" ".join(words) for words in variants] + [
        " ".join(base_words).upper() + "!!"
    ]
    rng.shuffle(texts)
    counts = [*map(shingle_counts, texts)]
    clusters = find_connected_components(
        len(texts), lambda i, j: multiset_jaccard(counts[i], counts[j]) >= 0.8
    )
    assert 30 < len(set(map(min, clusters))) < 170
    expected = [
        (doc_id, min(members), len(members), doc_id == min(members))
        for doc_id, members in enumerate(clusters)
    ]
    assert_rows(
        cluster_near_duplicates(documents(spark, enumerate(texts)), block_rows=25),
        expected,
    )


def test_finds_path_graph_components_across_blocks(spark):
    def build_matcher(values):
        numbers = np.array([int(value) for value in values.to_pylist()])
        return lambda index, candidates: candidates[
            abs(numbers[candidates] - numbers[index]) == 1
        ]

    rows = [(1, n * 37 % 211, b"%d" % n) for n in range(200) if n != 120]
    members_df = table(spark, rows, "group long, node long, value binary").select(
        "group", "node", "value"
    )
    component_sizes_df = (
        find_components_within_groups(members_df, build_matcher, block_rows=15)
        .groupBy("component")
        .count()
    )
    assert collect_sorted_rows(component_sizes_df, "count") == [(79,), (120,)]


def test_keeps_one_row_per_cluster_for_edge_case_rows(spark):
    rng = random.Random(7)
    long_doc_words = random_words(rng, 200_000)
    rows = [
        (3, None),
        (1, ""),
        (4, "?!"),
        (5, "Straße zwei"),
        (6, "STRASSE, ZWEI"),
        (7, "strasse drei"),
        (7, "other"),
    ]
    rows += [(9, "same row")] * 3 + [
        (None, "same row"),
        (None, "no id"),
        (None, "No id!"),
        (None, "alone"),
    ]
    rows += [
        (11, " ".join(long_doc_words)),
        (10, " ".join(apply_random_edits(rng, long_doc_words, 50))),
        (12, " ".join(long_doc_words[:100_000])),
    ]
    source_df = documents(spark, rows)
    deduplicated_df = drop_near_duplicates(source_df)
    assert deduplicated_df.dtypes == source_df.dtypes
    assert collect_sorted_rows(deduplicated_df, "doc_id", "digest") == [
        (doc_id, "own digest") for doc_id in (1, 4, 5, 7, 7, 9, 10, 12, None, None)
    ]


def test_empty_input_returns_no_rows(spark):
    assert cluster_near_duplicates(documents(spark, [])).collect() == []

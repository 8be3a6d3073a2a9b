"""Cluster near-duplicate documents using DartMinHash locality-sensitive hashing (LSH) and exact verification.

1. Identical texts are deduplicated into one node with one signature.
2. Nodes that match on a whole band share an LSH bucket. Within a bucket, nodes with sufficiently similar signatures
   are linked, and the connected components form candidate clusters. No text is shuffled up to this point.
3. Texts are grouped by candidate cluster and linked if their exact similarity meets the threshold.
"""

from __future__ import annotations

import functools
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablepulse.functions.columns import column
from tablepulse.llm.dart_minhash import (
    WeightedSet,
    compute_dart_signatures,
    weighted_jaccard,
    build_weighted_shingles,
)
from tablepulse.llm.expressions import text_digest, text_or_empty, unpack_row, pack_row
from tablepulse.llm.group_links import find_components_within_groups
from tablepulse.llm.tasks import map_texts
from tablepulse.operators.joins import Lookup
from tablepulse.runtime import materialize

_PREFILTER_FALSE_NEGATIVE_RATE = 1e-5


@dataclass(frozen=True)
class SimilarityConfig:
    """Texts are near duplicates if their word shingles have a weighted Jaccard similarity of at least ``threshold``.

    With the defaults, the false negative rate is 1 in 14,000 at the threshold and 1 in 3 million at similarity 0.85.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    bands: int = 32
    band_width: int = 6

    def __post_init__(self) -> None:
        if (
            not 0 < self.threshold <= 1
            or min(self.shingle_words, self.bands, self.band_width) < 1
        ):
            raise ValueError(
                "threshold must be above 0 and at most 1, and the sizes must be positive"
            )

    @property
    def coordinates(self) -> int:
        """The signature length in bytes."""
        return self.bands * self.band_width

    @functools.cached_property
    def least_agreement(self) -> int:
        """The minimum number of matching coordinates, chosen so that a pair at the threshold almost always passes."""
        binomial_pmf = functools.reduce(
            np.convolve, [[1 - self.threshold, self.threshold]] * self.coordinates
        )
        return int(
            np.searchsorted(np.cumsum(binomial_pmf), _PREFILTER_FALSE_NEGATIVE_RATE)
        )

    def sign(self, texts: list[str]) -> Iterator[tuple[bytes | None]]:
        """Compute the signature of each text, or ``None`` for a text without words."""
        shingle_sets = [
            build_weighted_shingles(text, self.shingle_words) for text in texts
        ]
        signatures = iter(
            compute_dart_signatures(
                [shingles for shingles in shingle_sets if len(shingles.elements)],
                self.coordinates,
            )
        )
        return (
            (next(signatures).tobytes() if len(shingles.elements) else None,)
            for shingles in shingle_sets
        )

    def by_signature(
        self, values: pa.ChunkedArray
    ) -> Callable[[int, np.ndarray], np.ndarray]:
        """Build a matcher that prefilters candidate pairs using the signature at the start of each value."""
        signature_bytes = b"".join(
            value[: self.coordinates] for value in values.to_pylist()
        )
        signatures = np.frombuffer(signature_bytes, np.uint8).reshape(
            -1, self.coordinates
        )
        return lambda row, candidates: candidates[
            (signatures[candidates] == signatures[row]).sum(axis=1)
            >= self.least_agreement
        ]

    def by_text(
        self, values: pa.ChunkedArray
    ) -> Callable[[int, np.ndarray], np.ndarray]:
        """Build a matcher that checks exact similarity. Each value is a signature followed by its text."""
        prefilter = self.by_signature(values)

        @functools.cache
        def get_shingles(row: int) -> WeightedSet:
            text = values[row].as_py()[self.coordinates :].decode(errors="replace")
            return build_weighted_shingles(text, self.shingle_words)

        def find_matches(row: int, candidates: np.ndarray) -> np.ndarray:
            if not len(candidates := prefilter(row, candidates)):
                return candidates
            return candidates[
                weighted_jaccard(
                    get_shingles(int(row)), [*map(get_shingles, candidates.tolist())]
                )
                >= self.threshold
            ]

        return find_matches


def cluster_near_duplicates(
    documents: DataFrame,
    config: SimilarityConfig = SimilarityConfig(),
    id_col: str = "doc_id",
    text_col: str = "text",
    block_rows: int = 2000,
) -> DataFrame:
    """Cluster near-duplicate documents and return ``doc_id, class_id, class_size, kept`` for every row.

    A cluster is a connected component of near duplicates. ``class_id`` is its smallest ``doc_id``, with nulls last,
    and ``kept`` is true for rows with that id. Duplicate rows are preserved and counted in ``class_size``. Null text
    is treated as empty, and a text without words matches only identical texts. Other columns are ignored.
    """
    rows = documents.select(
        column(id_col).alias("doc_id"), text_or_empty(text_col).alias("text")
    )
    digests = rows.select("doc_id", text_digest(F.col("text")).alias("digest"))
    clustered = _find_duplicate_clusters(rows, config, block_rows).attach(
        digests, ["digest"], "left"
    )
    cluster_id = F.coalesce("class_id", "doc_id")
    return clustered.select(
        "doc_id",
        cluster_id.alias("class_id"),
        F.coalesce("class_size", F.lit(1)).alias("class_size"),
        cluster_id.eqNullSafe(F.col("doc_id")).alias("kept"),
    )


def drop_near_duplicates(
    documents: DataFrame,
    config: SimilarityConfig = SimilarityConfig(),
    id_col: str = "doc_id",
    text_col: str = "text",
    block_rows: int = 2000,
) -> DataFrame:
    """Keep exactly one full row per ``cluster_near_duplicates`` cluster, choosing one with the smallest id."""
    rows = pack_row(documents, doc_id=column(id_col), text=text_or_empty(text_col))
    clusters = _find_duplicate_clusters(
        rows.select("doc_id", "text"), config, block_rows
    )
    digests = rows.select("row", "doc_id", text_digest(F.col("text")).alias("digest"))
    clustered = clusters.attach(digests, ["digest"], "left")
    singletons = clustered.filter(F.col("class_size").isNull())
    representatives = clustered.filter(
        F.col("leads") & F.col("class_id").eqNullSafe(F.col("doc_id"))
    )
    return unpack_row(singletons).union(
        unpack_row(representatives.select("digest", "row").dropDuplicates(["digest"]))
    )


def _find_duplicate_clusters(
    rows: DataFrame, config: SimilarityConfig, block_rows: int
) -> Lookup:
    """Build a ``digest, class_id, class_size, leads`` lookup of distinct texts in clusters with more than one row."""
    key_cols = {"doc_id": F.col("doc_id"), "digest": text_digest(F.col("text"))}
    signatures = map_texts(
        rows, key_cols, F.col("text"), config.sign, "signature binary"
    )
    distinct_texts = signatures.groupBy("digest", "signature").agg(
        F.min("doc_id").alias("first_id"), F.count("*").alias("copies")
    )
    nodes = materialize(
        distinct_texts.withColumn("node", F.monotonically_increasing_id())
    )

    candidates = find_components_within_groups(
        _build_lsh_buckets(nodes, config), config.by_signature, block_rows
    )
    linked_nodes = find_components_within_groups(
        _join_candidate_texts(rows, nodes.join(candidates, "node")),
        config.by_text,
        block_rows,
    )

    members = (
        nodes.drop("signature")
        .join(linked_nodes, "node", "left")
        .filter("component IS NOT NULL OR copies > 1")
    )
    members = materialize(
        members.withColumn("component", F.coalesce("component", "node"))
    )
    representative = F.min(
        F.struct(F.isnull("first_id").alias("unnamed"), "first_id", "digest")
    )
    clusters = members.groupBy("component").agg(
        representative["first_id"].alias("class_id"),
        representative["digest"].alias("leader"),
        F.sum("copies").alias("class_size"),
    )
    clustered = Lookup.store(clusters).attach(members, ["component"])
    return Lookup.store(
        clustered.selectExpr(
            "digest", "class_id", "class_size", "digest = leader AS leads"
        )
    )


def _build_lsh_buckets(nodes: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Return the signatures in each LSH bucket of two or more nodes, deduplicating buckets with the same members."""
    band_starts = range(1, config.coordinates + 1, config.band_width)
    bucket_keys = ", ".join(
        f"xxhash64({start}, substring(signature, {start}, {config.band_width}))"
        for start in band_starts
    )
    banded = nodes.filter("signature IS NOT NULL").selectExpr(
        f"explode(array({bucket_keys})) AS group", "node"
    )
    buckets = banded.groupBy("group").agg(
        F.count("*").alias("size"), F.bit_xor(F.xxhash64("node")).alias("members")
    )
    distinct_buckets = (
        buckets.filter(F.col("size") > 1)
        .groupBy("size", "members")
        .agg(F.min("group").alias("group"))
    )
    memberships = Lookup.store(distinct_buckets.select("group")).attach(
        banded, ["group"], "left_semi"
    )
    node_buckets = (
        memberships.groupBy("node")
        .agg(F.collect_list("group").alias("groups"))
        .join(nodes, "node")
    )
    return materialize(
        node_buckets.selectExpr(
            "explode(groups) AS group", "node", "signature AS value"
        )
    )


def _join_candidate_texts(rows: DataFrame, candidates: DataFrame) -> DataFrame:
    """Return each candidate node's signature and text, taking the text from its row with the smallest id."""
    candidate_lookup = Lookup.store(
        candidates.selectExpr(
            "digest", "first_id", "component AS group", "node", "signature"
        )
    )
    candidate_texts = candidate_lookup.attach(
        rows.withColumn("digest", text_digest(F.col("text"))), ["digest"]
    )
    value = F.concat("signature", F.col("text").cast("binary")).alias("value")
    return materialize(
        candidate_texts.filter("doc_id <=> first_id")
        .select("group", "node", value)
        .distinct()
    )

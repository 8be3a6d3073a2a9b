"""Product co-view analysis based on shared viewers.

Generating product pairs per user is quadratic in the number of products viewed, and a kiosk or crawler views much
of the catalogue. These heavy users are therefore never expanded into pairs. Instead, each product has an
arbitrary-length bitmask of its heavy viewers. Products with the same mask are interchangeable, and distinct masks
are compared by a tiled matrix multiplication that emits only relevant candidates. No user is dropped, and all
results are exact.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablepulse.functions.numbers import exact, ratio
from tablepulse.operators.activity.selection import views
from tablepulse.operators.graphs import connected_components
from tablepulse.operators.joins import Lookup
from tablepulse.operators.ordering import add_running_totals, top_k_by_row_number
from tablepulse.operators.pairing import generate_blocked_pairs, compare_bitmasks
from tablepulse.runtime import materialize

HEAVY_USER_MIN_PRODUCTS = 128

# Comparing one bit in a tile costs about 1/10,000 as much as shuffling a pair, so a bitmask is cheaper
# once a user has viewed 1/100 of the masked products.
_MASKED_PRODUCTS_PER_VIEW = 100


@dataclass(frozen=True)
class Audiences:
    """Product viewers, split into regular and heavy users.

    Attributes:
        products: Lookup of ``id, product_id, viewers, busy, mask``, where ``busy`` is the heavy viewer count.
        ordinary: Views by regular users, as ``user_id, id, viewers``.
        busy_accounts: Number of heavy users encoded in the bitmasks.
    """

    products: Lookup
    ordinary: DataFrame
    busy_accounts: int

    @classmethod
    def of(
        cls, activity_df: DataFrame, busy_from: int = HEAVY_USER_MIN_PRODUCTS
    ) -> Audiences:
        """Split viewers into regular and heavy users. The threshold affects performance only."""
        user_products = materialize(
            views(activity_df, "user_id", "product_id")
            .select("user_id", "product_id")
            .distinct()
        )
        heavy_candidates = (
            user_products.groupBy("user_id")
            .count()
            .toDF("user_id", "breadth")
            .filter(F.col("breadth") >= busy_from)
        )
        min_products, heavy_user_count = _choose_heavy_user_threshold(
            heavy_candidates, user_products
        )
        indexed_views = user_products.withColumn("bit", F.lit(None).cast("int"))
        if heavy_user_count:
            numbered_users = add_running_totals(
                heavy_candidates.filter(F.col("breadth") >= min_products),
                [],
                ["user_id"],
                {"n": F.lit(1)},
            )
            bit_lookup = Lookup.store(
                numbered_users.selectExpr("user_id", "int(n - 1) AS bit")
            )
            indexed_views = bit_lookup.attach(user_products, ["user_id"], "left")
        mask_word_sql = "aggregate(filter(bits, bit -> bit DIV 64 = word), 0L, (mask, bit) -> mask | shiftleft(1L, bit % 64))"
        products = indexed_views.groupBy("product_id").agg(
            F.count("*").alias("viewers"), F.collect_list("bit").alias("bits")
        )
        products = Lookup.store(
            products.selectExpr(
                "monotonically_increasing_id() AS id",
                "product_id",
                "viewers",
                "size(bits) AS busy",
                f"transform(sequence(0, {heavy_user_count // 64}), word -> {mask_word_sql}) AS mask",
            )
        )
        regular_views = products.attach(
            indexed_views.filter("bit IS NULL"), ["product_id"]
        )
        return cls(
            products, regular_views.select("user_id", "id", "viewers"), heavy_user_count
        )

    def count_shared(self, pairs: DataFrame) -> DataFrame:
        """Count the shared viewers of each product pair, including heavy users.

        ``pairs`` has the ids ``one`` and ``other`` and a count of regular ``users``. The result has the product
        structs ``a`` and ``b`` and the total ``shared``.
        """
        product_lookup = Lookup(
            self.products.frame.select("id", F.struct("*").alias("product")),
            self.products.size,
        )
        pair_counts = pairs.groupBy("one", "other").agg(F.sum("users").alias("users"))
        pair_counts = product_lookup.renamed(id="one", product="a").attach(
            pair_counts, ["one"]
        )
        pair_counts = product_lookup.renamed(id="other", product="b").attach(
            pair_counts, ["other"]
        )
        shared_bits_sql = "aggregate(zip_with(a.mask, b.mask, (x, y) -> bit_count(x & y)), 0, (total, n) -> total + n)"
        return pair_counts.selectExpr(
            "a",
            "b",
            f"users + {shared_bits_sql if self.busy_accounts else 0} AS shared",
        )


def _choose_heavy_user_threshold(
    heavy_candidates: DataFrame, user_products: DataFrame
) -> tuple[int, int]:
    """Return the minimum product count at which bitmasks are cheaper than pairs, and how many users reach it.

    The number of heavy users never exceeds the product count of any of them. This bounds the bits in a mask by the
    square root of the total views. The histogram collected to the driver is similarly bounded.
    """
    histogram = sorted(
        heavy_candidates.groupBy("breadth").count().collect(), reverse=True
    )
    catalogue_size = (
        user_products.agg(F.approx_count_distinct("product_id")).first()[0]
        if histogram
        else 0
    )
    cutoff, total_users, total_views = (0, 0), 0, 0
    for product_count, user_count in histogram:
        total_users = total_users + user_count
        total_views = total_views + product_count * user_count
        if (
            total_users > product_count
            or min(catalogue_size, total_views)
            > product_count * _MASKED_PRODUCTS_PER_VIEW
        ):
            break
        cutoff = product_count, total_users
    return cutoff


def product_co_viewers(
    activity_df: DataFrame, k: int = 3, busy_from: int = HEAVY_USER_MIN_PRODUCTS
) -> DataFrame:
    """Return each product's top ``k`` co-viewed products by shared viewers, breaking ties by the smaller id.

    Only users who viewed at least ``busy_from`` products may be encoded in bitmasks. This affects performance only.
    """
    audiences = Audiences.of(activity_df, busy_from)
    symmetric_pairs = audiences.count_shared(
        co_viewer_candidates(audiences, k)
    ).selectExpr(
        "stack(2, a.product_id, a.viewers, b.product_id, b.product_id, b.viewers, a.product_id)"
        " AS (product_id, viewers, other_product_id)",
        "shared",
    )
    return top_k_by_row_number(
        symmetric_pairs, ["product_id"], [F.desc("shared"), "other_product_id"], k
    ).select(
        "product_id",
        "place",
        "other_product_id",
        F.col("shared").alias("shared_viewers"),
        ratio(F.col("shared"), F.col("viewers")).alias("viewer_share"),
    )


def co_viewer_candidates(audiences: Audiences, k: int) -> DataFrame:
    """Return each regular user's product pairs, plus pairs that could reach the top ``k`` on heavy users alone."""
    pairs = generate_blocked_pairs(audiences.ordinary, "user_id", "id").withColumn(
        "users", F.lit(1)
    )
    if not audiences.busy_accounts:
        return pairs

    def find_top_matches(
        queries: pa.Table, candidates: pa.Table, overlaps: np.ndarray
    ) -> Iterator[dict]:
        for _ in range(k + 1):
            best_indices = overlaps.argmax(axis=1)
            best_cells = np.arange(len(queries)), best_indices
            matches = {
                "partner": candidates["id"].take(best_indices),
                "partner_id": candidates["product_id"].take(best_indices),
            }
            yield {"mask": queries["mask"], **matches, "overlap": overlaps[best_cells]}
            overlaps[best_cells] = 0

    # Products with the same mask differ only by id, so the k + 1 smallest ids suffice as representatives.
    masked_products = audiences.products.frame.filter("busy > 0")
    representatives = top_k_by_row_number(
        masked_products, ["mask"], ["product_id"], k + 1
    ).withColumn("asks", F.col("place") == 1)
    schema = "mask array<bigint>, partner bigint, partner_id string, overlap bigint"
    tile_matches = compare_bitmasks(
        representatives, "product_id", find_top_matches, schema
    ).filter("overlap > 0")
    top_matches = top_k_by_row_number(
        tile_matches, ["mask"], [F.desc("overlap"), "partner_id"], k + 1
    )
    heavy_user_pairs = (
        Lookup.store(top_matches.select("mask", "partner"))
        .attach(masked_products, ["mask"])
        .filter("id != partner")
    )
    return pairs.union(
        heavy_user_pairs.selectExpr("least(id, partner)", "greatest(id, partner)", "0")
    )


class _LinkRule(NamedTuple):
    """Minimum shared viewers (``min_shared``) and Jaccard similarity (``part / whole``) to link two products."""

    min_shared: int
    part: int
    whole: int

    def holds(self, shared: Column, viewers: Column, other_viewers: Column) -> Column:
        union_size = viewers + other_viewers - shared
        return (shared >= self.min_shared) & (
            shared.cast("bigint") * self.whole >= union_size * self.part
        )


def product_view_groups(
    activity_df: DataFrame,
    min_shared: int = 3,
    min_overlap: float = 0.2,
    busy_from: int = HEAVY_USER_MIN_PRODUCTS,
) -> DataFrame:
    """Group products into connected components by viewer overlap.

    Two products are linked if they share at least ``min_shared`` viewers and their viewers' Jaccard similarity is at
    least ``min_overlap`` (rounded to six decimals). A group's id is its smallest product id. A product without links
    forms a singleton group.
    """
    audiences = Audiences.of(activity_df, busy_from)
    rule = _LinkRule(
        max(min_shared, 1), *exact(round(min_overlap, 6)).as_integer_ratio()
    )
    links = _find_regular_user_links(audiences, rule)
    if audiences.busy_accounts >= rule.min_shared:
        links = links.union(_find_heavy_user_links(audiences, rule))
    products = audiences.products.frame.select("id", "product_id")
    components = materialize(
        connected_components(links).toDF("id", "component").join(products, "id")
    )
    groups = components.groupBy("component").agg(
        F.min("product_id").alias("group_id"), F.count("*").alias("size")
    )
    memberships = Lookup.store(groups).attach(
        components.drop("product_id"), ["component"]
    )
    return products.join(memberships, "id", "left").select(
        "product_id",
        F.coalesce("group_id", "product_id").alias("group_id"),
        F.coalesce("size", F.lit(1)).alias("group_size"),
    )


def _find_regular_user_links(audiences: Audiences, rule: _LinkRule) -> DataFrame:
    """Return the links between products that share at least one regular viewer.

    Pairs whose viewer counts differ too much to satisfy the rule are pruned before the shuffle.
    """
    viewer_counts = F.col("one.viewers"), F.col("other.viewers")
    candidates = audiences.ordinary.filter(F.col("viewers") >= rule.min_shared)
    pairs = generate_blocked_pairs(
        candidates.withColumn("product", F.struct("id", "viewers")),
        "user_id",
        "product",
    )
    pairs = pairs.filter(
        rule.holds(F.least(*viewer_counts), *viewer_counts)
    ).selectExpr("one.id AS one", "other.id AS other", "1 AS users")
    linked_pairs = audiences.count_shared(pairs).filter(
        rule.holds(F.col("shared"), F.col("a.viewers"), F.col("b.viewers"))
    )
    return linked_pairs.selectExpr("a.id AS source", "b.id AS target")


def _find_heavy_user_links(audiences: Audiences, rule: _LinkRule) -> DataFrame:
    """Return a reduced edge set with the same connectivity as the links formed by heavy users alone.

    Among products with the same mask, the one with the fewest viewers has every such link that the others have.
    Only these representatives are compared, and each tile emits one star graph per connected component. Any other
    product is linked to its representative if its viewer count is within the limit allowed by the representative's
    strongest link. The ``room`` column holds that limit, scaled by ``rule.part``.
    """
    min_shared, numerator, denominator = rule

    def build_star_edges(
        queries: pa.Table, candidates: pa.Table, overlaps: np.ndarray
    ) -> Iterator[dict]:
        scaled_limits = np.where(
            overlaps >= min_shared,
            overlaps * (denominator + numerator)
            - candidates["viewers"].to_numpy() * numerator,
            -1,
        )
        adjacency = scaled_limits >= queries["viewers"].to_numpy()[:, None] * numerator
        query_ids = queries["id"].to_numpy()
        candidate_ids = candidates["id"].to_numpy()
        unvisited = adjacency.any(axis=1)
        query_roots = query_ids.copy()
        candidate_roots = np.full(len(candidates), -1)
        while unvisited.any():
            frontier = unvisited.argmax(keepdims=True)
            root = query_ids[frontier]
            while len(frontier):
                unvisited[frontier], query_roots[frontier] = False, root
                neighbours = adjacency[frontier].any(axis=0) & (candidate_roots < 0)
                candidate_roots[neighbours] = root
                frontier = np.flatnonzero(
                    adjacency[:, neighbours].any(axis=1) & unvisited
                )
        yield {
            "source": query_ids,
            "target": query_roots,
            "room": scaled_limits.max(axis=1),
        }
        yield {
            "source": candidate_ids,
            "target": candidate_roots,
            "room": np.full(len(candidates), -1),
        }

    heavy_viewers = F.col("busy")
    viewers = F.col("viewers")
    eligible_products = audiences.products.frame.filter(
        rule.holds(heavy_viewers, viewers, heavy_viewers)
    )
    representatives = top_k_by_row_number(
        eligible_products, ["mask"], ["viewers", "id"], 1
    ).withColumn("asks", F.lit(True))
    star_edges = compare_bitmasks(
        representatives, "id", build_star_edges, "source long, target long, room long"
    )
    star_edges = materialize(star_edges.filter("target >= 0"))
    viewer_limits = (
        star_edges.groupBy("source")
        .agg(F.max("room").alias("room"))
        .join(representatives, F.col("source") == F.col("id"))
    )
    products_with_limits = Lookup.store(
        viewer_limits.select("mask", "source", "room")
    ).attach(eligible_products, ["mask"])
    linked_products = products_with_limits.filter(viewers * numerator <= F.col("room"))
    return star_edges.select("source", "target").union(
        linked_products.select("source", "id")
    )

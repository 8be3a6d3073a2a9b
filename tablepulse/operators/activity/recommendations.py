"""Personalised product recommendations, based on item co-occurrence in each user's sequence of first views.

A product's score for a user is its overall popularity plus its affinity to the products that the user viewed.
Every step is linear in the number of views: users are never cross joined with the catalogue.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tablepulse.functions.times import start_of_day
from tablepulse.operators.activity.selection import TIMESTAMP_COL, views
from tablepulse.operators.joins import Lookup, build_hot_key_predicate
from tablepulse.operators.ordering import add_running_totals, top_k_by_row_number
from tablepulse.runtime import materialize, repartition_by_keys

_CHUNK_ROWS = 4096


@dataclass(frozen=True)
class AffinityModel:
    """Hyperparameters of the item-to-item affinity model.

    Two products co-occur when they are within ``nearby`` positions in a user's sequence of first views.
    A product's affinity to another is the share of its co-occurrences that popularity does not explain, shrunk by
    ``prior_pairs`` and by the L1 penalty ``sparsity``. Shares sum to at most 1, so the penalty leaves a product fewer
    than ``1 / sparsity`` affinities, and scores use them all. ``weight`` scales affinity relative to popularity.
    """

    nearby: int = 5
    prior_pairs: float = 10
    sparsity: float = 0.002
    weight: float = 4.0


def product_recommendations(
    log: DataFrame, before: date, k: int = 3, model: AffinityModel = AffinityModel()
) -> DataFrame:
    """Return each viewer's top ``k`` unseen products as ``user_id, place, product_id, score``.

    Only views before the given day are used. A user gets fewer than ``k`` only if no more products remain.
    """
    past_views = views(log, "user_id", "product_id").filter(
        F.col(TIMESTAMP_COL) < start_of_day(before)
    )
    by_user_product = past_views.groupBy("user_id", "product_id")
    interactions = materialize(
        by_user_product.agg(
            F.count("*").alias("views"), F.min(TIMESTAMP_COL).alias("found")
        )
    )
    catalogue = _build_product_lookup(interactions)
    is_hot = build_hot_key_predicate(interactions, ["user_id"])
    row_count = interactions.count()
    user_items = catalogue.attach(interactions, ["product_id"]).select(
        "user_id", "item", "views", "found"
    )
    history = materialize(
        _build_user_history(user_items, is_hot, row_count, k, model.nearby)
    )
    affinities = _compute_affinities(history, catalogue, model)
    popular_items = _leaders(history, catalogue, k)
    related_items = affinities.attach(history, ["item"]).selectExpr(
        "user_id", "other AS item", "interest * affinity AS pull", "chance"
    )
    signals = related_items.unionByName(
        history.select("user_id", "item", "is_first", "is_near_top"),
        allowMissingColumns=True,
    )
    signal_count = row_count + (affinities.frame.agg(F.sum("viewers")).first()[0] or 0)
    non_hot_signals = signals if is_hot is None else signals.filter(~is_hot)
    # One shuffle by user serves both the aggregation and the ranking. Hot keys aggregate by user and item instead.
    top_items = _select_top_unseen_items(
        repartition_by_keys(non_hot_signals, ["user_id"], signal_count),
        popular_items,
        k,
        model,
    )
    if is_hot is not None:
        top_items = top_items.unionByName(
            _select_top_unseen_items(signals.filter(is_hot), popular_items, k, model)
        )
    return catalogue.attach(materialize(top_items), ["item"]).select(
        "user_id", "place", "product_id", "score"
    )


def _build_product_lookup(interactions: DataFrame) -> Lookup:
    """Index products as ``item`` from 1 by descending ``popularity``, their share of all user-product pairs."""
    viewer_counts = interactions.groupBy("product_id").count()
    ranked = add_running_totals(
        viewer_counts, [], [F.desc("count"), "product_id"], {"item": F.lit(1)}
    )
    popularity = F.col("count") / interactions.agg(F.count("*")).scalar()
    return Lookup.store(
        ranked.select("product_id", "item", popularity.alias("popularity"))
    )


def _build_user_history(
    user_items: DataFrame, is_hot: Column | None, row_count: int, k: int, lookahead: int
) -> DataFrame:
    """Return each user's items with their view share (``interest``), next items and co-occurrence count (``pairs``)."""
    non_hot_items = user_items if is_hot is None else user_items.filter(~is_hot)
    sequenced = _with_next_items(
        repartition_by_keys(non_hot_items, ["user_id"], row_count), lookahead
    )
    if is_hot is not None:
        sequenced = sequenced.unionByName(
            _with_next_items_chunked(user_items.filter(is_hot), lookahead)
        )
    return sequenced.selectExpr(
        "user_id",
        "item",
        "views / all_views AS interest",
        "following",
        f"least(place - 1, {lookahead}) + size(following) AS pairs",
        "place = 1 AS is_first",
        f"item <= breadth + {k} AS is_near_top",
    )


def _with_next_items(user_items: DataFrame, lookahead: int) -> DataFrame:
    """Add each item's first-view rank (``place``), the items ``following`` it, and the user's view and item counts."""
    user_window = Window.partitionBy("user_id")
    ordered_window = user_window.orderBy("found", "item")
    return user_items.withColumns(
        {
            "place": F.row_number().over(ordered_window),
            "following": _collect_next_items(ordered_window, lookahead),
            "all_views": F.sum("views").over(user_window),
            "breadth": F.count("*").over(user_window),
        }
    )


def _with_next_items_chunked(user_items: DataFrame, lookahead: int) -> DataFrame:
    """Compute ``_with_next_items`` in chunks, for users whose history is too large for one task.

    The first items of each chunk are replicated into the previous chunk so that ``lead`` works across the boundary.
    """
    user_totals = Lookup.store(
        user_items.groupBy("user_id").agg(
            F.sum("views").alias("all_views"), F.count("*").alias("breadth")
        )
    )
    ranked = add_running_totals(
        user_items, ["user_id"], ["found", "item"], {"place": F.lit(1)}
    )
    own_chunk_sql = f"(place - 1) DIV {_CHUNK_ROWS}"
    explode_chunks_sql = f"explode(sequence(greatest(place - 1 - {lookahead}, 0) DIV {_CHUNK_ROWS}, {own_chunk_sql})) AS chunk"
    chunk_window = Window.partitionBy("user_id", "chunk").orderBy("place")
    sequenced = ranked.selectExpr("*", explode_chunks_sql).withColumn(
        "following", _collect_next_items(chunk_window, lookahead)
    )
    return user_totals.attach(
        sequenced.filter(f"chunk = {own_chunk_sql}").drop("chunk"), ["user_id"]
    )


def _collect_next_items(window: WindowSpec, lookahead: int) -> Column:
    return F.array_compact(
        F.array(
            *[F.lead("item", offset + 1).over(window) for offset in range(lookahead)]
        )
    )


def _compute_affinities(
    history: DataFrame, catalogue: Lookup, model: AffinityModel
) -> Lookup:
    """Compute how much more often two items co-occur than their popularity explains.

    One standard error is subtracted from each count, so a single co-occurrence gives no affinity. Pairs are counted in
    one direction and pruned early if they could not exceed the penalty even as their item's only pairs.
    ``chance`` is the popularity of ``other``, and ``viewers`` counts the users of ``item``.
    """
    count_lower_bound = F.col("count") - F.sqrt("count")
    pairs = materialize(
        history.select("item", F.explode("following").alias("next"))
        .groupBy(
            F.least("item", "next").alias("low"),
            F.greatest("item", "next").alias("high"),
        )
        .count()
        .filter(
            count_lower_bound > model.sparsity * (F.col("count") + model.prior_pairs)
        )
    ).selectExpr("stack(2, low, high, high, low) AS (item, other)", "count")
    item_totals = Lookup.store(
        history.groupBy("item").agg(
            F.sum("pairs").alias("total"), F.count("*").alias("viewers")
        )
    )
    enriched_pairs = catalogue.renamed(item="other", popularity="chance").attach(
        item_totals.attach(pairs, ["item"]), ["other"]
    )
    excess_count = count_lower_bound - F.col("total") * F.col("chance")
    affinity = excess_count / (F.col("total") + model.prior_pairs) - model.sparsity
    scored_pairs = enriched_pairs.select(
        "item", "other", affinity.alias("affinity"), "chance", "viewers"
    )
    return Lookup.store(scored_pairs.filter("affinity > 0"))


def _leaders(history: DataFrame, catalogue: Lookup, k: int) -> Lookup:
    """Return ``item, popularity`` for all items that can be among any user's ``k`` most popular unseen items."""
    max_seen_rank = history.filter("is_near_top").agg(F.max("item")).first()[0] or 0
    return Lookup.store(
        catalogue.frame.filter(F.col("item") <= max_seen_rank + k).select(
            "item", "popularity"
        )
    )


def _select_top_unseen_items(
    signals: DataFrame, popular_items: Lookup, k: int, model: AffinityModel
) -> DataFrame:
    """Return each user's top ``k`` unseen items by score.

    Each row of ``signals`` is a related item with a weighted affinity (``pull``), or a seen item with a null ``pull``.
    The ``k`` most popular unseen items rank in the top ``k`` or at most ``k`` ranks after a seen ``is_near_top`` item.
    """
    item_range = F.sequence(
        "item", F.col("item") + F.when(F.col("is_near_top"), k).otherwise(0)
    )
    most_popular = F.when(F.col("is_first"), F.sequence(F.lit(1), F.lit(k))).otherwise(
        F.array()
    )
    is_seen = F.col("pull").isNull() & (F.col("offer") == F.col("item"))
    candidates = (
        signals.withColumn("offer", F.explode(F.concat(item_range, most_popular)))
        .groupBy("user_id", "offer")
        .agg(
            F.sum("pull").alias("pull"),
            F.max("chance").alias("chance"),
            F.count_if(is_seen).alias("seen"),
        )
        .filter(F.col("seen") == 0)
        .withColumnRenamed("offer", "item")
    )
    score = (
        F.coalesce("chance", "popularity")
        + F.coalesce("pull", F.lit(0.0)) * model.weight
    )
    scored = popular_items.attach(candidates, ["item"], "left").select(
        "user_id", "item", F.round(score, 12).alias("score")
    )
    # Candidate indices past the end of the catalogue have a null score and sort last.
    return top_k_by_row_number(
        scored, ["user_id"], [F.desc("score"), "item"], k
    ).filter(F.col("score").isNotNull())

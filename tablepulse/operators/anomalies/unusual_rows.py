"""Multivariate anomaly ranking of rows across numeric, string, date and null values.

Numbers and dates are binned, and every other value is treated as its own categorical state. The model is a Chow-Liu
forest of the strongest dependencies between columns (Chow and Liu, 1968). A row's score is its leave-one-out
surprisal in bits. This detects rare combinations of common values, such as a heavy parcel with a low fee, and
attributes the score to the pair of columns responsible.

State counts stay distributed. Only a few summary statistics per column pair are collected to the driver.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from itertools import combinations_with_replacement
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, DataType, MapType, StructType

from tablepulse.functions.columns import column, constant
from tablepulse.functions.numbers import is_finite
from tablepulse.functions.times import epoch_seconds, to_utc_ntz
from tablepulse.operators.anomalies.profile import approx_column_quantiles
from tablepulse.operators.anomalies.watched import (
    NUMERIC,
    TEMPORAL,
    MonitoredTable,
    check_family,
)
from tablepulse.operators.joins import Lookup
from tablepulse.operators.ordering import add_running_totals
from tablepulse.runtime import materialize, repartition_by_keys

_BIN_PERCENTILES = (0.1, 1.0, 10.0, 20.0, 35.0, 50.0, 65.0, 80.0, 90.0, 99.0, 99.9)
_COMMON_SHARE = 1e-5


class _Feature(NamedTuple):
    """A model feature with a double or string ``value``. Arrays and maps also have ``elements``, a string array."""

    name: str
    value: Column
    elements: Column | None = None


def unusual_rows(
    df: DataFrame, datetime_col: str, keep: list[str] | None = None
) -> DataFrame:
    """Return each row's ``keep`` columns (all by default) with its ``surprise_bits`` and ``anomaly_rank``.

    Rank 1 is the most anomalous. ``unusual_column`` is the column whose surprisal most exceeds its mean, and
    ``given_column`` is the column it is conditioned on. Struct fields are treated as columns, and dates as offsets
    from the main datetime. An array or map is scored on its full contents and again, as ``<name>[]``, on its rarest
    element.
    """
    features = list(_extract_features(MonitoredTable(df, datetime_col)))
    collection_features = [
        feature for feature in features if feature.elements is not None
    ]
    encoded_df = materialize(
        df.select(
            F.struct(*map(column, keep or df.columns)).alias("row"),
            F.monotonically_increasing_id().alias("serial"),
            F.array(*_encode_features(df, features)).alias("states"),
            F.array(*[feature.elements for feature in collection_features])
            .cast("array<array<string>>")
            .alias("lists"),
        )
    )
    parents = _fit_dependency_forest(encoded_df, len(features)) + [None] * len(
        collection_features
    )
    cells_df = _unpivot_features(encoded_df, parents)
    cell_scores_df = _join_surprisal(
        cells_df, materialize(_compute_surprisal(cells_df, parents))
    )
    is_element = F.col("feature") >= len(features)
    max_element_surprisal = F.max(F.when(is_element, F.col("millibits")).otherwise(0))
    row_scores_df = materialize(
        cell_scores_df.groupBy("serial").agg(
            (
                (F.sum(F.when(~is_element, F.col("millibits"))) + max_element_surprisal)
                / 1000
            ).alias("surprise_bits"),
            F.pmod(
                F.max(F.col("excess") * len(parents) + F.col("feature")),
                F.lit(len(parents)),
            ).alias("culprit"),
        )
    )
    score_counts_df = row_scores_df.groupBy("surprise_bits").count()
    ranks_df = add_running_totals(
        score_counts_df, [], [F.desc("surprise_bits")], {"so_far": F.col("count")}
    ).select(
        "surprise_bits", (F.col("so_far") - F.col("count") + 1).alias("anomaly_rank")
    )
    feature_names = [feature.name for feature in features] + [
        f"{feature.name}[]" for feature in collection_features
    ]
    attributions = [
        [name, None if parent is None else feature_names[parent]]
        for name, parent in zip(feature_names, parents)
    ]
    attribution = constant(attributions, "array<array<string>>")[
        F.col("culprit").cast("int")
    ]
    return encoded_df.join(
        Lookup.store(ranks_df).attach(row_scores_df, ["surprise_bits"]), "serial"
    ).select(
        "row.*",
        "anomaly_rank",
        "surprise_bits",
        attribution[0].alias("unusual_column"),
        attribution[1].alias("given_column"),
    )


def _extract_features(table: MonitoredTable) -> Iterator[_Feature]:
    """Yield one feature per leaf field of the schema."""
    row_time = epoch_seconds(table.zoneless(table.datetime_col).cast("timestamp_ntz"))

    def flatten_field(
        name: str, value: Column, data_type: DataType
    ) -> Iterator[_Feature]:
        family = check_family(data_type)
        if isinstance(data_type, StructType):
            for field in data_type:
                yield from flatten_field(
                    f"{name}.{field.name}", value[field.name], field.dataType
                )
        elif family == NUMERIC:
            yield _Feature(name, value.cast("double"))
        elif family == TEMPORAL:
            seconds = epoch_seconds(to_utc_ntz(value, data_type).cast("timestamp_ntz"))
            yield _Feature(name, (seconds - row_time).cast("double"))
        elif isinstance(data_type, (ArrayType, MapType)):
            elements = (
                F.map_entries(value) if isinstance(data_type, MapType) else value
            ).cast("array<string>")
            yield _Feature(
                name, F.to_json(F.sort_array(elements)), F.array_distinct(elements)
            )
        else:
            yield _Feature(
                name,
                F.hex(value) if data_type == BinaryType() else value.cast("string"),
            )

    yield _Feature(table.datetime_col, row_time.cast("double"))
    for top_level_field in table.fields:
        yield from flatten_field(
            top_level_field.name, column(top_level_field.name), top_level_field.dataType
        )


def _encode_features(df: DataFrame, features: Sequence[_Feature]) -> Iterator[Column]:
    """Encode strings as 64-bit hashes and numbers as quantile bins, with extra bins for null and non-finite values."""
    values_df = df.select(
        *[
            feature.value.alias(f"input_{index}")
            for index, feature in enumerate(features)
        ]
    )
    quantiles = approx_column_quantiles(
        values_df, _BIN_PERCENTILES, rank_error=0.0002
    ).collect()
    for (_, value, _), (alias, data_type) in zip(features, values_df.dtypes):
        bin_edges = sorted(
            {row.approx_value for row in quantiles if row.column_name == alias}
        )
        yield (
            _bucketize(value, bin_edges).cast("bigint")
            if data_type == "double"
            else F.xxhash64(value)
        )


def _bucketize(value: Column, bin_edges: list[float]) -> Column:
    bin_index = F.size(
        F.filter(constant(bin_edges, "array<double>"), lambda edge: edge < value)
    )
    return F.when(value.isNull(), -1).when(is_finite(value), bin_index).otherwise(-2)


def _fit_dependency_forest(
    encoded_df: DataFrame, num_features: int
) -> list[int | None]:
    """Return each feature's parent in the maximum-gain spanning forest, or None where no edge provides a gain.

    An edge's gain is its reduction in description length: the mutual information summed over all rows, minus the
    cost of encoding each distinct state pair once. Features with fewer than two rows per state, such as
    identifiers, are too sparse to learn a dependency from.
    """
    has_repeats = F.expr("count(*) >= 2 * approx_count_distinct(col) AS repeats")
    eligible_features = (
        encoded_df.select(F.posexplode("states"))
        .groupBy("pos")
        .agg(has_repeats)
        .filter("repeats")
        .collect()
    )
    pairs = list(
        combinations_with_replacement(sorted(row.pos for row in eligible_features), 2)
    )
    exploded_df = encoded_df.select(
        "states", F.posexplode(constant(pairs, "array<array<int>>"))
    )
    joint_counts_df = exploded_df.groupBy(
        "pos", F.expr("xxhash64(states[col[0]], states[col[1]])")
    ).count()
    pair_stats = (
        joint_counts_df.groupBy("pos")
        .agg(F.count("*"), F.sum("count"), F.sum(F.col("count") * F.ln("count")))
        .collect()
    )
    row_count = pair_stats[0][2] if pair_stats else 0
    cardinality = {
        pairs[index]: distinct_count for index, distinct_count, _, _ in pair_stats
    }
    entropy = {
        pairs[index]: round(math.log(row_count) - weighted_log_sum / row_count, 9)
        for index, _, _, weighted_log_sum in pair_stats
    }

    def compute_gain(edge: tuple[int, int]) -> float:
        joint_key = tuple(sorted(edge))
        marginal_keys = [(feature, feature) for feature in edge]
        if joint_key not in cardinality:
            return 0
        mutual_info = sum(map(entropy.get, marginal_keys)) - entropy[joint_key]
        return (
            row_count * mutual_info
            - cardinality[joint_key] * (min(map(entropy.get, marginal_keys)) + 1)
            + max(map(cardinality.get, marginal_keys))
        )

    parents: dict[int, int | None] = {0: None}
    while row_count and len(parents) < num_features:
        edges = (
            (parent, child)
            for parent in parents
            for child in range(num_features)
            if child not in parents
        )
        parent, child = max(edges, key=compute_gain)
        parents[child] = parent if compute_gain((parent, child)) > 1 else None
    return [parents.get(feature) for feature in range(num_features)]


def _unpivot_features(
    encoded_df: DataFrame, parents: Sequence[int | None]
) -> DataFrame:
    """Unpivot each row into one ``serial, feature, given, state`` row per feature and collection element."""
    features_sql = "transform(states, (state, n) -> struct(n AS feature, nvl(states[parents[n]], 0) AS given, state AS state))"
    element_struct_sql = (
        "struct(size(states) + n AS feature, 0L AS given, xxhash64(element) AS state)"
    )
    elements_sql = f"flatten(transform(lists, (list, n) -> transform(nvl(list, array()), element -> {element_struct_sql})))"
    with_parents_df = encoded_df.withColumn("parents", constant(parents, "array<int>"))
    return with_parents_df.selectExpr(
        "serial", f"inline({features_sql} || {elements_sql})"
    )


def _compute_surprisal(cells_df: DataFrame, parents: Sequence[int | None]) -> DataFrame:
    """Compute each state's conditional surprisal in ``millibits`` and its ``excess`` over the feature's mean.

    For a feature with a parent, a state's probability is its leave-one-out frequency among rows with the same parent
    state, smoothed toward its marginal frequency according to how often the feature produces new pairs. Without a
    parent, it is the total probability of all states that are no more frequent, so a new value in an identifier
    column is not anomalous.
    """
    joint_counts_df = materialize(
        cells_df.groupBy("feature", "given", "state").agg(
            F.count("*").alias("together")
        )
    )
    state_counts = Lookup.store(
        joint_counts_df.groupBy("feature", "state").agg(F.sum("together").alias("own"))
    )
    parent_counts = Lookup.store(
        joint_counts_df.groupBy("feature", "given").agg(
            F.sum("together").alias("context"), F.count("*").alias("kinds")
        )
    )
    # N rows have at most sqrt(2N) distinct counts, so each feature's window partition stays small.
    mass_by_count_df = state_counts.frame.groupBy("feature", "own").agg(
        F.sum("own").alias("mass")
    )
    cumulative_mass_df = mass_by_count_df.withColumn(
        "rarer", F.sum("mass").over(Window.partitionBy("feature").orderBy("own"))
    )
    feature_stats_df = parent_counts.frame.groupBy("feature").agg(
        F.expr("sum(context) AS total"),
        F.expr("(sum(kinds - 1) + 1) / count(*) AS novelty"),
    )
    enriched_df = parent_counts.attach(
        state_counts.attach(joint_counts_df, ["feature", "state"]), ["feature", "given"]
    )
    enriched_df = Lookup.store(
        cumulative_mass_df.join(feature_stats_df, "feature")
    ).attach(enriched_df, ["feature", "own"])
    conditional_probability = F.expr(
        "(together - 1 + novelty * IF(own = 1, rarer, own) / total) / (context - 1 + novelty)"
    )
    has_parent = constant(parents, "array<int>")[F.col("feature")].isNotNull()
    probability = F.when(has_parent, conditional_probability).otherwise(
        F.col("rarer") / F.col("total")
    )
    surprisal_df = enriched_df.withColumn(
        "millibits", F.rint(-1000 * F.log2(probability)).cast("bigint")
    )
    mean_surprisal_df = surprisal_df.groupBy("feature").agg(
        F.expr("sum(millibits * together) DIV sum(together) AS usual")
    )
    return surprisal_df.join(F.broadcast(mean_surprisal_df), "feature").selectExpr(
        "feature",
        "given",
        "state",
        "together",
        "millibits",
        "millibits - usual AS excess",
    )


def _join_surprisal(cells_df: DataFrame, surprisal_df: DataFrame) -> DataFrame:
    """Join ``millibits`` and ``excess`` onto every cell.

    A single identifier column gives ``surprisal_df`` as many rows as the source table. However, at most
    ``1 / _COMMON_SHARE`` states are common regardless of table size, so those can be broadcast and only the
    remaining cells are shuffled.
    """
    join_keys = ["feature", "given", "state"]

    def count_cells(subset_df: DataFrame) -> int:
        return subset_df.agg(F.sum("together")).first()[0] or 0

    is_common = F.col("together") >= count_cells(surprisal_df) * _COMMON_SHARE
    common_lookup = Lookup.store(surprisal_df.filter(is_common))
    rare_surprisal_df = surprisal_df.filter(~is_common)
    rare_cells_df = repartition_by_keys(
        common_lookup.attach(cells_df, join_keys, "left_anti"),
        join_keys,
        count_cells(rare_surprisal_df),
    )
    return common_lookup.attach(cells_df, join_keys).unionByName(
        rare_cells_df.join(rare_surprisal_df.hint("merge"), join_keys)
    )

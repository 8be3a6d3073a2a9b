"""Rare category detection: strings that occur far less often than their column's mean value frequency."""

from __future__ import annotations

from bisect import bisect_right
from collections.abc import Sequence
from functools import reduce
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablepulse.functions.columns import column
from tablepulse.functions.numbers import exact, integer_divide
from tablepulse.operators.anomalies.findings import (
    RARE_LABEL,
    build_finding_columns,
    label,
    create_empty_report,
)
from tablepulse.operators.anomalies.watched import CATEGORICAL, MonitoredTable
from tablepulse.operators.cells import column_name, unpivot_strings
from tablepulse.operators.joins import (
    Lookup,
    get_broadcast_threshold,
    get_hot_key_threshold,
    build_hot_key_predicate_from_counts,
    salted_join_with_predicate,
)
from tablepulse.runtime import checkpoint_and_aggregate

_MAX_KEY_BYTES = 64
_ENTRY_OVERHEAD_BYTES = 32
_IS_RARE = "IF(key IS NULL, 0, cutoff) >= occurrences"
_CELL_JOIN_KEYS = ["column_name", "key"]


def value_key(value: Column) -> Column:
    """Return a join key of at most 64 bytes: the string itself if shorter, otherwise its SHA-256 hash.

    This avoids shuffling or broadcasting long strings, and lets a row count bound the size of a set of values.
    """
    return F.when(F.octet_length(value) < _MAX_KEY_BYTES, value).otherwise(
        F.sha2(value, 256)
    )


def value_counts(df: DataFrame, names: Sequence[str]) -> DataFrame:
    """Return ``position, key, occurrences`` for every distinct value of the named columns, including null."""
    grouped = unpivot_strings(df, names).groupBy(
        "position", value_key(F.col("value")).alias("key")
    )
    return grouped.agg(F.count("*").alias("occurrences"))


def compute_rare_cutoff(
    row_count: Column, distinct_count: Column, ratio: float
) -> Column:
    """Return the highest count strictly below ``ratio`` times the mean frequency, using integer arithmetic."""
    return integer_divide(F.ceil(row_count * F.lit(exact(ratio))) - 1, distinct_count)


def classify_values(df: DataFrame, names: Sequence[str], ratio: float) -> DataFrame:
    """Return ``column_name, key, occurrences, cutoff`` per value. A rare value occurs at most ``cutoff`` times.

    The cutoffs, one per column, are aggregated and joined back: a window would put a whole column in one task.
    """
    counts = value_counts(df, names)
    cutoffs = counts.groupBy("position").agg(
        compute_rare_cutoff(F.sum("occurrences"), F.count("*"), ratio).alias("cutoff")
    )
    return counts.join(F.broadcast(cutoffs), "position").select(
        column_name(names), "key", "occurrences", "cutoff"
    )


def rare_values(df: DataFrame, names: Sequence[str], ratio: float) -> DataFrame:
    """Return ``column_name, key, occurrences`` for rare values. Null counts as a distinct value but is never rare."""
    rare_df = classify_values(df, names, ratio).filter(_IS_RARE)
    return rare_df.drop("cutoff")


class ValueSet:
    """A checkpointed lookup set of ``column_name, key`` pairs, with a size estimate per column.

    ``pairs`` may also have ``is_member`` and ``occurrences`` columns, in which case it includes the frequent values
    outside the set. That saves a scan for hot keys if the set is too large to broadcast.
    """

    def __init__(self, pairs: DataFrame, names: Sequence[str]) -> None:
        has_occurrences, member_counts = "is_member" in pairs.columns, []
        is_member = F.col("is_member") if has_occurrences else F.lit(True)
        if names:
            member_counts_expr = F.array(
                *[
                    F.count_if(is_member & (F.col("column_name") == name))
                    for name in names
                ]
            )
            pairs, member_counts = checkpoint_and_aggregate(pairs, member_counts_expr)
        self._pairs = pairs.filter(is_member).select(_CELL_JOIN_KEYS)
        self._counted = pairs if has_occurrences else None
        self._sizes = {
            name: count * (len(name.encode()) + _MAX_KEY_BYTES + _ENTRY_OVERHEAD_BYTES)
            for count, name in sorted(zip(member_counts, names))
            if count
        }

    @classmethod
    def rare_in(cls, df: DataFrame, names: Sequence[str], ratio: float) -> ValueSet:
        """Build the set of rare values in the named columns."""
        values = (
            classify_values(df, names, ratio)
            .withColumn("is_member", F.expr(_IS_RARE))
            .drop("cutoff")
        )
        return cls(
            values.filter(
                f"is_member OR occurrences >= {get_hot_key_threshold(df.sparkSession)}"
            ),
            names,
        )

    @property
    def columns(self) -> list[str]:
        """The columns that have a value in the set, by ascending value count. No other column needs to be read."""
        return list(self._sizes)

    def findings(
        self, table: MonitoredTable, ratio: float, *, members_are_rare: bool = True
    ) -> DataFrame:
        """Report the non-null cells of the set's columns that are in it or, for a set of common values, not in it.

        Columns too large to broadcast, such as user ids, are joined separately, so only their cells are shuffled.
        """
        spark = table.frame.sparkSession
        how = "left_semi" if members_are_rare else "left_anti"
        if not self.columns:
            return create_empty_report(spark)
        num_broadcast_cols = bisect_right(
            list(accumulate(self._sizes.values())), get_broadcast_threshold(spark)
        )
        column_groups = filter(
            None, (self.columns[:num_broadcast_cols], self.columns[num_broadcast_cols:])
        )
        rare_cells = reduce(
            DataFrame.unionByName,
            [self._join_cells(table, names, how) for names in column_groups],
        )
        return rare_cells.select(
            *build_finding_columns(
                *map(F.col, ("_time", "column_name", "value")),
                label(RARE_LABEL, ratio, 100),
            )
        )

    def _join_cells(
        self, table: MonitoredTable, names: Sequence[str], how: str
    ) -> DataFrame:
        keyed_cells = (
            unpivot_strings(table.frame, names, table.time())
            .filter(F.col("value").isNotNull())
            .select(
                "_time",
                "value",
                column_name(names),
                value_key(F.col("value")).alias("key"),
            )
        )
        lookup = Lookup(
            self._pairs.filter(F.col("column_name").isin(names)),
            sum(map(self._sizes.get, names)),
        )
        if lookup.can_broadcast or self._counted is None:
            return lookup.attach(keyed_cells, _CELL_JOIN_KEYS, how)
        is_hot = build_hot_key_predicate_from_counts(
            self._counted.filter(F.col("column_name").isin(names)),
            _CELL_JOIN_KEYS,
            "occurrences",
        )
        return salted_join_with_predicate(
            keyed_cells, lookup.frame.hint("merge"), _CELL_JOIN_KEYS, is_hot, how
        )

    def mark(self, df: DataFrame, name: str, flag_col: str) -> DataFrame:
        """Add the column ``flag_col``: true where the value of column ``name`` is in the set, null otherwise."""
        keys = (
            self._pairs.filter(F.col("column_name") == name)
            .select("key", F.lit(True))
            .toDF("_key", flag_col)
        )
        keyed_df = df.withColumn("_key", value_key(column(name)))
        return (
            Lookup(keys, self._sizes[name])
            .attach(keyed_df, ["_key"], "left")
            .drop("_key")
        )


def rare_categories(
    df: DataFrame,
    datetime_col: str,
    cols: Sequence[str] | None = None,
    ratio: float = 0.05,
) -> DataFrame:
    """Report each string cell whose frequency is below ``ratio`` times its column's mean value frequency."""
    table = MonitoredTable(df, datetime_col)
    return ValueSet.rare_in(df, table.columns(CATEGORICAL, cols), ratio).findings(
        table, ratio
    )

"""Joins between a large table and a lookup table that handle large lookups and skewed keys."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, StringType, StructField, StructType

from tablepulse.functions.columns import quoted
from tablepulse.runtime import checkpoint_and_aggregate, get_shuffle_partitions

BROADCAST_BYTES_SETTING = "spark.tablepulse.broadcastBytes"
HOT_KEY_ROWS_SETTING = "spark.tablepulse.hotKeyRows"

_DEFAULT_BROADCAST_BYTES = str(64 * 2**20)
_DEFAULT_HOT_KEY_ROWS = str(100_000)
_HOT_KEYS_RANGE = (1000, 100_000)
_FIELD_OVERHEAD_BYTES = 16


def get_broadcast_threshold(spark: SparkSession) -> int:
    """Return the maximum size, in bytes, of a lookup that can be broadcast."""
    return int(spark.conf.get(BROADCAST_BYTES_SETTING, _DEFAULT_BROADCAST_BYTES))


def build_hot_key_predicate(df: DataFrame, keys: Sequence[str]) -> Column | None:
    """Build a predicate matching rows with a hot key, or return ``None`` if there are no hot keys.

    A key is hot if its row count reaches the session's hot key threshold, regardless of table size.
    Detection uses a frequent-items sketch in one shuffle-free pass; its estimates only affect work distribution.
    """
    max_keys = _get_max_hot_keys(df.sparkSession)
    threshold = get_hot_key_threshold(df.sparkSession)
    [top_keys] = df.selectExpr(
        f"approx_top_k({_key_hash_sql(keys)}, {max_keys}, {10 * max_keys})"
    ).first()
    return _build_key_hash_predicate(
        keys, [key for key, count in top_keys if count >= threshold]
    )


def build_hot_key_predicate_from_counts(
    counts: DataFrame, keys: Sequence[str], count_col: str
) -> Column | None:
    """Like ``build_hot_key_predicate``, but use precomputed key counts to avoid scanning the source rows."""
    spark = counts.sparkSession
    hot_keys = counts.filter(F.col(count_col) >= get_hot_key_threshold(spark)).orderBy(
        F.desc(count_col)
    )
    return _build_key_hash_predicate(
        keys,
        [
            key
            for [key] in hot_keys.selectExpr(_key_hash_sql(keys)).take(
                _get_max_hot_keys(spark)
            )
        ],
    )


def get_hot_key_threshold(spark: SparkSession) -> int:
    """Return the minimum row count at which a key is split across tasks."""
    return int(spark.conf.get(HOT_KEY_ROWS_SETTING, _DEFAULT_HOT_KEY_ROWS))


def _get_max_hot_keys(spark: SparkSession) -> int:
    """Return the number of hot keys to track: two per shuffle partition, clamped to ``_HOT_KEYS_RANGE``.

    Any key outside the top two per partition has less than half the rows of an average task.
    """
    return sorted([2 * get_shuffle_partitions(spark), *_HOT_KEYS_RANGE])[1]


def _key_hash_sql(keys: Sequence[str]) -> str:
    return f"xxhash64({', '.join(map(quoted, keys))})"


def _build_key_hash_predicate(
    keys: Sequence[str], key_hashes: Sequence[int]
) -> Column | None:
    hash_literals = ", ".join(f"{key_hash}L" for key_hash in key_hashes)
    return F.expr(f"{_key_hash_sql(keys)} IN ({hash_literals})") if key_hashes else None


def salted_join(
    facts: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Perform an inner, left, semi or anti shuffle join, salting the hot keys of ``facts`` across all tasks."""
    return salted_join_with_predicate(
        facts, lookup, keys, build_hot_key_predicate(facts, keys), how
    )


def salted_join_with_predicate(
    facts: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    is_hot: Column | None,
    how: str = "inner",
) -> DataFrame:
    """Perform a ``salted_join`` using a precomputed ``build_hot_key_predicate`` result for ``facts``.

    The salt is derived from the input partition ID. Unlike a row hash, it also distributes duplicate rows,
    and unlike a random number, it is stable across task retries.
    """
    if is_hot is None:
        return facts.join(lookup, list(keys), how)
    num_salts = F.when(is_hot, get_shuffle_partitions(facts.sparkSession)).otherwise(1)
    salted_facts = facts.withColumn("_salt", F.spark_partition_id() % num_salts)
    replicated_lookup = lookup.withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), num_salts - 1))
    )
    return salted_facts.join(replicated_lookup, [*keys, "_salt"], how).drop("_salt")


@dataclass(frozen=True)
class Lookup:
    """The smaller side of a join, with its measured size in bytes."""

    frame: DataFrame
    size: int

    @classmethod
    def store(cls, df: DataFrame) -> Lookup:
        """Checkpoint ``df`` and measure its size in the same pass."""
        row_size = " + ".join(map(_size_sql, df.schema))
        return cls(*checkpoint_and_aggregate(df, F.sum(F.expr(row_size))))

    @property
    def can_broadcast(self) -> bool:
        """Whether the lookup fits within the broadcast threshold."""
        return self.size <= get_broadcast_threshold(self.frame.sparkSession)

    def renamed(self, **new_names: str) -> Lookup:
        """Return the lookup with columns renamed, specified as ``old="new"``."""
        return Lookup(self.frame.withColumnsRenamed(new_names), self.size)

    def attach(
        self, facts: DataFrame, keys: Sequence[str], how: str = "inner"
    ) -> DataFrame:
        """Join ``facts`` to the lookup, using a broadcast join if it fits and a salted shuffle join otherwise."""
        if self.can_broadcast:
            return facts.join(F.broadcast(self.frame), list(keys), how)
        return salted_join(facts, self.frame.hint("merge"), keys, how)


def _size_sql(field: StructField) -> str:
    if isinstance(field.dataType, (StringType, BinaryType)):
        return f"{_FIELD_OVERHEAD_BYTES}L + nvl(octet_length({quoted(field.name)}), 0)"
    if isinstance(field.dataType, (ArrayType, StructType)):
        return f"{_FIELD_OVERHEAD_BYTES}L + nvl(octet_length(to_json({quoted(field.name)})), 0)"
    return f"{_FIELD_OVERHEAD_BYTES}L"

"""DataFrame builders and synthetic text helpers for the corpus tests."""

from __future__ import annotations

import random
import re
import string
from collections.abc import Callable, Iterable, Sequence
from itertools import combinations

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = (
    "row",
    "digest",
    "serial",
    "score",
    "key",
    "group",
    "start",
    "slice",
    "masked",
    "_text",
    "a.b",
)
SYLLABLES = ("ba", "ke", "li", "mo", "nu", "ra", "sé", "ti")


def table(spark: SparkSession, rows: Iterable[Sequence], schema: str) -> DataFrame:
    """Create a DataFrame from ``rows``, adding columns whose names collide with the operators' internal columns."""
    spark_schema = StructType.fromDDL(schema)
    arrow_table = pa.Table.from_pylist(
        [dict(zip(spark_schema.names, row)) for row in rows],
        to_arrow_schema(spark_schema),
    )
    extra_columns = [
        F.lit(f"own {name}").alias(name)
        for name in CONFLICTING_COLUMN_NAMES
        if name not in spark_schema.names
    ]
    return (
        spark.createDataFrame(arrow_table, spark_schema)
        .coalesce(3)
        .select("*", *extra_columns)
    )


def documents(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    return table(spark, rows, "doc_id long, text string")


def random_words(rng: random.Random, num_words: int) -> list[str]:
    return [
        "".join(rng.choices(SYLLABLES, k=rng.randint(1, 4))) for _ in range(num_words)
    ]


def plain_words(text: str | None) -> list[str]:
    lowercased = (text or "").translate(
        str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
    )
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowercased)


def find_connected_components(
    num_nodes: int, has_edge: Callable[[int, int], bool]
) -> list[set[int]]:
    """Return the connected component of each node index, using brute-force pairwise comparison."""
    components = [{node} for node in range(num_nodes)]
    for left, right in combinations(range(num_nodes), 2):
        if right not in components[left] and has_edge(left, right):
            merged = components[left] | components[right]
            for node in merged:
                components[node] = merged
    return components

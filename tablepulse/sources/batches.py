"""Split historical data into bounded-size batches for backfilling incremental jobs."""

from __future__ import annotations

from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import AtomicType, VariantType

from tablepulse.functions.columns import column
from tablepulse.functions.times import to_utc_ntz

_MAX_DATE = "9999-12-31"


def split_into_time_batches(
    df: DataFrame, time_col: str, num_batches: int
) -> list[DataFrame]:
    """Split ``df`` into ``num_batches`` time-ordered batches of similar size, with each row in exactly one batch.

    Rows with a null timestamp go last. If many rows share a boundary timestamp, they are split by row hash.
    Each batch is a filter on ``df``, so nothing is shuffled.
    """
    if num_batches < 2:
        return [df]
    nullable_ts = to_utc_ntz(column(time_col), df.schema[time_col].dataType).cast(
        "timestamp_ntz"
    )
    ts = F.coalesce(nullable_ts, F.lit(_MAX_DATE).cast("timestamp_ntz"))
    quantiles = F.percentile_approx(
        ts, [i / num_batches for i in range(1, num_batches)]
    )
    boundary_values = df.agg(quantiles.cast("array<string>")).first()[0] or [
        _MAX_DATE
    ] * (num_batches - 1)
    boundaries = [F.lit(value).cast("timestamp_ntz") for value in boundary_values]
    count_exprs = [
        F.array(F.count_if(ts < boundary), F.count_if(ts == boundary))
        for boundary in boundaries
    ]
    row_count, *boundary_counts = df.agg(F.count("*"), *count_exprs).first()

    def is_before_boundary(i: int) -> Column:
        boundary, (before_count, tie_count) = boundaries[i], boundary_counts[i]
        # Hashing reads every column, so skip it when the ties are at most a tenth of a batch.
        if 10 * tie_count * num_batches <= row_count:
            return ts < boundary
        return (ts < boundary) | (
            (ts == boundary)
            & (
                _hash_bucket(df, tie_count)
                < row_count * (i + 1) // num_batches - before_count
            )
        )

    predicates = [
        F.lit(False),
        *map(is_before_boundary, range(num_batches - 1)),
        F.lit(True),
    ]
    return [
        df.filter(~before_start & before_end)
        for before_start, before_end in pairwise(predicates)
    ]


def _hash_bucket(df: DataFrame, num_buckets: int) -> Column:
    atomic_fields = [
        field for field in df.schema if isinstance(field.dataType, AtomicType)
    ]
    hashable_cols = [
        column(field.name) for field in atomic_fields if field.dataType != VariantType()
    ]
    return F.pmod(F.xxhash64(*hashable_cols), F.lit(num_buckets))

"""Mergeable, bounded-size sketches for approximate distinct counts.

Values are hashed first, because the sketches would otherwise skip empty strings and nulls.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_HLL_PRECISION = 14
_THETA_PRECISION = 15


def build_hll_sketch(value: Column) -> Column:
    """Aggregate into a HyperLogLog sketch: at most 16 KB, with a standard error of 0.8%. It supports unions."""
    return F.hll_sketch_agg(F.xxhash64(value), _HLL_PRECISION)


def build_theta_sketch(value: Column) -> Column:
    """Aggregate into a theta sketch: at most 256 KB, with a standard error of 0.6%. It also supports intersections."""
    return F.theta_sketch_agg(F.xxhash64(value), _THETA_PRECISION)

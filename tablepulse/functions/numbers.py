"""Exact ratios of counts and number formatting for reports."""

from __future__ import annotations

import math
from decimal import Decimal

from py4j.java_gateway import JavaClass
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

WIDE_INTEGER = "decimal(38,0)"
_FLOAT_PRINTER = "com.fasterxml.jackson.core.io.NumberOutput"


def exact(number: float) -> Decimal:
    """Convert a threshold to a ``Decimal`` via its string form, so 0.05 is exactly 1/20."""
    return Decimal(str(number))


def format_threshold(threshold: float | Decimal) -> str:
    """Format a threshold for use in a label, e.g. ``3``, ``2.5`` or ``50``."""
    return f"{exact(threshold).normalize():f}"


def is_finite(value: Column) -> Column:
    """Return false for infinite values and for NaN, which Spark orders above every number."""
    return F.abs(value) < math.inf


def integer_divide(dividend: Column, divisor: Column | int) -> Column:
    """Perform integer division, rounding towards zero."""
    return F.call_function("div", dividend, F.lit(divisor))


def multiply_counts(left: str, right: str) -> Column:
    """Multiply two count columns as exact decimals; a ``bigint`` product can overflow at about three billion rows."""
    return F.col(left).cast("decimal(18,0)") * F.col(right).cast("decimal(18,0)")


def ratio(numerator: Column, denominator: Column, scale: int = 6) -> Column:
    """Divide an integer by a count, rounding once, half away from zero. Return null if the count is 0."""
    scale_factor = 10**scale
    divisor = F.nullif(denominator, F.lit(0)).cast(WIDE_INTEGER)
    unscaled_value = integer_divide(
        F.abs(numerator).cast(WIDE_INTEGER) * (2 * scale_factor) + divisor, divisor * 2
    )
    signed_value = F.when(numerator < 0, -1).otherwise(1) * unscaled_value
    return (signed_value * F.lit(Decimal(1) / scale_factor)).cast(
        f"decimal(18,{scale})"
    )


def format_percent(percentage: Column) -> Column:
    """Format a decimal with a percent sign, preserving trailing zeros."""
    return F.concat(percentage.cast("string"), F.lit("%"))


def exceeds_percent(part: Column, whole: Column, percent: float) -> Column:
    """Check whether ``part`` is strictly more than ``percent`` of ``whole``, without rounding."""
    return part * 100 > whole * F.lit(exact(percent))


def moved_over(current: Column, previous: Column, percent: float) -> Column:
    """Check whether the absolute change in a count is strictly more than ``percent`` of a positive previous count."""
    return (previous > 0) & exceeds_percent(
        F.abs(current - previous), previous, percent
    )


def format_float(value: Column, type_name: str) -> Column:
    """Format a ``float`` or ``double`` using its shortest round-trip representation.

    Before Java 19, a plain cast prints extra digits for some values, such as ``1.23456792E8``, so the same finding
    would be formatted differently across clusters. Jackson, which ships with Spark, has the corrected formatter;
    fall back to the cast if that class is missing or renamed.
    """
    if not isinstance(getattr(SparkSession.active()._jvm, _FLOAT_PRINTER), JavaClass):
        return value.cast(type_name).cast("string")
    return F.java_method(
        F.lit(_FLOAT_PRINTER), F.lit("toString"), value.cast(type_name), F.lit(True)
    )

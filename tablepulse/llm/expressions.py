"""Column expressions shared by the corpus operators."""

from __future__ import annotations

import operator
import string
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablepulse.functions.columns import column

# A word is a sequence of ASCII letters, ASCII digits and non-ASCII characters.
WORD_PATTERN = r"[a-zA-Z0-9\P{ASCII}]+"
_DIGEST_HEX_DIGITS = 32


def text_or_empty(col_name: str) -> Column:
    """Cast the named column to string, replacing null with an empty string."""
    return F.coalesce(column(col_name).cast("string"), F.lit(""))


def text_digest(text: Column) -> Column:
    """Return the first 128 bits of the text's SHA-256. Used as a join key because ids may be null or duplicated."""
    return F.unhex(F.substring(F.sha2(text, 256), 1, _DIGEST_HEX_DIGITS))


def split_words(text: Column) -> Column:
    """Split text into words without normalising them."""
    return F.regexp_extract_all(text, F.lit(WORD_PATTERN), 0)


def ascii_lower(text: Column) -> Column:
    """Lowercase ASCII letters, leaving all other characters unchanged."""
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once instead of per element inside an array function."""
    return F.transform(F.array(value), lambda bound_value: body(bound_value))[0]


def index_range(count: Column) -> Column:
    """Return an array of the integers from 0 to ``count`` - 1, or an empty array if ``count`` is not positive."""
    return F.when(count > 0, F.sequence(F.lit(0), count - 1)).otherwise(
        F.array().cast("array<int>")
    )


def prefix_scan(
    values: Column, combine: Callable[[Column, Column], Column] = operator.add
) -> Column:
    """Compute an array's running sum, or another associative prefix scan, in O(log n) passes."""

    def scan_step(acc: Column, step: Column) -> Column:
        stride = F.call_function("shiftleft", F.lit(1), step)
        return F.transform(
            acc,
            lambda x, i: F.when(i < stride, x).otherwise(
                combine(F.get(acc, i - stride), x)
            ),
        )

    def scan(array: Column) -> Column:
        num_passes = F.ceil(F.log2(F.greatest(F.size(array), F.lit(1)))).cast("int")
        return F.aggregate(index_range(num_passes), array, scan_step)

    return let(values, scan)


def pack_row(df: DataFrame, **derived_cols: Column) -> DataFrame:
    """Pack the input columns into a ``row`` struct alongside ``derived_cols`` to avoid column name collisions."""
    return df.select(
        F.struct("*").alias("row"),
        *[expr.alias(name) for name, expr in derived_cols.items()],
    )


def unpack_row(df: DataFrame, *added_cols: str) -> DataFrame:
    """Undo ``pack_row``, keeping ``added_cols``, which replace input columns of the same name."""
    input_cols = [
        name
        for name in df.schema["row"].dataType.names
        if name.lower() not in added_cols
    ]
    return df.select(
        *[F.col("row")[name].alias(name) for name in input_cols], *added_cols
    )

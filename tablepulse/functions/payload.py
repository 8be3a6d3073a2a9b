"""Strict JSON parsing and numeric field extraction from JSON payloads."""

from __future__ import annotations

from collections.abc import Mapping
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import VariantType

from tablepulse.functions.columns import column

# Digits with an optional sign and fraction. More than 308 integer digits could overflow a double.
_PLAIN_DECIMAL = r"\A-?[0-9]{1,308}(\.[0-9]+)?\z"


class NumericField(NamedTuple):
    """A case-sensitive top-level JSON key and the numeric type its value is rounded to."""

    key: str
    data_type: str


def with_parsed_json(df: DataFrame, source_col: str, target_col: str) -> DataFrame:
    """Parse ``source_col`` into the variant ``target_col``. Text that is not exactly one JSON value yields null.

    Spark's parser stops after the first value and would accept ``{"a": 1} junk``. To detect trailing content, the text
    is wrapped in an array with its own hash as a sentinel second element. This is skipped for objects whose only
    closing brace is the last character. Objects with duplicate keys are rejected.
    """
    text = column(source_col)
    if isinstance(df.schema[source_col].dataType, VariantType):
        return df.withColumn(target_col, text)
    is_flat_object = text.startswith("{") & (F.instr(text, "}") == F.length(text))
    sentinel = F.xxhash64(text)
    wrapped = F.try_parse_json(
        F.concat(F.lit("["), text, F.lit(","), sentinel.cast("string"), F.lit("]"))
    )
    is_single_value = F.try_variant_get("_sealed", "$[1]", "bigint") == sentinel
    unwrapped = F.variant_get("_sealed", "$[0]", "variant")
    return (
        df.withColumn("_sealed", F.when(~is_flat_object, wrapped))
        .withColumn(
            target_col,
            F.when(is_flat_object, F.try_parse_json(text)).when(
                is_single_value, unwrapped
            ),
        )
        .drop("_sealed")
    )


def json_type(value: Column) -> Column:
    """Return ``string``, ``number``, ``boolean``, ``null``, ``array`` or ``object``; SQL null for a missing value."""
    type_names = F.expr(
        "map('STRING', 'string', 'BIGINT', 'number', 'DECIMAL', 'number', 'DOUBLE', 'number',"
        " 'BOOLEAN', 'boolean', 'VOID', 'null', 'ARRAY', 'array', 'OBJECT', 'object')"
    )
    outer_type = F.substring_index(
        F.substring_index(F.schema_of_variant(value), "<", 1), "(", 1
    )
    return F.try_element_at(type_names, outer_type)


def get_payload_field(
    payload: Column | str, key: str, data_type: str = "variant"
) -> Column:
    """Extract a top-level field from a parsed payload. The key is case-sensitive."""
    return F.try_variant_get(payload, f'$["{key}"]', data_type)


def with_numeric_fields(
    df: DataFrame, source_col: str, fields: Mapping[str, NumericField]
) -> DataFrame:
    """Add a column for each entry in ``fields``, extracted from the JSON string or variant in ``source_col``.

    JSON numbers and plain decimal strings are rounded half away from zero. Anything else, such as ``"n/a"``,
    ``"1,049.00"``, a number out of range for the type or a malformed payload, yields null.
    """
    numeric_cols = {
        name: _extract_number(F.col("_parsed"), field) for name, field in fields.items()
    }
    return (
        with_parsed_json(df, source_col, "_parsed")
        .withColumns(numeric_cols)
        .drop("_parsed")
    )


def _extract_number(payload: Column, field: NumericField) -> Column:
    text = get_payload_field(payload, field.key, "string")
    is_json_number = (
        json_type(get_payload_field(payload, field.key)) == "number"
    ) & text.rlike("[0-9]")
    num_text = F.when(text.rlike(_PLAIN_DECIMAL) | is_json_number, text)
    # A direct cast to an integer would reject fractional values instead of rounding them.
    return (
        num_text.try_cast("decimal(19,0)") if field.data_type == "bigint" else num_text
    ).try_cast(field.data_type)

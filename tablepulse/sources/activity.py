"""The activity log schema and helpers for conforming raw events to it."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    VariantType,
)

from tablepulse.functions.columns import column, evaluated_once
from tablepulse.functions.payload import (
    NumericField,
    with_numeric_fields,
    with_parsed_json,
)
from tablepulse.functions.times import to_utc_ntz

PAYLOAD = "activity_details"

# Activity types recognized by the reports.
LOGIN = "login"
VIEW = "view_product"
CART = "add_to_cart"
PURCHASE = "purchase"

# Payload keys read by the reports.
PRICE = NumericField("price", "decimal(18,2)")
QUANTITY = NumericField("quantity", "bigint")
PAGE_VIEWS = NumericField("pageViews", "bigint")

LOG_SCHEMA = StructType(
    [
        StructField(
            "user_id",
            StringType(),
            metadata={"comment": "Who acted; compared exactly as written"},
        ),
        StructField(
            "activity_type",
            StringType(),
            metadata={"comment": "What they did, such as login or purchase"},
        ),
        StructField(
            "activity_timestamp",
            TimestampNTZType(),
            metadata={"comment": "When, without a time zone"},
        ),
        StructField(
            "product_id",
            StringType(),
            metadata={"comment": "The product involved, if there is one"},
        ),
        StructField(
            PAYLOAD,
            VariantType(),
            metadata={"comment": "JSON with keys such as price, quantity, pageViews"},
        ),
    ]
)


def conform_to_log_schema(
    raw_df: DataFrame,
    column_mapping: Mapping[str, str] | None = None,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Apply the log schema's column names, types and comments to raw events, leaving a string payload unparsed.

    ``column_mapping`` maps log columns to differently named raw columns; ``keep`` lists raw columns to pass through.
    """
    source_cols = [
        column((column_mapping or {}).get(field.name, field.name))
        for field in LOG_SCHEMA
    ]
    source_schema = raw_df.select(*source_cols).schema
    return raw_df.select(
        *keep, *map(_conform_column, source_cols, source_schema, LOG_SCHEMA)
    )


def _conform_column(
    source: Column, found: StructField, declared: StructField
) -> Column:
    if declared.name != PAYLOAD:
        source = to_utc_ntz(source, found.dataType).cast(
            declared.dataType.simpleString()
        )
    elif not isinstance(found.dataType, (StringType, VariantType)):
        source = F.to_json(source)
    return source.alias(declared.name, metadata=declared.metadata)


def build_activity_log(
    raw_df: DataFrame, column_mapping: Mapping[str, str] | None = None
) -> DataFrame:
    """Conform raw events to the log schema and parse the payload. All rows are kept; invalid JSON becomes null."""
    return with_parsed_json(
        conform_to_log_schema(raw_df, column_mapping), PAYLOAD, PAYLOAD
    ).withMetadata(PAYLOAD, LOG_SCHEMA[PAYLOAD].metadata)


def with_payload_fields(log_df: DataFrame) -> DataFrame:
    """Replace the payload with ``price``, ``quantity`` and ``page_views`` columns, null if missing or invalid."""
    return with_numeric_fields(
        log_df,
        PAYLOAD,
        {"price": PRICE, "quantity": QUANTITY, "page_views": PAGE_VIEWS},
    ).drop(PAYLOAD)


def validate_payload(events: DataFrame) -> DataFrame:
    """Add a parsed ``payload`` column and an ``is_valid`` flag, true if the raw payload is valid JSON or null."""
    parsed_df = evaluated_once(with_parsed_json(events, PAYLOAD, "payload"), "payload")
    return parsed_df.withColumn(
        "is_valid", F.col(PAYLOAD).isNull() | F.col("payload").isNotNull()
    )

"""Shared SQL fragments and helpers for the DuckDB versions of the queries.

The statements favour readability over performance: they use a subquery per column, and joins where Spark uses windows.
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass

TODAY = "2024-06-22"
MONTH = "strftime(activity_timestamp, '%Y-%m')"
KNOWN_ACTIVITY = "(SELECT * FROM user_activity_log WHERE user_id IS NOT NULL AND activity_timestamp IS NOT NULL)"
FEED_ACTIVITY = "user_id::VARCHAR AS user_id, activity_type, activity_timestamp, product_id, activity_details"
VALID_FEED = "(SELECT * FROM activity_feed WHERE activity_details IS NULL OR json_valid(activity_details))"
LATEST_FEED = """(
    SELECT * FROM activity_feed WHERE delivery_id IN (SELECT max(delivery_id) FROM activity_feed GROUP BY event_id))"""


@dataclass(frozen=True)
class TableSpec:
    """A relation's columns grouped by type; ``floats`` and ``doubles`` need their own string formatting."""

    relation: str
    time: str
    exact: tuple[str, ...] = ()
    floats: tuple[str, ...] = ()
    doubles: tuple[str, ...] = ()
    strings: tuple[str, ...] = ()
    dates: tuple[str, ...] = ()
    zoned: tuple[str, ...] = ()

    @property
    def numbers(self) -> tuple[str, ...]:
        """All numeric columns."""
        return self.exact + self.floats + self.doubles

    @property
    def checked(self) -> tuple[str, ...]:
        """All columns covered by a data quality check."""
        return self.numbers + self.strings + self.dates + self.zoned


def _numbered_column_names(prefix: str, count: int) -> tuple[str, ...]:
    return tuple(f"{prefix}_{number:02d}" for number in range(1, count + 1))


SHIPMENTS = TableSpec(
    "shipments",
    "shipped_at",
    exact=("shipment_id", "user_id", "parcel_count", "charge"),
    floats=("weight_kg",),
    doubles=("lat", "lon", "scan_lat", "distance_km"),
    strings=("tracking_code", "carrier", "service_level", "depot_code", "driver_note"),
    dates=("promised_date", "delivered_at"),
    zoned=("synced_at",),
)
DEPOT_READINGS = TableSpec(
    "depot_readings",
    "read_at",
    exact=(
        "reading_id",
        *_numbered_column_names("belt", 24),
        *_numbered_column_names("power", 12),
    ),
    doubles=_numbered_column_names("temp", 24),
    strings=("depot_code", *_numbered_column_names("door", 16)),
    dates=_numbered_column_names("serviced", 8),
)
STOCK_COUNTS = TableSpec(
    "stock_counts",
    "counted_on",
    exact=("count_id", "units", "unit_cost"),
    strings=("depot_code", "shelf_zone"),
    dates=("approved_at",),
)
ACTIVITY_LOG = TableSpec(
    "user_activity_log",
    "activity_timestamp",
    strings=("user_id", "activity_type", "product_id"),
)
ORDERS = TableSpec(
    "orders",
    "o_orderdate",
    exact=("o_orderkey", "o_custkey"),
    doubles=("o_totalprice",),
    strings=("o_orderstatus", "o_orderpriority"),
)
LINEITEM = TableSpec(
    "lineitem",
    "l_shipdate",
    exact=("l_orderkey", "l_partkey", "l_suppkey", "l_linenumber"),
    doubles=("l_quantity", "l_extendedprice", "l_discount", "l_tax"),
    strings=("l_returnflag", "l_linestatus"),
)
EVENTS = TableSpec(
    "events",
    "ts",
    exact=("event_id", "user_id"),
    doubles=("value",),
    strings=("event_type", "props"),
)


def union_all(statements: Iterable[str]) -> str:
    """Combine the statements with ``UNION ALL``, keeping duplicates."""
    return "\nUNION ALL\n".join(f"({statement})" for statement in statements)


def rounded_ratio_sql(numerator: str, denominator: str, scale: int = 6) -> str:
    """Build SQL for an integer ratio rounded half away from zero, avoiding DuckDB's floating-point division."""
    scaled_ratio = f"(2 * abs({numerator})::HUGEINT * {10**scale} + ({denominator})) // (2 * nullif({denominator}, 0))"
    return f"((sign({numerator}) * ({scaled_ratio}))::DECIMAL(24, 0) * {10**-scale:.{scale}f})::DECIMAL(18, {scale})"


def payload_number_sql(key: str, data_type: str) -> str:
    """Build SQL that extracts a JSON number or plain decimal string from a top-level payload key."""
    raw_value = f"json_extract_string(activity_details, '$.{key}')"
    return f"""try_cast(CASE WHEN json_valid(activity_details) THEN CASE
        WHEN json_type(activity_details, '$.{key}') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
          OR regexp_full_match({raw_value}, '-?[0-9]+([.][0-9]+)?') THEN {raw_value} END END AS {data_type})"""


def unpivot_finite_sql(spec: TableSpec) -> str:
    """Build SQL that unpivots all finite numeric values into ``column_name, time, value`` rows."""
    return union_all(
        f"""SELECT '{name}' AS column_name, {spec.time} AS time, {name}::DOUBLE AS value
        FROM {spec.relation} WHERE isfinite({name}::DOUBLE)""" for name in spec.numbers
    )

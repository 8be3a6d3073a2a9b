from decimal import Decimal

from tablepulse.operators.anomalies.references import missing_reference_rates
from tests.compare import assert_rows
from tests.samples import at, table


def test_orphan_keys_are_counted_per_month_and_padded_ids_do_not_match(spark):
    rows = [(at("2024-01-05"), key) for key in (1, 7, 7, 8, 9, None)] + [(None, 1)]
    string_ids_df = table(spark, zip(["1", "1", "007", " 8", None]), "id string")
    numeric_ids_df = table(spark, [(9,)], "id long")
    rates_df = missing_reference_rates(
        table(spark, rows, "ts timestamp_ntz, key long"),
        "ts",
        "KEY",
        [string_ids_df, numeric_ids_df],
    )
    assert_rows(
        rates_df,
        [("key", "2024-01", 6, 1, 3, 2, Decimal("0.5")), ("key", None, 1, 0, 0, 0, 0)],
    )

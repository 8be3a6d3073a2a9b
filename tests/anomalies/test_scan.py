from datetime import date

import pytest

from tablepulse.operators.anomalies import review
from tablepulse.operators.anomalies.findings import REPORT_SCHEMA, Thresholds
from tablepulse.operators.anomalies.scan import (
    count_anomalies,
    detect_anomalies,
    flag_rows,
)
from tablepulse.operators.anomalies.watched import MonitoredTable, column_checks
from tests.compare import assert_rows
from tests.samples import make_single_value_column_df, table

TODAY = date(2024, 6, 22)


@pytest.fixture
def dirty(spark):
    """Return a DataFrame whose last row triggers one finding per check."""
    valid_rows = [(date(2024, 1, 5), 1, "usual", TODAY, 2)] * 50
    return table(
        spark,
        [*valid_rows, (date(2024, 2, 5), 99, "odd", date(1970, 1, 1), None)],
        "a date, b int, c string, d date, e int",
    )


@pytest.mark.parametrize(
    "names",
    [
        ("day", "amount", "kind", "due", "other"),
        ("main.day", "unit price", "`kind`; DROP TABLE t", "it's", "größe"),
        ("value", "position", "key", "month_start", "row_count"),
        ("month_start", "value", "column_name", "position", "count"),
    ],
    ids=["plain", "needing quotes", "like internal names", "like other internal names"],
)
def test_all_checks_support_arbitrary_column_names(dirty, names):
    datetime_col, numeric_col, string_col, due_col, nullable_col = names
    renamed_df = dirty.toDF(*names)
    assert_rows(
        detect_anomalies(renamed_df, datetime_col.upper(), TODAY).drop("check_type"),
        [
            ("2024-02-05", numeric_col, "99"),
            ("2024-02-05", string_col, "odd"),
            ("2024-02-05", due_col, "1970-01-01"),
            ("2024-02", nullable_col, "100.000000"),
            ("2024-02", "ROW COUNT CHANGE TO PREVIOUS MONTH IS HIGH", "-98.00%"),
        ],
    )
    failures = [None] * 50 + [",".join(sorted([numeric_col, string_col, due_col]))]
    assert_rows(
        flag_rows(renamed_df, datetime_col, TODAY),
        [(*row, failed_cols) for row, failed_cols in zip(dirty.collect(), failures)],
    )


def test_flag_rows_without_broadcast_joins(large_data_paths, dirty):
    assert_rows(
        flag_rows(dirty, "a", TODAY).groupBy("failed_columns").count(),
        [(None, 50), ("b,c,d", 1)],
    )


def test_check_labels_include_configured_thresholds(dirty):
    thresholds = Thresholds(
        zscore=4, rare_ratio=0.07, earliest="1960-01-01", null_pct=12.5, volume_pct=90
    )
    assert_rows(
        count_anomalies(dirty, "a", TODAY, thresholds).select(
            "check_type", "finding_count"
        ),
        [
            ("ZSCORE > 4", 1),
            ("CATEGORY FREQUENCY < 7%", 1),
            ("NULL ROWS > 12.5% OF TOTAL ROWS BY YEAR-MONTH", 1),
            ("ROW COUNT > 90% CHANGE FROM PREVIOUS YEAR-MONTH", 1),
        ],
    )


def test_table_without_checkable_columns_has_no_findings(spark):
    df = make_single_value_column_df(spark, [True, None], "boolean")
    report_df = detect_anomalies(df, "ts")
    assert report_df.isEmpty() and review.anomaly_alert(report_df, "FLAGS").isEmpty()
    assert_rows(flag_rows(df, "ts").select("failed_columns"), [(None,), (None,)])
    assert_rows(
        review.anomaly_digest({"Flags": MonitoredTable(df, "ts")}),
        [("table", "flags", None, None, 0)],
    )


def test_checks_are_selected_by_data_type(spark):
    expected = {
        "tinyint": "numeric",
        "decimal(12,2)": "numeric",
        "float": "numeric",
        "string": "categorical",
        "timestamp": "temporal",
        "timestamp_ntz": "temporal",
        "boolean": "none",
        "array<string>": "none",
        "struct<a:int>": "none",
    }
    df = table(
        spark,
        [],
        ", ".join(
            [
                "Day date",
                *(f"c{index} {data_type}" for index, data_type in enumerate(expected)),
            ]
        ),
    )
    assert_rows(column_checks(df, "DAY").drop("column_name"), expected.items())


@pytest.mark.parametrize(
    ("name", "complaint"),
    [("missing", "no column"), (" a", "no column"), ("c", "not a date")],
)
def test_rejects_invalid_datetime_column(dirty, name, complaint):
    with pytest.raises(ValueError, match=complaint):
        column_checks(dirty, name)


def test_rejects_invalid_thresholds():
    with pytest.raises(ValueError, match="rare_ratio"):
        Thresholds(rare_ratio=5)


def test_report_diff_uses_null_safe_equality(spark):
    def make_report_df(*values):
        return table(
            spark, [(None, "x", value, "check") for value in values], REPORT_SCHEMA
        )

    diff_df = review.diff_reports(
        make_report_df("same", "gone", "more"),
        make_report_df("same", "more", "more", "new"),
    )
    changes_df = diff_df.select("value", "earlier_count", "later_count", "status")
    assert_rows(
        changes_df,
        [("gone", 1, 0, "gone"), ("more", 1, 2, "recounted"), ("new", 0, 1, "new")],
    )

"""Check physical plans for the optimizations that keep the main jobs efficient on large tables."""

import re

import pytest

from tablepulse.queries import checks, products, users
from tests.compare import get_physical_plan


def scanned_columns(plan):
    """Return the columns listed for each Parquet scan. The plan may truncate long column lists."""
    return [
        set(re.findall(r"(\w+)#", columns))
        for columns in re.findall(r"FileScan parquet \[(.*?)\]", plan)
    ]


def test_user_metrics_scan_two_columns_once_without_joins(spark, data_dir):
    for query in (
        users.monthly_active_users,
        users.new_user_retention,
        users.second_month_activity,
    ):
        plan = get_physical_plan(query(spark, data_dir))
        assert scanned_columns(plan) == [{"user_id", "activity_timestamp"}]
        assert "Join" not in plan


def test_monthly_report_reads_payloads_in_one_of_three_scans_without_python_udfs(
    spark, data_dir
):
    report_df = users.user_activity_summary(spark, data_dir)
    report_df.collect()
    plan = get_physical_plan(report_df)
    assert len(scanned_columns(plan)) == 3
    assert sum("activity_details" in columns for columns in scanned_columns(plan)) == 1
    assert not re.search("Python|Arrow", plan)


def test_ranking_is_computed_once_and_limited_before_shuffle(spark, data_dir):
    top_products_df = products.top_products_by_viewers(spark, data_dir)
    assert re.search(r"WindowGroupLimit .* Partial", get_physical_plan(top_products_df))
    top_products_df.collect()
    assert len(scanned_columns(get_physical_plan(top_products_df))) == 2


@pytest.mark.parametrize(
    "query",
    [checks.zscore_outliers, checks.rare_categories, checks.date_range_violations],
)
def test_cell_checks_use_one_scan_without_shuffle(spark, data_dir, query):
    plan = get_physical_plan(query(spark, data_dir))
    assert len(scanned_columns(plan)) == 1
    assert not re.search(r"\bExchange|Python", plan)


def test_wide_table_report_uses_one_scan_per_check_type(spark, data_dir):
    assert (
        len(
            scanned_columns(get_physical_plan(checks.detect_anomalies(spark, data_dir)))
        )
        == 4
    )

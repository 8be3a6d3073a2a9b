import json

import pytest

from tablepulse.cli import main
from tests.samples import activity, make_log_df


@pytest.fixture
def run(spark, capsys):
    def run_command(*args):
        exit_code = main([str(arg) for arg in args], spark)
        return exit_code, capsys.readouterr()

    return run_command


def test_scan_of_catalog_table_registers_report(spark, run, data_root, tmp_path):
    spark.sql("CREATE DATABASE operations")
    spark.read.parquet(f"{data_root}/sf0.001/shipments.parquet").write.saveAsTable(
        "operations.shipments"
    )
    options = (
        "--warehouse",
        tmp_path,
        "--database",
        "operations",
        "--run-at",
        "2024-06-22T09:05",
        "--zscore",
        2.5,
    )
    exit_code, captured = run("scan", "operations.shipments", "SHIPPED_AT", *options)
    result = json.loads(captured.out)
    report_df = spark.table(f"operations.{result['report_table']}")
    assert (exit_code, result["message"]) == (
        0,
        "Anomalies Found: OPERATIONS_SHIPMENTS_ANOMALIES_2024_06_22_0905",
    )
    assert (
        report_df.count()
        == spark.read.parquet(result["location"]).count()
        == result["anomaly_count"]
    )
    assert not report_df.filter("check_type = 'ZSCORE > 2.5'").isEmpty()


@pytest.mark.parametrize(
    "names",
    [("shipments", "carrier"), ("shipments", "packed_at"), ("returns", "returned_at")],
)
def test_scan_with_invalid_arguments_fails_without_writing(
    run, data_dir, tmp_path, names
):
    exit_code, captured = run(
        "scan", *names, "--data-dir", data_dir, "--warehouse", tmp_path
    )
    assert exit_code == 2 and "tablepulse: " in captured.err
    assert not list(tmp_path.iterdir())


def test_loaded_log_can_be_summarized(spark, run, data_root, tmp_path):
    feed_options = ("--table", "activity_feed", "--data-dir", f"{data_root}/sf0.001")
    _, captured = run("load", *feed_options, "--warehouse", tmp_path)
    delivery_count = spark.read.parquet(
        f"{data_root}/sf0.001/activity_feed.parquet"
    ).count()
    assert sum(json.loads(captured.out).values()) == delivery_count
    exit_code, captured = run("summarize", "--warehouse", tmp_path)
    assert exit_code == 0 and "2024-05" in captured.out


def test_query_writes_parquet_output(spark, run, data_dir, tmp_path):
    assert (
        run(
            "query",
            "monthly_active_users",
            "--data-dir",
            data_dir,
            "--output",
            tmp_path / "out",
        )[0]
        == 0
    )
    assert spark.read.parquet(str(tmp_path / "out")).columns == [
        "month_start",
        "year_month",
        "mau",
    ]


def test_restarted_stream_processes_only_new_files(spark, run, tmp_path):
    options = ("--source", tmp_path / "arrivals", "--warehouse", tmp_path / "tables")
    for user in ("a", "b"):
        make_log_df(spark, [activity(user, "2024-01-05")]).write.mode("append").parquet(
            str(tmp_path / "arrivals")
        )
        exit_code, captured = run("stream", "active-users", *options)
    assert exit_code == 0 and "|2024-01   |2  |2 " in captured.out

from datetime import datetime
from pathlib import Path

import pytest

from tablepulse.operators.anomalies.findings import Thresholds
from tablepulse.plans.anomaly_job import (
    RunOutcome,
    get_alerts_table,
    audit_run,
    query_alert_findings,
    run_anomaly_job,
)
from tablepulse.plans.quarantine import quarantine_rows
from tablepulse.plans.scan_requests import process_requests
from tablepulse.sources.warehouse import Table, Warehouse
from tests.compare import assert_rows, count_scanned_rows
from tests.samples import at, make_single_value_column_df, table

RUN_AT = datetime(2024, 6, 22, 9, 5)
REPORT_NAME = "ORDERS_ANOMALIES_2024_06_22_0905"
REQUEST_SCHEMA = "request_id long, requested_at timestamp_ntz, table_name string, datetime_column string"


@pytest.fixture
def orders(spark):
    return make_single_value_column_df(spark, [0] * 40 + [100, 100], "int")


def list_warehouse_files(warehouse):
    return sorted(Path(warehouse.root).rglob("*"))


def test_run_writes_report_and_alert_idempotently(warehouse, orders):
    outcome = run_anomaly_job(warehouse, orders, "orders", "ts", RUN_AT)
    assert_rows(
        warehouse.table(REPORT_NAME).read(),
        [("2024-01-15 00:00:00", "x", "100", "ZSCORE > 3")] * 2,
    )
    assert_rows(
        get_alerts_table(warehouse).read().drop("scan_settings"),
        [(REPORT_NAME, 2, f"Anomalies Found: {REPORT_NAME}")],
    )
    files_before = list_warehouse_files(warehouse)
    assert (
        run_anomaly_job(warehouse, orders, "Orders", "TS", RUN_AT)
        == outcome
        == RunOutcome(2, REPORT_NAME)
    )
    assert list_warehouse_files(warehouse) == files_before


@pytest.mark.parametrize("values", [[], [1, 2, 3]], ids=["empty", "clean"])
def test_run_without_findings_writes_nothing(spark, warehouse, values):
    outcome = run_anomaly_job(
        warehouse,
        make_single_value_column_df(spark, values, "int"),
        "orders",
        "ts",
        RUN_AT,
    )
    assert (
        outcome.anomaly_count,
        outcome.report_table,
        outcome.message,
        list_warehouse_files(warehouse),
    ) == (0, None, None, [])


def test_retry_overwrites_partial_report_and_alerts_once(
    warehouse, orders, monkeypatch
):
    def write_half_and_fail(self, df):
        monkeypatch.undo()
        self.replace(df.limit(1))
        assert not get_alerts_table(warehouse).exists()
        raise ConnectionError("made-up storage failure")

    monkeypatch.setattr(Table, "replace_or_withdraw", write_half_and_fail)
    outcome = run_anomaly_job(
        warehouse, orders, "orders", "ts", RUN_AT, retries=1, retry_delay_seconds=0
    )
    assert_rows(audit_run(warehouse, outcome), [("x", "ZSCORE > 3", 2, REPORT_NAME, 1)])


def test_run_raises_without_alerting_when_retries_are_exhausted(
    warehouse, orders, monkeypatch
):
    def fail(_table, _df):
        raise ConnectionError("made-up storage failure")

    monkeypatch.setattr(Table, "replace_or_withdraw", fail)
    with pytest.raises(ConnectionError):
        run_anomaly_job(
            warehouse, orders, "orders", "ts", RUN_AT, retries=1, retry_delay_seconds=0
        )
    assert not get_alerts_table(warehouse).exists()


def test_validates_requests_and_keeps_latest_report(spark, warehouse):
    old_ts = at("1990-01-01")
    new_ts = at("2024-01-01")
    tables = {
        "orders": table(
            spark,
            [(old_ts, new_ts, "a")],
            "placed timestamp_ntz, paid timestamp_ntz, note string",
        ),
        "visits": table(
            spark,
            [(old_ts, old_ts, new_ts)],
            "came timestamp_ntz, left timestamp_ntz, booked timestamp_ntz",
        ),
    }
    visits_report = "VISITS_ANOMALIES_2024_06_22_0905"
    outcomes = {
        (None, "paid"): ("unknown_table", None, None),
        (" orders", "paid"): ("unknown_table", None, None),
        ("orders where 1=1", "paid"): ("unknown_table", None, None),
        ("orders", None): ("unknown_column", None, None),
        ("orders", "came"): ("unknown_column", None, None),
        ("orders", "note"): ("not_temporal", None, None),
        ("orders", "paid"): ("anomalies", 1, REPORT_NAME),
        ("ORDERS", "Paid"): ("anomalies", 1, REPORT_NAME),
        ("orders", "placed"): ("clean", 0, None),
        ("visits", "booked"): ("anomalies", 2, visits_report),
        ("visits", "came"): ("anomalies", 1, visits_report),
    }
    rows = [
        (request_id, RUN_AT.replace(second=request_id), *names)
        for request_id, names in enumerate(outcomes)
    ]
    results_df = process_requests(warehouse, table(spark, rows, REQUEST_SCHEMA), tables)
    assert_rows(
        results_df,
        [
            (request_id, *outcome)
            for request_id, outcome in enumerate(outcomes.values())
        ],
    )
    assert_rows(
        warehouse.table(visits_report).read().select("column_name"), [("left",)]
    )
    assert_rows(
        get_alerts_table(warehouse).read().select("report_table", "anomaly_count"),
        [(REPORT_NAME, 1), (visits_report, 1)],
    )


def test_alert_findings_are_queryable_until_clean_rerun_deletes_alert_and_report(
    spark, orders
):
    warehouse = Warehouse.fresh(spark, "review")
    run_anomaly_job(warehouse, orders, "orders", "ts", RUN_AT)
    assert_rows(
        query_alert_findings(warehouse).select("report_table", "value"),
        [(REPORT_NAME, "100")] * 2,
    )
    assert (
        run_anomaly_job(
            warehouse, orders, "orders", "ts", RUN_AT, Thresholds(zscore=50)
        )
        == RunOutcome()
    )
    assert not warehouse.table(REPORT_NAME).exists() and not spark.catalog.tableExists(
        f"review.{REPORT_NAME}"
    )
    assert (
        not get_alerts_table(warehouse).exists()
        and query_alert_findings(warehouse).isEmpty()
    )


@pytest.fixture
def stored_parcels(spark, tmp_path):
    """Write a 1,000-row Parquet table that exercises every check and return its path."""
    spark.range(1000, numPartitions=1).selectExpr(
        "DATE '2024-01-01' AS sent",
        "DATE '2024-06-22' AS due",
        "IF(id = 0, 900, id % 3) AS weight",
        "IF(id = 1, 'odd', 'usual') AS carrier",
    ).write.parquet(f"{tmp_path}/parcels")
    return f"{tmp_path}/parcels"


def test_run_without_broadcasts_scans_table_at_most_six_times(
    spark, warehouse, large_data_paths, stored_parcels
):
    assert (
        run_anomaly_job(
            warehouse, spark.read.parquet(stored_parcels), "parcels", "sent", RUN_AT
        ).anomaly_count
        == 2
    )
    assert 5000 <= count_scanned_rows(spark, stored_parcels) <= 6000


def test_date_independent_checks_run_once_across_requests(
    spark, warehouse, stored_parcels
):
    request_times = [RUN_AT.replace(day=21 + i % 2, minute=i % 4) for i in range(50)]
    requests_df = table(
        spark,
        [
            (request_id, ts, "parcels", "sent")
            for request_id, ts in enumerate(request_times)
        ],
        REQUEST_SCHEMA,
    )
    results_df = process_requests(
        warehouse, requests_df, {"parcels": spark.read.parquet(stored_parcels)}
    )
    assert_rows(results_df.groupBy("anomaly_count").count(), [(2, 25), (1002, 25)])
    assert get_alerts_table(warehouse).read().count() == 4
    assert 5000 <= count_scanned_rows(spark, stored_parcels) <= 7000


def test_quarantine_splits_input_and_overwrites_previous_output(
    spark, warehouse, orders
):
    quarantine_rows(
        warehouse,
        make_single_value_column_df(spark, [1] * 20 + [-70], "int"),
        "orders",
        "ts",
    )
    quarantine_rows(warehouse, orders, "orders", "ts")
    assert_rows(warehouse.table("orders_accepted").read(), [(at("2024-01-15"), 0)] * 40)
    assert_rows(
        warehouse.table("orders_quarantined").read(), [(at("2024-01-15"), 100, "x")] * 2
    )

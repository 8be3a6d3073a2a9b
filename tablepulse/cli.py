"""Scan a table for anomalies, load activity, write the monthly report, follow a stream or run a ready-made query."""

from __future__ import annotations

import argparse
import inspect
import json
import sys
from collections.abc import Callable, Sequence
from dataclasses import asdict, fields
from datetime import datetime, timezone

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from tablepulse.operators.activity.summary import (
    RETENTION_FORMATS,
    user_activity_summary,
)
from tablepulse.operators.anomalies.findings import Thresholds
from tablepulse.plans.activity_load import (
    LOG_TABLE,
    SUMMARY_TABLE,
    load_activity_files,
    load_activity_log,
)
from tablepulse.plans.anomaly_job import run_anomaly_job
from tablepulse.queries import (
    causes,
    checks,
    diagnostics,
    estimates,
    jobs,
    models,
    products,
    streams,
    users,
)
from tablepulse.session import build_session
from tablepulse.sources.activity import conform_to_log_schema
from tablepulse.sources.datasets import read_table
from tablepulse.sources.warehouse import Warehouse
from tablepulse.streaming.activity import (
    ActivityLoad,
    MonthlyActiveUsers,
    NewUserRetention,
    TopProducts,
)

_QUERY_MODULES = (
    users,
    products,
    checks,
    diagnostics,
    causes,
    jobs,
    streams,
    estimates,
    models,
)
_STREAM_JOBS = {
    "load": ActivityLoad,
    "active-users": MonthlyActiveUsers,
    "retention": NewUserRetention,
    "top-products": TopProducts,
}
_EXIT_REJECTED = 2


def get_builtin_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the public query functions in ``tablepulse.queries``, keyed by name."""
    return {
        name: function
        for module in _QUERY_MODULES
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


def _read_source_table(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Read the table from ``--data-dir`` if set, otherwise from the warehouse, falling back to the catalog."""
    if options.data_dir:
        return read_table(spark, options.data_dir, options.table)
    warehouse_table = Warehouse(spark, options.warehouse).table(options.table)
    return (
        warehouse_table.read()
        if warehouse_table.exists()
        else spark.table(options.table)
    )


def _scan(spark: SparkSession, options: argparse.Namespace) -> None:
    warehouse = Warehouse(spark, options.warehouse, options.database)
    thresholds = Thresholds(
        **{field.name: getattr(options, field.name) for field in fields(Thresholds)}
    )
    name = options.table.replace(".", "_")
    result = run_anomaly_job(
        warehouse,
        _read_source_table(spark, options),
        name,
        options.datetime_column,
        options.run_at,
        thresholds,
        options.retries,
    )
    location = result.report_table and warehouse.table(result.report_table).location()
    print(
        json.dumps({**asdict(result), "message": result.message, "location": location})
    )


def _load(spark: SparkSession, options: argparse.Namespace) -> None:
    warehouse = Warehouse(spark, options.warehouse, options.database)
    if options.files:
        result = load_activity_files(warehouse, options.files)
    else:
        result = load_activity_log(warehouse, _read_source_table(spark, options))
    print(
        json.dumps(
            {"loaded": result.log.count(), "set_aside": result.set_aside.count()}
        )
    )


def _summarize(spark: SparkSession, options: argparse.Namespace) -> None:
    warehouse = Warehouse(spark, options.warehouse, options.database)
    report_df = user_activity_summary(
        conform_to_log_schema(_read_source_table(spark, options)),
        options.top,
        options.retention_format,
    )
    saved_df = warehouse.table(SUMMARY_TABLE).replace(report_df)
    saved_df.orderBy("year_month", ascending=False).show(options.show, truncate=False)


def _stream(spark: SparkSession, options: argparse.Namespace) -> None:
    job = _STREAM_JOBS[options.job](Warehouse(spark, options.warehouse))
    reader = spark.readStream.schema(spark.read.parquet(options.source).schema)
    stream_df = reader.option("maxFilesPerTrigger", options.files_per_batch).parquet(
        options.source
    )
    if options.every:
        job.start(stream_df, processingTime=options.every)
        spark.streams.awaitAnyTermination()
    else:
        job.catch_up(stream_df)
        job.read().show(options.show, truncate=False)


def _query(spark: SparkSession, options: argparse.Namespace) -> None:
    result_df = get_builtin_queries()[options.name](spark, options.data_dir)
    if options.output:
        result_df.write.parquet(options.output)
    else:
        result_df.show(options.show, truncate=False)


def _build_parser() -> argparse.ArgumentParser:
    storage = argparse.ArgumentParser(add_help=False)
    storage.add_argument(
        "--warehouse", required=True, help="shared folder that results are saved in"
    )
    storage.add_argument(
        "--data-dir",
        help="read TABLE.parquet from this folder, not from the warehouse or catalog",
    )
    storage.add_argument(
        "--database", help="also keep the results as tables of this catalog database"
    )
    display = argparse.ArgumentParser(add_help=False)
    display.add_argument("--show", type=int, default=40, help="rows to print")

    parser = argparse.ArgumentParser(prog="tablepulse", description=__doc__)
    commands = parser.add_subparsers(required=True)

    scan = commands.add_parser(
        "scan", parents=[storage], help="run the five anomaly checks on a table"
    )
    scan.add_argument("table")
    scan.add_argument("datetime_column")
    scan.add_argument(
        "--run-at", type=datetime.fromisoformat, default=datetime.now(timezone.utc)
    )
    scan.add_argument("--retries", type=int, default=1)
    for field in fields(Thresholds):
        value_type = str if isinstance(field.default, str) else float
        flag = "--" + field.name.replace("_", "-")
        scan.add_argument(
            flag, type=value_type, default=field.default, help="default: %(default)s"
        )
    scan.set_defaults(run=_scan)

    load = commands.add_parser(
        "load", parents=[storage], help="replace the activity log"
    )
    source_group = load.add_mutually_exclusive_group(required=True)
    source_group.add_argument("--table", help="table of raw activity rows")
    source_group.add_argument("--files", help="folder of JSON-lines files")
    load.set_defaults(run=_load)

    summarize = commands.add_parser(
        "summarize", parents=[storage, display], help="save the monthly activity report"
    )
    summarize.add_argument("--table", default=LOG_TABLE)
    summarize.add_argument("--top", type=int, default=3, help="product ranks to list")
    summarize.add_argument(
        "--retention-format", choices=RETENTION_FORMATS, default="percent"
    )
    summarize.set_defaults(run=_summarize)

    stream = commands.add_parser(
        "stream",
        parents=[display],
        help="keep a table current as activity files arrive",
    )
    stream.add_argument("job", choices=_STREAM_JOBS)
    stream.add_argument(
        "--source",
        required=True,
        help="folder that Parquet files of activity arrive in",
    )
    stream.add_argument(
        "--warehouse",
        required=True,
        help="shared folder for the table and its checkpoint",
    )
    stream.add_argument(
        "--every",
        help="keep running, with a batch at this interval, such as '1 minute'",
    )
    stream.add_argument("--files-per-batch", type=int, default=1000)
    stream.set_defaults(run=_stream)

    query = commands.add_parser(
        "query", parents=[display], help="run a ready-made query on the shop's tables"
    )
    query.add_argument(
        "name",
        choices=get_builtin_queries(),
        metavar="NAME",
        help="one of: %(choices)s",
    )
    query.add_argument("--data-dir", required=True)
    query.add_argument(
        "--output",
        help="write the result to this new Parquet folder instead of printing it",
    )
    query.set_defaults(run=_query)
    return parser


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    """Run a CLI command. Print an error and return exit code 2 for an unknown table or invalid column."""
    options = _build_parser().parse_args(argv)
    try:
        options.run(spark or build_session(), options)
    except (ValueError, AnalysisException) as error:
        print(f"tablepulse: {error}", file=sys.stderr)
        return _EXIT_REJECTED
    return 0

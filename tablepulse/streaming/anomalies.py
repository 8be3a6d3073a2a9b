"""Streaming jobs that run anomaly checks on incoming rows."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from tablepulse.functions.numbers import moved_over
from tablepulse.operators.anomalies.categorical import ValueSet, classify_values
from tablepulse.operators.anomalies.findings import REPORT_SCHEMA, Thresholds
from tablepulse.operators.anomalies.monthly import (
    compute_monthly_counts,
    build_monthly_findings,
)
from tablepulse.operators.anomalies.numeric import (
    build_baseline_table,
    collect_baselines,
    build_outlier_findings,
)
from tablepulse.operators.anomalies.temporal import date_range_violations
from tablepulse.operators.anomalies.watched import (
    CATEGORICAL,
    NUMERIC,
    MonitoredTable,
    get_columns_by_family,
)
from tablepulse.sources.warehouse import Warehouse
from tablepulse.streaming.job import LiveReport, StreamJob


class CellChecks(StreamJob):
    """Checks each incoming value against the table's saved historical baselines and appends the findings.

    Streamed rows never update the baselines, so the job is stateless. Findings are keyed by batch ID,
    so a replayed batch overwrites its earlier output.
    """

    def __init__(
        self,
        warehouse: Warehouse,
        table_name: str,
        datetime_col: str,
        as_of: date | None = None,
        thresholds: Thresholds = Thresholds(),
    ) -> None:
        super().__init__(warehouse, f"{table_name}_live_findings")
        self.datetime_col = datetime_col
        self.as_of = as_of
        self.thresholds = thresholds
        self._numbers = f"{table_name}_numeric_baselines"
        self._strings = f"{table_name}_common_values"
        self._report = warehouse.ledger(self.name, REPORT_SCHEMA)

    def learn(self, history_df: DataFrame) -> None:
        """Compute and save the baselines. Call this once, before the job first starts.

        A categorical value is flagged unless it is common in its column. Columns where a single occurrence is not
        rare, such as identifiers, are excluded because unseen values are expected there.
        """
        table = MonitoredTable(history_df, self.datetime_col)
        value_counts_df = classify_values(
            history_df, table.columns(CATEGORICAL), self.thresholds.rare_ratio
        )
        common_values_df = value_counts_df.filter(
            "cutoff >= 1 AND occurrences > cutoff"
        )
        numeric_baselines_df = build_baseline_table(history_df, table.columns(NUMERIC))
        self.warehouse.replace_all(
            {self._numbers: numeric_baselines_df, self._strings: common_values_df}
        )

    def writers(self, stream: DataFrame) -> dict[str, DataStreamWriter]:
        baselines = collect_baselines(self.warehouse.table(self._numbers).read())
        common_values = ValueSet(
            self.warehouse.table(self._strings).read(),
            get_columns_by_family(stream, CATEGORICAL),
        )

        def check_batch(batch_df: DataFrame, batch_id: int) -> None:
            table = MonitoredTable(batch_df, self.datetime_col)
            thresholds = self.thresholds
            outliers_df = build_outlier_findings(table, baselines, thresholds.zscore)
            rare_values_df = common_values.findings(
                table, thresholds.rare_ratio, members_are_rare=False
            )
            invalid_dates_df = date_range_violations(
                batch_df,
                self.datetime_col,
                earliest=thresholds.earliest,
                as_of=self.as_of,
            )
            self._report.put(
                batch_id,
                outliers_df.unionByName(rare_values_df).unionByName(invalid_dates_df),
            )

        return {self.name: stream.writeStream.foreachBatch(check_batch)}

    def read(self) -> DataFrame:
        return self._report.read()


class MonthlyChecks(LiveReport):
    """Maintains monthly null-rate and volume findings. Findings resolved by later data are removed."""

    def __init__(
        self,
        warehouse: Warehouse,
        table_name: str,
        datetime_col: str,
        thresholds: Thresholds = Thresholds(),
    ) -> None:
        super().__init__(warehouse, f"{table_name}_live_monthly_findings")
        self.datetime_col = datetime_col
        self.thresholds = thresholds
        self._columns: list[str] = []

    def aggregate(self, stream: DataFrame) -> DataFrame:
        table = MonitoredTable(stream, self.datetime_col)
        self._columns = table.checked_columns()
        return compute_monthly_counts(table, self._columns)

    def report(self, batch_df: DataFrame, batch_id: int) -> DataFrame:
        return build_monthly_findings(batch_df, self._columns, self.thresholds)


class SlidingWindowVolumeChecks(LiveReport):
    """Counts rows in 24-hour windows that slide every six hours, comparing each with the window a day earlier.

    This detects outages and spikes within hours instead of at month end. A row is late if it arrives more
    than a day after its event time; it still counts toward its event-time windows.
    """

    def __init__(
        self,
        warehouse: Warehouse,
        table_name: str,
        datetime_col: str,
        arrival_col: str,
        threshold_pct: float = 50,
    ) -> None:
        super().__init__(warehouse, f"{table_name}_live_volume")
        self.datetime_col = datetime_col
        self.arrival_col = arrival_col
        self.threshold_pct = threshold_pct

    def aggregate(self, stream: DataFrame) -> DataFrame:
        event_time, arrival_time = (
            MonitoredTable(stream, name).time().cast("timestamp_ntz")
            for name in (self.datetime_col, self.arrival_col)
        )
        return (
            stream.select(
                event_time.alias("happened"),
                (arrival_time > event_time + _one_day_interval()).alias("is_late"),
            )
            .groupBy(F.window("happened", "24 hours", "6 hours"))
            .agg(
                F.count("*").alias("row_count"),
                F.count_if("is_late").alias("late_count"),
            )
        )

    def report(self, batch_df: DataFrame, batch_id: int) -> DataFrame:
        hour_window = Window.partitionBy(F.hour("window_start")).orderBy("window_start")
        has_previous_day = (
            F.lag("window_start").over(hour_window)
            == F.col("window_start") - _one_day_interval()
        )
        return (
            batch_df.select(
                F.col("window.start").alias("window_start"), "row_count", "late_count"
            )
            .withColumn(
                "previous_count",
                F.when(
                    has_previous_day, F.lag("row_count").over(hour_window)
                ).otherwise(0),
            )
            .withColumn(
                "shifted",
                moved_over(
                    F.col("row_count"), F.col("previous_count"), self.threshold_pct
                ),
            )
        )


def _one_day_interval() -> Column:
    return F.expr("INTERVAL 24 HOURS")

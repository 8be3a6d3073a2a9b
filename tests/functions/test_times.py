from datetime import date

from pyspark.sql import functions as F
from pyspark.sql.types import TimestampType

from tablepulse.functions.times import (
    format_month,
    truncate_to_month,
    months_apart,
    to_utc_ntz,
)
from tests.samples import at, table


def test_months_apart_counts_calendar_month_boundaries(spark):
    date_pairs = [
        (date(2024, 1, 31), date(2024, 2, 1)),
        (date(2023, 12, 1), date(2024, 1, 31)),
        (date(2023, 1, 1),) * 2,
    ]
    assert [
        row[0]
        for row in table(spark, date_pairs, "a date, b date")
        .select(months_apart("a", "b"))
        .collect()
    ] == [1, 1, 0]


def test_format_month_handles_calendar_edge_cases(spark):
    df = table(
        spark,
        zip(map(at, ["0001-01-01", "1582-10-10", "2024-03-31 23:59:59", None])),
        "ts timestamp_ntz",
    )
    labels = df.select(format_month(truncate_to_month("ts"))).collect()
    assert [row[0] for row in labels] == ["0001-01", "1582-10", "2024-03", None]


def test_to_utc_ntz_handles_ambiguous_dst_hour(spark):
    texts = ["2023-11-05 05:30:00.000001", "2023-11-05 06:30:00", "1924-01-01 00:00:00"]
    df = table(spark, [(at(f"{text}Z"),) for text in texts], "ts timestamp")
    assert [
        row[0] for row in df.select(to_utc_ntz(F.col("ts"), TimestampType())).collect()
    ] == list(map(at, texts))

from decimal import ROUND_HALF_UP, Decimal, localcontext

import numpy as np
import pytest
from pyspark.sql import functions as F

from tablepulse.functions.numbers import (
    exceeds_percent,
    format_float,
    format_threshold,
    ratio,
)
from tests.samples import table


@pytest.mark.parametrize("scale", [2, 6])
def test_ratio_rounds_half_up_without_double_rounding(spark, scale):
    pairs = [(n, d) for n in range(-45, 46) for d in (1, 3, 8, 40, 128, 2_000_000)]
    pairs += [(4_999_999, 10**9), (2**62, 2**62 - 1), (10**17 + 1, 2 * 10**18)]
    actual = (
        table(spark, pairs, "n bigint, d bigint")
        .select(ratio(F.col("n"), F.col("d"), scale))
        .collect()
    )
    with localcontext(prec=60):
        expected = [
            (Decimal(n) / d).quantize(Decimal(10) ** -scale, ROUND_HALF_UP)
            for n, d in pairs
        ]
    assert [row[0] for row in actual] == expected


def test_ratio_is_null_for_zero_denominator(spark):
    assert spark.range(1).select(ratio(F.lit(5), F.col("id"))).first()[0] is None


def test_exceeds_percent_is_false_at_exact_fractional_threshold(spark):
    counts_df = table(spark, [(57, 10_000), (58, 10_000)], "part bigint, whole bigint")
    actual = counts_df.select(
        exceeds_percent(F.col("part"), F.col("whole"), 0.57)
    ).collect()
    assert [row[0] for row in actual] == [False, True]


def test_format_threshold_omits_trailing_decimal_zeros():
    assert [format_threshold(threshold) for threshold in (3, 3.0, 2.5, 50, 100.0)] == [
        "3",
        "3",
        "2.5",
        "50",
        "100",
    ]


@pytest.mark.parametrize(
    ("data_type", "texts"),
    [
        (
            "double",
            [
                "0.0",
                "-0.0",
                "12.5",
                "0.001",
                "9.99E-4",
                "9999999.0",
                "1.0E7",
                "2.0E23",
                "-4.21692591665633E18",
            ],
        ),
        (
            "double",
            [
                "NaN",
                "Infinity",
                "-Infinity",
                "1.7976931348623157E308",
                "5.684341886080802E-14",
            ],
        ),
        (
            "float",
            [
                "4.99",
                "1.2345679E8",
                "5.611146E8",
                "-4.47917E15",
                "1.0E10",
                "3.4028235E38",
                "NaN",
            ],
        ),
    ],
)
def test_format_float_returns_expected_strings(spark, data_type, texts):
    df = table(spark, [(float(text),) for text in texts], f"x {data_type}")
    assert [
        row[0] for row in df.select(format_float(F.col("x"), data_type)).collect()
    ] == texts


@pytest.mark.parametrize(
    ("data_type", "width"), [("double", np.float64), ("float", np.float32)]
)
def test_format_float_returns_shortest_round_trip_string(spark, data_type, width):
    values = (10 ** np.random.default_rng(0).uniform(-12, 30, 5000)).astype(width)
    actual = (
        table(spark, zip(values.tolist()), f"x {data_type}")
        .select(format_float(F.col("x"), data_type))
        .collect()
    )
    assert [Decimal(row[0]) for row in actual] == [
        Decimal(np.format_float_scientific(value)) for value in values
    ]


def test_format_float_falls_back_to_cast_when_formatter_class_is_missing(
    spark, monkeypatch
):
    monkeypatch.setattr(
        "tablepulse.functions.numbers._FLOAT_PRINTER", "shaded.elsewhere.NumberOutput"
    )
    assert spark.range(1).select(format_float(F.lit(2.5), "float")).first()[0] == "2.5"

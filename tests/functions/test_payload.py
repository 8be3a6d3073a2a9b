import json
import random
import re
from decimal import ROUND_HALF_UP, Decimal

import pytest
from pyspark.sql import functions as F

from tablepulse.functions.payload import (
    NumericField,
    get_payload_field,
    json_type,
    with_numeric_fields,
    with_parsed_json,
)
from tests.samples import table


def read(spark, texts, expression):
    parsed_df = with_parsed_json(
        table(spark, zip(texts), "text string"), "text", "payload"
    )
    return [row[0] for row in parsed_df.select(expression).collect()]


def make_json_payloads(values):
    return [f'{{"n": {value}}}' for value in values]


@pytest.fixture(params=["text", "parsed"])
def numbers(spark, request):
    """Return a function that extracts the numeric field ``n`` from raw or parsed JSON payloads."""

    def extract_numbers(texts, data_type):
        payloads_df = with_parsed_json(
            table(spark, zip(texts), "text string"), "text", "parsed"
        )
        result_df = with_numeric_fields(
            payloads_df, request.param, {"n": NumericField("n", data_type)}
        )
        return [row.n for row in result_df.select("n").collect()]

    return extract_numbers


def test_valid_json_is_parsed(spark):
    texts = [
        "{}",
        "[]",
        "null",
        "5",
        '"text"',
        ' {"a": {"b": [1, null]}}\n',
        '{"note": "größe \\" ] ,"}',
    ]
    assert all(read(spark, texts, F.col("payload").isNotNull()))


def test_invalid_json_parses_to_null(spark):
    # Synthetic payloads, deliberately malformed.
    texts = [
        None,
        "",
        " ",
        '{"a": 1',
        '{"a": 1} x',
        '{"a": 1}{"a": 2}',
        "1, 2",
        "1]",
        "1, 2] x",
        "{'a': 1}",
        "NaN",
    ]
    assert not any(
        read(
            spark,
            [*texts, '{"a": 1}}', '{"a": "}', "1 }"],
            F.col("payload").isNotNull(),
        )
    )


def test_integers_round_half_away_from_zero(numbers):
    expected = {
        "7": 7,
        '"7"': 7,
        '"007"': 7,
        '"2.5"': 3,
        "-2.5": -3,
        "2.4999": 2,
        "1e2": 100,
        2**63 - 1: 2**63 - 1,
    }
    assert numbers(make_json_payloads(expected), "bigint") == list(expected.values())


def test_invalid_numeric_values_are_null(numbers):
    values = [
        '"n/a"',
        '""',
        '"1,049.00"',
        '"1e2"',
        '" 5"',
        '"5\\n"',
        '"NaN"',
        '"٣"',
        "true",
        "null",
        "[1]",
        "1e999",
    ]
    assert set(numbers(make_json_payloads(values), "double")) == {None}


def test_numeric_overflow_returns_null(numbers):
    assert set(
        numbers(make_json_payloads([2**63, "1e30", f'"{"9" * 50}"']), "bigint")
    ) == {None}
    assert set(
        numbers(make_json_payloads([f'"{"9" * 400}"', "9" * 400]), "double")
    ) == {None}
    assert numbers(make_json_payloads(["1e16", "1.005"]), "decimal(18,2)") == [
        None,
        Decimal("1.01"),
    ]


def test_key_lookup_is_case_sensitive_and_top_level_only(numbers):
    texts = [
        '{"N": 1}',
        '{"inner": {"n": 2}}',
        '[{"n": 3}]',
        '{"inner": {"n": 4}, "n": 5}',
        '{"a\\"n": 6, "nn": 7}',
    ]
    assert numbers(texts, "bigint") == [None, None, None, 5, None]


def test_extracts_field_at_end_of_large_payload(numbers):
    payload = {
        **{f"key {index}": index for index in range(5000)},
        "comment": "x" * 100_000,
        "n": "8",
    }
    assert numbers([json.dumps(payload)], "bigint") == [8]


def without_repeated_keys(members):
    return dict(members) if len(dict(members)) == len(members) else None


def reference_parse_bigint(text):
    try:
        value = json.loads(
            text,
            parse_float=Decimal,
            parse_int=Decimal,
            object_pairs_hook=without_repeated_keys,
        )["n"]
    except (ValueError, KeyError, TypeError):
        return None
    is_number = isinstance(value, Decimal) or (
        isinstance(value, str) and re.fullmatch(r"-?[0-9]+(\.[0-9]+)?", value)
    )
    return (
        int(Decimal(value).to_integral_value(ROUND_HALF_UP))
        if is_number and abs(Decimal(value)) < 2**63
        else None
    )


def test_fuzzed_payloads_match_python_reference_parser(numbers):
    # Synthetic payloads, each deliberately corrupted by one or two random character edits.
    valid_payloads = [
        '{"a": "x", "n": "12.5", "b": null}',
        '{"n":-3.5,"a":true}',
        '{"a": 0, "n": 7}',
    ]
    rng = random.Random(3)
    texts = ['{"a": 1, "n": 2, "a": 3}']
    for _ in range(3000):
        chars = list(rng.choice(valid_payloads))
        for _ in range(rng.randint(1, 2)):
            index = rng.randrange(len(chars) + 1)
            chars[index : index + rng.randint(0, 1)] = rng.choice(
                ["", *'{}[]":,. \t\n\\-+0en']
            )
        texts.append("".join(chars))
    assert dict(zip(texts, numbers(texts, "bigint"))) == {
        text: reference_parse_bigint(text) for text in texts
    }


def test_json_types(spark):
    expected = {
        '"1"': "string",
        "1": "number",
        "1.5": "number",
        "1e5": "number",
        "false": "boolean",
        "null": "null",
        '[1, "a"]': "array",
        '{"a(": 1.5}': "object",
    }
    assert read(
        spark,
        make_json_payloads(expected),
        json_type(get_payload_field("payload", "n")),
    ) == list(expected.values())

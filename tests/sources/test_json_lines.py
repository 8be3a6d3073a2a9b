import gzip
import json

import pytest

from tablepulse.sources.json_lines import parse_activity_lines, read_activity_lines
from tests.compare import assert_rows
from tests.samples import at, table


def parse(spark, lines):
    return parse_activity_lines(table(spark, zip(lines), "raw_line string"))


def test_blank_lines_are_skipped(spark):
    assert parse(spark, [None, "", "  ", "\t", " "]).isEmpty()


def test_each_line_must_be_a_single_json_object(spark):
    # Synthetic, deliberately malformed lines.
    lines = [
        '{"user_id": 1',
        '{"user_id": 1} x',
        '{"user_id": 1}{"user_id": 2}',
        '[{"user_id": 1}]',
        "null",
        "5",
        "oops",
    ]
    assert_rows(
        parse(spark, lines).select("status", "user_id"),
        [("bad_json", None)] * len(lines),
    )


def test_timestamps_must_be_valid_and_in_iso_format(spark):
    valid = [
        "2024-02-29",
        "2024-03-10 02:30:00",
        "2024-01-05T18:44:24.305",
        "2024-01-05 18:44:24.123456",
        None,
    ]
    invalid = [
        "2023-02-29",
        "2024-01-05 24:00:00",
        "2024-01-05 18:44",
        "2024-01-05 18:44:24.1234567",
        "17/05/2024 10:11",
    ]
    invalid += [
        "2024-01-05 18:44:24Z",
        "2024-01-05 23:59:60",
        "2024-1-5",
        " 2024-01-05",
        "",
        20240105,
        {},
    ]
    parsed_df = parse(
        spark, [json.dumps({"activity_timestamp": ts}) for ts in valid + invalid]
    )
    expected = [("loaded", at(ts)) for ts in valid] + [("bad_timestamp", None)] * len(
        invalid
    )
    assert_rows(parsed_df.select("status", "activity_timestamp"), expected)


def test_non_string_values_in_string_columns_become_json_text(spark):
    lines = [
        '{"user_id": 17, "activity_type": true, "product_id": [1,"a"], "activity_details": {}, "other": 1}',
        '{"user_id": " 17 ", "Activity_Type": "login", "product_id": null, "activity_details": null}',
        '{"user_id": 17.0, "activity_type": 2.5, "product_id": {"b":1,"a":2}, "activity_details": "text"}',
    ]
    parsed_df = parse(spark, lines).selectExpr(
        "user_id", "activity_type", "product_id", "activity_details IS NOT NULL"
    )
    assert_rows(
        parsed_df,
        [
            ("17", "true", '[1,"a"]', True),
            (" 17 ", None, None, False),
            ("17.0", "2.5", '{"b":1,"a":2}', True),
        ],
    )


@pytest.mark.parametrize("name", ["plain.jsonl", "week 1+2 100%.jsonl"])
def test_lines_include_source_file_name(spark, tmp_path, name):
    (tmp_path / name).write_text('{"user_id": "whole"}\r\n\r\n')
    (tmp_path / "old.jsonl.gz").write_bytes(gzip.compress(b'{"user_id": "zipped"}'))
    parts_df = table(
        spark, [(name, '{"user_id": "part"}')], "file_name string, line string"
    )
    parts_df.write.partitionBy("file_name").text(str(tmp_path / "parts"))
    lines_df = read_activity_lines(spark, str(tmp_path)).select("file_name", "user_id")
    assert_rows(lines_df, [(name, "whole"), (name, "part"), ("old.jsonl.gz", "zipped")])


def test_numeric_literals_preserve_original_formatting(spark):
    literals = [
        "10000001.0",
        "1.10",
        "1e3",
        "12345678901234567890.5",
        "-1E-2",
        '[1.10,"2 \\"3",{"4":1e3}]',
    ]
    lines = [
        f'{{"note 1": "a \\" 2.50", "nested": {{"user_id": 9.90}}, "user_id": {text} }}'
        for text in literals
    ]
    assert_rows(parse(spark, lines).select("user_id"), zip(literals))


def test_reads_hidden_exports_and_skips_marker_and_temporary_files(spark, tmp_path):
    exports = ["a.jsonl", "_b.jsonl", ".c.jsonl", "2024/_b.jsonl"]
    for name in [*exports, "_SUCCESS", "_temporary/0/_d.jsonl"]:
        (tmp_path / name).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / name).write_text(json.dumps({"user_id": name}))
    lines_df = read_activity_lines(spark, str(tmp_path)).select("file_name", "user_id")
    assert_rows(lines_df, [(name.split("/")[-1], name) for name in exports])

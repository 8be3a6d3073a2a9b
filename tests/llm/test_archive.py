import base64
import gzip
import hashlib
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from tablepulse.llm import archive
from tablepulse.llm.archive import read_archive, read_deduplicated, write_archive
from tablepulse.llm.warc import (
    read_warc_files,
    build_response_records,
    write_warc_files,
)
from tests.compare import collect_sorted_rows
from tests.llm.corpus import table

PAGES = [
    (5, "http://a.example/5", "<p>same</p>"),
    (2, "http://a.example/2", "<p>same</p>"),
    (2, "http://a.example/2", "<p>same</p>"),
    (None, "http://a.example/none", "<p>same</p>"),
    (7, None, None),
    (8, "", ""),
    (9, "http://a.example/é x\r\nWARC-Type: forged", "naïve 😀\r\n\r\nWARC/1.1\r\n"),
    (10, "http://a.example/long", "word " * 400_000),
]


def make_response_records(spark, pages=PAGES):
    return build_response_records(
        table(spark, pages, "page_id long, url string, html string"),
        datetime(2024, 6, 22),
    )


def parse_warc_headers(head):
    warc_headers, http_headers = head.decode().split("\r\n\r\n", 1)
    return (
        dict(line.split(": ", 1) for line in warc_headers.split("\r\n")[1:]),
        http_headers,
    )


def test_archive_round_trips_records_and_deduplicates_payloads(
    spark, tmp_path, both_paths
):
    write_archive(make_response_records(spark), str(tmp_path))
    restored = collect_sorted_rows(read_archive(spark, str(tmp_path)))
    assert [row[:3] for row in restored] == collect_sorted_rows(
        make_response_records(spark)
    )
    assert [
        (key, record_type, refers_to) for key, _, _, record_type, refers_to in restored
    ] == [
        (2, "response", None),
        (2, "revisit", 2),
        (5, "revisit", 2),
        (7, "response", None),
        (8, "revisit", 7),
        (9, "response", None),
        (10, "response", None),
        (None, "revisit", 2),
    ]
    assert spark.read.parquet(f"{tmp_path}/payloads").count() == 4


def test_headers_have_correct_content_length_and_digest(spark):
    for _, head, payload in make_response_records(spark).collect():
        warc_headers, http_headers = parse_warc_headers(head)
        assert (
            warc_headers["WARC-Type"] == "response"
            and warc_headers["WARC-Date"] == "2024-06-22T00:00:00Z"
        )
        assert int(warc_headers["Content-Length"]) == len(http_headers) + len(payload)
        assert (
            warc_headers["WARC-Payload-Digest"]
            == "sha1:" + base64.b32encode(hashlib.sha1(payload).digest()).decode()
        )


def test_exported_revisit_records_reference_original_response(spark, tmp_path):
    request_head = b"WARC/1.1\r\nWARC-Type: request\r\nContent-Length: 0\r\n\r\n"
    responses_df = make_response_records(
        spark,
        [
            (1, "http://a.example/é", "same"),
            (2, "http://a.example/ü", "same"),
            (3, "u", None),
        ],
    )
    write_archive(
        responses_df.union(
            spark.range(4, 5).select("id", F.lit(request_head), F.lit(b""))
        ),
        f"{tmp_path}/archive",
    )
    sorted_df = (
        read_deduplicated(spark, f"{tmp_path}/archive")
        .repartition(1)
        .sortWithinPartitions("key")
    )
    write_warc_files(sorted_df, f"{tmp_path}/out")
    first, revisit, *remaining = [
        row[1:]
        for row in collect_sorted_rows(read_warc_files(spark, f"{tmp_path}/out"))
    ]
    original_records = [row[1:] for row in collect_sorted_rows(responses_df)]
    assert [first, *remaining] == [
        original_records[0],
        original_records[2],
        (request_head, b""),
    ]

    (response_headers, _), (duplicate_headers, http_headers) = parse_warc_headers(
        original_records[0][0]
    ), parse_warc_headers(original_records[1][0])
    header_overrides = {
        "WARC-Type": "revisit",
        "WARC-Profile": "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest",
        "WARC-Refers-To": response_headers["WARC-Record-ID"],
        "WARC-Refers-To-Target-URI": "http://a.example/é",
        "WARC-Refers-To-Date": response_headers["WARC-Date"],
        "Content-Length": str(len(http_headers)),
    }
    assert (*parse_warc_headers(revisit[0]), revisit[1]) == (
        duplicate_headers | header_overrides,
        http_headers,
        b"",
    )


def test_read_fails_on_corrupted_payload(spark, tmp_path):
    write_archive(make_response_records(spark, PAGES[:1]), f"{tmp_path}/sound")
    spark.read.parquet(f"{tmp_path}/sound/heads").write.parquet(
        f"{tmp_path}/altered/heads"
    )
    corrupted_df = spark.read.parquet(f"{tmp_path}/sound/payloads").withColumn(
        "payload", F.lit(b"<p>other</p>")
    )
    corrupted_df.write.parquet(f"{tmp_path}/altered/payloads")
    with pytest.raises(Exception, match="no intact payload"):
        read_archive(spark, f"{tmp_path}/altered").collect()


def test_write_fails_on_content_address_collision(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(archive, "_address", lambda payload: F.substring(payload, 1, 1))
    with pytest.raises(RuntimeError, match="share an address"):
        write_archive(
            make_response_records(spark, [(1, "u", "<a>"), (2, "u", "<b>")]),
            str(tmp_path),
        )


def test_empty_input_produces_empty_archive(spark, tmp_path):
    write_archive(make_response_records(spark, []), str(tmp_path))
    assert read_archive(spark, str(tmp_path)).collect() == []


def test_external_warc_files_round_trip_unchanged(spark, tmp_path):
    binary_response = (
        b"HTTP/1.0 200 OK\nX-Odd:  spacing \n\n" + bytes(range(256)) + b"\r\n\r\n"
    )
    original_records = [
        b"WARC/1.0\r\nWARC-Type: warcinfo\r\ncontent-length: 4\r\n\r\nx\r\n\n\r\n\r\n",
        b"WARC/1.0\r\nContent-Type: application/http\r\nContent-Length: %d\r\n\r\n%b\r\n\r\n"
        % (len(binary_response), binary_response),
    ]
    (tmp_path / "crawl.warc.gz").write_bytes(
        b"".join(map(gzip.compress, original_records * 2))
    )
    write_archive(
        read_warc_files(spark, str(tmp_path / "crawl.warc.gz")), f"{tmp_path}/archive"
    )
    restored_df = (
        read_archive(spark, f"{tmp_path}/archive")
        .coalesce(1)
        .sortWithinPartitions("key")
    )
    write_warc_files(restored_df, f"{tmp_path}/out")
    [output_file] = (tmp_path / "out").glob("part-*.gz")
    assert gzip.decompress(output_file.read_bytes()) == b"".join(original_records * 2)
    assert collect_sorted_rows(restored_df, "key.position", "refers_to.position") == [
        (0, None),
        (1, None),
        (2, 0),
        (3, 1),
    ]


def test_read_fails_on_truncated_file(spark, tmp_path):
    # Synthetic record, deliberately truncated.
    (tmp_path / "cut.warc").write_bytes(
        b"WARC/1.1\r\nContent-Length: 40\r\n\r\ntoo short"
    )
    with pytest.raises(Exception, match="does not end where its header says"):
        read_warc_files(spark, str(tmp_path)).collect()

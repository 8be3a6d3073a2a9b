"""Build, read and write WARC records (ISO 28500) as DataFrames.

A records DataFrame has a sort ``key``, a ``head`` with the raw bytes of the WARC header and the HTTP header (if any),
and the ``payload``. A serialized record consists of its head, its payload and two CRLFs.
"""

from __future__ import annotations

import gzip
import io
import re
from collections.abc import Iterator
from datetime import UTC, datetime
from typing import BinaryIO

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablepulse.functions.columns import column
from tablepulse.llm.expressions import text_or_empty
from tablepulse.llm.tasks import CHUNK_BYTES, map_batches

RECORD_END = "\r\n\r\n"

_HTTP_HEAD = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
_WARC_HEAD = (
    "WARC/1.1\r\nWARC-Type: response\r\nWARC-Record-ID: <urn:uuid:%s>\r\nWARC-Date: %s\r\nWARC-Target-URI: %s\r\n"
    "WARC-Payload-Digest: sha1:%s\r\nContent-Type: application/http; msgtype=response\r\nContent-Length: %d\r\n\r\n"
)
# The base32 alphabets used by Spark's ``conv`` and by RFC 4648.
_CONV_DIGITS = "0123456789ABCDEFGHIJKLMNOPQRSTUV"
_BASE32_DIGITS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"
_GZIP_MAGIC = b"\x1f\x8b"
# The standard profile URI for identical-payload revisits, and the revisit fields that reference the original record.
_REVISIT_PROFILE = "http://netpreserve.org/warc/%s/revisit/identical-payload-digest"
_REFERENCES = {
    "WARC-Refers-To": "WARC-Record-ID",
    "WARC-Refers-To-Target-URI": "WARC-Target-URI",
    "WARC-Refers-To-Date": "WARC-Date",
}
# A single-byte charset, so arbitrary header bytes round-trip losslessly when edited as text.
_BYTE_CHARSET = "ISO-8859-1"


def sha1_base32(payload: Column) -> Column:
    """Return the SHA-1 of ``payload`` in uppercase base32, the format used for WARC digests."""
    digest = F.sha1(payload)
    groups = [
        F.lpad(F.conv(F.substring(digest, start, 10), 16, 32), 8, "0")
        for start in range(1, 40, 10)
    ]
    return F.translate(F.concat(*groups), _CONV_DIGITS, _BASE32_DIGITS)


def build_response_records(
    pages: DataFrame,
    fetched_at: datetime,
    id_col: str = "page_id",
    url_col: str = "url",
    html_col: str = "html",
) -> DataFrame:
    """Build one response record per row, keyed by its id, with the UTF-8 encoded HTML as the payload.

    Null HTML becomes an empty payload, and a null or empty URL becomes ``about:blank``. Line breaks and spaces in URLs
    are percent-encoded to prevent header injection. The record id is a hash of the row, so duplicate rows produce
    identical records. A timezone-naive ``fetched_at`` is treated as UTC. Other columns are ignored.
    """
    url = F.coalesce(F.nullif(text_or_empty(url_col), F.lit("")), F.lit("about:blank"))
    for character in "\r\n ":
        url = F.replace(url, F.lit(character), F.lit(f"%{ord(character):02X}"))
    df = pages.select(column(id_col), url, text_or_empty(html_col).cast("binary")).toDF(
        "key", "url", "payload"
    )
    df = df.withColumns(
        {
            "digest": sha1_base32(F.col("payload")),
            "http": F.format_string(_HTTP_HEAD, F.octet_length("payload")),
        }
    )
    date = F.lit(
        f"{fetched_at.astimezone(UTC) if fetched_at.tzinfo else fetched_at:%Y-%m-%dT%H:%M:%SZ}"
    )
    row_hash = F.md5(
        F.concat_ws(" ", F.col("key").cast("string"), "url", "digest", date)
    )
    record_id = F.regexp_replace(
        row_hash, "(.{8})(.{4}).(.{3}).(.{3})(.{12})", "$1-$2-3$3-8$4-$5"
    )
    content_length = F.octet_length("http").cast("bigint") + F.octet_length("payload")
    head = F.concat(
        F.format_string(_WARC_HEAD, record_id, date, "url", "digest", content_length),
        "http",
    )
    return df.select("key", head.cast("binary").alias("head"), "payload")


def get_header_field(head: Column, name: str) -> Column:
    """Return a WARC header field's value decoded as ISO-8859-1, or null if it is missing or empty."""
    return F.nullif(
        F.regexp_extract(
            _extract_warc_header(head), rf"(?i)\r\n{name}:[ \t]*([^\r]*)", 1
        ),
        F.lit(""),
    )


def build_revisit_head(head: Column, original_head: Column) -> Column:
    """Rewrite a response head as a revisit of the record with ``original_head``, which has the same payload.

    The revisit keeps its HTTP header and carries no payload. Returns null unless both records are responses with a
    payload digest.
    """
    warc_header = _extract_warc_header(head)
    http_header = F.substr(head, F.length(warc_header) + len(RECORD_END) + 1)
    fields = {
        "WARC-Type": F.lit("revisit"),
        "WARC-Profile": F.format_string(
            _REVISIT_PROFILE, F.regexp_extract(warc_header, "^WARC/([0-9.]+)", 1)
        ),
        **{
            name: get_header_field(original_head, source)
            for name, source in _REFERENCES.items()
        },
        "Content-Length": F.octet_length(http_header).cast("string"),
    }
    base_header = F.regexp_replace(
        warc_header, rf"(?i)\r\n({'|'.join(fields)}|WARC-Block-Digest):[^\r]*", ""
    )
    lines = F.concat_ws(
        "\r\n",
        base_header,
        *[F.concat(F.lit(f"{name}: "), value) for name, value in fields.items()],
    )
    revisit_head = F.concat(
        F.encode(F.concat(lines, F.lit(RECORD_END)), _BYTE_CHARSET), http_header
    )
    return F.when(
        _is_response_with_digest(head) & _is_response_with_digest(original_head),
        revisit_head,
    )


def write_warc_files(records: DataFrame, path: str, compression: str = "gzip") -> None:
    """Write one WARC file per partition to a new directory. Compression is per file; pass ``none`` to disable it."""
    raw_record = F.concat("head", "payload").cast("string")
    records.select(raw_record).write.text(
        path, compression=compression, lineSep=RECORD_END
    )


def read_warc_files(spark: SparkSession, path: str) -> DataFrame:
    """Read records from plain or gzipped WARC files, keyed by a struct of ``file`` and ``position`` in that file.

    Each task holds one raw file in memory and decompresses it record by record. A corrupt file fails the job.
    """

    def parse_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, buffered_bytes = [], 0
        for file, content in (row for batch in batches for row in zip(*batch.columns)):
            for position, (head, payload) in enumerate(
                parse_records(_open_decompressed(content.as_buffer()))
            ):
                rows.append(
                    {
                        "key": {"file": file.as_py(), "position": position},
                        "head": head,
                        "payload": payload,
                    }
                )
                buffered_bytes += len(head) + len(payload)
                if buffered_bytes >= CHUNK_BYTES:
                    yield pa.RecordBatch.from_pylist(rows)
                    rows, buffered_bytes = [], 0
        if rows:
            yield pa.RecordBatch.from_pylist(rows)

    files = spark.read.format("binaryFile").load(path).select("path", "content")
    return map_batches(
        files,
        parse_files,
        "key struct<file:string,position:bigint>, head binary, payload binary",
    )


def parse_records(stream: BinaryIO) -> Iterator[tuple[bytes, bytes]]:
    """Yield ``(head, payload)`` for each record in an uncompressed stream."""
    while version := stream.readline():
        lines = [version]
        while version.startswith(b"WARC/") and lines[-1] not in (b"\r\n", b""):
            lines.append(stream.readline())
        header = b"".join(lines)
        length_match = re.search(rb"\ncontent-length:\s*(\d+)", header, re.IGNORECASE)
        if not length_match:
            raise ValueError(
                f"not a WARC header with a Content-Length: {header[:200]!r}"
            )
        block = stream.read(int(length_match[1]))
        if stream.read(len(RECORD_END)) != RECORD_END.encode():
            raise ValueError(
                f"a WARC record does not end where its header says: {header[:200]!r}"
            )
        http_header_length = 0
        if re.search(rb"\ncontent-type:\s*application/http", header, re.IGNORECASE):
            blank_line = re.search(rb"\n\r?\n", block)
            http_header_length = blank_line.end() if blank_line else len(block)
        yield header + block[:http_header_length], block[http_header_length:]


def _extract_warc_header(head: Column) -> Column:
    return F.substring_index(F.decode(head, _BYTE_CHARSET), RECORD_END, 1)


def _is_response_with_digest(head: Column) -> Column:
    return (get_header_field(head, "WARC-Type") == "response") & get_header_field(
        head, "WARC-Payload-Digest"
    ).isNotNull()


def _open_decompressed(content: pa.Buffer) -> BinaryIO:
    stream = io.BufferedReader(pa.BufferReader(content))
    return (
        gzip.open(stream)
        if stream.peek(len(_GZIP_MAGIC)).startswith(_GZIP_MAGIC)
        else stream
    )

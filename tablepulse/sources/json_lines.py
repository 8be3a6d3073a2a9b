"""Read activity exports in JSON Lines format: one object per line, keyed by the log's column names."""

from __future__ import annotations

import re
from collections.abc import Iterator
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, TimestampNTZType, VariantType

from tablepulse.functions.columns import evaluated_once
from tablepulse.functions.payload import get_payload_field, with_parsed_json
from tablepulse.runtime import hadoop_path, create_scratch_dir
from tablepulse.sources.activity import LOG_SCHEMA

LOADED = "loaded"
BAD_JSON = "bad_json"
BAD_TIMESTAMP = "bad_timestamp"

_FILE_NAME_PARTITION_PREFIX = "file_name="
_TIMESTAMP_PATTERN = (
    r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}([ T][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?)?\z"
)
# Non-data files written by Spark and Hadoop: commit markers, checksums and in-progress writes.
_METADATA_FILE_PATTERN = re.compile(
    r"_SUCCESS|_temporary|_spark_metadata|_(committed|started)_\d+|\..*\.crc|.*\._COPYING_"
)
_NEXT_JSON_NUMBER_PATTERN = (
    r'\G((?:"(?:[^"\\]++|\\.)*+"|[^"0-9-]++)*+)(-?[0-9][0-9.eE+-]*+)'
)


def read_activity_lines(spark: SparkSession, input_dir: str) -> DataFrame:
    """Recursively read and validate the files in ``input_dir``; see ``parse_activity_lines``.

    Files are read as text because Spark's JSON reader discards the raw text of lines it can parse, so a line
    with an invalid date could not be quarantined verbatim. Large files are still splittable.
    """
    lines_df = spark.read.text(input_dir, recursiveFileLookup=True).select(
        _source_file_name(), "value"
    )
    if hidden_files := list(_find_hidden_files(spark, input_dir)):
        staged_df = spark.read.text(_stage_hidden_files(spark, hidden_files))
        lines_df = lines_df.union(
            staged_df.select(
                F.regexp_replace(_source_file_name(), "^[0-9]+-", ""), "value"
            )
        )
    return parse_activity_lines(lines_df.toDF("file_name", "raw_line"))


def _find_hidden_files(spark: SparkSession, input_dir: str) -> Iterator[Any]:
    """Yield data files whose names start with an underscore or a dot, which Spark's readers silently skip."""
    depth = 0
    file_system, _ = hadoop_path(spark, input_dir)
    while file_system.globStatus(
        hadoop_path(spark, level_glob := input_dir + "/*" * depth)[1]
    ):
        depth += 1
        for status in (
            file_system.globStatus(hadoop_path(spark, f"{level_glob}/[_.]*")[1]) or []
        ):
            relative_parts = status.getPath().toString().split("/")[-depth:]
            if status.isFile() and not any(
                map(_METADATA_FILE_PATTERN.fullmatch, relative_parts)
            ):
                yield status.getPath()


def _stage_hidden_files(spark: SparkSession, files: list[Any]) -> str:
    """Copy each file to a scratch directory as ``<index>-<name>`` and return the directory."""
    staging_dir = create_scratch_dir(spark, "exports")
    conf = spark._jsc.hadoopConfiguration()
    for index, file in enumerate(files):
        target = hadoop_path(spark, f"{staging_dir}/{index}-{file.getName()}")
        spark._jvm.org.apache.hadoop.fs.FileUtil.copy(
            file.getFileSystem(conf), file, *target, False, conf
        )
    return staging_dir


def _source_file_name() -> Column:
    """Return the source file name, or the partition value for part files in a ``file_name=<name>`` directory."""
    path = F.col("_metadata.file_path")
    parent_dir = _url_decode(
        F.substring_index(F.substring_index(path, "/", -2), "/", 1)
    )
    partition_value = _url_decode(
        F.substr(parent_dir, F.lit(len(_FILE_NAME_PARTITION_PREFIX) + 1))
    )
    base_name = _url_decode(F.substring_index(path, "/", -1))
    return F.when(
        parent_dir.startswith(_FILE_NAME_PARTITION_PREFIX), partition_value
    ).otherwise(base_name)


def _url_decode(path_part: Column) -> Column:
    decoded = F.url_decode(F.replace(path_part, F.lit("+"), F.lit("%2B")))
    return F.when(path_part.contains("%"), decoded).otherwise(path_part)


def parse_activity_lines(lines_df: DataFrame) -> DataFrame:
    """Parse each non-blank ``raw_line`` into a ``status`` and the log schema's columns.

    The status is ``bad_json`` unless the line is a single complete JSON object, and ``bad_timestamp`` if it has an
    invalid or non-ISO timestamp. Log columns are null in both cases. Missing keys are null; unknown keys are ignored.
    """
    non_blank_df = lines_df.filter(F.col("raw_line").rlike(r"(?U)\S"))
    parsed_df = evaluated_once(
        with_parsed_json(non_blank_df, "raw_line", "record"), "record"
    )
    ts_field = LOG_SCHEMA["activity_timestamp"]
    status = (
        F.when(
            F.col("record").isNull() | ~F.col("raw_line").rlike(r"\A\s*\{"), BAD_JSON
        )
        .when(
            get_payload_field("record", ts_field.name, "string").isNotNull()
            & _extract_field(ts_field).isNull(),
            BAD_TIMESTAMP,
        )
        .otherwise(LOADED)
    )
    log_cols = [
        F.when(F.col("status") == LOADED, _extract_field(field)).alias(field.name)
        for field in LOG_SCHEMA
    ]
    return parsed_df.withColumn("status", status).select(
        *lines_df.columns, "status", *log_cols
    )


def _extract_field(field: StructField) -> Column:
    if isinstance(field.dataType, VariantType):
        variant = get_payload_field("record", field.name)
        return F.when(~F.is_variant_null(variant), variant)
    text = get_payload_field("record", field.name, "string")
    if isinstance(field.dataType, TimestampNTZType):
        return F.when(text.rlike(_TIMESTAMP_PATTERN), text.try_cast("timestamp_ntz"))
    # Casting a variant to string renders 17.0 as 17 and sorts object keys, so extract such values from the raw line.
    is_string_or_int = F.schema_of_variant(
        get_payload_field("record", field.name)
    ).isin("STRING", "BIGINT")
    return F.when(is_string_or_int, text).when(
        text.isNotNull(), _extract_json_text(field.name)
    )


def _extract_json_text(key: str) -> Column:
    """Extract a value's JSON text, temporarily quoting numbers so the parser does not reformat them as doubles."""
    marker = F.concat(F.lit("#"), F.md5("raw_line"))
    quoted = F.regexp_replace(
        "raw_line",
        F.lit(_NEXT_JSON_NUMBER_PATTERN),
        F.format_string('$1"%s$2%s"', marker, marker),
    )
    return F.regexp_replace(
        F.get_json_object(quoted, f"$.{key}"),
        F.concat(F.lit('"?'), marker, F.lit('"?')),
        F.lit(""),
    )

"""Helpers for applying Python functions to texts and groups of rows with bounded memory usage."""

from __future__ import annotations

import itertools
import string
from collections.abc import Callable, Iterable, Iterator, Mapping

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from tablepulse.runtime import get_shuffle_partitions

CHUNK_BYTES = 2**20
_ROW_OVERHEAD_BYTES = 256
_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = 2**22

_SEPARATORS = bytes(code for code in range(128) if not chr(code).isalnum())
_NORMALIZATION_TABLE = bytes.maketrans(
    string.ascii_uppercase.encode() + _SEPARATORS,
    string.ascii_lowercase.encode() + b" " * len(_SEPARATORS),
)


def split_words(text: str) -> list[bytes]:
    """Return the words matching ``expressions.WORD_PATTERN`` as UTF-8 bytes, with ASCII letters lowercased."""
    return text.encode().translate(_NORMALIZATION_TABLE).split()


def map_batches(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]],
    schema: StructType | str,
) -> DataFrame:
    """Run ``mapInArrow`` with a batch size suited to rows that contain full texts.

    Spark's default batch can reach 64 MB, with several off-heap copies across the JVM and Python. The limit is only
    configurable per session, so this lowers it unless it is already set. The batch size does not affect results.
    """
    if df.sparkSession.conf.get(_BATCH_BYTES_SETTING, None) is None:
        df.sparkSession.conf.set(_BATCH_BYTES_SETTING, _BATCH_BYTES)
    return df.mapInArrow(func, schema)


def iter_text_chunks(
    batches: Iterable[pa.RecordBatch], chunk_bytes: int = CHUNK_BYTES
) -> Iterator[tuple[pa.RecordBatch, list[str]]]:
    """Split batches at row boundaries into chunks of about ``chunk_bytes`` and decode the last column as UTF-8.

    Invalid UTF-8 bytes become the Unicode replacement character.
    """
    for batch in batches:
        row_sizes = (
            pc.binary_length(batch.columns[-1]).to_numpy().astype(np.int64)
            + _ROW_OVERHEAD_BYTES
        )
        for start, end in _find_run_bounds(row_sizes.cumsum() // chunk_bytes):
            chunk = batch.slice(start, end - start)
            yield chunk, [
                raw.decode(errors="replace") for raw in chunk.columns[-1].to_pylist()
            ]


def map_texts(
    df: DataFrame,
    passthrough_cols: Mapping[str, Column],
    text: Column,
    func: Callable[[list[str]], Iterable[tuple]],
    schema: str,
) -> DataFrame:
    """Map each row to ``passthrough_cols`` followed by the tuple that ``func`` returns for its non-null text."""
    input_df = df.select(
        *[col.alias(name) for name, col in passthrough_cols.items()],
        text.cast("binary").alias("_text"),
    )
    result_schema = StructType.fromDDL(schema)
    result_type = to_arrow_type(result_schema)
    output_schema = StructType([*input_df.schema.fields[:-1], *result_schema])

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk, texts in iter_text_chunks(batches):
            results = pa.array(list(func(texts)), result_type)
            yield pa.record_batch(
                [*chunk.columns[:-1], *results.flatten()], names=output_schema.names
            )

    return map_batches(input_df, process_batches, output_schema)


def map_tiles(
    df: DataFrame,
    func: Callable[[pa.Table], Mapping[str, np.ndarray]],
    schema: str,
    batch_rows: int = 10_000,
) -> DataFrame:
    """Group rows by ``tile``, a struct of integers, and apply ``func`` to each group. Callers must bound tile size.

    Unlike ``applyInArrow``, this batches many small tiles into a single round trip to Python.
    """

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        results, row_count = [], 0
        for _, tile_batches in itertools.groupby(
            _split_batches_by_tile(batches), key=lambda item: item[0]
        ):
            results.append(
                func(pa.Table.from_batches([batch for _, batch in tile_batches]))
            )
            row_count += 1 + len(next(iter(results[-1].values())))
            if row_count >= batch_rows:
                yield _concat_results(results)
                results, row_count = [], 0
        if results:
            yield _concat_results(results)

    # Tiles are cheap to shuffle but expensive to process, so their partitions must not be coalesced by size.
    partitioned_df = df.repartition(get_shuffle_partitions(df.sparkSession), "tile")
    sorted_df = partitioned_df.sortWithinPartitions(
        *[f"tile.{name}" for name in df.schema["tile"].dataType.names]
    )
    return map_batches(sorted_df, process_batches, schema)


def _split_batches_by_tile(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[list[int], pa.RecordBatch]]:
    for batch in batches:
        keys = np.column_stack([field.to_numpy() for field in batch["tile"].flatten()])
        for start, end in _find_run_bounds(keys):
            yield keys[start].tolist(), batch.slice(start, end - start)


def _find_run_bounds(keys: np.ndarray) -> Iterable[tuple[int, int]]:
    """Return the start and exclusive end of each run of consecutive equal values or rows."""
    if not len(keys):
        return []
    rows = keys.reshape(len(keys), -1)
    boundaries = np.flatnonzero((rows[1:] != rows[:-1]).any(axis=1)) + 1
    return itertools.pairwise([0, *boundaries.tolist(), len(keys)])


def _concat_results(results: list[Mapping[str, np.ndarray]]) -> pa.RecordBatch:
    return pa.record_batch(
        {
            name: np.concatenate([result[name] for result in results])
            for name in results[0]
        }
    )

"""Detect benchmark contamination in training documents using winnowing (Schleimer et al., 2003) in pure Spark SQL.

The fingerprint of a window of words is its minimum k-gram hash. Identical windows have identical fingerprints, so
joining on them produces no false negatives. Adjacent windows usually share a fingerprint, so only a third of a
document's positions enter the join. Each fingerprint match is then expanded to the candidate windows that selected
it, which are verified by exact word comparison.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablepulse.functions.columns import column
from tablepulse.llm.expressions import (
    WORD_PATTERN,
    ascii_lower,
    let,
    index_range,
    text_digest,
    text_or_empty,
    unpack_row,
    pack_row,
    split_words,
)
from tablepulse.operators.joins import Lookup

WINDOW_WORDS = 10
_WINDOWS_PER_CHUNK = 256


def find_contamination(
    docs_df: DataFrame,
    benchmark_df: DataFrame,
    window_words: int = WINDOW_WORDS,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return ``doc_id, n_words, n_hit, spans, item_ids`` for every row, given a benchmark of ``item_id, text``.

    A window is ``window_words`` consecutive words of a benchmark item, or all of a shorter item, ASCII-lowercased.
    A document word is a hit if it falls within a matching window. ``spans`` lists the maximal runs of hits as
    half-open ``[start, end)`` ranges, and ``item_ids`` lists the distinct items with a matching window.

    Null text has no words. Document ids are passed through, so they may be null or duplicated. Items with a null id
    produce hits but are not listed, and duplicate items count once. Other columns are ignored.
    """
    text = text_or_empty(text_col)
    n_words = F.regexp_count(text, F.lit(WORD_PATTERN)).cast("bigint")
    word_counts_df = docs_df.select(column(id_col), n_words, text_digest(text)).toDF(
        "doc_id", "n_words", "digest"
    )
    contaminated = _find_contaminated_texts(
        docs_df.select(text.alias("text")), benchmark_df, window_words
    )
    return contaminated.attach(word_counts_df, ["digest"], "left").select(
        "doc_id",
        "n_words",
        F.coalesce("n_hit", F.lit(0)).alias("n_hit"),
        F.coalesce("spans", F.array()).alias("spans"),
        F.coalesce("item_ids", F.array()).alias("item_ids"),
    )


def drop_contaminated(
    docs_df: DataFrame,
    benchmark_df: DataFrame,
    window_words: int = WINDOW_WORDS,
    text_col: str = "text",
) -> DataFrame:
    """Drop rows that match the benchmark as defined by ``find_contamination``, preserving all columns."""
    text = text_or_empty(text_col)
    contaminated = _find_contaminated_texts(
        docs_df.select(text.alias("text")), benchmark_df, window_words
    )
    return unpack_row(
        contaminated.attach(
            pack_row(docs_df, digest=text_digest(text)), ["digest"], "left_anti"
        )
    )


def winnow(
    texts_df: DataFrame, window_words: int, short_lengths: Sequence[int] = ()
) -> DataFrame:
    """Explode ``text`` into ``fingerprint`` rows, each with the ``start`` of the first window that selects it.

    Ties go to the leftmost k-gram. ``lasts`` is the number of k-grams per window, which bounds how many windows can
    share a selection. Windows of ``short_lengths`` are hashed as a single k-gram. ``length`` is the window length.
    """
    num_kgrams = math.ceil(window_words / 2)
    window_specs = [
        (window_words, num_kgrams),
        *((length, 1) for length in short_lengths),
    ]
    # Uppercasing preserves every match that ASCII lowercasing finds, and is much faster in Spark.
    word_hashes = F.transform(
        split_words(F.upper("text")), lambda word: F.xxhash64(word)
    )
    chunks = let(
        word_hashes,
        lambda words: F.concat(
            *[_chunk_kgram_hashes(words, *spec) for spec in window_specs]
        ),
    )
    other_cols = [name for name in texts_df.columns if name != "text"]
    kgrams_df = texts_df.select(*other_cols, F.inline(chunks)).select(
        "*", F.posexplode("grams").alias("at", "first_gram")
    )

    pos = F.col("at")
    is_single_kgram = F.col("lasts") == 1
    outgoing_hash = F.get("grams", pos - 1)
    incoming_hash = F.get("grams", pos + F.col("lasts") - 1)
    overlap_min = F.least(
        "first_gram",
        "first_gram",
        *[F.get("grams", pos + i) for i in range(1, num_kgrams - 1)],
    )
    is_new_fingerprint = (
        is_single_kgram
        | (pos == 0)
        | (F.least(outgoing_hash, incoming_hash) <= overlap_min)
    )
    return kgrams_df.filter(incoming_hash.isNotNull() & is_new_fingerprint).select(
        *other_cols,
        F.when(is_single_kgram, incoming_hash)
        .otherwise(F.least(overlap_min, incoming_hash))
        .alias("fingerprint"),
        (F.col("first_window") + pos).alias("start"),
        "length",
        "lasts",
    )


def _chunk_kgram_hashes(words: Column, length: int, num_kgrams: int) -> Column:
    """Hash a text's k-grams in bounded-size chunks so that generated code can run a sliding window over each."""
    num_windows = F.size(words) - (length - 1)

    def build_chunk(chunk_index: Column) -> Column:
        first_window = chunk_index * _WINDOWS_PER_CHUNK
        starts = F.sequence(
            first_window + 1,
            F.least(first_window + _WINDOWS_PER_CHUNK, num_windows) + (num_kgrams - 1),
        )
        kgram_hashes = F.transform(
            starts,
            lambda start: F.xxhash64(F.slice(words, start, length - num_kgrams + 1)),
        )
        window_fields = F.lit(length).alias("length"), F.lit(num_kgrams).alias("lasts")
        return F.struct(
            first_window.alias("first_window"),
            kgram_hashes.alias("grams"),
            *window_fields,
        )

    return F.transform(
        index_range(F.ceil(num_windows / _WINDOWS_PER_CHUNK).cast("int")), build_chunk
    )


def _get_window_text(words: Column, start: Column, length: Column) -> Column:
    return F.array_join(F.slice(words, start + 1, length), " ")


def _build_benchmark_windows(benchmark_df: DataFrame, window_words: int) -> DataFrame:
    """Return each distinct benchmark ``window`` with its ``length`` and ``item_ids``."""

    def build_windows(words: Column) -> Column:
        length = F.least(F.size(words), F.lit(window_words))
        starts = index_range(F.when(length > 0, F.size(words) - length + 1))
        window_texts = F.transform(
            starts, lambda start: _get_window_text(words, start, length)
        )
        return F.transform(
            window_texts,
            lambda text: F.struct(text.alias("window"), length.alias("length")),
        )

    windows_df = benchmark_df.select(
        "item_id",
        F.inline(let(split_words(ascii_lower(text_or_empty("text"))), build_windows)),
    )
    return windows_df.groupBy("window", "length").agg(
        F.collect_set("item_id").alias("item_ids")
    )


def _find_contaminated_texts(
    texts_df: DataFrame, benchmark_df: DataFrame, window_words: int
) -> Lookup:
    """Return a lookup of ``digest, n_hit, spans, item_ids`` for each distinct text containing a benchmark window."""
    if window_words < 1:
        raise ValueError("window_words must be positive")
    windows = Lookup.store(_build_benchmark_windows(benchmark_df, window_words))
    short_lengths = sorted(
        set(windows.frame.agg(F.collect_set("length")).first()[0]) - {window_words}
    )
    fingerprints_df = winnow(
        windows.frame.selectExpr("length AS own", "window AS text"),
        window_words,
        short_lengths,
    )
    fingerprint_lookup = Lookup.store(
        fingerprints_df.filter("own = length").select("fingerprint").distinct()
    )

    texts_df = texts_df.withColumn("digest", text_digest(F.col("text")))
    hits = fingerprint_lookup.attach(
        winnow(texts_df, window_words, short_lengths), ["fingerprint"], "left_semi"
    )
    hits = Lookup.store(
        hits.groupBy("digest").agg(
            F.collect_set(F.struct("start", "length", "lasts")).alias("hits")
        )
    )

    candidates_df = hits.attach(texts_df, ["digest"]).dropDuplicates(["digest"])
    exploded_df = candidates_df.select(
        "digest",
        F.inline(let(split_words(ascii_lower(F.col("text"))), _get_candidate_windows)),
    )
    candidate_windows_df = exploded_df.groupBy("digest", "window").agg(
        F.collect_set("start").alias("starts")
    )
    return Lookup.store(
        _merge_occurrences(windows.attach(candidate_windows_df, ["window"]))
    )


def _get_candidate_windows(words: Column) -> Column:
    def expand_hit(hit: Column) -> Column:
        last_start = F.least(
            hit["start"] + hit["lasts"] - 1, F.size(words) - hit["length"]
        )
        return F.transform(
            F.sequence(hit["start"], last_start),
            lambda start: F.struct(
                _get_window_text(words, start, hit["length"]).alias("window"),
                start.alias("start"),
            ),
        )

    return F.flatten(F.transform("hits", expand_hit))


def _merge_occurrences(matches_df: DataFrame) -> DataFrame:
    """Aggregate window matches per text into a matched word count, merged spans and benchmark item ids."""
    positions = F.flatten(
        F.transform(
            "starts", lambda start: F.sequence(start, start + F.col("length") - 1)
        )
    )
    per_text_df = matches_df.groupBy("digest").agg(
        F.sort_array(F.array_distinct(F.flatten(F.collect_list(positions)))).alias(
            "hit"
        ),
        F.sort_array(F.array_distinct(F.flatten(F.collect_set("item_ids")))).alias(
            "item_ids"
        ),
    )
    starts = F.filter(
        "hit", lambda pos, index: ~F.get("hit", index - 1).eqNullSafe(pos - 1)
    )
    ends = F.filter(
        "hit", lambda pos, index: ~F.get("hit", index + 1).eqNullSafe(pos + 1)
    )
    spans = F.zip_with(
        starts,
        ends,
        lambda first, last: F.struct(first.alias("start"), (last + 1).alias("end")),
    )
    return per_text_df.select(
        "digest",
        F.size("hit").cast("bigint").alias("n_hit"),
        spans.alias("spans"),
        "item_ids",
    )

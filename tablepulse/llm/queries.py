"""Queries that apply the corpus operators to a directory of tables. Each query takes ``(spark, data_dir)``."""

from __future__ import annotations

import os
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablepulse.llm.archive import read_archive, write_archive
from tablepulse.llm.decontamination import find_contamination
from tablepulse.llm.embedding_duplicates import find_embedding_duplicates
from tablepulse.llm.expressions import text_or_empty
from tablepulse.llm.licenses import find_notices
from tablepulse.llm.main_text import extract_main_text, fit_weights_from_landmarks
from tablepulse.llm.near_duplicates import cluster_near_duplicates
from tablepulse.llm.packing import pack_pieces
from tablepulse.llm.pii import find_personal_data
from tablepulse.llm.pii_labelers import BASE_KINDS
from tablepulse.llm.sharding import ShardTree, assign_shards
from tablepulse.llm.tokenization import tokenize_to_pieces
from tablepulse.llm.toxicity import THRESHOLD, score_toxicity, train_toxicity_model
from tablepulse.llm.warc import build_response_records, sha1_base32
from tablepulse.runtime import create_scratch_dir
from tablepulse.sources.datasets import read_table

CRAWL_TIME = datetime(2024, 6, 22)
SHARD_COUNT = 40
ROW_OVERHEAD_BYTES = 16
BASE_LICENSE_PHRASES = (
    "gnu general public license",
    "apache license",
    "cc by",
    "mit license",
)
TOKENIZER_FILE = "word_bpe_49k.json"
SEQUENCE_TOKENS = 4096
END_OF_DOCUMENT_ID = 1


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive each page as a WARC record, read the records back, and return their payload metadata."""
    path = create_scratch_dir(spark, "archive")
    write_archive(
        build_response_records(read_table(spark, data_dir, "pages"), CRAWL_TIME), path
    )
    return read_archive(spark, path).select(
        F.col("key").alias("page_id"),
        F.octet_length("payload").cast("bigint").alias("payload_bytes"),
        sha1_base32(F.col("payload")).alias("payload_digest"),
        "record_type",
        "refers_to",
    )


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster exact and near-duplicate documents and flag the one to keep in each cluster."""
    return cluster_near_duplicates(read_table(spark, data_dir, "documents"))


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document a shard and slot by ID, and report its assignment if one more shard were added."""
    text = text_or_empty("text").cast("binary")
    manifest = read_table(spark, data_dir, "documents").select(
        "doc_id",
        (F.octet_length(text).cast("bigint") + ROW_OVERHEAD_BYTES).alias("size"),
        F.crc32(text).alias("text_crc32"),
        F.lit("key").alias("law"),
    )
    scaled_out_shard = (
        ShardTree.regular(SHARD_COUNT + 1)
        .place(F.col("doc_id"))["shard"]
        .alias("grown_shard")
    )
    assigned_df = assign_shards(manifest, ShardTree.regular(SHARD_COUNT))
    return assigned_df.select(
        *manifest.columns, "shard", "slot", scaled_out_shard, "region", "rack"
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document's toxicity with a model trained without the held-out third of the labels."""
    documents = read_table(spark, data_dir, "documents")
    scored_df = score_toxicity(
        documents, train_toxicity_model(documents, training_labels(spark, data_dir))
    )
    predicted = (F.col("score") >= THRESHOLD).cast("int").alias("predicted")
    return scored_df.select(
        "doc_id", _is_held_out().alias("held_out"), "score", predicted, "insult"
    )


def training_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the training split of the labels. A third, selected by ID checksum, is held out for testing."""
    return read_table(spark, data_dir, "labels").filter(~_is_held_out())


def license_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the licenses each document mentions, reporting exact matches of the four most common separately.

    ``score`` is the best match's normalized edit similarity, or 0 if there is no match.
    """
    notices_df = find_notices(read_table(spark, data_dir, "documents"))
    base = F.filter(
        "notices",
        lambda notice: (notice["edits"] == 0)
        & notice["phrase"].isin(*BASE_LICENSE_PHRASES),
    )
    similarities = F.transform(
        "notices", lambda notice: 1 - notice["edits"] / F.length(notice["phrase"])
    )
    return notices_df.withColumn("base", base).select(
        "doc_id",
        "n_words",
        F.size("base").cast("bigint").alias("n_base"),
        F.array_min("base.word").alias("first_word"),
        F.array_max("base.word").alias("last_word"),
        _join_distinct_values(F.col("base.label")).alias("base_labels"),
        _join_distinct_values(F.col("notices.label")).alias("labels"),
        F.coalesce(F.array_max(similarities), F.lit(0.0)).alias("score"),
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's count of words that overlap benchmark passages, and a digest of the matched item IDs."""
    contamination_df = find_contamination(
        read_table(spark, data_dir, "documents"),
        read_table(spark, data_dir, "benchmark"),
    )
    return contamination_df.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("bigint").alias("n_items"),
        F.sha2(_join_distinct_values(F.col("item_ids")), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def page_main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each page's main text, using weights fitted on pages with main-content landmarks."""
    pages = read_table(spark, data_dir, "pages")
    return extract_main_text(pages, fit_weights_from_landmarks(pages)).withColumn(
        "n_chars", F.length("text").cast("bigint")
    )


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII spans, with counts and a digest of the rule-based spans."""

    def serialize_spans(spans_col: str) -> Column:
        formatted = F.transform(
            spans_col,
            lambda span: F.concat_ws(":", span["kind"], span["start"], span["end"]),
        )
        return F.array_join(formatted, ",")

    def count_base_spans(kind: str) -> Column:
        return (
            F.size(F.filter("base", lambda span: span["kind"] == kind))
            .cast("bigint")
            .alias(f"n_{kind}")
        )

    spans_df = find_personal_data(read_table(spark, data_dir, "documents"))
    return spans_df.withColumn(
        "base", F.filter("spans", lambda span: span["base"])
    ).select(
        "doc_id",
        *map(count_base_spans, BASE_KINDS),
        F.sha2(serialize_spans("base"), 256).alias("base_sha256"),
        serialize_spans("spans").alias("spans"),
    )


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the placement of each document piece in the training sequences."""
    return packing_plan(read_table(spark, data_dir, "documents"))


def packing_plan(documents: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Return each piece's placement and token ID checksum. ``tokenizer_dir`` defaults to ``$TOKENIZER_DIR``."""
    tokenizer_path = os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE
    )
    pieces = tokenize_to_pieces(
        documents, tokenizer_path, SEQUENCE_TOKENS, END_OF_DOCUMENT_ID
    )
    return pack_pieces(
        pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"), SEQUENCE_TOKENS
    ).drop("certificate")


def embedding_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each embedding's same-label neighbors with cosine similarity >= 0.98, and flag which ones to keep."""
    return find_embedding_duplicates(read_table(spark, data_dir, "embeddings"))


def _is_held_out() -> Column:
    return (F.crc32(F.col("doc_id").cast("string")) % 3).eqNullSafe(1)


def _join_distinct_values(values: Column) -> Column:
    """Return the distinct values as a comma-separated string, sorted lexicographically."""
    return F.array_join(
        F.sort_array(F.array_distinct(values.cast("array<string>"))), ","
    )

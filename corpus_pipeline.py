"""Training data pipeline: toxicity filtering, near-deduplication, decontamination, PII redaction and sequence packing.

Each stage takes the Spark session, the previous stage's output and the dataset directory. All stages except the last
preserve their input columns, regardless of name. Every stage treats null text as an empty string, accepts null and
duplicate ids, and returns an empty DataFrame for empty input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tablepulse.llm.decontamination import drop_contaminated
from tablepulse.llm.near_duplicates import drop_near_duplicates
from tablepulse.llm.pii import redact_personal_data
from tablepulse.llm.queries import packing_plan, training_labels
from tablepulse.llm.toxicity import drop_toxic, train_toxicity_model
from tablepulse.runtime import materialize
from tablepulse.sources.datasets import read_table


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a toxicity classifier and drop the documents it flags. Keep all rows unless both classes have labels."""
    return drop_toxic(docs, train_toxicity_model(docs, training_labels(spark, sf_dir)))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact and near duplicates, including identical rows, keeping one row with the smallest id per group."""
    return drop_near_duplicates(docs)


def remove_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that share ten consecutive words with a benchmark item or contain a shorter item in full."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def redact(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with placeholders, keeping all rows. ``n_chars`` is recomputed where the text changed."""
    return redact_personal_data(
        docs, length_col="n_chars" if "n_chars" in docs.columns else None
    )


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document chunk, with its position in a sequence of at most 4096 tokens."""
    return packing_plan(docs)


STAGES = [
    ("toxicity", remove_toxic),
    ("near_dedup", remove_near_duplicates),
    ("decontamination", remove_contaminated),
    ("pii", redact),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each result as Parquet in the shared directory."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs

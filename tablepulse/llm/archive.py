"""A content-addressed archive of WARC records: each distinct payload is stored once, keyed by its SHA-256.

The directory contains two Parquet tables. ``heads`` stores each record's raw header bytes and payload address, and
``payloads`` stores the bytes for each address. Joining them reconstructs the original records byte for byte.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablepulse.llm.warc import build_revisit_head
from tablepulse.operators.joins import Lookup, salted_join
from tablepulse.runtime import materialize


def write_archive(records_df: DataFrame, path: str) -> None:
    """Write ``key, head, payload`` records (see ``warc``) to a new archive directory. Other columns are ignored.

    Among records with identical payloads, the one with the smallest key is the ``response`` and the rest are marked
    ``revisit``. Null keys sort last, and exactly one response is chosen even if keys tie. Null payloads are treated
    as empty. Payloads with the same address are compared in full, and the job fails on a hash collision. ``heads``
    is written last, so a readable archive is always complete.
    """
    payload = F.coalesce("payload", F.lit(b""))
    hashed_df = records_df.select(
        "key", "head", payload.alias("payload"), _address(payload).alias("address")
    )
    headers_df = materialize(
        hashed_df.drop("payload").withColumn("serial", F.monotonically_increasing_id())
    )
    sort_key = F.struct(F.isnull("key").alias("keyless"), "key", "serial")
    ref_counts_df = headers_df.groupBy("address").agg(
        F.count("*").alias("uses"), F.min(sort_key).alias("first")
    )
    duplicates = Lookup.store(ref_counts_df.filter(F.col("uses") > 1))

    payloads_df = _deduplicate_payloads(
        hashed_df.select("address", "payload"), duplicates
    )
    payloads_df.write.parquet(f"{path}/payloads", compression="zstd")
    num_revisits = duplicates.frame.agg(F.sum(F.col("uses") - 1)).first()[0] or 0
    if (
        records_df.sparkSession.read.parquet(f"{path}/payloads").count()
        != headers_df.count() - num_revisits
    ):
        raise RuntimeError(
            "different payloads share an address, or the records changed while they were archived"
        )

    is_revisit = F.col("serial") != F.col("first.serial")
    record_type = (
        F.when(is_revisit, "revisit").otherwise("response").alias("record_type")
    )
    refers_to = F.when(is_revisit, F.col("first.key")).alias("refers_to")
    typed_df = duplicates.attach(headers_df, ["address"], "left").select(
        "key", "head", "address", record_type, refers_to
    )
    typed_df.write.parquet(f"{path}/heads", compression="zstd")


def read_archive(spark: SparkSession, path: str) -> DataFrame:
    """Read each record's original ``key, head, payload``, along with its ``record_type`` and ``refers_to`` key.

    Payload checksums are verified on read, and the job fails if a payload is corrupt or missing.
    """
    return _join_payloads(spark.read.parquet(f"{path}/heads"), path)


def read_deduplicated(spark: SparkSession, path: str) -> DataFrame:
    """Read ``key, head, payload`` records in the deduplicated form other WARC tools expect; see ``write_warc_files``.

    A duplicate response becomes a ``revisit`` record that has no payload and references the original response. All
    other records, such as requests and responses with no payload digest, are returned in full as in ``read_archive``.
    """
    headers_df = spark.read.parquet(f"{path}/heads")
    originals_df = headers_df.filter("record_type = 'response'").select(
        "address", F.col("head").alias("original")
    )
    joined_df = salted_join(headers_df, originals_df.hint("merge"), ["address"])
    revisit_header = F.when(
        F.col("record_type") == "revisit",
        build_revisit_head(F.col("head"), F.col("original")),
    )
    rewritten_df = materialize(
        joined_df.select(*headers_df.columns, revisit_header.alias("revisit"))
    )
    full_records_df = _join_payloads(
        rewritten_df.filter("revisit IS NULL"), path
    ).select("key", "head", "payload")
    return full_records_df.union(
        rewritten_df.filter("revisit IS NOT NULL").select("key", "revisit", F.lit(b""))
    )


def _join_payloads(headers_df: DataFrame, path: str) -> DataFrame:
    checksum_matches = _address(F.col("payload")) == F.col("address")
    payloads_df = headers_df.sparkSession.read.parquet(f"{path}/payloads").filter(
        checksum_matches
    )
    joined_df = salted_join(headers_df, payloads_df.hint("merge"), ["address"], "left")
    error = F.raise_error(
        F.concat(F.lit("the archive has no intact payload at "), F.hex("address"))
    )
    return joined_df.select(
        "key",
        "head",
        F.coalesce("payload", error).alias("payload"),
        "record_type",
        "refers_to",
    )


def _address(payload: Column) -> Column:
    return F.unhex(F.sha2(payload, 256))


def _deduplicate_payloads(payloads_df: DataFrame, duplicates: Lookup) -> DataFrame:
    """Deduplicate payloads. If the duplicate addresses can be broadcast, unique payloads skip the shuffle."""
    if not duplicates.can_broadcast:
        return payloads_df.distinct()
    unique_df, duplicate_df = (
        duplicates.attach(payloads_df, ["address"], how)
        for how in ("left_anti", "left_semi")
    )
    return unique_df.union(duplicate_df.distinct())

"""Referential integrity checks for orphaned foreign keys, which single-table checks cannot detect."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablepulse.functions.columns import column
from tablepulse.functions.numbers import ratio
from tablepulse.functions.times import format_month
from tablepulse.operators.anomalies.watched import MonitoredTable, resolve_column


def missing_reference_rates(
    df: DataFrame, datetime_col: str, key_col: str, reference_dfs: Sequence[DataFrame]
) -> DataFrame:
    """Return monthly counts of rows, null keys and orphan rows, whose ``key_col`` is in none of ``reference_dfs``.

    Each reference DataFrame has one column. Keys of different types are compared as strings, so ``"007"`` does not
    match 7. Both sides are deduplicated before the join, so hot keys do not cause join skew.
    """
    key_field = resolve_column(df, key_col)
    key_types = {
        key_field.dataType,
        *(ref_df.schema[0].dataType for ref_df in reference_dfs),
    }
    common_type = key_field.dataType if len(key_types) == 1 else "string"
    reference_keys_df = reduce(
        DataFrame.union,
        [
            ref_df.select(ref_df[0].cast(common_type).alias("known"))
            for ref_df in reference_dfs
        ],
    )
    month = MonitoredTable(df, datetime_col).month()
    key_counts_df = df.groupBy(
        month, column(key_field.name).cast(common_type).alias("key")
    ).count()
    is_orphan = "key IS NOT NULL AND known IS NULL"
    monthly_df = (
        key_counts_df.join(
            reference_keys_df.distinct(), F.col("key") == F.col("known"), "left"
        )
        .groupBy("month_start")
        .agg(
            F.expr("sum(count) AS row_count"),
            F.expr("sum(IF(key IS NULL, count, 0)) AS null_count"),
            F.expr(f"sum(IF({is_orphan}, count, 0)) AS orphan_count"),
            F.expr(f"count_if({is_orphan}) AS missing_keys"),
        )
    )
    return monthly_df.select(
        F.lit(key_field.name).alias("column_name"),
        format_month("month_start").alias("year_month"),
        *monthly_df.columns[1:],
        ratio(F.col("orphan_count"), F.col("row_count")).alias("orphan_share"),
    )

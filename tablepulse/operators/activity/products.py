"""Monthly product metrics and rankings."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablepulse.functions.columns import evaluated_once
from tablepulse.functions.payload import NumericField, with_numeric_fields
from tablepulse.functions.times import format_month
from tablepulse.operators.activity.selection import (
    TIMESTAMP_COL,
    activity_month,
    having,
    views,
)
from tablepulse.operators.ordering import top_k_by_row_number, top_k_by_rank
from tablepulse.sources.activity import (
    PAGE_VIEWS,
    PAYLOAD,
    PRICE,
    PURCHASE,
    QUANTITY,
    VIEW,
)

_PRODUCT_MONTH = ("month_start", "product_id")
_LEADER_BUCKETS = 2**20


def product_viewers(
    activity_df: DataFrame, activity_type: str = VIEW, key: str = PAGE_VIEWS.key
) -> DataFrame:
    """Return one row per month, product and viewer, with the payload field ``key`` summed as ``page_views``.

    Grouping by viewer first avoids skew by spreading a hot product's rows across all tasks.
    """
    view_events = activity_df.filter(F.col("activity_type") == activity_type)
    return (
        with_numeric_fields(
            view_events, PAYLOAD, {"page_views": NumericField(key, "bigint")}
        )
        .groupBy(activity_month(), "product_id", "user_id")
        .agg(F.try_sum("page_views").alias("page_views"))
    )


def aggregate_product_viewers(viewers: DataFrame) -> DataFrame:
    """Aggregate ``product_viewers`` to ``year_month, product_id, unique_viewers, page_views``."""
    return (
        viewers.groupBy("month_start", "product_id")
        .agg(
            F.count("user_id").alias("unique_viewers"),
            F.try_sum("page_views").alias("page_views"),
        )
        .select(
            format_month("month_start").alias("year_month"),
            "product_id",
            "unique_viewers",
            "page_views",
        )
    )


def product_view_stats(
    activity_df: DataFrame, activity_type: str = VIEW, key: str = PAGE_VIEWS.key
) -> DataFrame:
    """Return distinct viewers and page views per product and month. Null months and products form their own groups.

    Payloads without a valid number are left out of the sum. Page views are null if a group has no valid values.
    """
    return aggregate_product_viewers(product_viewers(activity_df, activity_type, key))


def top_products_by_viewers(stats: DataFrame, k: int = 3) -> DataFrame:
    """Return each month's top ``k`` rows of ``product_view_stats`` by unique viewers, including ties."""
    return top_k_by_rank(stats, ["year_month"], [F.desc("unique_viewers")], k)


def most_viewed_products(activity_df: DataFrame, k: int = 3) -> DataFrame:
    """Compute ``top_products_by_viewers`` directly from the activity log, parsing only the top products' payloads."""
    return _with_page_views(
        top_k_by_rank(
            _count_unique_viewers(activity_df),
            ["month_start"],
            [F.desc("unique_viewers")],
            k,
        ),
        "rnk",
        activity_df,
    )


def _count_unique_viewers(activity_df: DataFrame) -> DataFrame:
    return (
        views(activity_df)
        .groupBy(activity_month(), "product_id")
        .agg(F.count_distinct("user_id").alias("unique_viewers"))
    )


def _with_page_views(
    top_products: DataFrame, rank_col: str, activity_df: DataFrame
) -> DataFrame:
    """Add total page views to the top-ranked products.

    Parsing every payload costs more than the ranking, so a second scan selects just these products' views. Ties can
    make ``top_products`` large, so its hash buckets, which are bounded in number, are broadcast instead.
    """
    bucket = F.pmod(F.xxhash64(*_PRODUCT_MONTH), F.lit(_LEADER_BUCKETS)).alias("bucket")
    top_buckets = F.broadcast(top_products.select(bucket).distinct())
    view_events = (
        views(activity_df)
        .select(activity_month(), "product_id", PAYLOAD)
        .select("*", bucket)
    )
    return (
        with_numeric_fields(
            view_events.join(top_buckets, "bucket", "left_semi"),
            PAYLOAD,
            {"page_views": PAGE_VIEWS},
        )
        .select(*_PRODUCT_MONTH, "page_views")
        .unionByName(top_products, allowMissingColumns=True)
        .groupBy(*_PRODUCT_MONTH)
        .agg(F.max("unique_viewers"), F.try_sum("page_views"), F.max(rank_col))
        .withColumn("month_start", format_month("month_start"))
        .toDF("year_month", "product_id", "unique_viewers", "page_views", rank_col)
        .filter(F.col(rank_col).isNotNull())
    )


def top_products_summary(top: DataFrame) -> DataFrame:
    """Format each month's top products as a comma-separated ``product:page_views`` list, ordered by viewer rank.

    Rows with a null product or null page views occupy a rank but are omitted from the list. An empty list is null.
    """
    listagg_sql = "listagg(product_id || ':' || page_views, ', ') WITHIN GROUP (ORDER BY rnk, product_id)"
    return top.groupBy("year_month").agg(F.expr(listagg_sql).alias("top_products"))


def top_products_columns(activity_df: DataFrame, k: int = 3) -> DataFrame:
    """Pivot each month's ``k`` most viewed products and their page views into columns. Ties go to the smaller id."""
    valid_df = having(activity_df, "product_id", TIMESTAMP_COL)
    pivot_aggs = [
        F.max(F.when(F.col("place") == rank, F.col(source_col))).alias(
            f"{prefix}_{rank}"
        )
        for rank in range(1, k + 1)
        for source_col, prefix in (
            ("product_id", "product"),
            ("page_views", "page_views"),
        )
    ]
    top_products = top_k_by_row_number(
        _count_unique_viewers(valid_df),
        ["month_start"],
        [F.desc("unique_viewers"), "product_id"],
        k,
    )
    return (
        _with_page_views(top_products, "place", valid_df)
        .groupBy("year_month")
        .agg(*pivot_aggs)
    )


def top_products_by_revenue(activity_df: DataFrame, k: int = 3) -> DataFrame:
    """Return each month's top ``k`` products by revenue (payload price times quantity), including ties."""
    purchases = having(
        activity_df.filter(F.col("activity_type") == PURCHASE),
        "product_id",
        TIMESTAMP_COL,
    )
    sales = (
        with_numeric_fields(purchases, PAYLOAD, {"price": PRICE, "quantity": QUANTITY})
        .withColumn("sale", F.struct("price", "quantity"))
        .transform(evaluated_once, "sale")
        .transform(having, "sale.price", "sale.quantity")
        .groupBy(activity_month(), "product_id")
        .agg(
            F.try_sum(
                F.col("sale.price") * F.col("sale.quantity").cast("decimal(19,0)")
            ).alias("revenue"),
            F.try_sum("sale.quantity").alias("units"),
            F.count_distinct("user_id").alias("buyers"),
        )
        .select(
            format_month("month_start").alias("year_month"),
            "product_id",
            "revenue",
            "units",
            "buyers",
        )
    )
    return top_k_by_rank(sales, ["year_month"], [F.desc("revenue")], k)

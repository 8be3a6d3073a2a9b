"""Product ranking, purchase funnel and audience overlap queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tablepulse.operators.activity import audiences, journeys, products
from tablepulse.queries import shop


def product_view_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return distinct viewers and page views per product and month."""
    return products.product_view_stats(shop.log(spark, data_dir))


def top_products_by_viewers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each month's top three products by distinct viewers, including ties."""
    return products.most_viewed_products(shop.log(spark, data_dir))


def top_products_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each month's top products and their page views as a single delimited string."""
    return products.top_products_summary(top_products_by_viewers(spark, data_dir))


def top_products_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot each month's three most viewed products and their page views into separate columns."""
    return products.top_products_columns(shop.log(spark, data_dir))


def top_products_by_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each month's top three products by purchase revenue, including ties."""
    return products.top_products_by_revenue(shop.log(spark, data_dir))


def purchase_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the first product views that converted to an add-to-cart and then to a purchase within a week."""
    return journeys.purchase_funnel(shop.log(spark, data_dir))


def product_view_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score products by their centrality in the graph of users' view-to-view transitions."""
    return journeys.product_view_rank(shop.log(spark, data_dir))


def product_co_viewers(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each product, return the three other products with the most shared viewers."""
    return audiences.product_co_viewers(shop.log(spark, data_dir))


def product_view_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group products into connected components, linking those with high viewer overlap."""
    return audiences.product_view_groups(shop.log(spark, data_dir))

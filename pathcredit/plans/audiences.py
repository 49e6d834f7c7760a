"""Jobs that compare campaign audiences."""

from pyspark.sql import DataFrame, SparkSession

from pathcredit.operators import audiences
from pathcredit.sources.datasets import read_dataset, read_touches


def campaign_sales_lift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each campaign's sales lift against a baseline of unexposed users."""
    visitors = read_dataset(spark, data_dir, "visitors")
    purchases = read_dataset(spark, data_dir, "purchases")
    return audiences.campaign_sales_lift(
        read_touches(spark, data_dir), visitors, purchases
    )


def campaign_audience_overlap(
    spark: SparkSession, data_dir: str, min_shared: int = 5
) -> DataFrame:
    """Find campaign pairs with at least ``min_shared`` users in common."""
    return audiences.campaign_audience_overlap(
        read_touches(spark, data_dir), min_shared
    )

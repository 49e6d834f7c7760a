"""Jobs that fit a model to the touch log."""

from pyspark.sql import DataFrame, SparkSession

from pathcredit.models import clusters, effects, response, survival
from pathcredit.operators.spend import spend_by_channel
from pathcredit.operators.weighted import linear_attribution
from pathcredit.sources.datasets import read_dataset, read_touches


def logistic_channel_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate how exposure to each channel affects a journey's conversion odds."""
    return effects.logistic_channel_effects(read_touches(spark, data_dir))


def conversion_propensity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a model on ad histories and score each user's conversion probability."""
    return effects.conversion_propensity(read_touches(spark, data_dir))


def media_mix_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate conversions per ad for each channel from daily campaign totals, without user IDs."""
    return effects.media_mix_regression(read_touches(spark, data_dir))


def journey_clusters(
    spark: SparkSession, data_dir: str, audiences: int = 8
) -> DataFrame:
    """Cluster users into audiences with a similar channel mix."""
    return clusters.journey_clusters(read_touches(spark, data_dir), audiences)


def survival_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute conversions using a survival model of each channel's effect strength and decay."""
    return survival.survival_attribution(read_touches(spark, data_dir))


def response_curve_budget(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit diminishing-returns curves per channel and allocate each budget to maximize conversions.

    Uses linear attribution within each campaign because its credit is unrounded and non-negative.
    A budget with no channel allocation is reported under a null channel.
    """
    budgets_df = read_dataset(spark, data_dir, "ad_spend")
    unallocated_df = budgets_df.where(
        "channel_spend IS NULL OR cardinality(channel_spend) = 0"
    )
    spend_df = spend_by_channel(budgets_df).unionByName(
        unallocated_df.select("campaign_id"), True
    )
    attribution_df = linear_attribution(read_touches(spark, data_dir), ["campaign_id"])
    return response.optimize_budgets(spend_df, attribution_df)

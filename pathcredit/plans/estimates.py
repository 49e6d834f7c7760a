"""Jobs that estimate reach and durations with sketches, and uncertainty by bootstrapping."""

from pyspark.sql import DataFrame, SparkSession

from pathcredit.operators import bootstrap, estimates
from pathcredit.sources.datasets import read_touches


def channel_reach_estimate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct users per channel, by week and overall."""
    return estimates.channel_reach(read_touches(spark, data_dir))


def rolling_campaign_reach(
    spark: SparkSession, data_dir: str, days: int = 7
) -> DataFrame:
    """Estimate each campaign's distinct users over a trailing window, for every active day."""
    return estimates.rolling_campaign_reach(read_touches(spark, data_dir), days)


def time_to_conversion_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate quantiles of the time from first touch to conversion, by first-touch channel."""
    return estimates.time_to_conversion_quantiles(read_touches(spark, data_dir))


def heavy_user_estimate(
    spark: SparkSession, data_dir: str, min_share: float = 0.001
) -> DataFrame:
    """Find heavy hitters: shared or bot IDs with enough touches to skew journeys and the chain."""
    return estimates.find_heavy_users(read_touches(spark, data_dir), min_share)


def attribution_confidence_intervals(
    spark: SparkSession, data_dir: str, resamples: int = 400
) -> DataFrame:
    """Bootstrap a 95% confidence interval per share to distinguish real differences from noise."""
    return bootstrap.confidence_intervals(read_touches(spark, data_dir), resamples)

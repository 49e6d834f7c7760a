"""Multi-touch attribution jobs for conversions and purchases."""

from pyspark.sql import DataFrame, SparkSession

from pathcredit.operators import revenue, weighted
from pathcredit.sources.datasets import read_dataset, read_touches


def linear_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split conversion credit equally across the touches in each journey."""
    return weighted.linear_attribution(read_touches(spark, data_dir))


def time_decay_attribution(
    spark: SparkSession, data_dir: str, half_life_days: float = 7.0
) -> DataFrame:
    """Split conversion credit across each journey's touches using exponential time decay."""
    return weighted.time_decay_attribution(
        read_touches(spark, data_dir), half_life_days
    )


def position_based_attribution(
    spark: SparkSession, data_dir: str, end_weight: float = 0.4
) -> DataFrame:
    """Weight the first and last touches by ``end_weight`` each; middle touches split the rest."""
    return weighted.position_based_attribution(
        read_touches(spark, data_dir), end_weight
    )


def shapley_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Credit each channel with its average marginal contribution across all channel coalitions."""
    return weighted.shapley_attribution(read_touches(spark, data_dir))


def episode_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute every conversion event by splitting journeys into one episode per conversion."""
    return weighted.episode_attribution(read_touches(spark, data_dir))


def revenue_attribution(
    spark: SparkSession, data_dir: str, lookback_days: int = 30
) -> DataFrame:
    """Attribute each purchase and its revenue to the buyer's touches in the lookback window."""
    purchases = read_dataset(spark, data_dir, "purchases")
    return revenue.revenue_attribution(
        read_touches(spark, data_dir), purchases, lookback_days
    )

"""Reporting jobs for conversions, journeys and audiences."""

from pyspark.sql import DataFrame, SparkSession

from pathcredit.operators import journeys, reports, sequences
from pathcredit.sources.datasets import read_touches
from pathcredit.sources.warehouse import Warehouse


def base_conversion_rate(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Store the count and percentage of journeys by outcome."""
    table = (warehouse or Warehouse.scratch(spark)).table("base_conversion_rate")
    outcomes_df = journeys.journey_outcomes(read_touches(spark, data_dir))
    return table.replace(reports.base_conversion_rate(outcomes_df))


def conversion_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the percentages of journeys that end in an impression and in a conversion."""
    outcomes_df = journeys.journey_outcomes(read_touches(spark, data_dir))
    return reports.conversion_share(reports.base_conversion_rate(outcomes_df))


def conversions_by_date(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Store conversion event counts per UTC day and return them sorted by date."""
    table = (warehouse or Warehouse.scratch(spark)).table("conversions_by_date")
    return table.replace(
        reports.conversions_by_date(read_touches(spark, data_dir))
    ).orderBy("date")


def top_conversion_paths(
    spark: SparkSession, data_dir: str, top: int = 100
) -> DataFrame:
    """Return the channel paths with the most converting journeys."""
    return sequences.top_conversion_paths(read_touches(spark, data_dir), top)


def conversion_by_journey_length(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the conversion rate by number of ad touches and distinct channels."""
    return reports.conversion_by_journey_length(read_touches(spark, data_dir))


def channel_assists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count converting journeys where each channel is the first touch, an assist or last touch."""
    return reports.channel_assists(read_touches(spark, data_dir))


def channel_pair_lift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each channel pair's conversion lift over the better of its two channels alone."""
    return reports.channel_pair_lift(read_touches(spark, data_dir))


def exposure_frequency_response(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the conversion rate by channel and number of exposures up to the first conversion."""
    return reports.exposure_frequency_response(read_touches(spark, data_dir))


def frequent_channel_sequences(
    spark: SparkSession, data_dir: str, min_support: float = 0.01
) -> DataFrame:
    """Mine frequent channel subsequences from converting journeys, allowing gaps."""
    return sequences.mine_frequent_sequences(read_touches(spark, data_dir), min_support)


def cohort_conversion_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report days to conversion for user cohorts defined by first-touch week and channel."""
    return reports.cohort_conversion_lag(read_touches(spark, data_dir))

"""Markov chain jobs that account for cycles instead of pruning them."""

from pyspark.sql import DataFrame, SparkSession

from pathcredit.operators import absorbing, campaign_chain, higher_order
from pathcredit.plans import markov
from pathcredit.sources.datasets import read_touches


def absorption_probabilities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each state's exact conversion probability and expected steps to absorption."""
    return absorbing.absorption_probabilities(markov.transition_counts(spark, data_dir))


def exact_markov_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute conversions by exact removal effect, which is independent of channel names."""
    return absorbing.exact_attribution(markov.transition_counts(spark, data_dir))


def pair_removal_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the joint removal effect and overlap of each channel pair."""
    return absorbing.pair_removal_effects(markov.transition_counts(spark, data_dir))


def conversion_horizon(
    spark: SparkSession, data_dir: str, horizon: int = 20
) -> DataFrame:
    """Project the share of converted, lost and undecided users at each step up to ``horizon``."""
    return absorbing.conversion_horizon(
        markov.transition_counts(spark, data_dir), horizon
    )


def second_order_markov_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute conversions to channels by removal effect in a second-order Markov chain."""
    return higher_order.second_order_attribution(read_touches(spark, data_dir))


def markov_order_selection(
    spark: SparkSession, data_dir: str, max_order: int = 3
) -> DataFrame:
    """Compare Markov chain orders by next-state log loss on held-out users."""
    return higher_order.evaluate_markov_orders(read_touches(spark, data_dir), max_order)


def campaign_chain_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the conversion probability and expected steps to absorption from each campaign."""
    counts = campaign_chain.count_campaign_transitions(read_touches(spark, data_dir))
    return campaign_chain.campaign_absorption_probabilities(counts)


def campaign_removal_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the share of conversions that would be lost without each campaign."""
    counts = campaign_chain.count_campaign_transitions(read_touches(spark, data_dir))
    return campaign_chain.campaign_removal_effects(counts)

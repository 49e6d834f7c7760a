"""Jobs that estimate and analyze the Markov chain over channels.

When given a warehouse, jobs fit the chain to its stored journeys, including merged batches.
"""

from pyspark.sql import DataFrame, SparkSession

from pathcredit.functions import states
from pathcredit.operators import chain, removal, tally
from pathcredit.plans import stored
from pathcredit.sources.catalog import publish
from pathcredit.sources.datasets import read_touches
from pathcredit.sources.scratch import materialize
from pathcredit.sources.warehouse import Warehouse


def transition_array(
    spark: SparkSession, data_dir: str, part_steps: int = 1000
) -> DataFrame:
    """Split paths into bounded parts and add their transitions via the registered SQL function."""
    states.register_sql_functions(spark)
    path_parts_df = tally.build_path_parts(read_touches(spark, data_dir), part_steps)
    return path_parts_df.selectExpr("*", "transition_array(path) AS transitions")


def state_transitions(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Register the SQL functions and publish a view with one row per journey transition."""
    states.register_sql_functions(spark)
    transitions_df = stored.load_state_transitions(warehouse, spark, data_dir)
    return publish(transitions_df, "markov_state_transitions")


def transition_counts(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Count the transitions for each pair of start and end states."""
    return stored.load_transition_counts(warehouse, spark, data_dir)


def state_outflow(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Count each state's outgoing transitions."""
    return chain.state_outflow(transition_counts(spark, data_dir, warehouse))


def transition_matrix(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Estimate the transition probability matrix and publish it as a SQL view."""
    return publish(
        _build_transition_matrix(spark, data_dir, warehouse), "transition_matrix"
    )


def transition_row_sums(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Sum each state's outgoing transition probabilities, which should total 1."""
    return chain.transition_row_sums(
        _build_transition_matrix(spark, data_dir, warehouse)
    )


def transition_pivot(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Pivot the transition probabilities into a dense matrix for a heat map."""
    return chain.transition_pivot(
        materialize(_build_transition_matrix(spark, data_dir, warehouse))
    )


def transition_graph(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Build an adjacency list of each state's successors and their transition probabilities."""
    return chain.transition_graph(_build_transition_matrix(spark, data_dir, warehouse))


def removal_graph(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Build one graph per removed channel, redirecting its incoming transitions to ``Null``."""
    return chain.removal_graph(
        materialize(_build_transition_matrix(spark, data_dir, warehouse))
    )


def conversion_probability(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Compute conversion probability over acyclic paths, with all channels and without each one."""
    return removal.conversion_probability(
        _build_transition_matrix(spark, data_dir, warehouse)
    )


def removal_effects(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Compute the relative drop in conversion probability when each channel is removed."""
    return removal.removal_effects(_build_transition_matrix(spark, data_dir, warehouse))


def markov_attribution(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Credit each channel in proportion to its removal effect."""
    return removal.markov_attribution(
        _build_transition_matrix(spark, data_dir, warehouse)
    )


def _build_transition_matrix(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None
) -> DataFrame:
    return chain.transition_matrix(transition_counts(spark, data_dir, warehouse))

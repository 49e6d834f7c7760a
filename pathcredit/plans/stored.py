"""Helpers for jobs that share a warehouse.

Load and refresh jobs use a single touch log and reject a warehouse built from a different one.
Reports read from the warehouse and fall back to the input tables for anything missing.
They never combine tables derived from different sets of touches.
"""

from pyspark.sql import DataFrame, SparkSession

from pathcredit.operators import (
    attribution,
    chain,
    gold,
    journeys,
    spend,
    stored_paths,
    tally,
)
from pathcredit.operators.refresh import JourneyStore
from pathcredit.operators.touch_log import TouchLog
from pathcredit.sources.audit import WriteProvenance, ProvenanceError
from pathcredit.sources.datasets import (
    read_dataset,
    read_touch_batches,
    read_touches,
    get_touches_source_id,
)
from pathcredit.sources.warehouse import Warehouse
from pathcredit.streaming.attribution import STREAMED_TOUCHES_TABLE


def opening(
    warehouse: Warehouse, spark: SparkSession, data_dir: str
) -> WriteProvenance:
    """Validate the warehouse's source and return the initial provenance for ``touches``."""
    source = get_touches_source_id(spark, data_dir)
    gold.require_source(warehouse, source)
    return WriteProvenance(source=source, log_version=0)


def initialize_store[S: JourneyStore](
    store: S, spark: SparkSession, data_dir: str
) -> S:
    """Initialize a store from ``touches``, accepting ``touch_batches`` only from its own feed."""
    store.log.require_feed(store.feed)
    return store.start(
        read_touches(spark, data_dir), get_touches_source_id(spark, data_dir)
    )


def merge_and_roll_back(
    store: JourneyStore, spark: SparkSession, data_dir: str, batch_no: int | None
) -> DataFrame:
    """Merge all new batches, then roll back one (the first by default) and return its rows."""
    batches = read_touch_batches(spark, data_dir)
    for incoming_batch_no, batch_df in batches.items():
        if not store.log.has(WriteProvenance(incoming_batch_no)):
            store.deliver(batch_df, incoming_batch_no)
    batch_no = min(batches, default=None) if batch_no is None else batch_no
    return store.log.read().limit(0) if batch_no is None else store.withdraw(batch_no)


def load_budgets(
    warehouse: Warehouse | None, spark: SparkSession, data_dir: str
) -> DataFrame:
    """Load the stored budgets, including inserted campaigns, or fall back to the input table."""
    if warehouse and (table := gold.get_budget_log(warehouse)).exists():
        return table.read()
    return read_dataset(spark, data_dir, "ad_spend")


def touches(
    warehouse: Warehouse | None, spark: SparkSession, data_dir: str
) -> DataFrame:
    """Read the touch log that the stored journeys or attribution shares were derived from.

    If neither is stored, use any stored log. If no log matches, fall back to the input table.
    """
    if warehouse is None:
        return read_touches(spark, data_dir)
    provenance = (
        _get_latest_journey_provenance(warehouse) or gold.shares(warehouse).latest()
    )
    for log in _get_touch_logs(warehouse):
        if log.exists() and (provenance is None or log.source == provenance.source):
            return log.read()
    return read_touches(spark, data_dir)


def load_state_transitions(
    warehouse: Warehouse | None, spark: SparkSession, data_dir: str
) -> DataFrame:
    """Return state transitions from the latest stored journeys, falling back to the touches."""
    if warehouse and (provenance := _get_latest_journey_provenance(warehouse)):
        return stored_paths.state_transitions(
            gold.find_matching_journeys(warehouse, provenance)
        )
    return tally.state_transitions(touches(warehouse, spark, data_dir))


def load_transition_counts(
    warehouse: Warehouse | None, spark: SparkSession, data_dir: str
) -> DataFrame:
    """Return counts per state pair for the transitions in :func:`load_state_transitions`."""
    if warehouse and (provenance := _get_latest_journey_provenance(warehouse)):
        return stored_paths.transition_counts(
            gold.find_matching_journeys(warehouse, provenance)
        )
    return chain.transition_counts(tally.tally(touches(warehouse, spark, data_dir)))


def has_all_models(warehouse: Warehouse | None) -> bool:
    """Return whether all three models have stored shares computed from the same touches."""
    latest_write = warehouse and gold.shares(warehouse).latest()
    return bool(latest_write) and set(latest_write.models or ()) == set(
        attribution.MODELS
    )


def load_markov_shares(
    warehouse: Warehouse | None, spark: SparkSession, data_dir: str
) -> DataFrame:
    """Load the stored shares if the Markov shares are up to date; otherwise recompute those."""
    if has_all_models(warehouse):
        return gold.shares(warehouse).read()
    return attribution.markov_shares(tally.tally(touches(warehouse, spark, data_dir)))


def credit(
    warehouse: Warehouse | None, spark: SparkSession, data_dir: str
) -> DataFrame:
    """Return each model's shares and attributed conversions, both based on the same touches."""
    if not has_all_models(warehouse):
        return attribution.credit(tally.tally(touches(warehouse, spark, data_dir)))
    shares_table = gold.shares(warehouse)
    journeys_df = gold.find_matching_journeys(warehouse, shares_table.latest())
    if journeys_df is None:
        journeys_df = journeys.journey_outcomes(
            _read_source_touches(shares_table.latest(), warehouse, data_dir)
        )
    return spend.attributed_conversions(shares_table.read(), gold.outcomes(journeys_df))


def _get_touch_logs(warehouse: Warehouse) -> list[TouchLog]:
    streaming_log = gold.touch_log(warehouse, STREAMED_TOUCHES_TABLE)
    return [gold.touch_log(warehouse), gold.bronze(warehouse), streaming_log]


def _get_latest_journey_provenance(warehouse: Warehouse) -> WriteProvenance | None:
    writes = (
        gold.journey_table(warehouse, in_parts).latest() for in_parts in (True, False)
    )
    return max(
        filter(None, writes), key=lambda write: write.log_version or 0, default=None
    )


def _read_source_touches(
    write: WriteProvenance, warehouse: Warehouse, data_dir: str
) -> DataFrame:
    for log in _get_touch_logs(warehouse):
        if log.latest() and log.source == write.source:
            return log.as_of(write.log_version)
    if write.provenance != (get_touches_source_id(warehouse.spark, data_dir), 0):
        raise ProvenanceError(
            f"the stored shares come from {write.source}, which is not at hand"
        )
    return read_touches(warehouse.spark, data_dir)

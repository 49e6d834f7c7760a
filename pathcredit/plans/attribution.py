"""Channel attribution jobs for the first-touch, last-touch and Markov models."""

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pathcredit.operators import attribution, gold, quality, segments
from pathcredit.operators.attribution import SINGLE_TOUCH_MODELS
from pathcredit.operators.journeys import journey_ends
from pathcredit.operators.refresh import JourneyStore
from pathcredit.operators.removal import MARKOV_CHAIN
from pathcredit.operators.spend_reports import CONVERSIONS_TABLE
from pathcredit.operators.tally import (
    FIRST_TOUCH,
    LAST_TOUCH,
    count_before_and_after,
    tally,
    weekly_cumulative_counts,
)
from pathcredit.plans import stored
from pathcredit.sources.audit import ProvenanceError
from pathcredit.sources.catalog import publish
from pathcredit.sources.datasets import read_dataset, read_touch_batches, read_touches
from pathcredit.sources.scratch import materialize
from pathcredit.sources.warehouse import Warehouse


def first_touch_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute each conversion to the first channel in its journey."""
    endpoints = journey_ends(read_touches(spark, data_dir))
    return attribution.heuristic_attribution(endpoints, models=[FIRST_TOUCH])


def last_touch_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute each conversion to the last channel in its journey."""
    endpoints = journey_ends(read_touches(spark, data_dir))
    return attribution.heuristic_attribution(endpoints, models=[LAST_TOUCH])


def heuristic_attribution(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Publish first- and last-touch shares as a view, and create their table if it is missing."""
    warehouse = warehouse or Warehouse.scratch(spark)
    write_provenance = replace(
        stored.opening(warehouse, spark, data_dir), models=list(SINGLE_TOUCH_MODELS)
    )
    shares = attribution.heuristic_attribution(
        journey_ends(read_touches(spark, data_dir))
    )
    return gold.shares(warehouse).create(
        publish(shares, "attribution_view"), write_provenance
    )


def markov_attribution_merge(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Validate the Markov chain and merge its shares into the gold table for all three models."""
    warehouse = warehouse or Warehouse.scratch(spark)
    table = gold.shares(warehouse)
    write_provenance = stored.opening(warehouse, spark, data_dir)
    if (latest := table.latest()) and latest.provenance != write_provenance.provenance:
        raise ProvenanceError(
            f"{table.name} reflects later deliveries; stored_model_report fits the chain to those"
        )
    counts = materialize(tally(read_touches(spark, data_dir)))
    table.create(
        attribution.end_shares(counts),
        replace(write_provenance, models=list(SINGLE_TOUCH_MODELS)),
    )
    updates = publish(
        attribution.markov_shares(counts), "markov_chain_attribution_update"
    )
    return gold.merge_shares(table, updates, write_provenance, [MARKOV_CHAIN])


def attribution_refresh(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Incrementally refresh the stored journeys and first- and last-touch shares for each batch."""
    store = JourneyStore(warehouse or Warehouse.scratch(spark))
    shares = refresh_single_touch_shares(store, spark, data_dir)
    return shares.where(F.col("attribution_model").isin(*SINGLE_TOUCH_MODELS))


def refresh_single_touch_shares(
    store: JourneyStore, spark: SparkSession, data_dir: str
) -> DataFrame:
    """Merge each batch into the journeys and then the shares, and return the stored shares."""
    stored.initialize_store(store, spark, data_dir).refresh_shares(store.log.opening)
    for batch_no, batch in read_touch_batches(spark, data_dir).items():
        store.refresh_shares(store.deliver(batch, batch_no))
    store.follow()
    return store.refresh_shares()


def attributed_conversions(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Write each model's channel shares as rounded conversion counts."""
    table = (warehouse or Warehouse.scratch(spark)).table(CONVERSIONS_TABLE)
    return table.replace(
        stored.credit(warehouse, spark, data_dir).drop("attribution_percent")
    )


def campaign_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute attribution per campaign, each with its own journeys and Markov chain."""
    group_cols = ["campaign_id"]
    return attribution.compute_attribution(
        tally(read_touches(spark, data_dir), group_cols), group_cols
    )


def segment_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute attribution per market and device, using each user's latest profile."""
    visitors = read_dataset(spark, data_dir, "visitors")
    segmented_touches = segments.with_segments(read_touches(spark, data_dir), visitors)
    return attribution.compute_attribution(
        tally(segmented_touches, segments.SEGMENT_COLUMNS), segments.SEGMENT_COLUMNS
    )


def lookback_attribution(
    spark: SparkSession, data_dir: str, windows: Sequence[int] = (1, 7, 30)
) -> DataFrame:
    """Compute attribution per lookback window, in days before each journey's last touch."""
    group_cols = ["lookback_days"]
    windowed_touches = segments.explode_lookback_windows(
        read_touches(spark, data_dir), windows
    )
    return attribution.compute_attribution(
        tally(windowed_touches, group_cols), group_cols
    )


def weekly_attribution_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill attribution shares as of the end of each week."""
    return attribution.compute_attribution(
        weekly_cumulative_counts(read_touches(spark, data_dir)), ["week_start"]
    )


def attribution_shift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare shares before and after the new batches, flagging added and removed channels."""
    new_touches = read_dataset(spark, data_dir, "touch_batches")
    return attribution.attribution_shift(
        count_before_and_after(read_touches(spark, data_dir), new_touches)
    )


def cleaned_attribution(
    spark: SparkSession, data_dir: str, max_touches: int = 100
) -> DataFrame:
    """Compare shares before and after filtering out duplicates, missing user IDs and bots."""
    touches = read_touches(spark, data_dir)
    raw_counts = tally(touches)
    clean_counts = tally(quality.clean_touches(touches, max_touches))
    counts = raw_counts.selectExpr("*", "false AS after").union(
        clean_counts.selectExpr("*", "true AS after")
    )
    return attribution.compare_attribution(counts, "raw_percent", "clean_percent").drop(
        "status"
    )

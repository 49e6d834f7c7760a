"""Jobs that replay the stored tables through the streaming jobs and return the final tables.

Each job stops its stream partway and restarts it from the checkpoint. An interrupted job resumes
when rerun with the same warehouse. To process a live feed, call the functions in
:mod:`pathcredit.streaming` with your own stream and warehouse.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pathcredit.functions.clock import utc_week
from pathcredit.operators.exports import lay_out_exports
from pathcredit.operators.gold import ATTRIBUTION_TABLE, JOURNEYS_TABLE
from pathcredit.operators.refresh import JourneyStore
from pathcredit.operators.spend import spend_by_channel
from pathcredit.plans.stored import load_budgets, initialize_store
from pathcredit.sources.datasets import read_dataset, read_touches
from pathcredit.sources.warehouse import Warehouse
from pathcredit.streaming import attribution, counters, ingest, journeys
from pathcredit.streaming.runner import (
    STREAM,
    StreamJob,
    publish_files_once,
    replay_as_stream,
)


def stream_csv_ingest(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Ingest CSV exports from a landing folder, processing each file exactly once."""
    warehouse = warehouse or Warehouse.scratch(spark)
    lines = read_dataset(spark, data_dir, "touch_lines")
    in_first_batch = F.hash("file_name") < 0
    for name, batch_df in ("first", lines.where(in_first_batch)), (
        "rest",
        lines.where(~in_first_batch),
    ):
        write_exports = partial(lay_out_exports, batch_df)
        landing_dir = publish_files_once(
            spark, warehouse.landing(ingest.BRONZE), name, write_exports
        )
        ingest.ingest_exports(landing_dir, warehouse).awaitTermination()
    bronze_table = warehouse.qualified(ingest.BRONZE)
    spark.catalog.refreshTable(bronze_table)
    return spark.table(bronze_table)


def stream_touch_dedup(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Deduplicate streamed touches against earlier ones, then append and return the new touches."""
    warehouse = warehouse or Warehouse.scratch(spark)
    job = partial(
        ingest.add_new_touches,
        warehouse=warehouse,
        stored=read_touches(spark, data_dir),
    )
    _replay_batches(spark, data_dir, job, warehouse.landing(ingest.ADDED_TOUCHES_TABLE))
    return warehouse.log(ingest.ADDED_TOUCHES_TABLE).read()


def stream_journey_upsert(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Upsert journeys from a stream, merging late-arriving touches in event-time order."""
    warehouse = warehouse or Warehouse.scratch(spark)
    store = initialize_store(JourneyStore(warehouse, STREAM), spark, data_dir)
    job = partial(journeys.upsert_journeys, warehouse=warehouse)
    _replay_batches(spark, data_dir, job, warehouse.landing(JOURNEYS_TABLE))
    return store.journeys.read()


def stream_attribution_refresh(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Refresh the stored attribution shares of all three models from a stream."""
    warehouse = warehouse or Warehouse.scratch(spark)
    archive = read_touches(spark, data_dir)
    job = partial(attribution.track_attribution, warehouse=warehouse, archive=archive)
    _replay_batches(spark, data_dir, job, warehouse.landing(ATTRIBUTION_TABLE))
    return warehouse.table(ATTRIBUTION_TABLE).read()


def stream_channel_activity(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Count touches per channel in hourly windows, with a one-day watermark."""
    warehouse = warehouse or Warehouse.scratch(spark)
    job = partial(counters.monitor_channel_activity, warehouse=warehouse)
    _replay_batches(
        spark, data_dir, job, warehouse.landing(counters.CHANNEL_ACTIVITY_TABLE)
    )
    return warehouse.table(counters.CHANNEL_ACTIVITY_TABLE).read()


def stream_transition_matrix(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Update the transition matrix from streamed touches, retracting invalidated transitions."""
    warehouse = warehouse or Warehouse.scratch(spark)
    job = partial(attribution.track_transitions, warehouse=warehouse)
    _replay_touches(
        spark, data_dir, job, warehouse.landing(attribution.TRANSITIONS_TABLE)
    )
    return warehouse.table(attribution.TRANSITIONS_TABLE).read()


def stream_conversions_by_date(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Update daily conversion counts from a stream, including corrections to past dates."""
    warehouse = warehouse or Warehouse.scratch(spark)
    job = partial(counters.count_conversions, warehouse=warehouse)
    _replay_touches(
        spark, data_dir, job, warehouse.landing(counters.CONVERSIONS_BY_DATE_TABLE)
    )
    return warehouse.table(counters.CONVERSIONS_BY_DATE_TABLE).read().orderBy("date")


def stream_campaign_cost(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Maintain a running cost per conversion event for each campaign and channel."""
    spend = spend_by_channel(load_budgets(warehouse, spark, data_dir))
    warehouse = warehouse or Warehouse.scratch(spark)
    job = partial(counters.track_campaign_cost, warehouse=warehouse, spend=spend)
    _replay_touches(
        spark, data_dir, job, warehouse.landing(counters.CAMPAIGN_COST_TABLE)
    )
    return warehouse.table(counters.CAMPAIGN_COST_TABLE).read()


def stream_conversion_credit(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Join each streamed conversion to the user's latest ad in a seven-day lookback window."""
    warehouse = warehouse or Warehouse.scratch(spark)
    job = partial(journeys.credit_conversions, warehouse=warehouse)
    _replay_touches(
        spark, data_dir, job, warehouse.landing(journeys.CREDITED_CONVERSIONS_TABLE)
    )
    return journeys.credited_conversions(warehouse).read().drop("day")


def stream_expiring_journeys(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Sessionize streamed touches into journeys with a seven-day inactivity gap."""
    warehouse = warehouse or Warehouse.scratch(spark)
    job = partial(journeys.track_expiring_journeys, warehouse=warehouse)
    _replay_touches(
        spark, data_dir, job, warehouse.landing(journeys.EXPIRING_JOURNEYS_TABLE)
    )
    journeys_df = journeys.expiring_journeys(warehouse).read()
    return journeys_df.selectExpr(
        "* EXCEPT (first_touch, last_touch, day)",
        "first_touch.channel AS first_interaction",
        "last_touch.channel AS last_interaction",
    )


def _replay_touches(
    spark: SparkSession, data_dir: str, job: StreamJob, landing: str
) -> None:
    replay_as_stream(read_touches(spark, data_dir), utc_week("time"), job, landing)


def _replay_batches(
    spark: SparkSession, data_dir: str, job: StreamJob, landing: str
) -> None:
    replay_as_stream(
        read_dataset(spark, data_dir, "touch_batches"), F.col("batch_no"), job, landing
    )

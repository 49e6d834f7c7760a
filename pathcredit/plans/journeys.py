"""Jobs that build and incrementally refresh the journey table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pathcredit.operators import gold, journeys, quality
from pathcredit.operators.refresh import JourneyStore, describe_files
from pathcredit.plans import stored
from pathcredit.sources.catalog import publish
from pathcredit.sources.datasets import read_dataset, read_touch_batches, read_touches
from pathcredit.sources.warehouse import Warehouse

_HISTORY_COLUMNS = ("version", "operation", "batch_no", "rows_inserted", "rows_changed")


def touch_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dense-rank each user's touches by time; touches with equal timestamps share a rank."""
    return journeys.touch_order(read_touches(spark, data_dir))


def user_journeys(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Publish one ordered journey per user, create the table if missing, and cluster it by user."""
    warehouse = warehouse or Warehouse.scratch(spark)
    table = gold.journey_table(warehouse)
    provenance = stored.opening(warehouse, spark, data_dir)
    journeys_df = journeys.user_journeys(read_touches(spark, data_dir))
    table.create(publish(journeys_df, "user_journey_view"), provenance)
    return table.cluster("uid")


def journey_parts(
    spark: SparkSession, data_dir: str, part_touches: int = 1000
) -> DataFrame:
    """Split each journey into numbered parts of at most ``part_touches`` touches."""
    return journeys.build_journey_parts(read_touches(spark, data_dir), part_touches)


def cluster_by_user(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Compact and cluster the journey table, and return the ``uid`` range of each file.

    If the table is missing, it is first created from hash-partitioned, unclustered journeys.
    """
    warehouse = warehouse or Warehouse.scratch(spark)
    table = gold.journey_table(warehouse)
    if not table.exists():
        num_partitions = max(2, int(spark.conf.get("spark.sql.shuffle.partitions")))
        journeys_df = journeys.user_journeys(read_touches(spark, data_dir))
        table.create(
            journeys_df.repartition(num_partitions, "uid"),
            stored.opening(warehouse, spark, data_dir),
        )
    return describe_files(table.cluster("uid"))


def journey_upsert(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Upsert the stored journeys from every touch batch that has not been processed yet."""
    store = stored.initialize_store(
        JourneyStore(warehouse or Warehouse.scratch(spark)), spark, data_dir
    )
    for batch_no, batch_df in read_touch_batches(spark, data_dir).items():
        store.deliver(batch_df, batch_no)
    store.follow()
    return store.journeys.read()


def table_history(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Create, compact and refresh the journey table, then return its write history for auditing."""
    store = stored.initialize_store(
        JourneyStore(warehouse or Warehouse.scratch(spark)), spark, data_dir
    )
    if store.journeys.latest().version == 0:
        store.journeys.cluster("uid")
    journey_upsert(spark, data_dir, store.warehouse)
    return store.journeys.history().select(*_HISTORY_COLUMNS, "rows_total")


def withdrawal_audit(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    batch_no: int | None = None,
) -> DataFrame:
    """Roll back a merged batch and return the write history of the touch log and journey table.

    Each write lists its inserted, updated and deleted row counts, and the batches (``deliveries``)
    that the table included afterwards. ``batch_no`` defaults to the first batch.
    """
    store = stored.initialize_store(
        JourneyStore(warehouse or Warehouse.scratch(spark)), spark, data_dir
    )
    stored.merge_and_roll_back(store, spark, data_dir, batch_no)
    log_history_df, journey_history_df = (
        store.log.provenance_of(table).withColumn("table_name", F.lit(table.name))
        for table in (store.log, store.journeys)
    )
    history_df = log_history_df.union(journey_history_df)
    return history_df.select(
        "table_name", *_HISTORY_COLUMNS, "rows_deleted", "rows_total", "deliveries"
    )


def journey_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each journey in the batches as new, extended, or gaining or losing a conversion."""
    batches_df = read_dataset(spark, data_dir, "touch_batches")
    return quality.journey_changes(read_touches(spark, data_dir), batches_df)

"""Accessors and provenance checks for the warehouse tables shared across jobs."""

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame

from pathcredit.operators import journeys
from pathcredit.operators.attribution import ATTRIBUTION_KEY
from pathcredit.operators.touch_log import DatePartitionedLog, UserBucketedLog
from pathcredit.sources.audit import WriteProvenance
from pathcredit.sources.keyed import KeyedTable
from pathcredit.sources.logs import LogTable
from pathcredit.sources.tables import Table
from pathcredit.sources.warehouse import Warehouse

BRONZE_TABLE = "bronze"
TOUCH_LOG_TABLE = "touch_log"
JOURNEYS_TABLE = "gold_user_journey"
JOURNEY_PARTS_TABLE = "gold_journey_parts"
ATTRIBUTION_TABLE = "gold_attribution"
AD_SPEND_TABLE = "gold_ad_spend"


def bronze(warehouse: Warehouse) -> DatePartitionedLog:
    """Return the bronze table of touches ingested from CSV exports."""
    return warehouse.open(DatePartitionedLog, BRONZE_TABLE)


def touch_log(warehouse: Warehouse, name: str = TOUCH_LOG_TABLE) -> UserBucketedLog:
    """Return the log of typed touches and their ingestion batches."""
    return warehouse.open(UserBucketedLog, name)


def journey_table(warehouse: Warehouse, in_parts: bool = False) -> KeyedTable:
    """Return the table of journeys, or of bounded journey parts for logs with very heavy users."""
    if in_parts:
        return warehouse.keyed(JOURNEY_PARTS_TABLE, ["uid", "part_no"])
    return warehouse.keyed(JOURNEYS_TABLE, ["uid"])


def shares(warehouse: Warehouse) -> Table:
    """Return the table of attribution shares per model and channel."""
    return warehouse.table(ATTRIBUTION_TABLE)


def get_budget_log(warehouse: Warehouse) -> LogTable:
    """Return the campaign budget log."""
    return warehouse.log(AD_SPEND_TABLE)


def require_source(warehouse: Warehouse, source: str | None) -> None:
    """Raise if the warehouse's journeys or shares were built from a different source log."""
    for table in (
        journey_table(warehouse),
        journey_table(warehouse, True),
        shares(warehouse),
    ):
        table.require_source(source)


def find_matching_journeys(
    warehouse: Warehouse, lineage: WriteProvenance
) -> DataFrame | None:
    """Return stored journeys with matching provenance, if any, preferring the parts table."""
    for table in journey_table(warehouse, True), journey_table(warehouse):
        if (latest := table.latest()) and latest.provenance == lineage.provenance:
            return table.read()
    return None


def outcomes(stored: DataFrame) -> DataFrame:
    """Return each user's first touch, last touch and outcome from stored journeys or parts."""
    return (
        journeys.summarize_journey_parts(stored)
        if "part_no" in stored.columns
        else stored
    )


def merge_shares(
    table: Table, updates: DataFrame, lineage: WriteProvenance, models: Sequence[str]
) -> DataFrame:
    """Upsert shares for ``models`` without deleting rows, and record which models are current."""
    table.require_source(lineage.source)
    if (latest := table.latest()) and latest.provenance == lineage.provenance:
        models = [*latest.models, *models]
    return table.merge(
        updates, ATTRIBUTION_KEY, replace(lineage, models=sorted(set(models)))
    )

"""Jobs that ingest and validate raw data."""

from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from pathcredit.operators import channel_names, gold, quality, spend
from pathcredit.operators.exports import RestoredExports
from pathcredit.sources.audit import WriteProvenance
from pathcredit.sources.csv_exports import ExportFolder, preview_exports
from pathcredit.sources.datasets import read_dataset, read_touches
from pathcredit.sources.scratch import materialize, staging_folder
from pathcredit.sources.warehouse import Warehouse

# Default campaign to insert, with its budget split evenly across five channels.
DEFAULT_CAMPAIGN = "new_campaign"
DEFAULT_BUDGET = 10_000.0
EVEN_SPLIT = dict.fromkeys(
    ["Social Feed", "Photo Stories", "Banner", "Search Ads", "Video"], 0.2
)
DEFAULT_START = datetime(2018, 7, 31, tzinfo=UTC)
# Provenance of the write that appends the campaign to the existing budgets.
FIRST_CAMPAIGN_PROVENANCE = WriteProvenance(batch_no=1)

REJECTS_TABLE = "bronze_rejects"


def csv_preview(
    spark: SparkSession, data_dir: str, records: int = 5, exports: str | None = None
) -> DataFrame:
    """Preview a few raw, untyped records from the CSV exports before ingestion."""
    with export_folder(exports, spark, data_dir) as folder:
        return materialize(preview_exports(spark, folder.path, records))


def csv_ingest(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    append: bool = False,
    exports: str | None = None,
) -> DataFrame:
    """Load the CSV exports into the bronze table, which must not exist unless ``append`` is set.

    The table is partitioned by UTC ``date``. Appending skips files that were already ingested.
    """
    bronze = gold.bronze(warehouse or Warehouse.scratch(spark))
    if bronze.exists() and not append:
        raise FileExistsError(f"{bronze.folder.path} already holds data")
    with export_folder(exports, spark, data_dir) as folder:
        folder.append_new(bronze, folder.files(), folder.touches)
        return bronze.create(folder.touches([])).drop("date")


def csv_reject_capture(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    exports: str | None = None,
) -> DataFrame:
    """Load the CSV exports and write malformed lines to a rejects table with file name and errors.

    The bronze table still gets a row for each malformed line. Both tables ingest each file once.
    """
    warehouse = warehouse or Warehouse.scratch(spark)
    bronze = gold.bronze(warehouse)
    rejects = warehouse.log(REJECTS_TABLE)
    with export_folder(exports, spark, data_dir) as folder:
        files = folder.files()
        for table, read_files in (bronze, folder.touches), (
            rejects,
            folder.malformed_lines,
        ):
            folder.append_new(table, files, read_files)
            table.create(read_files([]))
    return rejects.read()


def channel_name_unification(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    unified_dir: str | None = None,
) -> DataFrame:
    """Normalize channel names in touches and budgets, write both, and return the name mapping.

    ``unified_dir`` is a new directory, in the warehouse by default, that downstream jobs can use as
    their ``data_dir``. Its tables are also registered with a ``unified_`` prefix.
    """
    warehouse = warehouse or Warehouse.scratch(spark)
    unified_dir = unified_dir or warehouse.folder / warehouse.folder.fresh_name(
        "unified"
    )

    def write_and_register(name: str, df: DataFrame) -> DataFrame:
        df.write.parquet(f"{unified_dir}/{name}.parquet")
        return warehouse.register(
            f"unified_{name}", f"{unified_dir}/{name}.parquet", df.schema
        )

    touches = read_touches(spark, data_dir)
    ad_spend = read_dataset(spark, data_dir, "ad_spend")
    name_mapping = write_and_register(
        "spellings", channel_names.spellings(touches, ad_spend)
    )
    usage_counts = channel_names.count_channel_usage(
        write_and_register(
            "touches", channel_names.normalize_touch_channels(touches, name_mapping)
        ),
        write_and_register(
            "ad_spend", channel_names.normalize_budget_channels(ad_spend, name_mapping)
        ),
    ).toDF("channel", "channel_touches", "channel_budget_entries")
    return name_mapping.join(usage_counts, "channel").select(
        *name_mapping.columns, *usage_counts.columns[1:]
    )


def ad_spend_insert(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    campaign_id: str = DEFAULT_CAMPAIGN,
    budget: float = DEFAULT_BUDGET,
    channel_shares: Mapping[str, float] = EVEN_SPLIT,
    start: datetime = DEFAULT_START,
) -> DataFrame:
    """Write the input budgets, append one campaign, and return the rows exploded by channel.

    This overwrites the table. Use ``campaign_append`` to add further campaigns.
    """
    table = gold.get_budget_log(warehouse or Warehouse.scratch(spark))
    table.replace(read_dataset(spark, data_dir, "ad_spend"))
    campaign = spend.create_campaign_budget(
        spark, campaign_id, budget, channel_shares, start
    )
    table.append(campaign, FIRST_CAMPAIGN_PROVENANCE)
    return table.read().selectExpr(
        "campaign_id",
        "total_spend_in_dollars",
        "campaign_start_date",
        "explode_outer(channel_spend) AS (channel, pct_spend)",
    )


def touch_quarantine(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Write the valid touches, and quarantine and return those that would corrupt journeys."""
    warehouse = warehouse or Warehouse.scratch(spark)
    valid_touches, invalid_touches = quality.validate_touches(
        read_touches(spark, data_dir)
    )
    warehouse.table("accepted_touches").replace(valid_touches)
    return warehouse.table("quarantined_touches").replace(invalid_touches)


def campaign_budget_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each campaign's budget rows and reconcile them with the touches actually served."""
    ad_spend = read_dataset(spark, data_dir, "ad_spend")
    return quality.campaign_budget_audit(read_touches(spark, data_dir), ad_spend)


def conversion_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the counts of conversion events, converting journeys and purchases."""
    purchases = read_dataset(spark, data_dir, "purchases")
    return quality.conversion_reconciliation(read_touches(spark, data_dir), purchases)


@contextmanager
def export_folder(
    exports: str | None, spark: SparkSession, data_dir: str
) -> Iterator[ExportFolder]:
    """Yield the ``exports`` directory if given, or a temporary one restored from archived lines."""
    if exports:
        yield ExportFolder(spark, exports)
        return
    with staging_folder(spark, "exports") as folder:
        yield RestoredExports(read_dataset(spark, data_dir, "touch_lines"), folder)

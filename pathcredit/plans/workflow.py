"""End-to-end pipelines from touches and budgets to a spend plan, persisting every table.

Journeys are stored in bounded parts to limit row size for high-volume users. Each job can be
rerun against the same warehouse, including after an interruption.
"""

import uuid
from collections.abc import Mapping
from dataclasses import replace
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pathcredit.functions.states import register_sql_functions
from pathcredit.operators import (
    attribution,
    chain,
    gold,
    journeys,
    removal,
    reports,
    spend,
    tally,
)
from pathcredit.operators.refresh import (
    JourneyStore,
    AttributionStore,
    build_rollback_report,
)
from pathcredit.operators.spend_reports import store_spend_reports
from pathcredit.operators.stored_reports import (
    BASE_RATE_TABLE,
    CONVERSIONS_BY_DATE_TABLE,
    ExportRefresh,
    compare_stored_models,
)
from pathcredit.plans import ingest, stored
from pathcredit.plans.attribution import refresh_single_touch_shares
from pathcredit.sources.audit import WriteProvenance, ProvenanceError
from pathcredit.sources.catalog import publish
from pathcredit.sources.datasets import read_dataset, read_touch_batches
from pathcredit.sources.scratch import materialize
from pathcredit.sources.warehouse import Warehouse

REPORT_HISTORY = "spend_report_history"

_HISTORY_COLUMNS = (
    "batch_no int, campaign_id string, channel string, dollar_spend double, "
    "attribution_model string, conversions_attributed double, cpa_in_dollars double, "
    "proposed_dollar_spend double, stale boolean"
)


def attribution_workflow(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    exports: str | None = None,
    keep_bronze: bool = False,
) -> DataFrame:
    """Load the CSV exports, build every table and view from them, and compare the models.

    ``exports`` is a folder of CSV files and defaults to the archived lines. The bronze table is
    overwritten unless ``keep_bronze`` is set and a previous load has completed. Existing budgets
    are preserved.
    """
    warehouse = warehouse or Warehouse.scratch(spark)
    bronze, provenance = _load_bronze(warehouse, data_dir, exports, keep_bronze)
    return build_tables(
        bronze, stored.load_budgets(warehouse, spark, data_dir), warehouse, provenance
    )


def new_campaign_plan(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    exports: str | None = None,
    keep_bronze: bool = False,
    campaign_id: str = ingest.DEFAULT_CAMPAIGN,
    budget: float = ingest.DEFAULT_BUDGET,
    channel_shares: Mapping[str, float] = ingest.EVEN_SPLIT,
    start: datetime = ingest.DEFAULT_START,
) -> DataFrame:
    """Load the CSV exports, add a campaign, and return CPA and proposed spend per budget row."""
    warehouse = warehouse or Warehouse.scratch(spark)
    bronze, provenance = _load_bronze(warehouse, data_dir, exports, keep_bronze)
    attribution_df = _store_models(bronze, warehouse, provenance)
    ingest.ad_spend_insert(
        spark, data_dir, warehouse, campaign_id, budget, channel_shares, start
    )
    return store_spend_reports(attribution_df, warehouse, provenance).by_budget_row()


def csv_export_refresh(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    exports: str | None = None,
    deliveries: int = 3,
) -> DataFrame:
    """Incrementally load CSV exports into bronze, refreshing the spend plan after each batch.

    Files in ``exports`` that are not yet in bronze form a single batch. If ``exports`` is omitted,
    the archived exports are sorted by name and split round-robin into ``deliveries`` batches.
    Return the stored shares, conversions and costs as of each batch loaded so far.
    """
    warehouse = warehouse or Warehouse.scratch(spark)
    refresh = ExportRefresh(warehouse)
    gold.get_budget_log(warehouse).create(
        stored.load_budgets(warehouse, spark, data_dir)
    )
    with ingest.export_folder(exports, spark, data_dir) as folder:
        files = folder.files()
        if exports:
            refresh.deliver(folder, files)
            return refresh.results()
        for batch_index in range(min(deliveries, len(files))):
            if refresh.deliver(folder, files[batch_index::deliveries]) != {
                batch_index + 1
            }:
                raise ProvenanceError(
                    "bronze has taken the archived exports in other deliveries"
                )
    return refresh.results()


def spend_report_refresh(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Refresh the spend reports after each batch and return the per-batch cost history."""
    warehouse = warehouse or Warehouse.scratch(spark)
    store = stored.initialize_store(AttributionStore(warehouse), spark, data_dir)
    gold.get_budget_log(warehouse).create(read_dataset(spark, data_dir, "ad_spend"))
    history = warehouse.log(REPORT_HISTORY)
    for batch_no, batch_df in read_touch_batches(spark, data_dir).items():
        if not history.has(WriteProvenance(batch_no)):
            version = store.log.append(
                batch_df.drop("batch_no"), WriteProvenance(batch_no)
            )
            provenance = WriteProvenance(
                batch_no, source=store.log.source, log_version=version
            )
            spend_reports = store_spend_reports(
                materialize(store.credit_after(version)), warehouse, provenance
            )
            report_df = spend_reports.by_model(store.current_shares())
            history.append(
                report_df.select(F.lit(batch_no).alias("batch_no"), "*"), provenance
            )
    return history.create(spark.createDataFrame([], _HISTORY_COLUMNS))


def stored_model_report(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    report_only: bool = False,
) -> DataFrame:
    """Refresh the gold tables, then fit the chain and compare the models from those tables alone.

    The report reopens the warehouse using only its path and database. In a later session, set
    ``report_only`` to skip reading the input tables; the gold tables must already exist.
    """
    warehouse = warehouse or Warehouse.scratch(spark)
    if not report_only:
        in_parts = not gold.journey_table(warehouse).exists()
        refresh_single_touch_shares(
            JourneyStore(warehouse, in_parts=in_parts), spark, data_dir
        )
        gold.get_budget_log(warehouse).create(read_dataset(spark, data_dir, "ad_spend"))
    return compare_stored_models(
        Warehouse(spark, warehouse.folder.path, warehouse.database)
    )


def delivery_rollback(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    batch_no: int | None = None,
) -> DataFrame:
    """Roll back a merged batch (the first by default) and report the effect on its users."""
    warehouse = warehouse or Warehouse.scratch(spark)
    store = stored.initialize_store(AttributionStore(warehouse), spark, data_dir)
    rolled_back_df = stored.merge_and_roll_back(store, spark, data_dir, batch_no)
    if (full_journey_store := JourneyStore(warehouse)).journeys.latest():
        full_journey_store.follow()
    return build_rollback_report(rolled_back_df, store.journeys.read())


def build_tables(
    touches: DataFrame,
    ad_spend: DataFrame,
    warehouse: Warehouse,
    provenance: WriteProvenance | None = None,
) -> DataFrame:
    """Overwrite journeys, shares, conversion reports and spend reports, and register their views.

    ``provenance`` identifies the source log of the touches so its later batches can be applied
    incrementally. ``ad_spend`` is stored only if no budgets exist. Return a per-channel comparison
    of the models and spend plans.
    """
    provenance = provenance or WriteProvenance(
        source=f"touches {uuid.uuid4().hex[:12]}", log_version=0
    )
    attribution_df = _store_models(touches, warehouse, provenance)
    outcomes = journeys.summarize_journey_parts(
        gold.journey_table(warehouse, in_parts=True).read()
    )
    warehouse.table(BASE_RATE_TABLE).replace(
        reports.base_conversion_rate(outcomes), provenance
    )
    warehouse.table(CONVERSIONS_BY_DATE_TABLE).replace(
        reports.conversions_by_date(touches), provenance
    )
    register_sql_functions(warehouse.spark)
    publish(tally.state_transitions(touches), "markov_state_transitions")

    gold.get_budget_log(warehouse).create(ad_spend)
    spend_reports = store_spend_reports(attribution_df, warehouse, provenance)
    return spend.model_comparison(
        attribution_df, spend_reports.costs, spend_reports.plan
    )


def _load_bronze(
    warehouse: Warehouse, data_dir: str, exports: str | None, keep_bronze: bool
) -> tuple[DataFrame, WriteProvenance]:
    """Return bronze touches and provenance, identifying an externally written table by its path."""
    table = gold.bronze(warehouse)
    gold.require_source(warehouse, table.source or table.folder.path)
    if not (keep_bronze and table.exists()):
        with ingest.export_folder(exports, warehouse.spark, data_dir) as folder:
            folder.load_anew(table)
    source, version = (
        table.latest().provenance if table.latest() else (table.folder.path, 0)
    )
    return table.read(), WriteProvenance(source=source, log_version=version)


def _store_models(
    touches: DataFrame, warehouse: Warehouse, provenance: WriteProvenance
) -> DataFrame:
    """Write the journeys, transition matrix and shares; return shares with attributed conversions.

    Full paths are exposed only as a view, so they are assembled only when queried.
    """
    table = gold.journey_table(warehouse, in_parts=True)
    table.load(journeys.build_journey_parts(touches), provenance)
    publish(journeys.merge_journey_parts(table.read()), "user_journey_view")
    counts = materialize(tally.tally(touches))
    matrix = chain.transition_matrix(chain.transition_counts(counts))
    matrix = warehouse.table("gold_transition_matrix").replace(matrix, provenance)
    single_touch_shares = publish(attribution.end_shares(counts), "attribution_view")
    markov_shares = removal.markov_attribution(publish(matrix, "transition_matrix"))
    shares = single_touch_shares.unionByName(
        publish(markov_shares, "markov_chain_attribution_update")
    )
    shares = gold.shares(warehouse).replace(
        shares, replace(provenance, models=list(attribution.MODELS))
    )
    return materialize(
        spend.attributed_conversions(
            shares, journeys.summarize_journey_parts(table.read())
        )
    )

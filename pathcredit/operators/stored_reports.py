"""Reports maintained or built from warehouse tables, without rereading the source data."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pathcredit.functions.states import register_sql_functions
from pathcredit.operators import chain, gold, removal, reports, spend, stored_paths
from pathcredit.operators.attribution import ATTRIBUTION_KEY
from pathcredit.operators.refresh import AttributionStore
from pathcredit.operators.spend_reports import store_spend_reports
from pathcredit.operators.touch_log import Change
from pathcredit.sources.audit import WriteProvenance, ProvenanceError
from pathcredit.sources.catalog import publish
from pathcredit.sources.csv_exports import ExportFile, ExportFolder
from pathcredit.sources.scratch import materialize
from pathcredit.sources.warehouse import Warehouse

BASE_RATE_TABLE = "base_conversion_rate"
CONVERSIONS_BY_DATE_TABLE = "conversions_by_date"
EXPORT_HISTORY_TABLE = "export_refresh_history"

_RESULT_SCHEMA = (
    "delivery_no int, attribution_model string, channel string, attribution_percent double, "
    "conversions_attributed double, mean_cpa double, touches bigint, journeys bigint"
)


class ExportRefresh:
    """Loads batches of CSV files into bronze and refreshes journeys, attribution and all reports.

    Builds the tables from the first batch, or resumes from an earlier load. Tables derived from a
    different log are rejected before anything is written. The budgets must already be stored.
    """

    def __init__(self, warehouse: Warehouse):
        self.warehouse = warehouse
        self.bronze = gold.bronze(warehouse)
        gold.require_source(warehouse, self.bronze.source)
        self.store = AttributionStore(warehouse, log=self.bronze)
        self.history = warehouse.log(EXPORT_HISTORY_TABLE)

    def deliver(self, folder: ExportFolder, files: Sequence[ExportFile]) -> set[int]:
        """Ingest any new files as one batch, then process all pending changes.

        Returns the numbers of the batches that contain the given files.
        """
        batch_numbers = folder.append_new(self.bronze, files, folder.touches)
        if self.bronze.latest():
            # If the tables were built from several batches at once, report from that version on.
            built_version = self.bronze.position_of(self.store.attribution)
            for change in self.bronze.changes(max(self._reported(), built_version - 1)):
                is_first = self._reported() < self.bronze.opening
                write_history = (
                    self.history.replace if is_first else self.history.append
                )
                write_history(self._report(change), change.cause)
        return batch_numbers

    def results(self) -> DataFrame:
        """Return the stored attribution shares, conversions and mean CPA after each batch."""
        if self.history.exists():
            return self.history.read()
        return self.warehouse.spark.createDataFrame([], _RESULT_SCHEMA)

    def _reported(self) -> int:
        return self.bronze.position_of(self.history)

    def _report(self, change: Change) -> DataFrame:
        attribution = materialize(self.store.credit_after(change.version))
        rates = reports.base_conversion_rate(gold.outcomes(self.store.journeys.read()))
        rates = self.warehouse.table(BASE_RATE_TABLE).replace(rates, change.cause)
        self._count_by_date(change)
        costs = store_spend_reports(attribution, self.warehouse, change.cause).costs
        mean_cpa = costs.groupBy(*ATTRIBUTION_KEY).agg(
            F.avg("cpa_in_dollars").alias("mean_cpa")
        )
        return attribution.join(mean_cpa, list(ATTRIBUTION_KEY), "left").select(
            F.lit(change.cause.batch_no).alias("delivery_no"),
            "*",
            F.lit(change.write.rows_total).cast("bigint").alias("touches"),
            F.zeroifnull(rates.agg(F.sum("count")).scalar()).alias("journeys"),
        )

    def _count_by_date(self, change: Change) -> None:
        """Increment the daily counts if they lack only this batch; otherwise recompute them."""
        table = self.warehouse.table(CONVERSIONS_BY_DATE_TABLE)
        provenance = latest.provenance if (latest := table.latest()) else None
        is_append = not change.opens and not change.cause.withdrawn
        if is_append and provenance == (change.cause.source, change.version - 1):
            combined = table.read().unionByName(
                reports.conversions_by_date(change.rows)
            )
            totals = combined.groupBy("interaction_type", "date").agg(
                F.sum("count").alias("count")
            )
            counts = totals.select(combined.columns)
        else:
            counts = reports.conversions_by_date(self.bronze.as_of(change.version))
        table.replace(counts, change.cause)


def compare_stored_models(warehouse: Warehouse) -> DataFrame:
    """Fit the Markov chain to stored journeys, merge its shares, and compare models and budgets.

    Reads only gold tables and writes only the attribution shares. The result includes
    ``total_transitions`` and ``removal_effect`` for each channel in the chain. Also publishes the
    state transitions and the transition matrix.
    """
    table = gold.shares(warehouse)
    budgets = gold.get_budget_log(warehouse).read()
    if (latest := table.latest()) is None:
        raise FileNotFoundError(
            f"{table.name} has not been stored in {table.folder.path}"
        )
    if not any(
        gold.journey_table(warehouse, in_parts).latest() for in_parts in (True, False)
    ):
        raise FileNotFoundError(
            f"no journeys have been stored in {warehouse.folder.path}"
        )
    if (journeys := gold.find_matching_journeys(warehouse, latest)) is None:
        raise ProvenanceError(
            f"the journeys and {table.name} reflect different deliveries"
        )

    register_sql_functions(warehouse.spark)
    publish(stored_paths.state_transitions(journeys), "markov_state_transitions")
    matrix = chain.validate_transition_matrix(
        chain.transition_matrix(stored_paths.transition_counts(journeys))
    )
    matrix = publish(materialize(matrix), "transition_matrix")
    provenance = WriteProvenance(
        request_id="fit the chain", source=latest.source, log_version=latest.log_version
    )
    markov = publish(
        removal.markov_attribution(matrix), "markov_chain_attribution_update"
    )
    shares = gold.merge_shares(table, markov, provenance, [removal.MARKOV_CHAIN])

    attribution = materialize(
        spend.attributed_conversions(shares, gold.outcomes(journeys))
    )
    comparison = spend.compare_models(attribution, spend.spend_by_channel(budgets))
    effects = chain.transition_row_sums(matrix).join(
        removal.removal_effects(matrix), F.expr("start_state = channel")
    )
    return comparison.join(effects, "channel", "left").select(
        "channel", "total_transitions", "removal_effect", *comparison.columns[1:]
    )

"""Stored spend reports, rebuilt together whenever attribution or budgets change."""

from dataclasses import replace
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pathcredit.operators import gold, spend
from pathcredit.operators.attribution import ATTRIBUTION_KEY, MODELS
from pathcredit.operators.removal import MARKOV_CHAIN
from pathcredit.operators.skew import join_lookup
from pathcredit.sources.audit import WriteProvenance
from pathcredit.sources.warehouse import Warehouse

CONVERSIONS_TABLE = "attribution_by_model_type"
CHANNEL_SPEND_TABLE = "exploded_gold_ad_spend"
CPA_TABLE = "cpa_summary"
PROPOSALS_TABLE = "spend_optimization_view"
PLAN_TABLE = "spend_optimization_final"

# Budget rows have no id, but rows that match on these columns have the same CPA.
_CPA_KEY = ("campaign_id", "channel", "dollar_spend")


class SpendReports(NamedTuple):
    """The reports as read back from the warehouse."""

    conversions: DataFrame
    dollars: DataFrame
    costs: DataFrame
    proposals: DataFrame
    plan: DataFrame

    def by_budget_row(self) -> DataFrame:
        """Return the CPA under each model and the proposed spend for every budget row and channel."""
        costs = self.costs.groupBy(*_CPA_KEY).agg(
            *(
                F.expr(
                    f"max(IF(attribution_model = '{model}', cpa_in_dollars, NULL)) {model}_cpa"
                )
                for model in MODELS
            )
        )
        proposals = self.proposals.drop("attribution_percent").distinct()
        spend_with_cpa = join_lookup(self.dollars, costs, _CPA_KEY, "left")
        return join_lookup(spend_with_cpa, proposals, self.dollars.columns, "left")

    def by_model(self, current_shares: DataFrame) -> DataFrame:
        """Return the CPA rows, with proposed spend for the Markov model.

        Rows with no match in ``current_shares`` are flagged as ``stale``.
        """
        is_markov = F.col("attribution_model") == MARKOV_CHAIN
        markov_costs = spend.cost_per_acquisition(
            self.proposals,
            self.conversions.where(is_markov),
            carry=["proposed_dollar_spend"],
        )
        costs = markov_costs.unionByName(
            self.costs.where(~is_markov), allowMissingColumns=True
        )
        current_keys = current_shares.select(
            *ATTRIBUTION_KEY, F.lit(False).alias("stale")
        )
        return join_lookup(costs, current_keys, ATTRIBUTION_KEY, "left").fillna(
            {"stale": True}
        )


def store_spend_reports(
    attribution: DataFrame, warehouse: Warehouse, provenance: WriteProvenance
) -> SpendReports:
    """Overwrite the reports using the stored budgets and the attribution described by ``provenance``."""
    channel_spend, proposals, plan = store_spending_plan(
        attribution, warehouse, provenance
    )
    provenance = _with_input_lineage(provenance, warehouse)
    conversions = warehouse.table(CONVERSIONS_TABLE).replace(
        attribution.drop("attribution_percent"), provenance
    )
    costs = warehouse.table(CPA_TABLE).replace(
        spend.cost_per_acquisition(channel_spend, conversions), provenance
    )
    return SpendReports(conversions, channel_spend, costs, proposals, plan)


def store_spending_plan(
    shares: DataFrame, warehouse: Warehouse, provenance: WriteProvenance
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Overwrite the channel spend, proposal and plan tables, none of which require journey data."""
    provenance = _with_input_lineage(provenance, warehouse)
    budgets = gold.get_budget_log(warehouse).read()
    channel_spend = warehouse.table(CHANNEL_SPEND_TABLE).replace(
        spend.spend_by_channel(budgets), provenance
    )
    proposals = warehouse.table(PROPOSALS_TABLE).replace(
        spend.optimize_spend(channel_spend, shares), provenance
    )
    plan = warehouse.table(PLAN_TABLE).replace(
        spend.budget_comparison(channel_spend, proposals), provenance
    )
    return channel_spend, proposals, plan


def append_campaign(
    warehouse: Warehouse, request_id: str, budget: DataFrame
) -> DataFrame:
    """Append budget rows idempotently by ``request_id`` and refresh the spending plan.

    Only the new rows are written to the budget log, and only gold tables are read. Returns
    every budget row and channel with its request id and proposed spend.
    """
    budget_log = gold.get_budget_log(warehouse)
    shares_table = gold.shares(warehouse)
    current_shares = shares_table.read()
    budget_log.append(
        budget.to(budget_log.read().schema), WriteProvenance(request_id=request_id)
    )
    source, version = (
        latest_write.provenance
        if (latest_write := shares_table.latest())
        else (None, None)
    )
    provenance = WriteProvenance(source=source, log_version=version)
    channel_spend, proposals, _ = store_spending_plan(
        current_shares, warehouse, provenance
    )
    request_spend = spend.spend_by_channel(
        budget_log.with_requests(), ["request_id", "campaign_start_date"]
    )
    proposed = proposals.select(
        *channel_spend.columns, "proposed_dollar_spend"
    ).distinct()
    return join_lookup(request_spend, proposed, channel_spend.columns, "left").select(
        "request_id", "campaign_id", "campaign_start_date", *proposed.columns[1:]
    )


def _with_input_lineage(
    provenance: WriteProvenance, warehouse: Warehouse
) -> WriteProvenance:
    """Derive a report's request id from its input table versions, so that retries are idempotent."""
    input_writes = (
        gold.shares(warehouse).latest(),
        gold.get_budget_log(warehouse).latest(),
    )
    if not all(input_writes):
        return provenance
    return replace(
        provenance,
        request_id=f"shares {input_writes[0].version}, budgets {input_writes[1].version}",
    )

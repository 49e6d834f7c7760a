"""Jobs that compare spend with attribution results and propose new budgets.

When given a warehouse, jobs use its stored budgets, attribution shares and journeys.
"""

from collections.abc import Mapping
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from pathcredit.operators import attribution, gold, revenue, spend
from pathcredit.operators.spend_reports import (
    CPA_TABLE,
    CHANNEL_SPEND_TABLE,
    PLAN_TABLE,
    PROPOSALS_TABLE,
    append_campaign,
)
from pathcredit.operators.tally import tally
from pathcredit.plans import ingest, stored
from pathcredit.plans.attribution import (
    attributed_conversions,
    markov_attribution_merge,
)
from pathcredit.sources.datasets import read_dataset, read_touches
from pathcredit.sources.scratch import materialize
from pathcredit.sources.warehouse import Warehouse

# Default campaign to append. Its request IDs cover an initial request, a top-up and a retry.
SECOND_CAMPAIGN = "second_campaign"
SECOND_BUDGET = 5000.0
SECOND_SPLIT = {"Email": 0.5, "Smart TV": 0.5}
SECOND_START = datetime(2025, 4, 28, tzinfo=UTC)
DEFAULT_REQUEST_IDS = ("r1", "r2", "r1")

_CAMPAIGN_KEY = ("campaign_id",)


def spend_by_channel(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Split each campaign budget into dollar spend per channel and store the result."""
    table = (warehouse or Warehouse.scratch(spark)).table(CHANNEL_SPEND_TABLE)
    return table.replace(_load_channel_spend(spark, data_dir, warehouse))


def cost_per_acquisition(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Store the cost per acquisition (CPA) for each funded channel and attribution model."""
    warehouse = warehouse or Warehouse.scratch(spark)
    cpa_df = spend.cost_per_acquisition(
        spend_by_channel(spark, data_dir, warehouse),
        attributed_conversions(spark, data_dir, warehouse),
    )
    return warehouse.table(CPA_TABLE).replace(cpa_df)


def spend_optimization(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Store each funded channel's return on ad spend and Markov-based budget proposal."""
    table = (warehouse or Warehouse.scratch(spark)).table(PROPOSALS_TABLE)
    return table.replace(_build_spend_proposals(spark, data_dir, warehouse))


def budget_comparison(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Store the spend plan: current and proposed spend for each funded channel."""
    table = (warehouse or Warehouse.scratch(spark)).table(PLAN_TABLE)
    spend_df = _load_channel_spend(spark, data_dir, warehouse)
    proposals_df = _build_spend_proposals(spark, data_dir, warehouse)
    return table.replace(spend.budget_comparison(spend_df, proposals_df))


def model_comparison(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Compare the three attribution models and the current and proposed spend for each channel."""
    attribution_df = materialize(stored.credit(warehouse, spark, data_dir))
    return spend.compare_models(
        attribution_df, _load_channel_spend(spark, data_dir, warehouse)
    )


def campaign_append(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    request_id: str | None = None,
    campaign_id: str = SECOND_CAMPAIGN,
    budget: float = SECOND_BUDGET,
    channel_shares: Mapping[str, float] = SECOND_SPLIT,
    start: datetime = SECOND_START,
) -> DataFrame:
    """Idempotently append a campaign to the stored budgets and extend the spend plan.

    Existing budgets are preserved, and a duplicate ``request_id`` is a no-op. If it is omitted,
    the default campaign of ``ad_spend_insert`` is appended first, followed by the default requests.
    The input tables are read only to initialize missing budgets and attribution shares.
    """
    warehouse = warehouse or Warehouse.scratch(spark)
    if not stored.has_all_models(warehouse):
        markov_attribution_merge(spark, data_dir, warehouse)
    budget_log = gold.get_budget_log(warehouse)
    budget_log.create(stored.load_budgets(warehouse, spark, data_dir))
    if request_id is None:
        default_args = ingest.DEFAULT_CAMPAIGN, ingest.DEFAULT_BUDGET, ingest.EVEN_SPLIT
        default_campaign_df = spend.create_campaign_budget(
            spark, *default_args, ingest.DEFAULT_START
        )
        budget_log.append(default_campaign_df, ingest.FIRST_CAMPAIGN_PROVENANCE)
    campaign_df = spend.create_campaign_budget(
        spark, campaign_id, budget, channel_shares, start
    )
    for request in DEFAULT_REQUEST_IDS if request_id is None else [request_id]:
        plan_df = append_campaign(warehouse, request, campaign_df)
    return plan_df


def portfolio_spend_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pool all budgets and reallocate the total by Markov attribution share."""
    attribution_df = attribution.credit(tally(read_touches(spark, data_dir)))
    return spend.build_portfolio_plan(
        _load_channel_spend(spark, data_dir), attribution_df
    )


def campaign_cost_per_acquisition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute CPA per campaign and channel, attributing conversions within each campaign."""
    attribution_df = attribution.credit(
        tally(_read_campaign_touches(spark, data_dir), _CAMPAIGN_KEY), _CAMPAIGN_KEY
    )
    return spend.cost_per_acquisition(
        _load_channel_spend(spark, data_dir), attribution_df, _CAMPAIGN_KEY
    )


def campaign_spend_optimization(spark: SparkSession, data_dir: str) -> DataFrame:
    """Propose a new channel allocation for each campaign from its own Markov attribution."""
    counts_df = tally(_read_campaign_touches(spark, data_dir), _CAMPAIGN_KEY)
    shares_df = attribution.markov_shares(counts_df, _CAMPAIGN_KEY)
    return spend.optimize_spend(
        _load_channel_spend(spark, data_dir), shares_df, _CAMPAIGN_KEY
    )


def campaign_revenue_return(
    spark: SparkSession, data_dir: str, lookback_days: int = 30
) -> DataFrame:
    """Report revenue per dollar for each campaign and channel, using last-touch attribution."""
    touches_df = read_touches(spark, data_dir)
    purchases_df = read_dataset(spark, data_dir, "purchases")
    spend_df = _load_channel_spend(spark, data_dir)
    return revenue.campaign_revenue_return(
        touches_df, purchases_df, spend_df, lookback_days
    )


def _load_channel_spend(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    return spend.spend_by_channel(stored.load_budgets(warehouse, spark, data_dir))


def _build_spend_proposals(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None
) -> DataFrame:
    shares_df = stored.load_markov_shares(warehouse, spark, data_dir)
    return spend.optimize_spend(
        _load_channel_spend(spark, data_dir, warehouse), shares_df
    )


def _read_campaign_touches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read touches, dropping those with a null ``campaign_id`` as they cannot join to a budget."""
    return read_touches(spark, data_dir).where("campaign_id IS NOT NULL")

"""Compare spend with attribution: cost per acquisition, return on ad spend and proposed budgets.

Amounts are rounded to cents, half away from zero, and division by zero returns null.
"""

from collections.abc import Mapping, Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pathcredit.functions.joins import null_safe_join
from pathcredit.operators.attribution import MODELS
from pathcredit.operators.removal import MARKOV_CHAIN
from pathcredit.operators.skew import join_lookup

CURRENT_SPENDING = "current_spending"
PROPOSED_SPENDING = "proposed_spending"

_ROAS_EXPR = "try_divide(attribution_percent, pct_spend)"
_PROPOSED_SPEND_EXPR = f"round({_ROAS_EXPR} * dollar_spend, 2)"


def create_campaign_budget(
    spark: SparkSession,
    campaign_id: str,
    budget: float,
    channel_shares: Mapping[str, float],
    start: datetime,
) -> DataFrame:
    """Create one row for the budget table. ``start`` should be timezone-aware."""
    shares = F.create_map(
        *(F.lit(part) for entry in channel_shares.items() for part in entry)
    )
    return spark.range(0, 1, 1, 1).select(
        F.lit(campaign_id).alias("campaign_id"),
        F.lit(float(budget)).alias("total_spend_in_dollars"),
        shares.cast("map<string, double>").alias("channel_spend"),
        F.lit(start).alias("campaign_start_date"),
    )


def spend_by_channel(ad_spend: DataFrame, carry: Sequence[str] = ()) -> DataFrame:
    """Explode each budget row by channel, returning spend share, amount and the ``carry`` columns."""
    return ad_spend.selectExpr(
        "*", "explode(channel_spend) AS (channel, pct_spend)"
    ).selectExpr(
        "campaign_id",
        "channel",
        "pct_spend",
        "round(total_spend_in_dollars * pct_spend, 2) AS dollar_spend",
        *carry,
    )


def total_spend(spend: DataFrame) -> DataFrame:
    """Sum spend per campaign and channel. The total is null if every amount is null."""
    spend_sum = F.expr("round(sum(dollar_spend), 2) AS dollar_spend")
    return spend.groupBy("campaign_id", "channel").agg(spend_sum)


def attributed_conversions(attribution: DataFrame, journeys: DataFrame) -> DataFrame:
    """Add the rounded number of converting journeys that each stored attribution share represents."""
    return with_attributed_conversions(
        attribution, journeys.agg(F.expr("count_if(conversion = 1)"))
    )


def with_attributed_conversions(
    attribution: DataFrame, conversion_count: DataFrame
) -> DataFrame:
    """Like :func:`attributed_conversions`, given one row with the number of converting journeys."""
    conversions = F.round(
        F.col("attribution_percent") * F.zeroifnull(conversion_count.scalar())
    )
    return attribution.withColumn("conversions_attributed", conversions)


def cost_per_acquisition(
    spend: DataFrame,
    attribution: DataFrame,
    extra_keys: Sequence[str] = (),
    carry: Sequence[str] = (),
) -> DataFrame:
    """Compute spend per attributed conversion for each budget row, channel and model.

    ``extra_keys`` lists join keys in addition to ``channel``, such as ``campaign_id``, and
    ``carry`` lists columns of ``spend`` to pass through.
    """
    return _join_attribution(spend, attribution, extra_keys, "inner").selectExpr(
        "campaign_id",
        "channel",
        "dollar_spend",
        "attribution_model",
        "conversions_attributed",
        "round(try_divide(dollar_spend, conversions_attributed), 2) AS cpa_in_dollars",
        *carry,
    )


def optimize_spend(
    spend: DataFrame,
    attribution: DataFrame,
    extra_keys: Sequence[str] = (),
    model: str = MARKOV_CHAIN,
) -> DataFrame:
    """Scale each channel's spend by ``roas``, its attribution share divided by its spend share."""
    shares = attribution.where(F.col("attribution_model") == model)
    return _join_attribution(spend, shares, extra_keys, "inner").selectExpr(
        "campaign_id",
        "channel",
        "pct_spend",
        "attribution_percent",
        f"{_ROAS_EXPR} AS roas",
        "dollar_spend",
        f"{_PROPOSED_SPEND_EXPR} AS proposed_dollar_spend",
    )


def budget_comparison(spend: DataFrame, optimization: DataFrame) -> DataFrame:
    """Union current and proposed spend in long format, dropping duplicate rows."""
    current = spend.selectExpr(
        "campaign_id",
        "channel",
        f"'{CURRENT_SPENDING}' AS spending",
        "dollar_spend AS budget",
    )
    proposed = optimization.selectExpr(
        "campaign_id",
        "channel",
        f"'{PROPOSED_SPENDING}' AS spending",
        "proposed_dollar_spend AS budget",
    )
    return current.unionByName(proposed).distinct()


def pivot_by_channel(metrics: DataFrame, series: Sequence[str]) -> DataFrame:
    """Pivot ``(channel, series, value)`` to one row per channel, averaging each series' values."""
    means = (
        F.expr(f"avg(IF(series = '{name}', value, NULL)) AS {name}") for name in series
    )
    return metrics.groupBy("channel").agg(*means)


def model_comparison(
    attribution: DataFrame, costs: DataFrame, budgets: DataFrame
) -> DataFrame:
    """Report each channel's share, conversions and mean CPA per model, and current and proposed spend."""
    attribution_metrics = attribution.selectExpr(
        "channel",
        "stack(2, attribution_model, attribution_percent, "
        "concat(attribution_model, '_conversions'), conversions_attributed) AS (series, value)",
    )
    cpa = costs.selectExpr(
        "channel", "concat(attribution_model, '_cpa')", "cpa_in_dollars"
    )
    spend = budgets.select("channel", "spending", "budget")
    series = [
        model + suffix for suffix in ("", "_conversions", "_cpa") for model in MODELS
    ]
    return pivot_by_channel(
        attribution_metrics.union(cpa).union(spend),
        [*series, CURRENT_SPENDING, PROPOSED_SPENDING],
    )


def compare_models(attribution: DataFrame, spend: DataFrame) -> DataFrame:
    """Build :func:`model_comparison` from channel spend. ``attribution`` should be cheap to reread."""
    budgets = budget_comparison(spend, optimize_spend(spend, attribution))
    return model_comparison(
        attribution, cost_per_acquisition(spend, attribution), budgets
    )


def build_portfolio_plan(
    spend: DataFrame, attribution: DataFrame, model: str = MARKOV_CHAIN
) -> DataFrame:
    """Reallocate the total budget by attribution share, keeping channels missing from either input."""
    channel_spend = spend.groupBy("channel").agg(
        F.expr("coalesce(sum(dollar_spend), 0) AS dollars")
    )
    shares = attribution.where(F.col("attribution_model") == model)
    return (
        null_safe_join(channel_spend, shares, ["channel"], "full")
        .withColumn("pool", F.zeroifnull(F.sum("dollars").over(Window.partitionBy())))
        .selectExpr(
            "channel",
            """CASE WHEN attribution_model IS NULL THEN 'funded_only'
                    WHEN dollars IS NULL THEN 'credited_only' ELSE 'both' END AS status""",
            "coalesce(dollars, 0) AS dollar_spend",
            "attribution_percent",
            "try_divide(coalesce(dollars, 0), conversions_attributed) AS cpa_in_dollars",
            "attribution_percent * pool AS proposed_dollar_spend",
        )
    )


def _join_attribution(
    spend: DataFrame, attribution: DataFrame, extra_keys: Sequence[str], how: str
) -> DataFrame:
    """Join spend to attribution with skew handling, since many campaigns share a few channels."""
    return join_lookup(
        spend, attribution, [*extra_keys, "channel"], how, nulls_match=False
    )

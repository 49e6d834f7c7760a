"""A Markov chain with campaigns as states.

Unlike channels, campaigns grow in number with the data, so the chain is always solved with joins.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pathcredit.functions.ordering import TOUCH_ORDER
from pathcredit.functions.states import START, terminal_state
from pathcredit.operators.absorbing import distributed_absorption_probabilities
from pathcredit.operators.large_chain import LargeChain
from pathcredit.operators.timeline import Timeline, is_last, last_before
from pathcredit.sources.scratch import materialize

# Prefix campaign states so that an id cannot collide with a reserved state name.
_CAMPAIGN_PREFIX = "#"
_CAMPAIGN_ID_EXPR = f"substring(state, {len(_CAMPAIGN_PREFIX) + 1}) AS campaign_id"


def count_campaign_transitions(touches: DataFrame) -> DataFrame:
    """Count campaign transitions within journeys, including the start and terminal states."""
    state = f"concat('{_CAMPAIGN_PREFIX}', campaign_id)"
    steps = Timeline(touches, order=[*TOUCH_ORDER, "campaign_id"]).scan(
        previous=last_before("campaign_id"),
        flag=last_before("conversion"),
        closes=is_last(),
    )
    prev_state = f"coalesce(concat('{_CAMPAIGN_PREFIX}', previous), '{START}')"
    end_state = f"IF(closes, {terminal_state('coalesce(conversion, flag) = 1')}, NULL)"
    return (
        steps.selectExpr(
            f"stack(2, {prev_state}, {state}, coalesce({state}, {prev_state}), {end_state}) "
            "AS (start_state, end_state)"
        )
        .where("end_state IS NOT NULL")
        .groupBy("start_state", "end_state")
        .agg(F.expr("count(*) AS total_transitions"))
    )


def campaign_absorption_probabilities(counts: DataFrame) -> DataFrame:
    """Compute each campaign's conversion probability and expected number of remaining steps."""
    values = distributed_absorption_probabilities(materialize(counts)).where(
        F.col("state") != START
    )
    return values.selectExpr(
        _CAMPAIGN_ID_EXPR, "conversion_probability", "expected_steps"
    )


def campaign_removal_effects(counts: DataFrame, tolerance: float = 0.04) -> DataFrame:
    """Estimate the share of conversions lost by removing each campaign, without solving for each.

    Each estimate is an upper bound with a relative error of at most ``tolerance``.
    """
    effects = materialize(_approximate_removal_effects(materialize(counts), tolerance))
    total = effects.agg(F.sum("removal_effect")).scalar()
    effects = effects.withColumn(
        "attribution_percent", F.try_divide("removal_effect", total)
    )
    return effects.selectExpr(
        _CAMPAIGN_ID_EXPR, "removal_effect", "attribution_percent"
    )


def _approximate_removal_effects(counts: DataFrame, tolerance: float) -> DataFrame:
    """Estimate removal effects from each state's observed visit count, which equals ``exits``.

    The fraction ``escape`` of those visits belong to distinct walks, each of which then converts
    with the state's conversion probability.
    """
    # Only an upper bound is needed, so an approximate solution is scaled up by its residual.
    max_residual = 0.1
    with LargeChain(counts, backwards=True) as reverse_chain:
        unit_rewards = reverse_chain.states.selectExpr(
            "state", "0 AS system", "1d AS reward"
        )
        expected_visits = reverse_chain.solve(
            unit_rewards, systems=1, tolerance=max_residual
        )
    prior_visit_bounds = expected_visits.selectExpr(
        "state", f"value / {1 - max_residual} - 1 AS value"
    )
    with LargeChain(counts) as chain:
        escape_probs = chain.escape_chances(prior_visit_bounds, tolerance)
        rewards = chain.states.selectExpr(
            "state", "0 AS system", "conversions / exits AS reward"
        )
        conversion_probs = chain.solve(rewards, systems=1)
    total_conversions = chain.states.agg(F.sum("conversions")).scalar()
    effect = F.try_divide(
        F.expr("exits * escape * greatest(value, 0)"), total_conversions
    )
    return (
        chain.states.where(F.col("state") != START)
        .join(escape_probs, "state")
        .join(conversion_probs, "state")
        .select("state", effect.alias("removal_effect"))
    )

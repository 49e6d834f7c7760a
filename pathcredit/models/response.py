"""Channel response curves with diminishing returns, and budget optimization based on them.

A channel's curve is ``conversions = scale * dollars ** elasticity`` with an elasticity below 1. It
is fitted to each campaign's spend and conversions on that channel using a Poisson likelihood, so
campaigns with zero conversions also contribute.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pathcredit.operators.skew import join_lookup
from pathcredit.operators.spend import total_spend
from pathcredit.sources.scratch import materialize

ELASTICITIES = tuple(step / 50 for step in range(5, 48))
# Channels with little data are shrunk toward the curve pooled across all channels. These set the
# standard deviation of the elasticity prior and the weight, in conversions, of the scale prior.
ELASTICITY_PRIOR = 0.15
PRIOR_CONVERSIONS = 1.0
NEWTON_STEPS = 20


def build_observations(spend: DataFrame, credit: DataFrame) -> DataFrame:
    """Return net spend and attributed conversions for each campaign and channel.

    Non-finite amounts are treated as null. Rows with a null campaign ID are grouped into one
    campaign with null conversions.
    """
    finite_spend = F.expr(
        "IF(abs(dollar_spend) < double('infinity'), dollar_spend, NULL)"
    )
    attributed = credit.select("campaign_id", "channel", "conversions_attributed")
    conversions = F.expr(
        "IF(campaign_id IS NULL, NULL, coalesce(conversions_attributed, 0))"
    )
    return (
        total_spend(spend.withColumn("dollar_spend", finite_spend))
        .join(attributed, ["campaign_id", "channel"], "left")
        .withColumn("conversions_attributed", conversions)
    )


def fit_response_curves(observations: DataFrame) -> DataFrame:
    """Fit ``scale`` and ``elasticity`` for each channel.

    The optimal scale for a given elasticity has a closed form, so a grid search over elasticities
    takes a single aggregation and no iteration.
    """
    grid_sql = ", ".join(f"{elasticity}d" for elasticity in ELASTICITIES)
    grid_stats = (
        observations.selectExpr("*", f"explode(array({grid_sql})) AS elasticity")
        .groupBy("channel", "elasticity")
        .agg(
            F.expr("sum(conversions_attributed) AS earned"),
            F.expr("sum(conversions_attributed * ln(dollar_spend)) AS moment"),
            F.expr("sum(pow(dollar_spend, elasticity)) AS effort"),
        )
        .fillna(0.0)
    )
    elasticity_window = Window.partitionBy("elasticity")
    pooled_exposure = F.greatest(F.sum("effort").over(elasticity_window), F.lit(1.0))
    pooled_scale = (
        F.sum("earned").over(elasticity_window) + PRIOR_CONVERSIONS
    ) / pooled_exposure
    pooled_log_likelihood = F.expr(
        "sum(elasticity * moment + earned * ln(common_scale))"
    ).over(elasticity_window)
    pooled_elasticity = F.expr("max(struct(common_fit, elasticity))").over(
        Window.partitionBy()
    )["elasticity"]
    prior_sql = f"{PRIOR_CONVERSIONS}d"
    log_posterior_sql = (
        f"elasticity * moment + earned * ln(scale) + {prior_sql} * ln(scale / common_scale) "
        f"- pow((elasticity - common) / {ELASTICITY_PRIOR}, 2) / 2"
    )
    return (
        grid_stats.withColumn("common_scale", pooled_scale)
        .withColumn("common_fit", pooled_log_likelihood)
        .withColumn("common", pooled_elasticity)
        .selectExpr(
            "*",
            f"(earned + {prior_sql}) / (effort + {prior_sql} / common_scale) AS scale",
        )
        .groupBy("channel")
        .agg(
            F.expr(
                f"max(struct({log_posterior_sql} AS fit, elasticity, scale)) AS best"
            )
        )
        .select("channel", "best.scale", "best.elasticity")
    )


def held_out_skill(observations: DataFrame) -> DataFrame:
    """Score each channel's curve on held-out campaigns against a constant cost per conversion.

    Uses two-fold cross-validation over campaigns, with a baseline that predicts conversions in
    proportion to spend. ``held_out_skill`` is the relative reduction in Poisson deviance from that
    baseline: at 0 or below, the data show no diminishing returns reliable enough for planning.
    Channels funded in only one fold are omitted.
    """
    fold = F.pmod(F.xxhash64("campaign_id"), 2).alias("half")

    def fit_excluding_fold(fold_id: int) -> DataFrame:
        train_data = observations.where(fold != fold_id)
        rate = (F.sum("conversions_attributed") + PRIOR_CONVERSIONS) / F.sum(
            "dollar_spend"
        )
        rates = train_data.groupBy("channel").agg(rate.alias("rate"))
        return (
            fit_response_curves(train_data)
            .join(rates, "channel")
            .withColumn("half", F.expr(f"{fold_id}L"))
        )

    def poisson_deviance(expected_sql: str) -> Column:
        actual_col = "conversions_attributed"
        log_term_sql = f"IF({actual_col} > 0, {actual_col} * ln({actual_col} / ({expected_sql})), 0)"
        return F.expr(f"2 * sum({log_term_sql} - {actual_col} + {expected_sql})")

    fold_models = materialize(fit_excluding_fold(0).union(fit_excluding_fold(1)))
    validation_data = join_lookup(
        observations.select("*", fold), fold_models, ["channel", "half"], "inner"
    )
    deviance = poisson_deviance("scale * pow(dollar_spend, elasticity)")
    baseline = poisson_deviance("rate * dollar_spend")
    return validation_data.groupBy("channel").agg(
        (1 - F.try_divide(deviance, baseline)).alias("held_out_skill")
    )


def optimize_budgets(spend: DataFrame, credit: DataFrame) -> DataFrame:
    """Allocate each campaign's net budget across its funded channels to maximize conversions.

    Returns one row per campaign and channel. ``status`` is ``planned``; ``unfunded`` (proposed
    spend of 0) if the channel has no positive spend; or ``no_budget`` (null proposed spend) if the
    campaign's net budget is not positive. ``spend_ratio`` is proposed over current spend, and
    ``extrapolated`` flags proposals outside the channel's observed spend range. The channel's
    :func:`held_out_skill` indicates how reliable its curve is.

    At the optimum, every channel has the same marginal return. Its logarithm is solved for each
    campaign by Newton's method, within a single SQL expression.
    """
    net_budget = F.round(
        F.sum("dollar_spend").over(Window.partitionBy("campaign_id")), 2
    )
    observations = materialize(
        build_observations(spend, credit).withColumn("budget", net_budget)
    )
    train_data = observations.where("dollar_spend > 0 AND campaign_id IS NOT NULL")
    channel_stats = train_data.groupBy("channel").agg(
        F.min("dollar_spend").alias("least"), F.max("dollar_spend").alias("most")
    )
    is_funded = F.expr("(budget > 0 AND dollar_spend > 0) <=> true")
    # A channel funded only under a null campaign ID has no training data and gets the pooled curve.
    funded_channels = observations.where(is_funded).select("channel").distinct()
    curves = fit_response_curves(
        train_data.unionByName(funded_channels, allowMissingColumns=True)
    )
    channel_stats = channel_stats.join(held_out_skill(train_data), "channel", "left")
    curves = materialize(curves.join(channel_stats, "channel", "left"))
    funded = join_lookup(observations.where(is_funded), curves, ["channel"], "inner")
    unfunded = observations.where(~is_funded).selectExpr(
        "* EXCEPT (budget)",
        "IF(budget > 0, 0d, NULL) AS proposed_dollar_spend",
        "IF(budget > 0, 'unfunded', 'no_budget') AS status",
    )
    return _allocate_budgets(funded).unionByName(unfunded, allowMissingColumns=True)


def _allocate_budgets(funded: DataFrame) -> DataFrame:
    channel_struct = F.struct(*funded.drop("campaign_id", "budget").columns)
    campaigns = funded.groupBy("campaign_id").agg(
        F.max("budget").alias("budget"),
        F.collect_list(channel_struct).alias("channels"),
    )

    def sum_over_channels(term_sql: str) -> str:
        return f"aggregate(channels, 0d, (sum, c) -> sum + {term_sql})"

    spend_sql = "exp((ln(c.scale * c.elasticity) - level) / (1 - c.elasticity))"
    # Initialize where the best channel alone uses the full budget, so Newton steps never overshoot.
    initial_sql = (
        "array_max(transform(channels, "
        "c -> ln(c.scale * c.elasticity) - (1 - c.elasticity) * ln(budget)))"
    )
    total_sql = sum_over_channels(spend_sql)
    slope_sql = sum_over_channels(f"{spend_sql} / (1 - c.elasticity)")
    step_sql = f"ln({total_sql} / budget) * {total_sql} / {slope_sql}"
    log_marginal_sql = f"aggregate(sequence(1, {NEWTON_STEPS}), {initial_sql}, (level, i) -> level + {step_sql})"
    return (
        campaigns.selectExpr("*", f"{log_marginal_sql} AS level")
        .selectExpr("*", f"budget / {sum_over_channels(spend_sql)} AS correction")
        .selectExpr("*", "explode(channels) AS c")
        .selectExpr(
            "campaign_id", "c.*", f"{spend_sql} * correction AS proposed_dollar_spend"
        )
        .selectExpr(
            "campaign_id",
            "channel",
            "elasticity",
            "dollar_spend",
            "conversions_attributed",
            "scale * pow(dollar_spend, elasticity) AS expected_conversions",
            "proposed_dollar_spend",
            "scale * pow(proposed_dollar_spend, elasticity) AS proposed_conversions",
            "proposed_dollar_spend / dollar_spend AS spend_ratio",
            "NOT (round(proposed_dollar_spend, 2) BETWEEN least AND most) <=> true AS extrapolated",
            "held_out_skill",
            "'planned' AS status",
        )
    )

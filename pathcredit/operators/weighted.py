"""Rule-based multi-touch attribution models that split each conversion across its touches.

None of them sorts a journey: per-channel counts and first and last timestamps are enough. Only
episode attribution, which splits journeys at every conversion, needs a timeline.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pathcredit.functions.clock import MICROS_PER_DAY, period
from pathcredit.functions.ordering import (
    converts,
    first_touch,
    last_touch,
    outcome_rank,
)
from pathcredit.functions.shares import share_of_total
from pathcredit.operators.journeys import JOURNEY_LENGTH, summarize_journey_channels
from pathcredit.operators.tally import FIRST_TOUCH, LAST_TOUCH
from pathcredit.operators.timeline import Timeline, sum_before

# Decay weights are summed within epochs of this many half-lives to avoid overflowing a double.
HALF_LIVES_PER_EPOCH = 256


def linear_attribution(touches: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Split each conversion equally across the journey's touches with a non-null channel."""
    journeys = summarize_journey_channels(touches, by).selectExpr(
        "*", f"{JOURNEY_LENGTH} AS length"
    )
    return _aggregate_credit(journeys, "touches / length", by)


def position_based_attribution(
    touches: DataFrame, end_weight: float = 0.4
) -> DataFrame:
    """Assign ``end_weight`` to each of the first and last touch, and the rest to middle touches."""
    journeys = summarize_journey_channels(
        touches, first=first_touch(), last=last_touch()
    ).selectExpr(
        "*",
        f"{JOURNEY_LENGTH} AS length",
        "array_min(channels.first).channel AS opener",
        "array_max(channels.last).channel AS closer",
    )
    endpoint_count = "(int(channel = opener) + int(channel = closer))"
    middle_credit = (
        f"(1 - 2 * {end_weight}d) * (touches - {endpoint_count}) / (length - 2)"
    )
    return _aggregate_credit(
        journeys,
        f"IF(length <= 2, {endpoint_count} / 2, {end_weight}d * {endpoint_count} + {middle_credit})",
    )


def time_decay_attribution(touches: DataFrame, half_life_days: float = 7) -> DataFrame:
    """Split each conversion across its touches using exponential time decay.

    Only relative weights matter, so touches are aggregated before the journey's end time is known.
    """
    half_life_micros = round(half_life_days * MICROS_PER_DAY)
    epoch_micros = HALF_LIVES_PER_EPOCH * half_life_micros
    timestamped_channel = F.expr("IF(time IS NULL, NULL, channel) AS channel")
    epoch_weights = touches.groupBy(
        "uid", timestamped_channel, period("time", epoch_micros).alias("era")
    ).agg(
        outcome_rank().alias("outcome"),
        F.expr(
            f"sum(pow(2, pmod(unix_micros(time), {epoch_micros}) / {half_life_micros})) AS weight"
        ),
    )
    rescaled_weight = (
        f"used.weight * pow(2, {HALF_LIVES_PER_EPOCH} * (used.era - latest)) AS weight"
    )
    journeys = (
        epoch_weights.repartition("uid")
        .groupBy("uid")
        .agg(
            converts(F.max("outcome")).alias("converted"),
            F.expr(
                "collect_list(IF(channel IS NULL, NULL, struct(channel, era, weight))) AS eras"
            ),
            F.expr("max(IF(channel IS NULL, NULL, era)) AS latest"),
        )
        .selectExpr(
            "*",
            f"transform(eras, used -> struct(used.channel, {rescaled_weight})) AS channels",
        )
        .selectExpr(
            "*", "aggregate(channels, 0d, (sum, used) -> sum + used.weight) AS total"
        )
    )
    return _aggregate_credit(journeys, "weight / total")


def shapley_attribution(touches: DataFrame) -> DataFrame:
    """Compute each channel's exact Shapley value.

    A coalition's value is the number of conversions that use only its channels. Each converting
    journey is a unanimity game, so its channels get equal credit. Shapley values are additive
    across games, so there is no need to enumerate subsets.
    """
    return (
        summarize_journey_channels(touches)
        .selectExpr(
            "try_divide(int(converted), size(channels)) AS credit", "inline(channels)"
        )
        .groupBy("channel")
        .agg(F.expr("sum(credit) AS conversions_attributed"))
        .withColumn("attribution_percent", share_of_total("conversions_attributed"))
    )


def episode_attribution(touches: DataFrame) -> DataFrame:
    """Compute first- and last-touch attribution, splitting journeys after each conversion event."""

    def summarize_episodes(episode_touches: DataFrame) -> DataFrame:
        return episode_touches.groupBy("uid", "episode").agg(
            first_touch().alias("first"),
            last_touch().alias("last"),
            F.expr("bool_or(conversion = 1) AS converted"),
        )

    episodes = Timeline(touches).scan_and(
        summarize_episodes, episode=sum_before("int(conversion = 1)")
    )
    return (
        episodes.where("converted")
        .selectExpr(
            f"stack(2, '{FIRST_TOUCH}', first.channel, '{LAST_TOUCH}', last.channel) "
            "AS (attribution_model, channel)"
        )
        .groupBy("attribution_model", "channel")
        .agg(F.expr("count(*) AS conversions_attributed"))
        .withColumn(
            "attribution_percent",
            share_of_total("conversions_attributed", ["attribution_model"]),
        )
    )


def _aggregate_credit(
    journeys: DataFrame, credit_expr: str, by: Sequence[str] = ()
) -> DataFrame:
    """Sum ``credit_expr`` by channel over converting journeys.

    A journey with no channels is attributed to the null channel.
    """
    return (
        journeys.where("converted")
        .selectExpr("*", "inline_outer(channels)")
        .groupBy(*by, "channel")
        .agg(
            F.expr(
                f"sum(IF(channel IS NULL, 1d, {credit_expr})) AS conversions_attributed"
            )
        )
        .withColumn("attribution_percent", share_of_total("conversions_attributed", by))
    )

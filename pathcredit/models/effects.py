"""Regression models of ad effects: channel odds ratios, conversion propensity and media mix."""

from collections.abc import Iterable

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pathcredit.functions.clock import MICROS_PER_DAY, utc_date
from pathcredit.functions.ordering import TIME_MICROS_SQL
from pathcredit.models.examples import Batch, Examples, feature, create_parameter_df
from pathcredit.models.regression import (
    MAX_DENSE_FEATURES,
    fit,
    log_loss,
    sigmoid,
    squared_loss,
)
from pathcredit.operators.journeys import (
    AD,
    HELD_OUT,
    JOURNEY_LENGTH,
    summarize_journey_channels,
)
from pathcredit.operators.reports import audiences

# Channel features are named "kind:channel" so that channel names cannot collide with other features.
INTERCEPT = "intercept"
SEEN_PREFIX = "seen:"
_INTERCEPT_FEATURE_SQL = f"array({feature(repr(INTERCEPT), '1')})"

CHANNEL_PENALTY = 0.0001
# Prior standard deviations, in log odds, for the propensity model's additional features.
JOURNEY_PRIOR = 1.0
DETAIL_PRIOR = 0.15
SCORE_MARGIN = 1e-9


def logistic_channel_effects(
    touches: DataFrame,
    penalty: float = CHANNEL_PENALTY,
    dense_features: int = MAX_DENSE_FEATURES,
) -> DataFrame:
    """Estimate the conversion odds ratio of exposure to each channel by logistic regression.

    The null channel holds the baseline odds of a journey with no exposure. Journeys with the same
    channels are aggregated into one example, so fitting is cheap compared with scanning the log.
    """
    seen_sql = (
        f"transform(seen, channel -> {_channel_feature(SEEN_PREFIX, 'channel', '1')})"
    )
    features_sql = f"{_INTERCEPT_FEATURE_SQL} || {seen_sql} AS features"
    examples = Examples(
        audiences(touches).selectExpr("journeys", "converting", features_sql)
    )
    schema = "channel string, journeys bigint, odds_ratio double"
    if not examples.names:
        return create_parameter_df(examples.spark, [], schema)
    reach, num_journeys, num_converted = examples.total(_class_sizes)
    if num_converted[0] in (0, num_journeys[0]):
        return create_parameter_df(examples.spark, [], schema)

    is_channel = np.array([name != INTERCEPT for name in examples.names])
    initial_weights = np.where(
        is_channel, 0.0, np.log(num_converted / (num_journeys - num_converted))
    )
    weights = fit(
        examples,
        log_loss,
        penalty * num_journeys * is_channel,
        initial_weights,
        dense_features,
    )
    return _build_channel_table(examples, schema, map(int, reach), np.exp(weights))


def conversion_propensity(touches: DataFrame) -> DataFrame:
    """Predict each user's conversion probability from their ad touches alone.

    Extends the logistic channel exposure model with the ad count, the days the ads span, the
    frequency of each channel and the channel of the latest ad. Priors shrink these extra weights
    toward zero until enough journeys support them. Held-out users are excluded from training.
    """
    journeys = summarize_journey_channels(
        touches,
        among=AD,
        since=F.expr("min(unix_micros(time))"),
        until=F.expr(f"max({TIME_MICROS_SQL})"),
    )
    span_days_sql = f"coalesce((array_max(channels.until) - array_min(channels.since)) / {MICROS_PER_DAY}, 0)"
    channel_features = [
        _channel_feature(SEEN_PREFIX, "used.channel", "1"),
        _channel_feature("repeats:", "used.channel", "ln(used.touches)"),
        _channel_feature(
            "latest:", "used.channel", "used.until = array_max(channels.until)"
        ),
    ]
    journey_features = [
        feature("'no_ads'", "size(channels) = 0"),
        feature("'ads'", f"log1p({JOURNEY_LENGTH})"),
        feature("'days'", f"log1p({span_days_sql})"),
    ]
    examples = Examples(
        journeys.selectExpr(
            "uid",
            "int(converted) AS converted",
            f"{HELD_OUT} AS held_out",
            f"int(NOT {HELD_OUT}) AS journeys",
            f"int(converted AND NOT {HELD_OUT}) AS converting",
            f"""{_INTERCEPT_FEATURE_SQL} || array({", ".join(journey_features)})
                || flatten(transform(channels, used -> array({", ".join(channel_features)})))
                AS features""",
        )
    )
    weights = _fit_propensity(examples) if examples.names else np.zeros(0)

    def predict(batch: Batch) -> dict[str, np.ndarray]:
        return {
            "score": np.clip(
                sigmoid(batch.times(weights)), SCORE_MARGIN, 1 - SCORE_MARGIN
            )
        }

    return examples.evaluate(predict, "score double").drop("journeys", "converting")


def media_mix_regression(
    touches: DataFrame, penalty: float = 0.01, dense_features: int = MAX_DENSE_FEATURES
) -> DataFrame:
    """Estimate conversions per ad for each channel by ridge regression on daily campaign totals.

    The null channel holds the intercept.
    """
    daily_counts = (
        touches.where("time IS NOT NULL AND campaign_id IS NOT NULL")
        .withColumns(
            {"day": utc_date("time"), "ad": F.expr(f"IF({AD}, channel, NULL)")}
        )
        .groupBy("campaign_id", "day", "ad")
        .agg(
            F.expr("count(*) AS touches"), F.expr("count_if(conversion = 1) AS events")
        )
    )
    features_sql = f"collect_list(IF(ad IS NULL, NULL, {_channel_feature(SEEN_PREFIX, 'ad', 'touches')}))"
    examples = Examples(
        daily_counts.repartition("campaign_id", "day")
        .groupBy("campaign_id", "day")
        .agg(
            F.expr("sum(events) AS target"),
            F.expr(f"{_INTERCEPT_FEATURE_SQL} || {features_sql} AS features"),
        )
        .select("target", "features")
    )
    schema = "channel string, ad_touches bigint, coefficient double"
    if not examples.names:
        return create_parameter_df(examples.spark, [], schema)
    ad_counts, num_examples = examples.total(
        lambda batch: (batch.column_sums(np.ones(batch.size)), batch.size)
    )
    is_channel = np.array([name != INTERCEPT for name in examples.names])
    weights = fit(
        examples,
        squared_loss,
        penalty * num_examples * is_channel,
        None,
        dense_features,
    )
    return _build_channel_table(
        examples, schema, np.where(is_channel, ad_counts.astype(int), None), weights
    )


def _fit_propensity(examples: Examples) -> np.ndarray:
    _, (num_journeys,), (num_converted,) = examples.total(_class_sizes)

    def get_l2_penalty(name: str) -> float:
        if name == INTERCEPT:
            return 0.01
        if name.startswith(SEEN_PREFIX):
            return CHANNEL_PENALTY * max(num_journeys, 1)
        return 0.5 / (DETAIL_PRIOR if ":" in name else JOURNEY_PRIOR) ** 2

    odds = (num_converted + 0.5) / (num_journeys - num_converted + 0.5)
    initial_weights = np.array(
        [np.log(odds) if name == INTERCEPT else 0.0 for name in examples.names]
    )
    return fit(
        examples,
        log_loss,
        np.array([get_l2_penalty(name) for name in examples.names]),
        initial_weights,
    )


def _channel_feature(prefix: str, channel_sql: str, value_sql: str) -> str:
    return feature(f"concat('{prefix}', {channel_sql})", value_sql)


def _class_sizes(batch: Batch) -> tuple:
    return (
        batch.column_sums(batch["journeys"]),
        batch["journeys"].sum(),
        batch["converting"].sum(),
    )


def _build_channel_table(
    examples: Examples, schema: str, *columns: Iterable
) -> DataFrame:
    channels = [
        None if name == INTERCEPT else name.removeprefix(SEEN_PREFIX)
        for name in examples.names
    ]
    return create_parameter_df(examples.spark, zip(channels, *columns), schema)

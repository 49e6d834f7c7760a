"""Attribution using an additive hazard model (based on Zhang, Wei and Ren, ICDM 2014).

A user's conversion hazard is a constant baseline plus a time-decayed effect (adstock) from every
earlier ad. Users are observed until their first conversion or the end of the log, so an open
journey is treated as right-censored rather than as a non-conversion.

Each channel's effect is a non-negative mixture of exponential decays with fixed half-lives. This
makes the log-likelihood concave and reduces a user history of any length to a few sums per channel.
"""

import math
from collections import defaultdict
from collections.abc import Sequence
from datetime import datetime
from functools import partial

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pathcredit.functions.clock import MICROS_PER_DAY, MICROS_PER_SECOND, period
from pathcredit.functions.joins import null_safe_join
from pathcredit.functions.shares import share_of_total
from pathcredit.models.examples import Batch, Examples, feature, create_parameter_df
from pathcredit.models.regression import MAX_DENSE_FEATURES, conjugate_gradients
from pathcredit.operators.journeys import AD
from pathcredit.operators.skew import join_lookup
from pathcredit.sources.scratch import materialize

# From three minutes to sixteen days, each about six times the previous one.
HALF_LIFE_DAYS = (0.002, 0.012, 0.08, 0.5, 3.0, 16.0)
# Prior pseudo-count of conversions for each component, at the log's average rate per ad.
PRIOR_CONVERSIONS = 0.01
MAX_STEPS = 500
TOLERANCE = 1e-4
# Touches separated from the rest by more than this many empty days may have invalid timestamps.
LONG_GAP_DAYS = 28
# Clock resets put many touches on one date, so cap the gap that a single day's touches can bridge.
DAILY_REACH_DAYS = 365

# Features are named "component:channel", where the component is the index of a half-life.
_BASELINE = "baseline"
_RESULT_SCHEMA = (
    "channel string, conversions_per_ad double, half_life_days double, "
    "conversions_attributed double"
)


def survival_attribution(
    touches: DataFrame,
    half_lives: Sequence[float] = HALF_LIFE_DAYS,
    dense_features: int = MAX_DENSE_FEATURES,
    window: tuple[datetime, datetime] | None = None,
) -> DataFrame:
    """Estimate the ad effect size, half-life and attributed conversions of each channel.

    ``conversions_per_ad`` is one ad's total effect, half of which occurs within ``half_life_days``;
    both are null for a channel that no converter saw. Each first conversion is attributed in
    proportion to the hazard contributions at that time; the null channel gets the baseline's share.

    All users are at risk throughout the observation ``window``, which defaults to the result of
    :func:`get_observation_window` and is returned as ``observed_from`` and ``observed_until``.
    Touches outside it or with a null timestamp are not modelled; the null channel's
    ``untimed_conversions`` counts the users whose only conversions are such touches.

    Every ad is counted in exactly one column: ``ad_touches`` are modelled, ``untimed_ads`` are
    outside the window, and ``idle_ads`` have no channel or follow their user's first conversion.
    """
    if window is None:
        start_day, end_day = get_observation_window(touches)
    else:
        start_day, end_day = (
            bound.timestamp() * MICROS_PER_SECOND / MICROS_PER_DAY for bound in window
        )
    dated_touches = touches.selectExpr(
        "uid", "channel", "conversion", f"unix_micros(time) / {MICROS_PER_DAY} AS day"
    )
    in_window = (F.col("day") >= start_day) & (F.col("day") < end_day)
    window_touches = dated_touches.where(in_window)
    first_conversion = F.min(F.when(in_window, F.col("day"))).alias("converted")
    all_converters = materialize(
        dated_touches.where("conversion = 1").groupBy("uid").agg(first_conversion)
    )
    converters = all_converters.where("converted IS NOT NULL")
    adstock = materialize(
        _compute_adstock(window_touches, converters, end_day, half_lives)
    )
    feature_totals = materialize(
        adstock.groupBy("channel", "name").agg(
            F.expr("sum(ads) AS ad_touches"),
            F.expr("sum(spent) AS spent"),
            F.expr("count(converter) > 0 AS is_feature"),
        )
    )
    examples = Examples(_build_conversion_features(adstock, converters))

    estimates = []
    if examples.names:
        num_events, mean_day = converters.agg(F.count("*"), F.avg("converted")).first()
        num_users = window_touches.select("uid").distinct().count()
        days_at_risk = (num_users - num_events) * (end_day - start_day) + num_events * (
            mean_day - start_day
        )
        raw_exposure = dict(
            feature_totals.where("is_feature").select("name", "spent").collect()
        )
        prior_ads = PRIOR_CONVERSIONS * max(
            1.0, sum(raw_exposure.values()) / num_events
        )
        exposure = {name: total + prior_ads for name, total in raw_exposure.items()}
        exposure[_BASELINE] = max(days_at_risk, 1.0)
        weights, attributed = _fit(
            examples, exposure, num_events, len(exposure) <= dense_features
        )
        estimates = _summarize_by_channel(
            examples.names, weights, attributed, np.array(half_lives)
        )

    modelled_counts = feature_totals.select("channel", "ad_touches").distinct()
    channels = modelled_counts.join(
        create_parameter_df(touches.sparkSession, estimates, _RESULT_SCHEMA),
        "channel",
        "full",
    )
    untimed_counts = (
        all_converters.where("converted IS NULL")
        .groupBy(F.expr("string(NULL) AS channel"))
        .count()
    )
    ad_counts = dated_touches.where(AD).groupBy("channel")
    ad_counts = ad_counts.agg(
        F.count("*").alias("ads"), F.count_if(in_window).alias("timed_ads")
    )
    return (
        null_safe_join(
            null_safe_join(channels, untimed_counts, ["channel"], "full"),
            ad_counts,
            ["channel"],
            "full",
        )
        .fillna(0, ["count", "ad_touches", "ads", "timed_ads"])
        .withColumn("conversions_attributed", F.zeroifnull("conversions_attributed"))
        .withColumn("attribution_percent", share_of_total("conversions_attributed"))
        .selectExpr(
            "* EXCEPT (count, ads, timed_ads)",
            "count AS untimed_conversions",
            "ads - timed_ads AS untimed_ads",
            "timed_ads - ad_touches AS idle_ads",
            f"timestamp_micros({round(start_day * MICROS_PER_DAY)}) AS observed_from",
            f"timestamp_micros({round(end_day * MICROS_PER_DAY)}) AS observed_until",
        )
    )


def get_observation_window(touches: DataFrame) -> tuple[float, float]:
    """Return the start and exclusive end of the log in epoch days, ignoring outlier timestamps.

    Long gaps split the dates into segments, each included or excluded as a whole. The window
    expands from the main segment to any segment within that segment's gap tolerance, to which each
    touch adds ``LONG_GAP_DAYS``. Invalid timestamps should be rare, so if this excludes at least
    half of the touches, all days are used. 1970-01-01, where unset clocks start, is always excluded.
    """
    daily_rows = (
        touches.groupBy(period("time", MICROS_PER_DAY).alias("day"))
        .count()
        .where("day > 0")
        .collect()
    )
    if not daily_rows:
        return 0.0, 0.0
    days, counts = np.array(sorted(daily_rows)).T
    segment_offsets = np.flatnonzero(np.diff(days, prepend=-np.inf) - 1 > LONG_GAP_DAYS)
    starts = days[segment_offsets]
    ends = np.maximum.reduceat(days, segment_offsets) + 1
    gap_tolerance = np.add.reduceat(
        np.minimum(counts * LONG_GAP_DAYS, DAILY_REACH_DAYS), segment_offsets
    )

    first = last = gap_tolerance.argmax()
    for later in range(last + 1, len(gap_tolerance)):
        if starts[later] - ends[last] <= gap_tolerance[later]:
            last = later
    for earlier in reversed(range(first)):
        if starts[first] - ends[earlier] <= gap_tolerance[earlier]:
            first = earlier
    if 2 * counts[(days >= starts[first]) & (days < ends[last])].sum() <= counts.sum():
        first, last = 0, -1
    return float(starts[first]), float(ends[last])


def _compute_adstock(
    touches: DataFrame,
    converters: DataFrame,
    end_day: float,
    half_lives: Sequence[float],
) -> DataFrame:
    """Compute adstock (``boost``) and cumulative exposure (``spent``) per channel and half-life.

    Both are measured at conversion or censoring. Converters get their own rows; all other users
    are aggregated together.
    """
    ads = join_lookup(
        touches.where(f"{AD} AND channel IS NOT NULL"), converters, ["uid"], "left"
    )
    ads_with_age = ads.selectExpr(
        "IF(converted IS NULL, NULL, struct(uid)) AS converter",
        "channel",
        f"coalesce(converted, {end_day!r}d) - day AS age",
    ).where("age >= 0")
    decayed_sums = (f"sum(pow(0.5, age / {half_life}d))" for half_life in half_lives)
    decay_rates_sql = ", ".join(
        f"{math.log(2) / half_life!r}d" for half_life in half_lives
    )
    return (
        ads_with_age.groupBy("converter", "channel")
        .agg(
            F.expr("count(*) AS ads"),
            F.expr(f"array({', '.join(decayed_sums)}) AS remaining"),
        )
        .selectExpr(
            "converter", "channel", "ads", "posexplode(remaining) AS (component, share)"
        )
        .selectExpr(
            "*",
            f"share * array({decay_rates_sql})[component] AS boost",
            "ads - share AS spent",
        )
        .selectExpr("*", "concat(component, ':', channel) AS name")
    )


def _build_conversion_features(adstock: DataFrame, converters: DataFrame) -> DataFrame:
    """Build one example per converter, with the adstock at conversion time as features."""
    converter_adstock = adstock.where("converter IS NOT NULL").select(
        "converter.uid", "name", "boost"
    )
    return (
        converter_adstock.unionByName(
            converters.selectExpr("uid", f"'{_BASELINE}' AS name", "1d AS boost")
        )
        .groupBy("uid")
        .agg(F.expr(f"collect_list({feature('name', 'boost')}) AS features"))
        .select("features")
    )


def _fit(
    examples: Examples,
    exposure_by_feature: dict[str, float],
    num_events: int,
    use_dense: bool,
) -> tuple[np.ndarray, np.ndarray]:
    """Fit the hazard model and return each feature's weight and attributed conversions.

    Maximizes ``sum(log(X @ w)) - exposure @ w + prior * sum(log(w))`` with primal-dual Newton
    steps, which keep the weights positive. If the full Hessian is too large to aggregate, the same
    steps are computed by conjugate gradients, with the same stopping criterion.
    """
    exposure = np.array([exposure_by_feature[name] for name in examples.names])
    weights = np.full(len(exposure), num_events / exposure.sum())
    slack = exposure.copy()
    for _ in range(MAX_STEPS):

        def aggregate_batch(batch: Batch, weights: np.ndarray = weights) -> tuple:
            inv_hazard = 1 / batch.times(weights)
            batch_curvature = (
                batch.gram(inv_hazard**2)
                if use_dense
                else batch.column_sums(inv_hazard**2, power=2)
            )
            return batch.column_sums(inv_hazard), batch_curvature

        log_hazard_gradient, curvature = examples.total(aggregate_batch)
        attributed = weights * log_hazard_gradient
        residual = attributed + PRIOR_CONVERSIONS - weights * exposure
        if np.abs(residual / np.sqrt(1 + attributed)).max() < TOLERANCE:
            break
        barrier = max(PRIOR_CONVERSIONS, 0.1 * (weights * slack).mean())
        gradient = log_hazard_gradient - exposure + barrier / weights
        damping = slack / weights
        if use_dense:
            step = np.linalg.solve(
                curvature.reshape(len(weights), -1) + np.diag(damping), gradient
            )
        else:
            matvec = partial(_hessian_vector_product, examples, weights, damping)
            step = conjugate_gradients(matvec, gradient, curvature + damping)
        slack = _take_feasible_step(slack, (barrier - slack * step) / weights - slack)
        weights = _take_feasible_step(weights, step)
    else:
        raise ArithmeticError("the hazard model did not converge")
    return weights, attributed


def _hessian_vector_product(
    examples: Examples, weights: np.ndarray, damping: np.ndarray, vector: np.ndarray
) -> np.ndarray:
    def aggregate_batch(batch: Batch) -> list:
        return [batch.column_sums(batch.times(vector) / batch.times(weights) ** 2)]

    return examples.total(aggregate_batch)[0] + damping * vector


def _take_feasible_step(values: np.ndarray, step: np.ndarray) -> np.ndarray:
    return values + step / max(1.0, (-step / values).max() / 0.99)


def _summarize_by_channel(
    names: list[str],
    weights: np.ndarray,
    attributed: np.ndarray,
    half_lives: np.ndarray,
) -> list[tuple]:
    rows = []
    channel_stats = defaultdict(lambda: np.zeros((2, len(half_lives))))
    for name, weight, conversions in zip(names, weights, attributed):
        if name == _BASELINE:
            rows.append((None, None, None, conversions))
        else:
            component, channel = name.split(":", 1)
            channel_stats[channel][:, int(component)] = weight, conversions
    for channel, (mixture_weights, conversions) in channel_stats.items():
        rows.append(
            (
                channel,
                mixture_weights.sum(),
                _median_delay(mixture_weights, half_lives),
                conversions.sum(),
            )
        )
    return rows


def _median_delay(mixture_weights: np.ndarray, half_lives: np.ndarray) -> float:
    """Return the days until a mixture of exponential decays reaches half of its total effect."""
    days = np.geomspace(half_lives.min(), half_lives.max(), 1000)
    cdf = (
        (1 - 0.5 ** (days[:, None] / half_lives))
        @ mixture_weights
        / mixture_weights.sum()
    )
    return float(np.interp(0.5, cdf, days))

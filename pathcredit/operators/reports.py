"""Descriptive reports on conversions and on the journeys that lead to them."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pathcredit.functions.clock import MICROS_PER_DAY, utc_date, utc_week
from pathcredit.functions.ordering import (
    TIME_MICROS_SQL,
    converts,
    first_touch,
    last_touch,
    outcome_rank,
)
from pathcredit.operators.journeys import AD, summarize_journey_channels
from pathcredit.operators.skew import join_lookup

MATMUL_BATCH_SIZE = 1024


def base_conversion_rate(journeys: DataFrame) -> DataFrame:
    """Return journey counts and percentages per outcome. Any outcome but 0 is labelled Conversion."""
    return (
        journeys.groupBy("conversion")
        .count()
        .select(
            "conversion",
            F.expr(
                "IF(conversion = 0, 'Impression', 'Conversion') AS interaction_type"
            ),
            "count",
            _percent_of_journeys(),
        )
    )


def conversion_share(rates: DataFrame) -> DataFrame:
    """Aggregate the base conversion rate to one percentage per interaction type, for a pie chart."""
    counts_by_type = rates.groupBy("interaction_type").agg(
        F.expr("sum(count) AS count")
    )
    return counts_by_type.select("interaction_type", _percent_of_journeys())


def conversions_by_date(touches: DataFrame) -> DataFrame:
    """Count conversion events per UTC date. Also supports streaming DataFrames."""
    return (
        touches.where("conversion = 1")
        .groupBy(utc_date("time").alias("date"))
        .count()
        .selectExpr("count", "'Conversion' AS interaction_type", "date")
    )


def conversion_by_journey_length(touches: DataFrame) -> DataFrame:
    """Compute the conversion rate by a journey's number of ad touches and distinct ad channels."""
    per_channel = touches.groupBy(
        "uid", F.expr(f"IF({AD}, channel, NULL) AS channel")
    ).agg(outcome_rank().alias("outcome"), F.expr(f"count_if({AD}) AS ads"))
    journeys = per_channel.groupBy("uid").agg(
        converts(F.max("outcome")).alias("converted"),
        F.expr("sum(ads) AS ad_touches"),
        F.expr("count(channel) AS channels"),
    )
    return journeys.groupBy("ad_touches", "channels").agg(
        *_conversion_rate_aggs("converted")
    )


def channel_assists(touches: DataFrame) -> DataFrame:
    """Count the converting journeys in which each channel is first, last, an assist or the only one."""
    return (
        summarize_journey_channels(touches, first=first_touch(), last=last_touch())
        .where("converted")
        .selectExpr(
            "array_min(channels.first).channel AS opener",
            "array_max(channels.last).channel AS closer",
            "size(channels) = 1 AS alone",
            "inline(channels)",
        )
        .groupBy("channel")
        .agg(
            F.expr("count(*) AS converting_journeys"),
            F.expr("count_if(channel = opener) AS opened"),
            F.expr("count_if(channel = closer) AS closed"),
            F.expr("count_if(channel != closer OR touches > 1) AS assisted"),
            F.expr("count_if(alone) AS alone"),
        )
        .selectExpr("*", "try_divide(assisted, closed) AS assist_ratio")
    )


def audiences(touches: DataFrame) -> DataFrame:
    """Count total and converting journeys for each distinct set of ad channels (``seen``)."""
    return (
        summarize_journey_channels(touches, among=AD)
        .groupBy(F.expr("channels.channel AS seen"))
        .agg(
            F.expr("count(*) AS journeys"), F.expr("count_if(converted) AS converting")
        )
    )


def channel_pair_lift(touches: DataFrame) -> DataFrame:
    """Compare conversion rates of users exposed to both channels of a pair and to only one of them.

    Journeys are first aggregated by distinct channel set. Each task then computes a co-occurrence
    matrix by matrix multiplication, which avoids exploding every journey into channel pairs.
    """
    schema = "channel_a string, channel_b string, journeys bigint, converting bigint"
    overlap = (
        audiences(touches)
        .mapInArrow(_count_channel_overlap, schema)
        .groupBy("channel_a", "channel_b")
        .agg(
            F.expr("sum(journeys) AS journeys"), F.expr("sum(converting) AS converting")
        )
    )

    def compute_exclusive_rate(channel_col: str) -> Column:
        totals = F.expr(
            "max(IF(channel_a = channel_b, struct(journeys, converting), NULL))"
        )
        totals = totals.over(Window.partitionBy(channel_col))
        return F.try_divide(
            totals["converting"] - F.col("converting"),
            totals["journeys"] - F.col("journeys"),
        )

    baseline_rate = "IF(rate_a_only + rate_b_only IS NULL, NULL, greatest(rate_a_only, rate_b_only))"
    return (
        overlap.select(
            "channel_a",
            "channel_b",
            F.expr("journeys AS journeys_both"),
            F.expr("converting / journeys AS rate_both"),
            compute_exclusive_rate("channel_a").alias("rate_a_only"),
            compute_exclusive_rate("channel_b").alias("rate_b_only"),
        )
        .where("channel_a < channel_b")
        .selectExpr("*", f"try_divide(rate_both, {baseline_rate}) AS lift")
    )


def exposure_frequency_response(touches: DataFrame) -> DataFrame:
    """Compute the conversion rate by channel and exposure count up to a user's first conversion."""
    first_conversions = (
        touches.where("conversion = 1")
        .groupBy("uid")
        .agg(F.expr(f"min({TIME_MICROS_SQL}) AS converted_at"))
    )
    ads = touches.where(f"{AD} AND channel IS NOT NULL").select(
        "uid", "channel", "time"
    )
    return (
        join_lookup(ads, first_conversions, ["uid"], "left")
        .where(f"converted_at IS NULL OR {TIME_MICROS_SQL} <= converted_at")
        .groupBy("uid", "channel", F.expr("converted_at IS NOT NULL AS converted"))
        .agg(F.expr("count(*) AS exposures"))
        .groupBy("channel", "exposures")
        .agg(*_conversion_rate_aggs("converted", "users", "converted_users"))
    )


def cohort_conversion_lag(touches: DataFrame) -> DataFrame:
    """Report days from first touch to first conversion, by first-touch week and channel."""
    users = (
        touches.where("time IS NOT NULL")
        .groupBy("uid")
        .agg(
            F.expr("min(time) AS arrived"),
            F.expr("min(IF(conversion = 1, time, NULL)) AS converted"),
            first_touch()["channel"].alias("first_channel"),
        )
    )
    lag = F.expr(
        f"int((unix_micros(converted) - unix_micros(arrived)) div {MICROS_PER_DAY}) AS lag_days"
    )
    cohort_window = Window.partitionBy("cohort_week", "first_channel")
    cumulative_conversions = F.expr("sum(IF(lag_days IS NULL, NULL, users))").over(
        cohort_window.orderBy("lag_days")
    )
    return (
        users.groupBy(utc_week("arrived").alias("cohort_week"), "first_channel", lag)
        .agg(F.expr("count(*) AS users"))
        .withColumn("cohort_users", F.sum("users").over(cohort_window))
        .withColumn("cumulative_rate", cumulative_conversions / F.col("cohort_users"))
    )


def _percent_of_journeys() -> Column:
    return F.expr("round(100 * count / sum(count) OVER (), 1) AS percent")


def _conversion_rate_aggs(
    converted_col: str,
    total_alias: str = "journeys",
    converting_alias: str = "converting_journeys",
) -> list[Column]:
    return [
        F.expr(f"count(*) AS {total_alias}"),
        F.expr(f"count_if({converted_col}) AS {converting_alias}"),
        F.expr(f"count_if({converted_col}) / count(*) AS conversion_rate"),
    ]


def _count_channel_overlap(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start in range(0, batch.num_rows, MATMUL_BATCH_SIZE):
            channel_sets = batch.slice(start, MATMUL_BATCH_SIZE)
            channels = channel_sets["seen"].flatten().dictionary_encode()
            multi_hot = np.zeros((channel_sets.num_rows, len(channels.dictionary)))
            multi_hot[
                pc.list_parent_indices(channel_sets["seen"]).to_numpy(),
                channels.indices.to_numpy(),
            ] = 1
            journey_counts = (
                multi_hot.T * channel_sets["journeys"].to_numpy()
            ) @ multi_hot
            converting_counts = (
                multi_hot.T * channel_sets["converting"].to_numpy()
            ) @ multi_hot
            idx_a, idx_b = journey_counts.nonzero()
            yield pa.record_batch(
                {
                    "channel_a": channels.dictionary.take(idx_a),
                    "channel_b": channels.dictionary.take(idx_b),
                    "journeys": journey_counts[idx_a, idx_b].astype(np.int64),
                    "converting": converting_counts[idx_a, idx_b].astype(np.int64),
                }
            )

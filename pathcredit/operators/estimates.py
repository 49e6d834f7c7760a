"""Estimate reach, durations and heavy hitters with mergeable sketches to avoid shuffling users."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pathcredit.functions.clock import MICROS_PER_SECOND, utc_date, utc_week
from pathcredit.functions.ordering import converts, first_touch, outcome_rank
from pathcredit.functions.shares import share_of_total

# 2^14 HyperLogLog registers have a standard error of 0.8%, and small sets are counted exactly.
SKETCH_BITS = 14
QUANTILE_ACCURACY = 10_000


def channel_reach(touches: DataFrame) -> DataFrame:
    """Count touches and estimate distinct users per channel and week, per channel, and in total.

    Sketches are built once per channel and week, then merged for the two rollup levels.
    """
    weekly = touches.groupBy("channel", utc_week("time").alias("week")).agg(
        *_build_sketches()
    )
    levels = weekly.selectExpr(
        "touches",
        "users",
        "stack(3, 'channel_week', channel, week, 'channel', channel, NULL, 'total', NULL, NULL) "
        "AS (level, channel, week_start)",
    )
    default_total = touches.sparkSession.sql("SELECT 'total' AS level, 0L AS touches")
    return (
        levels.unionByName(default_total, allowMissingColumns=True)
        .groupBy("level", "channel", "week_start")
        .agg(*_merge_sketches())
    )


def rolling_campaign_reach(touches: DataFrame, days: int = 7) -> DataFrame:
    """Count touches and estimate users over a trailing window for each day a campaign ran."""
    daily = (
        touches.where("campaign_id IS NOT NULL AND time IS NOT NULL")
        .groupBy("campaign_id", utc_date("time").alias("day"))
        .agg(*_build_sketches())
    )
    return (
        daily.selectExpr("*", f"explode(sequence(0, {days - 1})) AS age")
        .groupBy("campaign_id", F.expr("date_add(day, age) AS date"))
        .agg(*_merge_sketches(), F.expr("min(age) = 0 AS ran"))
        .where("ran")
        .drop("ran")
    )


def time_to_conversion_quantiles(touches: DataFrame) -> DataFrame:
    """Estimate the p50, p90 and p99 time to conversion in seconds, by first-touch channel."""
    elapsed_micros = (
        "unix_micros(max(IF(conversion = 1, time, NULL))) - unix_micros(min(time))"
    )
    journeys = touches.groupBy("uid").agg(
        first_touch()["channel"].alias("channel"),
        converts(outcome_rank()).alias("converted"),
        F.expr(f"({elapsed_micros}) / {MICROS_PER_SECOND} AS seconds"),
    )
    quantiles = F.percentile_approx("seconds", [0.5, 0.9, 0.99], QUANTILE_ACCURACY)
    return (
        journeys.where("converted AND seconds IS NOT NULL")
        .groupBy("channel")
        .agg(F.expr("count(*) AS journeys"), quantiles.alias("q"))
        .selectExpr("channel", "journeys", "q[0]", "q[1]", "q[2]")
        .toDF("channel", "journeys", "p50_seconds", "p90_seconds", "p99_seconds")
    )


def find_heavy_users(touches: DataFrame, min_share: float = 0.001) -> DataFrame:
    """Return the user ids that account for at least ``min_share`` of all touches, with counts.

    A fixed-size Misra-Gries summary finds candidates with no false negatives. A second scan counts
    those few candidates exactly and all other users as one group.
    """
    ids = touches.selectExpr("uid", "xxhash64(uid) AS fingerprint")
    candidates = ids.freqItems(["fingerprint"], min_share).first()[0]
    is_candidate = f"fingerprint IN ({', '.join(map(str, candidates)) or 'NULL'})"
    return (
        ids.selectExpr("uid", f"{is_candidate} AS candidate")
        .groupBy("candidate", F.expr("IF(candidate, uid, NULL) AS uid"))
        .agg(F.expr("count(*) AS estimated_touches"))
        .withColumn("estimated_share", share_of_total("estimated_touches"))
        .where(f"candidate AND estimated_share >= {min_share}d")
        .drop("candidate")
    )


def _build_sketches() -> list[Column]:
    """Return count and HLL aggregates. Ids are hashed because the sketch ignores empty strings."""
    user_sketch = (
        f"hll_sketch_agg(IF(uid IS NULL, NULL, xxhash64(uid)), {SKETCH_BITS}) AS users"
    )
    return [F.expr("count(*) AS touches"), F.expr(user_sketch)]


def _merge_sketches() -> list[Column]:
    estimated_users = "hll_sketch_estimate(hll_union_agg(users)) AS users"
    return [F.expr("sum(touches) AS touches"), F.expr(estimated_users)]

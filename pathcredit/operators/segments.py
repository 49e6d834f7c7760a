"""Segment a touch log by user profile or lookback window for per-segment attribution."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pathcredit.functions.clock import MICROS_PER_DAY
from pathcredit.operators.skew import KeySplit, split_heavy_keys

SEGMENT_COLUMNS = ("market", "device")


def get_latest_profiles(visitors: DataFrame) -> DataFrame:
    """Return each user's latest market and device, breaking ties by highest market, then device."""
    latest = visitors.groupBy("uid").agg(
        F.max(F.struct("updated_at", *SEGMENT_COLUMNS)).alias("profile")
    )
    return latest.select("uid", *(f"profile.{column}" for column in SEGMENT_COLUMNS))


def with_segments(touches: DataFrame, visitors: DataFrame) -> KeySplit:
    """Add the user's segment columns to each touch, or nulls if the user has no profile.

    The result stays split by uid, so a timeline built on it reuses the join's shuffle.
    """
    return split_heavy_keys(touches, ["uid"]).join(
        get_latest_profiles(visitors), "left", nulls_match=False
    )


def explode_lookback_windows(touches: DataFrame, windows: Sequence[int]) -> KeySplit:
    """Emit each timestamped touch once per lookback window that contains it.

    Windows extend ``lookback_days`` back from the user's latest touch.
    """
    timestamped = touches.where("time IS NOT NULL")
    latest_times = timestamped.groupBy("uid").agg(
        F.expr("max(unix_micros(time)) AS latest")
    )

    def explode_matching_windows(df: DataFrame) -> DataFrame:
        exploded = df.withColumn(
            "lookback_days", F.explode(F.lit(sorted(set(windows))))
        )
        return exploded.where(
            f"latest - unix_micros(time) <= lookback_days * {MICROS_PER_DAY}"
        )

    return (
        split_heavy_keys(timestamped, ["uid"])
        .join(latest_times, "inner")
        .transform(explode_matching_windows)
    )

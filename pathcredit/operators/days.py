"""Prune historical data to the days that an incremental batch can affect."""

from pyspark.sql import DataFrame

from pathcredit.functions.clock import MICROS_PER_DAY, day_number, period

MAX_LISTED_DAYS = 400


def get_distinct_days(df: DataFrame, time_col: str = "time") -> list[int]:
    """Collect the sorted, distinct UTC day numbers in ``df``. The result size is not capped."""
    return sorted(
        row[0] for row in df.select(day_number(time_col)).distinct().collect()
    )


def filter_to_batch_days(
    history: DataFrame, batch: DataFrame, lookback_days: int = 0
) -> DataFrame:
    """Keep ``history`` rows with a null time, or on or up to ``lookback_days`` before a batch day.

    The filter is a list of time ranges, which allows file skipping based on Parquet statistics. If
    ``batch`` has more than ``MAX_LISTED_DAYS`` distinct days, ``history`` is returned unfiltered.
    """
    days = (
        batch.select(period("time", MICROS_PER_DAY))
        .dropna()
        .distinct()
        .take(MAX_LISTED_DAYS + 1)
    )
    if len(days) > MAX_LISTED_DAYS:
        return history
    ranges: list[list[int]] = []
    for day in sorted(row[0] for row in days):
        if ranges and day - lookback_days <= ranges[-1][1]:
            ranges[-1][1] = day + 1
        else:
            ranges.append([day - lookback_days, day + 1])
    predicates = (
        f"time >= timestamp_micros({start * MICROS_PER_DAY}) AND time < timestamp_micros({end * MICROS_PER_DAY})"
        for start, end in ranges
    )
    return history.where(" OR ".join(["time IS NULL", *predicates]))

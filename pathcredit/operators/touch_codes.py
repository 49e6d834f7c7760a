"""Find each journey's first and last channel by hash aggregation, without sorting the log.

Spark uses sort aggregation for a minimum over strings or structs, but hash aggregation for numbers.
Each touch's time, conversion flag and channel are therefore packed into an order-preserving integer.
"""

from collections import Counter

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pathcredit.functions.ordering import first_touch, last_touch

# Maximum number of (conversion flag, channel) combinations to inline in the query plan.
MAX_TOUCH_TYPES = 1024


def first_last_channel_aggs(touches: DataFrame) -> tuple[Column, Column]:
    """Return aggregate expressions for the first and last non-null channel.

    Scans the touches, without shuffling them, to find the flags, channels and time range. If these
    do not fit in 63 bits together, falls back to struct comparison, which gives the same result.
    """
    stat_exprs = (
        "count(*) uses",
        "min(unix_micros(time)) since",
        "max(unix_micros(time)) until",
    )
    stats = (
        touches.where("channel IS NOT NULL")
        .groupBy("conversion", "channel")
        .agg(*map(F.expr, stat_exprs), F.is_valid_utf8("channel").alias("legible"))
        .take(MAX_TOUCH_TYPES + 1)
    )
    channel_counts = Counter()
    for row in stats:
        channel_counts[row.channel] += row.uses
    channels = sorted(channel_counts)
    flags = sorted({row.conversion for row in stats} - {None})
    times = {time for row in stats for time in (row.since, row.until)} - {None} or {0}
    num_codes = (max(times) - min(times) + 2) * (len(flags) + 1) * len(channels)
    if (
        not 0 < num_codes < 2**63
        or len(stats) > MAX_TOUCH_TYPES
        or not all(row.legible for row in stats)
    ):
        return first_touch()["channel"], last_touch()["channel"]

    # array_position is a linear search, so put the most frequent channels first.
    channels_by_count = [channel for channel, _ in channel_counts.most_common()]
    channel_pos = F.array_position(F.lit(channels_by_count), F.col("channel")).cast(
        "int"
    )
    channel_rank = F.element_at(
        _bigint_array(list(map(channels.index, channels_by_count))), channel_pos
    )
    flag_rank = F.zeroifnull(
        F.array_position(_bigint_array(flags), F.col("conversion"))
    )
    time_offset = F.expr(f"coalesce(unix_micros(time) - {min(times) - 1}L, 0)")
    code = F.when(
        F.isnotnull("channel"),
        (time_offset * (len(flags) + 1) + flag_rank) * len(channels) + channel_rank,
    )
    channel_names = F.lit(channels)
    first, last = (
        F.get(channel_names, (agg(code) % len(channels)).cast("int"))
        for agg in (F.min, F.max)
    )
    return first, last


def _bigint_array(values: list[int]) -> Column:
    return F.expr(f"CAST(array({', '.join(map(str, values))}) AS array<bigint>)")

"""Build one journey per user from a log of touches.

A journey is a user's full history in ``TOUCH_ORDER``; null uids are treated as a single user.
It converts if its last non-null conversion flag is 1, so a buyer who sees another ad afterwards
no longer counts as converted.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pathcredit.functions.clock import day_number
from pathcredit.functions.joins import null_safe_join
from pathcredit.functions.ordering import converts, last_conversion_flag, outcome_rank
from pathcredit.functions.states import START, terminal_state
from pathcredit.operators.skew import KeySplit
from pathcredit.operators.timeline import (
    CHUNK,
    TURN,
    Timeline,
    dense_rank,
    sum_before,
    get_user_keys,
)
from pathcredit.operators.touch_codes import first_last_channel_aggs

# User IDs end in a random hex digit, so this holds out 3/16 of the users for evaluation.
HELD_OUT = "coalesce(right(uid, 1) IN ('d', 'e', 'f'), false)"
# Predicates for ad touches, and for touches that can be placed on a user's timeline.
AD = "conversion = 0"
TRACEABLE = "uid IS NOT NULL AND time IS NOT NULL"
# Total touches across the channels listed in a summarize_journey_channels row.
JOURNEY_LENGTH = "aggregate(channels, 0L, (sum, used) -> sum + used.touches)"
# Maximum number of touches per journey part.
PART_TOUCHES = 1000

_ENDS = ("first_interaction", "last_interaction", "conversion")


def touch_order(touches: DataFrame) -> DataFrame:
    """Return each touch with ``visit_order``, the dense rank of its time within the user."""
    timeline = Timeline(touches, order=["time"], extra=["channel", "conversion"])
    ranked = timeline.scan(visit_order=dense_rank("time"))
    return ranked.select("uid", "channel", "time", "conversion", "visit_order")


def user_journeys(touches: DataFrame | KeySplit) -> DataFrame:
    """Return one row per user with the path string, first and last channel, outcome and visit ranks.

    A heavy user's chunks are sorted and aggregated in parallel, and only the results are merged
    in a single task. The row must still fit Spark's 2 GB limit; :func:`build_journey_parts` has
    no such limit, and the models read the touches directly.
    """
    unchunked, chunked = Timeline(touches).scan_parts(visit_order=dense_rank("time"))
    journeys = _aggregate_routes(unchunked, ["uid"])
    if chunked is not None:
        journeys = journeys.unionByName(
            _merge_chunks(_aggregate_routes(chunked, [TURN, CHUNK, "uid"]))
        )
    return _with_path(journeys)


def _with_path(journeys: DataFrame) -> DataFrame:
    return journeys.selectExpr(
        "uid",
        f"concat_ws(' > ', '{START}', coalesce(route, ''), {terminal_state('conversion = 1')}) AS path",
        "first_interaction",
        "last_interaction",
        "conversion",
        "visiting_order",
    )


def build_journey_parts(
    touches: DataFrame | KeySplit, touches_per_part: int = PART_TOUCHES
) -> DataFrame:
    """Split journeys into numbered parts of at most ``touches_per_part`` touches to bound row size.

    Use this as the journey table when a user's path is too long for a single row. The ``route``
    of a part is null if none of its touches has a channel.
    """
    keys = get_user_keys(touches)

    def aggregate_parts(ranked: DataFrame) -> DataFrame:
        numbered = ranked.selectExpr(
            "*", f"place div {touches_per_part} + 1 AS part_no"
        )
        return _aggregate_routes(numbered, [*keys, "part_no"]).drop(
            *set(keys) - {"uid"}
        )

    timeline = Timeline(touches, keys)
    return timeline.scan_and(
        aggregate_parts, visit_order=dense_rank("time"), place=sum_before("1")
    )


def daily_pieces(touches: DataFrame) -> DataFrame:
    """Split journeys into size-bounded pieces per ``day``, restarting visit ranks each day.

    A piece depends only on its own day, so a new batch does not invalidate other days' pieces.
    """
    keys = ["uid", "day"]
    timeline = Timeline(touches.withColumn("day", day_number("time")), keys)
    unchunked, chunked = timeline.scan_parts(visit_order=dense_rank("time"))
    pieces = _aggregate_routes(unchunked, keys).selectExpr("*", f"0L AS {CHUNK}")
    if chunked is not None:
        pieces = pieces.unionByName(
            _aggregate_routes(chunked, [TURN, CHUNK, *keys]).drop(TURN)
        )
    return pieces.withColumnRenamed(CHUNK, "piece")


def daily_pieces_to_parts(pieces: DataFrame) -> DataFrame:
    """Renumber :func:`daily_pieces` and their ranks across days, as in :func:`build_journey_parts`."""
    keys = ["uid", "day", "piece"]
    window_sql = "PARTITION BY uid ORDER BY day, piece"
    is_last_of_day = f"NOT lead(day) OVER ({window_sql}) <=> day"
    offsets = (
        pieces.selectExpr(*keys, "try_element_at(visiting_order, -1) AS top")
        .selectExpr(*keys, f"IF({is_last_of_day}, top, 0) AS ranks")
        .selectExpr(
            *keys,
            f"count(*) OVER ({window_sql}) AS part_no",
            f"int(sum(ranks) OVER ({window_sql}) - ranks) AS before",
        )
    )
    return null_safe_join(pieces, offsets, keys, "inner").selectExpr(
        "uid",
        "part_no",
        "route",
        *_ENDS,
        "transform(visiting_order, rank -> rank + before) AS visiting_order",
    )


def merge_journey_parts(parts: DataFrame) -> DataFrame:
    """Merge journey parts into one row per user, matching the output of :func:`user_journeys`."""
    return _with_path(_merge_chunks(parts.withColumnRenamed("part_no", CHUNK)))


def summarize_journey_parts(parts: DataFrame) -> DataFrame:
    """Return each user's first and last channel, last conversion flag and number of ``touches``."""
    endpoint_aggs = (
        F.expr(f"{agg_func}({name}, IF({name} IS NULL, NULL, part_no)) AS {name}")
        for agg_func, name in zip(("min_by", "max_by", "max_by"), _ENDS)
    )
    return parts.groupBy("uid").agg(
        *endpoint_aggs, F.expr("sum(size(visiting_order)) AS touches")
    )


def _aggregate_routes(ranked: DataFrame, keys: Sequence[str]) -> DataFrame:
    sorted_touches = F.expr(
        "sort_array(collect_list(struct(visit_order, conversion, channel)))"
    )
    return (
        ranked.groupBy(*keys)
        .agg(sorted_touches.alias("touches"))
        .selectExpr("*", "array_compact(touches.channel) AS channels")
        .selectExpr(
            *keys,
            "IF(size(channels) = 0, NULL, array_join(channels, ' > ')) AS route",
            "try_element_at(channels, 1) AS first_interaction",
            "try_element_at(channels, -1) AS last_interaction",
            "try_element_at(array_compact(touches.conversion), -1) AS conversion",
            "touches.visit_order AS visiting_order",
        )
    )


def _merge_chunks(chunks: DataFrame) -> DataFrame:
    sorted_chunks = F.sort_array(
        F.collect_list(F.struct(CHUNK, *chunks.drop(TURN, CHUNK, "uid").columns))
    )
    return (
        chunks.groupBy("uid")
        .agg(sorted_chunks.alias("legs"))
        .selectExpr(
            "uid",
            "array_join(legs.route, ' > ') AS route",
            "try_element_at(array_compact(legs.first_interaction), 1) AS first_interaction",
            "try_element_at(array_compact(legs.last_interaction), -1) AS last_interaction",
            "try_element_at(array_compact(legs.conversion), -1) AS conversion",
            "flatten(legs.visiting_order) AS visiting_order",
        )
    )


def journey_ends(touches: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return each journey's first and last channel, with ``conversion`` 1 if it converts, else 0."""
    first_channel, last_channel = first_last_channel_aggs(touches)
    return touches.groupBy("uid", *by).agg(
        first_channel.alias("first_interaction"),
        last_channel.alias("last_interaction"),
        converts(outcome_rank()).cast("int").alias("conversion"),
    )


def journey_outcomes(touches: DataFrame) -> DataFrame:
    """Return each journey's last non-null flag as ``conversion``, even if it is not 0 or 1."""
    return touches.groupBy("uid").agg(last_conversion_flag().alias("conversion"))


def summarize_journey_channels(
    touches: DataFrame, by: Sequence[str] = (), among: str = "true", **measures: Column
) -> DataFrame:
    """Return one row per journey with ``converted`` and ``channels``, one struct per channel used.

    Each struct holds the ``channel``, its number of ``touches`` and any additional aggregates in
    ``measures``. Only touches matching the ``among`` predicate are included in ``channels``, but
    all touches determine the outcome. Touches are aggregated before ``collect_list``, so row size
    grows with the number of channels rather than the length of the journey.
    """
    included_channel = F.expr(f"CASE WHEN {among} THEN channel END AS channel")
    per_channel = touches.groupBy("uid", *by, included_channel).agg(
        outcome_rank().alias("outcome"),
        F.expr("count(*) AS touches"),
        *(measure.alias(name) for name, measure in measures.items()),
    )
    struct_sql = f"IF(channel IS NULL, NULL, struct({', '.join(['channel', 'touches', *measures])}))"
    return (
        per_channel.repartition("uid", *by)
        .groupBy("uid", *by)
        .agg(
            converts(F.max("outcome")).alias("converted"),
            F.expr(f"sort_array(collect_list({struct_sql})) AS channels"),
        )
    )
